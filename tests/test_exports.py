"""Exports that are run again, rejected requests, and merges that stop halfway."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staysight.functions.dates import parse_request_date
from staysight.jobs import report_jobs
from staysight.schema import ROOM_RESERVATION
from staysight.streaming.current_table import CurrentTable


def test_request_date_rejects_a_final_newline(spark):
    rows = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",)], "d string")
    assert [r[0] for r in rows.select(parse_request_date("d")).collect()] == [dt.date(2024, 1, 5), None]


def test_rejected_request_reads_no_table(spark, data_dir):
    rejected = report_jobs.dashboard_json_export(spark, "/no/such/folder", start="2024-13-01")
    assert rejected.count() == 0
    answered = report_jobs.dashboard_json_export(spark, os.path.join(data_dir, "sf0.001"))
    assert answered.count() == 1
    assert [(f.name, f.dataType) for f in answered.schema] == [(f.name, f.dataType) for f in rejected.schema]


def test_merge_that_stops_before_its_derived_tables_loses_nothing(spark, data_dir, tmp_path):
    feed = spark.read.schema(ROOM_RESERVATION).parquet(os.path.join(data_dir, "odd", "room_reservation.parquet"))
    half = F.xxhash64("room_reservation_id", "updated_at") % 2 == 0
    table = CurrentTable(spark, str(tmp_path / "t"), ROOM_RESERVATION, "room_reservation_id")
    table.merge(feed.where(half))

    def stop(rows, buckets):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        table.merge(feed.where(~half), [stop])
    seen = []
    table.merge(feed.where(~half), [lambda rows, buckets: seen.append(rows.count())])
    ids = feed.select("room_reservation_id").distinct().count()
    assert seen == [ids] and table.read().count() == ids
    compact = table.compact_to(str(tmp_path / "compact"))
    assert compact.read().exceptAll(table.read()).count() == 0 and compact.read().count() == ids
