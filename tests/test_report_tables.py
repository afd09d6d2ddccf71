"""Stored report tables, spines and schema checks, value by value."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staysight.jobs import batch_jobs, report_jobs
from staysight.jobs.reference import reference_sql
from staysight.schema import REPORT_REQUEST
from staysight.sources.tables import SchemaMismatch, Tables
from tests.compare import duck, duck_rows, norm_rows, spark_rows

Q1 = dict(s="2024-01-01", e="2024-03-31")


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _revenue(con, **window):
    return norm_rows([(d, f"₱{r:,.2f}") for d, r in con.execute(reference_sql("revenue_monthly", **window)).fetchall()])


def test_revenue_and_room_performance_tables(spark, source):
    con = duck(source)
    assert spark_rows(report_jobs.report_revenue(spark, source)) == _revenue(con, **Q1)
    found = report_jobs.report_room_performance(spark, source)
    assert found.columns == ["room_type", "booking_frequency", "average_stay_duration_days"]
    assert spark_rows(found) == duck_rows(con, reference_sql("room_type_performance", **Q1))


def test_highlights_tell_the_summary_in_words(spark, source):
    con = duck(source)
    rooms, venues = (len(con.execute(reference_sql(f"{c}_bookings", **Q1)).fetchall()) for c in ("room", "venue"))
    summary = {r.metric: (r.current_value, r.change.rstrip("%")) for r in report_jobs.report_summary(spark, source).collect()}
    assert summary["Total Bookings"][0] == str(rooms + venues)
    lines = [f"{metric}: {summary[metric][0]} ({summary[metric][1]}% change)"
             for metric in ("Total Bookings", "Total Revenue", "Available Spaces", "Total Guests")]
    shares = [round(n / (rooms + venues) * 100) for n in (rooms, venues)]
    lines += [f"Visitor Distribution: {shares[0]}% room guests, {shares[1]}% venue visitors",
              f"Visitor Trend: {summary['Total Bookings'][1]}% increase this period"]
    assert {r.line_no: r.text for r in report_jobs.report_highlights(spark, source).collect()} == dict(enumerate(lines, 1))


def _log(spark, source, folder, requests):
    os.makedirs(folder)
    for name in os.listdir(source):
        if name != "report_request.parquet":
            os.symlink(f"{source}/{name}", f"{folder}/{name}")
    spark.createDataFrame([(i, *r) for i, r in enumerate(requests)], REPORT_REQUEST).write.parquet(f"{folder}/report_request.parquet")
    return str(folder)


def test_spines_cross_the_year_and_skip_rejected_requests(spark, source, tmp_path):
    day = dt.datetime(2024, 1, 3, 9)
    folder = _log(spark, source, tmp_path / "log", [
        (day, "2023-11-20", "2024-01-02", None, None), (day, None, None, "daily", None), (day, "2023-13-01", None, None, None),
        (day, None, "2023-02-30", "daily", None), (day, "2024-01-01", "2024-01-02", "daily", "csv")])
    months = {tuple(r) for r in batch_jobs.month_spine(spark, folder).collect()}
    assert months == {(0, dt.date(2023, 11, 1), dt.date(2023, 11, 30), "2023-11"),
                      (0, dt.date(2023, 12, 1), dt.date(2023, 12, 31), "2023-12"),
                      (0, dt.date(2024, 1, 1), dt.date(2024, 1, 31), "2024-01")}
    days = [dt.date(2023, 12, 28) + dt.timedelta(days=i) for i in range(7)]
    assert sorted(tuple(r) for r in batch_jobs.day_spine(spark, folder).collect()) == [(1, d, d.isoformat()) for d in days]


def test_missing_and_mistyped_columns_are_named(spark, source):
    rooms = spark.read.parquet(f"{source}/room.parquet")
    with pytest.raises(SchemaMismatch, match="table room: column room_status is missing"):
        Tables(spark, frames={"room": rooms.drop("room_status")})
    with pytest.raises(SchemaMismatch, match="table room: column room_id has type string, expected bigint"):
        Tables(spark, frames={"room": rooms.withColumn("room_id", F.col("room_id").cast("string"))})
