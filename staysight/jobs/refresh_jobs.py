"""Nightly refresh of the stored monthly dashboard documents from maintained tables.

Each run merges the night's changes and rewrites only the documents they can
alter.  The months to rewrite are stored before the changes are merged and
ticked off after their documents are written, so a run that stops anywhere is
made up for by the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.jobs.batch_jobs import month_windows, span_with_previous
from staysight.jobs.maintenance_jobs import receipt_store, room_reservation_store, split_batches, venue_reservation_store
from staysight.operators.series import MONTH, spine
from staysight.plans.documents import DOCUMENT_TYPE, documents
from staysight.session import run_folder
from staysight.sources.tables import Tables, load_tables
from staysight.sources.writers import replace_partitions

#: Per maintained table: its store, and the columns with the first and last time that a row counts for.
MAINTAINED = {
    "room_reservation": (room_reservation_store, "room_reservation_booking_date_start", "room_reservation_booking_date_end"),
    "venue_reservation": (venue_reservation_store, "venue_reservation_booking_date_start",
                          "venue_reservation_booking_date_start"),
    "receipt": (receipt_store, "receipt_date", "receipt_date"),
}


def _stored(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, empty before its first write."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def stored_documents(spark: SparkSession, state_dir: str) -> DataFrame:
    """The monthly documents below ``state_dir``, one row per month."""
    return _stored(spark, f"{state_dir}/documents", f"{DOCUMENT_TYPE}, month date", "json").select(
        "month", *[c for c in spark.createDataFrame([], DOCUMENT_TYPE).columns])


def altered_months(store, batch: DataFrame, start: str, end: str, first, last) -> DataFrame:
    """Months from ``first`` to ``last`` whose documents change when ``batch`` is merged into ``store``.

    Rows that are stored already, or older than the stored version, alter
    nothing.  Others alter the months of their old and new version and the two
    months after, whose previous periods can reach back to them.
    """
    key, version = store.key, store.version
    ids = batch.select(key).distinct()
    old = store.read().join(ids, key, "left_semi")
    known = old.select(F.col(key).alias("_key"), (F.col(version) if version else F.lit(None)).alias("_version"))
    newer = F.col("_key").isNull() | (F.col(version) > F.col("_version") if version else F.lit(False))
    new = batch.join(known, F.col(key) == F.col("_key"), "left").where(newer).select(*batch.columns)
    versions = new.unionByName(old.join(new.select(key).distinct(), key, "left_semi"))
    until = F.add_months(F.trunc(F.to_date(F.greatest(start, end)), "month"), 2)
    months = spine(F.greatest(F.to_date(start), F.lit(first)), F.least(until, F.lit(last)), MONTH)
    return versions.where(F.col(start).isNotNull()).select(F.explode(months).alias("month")).distinct()


def refresh_documents(tables: Tables, changes: Mapping[str, DataFrame], state_dir: str, first: str, last: str) -> DataFrame:
    """Merge ``changes`` of the maintained tables and bring the documents of a span of months up to date.

    ``tables`` supplies the other tables, from a folder or as frames.  Returns
    the months that were written.  Merging a batch again changes nothing.
    """
    spark, run = tables.spark, uuid.uuid4().hex
    windows, span = month_windows(spark, first, last), span_with_previous(first, last)
    stores = {name: of[0](spark, state_dir) for name, of in MAINTAINED.items()}
    begin = dt.date.fromisoformat(f"{first}-01")
    months = windows.join(stored_documents(spark, state_dir), "month", "left_anti").select("month")
    for name, batch in changes.items():
        _, start, end = MAINTAINED[name]
        months = months.unionByName(altered_months(stores[name], batch, start, end, begin, span[1]))
    months.distinct().select(F.lit(run).alias("run"), "month").write.mode("append").parquet(f"{state_dir}/altered")
    for name, batch in changes.items():
        stores[name].merge(batch)
    done = _stored(spark, f"{state_dir}/written", "run string")
    due = _stored(spark, f"{state_dir}/altered", "run string, month date").join(done, "run", "left_anti").checkpoint()
    if not due.isEmpty():
        current = tables.with_current(**{name: store.read().checkpoint() for name, store in stores.items()})
        altered = windows.join(due, "month", "left_semi")
        replace_partitions(documents(current, altered, keys=["month"], span=span), f"{state_dir}/documents", "month", fmt="json")
        due.select("run").distinct().write.mode("append").parquet(f"{state_dir}/written")
    return due.select("month").distinct()


def nightly_dashboard_refresh(spark: SparkSession, source: str, first="2022-01", last="2025-12", batches: int = 4,
                              state_dir: str | None = None) -> DataFrame:
    """The monthly dashboard documents after reservations and receipts arrived in ``batches`` nightly batches."""
    tables, state_dir = load_tables(spark, source), state_dir or run_folder(spark, "dashboard-refresh")
    parts = {name: split_batches(tables[name], batches) for name in MAINTAINED}
    for night in range(batches):
        refresh_documents(tables, {name: part[night] for name, part in parts.items()}, state_dir, first, last)
    return stored_documents(spark, state_dir)
