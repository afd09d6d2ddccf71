"""Structured Streaming jobs over the change feeds and the request log.

Each job reads its feeds as streams, processes everything available and
returns its result table.  State (current tables, derived per-bucket tables
and stream checkpoints) lives in ``state_dir``, a new folder below the
checkpoint folder when not given; running a job again with the same
``state_dir`` resumes from the last committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.functions.dates import as_date
from staysight.jobs.maintenance_jobs import (
    DAILY_REVENUE,
    daily_revenue_rewriter,
    receipt_store,
    room_reservation_store,
    venue_reservation_store,
)
from staysight.operators.approx import LG_CONFIG_K
from staysight.operators.bookings import is_ready
from staysight.operators.series import DAY, spine
from staysight.plans.requests import RESOLVED_COLUMNS, resolve_requests
from staysight.schema import RECEIPT, REPORT_REQUEST, ROOM_RESERVATION, VENUE_RESERVATION
from staysight.session import run_folder
from staysight.sources.tables import load_tables, table_path
from staysight.streaming.current_table import BUCKET, read_bucket_table, rewrite_bucket_table
from staysight.streaming.feeds import read_feed, run_aggregate_to_end, run_to_end

ROOM, VENUE = "room", "venue"
FEED = {
    ROOM: dict(table="room_reservation", schema=ROOM_RESERVATION, store=room_reservation_store,
               space="room_id", space_table="room", status="room_status",
               start="room_reservation_booking_date_start", end="room_reservation_booking_date_end"),
    VENUE: dict(table="venue_reservation", schema=VENUE_RESERVATION, store=venue_reservation_store,
                space="venue_id", space_table="venue", status="venue_status",
                start="venue_reservation_booking_date_start", end="venue_reservation_booking_date_end"),
}


def _ready(tables, channel: str, rows: DataFrame) -> DataFrame:
    f = FEED[channel]
    spaces = tables[f["space_table"]].where(is_ready(f["status"])).select(f["space"])
    return rows.join(spaces, f["space"], "left_semi")


def _stream_channel(spark, source, state_dir, channel, derived):
    """Stream one reservation feed into its current table, rewriting ``derived`` tables per batch."""
    f = FEED[channel]
    store = f["store"](spark, state_dir)
    feed = read_feed(spark, table_path(source, f["table"]), f["schema"])
    run_to_end(feed, lambda df, epoch: store.merge(df, derived), f"{state_dir}/checkpoints/{channel}")
    return store


def stream_room_reservation_current(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Current room reservations kept up to date from the change feed read as a stream."""
    state_dir = state_dir or run_folder(spark, "stream-room-current")
    return _stream_channel(spark, source, state_dir, ROOM, ()).read()


def stream_venue_reservation_current(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Current venue reservations kept up to date from the change feed read as a stream."""
    state_dir = state_dir or run_folder(spark, "stream-venue-current")
    return _stream_channel(spark, source, state_dir, VENUE, ()).read()


BOOKINGS_BY_DAY = T.StructType([T.StructField("day", T.DateType()), T.StructField("bookings", T.LongType())])


def _bookings_rewriter(tables, channel: str, path: str):
    f = FEED[channel]

    def rewrite(merged: DataFrame, touched) -> None:
        agg = _ready(tables, channel, merged).groupBy(BUCKET, as_date(f["start"]).alias("day")).agg(
            F.count(F.lit(1)).alias("bookings"))
        rewrite_bucket_table(agg, path, touched)
    return rewrite


def stream_bookings_daily(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Daily room and venue bookings by start day, from both change feeds read as streams.

    A newer version moves its reservation to its new day because the day
    counts of every touched bucket are recomputed from the merged current
    rows; an older late row loses the merge and changes nothing.
    """
    state_dir = state_dir or run_folder(spark, "stream-bookings-daily")
    tables = load_tables(spark, source)
    parts = {}
    for channel in (ROOM, VENUE):
        path = f"{state_dir}/bookings_by_bucket/{channel}"
        _stream_channel(spark, source, state_dir, channel, [_bookings_rewriter(tables, channel, path)])
        parts[channel] = read_bucket_table(spark, path, BOOKINGS_BY_DAY).groupBy("day").agg(
            F.sum("bookings").alias(f"{channel}_bookings"))
    out = parts[ROOM].join(parts[VENUE], "day", "full_outer")
    out = out.select("day", F.coalesce("room_bookings", F.lit(0)).cast("bigint").alias("room_bookings"),
                     F.coalesce("venue_bookings", F.lit(0)).cast("bigint").alias("venue_bookings"))
    return out.where((F.col("room_bookings") > 0) | (F.col("venue_bookings") > 0))


GUEST_DAYS = T.StructType([T.StructField("day", T.DateType()), T.StructField("guest_id", T.LongType())])
GUEST_SKETCHES = T.StructType([T.StructField("day", T.DateType()), T.StructField("sketch", T.BinaryType())])


def _registered(tables, rows: DataFrame) -> DataFrame:
    return rows.join(tables.guest_details.select("guest_id"), "guest_id", "left_semi")


def _guest_days_rewriter(tables, channel: str, path: str, grain: str = "day"):
    f = FEED[channel]

    def rewrite(merged: DataFrame, touched) -> None:
        day = as_date(f["start"]) if grain == "day" else F.trunc(as_date(f["start"]), "month")
        pairs = (_ready(tables, channel, merged).where(F.col("guest_id").isNotNull())
                 .select(BUCKET, day.alias("day"), "guest_id").distinct())
        rewrite_bucket_table(_registered(tables, pairs), path, touched)
    return rewrite


def _guest_sketch_rewriter(tables, channel: str, path: str):
    f = FEED[channel]

    def rewrite(merged: DataFrame, touched) -> None:
        pairs = (_ready(tables, channel, merged).where(F.col("guest_id").isNotNull())
                 .select(BUCKET, as_date(f["start"]).alias("day"), "guest_id").distinct())
        sketches = _registered(tables, pairs).groupBy(BUCKET, "day").agg(
            F.hll_sketch_agg("guest_id", LG_CONFIG_K).alias("sketch"))
        rewrite_bucket_table(sketches, path, touched)
    return rewrite


def stream_guests_daily(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Distinct registered guests per booking start day, from both feeds read as streams."""
    state_dir = state_dir or run_folder(spark, "stream-guests-daily")
    tables = load_tables(spark, source)
    parts = []
    for channel in (ROOM, VENUE):
        path = f"{state_dir}/guest_days_by_bucket/{channel}"
        _stream_channel(spark, source, state_dir, channel, [_guest_days_rewriter(tables, channel, path)])
        parts.append(read_bucket_table(spark, path, GUEST_DAYS).select("day", "guest_id"))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("day").agg(F.count_distinct("guest_id").alias("guests"))


def stream_guests_daily_approx(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Estimated distinct registered guests per booking start day, from per-bucket HLL sketches."""
    state_dir = state_dir or run_folder(spark, "stream-guests-approx")
    tables = load_tables(spark, source)
    parts = []
    for channel in (ROOM, VENUE):
        path = f"{state_dir}/guest_sketches_by_bucket/{channel}"
        _stream_channel(spark, source, state_dir, channel, [_guest_sketch_rewriter(tables, channel, path)])
        parts.append(read_bucket_table(spark, path, GUEST_SKETCHES).select("day", "sketch"))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("guests_estimate"))


OCCUPANCY_DELTAS = T.StructType([T.StructField("day", T.DateType()), T.StructField("delta", T.LongType())])


def stream_occupancy_daily(spark: SparkSession, source: str, s=dt.date(2024, 1, 1), e=dt.date(2024, 12, 31),
                           state_dir: str | None = None) -> DataFrame:
    """Daily room occupancy of ``[s, e]`` maintained from the room change feed read as a stream.

    Each touched bucket keeps the +1/-1 day deltas of its current stays
    clipped to the window; a newer version that moves a stay replaces its
    bucket's deltas, so superseded versions are retracted.
    """
    state_dir = state_dir or run_folder(spark, "stream-occupancy-daily")
    tables = load_tables(spark, source)
    f = FEED[ROOM]
    path = f"{state_dir}/occupancy_deltas_by_bucket"
    lo, hi = F.lit(s), F.lit(e)

    def rewrite(merged: DataFrame, touched) -> None:
        st = _ready(tables, ROOM, merged).where(F.col(f["start"]).isNotNull() & F.col(f["end"]).isNotNull())
        clipped = st.select(BUCKET, F.greatest(as_date(f["start"]), lo).alias("a"),
                            F.least(as_date(f["end"]), hi).alias("b")).where(F.col("a") <= F.col("b"))
        ev = (clipped.select(BUCKET, F.col("a").alias("day"), F.lit(1).alias("d"))
              .unionByName(clipped.select(BUCKET, F.date_add("b", 1).alias("day"), F.lit(-1).alias("d"))))
        rewrite_bucket_table(ev.groupBy(BUCKET, "day").agg(F.sum("d").cast("bigint").alias("delta")), path, touched)

    _stream_channel(spark, source, state_dir, ROOM, [rewrite])
    deltas = read_bucket_table(spark, path, OCCUPANCY_DELTAS).groupBy("day").agg(F.sum("delta").alias("delta"))
    from pyspark.sql import Window
    cal = spark.range(1).select(F.explode(spine(lo, hi, DAY)).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cal.join(deltas, "day", "left").select(
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("occupancy"))


def stream_revenue_daily(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Daily revenue from receipts read as a stream; late receipts update their own date.

    A streaming aggregate keyed by the receipt's day, without a watermark:
    its state holds one row per calendar day, so no late receipt is dropped.
    """
    state_dir = state_dir or run_folder(spark, "stream-revenue-daily")
    feed = read_feed(spark, table_path(source, "receipt"), RECEIPT)
    agg = (feed.where(F.col("receipt_date").isNotNull())
           .groupBy(as_date("receipt_date").alias("day"))
           .agg(F.coalesce(F.sum("receipt_total_amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                F.count(F.lit(1)).alias("receipts")))
    path = f"{state_dir}/revenue_daily"
    run_aggregate_to_end(agg, path, f"{state_dir}/checkpoints/receipts")
    return spark.read.schema(DAILY_REVENUE).parquet(path)


MONTH_GUESTS = GUEST_DAYS


def stream_kpi_monthly(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Monthly bookings, revenue and distinct guests from the three feeds read as streams."""
    state_dir = state_dir or run_folder(spark, "stream-kpi-monthly")
    tables = load_tables(spark, source)
    bookings, guests = [], []
    for channel in (ROOM, VENUE):
        bpath = f"{state_dir}/bookings_by_bucket/{channel}"
        gpath = f"{state_dir}/guest_months_by_bucket/{channel}"
        _stream_channel(spark, source, state_dir, channel,
                        [_bookings_rewriter(tables, channel, bpath),
                         _guest_days_rewriter(tables, channel, gpath, grain="month")])
        bookings.append(read_bucket_table(spark, bpath, BOOKINGS_BY_DAY).select("day", "bookings"))
        guests.append(read_bucket_table(spark, gpath, MONTH_GUESTS).select("day", "guest_id"))
    store = receipt_store(spark, state_dir)
    rpath = f"{state_dir}/daily_revenue_by_bucket"
    feed = read_feed(spark, table_path(source, "receipt"), RECEIPT)
    run_to_end(feed, lambda df, epoch: store.merge(df, [daily_revenue_rewriter(rpath)]),
               f"{state_dir}/checkpoints/receipts")
    b = bookings[0].unionByName(bookings[1]).groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("bookings").cast("bigint").alias("bookings"))
    g = guests[0].unionByName(guests[1]).groupBy(F.col("day").alias("month")).agg(
        F.count_distinct("guest_id").cast("bigint").alias("guests"))
    r = read_bucket_table(spark, rpath, DAILY_REVENUE).groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("receipts").alias("receipts"))
    out = b.join(r, "month", "full_outer").join(g, "month", "left")
    out = out.where((F.coalesce("bookings", F.lit(0)) > 0) | (F.coalesce("receipts", F.lit(0)) > 0))
    return out.select("month", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
                      F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")).alias("revenue"),
                      F.coalesce("guests", F.lit(0)).cast("bigint").alias("guests"))


def stream_request_windows(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Requests validated and resolved as they arrive; flagged ones go to a quarantine.

    Each batch writes its accepted and flagged rows under its batch id with
    overwrite, so a replayed batch replaces its own output instead of adding
    to it.  Returns both outputs together.
    """
    state_dir = state_dir or run_folder(spark, "stream-request-windows")
    feed = read_feed(spark, table_path(source, "report_request"), REPORT_REQUEST)

    def handle(df: DataFrame, epoch: int) -> None:
        resolved = resolve_requests(df).checkpoint(eager=True)
        resolved.where(F.col("error").isNull()).write.mode("overwrite").parquet(
            f"{state_dir}/accepted/batch={epoch}")
        resolved.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(
            f"{state_dir}/quarantine/batch={epoch}")

    run_to_end(feed, handle, f"{state_dir}/checkpoints/requests")
    schema = resolve_requests(spark.createDataFrame([], REPORT_REQUEST)).schema
    accepted = spark.read.schema(schema).parquet(f"{state_dir}/accepted")
    flagged = spark.read.schema(schema).parquet(f"{state_dir}/quarantine")
    return accepted.unionByName(flagged).select(*RESOLVED_COLUMNS)
