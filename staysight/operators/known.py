"""What was known when: bookings as the change feeds showed them at a point in time.

Each version of a reservation holds from its ``updated_at`` until the next
one's.  Counted as one more at the first time and one less at the second, the
bookings known at any moment are a running sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.dates import as_date, date_lit
from staysight.operators.history import channels
from staysight.operators.series import DAY, MONTH, bucket_of, spine
from staysight.plans.requests import MONTHLY, resolve_requests, valid

#: Past views that a forecast compares with: the same weekday in the weeks around the date one year earlier.
YEAR, WEEKS_AROUND = 364, 3


def versions(tables, before: dt.date | None = None) -> DataFrame:
    """Versions of reservations of ready spaces: ``channel, day`` of the start, ``updated_at`` and ``until``.

    ``until`` is null for the latest version.  With ``before``, later rows are
    not read.  Of repeated rows only the last holds for any time.
    """
    parts = []
    for channel, feed, key, space, start, _, ready in channels(tables):
        rows = feed.select(key, space, as_date(start).alias("day"), "updated_at")
        if before is not None:
            rows = rows.where(F.col("updated_at") < date_lit(before).cast("timestamp_ntz"))
        until = F.lead("updated_at").over(Window.partitionBy(key).orderBy("updated_at"))
        parts.append(rows.withColumn("until", until).join(ready, space, "left_semi")
                     .select(F.lit(channel).alias("channel"), "day", "updated_at", "until"))
    return parts[0].unionByName(parts[1])


def bookings_then_and_now(tables) -> DataFrame:
    """Bookings in the window of every valid logged request, as known when it was made and as known today.

    Windows are whole months or a few dates, so bookings are kept by month and
    by date of their start, and a request reads those of its window.  Changes
    are summed by date of writing first; only those of the request's own date
    are compared by time, which splits even a busy month into small groups.
    """
    asked = valid(resolve_requests(tables.report_request)).join(
        tables.report_request.select("request_id", "requested_at"), "request_id")
    buckets = F.when(F.col("view") == MONTHLY, spine("window_start", "window_end", MONTH)).otherwise(
        spine("window_start", "window_end", DAY))
    grain = F.when(F.col("view") == MONTHLY, MONTH).otherwise(DAY)
    asked_by = asked.select("request_id", grain.alias("grain"), F.explode(buckets).alias("bucket"),
                            F.col("requested_at").alias("time"), F.lit(0).alias("change"))
    steps = F.inline(F.array(F.struct(F.col("updated_at").alias("time"), F.lit(1).alias("change")),
                             F.struct(F.col("until").alias("time"), F.lit(-1).alias("change"))))
    changes = versions(tables).select("day", steps).where("time is not null").groupBy("day", "time").agg(
        F.sum("change").alias("change")).where("change != 0")
    starts = F.inline(F.array(*[F.struct(F.lit(g).alias("grain"), bucket_of("day", g).alias("bucket")) for g in (DAY, MONTH)]))
    rows = (changes.select(starts, "time", "change").unionByName(asked_by, allowMissingColumns=True)
            .withColumn("date", F.to_date("time")))
    of_bucket = Window.partitionBy("grain", "bucket")
    totals = rows.groupBy("grain", "bucket", "date").agg(F.sum("change").alias("of_date"), F.count("request_id").alias("asked"))
    totals = (totals.withColumn("now", F.sum("of_date").over(of_bucket))
              .withColumn("earlier", F.sum("of_date").over(of_bucket.orderBy("date")) - F.col("of_date"))
              .where("asked > 0").drop("of_date", "asked"))
    # At the same time requests come first: they only know what was written before them.
    in_order = (Window.partitionBy("grain", "bucket", "date").orderBy("time", F.col("request_id").isNull())
                .rowsBetween(Window.unboundedPreceding, 0))
    known = rows.withColumn("same_date", F.sum("change").over(in_order)).where("request_id is not null").join(
        totals, ["grain", "bucket", "date"])
    counts = known.groupBy("request_id").agg(F.sum(F.col("earlier") + F.col("same_date")).alias("bookings_then"),
                                             F.sum("now").alias("bookings_now"))
    return asked.select("request_id", "window_start", "window_end").join(counts, "request_id")


def bookings_forecast(tables, as_of: dt.date, days: int) -> DataFrame:
    """Bookings on the books at the start of ``as_of`` for each of the next ``days`` dates, and the number to expect.

    To what is known comes what was still to come at the same distance a year
    earlier, averaged over the same weekday in the weeks around: the final
    number of those dates less what had been on the books.  Without a past to
    compare with, the forecast is what is known.  Nothing written from
    ``as_of`` on is read.
    """
    shifts = [7 * week - YEAR for week in range(-WEEKS_AROUND, WEEKS_AROUND + 1)]

    def known(on: dt.date) -> Column:
        at = date_lit(on).cast("timestamp_ntz")
        return F.count_if((F.col("updated_at") < at) & (F.col("until").isNull() | (F.col("until") >= at)))

    views = {f"view_{i}": known(as_of + dt.timedelta(days=shift)) for i, shift in enumerate(shifts)}
    by_day = versions(tables, as_of).groupBy("channel", "day").agg(
        F.count_if(F.col("until").isNull()).alias("on_books"), *[c.alias(name) for name, c in views.items()])
    # A date that lies ahead of as_of reads its own number; a past one tells what came after each view.
    part = [F.struct(F.col("day").alias("day"), F.col("on_books"), F.lit(None).cast("bigint").alias("came"))]
    part += [F.struct(F.date_sub("day", shift).alias("day"), F.lit(0).cast("bigint").alias("on_books"),
                      F.when(F.col("day") < F.lit(as_of), F.col("on_books") - F.col(name)).alias("came"))
             for name, shift in zip(views, shifts)]
    seen = by_day.select("channel", F.inline(F.array(*part))).groupBy("channel", "day").agg(
        F.sum("on_books").alias("on_books"), F.sum("came").alias("came"))
    last = as_of + dt.timedelta(days=days - 1)
    ahead = tables.spark.range(1).select(F.explode(spine(F.lit(as_of), F.lit(last), DAY)).alias("day")).select(
        "day", F.explode(F.array(F.lit("room"), F.lit("venue"))).alias("channel"))
    past_dates = sum((F.date_add("day", shift) < F.lit(as_of)).cast("int") for shift in shifts)
    on_books = F.coalesce("on_books", F.lit(0)).cast("bigint")
    expected = on_books + F.coalesce(F.col("came") / past_dates, F.lit(0))
    return ahead.join(seen, ["channel", "day"], "left").select(
        "day", "channel", on_books.alias("on_books"), F.greatest(expected, F.lit(0)).cast("double").alias("forecast"))
