"""Receipts far outside the usual range of their month."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.dates import as_date


def _band(amount: Column) -> Column:
    """Number of a band of similar amounts; it never falls as the amount rises, and there are a few thousand at most."""
    size = amount.cast("double")
    return (F.signum(size) * F.floor(F.log1p(F.abs(size)) * 100)).cast("int")


def _month_quartiles(amounts: DataFrame) -> DataFrame:
    """Four times the exact quartiles of ``amount`` by ``month``: ``low`` and ``high``, decimals.

    Amounts are counted by band, and only the bands that hold a quartile are
    sorted, so no task sorts the amounts of a whole month.
    """
    counts = amounts.groupBy("month", "band", "amount").agg(F.count("*").alias("n"))
    month, band = Window.partitionBy("month"), Window.partitionBy("month", "band")
    bands = (counts.groupBy("month", "band").agg(F.sum("n").alias("held"))
             .withColumn("past", F.sum("held").over(month.orderBy("band"))).withColumn("last", F.sum("held").over(month) - 1))
    # A quartile lies between two ranks; in quarters of a step behind the first of them.
    ranks = F.inline(F.array(*[F.struct(F.lit(name).alias("quartile"), F.expr(f"last * {k} div 4 + {step}").alias("rank"),
                                        (F.expr(f"last * {k} % 4") if step else 4 - F.expr(f"last * {k} % 4")).alias("share"))
                               for name, k in (("low", 1), ("high", 3)) for step in (0, 1)]))
    sought = bands.select("month", "band", "past", "held", ranks).where("rank < past and rank >= past - held").select(
        "month", "band", (F.col("past") - F.col("held")).alias("below"), "quartile", "rank", "share")
    within = counts.join(sought.select("month", "band").distinct(), ["month", "band"], "left_semi").withColumn(
        "upto", F.sum("n").over(band.orderBy("amount")))
    found = sought.join(within, ["month", "band"]).where("rank < below + upto and rank >= below + upto - n")
    part = (F.col("amount") * F.col("share").cast("decimal(1,0)")).cast("decimal(24,2)")
    return found.groupBy("month").agg(*[F.sum(F.when(F.col("quartile") == q, part)).cast("decimal(24,2)").alias(q)
                                        for q in ("low", "high")])


def receipt_outliers(tables, k: float = 10) -> DataFrame:
    """Receipts more than ``k`` times the middle half's spread below or above it, within their calendar month.

    Quartiles are exact, interpolated between neighbouring amounts.  Bounds are
    compared as decimals, so an amount exactly on one is never listed.
    """
    receipts = tables.receipt.where("receipt_date is not null and receipt_total_amount is not null").select(
        "receipt_id", F.trunc(as_date("receipt_date"), "month").alias("month"), "receipt_total_amount")
    amounts = receipts.select("month", F.col("receipt_total_amount").alias("amount")).withColumn("band", _band(F.col("amount")))
    reach = (F.col("high") - F.col("low")) * F.lit(Decimal(str(k)))
    amount = F.col("receipt_total_amount") * F.lit(Decimal(4))
    # One row a calendar month, however many receipts there are.
    return (receipts.join(F.broadcast(_month_quartiles(amounts)), "month")
            .where((amount < F.col("low") - reach) | (amount > F.col("high") + reach))
            .select("receipt_id", "month", "receipt_total_amount", (F.col("low").cast("double") / 4).alias("q1"),
                    (F.col("high").cast("double") / 4).alias("q3")))
