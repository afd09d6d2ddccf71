"""Row numbers, running totals and next rows over tables of any size.

Rows are range-partitioned on their order, numbered inside each partition and
shifted by the totals of the partitions before it.  No task ever sees more
than one range, and only one row per range and group is summed in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.llm.expressions import unpacked
from staysight.session import checkpoint_root

#: Distinct keys that are sorted together to find next rows.
STRETCH = 1024


def _placed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows in order as ``row``, each with a unique ascending ``id`` and its range ``part``, written so that they never change."""
    checkpoint_root(rows.sparkSession)
    fields = [F.col("row")[k] for k in keys]
    return (rows.select(F.struct("*").alias("row")).repartitionByRange(*fields).sortWithinPartitions(*fields)
            .withColumn("id", F.monotonically_increasing_id()).checkpoint()
            .withColumn("part", F.shiftright("id", 33)))


def _named(groups: Sequence[str]) -> list[Column]:
    return [F.col("row")[g].alias(f"g{i}") for i, g in enumerate(groups)]


def _same(groups: Sequence[str]) -> Column:
    """Condition that a row belongs to a range and group of the table of ranges."""
    same = F.col("part") == F.col("p")
    for i, g in enumerate(groups):
        same = same & F.col("row")[g].eqNullSafe(F.col(f"g{i}"))
    return same


def number_rows(rows: DataFrame, groups: Sequence[str], order: Sequence[str], position: str) -> DataFrame:
    """Add ``position``: 0, 1, 2, ... within each group, by ``order`` ascending, nulls first.

    Null is a group of its own.  Rows that tie in ``order`` get different
    positions in no particular sequence.  Pass narrow rows: they are written
    to the checkpoint folder once, so that a lost executor cannot renumber them.
    """
    placed, names = _placed(rows, [*groups, *order]), [f"g{i}" for i in range(len(groups))]
    parts = placed.groupBy(F.col("part").alias("p"), *_named(groups)).agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy(*names).orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("p", *names, (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(parts, _same(groups)).select(
        *unpacked("row", rows.columns, {position: F.col("id") + F.col("shift")}))


def running_total(rows: DataFrame, group: str, order: Sequence[str], size: str, before: str, row: str) -> DataFrame:
    """Add ``before``, the sum of ``size`` over the earlier rows of the group, and ``row``, a unique number.

    The rules of :func:`number_rows` hold for nulls, ties and the width of rows.
    """
    placed, measure = _placed(rows, [group, *order]), F.col("row")[size]
    own = Window.partitionBy("part", F.col("row")[group]).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("g0").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy(F.col("part").alias("p"), *_named([group])).agg(F.sum(measure).alias("total"))
             .select("p", "g0", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift")))
    return (placed.withColumn("within", F.coalesce(F.sum(measure).over(own), F.lit(0))).join(parts, _same([group]))
            .select(*unpacked("row", rows.columns, {row: F.col("id"), before: F.col("within") + F.col("shift")})))


def with_next(rows: DataFrame, key: str, value: str, following: str) -> DataFrame:
    """Add ``following``, the ``value`` of the next row by ``key``; the first row follows the last.

    Null keys come first, and rows that share a key follow each other by a hash
    of ``value``.  Distinct keys are numbered and sorted in short stretches,
    each of which also gets the first key of the stretch after it.
    """
    numbered = number_rows(rows.select(F.col(key).alias("_key")).distinct(), [], ["_key"], "_at")
    last = F.lit(max(numbered.count() - 1, 0)).cast("long")
    stretch, opens = F.floor(F.col("_at") / STRETCH), F.col("_at") % STRETCH == 0
    own = F.struct(stretch.alias("stretch"), F.col("_at").alias("at"), F.lit(False).alias("ahead"))
    ahead = F.struct(F.when(F.col("_at") == 0, F.floor(last / STRETCH)).otherwise(stretch - 1).alias("stretch"),
                     F.when(F.col("_at") == 0, last + 1).otherwise(F.col("_at")).alias("at"), F.lit(True).alias("ahead"))
    dealt = (rows.join(numbered, F.col(key).eqNullSafe(F.col("_key")))
             .withColumn("_place", F.explode(F.when(opens, F.array(own, ahead)).otherwise(F.array(own)))))
    order = Window.partitionBy("_place.stretch").orderBy("_place.at", F.xxhash64(value))
    return (dealt.withColumn(following, F.lead(value).over(order)).where(~F.col("_place.ahead"))
            .select(*rows.columns, following))
