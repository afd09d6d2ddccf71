"""Mix the sources of a corpus to target weights.

The words of each source are laid end to end and cut into blocks of fixed
length.  The mix is a list of slots: each source gets as many as its target
needs, and every slot draws its output shard, so the counts of the sources per
shard are multinomial.  A source's slots run through its blocks in a
pseudorandom order, a new one each time all blocks are used, and slots and
blocks are joined by index.  Everything is a function of the rows and the seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.llm.numbering import running_total

#: Words in a block.
BLOCK = 1024
#: Rounds of the permutation; six for each binary digit of a count are enough, so this suits 2 ** 10 blocks well
#: and is still a permutation for any number.
ROUNDS = 60
#: Slots that one row of the slot table unfolds into.
UNFOLD = 1 << 11


def targets(sources: DataFrame, source: str, size: str, share: float, most: float,
            weights: Sequence[float]) -> DataFrame:
    """Add ``target`` to a table with one row per source.

    The targets add up to ``share`` times all sizes, in proportion to the
    weights, which repeat over the sources in order, null last.  None exceeds
    ``most`` times its source's size; the excess goes to the others.
    """
    every = Window.orderBy(F.col(source).asc_nulls_last())
    turn = (F.row_number().over(every) - 1) % len(weights)
    weighed = sources.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "_cap", F.col(size) * float(most))
    # Filled like vessels of width weight: those that are full at the lowest level come first.
    fill = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col(source))
    total, whole = F.sum(size).over(Window.partitionBy()) * float(share), (Window.unboundedPreceding, -1)
    level = (total - F.coalesce(F.sum("_cap").over(fill.rowsBetween(*whole)), F.lit(0.0))) / F.sum("_weight").over(
        fill.rowsBetween(0, Window.unboundedFollowing))
    return (weighed.withColumn("_level", level)
            .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(Window.partitionBy())))
            .drop("_weight", "_cap", "_level"))


def shuffled(index: Column, count: Column, seed: Column, back: bool = False) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0 to ``count - 1``; ``back`` gives the inverse.

    Each round pairs all places and swaps a pair or not by a hash that both
    partners share, which undoes itself.
    """
    def swap(at: Column, round_: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_), count) - at, count)
        swaps = F.xxhash64(seed, round_, F.greatest(at, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(swaps, partner).otherwise(at)

    rounds = F.sequence(F.lit(ROUNDS), F.lit(1)) if back else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap)


def _slots(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Slots of each source ``of``: block ``index``, the words to ``take`` from its start, ``epoch`` and ``shard``."""
    total, quota, blocks, at = F.col("source_size"), F.round("target").cast("long"), F.col("blocks"), F.col("at")

    def key(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.col("source"), epoch)

    # In the last, partial run through the blocks the short last block has a known place.
    planned = (sources.where(total > 0).withColumn("blocks", F.ceil(total / BLOCK))
               .withColumn("full", F.floor(quota / total)).withColumn("rest", quota % total)
               .withColumn("short", total - (blocks - 1) * BLOCK)
               .withColumn("short_at", shuffled(blocks - 1, blocks, key(F.col("full"))))
               .withColumn("slots", F.col("full") * blocks + F.least(blocks, F.ceil(F.col("rest") / BLOCK) + 1)))
    chunk = F.col("chunk") * UNFOLD
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = (planned.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor(F.col("slots") / UNFOLD))))
             .repartition(tasks, "source", "chunk")
             .withColumn("slot", F.explode(F.sequence(chunk, chunk + UNFOLD - 1))).where("slot < slots")
             .withColumn("epoch", F.floor(F.col("slot") / blocks)).withColumn("at", F.col("slot") % blocks))
    passed = at * BLOCK - F.when(at > F.col("short_at"), BLOCK - F.col("short")).otherwise(0)
    return slots.select(
        F.col("source").alias("of"), "epoch", shuffled(at, blocks, key(F.col("epoch")), back=True).alias("index"),
        F.when(F.col("epoch") < F.col("full"), BLOCK).otherwise(F.col("rest") - passed).alias("take"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "source", "slot"), F.lit(shards)).cast("int").alias("shard"),
    ).where("take > 0")


def mix(rows: DataFrame, key: str, source: str, size: str, share: float = 1.5, most: float = 2.0,
        weights: Sequence[float] = (5, 2, 1), shards: int = 64, seed: int = 0) -> DataFrame:
    """What the mix takes of every row: ``spans``, an array of (epoch, first, last, shard), last exclusive.

    ``rows`` has the columns ``key``, ``source`` and ``size``, the row's words;
    ``source_size`` and ``target`` of its source are added.  A source's spans add
    up to its target, rounded to a word, and no word is taken twice in one
    epoch.  Rows without words take part with no spans; repeated rows count as
    often as they appear.  Null is a source of its own.
    """
    named = rows.select(F.col(key).alias("key"), F.col(source).alias("source"),
                        F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    placed = running_total(named, "source", ["key", "size"], "size", "start", "_row").checkpoint()
    sources = targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), "source", "source_size", share,
                      most, weights).checkpoint()
    end, block = F.col("start") + F.col("size"), F.col("block") * BLOCK
    pieces = (placed.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((end - 1) / BLOCK))))
              .select("_row", "source", "block", "start", F.greatest("start", block).alias("from"),
                      F.least(end, block + BLOCK).alias("to")))
    span = F.struct("epoch", (F.col("from") - F.col("start")).alias("first"), (F.col("to") - F.col("start")).alias("last"),
                    "shard")
    # A few sources unfold into as many slots as the mix has blocks, which Spark's estimates don't see.
    taken = (pieces.join(_slots(sources, shards, seed).hint("merge"),
                         F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("index")))
             .withColumn("to", F.least("to", block + F.col("take"))).where(F.col("from") < F.col("to"))
             .groupBy("_row").agg(F.array_sort(F.collect_list(span)).alias("spans")))
    none = F.array().cast(taken.schema["spans"].dataType)
    goals = sources.select(F.col("source").alias("of"), "source_size", "target")
    return (placed.join(taken, "_row", "left").join(goals, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("key").alias(key), F.col("source").alias(source), F.col("size").alias(size), "source_size",
                    "target", F.coalesce("spans", none).alias("spans")))
