"""Assign rows to output shards by jump consistent hashing.

The shard follows from a stable key and the number of shards alone: a key
starts in shard 0 and jumps ahead with falling probability as shards are
appended; its shard is the last landing place below their number.  So there is
no ring table to store, shares are even, and one more shard takes
1/(shards + 1) of the rows while no other row moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.llm.numbering import number_rows

#: A key makes ln(shards) jumps on average; more than this many have a chance below 1e-40 for any int.
JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key``, 0 to ``shards - 1``.  Null is a key like any other."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(s: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, s["next"]), 33) + 1) / F.lit(float(1 << 31))
        ahead = F.floor((s["next"] + 1) / draw)
        return F.when(s["next"] < shards, F.struct(s["next"].alias("at"), ahead.alias("next"))).otherwise(s)

    steps = F.array_repeat(F.lit(0), min(shards, JUMPS))
    return F.aggregate(steps, start, jump, lambda s: s["at"].cast("int"))


def shard_rows(rows: DataFrame, key: str, shards: int, tie: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shard``, the gapless ``slot`` in it by key, and ``grown_shard``, the shard if there were one more.

    Equal keys share a shard; ``tie`` names columns that order them there.  Rows
    equal in all of these are interchangeable.  An empty table stays empty.
    """
    placed = rows.withColumns({"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)})
    return number_rows(placed.checkpoint(), ["shard"], [key, *tie], "slot")
