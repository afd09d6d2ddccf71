"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.session import checkpoint_root


def roots(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Every node that is not the smallest of its component, as ``node``, with that smallest node as ``root``.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours its smallest neighbour, then its smaller ones.  Components shrink
    to stars in a number of rounds that grows with the logarithm of their size.
    Each round is checkpointed.  Edges with a null end and loops are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    before, now = None, _signature(links)
    while before != now:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root > least").select(F.col("root").alias("node"), "least")
        links = smaller.union(least).toDF("node", "root").distinct().checkpoint()
        before, now = now, _signature(links)
    return links


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
