"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the text's word shingles.
To find fingerprints that differ in at most ``distance`` bits, the bits are cut
into ``distance + 2`` blocks: two of the blocks are then equal in any close
pair.  Fingerprints are joined on each choice of two blocks and the remaining
bits compared.  Equal fingerprints are joined as one, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.llm.components import roots
from staysight.session import checkpoint_root

BITS = 64
#: Shingles whose bits are unpacked at once.
CHUNK = 1 << 15


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the text's ``words``-word shingles, as a signed 64-bit number; 0 without words."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    shingles = zip(*[found[i:] for i in range(words)]) if len(found) >= words else [found]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), 42) for s in shingles), dtype=">u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def simhash(text: Column, words: int) -> Column:
    """Fingerprint column: ASCII letters in lower case, words parted by ASCII white space; null counts as empty."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: fingerprint(t, words)).astype("int64")

    return hashed(F.coalesce(text, F.lit("")))


def _blocks(distance: int) -> list[tuple[int, list[int]]]:
    """For each choice of two blocks: the mask of their bits, and the positions of all other bits."""
    edges = [round(i * BITS / (distance + 2)) for i in range(distance + 3)]
    spans = [range(a, b) for a, b in zip(edges, edges[1:])]
    return [(sum(1 << i for s in pair for i in s), [i for i in range(BITS) if not any(i in s for s in pair)])
            for pair in combinations(spans, 2)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def close_pairs(prints: DataFrame, column: str, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct values of ``column`` that join all values within ``distance`` bits.

    Pairs are compared within a block while that takes fewer rows than the
    alternative for crowded blocks: there, each value is listed once for every
    choice of ``distance`` bits to ignore, and equal entries, a handful at
    most, are linked.  Both ways find every close pair, directly or through
    the values between them.
    """
    spark, blocks = prints.sparkSession, _blocks(distance)
    ignored = [[sum(1 << i for i in bits) for bits in combinations(free, distance)] for _, free in blocks]
    crowd = 2 * max(map(len, ignored))
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.col(column).bitwiseAND(F.lit(_signed(mask))).alias("bits"))
                     for i, (mask, _) in enumerate(blocks)])
    keyed = (prints.select(column).distinct().select(F.col(column).alias("a"), F.explode(keys).alias("key"))
             .select("a", "key.*"))
    shared = keyed.groupBy("block", "bits").count().where("count > 1").checkpoint()
    few = keyed.join(shared.where(F.col("count") <= crowd), ["block", "bits"], "left_semi")
    pairs = (few.join(few.withColumnRenamed("a", "b"), ["block", "bits"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    crowded = shared.where(F.col("count") > crowd)
    if crowded.isEmpty():
        return pairs
    masks = spark.createDataFrame([(i, _signed(m)) for i, own in enumerate(ignored) for m in own], "block int, mask long")
    entries = (keyed.join(crowded, ["block", "bits"], "left_semi").join(F.broadcast(masks), "block")
               .groupBy("block", F.col("a").bitwiseOR(F.col("mask")).alias("rest"), "mask")
               .agg(F.min("a").alias("a"), F.collect_set("a").alias("others")).where(F.size("others") > 1))
    return pairs.union(entries.select("a", F.explode("others").alias("b")).where("a < b"))


def near_duplicates(rows: DataFrame, key: str, text: str, words: int = 3, distance: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` and ``component``, the smallest key that is reachable over close fingerprints.

    Every row of the input has one row in the result.  Texts without words
    share fingerprint 0 and are linked like any others.  A null key is never
    the smallest unless the whole component has null keys.
    """
    checkpoint_root(rows.sparkSession)
    prints = rows.select(key, simhash(F.col(text), words).alias("fingerprint")).checkpoint()
    values = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    found = roots(close_pairs(values, "fingerprint", distance), "a", "b")
    rooted = values.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")).checkpoint()
    components = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(rooted.join(components, "root").select("fingerprint", "component"), "fingerprint").select(
        key, "fingerprint", "component")
