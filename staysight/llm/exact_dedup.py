"""Find rows with equal texts by progressive refinement.

Rows are grouped by the length of their text, then by a hash of its beginning,
and only rows that still have company are hashed in full.  A small bitmap tells
where the texts are read which these are, so no text is ever moved: keys and
hashes are all that is shuffled, and groups are counted before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.llm.expressions import unpacked
from staysight.session import checkpoint_root

#: Characters in the second step's hash.  They only sort out rows early; equality is decided on whole texts.
HEAD = 256
#: Bits of the bitmap, in words of 64.  Rows that share a bit by chance are hashed for nothing, with no effect on the result.
BITS = 1 << 23


def squeeze_space(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_duplicates(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Every row without ``text``, with ``keep_key``, ``group_size`` and ``kept``, which replace columns of these names.

    ``keep_key`` is the smallest ``key`` among the rows with the same text, and
    that row is ``kept``; null keys come last.  Null is a text of its own, equal
    to other nulls only.  Rows that repeat the kept one wholly are kept with it.
    """
    checkpoint_root(rows.sparkSession)
    others = [c for c in rows.columns if c != text]
    value = F.col(text)
    length, head = F.coalesce(F.length(value), F.lit(-1)), F.xxhash64(F.substring(value, 1, HEAD))
    heads = rows.groupBy(length.alias("length"), head.alias("head")).agg(F.count("*").alias("n"))
    lengths = heads.groupBy("length").agg(F.sum("n").alias("n")).where("n > 1").select("length")
    shared = heads.where("n > 1").join(lengths, "length", "left_semi")

    bit = F.pmod(F.xxhash64("length", "head"), F.lit(BITS))
    bitmap = shared.select(F.floor(bit / 64).alias("word"), (bit % 64).cast("int").alias("place")).groupBy(
        "word").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits"))
    read = rows.select(F.struct(*others).alias("row"), value.alias("text"), length.alias("length"), head.alias("head"))
    company = F.coalesce(F.expr("shiftright(bits, place) & 1") == 1, F.lit(False))
    known = (read.withColumns({"at": F.floor(bit / 64), "place": (bit % 64).cast("int")})
             .join(F.broadcast(bitmap), F.col("at") == F.col("word"), "left")
             .select("row", "length", company.alias("company"), F.when(company, F.sha2("text", 256)).alias("digest")).checkpoint())

    order = F.struct(F.col("row")[key].isNull().alias("missing"), F.col("row")[key].alias("key"))
    groups = (known.where("company").groupBy("length", "digest").agg(F.min(order).alias("first"), F.count("*").alias("size"))
              .where("size > 1").select(F.col("length").alias("_length"), F.col("digest").alias("_digest"), "first", "size"))
    found = known.join(groups, F.col("company") & (F.col("length") == F.col("_length"))
                       & F.col("digest").eqNullSafe(F.col("_digest")), "left")
    keep = F.when(F.col("size").isNull(), F.col("row")[key]).otherwise(F.col("first.key"))
    return found.select(*unpacked("row", others, {
        "keep_key": keep, "group_size": F.coalesce("size", F.lit(1)).cast("long"), "kept": F.col("row")[key].eqNullSafe(keep)}))
