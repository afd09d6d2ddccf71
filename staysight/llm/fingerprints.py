"""Bottom-k sketches of documents: small samples of their word shingles.

A sketch is the ascending array of the ``SIZE`` smallest hashes of a text's
shingles.  The sketch of a whole follows from the sketches of its parts, and
two sketches estimate how much their texts share.  All functions are column
expressions over arrays, so sketches are made where the texts are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysight.llm.expressions import WORD, let

#: Hashes in a sketch; estimates of resemblance have a standard error of 1 / (2 * sqrt(SIZE)) at most.
SIZE = 128
#: Words in a shingle.
WORDS = 5


def sketch(text: Column, words: int = WORDS, size: int = SIZE) -> Column:
    """The text's sketch.  Shorter texts are one shingle; null and texts without words give an empty array."""
    hashes = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - (words - 1), F.lit(1)))
        return F.when(F.size(h) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, words)))).otherwise(
            F.array().cast("array<long>"))

    return smallest(let(hashes, shingles), size)


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of both texts' shingles together."""
    return smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both texts, 0 to 1; 1 for two empty sketches."""
    both = merge(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    rank = (F.get(a, F.lit(size - 1)).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / rank)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; 1 for an empty ``a``."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def to_text(a: Column) -> Column:
    """The sketch as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
