"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: characters between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Where a word with the white space after it ends.
WORD_END = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once even where ``body`` uses it within lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Number of words, a long; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unpacked(row: str, columns: Sequence[str], added: Mapping[str, Column]) -> list[Column]:
    """The fields ``columns`` of the struct column ``row``, then ``added``, which replaces fields of the same name.

    Operators keep their input's rows in one struct while they work, so that
    no name in it can clash with their own columns.
    """
    names = {name.lower() for name in added}
    return [F.col(row)[c].alias(c) for c in columns if c.lower() not in names] + [
        value.alias(name) for name, value in added.items()]
