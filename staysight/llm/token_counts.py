"""Count the tokens of texts under a SentencePiece BPE vocabulary.

No piece of such a vocabulary runs from a word into the next space, so a text
falls into words that are encoded apart.  Most of them are single pieces.
Which vocabulary strings are encoded as one token is proved once per worker by
encoding each of them alone; a word among these counts as one token without
being encoded, and only the others go through the library's merges, together
in one call for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What SentencePiece writes for a space; in a text it is the same as one.
SPACE = "▁"


class PieceCounter:
    """Token counts of texts under the model file ``path``, without begin or end tokens."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{path}: a piece runs over a word's end, so words cannot be counted apart")
        words = [p[1:] for p in pieces if p[:1] == SPACE and p[1:2] not in ("", SPACE)]
        self.single = frozenset(w for w, ids in zip(words, self.model.encode(words, num_threads=1)) if len(ids) == 1)
        self.first = min(self.single, default=None)
        if self.first is None:
            raise ValueError(f"{path}: no word is a single token")

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:  # a run of spaces belongs to the word after it
            rest = [w for before, w in zip([self.first, *words], words) if not w or not before or w not in self.single]
        else:
            rest = [w for w in words if w not in self.single]
        # The known word in front keeps a single empty string apart from no string.
        return len(words) - len(rest) + self._merged(rest)

    def _merged(self, rest: list[str]) -> int:
        return len(self.model.encode(" ".join([self.first, *rest]), num_threads=1)) - 1 if rest else 0


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(text: Column, path: str) -> Column:
    """Tokens of ``text`` under the SentencePiece model at ``path``, a file that every worker has.  Null has none."""
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(path)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return counted(F.coalesce(text, F.lit("")))
