"""Encode texts to the ids of a SentencePiece BPE model and decode them again, many words at a time.

The symbols of all new words lie in one numpy array.  In each round every word
finds the best-ranked pair among its neighbouring symbols, all places where
that pair stands are merged at once, from the left, and the array is closed up.
Words without a pair that is in the vocabulary are done and leave the array.
Words that were met before are remembered.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What the vocabulary writes for a space.
SPACE = "▁"
#: Words that a worker remembers, and characters of the texts that are split at once.
REMEMBERED, TOGETHER = 1 << 19, 1 << 19
#: Rank of a pair that is not in the vocabulary.
NEVER = np.iinfo("i4").max


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace_each_byte", _each_byte)


class PieceCodec:
    """Encoder and decoder for the model file ``path``, without begin and end ids."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        if any(SPACE in names[i].lstrip(SPACE) for i in plain) or not any(map(model.is_byte, range(size))):
            raise ValueError(f"{path}: pieces must not run over a word's end, and bytes need pieces of their own")
        self.of_byte = np.zeros(256, "i4")
        self.control = np.array([model.is_control(i) for i in range(size)])
        parts = ["" if self.control[i] else name.replace(SPACE, " ") for i, name in enumerate(names)]
        texts = [" ⁇ ".encode() if model.is_unknown(i) else part.encode() for i, part in enumerate(parts)]
        for i in range(size):
            if model.is_byte(i):
                texts[i] = bytes([int(names[i][3:5], 16)])
                self.of_byte[texts[i][0]] = i
        # What each id stands for, end to end; with its length and start.
        self.bytes = np.frombuffer(b"".join(texts), "u1")
        self.long = np.array([len(t) for t in texts], "i4")
        self.start = (np.cumsum(self.long) - self.long).astype("i4")
        self.spaced = np.array([t[:1] == b" " for t in texts]) & np.isin(np.arange(size), plain)
        # Symbols are ids, and for characters without an id, their code points after all ids.
        self.size, ids = size, {names[i]: i for i in plain}
        self.of_char = np.arange(size, size + 0x110000, dtype="i4")
        for name, i in ids.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i
        scores = np.array([model.get_score(i) for i in plain])
        ranks = dict(zip((names[i] for i in plain), np.unique(-scores, return_inverse=True)[1].tolist()))
        pairs, self.early = {}, np.zeros(size, bool)
        for name, i in ids.items():
            for cut in range(1, len(name)):
                a, b = self._symbol(ids, name[:cut]), self._symbol(ids, name[cut:])
                for part in (name[:cut], name[cut:]):
                    # Once such a part is merged, the next merge may be beside it instead of at its next place.
                    if len(part) > 1 and part in ids and ranks[name] <= ranks[part]:
                        self.early[ids[part]] = True
                if a is not None and b is not None:
                    pairs[a * (size + 0x110000) + b] = (ranks[name], i)
        self.pairs = np.array(sorted(pairs), "i8")
        self.ranks, self.merged = (np.array([pairs[k][j] for k in self.pairs.tolist()], "i4") for j in (0, 1))
        # A run of spaces is encoded in full pieces from the left; what they leave over stays with the next word.
        run = max(len(name) for name in ids if not name.strip(SPACE))
        self.words = re.compile(f" {{{run}}}(?= {{{run}}})| +[^ ]*")
        self.digits = [str(i) for i in range(size)]
        self.forget()

    def _symbol(self, ids: dict[str, int], text: str) -> int | None:
        return ids.get(text, int(self.of_char[ord(text)]) if len(text) == 1 else None)

    def forget(self) -> None:
        self.known: dict[str, bytes] = {}

    def _look_up(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair."""
        keys = a.astype("i8") * (self.size + 0x110000) + b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[at] == keys
        return np.where(found, self.ranks[at], NEVER), self.merged[at]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of all words, end to end, and the number of each word's symbols."""
        lengths = np.array([len(w) for w in words])
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words), dtype="i4"), lengths)
        rank, merged = np.full(len(symbols), NEVER, "i4"), np.zeros(len(symbols), "i4")
        fresh, done = np.arange(len(symbols)), []
        while len(symbols):
            # Only pairs with a new symbol are looked up; a word's last symbol has no pair.
            following = np.minimum(fresh + 1, len(symbols) - 1)
            found, merged[fresh] = self._look_up(symbols[fresh], symbols[following])
            rank[fresh] = np.where((fresh == following) | (word[fresh] != word[following]), NEVER, found)

            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            ended = best == NEVER
            if ended.any():
                done.append((word[ended], symbols[ended]))
                symbols, word, rank, merged, best = (x[~ended] for x in (symbols, word, rank, merged, best))
            hits = np.flatnonzero(rank == best)
            # Of places that overlap, every other one from the left is merged.
            place = np.arange(len(hits))
            opens = np.diff(hits, prepend=-2) != 1
            taken = (place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0
            early = self.early[merged[hits]]
            if early.any():
                careful = np.zeros(len(words), bool)
                careful[word[hits[early]]] = True
                taken &= ~careful[word[hits]] | (np.diff(word[hits], prepend=-1) != 0)
            hits = hits[taken]
            symbols[hits] = merged[hits]
            stays = np.ones(len(symbols), bool)
            stays[hits + 1] = False
            symbols, word, rank, merged = (x[stays] for x in (symbols, word, rank, merged))
            now = hits - np.arange(len(hits))
            changed = np.zeros(len(symbols), bool)
            changed[now] = changed[np.maximum(now - 1, 0)] = True
            fresh = np.flatnonzero(changed)
        at, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(at, kind="stable")], np.bincount(at, minlength=len(words))

    def learn(self, words: list[str]) -> None:
        """Encode words and remember their ids."""
        symbols, counts = self.merge([w.replace(" ", SPACE) for w in words])
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):  # characters without an id are written as their bytes
            spelled = [self.of_byte[list(chr(s).encode())] for s in (symbols[unknown] - self.size).tolist()]
            more = np.ones(len(symbols), "i8")
            more[unknown] = [len(s) for s in spelled]
            counts = np.add.reduceat(more, np.cumsum(counts) - counts)
            symbols = np.repeat(symbols, more)
            symbols[symbols >= self.size] = np.concatenate(spelled)
        data, ends = symbols.astype("i4").tobytes(), (4 * np.cumsum(counts)).tolist()
        self.known.update(zip(words, map(data.__getitem__, map(slice, [0, *ends[:-1]], ends))))

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text; the empty text has none."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            held.append(self.words.findall(" " + text.replace(SPACE, " ")) if text else [])
            size += len(text)
            if size >= TOGETHER:
                yield from self._ids(held)
                held, size = [], 0
        yield from self._ids(held)

    def _ids(self, held: list[list[str]]) -> Iterator[np.ndarray]:
        found = [list(map(self.known.get, words)) for words in held]
        new = {w for words, own in zip(held, found) if None in own for w, ids in zip(words, own) if ids is None}
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.forget()
            self.learn(sorted(new))
        for words, own in zip(held, found):
            if None in own:
                own = [self.known[w] if ids is None else ids for w, ids in zip(words, own)]
            yield np.frombuffer(b"".join(own), "i4")

    def listed(self, ids: np.ndarray) -> str:
        """The ids in decimal, joined by commas."""
        return ",".join(map(self.digits.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """Text of any ids; bytes that form no character become U+FFFD each."""
        controls = np.flatnonzero(self.control[ids])
        # They part the bytes of a character.
        text = "".join(map(self._read, np.split(ids, controls))) if len(controls) else self._read(ids)
        first = ids[~self.control[ids]][:1] if len(controls) else ids[:1]
        return text[1:] if len(first) and self.spaced[first[0]] else text  # encoding puts a space in front

    def _read(self, ids: np.ndarray) -> str:
        long = self.long[ids]
        ends = np.cumsum(long)
        at = np.arange(ends[-1] if len(ids) else 0) + np.repeat(self.start[ids] - ends + long, long)
        return self.bytes[at].tobytes().decode("utf-8", "replace_each_byte")


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode(text: Column, path: str) -> Column:
    """Ids of ``text`` under the model at ``path``, a file that every worker has.  Null is encoded as the empty text."""
    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(codec(path).encode(texts)), dtype=object)

    # Spark must not encode once for each use of the ids.
    return encoded.asNondeterministic()(F.coalesce(text, F.lit("")))


def decode(ids: Column, path: str) -> Column:
    """Text of ``ids``; null stays null."""
    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in batches:
            yield pd.Series([None if own is None else codec(path).decode(own) for own in some], dtype=object)

    return decoded(ids)
