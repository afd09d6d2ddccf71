"""Pack tokenized documents into training sequences of fixed length.

A document longer than a sequence is first cut into full ones.  What remains
is packed best-fit decreasing: pieces are taken from the longest to the
shortest, and each goes to the open sequence with the least room that still
holds it.  A segment tree over the amounts of room finds that sequence.

Pieces are dealt out evenly over tasks and each task packs its own share; with
thousands of pieces in a share the padding is as low as in one large packing.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Ids that a worker hands on at once.
HANDED = 1 << 20
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Token ids of texts under a byte-level BPE ``tokenizer.json``.

    The file's own library and tiktoken give the same ids; the latter is several
    times faster but refuses texts with millions of spaces in a row, which the
    former then encodes.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.slow = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        # Printable bytes stand for themselves in the file, the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in piece): i for piece, i in described["model"]["vocab"].items()
                 if piece not in special}
        self.fast = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.slow.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


class OpenSequences:
    """Open sequences by the room they have left, with the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.filled[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of ``need`` or more, and its room."""
        node = self.leaves + need
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece; ``lengths`` descend and none exceeds ``capacity``."""
    open_, made, sequences, offsets = OpenSequences(capacity), 0, [], []
    for length in lengths:
        found = open_.take(length)
        if found is None:
            found, made = (made, capacity), made + 1
        sequence, room = found
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            open_.put(sequence, room - length)
    return sequences, offsets


def cut_documents(rows: DataFrame, key: str, text: str, tokenizer: str, capacity: int, end: int,
                  keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``capacity`` ids.

    ``end`` is appended to every document, so an empty or null text is one
    piece of one id.  Columns: ``key``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens`` and, with ``keep_ids``, the ``ids``.
    """
    fields = [rows.schema[key], *[T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens")]]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, out, held = _encoder(tokenizer), [], 0
        for batch in batches:
            for name, value in zip(batch[key].astype(object), batch[text]):
                ids = np.array([*encoder.encode(value or ""), end], dtype="<u4")
                for start in range(0, len(ids), capacity):
                    part = ids[start:start + capacity]
                    piece = (name, start, len(part), zlib.crc32(part.tobytes()), len(ids))
                    out.append((*piece, part.astype("i4")) if keep_ids else piece)
                held += len(ids)
                if held >= HANDED:
                    yield table(out, batch[key].dtype)
                    out, held = [], 0
            yield table(out, batch[key].dtype)
            out, held = [], 0

    def table(pieces: list[tuple], kind: np.dtype) -> pd.DataFrame:
        result = pd.DataFrame(pieces, columns=[f.name for f in fields])
        result[key] = result[key].astype(kind)
        return result

    return rows.select(key, F.coalesce(text, F.lit("")).alias(text)).mapInPandas(cut, T.StructType(fields))


def pack_pieces(pieces: DataFrame, key: str, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``start`` and a ``length`` of at most ``capacity``."""
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share = [b for b in batches if len(b)]
        if share:
            rows = pd.concat(share, ignore_index=True).sort_values(
                ["length", key, "start", "ids_crc32"], ascending=[False, True, True, True], kind="stable")
            sequences, offsets = best_fit(rows["length"].tolist(), capacity)
            own = TaskContext.get().partitionId() << 32
            rows = rows.assign(sequence_id=np.array(sequences, dtype="int64") + own, offset=np.array(offsets, dtype="int64"))
            at_once = max(1, HANDED // capacity)
            for at in range(0, len(rows), at_once):
                yield rows.iloc[at:at + at_once]

    return pieces.repartition(F.xxhash64(key, "start", "ids_crc32")).mapInPandas(pack, schema)
