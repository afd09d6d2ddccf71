"""Ids and texts against the SentencePiece library."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from staysight.llm import pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=path)


def test_encoding_matches_the_library(path, library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 5000)
    draw, codec = random.Random(3), pieces.PieceCodec(path)
    names = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    texts = ["", " ", "▁", "a▁b", "x" * 3000, " " * 4000 + "word", "aaaa " * 50, "<s> <0x0A> </s>", "\x00 \r\n\t", "漢字かな" * 99]
    texts += ["".join(draw.choices(names, k=draw.randint(1, 9))) for _ in range(8000)]
    texts += ["".join(draw.choices("abcdeé漢🙂 \n.,", k=draw.randint(1, 90))) for _ in range(2000)]
    texts += [" " * draw.randint(0, 70) + draw.choice(["", "the", "\n"]) + " " * draw.randint(0, 70) for _ in range(300)]
    for text, own, ids in zip(texts, codec.encode(texts), library.encode(texts), strict=True):
        assert own.tolist() == ids, text[:99]
        assert codec.decode(own) == library.decode(ids), text[:99]


def test_any_ids_are_decoded_like_the_library_does(path, library):
    draw, codec = random.Random(4), pieces.PieceCodec(path)
    for _ in range(20_000):
        ids = [draw.randrange(draw.choice([3, 259, 300, library.get_piece_size()])) for _ in range(draw.randint(0, 8))]
        assert codec.decode(np.array(ids, int)) == library.decode(ids), ids


def test_columns_with_nulls(spark, path):
    rows = spark.createDataFrame([(1, "two words"), (2, None), (3, "")], "id long, text string")
    found = rows.select("id", pieces.encode(F.col("text"), path).alias("ids")).select(
        "id", F.size("ids").alias("n"), pieces.decode(F.when(F.col("id") < 3, F.col("ids")), path).alias("text"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2, "two words"), (2, 0, ""), (3, 0, None)]
