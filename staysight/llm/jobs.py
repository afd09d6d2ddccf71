"""The text operators applied to the ``documents`` table of a folder.

Each job reads every row and whole text of ``documents.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm import (exact_dedup, fingerprints, languages, line_dedup, mixing, packing, pieces, secrets, sharding,
                           simhash, token_counts)
from staysight.llm.expressions import words
from staysight.llm.numbering import with_next


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the known kinds, and all spans."""
    known = documents(spark, folder).select("doc_id", "text", secrets.known_secrets(F.col("text")).alias("known"))
    both = known.select("doc_id", "known", F.array_sort(F.concat(
        "known", secrets.outside(secrets.random_strings(F.col("text")), F.col("known")))).alias("spans"))

    def count(kind: str):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return both.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(secrets.span_text(F.col("known")), 256).alias("base_sha256"),
                       secrets.span_text(F.col("spans")).alias("spans"))


def count_document_tokens(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    tokens = token_counts.count_tokens(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return (documents(spark, folder)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the smallest id that it reaches over fingerprints at most two bits apart."""
    found = simhash.near_duplicates(documents(spark, folder), "doc_id", "text", words=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    sized = documents(spark, folder).select("doc_id", "source", words(F.col("text")).alias("size"))
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return mixing.mix(sized, "doc_id", "source", "size").select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    rows = documents(spark, folder).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    network = languages.fit(rows.where(~F.col("held_out")), "doc_id", "text", "lang")
    return rows.select("doc_id", "held_out", languages.identify(F.col("text"), network).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches of every document and of an edit of it, whose second half is the beginning of the next document.

    ``near_edited`` and ``near_next`` estimate what share of word sequences a
    document has in common with its edit and with the next document.
    """
    rows = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.col("next"), F.lit(1), half))
    sketched = (with_next(rows, "doc_id", "text", "next").withColumn("edited", edited)
                .select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        *[fingerprints.sketch(F.col(c)).alias(c) for c in ("text", "edited", "next")]))
    return sketched.select("doc_id", "n_chars", "edited_sha256", fingerprints.to_text(F.col("text")).alias("fingerprint"),
                           fingerprints.to_text(F.col("edited")).alias("edited_fingerprint"),
                           fingerprints.resemblance(F.col("text"), F.col("edited")).alias("near_edited"),
                           fingerprints.resemblance(F.col("text"), F.col("next")).alias("near_next"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document by its id, with its size and checksum."""
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    rows = documents(spark, folder).select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                                           F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(rows, "doc_id", shards, ("text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def mark_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text up to white space."""
    rows = documents(spark, folder).select("doc_id", exact_dedup.squeeze_space(F.col("text")).alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    return exact_dedup.mark_duplicates(rows, "doc_id", "text").select(
        "doc_id", F.col("keep_key").alias("keep_id"), "group_size", "kept", "text_sha256")


def pack_documents(spark: SparkSession, folder: str, capacity: int = 2048) -> DataFrame:
    """Where each piece of every tokenized document lies in sequences of ``capacity`` tokens."""
    pieces = packing.cut_documents(documents(spark, folder), "doc_id", "text", tokenizer_file("byte_bpe_50k.json"),
                                   capacity, end=1)
    return packing.pack_pieces(pieces, "doc_id", capacity)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that occur in an earlier one, and the number of lines and sentences cut."""
    return line_dedup.drop_repeated_lines(documents(spark, folder).select("doc_id", "text"), "doc_id", "text",
                                          "dropped_lines")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")

    # Digests are made where the ids are, which never leave the worker.
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = pieces.codec(model)
        for texts in batches:
            yield pd.DataFrame([(len(ids), sha256(codec.listed(ids).encode()).hexdigest(),
                                 sha256(codec.decode(ids).encode()).hexdigest()) for ids in codec.encode(texts)],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    text = F.coalesce(F.col("text"), F.lit(""))
    return documents(spark, folder).select("doc_id", digests.asNondeterministic()(text).alias("own")).select("doc_id", "own.*")
