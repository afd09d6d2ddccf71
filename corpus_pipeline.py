"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result below ``spark.checkpoint.dir`` before the next one starts,
so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm import languages, line_dedup, mixing, packing, simhash
from staysight.llm.expressions import WORD_END, let, words
from staysight.llm.jobs import tokenizer_file
from staysight.session import run_folder

#: Tokens in a training sequence, and the id that ends a document.
SEQUENCE, END = 2048, 1
#: Least score of a kept text.  Texts in a known language score far above it, even with much foreign matter in them.
SURE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the labelled languages; ``lang`` becomes the language that was found.

    Texts without letters and texts of no clear language go.  If no row has a
    label, there is nothing to learn from and all documents with letters stay.
    """
    network = languages.fit(docs, "doc_id", "text", "lang")
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", languages.identify(F.col("text"), network))
    return found.where((F.col("_found.lang") != languages.UNKNOWN) & (F.col("_found.score") >= SURE)).select(
        *[F.col("_found.lang").alias(c) if c == "lang" else c for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has.

    What a copy with a few other words leaves over is no document: texts that
    lost a passage and have less than the words of one left go as well.
    """
    keyed = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "doc_id", "text")
    cut = line_dedup.drop_repeated_lines(keyed, "doc_id", "text", "dropped")
    kept = cut.where((F.col("dropped") == 0) | (words(F.col("text")) >= line_dedup.WORDS))
    return _measured(kept.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    keyed = docs.select(F.struct("*").alias("row"), _identity().alias("id"))
    linked = simhash.near_duplicates(keyed.select("id", "row.text"), "id", "text", words=3, distance=2)
    first = linked.where(F.col("id") == F.col("component")).select("id").distinct()
    return keyed.dropDuplicates(["id"]).join(first, "id", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of a mix of the sources; a source that is used twice has its documents twice.

    Of a source whose weight is too small for all its words, documents can
    appear in part.
    """
    keyed = docs.select(F.struct("*").alias("row"), _identity().alias("id"))
    sized = keyed.select("id", F.col("row.source").alias("source"), words(F.col("row.text")).alias("words"))
    taken = (mixing.mix(sized, "id", "source", "words")
             .select("id", "words", F.explode(F.array_distinct(F.transform("spans", lambda s: s["epoch"]))).alias("epoch"), "spans")
             .withColumn("spans", F.filter("spans", lambda s: s["epoch"] == F.col("epoch")))
             .withColumn("taken", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])))
    parts = let(F.split(F.ltrim("row.text"), WORD_END), lambda w: F.array_join(F.flatten(F.transform(
        "spans", lambda s: F.slice(w, s["first"].cast("int") + 1, (s["last"] - s["first"]).cast("int")))), ""))
    mixed = keyed.dropDuplicates(["id"]).join(taken, "id")
    text = F.when(F.col("taken") == F.col("words"), F.col("row.text")).otherwise(parts)
    return _measured(mixed.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the tokenized documents, with their ids and their place in the training sequences."""
    pieces = packing.cut_documents(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), SEQUENCE, END, keep_ids=True)
    return packing.pack_pieces(pieces, "doc_id", SEQUENCE)


def _identity():
    """Tells all documents apart but exact repeats; ordered by id, null last."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"),
                    F.xxhash64("text", "source").alias("hash"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
