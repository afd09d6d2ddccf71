"""Every text job against a plain Python version on small odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staysight.llm import exact_dedup, jobs, line_dedup, secrets

JOBS = [jobs.find_secrets, jobs.count_document_tokens, jobs.link_near_duplicates, jobs.mix_documents,
        jobs.identify_languages, jobs.fingerprint_documents, jobs.shard_documents, jobs.mark_equal_documents,
        jobs.pack_documents, jobs.drop_repeated_lines]


def test_random_keys_of_every_alphabet_are_found(spark):
    # The keys are made up for the test.
    draw, digits, lower = random.Random(5), "0123456789", "abcdefghijklmnopqrstuvwxyz"
    alphabets = {"hex": digits + "abcdef", "HEX": digits + "ABCDEF", "letters": lower, "lower": lower + digits,
                 "base32": lower.upper() + "234567", "mixed": lower + lower.upper(), "all": lower + lower.upper() + digits,
                 "base64": lower + lower.upper() + digits + "+/"}
    keys = [(name, size, "the key " + "".join(draw.choices(of, k=size)) + " is new")
            for name, of in alphabets.items() for size in (20, 32) for _ in range(100)]
    plain = [("plain", 0, x) for x in ("src/main/python/some_module_name/test_values.py", "TransformWithStateExecutor",
                                       "6f1c2d3e-90ab-4cde-8f01-23456789abcd", "AbstractUserAccountRepository")]
    found = (spark.createDataFrame(keys + plain, "name string, size int, text string").repartition(4)
             .select("name", "size", F.size(secrets.random_strings(F.col("text"))).alias("n")).collect())
    hits = Counter((r.name, r.size) for r in found if r.n)
    assert {k: n for k, n in hits.items() if n < 90} == {} and set(hits) == {(a, n) for a in alphabets for n in (20, 32)}


def test_repeated_run_goes_to_its_last_line(spark):
    # Made up for the test: the run's last line alone is too short to begin a passage of its own.
    run = [" ".join(f"{name}{i}" for i in range(n)) for name, n in (("one", 45), ("two", 10), ("three", 20))]
    docs = spark.createDataFrame([(1, "\n".join(["before", *run, "after"])), (2, "\n".join(["above", *run, "below"])),
                                  (3, "\n".join(["other", *run[1:], "end"]))], "id long, body string")
    found = {r.id: (r.body, r.cut) for r in line_dedup.drop_repeated_lines(docs, "id", "body", "cut").collect()}
    assert found[1][1] == 0 and found[2] == ("above\nbelow", 3) and found[3][1] == 0


def test_repeated_passage_within_other_lines_goes(spark):
    # Made up for the test: the same sentences inside longer lines, and with other line feeds between them.
    said = [" ".join(f"{name}{i}" for i in range(20)) + "." for name in ("one", "two", "three")]
    docs = spark.createDataFrame([
        (1, "It begins. " + " ".join(said) + " It ends."), (2, "Before. " + " ".join(said) + " After that.\nLast"),
        (3, "Above. " + "\n".join(said) + "\nBelow"), (4, "Only this. " + " ".join(said)),
        (5, "Changed. " + " ".join(said[:2]) + " Other words.")], "id long, body string")
    found = {r.id: (r.body, r.cut) for r in line_dedup.drop_repeated_lines(docs, "id", "body", "cut").collect()}
    assert found[1][1] == found[5][1] == 0 and found[5][0].startswith("Changed. one0")
    assert found[2] == ("Before. After that.\nLast", 3)
    assert found[3] == ("Above.\nBelow", 3) and found[4] == ("Only this.", 3)


def test_repeated_passages_go_without_python_workers(spark, monkeypatch):
    # Made up for the test: 60 words in four lines, once with tabs and wide gaps around the lines and once within them.
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    run = "concat_ws('{}', transform(sequence(1, 4), i -> concat(repeat(concat('w', i, '{}'), 14), 'end.')))"
    plain, wide, inner = (run.format(*x) for x in ((r"\n", " "), (r" \t\r\n  ", " "), (r"\n", r" \t")))
    docs = spark.range(1, 4).selectExpr("id", f"CASE id WHEN 1 THEN {plain} WHEN 2 THEN concat('a\\n', {wide}) ELSE {inner} END AS body")
    found = {r.id: (r.body, r.cut) for r in line_dedup.drop_repeated_lines(docs, "id", "body", "cut").collect()}
    assert found[1][1] == found[3][1] == 0 and found[2][0].split() == ["a"]


def test_copies_with_changed_words_leave_no_scraps(spark):
    # Made up for the test: texts of 600 different words, each with a copy that differs in one word.
    texts = [[f"w{(i * 600 + k) * 7919 % 100_003}" + "." * (k % 12 == 11) for k in range(600)] for i in range(20)]
    docs = [(2 * i, " ".join(t), "en", "a", 1) for i, t in enumerate(texts)]
    docs += [(2 * i + 1, " ".join([*t[:300], "changed", *t[301:]]), "en", "a", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_repeated_lines(spark, table, ""), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))


def test_columns_with_the_operators_own_names_are_kept(spark):
    names = ["spans", "_id", "row", "id", "words", "epoch", "taken", "part", "_dropped", "runs", "cut", "digest", "at"]
    rows = [(i, " ".join(f"{i}x{k}" for k in range(60)), "en", "a", 1, *[f"own {n}" for n in names]) for i in range(4)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *names])
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        kept = stage(spark, table, "").collect()
        assert {r.doc_id for r in kept} == {0, 1, 2, 3} and all(r[n] == f"own {n}" for r in kept for n in names)
    marked = exact_dedup.mark_duplicates(table.withColumn("keep_key", F.lit("old")), "doc_id", "text").collect()
    assert all(r.keep_key == r.doc_id and r.row == "own row" for r in marked) and len(marked) == 4
