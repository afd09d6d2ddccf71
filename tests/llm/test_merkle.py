"""Hash trees against a plain loop over runs of nodes, at several widths."""

import hashlib

import pytest
from pyspark.sql import functions as F

from staysight.llm import merkle


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _grow(hashes, arity):
    """Top of a tree and the digests of each leaf's siblings on the way up."""
    level, below = list(hashes), [[i] for i in range(len(hashes))]
    proofs = [""] * len(hashes)
    while len(level) > 1:
        runs = [range(i, min(i + arity, len(level))) for i in range(0, len(level), arity)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    proofs[leaf] += "".join(level[i] for i in run if i != own)
        level, below = [_digest(*[level[i] for i in run]) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return level[0], proofs


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_manifest_matches_a_plain_loop(spark, arity):
    sizes = {None: 1, "": 2, "Z": 7, "a": 26, "é": 9, "漢": 64}
    rows = [(i * 7 % 101 if i else None, name, f"value {name} {i}", "kept") for name, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, part string, value string, root string").repartition(5)
    leaves = table.withColumn("leaf", merkle.leaf_digest(F.col("id"), F.col("part"), F.col("value")))
    found = merkle.manifest(leaves, "id", "part", "leaf", arity).withColumns(
        {"folded": merkle.fold(F.col("leaf"), F.col("proof")), "others": merkle.siblings(F.col("proof"))}).collect()

    def text(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    trees = {}
    for name in sizes:
        own = sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0]))
        hashes = [_digest(text(r[0]), text(r[1]), text(r[2])) for r in own]
        trees[name] = own, hashes, *_grow(hashes, arity)
    root, upper = _grow([trees[name][2] for name in sizes], arity)
    expected = {(r[0], name): (leaf, subroot, root, proof + above) for (name, (own, hashes, subroot, proofs)), above in zip(
        trees.items(), upper) for r, leaf, proof in zip(own, hashes, proofs)}
    assert {(r.id, r.part): (r.leaf, r.subroot, r.root, r.others) for r in found} == expected
    assert len(found) == len(rows) and all(r.folded == root for r in found)


def test_proofs_reveal_changes_and_empty_tables_stay_empty(spark):
    table = spark.range(10).select("id", F.lit("one").alias("part"), merkle.leaf_digest(F.col("id")).alias("leaf"))
    wrong = merkle.fold(merkle.leaf_digest(F.col("id") + 1), F.col("proof"))
    assert merkle.manifest(table, "id", "part", "leaf").where(wrong == F.col("root")).count() == 0
    assert merkle.manifest(table.where("id < 0"), "id", "part", "leaf").count() == 0
