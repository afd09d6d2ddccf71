"""Hash trees over datasets: one root for all rows, and a short proof that ties each row to it.

The rows of every group are the leaves of a tree, in the order of their key.
The tops of these trees, in the order of the groups, are the leaves of one more
tree, whose top is the root.  Whoever holds the root can check any row with its
proof alone.

All trees grow together, one level at a time.  A level is a table of nodes that
is joined with itself: a node's place in its level gives the places of its
siblings, by XOR in a binary tree and by the offsets of the other slots in a
wider one.  The node in slot zero of each run then gives the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.llm.expressions import unpacked
from staysight.llm.numbering import number_rows
from staysight.session import run_folder

#: Levels with so few nodes are kept in one file.
FEW = 1 << 13
#: Levels that proofs descend in one job; planning takes longer with each.
FLIGHT = 3
#: A proof: on each level, the joined digests of the siblings before and after the node.
PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda own, level: digest(level["before"], own, level["after"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf up."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _written(nodes: DataFrame) -> DataFrame:
    """The nodes, read back from a table of their own.

    A checkpoint would keep what the optimizer has inferred about its plan,
    and over many levels of joins that grows until planning never ends.
    """
    path = run_folder(nodes.sparkSession, "tree-level")
    nodes.write.parquet(path)
    return nodes.sparkSession.read.schema(nodes.schema).parquet(path)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``before`` and ``after``, the joined digests of each node's siblings on either side."""
    at, slot = F.col("at"), F.col("at") % arity
    found = nodes
    for step in range(1, arity):
        # The sibling itself computes whose sibling it is, ``step`` slots before it in the run.
        of = at.bitwiseXOR(F.lit(1)) if arity == 2 else at - slot + F.pmod(slot - step, F.lit(arity))
        other = nodes.select(F.col("tree").alias("_tree"), of.alias("_at"), F.col("hash").alias(f"s{step}"))
        found = found.join(other.hint("merge"), F.col("tree").eqNullSafe(F.col("_tree")) & (at == F.col("_at")), "left").drop("_tree", "_at")
    sides = [(F.col(f"s{step}"), slot + step < arity) for step in range(1, arity)]
    return found.select(*nodes.columns, F.concat_ws("", *[F.when(~later, s) for s, later in sides]).alias("before"),
                        F.concat_ws("", *[F.when(later, s) for s, later in sides]).alias("after"))


def _is_top() -> Column:
    """The only node of its level: it is the tree's top and has no parent."""
    return (F.col("at") == 0) & (F.col("after") == "")


def _climb(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels from the leaves up, and the tops; trees that end early keep their top on the higher levels."""
    widest, trees, count = nodes.agg(F.max("at"), F.count_if(F.col("at") == 0), F.count("*")).first()
    widest, levels = (widest or 0) + 1, []
    while not levels or widest > 1:
        levels.append(_written(_with_siblings(nodes, arity)))
        nodes = levels[-1].where(F.col("at") % arity == 0).select(
            "tree", F.floor(F.col("at") / arity).alias("at"),
            F.when(_is_top(), F.col("hash")).otherwise(digest(F.col("hash"), F.col("after"))).alias("hash"))
        widest, count = -(-widest // arity), count // arity + trees
        if count <= FEW:
            nodes = nodes.coalesce(1)
    return levels, nodes


def _under(nodes: DataFrame, above: DataFrame, reach: int, added: list[Column]) -> DataFrame:
    """``nodes`` with columns of their ancestors in ``above``, whose places are ``reach`` times closer together."""
    above = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("proof").alias("_proof"),
                         *[c for c in above.columns if c == "top"])
    return nodes.join(above.hint("merge"), F.col("tree").eqNullSafe(F.col("_tree")) & (F.floor(F.col("at") / reach) == F.col("_at"))).select(
        *[c for c in nodes.columns if c not in ("before", "after", "proof")], *added)


def _descend(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The leaves with ``top`` and ``proof``: their tree's ones, with the siblings on the way added in front.

    Proofs grow from the top in flights of a few levels.  Within a flight, nodes
    carry their siblings of that flight alone; what lies above it is joined once.
    """
    step = F.when(_is_top(), F.array().cast(PROOF)).otherwise(F.array(F.struct("before", "after")))
    for low in reversed(range(0, len(levels), FLIGHT)):
        *lower, highest = levels[low:low + FLIGHT]
        nodes = highest.withColumn("proof", step).drop("before", "after")
        for level in reversed(lower):
            nodes = _under(level, nodes, arity, [F.concat(step, "_proof").alias("proof")])
        tops = _under(nodes, tops, arity ** (len(lower) + 1), [F.col("top"), F.concat("proof", "_proof").alias("proof")])
        if low:
            tops = _written(tops)
    return tops


def manifest(rows: DataFrame, key: str, group: str, leaf: str, arity: int = 2) -> DataFrame:
    """The rows with ``subroot``, the top of their group's tree, ``root`` and ``proof``, which replace columns of these names.

    ``leaf`` holds each row's digest, see :func:`leaf_digest`; pass keys and
    digests, not texts.  Groups are ordered by their bytes, null first, and so
    are null keys; rows that share a key are ordered by digest.  A run of
    ``arity`` nodes, the last one shorter, gives one parent, until one node is
    left.  A lone row is its own subroot.  An empty table has no root and stays
    empty.
    """
    if arity < 2:
        raise ValueError("arity must be at least 2")
    packed = rows.select(F.struct("*").alias("row"), F.col(group).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("hash"))
    levels, tops = _climb(number_rows(packed, ["tree"], ["key", "hash"], "at").drop("key"), arity)
    branches = number_rows(tops.select("tree", "hash"), [], ["tree"], "at").select(
        F.lit(0).alias("tree"), "at", "hash", F.struct(F.col("tree").alias("of"), F.col("hash").alias("subroot")).alias("row"))
    upper, root = _climb(branches, arity)
    known = _descend(upper, root.select("tree", "at", F.col("hash").alias("top"), F.array().cast(PROOF).alias("proof")), arity)
    known = known.select(F.col("row.of").alias("tree"), F.lit(0).cast("long").alias("at"),
                         F.struct("row.subroot", F.col("top").alias("root")).alias("top"), "proof")
    return _descend(levels, _written(known), arity).select(*unpacked("row", rows.columns, {
        "subroot": F.col("top.subroot"), "root": F.col("top.root"), "proof": F.col("proof")}))
