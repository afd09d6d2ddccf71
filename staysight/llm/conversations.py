"""Repair the structure of conversations with as few edits as possible.

A sound conversation may open with a system message and then has pairs of a
user's and an assistant's message, or it is empty.  Rows can be kept, given
another role or deleted, and empty messages can be inserted.

The cheapest repair is found by weighted interval parsing.  The grammar is in
Chomsky normal form: its symbols ``(a, b)`` stand for rows that lead from state
``a`` of a conversation to state ``b``, a symbol becomes either two others,
``(a, b) -> (a, c) (c, b)``, or one edited row with insertions around it.  Each
span of rows has one cell per symbol with the least cost and its edits.  Spans
are joined from the bottom up, each round twice as long; as a span's cells are
the same wherever it is split, one split is enough.  Long conversations are
parsed in parts of bounded length, whose cells are joined in the same way.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.llm.expressions import WORD
from staysight.llm.numbering import number_rows

#: Rows, and later parts, of a conversation that are parsed in one go.
PART = 512
#: States of a conversation: nothing yet, after a system, a user's and an assistant's message; and where it may end.
STATES, ENDS = "-sua", "-a"
#: The state after a message with the role's initial.
STEPS = {("-", "s"): "s", ("-", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
#: Edits: keep, delete, change the role to user or assistant, insert a user's or an assistant's message.
KEEP, DELETE, CHANGE, INSERT = "K", "D", {"u": "u", "a": "a"}, {"u": "U", "a": "A"}
#: The initials by which edits are reported and by which equally cheap repairs are ordered.
INITIALS = str.maketrans({"u": "R", "a": "R", "U": "I", "A": "I"})
KEEP_COST, DELETE_COST, CHANGE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 2, 2, 1

#: Per symbol of the grammar the least cost, the edits' initials and the edits.
Cells = dict[tuple[str, str], tuple[int, str, str]]


def _cheapest(options: list[tuple[tuple[str, str], int, str]]) -> Cells:
    cells: Cells = {}
    for symbol, cost, edits in options:
        option = (cost, edits.translate(INITIALS), edits)
        cells[symbol] = min(cells.get(symbol, option), option)
    return cells


def join_spans(left: Cells, right: Cells) -> Cells:
    """Cells of two spans in a row."""
    return _cheapest([((a, b), x[0] + y[0], x[2] + y[2]) for (a, c), x in left.items() for (d, b), y in right.items() if c == d])


def _insertions() -> Cells:
    """Cells of no rows at all: any number of insertions."""
    none = [((s, s), 0, "") for s in STATES]
    one = _cheapest(none + [((s, t), INSERT_COST, INSERT[role]) for (s, role), t in STEPS.items() if role in INSERT])
    return reduce(join_spans, [one] * len(STATES))


NO_ROWS = _insertions()


@lru_cache(maxsize=64)
def _row(kind: str) -> Cells:
    """Cells of one row: the initial of its role, upper case if its text is truncated; ``d`` must be deleted."""
    options = [((s, s), DELETE_COST, DELETE) for s in STATES]
    if kind != "d":
        more = TRUNCATED_COST * kind.isupper()
        for (s, role), t in STEPS.items():
            if role == kind.lower():
                options.append(((s, t), KEEP_COST + more, KEEP))
            if role in CHANGE:
                options.append(((s, t), CHANGE_COST + more, CHANGE[role]))
    return join_spans(join_spans(NO_ROWS, _cheapest(options)), NO_ROWS)


def join_all(spans: Sequence[Cells]) -> Cells:
    """Cells of many spans in a row, joined in rounds that double their length."""
    spans = list(spans)
    while len(spans) > 1:
        spans = [reduce(join_spans, spans[i:i + 2]) for i in range(0, len(spans), 2)]
    return spans[0] if spans else NO_ROWS


@lru_cache(maxsize=1 << 14)
def _parse(kinds: str) -> list[dict]:
    return _listed(join_all([_row(kind) for kind in kinds]))


def _listed(cells: Cells) -> list[dict]:
    return [{"symbol": "".join(symbol), "cost": cost, "edits": edits} for symbol, (cost, _, edits) in cells.items()]


CELLS = "array<struct<symbol:string,cost:long,edits:string>>"


def parse_rows(kinds: Column) -> Column:
    """Cells of a part of a conversation from the kinds of its rows, see :func:`_row`."""
    @F.pandas_udf(CELLS)
    def parsed(some: pd.Series) -> pd.Series:
        return some.map(_parse)

    return parsed(kinds)


def join_parts(parts: Column) -> Column:
    """Cells of several parts in a row."""
    @F.pandas_udf(CELLS)
    def joined(some: pd.Series) -> pd.Series:
        return some.map(lambda own: _listed(join_all(
            [_cheapest([(tuple(c["symbol"]), c["cost"], c["edits"]) for c in part["cells"]]) for part in own])))

    return joined(parts)


def number_messages(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Messages as ``conversation``, ``turn``, ``role``, ``text`` and ``at``, their place from 0 on.

    Rows are in the order of their turn, null first, then of role and text.  A
    null role or text counts as one space; a null conversation is one, too.
    """
    named = rows.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    return number_rows(named, ["conversation"], ["turn", "role", "text"], "at")


def find_faults(messages: DataFrame) -> DataFrame:
    """``conversation``, ``turn``, ``at``, ``initial`` of the role, and ``fault``: the first that applies, or null.

    ``blank``: no word; ``duplicate``: role and text were there before;
    ``truncated``: the last word does not end in ``.``, ``!`` or ``?``.
    """
    narrow = messages.select(
        "conversation", "turn", "at", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"),
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("content"), (~F.col("text").rlike(WORD)).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    first = (narrow.groupBy("conversation", "content").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
             .select(F.col("conversation").alias("_conversation"), F.col("content").alias("_content"), "first"))
    found = narrow.join(first, F.col("conversation").eqNullSafe(F.col("_conversation"))
                        & (F.col("content") == F.col("_content")), "left")
    return found.select("conversation", "turn", "at", "initial", F.when(F.col("blank"), "blank").when(
        F.col("at") > F.col("first"), "duplicate").when(F.col("truncated"), "truncated").alias("fault"))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row per conversation: ``illegal``, ``cost``, ``edits`` and ``audit``, the initials of the edits.

    ``illegal`` counts neighbours whose roles may not follow each other.  Of
    equally cheap repairs the one with the least ``audit`` is taken.
    """
    kind = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    rows = F.array_sort(F.collect_list(F.struct("at", "initial", kind.alias("kind"))))
    parts = faults.groupBy("conversation", F.floor(F.col("at") / PART).alias("part")).agg(rows.alias("rows")).select(
        "conversation", "part", F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.kind", "").alias("kinds"))
    before = F.lag(F.right("initials", F.lit(1)), 1, "").over(Window.partitionBy("conversation").orderBy("part"))
    legal = F.regexp_count("line", F.lit("(?=su|ua|au)"))
    cells = (parts.withColumn("line", F.concat(before, "initials"))
             .select("conversation", "part", (F.length("line") - 1 - legal).cast("long").alias("illegal"),
                     parse_rows(F.col("kinds")).alias("cells")).checkpoint())
    last = cells.agg(F.max("part")).first()[0] or 0
    while last > 0:
        joined = F.array_sort(F.collect_list(F.struct("part", "cells")))
        cells = cells.groupBy("conversation", F.floor(F.col("part") / PART).alias("part")).agg(
            F.sum("illegal").alias("illegal"), joined.alias("parts")).select(
            "conversation", "part", "illegal", join_parts(F.col("parts")).alias("cells"))
        last //= PART
    whole = F.filter("cells", lambda c: c["symbol"].isin(*[STATES[0] + end for end in ENDS]))
    audit = _audit(F.col("best.edits"))
    options = F.transform(whole, lambda c: F.struct(c["cost"].alias("cost"), _audit(c["edits"]).alias("audit"), c["edits"].alias("edits")))
    return cells.select("conversation", "illegal", F.array_min(options).alias("best")).select(
        "conversation", "illegal", "best.cost", "best.edits", audit.alias("audit"))


def _audit(edits: Column) -> Column:
    return F.translate(edits, "".join(map(chr, INITIALS)), "".join(INITIALS.values()))


def repaired_messages(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conversation``, ``at``, ``step`` within it, ``role``, ``text`` and ``edit``.

    Messages are in the order of ``at`` and ``step``.  Inserted ones have an
    empty text; deleted ones are left out.
    """
    # Insertions go with the row after them; those at the end have a place of their own.
    steps = plans.select(F.col("conversation").alias("_conversation"),
                         F.posexplode(F.regexp_extract_all("edits", F.lit("[UA]*[KDua]|[UA]+$"), F.lit(0))).alias("_at", "edits"))
    found = steps.join(messages, F.col("conversation").eqNullSafe(F.col("_conversation")) & (F.col("at") == F.col("_at")), "left")
    made = found.select(F.col("_conversation").alias("conversation"), F.col("_at").alias("at"), "role", "text",
                        F.posexplode(F.split("edits", "")).alias("step", "edit")).where(F.col("edit") != DELETE)
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin(*INSERT.values()), "").otherwise(F.col("text"))
    return made.select("conversation", "at", "step", role.alias("role"), text.alias("text"), _audit(F.col("edit")).alias("edit"))
