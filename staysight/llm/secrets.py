"""Find credentials in texts: known patterns plus strings that look random.

Known patterns are assignments to a password-like name, cloud access keys and
long hexadecimal strings.  Random-looking strings are found by the Shannon
entropy of a window that slides over every candidate string: one count per
character is kept and only the entering and the leaving character change the
sum, so a step costs the same at any window length.  Candidates on the allow
list, such as UUIDs and counting sequences, are not reported.

Everything is a column expression: a document is scanned where it is read and
nothing is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysight.llm.expressions import let

#: Name, pattern and least length of the known kinds.  Of an assignment, the value counts.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"


@dataclass(frozen=True)
class CharacterClass:
    """Candidate strings made of ``pattern`` alone, reported where a window has ``bits`` of entropy or more.

    Of what is reported, at least the share ``loose`` must lie outside of :data:`WORDLIKE` pieces.
    """

    kind: str
    pattern: str
    bits: float
    loose: float = 0.0


ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-"
#: Where candidates are looked for: runs of letters and digits, and runs that separators join.
RUNS = (r"(?<![A-Za-z0-9])[A-Za-z0-9]{20,}", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9]*[+/_-])[A-Za-z0-9+/_-]{20,}")
#: Parts of names and paths; random strings have few.
WORDLIKE = r"[A-Z]?[a-z]{3,}|[A-Z]{4,}"
#: The first class that fits a candidate counts.  The fewer characters an alphabet has, the less entropy 20 random ones
#: reach; the bounds lie below nearly all random strings and above most words run together.
CLASSES = (
    CharacterClass("random_hex", r"[0-9]+", 3.0),
    CharacterClass("random_hex", r"[0-9a-f]+|[0-9A-F]+", 2.8),
    CharacterClass("random_text", r"[a-z]+|[A-Z]+", 3.3),
    CharacterClass("random_text", r"[a-z0-9]+|[A-Z0-9]+", 3.3),
    CharacterClass("random_text", r"[A-Za-z0-9]+", 3.6, 0.2),
    CharacterClass("random_text", r"(?=.*[a-z])(?=.*[A-Z]).+", 3.6, 0.4),
    CharacterClass("random_text", r".+", 3.9, 0.3),
)
WINDOW = 20
#: Strings with a match of one of these are no secrets: UUIDs, counting sequences, placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)0123456789|abcdefghij",
    r"(?i)example|placeholder|changeme|x{8}",
)

SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _spans(text: Column, pattern: str, kind: str, rank: int, keep) -> Column:
    """Where ``pattern`` matches, from the left without overlap, in code points.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.  ``keep(text, value)`` decides on a match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"))
    state = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        good = x["hit"].isNotNull() & keep(x["hit"])
        return F.struct(end.alias("at"), F.when(good, F.array_append(s["spans"], span)).otherwise(s["spans"])
                        .alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(steps, state, step, lambda s: s["spans"])).otherwise(
        F.array().cast(SPAN))


def hot_windows(value: Column, alphabet: str, bits: float | Column, window: int = WINDOW) -> Column:
    """First start and last end of the windows of ``value`` with ``bits`` of entropy or more.

    A struct (first, last); both are null if no window reaches it or ``value``
    is shorter than a window.  All characters of ``value`` are in ``alphabet``.
    """
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    steps = F.transform(codes, lambda c, i: F.struct(
        i.alias("i"), c.alias("enters"), F.when(i >= window, F.get(codes, i - window)).otherwise(-1).alias("leaves")))
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def step(s: Column, x: Column) -> Column:
        more, less = F.get(s["counts"], x["enters"]), F.get(s["counts"], x["leaves"])
        changed = x["enters"] != x["leaves"]
        total = F.when(changed, s["sum"] + F.get(weight, more + 1) - F.get(weight, more) + F.when(
            x["leaves"] >= 0, F.get(weight, less - 1) - F.get(weight, less)).otherwise(0.0)).otherwise(s["sum"])
        counts = F.when(changed, F.transform(s["counts"], lambda n, k: n + (k == x["enters"]).cast("int")
                                             - (k == x["leaves"]).cast("int"))).otherwise(s["counts"])
        hot = (x["i"] >= window - 1) & (F.lit(math.log2(window)) - total / window >= bits)
        return F.struct(counts.alias("counts"), total.alias("sum"),
                        F.when(hot & s["first"].isNull(), x["i"] - (window - 1)).otherwise(s["first"]).alias("first"),
                        F.when(hot, x["i"] + 1).otherwise(s["last"]).alias("last"))

    return F.aggregate(steps, start, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def _random_spans(text: Column, run: str, allowed: tuple[str, ...]) -> Column:
    def keep(value: Column) -> Column:
        fine = F.lit(False)
        for pattern in allowed:
            fine = fine | value.rlike(pattern)
        return ~fine

    def of_class(value: Column) -> Column:
        """Rank, kind, bits and loose share of the first class that fits."""
        return F.coalesce(*[F.when(value.rlike(f"^(?:{c.pattern})$"), F.struct(
            F.lit(3 + (c.kind != "random_hex")).alias("rank"), F.lit(c.kind).alias("kind"), F.lit(c.bits).alias("bits"),
            F.lit(c.loose).alias("loose"))) for c in CLASSES])

    def narrowed(span: Column) -> Column:
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return let(F.struct(value.alias("value"), of_class(value).alias("of")), lambda x: let(
            hot_windows(x["value"], ALPHABET, x["of"]["bits"]), lambda hot: F.when(
                _is_loose(F.substring(x["value"], hot["first"] + 1, hot["last"] - hot["first"]), x["of"]["loose"]),
                F.struct((span["start"] + hot["first"]).alias("start"), x["of"]["rank"].alias("rank"),
                         x["of"]["kind"].alias("kind"), (span["start"] + hot["last"]).alias("end")))))

    return F.filter(F.transform(_spans(text, run, "", 0, keep), narrowed), lambda span: span.isNotNull())


def _is_loose(value: Column, share: Column) -> Column:
    return F.length(F.regexp_replace(value, WORDLIKE, "")) >= share * F.length(value)


def known_secrets(text: Column) -> Column:
    """Spans of the known kinds, ``array<struct<start, rank, kind, end>>``, by start, then kind.

    Null counts as the empty text, which has none.  Positions are code points,
    ``end`` is exclusive.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(
        _spans(text, ASSIGN, "assign", 0, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= ASSIGN_VALUE),
        _spans(text, ACCESS, "access", 1, lambda hit: F.lit(True)),
        _spans(text, HEX, "hex", 2, lambda hit: F.lit(True))))


def random_strings(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of random-looking strings, in the form of :func:`known_secrets`."""
    text = F.coalesce(text, F.lit(""))
    plain, joined = (_random_spans(text, run, allowed) for run in RUNS)
    return let(joined, lambda wide: F.array_sort(F.concat(outside(plain, wide), wide)))


def outside(spans: Column, known: Column) -> Column:
    """Those of ``spans`` that do not lie within one of ``known``."""
    return F.filter(spans, lambda s: ~F.exists(known, lambda k: (k["start"] <= s["start"]) & (s["end"] <= k["end"])))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
