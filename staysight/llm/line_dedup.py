"""Delete passages that occur earlier in the corpus, by whole lines and sentences.

A line here ends at a line feed or at the end of a sentence, so a passage is
also found within a longer line or between other line feeds.

From every line on, a window runs down to the first line with which it has
``words`` words.  Runs of lines with half as many words are hashed, and of
those within a window the one with the smallest hash is selected.  Equal windows
select the same run, so no repeated passage goes without a selected run in
common.  Selected runs are joined across the corpus, and matches are sought
around those alone that stand at several places.  From there a match is extended
both ways, a line at a time: down by the windows that begin at the next line, up
to its last line by those that end there, as long as they have an earlier equal.
Together they cover a repeated run from its first to its last line, and the lines
of the run go.  Each window is compared with its first occurrence only, so the
work grows with the text however often a line is repeated.

Texts are cut and hashed by array expressions, so no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.llm.expressions import WORD, let
from staysight.session import run_folder

#: Words that a repeated passage has at least.
WORDS = 50
#: Where a line ends; the white space that ends it is its last character.
LINE_END = r"(?<=\n)|(?<=[.!?]\s)"
#: The white space that ends a line, which is faster to find; at the start of a text it may be any.
LINE_BREAK = r"\s(?<![^.!?][^\S\n])"
#: White space besides spaces and line feeds.
ODD = "\t\x0B\f\r"


def _stripped(line: Column, odd: Column | bool = True) -> Column:
    """A line without the white space around it; ``odd`` tells whether that may be anything but spaces."""
    return F.when(F.lit(odd), F.trim(line, F.lit(" \n" + ODD))).otherwise(F.trim(line))


def _running(values: Column) -> Column:
    """Running totals of an array, in steps that double the number of values summed up."""
    def total(own: Column) -> Column:
        steps = F.filter(F.lit([2**i for i in range(31)]), lambda step: step < F.size(own))
        return F.aggregate(steps, own, lambda v, step: F.transform(
            v, lambda x, i: F.when(i < step, x).otherwise(x + F.get(v, i - step))))

    return let(values, total)


def selected_runs(text: Column, words: int) -> Column:
    """The selected runs of a text, each with the windows that select it; null for a text with fewer than ``words`` words.

    ``mark`` is the run's hash, ``first`` the number of the first window's first line, ``ends`` has the last line of every
    window and of the next one, and ``lines`` the hashes of all their lines.  Only lines with words are numbered.
    ``repeats`` tells that the text has a run twice, which may then be selected at two places in a row.
    """
    half = (words + 1) // 2

    def select(lines: Column, before: Column, line_of: Column) -> Column:
        # ``before`` counts the words before each line, ``line_of`` has the line of each word.
        total = F.size(line_of)

        def until(line: Column, size: int) -> Column:
            return F.get(line_of, F.get(before, line) + (size - 1))

        def starts(size: int) -> Column:
            return F.sequence(F.lit(0), F.get(line_of, total - size))

        def smallest(runs: Column, end: Column, line: Column) -> Column:
            return F.array_min(_part(runs, line, F.get(line_of, F.get(before, end + 1) - half)))

        def grouped(runs: Column, ends: Column, marks: Column) -> Column:
            begins = F.filter(F.sequence(F.lit(0), F.size(marks) - 1), lambda i: ~F.get(marks, i).eqNullSafe(F.get(marks, i - 1)))
            repeats = F.size(F.array_distinct(runs)) < F.size(runs)

            def group(first: Column, following: Column, repeats: Column) -> Column:
                last = F.greatest(F.get(ends, following - 1), F.get(ends, following) - 1)
                return F.struct(F.get(marks, first).alias("mark"), first.alias("first"), _part(ends, first, following).alias("ends"),
                                _part(lines, first, last).alias("lines"), repeats.alias("repeats"))

            return let(F.struct(begins.alias("at"), repeats.alias("repeats")), lambda b: F.transform(b["at"], lambda first, i: group(
                first, F.coalesce(F.get(b["at"], i + 1), F.size(marks)), b["repeats"])))

        runs = F.transform(starts(half), lambda line: F.xxhash64(_part(lines, line, until(line, half))))
        ends = F.concat(F.transform(starts(words), lambda line: until(line, words)), F.array(F.size(lines)))
        return F.when(total >= words, let(F.struct(runs.alias("runs"), ends.alias("ends")), lambda own: let(
            F.transform(F.slice(own["ends"], 1, F.size(own["ends"]) - 1), lambda end, line: smallest(own["runs"], end, line)),
            lambda marks: grouped(own["runs"], own["ends"], marks))))

    def measured(lines: Column, odd: Column) -> Column:
        def size(value: Column) -> Column:
            line = _stripped(value, odd)
            spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
            return F.when(odd | line.contains("  "), F.regexp_count(line, F.lit(WORD))).otherwise(spaces + 1)

        def placed(sizes: Column) -> Column:
            return F.struct(_running(F.concat(F.array(F.lit(0)), sizes)).alias("before"),
                            F.flatten(F.transform(sizes, lambda n, i: F.array_repeat(i, n))).alias("of"),
                            F.transform(lines, lambda line: F.xxhash64(_stripped(line, odd))).alias("hashes"))

        return let(let(F.transform(lines, size), placed), lambda p: select(p["hashes"], p["before"], p["of"]))

    def split(odd: Column) -> Column:
        return let(F.filter(F.split(text, LINE_BREAK, -1), lambda line: _stripped(line, odd) != ""), lambda lines: measured(lines, odd))

    return let(reduce(or_, (text.contains(c) for c in ODD)), split)


def _part(values: Column, first: Column, last: Column) -> Column:
    return F.slice(values, first + 1, last - first + 1)


def _windows() -> Column:
    """The windows of a selected run: first and last line, and hash of the content."""
    def down(i: Column) -> Column:
        # Windows up from a line begin where no later line would do: their ends lie before the end of the next window down.
        end, following = F.get("ends", i), F.get("ends", i + 1)
        return F.transform(F.sequence(end, F.greatest(end, following - 1)), lambda last: F.struct(
            (F.col("first") + i).alias("at"), last.alias("end"), F.xxhash64(_part(F.col("lines"), i, last - F.col("first"))).alias("content")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size("ends") - 2), down))


def repeated_runs(rows: DataFrame, key: str, text: str, words: int = WORDS) -> DataFrame:
    """Lines to delete: ``key``, ``digest`` of the text, and ``runs``, sorted (at, end) numbers from 0 of lines with words."""
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "repeated-lines")
    selected = rows.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.inline(selected_runs(F.col(text), words)))
    several = selected.withColumn("n", F.count("*").over(Window.partitionBy("mark"))).where("n > 1 or repeats")
    several.select("key", "digest", F.inline(_windows())).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    start = F.struct(F.col("key").isNull().alias("missing"), "key", "digest", "at", "end")
    first = (windows.groupBy("content").agg(F.min(start).alias("first"), F.count("*").alias("n")).where("n > 1")
             .select("content", "first"))
    elsewhere = ~(F.col("key").eqNullSafe(F.col("first.key")) & (F.col("digest") == F.col("first.digest")))
    (windows.join(first, "content").where(elsewhere | (F.col("at") > F.col("first.end")))
     .groupBy("key", "digest").agg(F.array_sort(F.collect_set(F.struct("at", "end"))).alias("runs")).write.parquet(f"{folder}/runs"))
    return spark.read.parquet(f"{folder}/runs")


def _numbered(lines: Column, runs: Column) -> Column:
    """The runs with their places among all lines instead of those among the lines with words."""
    full = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: _stripped(F.get(lines, i)) != "")
    return let(full, lambda at: F.transform(runs, lambda r: F.struct(
        F.get(at, r["at"]).alias("at"), F.get(at, r["end"]).alias("end"))))


def _without(lines: Column, runs: Column) -> Column:
    """Struct of the ``text`` outside the runs and the number of lines ``dropped``; both bounds of the runs ascend.

    Where the end of a line feed's line is cut, what is left of it still ends there.
    """
    def gap(i: Column) -> Column:
        after = F.coalesce(F.get(runs, i - 1)["end"] + 1, F.lit(0))
        return F.struct(after.alias("after"), F.coalesce(F.get(runs, i)["at"], F.size(lines)).alias("until"))

    def piece(g: Column) -> Column:
        return F.struct(F.array_join(F.slice(lines, g["after"] + 1, g["until"] - g["after"]), "").alias("text"),
                        F.coalesce(F.get(lines, g["after"] - 1).endswith("\n"), F.lit(False)).alias("broken"),
                        (g["until"] == F.size(lines)).alias("last"), (g["until"] - g["after"]).alias("n"))

    def joined(pieces: Column) -> Column:
        def ended(p: Column, i: Column) -> Column:
            following, short = F.get(pieces, i + 1), F.substring(p["text"], F.lit(1), F.length(p["text"]) - 1)
            return (F.when(p["last"], p["text"]).when(following.isNull(), short)
                    .when(following["broken"], F.concat(short, F.lit("\n"))).otherwise(p["text"]))

        kept = F.aggregate(pieces, F.lit(0), lambda n, p: n + p["n"])
        return F.struct(F.array_join(F.transform(pieces, ended), "").alias("text"),
                        (F.size(lines) - kept).cast("long").alias("dropped"))

    gaps = F.filter(F.transform(F.sequence(F.lit(0), F.size(runs)), gap), lambda g: g["until"] > g["after"])
    return let(F.transform(gaps, piece), joined)


def drop_repeated_lines(rows: DataFrame, key: str, text: str, dropped: str, words: int = WORDS) -> DataFrame:
    """The rows with repeated passages cut out of ``text``, and the number of lines and sentences cut as ``dropped``.

    The first occurrence by ``key`` stays, null keys last, and within a text
    the upper one.  Lines are equal up to white space around them; lines
    without words neither make nor break a passage.  Texts with fewer than
    ``words`` words are never changed, and null stays null.  Rows that repeat
    another's key and text count as one and get the same result.
    """
    runs = repeated_runs(rows, key, text, words)
    packed = rows.select(F.struct("*").alias("row"))
    own = F.col("row")[text]
    found = packed.join(runs, F.col("row")[key].eqNullSafe(F.col("key")) & (F.xxhash64(own) == F.col("digest")), "left")
    cut = let(F.split(own, LINE_END, -1), lambda lines: let(_numbered(lines, F.col("runs")), lambda runs: _without(lines, runs)))
    found = found.select("row", F.when(F.col("runs").isNotNull(), cut).alias("cut"))
    return found.select(*[F.coalesce("cut.text", own).alias(c) if c == text else F.col("row")[c].alias(c)
                          for c in rows.columns if c.lower() != dropped.lower()],
                        F.coalesce("cut.dropped", F.lit(0)).cast("long").alias(dropped))
