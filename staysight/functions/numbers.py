"""Percentage change, rounding and display text.

Rounding follows the exact binary value of a double with ties to even, which
is what ``format_number`` with a decimal pattern does (Java ``DecimalFormat``,
``HALF_EVEN``).  Spark's ``round`` rounds half up and ``bround`` rounds the
shortest decimal text, so both differ on values such as -99.65.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def pct_change(current, previous) -> Column:
    """Percentage change of ``current`` against ``previous``, unrounded double.

    A zero base gives 100 when the current value is positive and 0 otherwise
    (also when it is negative); the divisor is ``|previous|``; a null operand
    gives 0.
    """
    cur, prev = _c(current).cast("double"), _c(previous).cast("double")
    changed = (cur - prev) / F.abs(prev) * F.lit(100.0)
    return F.coalesce(
        F.when(prev == 0, F.when(cur > 0, F.lit(100.0)).otherwise(F.lit(0.0))).otherwise(changed),
        F.lit(0.0),
    )


def _fixed_text(x: Column, digits: int) -> Column:
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.call_function("format_number", x, F.lit(pattern))


def round_half_even(x, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value, ties to even."""
    return _fixed_text(_c(x).cast("double"), digits).cast("double")


def rounded_change(current, previous) -> Column:
    """``pct_change`` rounded to one decimal, as the dashboard shows it."""
    return round_half_even(pct_change(current, previous), 1)


def change_text(current, previous) -> Column:
    """Change as report text: ``100%`` or ``0%`` on a zero base, else e.g. ``6.2%``.

    Built from the operands rather than from the rounded double so that the
    zero-base case prints without a decimal, and ``-0.0%`` keeps its sign.
    """
    cur, prev = _c(current).cast("double"), _c(previous).cast("double")
    zero_base = F.when(cur > 0, F.lit("100%")).otherwise(F.lit("0%"))
    computed = F.concat(_fixed_text(pct_change(cur, prev), 1), F.lit("%"))
    return (F.when(cur.isNull() | prev.isNull(), F.lit("0%"))
            .when(prev == 0, zero_base)
            .otherwise(computed))


# Currency sign of the report's amounts (Philippine peso).
PESO = "₱"


def peso_text(amount) -> Column:
    """Money as display text: peso sign, comma thousands, two decimals (``₱-1,234.50``)."""
    return F.concat(F.lit(PESO), F.format_number(_c(amount).cast("double"), 2))
