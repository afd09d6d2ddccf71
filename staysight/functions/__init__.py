"""Column expressions: dates and windows, percentage change, rounding and display text."""

from staysight.functions.dates import (
    as_date,
    day_label,
    in_window,
    in_window_cols,
    month_end,
    month_label,
    month_start,
    parse_request_date,
    previous_end,
    previous_start,
    stay_days,
)
from staysight.functions.numbers import (
    change_text,
    pct_change,
    peso_text,
    round_half_even,
    rounded_change,
)
