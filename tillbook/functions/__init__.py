"""Column expressions and ordering primitives shared by the operators."""

from tillbook.functions.numeric import (
    half_even_div,
    round_half_up_div,
    sum_exact,
    unscaled,
)
from tillbook.functions.text import blank_to_null, title_case
from tillbook.functions.time import (
    day_of,
    elapsed_micros,
    iso_weekday,
    month_start,
    whole_days,
)

__all__ = [
    "blank_to_null",
    "day_of",
    "elapsed_micros",
    "half_even_div",
    "iso_weekday",
    "month_start",
    "round_half_up_div",
    "sum_exact",
    "title_case",
    "unscaled",
    "whole_days",
]
