"""Column expressions shared by the operators: text cleaning, number parsing,
rounding and fetch ordering.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from macroframe.functions.text import (
    clean_code,
    digits_key,
    is_all_digits,
    strip_space,
)
from macroframe.functions.numbers import (
    add_parts,
    exact_decimal,
    exact_mean,
    is_finite,
    is_number,
    parse_decimal,
    parse_int,
    parts_total,
    rnd,
    safe_div,
    sum_parts,
)

__all__ = [
    "clean_code",
    "digits_key",
    "is_all_digits",
    "strip_space",
    "add_parts",
    "exact_decimal",
    "exact_mean",
    "is_finite",
    "is_number",
    "parse_decimal",
    "parse_int",
    "parts_total",
    "rnd",
    "safe_div",
    "sum_parts",
]
