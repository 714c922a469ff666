"""Text expressions for codes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters removed from both ends of codes, names and numbers.
WHITESPACE = " \t\n\r\f\v"
# Quote characters that wrap M49 codes in FAOSTAT exports.
QUOTES = "'\""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (not only blanks)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_code(c: Column | str) -> Column:
    """Strip white space, then surrounding apostrophes and double quotes.

    ``"'040 "`` gives ``'040'``; null stays null.
    """
    return F.btrim(strip_space(c), F.lit(QUOTES))


def is_all_digits(c: Column | str) -> Column:
    """True for a non-empty text made of ASCII digits only."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+$"), F.lit(False))


def digits_key(c: Column | str) -> Column:
    """Integer value of an all-digit text, as text without leading zeros.

    Two all-digit codes are equal as integers exactly when their keys are
    equal, whatever their length, so ``'040'`` and ``'40'`` match.  Texts
    that are not all digits give null.
    """
    c = _col(c)
    stripped = F.ltrim(c, F.lit("0"))
    return F.when(is_all_digits(c), F.when(stripped == "", F.lit("0")).otherwise(stripped))
