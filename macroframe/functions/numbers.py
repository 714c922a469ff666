"""Number parsing, guarded division and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroframe.functions.text import strip_space

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Thousands separators, '..' and 'nan' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a double that is neither null, NaN nor infinite."""
    c = _col(c)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def is_number(c: Column | str) -> Column:
    """True for a double that is neither null nor NaN; infinities count."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def parse_decimal(c: Column | str) -> Column:
    """Text to double after trimming; null unless it is a finite decimal."""
    t = strip_space(_col(c))
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(is_finite(v), v)


def parse_int(c: Column | str) -> Column:
    """Text to int after trimming; null unless it is an integer."""
    t = strip_space(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


#: Values from here on are added as they are, others exactly.
LARGE = 1e28


def sum_parts(c: Column | str) -> Column:
    """A number as parts whose sums are exact, so they are the same in any order."""
    v = _col(c).cast("double")
    plain = F.abs(v) < LARGE
    return F.struct(
        F.when(plain, F.rint(v)).cast("decimal(38,0)").alias("whole"),
        F.when(plain, v - F.rint(v)).cast("decimal(38,18)").alias("rest"),
        F.when(~plain, v).alias("large"),
    )


def add_parts(parts: Column | str) -> Column:
    """The sum of a group's ``sum_parts``, again as parts."""
    return F.struct(*[F.sum(_col(parts)[name]).alias(name) for name in ("whole", "rest", "large")])


def parts_total(parts: Column | str) -> Column:
    """The number that ``parts`` stand for; 0 without any."""
    whole, rest, large = (F.coalesce(_col(parts)[name].cast("double"), F.lit(0.0)) for name in ("whole", "rest", "large"))
    return whole + rest + large


def exact_mean(c: Column | str) -> Column:
    """The mean of a group's values, infinite ones included.

    Unlike ``avg`` it gives the same last digit however the rows are split and
    ordered, and sums of parts of a group can be combined.  Null values don't
    count; a group without others has null.
    """
    return F.try_divide(parts_total(add_parts(sum_parts(c))), F.count(_col(c)))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, null when either is null or ``den`` is 0."""
    return F.when(den != 0, F.try_divide(num, den))


def rnd(c: Column | str, digits: int) -> Column:
    """Round half away from zero on the scaled value.

    Scaling first (``round(x * 10^d) / 10^d``) agrees with the usual
    floating-point rounding of SQL engines on decimal ties, unlike rounding
    the decimal expansion of ``x`` directly.
    """
    scale = float(10**digits)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


# Decimal type for exact sums of landed measures: 10 fractional digits hold
# every published decimal place, 28 integer digits any realistic total.
EXACT = "decimal(38,10)"


def exact_decimal(c: Column | str) -> Column:
    """A double as the nearest decimal with ten fractional digits."""
    return _col(c).cast(EXACT)
