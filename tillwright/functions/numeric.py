"""Exact decimal arithmetic for money, ratios and averages.

Spark divides decimals to a limited scale (often 6 places) before any later
``round``, so ``round(a / b, 2)`` can round twice and land one cent off when the
true quotient sits just below a half.  The helpers here divide integers
exactly and round once, halves away from zero, so reports do not depend on
how many rows were summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input decimals are brought to this many places before being scaled to
# integers; every money, percent, age and rating column has at most 6.
_SCALE = 6
_WIDE = f"decimal(38,{_SCALE})"
_INT = "decimal(38,0)"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unscaled(c: Column) -> Column:
    """The value times 10**_SCALE, as an exact integral decimal."""
    return (c.cast(_WIDE) * F.lit(10**_SCALE)).cast(_INT)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integral decimals, without a rounded quotient."""
    return ((a - a % b) / b).cast(_INT)


def div_round(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero.

    Computed on integers: with N and D the unscaled operands, the magnitude is
    ``floor((2|N| * 10^places + |D|) / (2|D|))``.  Returns NULL when the
    denominator is zero or either operand is NULL.
    """
    n = _unscaled(_as_col(num))
    d = _unscaled(_as_col(den))
    scale = F.lit(10**places).cast(_INT)
    magnitude = _floor_div(F.abs(n) * 2 * scale + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    value = (signed / scale).cast(f"decimal(38,{places})")
    return F.when(d == 0, F.lit(None).cast(f"decimal(38,{places})")).otherwise(value)


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``100 * num / den`` rounded once; NULL for a zero or NULL denominator."""
    return div_round(_as_col(num).cast(_WIDE) * 100, den, places)


def money(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal to ``places``, halves away from zero, as decimal(38,places)."""
    return F.round(_as_col(c).cast(_WIDE), places).cast(f"decimal(38,{places})")


def exact_mean(c: Column | str, places: int = 2) -> Column:
    """Aggregate: mean of non-NULL values, rounded once to ``places``.

    Values are summed as exact decimals (doubles are first brought to 6
    places) and divided by their count, so the result does not depend on the
    order rows are added in.
    """
    col = _as_col(c)
    return div_round(F.sum(col.cast(_WIDE)), F.count(col), places)


def round_half_away(c: Column | str, places: int = 0) -> Column:
    """Round a decimal or double to ``places`` decimals, halves away from zero."""
    return F.round(_as_col(c).cast(_WIDE), places)
