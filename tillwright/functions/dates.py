"""Calendar and banding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.rules import DEFAULT_RULES, Rules


def date_key(d: Column | str) -> Column:
    """The ``yyyymmdd`` integer key of a date; NULL for a NULL date."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def age_band(age: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Customer age band; NULL is ``Unknown``.  There is no lower bound."""
    c = F.col(age) if isinstance(age, str) else age
    expr = F.when(c.isNull(), F.lit("Unknown"))
    for edge, label in zip(rules.age_band_edges, rules.age_band_labels):
        expr = expr.when(c < edge, F.lit(label))
    return expr.otherwise(F.lit(rules.age_band_labels[-1]))
