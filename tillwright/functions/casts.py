"""Strict casts from feed text to typed columns.

A value that is not a valid literal of its target type stops the job with an
error naming the column and the value, rather than turning into NULL.  The
casts use ``try_cast`` / ``try_to_*`` plus ``raise_error`` so they behave the
same whatever the session's ANSI setting is.  Outer spaces are ignored and
NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fail_unless(raw: Column, typed: Column, name: str, what: str) -> Column:
    """``typed``, or a job failure when ``raw`` is set but does not parse.

    The parsed value sits in the first condition, which Spark always
    evaluates, so generated code computes it once and reuses it.
    """
    message = F.concat(F.lit(f"{name}: not a valid {what}: '"), raw, F.lit("'"))
    return F.when(typed.isNull() & raw.isNotNull(), F.raise_error(message)).otherwise(typed)


def strict_number(raw: Column, type_name: str, name: str) -> Column:
    """Cast text to an integer or decimal type; ``'2.0'`` is not an integer."""
    return _fail_unless(raw, F.trim(raw).try_cast(type_name), name, type_name)


def strict_date(raw: Column, name: str) -> Column:
    """Parse ``YYYY-MM-DD`` text to a date."""
    return _fail_unless(raw, F.try_to_date(F.trim(raw), "yyyy-MM-dd"), name, "date (YYYY-MM-DD)")


def strict_time(raw: Column, name: str) -> Column:
    """Parse a time of day and write it back zero-padded as ``HH:mm:ss``."""
    parsed = F.try_to_timestamp(F.trim(raw), F.lit("H:m:s"))
    return _fail_unless(raw, F.date_format(parsed, "HH:mm:ss"), name, "time (HH:mm:ss)")


def strict_rounded_int(raw: Column, name: str) -> Column:
    """Read text as a number and round it to an integer, halves away from zero."""
    number = strict_number(raw, "decimal(38,6)", name)
    return F.round(number, 0).cast("int")
