"""Exact rounding helpers against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tillwright.functions.numeric import div_round, pct

cents = st.integers(min_value=-(10**12), max_value=10**12)


def _exact(n: Decimal, d: Decimal, places: int) -> Decimal:
    # Integer arithmetic: the exact quotient rounded half away from zero.
    scale = 10**places
    num, den = n * scale, d
    sign = -1 if (num < 0) != (den < 0) else 1
    num, den = abs(num), abs(den)
    whole, rem = divmod(num, den)
    if rem * 2 >= den:
        whole += 1
    return Decimal(sign * int(whole)) / scale


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=20))
def test_div_round_matches_exact_arithmetic(spark, pairs):
    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    df = spark.createDataFrame(rows, "n decimal(20,2), d decimal(20,2)")
    got = [r[0] for r in df.select(div_round("n", "d", 2)).collect()]
    want = [None if d == 0 else _exact(n, d, 2) for n, d in rows]
    assert got == want


def test_halves_and_near_halves(spark):
    rows = [
        (Decimal("1"), Decimal("8")),  # 0.125 -> 0.13
        (Decimal("-1"), Decimal("8")),  # -0.125 -> -0.13
        (Decimal("4999999"), Decimal("1000000000")),  # 0.004999999 -> 0.00
        (Decimal("1"), Decimal("0")),
        (None, Decimal("3")),
    ]
    df = spark.createDataFrame(rows, "n decimal(20,2), d decimal(20,2)")
    got = [r[0] for r in df.select(div_round("n", "d", 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.00"), None, None]


def test_pct(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), None]
