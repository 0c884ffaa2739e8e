"""Financial repair on hand-derived cases: repaired quantity, discount, sales, profit, unresolved flag."""

from __future__ import annotations

from decimal import Decimal

import pytest
from tillwright.operators.financial import business_flags, delivery_medians, impute_delivery_days, repair_financials

D = Decimal

# (name, (q, p, d, s, c, pr), expected (q', d', s', pr', unresolved))
CASES = [
    ("clean", (2, "100", "10", "180", "120", "60"), (2, "10", "180", "60", False)),
    ("bad quantity", (-1, "100", "10", "180", "120", "60"), (2, "10", "180", "60", False)),
    ("bad discount", (2, "100", "150", "180", "120", "60"), (2, "10", "180", "60", False)),
    ("bad sales", (2, "100", "10", "250", "120", "60"), (2, "10", "180", "60", False)),
    ("bad profit", (2, "100", "10", "180", "120", "99"), (2, "10", "180", "60", False)),
    ("ten times too large", (2, "100", "10", "1800", "1200", "600"), (2, "10", "1800", "600", True)),
    ("sales and profit wrong", (2, "100", "10", "250", "120", "99"), (2, "10", "250", "99", True)),
    ("sales at tolerance", (2, "100", "10", "180.36", "120", "60"), (2, "10", "180.36", "60.36", False)),
    ("sales past tolerance", (2, "100", "10", "180.37", "120", "60"), (2, "10", "180", "60", False)),
    ("profit at tolerance", (2, "100", "10", "180", "120", "60.05"), (2, "10", "180", "60.05", False)),
    ("quantity, profit disagrees", (0, "100", "10", "180", "120", "99"), (0, "10", "180", "99", True)),
    ("quantity, discount over 100", (0, "100", "150", "180", "120", "60"), (0, None, "180", "60", None)),
    ("implied discount between tiers", (2, "100", "7", "185", "120", "65"), (2, "5", "185", "65", True)),
    ("zero price", (2, "0", "7", "180", "120", "60"), (2, None, "180", "60", None)),
]

SCHEMA = (
    "transaction_id string, quantity_raw int, unit_price decimal(12,2), discount_pct_raw decimal(6,2), "
    "sales_amount_raw decimal(12,2), cost_amount decimal(12,2), profit_raw decimal(12,2)"
)


def _dec(v):
    return None if v is None else D(v)


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [(name, q, _dec(p), _dec(d), _dec(s), _dec(c), _dec(pr)) for name, (q, p, d, s, c, pr), _ in CASES]
    df = spark.createDataFrame(rows, SCHEMA)
    out = repair_financials(df).collect()
    return {r["transaction_id"]: r for r in out}


@pytest.mark.parametrize("name,inputs,expected", CASES, ids=[c[0] for c in CASES])
def test_repair_case(repaired, name, inputs, expected):
    row = repaired[name]
    q, d, s, pr, unresolved = expected
    assert row["quantity_clean"] == q
    assert row["discount_pct_clean"] == _dec(d)
    assert row["sales_amount_clean"] == _dec(s)
    assert row["profit_clean"] == _dec(pr)
    assert row["is_unresolved_amount"] == unresolved


def test_price_and_cost_never_change(repaired):
    for name, (q, p, d, s, c, pr), _ in CASES:
        assert repaired[name]["unit_price"] == D(p)
        assert repaired[name]["cost_amount"] == D(c)


def test_repair_types(spark):
    df = spark.createDataFrame([("t", 1, D("1"), D("0"), D("1"), D("1"), D("0"))], SCHEMA)
    types = dict(repair_financials(df).dtypes)
    assert types["quantity_clean"] == "bigint"
    assert types["discount_pct_clean"] == "decimal(6,2)"
    assert types["calc_amount"] == "decimal(18,2)"
    assert types["sales_amount_clean"] == "decimal(18,2)"
    assert types["profit_clean"] == "decimal(18,2)"


def test_recovered_quantity_rounds_exactly(spark):
    # 2.5 units exactly: halves go away from zero, so 3.
    df = spark.createDataFrame([("t", -1, D("100"), D("0"), D("250"), D("200"), D("50"))], SCHEMA)
    assert repair_financials(df).first()["quantity_clean"] == 3


def test_delivery_median_and_imputation(spark):
    rows = [
        ("a", "Standard", D("3")),
        ("b", "Standard", D("4")),
        ("c", "Standard", None),
        ("d", "Pickup", None),
        ("e", None, None),
        ("f", "Express", None),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, shipping_method string, delivery_days_raw decimal(9,2)")
    medians = delivery_medians(df)
    got = {r["shipping_method"]: r["median_days"] for r in medians.collect()}
    assert got == {"Standard": 3.5}
    imputed = {r["transaction_id"]: r["delivery_days"] for r in impute_delivery_days(df, medians).collect()}
    assert imputed == {"a": 3.0, "b": 4.0, "c": 3.5, "d": 0.0, "e": None, "f": None}


def test_business_flags_three_valued(spark):
    rows = [("y", "Yes", "Completed"), ("n", "No", "Returned"), ("u", None, "Completed"), ("c", "Yes", "Cancelled")]
    df = spark.createDataFrame(rows, "transaction_id string, return_flag string, order_status string")
    got = {r["transaction_id"]: r for r in business_flags(df).collect()}
    assert got["y"]["is_returned"] and got["y"]["status_return_mismatch"]
    assert got["n"]["is_returned"] and got["n"]["status_return_mismatch"] is False
    assert got["u"]["is_returned"] is None and got["u"]["status_return_mismatch"] is None
    assert got["c"]["is_cancelled"] and got["c"]["is_net_revenue"] is False
    assert got["y"]["is_net_revenue"] is True
