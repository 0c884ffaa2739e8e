"""Cohorts, baskets, markdown speed and restatements on small hand-worked tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillwright.operators import purchasing
from tillwright.operators.cleaning import dedup_feed
from tillwright.operators.model import dim_date
from tillwright.operators.purchasing import (
    cohort_retention,
    markdown_by_sales_speed,
    month_end_restatement,
    product_affinity,
)
from tillwright.sources.feed import FEED_SCHEMA

D = Decimal
FACT = (
    "order_id string, customer_id string, date_key int, product_id string, quantity bigint, "
    "discount_percentage decimal(6,2), sales_amount decimal(18,2), profit decimal(18,2), is_net_revenue boolean"
)


@pytest.fixture(scope="module")
def calendar(spark):
    return dim_date(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def test_cohorts_by_first_purchase(spark, calendar):
    rows = [
        ("O1", "A", 20240105, "P", 1, None, D("10"), D("4"), True),
        ("O2", "B", 20240131, "P", 1, None, D("20"), None, True),
        ("O3", "A", 20240301, "P", 1, None, D("5"), D("1"), True),
        ("O4", "A", 20240302, "P", 1, None, D("1"), D("1"), True),
        ("O5", "C", 20240301, "P", 1, None, None, None, True),
        ("O6", "C", 20240101, "P", 1, None, D("99"), D("9"), False),
        ("O7", None, 20240101, "P", 1, None, D("99"), D("9"), True),
    ]
    got = [tuple(r) for r in cohort_retention(_fact(spark, rows), calendar).orderBy("cohort_month", "months_since").collect()]
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert got == [
        (january, 0, 2, 2, D("100.00"), D("30.00"), D("4.00"), D("15.00")),
        (january, 2, 2, 1, D("50.00"), D("6.00"), D("2.00"), D("18.00")),
        (march, 0, 1, 1, D("100.00"), D("0.00"), D("0.00"), D("0.00")),
    ]


def test_affinity_counts_baskets_not_rows(spark):
    def line(order, customer, product, net=True):
        return (order, customer, 20240101, product, 1, None, D("1"), D("1"), net)

    rows = [
        line("O1", "A", "y"), line("O1", "A", "x"), line("O1", "A", "x"),
        line("O1", "B", "y"),  # the same order id, used by someone else
        line("O2", "A", "x"), line("O2", "A", "y"), line("O2", "A", "z"),
        line("O3", "A", "x"), line("O3", "A", "z", net=False), line("O4", None, "x"), line("O5", "A", None),
    ]
    got = {(r.product_a, r.product_b): r for r in product_affinity(_fact(spark, rows)).collect()}
    assert set(got) == {("x", "y"), ("x", "z"), ("y", "z")}
    pair = got["x", "y"]
    assert (pair.pair_baskets, pair.baskets_a, pair.baskets_b, pair.support) == (2, 3, 3, 0.5)
    assert pair.confidence_a_to_b == pytest.approx(2 / 3) and pair.lift == pytest.approx(8 / 9)


def test_markdowns_by_speed(spark, calendar):
    # Six products over ten days: p0 sells one unit, p5 six; the slowest group holds two of them.
    rows = [("O", "A", 20240101, f"p{i}", i + 1, D(20 if i in (0, 5) else 5), D("10"), D("2"), True) for i in range(6)]
    rows.append(("O", "A", 20240110, "p5", 0, None, None, None, True))
    got = [tuple(r) for r in markdown_by_sales_speed(_fact(spark, rows), calendar).orderBy("speed_group").collect()]
    assert got[0] == (1, 2, 3, D("20.00"), D("20.00"), 1, D("33.33"), D("10.00"), D("20.00"), D("50.00"))
    assert got[1] == (2, 1, 3, D("10.00"), D("20.00"), 0, D("0.00"), D("0.00"), None, D("0.00"))
    assert got[4] == (5, 1, 6, D("10.00"), D("20.00"), 6, D("100.00"), D("10.00"), D("20.00"), D("50.00"))


def copy(key, ordered, received, amount, status="Completed"):
    values = dict.fromkeys(FEED_SCHEMA.names)
    values |= {
        "transaction_id": key, "order_date": ordered, "order_status": status, "sales_amount": amount,
        "received_at": received and dt.datetime.fromisoformat(received), "source_file": "f",
    }
    return tuple(values.values())


def test_month_end_restatement(spark):
    rows = [
        copy("kept", "2024-01-05", "2024-01-06", "10.00"),
        copy("revised", "2024-01-05", "2024-01-06", "20.00"),
        copy("revised", "2024-01-05", "2024-02-03", "15.00"),
        copy("late", "2024-01-31", "2024-02-01", "7.00"),
        copy("cancelled", "2024-01-05", "2024-01-06", "3.00"),
        copy("cancelled", "2024-01-05", "2024-03-01", "3.00", "Cancelled"),
        copy("moved", "2024-01-20", "2024-01-21", "4.00"),
        copy("moved", "2024-02-02", "2024-02-03", "4.00"),
        copy("undated", None, "2024-01-21", "50.00"),
    ]
    got = [tuple(r) for r in month_end_restatement(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("month_start").collect()]
    assert got == [
        (dt.date(2024, 1, 1), 4, D("37.00"), 3, D("32.00"), D("7.00"), D("-12.00"), D("-13.51")),
        (dt.date(2024, 2, 1), 1, D("4.00"), 1, D("4.00"), D("0.00"), D("0.00"), D("0.00")),
    ]


def test_only_repeated_transactions_are_ranked(spark, monkeypatch):
    rows = [
        copy("once", "2024-01-05", "2024-01-06", "10.00"),
        copy("late", "2024-01-05", "2024-02-06", "5.00"),
        copy("untimed", "2024-01-05", None, "1.00"),
        copy("twice", "2024-01-05", "2024-01-06", "20.00"),
        copy("twice", "2024-01-05", "2024-02-03", "15.00"),
        copy(None, "2024-02-05", "2024-02-06", "3.00"),
        copy(None, "2024-02-05", "2024-02-07", "4.00"),
    ]
    feed, ranked = spark.createDataFrame(rows, FEED_SCHEMA), []

    def recorded(copies):
        ranked.extend(row["transaction_id"] for row in copies.collect())
        return dedup_feed(copies)

    monkeypatch.setattr(purchasing, "dedup_feed", recorded)
    want = [
        (dt.date(2024, 1, 1), 2, D("30.00"), 4, D("31.00"), D("5.00"), D("-4.00"), D("3.33")),
        (dt.date(2024, 2, 1), 1, D("4.00"), 1, D("4.00"), D("0.00"), D("0.00"), D("0.00")),
    ]
    assert [tuple(r) for r in month_end_restatement(feed).orderBy("month_start").collect()] == want
    assert sorted(ranked, key=str) == [None, None, "twice", "twice"]
    # The result is the same if too many repeat to be told apart.
    monkeypatch.setattr(purchasing, "split_repeated", lambda *_: None)
    assert [tuple(r) for r in month_end_restatement(feed).orderBy("month_start").collect()] == want
