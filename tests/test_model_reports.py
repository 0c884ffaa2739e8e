"""Dimensions, fact, reports and the distributed ranking on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tillwright.functions.dates import age_band
from tillwright.operators.model import dim_customer, dim_date, dim_store, fact_sales
from tillwright.operators.ranking import global_row_number, ntile_of
from tillwright.operators.reports import customer_rfm, delivery_performance, monthly_kpis, return_cancel_rates

D = Decimal


def test_dim_date_calendar(spark):
    cal = dim_date(spark, dt.date(2022, 1, 1), dt.date(2025, 12, 31))
    assert cal.count() == 1461
    row = cal.where(F.col("date_key") == 20220102).first()
    assert (row["year"], row["iso_week"], row["weekday_num"], row["weekday_name"], row["is_weekend"]) == (
        2022,
        52,
        7,
        "Sunday",
        True,
    )
    assert row["month_name"] == "January" and row["year_month"] == "2022-01"
    assert str(row["month_start"]) == "2022-01-01" and row["quarter"] == 1


def test_age_band(spark):
    df = spark.createDataFrame([(D("4"),), (D("25"),), (D("65"),), (None,), (D("24.99"),)], "a decimal(9,2)")
    assert [r[0] for r in df.select(age_band("a")).collect()] == ["18-24", "25-34", "65+", "Unknown", "18-24"]


def test_dim_store_mode_ties_go_to_lowest(spark):
    rows = [("S1", "B", " north "), ("S1", "A", "NORTH"), ("S1", "B", "south"), ("S1", "A", None), ("S1", None, None)]
    df = spark.createDataFrame(rows, "store_id string, store_name string, city string").withColumns(
        {"country": F.lit("X"), "region": F.lit(None).cast("string")}
    )
    row = dim_store(df).first()
    assert (row["store_name"], row["city"], row["country"], row["region"]) == ("A", "North", "X", None)


def test_dim_customer_takes_latest_row(spark):
    rows = [
        ("C1", "T1", dt.date(2024, 1, 1), "10:00:00", "Consumer", D("30")),
        ("C1", "T2", dt.date(2024, 1, 2), "09:00:00", "Premium", D("31")),
        ("C1", "T3", dt.date(2024, 1, 2), None, "Corporate", D("70")),
        ("C2", "T4", None, "01:00:00", "New Customer", None),
        ("C2", "T5", dt.date(2030, 1, 1), "01:00:00", "Returning Customer", D("20")),
    ]
    df = spark.createDataFrame(
        rows, "customer_id string, transaction_id string, order_date date, order_time string, customer_segment string, customer_age decimal(9,2)"
    ).withColumns({"customer_name": F.lit("n"), "customer_gender": F.lit("g")})
    got = {r["customer_id"]: r for r in dim_customer(df).collect()}
    assert (got["C1"]["latest_segment"], got["C1"]["age_band"]) == ("Corporate", "65+")
    assert (got["C2"]["latest_segment"], got["C2"]["age_band"]) == ("New Customer", "Unknown")


def _fact(spark, rows):
    schema = (
        "transaction_id string, customer_id string, date_key int, sales_amount decimal(18,2), "
        "profit decimal(18,2), quantity bigint, is_net_revenue boolean"
    )
    return spark.createDataFrame(rows, schema)


def test_monthly_growth_skips_missing_month(spark):
    cal = dim_date(spark, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    fact = _fact(
        spark,
        [
            ("a", "C1", 20240105, D("60"), D("6"), 1, True),
            ("b", "C1", 20240105, D("40"), D("4"), 1, True),
            ("c", "C2", 20240310, D("150"), D("15"), 2, True),
            ("d", "C3", 20240311, D("999"), D("9"), 2, False),
        ],
    )
    rows = {r["month"]: r for r in monthly_kpis(fact, cal).collect()}
    assert set(rows) == {1, 3}
    assert rows[1]["orders"] == 1 and rows[1]["net_revenue"] == D("100.00")
    assert rows[3]["revenue_mom_pct"] == D("50.00")
    assert rows[3]["revenue_yoy_pct"] is None
    assert rows[3]["revenue_ytd"] == D("250.00")
    assert rows[1]["avg_order_value"] == D("100.00")


def test_global_row_number_matches_sort(spark):
    random.seed(7)
    values = [(f"C{i:03d}", random.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(values, "customer_id string, v int").repartition(6)
    out = global_row_number(df, [F.col("v").desc(), F.col("customer_id").asc()], "rn").collect()
    expected = sorted(values, key=lambda t: (-t[1], t[0]))
    got = sorted(out, key=lambda r: r["rn"])
    assert [r["customer_id"] for r in got] == [t[0] for t in expected]
    assert [r["rn"] for r in got] == list(range(1, 301))


def test_ntile_sizes(spark):
    df = spark.range(1, 14).withColumn("tile", ntile_of(F.col("id"), F.lit(13), 5))
    tiles = [r["tile"] for r in df.orderBy("id").collect()]
    assert [tiles.count(t) for t in range(1, 6)] == [3, 3, 3, 2, 2]
    small = spark.range(1, 4).withColumn("tile", ntile_of(F.col("id"), F.lit(3), 5))
    assert [r["tile"] for r in small.orderBy("id").collect()] == [1, 2, 3]


def test_customer_rfm_tiles_and_segments(spark):
    cal = dim_date(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    rows = []
    for i in range(13):
        for d in range(i % 4 + 1):
            rows.append((f"t{i}-{d}", f"C{i:02d}", 20240101 + d + i, D(10 * (i + 1)), D(1), 1, True))
    fact = _fact(spark, rows)
    customers = spark.createDataFrame(
        [(f"C{i:02d}", "n", "g", "25-34", "Consumer") for i in range(13)],
        "customer_id string, customer_name string, customer_gender string, age_band string, latest_segment string",
    )
    out = customer_rfm(fact, cal, customers).collect()
    assert len(out) == 13
    for score in ("r_score", "f_score", "m_score"):
        counts = [sum(1 for r in out if r[score] == t) for t in range(1, 6)]
        assert counts == [3, 3, 3, 2, 2]
    by_id = {r["customer_id"]: r for r in out}
    # Brute force: order by monetary ascending, ties by id, cut into tiles of 3,3,3,2,2.
    monetary = {f"C{i:02d}": (i % 4 + 1) * 10 * (i + 1) for i in range(13)}
    ordered = sorted(monetary, key=lambda k: (monetary[k], k))
    sizes = [3, 3, 3, 2, 2]
    expected_tile = {}
    pos = 0
    for tile, size in enumerate(sizes, start=1):
        for k in ordered[pos : pos + size]:
            expected_tile[k] = tile
        pos += size
    assert {k: by_id[k]["m_score"] for k in by_id} == expected_tile
    assert by_id["C11"]["recency_days"] == 0 and by_id["C12"]["recency_days"] == 2
    for r in out:
        if r["r_score"] >= 4 and r["f_score"] >= 4 and r["m_score"] >= 4:
            assert r["rfm_segment"] == "Champions"


def test_return_rates_differ_between_reports(spark):
    schema = (
        "transaction_id string, product_id string, store_id string, shipping_method string, "
        "sales_amount decimal(18,2), delivery_days double, customer_rating decimal(9,2), "
        "is_cancelled boolean, is_returned boolean, status_return_mismatch boolean"
    )
    fact = spark.createDataFrame(
        [
            ("a", "P", "S", "Standard", D("10"), 3.0, D("4"), True, True, True),
            ("b", "P", "S", "Standard", D("20"), 4.0, D("5"), False, False, False),
        ],
        schema,
    )
    products = spark.createDataFrame([("P", "Toys")], "product_id string, product_category string")
    stores = spark.createDataFrame([("S", "X", "R")], "store_id string, country string, region string")
    v7 = return_cancel_rates(fact, products, stores).first()
    v9 = delivery_performance(fact).first()
    assert v7["return_rate_pct"] == D("100.00") and v7["returned_revenue"] == D("0.00")
    assert v9["return_rate_pct"] == D("0.00") and v9["median_delivery_days"] == D("3.5")
    assert v9["avg_rating"] == D("5.00")


def test_fact_date_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 11, 29),), (None,)], "order_date date")
    for col in ("transaction_id", "order_id", "customer_id", "product_id", "store_id", "order_time", "sales_channel",
                "payment_method", "order_status", "shipping_method", "return_flag", "return_reason",
                "sales_representative", "promotion_code"):
        df = df.withColumn(col, F.lit("x"))
    for col in ("quantity", "unit_price", "discount_percentage", "sales_amount", "cost_amount", "profit",
                "delivery_days", "customer_rating", "inventory_level", "is_unresolved_amount", "is_cancelled",
                "is_returned", "status_return_mismatch", "is_net_revenue"):
        df = df.withColumn(col, F.lit(None))
    keys = [r["date_key"] for r in fact_sales(df).collect()]
    assert keys == [20241129, None]


def test_global_row_number_with_ties_and_nulls(spark):
    # One hot value holds most rows, and some values are NULL; ties are broken by the id.
    random.seed(5)
    values = [(f"C{i:04d}", None if i % 17 == 0 else (7 if i % 3 else random.randint(0, 50))) for i in range(900)]
    df = spark.createDataFrame(values, "customer_id string, v int").repartition(7)
    order = [F.col("v").desc_nulls_first(), F.col("customer_id").asc()]
    got = sorted(global_row_number(df, order, "rn").collect(), key=lambda r: r["rn"])
    expected = sorted(values, key=lambda t: (t[1] is not None, -(t[1] or 0), t[0]))
    assert [r["customer_id"] for r in got] == [t[0] for t in expected]
    assert [r["rn"] for r in got] == list(range(1, 901))
