"""Segment history, lookups of single values and two correlations, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwright.operators.history import customer_segment_history, with_segment_of_day
from tillwright.operators.insights import delivery_rating_correlation, discount_elasticity
from tillwright.operators.reports import sales_lookup
from tillwright.sources.warehouse import read_table, write_table


def day(number: int) -> dt.date:
    return dt.date(2024, 3, number)


def test_history_has_no_gaps_and_serves_past_sales(spark):
    rows = [
        ("t1", "a", day(1), "09:00:00", "Consumer", "10.00", True),
        ("t2", "a", day(1), "11:00:00", "Premium", "1.00", True),
        ("t3", "a", day(4), "08:00:00", "Premium", "2.00", False),
        ("t4", "a", day(6), None, None, "4.00", True),
        ("t5", "a", day(6), "23:00:00", "Premium", None, True),
        ("t6", "a", day(9), "10:00:00", "Premium", "8.00", True),
        ("t7", None, day(2), "10:00:00", "Consumer", "3.00", False),
        ("t8", "a", None, "10:00:00", "Corporate", "5.00", True),
    ]
    fields = "transaction_id string, customer_id string, order_date date, order_time string, customer_segment string, amount string, is_net_revenue boolean"
    clean = spark.createDataFrame(rows, fields).withColumn("sales_amount", F.col("amount").cast("decimal(18,2)"))
    got = [tuple(r)[:5] + (float(r["net_revenue"]),) for r in customer_segment_history(clean).orderBy("customer_id", "valid_from").collect()]
    assert got == [
        (None, day(2), None, "Consumer", 1, 0.0),
        ("a", day(1), day(5), "Premium", 3, 11.0),
        ("a", day(6), day(8), None, 2, 4.0),
        ("a", day(9), None, "Premium", 1, 8.0),
    ]
    then = {r["transaction_id"]: r["segment_then"] for r in with_segment_of_day(clean, clean).collect()}
    assert then == {"t1": "Premium", "t2": "Premium", "t3": "Premium", "t4": None, "t5": None, "t6": "Premium", "t7": "Consumer", "t8": None}


def rows_scanned(df) -> int:
    """Rows that the file scan of ``df`` handed on, before any filter."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_of_a_customer_reads_few_row_groups(spark, tmp_path):
    keys = F.sha2(F.col("id").cast("string"), 256)
    sales = spark.range(40_000).select("id", keys.alias("customer_id")).coalesce(1)
    spark.conf.set("parquet.block.size", 200_000)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plain, filtered = str(tmp_path / "plain"), str(tmp_path / "filtered")
        write_table(sales, plain)
        write_table(sales, filtered, looked_up_by=["customer_id"])
        wanted = sales.where("id = 777").first()["customer_id"]
        scans = {path: read_table(spark, path).where(F.col("customer_id") == wanted) for path in (plain, filtered)}
        assert [scan.count() for scan in scans.values()] == [1, 1]
        assert rows_scanned(scans[filtered]) < 40_000 / 4 < rows_scanned(scans[plain])
    finally:
        spark.conf.unset("parquet.block.size")
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_lookup_compares_exactly_and_finds_nothing_for_unknown_values(spark):
    fields = ["transaction_id", "order_id", "customer_id", "product_id", "store_id", "date_key", "quantity", "sales_amount", "order_status", "return_flag"]
    rows = [("t1", "o1", "c1", "p1"), ("t2", "o1", "C1", "p2"), ("t3", None, None, "p2 ")]
    fact = spark.createDataFrame([row + ("s",) * 6 for row in rows], fields)

    def found(**values):
        return {(r["looked_up_by"], r["transaction_id"]) for r in sales_lookup(fact, **values).collect()}

    assert found() == {("customer", "t1"), ("product", "t3"), ("order", "t1"), ("order", "t2")}
    assert found(customer_id="C1", product_id="p2", order_id="none") == {("customer", "t2"), ("product", "t2")}


def test_discount_elasticity_by_hand(spark):
    rows = [("p", 0, 1, True), ("p", 10, 2, True), ("p", 20, 6, True), ("p", 30, 99, False), ("p", None, 7, True), ("q", 5, 2, True), ("r", 5, 2, True), ("r", 5, 3, True)]
    fact = spark.createDataFrame(rows, "product_id string, discount_percentage int, quantity long, is_net_revenue boolean")
    products = spark.createDataFrame([("p", "Cups"), ("q", None), ("r", "Pens")], "product_id string, product_category string")
    got = {r["product_category"]: tuple(r)[1:] for r in discount_elasticity(fact, products).collect()}
    # Deviations of discount (-10, 0, 10) and units (-2, -1, 3): 50 / 200 and 50 / sqrt(200 * 14).
    assert got["Cups"] == (3, pytest.approx(0.25), pytest.approx(0.9449112), 1.0, 4.0)
    assert got[None] == (1, None, None, None, 2.0)
    assert got["Pens"] == (2, None, None, None, 2.5)


def test_delivery_rating_correlation_by_hand(spark):
    rows = [
        ("Standard", 1.0, 5.0, False, False),
        ("Standard", 2.0, 3.0, False, False),
        ("Standard", 3.0, 4.0, False, True),
        ("Standard", 6.0, 1.0, True, False),
        ("Pickup", 0.0, 2.0, False, False),
        ("Pickup", 0.0, 4.0, False, True),
    ]
    fields = "shipping_method string, delivery_days double, customer_rating double, is_cancelled boolean, is_returned boolean"
    got = {r["shipping_method"]: tuple(r)[1:] for r in delivery_rating_correlation(spark.createDataFrame(rows, fields)).collect()}
    # Over kept rows -1 / sqrt(2 * 2) and 1 / sqrt(2 * 2/3); over all rows 3 / sqrt(14 * 3/4).
    assert got["Standard"] == (3, pytest.approx(-0.5), 4, pytest.approx(0.9258201), 3, pytest.approx(0.8660254))
    assert got["Pickup"] == (2, None, 2, None, 2, None)
