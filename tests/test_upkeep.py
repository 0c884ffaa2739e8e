"""Incremental upkeep of sales_clean: always equal to a full rebuild, and touching only what changed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillwright.functions.rules import DEFAULT_RULES
from tillwright.plans.upkeep import SalesUpkeep
from tillwright.sources.feed import FEED_SCHEMA

c = F.col


def assert_equal_rows(got, want):
    assert got.dtypes == want.dtypes
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def audit(log) -> list:
    return [(row["rule_no"], row["rows_affected"]) for row in log.orderBy("rule_no").collect()]


@pytest.fixture(scope="module")
def sale(spark):
    """A function that makes up one feed row from a few values."""
    template = {
        "order_date": "2024-01-05", "order_time": "10:00:00", "order_year": "2024", "store_id": "S1",
        "quantity": "1", "unit_price": "10.00", "discount_percentage": "0", "sales_amount": "10.00",
        "cost_amount": "6.00", "profit": "4.00", "order_status": "Completed", "shipping_method": "Standard",
    }

    def make(*rows: dict):
        names = FEED_SCHEMA.fieldNames()
        return spark.createDataFrame([tuple((template | row).get(name) for name in names) for row in rows], FEED_SCHEMA)

    return make


def test_a_replaced_copy_leaves_every_lookup(spark, sale, tmp_path):
    regions = spark.createDataFrame([("S1", "North")], "store_id string, region_clean string")
    upkeep = SalesUpkeep(spark, str(tmp_path / "upkeep"), regions)
    first = [
        {"transaction_id": "T1", "customer_id": "C1", "customer_name": "Ann", "product_id": "P1", "product_name": "Cup", "delivery_days": "2"},
        {"transaction_id": "T2", "customer_id": "C1", "customer_name": "Zoe", "product_id": "P1", "product_name": "Bowl", "delivery_days": "8"},
        {"transaction_id": "T3", "customer_id": "C1", "product_id": "P1"},
        {"transaction_id": "T4", "customer_id": "C2", "product_id": "P2", "delivery_days": "1"},
    ]

    def values():
        rows = upkeep.sales_clean().orderBy("transaction_id").collect()
        return [(r["customer_name"], r["product_name"], r["delivery_days"]) for r in rows]

    upkeep.merge_batch(sale(*first).withColumn("received_at", F.lit("2024-01-06").cast("timestamp_ntz")), 0)
    unknown = DEFAULT_RULES.unknown_customer_name
    assert values() == [("Zoe", "Bowl", 2.0), ("Zoe", "Bowl", 8.0), ("Zoe", "Bowl", 2.0), (unknown, None, 1.0)]

    # T2 is resent for another customer and product: T1 and T3 fall back to what is left.
    resent = {"transaction_id": "T2", "customer_id": "C2", "customer_name": "Zoe", "product_id": "P2", "product_name": "Bowl", "delivery_days": "9"}
    upkeep.merge_batch(sale(resent).withColumn("received_at", F.lit("2024-01-07").cast("timestamp_ntz")), 1)
    assert values() == [("Ann", "Cup", 2.0), ("Zoe", "Bowl", 9.0), ("Ann", "Cup", 2.0), ("Zoe", "Bowl", 1.0)]

    # An older copy that arrives late changes nothing.
    late = resent | {"customer_name": "Aaa", "delivery_days": "30"}
    version = upkeep.store.version
    upkeep.merge_batch(sale(late).withColumn("received_at", F.lit("2024-01-01").cast("timestamp_ntz")), 2)
    assert upkeep.changes_since(version).count() == 0
