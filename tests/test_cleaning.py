"""Deduplication, attribute resolution and staging on small hand-built feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillwright.operators.cleaning import (
    age_candidates,
    canonical_region,
    dedup_feed,
    product_lookup,
    resolve_customer_age,
    resolve_customers,
    resolve_name_gender,
)
from tillwright.plans import clean
from tillwright.sources import warehouse
from tillwright.sources.feed import FEED_COLUMNS, FEED_SCHEMA
from tillwright.sources.warehouse import Stages


def feed_rows(spark, rows):
    """Build feed rows from dicts; unspecified columns are NULL."""
    # Names, ids and values in these tests are made up for the test.
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in FEED_COLUMNS}
        base.update({"source_file": "f.csv", "received_at": dt.datetime(2024, 1, 1, 0, 0, i)})
        base.update(r)
        full.append(tuple(base[f.name] for f in FEED_SCHEMA.fields))
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_dedup_keeps_latest_copy_and_one_null_id(spark):
    rows = [
        {"transaction_id": "T1", "order_status": "Completed", "received_at": dt.datetime(2024, 1, 1)},
        {"transaction_id": "T1", "order_status": "Cancelled", "received_at": dt.datetime(2024, 1, 5)},
        {"transaction_id": None, "order_status": "A"},
        {"transaction_id": None, "order_status": "B"},
        {"transaction_id": " T1", "order_status": "Completed"},
    ]
    out = dedup_feed(feed_rows(spark, rows)).collect()
    by_id = {r["transaction_id"]: r for r in out}
    assert len(out) == 3
    assert by_id["T1"]["order_status"] == "Cancelled"
    assert " T1" in by_id


def test_dedup_tie_breaks_on_source_file_then_values(spark):
    when = dt.datetime(2024, 1, 1)
    rows = [
        {"transaction_id": "T1", "source_file": "a.csv", "received_at": when, "city": "x"},
        {"transaction_id": "T1", "source_file": "b.csv", "received_at": when, "city": "y"},
        {"transaction_id": "T2", "source_file": "a.csv", "received_at": when, "city": None},
        {"transaction_id": "T2", "source_file": "a.csv", "received_at": when, "city": "z"},
    ]
    out = {r["transaction_id"]: r["city"] for r in dedup_feed(feed_rows(spark, rows)).collect()}
    assert out == {"T1": "y", "T2": "z"}


def test_dedup_independent_of_partitioning(spark):
    rows = [{"transaction_id": f"T{i % 7}", "city": str(i), "received_at": dt.datetime(2024, 1, 1)} for i in range(50)]
    df = feed_rows(spark, rows)
    one = sorted(dedup_feed(df.coalesce(1)).select("transaction_id", "city").collect())
    many = sorted(dedup_feed(df.repartition(5)).select("transaction_id", "city").collect())
    assert one == many


def test_canonical_region(spark):
    rows = [
        {"transaction_id": "a", "store_id": "S1", "region": "N. Varos"},
        {"transaction_id": "b", "store_id": "S9", "region": "Somewhere"},
        {"transaction_id": "c", "store_id": None, "region": "X"},
    ]
    regions = spark.createDataFrame([("S1", "North Varos")], "store_id string, region_clean string")
    got = {r["transaction_id"]: r["region"] for r in canonical_region(feed_rows(spark, rows), regions).collect()}
    assert got == {"a": "North Varos", "b": None, "c": None}


def test_product_lookup(spark):
    rows = [
        {"product_id": "P1", "product_name": "Lamp", "product_category": "FURNITURE "},
        {"product_id": "P1", "product_name": None, "product_category": "x"},
        {"product_id": "P1", "product_name": "Lamp", "product_category": None},
        {"product_id": "P2", "product_name": None, "product_category": "Toys"},
    ]
    got = {r["product_id"]: r for r in product_lookup(feed_rows(spark, rows)).collect()}
    assert set(got) == {"P1"}
    assert got["P1"]["product_name"] == "Lamp"
    assert got["P1"]["product_category"] == "Furniture"


def test_name_gender(spark):
    rows = [
        {"customer_id": "C1", "customer_name": "Ann", "customer_gender": " MALE "},
        {"customer_id": "C1", "customer_name": "Bea", "customer_gender": "female"},
        {"customer_id": "C2", "customer_name": None, "customer_gender": "x"},
    ]
    got = {r["customer_id"]: r for r in resolve_name_gender(feed_rows(spark, rows)).collect()}
    assert (got["C1"]["customer_name"], got["C1"]["customer_gender"]) == ("Bea", "Male")
    assert (got["C2"]["customer_name"], got["C2"]["customer_gender"]) == ("Unknown Customer", "Unknown")


def test_age_resolution(spark):
    rows = [
        {"transaction_id": "1", "customer_id": "A", "customer_age": "112", "order_date": "2024-01-01"},
        {"transaction_id": "2", "customer_id": "A", "customer_age": "112", "order_date": "2024-01-02"},
        {"transaction_id": "3", "customer_id": "A", "customer_age": "40", "order_date": "2024-01-01"},
        {"transaction_id": "4", "customer_id": "B", "customer_age": "4", "order_date": "2024-01-01"},
        {"transaction_id": "5", "customer_id": "C", "customer_age": "28", "order_date": "2024-01-01"},
        {"transaction_id": "6", "customer_id": "C", "customer_age": "28.0", "order_date": "2024-01-02"},
        {"transaction_id": "7", "customer_id": "C", "customer_age": "30", "order_date": "2024-01-03"},
        {"transaction_id": "8", "customer_id": "D", "customer_age": None, "order_date": "2024-01-03"},
    ]
    feed = feed_rows(spark, rows)
    ages = {r["customer_id"]: r["age"] for r in resolve_customer_age(feed).collect()}
    assert ages == {"A": Decimal("40.00"), "B": Decimal("4.00"), "C": Decimal("30.00")}
    cands = {r["transaction_id"]: r for r in age_candidates(feed).collect()}
    assert cands["1"]["freq"] == 2 and cands["1"]["is_valid_range"] is False
    assert cands["5"]["freq"] == 1 and cands["6"]["age"] == Decimal("28.00")
    customers = {r["customer_id"]: r for r in resolve_customers(resolve_name_gender(feed), resolve_customer_age(feed)).collect()}
    assert customers["D"]["customer_age"] is None
    assert customers["C"]["customer_age"] == Decimal("30.00")


def test_age_prefers_undated_candidate_on_tie(spark):
    rows = [
        {"transaction_id": "1", "customer_id": "A", "customer_age": "50", "order_date": "2024-05-01"},
        {"transaction_id": "2", "customer_id": "A", "customer_age": "60", "order_date": None},
    ]
    ages = {r["customer_id"]: r["age"] for r in resolve_customer_age(feed_rows(spark, rows)).collect()}
    assert ages == {"A": Decimal("60.00")}


def test_staging_fills_from_lookups_and_leaves_gaps(spark):
    from tillwright.operators.cleaning import stage_typed_sales

    rows = [
        {"transaction_id": "1", "customer_id": "C1", "customer_name": "Ann", "product_id": "P1", "product_name": "Lamp",
         "product_category": "home ", "store_id": "S1", "order_date": "2024-01-01", "order_time": "10:00:00",
         "quantity": "1", "payment_method": "DebitCard", "order_status": " completed "},
        {"transaction_id": "2", "customer_id": "C1", "customer_name": None, "product_id": "P1", "product_name": None,
         "store_id": "S9", "order_date": "2024-01-02", "order_time": "11:00:00", "quantity": "2"},
        {"transaction_id": "3", "customer_id": None, "customer_name": "Zed", "product_id": "P2", "product_name": None,
         "product_category": "Toys", "store_id": "S1", "order_date": "2024-01-03", "order_time": "12:00:00"},
    ]
    dedup = feed_rows(spark, rows)
    regions = spark.createDataFrame([("S1", "North")], "store_id string, region_clean string")
    customers = resolve_customers(resolve_name_gender(dedup), resolve_customer_age(dedup))
    staged = {r["transaction_id"]: r for r in stage_typed_sales(dedup, regions, product_lookup(dedup), customers).collect()}
    assert staged["2"]["customer_name"] == "Ann" and staged["2"]["product_name"] == "Lamp"
    assert staged["2"]["product_category"] == "Home" and staged["2"]["region"] is None
    assert staged["3"]["product_name"] is None and staged["3"]["product_category"] is None
    assert staged["3"]["customer_name"] is None
    assert staged["1"]["payment_method"] == "Debit Card" and staged["1"]["order_status"] == "Completed"
    assert staged["2"]["payment_method"] == "Unknown"


def test_only_repeated_transactions_are_ranked(spark, monkeypatch):
    rows = [{"transaction_id": f"T{i % 40}", "order_status": str(i)} for i in range(45)]
    rows += [{"transaction_id": None, "order_status": status} for status in "AB"]
    feed = feed_rows(spark, rows)
    want = sorted(map(str, dedup_feed(feed).collect()))
    stored = Stages(spark)
    latest = clean.latest_copies(feed, None, stored)
    assert sorted(map(str, latest.collect())) == want
    # Reading the result neither sorts nor shuffles the feed.
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan
    monkeypatch.setattr(warehouse, "REPEATED_MAX", 3)
    assert sorted(map(str, clean.latest_copies(feed, None, stored).collect())) == want
