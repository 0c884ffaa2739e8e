"""Sketch bounds against exact counts, and customer components against a brute-force union-find."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tillwright.operators.approx import approx_delivery_quantiles, approx_monthly_active_customers, approx_top_products
from tillwright.operators.graph import connected_components, order_customer_components
from tillwright.operators.reports import monthly_kpis
from tillwright.plans import jobs


@pytest.fixture(scope="module")
def star(spark, data_root):
    return jobs.warehouse(spark, os.path.join(data_root, "sf0.001")).star


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_monthly_distinct_estimates_within_five_percent(spark, data_root, sample):
    star = jobs.warehouse(spark, os.path.join(data_root, sample)).star
    exact = {r["month_start"]: r for r in monthly_kpis(star.fact_sales, star.dim_date).collect()}
    approx = approx_monthly_active_customers(star.fact_sales, star.dim_date).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["month_start"]]
        assert r["net_revenue"] == e["net_revenue"]
        assert abs(r["approx_active_customers"] - e["active_customers"]) <= 0.05 * e["active_customers"]
        assert abs(r["approx_orders"] - e["orders"]) <= 0.05 * e["orders"]


def test_delivery_quantiles_rank_error(star):
    fact = star.fact_sales
    got = {r["shipping_method"]: r for r in approx_delivery_quantiles(fact).collect()}
    values = {}
    for r in fact.select("shipping_method", "delivery_days").collect():
        values.setdefault(r[0], []).append(r[1])
    for method, vals in values.items():
        known = sorted(v for v in vals if v is not None)
        row = got[method]
        assert row["transactions"] == len(vals) and row["days_known"] == len(known)
        n = len(known)
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            if n == 0:
                assert row[col] is None
                continue
            target = -(-q * n // 1)
            lo = known.index(row[col]) + 1
            hi = n - known[::-1].index(row[col])
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_products_bounds(star, spark):
    fact = star.fact_sales
    units = {}
    for r in fact.where("is_net_revenue and quantity > 0").select("product_id", "quantity").collect():
        units[r[0]] = units.get(r[0], 0) + r[1]
    total = sum(units.values())
    got = {r["product_id"]: r["approx_units"] for r in approx_top_products(fact).collect()}
    for p, u in units.items():
        if u >= 0.01 * total:
            assert p in got
        if u < 0.005 * total:
            assert p not in got
    for p, a in got.items():
        assert units[p] - 0.001 * total <= a <= units[p] + 0.001 * total


def test_top_products_with_tiny_summaries(spark):
    # Few counters force the summary to prune, exercising the error bound.
    random.seed(3)
    rows = [(f"P{random.choice([1, 1, 1, 2, 2, 3] + list(range(4, 60)))}", random.randint(1, 5)) for _ in range(3000)]
    fact = spark.createDataFrame(rows, "product_id string, quantity bigint").withColumn("is_net_revenue", F.lit(True))
    fact = fact.repartition(6)
    units = {}
    for p, q in rows:
        units[p] = units.get(p, 0) + q
    total = sum(units.values())
    got = {r["product_id"]: r["approx_units"] for r in approx_top_products(fact, counters=40, report_share=0.05).collect()}
    for p, a in got.items():
        assert units[p] - total / 41 <= a <= units[p]
    for p, u in units.items():
        if u >= 0.05 * total + total / 41:
            assert p in got


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = {}
    for o, c in pairs:
        by_order.setdefault(o, set()).add(c)
    shared = {o: cs for o, cs in by_order.items() if len(cs) > 1}
    for cs in shared.values():
        cs = sorted(cs)
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for cs in shared.values():
        for c in cs:
            members.setdefault(find(c), set()).add(c)
    return shared, members


def test_components_match_union_find(spark):
    # A chain C1-C2-C3 through two orders, a separate pair, and unshared orders.
    pairs = [("O1", "C1"), ("O1", "C2"), ("O2", "C2"), ("O2", "C3"), ("O3", "C9"), ("O3", "C8"), ("O4", "C5"), ("O4", "C5")]
    random.seed(11)
    pairs += [(f"R{random.randint(0, 40)}", f"D{random.randint(0, 60):02d}") for _ in range(120)]
    fact = spark.createDataFrame(pairs, "order_id string, customer_id string")
    out = {r["customer_id"]: r for r in order_customer_components(fact).collect()}
    shared, members = _union_find(set(pairs))
    expected = {}
    for root, cs in members.items():
        comp_orders = {o for o, ocs in shared.items() if ocs & cs}
        for c in cs:
            expected[c] = (min(cs), len(cs), len(comp_orders))
    assert {c: (r["component_id"], r["component_size"], r["shared_order_ids"]) for c, r in out.items()} == expected


def test_a_long_chain_is_one_component(spark):
    rng = random.Random(5)
    names = list(range(5000))
    rng.shuffle(names)
    edges = [(names[i], names[i + 1]) for i in range(4999)] + [(9000, 9000), (9002, 9001), (9001, 9002), (None, 3)]
    out = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert {out.pop(9000), out.pop(9001), out.pop(9002)} == {9000, 9001}
    assert set(out) == set(range(5000)) and set(out.values()) == {0}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
