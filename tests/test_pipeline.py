"""End-to-end runs on the sample tables and on the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillwright.operators import insights, quality, reports
from tillwright.plans import jobs
from tillwright.sources.feed import FEED_COLUMNS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def built(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, jobs.warehouse(spark, folder)


def test_rows_preserved_after_dedup(spark, built):
    folder, w = built
    feed = jobs.feed(spark, folder)
    distinct_ids = feed.select("transaction_id").distinct().count()
    assert w.run.sales_clean.count() == distinct_ids
    assert w.star.fact_sales.count() == distinct_ids
    row = quality.validate_clean_sales(w.run.stages.dedup, w.run.sales_clean).first()
    assert row["dropped_rows"] == 0


def test_dedup_matches_pandas(spark, built):
    folder, _ = built
    pdf = pd.read_parquet(os.path.join(folder, "sales_feed.parquet"))
    pdf = pdf.sort_values(["received_at", "source_file"], ascending=False, kind="stable")
    survivors = pdf.groupby("transaction_id", dropna=False).head(1)
    latest = {
        (None if pd.isna(t) else t): (r, s)
        for t, r, s in zip(survivors["transaction_id"], survivors["received_at"], survivors["source_file"])
    }
    got = jobs.dedup_feed_job(spark, folder).select("transaction_id", "received_at", "source_file").collect()
    assert len(got) == len(latest)
    for row in got:
        r, s = latest[row["transaction_id"]]
        assert (pd.Timestamp(row["received_at"]), row["source_file"]) == (pd.Timestamp(r), s)


def test_net_revenue_agrees_across_reports(spark, built):
    _, w = built
    s = w.star
    total = w.run.sales_clean.where("is_net_revenue").agg(F.sum("sales_amount")).first()[0]
    total = Decimal(total).quantize(Decimal("0.01"))
    fact_total = s.fact_sales.where("is_net_revenue").agg(F.sum("sales_amount")).first()[0]
    assert Decimal(fact_total) == total
    dated = s.fact_sales.where("is_net_revenue and date_key is not null").agg(F.sum("sales_amount")).first()[0]
    months = reports.monthly_kpis(s.fact_sales, s.dim_date).agg(F.sum("net_revenue")).first()[0]
    assert Decimal(months) == Decimal(dated).quantize(Decimal("0.01"))
    for df in (reports.discount_impact(s.fact_sales), reports.payment_mix(s.fact_sales)):
        got = df.agg(F.sum("net_revenue")).first()[0]
        assert abs(Decimal(got) - total) <= Decimal("0.01") * df.count()


def test_reconciliation_passes(spark, built):
    _, w = built
    checks = {r["check_name"]: r["passed"] for r in jobs.reconcile_with_log(w.run, w.star).collect()}
    assert len(checks) == 5
    assert checks["row count matches sales_clean"] is True
    assert checks["net revenue matches sales_clean"] is True
    # A NULL date key counts as an orphan, and the odd copy has rows without an order date.
    undated = w.star.fact_sales.where("date_key is null").count()
    assert checks["no orphan dates"] is (undated == 0)
    assert all(v for k, v in checks.items() if k.startswith(("cancelled", "status")))


def test_key_reports(spark, built):
    _, w = built
    tables = w.star.tables()
    dups = quality.duplicate_key_report(tables).collect()
    # Only the fact may hold a NULL transaction id (all NULL ids collapse to one row).
    assert all(r["table_name"] in ("fact_sales", "dim_store", "dim_product", "dim_customer") for r in dups)
    assert all(r["occurrences"] == 1 and r["key_value"] is None for r in dups)
    nn = quality.not_null_violations(tables).collect()
    assert len(nn) == 13 + 3 + 11
    orphans = {r["fk_column"]: r["orphan_rows"] for r in quality.orphan_foreign_keys(tables).collect()}
    assert orphans == {"date_key": 0, "customer_id": 0, "product_id": 0, "store_id": 0}


def test_quality_log_counts(spark, built):
    folder, w = built
    log = {r["rule_no"]: r["rows_affected"] for r in w.run.data_quality_log.collect()}
    assert sorted(log) == list(range(1, 16))
    feed = jobs.feed(spark, folder)
    assert log[1] == feed.count() - w.run.stages.dedup.count()
    assert log[14] == w.run.sales_clean.where("is_cancelled").count()


def test_customer_lifecycle_labels(spark, built):
    _, w = built
    out = insights.customer_lifecycle(w.star.fact_sales)
    assert out.count() == w.star.fact_sales.count()
    bad = out.where("lifecycle = 'New' and date_key <> first_date_key").count()
    assert bad == 0


def test_clean_columns(spark, built):
    _, w = built
    cols = w.run.sales_clean.columns
    assert cols[:3] == ["transaction_id", "order_id", "customer_id"]
    assert len(cols) == 41
    assert len(FEED_COLUMNS) == 36
