"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds ``sales_feed.parquet``, ``store_regions.parquet`` and
``feed_lines.parquet``.  Jobs read the warehouse, which is built once per
session and input (the cleaning job with its stored stages, plus the star
schema, written under the session's checkpoint folder) and then shared, as
reports share stored tables in production.  Jobs for a cleaning stage return
that stage of the stored run; the refresh, star-schema and merge jobs rebuild
into a fresh folder every time they run.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import approx, cleaning, financial, graph, history, insights, purchasing, quality, reports
from tillwright.plans.clean import CleanRun, run_clean_job
from tillwright.plans.refresh import reconcile_with_log, refresh_warehouse
from tillwright.plans.star import Star, build_star_schema, read_star
from tillwright.plans.upkeep import SalesUpkeep
from tillwright.plans.views import publish_report_views
from tillwright.sources.drops import load_feed_csv, quarantine_feed_csv
from tillwright.sources.feed import read_feed_lines, read_sales_feed, read_store_regions
from tillwright.sources.warehouse import new_scratch_path, read_table, write_table

INPUT_TABLES = ("sales_feed", "store_regions", "feed_lines")


def _table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sales_feed(spark, _table_path(data_dir, "sales_feed"))


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_store_regions(spark, _table_path(data_dir, "store_regions"))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_lines(spark, _table_path(data_dir, "feed_lines"))


def _stages(spark: SparkSession, data_dir: str):
    """The cleaning job's stages; dedup and financial are the job's stored intermediates."""
    return warehouse(spark, data_dir).run.stages


# ---------------------------------------------------------------------------
# The warehouse shared by report jobs.


@dataclass(frozen=True)
class BuiltWarehouse:
    root: str
    run: CleanRun
    star: Star


_BUILT: dict[tuple, BuiltWarehouse] = {}
_LOCK = threading.Lock()


def _input_signature(data_dir: str) -> tuple:
    """Identify the input files, so a changed input triggers a rebuild."""
    sig = []
    for name in INPUT_TABLES:
        path = _table_path(data_dir, name)
        try:
            st = os.stat(path)
            sig.append((name, st.st_mtime_ns, st.st_size))
        except OSError:
            sig.append((name, None, None))
    return tuple(sig)


def warehouse(spark: SparkSession, data_dir: str) -> BuiltWarehouse:
    """Build (once per session and input) and return the stored warehouse."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), _input_signature(data_dir))
    with _LOCK:
        built = _BUILT.get(key)
        if built is None:
            root = new_scratch_path(spark, "warehouse")
            run = run_clean_job(spark, feed(spark, data_dir), regions(spark, data_dir), root)
            build_star_schema(spark, run.sales_clean, root).collect()
            built = BuiltWarehouse(root, run, read_star(spark, root))
            _BUILT[key] = built
    return built


def _star(spark: SparkSession, data_dir: str) -> Star:
    return warehouse(spark, data_dir).star


# ---------------------------------------------------------------------------
# Cleaning stages.


def dedup_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id of the raw feed, the latest copy winning."""
    return _stages(spark, data_dir).dedup


def canonical_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's region replaced by its store's canonical region."""
    s = _stages(spark, data_dir)
    return cleaning.canonical_region(s.dedup, regions(spark, data_dir))


def product_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical name, category and subcategory per named product."""
    return _stages(spark, data_dir).products


def resolve_name_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name and gender per customer."""
    return _stages(spark, data_dir).name_gender


def age_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded age with validity, date and frequency."""
    return cleaning.age_candidates(_stages(spark, data_dir).dedup)


def resolve_customer_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One age per customer with a recorded age."""
    return cleaning.resolve_customer_age(_stages(spark, data_dir).dedup)


def resolve_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical customer record: name, gender and age."""
    return _stages(spark, data_dir).customers


def normalize_text_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, word-cased label columns per transaction."""
    return cleaning.normalize_text_fields(_stages(spark, data_dir).dedup)


def normalize_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and normalised payment method per transaction."""
    return cleaning.payment_methods(_stages(spark, data_dir).dedup)


def cast_feed_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly typed date, time, numeric and money columns per transaction."""
    return cleaning.cast_feed_types(_stages(spark, data_dir).dedup)


def stage_typed_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, normalised rows with canonical lookups joined in."""
    return _stages(spark, data_dir).staged


def _financial_columns(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("transaction_id", *cols)


def flag_financials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad quantity, off-tier discount and profit-confirms-sales flags."""
    return _financial_columns(
        _stages(spark, data_dir).financial, "is_bad_qty", "is_bad_disc", "profit_confirms_sales"
    )


def recover_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired quantity per transaction."""
    return _financial_columns(_stages(spark, data_dir).financial, "quantity_clean")


def recover_discount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired discount per transaction."""
    return _financial_columns(_stages(spark, data_dir).financial, "discount_pct_clean")


def reconcile_sales_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed and repaired sales per transaction."""
    return _financial_columns(
        _stages(spark, data_dir).financial, "calc_amount", "is_off", "sales_amount_clean", "is_unresolved_amount"
    )


def reconcile_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired profit per transaction."""
    return _financial_columns(_stages(spark, data_dir).financial, "profit_clean")


def repair_financials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and repaired financial columns side by side."""
    return _stages(spark, data_dir).financial.select(*financial.FINANCIAL_COLUMNS)


def delivery_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median recorded delivery time per shipping method."""
    return _stages(spark, data_dir).medians


def impute_delivery_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded or imputed delivery time per transaction."""
    s = _stages(spark, data_dir)
    return financial.impute_delivery_days(s.financial, s.medians).select(
        "transaction_id", "shipping_method", "delivery_days_raw", "delivery_days"
    )


def business_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled, net revenue, returned and mismatch flags per transaction."""
    return financial.business_flags(_stages(spark, data_dir).staged).select(
        "transaction_id", "is_cancelled", "is_net_revenue", "is_returned", "status_return_mismatch"
    )


def attribute_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys carrying more than one raw value of a one-to-one attribute."""
    return insights.attribute_variants(_stages(spark, data_dir).dedup)


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed arrival delay per order month."""
    return insights.late_arrival_report(feed(spark, data_dir))


# ---------------------------------------------------------------------------
# Cleaning job, star schema and warehouse refresh.


def clean_sales_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """sales_clean as written by the cleaning job."""
    return warehouse(spark, data_dir).run.sales_clean


def data_quality_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen audit rows written by the cleaning job."""
    return warehouse(spark, data_dir).run.data_quality_log


def missing_core_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows missing a core reporting field."""
    return quality.missing_core_fields(warehouse(spark, data_dir).run.sales_clean)


def revenue_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and net revenue changed by the sales repair."""
    return quality.revenue_impact(warehouse(spark, data_dir).run.stages.financial)


def validate_clean_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row preservation, NULL keys and remaining violations, as one row."""
    w = warehouse(spark, data_dir)
    return quality.validate_clean_sales(w.run.stages.dedup, w.run.sales_clean)


def build_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema into a fresh folder; return each table's row count."""
    clean = warehouse(spark, data_dir).run.sales_clean
    return build_star_schema(spark, clean, new_scratch_path(spark, "star"))


def dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension: one row per day of every year that has orders."""
    return _star(spark, data_dir).dim_date


def dim_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension: most frequent name, country, region and city per store."""
    return _star(spark, data_dir).dim_store


def dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: most frequent name, category and subcategory per product."""
    return _star(spark, data_dir).dim_product


def dim_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension from each customer's latest transaction."""
    return _star(spark, data_dir).dim_customer


def fact_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact as stored."""
    return _star(spark, data_dir).fact_sales


def duplicate_key_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key values of the star tables that are NULL or repeated."""
    return quality.duplicate_key_report(_star(spark, data_dir).tables())


def not_null_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every declared NOT NULL column."""
    return quality.not_null_violations(_star(spark, data_dir).tables())


def orphan_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose foreign key matches no dimension row."""
    return quality.orphan_foreign_keys(_star(spark, data_dir).tables())


def reconcile_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star schema against sales_clean, expecting the counts the cleaning step logged."""
    w = warehouse(spark, data_dir)
    return reconcile_with_log(w.run, w.star)


def refresh_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild from the raw feed into a fresh folder; return the reconciliation checks."""
    return refresh_warehouse(
        spark, feed(spark, data_dir), regions(spark, data_dir), new_scratch_path(spark, "refresh")
    )


def publish_report_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the nine report views; return their row counts."""
    built = warehouse(spark, data_dir)
    return publish_report_views(spark, built.star, built.root)


# ---------------------------------------------------------------------------
# Reports.


def monthly_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, profit, margin, orders, customers, growth and YTD."""
    s = _star(spark, data_dir)
    return reports.monthly_kpis(s.fact_sales, s.dim_date)


def category_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, margin, profit share and rank per category and subcategory."""
    s = _star(spark, data_dir)
    return reports.category_performance(s.fact_sales, s.dim_product)


def product_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product volume, revenue, margin, discount, rating and profit ranks."""
    s = _star(spark, data_dir)
    return reports.product_performance(s.fact_sales, s.dim_product)


def store_region_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store orders, revenue, margin, order value, delivery, rating and ranks."""
    s = _star(spark, data_dir)
    return reports.store_region_performance(s.fact_sales, s.dim_store)


def discount_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, revenue, margin and loss-making share per discount percentage."""
    return reports.discount_impact(_star(spark, data_dir).fact_sales)


def customer_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores and segment per buying customer."""
    s = _star(spark, data_dir)
    return reports.customer_rfm(s.fact_sales, s.dim_date, s.dim_customer)


def return_cancel_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation, return and mismatch rates per category, country and region."""
    s = _star(spark, data_dir)
    return reports.return_cancel_rates(s.fact_sales, s.dim_product, s.dim_store)


def payment_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transactions, revenue and average value per payment method and channel."""
    return reports.payment_mix(_star(spark, data_dir).fact_sales)


def delivery_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery time, cancellation, return and rating per shipping method."""
    return reports.delivery_performance(_star(spark, data_dir).fact_sales)


def sales_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sales of the last customer, product and order by id."""
    return reports.sales_lookup(_star(spark, data_dir).fact_sales)


def customer_segment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segments with the days they were valid, stored beside the customer dimension."""
    built = warehouse(spark, data_dir)
    path = f"{built.root}/customer_segment_history"
    write_table(history.customer_segment_history(built.run.sales_clean), path)
    return read_table(spark, path)


# ---------------------------------------------------------------------------
# CSV drops.


def load_feed_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the accepted drop files, parsed by position."""
    return load_feed_csv(feed_lines(spark, data_dir))


def quarantine_feed_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop files refused for holding a ragged record."""
    return quarantine_feed_csv(feed_lines(spark, data_dir))


_MERGED: dict[str, tuple[SalesUpkeep, int]] = {}


def _merged(spark: SparkSession, data_dir: str) -> tuple[SalesUpkeep, int]:
    """The stored tables with all drop files merged in, and the commit before the merge.

    Starts from the warehouse's own results, once per session and input.
    """
    built = warehouse(spark, data_dir)
    with _LOCK:
        if built.root not in _MERGED:
            upkeep = SalesUpkeep(spark, new_scratch_path(spark, "merged"), regions(spark, data_dir))
            upkeep.adopt(built.run.stages.dedup, built.run.sales_clean, built.run.stages.feed.count(), built.root)
            before = upkeep.store.version
            upkeep.merge_drops(feed_lines(spark, data_dir))
            _MERGED[built.root] = (upkeep, before)
    return _MERGED[built.root]


def merge_feed_drop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """sales_clean after upserting the drop files, recomputing only what they change."""
    return _merged(spark, data_dir)[0].sales_clean()


def incremental_merge_drop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """sales_clean after merging the drop files in two deliveries, the first of them sent again with the second."""
    built = warehouse(spark, data_dir)
    lines = feed_lines(spark, data_dir)
    upkeep = SalesUpkeep(spark, new_scratch_path(spark, "merged"), regions(spark, data_dir))
    upkeep.adopt(built.run.stages.dedup, built.run.sales_clean, built.run.stages.feed.count(), built.root)
    middle = lines.agg(F.percentile_approx(F.hash("file_name"), 0.5)).first()[0]
    if middle is not None:
        upkeep.merge_drops(lines.where(F.hash("file_name") < middle))
    upkeep.merge_drops(lines)
    return upkeep.sales_clean()


def merge_change_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of sales_clean that the drop files added or changed, for extracts that follow the table."""
    upkeep, before = _merged(spark, data_dir)
    return upkeep.changes_since(before)


def refresh_after_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs over the warehouse brought up to date with the merged transactions."""
    star = _merged(spark, data_dir)[0].refresh_star()
    return reports.monthly_kpis(star.fact_sales, star.dim_date)


# ---------------------------------------------------------------------------
# Analyses.


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first purchase, and who returns in each later month."""
    s = _star(spark, data_dir)
    return purchasing.cohort_retention(s.fact_sales, s.dim_date)


def product_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together, with support, confidence and lift."""
    return purchasing.product_affinity(_star(spark, data_dir).fact_sales)


def markdown_by_sales_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep discounts and their margin from the slowest to the fastest products."""
    s = _star(spark, data_dir)
    return purchasing.markdown_by_sales_speed(s.fact_sales, s.dim_date)


def month_end_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as known at its end, and how later copies changed it."""
    return purchasing.month_end_restatement(feed(spark, data_dir))


def promo_season_margin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """October baseline against the November-December promotion season, per year."""
    s = _star(spark, data_dir)
    return insights.promo_season_margin(s.fact_sales, s.dim_date)


def channel_region_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, margin and rank by country, region and channel."""
    s = _star(spark, data_dir)
    return insights.channel_region_profit(s.fact_sales, s.dim_store)


def repeat_buyer_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat and one-time buyers within each RFM segment."""
    s = _star(spark, data_dir)
    rfm = reports.customer_rfm(s.fact_sales, s.dim_date, s.dim_customer)
    return insights.repeat_buyer_mix(rfm, s.fact_sales)


def delivery_rating_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of delivery days with rating, cancellation and return."""
    return insights.delivery_rating_correlation(_star(spark, data_dir).fact_sales)


def leakage_by_cause_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and money changed by each financial repair rule."""
    return insights.leakage_by_cause(warehouse(spark, data_dir).run.stages.financial)


def inventory_vs_discount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock level bands crossed with discount tiers."""
    return insights.inventory_vs_discount(_star(spark, data_dir).fact_sales)


def margin_guardrail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions under the 16% margin floor per promotion code."""
    return insights.margin_guardrail(_star(spark, data_dir).fact_sales)


def order_id_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far order ids disagree with customer-day orders."""
    return insights.order_id_audit(_star(spark, data_dir).fact_sales)


def customer_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New or Returning label per transaction from order history."""
    return insights.customer_lifecycle(_star(spark, data_dir).fact_sales)


def hourly_sales_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales by ISO weekday and hour of day."""
    s = _star(spark, data_dir)
    return insights.hourly_sales_profile(s.fact_sales, s.dim_date)


def sales_rep_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales representatives ranked by revenue within their store."""
    return insights.sales_rep_performance(_star(spark, data_dir).fact_sales)


def promotion_code_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and promotion code: volume, margin, discount and tier mismatches."""
    s = _star(spark, data_dir)
    return insights.promotion_code_performance(s.fact_sales, s.dim_date)


def return_reason_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns by category and cleaned reason with revenue and share."""
    s = _star(spark, data_dir)
    return insights.return_reason_breakdown(s.fact_sales, s.dim_product)


def basket_size_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders grouped by number of lines."""
    return insights.basket_size_profile(_star(spark, data_dir).fact_sales)


def segment_demographics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by latest segment, age band and gender with buying value."""
    s = _star(spark, data_dir)
    return insights.segment_demographics(s.dim_customer, s.fact_sales)


def payment_revenue_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment method's share of transactions and revenue."""
    return insights.payment_revenue_share(_star(spark, data_dir).fact_sales)


def product_margin_volume_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by margin and by volume, overall and per category."""
    s = _star(spark, data_dir)
    return insights.product_margin_volume_rank(s.fact_sales, s.dim_product)


def discount_elasticity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how units per transaction respond to the discount."""
    s = _star(spark, data_dir)
    return insights.discount_elasticity(s.fact_sales, s.dim_product)


# ---------------------------------------------------------------------------
# Sketches and graph analyses.


def approx_monthly_active_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers and orders per month, with exact revenue."""
    s = _star(spark, data_dir)
    return approx.approx_monthly_active_customers(s.fact_sales, s.dim_date)


def approx_delivery_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated delivery-day percentiles per shipping method."""
    return approx.approx_delivery_quantiles(_star(spark, data_dir).fact_sales)


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-selling products from a fixed-size heavy-hitter summary."""
    return approx.approx_top_products(_star(spark, data_dir).fact_sales)


def order_customer_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked through shared order ids, grouped into components."""
    return graph.order_customer_components(_star(spark, data_dir).fact_sales)


def store_daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net transactions, revenue and profit per order day and store (the batch form of the streamed table)."""
    return insights.store_daily_revenue(warehouse(spark, data_dir).run.sales_clean)


def rfm_discount_targeting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount depth and margin per RFM segment."""
    s = _star(spark, data_dir)
    rfm = reports.customer_rfm(s.fact_sales, s.dim_date, s.dim_customer)
    return insights.rfm_discount_targeting(rfm, s.fact_sales)


def order_value_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by value band with margin and discount depth."""
    return insights.order_value_bands(_star(spark, data_dir).fact_sales)
