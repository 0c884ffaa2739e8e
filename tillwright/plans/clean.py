"""The cleaning job: raw feed to sales_clean plus the data-quality log.

The stages are plain DataFrames.  The job stores the small ones with many readers
(the latest copies of repeated transactions and the lookups) in the session's
checkpoint folder.  Full rows are shuffled once, to meet their customer: all other
stages depend on single rows, so each reader computes the columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.rules import DEFAULT_RULES, Rules
from tillwright.operators.cleaning import (
    age_text_summary,
    best_age,
    dedup_feed,
    product_lookup,
    resolve_customers,
    resolve_name_gender,
    stage_typed_sales,
    typed_sales,
)
from tillwright.operators.financial import (
    business_flags,
    delivery_medians,
    impute_delivery_days,
    repair_financials,
)
from tillwright.operators.quality import quality_counts, quality_log_rows
from tillwright.sources.warehouse import (
    Stages,
    read_table,
    sized_lookup,
    split_large_methods,
    split_repeated,
    unsorted_lookup,
    write_table,
)

c = F.col

# sales_clean's columns, in order, with the staged or repaired column each comes from.
SALES_CLEAN_COLUMNS: tuple[tuple[str, str], ...] = (
    ("transaction_id", "transaction_id"),
    ("order_id", "order_id"),
    ("customer_id", "customer_id"),
    ("customer_name", "customer_name"),
    ("customer_gender", "customer_gender"),
    ("customer_segment", "customer_segment"),
    ("customer_age", "customer_age"),
    ("order_date", "order_date"),
    ("order_time", "order_time"),
    ("order_year", "order_year"),
    ("sales_channel", "sales_channel"),
    ("store_id", "store_id"),
    ("store_name", "store_name"),
    ("country", "country"),
    ("region", "region"),
    ("city", "city"),
    ("product_id", "product_id"),
    ("product_name", "product_name"),
    ("product_category", "product_category"),
    ("product_subcategory", "product_subcategory"),
    ("quantity", "quantity_clean"),
    ("unit_price", "unit_price"),
    ("discount_percentage", "discount_pct_clean"),
    ("sales_amount", "sales_amount_clean"),
    ("cost_amount", "cost_amount"),
    ("profit", "profit_clean"),
    ("payment_method", "payment_method"),
    ("order_status", "order_status"),
    ("shipping_method", "shipping_method"),
    ("delivery_days", "delivery_days"),
    ("return_flag", "return_flag"),
    ("return_reason", "return_reason"),
    ("sales_representative", "sales_representative"),
    ("promotion_code", "promotion_code"),
    ("customer_rating", "customer_rating"),
    ("inventory_level", "inventory_level"),
    ("is_unresolved_amount", "is_unresolved_amount"),
    ("is_cancelled", "is_cancelled"),
    ("is_returned", "is_returned"),
    ("status_return_mismatch", "status_return_mismatch"),
    ("is_net_revenue", "is_net_revenue"),
)


@dataclass(frozen=True)
class CleanStages:
    """Every intermediate of the cleaning job, for reuse by audits and reports."""

    feed: DataFrame
    dedup: DataFrame
    products: DataFrame
    name_gender: DataFrame
    age_summary: DataFrame
    customers: DataFrame
    staged: DataFrame
    financial: DataFrame
    medians: DataFrame
    clean: DataFrame


def finish_clean(financial: DataFrame, medians: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Impute delivery days, add business flags and project to sales_clean's columns."""
    done = impute_delivery_days(financial, medians, rules).transform(lambda d: business_flags(d, rules))
    return done.select(*[c(src).alias(name) for name, src in SALES_CLEAN_COLUMNS])


def latest_copies(feed: DataFrame, latest_first: Sequence[Column] | None, stored: Stages) -> DataFrame:
    """:func:`dedup_feed` for a feed in which few transactions repeat: only their copies are ranked."""
    parts = split_repeated(feed, "transaction_id", lambda hashes: stored.save("repeated", hashes))
    if parts is None:
        return stored.save("dedup", dedup_feed(feed, latest_first))
    single, copies = parts
    return single.unionByName(stored.save("latest", dedup_feed(copies, latest_first)))


def clean_stages(
    feed: DataFrame,
    regions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    latest_first: Sequence[Column] | None = None,
    stored: Stages | None = None,
    deduped: DataFrame | None = None,
) -> CleanStages:
    """Build the cleaning plan.

    With ``stored`` the lookups and the latest copies of repeated transactions
    are kept there as tables.  The
    product and delivery-median lookups are broadcast only when their row
    count proves them small.  The customer lookup grows with the data (about one customer per seven lines), so a
    large one is hashed in the tasks that its transactions are shuffled to,
    which need no sorting.

    ``deduped`` supplies the one-row-per-transaction input directly, for
    callers that maintain it incrementally; ``feed`` is then only counted
    for the audit log.
    """
    if deduped is not None:
        dedup = stored.save("dedup", deduped) if stored else deduped
    else:
        dedup = latest_copies(feed, latest_first, stored) if stored else dedup_feed(feed, latest_first)
    products = product_lookup(dedup)
    name_gender = resolve_name_gender(dedup, rules)
    age_summary = age_text_summary(dedup, rules)
    if stored:
        name_gender = stored.save("name-gender", name_gender)
        age_summary = stored.save("ages", age_summary)
    customers = resolve_customers(name_gender, best_age(age_summary))
    region_side, product_side, customer_side = regions, products, customers
    if stored:
        products = stored.save("products", products)
        region_side, product_side = sized_lookup(regions), sized_lookup(products)
        customer_side = unsorted_lookup(customers, name_gender.count())
    staged = stage_typed_sales(dedup, region_side, product_side, customer_side, rules)
    financial = repair_financials(typed_sales(dedup, rules), rules)
    medians = delivery_medians(financial)
    median_side = medians
    if stored:
        medians = stored.save("medians", medians)
        median_side = sized_lookup(medians)
    clean = finish_clean(repair_financials(staged, rules), median_side, rules)
    return CleanStages(feed, dedup, products, name_gender, age_summary, customers, staged, financial, medians, clean)


def clean_sales_feed(feed: DataFrame, regions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """sales_clean as a lazy plan: one typed, resolved, repaired, imputed, flagged row per transaction."""
    return clean_stages(feed, regions, rules).clean


@dataclass(frozen=True)
class CleanRun:
    """Tables written by :func:`run_clean_job`, read back from storage."""

    sales_clean: DataFrame
    data_quality_log: DataFrame
    stages: CleanStages


def run_clean_job(
    spark: SparkSession,
    feed: DataFrame,
    regions: DataFrame,
    warehouse_dir: str,
    rules: Rules = DEFAULT_RULES,
    latest_first: Sequence[Column] | None = None,
    deduped: DataFrame | None = None,
    stored: Stages | None = None,
) -> CleanRun:
    """Rebuild sales_clean and data_quality_log under ``warehouse_dir``, replacing earlier versions.

    Callers that need no stage afterwards pass ``stored`` and drop its tables.
    """
    split_large_methods(spark)
    stages = clean_stages(feed, regions, rules, latest_first, stored or Stages(spark), deduped)
    write_table(stages.clean, f"{warehouse_dir}/sales_clean")
    clean = read_table(spark, f"{warehouse_dir}/sales_clean")
    counts = quality_counts(
        stages.feed, stages.dedup, stages.name_gender, stages.age_summary, stages.financial, clean, rules
    )
    write_table(quality_log_rows(counts), f"{warehouse_dir}/data_quality_log")
    log = read_table(spark, f"{warehouse_dir}/data_quality_log")
    return CleanRun(clean, log, stages)
