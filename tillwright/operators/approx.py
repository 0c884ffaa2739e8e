"""Bounded-error sketches for dashboards over the full history.

Each keeps a fixed-size summary per group that merges across partitions, so
memory does not grow with the rows behind a group:

- distinct counts with HyperLogLog++ (``approx_count_distinct``);
- quantiles with Spark's mergeable quantile summary (``percentile_approx``);
- heavy hitters with a weighted Misra-Gries summary per partition, merged by
  summing counters per product.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright.functions.numeric import money
from tillwright.workers import run_in_workers

c = F.col

# The winner-tracking and summary functions run in Python workers.
run_in_workers(__name__)


def approx_monthly_active_customers(fact: DataFrame, dim_date: DataFrame, size: int = 14) -> DataFrame:
    """Exact net revenue and estimated distinct customers and customer-day orders per month.

    The sketches have 2 to the power ``size`` registers.  They list values as
    they are while these are few, so small months are exact; beyond that the
    default has a standard error below 1%.
    """
    net = fact.where(c("is_net_revenue")).join(dim_date.select("date_key", "month_start"), "date_key", "inner")
    return net.groupBy("month_start").agg(
        money(F.sum("sales_amount")).alias("net_revenue"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", size)).cast("double").alias("approx_active_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_order_key(), size)).cast("double").alias("approx_orders"),
    )


def _order_key() -> F.Column:
    """A text key per (customer_id, date_key) pair in which NULL and the empty string stay distinct.

    The sketch hashes one value per row; hashing this flat text spreads pairs
    better than hashing the struct.
    """
    customer = F.coalesce(F.concat(F.lit("v"), c("customer_id")), F.lit("n"))
    return F.concat_ws("|", customer, F.coalesce(c("date_key").cast("string"), F.lit("n")))


def approx_delivery_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated delivery-day percentiles per shipping method with exact counts.

    ``percentile_approx`` guarantees a rank error of at most n / accuracy, so
    the default keeps it a hundred times inside a 1% rank bound.
    """
    days = c("delivery_days").cast("double")
    return fact.groupBy("shipping_method").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(days).alias("days_known"),
        F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "shipping_method",
        "transactions",
        "days_known",
        c("_q")[0].alias("p50_days"),
        c("_q")[1].alias("p90_days"),
        c("_q")[2].alias("p99_days"),
    )


_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("product_id", T.StringType(), True), T.StructField("units", T.LongType(), False)]
)


def _misra_gries(counters: int):
    """Per-partition weighted Misra-Gries summary of (product_id, units) rows.

    Keeps at most ``counters`` products.  When a batch pushes it over, every
    counter is lowered by the (counters+1)-th largest value and non-positive
    ones are dropped, so each estimate undercounts by at most W / (counters+1)
    where W is the partition's total units.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict[str | None, int] = {}
        for batch in batches:
            sums = batch.groupby("product_id", dropna=False)["units"].sum()
            for key, units in sums.items():
                key = None if pd.isna(key) else key
                summary[key] = summary.get(key, 0) + int(units)
            if len(summary) > counters:
                cut = sorted(summary.values(), reverse=True)[counters]
                summary = {k: v - cut for k, v in summary.items() if v > cut}
        yield pd.DataFrame({"product_id": list(summary.keys()), "units": list(summary.values())}, dtype=object).astype(
            {"units": "int64"}
        )

    return summarize


def approx_top_products(fact: DataFrame, counters: int = 2000, report_share: float = 0.0075) -> DataFrame:
    """Products selling the most units, found without an exact count per product.

    Each partition keeps a Misra-Gries summary of at most ``counters``
    products (a fixed-size sketch); summaries are merged by summing counters
    per product across partitions, so the merged estimate undercounts a
    product's units by at most U / (counters+1), U being the total positive
    units.  With 2000 counters that is under 0.0005 U.  Products whose
    estimate reaches ``report_share`` of U are returned: every product with at
    least 1% of units clears it, none below 0.5% can.
    """
    positive = fact.where(c("is_net_revenue") & (c("quantity") > 0)).select(
        "product_id", c("quantity").cast("long").alias("units")
    )
    summaries = positive.mapInPandas(_misra_gries(counters), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("product_id").agg(F.sum("units").alias("approx_units"))
    total = positive.agg(F.sum("units").alias("_total"))
    return (
        merged.crossJoin(total)
        .where(c("approx_units") >= c("_total") * report_share)
        .select("product_id", c("approx_units").cast("bigint").alias("approx_units"))
    )
