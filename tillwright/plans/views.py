"""The nine report views, kept on the current tables of one warehouse.

A temporary view is bound to the files its plan was made from.  The session
therefore remembers which warehouse its views serve, and every rebuild of that
warehouse binds them anew, so a select never reads tables that were replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import reports

if TYPE_CHECKING:
    from tillwright.plans.star import Star

_SERVED_CONF = "tillwright.reportViews.warehouse"

# The published report views and the report each one serves.
REPORT_VIEWS: dict[str, Callable[[Star], DataFrame]] = {
    "v_monthly_kpis": lambda s: reports.monthly_kpis(s.fact_sales, s.dim_date),
    "v_category_performance": lambda s: reports.category_performance(s.fact_sales, s.dim_product),
    "v_product_performance": lambda s: reports.product_performance(s.fact_sales, s.dim_product),
    "v_store_region_performance": lambda s: reports.store_region_performance(s.fact_sales, s.dim_store),
    "v_discount_impact": lambda s: reports.discount_impact(s.fact_sales),
    "v_customer_rfm": lambda s: reports.customer_rfm(s.fact_sales, s.dim_date, s.dim_customer),
    "v_return_cancel_rates": lambda s: reports.return_cancel_rates(s.fact_sales, s.dim_product, s.dim_store),
    "v_payment_mix": lambda s: reports.payment_mix(s.fact_sales),
    "v_delivery_performance": lambda s: reports.delivery_performance(s.fact_sales),
}


def serve_warehouse(spark: SparkSession, warehouse_dir: str) -> None:
    """Let this session's report views follow the warehouse in ``warehouse_dir`` from its next build on."""
    spark.conf.set(_SERVED_CONF, warehouse_dir)


def bind_report_views(spark: SparkSession, star: Star, warehouse_dir: str) -> None:
    """Point the report views at ``star`` if they serve ``warehouse_dir``; else leave them."""
    if spark.conf.get(_SERVED_CONF, None) == warehouse_dir:
        for name, build in REPORT_VIEWS.items():
            build(star).createOrReplaceTempView(name)


def publish_report_views(spark: SparkSession, star: Star, warehouse_dir: str) -> DataFrame:
    """Register the nine report views over the stored ``star``; return each view's row count."""
    serve_warehouse(spark, warehouse_dir)
    bind_report_views(spark, star, warehouse_dir)
    counts = [
        spark.table(name).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
        for name in REPORT_VIEWS
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
