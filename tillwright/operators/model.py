"""Star schema: calendar, store, product and customer dimensions and the sales fact.

Dimensions keep natural keys and current state only.  Per-key choices use
partial aggregates (``mode``, ``max_by``) so skewed keys combine map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.dates import age_band, date_key
from tillwright.functions.rules import DEFAULT_RULES, Rules
from tillwright.functions.text import clean_label

c = F.col

DIM_DATE_COLUMNS: tuple[str, ...] = (
    "date_key",
    "full_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "year_month",
    "month_start",
    "iso_week",
    "day_of_month",
    "weekday_num",
    "weekday_name",
    "is_weekend",
)


def calendar_rows(days: DataFrame) -> DataFrame:
    """Calendar attributes for a one-column DataFrame of dates named ``full_date``."""
    d = c("full_date")
    iso_weekday = (F.weekday(d) + 1).cast("int")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.trunc(d, "month").alias("month_start"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        iso_weekday.alias("weekday_num"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        (iso_weekday >= 6).alias("is_weekend"),
    )


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (ISO weeks, Monday = 1)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    return calendar_rows(days)


def dim_date_covering(clean: DataFrame) -> DataFrame:
    """The calendar spanning whole years from the first to the last order date.

    The range comes from the data, so orders outside a fixed calendar are
    never orphaned.  One small aggregate finds the bounds; the days are
    generated by Spark, not collected.
    """
    bounds = clean.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).where(
        c("lo").isNotNull()
    )
    days = bounds.select(
        F.explode(
            F.sequence(F.trunc("lo", "year"), F.date_add(F.add_months(F.trunc("hi", "year"), 12), -1))
        ).alias("full_date")
    )
    return calendar_rows(days)


def _mode(col) -> F.Column:
    """Most frequent non-NULL value; a tie goes to the lowest value."""
    return F.mode(col, deterministic=True)


def dim_store(clean: DataFrame) -> DataFrame:
    """Per store, the most frequent name, country, region and word-cased city, chosen independently."""
    return clean.groupBy("store_id").agg(
        _mode(c("store_name")).alias("store_name"),
        _mode(c("country")).alias("country"),
        _mode(c("region")).alias("region"),
        _mode(clean_label(c("city"))).alias("city"),
    )


def dim_product(clean: DataFrame) -> DataFrame:
    """Per product, the most frequent name, category and subcategory, chosen independently."""
    return clean.groupBy("product_id").agg(
        _mode(c("product_name")).alias("product_name"),
        _mode(c("product_category")).alias("product_category"),
        _mode(c("product_subcategory")).alias("product_subcategory"),
    )


def dim_customer(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer, attributes of the latest transaction, with age band and latest segment.

    Latest means the greatest order date, then order time (a NULL ranks latest
    in both), then transaction id.  ``max_by`` over a ranking struct is a
    partial aggregate, so the guest account's many rows combine map-side.
    """
    latest = F.struct(
        c("order_date").isNull().alias("undated"),
        c("order_date"),
        c("order_time").isNull().alias("untimed"),
        c("order_time"),
        c("transaction_id"),
    )
    picked = F.struct(
        c("customer_name"), c("customer_gender"), c("customer_age"), c("customer_segment")
    )
    return (
        clean.groupBy("customer_id")
        .agg(F.max_by(picked, latest).alias("row"))
        .select(
            "customer_id",
            c("row.customer_name").alias("customer_name"),
            c("row.customer_gender").alias("customer_gender"),
            c("row.customer_age").alias("customer_age"),
            age_band(c("row.customer_age"), rules).alias("age_band"),
            c("row.customer_segment").alias("latest_segment"),
        )
    )


FACT_COLUMNS: tuple[str, ...] = (
    "transaction_id",
    "order_id",
    "date_key",
    "customer_id",
    "product_id",
    "store_id",
    "order_time",
    "quantity",
    "unit_price",
    "discount_percentage",
    "sales_amount",
    "cost_amount",
    "profit",
    "delivery_days",
    "customer_rating",
    "inventory_level",
    "sales_channel",
    "payment_method",
    "order_status",
    "shipping_method",
    "return_flag",
    "return_reason",
    "sales_representative",
    "promotion_code",
    "is_unresolved_amount",
    "is_cancelled",
    "is_returned",
    "status_return_mismatch",
    "is_net_revenue",
)


def fact_sales(clean: DataFrame) -> DataFrame:
    """Project sales_clean into the fact: ids, keys, measures, degenerate dimensions, flags."""
    return clean.withColumn("date_key", date_key("order_date")).select(*FACT_COLUMNS)
