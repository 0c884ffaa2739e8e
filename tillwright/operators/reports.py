"""The nine warehouse reports.

Shared terms: net_revenue = sum(sales_amount), net_profit = sum(profit),
units_sold = sum(quantity), transactions = row count, an order is one
(customer_id, date_key) pair, profit_margin_pct = 100 * profit / revenue.
Ratios and ranks use unrounded sums; money, averages and percentages are
rounded once to 2 places, halves away from zero; a zero or NULL denominator
gives NULL.

Every report aggregates the fact first (partial aggregation before the
shuffle) and only then joins dimensions or runs windows, so windows run over
a handful of months, categories or stores.  The one report whose windows
span customers, the RFM scores, uses a distributed exact ranking instead of
a single-task ``ntile``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.numeric import div_round, exact_mean, money, pct
from tillwright.operators.ranking import exact_ntile

c = F.col


def _net() -> Column:
    """Rows that count as revenue (not cancelled)."""
    return c("is_net_revenue")


def _rank_desc(order_col: str, *partition: str) -> F.Column:
    w = Window.partitionBy(*partition).orderBy(c(order_col).desc_nulls_first())
    return F.rank().over(w).cast("bigint")


def _rank_asc(order_col: str, *partition: str) -> F.Column:
    w = Window.partitionBy(*partition).orderBy(c(order_col).asc_nulls_last())
    return F.rank().over(w).cast("bigint")


def _sums() -> list[F.Column]:
    return [
        F.sum("sales_amount").alias("_revenue"),
        F.sum("profit").alias("_profit"),
    ]


def monthly_kpis(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly revenue, profit, margin, orders, units, customers, order value, growth and YTD.

    Net rows are first reduced to one row per (date_key, customer_id), which
    is the order grain, then joined to the calendar and summed by month, so
    the distinct order count needs no second distinct aggregation.  Growth
    looks 1 or 12 rows back in month order; YTD is a running sum per year.
    """
    per_order = (
        fact.where(_net())
        .groupBy("date_key", "customer_id")
        .agg(F.sum("sales_amount").alias("rev"), F.sum("profit").alias("prof"), F.sum("quantity").alias("units"))
    )
    cal = dim_date.select("date_key", "month_start", "year", "month", "year_month")
    monthly = (
        per_order.join(cal, "date_key", "inner")
        .groupBy("month_start", "year", "month", "year_month")
        .agg(
            F.sum("rev").alias("_revenue"),
            F.sum("prof").alias("_profit"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("units").cast("bigint").alias("units_sold"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
    )
    return kpis_from_monthly(monthly)


def kpis_from_monthly(monthly: DataFrame) -> DataFrame:
    """The monthly KPI columns from per-month sums and counts.

    ``monthly`` has month_start, year, month, year_month, _revenue, _profit,
    orders, units_sold and active_customers.  Growth looks 1 or 12 rows back
    in month order and YTD is a running sum per year; these windows run over
    one row per month.
    """
    order = Window.orderBy("month_start")
    ytd = Window.partitionBy("year").orderBy("month_start").rangeBetween(Window.unboundedPreceding, 0)
    prev1 = F.lag("_revenue", 1).over(order)
    prev12 = F.lag("_revenue", 12).over(order)
    return monthly.select(
        "month_start",
        "year",
        "month",
        "year_month",
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
        "orders",
        "units_sold",
        "active_customers",
        div_round("_revenue", "orders").alias("avg_order_value"),
        pct(c("_revenue") - prev1, prev1).alias("revenue_mom_pct"),
        pct(c("_revenue") - prev12, prev12).alias("revenue_yoy_pct"),
        money(F.sum("_revenue").over(ytd)).alias("revenue_ytd"),
    )


def category_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per category and subcategory: volume, revenue, profit, margin, profit share and rank."""
    per_product = (
        fact.where(_net())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"), *_sums())
    )
    grouped = (
        per_product.join(dim_product, "product_id", "inner")
        .groupBy("product_category", "product_subcategory")
        .agg(
            F.sum("n").cast("bigint").alias("transactions"),
            F.sum("units").cast("bigint").alias("units_sold"),
            F.sum("_revenue").alias("_revenue"),
            F.sum("_profit").alias("_profit"),
        )
    )
    total = F.sum("_profit").over(Window.partitionBy())
    return grouped.select(
        "product_category",
        "product_subcategory",
        "transactions",
        "units_sold",
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
        pct("_profit", total).alias("share_of_total_profit_pct"),
        _rank_desc("_profit").alias("profit_rank"),
    )


def product_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product: units, revenue, profit, margin, average discount and rating, and profit ranks."""
    per_product = (
        fact.where(_net())
        .groupBy("product_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units_sold"),
            *_sums(),
            exact_mean("discount_percentage").alias("avg_discount_pct"),
            exact_mean("customer_rating").alias("avg_rating"),
        )
    )
    joined = per_product.join(dim_product, "product_id", "inner")
    return joined.select(
        "product_id",
        "product_name",
        "product_category",
        "product_subcategory",
        "units_sold",
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
        "avg_discount_pct",
        "avg_rating",
        _rank_desc("_profit").alias("profit_rank_desc"),
        _rank_asc("_profit").alias("profit_rank_asc"),
        _rank_desc("_profit", "product_category").alias("rank_in_category"),
    )


def store_region_performance(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per store: orders, revenue, profit, margin, order value, delivery, rating and profit ranks."""
    per_store = (
        fact.where(_net())
        .groupBy("store_id")
        .agg(
            F.count_distinct(F.struct("customer_id", "date_key")).alias("orders"),
            *_sums(),
            exact_mean("delivery_days").alias("avg_delivery_days"),
            exact_mean("customer_rating").alias("avg_rating"),
        )
    )
    joined = per_store.join(dim_store, "store_id", "inner")
    return joined.select(
        "store_id",
        "store_name",
        "country",
        "region",
        "city",
        "orders",
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
        div_round("_revenue", "orders").alias("avg_order_value"),
        "avg_delivery_days",
        "avg_rating",
        _rank_desc("_profit").alias("profit_rank"),
        _rank_desc("_profit", "country").alias("profit_rank_in_country"),
    )


def discount_impact(fact: DataFrame) -> DataFrame:
    """Per discount percentage: volume, revenue, profit, margin and loss-making share."""
    grouped = (
        fact.where(_net())
        .groupBy("discount_percentage")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            exact_mean("quantity").alias("avg_units_per_txn"),
            *_sums(),
            exact_mean("profit").alias("avg_profit_per_txn"),
            F.count_if(c("profit") < 0).cast("bigint").alias("loss_making_txns"),
        )
    )
    return grouped.select(
        "discount_percentage",
        "transactions",
        "units_sold",
        "avg_units_per_txn",
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
        "avg_profit_per_txn",
        "loss_making_txns",
        pct("loss_making_txns", "transactions").alias("loss_making_pct"),
    )


RFM_FALLBACK = "Needs Attention"


def rfm_segment(r: F.Column, f: F.Column, m: F.Column) -> F.Column:
    """First matching RFM segment for scores r, f and m (5 is best)."""
    rules = [
        ("Champions", (r >= 4) & (f >= 4) & (m >= 4)),
        ("Loyal", (r >= 3) & (f >= 3)),
        ("New / Promising", (r >= 4) & (f <= 2)),
        ("At Risk", (r <= 2) & (f >= 4)),
        ("Lost", (r <= 2) & (f <= 2)),
    ]
    expr = None
    for label, cond in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(RFM_FALLBACK))


def customer_rfm(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintile scores and segment per buying customer.

    Recency is measured from the last order date of any fact row, cancelled
    included.  Each score orders all customers once (recency descending,
    frequency and monetary ascending, ties by customer id) and cuts them into
    equal-count tiles, the first ``n % buckets`` one larger; the ordering is
    a distributed exact ranking, not a single-task window.
    """
    dates = dim_date.select("date_key", "full_date")
    end_date = fact.join(dates, "date_key", "inner").agg(F.max("full_date").alias("end_date"))
    per_day = fact.where(_net()).groupBy("customer_id", "date_key").agg(F.sum("sales_amount").alias("rev"))
    per_customer = (
        per_day.join(dates, "date_key", "inner")
        .groupBy("customer_id")
        .agg(
            F.max("full_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("rev").alias("_monetary"),
        )
    )
    base = (
        per_customer.join(dim_customer.select("customer_id"), "customer_id", "left_semi")
        .crossJoin(F.broadcast(end_date))
        .withColumn("recency_days", F.datediff("end_date", "last_order_date").cast("int"))
        .drop("end_date")
    )
    scored = exact_ntile(
        base,
        buckets,
        {
            "r_score": [c("recency_days").desc_nulls_first(), c("customer_id").asc_nulls_last()],
            "f_score": [c("frequency").asc_nulls_last(), c("customer_id").asc_nulls_last()],
            "m_score": [c("_monetary").asc_nulls_last(), c("customer_id").asc_nulls_last()],
        },
    )
    return scored.join(dim_customer, "customer_id").select(
        "customer_id",
        "customer_name",
        "customer_gender",
        "age_band",
        "latest_segment",
        "last_order_date",
        "recency_days",
        "frequency",
        money("_monetary").alias("monetary"),
        div_round("_monetary", "frequency").alias("avg_order_value"),
        "r_score",
        "f_score",
        "m_score",
        rfm_segment(c("r_score"), c("f_score"), c("m_score")).alias("rfm_segment"),
    )


def return_cancel_rates(fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per category, country and region over all rows: cancellation, return and mismatch rates.

    The return rate counts every returned row, cancelled ones included, over
    the rows not cancelled, so it can exceed 100.  The fact is reduced to
    (product, store) first, then joined to both dimensions.
    """
    per_key = fact.groupBy("product_id", "store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(c("is_cancelled")).alias("cancelled"),
        F.count_if(c("is_returned")).alias("returned"),
        F.count_if(c("status_return_mismatch")).alias("mismatch"),
        F.count_if(~c("is_cancelled")).alias("kept"),
        F.sum(F.when(c("is_returned") & ~c("is_cancelled"), c("sales_amount"))).alias("ret_rev"),
    )
    grouped = (
        per_key.join(dim_product.select("product_id", "product_category"), "product_id", "inner")
        .join(dim_store.select("store_id", "country", "region"), "store_id", "inner")
        .groupBy("product_category", "country", "region")
        .agg(
            F.sum("n").cast("bigint").alias("transactions"),
            F.sum("cancelled").cast("bigint").alias("cancelled_txns"),
            F.sum("returned").cast("bigint").alias("returned_txns"),
            F.sum("mismatch").cast("bigint").alias("status_mismatch_txns"),
            F.sum("kept").alias("_kept"),
            F.sum("ret_rev").alias("_ret_rev"),
        )
    )
    return grouped.select(
        "product_category",
        "country",
        "region",
        "transactions",
        "cancelled_txns",
        "returned_txns",
        "status_mismatch_txns",
        pct("cancelled_txns", "transactions").alias("cancel_rate_pct"),
        pct("returned_txns", "_kept").alias("return_rate_pct"),
        money(F.coalesce(c("_ret_rev"), F.lit(0))).alias("returned_revenue"),
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    """Per payment method and channel: share of transactions, revenue and average value."""
    grouped = (
        fact.where(_net())
        .groupBy("payment_method", "sales_channel")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("sales_amount").alias("_revenue"))
    )
    total = F.sum("transactions").over(Window.partitionBy())
    return grouped.select(
        "payment_method",
        "sales_channel",
        "transactions",
        pct("transactions", total).alias("pct_of_transactions"),
        money("_revenue").alias("net_revenue"),
        div_round("_revenue", "transactions").alias("avg_transaction_value"),
    )


def delivery_performance(fact: DataFrame) -> DataFrame:
    """Per shipping method over all rows: delivery time, cancellation, return and rating.

    Unlike the category report, the return rate here counts only rows
    returned and not cancelled.
    """
    kept = ~c("is_cancelled")
    grouped = fact.groupBy("shipping_method").agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_mean("delivery_days").alias("avg_delivery_days"),
        F.median("delivery_days").alias("_median"),
        F.count_if(c("is_cancelled")).alias("_cancelled"),
        F.count_if(c("is_returned") & kept).alias("_returned"),
        F.count_if(c("is_cancelled") == F.lit(False)).alias("_kept"),
        exact_mean(F.when(kept, c("customer_rating"))).alias("avg_rating"),
    )
    return grouped.select(
        "shipping_method",
        "transactions",
        "avg_delivery_days",
        money("_median", 1).alias("median_delivery_days"),
        pct("_cancelled", "transactions").alias("cancel_rate_pct"),
        pct("_returned", "_kept").alias("return_rate_pct"),
        "avg_rating",
    )


LOOKUP_COLUMNS = ("customer", "product", "order")


def sales_lookup(
    fact: DataFrame, customer_id: str | None = None, product_id: str | None = None, order_id: str | None = None
) -> DataFrame:
    """All fact rows of one customer, one product and one order.

    ``looked_up_by`` says which of the three a row was found by; a transaction
    can appear under several.  A value that is not given is the greatest of its
    column.  Values are compared exactly, and each search is a filter on its own
    scan, so it reads only the row groups that may hold the value.
    """
    given = {"customer": customer_id, "product": product_id, "order": order_id}
    missing = [name for name, value in given.items() if value is None]
    if missing:
        greatest = fact.agg(*[F.max(f"{name}_id").alias(name) for name in missing]).first()
        given |= greatest.asDict()
    found = [
        fact.where(c(f"{name}_id") == F.lit(given[name])).select(
            F.lit(name).alias("looked_up_by"),
            "transaction_id",
            "order_id",
            "customer_id",
            "product_id",
            "store_id",
            "date_key",
            "quantity",
            "sales_amount",
            "order_status",
            "return_flag",
        )
        for name in LOOKUP_COLUMNS
    ]
    return found[0].unionAll(found[1]).unionAll(found[2])
