"""Analyses over the warehouse beyond the nine published reports.

Each is an aggregate of the fact (or of the raw feed for feed-health
analyses), reduced first and joined to small dimensions afterwards.  Windows
only run over the aggregated output, which is bounded by the number of
stores, products, categories or months, except where noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.numeric import div_round, exact_mean, money, pct

c = F.col


def _net() -> Column:
    """Rows that count as revenue (not cancelled)."""
    return c("is_net_revenue")


def _rank_desc(col: str, *partition: str, nulls_first: bool = True) -> Column:
    order = c(col).desc_nulls_first() if nulls_first else c(col).desc_nulls_last()
    return F.rank().over(Window.partitionBy(*partition).orderBy(order)).cast("bigint")


# ---------------------------------------------------------------------------
# Feed health.


ATTRIBUTE_SETS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("store_id", ("store_name", "country", "region", "city")),
    ("product_id", ("product_name", "product_category", "product_subcategory")),
    ("customer_id", ("customer_name", "customer_gender", "customer_age")),
)


def attribute_variants(dedup: DataFrame) -> DataFrame:
    """Keys carrying more than one distinct raw value of an attribute that should be one-to-one.

    Values are compared exactly as sent.  The (key, attribute, value) triples
    are made distinct first, so a hot key contributes one row per distinct
    value rather than per transaction before values are gathered.
    """
    parts = []
    for key, attrs in ATTRIBUTE_SETS:
        stacked = dedup.select(
            F.lit(key).alias("key_column"),
            c(key).alias("key_value"),
            F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), c(a).alias("value")) for a in attrs])),
        )
        parts.append(stacked)
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    distinct = values.where(c("value").isNotNull()).distinct()
    return (
        distinct.groupBy("key_column", "key_value", "attribute")
        .agg(F.count(F.lit(1)).alias("distinct_values"), F.sort_array(F.collect_list("value")).alias("values_seen"))
        .where(c("distinct_values") > 1)
        .select("key_column", "key_value", "attribute", c("distinct_values").cast("bigint"), "values_seen")
    )


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """How late raw feed rows arrive after their order moment, per order month.

    The order moment is order_date at order_time (midnight when the time is
    NULL); an unparseable date goes to a NULL month.
    """
    day = F.try_to_date(F.trim(c("order_date")), "yyyy-MM-dd")
    clock = F.try_to_timestamp(F.trim(c("order_time")), F.lit("H:m:s"))
    moment = F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.coalesce(F.hour(clock), F.lit(0)),
        F.coalesce(F.minute(clock), F.lit(0)),
        F.coalesce(F.second(clock), F.lit(0)),
    )
    delay_secs = F.timestamp_diff("SECOND", moment, c("received_at"))
    rows = feed.select(
        F.date_format(day, "yyyy-MM").alias("order_month"),
        F.when(day.isNotNull(), delay_secs).alias("delay_secs"),
    )
    return rows.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_if(c("delay_secs") > 48 * 3600).cast("bigint").alias("late_rows"),
        F.count_if(c("delay_secs") > 2160 * 3600).cast("bigint").alias("very_late_rows"),
        F.floor(F.max("delay_secs") / 3600).cast("bigint").alias("max_delay_hours"),
        F.count_if(c("delay_secs") < 0).cast("bigint").alias("early_rows"),
    )


# ---------------------------------------------------------------------------
# Promotions and discounts.


def promo_season_margin(
    fact: DataFrame,
    dim_date: DataFrame,
    base_months: tuple[int, ...] = (10,),
    promo_months: tuple[int, ...] = (11, 12),
    deep_pct: int = 20,
) -> DataFrame:
    """Each year's baseline months against its promotion season.

    Margin, mean discount, share of orders (customer-days) with a line at
    ``deep_pct`` or more off, profit per month of the period and the change in
    monthly profit.  Net rows are reduced to one row per order first; an order
    falls on one day and so in one period.
    """
    cal = dim_date.select("date_key", "year", "month")
    period = F.when(c("month").isin(*base_months), F.lit("base")).when(
        c("month").isin(*promo_months), F.lit("promo")
    )
    orders = (
        fact.where(_net())
        .join(cal, "date_key", "inner")
        .withColumn("period", period)
        .where(c("period").isNotNull())
        .groupBy("year", "period", "customer_id", "date_key")
        .agg(
            F.sum("sales_amount").alias("rev"),
            F.sum("profit").alias("prof"),
            F.sum("discount_percentage").alias("disc_sum"),
            F.count("discount_percentage").alias("disc_n"),
            F.max(c("discount_percentage") >= deep_pct).alias("deep"),
        )
    )

    def of(p: str, col: Column) -> Column:
        return F.when(c("period") == p, col)

    per_year = orders.groupBy("year").agg(
        *[
            agg.alias(f"{p}_{name}")
            for p in ("base", "promo")
            for name, agg in (
                ("rev", F.sum(of(p, c("rev")))),
                ("prof", F.sum(of(p, c("prof")))),
                ("disc_sum", F.sum(of(p, c("disc_sum")))),
                ("disc_n", F.sum(of(p, c("disc_n")))),
                ("orders", F.count(of(p, F.lit(1)))),
                ("deep", F.count_if(of(p, c("deep")))),
            )
        ]
    )
    base_monthly = c("base_prof") / len(base_months)
    promo_monthly = c("promo_prof") / len(promo_months)
    return per_year.select(
        c("year").cast("int").alias("year"),
        pct("base_prof", "base_rev").alias("base_margin_pct"),
        pct("promo_prof", "promo_rev").alias("promo_margin_pct"),
        div_round("base_disc_sum", "base_disc_n").alias("base_avg_discount_pct"),
        div_round("promo_disc_sum", "promo_disc_n").alias("promo_avg_discount_pct"),
        pct("base_deep", "base_orders").alias("base_deep_order_pct"),
        pct("promo_deep", "promo_orders").alias("promo_deep_order_pct"),
        div_round("base_prof", F.lit(len(base_months))).alias("base_monthly_profit"),
        div_round("promo_prof", F.lit(len(promo_months))).alias("promo_monthly_profit"),
        pct(promo_monthly - base_monthly, base_monthly).alias("profit_change_pct"),
    )


def inventory_vs_discount(fact: DataFrame, band_edges: tuple[int, ...] = (50, 100, 200)) -> DataFrame:
    """Stock level bands crossed with discount tiers: volume, revenue, profit and margin."""
    level = c("inventory_level")
    band = F.when(level.isNull(), F.lit("Unknown"))
    lower = 0
    for edge in band_edges:
        band = band.when(level < edge, F.lit(f"{lower}-{edge - 1}"))
        lower = edge
    band = band.otherwise(F.lit(f"{lower}+"))
    grouped = (
        fact.where(_net())
        .withColumn("stock_band", band)
        .groupBy("stock_band", "discount_percentage")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            exact_mean("quantity").alias("avg_units_per_txn"),
            F.sum("sales_amount").alias("_revenue"),
            F.sum("profit").alias("_profit"),
        )
    )
    return grouped.select(
        "stock_band",
        "discount_percentage",
        "transactions",
        "units_sold",
        "avg_units_per_txn",
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
    )


def margin_guardrail(fact: DataFrame, floor_pct: int = 16) -> DataFrame:
    """Per promotion code, net transactions whose margin falls below ``floor_pct`` percent."""
    below = c("profit") * 100 < c("sales_amount") * floor_pct
    grouped = (
        fact.where(_net())
        .groupBy("promotion_code")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(below).cast("bigint").alias("below_floor_txns"),
            F.sum("sales_amount").alias("_revenue"),
            F.sum("profit").alias("_profit"),
        )
    )
    return grouped.select(
        "promotion_code",
        "transactions",
        "below_floor_txns",
        pct("below_floor_txns", "transactions").alias("below_floor_pct"),
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
    )


def promotion_code_performance(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per year and promotion code: volume, customers, revenue, margin, discount depth, tier mismatches.

    A code ending in digits names a tier; a row whose discount differs from
    that number is a mismatch.  Codes without trailing digits and NULL
    discounts never mismatch.
    """
    digits = F.regexp_extract(c("promotion_code"), r"(\d+)$", 1)
    tier = F.when(digits != "", digits.try_cast("decimal(38,2)"))
    mismatch = tier.isNotNull() & c("discount_percentage").isNotNull() & (tier != c("discount_percentage"))
    grouped = (
        fact.where(_net())
        .join(dim_date.select("date_key", "year"), "date_key", "inner")
        .groupBy("year", "promotion_code")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.sum("sales_amount").alias("_revenue"),
            F.sum("profit").alias("_profit"),
            exact_mean("discount_percentage").alias("avg_discount_pct"),
            F.count_if(mismatch).cast("bigint").alias("tier_mismatch_txns"),
        )
    )
    return grouped.select(
        c("year").cast("int").alias("year"),
        "promotion_code",
        "transactions",
        "customers",
        "units_sold",
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
        "avg_discount_pct",
        "tier_mismatch_txns",
    )


def discount_elasticity(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per category, how units per transaction respond to the discount.

    Least-squares slope of quantity on discount and their correlation over
    rows with both set, plus mean units with and without a discount.  Spark's
    regression aggregates combine partially, so no group is gathered.
    """
    x, y = c("discount_percentage").cast("double"), c("quantity").cast("double")
    both = x.isNotNull() & y.isNotNull()
    grouped = (
        fact.where(_net())
        .join(dim_product.select("product_id", "product_category"), "product_id", "inner")
        .groupBy("product_category")
        .agg(
            F.regr_count(y, x).alias("pairs"),
            F.regr_slope(y, x).alias("_slope"),
            F.var_pop(F.when(both, x)).alias("_vx"),
            F.var_pop(F.when(both, y)).alias("_vy"),
            F.covar_pop(F.when(both, x), F.when(both, y)).alias("_cov"),
            F.avg(F.when(x == 0, y)).alias("mean_units"),
            F.avg(F.when(x > 0, y)).alias("mean_units_discounted"),
        )
    )
    enough = c("pairs") >= 2
    return grouped.select(
        "product_category",
        c("pairs").cast("bigint").alias("pairs"),
        F.when(enough & (c("_vx") > 0), c("_slope")).alias("slope_units_per_pct"),
        F.when(enough & (c("_vx") > 0) & (c("_vy") > 0), c("_cov") / F.sqrt(c("_vx") * c("_vy"))).alias("corr"),
        "mean_units",
        "mean_units_discounted",
    )


# ---------------------------------------------------------------------------
# Stores, channels, representatives, payments.


def channel_region_profit(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue, profit, margin and profit rank by country, region and sales channel."""
    per_store = (
        fact.where(_net())
        .groupBy("store_id", "sales_channel")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sales_amount").alias("rev"), F.sum("profit").alias("prof"))
    )
    grouped = (
        per_store.join(dim_store.select("store_id", "country", "region"), "store_id", "inner")
        .groupBy("country", "region", "sales_channel")
        .agg(
            F.sum("n").cast("bigint").alias("transactions"),
            F.sum("rev").alias("_revenue"),
            F.sum("prof").alias("_profit"),
        )
    )
    return grouped.select(
        "country",
        "region",
        "sales_channel",
        "transactions",
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
        _rank_desc("_profit").alias("profit_rank"),
        _rank_desc("_profit", "country", "region").alias("channel_rank_in_region"),
    )


def sales_rep_performance(fact: DataFrame) -> DataFrame:
    """Sales representatives ranked by net revenue within their store."""
    grouped = (
        fact.where(_net())
        .groupBy("store_id", "sales_representative")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct(F.struct("customer_id", "date_key")).alias("orders"),
            F.sum("sales_amount").alias("_revenue"),
            F.sum("profit").alias("_profit"),
            exact_mean("discount_percentage").alias("avg_discount_pct"),
            exact_mean("customer_rating").alias("avg_rating"),
        )
    )
    return grouped.select(
        "store_id",
        "sales_representative",
        "transactions",
        "orders",
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
        "avg_discount_pct",
        "avg_rating",
        _rank_desc("_revenue", "store_id").alias("rank_in_store"),
    )


def payment_revenue_share(fact: DataFrame) -> DataFrame:
    """Each payment method's share of net transactions and of net revenue."""
    grouped = (
        fact.where(_net())
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("sales_amount").alias("_revenue"))
    )
    everything = Window.partitionBy()
    return grouped.select(
        "payment_method",
        "transactions",
        pct("transactions", F.sum("transactions").over(everything)).alias("pct_of_transactions"),
        money("_revenue").alias("net_revenue"),
        pct("_revenue", F.sum("_revenue").over(everything)).alias("revenue_share_pct"),
        div_round("_revenue", "transactions").alias("avg_transaction_value"),
    )


def hourly_sales_profile(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Net sales by ISO weekday and hour of day.

    Rows are first reduced to (day, hour, customer), so within a weekday and
    hour each reduced row is one distinct order and orders is a plain count.
    """
    hour = F.when(c("order_time").isNotNull(), F.substring("order_time", 1, 2).cast("int"))
    per_order_hour = (
        fact.where(_net())
        .withColumn("order_hour", hour)
        .groupBy("date_key", "order_hour", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sales_amount").alias("rev"), F.sum("profit").alias("prof"))
    )
    grouped = (
        per_order_hour.join(dim_date.select("date_key", "weekday_num"), "date_key", "inner")
        .groupBy("weekday_num", "order_hour")
        .agg(
            F.sum("n").cast("bigint").alias("transactions"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("rev").alias("_revenue"),
            F.sum("prof").alias("_profit"),
        )
    )
    return grouped.select(
        c("weekday_num").cast("int").alias("weekday_num"),
        c("order_hour").cast("int").alias("order_hour"),
        "transactions",
        "orders",
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_revenue", F.sum("_revenue").over(Window.partitionBy())).alias("share_of_revenue_pct"),
    )


# ---------------------------------------------------------------------------
# Products and returns.


def product_margin_volume_rank(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Products ranked by margin and by units, overall and within their category.

    The margin used for ranking is the exact ratio carried to 18 places, so
    rounding to the displayed 2 places never creates or breaks a tie.
    """
    per_product = (
        fact.where(_net())
        .groupBy("product_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.sum("sales_amount").alias("_revenue"),
            F.sum("profit").alias("_profit"),
        )
    )
    ratio = F.when(
        c("_revenue") != 0,
        c("_profit").cast("decimal(20,2)") * 100 / c("_revenue").cast("decimal(20,2)"),
    )
    joined = per_product.join(dim_product.select("product_id", "product_name", "product_category"), "product_id")
    ranked = joined.withColumn("_margin", ratio)
    return ranked.select(
        "product_id",
        "product_name",
        "product_category",
        "units_sold",
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
        _rank_desc("_margin", nulls_first=False).alias("margin_rank"),
        _rank_desc("units_sold", nulls_first=False).alias("volume_rank"),
        _rank_desc("_margin", "product_category", nulls_first=False).alias("margin_rank_in_category"),
        _rank_desc("units_sold", "product_category", nulls_first=False).alias("volume_rank_in_category"),
    )


def return_reason_breakdown(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Returns (not cancelled) by category and cleaned reason, with revenue and share of the category."""
    per_product = (
        fact.where(c("is_returned") & ~c("is_cancelled"))
        .groupBy("product_id", "return_reason")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sales_amount").alias("rev"))
    )
    grouped = (
        per_product.join(dim_product.select("product_id", "product_category"), "product_id", "inner")
        .groupBy("product_category", "return_reason")
        .agg(F.sum("n").cast("bigint").alias("returns"), F.sum("rev").alias("_revenue"))
    )
    # Free-text reasons grow with the data, so a category's total is summed apart and joined back.
    totals = grouped.groupBy(c("product_category").alias("_category")).agg(F.sum("returns").alias("_returns"))
    return grouped.join(totals, c("product_category").eqNullSafe(c("_category"))).select(
        "product_category",
        "return_reason",
        "returns",
        money("_revenue").alias("returned_revenue"),
        pct("returns", "_returns").alias("share_of_category_pct"),
    )


def leakage_by_cause(financial: DataFrame) -> DataFrame:
    """Rows and money changed by each financial repair rule (a row may count under several)."""
    sales_diff = c("sales_amount_clean") - c("sales_amount_raw")
    profit_diff = c("profit_clean") - c("profit_raw")
    causes = [
        ("quantity_recovered", c("is_bad_qty") & ~c("quantity_clean").eqNullSafe(c("quantity_raw"))),
        ("discount_recovered", c("is_bad_disc") & ~c("discount_pct_clean").eqNullSafe(c("discount_pct_raw"))),
        ("sales_recomputed", ~c("sales_amount_clean").eqNullSafe(c("sales_amount_raw"))),
        ("profit_recomputed", ~c("profit_clean").eqNullSafe(c("profit_raw"))),
        ("unresolved", c("is_unresolved_amount")),
    ]
    aggs = []
    for i, (_, cond) in enumerate(causes):
        aggs += [
            F.count_if(cond).alias(f"n{i}"),
            F.sum(F.when(cond, sales_diff)).alias(f"s{i}"),
            F.sum(F.when(cond, profit_diff)).alias(f"p{i}"),
        ]
    totals = financial.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("cause"),
                c(f"n{i}").cast("bigint").alias("rows_affected"),
                money(F.coalesce(c(f"s{i}"), F.lit(0))).alias("sales_change"),
                money(F.coalesce(c(f"p{i}"), F.lit(0))).alias("profit_change"),
            )
            for i, (name, _) in enumerate(causes)
        ]
    )
    return totals.select(F.inline(rows))


# ---------------------------------------------------------------------------
# Customers and orders.


def customer_lifecycle(fact: DataFrame) -> DataFrame:
    """Label every transaction New (first order day of its customer) or Returning.

    The first day per customer is a partial aggregate joined back on the
    customer (NULL id is one customer); adaptive execution splits the guest
    account's skewed partition in that join.
    """
    first = fact.groupBy(c("customer_id").alias("_cust")).agg(F.min("date_key").alias("first_date_key"))
    joined = fact.join(first, fact["customer_id"].eqNullSafe(first["_cust"]), "left")
    lifecycle = (
        F.when(c("date_key").isNull(), F.lit(None).cast("string"))
        .when(c("date_key") == c("first_date_key"), F.lit("New"))
        .when(c("date_key") > c("first_date_key"), F.lit("Returning"))
    )
    return joined.select("transaction_id", "customer_id", "date_key", "first_date_key", lifecycle.alias("lifecycle"))


def order_id_audit(fact: DataFrame) -> DataFrame:
    """How far order ids disagree with the customer-day definition of an order.

    Counts order ids spanning customers or days and their rows, and compares
    average order value under both definitions.
    """
    per_id = (
        fact.where(c("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.min("customer_id") != F.max("customer_id"), F.lit(False)).alias("custs"),
            F.coalesce(F.min("date_key") != F.max("date_key"), F.lit(False)).alias("days"),
        )
        .withColumn("spanning", c("custs") | c("days"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("order_ids"),
            F.count_if(c("spanning")).cast("bigint").alias("spanning_order_ids"),
            F.coalesce(F.sum(F.when(c("spanning"), c("rows"))), F.lit(0)).cast("bigint").alias("rows_affected"),
        )
    )
    net = fact.where(_net()).agg(
        F.sum("sales_amount").alias("_revenue"),
        F.count_distinct("order_id").alias("orders_by_order_id"),
        F.count_distinct(F.struct("customer_id", "date_key")).alias("orders_by_customer_day"),
    )
    return per_id.crossJoin(net).select(
        "order_ids",
        "spanning_order_ids",
        "rows_affected",
        money("_revenue").alias("net_revenue"),
        c("orders_by_order_id").cast("bigint").alias("orders_by_order_id"),
        c("orders_by_customer_day").cast("bigint").alias("orders_by_customer_day"),
        div_round("_revenue", "orders_by_order_id").alias("aov_by_order_id"),
        div_round("_revenue", "orders_by_customer_day").alias("aov_by_customer_day"),
    )


def basket_size_profile(fact: DataFrame) -> DataFrame:
    """Orders (customer-days) grouped by their number of lines, with units and value."""
    baskets = (
        fact.where(_net())
        .groupBy("customer_id", "date_key")
        .agg(
            F.count(F.lit(1)).alias("basket_lines"),
            F.sum("quantity").alias("units"),
            F.sum("sales_amount").alias("value"),
        )
    )
    grouped = baskets.groupBy("basket_lines").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_mean("units").alias("avg_units_per_order"),
        exact_mean("value").alias("avg_order_value"),
        F.sum("value").alias("_revenue"),
    )
    return grouped.select(
        c("basket_lines").cast("bigint").alias("basket_lines"),
        "orders",
        "avg_units_per_order",
        "avg_order_value",
        pct("orders", F.sum("orders").over(Window.partitionBy())).alias("share_of_orders_pct"),
        money("_revenue").alias("net_revenue"),
    )


def segment_demographics(dim_customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers by latest segment, age band and gender, with their buying value."""
    buying = (
        fact.where(_net())
        .groupBy("customer_id")
        .agg(F.sum("sales_amount").alias("rev"), F.sum("profit").alias("prof"), F.lit(True).alias("bought"))
    )
    grouped = (
        dim_customer.join(buying, "customer_id", "left")
        .groupBy("latest_segment", "age_band", "customer_gender")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(c("bought")).cast("bigint").alias("buying_customers"),
            F.sum("rev").alias("_revenue"),
            F.sum("prof").alias("_profit"),
        )
    )
    return grouped.select(
        "latest_segment",
        "age_band",
        "customer_gender",
        "customers",
        "buying_customers",
        money(F.coalesce(c("_revenue"), F.lit(0))).alias("net_revenue"),
        money(F.coalesce(c("_profit"), F.lit(0))).alias("net_profit"),
        div_round("_revenue", "buying_customers").alias("revenue_per_buying_customer"),
    )


def repeat_buyer_mix(rfm: DataFrame, fact: DataFrame) -> DataFrame:
    """Each RFM segment split into repeat (2+ orders) and one-time buyers."""
    per_customer = (
        fact.where(_net())
        .groupBy("customer_id")
        .agg(
            F.sum("sales_amount").alias("rev"),
            F.sum("profit").alias("prof"),
            F.sum("discount_percentage").alias("disc_sum"),
            F.count("discount_percentage").alias("disc_n"),
        )
    )
    typed = rfm.select(
        "customer_id",
        "rfm_segment",
        F.when(c("frequency") >= 2, F.lit("Repeat")).otherwise(F.lit("One-time")).alias("buyer_type"),
    )
    grouped = (
        typed.join(per_customer, "customer_id", "left")
        .groupBy("rfm_segment", "buyer_type")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("rev").alias("_revenue"),
            F.sum("prof").alias("_profit"),
            F.sum("disc_sum").alias("_disc_sum"),
            F.sum("disc_n").alias("_disc_n"),
        )
    )
    return grouped.select(
        "rfm_segment",
        "buyer_type",
        "customers",
        pct("customers", F.sum("customers").over(Window.partitionBy("rfm_segment"))).alias("share_of_segment_pct"),
        money("_revenue").alias("net_revenue"),
        money("_profit").alias("net_profit"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
        div_round("_disc_sum", "_disc_n").alias("avg_discount_pct"),
    )


# ---------------------------------------------------------------------------
# Delivery.


def delivery_rating_correlation(fact: DataFrame) -> DataFrame:
    """Per shipping method, correlation of delivery days with rating, cancellation and return."""
    days = c("delivery_days").cast("double")
    kept = c("is_cancelled") == F.lit(False)
    rating = F.when(kept, c("customer_rating").cast("double"))
    cancelled = c("is_cancelled").cast("double")
    returned = F.when(kept, c("is_returned").cast("double"))

    def pair_stats(y: Column, name: str) -> list[Column]:
        both = days.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, days), F.when(both, y)
        return [
            F.count(xs).alias(f"rows_{name}"),
            F.covar_pop(xs, ys).alias(f"_cov_{name}"),
            F.var_pop(xs).alias(f"_vx_{name}"),
            F.var_pop(ys).alias(f"_vy_{name}"),
        ]

    grouped = fact.groupBy("shipping_method").agg(
        *pair_stats(rating, "rating"), *pair_stats(cancelled, "cancelled"), *pair_stats(returned, "returned")
    )

    def guarded(name: str) -> Column:
        ok = (c(f"rows_{name}") >= 2) & (c(f"_vx_{name}") > 0) & (c(f"_vy_{name}") > 0)
        return F.when(ok, c(f"_cov_{name}") / F.sqrt(c(f"_vx_{name}") * c(f"_vy_{name}")))

    return grouped.select(
        "shipping_method",
        c("rows_rating").cast("bigint").alias("rows_rating"),
        guarded("rating").alias("corr_days_rating"),
        c("rows_cancelled").cast("bigint").alias("rows_cancelled"),
        guarded("cancelled").alias("corr_days_cancelled"),
        c("rows_returned").cast("bigint").alias("rows_returned"),
        guarded("returned").alias("corr_days_returned"),
    )


# ---------------------------------------------------------------------------
# Stores by day.


def store_daily_revenue(clean: DataFrame) -> DataFrame:
    """Net transactions, revenue and profit per order day and store."""
    return (
        clean.where(_net())
        .groupBy("order_date", "store_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            money(F.sum("sales_amount")).alias("net_revenue"),
            money(F.sum("profit")).alias("net_profit"),
        )
    )


# ---------------------------------------------------------------------------
# Promotion targeting.


def rfm_discount_targeting(rfm: DataFrame, fact: DataFrame, deep_pct: int = 20) -> DataFrame:
    """Per RFM segment, how deep the discounts its customers received were and what they cost in margin.

    Shows whether deep markdowns reach the segments meant to be reactivated
    (At Risk, Lost) or leak to Champions and Loyal customers who would buy
    anyway.  Net rows are reduced per customer first, then joined to the
    segment of each customer.
    """
    per_customer = (
        fact.where(_net())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(c("discount_percentage") >= deep_pct).alias("deep"),
            F.sum("discount_percentage").alias("disc_sum"),
            F.count("discount_percentage").alias("disc_n"),
            F.sum("sales_amount").alias("rev"),
            F.sum("profit").alias("prof"),
            F.sum(F.when(c("discount_percentage") >= deep_pct, c("profit"))).alias("deep_prof"),
            F.sum(F.when(c("discount_percentage") >= deep_pct, c("sales_amount"))).alias("deep_rev"),
        )
    )
    grouped = (
        rfm.select("customer_id", "rfm_segment")
        .join(per_customer, "customer_id", "inner")
        .groupBy("rfm_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("n").cast("bigint").alias("transactions"),
            F.sum("deep").cast("bigint").alias("deep_discount_txns"),
            F.sum("disc_sum").alias("_disc_sum"),
            F.sum("disc_n").alias("_disc_n"),
            F.sum("rev").alias("_revenue"),
            F.sum("prof").alias("_profit"),
            F.sum("deep_rev").alias("_deep_rev"),
            F.sum("deep_prof").alias("_deep_prof"),
        )
    )
    return grouped.select(
        "rfm_segment",
        "customers",
        "transactions",
        "deep_discount_txns",
        pct("deep_discount_txns", "transactions").alias("deep_discount_pct"),
        div_round("_disc_sum", "_disc_n").alias("avg_discount_pct"),
        money("_revenue").alias("net_revenue"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
        pct("_deep_prof", "_deep_rev").alias("deep_discount_margin_pct"),
    )


ORDER_VALUE_EDGES: tuple[int, ...] = (50, 100, 200, 500)


def order_value_bands(fact: DataFrame, edges: tuple[int, ...] = ORDER_VALUE_EDGES) -> DataFrame:
    """Orders (customer-days) by value band, with their lines, margin and discount depth.

    Sizes the effect of a basket threshold ("spend over X"): how many orders
    sit just below each edge and what margin and discount they carry.
    """
    orders = (
        fact.where(_net())
        .groupBy("customer_id", "date_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_amount").alias("value"),
            F.sum("profit").alias("prof"),
            F.sum("discount_percentage").alias("disc_sum"),
            F.count("discount_percentage").alias("disc_n"),
        )
    )
    band = F.when(c("value").isNull(), F.lit("Unknown"))
    lower = 0
    for edge in edges:
        band = band.when(c("value") < edge, F.lit(f"{lower}-{edge}"))
        lower = edge
    band = band.otherwise(F.lit(f"{lower}+"))
    grouped = orders.withColumn("value_band", band).groupBy("value_band").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("value").alias("_revenue"),
        F.sum("prof").alias("_profit"),
        F.sum("disc_sum").alias("_disc_sum"),
        F.sum("disc_n").alias("_disc_n"),
    )
    return grouped.select(
        "value_band",
        "orders",
        "lines",
        money("_revenue").alias("net_revenue"),
        div_round("_revenue", "orders").alias("avg_order_value"),
        pct("_profit", "_revenue").alias("profit_margin_pct"),
        div_round("_disc_sum", "_disc_n").alias("avg_discount_pct"),
        pct("orders", F.sum("orders").over(Window.partitionBy())).alias("share_of_orders_pct"),
    )
