"""Analyses of buying behaviour: cohorts, baskets, markdown targeting and late restatements.

Each reduces the fact (or the raw feed) to one row per customer-month, basket
or transaction before anything is joined back, so a key that holds many rows,
such as the guest account, is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.casts import strict_date
from tillwright.functions.numeric import div_round, money, pct
from tillwright.functions.rules import DEFAULT_RULES, Rules
from tillwright.functions.text import clean_label
from tillwright.operators.cleaning import dedup_feed, feed_arrival_order, typed_columns
from tillwright.operators.financial import business_flags, repair_financials
from tillwright.operators.ranking import exact_ntile
from tillwright.sources.feed import FEED_COLUMNS
from tillwright.sources.warehouse import materialized, split_repeated

c = F.col


def _total(value: F.Column) -> F.Column:
    """Aggregate: the sum of ``value``, 0 if nothing is left."""
    return F.coalesce(F.sum(value), F.lit(0).cast("decimal(38,2)"))


def cohort_retention(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Customers by month of first purchase: who returns in later months, and what the cohort has spent.

    Net rows are reduced to one row per customer and month first.  The running
    revenue is a window over cohort and month, which the calendar bounds.
    """
    monthly = (
        fact.where(c("is_net_revenue") & c("customer_id").isNotNull())
        .join(dim_date.select("date_key", "month_start"), "date_key")
        .groupBy("customer_id", "month_start")
        .agg(F.sum("sales_amount").alias("revenue"), F.sum("profit").alias("profit"))
    )
    firsts = monthly.groupBy("customer_id").agg(F.min("month_start").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month_start", "cohort_month").cast("int")
    active = (
        monthly.join(firsts, "customer_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            _total(c("revenue")).alias("revenue"),
            _total(c("profit")).alias("profit"),
        )
    )
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        active.join(sizes, "cohort_month")
        .withColumn("spent", F.sum("revenue").over(so_far))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            pct("active_customers", "cohort_size").alias("retention_pct"),
            money("revenue").alias("net_revenue"),
            money("profit").alias("net_profit"),
            div_round("spent", "cohort_size").alias("revenue_per_customer"),
        )
    )


def product_affinity(fact: DataFrame) -> DataFrame:
    """Pairs of products that share baskets, with support, confidence and lift.

    A basket is the set of products bought under one order id by one customer
    on one day; order ids alone are reused by unrelated orders.  Pairs are
    formed inside each basket's own product list, so their number depends on
    how long baskets are, not on how often a product sells.
    """
    keys = ["order_id", "customer_id", "date_key"]
    known = c("is_net_revenue")
    for name in [*keys, "product_id"]:
        known = known & c(name).isNotNull()
    baskets = fact.where(known).groupBy(*keys).agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    total = baskets.agg(F.count(F.lit(1)).alias("baskets"))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.where(F.size("products") > 1)
        .select("products", F.posexplode("products").alias("at", "product_a"))
        .select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_baskets"))
    )
    return (
        pairs.join(single.select(c("product").alias("product_a"), c("n").alias("baskets_a")), "product_a")
        .join(single.select(c("product").alias("product_b"), c("n").alias("baskets_b")), "product_b")
        .crossJoin(F.broadcast(total))
        .select(
            "product_a",
            "product_b",
            "pair_baskets",
            "baskets_a",
            "baskets_b",
            (c("pair_baskets") / c("baskets")).alias("support"),
            (c("pair_baskets") / c("baskets_a")).alias("confidence_a_to_b"),
            (c("pair_baskets") / c("baskets_b")).alias("confidence_b_to_a"),
            (c("pair_baskets").cast("double") * c("baskets") / (c("baskets_a").cast("double") * c("baskets_b"))).alias("lift"),
        )
    )


def markdown_by_sales_speed(fact: DataFrame, dim_date: DataFrame, groups: int = 5, deep_pct: int = 20) -> DataFrame:
    """Whether deep discounts go to slow-moving products or are spent on fast sellers.

    A product's speed is its units divided by the days from its first sale to
    the latest sale of any product.  Products are cut into ``groups`` of equal
    count, 1 the slowest.
    """
    deep = c("discount_percentage") >= deep_pct
    products = (
        fact.where(c("is_net_revenue") & c("product_id").isNotNull())
        .join(dim_date.select("date_key", "full_date"), "date_key")
        .groupBy("product_id")
        .agg(
            F.min("full_date").alias("first_sale"),
            F.max("full_date").alias("last_sale"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
            F.coalesce(F.sum(F.when(deep, c("quantity"))), F.lit(0)).alias("deep_units"),
            _total(c("sales_amount")).alias("revenue"),
            _total(c("profit")).alias("profit"),
            _total(F.when(deep, c("sales_amount"))).alias("deep_revenue"),
            _total(F.when(deep, c("profit"))).alias("deep_profit"),
        )
    )
    end = products.agg(F.max("last_sale").alias("end"))
    speed = c("units") / (F.datediff("end", "first_sale") + 1)
    ranked = exact_ntile(
        products.crossJoin(F.broadcast(end)).withColumn("speed", speed),
        groups,
        {"speed_group": [c("speed").asc(), c("product_id").asc()]},
    )
    sums = ("units", "deep_units", "revenue", "profit", "deep_revenue", "deep_profit")
    grouped = ranked.groupBy("speed_group").agg(F.count(F.lit(1)).alias("products"), *[F.sum(name).alias(name) for name in sums])
    return grouped.select(
        "speed_group",
        "products",
        c("units").cast("bigint").alias("units_sold"),
        money("revenue").alias("net_revenue"),
        pct("profit", "revenue").alias("profit_margin_pct"),
        c("deep_units").cast("bigint").alias("deep_units"),
        pct("deep_units", "units").alias("deep_units_pct"),
        money("deep_revenue").alias("deep_revenue"),
        pct("deep_profit", "deep_revenue").alias("deep_margin_pct"),
        pct("deep_revenue", F.sum("deep_revenue").over(Window.partitionBy())).alias("share_of_deep_revenue_pct"),
    )


# When a transaction first arrived, and whether this copy of it stood at the close of its month and stands now.
STANDING = ("first_received", "at_close", "now")


def _counted_sales(copies: DataFrame, rules: Rules) -> DataFrame:
    """Order month and repaired sales of the copies that count as revenue; all follow from the copy alone."""
    labels = [clean_label(name).alias(name) for name in ("order_status", "return_flag")]
    typed = [expr.alias(name) for name, expr in typed_columns().items()]
    repaired = repair_financials(copies.select("transaction_id", *STANDING, *labels, *typed), rules)
    return business_flags(repaired, rules).where(c("is_net_revenue") & c("order_date").isNotNull()).select(
        F.trunc("order_date", "month").alias("month_start"), c("sales_amount_clean").alias("amount"), *STANDING
    )


def _arrived_by_close(month: F.Column) -> F.Column:
    return c("received_at") < F.add_months(month, 1).cast("timestamp_ntz")


def _copies_at_close(copies: DataFrame, month: F.Column) -> DataFrame:
    """The copies that stood at the close of their own order month."""
    months = copies.where(_arrived_by_close(month)).select(c("transaction_id").alias("_id"), month.alias("_closing"))
    same_id = c("transaction_id").eqNullSafe(c("_id"))
    known = copies.join(months.distinct(), same_id).where(_arrived_by_close(c("_closing")))
    order = [*feed_arrival_order(), *[c(name).asc_nulls_last() for name in FEED_COLUMNS]]
    latest = Window.partitionBy("transaction_id", "_closing").orderBy(*order)
    stood = known.withColumn("_rank", F.row_number().over(latest)).where((c("_rank") == 1) & (month == c("_closing")))
    flags = {"first_received": c("received_at"), "at_close": F.lit(True), "now": F.lit(False)}
    return stood.withColumns(flags).drop("_id", "_closing", "_rank")


def _copies_now(copies: DataFrame) -> DataFrame:
    """The latest copy of each transaction, with the time at which its first one arrived."""
    first = copies.groupBy(c("transaction_id").alias("_id")).agg(F.min("received_at").alias("first_received"))
    latest = dedup_feed(copies).join(first, c("transaction_id").eqNullSafe(c("_id"))).drop("_id")
    return latest.withColumns({"at_close": F.lit(False), "now": F.lit(True)})


def month_end_restatement(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How far each month's revenue, as known when the month ended, was restated by late and resent copies.

    A copy stands at the close of its own order month if it had arrived by then
    and no later copy of its transaction had.  So each transaction is ranked
    once for each month its copies name, over the copies known at that close.
    Copies without an order date count in no month, but still replace earlier
    copies.

    A transaction received once needs no ranking, so only those with several
    copies are shuffled.
    """
    month = F.trunc(strict_date(c("order_date"), "order_date"), "month")
    parts = split_repeated(feed, "transaction_id")
    copies = materialized(parts[1]) if parts else feed
    standing = _copies_at_close(copies, month).unionByName(_copies_now(copies))
    if parts:
        by_close = F.coalesce(_arrived_by_close(month), F.lit(False))
        alone = {"first_received": c("received_at"), "at_close": by_close, "now": F.lit(True)}
        standing = standing.unionByName(parts[0].withColumns(alone))
    late = c("first_received") >= F.add_months("month_start", 1).cast("timestamp_ntz")
    months = _counted_sales(standing, rules).groupBy("month_start").agg(
        F.count_if("at_close").alias("transactions_at_close"),
        _total(F.when(c("at_close"), c("amount"))).alias("at_close"),
        F.count_if("now").alias("transactions_now"),
        _total(F.when(c("now"), c("amount"))).alias("now"),
        _total(F.when(c("now") & late, c("amount"))).alias("late"),
    )
    return months.select(
        "month_start",
        "transactions_at_close",
        money("at_close").alias("revenue_at_close"),
        "transactions_now",
        money("now").alias("revenue_now"),
        money("late").alias("late_revenue"),
        money(c("now") - c("at_close") - c("late")).alias("revised_revenue"),
        pct(c("now") - c("at_close"), "at_close").alias("restatement_pct"),
    )
