"""Financial repair, delivery imputation and business flags.

The repairs run in a fixed order, each reading the previous one's output:
quantity (from the raw discount), discount (from the repaired quantity),
sales (from both) and profit (from the repaired sales).  Raw and repaired
values stay side by side so audits can compare them.  All arithmetic is exact
decimal; a NULL condition keeps the raw value, as a SQL ``CASE`` would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.numeric import div_round
from tillwright.functions.rules import DEFAULT_RULES, Rules

c = F.col


def _dec(value: str) -> Column:
    return F.lit(value).cast("decimal(10,4)")


def flag_financials(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add is_bad_qty, is_bad_disc and profit_confirms_sales."""
    tiers = [F.lit(t).cast("decimal(6,2)") for t in rules.discount_tiers]
    return typed.withColumns(
        {
            "is_bad_qty": c("quantity_raw") <= 0,
            "is_bad_disc": ~c("discount_pct_raw").isin(*tiers),
            "profit_confirms_sales": F.abs(c("sales_amount_raw") - c("cost_amount") - c("profit_raw"))
            <= _dec(rules.pnl_tolerance),
        }
    )


def recover_quantity(flagged: DataFrame) -> DataFrame:
    """Add quantity_clean: a bad quantity recovered from sales, price and raw discount.

    ``round(sales / (price * (1 - discount / 100)))`` is computed as the exact
    integer ratio ``100 * sales / (price * (100 - discount))``, rounded once.
    """
    recoverable = (
        c("is_bad_qty") & c("profit_confirms_sales") & (c("unit_price") > 0) & (c("discount_pct_raw") < 100)
    )
    recovered = div_round(c("sales_amount_raw") * 100, c("unit_price") * (100 - c("discount_pct_raw")), 0)
    return flagged.withColumn(
        "quantity_clean",
        F.when(recoverable, recovered.cast("bigint")).otherwise(c("quantity_raw").cast("bigint")),
    )


def nearest_tier(sales: Column, quantity: Column, price: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The discount tier nearest the discount implied by sales, quantity and price.

    The implied discount is ``100 * (1 - sales / (quantity * price))``.  Its
    distance to tier t, scaled by ``quantity * price``, is
    ``|100 * sales - quantity * price * (100 - t)|``, which needs no division.
    Tiers are tried in ascending order, so a tie goes to the lower tier.
    """
    gross = quantity.cast("decimal(20,0)") * price
    distances = {t: F.abs(sales * 100 - gross * (100 - t)) for t in rules.discount_tiers}
    best = F.least(*distances.values())
    expr = None
    for t, dist in distances.items():
        value = F.lit(t).cast("decimal(6,2)")
        expr = F.when(dist == best, value) if expr is None else expr.when(dist == best, value)
    return expr


def recover_discount(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add discount_pct_clean: an off-tier discount replaced by the nearest tier.

    Only when profit confirms sales; NULL when the repaired quantity is not
    positive or the price is zero or NULL.
    """
    q = c("quantity_clean")
    unusable = q.isNull() | (q <= 0) | c("unit_price").isNull() | (c("unit_price") == 0)
    repaired = F.when(unusable, F.lit(None).cast("decimal(6,2)")).otherwise(
        nearest_tier(c("sales_amount_raw"), q, c("unit_price"), rules)
    )
    return df.withColumn(
        "discount_pct_clean",
        F.when(c("is_bad_disc") & c("profit_confirms_sales"), repaired).otherwise(c("discount_pct_raw")),
    )


def reconcile_sales_amount(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add calc_amount, is_off, sales_amount_clean and is_unresolved_amount.

    Recorded sales are replaced by the recomputed amount only when they are
    off by more than the tolerance and the recorded cost and profit confirm
    the recomputed amount; off rows that profit does not confirm are flagged
    unresolved and keep their recorded values.
    """
    tol = _dec(rules.pnl_tolerance)
    gross = c("quantity_clean").cast("decimal(20,0)") * c("unit_price") * (100 - c("discount_pct_clean"))
    calc = F.round(gross / 100, 2).cast("decimal(18,2)")
    out = df.withColumn("calc_amount", calc)
    threshold = F.greatest(_dec(rules.sales_abs_tolerance), _dec(rules.sales_rel_tolerance) * F.abs(c("calc_amount")))
    gap_after = F.abs(c("calc_amount") - c("cost_amount") - c("profit_raw"))
    out = out.withColumn("is_off", F.abs(c("sales_amount_raw") - c("calc_amount")) > threshold)
    return out.withColumns(
        {
            "sales_amount_clean": F.when(c("is_off") & (gap_after <= tol), c("calc_amount"))
            .otherwise(c("sales_amount_raw"))
            .cast("decimal(18,2)"),
            "is_unresolved_amount": c("is_off") & (gap_after > tol),
        }
    )


def reconcile_profit(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add profit_clean: repaired sales minus cost where recorded profit disagrees."""
    tol = _dec(rules.pnl_tolerance)
    disagree = F.abs(c("sales_amount_clean") - c("cost_amount") - c("profit_raw")) > tol
    return df.withColumn(
        "profit_clean",
        F.when(disagree & ~c("is_unresolved_amount"), F.round(c("sales_amount_clean") - c("cost_amount"), 2))
        .otherwise(c("profit_raw"))
        .cast("decimal(18,2)"),
    )


FINANCIAL_COLUMNS: tuple[str, ...] = (
    "transaction_id",
    "quantity_raw",
    "unit_price",
    "discount_pct_raw",
    "sales_amount_raw",
    "cost_amount",
    "profit_raw",
    "delivery_days_raw",
    "is_bad_qty",
    "is_bad_disc",
    "profit_confirms_sales",
    "quantity_clean",
    "discount_pct_clean",
    "calc_amount",
    "sales_amount_clean",
    "is_unresolved_amount",
    "profit_clean",
)


def repair_financials(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All staged columns plus the flags and repaired values, in repair order.

    Row-local expressions only: no shuffle.
    """
    return (
        typed.transform(lambda d: flag_financials(d, rules))
        .transform(recover_quantity)
        .transform(lambda d: recover_discount(d, rules))
        .transform(lambda d: reconcile_sales_amount(d, rules))
        .transform(lambda d: reconcile_profit(d, rules))
    )


def delivery_medians(typed: DataFrame) -> DataFrame:
    """Exact interpolated median of recorded delivery days per shipping method.

    Cancelled rows count.  A method with no recorded value has no row.  The
    exact percentile keeps one counter per distinct value, which stays small
    for day counts, and combines partially before the shuffle.
    """
    return (
        typed.groupBy("shipping_method")
        .agg(
            F.median(c("delivery_days_raw")).cast("double").alias("median_days"),
            F.count(c("delivery_days_raw")).alias("_known"),
        )
        .where(c("_known") > 0)
        .drop("_known")
    )


def impute_delivery_days(df: DataFrame, medians: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add delivery_days: recorded value, else 0 for pickup, else the method's median.

    The medians table has one row per shipping method; the planner broadcasts
    it when its measured size allows and shuffles otherwise.
    """
    joined = df.join(medians, "shipping_method", "left")
    filled = F.coalesce(
        c("delivery_days_raw").cast("double"),
        F.when(c("shipping_method") == rules.pickup_method, F.lit(0.0)).otherwise(c("median_days")),
    )
    return joined.withColumn("delivery_days", filled).drop("median_days")


def business_flags(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add is_cancelled, is_net_revenue, is_returned and status_return_mismatch.

    SQL three-valued logic: a NULL operand gives NULL unless the other side
    decides the result.
    """
    status, flag = c("order_status"), c("return_flag")
    return df.withColumns(
        {
            "is_cancelled": status == rules.cancelled_status,
            "is_net_revenue": status != rules.cancelled_status,
            "is_returned": (flag == rules.return_yes) | (status == rules.returned_status),
            "status_return_mismatch": (flag == rules.return_yes) & (status != rules.returned_status),
        }
    )
