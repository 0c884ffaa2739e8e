"""Audit log, validation checks and warehouse constraint reports.

Checks are expressed as one-row aggregates (``count_if``) combined with
cross joins of single rows, then turned into long form with ``inline``, so
each stage is scanned once however many rules read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.rules import DEFAULT_RULES, Rules

c = F.col


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row aggregates side by side."""
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(f)
    return out


def _long(rows: list[tuple[Column, ...]], names: list[str]) -> Column:
    """``inline`` argument turning a list of column tuples into rows."""
    return F.inline(F.array(*[F.struct(*[v.alias(n) for v, n in zip(row, names)]) for row in rows]))


# The fifteen audit rules: number, step and what is counted.
QUALITY_RULES: tuple[tuple[int, str, str], ...] = (
    (1, "1. Dedup", "Repeated transaction copies removed"),
    (2, "2. Reference", "Rows with no product name, filled from the product lookup"),
    (3, "2. Reference", "Customers with no name anywhere, labelled Unknown Customer"),
    (4, "2. Reference", "Customers with no recognised gender, labelled Unknown"),
    (5, "2. Reference", "Customers with more than one recorded age, resolved to one"),
    (6, "3. Geography", "Rows whose region is a known spelling variant"),
    (7, "3. Text", "Rows whose payment method is a known spelling variant"),
    (8, "4. Financial", "Rows with a non-positive quantity"),
    (9, "4. Financial", "Rows with an off-tier discount"),
    (10, "4. Financial", "Rows whose sales amount was recomputed"),
    (11, "4. Financial", "Rows whose profit was recomputed"),
    (12, "4. Financial", "Rows whose amounts could not be reconciled"),
    (13, "5. Delivery", "Rows with no recorded delivery time"),
    (14, "6. Business rule", "Cancelled transactions"),
    (15, "6. Business rule", "Returns flagged on a transaction not in Returned status"),
)


def raw_row_rules(rules: Rules = DEFAULT_RULES) -> dict[int, Column]:
    """Audit rules that look at one deduplicated raw row."""
    return {
        2: c("product_name").isNull(),
        6: c("region").isin(*rules.region_variants),
        7: c("payment_method").isin(*rules.payment_variants),
    }


def repaired_row_rules() -> dict[int, Column]:
    """Audit rules that look at one transaction after financial repair."""
    return {
        8: c("is_bad_qty"),
        9: c("is_bad_disc"),
        10: (c("sales_amount_clean") != c("sales_amount_raw")) & ~c("is_unresolved_amount"),
        11: c("profit_clean") != c("profit_raw"),
        12: c("is_unresolved_amount"),
        13: c("delivery_days_raw").isNull(),
    }


def business_row_rules() -> dict[int, Column]:
    """Audit rules that look at one transaction's business flags."""
    return {14: c("is_cancelled"), 15: c("status_return_mismatch")}


def customer_rules(rules: Rules = DEFAULT_RULES) -> dict[int, Column]:
    """Audit rules that look at one resolved customer, with ``many_ages`` for more than one recorded age."""
    return {
        3: c("customer_name") == rules.unknown_customer_name,
        4: c("customer_gender") == rules.unknown_gender,
        5: c("many_ages"),
    }


def rule_counts(rows: DataFrame, flags: dict[int, Column], *others: Column) -> DataFrame:
    """One row with the rows that each rule applies to, as r<number>, and ``others``."""
    return rows.agg(*others, *[F.count_if(flag).alias(f"r{no}") for no, flag in flags.items()])


def quality_counts(
    feed: DataFrame,
    dedup: DataFrame,
    name_gender: DataFrame,
    age_summary: DataFrame,
    financial: DataFrame,
    clean: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One row holding the fifteen audit counts as columns r1 .. r15."""
    raw = feed.agg(F.count(F.lit(1)).alias("raw_rows"))
    dd = rule_counts(dedup, raw_row_rules(rules), F.count(F.lit(1)).alias("dedup_rows"))
    cust = name_gender.agg(
        F.count_if(c("customer_name") == rules.unknown_customer_name).alias("r3"),
        F.count_if(c("customer_gender") == rules.unknown_gender).alias("r4"),
    )
    ages = (
        age_summary.groupBy("customer_id")
        .agg(F.count_distinct("age").alias("n_ages"))
        .agg(F.count_if(c("n_ages") > 1).alias("r5"))
    )
    fin = rule_counts(financial, repaired_row_rules())
    flags = rule_counts(clean, business_row_rules())
    return _one_row(raw, dd, cust, ages, fin, flags).withColumn("r1", c("raw_rows") - c("dedup_rows"))


def quality_log_rows(counts: DataFrame, logged_at: Column | None = None) -> DataFrame:
    """The fifteen audit rows (rule_no, step, rule, rows_affected, logged_at) from :func:`quality_counts`."""
    stamp = logged_at if logged_at is not None else F.localtimestamp()
    rows = [
        (F.lit(no).cast("int"), F.lit(step), F.lit(text), c(f"r{no}").cast("int"))
        for no, step, text in QUALITY_RULES
    ]
    return counts.select(_long(rows, ["rule_no", "step", "rule", "rows_affected"])).withColumn(
        "logged_at", stamp.cast("timestamp_ntz")
    )


def data_quality_log(
    feed: DataFrame,
    dedup: DataFrame,
    name_gender: DataFrame,
    age_summary: DataFrame,
    financial: DataFrame,
    clean: DataFrame,
    rules: Rules = DEFAULT_RULES,
    logged_at: Column | None = None,
) -> DataFrame:
    """The fifteen cleaning rules with the rows or customers each touched."""
    counts = quality_counts(feed, dedup, name_gender, age_summary, financial, clean, rules)
    return quality_log_rows(counts, logged_at)


def missing_core_fields(clean: DataFrame) -> DataFrame:
    """Clean rows still missing a core reporting field (each row counted once)."""
    core = ["customer_name", "region", "product_category", "payment_method", "order_status"]
    missing = F.lit(False)
    for col in core:
        missing = missing | c(col).isNull()
    return clean.agg(F.count_if(missing).cast("bigint").alias("rows_missing_core_fields"))


def revenue_impact(financial: DataFrame) -> DataFrame:
    """Rows whose sales the repair changed, cancelled included, and the revenue it added.

    Read from the financial stage, which holds raw and repaired sales side by
    side, so no join is needed; a NULL transaction id matches nothing.
    """
    changed = financial.where(
        c("transaction_id").isNotNull() & (c("sales_amount_clean") != c("sales_amount_raw"))
    )
    return changed.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_changed"),
        F.round(F.sum("sales_amount_clean") - F.sum("sales_amount_raw"), 2)
        .cast("decimal(38,2)")
        .alias("net_revenue_impact"),
    )


def row_preservation(dedup: DataFrame, clean: DataFrame) -> DataFrame:
    """Deduplicated and clean row counts and their difference; cleaning must drop nothing."""
    deduped = dedup.agg(F.count(F.lit(1)).alias("deduped_count"))
    cleaned = clean.agg(F.count(F.lit(1)).alias("clean_count"))
    return deduped.crossJoin(cleaned).select(
        c("deduped_count").cast("bigint").alias("deduped_count"),
        c("clean_count").cast("bigint").alias("clean_count"),
        (c("deduped_count") - c("clean_count")).cast("bigint").alias("dropped_rows"),
    )


NULL_PROFILE: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("null_tx_id", ("transaction_id",)),
    ("null_cust_id", ("customer_id",)),
    ("null_prod_id", ("product_id",)),
    ("null_store_id", ("store_id",)),
    ("null_dates", ("order_date",)),
    ("null_delivery_days", ("delivery_days",)),
    ("null_financials", ("sales_amount", "profit")),
)


def null_profile(clean: DataFrame) -> DataFrame:
    """Rows of sales_clean missing each key field (financials: sales or profit)."""
    counts = []
    for name, cols in NULL_PROFILE:
        missing = F.lit(False)
        for col in cols:
            missing = missing | c(col).isNull()
        counts.append(F.count_if(missing).cast("bigint").alias(name))
    return clean.agg(*counts)


def financial_bounds(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Financial violations left after repair: bad quantities, off-tier discounts, broken P&L."""
    tiers = [F.lit(t).cast("decimal(6,2)") for t in rules.discount_tiers]
    tol = F.lit(rules.pnl_tolerance).cast("decimal(10,4)")
    return clean.agg(
        F.count_if(c("quantity") <= 0).cast("bigint").alias("invalid_quantity_remaining"),
        F.count_if(~c("discount_percentage").isin(*tiers)).cast("bigint").alias("invalid_discounts_remaining"),
        F.count_if(
            (F.abs(c("sales_amount") - c("cost_amount") - c("profit")) > tol) & ~c("is_unresolved_amount")
        )
        .cast("bigint")
        .alias("broken_pnl_reconciliations"),
    )


def validate_clean_sales(dedup: DataFrame, clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Row preservation, NULL keys and remaining financial violations, as one row."""
    return _one_row(row_preservation(dedup, clean), null_profile(clean), financial_bounds(clean, rules))


def reconcile_warehouse(
    clean: DataFrame,
    fact: DataFrame,
    dim_date: DataFrame,
    expected_cancelled: int | Column,
    expected_mismatches: int | Column,
) -> DataFrame:
    """Five checks that the star schema agrees with sales_clean.

    The expected counts may be literals or columns of a one-row frame already
    joined in (for example the counts the cleaning step logged); the check
    names spell out the expected values.
    """

    def net_sum(df: DataFrame) -> DataFrame:
        return df.agg(F.sum(F.when(c("is_net_revenue"), c("sales_amount"))).alias("s"))

    clean_side = clean.agg(F.count(F.lit(1)).alias("clean_rows")).crossJoin(
        net_sum(clean).withColumnRenamed("s", "clean_net")
    )
    fact_side = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(c("is_cancelled")).alias("cancelled"),
        F.count_if(c("status_return_mismatch")).alias("mismatches"),
    ).crossJoin(net_sum(fact).withColumnRenamed("s", "fact_net"))
    orphans = (
        fact.select("date_key")
        .join(dim_date.select("date_key"), "date_key", "left_anti")
        .agg(F.count(F.lit(1)).alias("orphans"))
    )
    exp_c = F.lit(expected_cancelled) if isinstance(expected_cancelled, int) else expected_cancelled
    exp_m = F.lit(expected_mismatches) if isinstance(expected_mismatches, int) else expected_mismatches
    both = _one_row(clean_side, fact_side, orphans)
    net_ok = F.when(c("clean_net").isNull() & c("fact_net").isNull(), F.lit(None).cast("boolean")).otherwise(
        c("clean_net").eqNullSafe(c("fact_net"))
    )
    rows = [
        (F.lit("row count matches sales_clean"), c("clean_rows") == c("fact_rows")),
        (F.lit("net revenue matches sales_clean"), net_ok),
        (F.lit("no orphan dates"), c("orphans") == 0),
        (F.concat(F.lit("cancelled rows = "), exp_c.cast("string")), c("cancelled") == exp_c),
        (F.concat(F.lit("status/return mismatches = "), exp_m.cast("string")), c("mismatches") == exp_m),
    ]
    return both.select(_long(rows, ["check_name", "passed"]))


def star_tables(
    dim_date: DataFrame, dim_store: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, fact: DataFrame
) -> dict[str, DataFrame]:
    """The warehouse tables by name."""
    return {
        "dim_date": dim_date,
        "dim_store": dim_store,
        "dim_product": dim_product,
        "dim_customer": dim_customer,
        "fact_sales": fact,
    }


# Primary keys the warehouse declares, per table.
PRIMARY_KEYS: tuple[tuple[str, str], ...] = (
    ("dim_date", "date_key"),
    ("dim_date", "full_date"),
    ("dim_store", "store_id"),
    ("dim_product", "product_id"),
    ("dim_customer", "customer_id"),
    ("fact_sales", "transaction_id"),
)

# Columns the warehouse declares NOT NULL, per table.
NOT_NULL_COLUMNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    (
        "dim_date",
        (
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
        ),
    ),
    ("dim_store", ("store_id",)),
    ("dim_product", ("product_id",)),
    ("dim_customer", ("customer_id",)),
    (
        "fact_sales",
        (
            "transaction_id",
            "order_id",
            "date_key",
            "customer_id",
            "product_id",
            "store_id",
            "is_unresolved_amount",
            "is_cancelled",
            "is_returned",
            "status_return_mismatch",
            "is_net_revenue",
        ),
    ),
)

# Foreign keys of the fact and the dimension each references.
FOREIGN_KEYS: tuple[tuple[str, str], ...] = (
    ("date_key", "dim_date"),
    ("customer_id", "dim_customer"),
    ("product_id", "dim_product"),
    ("store_id", "dim_store"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Values of ``key`` that are NULL or occur more than once, with their row counts.

    A partial aggregate per key value; only offending values survive.
    """
    counted = (
        df.groupBy(c(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(c("_k").isNull() | (c("occurrences") > 1))
    )
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        c("_k").cast("string").alias("key_value"),
        c("occurrences").cast("bigint").alias("occurrences"),
    )


def check_not_null(df: DataFrame, cols: tuple[str, ...], table_name: str) -> DataFrame:
    """NULL count of each column in ``cols``, zero counts included, in one scan."""
    counts = df.agg(*[F.count_if(c(col).isNull()).alias(col) for col in cols])
    rows = [(F.lit(table_name), F.lit(col), c(col).cast("bigint")) for col in cols]
    return counts.select(_long(rows, ["table_name", "column_name", "violations"]))


def check_foreign_key(fact: DataFrame, key: str, dim: DataFrame, dim_name: str) -> DataFrame:
    """Fact rows whose non-NULL ``key`` matches no row of ``dim``, as one count.

    Rows are counted per key first, so only distinct keys enter the anti join.
    """
    orphans = (
        fact.where(c(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .join(dim.select(key), key, "left_anti")
        .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"))
    )
    return orphans.select(F.lit(key).alias("fk_column"), F.lit(dim_name).alias("dimension"), "orphan_rows")


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values of the star tables that are NULL or repeated."""
    return _union([check_unique(tables[table], key, table) for table, key in PRIMARY_KEYS])


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every declared NOT NULL column of the star tables."""
    return _union([check_not_null(tables[table], cols, table) for table, cols in NOT_NULL_COLUMNS])


def orphan_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL foreign key matches no dimension row, per key."""
    fact = tables["fact_sales"]
    return _union([check_foreign_key(fact, key, tables[dim], dim) for key, dim in FOREIGN_KEYS])
