"""Deduplication, attribute resolution, typing and staging of the raw feed.

Every step is a ``DataFrame -> DataFrame`` function over Spark's built-in
expressions.  Per-key choices (a product's canonical name, a customer's age)
are made with partial aggregates such as ``min(struct(...))`` rather than
windows, so a key holding a large share of the rows (the guest account) is
combined map-side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.casts import strict_date, strict_number, strict_rounded_int, strict_time
from tillwright.functions.rules import DEFAULT_RULES, Rules
from tillwright.functions.text import clean_label, map_gender, normalize_payment
from tillwright.sources.feed import FEED_COLUMNS, INGEST_COLUMNS


def feed_arrival_order() -> list[Column]:
    """Latest-first arrival order of stored feed rows: received_at, then source_file."""
    return [F.col("received_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()]


def dedup_feed(feed: DataFrame, latest_first: Sequence[Column] | None = None) -> DataFrame:
    """Keep one row per transaction_id, the latest copy received.

    Copies are ordered by ``latest_first`` (by default received_at then
    source_file, both descending), then by the 36 feed columns ascending with
    NULL after any value, so the survivor does not depend on input order.  All
    NULL ids form one group.  Columns are returned unchanged.

    ``row_number() == 1`` lets Spark keep only each partition's best copy
    before the shuffle (a partial window group limit), so a hot key moves at
    most one row per input partition.
    """
    order = list(latest_first if latest_first is not None else feed_arrival_order())
    order += [F.col(c).asc_nulls_last() for c in FEED_COLUMNS]
    w = Window.partitionBy("transaction_id").orderBy(*order)
    return feed.withColumn("_copy_rank", F.row_number().over(w)).where(F.col("_copy_rank") == 1).drop("_copy_rank")


def canonical_region(dedup: DataFrame, regions: DataFrame) -> DataFrame:
    """Each transaction's region replaced by its store's canonical one.

    The store must match exactly; an unlisted or NULL store gets a NULL region
    and the raw region is never a fallback.  The lookup is joined without a
    hint: the planner broadcasts it only when its measured size is under the
    broadcast threshold.
    """
    lookup = regions.select("store_id", F.col("region_clean").alias("region"))
    return dedup.select("transaction_id", "store_id", F.col("region").alias("raw_region")).join(
        lookup, "store_id", "left"
    ).select("transaction_id", "store_id", "raw_region", "region")


def product_lookup(dedup: DataFrame) -> DataFrame:
    """One canonical name, category and subcategory per product.

    Among a product's rows with a name, the smallest (name, category,
    subcategory) in binary order wins, NULL last; category and subcategory are
    trimmed and word-cased.  Products never named do not appear.  Repeats go
    first, by hash: the smallest struct of strings needs sorted input.
    """
    best = F.min(
        F.struct(
            F.col("product_name").alias("name"),
            F.col("product_category").isNull().alias("no_category"),
            F.col("product_category").alias("category"),
            F.col("product_subcategory").isNull().alias("no_subcategory"),
            F.col("product_subcategory").alias("subcategory"),
        )
    )
    return (
        dedup.where(F.col("product_name").isNotNull())
        .select("product_id", "product_name", "product_category", "product_subcategory")
        .distinct()
        .groupBy("product_id")
        .agg(best.alias("best"))
        .select(
            "product_id",
            F.col("best.name").alias("product_name"),
            clean_label(F.col("best.category")).alias("product_category"),
            clean_label(F.col("best.subcategory")).alias("product_subcategory"),
        )
    )


def resolve_name_gender(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One display name and gender per customer (NULL id is one customer).

    The name is the greatest non-NULL name in binary order, else the unknown
    label; the gender is the greatest recognised gender, else ``Unknown``.
    Repeats go first, by hash: the greatest string needs sorted input.
    """
    recorded = dedup.select("customer_id", "customer_name", "customer_gender").distinct()
    return recorded.groupBy("customer_id").agg(
        F.coalesce(F.max("customer_name"), F.lit(rules.unknown_customer_name)).alias("customer_name"),
        F.coalesce(F.max(map_gender("customer_gender", rules)), F.lit(rules.unknown_gender)).alias(
            "customer_gender"
        ),
    )


def _age_value(rules: Rules) -> Column:
    return strict_number(F.col("customer_age"), "decimal(9,2)", "customer_age")


def _valid_age(age: Column, rules: Rules) -> Column:
    return age.between(rules.age_min, rules.age_max)


def age_candidates(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every recorded age with its validity, order date and frequency.

    freq counts the customer's rows carrying the identical age text, so
    ``28`` and ``28.0`` count apart.  The counts are a partial aggregate joined
    back null-safely on (customer_id, age text).
    """
    rows = dedup.where(F.col("customer_age").isNotNull()).select(
        "transaction_id",
        "customer_id",
        F.col("customer_age").alias("age_text"),
        _age_value(rules).alias("age"),
        strict_date(F.col("order_date"), "order_date").alias("order_date"),
    )
    freq = rows.groupBy("customer_id", "age_text").agg(F.count(F.lit(1)).alias("freq"))
    joined = rows.alias("r").join(
        freq.alias("f"),
        F.col("r.customer_id").eqNullSafe(F.col("f.customer_id"))
        & (F.col("r.age_text") == F.col("f.age_text")),
        "inner",
    )
    return joined.select(
        F.col("r.transaction_id").alias("transaction_id"),
        F.col("r.customer_id").alias("customer_id"),
        F.col("r.age").alias("age"),
        F.col("r.order_date").alias("order_date"),
        _valid_age(F.col("r.age"), rules).alias("is_valid_range"),
        F.col("f.freq").alias("freq"),
    )


def age_text_summary(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer and distinct age text: numeric age, validity, frequency and dates.

    All candidates sharing an age text share age, validity and frequency, so
    the best of them is the one with a NULL order date if any (a NULL date
    ranks latest), else the latest date.
    """
    return age_counts_summary(
        dedup.where(F.col("customer_age").isNotNull()).select(
            "customer_id",
            F.col("customer_age").alias("age_text"),
            strict_date(F.col("order_date"), "order_date").alias("order_date"),
            F.lit(1).alias("n"),
        ),
        rules,
    )


def age_counts_summary(counts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """:func:`age_text_summary` from ``counts(customer_id, age_text, order_date, n)``."""
    return (
        counts.groupBy("customer_id", "age_text")
        .agg(
            F.sum("n").alias("freq"),
            F.max("order_date").alias("latest_date"),
            F.max(F.col("order_date").isNull()).alias("has_undated"),
        )
        .withColumn("age", strict_number(F.col("age_text"), "decimal(9,2)", "customer_age"))
        .withColumn("is_valid_range", _valid_age(F.col("age"), rules))
    )


def best_age(age_summary: DataFrame) -> DataFrame:
    """The winning age per customer from :func:`age_text_summary`.

    The maximum of a ranking struct per customer: plausibility, frequency,
    undated first, latest date, then the lower age.
    """
    rank_key = F.struct(
        F.col("is_valid_range"),
        F.col("freq"),
        F.col("has_undated"),
        F.col("latest_date"),
        (-F.col("age")).alias("neg_age"),
        F.col("age"),
    )
    return age_summary.groupBy("customer_id").agg(F.max(rank_key).alias("best")).select(
        "customer_id", F.col("best.age").alias("age")
    )


def resolve_customer_age(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One age per customer with a recorded age.

    Ranked by plausibility, then frequency of the exact text, then the latest
    order date (NULL first), then the lower age.  If every age is out of range
    the best of them still wins.  Two partial aggregates, no window: the
    first groups by (customer, age text), the second keeps the maximum of a
    ranking struct per customer.
    """
    return best_age(age_text_summary(dedup, rules))


def resolve_customers(name_gender: DataFrame, ages: DataFrame) -> DataFrame:
    """One canonical customer record; age stays NULL if never recorded."""
    a = ages.select(F.col("customer_id").alias("age_customer_id"), F.col("age").alias("customer_age"))
    return name_gender.join(a, name_gender["customer_id"].eqNullSafe(a["age_customer_id"]), "left").select(
        "customer_id", "customer_name", "customer_gender", "customer_age"
    )


def normalize_text_fields(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The free-text label columns trimmed and word-cased, per transaction."""
    return dedup.select("transaction_id", *[clean_label(c).alias(c) for c in rules.word_cased_columns])


def payment_methods(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw and normalised payment method per transaction."""
    return dedup.select(
        "transaction_id",
        F.col("payment_method").alias("raw_payment"),
        normalize_payment("payment_method", rules).alias("payment_method"),
    )


def typed_columns() -> dict[str, Column]:
    """Strictly typed feed columns, keyed by their staged name."""
    c = F.col
    return {
        "order_date": strict_date(c("order_date"), "order_date"),
        "order_time": strict_time(c("order_time"), "order_time"),
        "order_year": strict_number(c("order_year"), "int", "order_year"),
        "quantity_raw": strict_number(c("quantity"), "int", "quantity"),
        "unit_price": strict_number(c("unit_price"), "decimal(12,2)", "unit_price"),
        "discount_pct_raw": strict_number(c("discount_percentage"), "decimal(6,2)", "discount_percentage"),
        "sales_amount_raw": strict_number(c("sales_amount"), "decimal(12,2)", "sales_amount"),
        "cost_amount": strict_number(c("cost_amount"), "decimal(12,2)", "cost_amount"),
        "profit_raw": strict_number(c("profit"), "decimal(12,2)", "profit"),
        "delivery_days_raw": strict_number(c("delivery_days"), "decimal(9,2)", "delivery_days"),
        "customer_rating": strict_number(c("customer_rating"), "decimal(9,2)", "customer_rating"),
        "inventory_level": strict_rounded_int(c("inventory_level"), "inventory_level"),
    }


def cast_feed_types(dedup: DataFrame) -> DataFrame:
    """The feed's date, time, numeric and money columns, typed; a bad literal fails the job."""
    return dedup.select("transaction_id", *[expr.alias(name) for name, expr in typed_columns().items()])


STAGED_COLUMNS: tuple[str, ...] = (
    "transaction_id",
    "order_id",
    "customer_id",
    "customer_name",
    "customer_gender",
    "customer_segment",
    "customer_age",
    "order_date",
    "order_time",
    "order_year",
    "sales_channel",
    "store_id",
    "store_name",
    "country",
    "region",
    "city",
    "product_id",
    "product_name",
    "product_category",
    "product_subcategory",
    "quantity_raw",
    "unit_price",
    "discount_pct_raw",
    "sales_amount_raw",
    "cost_amount",
    "profit_raw",
    "payment_method",
    "order_status",
    "shipping_method",
    "delivery_days_raw",
    "return_flag",
    "return_reason",
    "sales_representative",
    "promotion_code",
    "customer_rating",
    "inventory_level",
)


def typed_sales(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The typed, normalised columns that depend on a transaction's own row alone."""
    return dedup.select(
        "transaction_id",
        "order_id",
        "customer_id",
        "store_id",
        "store_name",
        "country",
        "product_id",
        "sales_representative",
        "promotion_code",
        *[clean_label(c).alias(c) for c in rules.word_cased_columns],
        normalize_payment("payment_method", rules).alias("payment_method"),
        *[expr.alias(name) for name, expr in typed_columns().items()],
    )


def stage_typed_sales(
    dedup: DataFrame,
    regions: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Typed, normalised rows with canonical region, product and customer attributes.

    The canonical attributes replace each row's own values, which fills gaps
    from sibling rows.  Lookups are joined on plain equality, so a NULL key
    gets NULL attributes.  The product lookup is bounded by the catalogue and
    the region lookup by the store list, so the planner can broadcast them;
    the customer lookup grows with the data and is a shuffle join, where
    adaptive execution splits the guest account's skewed partition.  It comes
    first, so that the shuffled rows do not carry the other lookups' values.
    """
    base = typed_sales(dedup, rules)
    region = regions.select(F.col("store_id"), F.col("region_clean").alias("region"))
    staged = (
        base.join(customers, "customer_id", "left")
        .join(region, "store_id", "left")
        .join(products, "product_id", "left")
    )
    return staged.select(*STAGED_COLUMNS)


def drop_ingest_columns(df: DataFrame) -> DataFrame:
    """The 36 feed columns only."""
    return df.drop(*INGEST_COLUMNS)
