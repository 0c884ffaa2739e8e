"""Keep sales_clean, its lookups and its audit counts current as transactions arrive.

A transaction can change rows other than its own: a customer's name, gender and
age, a product's name and category, and a shipping method's median delivery time
are each resolved from every row that has them.  :class:`SalesUpkeep` therefore
stores, beside sales_clean and the surviving copy of each transaction, how
often every value occurs per customer, product and shipping method.  When copies
arrive:

1. the newest copy of each transaction is compared with the stored one; copies
   that lose, or were merged before, have no effect;
2. the winners' values are added to the counts and those of the copies they
   replace are taken out;
3. the customers, products and methods in these rows are resolved from the
   counts before and after, which shows whose result really changed;
4. only the new transactions and the stored ones that use a changed result go
   through the cleaning steps again and are written.

All tables change in one commit.  The result equals the batch cleaning job over
every row received, however the rows are cut into merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.casts import strict_date
from tillwright.functions.rules import DEFAULT_RULES, Rules
from tillwright.functions.text import clean_label
from tillwright.operators.cleaning import (
    age_counts_summary,
    best_age,
    product_lookup,
    resolve_customers,
    resolve_name_gender,
    stage_typed_sales,
    typed_sales,
)
from tillwright.operators.financial import business_flags, repair_financials
from tillwright.operators.model import FACT_COLUMNS, fact_sales
from tillwright.operators.quality import (
    business_row_rules,
    customer_rules,
    quality_log_rows,
    raw_row_rules,
    repaired_row_rules,
    rule_counts,
)
from tillwright.plans.clean import finish_clean, latest_copies
from tillwright.plans.star import Star, star_schema
from tillwright.sources.drops import load_feed_csv
from tillwright.sources.feed import FEED_COLUMNS
from tillwright.sources.segments import Segment, SegmentStore
from tillwright.sources.warehouse import (
    Stages,
    current_version,
    read_table,
    sized_lookup,
    split_large_methods,
    unsorted_lookup,
    write_table,
)

c = F.col

# What decides which copy of a transaction is the latest, most important first.
# A drop record arrives after every feed row.
ARRIVAL_COLUMNS = ("from_drop", "received_at", "source_file", "drop_line_no")
COPY_COLUMNS = (*FEED_COLUMNS, *ARRIVAL_COLUMNS)
_ARRIVAL_FIELDS = "from_drop boolean, received_at timestamp_ntz, source_file string, drop_line_no long"
COPY_FIELDS = ", ".join([*[f"{name} string" for name in FEED_COLUMNS], _ARRIVAL_FIELDS])

# Most stored copies broadcast to the rows that may replace them; a copy takes about a kilobyte.
FULL_ROWS_BROADCAST_MAX = 20_000

COUNTERS = {
    "customer_names": "customer_id string, customer_name string, customer_gender string, n long",
    "customer_ages": "customer_id string, age_text string, order_date date, n long",
    "product_names": (
        "product_id string, product_name string, product_category string, product_subcategory string, n long"
    ),
    "delivery_times": "shipping_method string, delivery_days decimal(9,2), n long",
    "audit_counts": "rule_no int, n long",
    "merged_files": "file_name string, n long",
}
CLEAN_FIELDS = (
    "transaction_id string, order_id string, customer_id string, customer_name string, customer_gender string, "
    "customer_segment string, customer_age decimal(9,2), order_date date, order_time string, order_year int, "
    "sales_channel string, store_id string, store_name string, country string, region string, city string, "
    "product_id string, product_name string, product_category string, product_subcategory string, quantity bigint, "
    "unit_price decimal(12,2), discount_percentage decimal(6,2), sales_amount decimal(18,2), "
    "cost_amount decimal(12,2), profit decimal(18,2), payment_method string, order_status string, "
    "shipping_method string, delivery_days double, return_flag string, return_reason string, "
    "sales_representative string, promotion_code string, customer_rating decimal(9,2), inventory_level int, "
    "is_unresolved_amount boolean, is_cancelled boolean, is_returned boolean, status_return_mismatch boolean, "
    "is_net_revenue boolean"
)


_CLEAN_FIELDS = {field.split()[0]: field for field in CLEAN_FIELDS.split(", ")}
FACT_FIELDS = ", ".join(_CLEAN_FIELDS.get(name, f"{name} int") for name in FACT_COLUMNS)
MAINTAINED = {
    "copies": (COPY_FIELDS, "transaction_id"),
    "sales_clean": (CLEAN_FIELDS, "transaction_id"),
    "fact_sales": (FACT_FIELDS, "transaction_id"),
}


def feed_copies(feed: DataFrame) -> DataFrame:
    """Raw feed rows with the columns that place them in arrival order."""
    return feed.withColumns({"from_drop": F.lit(False), "drop_line_no": F.lit(None).cast("long")}).select(
        *COPY_COLUMNS
    )


def drop_copies(records: DataFrame) -> DataFrame:
    """Parsed drop records with the columns that place them in arrival order."""
    return records.withColumns(
        {
            "from_drop": F.lit(True),
            "received_at": F.lit(None).cast("timestamp_ntz"),
            "source_file": c("file_name"),
            "drop_line_no": c("line_no"),
        }
    ).select(*COPY_COLUMNS)


def _latest_first() -> list[Column]:
    return [c(name).desc_nulls_last() for name in ARRIVAL_COLUMNS]


def _beats_stored() -> Column:
    """Whether a copy comes before the stored one, in ``old_`` columns, in the order of :func:`dedup_feed`."""
    steps = []
    for name in (*ARRIVAL_COLUMNS, *FEED_COLUMNS):
        new, old = c(name), c(f"old_{name}")
        better = new > old if name in ARRIVAL_COLUMNS else new < old
        steps.append(F.when(~new.eqNullSafe(old), F.coalesce(better, new.isNotNull())))
    return F.coalesce(*steps, F.lit(False))


def _signed(copies: DataFrame, sign: int, rules: Rules) -> dict[str, DataFrame]:
    """What ``copies`` add to each counter table, or take out of it if ``sign`` is -1."""
    n = F.lit(sign).cast("long").alias("n")
    typed = repair_financials(typed_sales(copies, rules), rules)
    checked = rule_counts(business_flags(typed, rules), repaired_row_rules() | business_row_rules())
    raw = rule_counts(copies, raw_row_rules(rules), F.count(F.lit(1)).alias("r1"))
    # Rule 1 counts copies removed: all received less those kept.
    audit = [(F.lit(1), -c("r1"))] + [(F.lit(int(r[1:])), c(r)) for r in (*raw.columns[1:], *checked.columns)]
    counted = F.inline(F.array(*[F.struct(no.alias("rule_no"), (count * sign).alias("n")) for no, count in audit]))
    return {
        "customer_names": copies.select("customer_id", "customer_name", "customer_gender", n),
        "customer_ages": copies.where(c("customer_age").isNotNull()).select(
            "customer_id",
            c("customer_age").alias("age_text"),
            strict_date(c("order_date"), "order_date").alias("order_date"),
            n,
        ),
        "product_names": copies.where(c("product_name").isNotNull()).select(
            "product_id", "product_name", "product_category", "product_subcategory", n
        ),
        "delivery_times": typed.where(c("delivery_days_raw").isNotNull()).select(
            "shipping_method", c("delivery_days_raw").alias("delivery_days"), n
        ),
        "audit_counts": raw.crossJoin(checked).select(counted),
    }


def _medians(times: DataFrame) -> DataFrame:
    """Exact interpolated median per shipping method from counted values."""
    median = F.expr("percentile(delivery_days, 0.5, n)").cast("double")
    return times.groupBy("shipping_method").agg(median.alias("median_days"))


def _changed(before: DataFrame, after: DataFrame, how: str = "full") -> DataFrame:
    """Keys (the first column) for which two lookups differ; ``how="inner"`` leaves out keys that only one has."""
    key, *values = after.columns
    old = before.select([c(name).alias(f"old_{name}") for name in after.columns]).withColumn("in_old", F.lit(True))
    both = after.withColumn("in_new", F.lit(True)).join(old, c(key).eqNullSafe(c(f"old_{key}")), how)
    same = c("in_new").isNotNull() & c("in_old").isNotNull()
    for name in values:
        same &= c(name).eqNullSafe(c(f"old_{name}"))
    return both.where(~same).select(F.when(c("in_new"), c(key)).otherwise(c(f"old_{key}")).alias("changed_key"))


class SalesUpkeep:
    """The maintained tables under ``root``, on storage that all executors share."""

    def __init__(self, spark: SparkSession, root: str, regions: DataFrame, rules: Rules = DEFAULT_RULES):
        self.spark, self.regions, self.rules = spark, regions, rules
        split_large_methods(spark)
        self.store = SegmentStore(spark, root, MAINTAINED, COUNTERS)

    def sales_clean(self) -> DataFrame:
        """The current cleaned table, one row per transaction."""
        return self.store.table("sales_clean")

    def fact_sales(self) -> DataFrame:
        """The current fact, one row per transaction."""
        return self.store.table("fact_sales")

    def refresh_star(self) -> Star:
        """The star schema over the current rows.

        The fact is kept current by every merge.  The dimensions, which are small
        beside it, are aggregated anew and replace their stored versions.
        """
        fresh = star_schema(self.sales_clean(), self.rules)
        dimensions = {}
        for name in ("dim_date", "dim_store", "dim_product", "dim_customer"):
            path = f"{self.store.root}/{name}"
            write_table(getattr(fresh, name), path)
            dimensions[name] = read_table(self.spark, path)
        return Star(**dimensions, fact_sales=self.fact_sales())

    def delivery_medians(self) -> DataFrame:
        """The current median delivery time of each shipping method."""
        return _medians(self.store.table("delivery_times"))

    def data_quality_log(self) -> DataFrame:
        """The fifteen audit counts over every row received."""
        counts = self.store.table("audit_counts")
        totals = [F.coalesce(F.sum(F.when(c("rule_no") == no, c("n"))), F.lit(0)) for no in range(1, 16)]
        return quality_log_rows(counts.agg(*[total.alias(f"r{no}") for no, total in enumerate(totals, 1)]))

    def adopt(self, dedup: DataFrame, clean: DataFrame, received: int, warehouse_dir: str | None = None) -> None:
        """Start from the stored results of the batch cleaning job over ``received`` feed rows.

        If ``warehouse_dir`` holds them with their star schema, sales_clean and the
        fact are read from there ever after and not copied, and the audit counts
        are those of its log.
        """
        written: dict[str, Segment] = {}
        written["copies"] = self.store.write("copies", feed_copies(dedup))
        copies = self.store.read("copies", written)
        audit = self._count(written, copies, copies.limit(0), received)
        if warehouse_dir:
            log = read_table(self.spark, f"{warehouse_dir}/data_quality_log")
            logged = log.select("rule_no", c("rows_affected").alias("n"))
            written["audit_counts"] = self.store.write("audit_counts", logged)
            for name in ("sales_clean", "fact_sales"):
                written[name] = self.store.refer(name, current_version(self.spark, f"{warehouse_dir}/{name}"))
            self.store.commit(written)
            return
        audit = audit.unionAll(_customer_audit(self._customers({}), self._customers(written)))
        self._finish(written, clean, audit)

    def changes_since(self, version: int) -> DataFrame:
        """Rows of sales_clean that were added or changed since an earlier commit.

        Returns transaction_id, ``change`` (insert or update), changed_columns,
        is_resent (whether the transaction came in a drop, or only follows a
        changed lookup), and its net revenue before and after.  Only rows
        written since then are compared.
        """
        earlier = self.store.as_of(version)
        new = self.store.rows_since("sales_clean", earlier)
        ids = sized_lookup(Stages(self.spark).save("changed", new.select("transaction_id")))
        names = list(_CLEAN_FIELDS)
        old = earlier.rows_of("sales_clean", ids).select([c(name).alias(f"old_{name}") for name in names])
        old = old.withColumn("existed", F.lit(True))
        dropped = self.store.rows_of("copies", ids).select(c("transaction_id").alias("copy_id"), "from_drop")
        differing = F.filter(
            F.array(*[F.when(~c(name).eqNullSafe(c(f"old_{name}")), F.lit(name)) for name in names]),
            lambda name: name.isNotNull(),
        )

        def revenue(prefix: str) -> Column:
            amount = F.when(c(f"{prefix}is_net_revenue"), c(f"{prefix}sales_amount"))
            return F.coalesce(amount, F.lit(0)).cast("decimal(18,2)")

        return (
            new.join(old, c("transaction_id").eqNullSafe(c("old_transaction_id")), "left")
            .join(dropped, c("transaction_id").eqNullSafe(c("copy_id")))
            .select(
                "transaction_id",
                F.when(c("existed"), "update").otherwise("insert").alias("change"),
                F.when(c("existed"), differing).alias("changed_columns"),
                c("from_drop").alias("is_resent"),
                revenue("old_").alias("revenue_before"),
                revenue("").alias("revenue_after"),
            )
            .where((c("change") == "insert") | (F.size("changed_columns") > 0))
        )

    def merge_drops(self, lines: DataFrame) -> None:
        """Merge the accepted files among CSV drops delivered line by line.

        A file that was merged before changes nothing, its rows included in the
        count of rows received.
        """
        stages = Stages(self.spark)
        records = stages.save("received", load_feed_csv(lines))
        known = self.store.table("merged_files").drop("n")
        files = records.join(known, "file_name", "left_anti").groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
        files = self.store.write("merged_files", files)
        received = self.store.table("merged_files", {"merged_files": files}).agg(F.sum("n")).first()[0] or 0
        received -= self.store.table("merged_files").agg(F.sum("n")).first()[0] or 0
        self._merge(stages, drop_copies(records), received, {"merged_files": files})

    def merge_batch(self, feed: DataFrame, batch: int) -> None:
        """Merge raw feed rows as batch number ``batch``; a batch that was merged before is skipped."""
        if batch > self.store.last_batch:
            stages = Stages(self.spark)
            # A stream reads every column of its files each time the batch is used.
            rows = stages.save("received", feed_copies(feed))
            self._merge(stages, rows, rows.count(), {}, batch)

    def _merge(
        self, stages: Stages, copies: DataFrame, received: int, written: dict[str, Segment], batch: int | None = None
    ) -> None:
        """Merge stored ``copies``; the tables in ``stages`` are dropped at the end."""
        replaced = self._take(stages, copies, written)
        if not written["copies"].rows:
            audit = self.spark.createDataFrame([(1, received)] if received else [], self.store.schema("audit_counts"))
            self.store.commit(written | {"audit_counts": self.store.write("audit_counts", audit)}, batch)
            stages.drop_all()
            return
        new = self.store.read("copies", written)
        audit = self._count(written, new, replaced, received)

        touched = self.store.read("customer_names", written).select("customer_id")
        touched = touched.unionAll(self.store.read("customer_ages", written).select("customer_id")).distinct()
        touched = stages.save("touched", touched)
        before = stages.save("customers-before", self._customers({}, sized_lookup(touched)))
        after = stages.save("customers-after", self._customers(written, sized_lookup(touched)))
        products, medians = self._products(written), self._medians(written)
        changed = {
            "customer_id": stages.save("customers", _changed(before, after, "inner")),
            "product_id": stages.save("products", _changed(self._products({}), products)),
            "shipping_method": stages.save("methods", _changed(self._medians({}), medians)),
        }
        affected = new.unionAll(stages.save("followers", self._users(changed, new)))

        resolved = touched.select(c("customer_id").alias("resolved"))
        others = affected.select("customer_id").distinct()
        others = others.join(resolved, c("customer_id").eqNullSafe(c("resolved")), "left_anti")
        others = stages.save("other-customers", others)
        customers = after.unionAll(self._customers(written, sized_lookup(others))).drop("many_ages")
        customers = unsorted_lookup(customers, after.count() + others.count())
        products = sized_lookup(stages.save("product-lookup", products))
        staged = stage_typed_sales(affected, sized_lookup(self.regions), products, customers, self.rules)
        medians = sized_lookup(stages.save("median-lookup", medians))
        clean = finish_clean(repair_financials(staged, self.rules), medians, self.rules)
        self._finish(written, clean, audit.unionAll(_customer_audit(before, after)), batch)
        stages.drop_all()

    def _finish(
        self, written: dict[str, Segment], clean: DataFrame, audit: DataFrame, batch: int | None = None
    ) -> None:
        """Write the cleaned transactions and the fact, and commit everything."""
        written |= self.store.write_all({"sales_clean": clean, "audit_counts": audit})
        fact = fact_sales(self.store.read("sales_clean", written)).sortWithinPartitions("date_key", "store_id")
        written["fact_sales"] = self.store.write("fact_sales", fact)
        self.store.commit(written, batch)

    def _take(self, stages: Stages, copies: DataFrame, written: dict[str, Segment]) -> DataFrame:
        """Write the newest of ``copies`` per transaction where it beats the stored copy; return the copies it replaces.

        Only transactions that are stored already are compared.
        """
        latest = latest_copies(copies, _latest_first(), stages)
        known = stages.save("known", self.store.known_keys("copies", latest.select("transaction_id")))
        known = sized_lookup(known.select(c("transaction_id").alias("known_id")))
        stored = stages.save("stored", self.store.rows_of("copies", known))
        stored = sized_lookup(stored.select([c(name).alias(f"old_{name}") for name in COPY_COLUMNS]), FULL_ROWS_BROADCAST_MAX)
        resent = latest.join(known, c("transaction_id").eqNullSafe(c("known_id")), "left_semi")
        pairs = resent.join(stored, c("transaction_id").eqNullSafe(c("old_transaction_id")))
        pairs = stages.save("pairs", pairs.withColumn("replaces", _beats_stored()))
        beaten = sized_lookup(pairs.where(~c("replaces")).select(c("transaction_id").alias("beaten_id")))
        winners = latest.join(beaten, c("transaction_id").eqNullSafe(c("beaten_id")), "left_anti")
        written["copies"] = self.store.write("copies", winners)
        return pairs.where(c("replaces")).select([c(f"old_{name}").alias(name) for name in COPY_COLUMNS])

    def _count(self, written: dict[str, Segment], new: DataFrame, replaced: DataFrame, received: int) -> DataFrame:
        """Write the changed value counts into ``written``; return the changed audit counts of single rows."""
        added, removed = (_signed(rows, sign, self.rules) for rows, sign in ((new, 1), (replaced, -1)))
        changes = {name: added[name].unionAll(removed[name]) for name in added}
        audit = changes.pop("audit_counts")
        written |= self.store.write_all({name: self.store.summed(name, rows) for name, rows in changes.items()})
        counted = self.spark.createDataFrame([(1, received)], self.store.schema("audit_counts"))
        return counted.unionAll(audit)

    def _customers(self, written: dict[str, Segment], only: DataFrame | None = None) -> DataFrame:
        """Customers resolved from the stored counts and those in ``written``, all or ``only`` some."""
        names, ages = (self.store.table(name, written) for name in ("customer_names", "customer_ages"))
        if only is not None:
            keys = only.select(c("customer_id").alias("wanted"))
            wanted = c("customer_id").eqNullSafe(c("wanted"))
            names, ages = names.join(keys, wanted, "left_semi"), ages.join(keys, wanted, "left_semi")
        summary = age_counts_summary(ages, self.rules)
        several = summary.groupBy(c("customer_id").alias("aged")).agg((F.count_distinct("age") > 1).alias("many_ages"))
        customers = resolve_customers(resolve_name_gender(names, self.rules), best_age(summary))
        return customers.join(several, c("customer_id").eqNullSafe(c("aged")), "left").drop("aged")

    def _products(self, written: dict[str, Segment]) -> DataFrame:
        return product_lookup(self.store.table("product_names", written))

    def _medians(self, written: dict[str, Segment]) -> DataFrame:
        return _medians(self.store.table("delivery_times", written))

    def _users(self, changed: dict[str, DataFrame], incoming: DataFrame) -> DataFrame:
        """Stored copies that use a changed lookup result and are not replaced themselves."""
        copies = self.store.table("copies")
        no_time = c("delivery_days").isNull()
        uses = {
            "customer_id": (c("customer_id"), F.lit(True)),
            "product_id": (c("product_id"), F.lit(True)),
            "shipping_method": (clean_label(c("shipping_method")), no_time),
        }
        affected = F.lit(False)
        rows = copies
        for name, (key, condition) in uses.items():
            keys = changed[name].where(c("changed_key").isNotNull())
            count = keys.count()
            if count:
                marked = keys.select(c("changed_key").alias(f"key_{name}"), F.lit(True).alias(f"uses_{name}"))
                rows = rows.join(sized_lookup(marked), key == c(f"key_{name}"), "left")
                affected |= F.coalesce(c(f"uses_{name}") & condition, F.lit(False))
        ids = sized_lookup(incoming.select(c("transaction_id").alias("incoming_id")))
        rows = rows.where(affected).select(*copies.columns)
        return rows.join(ids, c("transaction_id").eqNullSafe(c("incoming_id")), "left_anti")


def _customer_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes in the audit counts of customers without name or gender and with several ages."""

    def counted(customers: DataFrame, sign: int) -> DataFrame:
        flags = customer_rules()
        counts = rule_counts(customers, flags)
        pairs = [F.struct(F.lit(no).alias("rule_no"), (c(f"r{no}") * sign).alias("n")) for no in flags]
        return counts.select(F.inline(F.array(*pairs)))

    return counted(after, 1).unionAll(counted(before, -1))
