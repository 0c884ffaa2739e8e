"""Model sales_clean into the star schema, check its key rules and write it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.rules import DEFAULT_RULES, Rules
from tillwright.operators.model import dim_customer, dim_date_covering, dim_product, dim_store, fact_sales
from tillwright.operators.quality import duplicate_key_report, not_null_violations, orphan_foreign_keys
from tillwright.plans.views import bind_report_views
from tillwright.sources.warehouse import read_table, write_fact, write_table

STAR_TABLES: tuple[str, ...] = ("dim_date", "dim_store", "dim_product", "dim_customer", "fact_sales")


@dataclass(frozen=True)
class Star:
    """The four dimensions and the fact."""

    dim_date: DataFrame
    dim_store: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def star_schema(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> Star:
    """The star schema as lazy plans over sales_clean."""
    return Star(
        dim_date=dim_date_covering(clean),
        dim_store=dim_store(clean),
        dim_product=dim_product(clean),
        dim_customer=dim_customer(clean, rules),
        fact_sales=fact_sales(clean),
    )


def read_star(spark: SparkSession, warehouse_dir: str) -> Star:
    """The star tables currently stored under ``warehouse_dir``."""
    tables = {name: read_table(spark, f"{warehouse_dir}/{name}") for name in STAR_TABLES}
    tables["fact_sales"] = tables["fact_sales"].drop("order_year")
    return Star(**tables)


def build_star_schema(
    spark: SparkSession, clean: DataFrame, warehouse_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the dimensions, the fact (partitioned by order year) and the key-rule findings.

    Violations are reported, never fixed by dropping rows, and do not stop
    the write.  Report views that serve this warehouse are bound to the new
    tables.  Returns one row per written table with its row count, read
    from what was written.
    """
    star = star_schema(clean, rules)
    for name in ("dim_date", "dim_store", "dim_product", "dim_customer"):
        write_table(getattr(star, name), f"{warehouse_dir}/{name}")
    write_fact(star.fact_sales, f"{warehouse_dir}/fact_sales")
    stored = read_star(spark, warehouse_dir)
    bind_report_views(spark, stored, warehouse_dir)
    tables = stored.tables()
    write_table(duplicate_key_report(tables), f"{warehouse_dir}/check_duplicate_keys")
    write_table(not_null_violations(tables), f"{warehouse_dir}/check_not_null")
    write_table(orphan_foreign_keys(tables), f"{warehouse_dir}/check_foreign_keys")
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
        for name, df in tables.items()
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
