"""Exact global row numbers and equal-count tiles without a single-task window.

``Window.orderBy(...)`` with no partition moves every row into one task.  For
tables that grow with the data (one row per customer) the rows are instead
range-partitioned and sorted across the cluster, each row gets its position
inside its partition, and a tiny table of per-partition counts (one row per
partition, a bound set by the partition count, not the data) supplies the
offset of every partition.  The numbered rows are materialized first, so every
reader sees one fixed numbering even if a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.sources.warehouse import Stages

c = F.col


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative integers."""
    return ((a - a % b) / b).cast("bigint")


def global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "row_number", stages: Stages | None = None
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order``, plus ``_rows``, the row count.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.  The numbered rows are kept in ``stages``, in place of
    those of an earlier ranking there.
    """
    order = list(order)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    tagged = (stages or Stages(df.sparkSession)).save("numbered", tagged)
    offsets = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select(
        "_part",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_rows"),
    )
    # One row per partition: its size is bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part", "inner")
    return numbered.withColumn(name, c("_before") + (c("_pos") - c("_first")) + 1).drop(
        "_part", "_pos", "_first", "_before"
    )


def ntile_of(row: Column, rows: Column, buckets: int) -> Column:
    """The tile (1..buckets) of 1-based position ``row`` among ``rows``, as SQL NTILE does.

    Each tile holds ``rows // buckets`` rows and the first ``rows % buckets``
    tiles one more.
    """
    size = _floor_div(rows, F.lit(buckets))
    extra = rows % buckets
    big_rows = extra * (size + 1)
    in_big = _floor_div(row - 1, size + 1) + 1
    in_small = extra + _floor_div(row - big_rows - 1, size) + 1
    return F.when(row <= big_rows, in_big).otherwise(in_small).cast("int")


def exact_ntile(df: DataFrame, buckets: int, scores: dict[str, Sequence[Column]]) -> DataFrame:
    """Add one tile column per entry of ``scores``, each over its own total order."""
    out, stages = df, Stages(df.sparkSession)
    for name, order in scores.items():
        out = global_row_number(out, order, "_row", stages).withColumn(name, ntile_of(c("_row"), c("_rows"), buckets))
        out = out.drop("_row", "_rows")
    return out
