"""Mixing sources to target weights by entropy balancing.

Each source should supply a given number of words.  Among all document rates
that meet these constraints, entropy balancing takes those nearest to one for
every word; they are exponential in one multiplier per source.  The multipliers
solve a convex dual with one Newton iteration per source, run as an expression
over the table of source sums, all sources in parallel.

Rates become whole copies.  Every document gets the rate's whole part; of the
rest, documents in hash order get one copy more until their source's target is
reached, to within half a document.  The running sums behind this are taken
over 4,096 hash ranges first, so that a source with a third of all rows is
spread over as many tasks.

Defined results for odd rows: a NULL or blank text has size 0 and its row stays
with nothing taken; a NULL source is a source, the last; repeated rows count
each; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

c = F.col

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
_RANGES = 4096
_NEWTON_STEPS = 60


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of anything but space, tab and line ends."""
    return F.coalesce(F.regexp_count(c(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``target`` words for each row of ``sizes(source, source_size)``.

    Sources by name weigh 5, 2, 1 in turn and share all words; none gets more
    than three times its size, and what is over goes to the others by weight.
    So a target is the lower of the cap and a common level times the weight.
    The level follows from running sums over sources in the order in which
    they reach their caps.  These windows see one row per source.
    """
    cap = MOST_COPIES * c("source_size")
    named = Window.orderBy(c("source").asc_nulls_last())
    filled = Window.orderBy("fills_at", c("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighed = (
        sizes.withColumn("turn", (F.row_number().over(named) - 1) % len(WEIGHTS))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), c("turn") + 1))
        .withColumn("fills_at", cap / c("weight"))
    )
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    weights = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighed.withColumn("level", left / weights)
        .withColumn("level", F.min_by("level", F.when(c("level") < c("fills_at"), c("fills_at"))).over(everything))
        .withColumn("target", F.least(cap.cast("double"), F.coalesce(c("level") * c("weight"), cap.cast("double"))))
        .select("source", "source_size", "target")
    )


def balanced_rate(size: Column, target: Column) -> Column:
    """Rate whose logarithm minimises size * exp(x) - target * x, by Newton's method from x = 0."""
    solved = F.aggregate(
        F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)), F.lit(0.0), lambda x, _: x + target * F.exp(-x) / size - 1
    )
    return F.when((size > 0) & (target > 0), F.exp(solved)).otherwise(0.0)


def mixed(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, source, size, ...)`` with ``source_size``, ``target``, ``copies`` and ``taken`` words.

    Other columns come along unchanged.
    """
    order = F.xxhash64("doc_id", "size")
    spot = F.pmod(F.shiftright(order, 20), F.lit(_RANGES))
    ranges = docs.select("source", "size", spot.alias("range")).groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = (
        source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")))
        .withColumn("rate", balanced_rate(c("source_size"), c("target")))
        .withColumn("whole", F.floor(c("rate") + 1e-9))
        .withColumn("rest", (c("rate") - c("whole")) * c("source_size"))
        .withColumnRenamed("source", "named")
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begun = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    plan = begun.join(targets, c("source").eqNullSafe(c("named"))).select(
        c("source").alias("_source"),
        c("range").alias("_in_range"),
        F.struct("before", "source_size", "target", "whole", "rest").alias("_plan"),
    )

    placed = docs.withColumn("_order", order).withColumn("_range", spot)
    within = Window.partitionBy("source", "_range").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    chosen = placed.withColumn("_until", F.sum("size").over(within)).join(
        plan, c("source").eqNullSafe(c("_source")) & (c("_range") == c("_in_range"))
    )
    more = (c("_plan.before") + c("_until") - c("size") / 2 <= c("_plan.rest")).cast("bigint")
    copies = F.when(c("size") > 0, F.least(c("_plan.whole") + more, F.lit(MOST_COPIES))).otherwise(0)
    return chosen.withColumns(
        {
            "source_size": c("_plan.source_size"),
            "target": c("_plan.target"),
            "copies": copies,
            "taken": copies * c("size"),
        }
    ).drop("_order", "_range", "_until", "_source", "_in_range", "_plan")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text, source, ...)`` that the mix takes, with ``copies``: how often each is taken."""
    rows = docs.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("row"))
    taken = mixed(rows).where("copies > 0")
    return taken.select(*(c("row")[name].alias(name) for name in docs.columns if name != "copies"), "copies")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mixed(docs.select("doc_id", "source", word_count().alias("size"))).drop("source")
