"""Customer segments over time, so that past sales can be reported under the segment of their day.

The customer dimension keeps only the latest segment.  Here every customer has
one row per period in which a segment held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col


def segment_days(clean: DataFrame) -> DataFrame:
    """One segment per customer and order day: that of the day's latest row.

    A NULL order time counts as latest, ties go to the highest transaction id.
    Also holds the day's rows and net revenue.  The latest row is found by a
    partial aggregate, so the guest account's many rows are combined before
    they are moved; what is left of any customer is one row per day.
    """
    latest = F.struct(c("order_time").isNull().alias("untimed"), c("order_time"), c("transaction_id"))
    return (
        clean.where(c("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(
            F.max_by(F.struct("customer_segment"), latest).alias("last"),
            F.count(F.lit(1)).alias("transactions"),
            F.sum(F.when(c("is_net_revenue"), c("sales_amount"))).alias("net_revenue"),
        )
        .select("customer_id", "order_date", "last.customer_segment", "transactions", "net_revenue")
    )


def customer_segment_history(clean: DataFrame) -> DataFrame:
    """Each customer's segments with the days they were valid.

    A segment holds from its first order day until the day before the next
    order day with another one; the last has no end.  NULL is a segment and a
    customer of its own.  Rows without an order date belong to no period.
    """
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    same = c("customer_segment").eqNullSafe(F.lag("customer_segment").over(by_day))
    switched = ~same | (F.row_number().over(by_day) == 1)
    periods = (
        segment_days(clean)
        .withColumn("switched", switched.cast("int"))
        .withColumn("period", F.sum("switched").over(by_day))
        .groupBy("customer_id", "period")
        .agg(
            F.min("order_date").alias("valid_from"),
            F.first("customer_segment").alias("customer_segment"),
            F.sum("transactions").alias("transactions"),
            F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("decimal(38,2)").alias("net_revenue"),
        )
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return periods.select(
        "customer_id",
        "valid_from",
        F.date_sub(following, 1).alias("valid_to"),
        "customer_segment",
        "transactions",
        "net_revenue",
    )


def with_segment_of_day(sales: DataFrame, clean: DataFrame) -> DataFrame:
    """``sales(customer_id, order_date, ...)`` with ``segment_then``, the segment valid on the order day.

    A sale's own day is always an order day, so the join is on equal customer
    and day, however long a customer's history is.
    """
    days = segment_days(clean).select(
        c("customer_id").alias("then_customer"), c("order_date").alias("then_date"), c("customer_segment").alias("segment_then")
    )
    same = c("customer_id").eqNullSafe(c("then_customer")) & (c("order_date") == c("then_date"))
    return sales.join(days, same, "left").drop("then_customer", "then_date")
