"""Readers for the point-of-sale feed and the store lookup.

Schemas are fixed and never inferred: the feed is 36 nullable text columns in
export order, plus the two ingestion columns the loader adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 36 columns of a feed record, in export order.
FEED_COLUMNS: tuple[str, ...] = (
    "transaction_id",
    "order_id",
    "customer_id",
    "customer_name",
    "customer_age",
    "customer_gender",
    "customer_segment",
    "order_date",
    "order_time",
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
    "quantity",
    "unit_price",
    "discount_percentage",
    "sales_amount",
    "cost_amount",
    "profit",
    "payment_method",
    "order_status",
    "shipping_method",
    "delivery_days",
    "return_flag",
    "return_reason",
    "sales_representative",
    "promotion_code",
    "customer_rating",
    "inventory_level",
    "order_year",
)

# Columns the loader adds to every record: the export file it came in and
# when it arrived.
INGEST_COLUMNS: tuple[str, ...] = ("source_file", "received_at")

FEED_RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])

FEED_SCHEMA = T.StructType(
    list(FEED_RECORD_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

STORE_REGION_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType(), True),
        T.StructField("region_clean", T.StringType(), True),
    ]
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def read_sales_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored feed (Parquet) with its fixed text schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_store_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read the canonical region per store."""
    return spark.read.schema(STORE_REGION_SCHEMA).parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV drop files stored line by line: file name, 1-based line number, text."""
    return spark.read.schema(FEED_LINE_SCHEMA).parquet(path)


def store_region_lookup(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """Build the store-to-region lookup from literal pairs."""
    return spark.createDataFrame(pairs, STORE_REGION_SCHEMA)
