"""Readers and writers: the feed, the store lookup, CSV drops and warehouse tables."""
from tillwright.sources.feed import (
    FEED_COLUMNS,
    FEED_SCHEMA,
    read_feed_lines,
    read_sales_feed,
    read_store_regions,
    store_region_lookup,
)
from tillwright.sources.warehouse import (
    Stages,
    materialized,
    new_scratch_path,
    read_table,
    scratch_dir,
    write_fact,
    write_table,
)

__all__ = [
    "FEED_COLUMNS",
    "FEED_SCHEMA",
    "Stages",
    "materialized",
    "new_scratch_path",
    "read_feed_lines",
    "read_sales_feed",
    "read_store_regions",
    "read_table",
    "scratch_dir",
    "store_region_lookup",
    "write_fact",
    "write_table",
]
