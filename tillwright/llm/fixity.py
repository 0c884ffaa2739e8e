"""Fixity audit of WARC archives with Merkle trees over offset ranges.

Every record of an archive is hashed where it lies.  Ranges of 64 KB of an
archive hash their records' digests in offset order, 16 ranges hash into one
above, and so on to a single root.  Two replicas are compared root by root;
below roots that differ, only the children that differ are followed.  Records
below them are matched by place, not by offset: a lost, added or resized record
moves all that follow it in its archive, and these are not damaged.  Record contents are read
once and never shuffled: digests and lengths are all that moves, and a range
holds a bounded number of bytes however large its archive is.

Defined results for odd rows: a record that is NULL has no length and the
digest of nothing, so it differs from any that can be read; records of equal
place are ordered by digest, and equal ones are matched first; an archive that only one replica has is reported
record by record; equal replicas give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.sources.warehouse import Stages

c = F.col

RANGE_BITS = 16
FANOUT_BITS = 4
PAGES_IN_ARCHIVE = 1000


def warc_records(pages: DataFrame) -> DataFrame:
    """WARC records of ``pages(page_id, url, html)``: ``archive``, ``place`` in it and the ``record`` itself.

    A thousand consecutive page ids make an archive; pages without an id are
    spread over archives of their own by URL.
    """
    body = F.coalesce("html", F.lit(""))
    number = F.coalesce(F.floor(c("page_id") / PAGES_IN_ARCHIVE), -1 - F.pmod(F.xxhash64("url"), F.lit(1 << 20)))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:sha256:"),
        F.sha2(F.concat_ws("\n", c("page_id").cast("string"), "url", body), 256),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
        body,
        F.lit("\r\n\r\n"),
    )
    archive = F.concat(F.lit("pages-"), number.cast("string"), F.lit(".warc"))
    return pages.select(archive.alias("archive"), F.coalesce("page_id", F.lit(-1)).alias("place"), record.alias("record"))


def record_digests(records: DataFrame) -> DataFrame:
    """``archive``, ``place``, ``offset``, ``length`` and ``digest`` of ``records(archive, place, record)``."""
    hashed = records.select(
        "archive",
        "place",
        F.coalesce(F.octet_length("record"), F.lit(0)).cast("bigint").alias("length"),
        F.sha2(F.coalesce("record", F.lit("")).cast("binary"), 256).alias("digest"),
    )
    earlier = Window.partitionBy("archive").orderBy("place", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))


def _joined(position: str, digest: str) -> Column:
    """One digest for a group's digests in the order of their position."""
    ordered = F.array_sort(F.collect_list(F.struct(position, digest)))
    return F.sha2(F.to_json(ordered), 256).alias("digest")


def merkle_tree(digests: DataFrame, levels: int) -> DataFrame:
    """Nodes ``archive``, ``level``, ``range`` and ``digest``; ``levels`` is that of the roots."""
    nodes = digests.groupBy("archive", F.shiftright("offset", RANGE_BITS).alias("range")).agg(
        F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct("offset", "length", "place", "digest")))), 256).alias("digest")
    )
    tree = nodes.withColumn("level", F.lit(0))
    for level in range(1, levels + 1):
        nodes = nodes.groupBy("archive", F.shiftright("range", FANOUT_BITS).alias("parent")).agg(_joined("range", "digest"))
        nodes = nodes.withColumnRenamed("parent", "range")
        tree = tree.unionByName(nodes.withColumn("level", F.lit(level)))
    return tree


def _unequal(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    pairs = left.select(*keys, c("digest").alias("digest_a")).join(right.select(*keys, c("digest").alias("digest_b")), keys, "full")
    return pairs.where(~c("digest_a").eqNullSafe(c("digest_b")))


def corrupt_records(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Where ``replica`` differs from ``primary``; both are as :func:`record_digests` returns them.

    Columns: ``archive``, ``offset``, ``place``, ``length`` and ``problem``:
    changed, missing or added.  Offset and length are those in ``primary``, or
    in ``replica`` for what was added.
    """
    stages = Stages(primary.sparkSession)
    sides = [stages.save(name, side) for name, side in (("primary", primary), ("replica", replica))]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels = max(0, -(-(last.bit_length() - RANGE_BITS) // FANOUT_BITS))
    trees = [stages.save(f"tree-{i}", merkle_tree(side, levels)) for i, side in enumerate(sides)]
    keys = ["archive", "range"]
    differing = _unequal(*(tree.where(c("level") == levels) for tree in trees), keys).select(*keys)
    for level in range(levels - 1, -1, -1):
        above = differing.withColumnRenamed("range", "parent")
        below = [
            tree.where(c("level") == level)
            .withColumn("parent", F.shiftright("range", FANOUT_BITS))
            .join(above, ["archive", "parent"], "left_semi")
            for tree in trees
        ]
        differing = stages.save(f"level-{level}", _unequal(*below, keys).select(*keys))
    suspect = [
        side.withColumn("range", F.shiftright("offset", RANGE_BITS)).join(differing, keys, "left_semi").drop("range")
        for side in sides
    ]
    both = suspect[0].withColumn("side", F.lit("a")).unionByName(suspect[1].withColumn("side", F.lit("b")))
    copies = Window.partitionBy("archive", "place", "digest", "side").orderBy("offset")
    unmatched = (
        both.withColumn("copy", F.row_number().over(copies))
        .groupBy("archive", "place", "digest", "copy")
        .agg(F.count(F.lit(1)).alias("sides"), F.first("side").alias("side"), F.first("offset").alias("offset"), F.first("length").alias("length"))
        .where("sides = 1")
    )
    repeats = Window.partitionBy("archive", "place", "side").orderBy("offset", "digest")
    found = (
        unmatched.withColumn("repeat", F.row_number().over(repeats))
        .groupBy("archive", "place", "repeat")
        .agg(*(F.max(F.when(c("side") == side, F.struct("offset", "length"))).alias(side) for side in "ab"))
    )
    problem = F.when(c("b").isNull(), "missing").when(c("a").isNull(), "added").otherwise("changed")
    return found.select(
        "archive", F.coalesce("a", "b")["offset"].alias("offset"), "place", F.coalesce("a", "b")["length"].alias("length"), problem.alias("problem")
    )
