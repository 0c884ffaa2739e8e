"""Writing and reading warehouse tables, and the job's shared scratch folder.

Tables are replaced in full on every write, so a rerun is idempotent.  Each
write goes to a fresh folder, and the name of a small file makes it the current
one; a run stopped half-way leaves the previous version readable and the next
run simply writes a new folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh temporary folder; on a cluster the setting must
    name a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tillwright-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the scratch folder that no earlier run has used."""
    return f"{scratch_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


# The largest method, in bytes, that the JVM compiles; it only interprets larger ones.
_METHOD_LIMIT_CONF, _METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit", "8000"


def split_large_methods(spark: SparkSession) -> None:
    """Have Spark split the code for wide rows into methods that the JVM compiles.

    By default Spark puts a whole stage into one method of up to 65535 bytes.
    A session that sets another limit keeps it.
    """
    if spark.conf.get(_METHOD_LIMIT_CONF) == "65535":
        spark.conf.set(_METHOD_LIMIT_CONF, _METHOD_LIMIT)


def materialized(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared scratch folder and read it back.

    This cuts the lineage: later readers scan the written files (with column
    pruning and filter pushdown) instead of recomputing the plan, every
    reader sees the same rows even if a stage is recomputed, and a lost
    executor does not send the job back to the raw input.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


# Row groups of intermediate tables, in bytes: small enough that a few large files keep all cores busy.
_STAGE_ROW_GROUP = 8 * 1024 * 1024


class Stages:
    """Named intermediate tables of one run, in the shared scratch folder.

    ``save`` writes a DataFrame as Parquet and reads it back, which cuts the
    lineage as :func:`materialized` does.  Saving under a name again replaces
    the older table once the new one is complete, so an iterative job keeps one
    copy of its state.  ``drop`` removes tables no later step reads.  Only
    folders this object wrote are ever removed.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[str, str] = {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        path = new_scratch_path(self._spark, name)
        df.write.option("parquet.block.size", _STAGE_ROW_GROUP).parquet(path)
        self.drop(name)
        self._paths[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            path = self._paths.pop(name, None)
            if path:
                delete_folder(self._spark, path)

    def drop_all(self) -> None:
        self.drop(*list(self._paths))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run wrote, on whichever file system holds it."""
    target, files = _hadoop(spark, path)
    files.delete(target, True)


# Largest lookup, in rows, that is broadcast to every task; lookups here are a
# few short columns, so this keeps a broadcast in the tens of megabytes.
BROADCAST_MAX_ROWS = 200_000


def sized_lookup(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The count is an action, so pass a stored (materialised) lookup: counting
    it reads file metadata or a small table.  A lookup over the bound is
    joined with a shuffle instead.
    """
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def unsorted_lookup(lookup: DataFrame, rows: int) -> DataFrame:
    """``lookup`` of about ``rows`` rows, marked so that a join never sorts the rows it is joined to.

    A small one is broadcast.  A larger one is shuffled and hashed, a share of it
    in each task, while the other side streams past: wide rows that would be
    sorted for a merge join spill to disk as soon as a partition outgrows
    memory.  Only for lookups of short rows with a unique key.
    """
    return F.broadcast(lookup) if rows <= BROADCAST_MAX_ROWS else lookup.hint("shuffle_hash")


# Most repeated keys that are told apart from the rest by a broadcast of their
# hashes, about 50 bytes each.
REPEATED_MAX = 1_000_000


def split_repeated(
    rows: DataFrame, key: str, save: Callable[[DataFrame], DataFrame] = materialized
) -> tuple[DataFrame, DataFrame] | None:
    """``rows`` that are alone with their ``key``, and all others.

    Only hashes of the keys are shuffled, so a job that ranks the rows of a key
    leaves the single ones where they are.  The others include keys that merely
    share a hash.  Returns None if more than REPEATED_MAX hashes repeat.
    ``save`` stores those hashes.
    """
    marked = rows.withColumn("_key_hash", F.xxhash64(key))
    counted = marked.groupBy("_key_hash").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = save(counted.where(F.col("_rows") > 1).select("_key_hash"))
    if repeated.count() > REPEATED_MAX:
        return None
    single, others = (marked.join(F.broadcast(repeated), "_key_hash", how) for how in ("left_anti", "left_semi"))
    return single.drop("_key_hash"), others.drop("_key_hash")


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the file system that holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def _switches(spark: SparkSession, path: str) -> dict[int, str]:
    """The version folder named by each switch of the table at ``path``."""
    folder, files = _hadoop(spark, f"{path}/_versions")
    if not files.exists(folder):
        return {}
    names = [status.getPath().getName().split("=", 1) for status in files.listStatus(folder)]
    return {int(number): version for number, version in names}


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, looked_up_by: Sequence[str] = ()
) -> str:
    """Replace the table at ``path`` with ``df``.

    Rows are written to a new version folder under ``path``.  Once the write
    has succeeded, one empty file named after the version is created, with a
    number above all others, and the highest number is the current version.
    Creating a file is atomic on every file system and object store, so readers
    see the old or the new table, never half of one, and nothing is deleted to
    make the switch.  Each column in ``looked_up_by`` gets a Bloom filter per row
    group, so that a search for one value skips the groups without it.  Returns
    the version folder written.
    """
    spark = df.sparkSession
    name = f"v-{uuid.uuid4().hex}"
    version = f"{path}/{name}"
    writer = df.write.mode("errorifexists")
    for column in looked_up_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer = writer.option(f"parquet.bloom.filter.adaptive.enabled#{column}", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    switch, files = _hadoop(spark, f"{path}/_versions/{max(_switches(spark, path), default=0) + 1:012d}={name}")
    files.create(switch, False).close()
    return version


def table_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all versions of the table at ``path``, the current one last."""
    return sorted(_switches(spark, path))


def current_version(spark: SparkSession, path: str, number: int | None = None) -> str:
    """The folder of version ``number`` of the table at ``path``, by default the current one."""
    switches = _switches(spark, path)
    if not switches:
        raise FileNotFoundError(f"no table has been written to {path}")
    return f"{path}/{switches[max(switches) if number is None else number]}"


def read_table(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`, as it is now or as of version ``number``.

    Versions are never changed or removed, so a reader keeps what it opened.
    """
    return spark.read.parquet(current_version(spark, path, number))


# Most rows of the fact that one task sorts, about 100 MB in memory.
FACT_SORT_ROWS = 200_000


def write_fact(fact: DataFrame, path: str, year_column: str = "order_year") -> str:
    """Write the sales fact partitioned by order year, sorted by date within files.

    Partitioning by year lets date filters skip whole folders.  Rows are
    range-partitioned on (date_key, transaction_id), so each task writes a
    contiguous slice of days and no single day or year lands in one task.  The
    number of slices grows with the rows, so that each is sorted in memory.  The
    order starts with the year, or the writer would sort by it anew and lose
    the rest; sorting by date key and store inside each file keeps Parquet min/max
    statistics tight, so filters on date, store and product skip row groups as an
    index would.  Customers and orders are spread over all files; their Bloom
    filters serve lookups of a single one.
    """
    slices = -(-fact.count() // FACT_SORT_ROWS)
    # Up to one slice per core, adaptive execution finds a number that is small enough.
    number = [slices] if slices > fact.sparkSession.sparkContext.defaultParallelism else []
    laid_out = (
        fact.withColumn(year_column, F.floor(F.col("date_key") / 10000).cast("int"))
        .repartitionByRange(*number, "date_key", "transaction_id")
        .sortWithinPartitions(year_column, "date_key", "store_id", "product_id")
    )
    return write_table(laid_out, path, [year_column], looked_up_by=("customer_id", "order_id"))
