"""Near-duplicate documents, found with an LSH forest over MinHash sketches.

Two documents are linked when their sets of five-word shingles overlap by 75%
or more; a component is every document reachable over links.

Each distinct shingle set gets a sketch of 256 one-byte minima.  Cut into 32
labels of 8 bytes, the sketch gives 32 sorted orders.  In each order a set is
compared with its neighbours, which share the longest label prefix, four bytes
at least: how deep that is follows from how crowded the region is.
Candidates pass a sketch estimate, then the full sets decide.  Linked sets are
joined into components.  So a crowd of thousands of near copies costs a few
pairs for each member, never all pairs.

Neighbours alone miss links, above all among many sets that are nearly alike
without being linked, such as pages on one template.  So a second search has no
limit on neighbours: with the shingles of each set ordered from rare to common,
two linked sets share one in their first quarters.  Of the sets that do, in
different components, each first tries one member of each other component.
Where that joins the two, the rest need no comparison; all others are compared.

The sketches decide which sets take part: those that share a four-byte prefix
with another set in some order.  For a pair at exactly 75% that has a
probability above 99.999%; links that are confirmed are exact.

Defined results for odd rows: a NULL or blank text has no shingles and is a
component of its own; a text of fewer than five words is one shingle as a
whole; repeated rows share a component; a document without an id takes part,
but never names a component that has an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from tillwright.llm.words import shingles
from tillwright.operators.graph import connected_components
from tillwright.sources.warehouse import Stages
from tillwright.workers import run_in_workers

run_in_workers(__name__)
c = F.col

ORDERS = 32
LABEL_BYTES = 8
SHARED_BYTES = 4
THRESHOLD_PCT = 75
_TALLY_BITS = 18
_MAP_BITS = 26
# Sets outside the largest component that a single task compares with all others that have the same shingle.
_SALT_ROWS = 2000
_SKETCH = ORDERS * LABEL_BYTES
_SCALES = np.random.default_rng(7).integers(0, 2**31, _SKETCH).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def _sketch(shingle_set: np.ndarray) -> bytes:
    """One byte per permutation, taken from the smallest permuted shingle."""
    values = (shingle_set >> np.uint64(32)).astype(np.uint32)
    low = np.full(_SKETCH, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 512):
        np.minimum(low, (values[None, start : start + 512] * _SCALES[:, None]).min(axis=1), out=low)
    return ((low * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8).tobytes()


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shingles(text)
            known = len(found) > 0
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()) if known else None, _sketch(found) if known else None))
        out = pd.DataFrame(rows, columns=["n_shingles", "digest", "sketch"], index=batch.index)
        yield pd.concat([batch[["doc_id", "text_key"]], out], axis=1)


def _fewest_equal(count: int, errors: int) -> float:
    """Equal bytes among ``count`` that two sets at the threshold have, less so many standard errors."""
    share = THRESHOLD_PCT / 100
    return count * (share + (1 - share) / 256) - errors * (count * share * (1 - share)) ** 0.5


def _labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each sorted order.  Labels are signed so that Spark sorts them as their bytes do."""
    for batch in batches:
        if len(batch):
            labels = np.frombuffer(b"".join(batch["sketch"]), ">u8").astype(np.uint64) ^ np.uint64(1 << 63)
            yield pd.DataFrame(
                {
                    "place": np.tile(np.arange(ORDERS, dtype=np.int32), len(batch)),
                    "label": labels.view(np.int64),
                    "node": np.repeat(batch["node"].to_numpy(), ORDERS),
                    "n_shingles": np.repeat(batch["n_shingles"].to_numpy(), ORDERS),
                }
            )


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs each row with the one before it, if they share a prefix; ``alike`` if their set sizes allow a link."""
    last = None
    for batch in batches:
        if len(batch) == 0:
            continue
        rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
        region = rows["label"].to_numpy() >> (8 * (LABEL_BYTES - SHARED_BYTES))
        place, node, size = (rows[name].to_numpy() for name in ("place", "node", "n_shingles"))
        at = np.flatnonzero((region[1:] == region[:-1]) & (place[1:] == place[:-1]))
        a, b, x, y = node[at], node[at + 1], size[at], size[at + 1]
        alike = 100 * np.minimum(x, y) >= THRESHOLD_PCT * np.maximum(x, y)
        yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "alike": alike})
        last = rows.iloc[-1:]


def _candidates(groups: DataFrame) -> DataFrame:
    """Distinct pairs of sets that stand next to each other in some order.

    Ranges are cut by order, label and node, so a crowded region spreads over
    many tasks.  Two neighbours on either side of a cut meet in other orders.
    """
    placed = groups.select("node", "n_shingles", "sketch").mapInPandas(
        _labelled, "place int, label bigint, node bigint, n_shingles bigint"
    )
    ordered = placed.repartitionByRange("place", "label", "node").sortWithinPartitions("place", "label", "node")
    return ordered.mapInPandas(_neighbours, "a bigint, b bigint, alike boolean").distinct()


@F.pandas_udf(DoubleType())
def _agreement(x: pd.Series, y: pd.Series) -> pd.Series:
    """Share of equal bytes of two sketches."""
    if len(x) == 0:
        return pd.Series([], dtype="float64")
    left, right = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (x, y))
    return pd.Series((left == right).mean(axis=1))


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch["node"], "shingles": [shingles(text).tobytes() for text in batch["text"]]})


def _shingle_sets(keyed: DataFrame, active: DataFrame) -> DataFrame:
    """``node`` and its ``shingles``, read again from one text of each active set.

    A bit map of the wanted texts, of fixed size, goes to all tasks, so that
    other texts are not shuffled.  With more sets than it has bits, it lets all
    texts through and the join alone decides.
    """
    wanted = active.select("node", F.coalesce("source.doc_id", F.lit(0)).alias("id"), c("source.text_key").alias("text_key"))
    slot = F.shiftrightunsigned("text_key", 64 - _MAP_BITS)
    # Spark's bit maps have 32,768 bits each.
    parts = wanted.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits"))
    bits = np.zeros((1 << (_MAP_BITS - 15), 4096), np.uint8)
    for part in parts.toLocalIterator():
        bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    bits = bits.ravel()

    @F.pandas_udf(BooleanType())
    def is_wanted(slots: pd.Series) -> pd.Series:
        return pd.Series(bits[slots.to_numpy() >> 3] >> (slots.to_numpy() & 7) & 1 == 1)

    texts = keyed.select(F.coalesce("doc_id", F.lit(0)).alias("id"), "text_key", "text").where(is_wanted(slot))
    return texts.join(wanted, ["text_key", "id"]).dropDuplicates(["text_key", "id"]).select("node", "text").mapInPandas(_sets, "node bigint, shingles binary")


@F.pandas_udf(BooleanType())
def _linked(x: pd.Series, y: pd.Series) -> pd.Series:
    """Whether two full shingle sets overlap enough."""
    out = []
    for left, right in zip(x, y, strict=True):
        left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
        both = len(np.intersect1d(left, right, assume_unique=True))
        out.append(100 * both >= THRESHOLD_PCT * (len(left) + len(right) - both))
    return pd.Series(out, dtype="bool")


def _likely(pairs: DataFrame, active: DataFrame) -> DataFrame:
    """``pairs`` with the ``agreement`` of their sketches, without those five standard errors below the threshold."""
    least = _fewest_equal(_SKETCH, errors=5) / _SKETCH
    one = active.select(c("node").alias("a"), c("sketch").alias("sketch_a"))
    two = active.select(c("node").alias("b"), c("sketch").alias("sketch_b"))
    rated = pairs.join(one, "a").join(two, "b").withColumn("agreement", _agreement("sketch_a", "sketch_b"))
    return rated.where(c("agreement") >= least).drop("sketch_a", "sketch_b")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose full sets are linked."""
    return (
        pairs.join(sets.select(c("node").alias("a"), c("shingles").alias("set_a")), "a")
        .join(sets.select(c("node").alias("b"), c("shingles").alias("set_b")), "b")
        .where(_linked("set_a", "set_b"))
        .select("a", "b")
    )


def _tallied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many shingles fall into each slot."""
    total = np.zeros(1 << _TALLY_BITS, np.int64)
    for batch in batches:
        total += np.bincount(_slots(np.frombuffer(b"".join(batch["shingles"]), np.uint64)), minlength=len(total))
    used = np.flatnonzero(total)
    yield pd.DataFrame({"slot": used, "n": total[used]})


def _slots(shingle_set: np.ndarray) -> np.ndarray:
    return (shingle_set >> np.uint64(64 - _TALLY_BITS)).astype(np.int64)


def _rarest(tally: np.ndarray):
    """The first shingles of each set, from rare to common: of two linked sets, the first they share is among them."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) == 0:
                continue
            found = [np.frombuffer(data, np.uint64) for data in batch["shingles"]]
            first = [x[np.argsort(tally[_slots(x)], kind="stable")[: len(x) * (100 - THRESHOLD_PCT) // 100 + 1]] for x in found]
            lengths = [*map(len, first)]
            yield pd.DataFrame(
                {
                    "shingle": np.concatenate(first).view(np.int64),
                    "node": np.repeat(batch["node"].to_numpy(), lengths),
                    "component": np.repeat(batch["component"].to_numpy(), lengths),
                    "size": np.repeat([*map(len, found)], lengths),
                    "left": np.repeat([*map(len, found)], lengths) - np.concatenate([*map(np.arange, lengths)]),
                }
            )

    return cut


def _unmet(stages: Stages, sets: DataFrame) -> DataFrame:
    """All pairs of ``sets(node, component, shingles)`` in different components that can be linked.

    Columns: the nodes ``a`` and ``b``, and their components ``home_a`` and ``home_b``.

    The order of shingles is the same for all sets, so no pair is lost however
    coarse the tally is.  Behind the first shingle that two sets share, what is
    left of either bounds their overlap.
    """
    counts = sets.mapInPandas(_tallied, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    tally = np.zeros(1 << _TALLY_BITS, np.int64)
    tally[counts["slot"]] = counts["n"]
    rare = stages.save(
        "rare", sets.mapInPandas(_rarest(tally), "shingle bigint, node bigint, component bigint, size int, left int")
    )
    members = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    shared = (
        members.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("components"), F.max_by("component", "n").alias("largest"), (F.sum("n") - F.max("n")).alias("others"))
        .where("components > 1")
        .select("shingle", "largest", F.ceil(c("others") / _SALT_ROWS).cast("int").alias("salts"))
    )
    met = stages.save("shared", rare.join(shared, "shingle"))
    # One of each pair is outside the largest component, so a crowd that is linked already is not compared with itself.
    fields = F.struct("node", "component", "size", "left")
    one = met.where("component != largest").select("shingle", F.pmod("node", "salts").cast("int").alias("salt"), fields.alias("x"))
    two = met.select("shingle", "largest", F.explode(F.sequence(F.lit(0), c("salts") - 1)).alias("salt"), fields.alias("y"))
    same = (one["shingle"] == two["shingle"]) & (one["salt"] == two["salt"])
    once = (c("y.component") == c("largest")) | (c("x.node") < c("y.node"))
    overlap = (100 + THRESHOLD_PCT) * F.least("x.left", "y.left") >= THRESHOLD_PCT * (c("x.size") + c("y.size"))
    pairs = one.join(two, same & once & (c("x.component") != c("y.component")) & overlap)
    return pairs.select(
        c("x.node").alias("a"), c("y.node").alias("b"), c("x.component").alias("home_a"), c("y.component").alias("home_b")
    ).distinct()


def _joined(unmet: DataFrame, found: DataFrame) -> DataFrame:
    """``component`` and the ``larger`` one it belongs to, for all components that the links ``found(a, b)`` join."""
    ends = unmet.join(found, ["a", "b"], "left_semi").select(c("home_a").alias("a"), c("home_b").alias("b"))
    return connected_components(ends).select(c("node").alias("component"), c("component").alias("larger"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: its component and whether it is the one to keep.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    in the component), ``kept`` (doc_id is component_id) and ``text_key``, a
    hash of the text that tells rows of one doc_id apart.
    """
    stages = Stages(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = stages.save(
        "rows",
        keyed.mapInPandas(_sketched, "doc_id bigint, text_key bigint, n_shingles bigint, digest binary, sketch binary"),
    )
    groups = stages.save(
        "groups",
        rows.where("digest is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct("doc_id", "text_key")).alias("source"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
    )

    near = stages.save("near", _candidates(groups))
    met = near.select(c("a").alias("node")).union(near.select("b")).distinct()
    active = stages.save("active", groups.join(met, "node", "left_semi"))
    sets = stages.save("sets", _shingle_sets(keyed, active))

    tried = near.where("alike").select("a", "b")
    likely = stages.save("likely", _likely(tried, active).select("a", "b"))
    found = stages.save("links", _confirmed(likely, sets))
    linked = connected_components(found)
    homes = stages.save("homes", active.select("node").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")))

    tried = tried.union(tried.select("b", "a"))
    unmet = _unmet(stages, sets.join(homes, "node")).join(tried, ["a", "b"], "left_anti")
    unmet = stages.save("unmet", _likely(unmet, active))
    # One member of a crowd often brings in all others, so each set first tries the likeliest one of each component.
    first = stages.save("first", unmet.groupBy("a", "home_b").agg(F.max_by("b", "agreement").alias("b")).select("a", "b"))
    found = stages.save("links", _confirmed(first, sets))
    joined = stages.save("joined", _joined(unmet, found))
    apart = unmet.select("home_a", "home_b").distinct()
    for end in ("home_a", "home_b"):
        now = joined.select(c("component").alias(end), c("larger").alias(f"{end}_now"))
        apart = apart.join(now, end, "left").withColumn(f"{end}_now", F.coalesce(f"{end}_now", end))
    apart = apart.where("home_a_now != home_b_now").select("home_a", "home_b")
    rest = unmet.join(apart, ["home_a", "home_b"], "left_semi").join(first, ["a", "b"], "left_anti")
    found = found.union(stages.save("late", _confirmed(rest, sets)))
    homes = stages.save(
        "homes", homes.join(_joined(unmet, found), "component", "left").select("node", F.coalesce("larger", "component").alias("component"))
    )

    members = groups.select("digest", "node", "first_id").join(homes, "node", "left").withColumn("node", F.coalesce("component", "node"))
    names = members.groupBy("node").agg(F.min("first_id").alias("component_id"))
    named = stages.save("named", members.join(names, "node").select("digest", "component_id"))
    stages.drop("groups", "near", "active", "sets", "likely", "links", "homes", "rare", "shared", "unmet", "first", "joined", "late")
    component = F.when(c("digest").isNull(), c("doc_id")).otherwise(c("component_id"))
    return (
        rows.drop("sketch")
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), c("doc_id").eqNullSafe(component).alias("kept"), "text_key")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, its columns unchanged; a repeated row stays once."""
    kept = near_duplicates(docs).where("kept").select(c("doc_id").alias("_id"), c("text_key").alias("_key")).distinct()
    same = docs["doc_id"].eqNullSafe(kept["_id"]) & F.xxhash64(docs["text"]).eqNullSafe(kept["_key"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component and keep decision of every document in ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
