"""What each quality filter removes, in every order the filters could be applied in.

For each part of a corpus (say, a language) and each filter, the documents that
fail it form a sorted posting list.  What a filter removes after others is its
list without the union of theirs; unions and differences are found by galloping
merges, which skip along a long list in doubling strides, and only the sizes of
the results are kept.

The documents of a part are dealt in id order to ranges, one per Arrow batch.
Lists are built and merged within one range, then the sizes of all ranges are
added up, so a part may be of any size.

Defined results for odd rows: a NULL text is an empty one; a NULL part is the
part named by the empty string; documents that share an id are counted one by
one and are not copies of each other; a document is good or toxic if any of its
labels says so; an empty table has no parts and gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.sources.warehouse import Stages
from tillwright.workers import run_in_workers

run_in_workers(__name__)
c = F.col

REPEATED = "E"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STRIDE = 64


def _few_words(text: str, data: bytes, words: list[bytes]) -> bool:
    return len(words) < 200


def _repetitive(text: str, data: bytes, words: list[bytes]) -> bool:
    return 100 * len(set(words)) < 50 * len(words)


def _shouting(text: str, data: bytes, words: list[bytes]) -> bool:
    return 100 * (len(data) - len(data.translate(None, _CAPITALS))) > 3 * len(text)


def _symbols(text: str, data: bytes, words: list[bytes]) -> bool:
    return len(data.translate(None, b"#$%&*|")) < len(data)


# Filters on a single text: true where it fails.  They take the text, its UTF-8 bytes and its words.
TEXT_FILTERS: dict[str, Callable[[str, bytes, list[bytes]], bool]] = {
    "A": _few_words,
    "B": _repetitive,
    "C": _shouting,
    "D": _symbols,
}


def gallop(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """First place in sorted ``ids`` that holds at least each of the sorted ``wanted``.

    Every _STRIDE-th value is looked up in full.  The others start from there
    and double their steps until they have passed their target, then halve them.
    """
    at = np.repeat(np.searchsorted(ids, wanted[::_STRIDE]), _STRIDE)[: len(wanted)]
    if len(ids) == 0:
        return at
    step, ahead = 1, np.arange(len(wanted))
    strides = np.ones(len(wanted), np.int64)
    while len(ahead):
        probe = at[ahead] + step - 1
        ahead = ahead[(probe < len(ids)) & (ids[np.minimum(probe, len(ids) - 1)] < wanted[ahead])]
        strides[ahead] = step = step * 2
    while step:
        probe = at + step - 1
        below = (step <= strides) & (probe < len(ids)) & (ids[np.minimum(probe, len(ids) - 1)] < wanted)
        at = at + np.where(below, step, 0)
        step //= 2
    return at


def _held(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in ``ids``, and the place of each."""
    at = gallop(ids, wanted)
    held = np.zeros(len(wanted), bool)
    inside = at < len(ids)
    held[inside] = ids[at[inside]] == wanted[inside]
    return held, at


def difference(ids: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """The sorted ``ids`` that are not in ``removed``."""
    return ids[~_held(removed, ids)[0]]


def union(ids: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The sorted ids of both lists."""
    held, at = _held(ids, more)
    return np.insert(ids, at[~held], more[~held])


def _range_sizes(lists: dict[str, np.ndarray], good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """(filter, filters before it, failing, removed, good removed, toxic removed) for every filter and set before it."""
    names = sorted(lists)
    unions = {"": np.zeros(0, np.int64)}
    rows = []
    for count in range(len(names)):
        for before in map("".join, combinations(names, count)):
            if before:
                unions[before] = union(unions[before[:-1]], lists[before[-1]])
            for name in names:
                if name not in before:
                    removed = difference(lists[name], unions[before])
                    lost = [int(_held(labelled, removed)[0].sum()) for labelled in (good, toxic)]
                    rows.append((name, before, len(lists[name]), len(removed), *lost))
    return rows


_SIZES = "part string, filter string, before string, documents long, fails long, removed long, good_lost long, toxic_lost long"


def _sizes(filters: str):
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, docs in batch.groupby("part", sort=False):
                # Documents are named by their place in the range, which keeps those with equal ids apart.
                lists = {name: np.flatnonzero(docs["fails"].str.contains(name)) for name in filters}
                rows = _range_sizes(lists, np.flatnonzero(docs["good"]), np.flatnonzero(docs["toxic"]))
                yield pd.DataFrame(
                    [(part, name, before, len(docs), *sizes) for name, before, *sizes in rows],
                    columns=[field.split()[0] for field in _SIZES.split(", ")],
                )

    return measure


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letters of the text filters that each text fails, and a digest of the text."""
    for batch in batches:
        fails, digests = [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            data = text.encode()
            words = data.split()
            fails.append("".join(name for name, failing in TEXT_FILTERS.items() if failing(text, data, words)))
            digests.append(hashlib.sha256(data).digest())
        columns = [batch["doc_id"], batch["part"], pa.array(fails, pa.string()), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "fails", "digest"])


def failing_documents(docs: DataFrame, stages: Stages) -> DataFrame:
    """``docs(doc_id, part, text)`` as doc_id, part and ``fails``, the letters of all filters the document fails.

    A text fails REPEATED if a smaller doc_id anywhere in ``docs`` has the same one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, part string, fails string, digest binary"
    part = F.coalesce(c("part").cast("string"), F.lit("")).alias("part")
    judged = stages.save("judged", docs.select("doc_id", part, "text").mapInArrow(_judged, schema))
    # Stored, so that the join below reads it like a table and can split a text that very many documents share.
    firsts = stages.save(
        "repeated",
        judged.groupBy(c("digest").alias("text_digest"))
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where(c("first_id") < c("last_id"))
        .drop("last_id"),
    )
    repeated = F.when(c("doc_id") > c("first_id"), REPEATED).otherwise("")
    return judged.join(firsts, c("digest") == c("text_digest"), "left").select(
        "doc_id", "part", F.concat("fails", repeated).alias("fails")
    )


def audit_filters(failing: DataFrame, labels: DataFrame, filters: str, stages: Stages) -> DataFrame:
    """The effect of each of ``filters`` at each step of every order, per part.

    ``failing(doc_id, part, fails)`` names the filters each document fails,
    ``labels(doc_id, quality, toxic)`` what is known about some.  Returns part,
    filter_order, step and the document counts kept, removed, redundant (failing,
    but removed before), unique_fails (failing nothing else), good_lost,
    toxic_lost and shapley, the filter's removals summed over all orders.
    """
    known = labels.where(c("doc_id").isNotNull()).groupBy(c("doc_id").alias("labelled")).agg(
        F.max(c("quality") == 1).alias("good"), F.max(c("toxic") == 1).alias("toxic")
    )
    no = F.lit(False)
    rows = failing.join(known, c("doc_id") == c("labelled"), "left").select(
        "part", "doc_id", "fails", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")
    )
    # The stored number lets documents with the same id be dealt to several ranges.
    rows = stages.save("failing", rows.withColumn("copy", F.monotonically_increasing_id()))
    in_order = rows.repartitionByRange("part", "doc_id", "copy").sortWithinPartitions("part", "doc_id", "copy")
    sizes = (
        in_order.select("part", "fails", "good", "toxic")
        .mapInPandas(_sizes(filters), _SIZES)
        .groupBy("part", "filter", "before")
        .agg(*[F.sum(name).alias(name) for name in ("documents", "fails", "removed", "good_lost", "toxic_lost")])
    )
    sizes = stages.save("sizes", sizes)
    return _in_every_order(sizes, filters)


def _in_every_order(sizes: DataFrame, filters: str) -> DataFrame:
    """Lay the sizes out along every order of the filters."""
    steps = [
        ("".join(order), step + 1, order[step], "".join(sorted(order[:step])))
        for order in permutations(sorted(filters))
        for step in range(len(order))
    ]
    schema = "filter_order string, step int, filter string, before string"
    # As many rows as orders times filters, whatever the corpus.
    orders = F.broadcast(sizes.sparkSession.createDataFrame(steps, schema))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    others = F.length("before") == len(filters) - 1
    return (
        sizes.withColumn("unique_fails", F.max(F.when(others, c("removed"))).over(Window.partitionBy("part", "filter")))
        .join(orders, ["filter", "before"])
        .select(
            "part",
            "filter_order",
            "step",
            (c("documents") - F.sum("removed").over(so_far)).alias("kept"),
            "removed",
            (c("fails") - c("removed")).alias("redundant"),
            "unique_fails",
            "good_lost",
            "toxic_lost",
            F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
        )
    )


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of five quality filters on all documents, by language, in all 120 orders."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    stages = Stages(spark)
    failing = failing_documents(docs.select("doc_id", c("lang").alias("part"), "text"), stages)
    return audit_filters(failing, labels, "".join(TEXT_FILTERS) + REPEATED, stages)
