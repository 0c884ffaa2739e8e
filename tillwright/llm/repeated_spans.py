"""Removal of passages that repeat across documents, by sliding sentence spans.

A text is cut into sentences.  From every sentence a span runs forward, and
another backward, over as many sentences as it takes to reach 30 words.  All
spans are hashed and joined over the whole corpus.  The document with the
smallest id keeps a repeated span; everywhere else its sentences go, as do
repeats further down in the same text.  Spans overlap, so a longer repeated
passage goes as a whole.  What remains of a text is left as it was, character
for character.

Defined results for odd rows: a NULL text stays NULL; a text that repeats as a
whole becomes empty, its row stays; repeated rows of one id count as one
document and all stay as the first; a document without an id counts as later
than all that have one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwright.llm.words import words
from tillwright.sources.warehouse import Stages
from tillwright.workers import run_in_workers

run_in_workers(__name__)
c = F.col

MIN_WORDS = 30
# Texts whose spans a task holds at a time; a text has about a hundred.
_TEXTS_AT_ONCE = 200
_BREAK = re.compile(r"(?:[.!?]\s|[\n。！？])\s*")


def _span_hash(tokens: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(tokens)) - (1 << 63)


def _spans(text: str | None) -> set[tuple[int, int, int]]:
    """(start, end, hash) of each span, as offsets in ``text``."""
    text = text or ""
    cuts = [0, *(m.end() for m in _BREAK.finditer(text))]
    if cuts[-1] < len(text):
        cuts.append(len(text))
    sentences = [words(text[a:b]) for a, b in zip(cuts, cuts[1:])]
    total = np.cumsum([0, *map(len, sentences)])
    if total[-1] < MIN_WORDS:
        return set()
    ends = np.searchsorted(total, total[:-1] + MIN_WORDS)
    starts = np.searchsorted(total, total[1:] - MIN_WORDS, side="right") - 1
    runs = {(i, j) for i, j in enumerate(ends.tolist()) if j < len(total)}
    runs |= {(i, j) for j, i in enumerate(starts.tolist(), 1) if i >= 0}
    tokens = [word for sentence in sentences for word in sentence]
    return {(cuts[i], cuts[j], _span_hash(tokens[total[i] : total[j]])) for i, j in runs}


def _spanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), _TEXTS_AT_ONCE):
            some = batch.iloc[first : first + _TEXTS_AT_ONCE]
            rows = []
            for doc, text in zip(some["doc"], some["text"]):
                seen = set()
                for start, end, span in sorted(_spans(text)):
                    rows.append((span, doc, start, end, span in seen))
                    seen.add(span)
            yield pd.DataFrame(rows, columns=["span", "doc", "start", "end", "again"])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    """Each text without its listed spans.  A span that is not at its place belongs to another row of the same id."""
    out = []
    for text, spans in zip(texts, cuts):
        if text is not None and spans is not None:
            keep, at = [], 0
            for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
                start, end = span["start"], span["end"]
                if end > at and _span_hash(words(text[start:end])) == span["span"]:
                    keep.append(text[at : max(at, start)])
                    at = end
            text = "".join(keep) + text[at:]
        out.append(text)
    return pd.Series(out, dtype="object")


def _doc_key() -> Column:
    """The doc_id; for rows without one, a large number made from the text."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 1).bitwiseOR(F.lit(1 << 62)))


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` with repeated passages cut from ``text``; other columns are unchanged."""
    stages = Stages(docs.sparkSession)
    spans = stages.save(
        "spans",
        docs.select(_doc_key().alias("doc"), "text").mapInPandas(
            _spanned, "span bigint, doc bigint, start int, end int, again boolean"
        ),
    )
    # Stored, so that the join below reads it like a table and can split a span that very many documents share.
    repeated = stages.save(
        "repeated",
        spans.groupBy("span").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times"),
    )
    cuts = stages.save(
        "cuts",
        spans.join(repeated, "span")
        .where(c("again") | (c("doc") > c("first")))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "end", "span")).alias("_cuts")),
    )
    stages.drop("spans", "repeated")
    # The row travels as one value, so its columns may have any names.
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), _doc_key().alias("doc"))
    cut = rows.join(cuts, "doc", "left").withColumn("text", _without("row.text", "_cuts"))
    return cut.select(*[c("text") if name == "text" else c(f"row.`{name}`") for name in docs.columns])


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without their repeated passages, and how many characters each lost."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned = without_repeated_spans(docs.withColumn("_before", F.length("text")))
    return cleaned.withColumn("removed_chars", c("_before") - F.length("text")).drop("_before")
