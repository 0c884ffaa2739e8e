"""Scoring texts with a smoothed n-gram model, as a weighted automaton with failure arcs.

States are the word sequences seen in training.  A state has an arc for each
word that followed it, weighted with the smoothed probability

    p(word | state) = (count(state, word) + MASS * p(word | shorter state)) / (count(state) + MASS)

and a failure arc of weight MASS / (count(state) + MASS) to the state without
its first word.  The root knows single words, unseen ones included.  One pass
from left to right carries the state along and adds up logarithms.

The model is as large as the corpus, so no task holds it whole.  Documents are
gathered into blocks of bounded size; a block asks for the n-grams it contains
and brings its own training counts along.  Requests are merged by ranges of
n-gram hashes, where each n-gram appears once per block at most, and the totals
travel back.  Each block then walks its own part of the automaton.

Defined results for odd rows: a NULL or blank text is the end token alone;
repeated rows are counted and scored each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.words import windows, word_hashes, words
from tillwright.workers import run_in_workers

run_in_workers(__name__)
c = F.col

ORDER = 2
MASS = 50.0
BLOCK_CHARS = 16_000_000
_END = b"\n"  # no word contains a line end
# Words keep all bits of their hash.  Longer n-grams keep 52, which travel in fewer bytes; at a
# trillion distinct n-grams, one lookup in five thousand would find another's count.
_WHOLE, _SHORTENED = np.uint64(2**64 - 1), np.uint64(2**64 - 2**12)
_PART = "range int, block int, size int, grams binary, counts binary"


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers by byte position, so that the leading zero bytes of small ones lie together and compress."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by an end token, and where each text begins."""
    found = [word_hashes([*words(text), _END]) for text in texts]
    return np.concatenate(found), np.cumsum([0, *map(len, found)])


def _grams(tokens: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each token, and whether it lies within one text."""
    place = np.arange(len(tokens)) - np.repeat(begins[:-1], np.diff(begins))
    runs = windows(tokens, size) & (_WHOLE if size == 1 else _SHORTENED)
    grams = np.concatenate([np.zeros(min(size - 1, len(tokens)), np.uint64), runs])
    return grams, place >= size - 1


def _requests(sizes: range, ranges: int):
    """The n-grams of a block with their training counts, one row for each hash range."""
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def request(block: pd.DataFrame) -> pd.DataFrame:
        tokens, begins = _tokens(block["text"])
        trained = np.repeat(block["trained"].to_numpy(bool), np.diff(begins))
        rows = []
        for size in sizes:
            grams, inside = _grams(tokens, begins, size)
            found, which = np.unique(grams[inside], return_inverse=True)
            counts = np.bincount(which, trained[inside], len(found)).astype(np.uint64)
            cuts = [0, *np.searchsorted(found, edges).tolist(), len(found)]
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    steps = np.diff(found[a:b], prepend=np.uint64(0))
                    rows.append((i, block["block"].iloc[0], size, _pack(steps), _pack(counts[a:b])))
        return pd.DataFrame(rows, columns=["range", "block", "size", "grams", "counts"])

    return request


def _totals(part: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """N-grams by row, all distinct ones, their total counts, and each row entry's place among them."""
    grams = [np.cumsum(_unpack(data)) for data in part["grams"]]
    found, which = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(which, np.concatenate([_unpack(data) for data in part["counts"]]), len(found)).astype(np.uint64)
    return grams, found, total, which


def _word_requests(ranges: int):
    """The words of whatever documents come together, for counts that no block waits for."""
    request = _requests(range(1, 2), ranges)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from (request(batch) for batch in batches if len(batch))

    return count


def _answers(part: pd.DataFrame) -> pd.DataFrame:
    """The total count of every n-gram that occurred in training, for each block that asked."""
    grams, _, total, which = _totals(part)
    rows = []
    for block, own, counts in zip(part["block"], grams, np.split(total[which], np.cumsum([*map(len, grams)])[:-1])):
        seen = counts > 0
        rows.append((part["range"].iloc[0], block, part["size"].iloc[0], _pack(np.diff(own[seen], prepend=np.uint64(0))), _pack(counts[seen])))
    return pd.DataFrame(rows, columns=["range", "block", "size", "grams", "counts"])


def _sums(part: pd.DataFrame) -> pd.DataFrame:
    _, _, total, _ = _totals(part)
    return pd.DataFrame({"tokens": [int(total.sum())], "distinct": [int((total > 0).sum())]})


class BackoffAutomaton:
    """The states and arcs that one block of texts can reach."""

    def __init__(self, answers: pd.DataFrame, tokens: int, distinct: int):
        self.tokens, self.distinct = tokens, distinct
        self.counts = {}
        for size, part in answers.sort_values("range").groupby("size"):
            grams = np.concatenate([np.cumsum(_unpack(data)) for data in part["grams"]])
            self.counts[size] = grams, np.concatenate([_unpack(data) for data in part["counts"]]).astype(np.float64)

    def _count(self, size: int, grams: np.ndarray) -> np.ndarray:
        known, counts = self.counts.get(size, (np.empty(0, np.uint64), np.empty(0)))
        if len(known) == 0:
            return np.zeros(len(grams))
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        return np.where(known[at] == grams, counts[at], 0.0)

    def walk(self, tokens: np.ndarray, begins: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training count, root probability and probability of every token.

        The state before a token is the longest one seen in training that ends
        there.  It depends on the text alone, so each step looks up all tokens
        at once: from the root outwards, a state takes its own arc, or its
        failure arc to what the shorter state gave.
        """
        seen = self._count(1, _grams(tokens, begins, 1)[0])
        root = (seen + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))
        chance, state = root, seen
        for size in range(2, order + 1):
            grams, inside = _grams(tokens, begins, size)
            followed = np.where(inside, self._count(size, grams), 0.0)
            visits = np.where(inside, np.concatenate([[0.0], state[:-1]]), 0.0)
            arc = (followed + MASS * chance) / (visits + MASS)
            failure = MASS / (visits + MASS)
            chance = np.where(followed > 0, arc, failure * chance)
            state = followed
        return seen, root, chance


def _scored(tokens: int, distinct: int, order: int):
    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if len(block) == 0:
            return pd.DataFrame(columns=["doc_id", "trained", "n_tokens", "n_known", "base_score", "score"])
        automaton = BackoffAutomaton(answers, tokens, distinct)
        found, begins = _tokens(block["text"])
        seen, root, chance = automaton.walk(found, begins, order)
        each = partial(np.add.reduceat, indices=begins[:-1])
        return block[["doc_id", "trained"]].assign(
            n_tokens=np.diff(begins),
            n_known=each((seen > 0).astype(np.int64)),
            base_score=each(np.log10(root)),
            score=each(np.log10(chance)),
        )

    return score


def scored_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Log probability of each row of ``docs(doc_id, text, trained)``; rows marked ``trained`` make the model.

    Columns: ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (by single words) and ``score``
    (by the automaton), both as log10.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    placed = docs.select(
        "doc_id", "text", "trained", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")
    )
    words_only = placed.mapInPandas(_word_requests(blocks), _PART)
    sums = words_only.groupBy("range").applyInPandas(_sums, "tokens bigint, distinct bigint")
    total = sums.agg(F.sum("tokens"), F.sum("distinct")).first()
    tokens, distinct = total[0] or 0, total[1] or 0

    asked = placed.groupBy("block").applyInPandas(_requests(range(1, order + 1), blocks), _PART)
    answers = asked.groupBy("range", "size").applyInPandas(_answers, _PART)
    scored = (
        placed.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(
            _scored(tokens, distinct, order),
            "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, base_score double, score double",
        )
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("bigint"))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents`` under a model of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(c("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = scored_texts(docs.select("doc_id", "text", (~held_out).alias("trained")))
    return scored.select(
        "doc_id", (~c("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
