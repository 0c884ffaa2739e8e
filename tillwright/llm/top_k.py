"""Exact top-k search by inner product, with MaxScore over tiles of vectors.

Vectors are spread evenly over tiles, queries over blocks, and every block is
searched in every tile; the tiles' best are merged by query.

In a tile, each dimension is a term with a posting list for either sign: the
vectors in its upper or lower quarter.  A vector outside a list is bounded by
the quarter's edge, one inside by the list's extreme.  The terms of a query are
split by these bounds: as long as the k-th best score so far is out of reach
with the small terms alone, these are non-essential and only the other terms'
lists are traversed.  Vectors whose bound stays competitive are probed in the
other dimensions, the heavier half first, and scored in full if still in reach.
Pruning needs a bound strictly below the k-th score, so ties are all seen.

Defined results for odd rows: vectors that are NULL, have no id, or hold NULL
or non-finite components take no part; a repeated id counts once, with its
largest vector; of vectors of different lengths, missing components are zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.workers import run_in_workers

run_in_workers(__name__)
c = F.col

TILE_ROWS = 16_384
BLOCK_ROWS = 2_048
SCALE = 256
_PACKED = "part bigint, ids binary, width int, matrix binary"


def _matrix(rows: pd.Series) -> np.ndarray:
    width = max(map(len, rows), default=0)
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _pack(part: pd.DataFrame) -> pd.DataFrame:
    part = part.sort_values("vec_id")
    matrix = _matrix(part["vector"])
    row = (part["part"].iloc[0], part["vec_id"].to_numpy(np.int64).tobytes(), matrix.shape[1], matrix.tobytes())
    return pd.DataFrame([row], columns=["part", "ids", "width", "matrix"])


class _Tile:
    """Vectors with posting lists of their upper and lower quarters in every dimension."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        self.edges, self.extremes, self.lists = [], [], []
        for high in (True, False):
            rank = (len(ids) - 1) * 3 // 4 if high else (len(ids) - 1) // 4
            edge = np.partition(matrix, rank, axis=0)[rank]
            self.edges.append(edge)
            self.extremes.append(matrix.max(axis=0) if high else matrix.min(axis=0))
            self.lists.append([np.flatnonzero(x > e if high else x < e) for x, e in zip(matrix.T, edge)])

    def _best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        return np.lexsort((self.ids[rows], -scores))[:k]

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than ``own``."""
        terms = np.flatnonzero(query)
        side = (query[terms] < 0).astype(int)
        edge, extreme = (np.array(x)[side, terms] for x in (self.edges, self.extremes))
        floor = (query[terms] * edge).sum()
        gain = query[terms] * (extreme - edge)
        order = np.argsort(gain)
        lists = [self.lists[side[i]][terms[i]] for i in order]
        gain = gain[order]

        first = np.unique(np.concatenate([lists[-1][:256] if lists else [], np.arange(min(k + 1, len(self.ids)))])).astype(int)
        first = first[self.ids[first] != own]
        scores = self.matrix[first] @ query
        least = np.sort(scores)[-k] if len(scores) >= k else np.iinfo(np.int64).min

        reach = floor + np.cumsum(gain)
        essential = int(np.searchsorted(reach, least)) if len(terms) else 0
        small = gain[:essential].sum()
        bound = np.full(len(self.ids), floor + small)
        for i in range(essential, len(gain)):
            bound[lists[i]] += gain[i]
        rows = np.flatnonzero((bound >= least) & (self.ids != own))

        heavy, light = terms[order[len(order) // 2 :]], terms[order[: len(order) // 2]]
        partial = self.matrix[np.ix_(rows, heavy)] @ query[heavy]
        rest = np.maximum(query[light] * self.extremes[0][light], query[light] * self.extremes[1][light]).sum()
        near = partial + rest >= least
        rows, partial = rows[near], partial[near]
        scores = partial + self.matrix[np.ix_(rows, light)] @ query[light]
        best = self._best(rows, scores, k)
        return self.ids[rows[best]], scores[best]


def _search(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, tile = None, None
        for batch in batches:
            for row in batch.itertuples():
                width = max(row.width, row.query_width)
                if part != (row.part, width):
                    tile = _Tile(np.frombuffer(row.ids, np.int64), _widened(row.matrix, row.width, width))
                    part = row.part, width
                queries = _widened(row.query_matrix, row.query_width, width)
                for own, query in zip(np.frombuffer(row.query_ids, np.int64), queries):
                    ids, scores = tile.search(own, query, k)
                    yield pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores})

    return search


def _widened(data: bytes, width: int, to: int) -> np.ndarray:
    matrix = np.frombuffer(data, np.int64).reshape(-1, width)
    return np.pad(matrix, ((0, 0), (0, to - width))) if to > width else matrix


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each row of ``queries`` with the rows of ``vectors``, itself left out.

    Both have ``vec_id`` and ``vector``, an array of whole numbers.  Columns:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    """
    tiles = max(1, -(-vectors.count() // TILE_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))

    def packed(rows: DataFrame, parts: int) -> DataFrame:
        placed = rows.where(F.size("vector") > 0).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
        return placed.groupBy("part").applyInPandas(_pack, _PACKED)

    asked = packed(queries, blocks).select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(tiles - 1).cast("bigint"))).alias("part"),
        c("ids").alias("query_ids"),
        c("width").alias("query_width"),
        c("matrix").alias("query_matrix"),
    )
    found = (
        packed(vectors, tiles).join(asked, "part").mapInPandas(_search(k), "query_id bigint, vec_id bigint, score bigint")
    )
    best = Window.partitionBy("query_id").orderBy(c("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(c("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of usable ``embeddings``, each component scaled by 256 and rounded down."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        embeddings.where(c("vec_id").isNotNull() & c("embedding").isNotNull())
        .where(usable)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    )


def top_k_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest(vectors, vectors.where(c("vec_id") % 50 == 0), 5)
