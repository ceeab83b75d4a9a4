"""Exact nearest vectors by inner product, through an index ordered by impact.

Within a block of vectors, every dimension lists the vectors by value, cut into segments. What a
segment can add to a query's score is its impact. Segments are added in falling order of impact; the
search ends once no vector outside a small set can still reach the best scores, and that set
is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import cut

SEGMENTS = 32
# Vectors in an index, and queries that visit it together.
BLOCK = 8192
QUERIES = 8192
# How often the search looks whether it may stop, over all segments.
STEPS = 8


class ImpactIndex:
    """The vectors of a block (rows of integers), by dimension in order of value."""

    def __init__(self, vectors: np.ndarray) -> None:
        n, dims = vectors.shape
        self.vectors = vectors
        postings = vectors.argsort(axis=0, kind="stable")
        edges = np.linspace(0, n, min(SEGMENTS, n) + 1).astype(int)
        ordered = np.take_along_axis(vectors, postings, axis=0).T
        self.low, self.high = ordered[:, edges[:-1]], ordered[:, edges[1:] - 1]
        # the postings turned round: for each dimension the segment that every vector is in
        self.segment = np.empty((dims, n), dtype=np.intp)
        np.put_along_axis(self.segment, postings.T, np.repeat(np.arange(len(edges) - 1), np.diff(edges))[None, :], axis=1)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, int, float]:
        """The vectors that may be among the ``k`` best, a score that ``k`` vectors reach, and the share of segments added.

        A vector's bound adds what its visited segments give at most and, in other dimensions, the most that an
        unvisited segment gives. Bounds of all vectors are worked out only when their spread suggests that few reach the score.
        """
        n, lowest = len(self.vectors), np.iinfo(np.int64).min
        most = np.maximum(query[:, None] * self.low, query[:, None] * self.high)  # that a segment adds
        impact = most - most.min(axis=1, keepdims=True)
        place = np.empty(impact.size, dtype=np.int64)
        place[np.argsort(-impact, axis=None, kind="stable")] = np.arange(impact.size)
        place, least = place.reshape(impact.shape), lowest
        for step in range(1, STEPS + 1):
            done = place * STEPS < step * impact.size
            rest = np.where(done, lowest, most).max(axis=1, keepdims=True)  # what an unvisited segment can still give
            worth = np.where(done, most, rest)
            if 1 < step < STEPS and worth.mean(axis=1).sum() + 2 * np.sqrt(worth.var(axis=1).sum()) >= least:
                continue
            bound = np.full(n, worth.min(axis=1).sum())
            for gain, segment in zip(worth - worth.min(axis=1, keepdims=True), self.segment, strict=True):
                if gain.any():
                    bound += gain[segment]
            if n > k:
                sure = np.argpartition(-bound, min(4 * k, n) - 1)[: 4 * k]
                least = max(least, np.sort(self.vectors[sure] @ query)[-k])
            possible = np.flatnonzero(bound >= least)
            if len(possible) <= n // SEGMENTS + 4 * k:
                break
        return possible, least, step / STEPS

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """All vectors that score at least as high as the ``k``-th best, and their scores."""
        possible, least, _ = self.search(query, k)
        scores = self.vectors[possible] @ query
        keep = scores >= least
        return possible[keep], scores[keep]


def nearest(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 10, every: int = 100, scale: int = 1024) -> DataFrame:
    """For each row whose id is divisible by ``every``, the ``k`` other rows with the highest inner product.

    Components x count as floor(``scale`` * x). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller id. Rows without a vector, or with a component that is null or not finite, take no part.
    Missing dimensions of shorter vectors count as 0. Rows that repeat an id are rows of their own.
    """
    x = F.col(vector)
    whole = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = cut(vectors.where(whole).select(F.col(vec_id).alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("v")))
    rows = rows.withColumn("row", F.monotonically_increasing_id())  # fixed by the written partitions
    queries = rows.where(F.col("id") % every == 0)
    blocks, groups = (max(1, -(-df.count() // size)) for df, size in ((rows, BLOCK), (queries, QUERIES)))
    spread = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    visits = queries.withColumns({"g": spread(groups), "b": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    held = rows.withColumns({"b": spread(blocks), "g": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = list(matches(asked, block, k)) if len(asked) and len(block) else []
        return pd.concat(found) if found else pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})

    near = visits.groupBy("b", "g").cogroup(held.groupBy("b", "g")).applyInPandas(search, "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matches(asked: pd.DataFrame, block: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """Each query's best rows of a block, its own left out."""
    dims = max(block["v"].map(len).max(), asked["v"].map(len).max(), 1)
    matrix = lambda column: np.array([np.pad(np.asarray(v, dtype=np.int64), (0, dims - len(v))) for v in column])
    index, ids, rows = ImpactIndex(matrix(block["v"])), block["id"].astype("Int64"), block["row"].to_numpy()
    for query, query_id, vector in zip(asked["row"], asked["id"], matrix(asked["v"]), strict=True):
        at, scores = index.best(vector, k + 1)
        other = rows[at] != query
        got = pd.DataFrame({"query": query, "query_id": query_id, "vec_id": ids.iloc[at[other]].to_numpy(), "score": scores[other]})
        yield got.sort_values(["score", "vec_id"], ascending=[False, True]).head(k)
