"""Documents ranked by the words they share with benchmark items.

Every term's share in a document's score is its impact there. The impacts of a block of documents form a grid of
terms and documents, kept as a quadtree: each cell knows the largest impact within, and empty cells are not stored.
A search follows the rows of an item's terms down the tree together, over ever smaller ranges of documents. The sum of
what the cells can still give bounds the score of a range; the most promising ranges come first, and
the search ends when none can reach the best documents found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import cut
from farebox.llm.overlap import words_of

# Impacts that a tree holds at most; its last document may exceed it.
IMPACTS = 1 << 22
# Terms of the items that are searched in one pass over the documents; one more item may exceed it.
TERMS = 500_000
# Ranges that are split at once.
WIDTH = 128


def interleaved(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The path to each cell: from the top, one bit of its row and one of its column per level."""

    def apart(x: np.ndarray) -> np.ndarray:
        x = x.astype(np.uint64)
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            x = (x | x << np.uint64(shift)) & np.uint64(mask)
        return x

    return apart(rows) << np.uint64(1) | apart(columns)


class ImpactTree:
    """A grid of impacts as a quadtree of maxima.

    Cells of all levels stand in one list, from the top. ``quarters`` says in four bits which quarters of a cell hold anything,
    and ``inner`` where the first of them stands.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> None:
        self.height = max(1, int(max(rows.max(), columns.max())).bit_length())
        path = interleaved(rows, columns)
        order = np.argsort(path)
        path, peak = path[order], impacts[order]
        levels = [(peak, np.zeros(len(peak), dtype=np.uint8), np.zeros(len(peak), dtype=np.int64))]
        for _ in range(self.height):
            quarter, path = np.left_shift(1, path & np.uint64(3), dtype=np.uint64).astype(np.uint8), path >> np.uint64(2)
            first = np.flatnonzero(np.concatenate([[True], path[1:] != path[:-1]]))
            path, peak = path[first], np.maximum.reduceat(peak, first)
            levels.append((peak, np.bitwise_or.reduceat(quarter, first), first))
        levels.reverse()
        ends = np.cumsum([len(peak) for peak, _, _ in levels])
        self.peak = np.concatenate([peak for peak, _, _ in levels])
        self.quarters = np.concatenate([quarters for _, quarters, _ in levels])
        self.inner = np.concatenate([first + end for (_, _, first), end in zip(levels, ends, strict=True)])

    def quarter(self, cells: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The given quarter of each cell, -1 if that is empty or the cell is -1."""
        held = np.where(cells < 0, 0, self.quarters[cells])
        before = np.bitwise_count(held & ((1 << which) - 1).astype(np.uint8))
        return np.where(held >> which & 1, self.inner[cells] + before, -1)

    def best(self, rows: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int, top: np.ndarray) -> np.ndarray:
        """The ``k`` best (score, id) among ``top`` and this tree's columns, whose ids are ``ids``; scores above 0 only.

        A column scores the sum of its impacts in ``rows`` times their weights. Equal scores rank by id.
        """
        inside = rows < 1 << self.height
        rows, weights = rows[inside], weights[inside]
        # ranges of columns still to be searched: level, number within it, highest possible score, the rows' cells
        level, at = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        cells = np.zeros((1, len(rows)), dtype=np.int64)
        bound = np.full(1, weights.sum() * self.peak[0])
        while len(at):
            order = np.argsort(-bound, kind="stable")
            now, later = order[:WIDTH], order[WIDTH:]
            down = self.height - 1 - level[now]
            halves = []
            for half in (0, 1):
                inner = self.quarter(cells[now], (rows[None] >> down[:, None] & 1) * 2 + half)
                reach = np.where(inner < 0, 0, self.peak[inner]) @ weights
                halves.append((level[now] + 1, at[now] * 2 + half, inner, reach))
            level, at, cells, bound = (
                np.concatenate([old[later], *new]) for old, new in zip((level, at, cells, bound), zip(*halves, strict=True), strict=True)
            )
            done = (level == self.height) & (bound > 0)
            if done.any():
                top = np.concatenate([top, np.column_stack([bound[done], ids[at[done]]])])
                top = top[np.lexsort((top[:, 1], -top[:, 0]))][:k]
            open_still = (level < self.height) & (bound >= (top[-1, 0] if len(top) == k else 1))
            level, at, cells, bound = (x[open_still] for x in (level, at, cells, bound))
        return top


def term_rows(text: str | None, known: dict[bytes, int]) -> tuple[int, list[int], list[int]]:
    """How many terms a text has, which of the known ones it holds, and how often each."""
    words = words_of(text)
    times = Counter(words)
    held = sorted((known[t], times[t]) for t in known.keys() & times.keys())
    return len(words), [row for row, _ in held], [n for _, n in held]


def item_groups(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The items with their distinct terms, in groups of bounded size."""
    group, size = [], 0
    for item, words in items.select(item_id, text).toLocalIterator():
        group.append((item, sorted(set(words_of(words)))))
        size += 1 + len(group[-1][1])
        if size >= TERMS:
            yield group
            group, size = [], 0
    if group:
        yield group


def search(docs: DataFrame, doc_id: str, text: str, group: list[tuple[object, list[bytes]]], k: int) -> DataFrame:
    """``item`` (its place in ``group``), ``doc_id`` and ``score``: the best documents of every task for each item."""
    known = {t: row for row, t in enumerate(sorted({t for _, terms in group for t in terms}))}

    @F.pandas_udf("n long, rows array<int>, times array<int>")
    def count_terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([term_rows(t, known) for t in texts], columns=["n", "rows", "times"])

    counted = cut(docs.select(F.col(doc_id).cast("long").alias("doc_id"), count_terms(text).alias("t")).select("doc_id", "t.*"))
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = dict(counted.select(F.explode("rows").alias("row")).groupBy("row").count().collect())  # one per known term
    weight = {row: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for row, n in holders.items()}
    wanted = []
    for item, (_, terms) in enumerate(group):
        rows = [known[t] for t in terms if weight.get(known[t])]
        if rows:
            wanted.append((item, np.array(rows), np.array([weight[row] for row in rows])))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = np.iinfo(np.int64).max  # stands for a missing id
        top = {item: np.empty((0, 2), dtype=np.int64) for item, _, _ in wanted}
        for block in (part for batch in batches for _, part in batch.groupby(batch["rows"].map(len).cumsum() // IMPACTS)):
            rows, times = (np.concatenate(block[c].to_list()).astype(np.int64) for c in ("rows", "times"))
            columns = np.repeat(np.arange(len(block)), block["rows"].map(len))
            length = 10 + 90 * block["n"].to_numpy() * n_docs // n_terms
            tree = ImpactTree(rows, columns, 1_000_000_000 * times // (1000 * times + 8 * length[columns]))
            ids = block["doc_id"].astype("Int64").fillna(last).to_numpy(dtype=np.int64)
            for item, of_item, weights in wanted:
                top[item] = tree.best(of_item, weights, ids, k, top[item])
        for item, found in top.items():
            yield pd.DataFrame({"item": item, "doc_id": pd.Series(found[:, 1], dtype="Int64").replace(last, pd.NA), "score": found[:, 0]})

    return counted.where(F.size("rows") > 0).mapInPandas(rank, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", k: int = 10) -> DataFrame:
    """For each item the ``k`` documents with the highest scores above 0: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document's score grows with how often it holds the item's terms, less so if it is long, and more for rare
    terms. Terms are digits, letters and all that is not ASCII, A-Z lower-cased. Equal scores rank by the smaller id, a missing id last.
    Null and empty texts have no terms. Rows that repeat an id are documents or items of their own.
    """
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    out = docs.sparkSession.createDataFrame([], f"item_id {items.schema[item_id].dataType.simpleString()}, rank int, doc_id long, score long")
    for group in item_groups(items, item_id, item_text):
        found = search(docs, doc_id, text, group, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(group)], f"item int, item_id {out.schema['item_id'].dataType.simpleString()}")
        out = out.unionByName(found.join(ids, "item").select(*out.columns))
    return out
