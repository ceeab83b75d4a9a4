"""Vectors compressed to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted in rounds over all vectors. To find a part's nearest entry without comparing all, its
distances to a few fixed pivots are computed once and kept. In each round the distances between pivots and entries
bound every distance from below (the triangle inequality). Entries are tried in order of that bound, and those that
can't come nearer than the best so far are skipped. What is compared, is compared in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import cut, free_name
from farebox.operators.joins import bounded_broadcast

PARTS = 4
ENTRIES = 256
ROUNDS = 4
PIVOTS = 6
# Entries with the lowest bounds, tried first.
FIRST = 4
# Vectors that are compared at once.
CHUNK = 2048
# Components beyond this would overflow 64 bits once squared and summed.
LARGEST = 1 << 27


def distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The distance of each part from each point."""
    return np.sqrt(((parts[:, None] - points[None]) ** 2).sum(axis=2, dtype=np.int64))


def spread_pivots(entries: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` entries, each as far as possible from those before it."""
    chosen = [0]
    far = distances(entries, entries[:1])[:, 0]
    while len(chosen) < n and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(parts: np.ndarray, far: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equally near ones, and the squared distance.

    ``far`` holds the distance of every part from each pivot.
    """
    near, error = np.empty(len(parts), dtype=np.int64), np.empty(len(parts), dtype=np.int64)
    gaps = distances(pivots, entries)
    for at in range(0, len(parts), CHUNK):
        x, d = parts[at : at + CHUNK], far[at : at + CHUNK]
        least = np.zeros((len(x), len(entries)))
        for pivot, gap in enumerate(gaps):
            np.maximum(least, np.abs(d[:, pivot, None] - gap), out=least)
        least -= 1e-9 * (1 + max(d.max(), gaps.max()))  # rounding must not skip an entry
        found = np.full(least.shape, np.iinfo(np.int64).max)

        def compare(rows: np.ndarray, columns: np.ndarray) -> None:
            found[rows, columns] = ((x[rows] - entries[columns]) ** 2).sum(axis=1)

        first = np.argpartition(least, min(FIRST, len(entries)) - 1, axis=1)[:, :FIRST]
        compare(np.repeat(np.arange(len(x)), first.shape[1]), first.ravel())
        best = np.sqrt(found.min(axis=1))
        compare(*np.nonzero((least <= best[:, None]) & (found == np.iinfo(np.int64).max)))
        near[at : at + CHUNK] = found.argmin(axis=1)
        error[at : at + CHUNK] = found.min(axis=1)
    return near, error


def split_vectors(vectors: Sequence[Sequence[int]], parts: int, width: int) -> np.ndarray:
    """Vectors as an array of (position, vector, component), missing components 0."""
    whole = np.zeros((len(vectors), parts * width), dtype=np.int64)
    for row, v in zip(whole, vectors, strict=True):
        row[: len(v)] = v
    return whole.reshape(len(vectors), parts, width).transpose(1, 0, 2)


@dataclass(frozen=True)
class Codebooks:
    """For every part position its entries and pivots, as arrays of (position, entry, component)."""

    entries: np.ndarray
    pivots: list[np.ndarray]

    def far(self, vectors: pd.Series) -> list[np.ndarray]:
        """Every vector's distances from the pivots, position by position."""
        return list(np.hstack([distances(x, p) for x, p in zip(split_vectors(vectors, len(self.entries), self.entries.shape[2]), self.pivots, strict=True)]))

    def assign(self, vectors: pd.Series, far: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The split vectors, the nearest entry of every part and the squared distances, by position."""
        split = split_vectors(vectors, len(self.entries), self.entries.shape[2])
        edges = np.cumsum([len(p) for p in self.pivots])[:-1]
        known = np.split(np.vstack(far), edges, axis=1)
        found = [nearest_entries(*of) for of in zip(split, known, self.entries, self.pivots, strict=True)]
        return split, np.array([near for near, _ in found]), np.array([error for _, error in found])

    def digest(self) -> str:
        """SHA-256 of all components in order, written as decimals between commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def refit(rows: DataFrame, books: Codebooks) -> Codebooks:
    """``books`` with each entry moved to the mean of its parts, rounded down; entries without parts stay."""
    parts, size, width = books.entries.shape

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((parts * size, width + 1), dtype=np.int64)  # the last column counts
        for batch in filter(len, batches):
            split, near, _ = books.assign(batch["v"], batch["far"])
            for position in range(parts):
                np.add.at(sums, position * size + near[position], np.column_stack([split[position], np.ones(len(batch), dtype=np.int64)]))
        used = np.flatnonzero(sums[:, -1])
        if len(used):
            yield pd.DataFrame({"entry": used.astype("int32"), "sums": list(sums[used])})

    partial = rows.select("v", "far").mapInPandas(totals, "entry int, sums array<long>")
    summed = partial.select("entry", F.posexplode("sums")).groupBy("entry", "pos").agg(F.sum("col").alias("total"))
    sums = np.zeros((parts * size, width + 1), dtype=np.int64)
    for entry, at, total in summed.collect():  # as many numbers as the codebooks hold, however many vectors there are
        sums[entry, at] = total
    used = sums[:, -1] > 0
    entries = books.entries.reshape(parts * size, width).copy()
    entries[used] = sums[used, :-1] // sums[used, -1:]
    return Codebooks(entries.reshape(books.entries.shape), books.pivots)


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 1024,
                     parts: int = PARTS, size: int = ENTRIES, rounds: int = ROUNDS, into: str = "coded") -> tuple[DataFrame, Codebooks]:
    """``vectors`` with a struct ``into`` of ``code`` (two hex digits per part) and ``error``, and the codebooks.

    Components x count as floor(``scale`` * x). ``error`` is the squared distance between a vector and what its code
    stands for. The codebooks start with the ``size`` smallest ids (equal ids in order of their vectors, null last) and
    are fitted in ``rounds``. Rows without a vector, or with a component that is null or not finite, are left out; missing dimensions
    of shorter vectors count as 0. Rows that repeat an id are rows of their own. Without any vector the result is empty.
    Scaled components must stay below 2^27 in size.
    """
    x, v, far = F.col(vector), free_name(vectors, "_v"), free_name(vectors, "_far")
    finite = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(finite).withColumn(v, F.transform(x, lambda c: F.floor(c.cast("double") * scale)))
    dims, largest = rows.agg(F.max(F.size(v)), F.max(F.greatest(F.array_max(v), -F.array_min(v)))).first()
    if largest is not None and largest >= LARGEST:
        raise ValueError(f"components of up to {largest} after scaling are too large to be compared exactly")
    width = max(1, -(-(dims or 0) // parts))
    first = rows.orderBy(F.asc_nulls_last(vec_id), v).limit(size).select(v).collect()
    entries = split_vectors([row[0] for row in first] or [[0]], parts, width)
    start_books = Codebooks(entries, [spread_pivots(e) for e in entries])

    @F.pandas_udf("array<double>")
    def from_pivots(batch: pd.Series) -> pd.Series:
        return pd.Series(start_books.far(batch), dtype=object)

    rows = cut(rows.withColumn(far, from_pivots(v)))
    books = start_books
    for _ in range(rounds):
        before, books = books, refit(rows.select(F.col(v).alias("v"), F.col(far).alias("far")), books)
        if (before.entries == books.entries).all():
            break

    @F.pandas_udf("code string, error long")
    def encode(batch: pd.Series, known: pd.Series) -> pd.DataFrame:
        _, near, error = books.assign(batch, known)
        return pd.DataFrame({"code": pd.Series(["".join(f"{i:02x}" for i in code) for code in near.T.tolist()], dtype=object), "error": error.sum(axis=0)})

    coded = rows.withColumn(v, encode(v, far)).drop(far, into)
    return coded.withColumnRenamed(v, into), books


def with_group_total(rows: DataFrame, group: str, value: str, into: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows with the same ``group``; null is a group too."""
    key = free_name(rows, "_group")
    totals = rows.groupBy(F.col(group).alias(key)).agg(F.sum(value).alias(into))
    return rows.join(bounded_broadcast(totals), F.col(group).eqNullSafe(F.col(key))).drop(key)
