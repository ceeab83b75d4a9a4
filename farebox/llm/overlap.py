"""Benchmark passages in documents, found by winnowing.

Of every window of words the run with the smallest hash is kept as a fingerprint. A passage of a
window's length has the same fingerprints wherever it stands, so a join of the fingerprints of
documents and benchmark items finds every shared passage. Each hit is then compared word by word
and extended as far as both agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import cut, free_name, text_key
from farebox.operators.joins import bounded_broadcast

WINDOW = 13
RUN = 5
# A bitmap of this many bits (1 MB) tells tasks which fingerprints no item has.
BITMAP = 1 << 23
PAGE = 1 << 15  # bits in one row of Spark's bitmap functions

# Words are digits, letters a-z and all that is not ASCII; A-Z are lower-cased and the rest separates.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode(errors="replace").translate(LETTERS).split()


def fingerprints(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of all windows of ``window`` words, and the word each begins at.

    In a window the first of the smallest counts, so equal windows choose equal places.
    """
    run = min(RUN, window)
    if len(hashes) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    ends = len(hashes) - run + 1
    h = np.full(ends, window, dtype=np.uint64)
    for i in range(run):
        h = (h ^ hashes[i : i + ends]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    span = window - run + 1
    chosen = np.unique(np.lib.stride_tricks.sliding_window_view(h, span).argmin(axis=1) + np.arange(ends - span + 1))
    return h[chosen].view(np.int64), chosen


def marks(text: str | None, windows: Sequence[int], known: np.ndarray | None) -> tuple[int, list[dict]]:
    """How many words a text has, and its fingerprints with the words around that can share a window with them."""
    words = words_of(text)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    out = []
    for window in windows:
        prints, places = fingerprints(hashes, window)
        if known is not None:
            keep = known[prints.view(np.uint64) % BITMAP]
            prints, places = prints[keep], places[keep]
        reach = window - min(RUN, window)
        for f, at in zip(prints.tolist(), places.tolist(), strict=True):
            first = max(0, at - reach)
            out.append({"f": f, "window": window, "at": at, "first": first, "words": b" ".join(words[first : at + window]).decode()})
    return len(words), out


MARKS = "n_words long, marks array<struct<f: long, window: int, at: int, first: int, words: string>>"


def marked(text: Column, windows: Sequence[int], known: np.ndarray | None = None) -> Column:
    @F.pandas_udf(MARKS)
    def mark(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([marks(t, windows, known) for t in texts], columns=["n_words", "marks"])

    return mark(text)


def shared_run(doc: str, doc_at: int, item: str, item_at: int, window: int) -> tuple[int, int] | None:
    """How far two word sequences agree to the left and right of a place in each; None if by less than a window."""
    a, b = doc.split(" "), item.split(" ")
    left = right = 0
    while left < min(doc_at, item_at) and a[doc_at - left - 1] == b[item_at - left - 1]:
        left += 1
    while right < min(len(a) - doc_at, len(b) - item_at) and a[doc_at + right] == b[item_at + right]:
        right += 1
    return (left, right) if left + right >= window else None


def agreement(doc: pd.Series, at: pd.Series, first: pd.Series, item: pd.Series, item_at: pd.Series, window: pd.Series) -> pd.DataFrame:
    """For each hit the words of the document, from ``start`` up to ``end``, that agree with the item; both 0 if too few."""
    rows = []
    for d, a, f, i, j, w in zip(doc, at, first, item, item_at, window, strict=True):
        found = shared_run(d, a - f, i, j, w)
        rows.append((a - found[0], a + found[1]) if found else (0, 0))
    return pd.DataFrame(rows, columns=["start", "end"], dtype="int32")


def covered(spans: pd.Series) -> pd.Series:
    """How many words lie in at least one of the spans."""

    def union(rows: np.ndarray) -> int:
        total = upto = 0
        for s in sorted((r["start"], r["end"]) for r in rows):
            total += max(0, s[1] - max(upto, s[0]))
            upto = max(upto, s[1])
        return total

    return spans.map(union)


def known_bits(prints: DataFrame) -> np.ndarray:
    """The bitmap of the fingerprints in column ``f``; at most BITMAP / PAGE small rows reach the driver."""
    bit = F.expr(f"((f % {BITMAP}) + {BITMAP}) % {BITMAP}")
    pages = prints.select(F.shiftright(bit, 15).alias("page"), (bit % PAGE).alias("bit")).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    known = np.zeros(BITMAP, dtype=bool)
    for row in pages.collect():
        at = row["page"] * PAGE
        known[at : at + PAGE] = np.unpackbits(np.frombuffer(bytes(row["bits"]), dtype=np.uint8), bitorder="little")
    return known


def benchmark_overlap(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What each document shares with benchmark items: all rows of ``docs`` marked by text, and the hits.

    A window is 13 consecutive words of an item; an item of fewer words is one window. The first
    frame has a row for each document: its other columns, ``key`` for its text and ``n_words``. The second has a row for
    each text that holds a window: ``key``, ``n_hit`` (words inside any window) and ``items`` (ids as
    sorted strings). Null and empty texts have no words; items without words never count, and those
    without an id are only missing from ``items``.
    """
    words = F.regexp_count(F.coalesce(F.col(item_text), F.lit("")), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    texts = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("t"), words.alias("n")).where("n > 0")
    short = sorted(r["n"] for r in texts.where(F.col("n") < WINDOW).select("n").distinct().collect())

    parts = [texts.where(F.col("n") >= WINDOW).select("item", marked(F.col("t"), [WINDOW]).alias("m"))]
    parts += [texts.where(F.col("n") == n).select("item", marked(F.col("t"), [n]).alias("m")) for n in short]
    prints = parts[0]
    for more in parts[1:]:
        prints = prints.unionAll(more)
    prints = cut(prints.select("item", F.inline("m.marks")).select(
        "f", "window", "item", (F.col("at") - F.col("first")).alias("item_at"), F.col("words").alias("item_words")).distinct())
    known = known_bits(prints)

    others, found_marks = [c for c in docs.columns if c.lower() not in (text.lower(), "key", "n_words")], free_name(docs, "_marks")
    scanned = cut(docs.select(*others, text_key(text).alias("key"), marked(F.col(text), [WINDOW, *short], known).alias(found_marks)))
    agree, union = F.pandas_udf(agreement, "start int, end int"), F.pandas_udf(covered, "long")
    found = scanned.where(F.size(f"{found_marks}.marks") > 0).select("key", F.explode(f"{found_marks}.marks").alias("d")).distinct()
    joined = found.select("key", "d.*").join(prints, ["f", "window"])
    spans = joined.select("key", "item", agree("words", "at", "first", "item_words", "item_at", "window").alias("s")).where("s.end > s.start").distinct()
    hits = (
        spans.groupBy("key").agg(F.collect_set("s").alias("s"), F.array_sort(F.collect_set("item")).alias("items"))
        .select("key", union("s").alias("n_hit"), "items")
    )
    return scanned.select(*others, "key", F.col(f"{found_marks}.n_words").alias("n_words")), hits


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of a document."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without those that :func:`is_contaminated` names; all other rows stay as they are."""
    scanned, hits = benchmark_overlap(docs.select(text), items, text)
    bad = scanned.join(hits, "key").where(is_contaminated(F.col("n_words"), F.col("n_hit"))).select("key").distinct()
    own = free_name(docs, "_own")
    return docs.withColumn(own, text_key(text)).join(bounded_broadcast(cut(bad.withColumnRenamed("key", own))), own, "left_anti").drop(own)
