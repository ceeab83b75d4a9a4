"""Near-duplicate texts by SimHash, with no pair missed.

A text's fingerprint takes, bit by bit, the majority among the hashes of its shingles, so
similar texts differ in few bits. Fingerprints are looked up in tables that each keep some of the
bits. The masks are built so that, whichever few bits two fingerprints differ in, one of
the tables keeps none of them: there, both have the same key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import cut, free_name, text_key
from farebox.llm.components import connected_components

BITS = 64
SEED = 42
# Hashes that are counted at once, whatever the length of a text.
CHUNK = 1 << 14
# Keys with more fingerprints than this go to tables that keep more bits.
LARGEST_GROUP = 512


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number, 0 without words.

    A-Z are lower-cased and words stand between ASCII white space. Repeated shingles count each time; a text
    with fewer words is one shingle.
    """
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(shingle)), strict=True)) if len(words) >= shingle else [b" ".join(words)]
    digests = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, CHUNK):
        part = np.frombuffer(b"".join(d for d, _ in zip(digests, range(min(CHUNK, n - at)), strict=False)), dtype=np.uint8)
        counts += np.unpackbits(part.reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), signed=True)


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the set bits of ``free``: any ``radius`` of these bits are all outside at least one mask.

    Every bit gets a number from 1 to 2^(radius + 1) - 1, read as a vector over two elements. Mask
    v keeps the bits whose vector has an odd product with v. ``radius`` vectors never span
    the space, so some v is orthogonal to all of them.
    """
    size = 1 << (radius + 1)
    bits = [b for b in range(BITS) if free >> b & 1]
    return [sum(1 << b for i, b in enumerate(bits) if (v & (i % (size - 1) + 1)).bit_count() & 1) for v in range(1, size)]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links_in_group(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Each fingerprint with the first of the chain of links within ``radius`` that it hangs on, unless it is the first."""
    bits = prints.view(np.uint64)  # a signed number would be counted by its magnitude
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius
    first = np.arange(len(prints))
    while True:
        lower = np.where(near, first, len(prints)).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            break
        first = lower
    for i in np.flatnonzero(first != np.arange(len(prints))):
        yield int(prints[i]), int(prints[first[i]])


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (distinct values of column ``f``) within ``radius`` bits.

    Groups that share a key return a spanning forest of their links, not all pairs. Where very many
    fingerprints share a key, they go on to tables that keep half of the remaining bits as well,
    which again miss no pair; after a few steps a key leaves too few bits free for a large group.
    """

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def link(groups: pd.Series) -> pd.Series:
        return groups.map(lambda g: [{"a": a, "b": b} for a, b in links_in_group(np.asarray(g, dtype=np.int64), radius)])

    everything = (1 << BITS) - 1
    masks = covering_masks(everything, radius)
    rows = prints.select("f", F.lit(0).alias("t"), F.array(*map(F.lit, map(signed, masks))).alias("masks"))
    found = []
    while True:
        count = len(masks) and (1 << (radius + 1)) - 1
        keyed = rows.select("f", F.posexplode("masks").alias("k", "mask"), "t").select(
            "f", (F.col("t") * count + F.col("k")).alias("t"), F.col("f").bitwiseAND(F.col("mask")).alias("key")
        )
        sizes = cut(keyed.groupBy("t", "key").count().where("count > 1"))
        small = keyed.join(sizes.where(F.col("count") <= LARGEST_GROUP), ["t", "key"])
        groups = small.groupBy("t", "key").agg(F.sort_array(F.collect_list("f")).alias("g")).select("g").distinct()
        found.append(groups.select(F.inline(link("g"))))
        if sizes.where(F.col("count") > LARGEST_GROUP).isEmpty():
            break
        finer = [[m | x for x in covering_masks(everything & ~m, radius)] for m in masks]
        table = F.array(*(F.array(*map(F.lit, map(signed, f))) for f in finer))
        large = sizes.where(F.col("count") > LARGEST_GROUP).select("t", "key")
        rows = cut(keyed.join(large, ["t", "key"]).select("f", "t", F.get(table, F.col("t")).alias("masks")))
        masks = [m for f in finer for m in f]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def grouped_copies(docs: DataFrame, doc_id: str, text: str, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id``, text ``key`` and fingerprint ``f``; and the ``root`` of the component of each ``f``."""

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    rows = cut(docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("key"), of_text(F.col(text)).alias("f")))
    prints = cut(rows.select("f").distinct())
    roots = cut(connected_components(near_links(prints, radius)))
    return rows, prints.join(roots, F.col("f") == F.col("node"), "left").select("f", F.coalesce("root", "f").alias("root"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Documents link where their fingerprints differ in at most ``radius`` bits; the component
    is the smallest id that a document reaches by links, its own included. Null texts and texts without words
    have fingerprint zero and link like others. Ids may repeat; rows without an id return with the
    component of their text, null if no row in it has an id.
    """
    rows, roots = grouped_copies(docs, doc_id, text, shingle, radius)
    joined = cut(rows.groupBy("f").agg(F.min("doc_id").alias("low")).join(roots, "f"))
    lowest = joined.groupBy("root").agg(F.min("low").alias("component_id"))
    of_print = joined.join(lowest, "root").select("f", "component_id")
    return rows.join(of_print, "f").select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of near copies: that with the smallest id, rows without an id last."""
    rows, roots = grouped_copies(docs, doc_id, text, shingle, radius)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))
    kept = rows.groupBy("f").agg(first.alias("first")).join(roots, "f").groupBy("root").agg(F.min("first").alias("first"))
    own = free_name(docs, "_own")
    marked = docs.withColumn(own, F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("doc_id"), text_key(text).alias("key")))
    marked = marked.withColumn(own, F.to_json(own))
    return marked.join(kept.select(F.to_json("first").alias(own)), own, "left_semi").dropDuplicates([own]).drop(own)
