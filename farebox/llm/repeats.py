"""Long passages that stand more than once in a corpus, removed to the byte.

Every stretch of ``length`` bytes contains an anchor: the run of half that length with the smallest
hash. Equal stretches have equal anchors at equal places, so only occurrences of the same anchor
need comparing. They are lined up at the anchor and indexed by a Burrows-Wheeler transform that
walks to the left one byte at a time: occurrences are ordered by the text that follows, and
the column of bytes before them deals them out, run by run, into the next order. Within a run
neighbours stay neighbours and keep the length of their match; only at the ends of runs
is it looked up anew. The match lengths along the walk tell which stretches occur elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import cut, free_name, text_key

LENGTH = 400
# Bytes of a text that are hashed at once.
PIECE = 1 << 18
# Different surroundings of one anchor that are lined up in one task; anchors with more are compared by hash.
MOST_LINED_UP = 50_000
BATCH = 20_000
GAP = 0xFF  # never a byte of UTF-8: stands where a text has ended


@cache
def hash_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte value, and the powers of a base and of its inverse, all modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    powers = [np.full(size, b, dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return np.random.default_rng(0).integers(0, 1 << 64, 256, dtype=np.uint64), *powers


def extremes(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbours, from running ones within blocks of that width."""
    n = len(values)
    blocks = np.pad(values, (0, -n % width), constant_values=pick.reduce(values)).reshape(-1, width)
    upto = pick.accumulate(blocks, axis=1).ravel()
    since = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(since[: n - width + 1], upto[width - 1 : n])


def anchors(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors of all stretches of ``length`` bytes begin, and their hashes."""
    gram = length // 2
    places, hashes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    code, up, down = hash_tables(PIECE + 3 * length)
    for start in range(0, len(raw), PIECE):
        first = max(0, start - length)
        part = np.frombuffer(raw, dtype=np.uint8, offset=first, count=min(len(raw), start + PIECE + length) - first)
        if len(part) < length:
            continue
        sums = np.concatenate([[np.uint64(0)], np.cumsum(code[part] * up[: len(part)])])
        h = (sums[gram:] - sums[:-gram]) * down[: len(part) - gram + 1]
        h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(29)
        width = length - gram + 1
        smallest = extremes(h, width, np.minimum)  # of each stretch
        at = np.flatnonzero(extremes(np.pad(smallest, width - 1), width, np.maximum) == h)
        at = at[(at + first >= start) & (at + first < start + PIECE)]
        places.append(at + first)
        hashes.append(h[at])
    return np.concatenate(places), np.concatenate(hashes)


def surroundings(raw: bytes, at: int, length: int) -> tuple[bytes, bytes]:
    """What stands to the left and right of an anchor, as far as a stretch that contains it can reach."""
    gram = length // 2
    return raw[max(0, at - length + gram) : at], raw[at + gram : at + length]


def find_anchors(text: str | None, length: int) -> tuple[list, list, list]:
    """Places, hashes, and hashes of the surroundings of a text's anchors."""
    raw = (text or "").encode(errors="replace")
    places, hashes = anchors(raw, length)
    around = [xxhash.xxh3_64_intdigest(raw[max(0, p - length + length // 2) : p + length], min(p, length)) for p in places.tolist()]
    return places.astype(np.int32), hashes.view(np.int64), np.array(around, dtype=np.uint64).view(np.int64)


class RangeMinimum:
    """Minima of ``values[i:j]`` for many pairs at once."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while len(self.levels[-1]) > (half := 1 << (len(self.levels) - 1)):
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        level = np.frexp((j - i).astype(np.float64))[1] - 1
        out = np.empty(len(i), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][i[own]], self.levels[k][j[own] - (1 << k)])
        return out


def padded(parts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(p.ljust(width, bytes([GAP])) for p in parts), dtype=np.uint8).reshape(-1, width)


def repeated_reach(group: np.ndarray, left: list[bytes], right: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence the least and most bytes left of the anchor at which a repeated stretch begins.

    A stretch that begins ``a`` bytes before the anchor ends ``width - a`` after it, and
    counts if another occurrence of the same ``group`` agrees with all of it. Both are -1 without one.
    """
    after = padded(right, width)
    keys = np.concatenate([group.astype(">i8").view(np.uint8).reshape(-1, 8), after], axis=1)
    order = np.argsort(np.ascontiguousarray(keys).view(f"S{width + 8}").ravel(), kind="stable")
    after, before = after[order], padded([p[::-1] for p in left], width)[order]
    after_size = np.array([len(p) for p in right])[order]
    differs = after[1:] != after[:-1]
    shared = RangeMinimum(np.where(differs.any(axis=1), differs.argmax(axis=1), width))

    least, most = np.full(len(order), -1), np.full(len(order), -1)
    rows = np.arange(len(order))  # in order of the text that follows, those that agree so far together
    _, kind = np.unique(group[order], return_inverse=True)
    match = np.full(len(rows), -1)  # how far each agrees with the one above it, after the anchor
    fresh = np.ones(len(rows), dtype=bool)
    for a in range(width + 1):
        fresh[:1], match[:1] = False, -1
        alike = np.concatenate([[False], kind[1:] == kind[:-1]])
        match[~alike] = -1
        look = np.flatnonzero(fresh & alike)
        match[look] = shared(rows[look - 1], rows[look])
        best = np.minimum(np.maximum(match, np.append(match[1:], -1)), after_size[rows])
        hit = rows[best >= width - a]
        most[hit] = a
        least[hit[least[hit] < 0]] = a
        if a == width:
            break
        column = before[rows, a]
        key = kind * 256 + column
        dealt = np.argsort(key, kind="stable")
        key = key[dealt]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        kind = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        keep = ~alone & (column[dealt] != GAP)
        fresh = np.concatenate([[True], np.diff(dealt) != 1])  # ends of runs: a new neighbour above
        rows, kind, match, fresh = rows[dealt][keep], kind[keep], match[dealt][keep], fresh[keep]
        if not len(rows):
            break
    out = np.empty((2, len(order)), dtype=np.int64)
    out[:, order] = least, most
    return out[0], out[1]


def whole_groups(frames: Iterator[pd.DataFrame], column: str, rows: int) -> Iterator[pd.DataFrame]:
    """Frames sorted by ``column``, cut anew so that each has about ``rows`` rows and no value is in two."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= rows:
            frame = pd.concat(held, ignore_index=True)
            last = int(frame[column].searchsorted(frame[column].iloc[-1]))
            if last:
                yield frame.iloc[:last]
            held = [frame.iloc[last:]]
    if held and sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def compare_lined_up(contexts: DataFrame, width: int) -> DataFrame:
    """``a``, ``c`` and the reach of repeated stretches, by lining up the surroundings of each anchor."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "a", BATCH):
            least, most = repeated_reach(frame["a"].to_numpy(), frame["left"].tolist(), frame["right"].tolist(), width)
            yield pd.DataFrame({"a": frame["a"], "c": frame["c"], "least": least, "most": most})[most >= 0]

    return contexts.select("a", "c", "left", "right").repartition("a").sortWithinPartitions("a").mapInPandas(compare, "a long, c long, least int, most int")


def compare_by_hash(contexts: DataFrame, width: int) -> DataFrame:
    """As :func:`compare_lined_up`, for anchors with any number of surroundings: each stretch is hashed and counted."""

    @F.pandas_udf("array<binary>")
    def stretches(left: pd.Series, right: pd.Series) -> pd.Series:
        def hashes(x: bytes, y: bytes) -> list[bytes | None]:
            fits = lambda a: a <= len(x) and width - a <= len(y)
            return [xxhash.xxh3_128_digest(x[len(x) - a :] + y[: width - a]) if fits(a) else None for a in range(width + 1)]

        return pd.Series([hashes(x, y) for x, y in zip(left, right, strict=True)])

    each = contexts.select("a", "c", F.posexplode(stretches("left", "right")).alias("reach", "h")).where("h IS NOT NULL")
    often = each.groupBy("a", "reach", "h").agg(F.count("*").alias("n")).where("n > 1")
    return each.join(often, ["a", "reach", "h"]).groupBy("a", "c").agg(F.min("reach").alias("least"), F.max("reach").alias("most"))


def repeated_spans(docs: DataFrame, text: str = "text", length: int = LENGTH, most_lined_up: int = MOST_LINED_UP) -> DataFrame:
    """``key`` of each text with repeated stretches, and ``spans``: byte ranges (which may overlap) that they cover."""
    gram = length // 2
    width = length - gram

    @F.pandas_udf("at array<int>, a array<long>, c array<long>")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find_anchors(t, length) for t in texts], columns=["at", "a", "c"])

    scanned = cut(docs.select(text_key(text).alias("key"), find(F.col(text)).alias("x"))).withColumn("id", F.monotonically_increasing_id())
    rows = scanned.select("id", F.explode(F.arrays_zip("x.at", "x.a", "x.c")).alias("r")).select("id", "r.*")
    seen = rows.groupBy("a").agg(F.count("*").alias("n"), F.min("c").alias("low"), F.max("c").alias("high")).where("n > 1")
    seen = cut(seen.select("a", (F.col("low") != F.col("high")).alias("mixed")))  # written, so that Spark can split a frequent anchor's rows in the join
    found = cut(rows.join(seen, "a"))

    # anchors whose surroundings differ: one occurrence of each surrounding is compared with the others
    kinds = cut(found.where("mixed").groupBy("a", "c").agg(F.count("*").alias("n"), F.min(F.struct("id", "at")).alias("one")))
    busy = kinds.groupBy("a").count().where(F.col("count") > most_lined_up).select("a", F.lit(True).alias("busy"))
    wanted = (
        kinds.join(busy, "a", "left").select("a", "c", "busy", F.col("one.id").alias("id"), F.col("one.at").alias("at"))
        .join(scanned.select("id", "key"), "id").groupBy("key").agg(F.collect_list(F.struct("a", "c", "at", "busy")).alias("places"))
    )

    @F.pandas_udf("array<struct<left: binary, right: binary>>")
    def around(texts: pd.Series, places: pd.Series) -> pd.Series:
        def of_text(t: str, here: np.ndarray) -> list[dict]:
            raw = t.encode(errors="replace")
            return [dict(zip(("left", "right"), surroundings(raw, p, length), strict=True)) for p in here]

        return pd.Series([of_text(t, p) for t, p in zip(texts, places, strict=True)])

    texts = docs.select(text_key(text).alias("key"), F.col(text).alias("t")).dropDuplicates(["key"]).join(wanted, "key")
    contexts = texts.select(F.explode(F.arrays_zip(F.col("places"), around("t", "places.at").alias("sides"))).alias("x")).select("x.places.*", "x.sides.*")
    if not busy.isEmpty():
        contexts = cut(contexts)
        reach = compare_lined_up(contexts.where("busy IS NULL"), width).unionByName(compare_by_hash(contexts.where("busy"), width))
    else:
        reach = compare_lined_up(contexts, width)

    # surroundings that occur twice as they are count in full
    reach = kinds.select("a", "c", "n").join(reach, ["a", "c"], "left").where("n > 1 OR most IS NOT NULL").select(
        "a", "c", F.when(F.col("n") > 1, 0).otherwise(F.col("least")).alias("least"), F.when(F.col("n") > 1, width).otherwise(F.col("most")).alias("most"))
    everywhere = found.where("NOT mixed").select("id", F.greatest(F.col("at") - width, F.lit(0)).alias("start"), (F.col("at") + length).alias("end"))
    partly = found.where("mixed").join(reach, ["a", "c"]).select(
        "id", F.greatest(F.col("at") - F.col("most"), F.lit(0)).alias("start"), (F.col("at") - F.col("least") + length).alias("end"))
    one_each = scanned.groupBy("key").agg(F.min("id").alias("id"))  # equal texts have equal spans
    return everywhere.unionAll(partly).join(one_each, "id").groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merged(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """Spans cut to ``size`` and joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], min(s["end"], size)) for s in (spans if spans is not None else [])):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_repeats(docs: DataFrame, text: str = "text", into: str = "kept", length: int = LENGTH, most_lined_up: int = MOST_LINED_UP) -> DataFrame:
    """``docs`` with a struct column ``into``: ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removed is every byte of a stretch of ``length`` bytes that begins anywhere else as well, in the same text or
    another; stretches may overlap and never cross texts. The bytes that are kept may begin or end within a
    character. Null counts as empty. Every row returns with its other columns.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, s in zip(texts, spans, strict=True):
            raw = (t or "").encode(errors="replace")
            gone = merged(s, len(raw))
            edges = [0, *(x for span in gone for x in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((kept, len(raw), len(raw) - len(kept), len(gone)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    key, spans, made = (free_name(docs, c) for c in ("_key", "_spans", "_kept"))
    found = repeated_spans(docs, text, length, most_lined_up).select(F.col("key").alias(key), F.col("spans").alias(spans))
    joined = docs.withColumn(key, text_key(text)).join(found, key, "left")
    return joined.withColumn(made, remove(F.col(text), F.col(spans))).drop(key, spans, into).withColumnRenamed(made, into)
