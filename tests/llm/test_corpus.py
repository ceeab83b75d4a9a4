"""Copies, repeats, overlaps, mixes, shards and nearest vectors against brute force on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.mixing import mix_sources
from farebox.llm.overlap import benchmark_overlap, drop_contaminated
from farebox.llm.repeats import cut_repeats
from farebox.llm.sharding import deal, hypergeometric, shard_rows
from farebox.llm.simhash import covering_masks, drop_near_duplicates, fingerprint, near_duplicates
from farebox.llm.topk import ImpactIndex, nearest


def made_up_texts(seed: int = 5) -> list[str | None]:
    """Random words with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=30))
    texts += [f"{t[:80]} {passage} {t[80:]}" for t in texts[:15] if t]
    texts += [t.replace("a", "e", 1) for t in texts[20:30] if t]
    return [*texts, *texts[:5], None, "", " ", "x", "a" * 300, "a" * 120]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(made_up_texts())], "doc_id long, text string, _key int").repartition(5).cache()


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_cover_every_few_bits():
    masks = covering_masks((1 << 64) - 1, 3)
    for _ in range(2000):
        bits = sum(1 << b for b in random.sample(range(64), 3))
        assert any(not m & bits for m in masks)


@pytest.mark.parametrize("largest_group", [512, 2])
def test_near_copies(docs, monkeypatch, largest_group):
    monkeypatch.setattr("farebox.llm.simhash.LARGEST_GROUP", largest_group)
    prints = {i: brute_fingerprint(t) for i, t in enumerate(made_up_texts())}
    assert all(fingerprint(t) % (1 << 64) == prints[i] for i, t in enumerate(made_up_texts()))
    want = {i: i for i in prints}
    for _ in prints:
        want = {i: min(want[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert got == want
    if largest_group > 2:
        assert sorted(r["doc_id"] for r in drop_near_duplicates(docs.union(docs)).collect()) == sorted(set(want.values()))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {101: 100}


@pytest.mark.parametrize("most_lined_up", [50_000, 1])
def test_repeated_stretches(docs, most_lined_up):
    length = 60
    raws = [(t or "").encode() for t in made_up_texts()]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    want = {}
    for k, r in enumerate(raws):
        gone = {j for i in range(len(r) - length + 1) if seen[r[i : i + length]] > 1 for j in range(i, i + length)}
        want[k] = (bytes(b for j, b in enumerate(r) if j not in gone), len(gone), sum(j - 1 not in gone for j in gone))
    rows = cut_repeats(docs, length=length, most_lined_up=most_lined_up).collect()
    assert {r["doc_id"]: (bytes(r["kept"]["kept"]), r["kept"]["n_removed"], r["kept"]["n_spans"]) for r in rows} == want
    assert all(r["_key"] == r["doc_id"] for r in rows)


def test_benchmark_windows(spark, docs):
    texts = made_up_texts()
    items = [(7, texts[0]), (12, texts[3][40:200].upper()), (3, "x"), (4, None), (5, "!"), (7, " ".join(texts[9].split()[:5]))]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    windows: dict[tuple, set] = {}
    for i, t in items:
        w = split(t)
        for k in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(i))
    rows, hits = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows.join(hits, "key", "left").collect()}
    for k, t in enumerate(texts):
        w, hit, found = split(t), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= ids
        assert got[k] == (len(w), len(hit) or None, sorted(found) or None)
    kept = {r["doc_id"] for r in drop_contaminated(docs, spark.createDataFrame(items[:1], "item_id long, text string")).collect()}
    assert 0 not in kept and len(kept) > 50


def test_benchmark_items_without_an_id_count(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "five six")], "doc_id int, text string")
    items = spark.createDataFrame([(None, "two three")], "item_id long, text string")
    rows, hits = benchmark_overlap(docs, items)
    assert [tuple(r) for r in rows.join(hits, "key").select("doc_id", "n_hit", "items").collect()] == [(1, 2, [])]
    assert [r["doc_id"] for r in drop_contaminated(docs, items).collect()] == [2]


def test_mix_meets_capped_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "B", "c", None]), rng.randint(0, 50)) for i in range(3000)] + [(9999, "tiny", 1), (None, "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mix_sources(docs, "source", "size", ["doc_id"]).collect()
    assert len(got) == len(rows) and {r["copies"] for r in got} <= {0, 1, 2}
    total = sum(r[2] for r in rows)
    targets = {r["source"]: r["target"] for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        taken = sum(r["size"] * r["copies"] for r in got if r["source"] == source)
        size = sum(r[2] for r in rows if r[1] == source)
        assert abs(taken - target) <= 25 and target <= 2 * size
    again = mix_sources(docs.repartition(7), "source", "size", ["doc_id"]).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))
    assert mix_sources(docs.limit(0), "source", "size", ["doc_id"]).count() == 0


def test_shards_are_even_gapless_and_uniform(spark):
    docs = spark.range(1003).select(F.when(F.col("id") > 2, F.col("id")).alias("id"), F.lit("t").alias("shard"))
    got = shard_rows(docs, ["id"], shards=4).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == 1003 and sorted(sizes.values()) == [250, 251, 251, 251]
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    first_half = Counter(r["shard"] for r in got if (r["id"] or 0) < 500)
    assert all(90 < n < 160 for n in first_half.values())
    assert shard_rows(docs.limit(0), ["id"]).count() == 0


def test_drawn_counts_add_up():
    dealt = np.diff(np.array(deal([5, 0, 100, 37], 3, 1)), axis=1, prepend=0)
    assert dealt.sum(axis=1).tolist() == [5, 0, 100, 37] and dealt.sum(axis=0).tolist() == [48, 47, 47] and dealt.min() >= 0


@pytest.mark.parametrize("n", [10**9, 3 * 10**9 // 2])
def test_counts_of_huge_tables_spread_as_without_replacement(n):
    rng, half = np.random.default_rng(3), 10**9
    drawn = np.array([hypergeometric(rng, half, half, n) for _ in range(4000)], dtype=float)
    variance = n / 4 * (2 * half - n) / (2 * half - 1)
    assert abs(drawn.mean() - n / 2) < 5 * (variance / 4000) ** 0.5 and abs(drawn.var() / variance - 1) < 0.12


def test_search_stops_early_where_few_dimensions_decide():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(4000, 32)) * np.array([2000] * 3 + [20] * 29)).astype(int)
    index = ImpactIndex(vectors)
    for query in vectors[:20]:
        possible, _, share = index.search(query, 10)
        best = np.argsort(-(vectors @ query), kind="stable")[:10]
        assert share < 0.5 and set(best) <= set(possible)


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(700, 12)).tolist())] + [(800, None), (900, [None] * 12), (901, [float("nan")] * 12)]
    rows += [(i, rows[0][1]) for i in range(1000, 1030)]  # ties
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    good = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    for q, x in good:
        if q % 100 == 0:
            want = sorted((-int(x @ v), i) for i, v in good if i != q)[:10]
            assert [(-r["score"], r["vec_id"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == want
    assert {r["query_id"] for r in got} == {q for q, _ in good if q % 100 == 0}
