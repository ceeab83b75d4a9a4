"""Quality rules, vector codes and lexical ranks against plain Python, on whole tables with odd rows and on made-up ones."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import queries
from farebox.llm.lexical import ImpactTree, rank_documents
from farebox.llm.quality import Rule, by_rejection_per_cost, judge_quality, order_rules, passes
from farebox.llm.vector_codes import compress_vectors, nearest_entries, spread_pivots, distances
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows_of(spark, folder: str, table: str) -> list:
    return spark.read.parquet(os.path.join(data_root(), folder, f"{table}.parquet")).collect()


# ---------------------------------------------------------------- quality rules

def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    again = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again), failed


@pytest.mark.parametrize("folder", FOLDERS)
def test_figures_of_all_documents(spark, folder):
    want = Counter((r["doc_id"], *counted(r["text"])) for r in rows_of(spark, folder, "documents"))
    got = queries.document_quality(spark, os.path.join(data_root(), folder)).collect()
    assert Counter(tuple(r)[:-1] for r in got) == want
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_good_texts_stay_and_junk_goes(spark, sf_mid):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    got = [(r["kept"], labels.get(r["doc_id"])) for r in queries.document_quality(spark, sf_mid).where("NOT base_failed").collect()]
    assert all(kept for kept, quality in got if quality == 1)
    assert sum(not kept for kept, quality in got if quality == 0) > 0.9 * sum(quality == 0 for _, quality in got)


def test_odd_texts_and_clashing_columns(spark):
    texts = [None, "", " \n ", "a b c " * 40_000, "😀 " * 60, "\x1c x y " * 60]
    docs = spark.createDataFrame([(t, i, i) for i, t in enumerate(texts)], "text string, quality int, _words int")
    got = {r["_words"]: r["quality"] for r in judge_quality(docs).collect()}
    assert {i: tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for i in got} == {
        i: counted(t) for i, t in enumerate(texts)
    }
    assert judge_quality(docs.limit(0)).collect() == []


def test_rules_stand_in_order_of_rejections_per_cost(spark):
    both, first, second, none = (True, True, False), (True, False, False), (False, True, False), (False, False, False)
    assert by_rejection_per_cost([1.0, 1.0, 0.1], [(both, 50), (first, 10), (second, 5), (none, 35)]) == [0, 1, 2]
    assert by_rejection_per_cost([10.0, 1.0, 0.1], [(both, 50), (first, 10), (second, 5), (none, 35)]) == [1, 0, 2]
    rows = spark.range(100)
    rules = [Rule("none", F.col("id") < 0), Rule("most", F.col("id") > 20), Rule("null", F.lit(None).cast("boolean"))]
    ordered = order_rules(rows, rules)
    assert ordered[0].name == "most" and {r.name for r in ordered} == {"none", "most", "null"}
    assert rows.where(passes(ordered)).count() == rows.where(passes(rules)).count() == 21


# ---------------------------------------------------------------- vector codes

def coded(rows: list[tuple]) -> tuple[list, str]:
    """The codes of (id, vector, label) rows by comparing every part with every entry."""
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = np.array([[math.floor(1024 * x) for x in r[1]] for r in rows])
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, vectors[i].tolist()))[:256]
    codes, errors, digits = [], 0, []
    for part in np.split(vectors, 4, axis=1):
        entries = part[first]
        for step in range(5):
            apart = ((part[:, None] - entries[None]) ** 2).sum(axis=2)
            near = apart.argmin(axis=1)
            if step < 4:
                entries = np.array([part[near == e].sum(axis=0) // (near == e).sum() if (near == e).any() else entries[e] for e in range(len(entries))])
        codes.append(near)
        errors = errors + apart.min(axis=1)
        digits += entries.ravel().tolist()
    by_label = defaultdict(int)
    for r, error in zip(rows, errors, strict=True):
        by_label[r[2]] += int(error)
    found = [(r[0], "".join(f"{c:02x}" for c in code), int(e), by_label[r[2]]) for r, code, e in zip(rows, np.array(codes).T, errors, strict=True)]
    return found, hashlib.sha256(",".join(map(str, digits)).encode()).hexdigest()


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.01"])
def test_codes_of_all_vectors(spark, folder):
    want, digest = coded([(r["vec_id"], r["embedding"], r["label"]) for r in rows_of(spark, folder, "embeddings")])
    got = queries.vector_codes(spark, os.path.join(data_root(), folder)).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(want) and {r[4] for r in got} == {digest}


def test_no_nearer_entry_is_skipped():
    rng = np.random.default_rng(3)
    parts, entries = rng.integers(-9, 9, (3000, 5)), rng.integers(-9, 9, (40, 5))
    pivots = spread_pivots(entries)
    near, error = nearest_entries(parts, distances(parts, pivots), entries, pivots)
    apart = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (near == apart.argmin(axis=1)).all() and (error == apart.min(axis=1)).all()


def test_few_short_and_missing_vectors(spark):
    rows = [(2, [0.5, 0.25]), (1, [1.0]), (1, [1.0]), (None, [0.0]), (3, None), (4, [float("nan")]), (5, [None]), (6, [])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id int, embedding array<float>, coded string")
    out, books = compress_vectors(vectors)
    got = out.collect()
    assert sorted((r["vec_id"] or 0) for r in got) == [0, 1, 1, 2, 6] and all(r["coded"]["error"] == 0 for r in got)
    assert books.entries.shape == (4, 5, 1)
    assert compress_vectors(vectors.limit(0))[0].collect() == []
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(spark.createDataFrame([(1, [1e30])], "vec_id int, embedding array<double>"))


# ---------------------------------------------------------------- lexical ranks

def ranked(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    terms = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in docs]
    counts = [(i, Counter(t), len(t)) for i, t in terms if t]
    n_docs, total = len(counts), sum(n for _, _, n in counts)
    holders = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in counts:
            m = 100 - 90 + 90 * n * n_docs // total
            wanted = set(TERM.findall((text or "").translate(LOWER))) & c.keys()
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted)
            if score > 0:
                scores.append((-score, i is None, i))
        best = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:10]
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_ranks_of_all_documents(spark, folder):
    docs, items = ([tuple(r)[:2] for r in rows_of(spark, folder, t)] for t in ("documents", "benchmark"))
    got = queries.ranked_documents(spark, os.path.join(data_root(), folder)).collect()
    assert Counter(map(tuple, got)) == Counter(ranked(docs, items))


@pytest.mark.parametrize(("impacts", "terms", "width"), [(1 << 22, 500_000, 128), (30, 5, 1)])
def test_ranks_with_ties_and_odd_rows(spark, monkeypatch, impacts, terms, width):
    for name, value in (("IMPACTS", impacts), ("TERMS", terms), ("WIDTH", width)):
        monkeypatch.setattr(f"farebox.llm.lexical.{name}", value)
    docs = [(i, f"word{i % 7} shared Word{i % 3} é{i % 5}") for i in range(60)]
    docs += [(70 - i, "copy of a text") for i in range(15)] + [(None, "copy of a text"), (90, None), (91, ""), (92, "- -"), (7, "rare " * 3000)]
    items = [(1, "COPY text"), (1, "shared É1 word2"), (None, "rare word0"), (4, None), (5, ""), (6, "nowhere")]
    got = rank_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"),
    )
    assert Counter(map(tuple, got.collect())) == Counter(ranked(docs, items))


def test_empty_tables_have_no_ranks(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(docs.limit(0), items).collect() == rank_documents(docs, items.limit(0)).collect() == []


def test_search_leaves_most_ranges_closed():
    rng = np.random.default_rng(1)
    impacts = np.ones(4096, dtype=np.int64)
    impacts[rng.choice(4096, 5, replace=False)] = 1000
    tree = ImpactTree(np.zeros(4096, dtype=np.int64), np.arange(4096), impacts)
    looked, quarter = [], tree.quarter
    tree.quarter = lambda cells, which: (looked.append(len(cells)), quarter(cells, which))[1]
    top = tree.best(np.array([0]), np.array([1]), np.arange(4096), 5, np.empty((0, 2), dtype=np.int64))
    assert set(top[:, 1]) == set(np.flatnonzero(impacts == 1000)) and sum(looked) < 2 * 4096 / 3
