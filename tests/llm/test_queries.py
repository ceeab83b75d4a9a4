"""The corpus queries on whole tables, odd rows included, against plain Python that follows what each promises."""

from __future__ import annotations

import hashlib
import html
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from farebox.llm import queries
from tests.conftest import data_root

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return os.path.join(data_root(), request.param)


def table(spark, folder: str, name: str) -> list:
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def article_blocks(page: str | None) -> str:
    """The headings and paragraphs of a page's article, whose markup is only inline."""
    article = re.search(r"<article>(.*?)</article>", page or "", re.DOTALL)
    blocks = re.split(r"</?(?:h1|p)>", article[1] if article else "")
    texts = [" ".join(html.unescape(re.sub(r"<!--.*?-->|<[^>]*>", lambda m: " " if m[0] == "<br>" else "", b)).split()) for b in blocks]
    return "\n\n".join(filter(None, texts))


def test_page_texts(spark, folder):
    want = Counter((r["page_id"], r["url"], article_blocks(r["html"])) for r in table(spark, folder, "pages"))
    got = queries.page_texts(spark, folder).collect()
    assert Counter((r["page_id"], r["url"], r["text"]) for r in got) == want
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_document_shards(spark, folder):
    raws = [(r["doc_id"], (r["text"] or "").encode()) for r in table(spark, folder, "documents")]
    got = queries.document_shards(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in raws)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(raws) // 16, -(-len(raws) // 16)}


def test_document_mix(spark, folder):
    docs = table(spark, folder, "documents")
    size = lambda r: len(SPACED.findall(r["text"] or ""))
    sizes = Counter()
    for r in docs:
        sizes[r["source"]] += size(r)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if full else weight[s] * share for s in full or free}
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    got = queries.document_mix(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((r["doc_id"], size(r)) for r in docs)
    taken, largest = Counter(), Counter()
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"] and r["source_size"] in sizes.values()
        taken[r["target"]] += r["taken"]
        largest[r["target"]] = max(largest[r["target"]], r["size"])
    for t, n in taken.items():
        same = sum(pytest.approx(t) == x for x in target.values())
        assert same and abs(n - same * t) <= same * largest[t]
    assert Counter(map(tuple, got)) == Counter(map(tuple, queries.document_mix(spark, folder).collect()))


def bits_of(text: str | None) -> int:
    words = SPACED.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=np.uint64)
    return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))


def test_document_copies(spark, folder):
    prints = [(r["doc_id"], bits_of(r["text"])) for r in table(spark, folder, "documents")]
    lowest: dict[int, int] = {}
    for i, p in prints:
        lowest[p] = min(i, lowest.get(p, i))
    links = {p: [q for q in lowest if (p ^ q).bit_count() <= 3] for p in lowest}
    while (after := {p: min(lowest[q] for q in near) for p, near in links.items()}) != lowest:
        lowest = after
    got = queries.document_copies(spark, folder).collect()
    assert Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in got) == Counter((i, f"{p:016x}", lowest[p]) for i, p in prints)


def test_nearest_vectors(spark, folder):
    rows = [(r["vec_id"], r["embedding"]) for r in table(spark, folder, "embeddings")]
    rows = [(i, v) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()]
    ids, vectors = [i for i, _ in rows], np.floor(1024 * np.array([v for _, v in rows], dtype=float)).astype(np.int64)
    want = Counter()
    for at, query in enumerate(ids):
        if query % 100 == 0:
            best = sorted((-s, i) for k, (i, s) in enumerate(zip(ids, (vectors @ vectors[at]).tolist(), strict=True)) if k != at)[:10]
            want.update((query, rank, i, -s) for rank, (s, i) in enumerate(best, 1))
    got = queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert Counter(map(tuple, got)) == want


def test_document_repeats(spark, folder):
    length = 400
    raws = [(r["doc_id"], (r["text"] or "").encode()) for r in table(spark, folder, "documents")]
    starts = [[hash(t[i : i + length]) for i in range(len(t) - length + 1)] for _, t in raws]
    seen = Counter(h for row in starts for h in row)
    want = Counter()
    for (i, t), row in zip(raws, starts, strict=True):
        change = np.zeros(len(t) + 1, dtype=int)
        for at, h in enumerate(row):
            if seen[h] > 1:
                change[at] += 1
                change[at + length] -= 1
        gone = change.cumsum()[:-1] > 0
        left = np.frombuffer(t, dtype=np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[i, len(t), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()] += 1
    assert sum(n for key, n in want.items() if key[2]) > 0 or folder.endswith("sf0.001")
    assert Counter(map(tuple, queries.document_repeats(spark, folder).collect())) == want


def test_document_languages(spark, folder):
    docs = table(spark, folder, "documents")
    got = queries.document_languages(spark, folder).collect()
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    assert Counter((r["doc_id"], r["held_out"]) for r in got) == Counter((r["doc_id"], held_out(r["doc_id"])) for r in docs)
    silent = {r["doc_id"] for r in docs if not re.search(r"[^\W\d_]", r["text"] or "")}
    assert {r["doc_id"] for r in got if r["lang_pred"] == "und"} == silent
    lang = {r["doc_id"]: r["lang"] for r in docs if r["lang"] and r["doc_id"] not in silent}
    judged = [r["lang_pred"] == lang[r["doc_id"]] for r in got if r["held_out"] and r["doc_id"] in lang]
    assert sum(judged) >= 0.95 * len(judged) and all(0 <= r["score"] <= 1 for r in got)


def test_page_verdicts(spark, folder):
    want = Counter()
    for r in table(spark, folder, "pages"):
        _, found, rest = (r["url"] or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0] if found else ""
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host, fits = host.translate(LOWER), []
        for rule, _ in queries.URL_RULES:
            name, _, start = rule.partition("/")
            if (host == name or host.endswith(f".{name}")) and path.startswith(f"/{start}"):
                fits.append(rule)
        want[r["page_id"], host, path, max(fits, key=len, default=None)] += 1
    got = queries.page_verdicts(spark, folder).collect()
    assert Counter((r["page_id"], r["host"], r["path"], r["rule"]) for r in got) == want
    assert all(r["verdict"] == dict(queries.URL_RULES).get(r["rule"], r["verdict"]) and r["verdict"] in ("allow", "block") for r in got)


def plain_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, kind's place, end) of the secrets that no decoding is needed for."""
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.finditer(rf"""(?:{names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
    found = [(m.start(), 0, m.end()) for m in assign if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_document_secrets(spark, folder):
    kinds, want, base = ("assign", "access", "hex"), Counter(), defaultdict(list)
    for r in table(spark, folder, "documents"):
        found = plain_secrets(r["text"] or "")
        written = [f"{kinds[k]}:{a}:{b}" for a, k, b in found]
        want[r["doc_id"], *(sum(k == x for _, k, _ in found) for x in range(3)), sha(",".join(written))] += 1
        base[r["doc_id"]].append(set(written))
    got = queries.document_secrets(spark, folder).collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    assert all(any(own <= set(r["spans"].split(",")) for own in base[r["doc_id"]]) for r in got)


def test_document_overlaps(spark, folder):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for r in table(spark, folder, "benchmark"):
        words = split(r["text"])
        for at in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[at : at + 13])].add(str(r["item_id"]))
    want = Counter()
    for r in table(spark, folder, "documents"):
        words, hit, items = split(r["text"]), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[at : at + n])):
                    hit.update(range(at, at + n))
                    items |= ids
        want[r["doc_id"], len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words)] += 1
    assert Counter(map(tuple, queries.document_overlaps(spark, folder).collect())) == want
