"""The whole corpus pipeline on documents with odd rows and with columns that its stages use themselves."""

from __future__ import annotations

import time
from base64 import b64encode
from random import Random

import corpus_pipeline
from pyspark.sql import functions as F

from farebox.llm.overlap import benchmark_overlap
from farebox.llm.secret_scan import find_secrets

CLASHING = ["target", "copies", "source_size", "key", "m", "size", "_size", "n_words"]


def test_own_columns_come_through_all_stages(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs.select("*", *(F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in CLASHING)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{odd_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, *CLASHING, "shard", "slot"]
    rows = out.collect()
    assert len(rows) > 500
    assert all(r[c] == (None if r["doc_id"] is None else f"{c}{r['doc_id']}") for r in rows for c in CLASHING)


def test_overlap_replaces_its_own_columns(spark):
    docs = spark.createDataFrame([(1, "some words", "x", "y")], "doc_id int, text string, key string, m string")
    items = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    scanned, hits = benchmark_overlap(docs, items)
    assert scanned.join(hits, "key").select("doc_id", "m", "n_words", "n_hit").collect() == [(1, "y", 2, 2)]


def test_secrets_behind_paths_and_in_wide_characters():
    secret = "password=made-up-for-this-test"
    path = "https://x.example/d/"
    assert find_secrets(path + b64encode(secret.encode()).decode())[1] == [(len(path), len(path) + 40, "assign")]
    wide = b64encode(secret.encode("utf-16-le")).decode()
    assert find_secrets(f"run {wide}")[1] == [(4, 4 + len(wide), "assign")]


def test_long_texts_are_scanned_within_seconds():
    image = b64encode(Random(1).randbytes(3_750_000)).decode()
    start = time.perf_counter()
    assert find_secrets(f'a line\n<img src="data:image/png;base64,{image}">\nend') == ([], [])
    long = "some words and more " * 500_000
    assert find_secrets(f"{long} token%3Dabcdef123456")[1] == [(len(long) + 1, len(long) + 21, "assign")]
    assert time.perf_counter() - start < 60
