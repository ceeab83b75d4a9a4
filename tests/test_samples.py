"""Samples: the content-hash sample equals a brute-force MD5 filter and ignores partitioning."""

from __future__ import annotations

import hashlib

from farebox.operators.sampling import hash_sample
from farebox.plans import curate


def brute_force_key(r) -> str:
    parts = [r.pickup_datetime.strftime("%Y-%m-%d %H:%M:%S"), str(r.PULocationID), repr(r.trip_miles),
             str(r.trip_time), repr(r.tips), repr(r.driver_pay)]
    return "42:" + "|".join(parts)


def test_hash_sample_matches_python_md5(spark, sf_small):
    clean = curate.clean_trips(spark, sf_small)
    keep = [r for r in clean.collect()
            if int(hashlib.md5(brute_force_key(r).encode()).hexdigest()[:8], 16) < 0.05 * 2**32]
    got = curate.hash_sample_trips(spark, sf_small).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, keep), key=repr)


def test_hash_sample_ignores_partitioning(spark, sf_small):
    clean = curate.clean_trips(spark, sf_small)
    a = hash_sample(clean, 0.2, 7).collect()
    b = hash_sample(clean.repartition(5), 0.2, 7).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_seeded_sample_size(spark, sf_mid):
    n = curate.clean_trips(spark, sf_mid).count()
    k = curate.sample_trips(spark, sf_mid).count()
    sd = (n * 0.05 * 0.95) ** 0.5
    assert abs(k - 0.05 * n) <= 4 * sd


def test_preview_rows_are_clean_rows(spark, sf_small):
    rows = curate.preview_rows(spark, sf_small)
    assert rows.count() == 5
    assert rows.exceptAll(curate.clean_trips(spark, sf_small)).count() == 0


def test_decimal_text_is_plain(spark):
    from pyspark.sql import functions as F

    from farebox.functions.hashing import decimal_text

    values = [3.2, 12.0, 0.1 + 0.2, 1e7, 12345678.9, 1.5e-4, 0.0, -2.5, 1e30]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(decimal_text(F.col("x"))).collect()]
    assert got[:8] == ["3.2", "12.0", "0.30000000000000004", "10000000.0", "12345678.9", "0.00015", "0.0", "-2.5"]
    assert got[8] is not None
