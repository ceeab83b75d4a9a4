"""Curated folders: reruns replace months; streams equal the batch cleaning and survive restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from farebox.plans import curate, live, store
from farebox.sources.curated import read_declared, write_months
from farebox.streaming.trips import append_clean


def test_write_months_rerun_keeps_one_copy(spark, sf_small):
    clean = curate.clean_trips(spark, sf_small)
    out = store.write_curated_months(spark, sf_small)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, clean.collect()), key=repr)


def test_unlisted_month_is_left_alone(spark, sf_small):
    path = tempfile.mkdtemp(prefix="curated-")
    clean = curate.clean_trips(spark, sf_small)
    write_months(clean, path, [5, 6])
    write_months(clean, path, [6])
    got = {r["month"]: r["n"] for r in read_declared(spark, path).groupBy("month").agg(F.count("*").alias("n")).collect()}
    want = {r["month"]: r["n"] for r in clean.where("month IN (5, 6)").groupBy("month").agg(F.count("*").alias("n")).collect()}
    assert got == want


def test_missing_column_reads_as_null(spark, sf_small):
    path = tempfile.mkdtemp(prefix="curated-")
    clean = curate.clean_trips(spark, sf_small)
    write_months(clean, path, [5])
    write_months(clean.drop("earnings_per_hour"), path, [6])
    stored = read_declared(spark, path)
    assert stored.where("month = 6 AND earnings_per_hour IS NOT NULL").count() == 0
    assert stored.count() == clean.where("month IN (5, 6)").count()


def test_stream_equals_batch(spark, sf_small):
    got = live.stream_clean_trips(spark, sf_small)
    want = curate.clean_trips(spark, sf_small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_restart_neither_loses_nor_repeats(spark, sf_small):
    base = tempfile.mkdtemp(prefix="stream-")
    raw = spark.read.parquet(f"{sf_small}/hvfhv_trips.parquet")
    halves = raw.randomSplit([0.5, 0.5], seed=11)
    halves[0].write.mode("append").parquet(f"{base}/source")
    append_clean(spark, f"{base}/source", f"{base}/table", f"{base}/ckpt")
    append_clean(spark, f"{base}/source", f"{base}/table", f"{base}/ckpt")
    halves[1].write.mode("append").parquet(f"{base}/source")
    append_clean(spark, f"{base}/source", f"{base}/table", f"{base}/ckpt")
    got = spark.read.parquet(f"{base}/table")
    assert got.count() == curate.clean_trips(spark, sf_small).count()


def test_streaming_totals_equal_batch_counts(spark, sf_small):
    demand = live.stream_zone_hour_demand(spark, sf_small).agg(F.sum("trips")).first()[0]
    assert demand == curate.clean_trips(spark, sf_small).count()


def test_curate_trips_round_trip(spark, sf_small):
    stored = store.curate_trips(spark, sf_small)
    want = curate.enrich_trips(spark, sf_small)
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0


def test_earnings_report_writes_every_summary(spark, sf_small):
    from farebox.plans import analyse, report

    got = {r.summary: r.rows for r in report.earnings_report(spark, sf_small).collect()}
    assert got["zone_earnings"] == analyse.zone_earnings(spark, sf_small).count()
    assert got["hourly_pivot"] == analyse.hourly_pivot(spark, sf_small).count()
    assert got["service_boxplot"] == 2 and set(got) == {
        "zone_earnings", "zone_demand", "hourly_profile", "hourly_pivot", "service_boxplot", "zone_classes",
        "zone_earnings_map", "zone_demand_map", "top_earning_zones",
    }


def test_read_declared_keeps_stored_metadata(spark):
    from pyspark.sql import types as T

    path = tempfile.mkdtemp(prefix="meta-") + "/t"
    df = spark.createDataFrame([(1, 2.5)], "k int, v double")
    df = df.withMetadata("v", {"unit": "dollars"})
    df.write.parquet(path)
    declared = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.DoubleType()),
                             T.StructField("absent", T.StringType())])
    back = read_declared(spark, path, declared)
    assert back.schema["v"].metadata == {"unit": "dollars"}
    assert back.schema["k"].dataType == T.LongType()
    assert back.first().asDict() == {"k": 1, "v": 2.5, "absent": None}


def test_compacted_totals_equal_plain_totals(spark, sf_small):
    from farebox.streaming.trips import partial_sums, totals

    base = tempfile.mkdtemp(prefix="stream-compact-")
    raw = spark.read.parquet(f"{sf_small}/hvfhv_trips.parquet")
    for part in raw.randomSplit([0.25, 0.25, 0.25, 0.25], seed=3):
        part.coalesce(1).write.mode("append").parquet(f"{base}/source")
    keys = ["PULocationID", "pickup_hour"]
    partial_sums(spark, f"{base}/source", f"{base}/partials", f"{base}/ckpt", keys, max_files=1,
                 compact_every=2, compacted=f"{base}/compacted")
    plain = totals(spark, f"{base}/partials", keys)
    folded = totals(spark, f"{base}/partials", keys, compacted=f"{base}/compacted")
    assert spark.read.parquet(f"{base}/compacted").select("upto").distinct().count() >= 1
    a = {(r[0], r[1]): (r.trips, r.avg_earnings_per_hour) for r in plain.collect()}
    b = {(r[0], r[1]): (r.trips, r.avg_earnings_per_hour) for r in folded.collect()}
    assert a.keys() == b.keys()
    for k, (trips, avg) in a.items():
        assert b[k][0] == trips and abs(b[k][1] - avg) <= 1e-12 * max(1.0, abs(avg))
    assert sum(t for t, _ in b.values()) == curate.clean_trips(spark, sf_small).count()


def test_rerun_empties_a_listed_month_without_rows(spark, tmp_path):
    rows = spark.createDataFrame([(5, 1), (6, 2), (7, 3)], "month int, x int")
    path = str(tmp_path / "months")
    write_months(rows, path, [5, 6, 7], order_col=None)
    write_months(rows.where("month = 5"), path, [5, 6], order_col=None)
    assert sorted(map(tuple, spark.read.parquet(path).select("month", "x").collect())) == [(5, 1), (7, 3)]
    write_months(rows.limit(0), path, [5], order_col=None)
    assert sorted(map(tuple, spark.read.parquet(path).select("month", "x").collect())) == [(7, 3)]
