"""Approximate quartiles stay within their rank error; approximate trims track the exact ones."""

from __future__ import annotations

import math

from farebox import presets
from farebox.operators.quantiles import approx_quantiles
from farebox.plans import analyse, curate


def test_approx_quartiles_within_one_percent_rank(spark, sf_mid):
    df = curate.clean_trips(spark, sf_mid)
    for c in ["trip_miles", "trip_time", "earnings_per_hour"]:
        values = sorted(r[0] for r in df.select(c).where(f"{c} IS NOT NULL").collect())
        n = len(values)
        q = approx_quantiles(df, c, (0.25, 0.75), presets.QUANTILE_SKETCH_K)
        for p, v in zip((0.25, 0.75), q.values):
            exact_rank = max(1, math.ceil(p * n))
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_approx_sequential_close_to_exact(spark, sf_mid):
    approx = curate.iqr_trim_sequential(spark, sf_mid).count()
    exact = curate.iqr_trim_sequential_exact(spark, sf_mid).count()
    assert abs(approx - exact) <= 0.01 * exact


def test_trim_output_is_sub_bag_of_clean(spark, sf_small):
    clean = curate.clean_trips(spark, sf_small)
    trimmed = curate.iqr_trim_sequential_exact(spark, sf_small)
    assert trimmed.exceptAll(clean).count() == 0


def test_best_paying_zones_against_brute_force(spark, sf_mid):
    rows = curate.iqr_trim_sequential_exact(spark, sf_mid).select("PULocationID", "earnings_per_hour").collect()
    sums: dict[int, list[float]] = {}
    for z, e in rows:
        sums.setdefault(z, []).append(e)
    means = sorted(((-sum(v) / len(v), z) for z, v in sums.items()))[:3]
    got = analyse.best_paying_zones(spark, sf_mid).orderBy("rank").collect()
    assert [r["rank"] for r in got] == [1, 2, 3]
    for r, (neg, z) in zip(got, means):
        assert abs(r["avg_earnings_per_hour"] - (-neg)) <= 0.01 * (-neg)


def test_iqr_trim_column_bounds(spark, sf_small):
    out = curate.iqr_trim_column(spark, sf_small)
    clean = curate.clean_trips(spark, sf_small)
    assert 0 < out.count() < clean.count()
    assert out.where("trip_miles < 0").count() == 0


def test_exact_paths_match_duckdb(spark, sf_mid):
    from farebox.operators.quantiles import exact_quantiles
    from farebox.plans.reference_sql import CLEAN_TRIPS
    from tests.compare import duck

    con = duck(sf_mid)
    df = curate.clean_trips(spark, sf_mid).persist()
    n = df.count()
    for c in presets.TRIM_COLUMNS:
        want = con.execute(
            f"SELECT quantile_disc({c}, 0.25), quantile_disc({c}, 0.75) FROM ({CLEAN_TRIPS})"
        ).fetchall()[0]
        assert exact_quantiles(df, c).values == tuple(want)
    df.unpersist()
