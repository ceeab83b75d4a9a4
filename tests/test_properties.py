"""Property tests on small random inputs (few examples each: every example runs Spark jobs)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.operators.encode import index_column, one_hot, vocabulary
from farebox.operators.outliers import iqr_trim
from farebox.operators.quantiles import exact_quantiles
from farebox.operators.standardise import zscore

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(lambda v: v / 4)), min_size=1, max_size=200)


def frame(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "x double").repartition(3)


@SETTINGS
@given(xs=values)
def test_exact_quantiles_follow_the_definition(spark, xs):
    present = sorted(x for x in xs if x is not None)
    want = tuple(present[max(1, math.ceil(p * len(present))) - 1] for p in (0.25, 0.75)) if present else (None, None)
    df = frame(spark, xs)
    assert exact_quantiles(df, "x").values == want


@SETTINGS
@given(xs=values)
def test_trim_keeps_a_sub_bag_inside_its_bounds(spark, xs):
    out, b = iqr_trim(frame(spark, xs), "x", exact=True)
    kept = sorted(r[0] for r in out.collect())
    if b.lower is None:
        assert kept == []
        return
    assert all(b.lower <= v <= b.upper for v in kept)
    assert kept == sorted(x for x in xs if x is not None and b.lower <= x <= b.upper)


@SETTINGS
@given(xs=st.lists(st.integers(-1000, 1000).map(float), min_size=3, max_size=100).filter(lambda v: len(set(v)) > 1))
def test_zscores_have_zero_mean_and_unit_deviation(spark, xs):
    out, _ = zscore(frame(spark, xs), "x")
    z = [r[1] for r in out.collect()]
    mean = sum(z) / len(z)
    sd = math.sqrt(sum((v - mean) ** 2 for v in z) / (len(z) - 1))
    assert abs(mean) < 1e-9 and abs(sd - 1) < 1e-9


@SETTINGS
@given(cats=st.lists(st.integers(0, 6), min_size=1, max_size=80))
def test_one_hot_rows_sum_to_zero_or_one(spark, cats):
    df = spark.createDataFrame([(c,) for c in cats], "c int")
    vocab = vocabulary(df, ["c"])
    k = len(set(cats))
    rows = index_column(df, vocab, "c", "i").select("i", one_hot(F.col("i"), k).alias("v")).collect()
    for r in rows:
        assert len(r.v) == k - 1 and sum(r.v) in (0.0, 1.0)
        assert (sum(r.v) == 0.0) == (r.i == k - 1)


@SETTINGS
@given(xs=st.lists(st.integers(-20, 20).map(lambda v: v / 2), min_size=1, max_size=300), data=st.data())
def test_rank_refinement_finds_every_rank(spark, xs, data):
    from farebox.operators.quantiles import value_at_rank

    r = data.draw(st.integers(1, len(xs)))
    df = frame(spark, xs + [None])
    assert value_at_rank(df, "x", r, k=64, max_values=2) == sorted(xs)[r - 1]
