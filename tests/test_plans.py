"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from farebox.plans import analyse, curate, maps


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_clean_trips_prunes_columns_and_pushes_filters(spark, sf_small):
    p = plan(curate.clean_trips(spark, sf_small))
    assert "PushedFilters: [" in p
    for pushed in ("In(hvfhs_license_num", "GreaterThanOrEqual(pickup_datetime", "LessThan(pickup_datetime",
                   "GreaterThanOrEqual(PULocationID,", "GreaterThan(trip_miles,0.15)", "GreaterThan(driver_pay,3.0)"):
        assert pushed in p
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.count(":") == 7 and "dispatching_base_num" not in schema


def test_trim_bounds_reach_the_scan(spark, sf_small):
    p = plan(curate.iqr_trim_sequential(spark, sf_small))
    assert "LessThanOrEqual(trip_miles," in p and "LessThanOrEqual(trip_time," in p


def test_weather_and_holiday_joins_broadcast(spark, sf_small):
    assert "BroadcastHashJoin" in plan(curate.join_weather_hourly(spark, sf_small))
    assert "BroadcastHashJoin" in plan(curate.flag_public_holidays(spark, sf_small))


def test_zone_summaries_aggregate_partially(spark, sf_small):
    p = plan(analyse.zone_earnings(spark, sf_small))
    assert "partial_avg" in p and "partial_count" in p


def test_no_python_evaluation(spark, sf_small):
    for df in (
        curate.clean_trips(spark, sf_small),
        curate.hash_sample_trips(spark, sf_small),
        analyse.zone_earnings(spark, sf_small),
        maps.reproject_zone_shapes(spark, sf_small),
        maps.zone_centroids(spark, sf_small),
    ):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_no_unpartitioned_window_over_trips(spark, sf_small):
    p = plan(curate.category_index(spark, sf_small))
    assert "SinglePartition" not in p or "Window" not in p.split("SinglePartition")[0]


def test_broadcast_only_within_the_bounds(spark):
    from farebox.operators.joins import bounded_broadcast

    facts = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.range(5).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(facts.join(bounded_broadcast(dim, 10), "k"))
        assert "BroadcastHashJoin" not in plan(facts.join(bounded_broadcast(dim, 1), "k"))
        wide = dim.selectExpr("k", "repeat('x', 1000) AS text")
        assert "BroadcastHashJoin" in plan(facts.join(bounded_broadcast(wide, 10, 6000), "k"))
        assert "BroadcastHashJoin" not in plan(facts.join(bounded_broadcast(wide, 10, 4000), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
