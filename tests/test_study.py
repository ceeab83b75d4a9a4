"""The stored feature table and the study built on it agree with the jobs that start from raw trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.plans import analyse, curate, features, maps, model, study


def test_feature_table_keeps_rows_slots_and_months(spark, sf_small, tmp_path):
    path = str(tmp_path / "table")
    features.curated_feature_table(spark, sf_small, path)
    table = features.curated_feature_table(spark, sf_small, path)  # a rerun replaces the first
    assert table.columns == features.COLUMNS
    plain = [c for c in features.COLUMNS if c in curate.ENRICHED_COLUMNS]
    rows = lambda df: sorted(map(repr, df.select(*plain).collect()))
    assert rows(table) == rows(curate.enrich_trips(spark, sf_small))

    stored = features.read_features(spark, path)
    for column, vector in features.VECTORS.items():
        names = stored.schema[vector].metadata["categories"]
        at = {v: i for i, v in enumerate(names)}
        if column == "preciptype":
            continue
        for r in table.select(column, vector).distinct().collect():
            want = [0.0] * (len(names) - 1)
            if at[str(r[0])] < len(want):
                want[at[str(r[0])]] = 1.0
            assert r[1] == want
    missing = table.where(F.col("preciptype_vec").isNull() != F.col("feelslike_standardised").isNull()).where("feelslike IS NOT NULL")
    assert missing.isEmpty()


def test_stored_frame_equals_the_frame_from_raw_trips(spark, sf_small, tmp_path):
    kept = features.store_features(spark, sf_small, str(tmp_path / "table"))
    assert kept.count() == curate.curated_trips(spark, sf_small).count()
    frame, spec = features.stored_frame(features.read_features(spark, str(tmp_path / "table")))
    direct, direct_spec = model.model_frame(spark, sf_small)
    assert spec == direct_spec
    rows = lambda df: sorted((r["earnings"], r["month"], *(round(x, 9) for x in r["features"].toArray())) for r in df.collect())
    assert rows(frame) == rows(direct)


def test_study_headlines(spark, sf_small, tmp_path):
    first = {tuple(r)[:2]: r["value"] for r in study.earnings_study(spark, sf_small, str(tmp_path / "study")).collect()}
    again = {tuple(r)[:2]: r["value"] for r in study.earnings_study(spark, sf_small, str(tmp_path / "study")).collect()}
    assert again == pytest.approx(first, rel=1e-6)
    assert first["kept", "trips"] == curate.stage_retention(spark, sf_small).orderBy(F.desc("stage_no")).first()["share"]
    scores = {r["model"]: r for r in model.train_and_score(spark, sf_small, str(tmp_path / "direct")).collect()}
    assert first["rmse", "lasso"] == pytest.approx(scores["lasso"]["rmse"], rel=1e-6)
    medians = {r["service"]: r["median"] for r in analyse.service_boxplot(spark, sf_small).collect()}
    doubled = curate.enrich_trips(spark, sf_small).count() != curate.curated_trips(spark, sf_small).count()
    if not doubled:
        assert {k[1]: v for k, v in first.items() if k[0] == "service_median"} == pytest.approx(medians)
        top = {str(r["PULocationID"]): r["value"] for r in maps.top_earning_zones(spark, sf_small).collect()}
        assert {k[1]: v for k, v in first.items() if k[0] == "top_zone"} == pytest.approx(top)


def test_vectors_of_null_and_of_a_single_category(spark):
    df = spark.createDataFrame([("rain",), ("snow",), (None,)], "kind string")
    two = features.with_vector(df, "kind", ["rain", "snow"], "v").select("kind", features.as_list("v")).collect()
    assert {tuple(r)[0]: r[1] for r in two} == {"rain": [1.0], "snow": [0.0], None: None}
    one = features.with_vector(df.where("kind = 'rain'"), "kind", ["rain"], "v").select(features.as_list("v")).first()[0]
    assert one == []
