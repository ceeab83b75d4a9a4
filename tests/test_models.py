"""Regression fits against NumPy least squares and the lasso's closed form on one feature."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from farebox.operators import models as m
from farebox.plans import model


def test_linear_fit_matches_numpy(spark, sf_small):
    frame, spec = model.model_frame(spark, sf_small)
    split = model.split_frame(frame)
    train = split.where("split = 'train'")
    rows = train.collect()
    x = np.array([r["features"].toArray() for r in rows])
    y = np.array([r["earnings"] for r in rows])
    design = np.hstack([np.ones((len(y), 1)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    fitted = design @ coef
    rmse_np = float(np.sqrt(np.mean((y - fitted) ** 2)))
    fit = m.fit_regression(train, "earnings")
    got = m.metrics(m.predict(fit, train, "earnings"), "earnings")
    assert got["rmse"] == pytest.approx(rmse_np, rel=1e-6)
    assert len(spec.slot_names()) == x.shape[1]


def test_lasso_one_feature_closed_form(spark):
    rng = np.random.default_rng(3)
    xs = rng.normal(size=300)
    ys = 2.0 * xs + rng.normal(size=300) + 5
    df = spark.createDataFrame([(Vectors.dense([float(a)]), float(b)) for a, b in zip(xs, ys)], ["features", "y"])
    fit = m.fit_regression(df, "y", reg_param=0.5, elastic_net=1.0)
    cov = float(np.mean((xs - xs.mean()) * (ys - ys.mean())))
    var, sd = float(xs.var()), float(xs.std())
    want = np.sign(cov) * max(abs(cov) - 0.5 * sd, 0) / var
    assert fit.coefficients[0] == pytest.approx(want, rel=1e-4)


def test_split_is_disjoint_and_complete(spark, sf_small):
    out = model.temporal_split(spark, sf_small)
    months = {r["month"]: r["split"] for r in out.select("month", "split").distinct().collect()}
    assert all((s == "train") == (5 <= mth <= 10) for mth, s in months.items())
    assert all(5 <= mth <= 11 for mth in months)


def test_empty_split_fails_clearly():
    with pytest.raises(ValueError, match="empty split"):
        m.require_rows({"train": 10, "test": 0})


def test_train_and_score_reports_both_models(spark, sf_small):
    out = {r["model"]: r for r in model.train_and_score(spark, sf_small).collect()}
    assert set(out) == {"linear", "lasso"}
    assert out["linear"]["rmse"] > 0 and out["linear"]["test_rows"] > 0


def test_write_predictions_round_trip(spark, sf_small):
    out = model.write_predictions(spark, sf_small)
    counts = {r["output"]: r["n"] for r in out.groupBy("output").count().withColumnRenamed("count", "n").collect()}
    assert counts["linear"] == counts["lasso"] == counts["labels"] > 0
    assert out.where("output = 'labels' AND prediction IS NOT NULL").count() == 0


def test_lasso_objective_by_hand(spark):
    rng = np.random.default_rng(4)
    xs = rng.normal(size=200)
    ys = 1.5 * xs + rng.normal(size=200)
    df = spark.createDataFrame([(Vectors.dense([float(a)]), float(b)) for a, b in zip(xs, ys)], ["features", "y"])
    fit = m.fit_regression(df, "y", reg_param=0.3, elastic_net=1.0)
    stats = m.metrics(fit.transform(df), "y", features="features")
    w, b = fit.coefficients[0], fit.intercept
    want = np.sum((ys - b - w * xs) ** 2) / (2 * len(ys)) + 0.3 * xs.std() * abs(w)
    assert m.penalised_objective(fit, stats, 0.3, 1.0) == pytest.approx(want, rel=1e-9)


def test_model_by_service_recombines_to_overall(spark, sf_small):
    by = model.model_by_service(spark, sf_small).collect()
    overall = {r["model"]: r for r in model.evaluate_predictions(spark, sf_small).collect()}
    for name in ("linear", "lasso"):
        parts = [r for r in by if r["model"] == name]
        assert {r["service"] for r in parts} <= {"Uber", "Lyft"}
        n = sum(r["rows"] for r in parts)
        assert n == overall[name]["rows"]
        sse = sum(r["rmse"] ** 2 * r["rows"] for r in parts)
        assert (sse / n) ** 0.5 == pytest.approx(overall[name]["rmse"], rel=1e-9)


def test_holdout_predictions_match_least_squares(spark, sf_mid):
    import numpy as np

    frame, spec = model.model_frame(spark, sf_mid)
    frame = model.split_frame(frame).persist()
    held = m.as_array(m.hold_unseen(frame, frame.where("split = 'train'"), spec), "held_features").select("split", "earnings", "held_features").toPandas()
    x = np.column_stack([np.array(held["held_features"].tolist()), np.ones(len(held))])
    train = (held["split"] == "train").to_numpy()
    w = np.linalg.lstsq(x[train], held["earnings"][train].to_numpy(), rcond=None)[0]
    want = np.sort(x[~train] @ w)
    got = np.sort([r["prediction"] for r in model.predict_earnings(spark, sf_mid).collect()])
    frame.unpersist()
    assert np.allclose(got, want, rtol=1e-9) and got.min() > 0


def test_a_column_with_one_category_has_no_slot(spark):
    df = spark.createDataFrame([("a", 1.5), ("a", 2.5)], "c string, x double")
    out = m.assemble(df, m.FeatureSpec((("c", ("a",)), ("x", None))), ["x"])
    assert sorted(r["features"].toArray().tolist() for r in out.collect()) == [[1.5], [2.5]]


def test_predictions_replace_the_last_ones(spark, sf_small, tmp_path):
    counts = {model.write_predictions(spark, sf_small, str(tmp_path / "out")).count() for _ in range(2)}
    assert len(counts) == 1 and len(list((tmp_path / "out").iterdir())) == 3


def test_named_coefficients_match_numpy(spark):
    rng = np.random.default_rng(6)
    rows = [(float(x), "abc"[i % 3], float(y), 5 + i % 6) for i, (x, y) in enumerate(rng.normal(size=(300, 2)))]
    df = spark.createDataFrame(rows, "x double, c string, earnings double, month int")
    spec = m.FeatureSpec((("x", None), ("c", ("b", "a", "c"))))
    run = model.fit_and_score(m.assemble(df, spec, ["earnings", "month"]), spec, ("linear",), score=False)
    design = np.array([[1.0, x, c == "b", c == "a"] for x, c, _, _ in rows])
    want = np.linalg.lstsq(design, np.array([r[2] for r in rows]), rcond=None)[0]
    fitted = run.models["linear"]
    assert spec.slot_names() == ["x", "c=b", "c=a"]
    assert np.allclose([fitted.intercept, *fitted.coefficients.toArray()], want, atol=1e-9)


def test_groups_are_summarised_in_one_pass(spark):
    rows = [(g, Vectors.dense([float(i % 2), float(i % 3 == 0), float(g == "a")])) for g in "ab" for i in range(6 if g == "a" else 1)]
    df = spark.createDataFrame(rows, ["g", "features"])
    spec = m.FeatureSpec((("x", None), ("kind", ("p", "q", "r"))))
    found = {r["g"]: m.slots_told_by(r["s"], spec) for r in df.groupBy("g").agg(m.slot_summary().alias("s")).collect()}
    assert found == {g: m.telling_slots(df.where(df.g == g), spec) for g in "ab"} == {"a": [0, 1], "b": [0]}
