"""Modelling: the model frame, the temporal split, linear and lasso fits and holdout scores.

The frame is built from the enriched trips (exact trims). It is persisted while
the fits and scores read it, then released; every fit is one aggregation pass
over the training rows, and the metrics of each scored set are one pass more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import presets
from farebox.operators import models as m
from farebox.operators.encode import index_column, labels_by_column, labels_of, one_hot, vocabulary
from farebox.plans.curate import clean_trips, encoder_rows, enriched_trips, raw_trips, weather_rows
from farebox.session import shared_dir, spread_rows
from farebox.sources.predictions import read_outputs, write_outputs

LABEL = "earnings"


def feature_spec(spark: SparkSession, data_dir: str) -> m.FeatureSpec:
    """The study's feature layout with vocabularies fitted on the pre-plausibility trips and weather hours."""
    trip_vocab = vocabulary(encoder_rows(spark, data_dir), presets.TRIP_CATEGORIES)
    labels = {c: tuple(v) for c, v in labels_by_column(trip_vocab, presets.TRIP_CATEGORIES).items()}
    weather_vocab = vocabulary(weather_rows(spark, data_dir), ["preciptype"])
    labels["preciptype"] = tuple(labels_of(weather_vocab, "preciptype"))
    return feature_layout(labels)


def feature_layout(labels: Mapping[str, tuple[str, ...]]) -> m.FeatureSpec:
    """The order of the study's features, with the categories of each column in ``labels``."""
    return m.FeatureSpec(
        (
            ("hvfhs_license_num", labels["hvfhs_license_num"]),
            ("trip_miles_standardised", None),
            ("day_of_week", labels["day_of_week"]),
            ("hour_of_day", labels["hour_of_day"]),
            ("PULocationID", labels["PULocationID"]),
            ("feelslike_standardised", None),
            ("precip_standardised", None),
            ("preciptype", labels["preciptype"]),
            ("is_public_holiday", None),
        )
    )


def model_frame(spark: SparkSession, data_dir: str, exact: bool = True, handle_invalid: str = "skip",
                extra: tuple[str, ...] = (), kept: bool = False) -> tuple[DataFrame, m.FeatureSpec]:
    """(features vector, earnings, month, *extra) per enriched trip, and the feature layout.

    With ``kept``, for a frame that will be persisted, the size of its partitions is bounded.
    """
    spec = feature_spec(spark, data_dir)
    trips = enriched_trips(spark, data_dir, exact=exact)
    if kept:  # trips are spread before they become vectors, which take more space
        trips = spread_rows(trips, raw_trips(spark, data_dir).count())
    return m.assemble(trips, spec, [LABEL, "month", *extra], handle_invalid=handle_invalid), spec


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model frame with the feature vector as a list of doubles."""
    frame, _ = model_frame(spark, data_dir)
    return m.as_array(frame)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips' hour of day, its category index and its K - 1 slot indicator list."""
    vocab = vocabulary(encoder_rows(spark, data_dir), ["hour_of_day"]).persist()
    try:
        k = len(labels_of(vocab, "hour_of_day"))
        trips = clean_trips(spark, data_dir).select("hour_of_day")
        indexed = index_column(trips, vocab, "hour_of_day", "hour_index")
        return indexed.select("hour_of_day", "hour_index", one_hot(F.col("hour_index"), k).alias("hour_vec"))
    finally:
        vocab.unpersist(blocking=False)


def split_frame(frame: DataFrame) -> DataFrame:
    """The model frame with its train (months 5..10) or test (month 11) label; other months removed."""
    return m.temporal_split(frame, presets.TRAIN_MONTHS, presets.TEST_MONTH)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-frame rows of months 5..11 labelled 'train' (5..10) or 'test' (11)."""
    frame, _ = model_frame(spark, data_dir)
    out = split_frame(frame)
    counts = {r["split"]: r["rows"] for r in out.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).collect()}
    m.require_rows({"train": counts.get("train", 0), "test": counts.get("test", 0)})
    return m.as_array(out.select("split", "month", LABEL, "features"))


@dataclass
class ModelRun:
    """Fitted models, their training and holdout metrics, and the feature layout."""

    spec: m.FeatureSpec
    train_rows: int
    test_rows: int
    models: dict = field(default_factory=dict)
    slots: dict[str, Sequence[int]] = field(default_factory=dict)  # the features that each model's coefficients belong to
    train_metrics: dict = field(default_factory=dict)
    test_metrics: dict = field(default_factory=dict)
    objectives: dict = field(default_factory=dict)
    outputs: str | None = None
    group_metrics: dict = field(default_factory=dict)


def train_models(spark: SparkSession, data_dir: str, which: tuple[str, ...] = ("linear", "lasso"),
                 score: bool = True, save: str | None = None, exact: bool = True,
                 group: str | None = None, need_test: bool = True) -> ModelRun:
    """:func:`fit_and_score` on the model frame built from the raw tables."""
    frame, spec = model_frame(spark, data_dir, exact=exact, extra=(group,) if group else (), kept=True)
    return fit_and_score(frame, spec, which, score, save, group, need_test)


def fit_and_score(frame: DataFrame, spec: m.FeatureSpec, which: tuple[str, ...] = ("linear", "lasso"), score: bool = True,
                  save: str | None = None, group: str | None = None, need_test: bool = True) -> ModelRun:
    """Fit the requested models on months 5..10 and (optionally) score and save month 11, which must have rows if ``need_test``.

    Predictions replace what is in folder ``save``. With ``group`` the holdout metrics are also computed per value of that column.
    """
    frame = split_frame(frame).persist()
    try:
        counts = {r["split"]: r["rows"] for r in frame.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).collect()}
        run = ModelRun(spec, counts.get("train", 0), counts.get("test", 0))
        m.require_rows({"train": run.train_rows, "test": run.test_rows} if score and need_test else {"train": run.train_rows})
        slots = m.telling_slots(frame.where(F.col("split") == "train"), spec)
        held = m.keep_slots(frame, slots)
        train = held.where(F.col("split") == "train")
        test = held.where(F.col("split") == "test")
        params = {"linear": (0.0, 0.0), "lasso": (presets.LASSO_REG_PARAM, presets.LASSO_ELASTIC_NET)}
        scored = {}
        for name in which:
            reg, alpha = params[name]
            model = m.fit_regression(train, LABEL, reg, alpha, features="features" if reg > 0 else "held_features")
            run.models[name] = model
            run.slots[name] = range(model.numFeatures) if reg > 0 else slots
            fit = m.metrics(model.transform(train), LABEL, features="features" if reg > 0 else None)
            run.train_metrics[name] = fit
            if reg > 0:
                run.objectives[name] = m.penalised_objective(model, fit, reg, alpha)
            if score:
                scored[name] = m.predict(model, test, LABEL)
                run.test_metrics[name] = m.metrics(scored[name], LABEL)
                if group:
                    by = m.grouped_metrics(model.transform(test), LABEL, group)
                    run.group_metrics[name] = [tuple(r) for r in by.collect()]
        if save:
            run.outputs = save
            write_outputs(run.outputs, scored, test.select(LABEL))
        return run
    finally:
        frame.unpersist()


def fit_linear_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of earnings on the features over the training months: training fit quality."""
    run = train_models(spark, data_dir, ("linear",), score=False)
    t = run.train_metrics["linear"]
    return spark.createDataFrame(
        [("linear", run.train_rows, t["rmse"], t["r2"])],
        "model string, train_rows long, train_rmse double, train_r2 double",
    )


def fit_regularised_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso (lambda 1) of earnings over the training months: objective, fit quality and sparsity."""
    run = train_models(spark, data_dir, ("lasso",), score=False)
    t = run.train_metrics["lasso"]
    nonzero = int(sum(1 for w in run.models["lasso"].coefficients.toArray() if abs(w) > 1e-9))
    return spark.createDataFrame(
        [("lasso", run.train_rows, run.objectives["lasso"], t["rmse"], t["r2"], nonzero)],
        "model string, train_rows long, objective double, train_rmse double, train_r2 double, nonzero int",
    )


def predict_earnings(spark: SparkSession, data_dir: str, model: str = "linear") -> DataFrame:
    """Holdout-month (earnings, prediction) of one fitted model."""
    frame, spec = model_frame(spark, data_dir)
    frame = split_frame(frame)
    frame = m.hold_unseen(frame, frame.where(F.col("split") == "train"), spec)
    train = frame.where(F.col("split") == "train")
    reg, alpha = (0.0, 0.0) if model == "linear" else (presets.LASSO_REG_PARAM, presets.LASSO_ELASTIC_NET)
    fitted = m.fit_regression(train, LABEL, reg, alpha, features="features" if reg > 0 else "held_features")
    return m.predict(fitted, frame.where(F.col("split") == "test"), LABEL)


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE and R^2 of the linear and lasso models."""
    run = train_models(spark, data_dir)
    rows = [(k, v["rows"], v["rmse"], v["r2"]) for k, v in run.test_metrics.items()]
    return spark.createDataFrame(rows, "model string, rows long, rmse double, r2 double")


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and named coefficients of the linear and lasso models."""
    run = train_models(spark, data_dir, score=False)
    names = run.spec.slot_names()
    rows = []
    for name, model in run.models.items():
        rows.append((name, None, "intercept", float(model.intercept)))
        weights = dict(zip(run.slots[name], map(float, model.coefficients.toArray()), strict=True))
        rows += [(name, i, term, weights.get(i, 0.0)) for i, term in enumerate(names)]
    return spark.createDataFrame(rows, "model string, slot int, term string, coefficient double")


def predictions_dir(spark: SparkSession) -> str:
    """Where predictions go unless a caller names another folder."""
    return f"{shared_dir(spark)}/farebox/predictions"


def train_and_score(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The modelling job: fit both models, score November, save predictions; holdout metrics per model."""
    run = train_models(spark, data_dir, save=output or predictions_dir(spark))
    rows = [(k, run.train_rows, run.test_rows, v["rmse"], v["r2"]) for k, v in run.test_metrics.items()]
    return spark.createDataFrame(rows, "model string, train_rows long, test_rows long, rmse double, r2 double")


def write_predictions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Saved holdout predictions of both models and the labels, read back; each folder is overwritten on rerun."""
    run = train_models(spark, data_dir, save=output or predictions_dir(spark))
    return read_outputs(spark, run.outputs)


def model_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE and R^2 of the linear and lasso models for each service (Uber, Lyft).

    One model serves both services; this shows whether it fits them equally well.
    """
    run = train_models(spark, data_dir, group="hvfhs_license_num")
    names = {"HV0003": "Uber", "HV0005": "Lyft"}
    rows = [
        (model_name, names.get(code, code), n, rmse, r2)
        for model_name, groups in run.group_metrics.items()
        for code, n, rmse, r2 in groups
    ]
    return spark.createDataFrame(rows, "model string, service string, rows long, rmse double, r2 double")
