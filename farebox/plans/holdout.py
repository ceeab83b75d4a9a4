"""How well the models predict a month from which they have learned nothing beforehand.

The study finds outlier bounds, spreads and categories over all months before it sets November
aside. Here they come from the training months alone, and every trip of November counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import presets
from farebox.operators import models as m
from farebox.operators.encode import labels_by_column, vocabulary
from farebox.operators.enrich import flag_holiday, join_hourly
from farebox.operators.outliers import IqrBounds, apply_bounds
from farebox.operators.standardise import Moments, apply_zscores, fit_moments
from farebox.plans.curate import clean_trips, enrich, holiday_calendar, weather_rows
from farebox.plans.estimates import CATEGORIES, MEASURES
from farebox.plans.model import LABEL, feature_layout, train_models
from farebox.session import spread_rows


def vectors(rows: DataFrame, spec: m.FeatureSpec, moments: list[Moments], keep: list[str]) -> DataFrame:
    """The feature vectors of complete rows. A measure that never varied in training says nothing and counts as 0."""
    scaled = apply_zscores(rows, moments)
    scaled = scaled.fillna(0.0, [f"{x.column}_standardised" for x in moments])
    return m.assemble(scaled, spec, keep)


def score_unseen_month(trips: DataFrame, weather: DataFrame, calendar: DataFrame) -> tuple[dict[str, DataFrame], list[IqrBounds]]:
    """Each model's predictions for the test month, and the outlier bounds of the training months.

    Trips of the test month are not trimmed. Those with a missing input, or with a category that no
    training trip has, cannot be scored and are left out. Predictions keep the columns that trims look at.
    """
    train, bounds = enrich(trips.where(F.col("month").between(*presets.TRAIN_MONTHS)), weather, calendar)
    train = spread_rows(train.select(*CATEGORIES, *MEASURES, LABEL).dropna(), bounds[-1].rows).persist()
    try:
        m.require_rows({"train": train.count()})
        labels = {c: tuple(v) for c, v in labels_by_column(vocabulary(train, CATEGORIES), CATEGORIES).items()}
        spec, moments = feature_layout(labels), fit_moments(train, MEASURES)
        test = join_hourly(trips.where(F.col("month") == presets.TEST_MONTH), weather).withColumn("pickup_date", F.to_date("pickup_datetime"))
        test = flag_holiday(test, calendar).dropna(subset=[*CATEGORIES, *MEASURES])
        for column, met in labels.items():
            test = test.where(F.col(column).cast("string").isin(list(met)))
        ready = vectors(train, spec, moments, [LABEL]).persist()  # every fit reads the vectors again
        try:
            slots = m.telling_slots(ready, spec)
            linear = m.fit_regression(m.keep_slots(ready, slots), LABEL, features="held_features")
            lasso = m.fit_regression(ready, LABEL, presets.LASSO_REG_PARAM, presets.LASSO_ELASTIC_NET)
        finally:
            ready.unpersist()
        unseen = m.keep_slots(vectors(test, spec, moments, presets.TRIM_COLUMNS), slots)
        scored = {name: model.transform(unseen).select(*presets.TRIM_COLUMNS, "prediction") for name, model in (("linear", linear), ("lasso", lasso))}
        return scored, bounds
    finally:
        train.unpersist()


def leak_free_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of both models in November, with nothing learned from November beforehand.

    For each model: over all trips that can be scored ('all'), over those of them within the training
    months' outlier bounds ('trimmed'), and as the study reports them ('study').
    """
    scored, bounds = score_unseen_month(clean_trips(spark, data_dir), weather_rows(spark, data_dir), holiday_calendar(spark, data_dir))
    study = train_models(spark, data_dir, need_test=False).test_metrics
    rows = []
    for name, everything in scored.items():
        within = everything.persist()
        for b in bounds:
            within = apply_bounds(within, b)
        try:
            found = {"all": m.metrics(everything, LABEL), "trimmed": m.metrics(within, LABEL), "study": study[name]}
        finally:
            everything.unpersist()
        rows += [(name, test_set, x["rows"], x["rmse"], x["r2"]) for test_set, x in found.items()]
    return spark.createDataFrame(rows, "model string, test_set string, rows long, rmse double, r2 double")
