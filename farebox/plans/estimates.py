"""Live estimates: a model that knows May to October scores the trips of November as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import presets
from farebox.operators import models as m
from farebox.operators.encode import labels_by_column, vocabulary
from farebox.operators.enrich import flag_holiday, join_hourly
from farebox.plans.curate import clean_trips, enrich, holiday_calendar, weather_rows
from farebox.plans.live import trip_files
from farebox.plans.model import LABEL
from farebox.session import run_dir
from farebox.streaming.trips import clean_stream, run_to_end

CATEGORIES = [*presets.TRIP_CATEGORIES, "preciptype", "is_public_holiday"]
# Left in their own units: the scale of an input changes nothing in least squares.
MEASURES = ["trip_miles", "feelslike", "precip"]


def fit_estimator(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Least squares of earnings over the trimmed trips of the training months, from plain columns to prediction.

    Trims and categories come from these months alone.
    """
    trips = clean_trips(spark, data_dir).where(F.col("month").between(*presets.TRAIN_MONTHS))
    rows, _ = enrich(trips, weather_rows(spark, data_dir), holiday_calendar(spark, data_dir))
    rows = rows.select(*CATEGORIES, *MEASURES, LABEL).dropna().persist()
    try:
        m.require_rows({"train": rows.count()})
        labels = labels_by_column(vocabulary(rows, CATEGORIES), CATEGORIES)
        stages = [StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=f"{c}_index", handleInvalid="error") for c in CATEGORIES]
        slotted = [c for c in CATEGORIES if len(labels[c]) > 1]  # a single category has no slot
        ready = PipelineModel(stages).transform(rows)
        if slotted:
            encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in slotted], outputCols=[f"{c}_slots" for c in slotted]).fit(ready)
            stages, ready = [*stages, encoder], encoder.transform(ready)
        assembler = VectorAssembler(inputCols=[*MEASURES, *(f"{c}_slots" for c in slotted)], outputCol="features")
        return PipelineModel([*stages, assembler, m.fit_regression(assembler.transform(ready), LABEL)])
    finally:
        rows.unpersist()


def can_score(model: PipelineModel) -> Column:
    """Whether a row has every input, and no category that the model has not met."""
    met = {s.getInputCol(): s.labels for s in model.stages if isinstance(s, StringIndexerModel)}
    passes = F.lit(True)
    for column, labels in met.items():
        passes &= F.col(column).cast("string").isin(list(labels))
    for column in MEASURES:
        passes &= F.col(column).isNotNull()
    return F.coalesce(passes, F.lit(False))


def score_arrivals(spark: SparkSession, data_dir: str, source: str, model_path: str, base: str, max_files: int = 1000) -> DataFrame:
    """Score the test month's trips in files that are new under ``source``; estimates per zone and pickup hour so far.

    Each micro-batch writes its sums under its own number, so a batch that runs again after a stop replaces
    what it wrote, and late trips count in their own hour. Trips that can't be scored go to ``base/set_aside``.
    """
    model = PipelineModel.load(model_path)
    weather, calendar, known = weather_rows(spark, data_dir), holiday_calendar(spark, data_dir), can_score(model)
    keys = ["PULocationID", "pickup_hour"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        trips = join_hourly(batch, weather).withColumn("pickup_date", F.to_date("pickup_datetime"))
        trips = flag_holiday(trips, calendar).persist()
        try:
            trips.where(~known).write.mode("overwrite").parquet(f"{base}/set_aside/batch={batch_id}")
            sums = model.transform(trips.where(known)).groupBy(*keys).agg(
                F.count(F.lit(1)).alias("n"), F.sum("prediction").alias("predicted"), F.sum(LABEL).alias("earned"))
            sums.write.mode("overwrite").parquet(f"{base}/sums/batch={batch_id}")
        finally:
            trips.unpersist()

    arrivals = clean_stream(spark, source, max_files).where(F.col("month") == presets.TEST_MONTH)
    run_to_end(arrivals.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    total = spark.read.parquet(f"{base}/sums").groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("n", "predicted", "earned")))
    return total.select(*keys, F.col("n").alias("scored_rows"), (F.col("predicted") / F.col("n")).alias("avg_prediction"),
                        (F.col("earned") / F.col("n")).alias("avg_earnings"))


def live_zone_hour_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then load it and score the trip files as a stream."""
    base = run_dir(spark, "live-estimates")
    fit_estimator(spark, data_dir).write().overwrite().save(f"{base}/model")
    return score_arrivals(spark, data_dir, trip_files(data_dir), f"{base}/model", base)
