"""Model outputs: holdout predictions per model and the holdout labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELS = "labels"


def write_outputs(base: str, scored: dict[str, DataFrame], labels: DataFrame) -> dict[str, str]:
    """Overwrite ``{base}/{model}`` with (earnings, prediction) per model and ``{base}/labels``."""
    paths = {}
    for name, df in scored.items():
        paths[name] = f"{base}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    paths[LABELS] = f"{base}/{LABELS}"
    labels.write.mode("overwrite").parquet(paths[LABELS])
    return paths


def read_outputs(spark: SparkSession, base: str, models: tuple[str, ...] = ("linear", "lasso")) -> DataFrame:
    """All saved outputs as (output, earnings, prediction); prediction is NULL for the labels."""
    frames = [
        spark.read.parquet(f"{base}/{name}").select(F.lit(name).alias("output"), "earnings", "prediction")
        for name in models
    ]
    frames.append(
        spark.read.parquet(f"{base}/{LABELS}").select(
            F.lit(LABELS).alias("output"), "earnings", F.lit(None).cast("double").alias("prediction")
        )
    )
    return reduce(DataFrame.unionByName, frames)
