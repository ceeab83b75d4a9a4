"""Public holiday lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_holiday_lists(spark: SparkSession, *paths: str, fmt: str = "parquet") -> DataFrame:
    """Stack one or more yearly holiday lists by column position, keeping duplicates."""
    if fmt == "csv":
        frames = [spark.read.option("header", True).option("inferSchema", True).csv(p) for p in paths]
    else:
        frames = [spark.read.parquet(p) for p in paths]
    return reduce(DataFrame.union, frames)


def holiday_calendar(holidays: DataFrame, date_col: str = "Date") -> DataFrame:
    """The set of non-NULL holiday dates, one row each, as ``holiday_date``."""
    return (
        holidays.select(F.col(date_col).cast("date").alias("holiday_date"))
        .where(F.col("holiday_date").isNotNull())
        .distinct()
    )
