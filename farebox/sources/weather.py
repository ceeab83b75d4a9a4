"""Hourly weather: reading, missing-value profile and the study's imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The precipitation type of an hour without precipitation.
DRY = "None"


def read_weather(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Hourly weather as stored: Parquet, or a CSV export with a header row."""
    if fmt == "csv":
        reader = spark.read.option("header", True)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(path)
    return spark.read.parquet(path)


def fill_preciptype(df: DataFrame, column: str = "preciptype", fill: str = DRY) -> DataFrame:
    """Replace a NULL precipitation type by the string 'None'; other values unchanged."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(fill)))


def clean_weather(df: DataFrame) -> DataFrame:
    """Keep datetime, feelslike, precip and the filled preciptype. No outlier removal."""
    return fill_preciptype(df).select("datetime", "feelslike", "precip", "preciptype")
