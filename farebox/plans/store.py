"""Storing the cleaned trips as the month-partitioned curated table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farebox import presets
from farebox.plans.curate import ENRICHED_COLUMNS, clean_trips, enriched_trips
from farebox.session import job_dir
from farebox.sources.curated import read_declared, write_months


def write_curated_months(spark: SparkSession, data_dir: str,
                         months: Sequence[int] = presets.CURATED_MONTHS, output: str | None = None) -> DataFrame:
    """Write the cleaned trips of ``months`` as month folders under ``output`` and return the stored table.

    Reruns replace the listed months only.
    """
    path = output or job_dir(spark, "curated-months")
    write_months(clean_trips(spark, data_dir), path, months)
    return read_declared(spark, path)


def curate_trips(spark: SparkSession, data_dir: str, months: Sequence[int] = presets.CURATED_MONTHS,
                 output: str | None = None) -> DataFrame:
    """The curation job: enriched trips (exact trims, weather, holiday flag) written as month folders under ``output``.

    Returns the stored table read back. Reruns replace the listed months only.
    """
    path = output or job_dir(spark, "curated-enriched")
    rows = enriched_trips(spark, data_dir).select(*ENRICHED_COLUMNS, "pickup_datetime")
    write_months(rows, path, months)
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)
