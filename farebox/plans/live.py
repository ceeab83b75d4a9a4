"""Streaming jobs over the trip table, each run to the end of the available files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.schema import CLEAN_COLUMNS
from farebox.session import run_dir, table_path
from farebox.sources.curated import read_declared
from farebox.streaming.trips import append_clean, partial_sums, totals

TRIPS = "hvfhv_trips"


def trip_files(data_dir: str) -> str:
    """A glob that matches the trip table's path alone: a file stream takes a single file only through a glob."""
    path = table_path(data_dir, TRIPS)
    return f"{path[:-1]}[{path[-1]}]"


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trip files as a stream into an append-only table; return the table."""
    base = run_dir(spark, "stream-clean")
    append_clean(spark, trip_files(data_dir), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").select(*CLEAN_COLUMNS)


def stream_zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running pickup counts per zone and pickup hour over the trip stream."""
    base = run_dir(spark, "stream-zone-hour")
    keys = ["PULocationID", "pickup_hour"]
    partial_sums(spark, trip_files(data_dir), f"{base}/partials", f"{base}/checkpoint", keys)
    return totals(spark, f"{base}/partials", keys).select(*keys, "trips")


def stream_hourly_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trips and mean earnings per hour per pickup hour over the trip stream."""
    base = run_dir(spark, "stream-hourly")
    partial_sums(spark, trip_files(data_dir), f"{base}/partials", f"{base}/checkpoint", ["pickup_hour"])
    return totals(spark, f"{base}/partials", ["pickup_hour"]).select("pickup_hour", "trips", "avg_earnings_per_hour")


def ingest_months(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int = 1000) -> DataFrame:
    """Incrementally append cleaned trips of newly arrived files to the month-partitioned table.

    Safe to stop and rerun with the same ``checkpoint``: committed files are not
    read again and uncommitted ones are picked up. Returns the stored table.
    """
    append_clean(spark, source, table, checkpoint, max_files, partition_by="month")
    return read_declared(spark, table)
