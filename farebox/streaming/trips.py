"""Structured Streaming versions of the cleaning stage and its running summaries.

Trip files are read as a file stream (oldest first, at most ``max_files``
per micro-batch, 1,000 by default, so a large backlog runs as a few large
batches) and pass through exactly the batch cleaning rules. Each job keeps a
checkpoint, so a stopped job restarts after the last committed micro-batch:
no file is read twice into the output and none is skipped.

Running summaries are kept as per-micro-batch partial aggregates written by
``foreachBatch`` under ``batch=N``: a replayed batch overwrites its own folder,
so output is exactly-once; late trips simply land in their own pickup hour's
partial, and the current totals are a grouped sum over the partials. Every K
batches the partials can be folded into a base table, after which readers
touch only the base and the newer partials. No streaming state grows with the
number of keys, and no trip is dropped for being late.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import hour_bucket
from farebox.plans.curate import clean
from farebox.sources.trips import conform


def trip_stream(spark: SparkSession, source: str, max_files: int = 1000) -> DataFrame:
    """Raw trip files under ``source`` (a folder or glob) as a stream, with the stored schema."""
    schema = spark.read.parquet(source).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)


def clean_stream(spark: SparkSession, source: str, max_files: int = 1000) -> DataFrame:
    """The cleaned-trip stream: the batch cleaning rules over the raw stream."""
    return clean(conform(trip_stream(spark, source, max_files)))


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_clean(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int = 1000,
                 partition_by: str | None = None) -> None:
    """Append cleaned trips of all files not yet committed to ``table`` (Parquet file sink)."""
    writer = clean_stream(spark, source, max_files).writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    q = writer.option("path", table).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(q)


SUMS = ["trips", "eph_sum", "eph_n"]


def partial_sums(spark: SparkSession, source: str, partials: str, checkpoint: str, keys: list[str],
                 max_files: int = 1000, compact_every: int | None = None, compacted: str | None = None) -> None:
    """Write, per micro-batch, trip counts and earnings sums per ``keys`` under ``partials/batch=N``.

    With ``compact_every`` = K, every K-th batch also folds all partials so far
    into a base table ``compacted/upto=N`` (inside the same micro-batch, so it never
    races the writer, and a replayed batch rewrites the same base).
    """
    stream = clean_stream(spark, source, max_files).withColumn("pickup_hour", hour_bucket(F.col("pickup_datetime")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy(*keys)
            .agg(
                F.count(F.lit(1)).alias("trips"),
                F.sum("earnings_per_hour").alias("eph_sum"),
                F.count("earnings_per_hour").alias("eph_n"),
            )
            .write.mode("overwrite")
            .parquet(f"{partials}/batch={batch_id}")
        )
        if compact_every and compacted and (batch_id + 1) % compact_every == 0:
            compact(spark, partials, compacted, keys, batch_id)

    q = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    run_to_end(q)


def latest_base(spark: SparkSession, compacted: str | None) -> tuple[DataFrame | None, int]:
    """The newest compacted base table and the last batch it covers (None and -1 when there is none)."""
    if not compacted:
        return None, -1
    try:
        bases = spark.read.parquet(compacted)
    except AnalysisException:
        return None, -1
    upto = bases.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return bases.where(F.col("upto") == upto).drop("upto"), int(upto)


def current_sums(spark: SparkSession, partials: str, keys: list[str], compacted: str | None = None,
                 upto: int | None = None) -> DataFrame:
    """Summed counts and earnings per ``keys``: the newest base plus the partials of later batches."""
    base, covered = latest_base(spark, compacted)
    parts = spark.read.parquet(partials).where(F.col("batch") > covered)
    if upto is not None:
        parts = parts.where(F.col("batch") <= upto)
    rows = parts.select(*keys, *SUMS)
    if base is not None:
        rows = base.select(*keys, *SUMS).unionByName(rows)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS])


def compact(spark: SparkSession, partials: str, compacted: str, keys: list[str], upto: int) -> None:
    """Fold every partial up to batch ``upto`` (and the previous base) into ``compacted/upto=N``."""
    current_sums(spark, partials, keys, compacted, upto).write.mode("overwrite").parquet(f"{compacted}/upto={upto}")


def totals(spark: SparkSession, partials: str, keys: list[str], compacted: str | None = None) -> DataFrame:
    """Current totals: trips and mean earnings per hour per ``keys`` over all committed micro-batches."""
    sums = current_sums(spark, partials, keys, compacted)
    return sums.select(
        *keys, "trips", F.try_divide(F.col("eph_sum"), F.col("eph_n")).alias("avg_earnings_per_hour")
    )
