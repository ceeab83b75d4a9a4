"""The curated trip table: month-partitioned Parquet folders.

Writes replace only the months they list (dynamic partition overwrite), so a
rerun, or a rerun after a stop part way, leaves exactly one copy of each month.
Spark's commit protocol stages task output and publishes it on job commit, so a
stopped job leaves no half month visible to readers; the rerun's overwrite then
replaces whatever the earlier attempt had published for the listed months.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schema import CLEAN_TRIPS, mismatches

log = logging.getLogger(__name__)


def write_months(df: DataFrame, path: str, months: Sequence[int], month_col: str = "month",
                 order_col: str | None = "pickup_datetime", cluster: str = "local",
                 partitions: int | None = None) -> None:
    """Write the rows of ``months`` under ``path/month=N``, replacing only those months; one without rows ends empty.

    ``cluster='local'`` (default) sorts each task's rows by (month, ``order_col``)
    without a shuffle: trip files arrive in pickup order, so a task mostly holds
    one month and writes one sorted file. ``cluster='range'`` range-partitions the
    rows on the same keys first (one shuffle), for inputs in no time order, so each
    task writes one contiguous slice of one month. Either way the files are sorted
    by pickup time, which lets later reads skip row groups.
    """
    out = df.where(F.col(month_col).isin([int(m) for m in months]))
    keys = [month_col] + ([order_col] if order_col else [])
    if cluster == "range":
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *keys)
    else:
        out = out.sortWithinPartitions(*keys)
    wrote = Observation()
    (
        out.observe(wrote, *(F.count_if(F.col(month_col) == int(m)).alias(str(int(m))) for m in months)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month_col)
        .parquet(path)
    )
    for m in months:
        if not wrote.get[str(int(m))]:  # an overwrite leaves a folder alone that it has no rows for
            df.drop(month_col).limit(0).write.mode("overwrite").parquet(f"{path}/{month_col}={int(m)}")


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The merged schema of every file under ``path`` (footers only)."""
    return spark.read.option("mergeSchema", "true").parquet(path).schema


def read_declared(spark: SparkSession, path: str, declared: T.StructType = CLEAN_TRIPS,
                  strict: bool = False) -> DataFrame:
    """Read ``path`` under the declared schema; a column missing from a file reads as NULL.

    The stored schema is compared with the declared one first (mismatches are
    logged, or raised when ``strict``), and column metadata stored with the
    files is carried onto the declared fields.
    """
    stored = stored_schema(spark, path)
    problems = [p for p in mismatches(stored, declared) if p[1] != "missing"]
    absent = [p[0] for p in mismatches(stored, declared) if p[1] == "missing"]
    if problems:
        msg = ", ".join(f"{c}: stored {s}, declared {d}" for c, s, d in problems)
        if strict:
            raise ValueError(f"stored schema differs from the declared one: {msg}")
        log.warning("stored schema differs from the declared one: %s", msg)
    if absent:
        log.warning("declared columns absent from every file, read as NULL: %s", absent)
    meta = {f.name: f.metadata for f in stored.fields}
    schema = T.StructType([T.StructField(f.name, f.dataType, True, meta.get(f.name) or {}) for f in declared.fields])
    return spark.read.schema(schema).parquet(path).select(*declared.fieldNames())
