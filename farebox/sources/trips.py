"""Raw trip records: read as one table under the declared column types."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schema import RAW_TRIPS, mismatches

log = logging.getLogger(__name__)

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def checked_int(c: str) -> Column:
    """Cast a 64-bit id to int, raising an error for a value outside the 32-bit range."""
    col = F.col(c)
    fits = col.isNull() | col.between(_INT_MIN, _INT_MAX)
    return F.when(fits, col.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{c} outside the 32-bit range: "), col.cast("string")))
    )


def conform(df: DataFrame, declared: T.StructType = RAW_TRIPS, strict: bool = False) -> DataFrame:
    """Cast the declared columns of ``df`` to their declared types, in declared order.

    Mismatches between stored and declared types are logged (or raised when
    ``strict``); 64-bit ids are narrowed with an overflow check. A declared column
    absent from ``df`` reads as NULL. Other columns are dropped.
    """
    problems = mismatches(df.schema, declared)
    if problems:
        msg = ", ".join(f"{c}: stored {s}, declared {d}" for c, s, d in problems)
        if strict:
            raise ValueError(f"stored schema differs from the declared one: {msg}")
        log.warning("stored schema differs from the declared one: %s", msg)
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in declared.fields:
        got = stored.get(f.name)
        if got is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif got == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, T.IntegerType) and isinstance(got, T.LongType):
            cols.append(checked_int(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """The raw trip files under ``path`` as stored, with no casting."""
    return spark.read.parquet(path)


def ingest_raw_trips(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """The raw trip files under ``path`` as one table with the declared types."""
    return conform(read_raw_trips(spark, path), RAW_TRIPS, strict=strict)
