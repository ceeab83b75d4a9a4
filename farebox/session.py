"""Session-level helpers: where jobs keep the folders they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
PART_ROWS = 500_000  # of a frame that is kept, so that a task holds some 100 MB of feature vectors


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach, and jobs
    keep their outputs and streaming checkpoints below it; a cluster session
    without it is refused rather than writing to one machine's disk. Only a local
    session without the setting gets a fresh local folder, which is then recorded
    as the session's checkpoint folder so later calls agree.
    """
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder on shared storage before running jobs that write")
        base = tempfile.mkdtemp(prefix="farebox-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set(_CHECKPOINT_KEY, base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path for one run of job ``name`` below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/farebox/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str) -> str:
    """The folder where job ``name`` keeps its output by default; each run replaces what the last one left."""
    return f"{shared_dir(spark)}/farebox/{name}"


def written_once(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so that all that reads it sees the same rows."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def table_path(data_dir: str, table: str) -> str:
    """Path of a Parquet table stored as ``{data_dir}/{table}.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def spread(df, min_partitions: int | None = None):
    """``df`` spread over at least the cluster's default parallelism before it is cached.

    A scan of a few large row groups can come back as fewer partitions than
    there are cores; repeated passes over such a cached frame would then run on
    a few cores. Large inputs already have many partitions and are returned
    unchanged (no shuffle).
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def spread_rows(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, in enough partitions for at most some ``PART_ROWS`` each, for frames that are kept and read again.

    A scan makes its partitions by the size of the files, and feature vectors take many times the space of the stored rows.
    """
    return df if rows <= PART_ROWS else spread(df, -(-rows // PART_ROWS))
