"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder, its lineage cut.

    Later steps read the written rows, so costly work runs once and a lost executor
    costs a reread, not a recomputation.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The Parquet table stored as ``{data_dir}/{table}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key(text: Column | str) -> Column:
    """128 bits that stand for a text; equal texts share it, null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def count_spaced_words(text: Column | str) -> Column:
    """The number of words between ASCII white space in a text, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
