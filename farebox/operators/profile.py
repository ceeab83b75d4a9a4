"""Profiling aggregates: shape, missing values and stage retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """One row: rows (repeated rows counted each time) and columns."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row with ``{column}_count`` NULLs per column, in column order. NaN is not NULL.

    An empty input gives NULLs (sums over no rows).
    """
    return df.agg(*[F.sum(F.col(f"`{c}`").isNull().cast("long")).alias(f"{c}_count") for c in df.columns])


def retention(df: DataFrame, stages: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows left after each cumulative stage, and their share of all rows, in one pass.

    ``stages`` is an ordered list of (name, predicate); stage i keeps the rows
    passing predicates 1..i. A first stage named ``raw`` with no predicate can be
    given as ``("raw", F.lit(True))``. share is NULL when there are no rows.
    """
    aggs, acc = [], F.lit(True)
    for i, (_, pred) in enumerate(stages):
        acc = acc & F.coalesce(pred, F.lit(False))
        aggs.append(F.count_if(acc).alias(f"s{i}"))
    counts = df.agg(F.count(F.lit(1)).alias("raw"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("stage_no"),
                F.lit(name).alias("stage"),
                F.col(f"s{i}").cast("long").alias("rows"),
                F.try_divide(F.col(f"s{i}").cast("double"), F.col("raw").cast("double")).alias("share"),
            )
            for i, (name, _) in enumerate(stages)
        ]
    )
    return counts.select(F.inline(rows))
