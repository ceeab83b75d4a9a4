"""Category vocabularies and one-hot features.

A vocabulary numbers the distinct non-null values of a column from 0 by falling
frequency, ties broken by the value's text ascending (so '10' sorts before '2').
All columns are counted in one pass: each row is unpivoted into
(column_name, value) pairs and counted with map-side combine, so only the
distinct values per column cross the shuffle. The vocabulary is small (one row
per category) and its size is checked before it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import bounded_broadcast

MAX_CATEGORIES = 100_000


def vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, frequency, category_index) for the non-null values of ``columns``."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    counts = (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    order = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    return counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))


def labels_by_column(vocab: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """The category values of each column in index order, read in one bounded collect."""
    limit = MAX_CATEGORIES * len(columns) + 1
    rows = (
        vocab.where(F.col("column_name").isin(list(columns)))
        .select("column_name", "value", "category_index")
        .limit(limit)
        .collect()
    )
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: r["category_index"]):
        out[r["column_name"]].append(r["value"])
    for c, labels in out.items():
        if len(labels) > MAX_CATEGORIES or len(rows) >= limit:
            raise ValueError(f"{c} has more than {MAX_CATEGORIES} categories; not a categorical feature")
    return out


def labels_of(vocab: DataFrame, column: str) -> list[str]:
    """The category values of ``column`` in index order (a small, bounded list)."""
    return labels_by_column(vocab, [column])[column]


def index_column(df: DataFrame, vocab: DataFrame, column: str, index_col: str,
                 handle_invalid: str = "error") -> DataFrame:
    """Add the category index of ``column``; an unseen or NULL value raises, or is skipped."""
    table = vocab.where(F.col("column_name") == column).select(
        F.col("value").alias("__v"), F.col("category_index").alias(index_col)
    )
    table = bounded_broadcast(table, MAX_CATEGORIES)
    out = df.join(table, F.col(column).cast("string") == F.col("__v"), "left").drop("__v")
    if handle_invalid == "skip":
        return out.where(F.col(index_col).isNotNull())
    shown = F.coalesce(F.col(column).cast("string"), F.lit("NULL"))
    unseen = F.raise_error(F.concat(F.lit(f"unseen category in {column}: "), shown))
    return out.withColumn(index_col, F.when(F.col(index_col).isNotNull(), F.col(index_col)).otherwise(unseen))


def one_hot(index: Column, categories: int) -> Column:
    """K - 1 indicator slots (array<double>): 1.0 at the index, the last category all zeros."""
    return F.transform(
        F.array_repeat(F.lit(0.0), max(categories - 1, 0)),
        lambda _, i: F.when(i == index, F.lit(1.0)).otherwise(F.lit(0.0)),
    )
