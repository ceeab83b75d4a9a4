"""Z-scores with a separate fit (one aggregate) and apply (a lazy projection)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    column: str
    n: int
    mean: float | None
    sd: float | None


def fit_moments(df: DataFrame, columns: Sequence[str]) -> list[Moments]:
    """Mean and sample standard deviation of the non-null values of each column, in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = []
    for c in columns:
        sd = row[f"s_{c}"]
        # stddev_samp of one value is NaN (or NULL); report it as undefined.
        if sd is not None and sd != sd:
            sd = None
        out.append(Moments(c, row[f"n_{c}"], row[f"m_{c}"], sd))
    return out


def moments_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, n, mean, sd) rows computed in one aggregate; sd NULL below two values."""
    aggs = []
    for c in columns:
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(c).alias("n"),
                F.avg(F.col(c).cast("double")).alias("mean"),
                F.when(F.count(c) >= 2, F.stddev_samp(F.col(c).cast("double"))).alias("sd"),
            )
        )
    return df.agg(F.array(*aggs).alias("m")).select(F.inline("m"))


def apply_zscores(df: DataFrame, moments: Sequence[Moments], suffix: str = "_standardised") -> DataFrame:
    """Add ``{column}{suffix} = (x - mean) / sd``; NULL where x is NULL or sd is 0 or undefined."""
    cols = {}
    for m in moments:
        if m.mean is None or m.sd is None:
            cols[m.column + suffix] = F.lit(None).cast("double")
        else:
            cols[m.column + suffix] = F.try_divide(F.col(m.column) - F.lit(m.mean), F.lit(m.sd))
    return df.withColumns(cols)


def zscore_many(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[Moments]]:
    """Standardise several columns independently: one aggregate for all, one projection."""
    m = fit_moments(df, columns)
    return apply_zscores(df, m), m


def zscore(df: DataFrame, column: str) -> tuple[DataFrame, Moments]:
    """Standardise one column; returns the frame with ``{column}_standardised`` and its moments."""
    out, m = zscore_many(df, [column])
    return out, m[0]
