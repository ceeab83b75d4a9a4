"""Widened interquartile outlier rule whose multiplier grows with the row count.

A row of ``column`` survives when lo <= x <= hi with

    k  = sqrt(ln N) - 0.5          (N = all input rows, NULLs included)
    lo = max(q1 - k * (q3 - q1), floor)
    hi = q3 + k * (q3 - q1)

Each trim is split into a fit (one aggregate; only the bounds reach the
driver) and an apply (a lazy filter on literal bounds, which Parquet can push
down on scanned columns). Sequential trims refit on the survivors of the
previous step, so step order changes the answer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import presets
from farebox.operators.quantiles import quartiles


@dataclass(frozen=True)
class IqrBounds:
    column: str
    rows: int
    n: int
    q1: float | None
    q3: float | None
    multiplier: float | None
    lower: float | None
    upper: float | None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1


def multiplier(rows: int) -> float | None:
    """sqrt(ln N) - 0.5; None for an empty input."""
    return math.sqrt(math.log(rows)) - 0.5 if rows > 0 else None


def bounds_from(column: str, rows: int, n: int, q1, q3, floor: float | None = 0.0,
                skip_zero_iqr: bool = False) -> IqrBounds:
    """Bounds of the rule from the row count and quartiles; ``floor`` None leaves the lower bound unclipped."""
    k = multiplier(rows)
    if q1 is None or q3 is None or k is None:
        return IqrBounds(column, rows, n, q1, q3, k, None, None)
    spread = q3 - q1
    if spread == 0 and skip_zero_iqr:
        return IqrBounds(column, rows, n, q1, q3, k, -math.inf, math.inf)
    lo = q1 - k * spread
    if floor is not None:
        lo = max(lo, floor)
    return IqrBounds(column, rows, n, q1, q3, k, lo, q3 + k * spread)


def fit_iqr(df: DataFrame, column: str, exact: bool = False, k: int = presets.QUANTILE_SKETCH_K,
            floor: float | None = 0.0, skip_zero_iqr: bool = False) -> IqrBounds:
    """Bounds of the widened interquartile rule for ``column`` of ``df``."""
    q = quartiles(df, column, exact=exact, k=k)
    return bounds_from(column, q.rows, q.n, q.values[0], q.values[1], floor, skip_zero_iqr)


def apply_bounds(df: DataFrame, b: IqrBounds) -> DataFrame:
    """Keep rows with lower <= column <= upper; NULLs and empty fits keep nothing."""
    if b.lower is None:
        return df.where(F.lit(False))
    col = F.col(b.column)
    lo, hi = b.lower, b.upper
    if isinstance(df.schema[b.column].dataType, T.IntegralType):
        # Integral bounds keep the comparison on the stored type, so it pushes down.
        lo_ok = col >= F.lit(math.ceil(lo)) if math.isfinite(lo) else col.isNotNull()
        hi_ok = col <= F.lit(math.floor(hi)) if math.isfinite(hi) else col.isNotNull()
        return df.where(lo_ok & hi_ok)
    return df.where((col >= F.lit(lo)) & (col <= F.lit(hi)))


def iqr_trim(df: DataFrame, column: str, exact: bool = False, **kw) -> tuple[DataFrame, IqrBounds]:
    """Remove outliers of one column; returns the survivors and the fitted bounds."""
    b = fit_iqr(df, column, exact=exact, **kw)
    return apply_bounds(df, b), b


def iqr_trim_sequential(df: DataFrame, columns: Sequence[str] = presets.TRIM_COLUMNS, exact: bool = False,
                        **kw) -> tuple[DataFrame, list[IqrBounds]]:
    """Apply :func:`iqr_trim` to each column in turn, refitting on the survivors."""
    fitted = []
    for c in columns:
        df, b = iqr_trim(df, c, exact=exact, **kw)
        fitted.append(b)
    return df, fitted
