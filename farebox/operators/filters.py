"""Row filters of the cleaning stage.

Bounds are literals on scanned columns, so Catalyst pushes them into the
Parquet scan (``PushedFilters``) and row groups outside them are skipped. A NULL
in a tested column fails the predicate and drops the row.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox import presets

_OPS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le, "==": operator.eq}


def drop_columns(df: DataFrame, names: Iterable[str] = presets.UNUSED_COLUMNS) -> DataFrame:
    """Drop the named columns, matching names without regard to case; absent names are ignored."""
    wanted = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted])


def licence_rule(codes: Sequence[str] = presets.LICENCE_CODES, column: str = "hvfhs_license_num") -> Column:
    """Exact match on one of ``codes``: case, spaces and Unicode form matter."""
    return F.col(column).isin(list(codes))


def window_rule(start: str = presets.WINDOW_START, end: str = presets.WINDOW_END,
                column: str = "pickup_datetime") -> Column:
    """start <= column < end, compared as wall-clock time."""
    c = F.col(column)
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))


def zone_rule(lo: int = presets.ZONE_MIN, hi: int = presets.ZONE_MAX, column: str = "PULocationID") -> Column:
    """lo <= column <= hi."""
    return F.col(column).between(lo, hi)


def plausible_rule(rules: Sequence[tuple[str, str, float]] = presets.PLAUSIBLE_RULES) -> Column:
    """Conjunction of (column, operator, bound) comparisons."""
    preds = [_OPS[op](F.col(c), F.lit(bound)) for c, op, bound in rules]
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def filter_membership(df: DataFrame, codes: Sequence[str] = presets.LICENCE_CODES,
                      column: str = "hvfhs_license_num") -> DataFrame:
    """Rows whose ``column`` equals one of ``codes`` exactly."""
    return df.where(licence_rule(codes, column))


def filter_time_range(df: DataFrame, column: str = "pickup_datetime", start: str = presets.WINDOW_START,
                      end: str = presets.WINDOW_END) -> DataFrame:
    """Rows with start <= ``column`` < end."""
    return df.where(window_rule(start, end, column))


def filter_id_range(df: DataFrame, column: str = "PULocationID", lo: int = presets.ZONE_MIN,
                    hi: int = presets.ZONE_MAX) -> DataFrame:
    """Rows with lo <= ``column`` <= hi."""
    return df.where(zone_rule(lo, hi, column))


def filter_plausible(df: DataFrame, rules: Sequence[tuple[str, str, float]] = presets.PLAUSIBLE_RULES) -> DataFrame:
    """Rows passing every (column, operator, bound) rule."""
    return df.where(plausible_rule(rules))
