"""Quartiles of a numeric column, approximate or exact, computed on the cluster.

Approximate mode is one pass building KLL sketches: one per task, merged in a
thousand parallel groups and then once, so no single task ever receives a sketch
from every task. Its rank error is about ``1.65 / k^0.9`` of n.

Exact mode returns, for each probability p, the smallest value v with at least
ceil(p * n) of the n non-null values at or below v. It never gathers the column
in one place. The usual path brackets each wanted rank between two sketch
quantiles and then counts: only the distinct values inside the narrow brackets
and one count per gap between them reach the driver (a bounded number). When a
bracket holds too many distinct values, it is narrowed by sketching only its own
rows, round by round, until its values fit; a bracket that missed its rank is
opened on that side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Quantiles:
    """Quantiles of one column, with the row count N (NULLs included) and non-null count n."""

    column: str
    rows: int
    n: int
    values: tuple


def rank_target(p: float, n: int) -> int:
    """ceil(p * n), computed exactly for decimal probabilities, at least 1."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def sketch_error(k: int) -> float:
    """Normalised rank error of a KLL sketch of size k, at about 99% confidence."""
    return 1.65 / k**0.9


def sketch_quantiles(df: DataFrame, column: str, probs: Sequence[float], k: int = 2048,
                     groups: int = 1024) -> Quantiles:
    """Quantiles of ``column`` from a KLL sketch merged in two levels, with N and n, in one pass.

    Every task sketches its rows into one partial sketch. The partial sketches are merged
    in ``groups`` parallel groups by task id, so at most ``groups`` sketches ever meet in
    the final merge. The sketch answers with values present in the
    column, within ``sketch_error(k) * n`` ranks with high probability.
    """
    c = F.col(column).cast("double")
    partial = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(groups)).alias("__g")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(c).alias("n"), F.kll_sketch_agg_double(c, k).alias("s")
    )
    merged = partial.agg(F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.kll_merge_agg_double("s", k).alias("s"))
    qs = [
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("s", F.lit(float(p)))).alias(f"q{i}")
        for i, p in enumerate(probs)
    ]
    row = merged.select("rows", "n", *qs).first()
    rows, n = int(row["rows"] or 0), int(row["n"] or 0)
    if n == 0:
        return Quantiles(column, rows, 0, tuple(None for _ in probs))
    return Quantiles(column, rows, n, tuple(row[f"q{i}"] for i in range(len(probs))))


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float] = (0.25, 0.75),
                     k: int = 2048) -> Quantiles:
    """Approximate lower quantiles in one pass (two-level KLL sketch of size ``k``)."""
    return sketch_quantiles(df, column, probs, k)


def value_at_rank(df: DataFrame, column: str, r: int, lo=None, hi=None, k: int = 4096,
                  max_values: int = 200_000):
    """The value at 1-based rank ``r`` of the non-null values of ``column``, exactly.

    ``lo`` and ``hi`` (None for open) bracket the value. Each round counts, in
    one pass, the values below the bracket, inside it and equal to either end:
    a rank that falls on an end is answered by that end, and otherwise the ends
    are excluded, so a heavily repeated end value never stalls the search. When
    the open interval holds at most ``max_values`` distinct values their counts
    reach the driver and the rank is read off; otherwise a sketch of just those
    rows narrows the bracket by roughly ``1 / (6 * sketch_error(k))``. A bracket that
    missed its rank gives way to the gap between it and the last one that held the
    rank. Every round rules values out, so the search always ends, and memory
    stays bounded at every step.
    """
    c = F.col(column)
    least = most = None  # the value lies between these
    while True:
        closed = c.isNotNull()
        if lo is not None:
            closed = closed & (c >= F.lit(lo))
        if hi is not None:
            closed = closed & (c <= F.lit(hi))
        counts = df.agg(
            F.count_if(c < F.lit(lo) if lo is not None else F.lit(False)).alias("below"),
            F.count_if(closed).alias("held"),
            F.count_if(c == F.lit(lo) if lo is not None else F.lit(False)).alias("at_lo"),
            F.count_if(c == F.lit(hi) if hi is not None else F.lit(False)).alias("at_hi"),
        ).first()
        below, held, at_lo, at_hi = (int(counts[x]) for x in ("below", "held", "at_lo", "at_hi"))
        if r <= below:
            lo, hi = least, lo
            continue
        if r > below + held:
            lo, hi = hi, most
            continue
        if lo is not None and r <= below + at_lo:
            return lo
        if hi is not None and r > below + held - at_hi:
            return hi
        least, most = lo, hi
        inside = c.isNotNull()
        if lo is not None:
            inside = inside & (c > F.lit(lo))
        if hi is not None:
            inside = inside & (c < F.lit(hi))
        below += at_lo
        held -= at_lo + (at_hi if hi is not None and hi != lo else 0)
        # A bracket of at most k rows is small whatever the cap: the sketch cannot narrow it further.
        cap = max(max_values, held) if held <= k else max_values
        hist = (
            df.where(inside).groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
            .limit(cap + 1).collect()
        )
        if len(hist) <= cap:
            cum = below
            for v, cnt in sorted((row["v"], row["cnt"]) for row in hist):
                cum += cnt
                if cum >= r:
                    return v
        p = (r - below) / held
        delta = 3.0 * sketch_error(k) + 1.0 / held
        narrowed = sketch_quantiles(df.where(inside), column, [max(0.0, p - delta), min(1.0, p + delta)], k)
        lo, hi = narrowed.values


def exact_order_statistics(df: DataFrame, column: str, probs: Sequence[float],
                           ranks_for: Callable[[int], Sequence[int]], k: int = 4096,
                           max_bracket_values: int = 200_000) -> Quantiles:
    """Values at 1-based ranks of the non-null values of ``column``, exactly, in two passes.

    Pass 1 computes N, n and sketch quantiles at p -/+ three times the sketch's
    rank error for each p in ``probs``; each pair then brackets the values at
    ranks near p * n (pass 2 verifies it). Pass 2 groups the rows by (segment between bracket ends,
    value inside a bracket): outside the brackets only per-segment counts
    survive the map-side combine, inside them one row per distinct value. At most
    ``max_bracket_values`` rows reach the driver, which reads each rank off the
    running count. Should a bracket miss its rank or hold too many distinct
    values, :func:`value_at_rank` refines that rank from its bracket.
    """
    c = F.col(column)
    delta = 3.0 * sketch_error(k)
    lo_p = [max(0.0, p - delta) for p in probs]
    hi_p = [min(1.0, p + delta) for p in probs]
    first = sketch_quantiles(df, column, lo_p + hi_p, k)
    rows, n = first.rows, first.n
    if n == 0:
        return Quantiles(column, rows, 0, ())
    ranks = list(ranks_for(n))
    m = len(probs)
    brackets = list(zip(first.values[:m], first.values[m:]))
    per_rank = len(ranks) // m
    ends = sorted({x for ab in brackets for x in ab})
    inside = None
    for a, b in brackets:
        cond = (c >= F.lit(a)) & (c <= F.lit(b))
        inside = cond if inside is None else inside | cond
    seg = sum((F.when(c >= F.lit(e), 1).otherwise(0) for e in ends), F.lit(0))
    cap = max_bracket_values + len(ends) + 1
    hist = (
        df.where(c.isNotNull())
        .groupBy(seg.alias("seg"), F.when(inside, c).alias("v"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .limit(cap + 1)
        .collect()
    )
    if len(hist) > cap:
        pairs = [brackets[i // per_rank] for i in range(len(ranks))]
        values = tuple(value_at_rank(df, column, r, a, b, k) for r, (a, b) in zip(ranks, pairs))
        return Quantiles(column, rows, n, values)
    values = sorted((r["v"], r["cnt"]) for r in hist if r["v"] is not None)
    outside = [(r["seg"], r["cnt"]) for r in hist if r["v"] is None]
    out = []
    for i, r in enumerate(ranks):
        a, b = brackets[i // per_rank]
        below = sum(cnt for v, cnt in values if v < a)
        below += sum(cnt for s, cnt in outside if s < len(ends) and ends[s] <= a)
        found, cum = None, below
        if r > below:
            for v, cnt in values:
                if v < a or v > b:
                    continue
                cum += cnt
                if cum >= r:
                    found = v
                    break
        if found is None:
            found = value_at_rank(df, column, r, a, b, k)
        out.append(found)
    return Quantiles(column, rows, n, tuple(out))


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float] = (0.25, 0.75)) -> Quantiles:
    """Exact lower quantiles (smallest v with at least ceil(p*n) values <= v)."""
    q = exact_order_statistics(df, column, probs, lambda n: [rank_target(p, n) for p in probs])
    return q if q.values else Quantiles(column, q.rows, 0, tuple(None for _ in probs))


def interpolation_ranks(p: float, n: int) -> tuple[int, int]:
    """1-based ranks of the two order statistics around position p * (n - 1), 0-based."""
    h = p * (n - 1)
    return math.floor(h) + 1, math.ceil(h) + 1


def interpolate(p: float, n: int, lo: float, hi: float) -> float:
    """The value at position p * (n - 1) between the order statistics ``lo`` and ``hi``."""
    h = p * (n - 1)
    return lo + (h - math.floor(h)) * (hi - lo)


def interpolated_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> Quantiles:
    """Quantiles interpolated linearly between order statistics at position p * (n - 1), 0-based."""
    q = exact_order_statistics(df, column, probs, lambda n: [r for p in probs for r in interpolation_ranks(p, n)])
    if not q.values:
        return Quantiles(column, q.rows, 0, tuple(None for _ in probs))
    vals = tuple(interpolate(p, q.n, q.values[2 * i], q.values[2 * i + 1]) for i, p in enumerate(probs))
    return Quantiles(column, q.rows, q.n, vals)


def quartiles(df: DataFrame, column: str, exact: bool = False, k: int = 2048) -> Quantiles:
    """First and third quartiles of ``column``."""
    if exact:
        return exact_quantiles(df, column, (0.25, 0.75))
    return approx_quantiles(df, column, (0.25, 0.75), k)
