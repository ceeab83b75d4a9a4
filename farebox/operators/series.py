"""Forecasts and change points of one bounded series, such as the hourly or daily trips of a zone."""

from __future__ import annotations

import numpy as np


def seasonal_forecast(values: np.ndarray, ahead: int, season: int = 168, level_rate: float = 0.01, season_rate: float = 0.1) -> np.ndarray:
    """The next ``ahead`` values by exponential smoothing of a level and an additive season, at least 0.

    The first season sets the start; every later value then moves the level and its place in the season.
    """
    level = float(values[:season].mean())
    seasonal = [float(v) - level for v in values[:season]]
    for i, x in enumerate(values[season:].tolist(), season):
        s = seasonal[i % season]
        level = level_rate * (x - s) + (1 - level_rate) * level
        seasonal[i % season] = season_rate * (x - level) + (1 - season_rate) * s
    return np.maximum(0.0, level + np.array([seasonal[i % season] for i in range(len(values), len(values) + ahead)]))


def without_weekdays(values: np.ndarray) -> np.ndarray:
    """Daily values with the difference between each weekday's mean and the whole mean taken out."""
    week = np.arange(len(values)) % 7
    return values - np.array([values[week == d].mean() for d in range(min(7, len(values)))])[week] + values.mean()


def weekly_noise(values: np.ndarray) -> float:
    """The variance of daily values around their season, from the differences between equal weekdays."""
    return float(((values[7:] - values[:-7]) ** 2).mean()) / 2


def level_periods(values: np.ndarray, penalty: float, shortest: int = 14) -> list[int]:
    """Where each period of constant level begins, the first at 0.

    No other cut into periods of at least ``shortest`` values has a lower sum of squared distances from the period's mean
    plus ``penalty`` per cut. Among equally good ones (to a relative 1e-10) the one with the fewest cuts is taken, and then the earliest cut.
    """
    y = values - values.mean()
    n, sums, squares = len(y), np.concatenate([[0.0], y.cumsum()]), np.concatenate([[0.0], (y**2).cumsum()])
    slack = 1e-10 * max(squares[-1], 1e-300)
    cost, cuts, begins = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = -penalty  # the first period needs no cut
    for end in range(shortest, n + 1):
        start = np.arange(0, end - shortest + 1)
        total = cost[start] + penalty + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        good = start[total <= total.min() + slack]
        best = good[np.argmin(cuts[good] + (good > 0))]
        cost[end], cuts[end], begins[end] = total[best], cuts[best] + (best > 0), best
    periods, end = [], n
    while end > 0:
        end = int(begins[end])
        periods.append(end)
    return periods[::-1]
