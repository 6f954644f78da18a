"""Confidence intervals of a series' mean and of its mean per unit of deviation.

Daily returns and information coefficients are autocorrelated, so whole blocks of
neighbouring dates are redrawn, not single dates. The series is read as a circle,
so that every date is drawn equally often. One series is one array, no longer than the
calendar. Prefix sums give the sums of any block, so a redraw costs as many
additions as it has blocks.

The draws depend on the seed and the length of the series alone: neither the
partitioning nor the order of the rows changes an interval, and series of one
length are redrawn alike.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERVALS = "mean double, mean_low double, mean_high double, ratio double, ratio_low double, ratio_high double"


def block_starts(n: int, block: int, draws: int, seed: int) -> np.ndarray:
    """Where the blocks of each redraw of ``n`` values start, one row per redraw."""
    return np.random.default_rng([seed, n, block]).integers(0, n, (draws, -(-n // block)))


def redrawn_moments(values: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of each redraw; the last block is cut to the series' length."""
    n = len(values)
    lengths = np.full(starts.shape[1], block)
    lengths[-1] = n - block * (starts.shape[1] - 1)
    centre = values.mean()
    circle = np.concatenate([values, values[:block]]) - centre
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (circle, circle**2))
    total, square = ((s[starts + lengths] - s[starts]).sum(axis=1) for s in (sums, squares))
    variance = np.maximum(square - total**2 / n, 0.0) / (n - 1)
    return total / n + centre, np.sqrt(variance)


def _intervals(values: np.ndarray, block: int, draws: int, level: float, seed: int) -> tuple:
    n = len(values)
    if n < 2:
        return (float(values[0]) if n else None, *[None] * 5)
    block = min(block, n)
    means, deviations = redrawn_moments(values, block_starts(n, block, draws, seed), block)
    tails = [(1 - level) / 2, (1 + level) / 2]
    low, high = np.quantile(means, tails)
    spread = values.std(ddof=1)
    # A redraw of equal values has no deviation but for rounding, and so no ratio.
    varied = deviations > 1e-9 * spread
    if np.ptp(values) == 0 or not varied.any():
        return values.mean(), low, high, None, None, None
    ratio_low, ratio_high = np.quantile(means[varied] / deviations[varied], tails)
    return values.mean(), low, high, values.mean() / spread, ratio_low, ratio_high


def bootstrap_intervals(
    series: DataFrame, col: str, keys: Sequence[str], block: int = 21, draws: int = 1000, level: float = 0.95, seed: int = 1
) -> DataFrame:
    """Per ``keys``: ``n_obs``, the mean of ``col`` and mean / sample deviation (``ratio``), each with its interval.

    ``series`` has one row per ``keys`` and ``date``. Blocks span ``block`` neighbouring
    rows, and a shorter series is one block. NULL values are left out. A series
    of one value has a mean only, and a constant one has no ratio.
    """
    if block < 1 or draws < 1 or not 0 < level < 1:
        raise ValueError("block and draws must be at least 1, and the level between 0 and 1")

    @F.pandas_udf(INTERVALS)
    def intervals(column: pd.Series) -> pd.DataFrame:
        rows = [_intervals(np.asarray(values, dtype=float), block, draws, level, seed) for values in column]
        return pd.DataFrame(rows, columns=[field.split()[0] for field in INTERVALS.split(", ")], dtype=float)

    days = F.sort_array(F.collect_list(F.when(F.col(col).isNotNull(), F.struct("date", F.col(col).cast("double").alias("x")))))
    return (
        series.groupBy(*keys).agg(F.transform(days, lambda day: day["x"]).alias("_values"))
        .select(*keys, F.size("_values").cast("long").alias("n_obs"), intervals("_values").alias("_found"))
        .select(*keys, "n_obs", "_found.*")
    )


__all__ = ["block_starts", "bootstrap_intervals", "redrawn_moments"]
