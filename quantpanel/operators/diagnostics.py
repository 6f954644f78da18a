"""Profiles of a signal column: coverage, summary statistics, histogram, sketches.

Exact quartiles avoid gathering a whole column in one task. A quantile sketch
(``percentile_approx``, rank error at most ``n / accuracy``) first brackets each
wanted order statistic; a second pass counts the values below each bracket and
returns the distinct values inside it with their counts. Only those few
hundred values reach the driver, and the interpolation is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

SKETCH_ACCURACY = 1_000_000


def date_coverage(df: DataFrame) -> DataFrame:
    """First date, last date and exact number of distinct dates; NULL, NULL, 0 on empty input."""
    return df.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_dates"),
    )


def _order_statistics(df: DataFrame, col: str, positions: Sequence[int], n: int) -> dict[int, float]:
    """Exact values at 1-based sorted positions of the non-NULL ``col`` values."""
    x = F.col(col)
    margin = 2 * math.ceil(n / SKETCH_ACCURACY) + 2
    probs = []
    for k in positions:
        probs.append(min(max((k - margin) / n, 0.0), 1.0))
        probs.append(min(max((k + margin) / n, 0.0), 1.0))
    bounds = df.agg(F.percentile_approx(x, probs, SKETCH_ACCURACY).alias("b")).first()["b"]
    brackets = [(bounds[2 * i], bounds[2 * i + 1]) for i in range(len(positions))]
    below = [F.count(F.when(x < lo, 1)).alias(f"below_{i}") for i, (lo, _) in enumerate(brackets)]
    counts_below = df.agg(*below).first()
    inside = None
    for lo, hi in brackets:
        cond = x.between(lo, hi)
        inside = cond if inside is None else inside | cond
    values = sorted(
        (row["v"], row["c"])
        for row in df.where(inside).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c")).collect()
    )
    out: dict[int, float] = {}
    for i, k in enumerate(positions):
        lo, hi = brackets[i]
        seen = counts_below[f"below_{i}"]
        found = None
        for v, c in values:
            if v < lo or v > hi:
                continue
            seen += c
            if seen >= k:
                found = v
                break
        if found is None or counts_below[f"below_{i}"] >= k:
            # The sketch bound failed to bracket the position; fall back to Spark's exact percentile.
            p = (k - 1) / (n - 1) if n > 1 else 0.0
            found = df.agg(F.percentile(x, p).alias("q")).first()["q"]
        out[k] = found
    return out


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> tuple[int, list[float | None]]:
    """Count of non-NULL values and their quantiles, interpolating linearly
    between order statistics at position ``1 + p (n - 1)``."""
    values = df.select(col).where(F.col(col).isNotNull())
    n = values.count()
    if n == 0:
        return 0, [None for _ in probs]
    positions = set()
    plan = []
    for p in probs:
        pos = 1 + p * (n - 1)
        k = math.floor(pos)
        frac = pos - k
        positions.add(k)
        if frac > 0 and k < n:
            positions.add(k + 1)
        plan.append((k, frac))
    stats = _order_statistics(values, col, sorted(positions), n)
    result = []
    for k, frac in plan:
        if frac > 0 and k < n:
            result.append(stats[k] + frac * (stats[k + 1] - stats[k]))
        else:
            result.append(stats[k])
    return n, result


SUMMARY_SCHEMA = StructType(
    [
        StructField("count", LongType()),
        StructField("mean", DoubleType()),
        StructField("std", DoubleType()),
        StructField("min", DoubleType()),
        StructField("q25", DoubleType()),
        StructField("median", DoubleType()),
        StructField("q75", DoubleType()),
        StructField("max", DoubleType()),
    ]
)


def summary_stats(df: DataFrame, col: str = "signal") -> DataFrame:
    """One row: count, mean, sample std, min, exact quartiles, max of non-NULL values."""
    x = F.col(col)
    moments = df.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ).first()
    _, (q25, median, q75) = exact_quantiles(df, col, [0.25, 0.5, 0.75])
    row = (
        moments["count"],
        moments["mean"],
        moments["std"],
        moments["min"],
        q25,
        median,
        q75,
        moments["max"],
    )
    return df.sparkSession.createDataFrame([row], SUMMARY_SCHEMA)


def histogram(df: DataFrame, col: str = "signal", bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins over ``[min, max]``; the last bin holds the max.

    Equal bounds widen to ``lo - 0.5, hi + 0.5``. Bin ``i`` covers
    ``[lo + (i-1) w, lo + i w)``; a value sitting on an edge after rounding is
    moved to the bin those edges name. Every bin appears, empty ones with 0.
    """
    x = F.col(col)
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    lo_c, w_c = F.lit(lo), F.lit(width)
    guess = F.least(F.greatest(F.floor((F.col("x") - lo_c) / w_c).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower = lo_c + (guess - 1) * w_c
    upper = lo_c + guess * w_c
    fixed = (
        F.when((F.col("x") < lower) & (guess > 1), guess - 1)
        .when((F.col("x") >= upper) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    counts = values.select(fixed.alias("bin")).groupBy("bin").count()
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (lo_c + (F.col("bin") - 1) * w_c).alias("lower"),
            (lo_c + F.col("bin") * w_c).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def approx_quantiles(
    df: DataFrame, col: str, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99), accuracy: int = 10_000
) -> DataFrame:
    """Sketch percentiles: rank error at most ``n / accuracy``, monotone in ``p``."""
    probs = [p / 100 for p in percentiles]
    arr = F.percentile_approx(F.col(col), probs, accuracy)
    pcts = F.array(*[F.lit(int(p)) for p in percentiles])
    return df.agg(F.arrays_zip(pcts.alias("percentile"), arr.alias("value")).alias("z")).select(
        F.inline("z")
    )


def approx_distinct_by_year(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar year, HyperLogLog++ estimates of distinct assets and of
    universe members."""
    b = F.col("barrid")
    return panel.groupBy(F.year("date").cast("int").alias("year")).agg(
        F.approx_count_distinct(b, rsd).alias("assets"),
        F.approx_count_distinct(F.when(F.col("in_universe"), b), rsd).alias("universe_assets"),
    )


__all__ = [
    "approx_distinct_by_year",
    "approx_quantiles",
    "date_coverage",
    "exact_quantiles",
    "histogram",
    "summary_stats",
]
