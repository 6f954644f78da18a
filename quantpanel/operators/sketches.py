"""Daily sketches of a signal: any span of dates is profiled without reading the signal again.

A day's sketch holds its row count, a distinct-count sketch of the assets (HyperLogLog)
and a quantile sketch of the values (KLL). Sketches merge: those of a year or of the whole
history are unions of daily ones, with the same error as a sketch of all the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_SIZE = 12  # 4096 registers: a standard error of 1.6 %
KLL_SIZE = 400  # a rank error of 0.7 % at 99 % confidence
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def daily_sketches(df: DataFrame, col: str = "alpha") -> DataFrame:
    """Per date: ``n_rows``, ``assets`` and ``values``, the sketches of ``barrid`` and ``col``; NULL values are left out."""
    return df.where(F.col(col).isNotNull()).groupBy("date").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("barrid", HLL_LG_SIZE).alias("assets"),
        F.kll_sketch_agg_double(F.col(col).cast("double"), KLL_SIZE).alias("values"),
    )


def profile(sketches: DataFrame, span: Column, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
    """Per ``span`` of dates: dates, rows, approximate number of assets and percentiles ``p1, p5, ..``.

    ``span`` is any expression of ``date``, such as its year. Only stored sketches are read.
    """
    merged = sketches.groupBy(span.alias("span")).agg(
        F.count("*").alias("n_dates"), F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("assets")).alias("n_assets"),
        F.kll_merge_agg_double("values", KLL_SIZE).alias("_values"),
    )
    found = [F.kll_sketch_get_quantile_double("_values", F.lit(p / 100)).alias(f"p{p}") for p in percentiles]
    return merged.select("span", "n_dates", "n_rows", "n_assets", *found)


__all__ = ["PERCENTILES", "daily_sketches", "profile"]
