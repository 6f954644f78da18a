"""Information coefficients: per-date correlation of a signal with later returns.

The rank IC ranks both sides within each date. The average rank of a tie group
is ``(rank() + count(*) over the default RANGE frame) / 2``: the first is the
lowest position of the group, the second the highest. Both use one window
specification, so each side costs one sort inside the date partition. The
correlation is ``covar_samp / (stddev_samp * stddev_samp)``, which Spark merges
across partial aggregates exactly, and is NULL on a constant side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.functions.stats import information_ratio


def _pearson(x: Column, y: Column) -> Column:
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))


def daily_ic(
    df: DataFrame,
    signal_col: str = "alpha",
    return_col: str = "next_return",
    method: str = "rank",
    keys: tuple[str, ...] = ("date",),
) -> DataFrame:
    """One row per ``keys`` group (by default per date): ``ic``.

    Pairs need both values non-NULL. ``method='rank'`` is Spearman with ties at
    their mean rank; ``'pearson'`` is the plain correlation. NULL with fewer than
    two pairs or a constant side. Groups without pairs still get a row.
    """
    s, r = F.col(signal_col), F.col(return_col)
    paired = s.isNotNull() & r.isNotNull()
    df = df.withColumn("_paired", paired)
    if method == "rank":
        within = Window.partitionBy(*keys, "_paired")
        rs = within.orderBy(s)
        rr = within.orderBy(r)
        df = df.withColumns(
            {
                "_x": (F.rank().over(rs) + F.count(F.lit(1)).over(rs)) / 2.0,
                "_y": (F.rank().over(rr) + F.count(F.lit(1)).over(rr)) / 2.0,
            }
        )
    elif method == "pearson":
        df = df.withColumns({"_x": s, "_y": r})
    else:
        raise ValueError(f"unknown IC method {method!r}")
    x = F.when(F.col("_paired"), F.col("_x"))
    y = F.when(F.col("_paired"), F.col("_y"))
    return df.groupBy(*keys).agg(_pearson(x, y).alias("ic"))


def ic_summary(ics: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``ic_mean, ic_std, icir, n_dates`` over non-NULL ICs; ``icir`` not annualised."""
    ic = F.col("ic")
    aggs = [
        F.avg(ic).alias("ic_mean"),
        F.stddev_samp(ic).alias("ic_std"),
        information_ratio(ic).alias("icir"),
        F.count(ic).alias("n_dates"),
    ]
    return ics.groupBy(*keys).agg(*aggs)


def cumulative_ic(ics: DataFrame) -> DataFrame:
    """Running total of ``ic`` in date order, a NULL IC counting as 0.

    The input holds one row per date, so the unpartitioned window stays at the
    size of the calendar.
    """
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ics.select(
        "date", "ic", F.sum(F.coalesce(F.col("ic"), F.lit(0.0))).over(running).alias("cumulative_ic")
    )


__all__ = ["cumulative_ic", "daily_ic", "ic_summary"]
