"""Equal-weight quantile portfolios of a signal.

Bins come from ``ntile`` over each date's cross-section, ordered by the signal
and then by asset id so ties break the same way every run. The per-date
returns are a conditional aggregation (one ``avg(when(bin = k))`` per bin)
grouped by ``date``; after the cross-sectional exchange of the signal this
reuses the same partitioning, so building the wide table adds no shuffle.
Everything after that holds one row per date and series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.functions.columns import safe_log1p
from quantpanel.functions.stats import series_metrics


def series_labels(num_bins: int) -> list[str]:
    return [f"p_{k}" for k in range(1, num_bins + 1)] + ["spread"]


def assign_quantiles(
    df: DataFrame, signal_col: str = "alpha", num_bins: int = 5, out: str = "bin", keys: Sequence[str] = ("date",)
) -> DataFrame:
    """Per date (or other ``keys``), bins ``1..num_bins`` by ascending signal then ``barrid``.

    Rows with a NULL signal are left out. Bin sizes differ by at most one,
    larger bins first; bin 1 holds the lowest signal.
    """
    if num_bins < 1:
        raise ValueError("num_bins must be at least 1")
    order = Window.partitionBy(*keys).orderBy(F.col(signal_col), F.col("barrid"))
    return df.where(F.col(signal_col).isNotNull()).withColumn(
        out, F.ntile(num_bins).over(order).cast("int")
    )


def assign_by_reference(
    df: DataFrame, reference: str, signal_col: str = "alpha", num_bins: int = 5, out: str = "bin", keys: Sequence[str] = ("date",)
) -> DataFrame:
    """Bins ``1..num_bins`` by the breakpoints of the rows that the boolean column ``reference`` marks.

    Breakpoint ``j`` is the lowest signal with at least ``j / num_bins`` of the date's reference
    rows at or below it; a row's bin is one more than the breakpoints below its signal.
    Counts of the reference rows below each row say the same without a join to the breakpoints.
    Equal signals share a bin. Rows with a NULL signal are left out, and so are dates without reference rows.
    """
    if num_bins < 1:
        raise ValueError("num_bins must be at least 1")
    marked = F.count(F.when(F.col(reference), 1))
    at_most = Window.partitionBy(*keys).orderBy(signal_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    below = marked.over(at_most) - marked.over(Window.partitionBy(*keys, signal_col))
    counted = df.where(F.col(signal_col).isNotNull()).withColumns({"_below": below, "_all": marked.over(Window.partitionBy(*keys))})
    passed = F.floor(F.col("_below") * num_bins / F.col("_all"))
    return (
        counted.where("_all > 0").withColumn(out, F.least(F.lit(num_bins), passed + 1).cast("int")).drop("_below", "_all")
    )


def quantile_returns(
    binned: DataFrame,
    num_bins: int = 5,
    return_col: str = "next_return",
    bin_col: str = "bin",
    keys: Sequence[str] = ("date",),
) -> DataFrame:
    """Wide table, one row per date (or other ``keys``): ``p_1..p_N`` and ``spread = p_N - p_1``.

    ``p_k`` is the mean of the non-NULL returns in bin ``k`` that date, NULL if
    none; dates with NULL values are kept.
    """
    r = F.col(return_col)
    means = [F.avg(F.when(F.col(bin_col) == k, r)).alias(f"p_{k}") for k in range(1, num_bins + 1)]
    wide = binned.groupBy(*keys).agg(*means)
    return wide.withColumn("spread", F.col(f"p_{num_bins}") - F.col("p_1"))


def complete_dates(wide: DataFrame) -> DataFrame:
    """Drop dates on which any series is NULL (a bin was empty or returnless)."""
    return wide.dropna()


def select_series(long: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep the named series of a long return table, or drop some (e.g. a benchmark)."""
    out = long if include is None else long.where(F.col("quantile").isin(*include))
    return out.where(~F.col("quantile").isin(*exclude)) if exclude else out


def unpivot_returns(wide: DataFrame, series: Sequence[str] | None = None) -> DataFrame:
    """Wide ``(date, p_1.., spread)`` to long ``(date, quantile, return)``; keeps NULLs."""
    cols = list(series) if series is not None else [c for c in wide.columns if c != "date"]
    return wide.unpivot(["date"], cols, "quantile", "return")


def cumulative_log_returns(
    long: DataFrame,
    keys: Sequence[str] = ("quantile",),
    return_col: str = "return",
    out: str = "cum_return",
    scale: float = 100.0,
) -> DataFrame:
    """Per series in date order, ``scale * running sum of ln(1 + r)``.

    A return at or below -1 makes the value NULL from that date on; a NULL
    return gives NULL on its own row only. The window holds one row per date
    and series, so its partitions stay small.
    """
    running = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    r = F.col(return_col)
    wiped = F.max(F.when(r <= -1, 1)).over(running)
    path = F.sum(safe_log1p(r)).over(running) * scale
    return long.withColumn(out, F.when(r.isNotNull() & wiped.isNull(), path))


def quantile_metrics(long: DataFrame, exclude: Sequence[str] = ("bmk_return",)) -> DataFrame:
    """Per series: ``annual_return, annual_vol, sharpe_ratio`` (daily),
    ``total_return, n_obs``, over non-NULL returns."""
    clean = select_series(long, exclude=exclude).where(F.col("return").isNotNull())
    return (
        clean.groupBy("quantile")
        .agg(*series_metrics("return", sharpe="daily"))
        .select("quantile", "annual_return", "annual_vol", "sharpe_ratio", "total_return", "n_obs")
    )


def quantile_performance(
    signal: DataFrame,
    num_bins: int = 5,
    signal_col: str = "alpha",
    return_col: str = "next_return",
) -> DataFrame:
    """Bins, wide returns, complete dates only, then per-series metrics."""
    wide = complete_dates(
        quantile_returns(assign_quantiles(signal, signal_col, num_bins), num_bins, return_col)
    )
    return quantile_metrics(unpivot_returns(wide, series_labels(num_bins)))


__all__ = [
    "assign_by_reference",
    "assign_quantiles",
    "complete_dates",
    "cumulative_log_returns",
    "quantile_metrics",
    "quantile_performance",
    "quantile_returns",
    "select_series",
    "series_labels",
    "unpivot_returns",
]
