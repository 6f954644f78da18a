"""Portfolio performance from stored weights.

Weights are the large input (runs x dates x assets). They meet the panel's next
returns in one equi-join on ``(date, barrid)`` and are immediately reduced to
one row per ``(run_id, date)`` with map-side partial sums. Everything after
that (paths, drawdowns, rolling statistics, summaries) works on those daily
series, whose partitions hold one run each and never exceed the calendar.
Windows keyed by ``(run_id, barrid)`` (turnover) are likewise bounded by the
calendar, so a run holding a large share of the rows does not make a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.functions.columns import SQRT_TRADING_DAYS, TRADING_DAYS, safe_log1p
from quantpanel.functions.stats import annual_sharpe, compounded_return, series_metrics

RUN = ("run_id",)


def _series(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def _running(keys: Sequence[str]) -> Window:
    return _series(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _trailing(keys: Sequence[str], n: int) -> Window:
    return _series(keys).rowsBetween(-(n - 1), Window.currentRow)


def attach_next_returns(weights: DataFrame, forward: DataFrame) -> DataFrame:
    """Weights with the asset's next return; unknown assets and missing returns give NULL."""
    return weights.join(forward.select("date", "barrid", "next_return"), ["date", "barrid"], "left")


def portfolio_returns(weighted: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    """Per run and date, ``sum(weight * next_return)``, a NULL return adding 0."""
    contrib = F.col("weight") * F.coalesce(F.col("next_return"), F.lit(0.0))
    return weighted.groupBy(*keys, "date").agg(F.sum(contrib).alias("return"))


def leverage(weights: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    """Per run and date, gross leverage ``sum(|weight|)``."""
    return weights.groupBy(*keys, "date").agg(F.sum(F.abs("weight")).alias("leverage"))


def cumulative_log_return(
    returns: DataFrame, keys: Sequence[str] = RUN, out: str = "cumulative_log_return"
) -> DataFrame:
    """Running sum of ``ln(1 + return)`` per run; NULL from a wipe-out day on."""
    w = _running(keys)
    r = F.col("return")
    wiped = F.max(F.when(r <= -1, 1)).over(w)
    return returns.withColumn(out, F.when(wiped.isNull(), F.sum(safe_log1p(r)).over(w)))


def drawdown(cum: DataFrame, keys: Sequence[str] = RUN, col: str = "cumulative_log_return") -> DataFrame:
    """``exp(L - running max of L) - 1``; the peak starts at the first date."""
    peak = F.max(F.col(col)).over(_running(keys))
    return cum.withColumn("drawdown", F.expm1(F.col(col) - peak))


def returns_summary(returns: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    return returns.groupBy(*keys).agg(*series_metrics("return", sharpe="annual"))


def leverage_summary(lev: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    x = F.col("leverage")
    return lev.groupBy(*keys).agg(
        F.count(x).alias("n_obs"),
        F.avg(x).alias("mean_leverage"),
        F.min(x).alias("min_leverage"),
        F.max(x).alias("max_leverage"),
        F.stddev_samp(x).alias("std_leverage"),
    )


def underwater_spells(dd: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    """Drawdown episodes: maximal runs of consecutive dates below 0 (NULL rows ignored).

    Gaps and islands: a running count of at-peak rows labels each block; a
    block is one at-peak date (the episode's peak) and the dates under water
    after it. The recovery is the next block's peak date.
    """
    clean = dd.where(F.col("drawdown").isNotNull())
    at_peak = F.col("drawdown") >= 0
    blocks = clean.withColumn(
        "_block", F.sum(F.when(at_peak, 1).otherwise(0)).over(_running(keys))
    )
    under = F.col("drawdown") < 0
    per_block = blocks.groupBy(*keys, "_block").agg(
        F.min(F.when(at_peak, F.col("date"))).alias("peak_date"),
        F.min_by(F.col("date"), F.when(under, F.struct(F.col("drawdown"), F.col("date")))).alias(
            "trough_date"
        ),
        F.min(F.when(under, F.col("drawdown"))).alias("depth"),
        F.count(F.when(under, 1)).alias("length"),
    )
    following = Window.partitionBy(*keys).orderBy("_block")
    return (
        per_block.withColumn("recovery_date", F.lead("peak_date").over(following))
        .where(F.col("length") > 0)
        .select(*keys, "peak_date", "trough_date", "recovery_date", "depth", "length")
    )


def drawdown_summary(dd: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    """Mean, worst and latest drawdown and the longest spell under water."""
    clean = dd.where(F.col("drawdown").isNotNull())
    stats = clean.groupBy(*keys).agg(
        F.avg("drawdown").alias("mean_drawdown"),
        F.min("drawdown").alias("max_drawdown"),
        F.max_by("drawdown", "date").alias("current_drawdown"),
    )
    longest = underwater_spells(dd, keys).groupBy(*keys).agg(F.max("length").alias("longest_underwater"))
    return stats.join(longest, list(keys), "left").withColumn(
        "longest_underwater", F.coalesce(F.col("longest_underwater"), F.lit(0)).cast("long")
    )


def daily_turnover(weights: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    """Per run and date, ``sum |w - w on the asset's previous row in the run|``.

    Entries and exits add nothing; a returning asset compares with its last
    row; a date without any comparable asset (the first) is 0. Not halved.
    """
    per_asset = Window.partitionBy(*keys, "barrid").orderBy("date")
    change = F.abs(F.col("weight") - F.lag("weight").over(per_asset))
    return (
        weights.withColumn("_chg", change)
        .groupBy(*keys, "date")
        .agg(F.coalesce(F.sum("_chg"), F.lit(0.0)).alias("two_sided_turnover"))
    )


def rolling_mean(
    df: DataFrame, col: str, n: int, out: str, keys: Sequence[str] = RUN
) -> DataFrame:
    """Mean over this row and the series' ``n - 1`` previous rows; NULL before row ``n``."""
    full = F.row_number().over(_series(keys)) >= n
    return df.withColumn(out, F.when(full, F.avg(col).over(_trailing(keys, n))))


def turnover_summary(rolling: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    x = F.col("rolling_turnover")
    return rolling.groupBy(*keys).agg(
        F.avg(x).alias("mean_turnover"), F.min(x).alias("min_turnover"), F.max(x).alias("max_turnover")
    )


def rolling_sharpe(returns: DataFrame, n: int = TRADING_DAYS, keys: Sequence[str] = RUN) -> DataFrame:
    """Trailing ``sqrt(252) * mean / sample std`` over ``n`` rows; NULL before row ``n``
    or on zero deviation."""
    w = _trailing(keys, n)
    r = F.col("return")
    sd = F.stddev_samp(r).over(w)
    full = F.row_number().over(_series(keys)) >= n
    return returns.withColumn(
        "rolling_sharpe", F.when(full & (sd != 0), F.avg(r).over(w) / sd * SQRT_TRADING_DAYS)
    )


def rolling_beta(
    paired: DataFrame, x: str, y: str = "return", n: int = TRADING_DAYS, keys: Sequence[str] = RUN
) -> DataFrame:
    """Trailing ``cov(y, x) / var(x)`` over ``n`` rows; NULL unless all ``n``
    pairs are complete, or on zero variance."""
    w = _trailing(keys, n)
    xc, yc = F.col(x), F.col(y)
    both = xc.isNotNull() & yc.isNotNull()
    complete = F.sum(F.when(both, 1).otherwise(0)).over(w) == n
    full = F.row_number().over(_series(keys)) >= n
    var = F.var_samp(xc).over(w)
    return paired.withColumn(
        "market_beta", F.when(full & complete & (var != 0), F.covar_samp(yc, xc).over(w) / var)
    )


def monthly_returns(returns: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    """Compounded return per calendar month and the number of dates in it."""
    month = F.trunc("date", "month").alias("month")
    return returns.groupBy(*keys, month).agg(
        compounded_return("return").alias("monthly_return"), F.count(F.lit(1)).alias("n_days")
    )


def yearly_performance(returns: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    """Per calendar year: n_obs, annualised return, vol, Sharpe and compounded return."""
    r = F.col("return")
    return returns.groupBy(*keys, F.year("date").cast("int").alias("year")).agg(
        F.count(r).alias("n_obs"),
        (F.avg(r) * TRADING_DAYS).alias("annual_return"),
        (F.stddev_samp(r) * SQRT_TRADING_DAYS).alias("annual_vol"),
        annual_sharpe(r).alias("sharpe_ratio"),
        compounded_return(r).alias("total_return"),
    )


def asset_contribution(weighted: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    """Per run and asset: ``sum(weight * next_return)``, dates held, mean weight."""
    contrib = F.col("weight") * F.coalesce(F.col("next_return"), F.lit(0.0))
    return weighted.groupBy(*keys, "barrid").agg(
        F.sum(contrib).alias("contribution"),
        F.count(F.lit(1)).alias("n_days"),
        F.avg("weight").alias("mean_weight"),
    )


def exposures_daily(weights_with_beta: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    """Net, gross and beta exposure and long/short counts per run and date."""
    w = F.col("weight")
    return weights_with_beta.groupBy(*keys, "date").agg(
        F.sum(w).alias("net"),
        F.sum(F.abs(w)).alias("gross"),
        F.sum(w * F.col("predicted_beta")).alias("beta_exposure"),
        F.count(F.when(w > 0, 1)).alias("n_long"),
        F.count(F.when(w < 0, 1)).alias("n_short"),
    )


__all__ = [
    "asset_contribution",
    "attach_next_returns",
    "cumulative_log_return",
    "daily_turnover",
    "drawdown",
    "drawdown_summary",
    "exposures_daily",
    "leverage",
    "leverage_summary",
    "monthly_returns",
    "portfolio_returns",
    "returns_summary",
    "rolling_beta",
    "rolling_mean",
    "rolling_sharpe",
    "turnover_summary",
    "underwater_spells",
    "yearly_performance",
]
