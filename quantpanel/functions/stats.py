"""Aggregate expressions for return series.

A return series is one value per date. These builders give the aggregates used
by every performance table: annualised mean and volatility, Sharpe ratios and
compounded total return. They are plain ``groupBy().agg`` expressions, so Spark
computes them with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quantpanel.functions.columns import SQRT_TRADING_DAYS, TRADING_DAYS, col_, safe_log1p


def total_return(r: str | Column) -> Column:
    """``exp(sum ln(1 + r)) - 1``; -1 once any return is at or below -1."""
    r = col_(r)
    return F.when(F.min(r) <= -1, F.lit(-1.0)).otherwise(F.expm1(F.sum(safe_log1p(r))))


def compounded_return(r: str | Column) -> Column:
    """``prod(1 + r) - 1``, exact for any return."""
    return F.product(1 + col_(r)) - 1


def annual_return(r: str | Column) -> Column:
    return F.avg(col_(r)) * TRADING_DAYS


def annual_vol(r: str | Column) -> Column:
    return F.stddev_samp(col_(r)) * SQRT_TRADING_DAYS


def daily_sharpe(r: str | Column) -> Column:
    """Mean over sample standard deviation, not annualised; NULL on zero spread."""
    r = col_(r)
    sd = F.stddev_samp(r)
    return F.when(sd != 0, F.avg(r) / sd)


def annual_sharpe(r: str | Column) -> Column:
    """Annualised return over annualised volatility; NULL on zero spread."""
    r = col_(r)
    sd = F.stddev_samp(r)
    return F.when(sd != 0, F.avg(r) * TRADING_DAYS / (sd * SQRT_TRADING_DAYS))


def information_ratio(ic: str | Column) -> Column:
    """Mean over sample standard deviation of an IC series, not annualised."""
    ic = col_(ic)
    sd = F.stddev_samp(ic)
    return F.when(sd != 0, F.avg(ic) / sd)


def series_metrics(r: str | Column, sharpe: str = "daily") -> list[Column]:
    """``n_obs, annual_return, annual_vol, sharpe_ratio, total_return`` of a series."""
    sharpe_col = daily_sharpe(r) if sharpe == "daily" else annual_sharpe(r)
    return [
        F.count(col_(r)).alias("n_obs"),
        annual_return(r).alias("annual_return"),
        annual_vol(r).alias("annual_vol"),
        sharpe_col.alias("sharpe_ratio"),
        total_return(r).alias("total_return"),
    ]
