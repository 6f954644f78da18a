"""The whole research workflow in one job, with every figure in one table."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.plans.backtests import run_backtest
from quantpanel.plans.common import forward_panel, signal_with_forward
from quantpanel.plans.portfolios import SINGLE_PORTFOLIO, portfolio_report
from quantpanel.plans.research import store_signal_report
from quantpanel.sources.sinks import fresh_dir, store_tables
from quantpanel.sources.tables import path_of, read_factor_returns


def figures(table: DataFrame, section: str, item: str | Column, metrics: list[str] | None = None) -> DataFrame:
    """``section, item, metric, value`` for the named columns of a table (all numbers by default), nulls kept."""
    names = metrics or [c for c, kind in table.dtypes if kind in ("double", "bigint", "int") and c != "run_id"]
    label = F.lit(item) if isinstance(item, str) else item.cast("string")
    values = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in names])
    return table.select(F.lit(section).alias("section"), label.alias("item"), F.inline(values))


def coefficients(table: DataFrame, section: str, item: str | Column) -> DataFrame:
    """One figure per term of a regression."""
    label = F.lit(item) if isinstance(item, str) else item
    return table.select(F.lit(section).alias("section"), label.alias("item"), F.col("term").alias("metric"), F.col("coefficient").alias("value"))


def research_report(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Signal, its evaluation, its backtest and that portfolio's evaluation: ``section, item, metric, value``.

    The signal, the weights (one output per year) and all tables of both reports
    are written under ``out_dir`` (a fresh folder in the work dir by default). An
    empty signal stops the job before the backtest and gives no figures.
    """
    out = out_dir or fresh_dir(spark, "research_report")
    factors = read_factor_returns(spark, path_of(table_dir, "factor_returns"))
    signal = signal_with_forward(spark, table_dir)
    tables = store_signal_report(signal, os.path.join(out, "signal_report"), factors=factors)
    if tables["signal"].isEmpty():
        return spark.createDataFrame([], "section string, item string, metric string, value double")
    weights = run_backtest(tables["signal"], os.path.join(out, "weights"))
    held = weights.where("weight is not null").withColumn("run_id", F.lit(SINGLE_PORTFOLIO).cast("long"))
    report = portfolio_report(held, forward_panel(spark, table_dir, columns=[]), tables["signal"], factors)
    portfolio = store_tables(spark, report, os.path.join(out, "portfolio_report"))
    parts = [
        figures(tables["coverage"], "coverage", "signal", ["n_dates"]),
        figures(portfolio["coverage"], "coverage", "weights", ["n_dates"]),
        figures(tables["summary_stats"], "signal", "all"),
        figures(tables["histogram"], "histogram", F.col("bin"), ["count"]),
        figures(tables["metrics"], "quantile", F.col("quantile")),
        figures(tables["scorecard"], "scorecard", "all"),
        coefficients(tables["factor_regression"], "quantile_regression", F.col("quantile")),
        *[figures(portfolio[f"{part}_summary"], "portfolio", part) for part in ("returns", "drawdown", "leverage", "turnover")],
        coefficients(portfolio["factor_regression"], "portfolio_regression", "all"),
    ]
    return reduce(DataFrame.unionByName, parts)


__all__ = ["research_report"]
