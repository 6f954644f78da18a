"""Jobs over stored backtest weights: returns, risk, turnover and attribution.

Each job takes ``(spark, table_dir)`` and reads ``run_weights`` (and the panel,
factor or risk-model tables it needs) from ``table_dir``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantpanel.functions.stats import series_metrics
from quantpanel.operators import performance as perf
from quantpanel.operators import regression
from quantpanel.operators.configs import parse_backtest_configs as parse_configs
from quantpanel.operators.diagnostics import date_coverage
from quantpanel.operators.ic import cumulative_ic, daily_ic, ic_summary
from quantpanel.operators.mvo import ZERO_BETA, ZERO_INVESTMENT
from quantpanel.operators.risk import factor_risk_decomposition as risk_split
from quantpanel.operators.samples import SAMPLE_CUTOFF, sample_split
from quantpanel.plans.common import (
    forward_panel,
    run_weights,
    signal_with_forward,
    weighted_returns,
    with_panel_fields,
)
from quantpanel.sources.panel import read_signal, require_rows
from quantpanel.sources.sinks import fresh_dir, materialize, store_tables
from quantpanel.sources.tables import (
    clean_exposures,
    clean_run_weights,
    path_of,
    read_backtest_runs,
    read_exposures,
    read_factor_covariance,
    read_factor_returns,
    read_run_weights,
    read_year_weights,
)

CONSTRAINT_TOLERANCE = 1e-4


def portfolio_daily_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's daily return: sum of weight times the asset's next return."""
    return perf.portfolio_returns(weighted_returns(spark, table_dir))


def portfolio_leverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's daily gross leverage, the sum of absolute weights."""
    return perf.leverage(run_weights(spark, table_dir))


def portfolio_cumulative_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's running sum of daily log returns."""
    return perf.cumulative_log_return(portfolio_daily_returns(spark, table_dir)).select(
        "run_id", "date", "cumulative_log_return"
    )


def portfolio_drawdown(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's daily drawdown from its running peak of cumulative log return."""
    cum = perf.cumulative_log_return(portfolio_daily_returns(spark, table_dir))
    return perf.drawdown(cum).select("run_id", "date", "drawdown")


def returns_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run: count, annualised return, volatility, Sharpe ratio and total return."""
    return perf.returns_summary(portfolio_daily_returns(spark, table_dir)).select(
        "run_id", "n_obs", "annual_return", "annual_vol", "sharpe_ratio", "total_return"
    )


def drawdown_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run: mean, worst and latest drawdown and the longest spell under water."""
    return perf.drawdown_summary(portfolio_drawdown(spark, table_dir))


def drawdown_episodes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's drawdown episodes with peak, trough, recovery, depth and length."""
    return perf.underwater_spells(portfolio_drawdown(spark, table_dir))


def leverage_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run: count, mean, min, max and sample deviation of daily leverage."""
    return perf.leverage_summary(portfolio_leverage(spark, table_dir))


def daily_turnover(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's daily two-sided turnover against each asset's previous weight."""
    return perf.daily_turnover(run_weights(spark, table_dir))


def rolling_turnover(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's 252-date trailing mean of daily turnover."""
    daily = perf.daily_turnover(run_weights(spark, table_dir))
    return perf.rolling_mean(daily, "two_sided_turnover", 252, "rolling_turnover").select(
        "run_id", "date", "rolling_turnover"
    )


def turnover_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run: mean, min and max of the 252-date rolling turnover."""
    return perf.turnover_summary(rolling_turnover(spark, table_dir))


def rolling_portfolio_sharpe(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's trailing 252-date annualised Sharpe ratio."""
    return perf.rolling_sharpe(portfolio_daily_returns(spark, table_dir)).select(
        "run_id", "date", "rolling_sharpe"
    )


def _paired_factors(spark: SparkSession, table_dir: str) -> DataFrame:
    factors = read_factor_returns(spark, path_of(table_dir, "factor_returns"))
    return regression.pair_with_next_factors(portfolio_daily_returns(spark, table_dir), factors)


def rolling_factor_betas(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's trailing 252-date beta to the next date's market factor."""
    return perf.rolling_beta(_paired_factors(spark, table_dir), "mkt_rf").select(
        "run_id", "date", "market_beta"
    )


def factor_regression(spark: SparkSession, table_dir: str) -> DataFrame:
    """Annualised OLS of each run's daily returns on market, size and value."""
    fit = regression.ols_by_group(_paired_factors(spark, table_dir), "return", list(regression.FACTORS), ["run_id"])
    return regression.annualize_coefficients(fit).select("run_id", "term", "coefficient", "t_stat", "n_obs")


def portfolio_monthly_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's compounded return per calendar month."""
    return perf.monthly_returns(portfolio_daily_returns(spark, table_dir))


def yearly_performance_breakdown(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's annualised return, volatility, Sharpe and compounded return per year."""
    return perf.yearly_performance(portfolio_daily_returns(spark, table_dir))


def asset_return_contribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's total return attributed to the assets it held."""
    return perf.asset_contribution(weighted_returns(spark, table_dir))


def factor_return_attribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's daily return split into what its beta, size and value exposures earned, and the rest.

    The factors' returns come from each date's cross-section of the universe. A
    date on which they have no unique solution keeps only the return.
    """
    styles = ["predicted_beta", "size", "value"]
    exposures = clean_exposures(spark, table_dir)
    assets = forward_panel(spark, table_dir, columns=["in_universe", "predicted_beta"]).select(
        "date", "barrid", "in_universe", "predicted_beta", "next_return"
    )
    universe = assets.where("in_universe").join(exposures, ["date", "barrid"])
    earned = regression.slopes_through_origin(universe, "next_return", styles, ["date"]).select(
        "date", *[F.col(c).alias(f"f_{c}") for c in styles]
    )
    held = run_weights(spark, table_dir).join(assets, ["date", "barrid"], "left").join(exposures, ["date", "barrid"], "left")
    sums = [F.coalesce(F.sum(F.col("weight") * F.col(c)), F.lit(0.0)).alias(c) for c in ("next_return", *styles)]
    parts = [(F.col(c) * F.col(f"f_{c}")).alias(name) for c, name in zip(styles, ("beta_return", "size_return", "value_return"))]
    return (
        held.groupBy("run_id", "date").agg(*sums).join(earned, "date", "left")
        .select("run_id", "date", F.col("next_return").alias("return"), *parts)
        .withColumn("specific_return", F.expr("return - beta_return - size_return - value_return"))
    )


def signal_unit_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """``signal_name, run_id, date, return``: what each run earned per unit of leverage, under its signal's name."""
    names = parse_configs(read_backtest_runs(spark, path_of(table_dir, "backtest_runs"))).select("run_id", "signal_name")
    daily = weighted_returns(spark, table_dir).groupBy("run_id", "date").agg(
        F.coalesce(F.sum(F.col("weight") * F.col("next_return")), F.lit(0.0)).alias("return"), F.sum(F.abs("weight")).alias("leverage")
    )
    return daily.where("leverage > 0").join(names, "run_id").select(
        "signal_name", "run_id", "date", (F.col("return") / F.col("leverage")).alias("return")
    )


def signal_league_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The signals that were backtested, ranked by what their runs earned per unit of leverage.

    A signal's return on a date is the mean over its runs, so gamma and the number
    of runs don't lift it.
    """
    unit = materialize(signal_unit_returns(spark, table_dir), "unit_returns")
    runs = unit.groupBy("signal_name").agg(F.count_distinct("run_id").alias("n_runs"))
    figures = unit.groupBy("signal_name", "date").agg(F.avg("return").alias("return")).groupBy("signal_name").agg(
        *series_metrics("return", sharpe="annual")
    )
    best_first = Window.orderBy(F.desc_nulls_last("sharpe_ratio"), "signal_name")
    return runs.join(figures, "signal_name").select(
        "signal_name", "n_runs", F.col("n_obs").alias("n_dates"), "annual_return", "annual_vol", "sharpe_ratio",
        F.row_number().over(best_first).alias("rank"),
    )


def portfolio_exposures_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's daily net, gross and beta exposure and long/short counts."""
    w = with_panel_fields(run_weights(spark, table_dir), spark, table_dir, ["predicted_beta"])
    return perf.exposures_daily(w)


def factor_risk_decomposition(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's predicted daily variance split into factor and specific parts."""
    w = with_panel_fields(run_weights(spark, table_dir), spark, table_dir, ["predicted_beta", "specific_risk"])
    expo = read_exposures(spark, path_of(table_dir, "asset_exposures")).dropDuplicates(["date", "barrid"])
    w = w.join(expo, ["date", "barrid"], "left").withColumn("specific_risk", F.col("specific_risk") / 100)
    cov = read_factor_covariance(spark, path_of(table_dir, "factor_covariance"))
    return risk_split(w, cov)


def check_weight_constraints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run days whose stored weights break a constraint the run asked for.

    Use :func:`enforce_weight_constraints` to fail a pipeline on any row.
    """
    configs = parse_configs(read_backtest_runs(spark, path_of(table_dir, "backtest_runs"))).where("valid")
    w = with_panel_fields(run_weights(spark, table_dir), spark, table_dir, ["predicted_beta"])
    sums = w.groupBy("run_id", "date").agg(
        F.sum("weight").alias(ZERO_INVESTMENT), F.sum(F.col("weight") * F.col("predicted_beta")).alias(ZERO_BETA)
    )
    asked = configs.select("run_id", F.explode("constraints").alias("constraint"))
    value = F.when(F.col("constraint") == ZERO_INVESTMENT, F.col(ZERO_INVESTMENT)).otherwise(F.col(ZERO_BETA))
    return (
        sums.join(asked, "run_id")
        .select("run_id", "date", "constraint", value.alias("value"))
        .where(F.abs(F.col("value")) > CONSTRAINT_TOLERANCE)
    )


def enforce_weight_constraints(violations: DataFrame) -> None:
    """Raise when any stored run day breaks its constraints."""
    if not violations.isEmpty():
        raise AssertionError("stored weights break their run constraints")


PAIR_MOMENTS = "run_a long, run_b long, n long, sa double, sb double, saa double, sbb double, sab double"


def pair_moments(part: pd.DataFrame) -> pd.DataFrame:
    """Co-moments of every pair of runs from two blocks (``first`` and not) over one year's dates.

    The returns form one dates x runs matrix per block, and the sums of all pairs
    are matrix products of the two.
    """
    wide = [
        part[part["first"] == side].pivot(index="date", columns="run_id", values="return") for side in (True, False)
    ]
    dates = wide[0].index.intersection(wide[1].index)
    a, b = (w.reindex(dates) for w in wide)
    in_a, in_b = a.notna().to_numpy(dtype=float), b.notna().to_numpy(dtype=float)
    x, y = np.nan_to_num(a.to_numpy(dtype=float)), np.nan_to_num(b.to_numpy(dtype=float))
    runs_a, runs_b = a.columns.to_numpy(), b.columns.to_numpy()
    n = in_a.T @ in_b
    ia, ib = np.nonzero((n > 0) & (runs_a[:, None] < runs_b[None, :]))
    sums = {"sa": x.T @ in_b, "sb": in_a.T @ y, "saa": (x * x).T @ in_b, "sbb": in_a.T @ (y * y), "sab": x.T @ y}
    return pd.DataFrame(
        {"run_a": runs_a[ia], "run_b": runs_b[ib], "n": n[ia, ib].astype("int64")} | {k: v[ia, ib] for k, v in sums.items()}
    )


def return_correlations(daily: DataFrame, min_common: int = 20, runs_per_block: int = 256) -> DataFrame:
    """Pearson correlation of every pair of runs that share at least ``min_common`` dates.

    ``daily`` holds ``run_id, date, return``. Runs are dealt over blocks of about
    ``runs_per_block``, and a task holds two blocks and one year, whatever the
    number of runs. Returns are taken relative to their run's mean, so that
    a constant series is told from one that varies little.
    """
    stored = materialize(daily, "daily_returns")
    means = stored.groupBy("run_id").agg(F.avg("return").alias("mean"))
    blocks = -(-means.count() // runs_per_block) or 1
    block = F.pmod(F.xxhash64("run_id"), F.lit(blocks)).cast("int")
    # Pairs with the run in the smaller and in the larger id's place; a block also meets itself.
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    places = F.transform(others, lambda o: F.struct(block.alias("block_a"), o.alias("block_b"), F.lit(True).alias("first")))
    mirrored = F.transform(others, lambda o: F.struct(o.alias("block_a"), block.alias("block_b"), F.lit(False).alias("first")))
    parts = (
        stored.join(means, "run_id")
        .select("run_id", "date", (F.col("return") - F.col("mean")).alias("return"), F.year("date").alias("year"),
                F.inline(F.concat(places, mirrored)))
        .groupBy("block_a", "block_b", "year").applyInPandas(pair_moments, PAIR_MOMENTS)
    )
    total = parts.groupBy("run_a", "run_b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    # A constant series leaves rounding noise: next to its squares here, next to 0 if it equals its mean.
    varies = (va > F.greatest(1e-12 * F.col("saa"), n * 1e-30)) & (vb > F.greatest(1e-12 * F.col("sbb"), n * 1e-30))
    return total.where(n >= min_common).select(
        "run_a", "run_b", F.when(varies, cov / F.sqrt(va * vb)).alias("correlation"), n.alias("n_common")
    )


def run_return_correlations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Correlation of daily returns between all stored runs that share at least 20 dates."""
    return return_correlations(portfolio_daily_returns(spark, table_dir))


def portfolio_report(
    weights: DataFrame,
    forward: DataFrame,
    signal: DataFrame,
    factors: DataFrame,
    sample: str = "full",
    cutoff: dt.date = SAMPLE_CUTOFF,
) -> dict[str, DataFrame]:
    """Every table of the portfolio report. Each run's daily figures are stored once; the tables derive from them lazily.

    ``weights`` holds ``run_id, date, barrid, weight`` (copies collapsed),
    ``forward`` each asset's ``next_return`` by ``(date, barrid)``, ``signal``
    the signal with ``alpha`` and ``next_return`` (for the ICs) and ``factors``
    the factor returns. The sample split comes first, so paths and turnover
    restart at the cutoff.
    """
    weights = sample_split(weights, sample, cutoff)
    sig = sample_split(signal, sample, cutoff)
    fwd = forward.select("date", "barrid", "next_return")
    # One pass over the weights: the per-asset change (for turnover), then one
    # join with next returns and one aggregation give return, leverage and
    # turnover per run and date together.
    per_asset = Window.partitionBy("run_id", "barrid").orderBy("date")
    w = F.col("weight")
    day = (
        weights.withColumn("_chg", F.abs(w - F.lag("weight").over(per_asset)))
        .join(fwd, ["date", "barrid"], "left")
        .groupBy("run_id", "date")
        .agg(
            F.sum(w * F.coalesce(F.col("next_return"), F.lit(0.0))).alias("return"),
            F.sum(F.abs(w)).alias("leverage"),
            F.coalesce(F.sum("_chg"), F.lit(0.0)).alias("two_sided_turnover"),
        )
    )
    day = materialize(day, "portfolio_days")
    daily = day.select("run_id", "date", "return")
    lev = day.select("run_id", "date", "leverage")
    cum = perf.drawdown(perf.cumulative_log_return(day))
    turn = perf.rolling_mean(day, "two_sided_turnover", 252, "rolling_turnover")
    main = perf.rolling_mean(cum, "two_sided_turnover", 252, "rolling_turnover").select(
        "run_id",
        "date",
        "return",
        "cumulative_log_return",
        "drawdown",
        "leverage",
        F.col("rolling_turnover").alias("two_sided_turnover"),
    )
    ics = daily_ic(sig, method="rank")
    fit = regression.ols_by_group(
        regression.pair_with_next_factors(daily, factors), "return", list(regression.FACTORS), ["run_id"]
    )
    return {
        "coverage": date_coverage(day),
        "daily": main,
        "returns_summary": perf.returns_summary(daily),
        "drawdown_summary": perf.drawdown_summary(cum),
        "leverage_summary": perf.leverage_summary(lev),
        "turnover_summary": perf.turnover_summary(turn),
        "ics": ics,
        "cumulative_ic": cumulative_ic(ics),
        "ic_summary": ic_summary(ics),
        "factor_regression": regression.annualize_coefficients(fit),
    }


def optimized_report(
    spark: SparkSession, table_dir: str, sample: str = "full", cutoff: dt.date = SAMPLE_CUTOFF
) -> dict[str, DataFrame]:
    """:func:`portfolio_report` of every stored run in ``table_dir``; stops if the
    weights or the signal are empty."""
    weights = read_run_weights(spark, path_of(table_dir, "run_weights"))
    require_rows(weights.where("weight IS NOT NULL"), "weights")
    sig = signal_with_forward(spark, table_dir).select("date", "barrid", "alpha", "next_return")
    sig = require_rows(materialize(sig, "signal"), "signal")
    return portfolio_report(
        clean_run_weights(weights),
        forward_panel(spark, table_dir, columns=[]),
        sig,
        read_factor_returns(spark, path_of(table_dir, "factor_returns")),
        sample,
        cutoff,
    )


SINGLE_PORTFOLIO = 0


def stored_weights_report(
    spark: SparkSession,
    weights_dir: str,
    table_dir: str,
    signal_path: str | None = None,
    sample: str = "full",
    cutoff: dt.date = SAMPLE_CUTOFF,
) -> dict[str, DataFrame]:
    """:func:`portfolio_report` of one backtest stored as ``YYYY.parquet`` outputs.

    Only outputs named by a four-digit year are read; the portfolio gets
    ``run_id`` 0. ICs use the stored signal at ``signal_path`` when given, else
    the trailing-return signal built from the panel. Stops if weights or signal are empty.
    """
    stored = require_rows(read_year_weights(spark, weights_dir), "weights")
    weights = clean_run_weights(stored.withColumn("run_id", F.lit(SINGLE_PORTFOLIO).cast("long")))
    fwd = forward_panel(spark, table_dir, columns=[])
    if signal_path is None:
        sig = signal_with_forward(spark, table_dir)
    else:
        sig = read_signal(spark, signal_path).join(fwd.select("date", "barrid", "next_return"), ["date", "barrid"], "left")
    require_rows(sig.where(F.col("alpha").isNotNull()), "signal")
    factors = read_factor_returns(spark, path_of(table_dir, "factor_returns"))
    return portfolio_report(weights, fwd, sig, factors, sample, cutoff)


def optimized_dashboard(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run and date: return, cumulative log return, drawdown, leverage and 252-day rolling turnover.

    The other tables of :func:`optimized_report` are written beside it under
    ``out_dir`` (a fresh folder in the work dir by default).
    """
    return store_tables(spark, optimized_report(spark, table_dir), out_dir or fresh_dir(spark, "portfolio_report"))["daily"]
