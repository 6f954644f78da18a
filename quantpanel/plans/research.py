"""Signal research jobs: build the trailing-return signal from the panel and evaluate it.

Each job takes ``(spark, table_dir)``, reads the tables it needs from
``table_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.functions.columns import safe_log1p
from quantpanel.functions.stats import annual_return, daily_sharpe, information_ratio
from quantpanel.operators import diagnostics, ic, quantiles, regression, risk
from quantpanel.operators.point_in_time import point_in_time_signal as signal_as_known
from quantpanel.operators.samples import SAMPLE_CUTOFF, SAMPLES, drop_missing, sample_labels, sample_split
from quantpanel.operators.signal import (
    cross_sectional_zscore,
    cross_window,
    lagged_price_filter,
    running_state,
    scale_alpha,
    screened_decimals,
    skip_month_return,
    trailing_from_state,
    trailing_sum,
)
from quantpanel.plans.common import (
    SIGNAL_FIELDS,
    forward_panel,
    one_row,
    panel,
    raw_panel,
    signal,
    signal_with_forward,
)
from quantpanel.sources.panel import DEFAULT_END, DEFAULT_START, load_assets, read_signal, require_columns
from quantpanel.sources.schemas import PANEL_COLUMNS
from quantpanel.sources.sinks import fresh_dir, materialize, store_tables, write_table
from quantpanel.sources.tables import clean_exposures, path_of, read_factor_returns


# Panel preparation -----------------------------------------------------------


def create_trailing_return_signal(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trailing-return signal: screened universe panel, 230-row log-return sum
    skipping 22 rows, per-date z-score, alpha = 0.05 * score * specific risk."""
    return signal(spark, table_dir)


def load_asset_panel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Universe rows from 1996-01-01 to 2024-12-31 with the signal job's columns."""
    return load_assets(panel(spark, table_dir, SIGNAL_FIELDS))


def lagged_price_screen(spark: SparkSession, table_dir: str) -> DataFrame:
    """Universe rows whose asset's previous row priced above $5."""
    return lagged_price_filter(load_assets(panel(spark, table_dir, SIGNAL_FIELDS))).select(
        "date", "barrid", "price", "prev_price"
    )


def decimal_log_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Panel returns and specific risk in decimals, with the daily log return."""
    p = panel(spark, table_dir, ["return", "specific_risk"])
    r = F.col("return") / 100
    return p.select(
        "date",
        "barrid",
        r.alias("return"),
        (F.col("specific_risk") / 100).alias("specific_risk"),
        safe_log1p(r).alias("log_return"),
    )


def rolling_log_return_sum(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per asset, the sum of log returns over its latest 230 rows of the panel."""
    p = panel(spark, table_dir, ["return"]).withColumn("_lr", safe_log1p(F.col("return") / 100))
    return trailing_sum(p, "_lr", 230, 0, out="log_return_sum").select(
        "date", "barrid", "log_return_sum"
    )


def skip_month_signal(spark: SparkSession, table_dir: str) -> DataFrame:
    """Screened panel rows with the raw trailing-return signal (NULL during warm-up)."""
    return skip_month_return(load_assets(panel(spark, table_dir, SIGNAL_FIELDS)))


def cross_sectional_zscores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-date z-score of the raw trailing-return signal."""
    return cross_sectional_zscore(skip_month_signal(spark, table_dir)).select("date", "barrid", "score")


def forward_return_alignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each panel row with its asset's next row date and return (decimal)."""
    return forward_panel(spark, table_dir, columns=[]).select("date", "barrid", "next_date", "next_return")


def sorted_panel_preview(spark: SparkSession, table_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` signal rows in asset then date order (a top-n report)."""
    return signal(spark, table_dir).orderBy("barrid", "date").limit(n).select(
        "date", "barrid", "signal", "alpha"
    )


# Profiles --------------------------------------------------------------------


def date_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """First date, last date and number of distinct dates of the signal."""
    return diagnostics.date_coverage(signal(spark, table_dir))


def signal_summary_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the raw signal."""
    return diagnostics.summary_stats(materialize(signal(spark, table_dir).select("signal"), "signal_values"), "signal")


def signal_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts of the raw signal in 50 equal-width bins between its minimum and maximum."""
    return diagnostics.histogram(materialize(signal(spark, table_dir).select("signal"), "signal_values"), "signal", 50)


def approx_signal_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sketch percentiles (1 to 99) of alpha across the whole signal history."""
    return diagnostics.approx_quantiles(signal(spark, table_dir), "alpha")


def approx_asset_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct assets and universe members per year."""
    return diagnostics.approx_distinct_by_year(panel(spark, table_dir, ["in_universe"]))


def signal_coverage_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per date, the share of universe rows that carry a signal alpha."""
    universe = load_assets(panel(spark, table_dir, ["in_universe"]), columns=["date", "barrid"])
    counts = signal(spark, table_dir).groupBy("date").agg(F.count(F.lit(1)).alias("n_signal"))
    return (
        universe.groupBy("date")
        .agg(F.count(F.lit(1)).alias("n_universe"))
        .join(counts, "date", "left")
        .select(
            "date",
            "n_universe",
            F.coalesce(F.col("n_signal"), F.lit(0)).alias("n_signal"),
            (F.coalesce(F.col("n_signal"), F.lit(0)) / F.col("n_universe")).alias("coverage"),
        )
    )


# Quantile portfolios -----------------------------------------------------------


def assign_quantile_bins(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per date, five alpha bins ordered by alpha then asset id."""
    return quantiles.assign_quantiles(signal(spark, table_dir), "alpha", 5).select(
        "date", "barrid", "alpha", "bin"
    )


def _wide(spark: SparkSession, table_dir: str, num_bins: int = 5, fields: Sequence[str] = SIGNAL_FIELDS) -> DataFrame:
    binned = quantiles.assign_quantiles(signal_with_forward(spark, table_dir, fields=fields), "alpha", num_bins)
    return quantiles.quantile_returns(binned, num_bins)


def quantile_portfolio_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Equal-weight next returns of the five alpha quintiles per date, and the spread."""
    return _wide(spark, table_dir, 5)


def unpivot_quantile_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quintile returns as one row per date and series."""
    return quantiles.unpivot_returns(_wide(spark, table_dir, 5), quantiles.series_labels(5))


def quantile_cumulative_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cumulative log return paths (percent) per series, on dates without gaps."""
    wide = quantiles.complete_dates(_wide(spark, table_dir, 5))
    long = quantiles.unpivot_returns(wide, quantiles.series_labels(5))
    return quantiles.cumulative_log_returns(long).select("date", "quantile", "cum_return")


def quantile_performance_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Annualised return, volatility, daily Sharpe and total return of ten deciles and their spread."""
    return quantiles.quantile_performance(signal_with_forward(spark, table_dir), 10)


def cap_weighted_benchmark_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Capitalisation-weighted next-day return of the universe per date."""
    return risk.cap_weighted_benchmark(forward_panel(spark, table_dir, columns=["in_universe", "market_cap"]))


def benchmark_quantile_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quintile returns with the cap-weighted benchmark and the spread over it.

    Both sides name the same fields, so that Spark reduces the panel once.
    """
    fields = [*SIGNAL_FIELDS, "market_cap"]
    bmk = risk.cap_weighted_benchmark(forward_panel(spark, table_dir, columns=fields)).select("date", "bmk_return")
    return (
        _wide(spark, table_dir, 5, fields)
        .join(bmk, "date", "left")
        .withColumn("excess_spread", F.col("spread") - F.col("bmk_return"))
    )


def panel_factor_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily market, size and low-minus-high beta factor returns built from the universe panel."""
    return risk.panel_factor_returns(panel(spark, table_dir, ["in_universe", "return", "market_cap", "predicted_beta"]))


# Information coefficients ------------------------------------------------------


def daily_rank_ic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per date, Spearman correlation of alpha with the next return."""
    return ic.daily_ic(signal_with_forward(spark, table_dir), method="rank")


def daily_pearson_ic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per date, Pearson correlation of alpha with the next return."""
    return ic.daily_ic(signal_with_forward(spark, table_dir), method="pearson")


def ic_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean daily rank IC, its deviation, information ratio and count."""
    return ic.ic_summary(daily_rank_ic(spark, table_dir))


def cumulative_ic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running total of the daily rank IC, a missing IC counting as 0."""
    return ic.cumulative_ic(daily_rank_ic(spark, table_dir))


def ic_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean rank IC and information ratio per calendar year."""
    ics = daily_rank_ic(spark, table_dir).withColumn("year", F.year("date").cast("int"))
    return ic.ic_summary(ics, ("year",)).select("year", "ic_mean", "icir", "n_dates")


def ic_horizon_decay(spark: SparkSession, table_dir: str, max_horizon: int = 22) -> DataFrame:
    """Rank IC of the signal against returns 1 to ``max_horizon`` rows ahead."""
    horizons = list(range(1, max_horizon + 1))
    sig = signal_with_forward(spark, table_dir, horizons)
    cols = ["next_return"] + [f"next_return_{h}" for h in horizons[1:]]
    long = sig.select(
        "date",
        "barrid",
        "alpha",
        F.explode(
            F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(c).alias("ret")) for h, c in zip(horizons, cols)])
        ).alias("_h"),
    ).select("date", "barrid", "alpha", "_h.horizon", "_h.ret").repartition("horizon", "date")
    daily = ic.daily_ic(long, "alpha", "ret", "rank", keys=("horizon", "date"))
    return ic.ic_summary(daily, ("horizon",)).select("horizon", "ic_mean", "icir", "n_dates")


def in_out_sample_metrics(spark: SparkSession, table_dir: str, cutoff: dt.date = SAMPLE_CUTOFF) -> DataFrame:
    """Spread portfolio and rank IC before, after and across the sample cutoff."""
    sample = sample_labels(cutoff)
    spread = quantiles.complete_dates(_wide(spark, table_dir, 5)).select("date", "spread")
    s = F.col("spread")
    spread_stats = spread.select(sample, s).groupBy("sample").agg(
        F.count(s).alias("n_obs"), (F.avg(s) * 252).alias("annual_return"), daily_sharpe(s).alias("sharpe_ratio")
    )
    ics = daily_rank_ic(spark, table_dir)
    ic_stats = ics.select(sample, "ic").groupBy("sample").agg(
        F.avg("ic").alias("ic_mean"), information_ratio("ic").alias("icir")
    )
    labels = spark.createDataFrame([(s,) for s in SAMPLES], "sample string")
    return (
        labels.join(spread_stats, "sample", "left")
        .join(ic_stats, "sample", "left")
        .select(
            "sample",
            F.coalesce(F.col("n_obs"), F.lit(0)).alias("n_obs"),
            "annual_return",
            "sharpe_ratio",
            "ic_mean",
            "icir",
        )
    )


def signal_window_sweep(
    spark: SparkSession,
    table_dir: str,
    windows: Sequence[int] = (60, 120, 230),
    skips: Sequence[int] = (0, 22),
    cutoff: dt.date = SAMPLE_CUTOFF,
) -> DataFrame:
    """Rank IC and quintile spread of the signal for other look-back windows and skips, in and out of sample.

    All settings share one running sum per asset. Each then scores its own
    cross-sections, keyed by setting and date.
    """
    forward = forward_panel(spark, table_dir, columns=SIGNAL_FIELDS)
    state = running_state(screened_decimals(load_assets(forward, columns=[*PANEL_COLUMNS, "next_return"])), "log_return")
    settings = [(w, s) for w in windows for s in skips]
    for w, s in settings:
        state = trailing_from_state(state, w, s, out=f"signal_{w}_{s}")
    values = F.array(*[
        F.struct(F.lit(w).alias("window"), F.lit(s).alias("skip"), F.col(f"signal_{w}_{s}").alias("signal")) for w, s in settings
    ])
    keys = ("window", "skip", "date")
    long = state.select("date", "barrid", "specific_risk", "next_return", F.inline(values)).where("signal is not null")
    scored = scale_alpha(cross_sectional_zscore(long, keys=keys)).where("alpha is not null")
    ics = ic.daily_ic(scored, keys=keys)
    spreads = quantiles.quantile_returns(quantiles.assign_quantiles(scored, keys=keys), keys=keys).select(*keys, "spread")
    side = F.when(F.col("date") <= F.lit(cutoff), "in").otherwise("out").alias("sample")
    figures = ics.join(spreads, list(keys)).groupBy("window", "skip", side).agg(
        F.count("*").alias("n_dates"),
        F.avg("ic").alias("ic_mean"),
        information_ratio("ic").alias("icir"),
        annual_return("spread").alias("spread_annual_return"),
        daily_sharpe("spread").alias("spread_sharpe"),
    )
    wanted = spark.createDataFrame([(w, s, x) for w, s in settings for x in ("in", "out")], "window int, skip int, sample string")
    return wanted.join(figures, ["window", "skip", "sample"], "left").fillna(0, ["n_dates"])


# Reports -------------------------------------------------------------------------


def signal_report(
    signal: DataFrame,
    num_bins: int = 5,
    sample: str = "full",
    cutoff: dt.date = SAMPLE_CUTOFF,
) -> dict[str, DataFrame]:
    """Every table of the equal-weight evaluation of a signal.

    The daily series returns and ICs are stored once; the tables derive from them lazily.

    ``signal`` needs ``date, barrid, alpha`` and each asset's ``next_return``.
    The sample split (``full``, ``in`` or ``out`` of ``cutoff``) comes first,
    so running totals restart at the cutoff. Bins range from 2 to 10.
    """
    if not 2 <= num_bins <= 10:
        raise ValueError("num_bins must be between 2 and 10")
    require_columns(signal, ["date", "barrid", "alpha", "next_return"], "signal")
    sig = sample_split(signal, sample, cutoff)
    wide = quantiles.quantile_returns(quantiles.assign_quantiles(sig, "alpha", num_bins), num_bins)
    wide = materialize(quantiles.complete_dates(wide), "quantile_returns")
    long = quantiles.unpivot_returns(wide, quantiles.series_labels(num_bins))
    metrics = quantiles.quantile_metrics(long)
    ics = materialize(ic.daily_ic(sig, method="rank"), "ics")
    summary = ic.ic_summary(ics)
    scorecard = one_row(
        metrics.where(F.col("quantile") == "spread").select(
            F.col("sharpe_ratio").alias("spread_sharpe"),
            F.col("annual_return").alias("spread_annual_return"),
        ),
        summary.select("ic_mean", F.col("icir").alias("ic_ir")),
    )
    return {
        "metrics": metrics,
        "daily_returns": wide,
        "coverage": diagnostics.date_coverage(sig),
        "cumulative_returns": quantiles.cumulative_log_returns(long).select("date", "quantile", "cum_return"),
        "ics": ics,
        "ic_summary": summary,
        "scorecard": scorecard,
        "signal": sig,
    }


def equal_weight_report(
    spark: SparkSession, table_dir: str, num_bins: int = 5, sample: str = "full", cutoff: dt.date = SAMPLE_CUTOFF
) -> dict[str, DataFrame]:
    """:func:`signal_report` of the trailing-return signal built from the panel in ``table_dir``."""
    return signal_report(signal_with_forward(spark, table_dir), num_bins, sample, cutoff)


def stored_signal_report(
    spark: SparkSession,
    signal_path: str,
    table_dir: str,
    num_bins: int = 5,
    sample: str = "full",
    cutoff: dt.date = SAMPLE_CUTOFF,
) -> dict[str, DataFrame]:
    """:func:`signal_report` of a stored signal table (any signal with ``alpha``),
    its next returns taken from the panel in ``table_dir``."""
    stored = read_signal(spark, signal_path).where(F.col("alpha").isNotNull())
    fwd = forward_panel(spark, table_dir, columns=[]).select("date", "barrid", "next_return")
    return signal_report(stored.join(fwd, ["date", "barrid"], "left"), num_bins, sample, cutoff)


def store_signal_report(
    signal: DataFrame, out_dir: str, num_bins: int = 5, factors: DataFrame | None = None
) -> dict[str, DataFrame]:
    """:func:`signal_report` with the signal's statistics and histogram, every table written under ``out_dir``.

    With ``factors``, the factor regressions of the quantile series come with it.
    The signal is stored first, so that it is computed once for all tables.
    """
    spark = signal.sparkSession
    stored = store_tables(spark, {"signal": signal}, out_dir)["signal"]
    report = signal_report(stored, num_bins)
    del report["signal"]
    report["cumulative_ic"] = ic.cumulative_ic(report["ics"])
    report["summary_stats"] = diagnostics.summary_stats(stored, "signal")
    report["histogram"] = diagnostics.histogram(stored, "signal", 50)
    if factors is not None:
        report["factor_regression"] = regression_of_quantiles(report["daily_returns"], factors, num_bins)
    return {"signal": stored} | store_tables(spark, report, out_dir)


def equal_weight_dashboard(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-series performance of the five equal-weight quantile portfolios and the spread.

    The other tables of :func:`store_signal_report` are written beside it under
    ``out_dir`` (a fresh folder in the work dir by default).
    """
    out = out_dir or fresh_dir(spark, "signal_report")
    return store_signal_report(signal_with_forward(spark, table_dir), out)["metrics"]


def signal_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row: spread Sharpe, spread annual return, mean rank IC and IC IR."""
    return equal_weight_report(spark, table_dir)["scorecard"]


# Regressions -----------------------------------------------------------------------


def regression_of_quantiles(wide: DataFrame, factors: DataFrame, num_bins: int) -> DataFrame:
    """Regression of each quantile series and the spread on the next date's factor returns."""
    long = quantiles.unpivot_returns(wide, quantiles.series_labels(num_bins))
    paired = regression.pair_with_next_factors(long, factors)
    return regression.ols_by_group(paired, "return", list(regression.FACTORS), ["quantile"])


def quantile_factor_regression(spark: SparkSession, table_dir: str) -> DataFrame:
    """Market/size/value regression of each quintile series and the spread."""
    return regression_of_quantiles(
        quantiles.complete_dates(_wide(spark, table_dir, 5)), read_factor_returns(spark, path_of(table_dir, "factor_returns")), 5
    )


def signal_research_deciles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Market/size/value regression of each decile series and the spread, each over all its own dates."""
    return regression_of_quantiles(
        _wide(spark, table_dir, 10), read_factor_returns(spark, path_of(table_dir, "factor_returns")), 10
    )


def fama_macbeth_regression(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily cross-sectional OLS of next return on score and beta, averaged."""
    sig = signal_with_forward(spark, table_dir)
    return regression.fama_macbeth(sig, "next_return", ["score", "predicted_beta"], min_assets=4)


STYLES = ["predicted_beta", "size", "value"]


def style_neutral_alpha(spark: SparkSession, table_dir: str) -> DataFrame:
    """The signal's score without its exposure to beta, size and value, and the alpha it gives.

    Each date's scores are regressed on the exposures, and the residuals are scaled
    to a deviation of 1.
    """
    rows = signal(spark, table_dir).join(clean_exposures(spark, table_dir), ["date", "barrid"])
    residuals = regression.cross_sectional_residuals(rows, "score", STYLES)
    spread = F.stddev_samp("residual").over(cross_window())
    neutral = residuals.withColumn("neutral_score", F.when(spread > 0, F.col("residual") / spread))
    return scale_alpha(neutral.drop("score").withColumnRenamed("neutral_score", "score")).select(
        "date", "barrid", F.col("score").alias("neutral_score"), "alpha"
    )


POOLED_FEATURES = ["score", "predicted_beta", "specific_risk", "size", "value"]


def pooled_ols_alpha_model(
    spark: SparkSession, table_dir: str, cutoff: dt.date = SAMPLE_CUTOFF, model_dir: str | None = None
) -> DataFrame:
    """Fit next return on signal and risk features in sample, predict out of sample.

    The fitted coefficients are stored with the training date range under
    ``model_dir`` (a fresh folder in the work dir by default).
    """
    rows = signal_with_forward(spark, table_dir).join(clean_exposures(spark, table_dir), ["date", "barrid"], "left")
    rows = materialize(drop_missing(rows.select("date", "barrid", "next_return", *POOLED_FEATURES), POOLED_FEATURES), "model_rows")
    train = drop_missing(sample_split(rows, "in", cutoff), ["next_return"])
    coefs = regression.fit_pooled_ols(train, "next_return", POOLED_FEATURES)
    span = train.agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
    table = regression.coefficient_table(spark, coefs, span["a"], span["b"])
    write_table(table, model_dir or fresh_dir(spark, "pooled_ols_coefficients"))
    return regression.predict_linear(sample_split(rows, "out", cutoff), coefs).select("date", "barrid", "predicted_return")


def point_in_time_signal(spark: SparkSession, table_dir: str) -> DataFrame:
    """The signal of each day from only the records delivered by then, so that a backtest on it can't look ahead."""
    return signal_as_known(raw_panel(spark, table_dir), DEFAULT_START, DEFAULT_END)
