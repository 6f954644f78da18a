"""Mean-variance backtest jobs: weights from the signal, stored per year or per
run and year, with restart that only recomputes what is missing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantpanel.functions.stats import annual_return, annual_sharpe, annual_vol, series_metrics
from quantpanel.operators import performance as perf
from quantpanel.operators.configs import parse_backtest_configs as parse_configs
from quantpanel.operators.constrained import cost_aware_weights, long_only_weights, traded_value
from quantpanel.operators.mvo import (
    DEFAULT_GAMMA,
    ZERO_BETA,
    ZERO_INVESTMENT,
    diagonal_weight,
    eligible_assets,
    factor_risk_mvo,
    mvo_weights,
    with_cross_section_sums,
)
from quantpanel.operators.signal import SIGNAL_SKIP, SIGNAL_WINDOW
from quantpanel.plans.common import forward_panel, signal, signal_with_forward
from quantpanel.sources.panel import require_rows
from quantpanel.sources.schemas import RUN_YEAR_WEIGHTS, WEIGHTS, with_year
from quantpanel.sources.sinks import (
    fresh_dir,
    list_partition_values,
    materialize,
    path_exists,
    replace_partitions,
    write_table,
)
from quantpanel.sources.tables import (
    path_of,
    read_backtest_runs,
    read_exposures,
    read_factor_covariance,
)

BOTH = [ZERO_BETA, ZERO_INVESTMENT]
ELIGIBLE_COLUMNS = ["date", "barrid", "alpha", "predicted_beta", "specific_risk"]


def mvo_unconstrained_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-date gamma-50 weights ``alpha / (gamma s^2)`` without constraints."""
    return mvo_weights(signal(spark, table_dir), DEFAULT_GAMMA, [])


def mvo_zero_investment_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-date gamma-50 weights that sum to zero (dollar neutral)."""
    return mvo_weights(signal(spark, table_dir), DEFAULT_GAMMA, [ZERO_INVESTMENT])


def mvo_zero_beta_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-date gamma-50 weights with zero predicted-beta exposure."""
    return mvo_weights(signal(spark, table_dir), DEFAULT_GAMMA, [ZERO_BETA])


def mvo_both_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-date gamma-50 weights, dollar and beta neutral; only dollar neutral where the two are dependent."""
    return mvo_weights(signal(spark, table_dir), DEFAULT_GAMMA, BOTH)


def mvo_factor_risk_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dollar- and beta-neutral gamma-50 weights under the beta/size/value risk model plus specific risk."""
    expo = read_exposures(spark, path_of(table_dir, "asset_exposures")).dropDuplicates(["date", "barrid"])
    cov = read_factor_covariance(spark, path_of(table_dir, "factor_covariance"))
    return factor_risk_mvo(signal(spark, table_dir), expo, cov, DEFAULT_GAMMA)


SWEEP = [
    ("none", False, False),
    (ZERO_INVESTMENT, True, False),
    (ZERO_BETA, False, True),
    (f"{ZERO_BETA}+{ZERO_INVESTMENT}", True, True),
]


def mvo_constraint_sweep(spark: SparkSession, table_dir: str, gamma: float = DEFAULT_GAMMA) -> DataFrame:
    """Performance of the signal's portfolios under each constraint set.

    Each asset gets one weight per setting from the same sums of its date, and one
    aggregation by date gives every setting's return and leverage.
    """
    assets = with_cross_section_sums(signal_with_forward(spark, table_dir))
    earned = F.coalesce(F.col("next_return"), F.lit(0.0))
    daily = assets.select(
        "date", earned.alias("earned"), *[diagonal_weight(gamma, zi, zb).alias(f"w{i}") for i, (_, zi, zb) in enumerate(SWEEP)]
    ).groupBy("date").agg(
        F.array(*[
            F.struct(
                F.lit(label).alias("constraints"), F.sum(F.col(f"w{i}") * F.col("earned")).alias("return"),
                F.sum(F.abs(f"w{i}")).alias("leverage"),
            )
            for i, (label, *_) in enumerate(SWEEP)
        ]).alias("settings")
    )
    return daily.select(F.inline("settings")).groupBy("constraints").agg(
        *series_metrics("return", sharpe="annual"), F.avg("leverage").alias("mean_leverage")
    ).select("constraints", "n_obs", "annual_return", "annual_vol", "sharpe_ratio", "total_return", "mean_leverage")


def risk_model_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Performance, leverage and turnover of the weights under factor risk beside those under specific risk alone.

    A day's turnover compares each asset with its own previous row, so entries and
    exits add nothing.
    """
    weights = mvo_factor_risk_weights(spark, table_dir).select(F.lit("factor").alias("risk_model"), "date", "barrid", "weight")
    specific = mvo_both_weights(spark, table_dir).select(F.lit("specific").alias("risk_model"), "date", "barrid", "weight")
    before = F.lag("weight").over(Window.partitionBy("risk_model", "barrid").orderBy("date"))
    returns = forward_panel(spark, table_dir, columns=[]).select("date", "barrid", "next_return")
    daily = (
        weights.unionByName(specific).withColumn("change", F.abs(F.col("weight") - before))
        .join(returns, ["date", "barrid"], "left").groupBy("risk_model", "date")
        .agg(
            F.coalesce(F.sum(F.col("weight") * F.col("next_return")), F.lit(0.0)).alias("return"),
            F.sum(F.abs("weight")).alias("leverage"),
            F.coalesce(F.sum("change"), F.lit(0.0)).alias("turnover"),
        )
    )
    return daily.groupBy("risk_model").agg(
        *series_metrics("return", sharpe="annual"),
        F.avg("leverage").alias("mean_leverage"),
        F.avg("turnover").alias("mean_turnover"),
        F.max("turnover").alias("max_turnover"),
    ).select(
        "risk_model", "n_obs", "annual_return", "annual_vol", "sharpe_ratio", "total_return",
        "mean_leverage", "mean_turnover", "max_turnover",
    )


def content_mark(df: DataFrame) -> str:
    """Row count and order-free hash of a table: equal marks mean equal contents."""
    rows, digest = df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first()
    return f"{rows}:{digest}"


def write_year_outputs(
    weights: DataFrame, years: Sequence[int], out_dir: str, ticket: str, partition_by: Sequence[str] = ("year",)
) -> list[int]:
    """Store weights year by year, replacing only those years; returns the years written.

    ``ticket`` names the settings and the input. The finished years of a ticket are
    noted beside the output: after a stop, a rerun with the same ticket writes only
    the missing years, and one with another ticket replaces them all.
    """
    spark = weights.sparkSession
    notes = os.path.join(out_dir, "_progress")
    schema = "ticket string, year int"
    done = set()
    if path_exists(spark, os.path.join(notes, "_SUCCESS")):
        done = {(r["ticket"], r["year"]) for r in spark.read.schema(schema).parquet(notes).collect()}
    if ticket not in {t for t, _ in done}:
        done = set()
        spark.createDataFrame([(ticket, None)], schema).coalesce(1).write.mode("overwrite").parquet(notes)
    missing = [y for y in sorted(years) if (ticket, y) not in done]
    for year in missing:
        of_year = weights.where(F.year("date") == year).withColumn("year", F.lit(year))
        # Months spread a large run over tasks, and each task writes to few folders.
        of_year = of_year.repartition(*partition_by, F.month("date"))
        replace_partitions(of_year, out_dir, partition_by, reads_target=False)
        spark.createDataFrame([(ticket, year)], schema).coalesce(1).write.mode("append").parquet(notes)
    return missing


def years_of(df: DataFrame) -> list[int]:
    """The calendar years of a table's dates."""
    return sorted(r["year"] for r in df.select(F.year("date").alias("year")).distinct().collect())


def run_backtest(
    signal_df: DataFrame,
    out_dir: str,
    gamma: float = DEFAULT_GAMMA,
    constraints: Sequence[str] = BOTH,
) -> DataFrame:
    """Mean-variance weights of any signal (``alpha``, ``predicted_beta`` and
    decimal ``specific_risk`` per date and asset), stored one output per year.

    ``gamma`` may be any number above 0; unknown constraint names raise. A stopped
    run resumes where it left off; other settings or another signal replace what
    is stored. The signal is computed once.
    """
    stored = materialize(signal_df.select("date", "barrid", "alpha", "predicted_beta", "specific_risk"), "backtest_signal")
    require_rows(stored, "signal")
    ticket = f"{float(gamma)} {sorted(constraints)} {content_mark(stored)}"
    write_year_outputs(mvo_weights(stored, gamma, constraints), years_of(stored), out_dir, ticket)
    return signal_df.sparkSession.read.schema(with_year(WEIGHTS)).parquet(out_dir).select("date", "barrid", "weight")


def run_mvo_backtest(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trailing-return signal to gamma-50 weights under ZeroBeta and ZeroInvestment,
    written one output per year under ``out_dir`` and read back."""
    return run_backtest(signal(spark, table_dir), out_dir or fresh_dir(spark, "mvo_backtest"))


def last_weights(weights: DataFrame) -> DataFrame:
    """The rows of the last date."""
    return weights.where(F.col("date") == F.lit(weights.agg(F.max("date")).first()[0]))


NOTHING_HELD = "cost double, date date, barrid string, weight double"


def run_cost_aware_backtest(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, gamma: float = DEFAULT_GAMMA, cost: float = 0.001
) -> DataFrame:
    """Dollar- and beta-neutral weights that trade only where the gain outweighs ``cost`` per unit traded.

    Written one output per year under ``out_dir``, each year from the last weights of the one before. A
    stopped run resumes where it left off; other settings or another signal replace what is stored.
    """
    stored = require_rows(materialize(eligible_assets(signal(spark, table_dir)).select(*ELIGIBLE_COLUMNS), "backtest_signal"), "signal")
    target = out_dir or fresh_dir(spark, "cost_aware_backtest")
    ticket = f"{float(gamma)} cost {float(cost)} {content_mark(stored)}"
    held = spark.createDataFrame([], NOTHING_HELD)
    for year in years_of(stored):
        weights = cost_aware_weights(stored.where(F.year("date") == year), held, [cost], gamma)
        write_year_outputs(weights.select("date", "barrid", "weight"), [year], target, ticket)
        of_year = spark.read.schema(with_year(WEIGHTS)).parquet(target).where(F.col("year") == year)
        held = last_weights(of_year).withColumn("cost", F.lit(float(cost)))
    return spark.read.schema(with_year(WEIGHTS)).parquet(target).select("date", "barrid", "weight")


def trading_cost_sweep(
    spark: SparkSession, table_dir: str, gamma: float = DEFAULT_GAMMA, costs_bps: Sequence[int] = (0, 5, 10, 20, 50)
) -> DataFrame:
    """What the optimised portfolio earns after trading costs, if the optimiser ignores them (``plain``) or weighs them.

    All costs are solved side by side, year after year. A day's trades include entries, exits and the first purchases.
    """
    stored = materialize(eligible_assets(signal_with_forward(spark, table_dir)).select(*ELIGIBLE_COLUMNS, "next_return"), "sweep_signal")
    held, aware = spark.createDataFrame([], NOTHING_HELD), spark.createDataFrame([], NOTHING_HELD)
    for year in years_of(stored):
        weights = cost_aware_weights(stored.where(F.year("date") == year), held, [bps / 10_000 for bps in costs_bps], gamma)
        weights = materialize(weights, "cost_aware_year")
        held, aware = last_weights(weights), aware.unionByName(weights)
    sets = aware.withColumn("optimiser", F.lit("cost_aware")).unionByName(
        mvo_weights(stored, gamma, BOTH).withColumns({"cost": F.lit(0.0), "optimiser": F.lit("plain")})
    )
    sets = materialize(sets, "sweep_weights")
    keys = ["optimiser", "cost"]
    earned = F.coalesce(F.sum(F.col("weight") * F.col("next_return")), F.lit(0.0)).alias("gross")
    daily = sets.join(stored.select("date", "barrid", "next_return"), ["date", "barrid"]).groupBy(*keys, "date").agg(earned)
    daily = daily.join(traded_value(sets, keys), [*keys, "date"])
    # The plain weights are the same at every cost.
    bps = F.when(F.col("optimiser") == "plain", F.array(*map(F.lit, costs_bps))).otherwise(F.array(F.round(F.col("cost") * 10_000).cast("int")))
    charged = daily.withColumn("cost_bps", F.explode(bps)).withColumn("net", F.expr("gross - cost_bps / 10000D * traded"))
    return charged.groupBy("optimiser", "cost_bps").agg(
        F.count("*").alias("n_obs"), annual_return("gross").alias("annual_gross_return"), annual_return("net").alias("annual_net_return"),
        annual_vol("net").alias("annual_vol"), annual_sharpe("net").alias("net_sharpe"), F.avg("traded").alias("mean_traded"),
    )


def run_long_only_backtest(spark: SparkSession, table_dir: str, out_dir: str | None = None, gamma: float = DEFAULT_GAMMA) -> DataFrame:
    """Fully invested weights without short positions, no asset above three times an equal share, one output per year."""
    stored = require_rows(materialize(signal(spark, table_dir).select("date", "barrid", "alpha", "specific_risk"), "backtest_signal"), "signal")
    target = out_dir or fresh_dir(spark, "long_only_backtest")
    write_year_outputs(long_only_weights(stored, gamma), years_of(stored), target, f"long only {float(gamma)} {content_mark(stored)}")
    return spark.read.schema(with_year(WEIGHTS)).parquet(target).select("date", "barrid", "weight")


def parse_backtest_configs(spark: SparkSession, table_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Parsed and validated run settings; rejected runs are also written with
    their reason to ``rejected_dir``."""
    parsed = parse_configs(read_backtest_runs(spark, path_of(table_dir, "backtest_runs")))
    write_table(parsed.where(~F.col("valid")), rejected_dir or fresh_dir(spark, "rejected_runs"))
    return parsed


def valid_runs(configs: DataFrame, signal_name: str | None = None) -> DataFrame:
    """The valid runs of ``signal_name``, in lower case as in ``configs``.

    Without a name these are the runs of the signal with the default look-back window
    and skip, which end its name.
    """
    ending = f"_{SIGNAL_WINDOW}_{SIGNAL_SKIP}"
    wanted = F.col("signal_name").endswith(ending) if signal_name is None else F.col("signal_name") == signal_name
    return configs.where(F.col("valid") & wanted)


def configured_weights(signal_df: DataFrame, configs: DataFrame, signal_name: str | None = None, slices: int = 16) -> DataFrame:
    """Weights of every run that :func:`valid_runs` selects over its own date window.

    The sums of each date are the same for all runs, so they are computed once on
    the signal; a run's weights are then arithmetic on the joined row. Each run
    has one row per calendar day of its window, and a date's assets are dealt over
    ``slices`` keys, so that many runs on one date don't meet in one task.
    """
    runs = valid_runs(configs, signal_name).select(
        "run_id",
        F.col("gamma").cast("double").alias("_gamma"),
        F.array_contains("constraints", ZERO_INVESTMENT).alias("_zi"),
        F.array_contains("constraints", ZERO_BETA).alias("_zb"),
        F.explode(F.sequence("start_date", "end_date")).alias("date"),
    ).withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    assets = with_cross_section_sums(signal_df).withColumn("_slice", F.pmod(F.hash("barrid"), F.lit(slices)))
    weight = diagonal_weight(F.col("_gamma"), F.col("_zi"), F.col("_zb")).alias("weight")
    return assets.join(runs, ["date", "_slice"]).select("run_id", "date", "barrid", weight)


def run_configured_backtests(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, *, signal_name: str | None = None
) -> DataFrame:
    """Run every valid submitted backtest of the signal (see :func:`valid_runs`) and store weights per run and year.

    A stopped run resumes at its first missing year. Changed settings or new panel
    records replace the stored years.
    """
    configs = parse_configs(read_backtest_runs(spark, path_of(table_dir, "backtest_runs")))
    runs = valid_runs(configs, signal_name)
    stored = materialize(signal(spark, table_dir), "backtest_signal")
    target = out_dir or fresh_dir(spark, "configured_backtests")
    settings = runs.select("run_id", "gamma", "constraints", "start_date", "end_date")
    ticket = f"{content_mark(settings)} {content_mark(stored)}"
    weights = configured_weights(stored, configs, signal_name)
    write_year_outputs(weights, years_of(stored), target, ticket, ("run_id", "year"))
    if not list_partition_values(spark, target, "run_id"):
        return weights.limit(0)
    # Years outside a run's present window may be left from earlier settings.
    windows = runs.select("run_id", "start_date", "end_date")
    return (
        spark.read.schema(RUN_YEAR_WEIGHTS).parquet(target).join(windows, "run_id")
        .where(F.col("date").between(F.col("start_date"), F.col("end_date"))).select("run_id", "date", "barrid", "weight")
    )


__all__ = [
    "configured_weights",
    "mvo_both_weights",
    "mvo_constraint_sweep",
    "mvo_factor_risk_weights",
    "mvo_unconstrained_weights",
    "mvo_zero_beta_weights",
    "mvo_zero_investment_weights",
    "parse_backtest_configs",
    "risk_model_comparison",
    "run_backtest",
    "run_configured_backtests",
    "run_cost_aware_backtest",
    "run_long_only_backtest",
    "run_mvo_backtest",
    "trading_cost_sweep",
    "valid_runs",
    "write_year_outputs",
]
