"""Physical plan shapes: exchanges, pushed filters, no Python or cartesian steps."""

import re

import pytest

from conftest import data_dir
from quantpanel.plans import backtests, portfolios, research

SF = "sf0.01"


def plan_of(spark, df) -> str:
    df.createOrReplaceTempView("plan_probe")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_probe").first()[0]


def exchanges(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Exchange\n", plan)


def simple_plan(spark, df) -> list[str]:
    df.createOrReplaceTempView("plan_probe")
    return spark.sql("EXPLAIN SELECT * FROM plan_probe").first()[0].splitlines()


def copies_collapse_before_the_first_shuffle(lines: list[str]) -> bool:
    """The deepest exchange sits above a partial (map-side) aggregate."""
    last_exchange = max(i for i, line in enumerate(lines) if "Exchange" in line)
    return any("partial_" in line for line in lines[last_exchange + 1:])


def test_signal_plan_collapses_copies_then_shuffles_by_asset_and_date(spark):
    df = research.create_trailing_return_signal(spark, data_dir(SF))
    plan = plan_of(spark, df)
    assert len(exchanges(plan)) == 3
    assert "hashpartitioning(barrid" in plan and "hashpartitioning(date" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert copies_collapse_before_the_first_shuffle(simple_plan(spark, df))


def test_date_bounds_reach_the_scan(spark):
    plan = plan_of(spark, research.load_asset_panel(spark, data_dir(SF)))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(date,1996-01-01)" in pushed and "LessThanOrEqual(date,2024-12-31)" in pushed


def test_projection_is_pruned_at_the_scan(spark):
    plan = plan_of(spark, portfolios.portfolio_leverage(spark, data_dir(SF)))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<run_id:bigint,date:date,barrid:string,weight:double>"
    plan = plan_of(spark, research.daily_rank_ic(spark, data_dir(SF)))
    assert "market_cap" not in re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)


@pytest.mark.parametrize(
    "job",
    [
        research.daily_rank_ic,
        research.quantile_portfolio_returns,
        backtests.mvo_factor_risk_weights,
        backtests.mvo_constraint_sweep,
        portfolios.portfolio_daily_returns,
        portfolios.optimized_dashboard,
    ],
)
def test_no_cartesian_or_python_rows(spark, job):
    plan = plan_of(spark, job(spark, data_dir(SF)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_weight_copies_collapse_before_the_first_shuffle(spark):
    for job in (portfolios.daily_turnover, portfolios.portfolio_daily_returns):
        assert copies_collapse_before_the_first_shuffle(simple_plan(spark, job(spark, data_dir(SF))))


def test_factors_pair_without_a_second_pass_over_the_weights(spark):
    for job in (portfolios.rolling_factor_betas, portfolios.factor_regression):
        assert plan_of(spark, job(spark, data_dir(SF))).count("struct<run_id:bigint,date:date,barrid:string,weight:double>") == 1


def test_benchmark_and_quantiles_share_one_reduction_of_the_panel(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans show reuse only while they run
    try:
        lines = simple_plan(spark, research.benchmark_quantile_returns(spark, data_dir(SF)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum("FileScan" in line for line in lines) == 1 and any("ReusedExchange" in line for line in lines)
