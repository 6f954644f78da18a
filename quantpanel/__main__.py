"""Command line: run one job over a folder of Parquet tables and store its result.

    python -m quantpanel signal --tables /data/tables --out /data/signal.parquet
    python -m quantpanel portfolio-report --tables /data/tables --out /data/reports/portfolio

Report jobs write one Parquet table per part under ``--out``. ``check-weights``
exits with 1 if stored weights break their run's constraints. The session comes
from ``spark-submit`` or the environment; set ``spark.checkpoint.dir`` to a
shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from quantpanel.plans import backtests, ingest, portfolios, reports, research, studies
from quantpanel.session import get_session
from quantpanel.sources.panel import read_signal, write_signal
from quantpanel.sources.sinks import temporary_tables

TABLE_JOBS = {
    "panel-integrity": ingest.check_panel_integrity,
    "ingest-panel": ingest.ingest_asset_panel,
    "signal-ic": research.daily_rank_ic,
    "quantile-returns": research.quantile_portfolio_returns,
    "quantile-metrics": research.equal_weight_dashboard,
    "mvo-weights": backtests.mvo_both_weights,
    "factor-risk-weights": backtests.mvo_factor_risk_weights,
    "portfolio-returns": portfolios.portfolio_daily_returns,
    "factor-regression": portfolios.factor_regression,
    "research-report": reports.research_report,
    "window-sweep": research.signal_window_sweep,
    "confidence-intervals": studies.sharpe_confidence_intervals,
}

REPORT_JOBS = {
    "signal-report": research.equal_weight_report,
    "portfolio-report": portfolios.optimized_report,
}


def run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the job that the arguments name and store its output; returns the exit status."""
    if args.job == "signal":
        write_signal(research.create_trailing_return_signal(spark, args.tables), args.out)
    elif args.job == "backtest":
        source = read_signal(spark, args.signal) if args.signal else research.create_trailing_return_signal(spark, args.tables)
        constraints = [c.strip() for c in args.constraints.split(",") if c.strip()]
        backtests.run_backtest(source, args.out, args.gamma, constraints)
    elif args.job == "configured-backtests":
        backtests.run_configured_backtests(spark, args.tables, args.out, signal_name=args.signal_name)
    elif args.job == "check-weights":
        portfolios.check_weight_constraints(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0 if spark.read.parquet(args.out).isEmpty() else 1
    elif args.job in REPORT_JOBS:
        if args.job == "signal-report":
            if args.signal:
                tables = research.stored_signal_report(spark, args.signal, args.tables, args.bins, args.sample)
            else:
                tables = research.equal_weight_report(spark, args.tables, args.bins, args.sample)
        else:
            tables = portfolios.optimized_report(spark, args.tables, args.sample)
        for part, frame in tables.items():
            frame.write.mode("overwrite").parquet(os.path.join(args.out, part))
    else:
        TABLE_JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


def main(argv: list[str] | None = None) -> int:
    """Run one job and store its output; returns the exit status."""
    parser = argparse.ArgumentParser(prog="quantpanel", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(["signal", "backtest", "configured-backtests", "check-weights", *TABLE_JOBS, *REPORT_JOBS]))
    parser.add_argument("--tables", required=True, help="folder holding asset_days.parquet and the other tables")
    parser.add_argument("--out", required=True, help="output path")
    parser.add_argument("--signal", help="stored signal table to use instead of building one (backtest, signal-report)")
    parser.add_argument("--signal-name", help="run this signal's submitted backtests, not those of the trailing-return signal (configured-backtests)")
    parser.add_argument("--gamma", type=float, default=50.0, help="risk aversion for backtest, above 0")
    parser.add_argument(
        "--constraints", default="ZeroBeta,ZeroInvestment", help="comma-separated constraints for backtest, or empty"
    )
    parser.add_argument("--bins", type=int, default=5, help="quantile portfolios for signal-report, 2 to 10")
    parser.add_argument("--sample", default="full", choices=["full", "in", "out"], help="sample for reports")
    args = parser.parse_args(argv)
    spark = get_session(f"quantpanel {args.job}")
    with temporary_tables(spark):
        return run_job(spark, args)


if __name__ == "__main__":
    sys.exit(main())
