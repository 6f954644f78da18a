"""Scans and sinks: declared-schema readers, the panel reduction and writers."""

from quantpanel.sources.panel import (
    latest_records,
    load_assets,
    read_asset_days,
    reduced_panel,
    require_columns,
    require_rows,
)
from quantpanel.sources.sinks import materialize, replace_partitions, work_dir, write_table
from quantpanel.sources.tables import (
    clean_run_weights,
    path_of,
    read_backtest_runs,
    read_exposures,
    read_factor_covariance,
    read_factor_returns,
    read_run_weights,
    read_year_weights,
)

__all__ = [
    "clean_run_weights",
    "latest_records",
    "load_assets",
    "materialize",
    "path_of",
    "read_asset_days",
    "read_backtest_runs",
    "read_exposures",
    "read_factor_covariance",
    "read_factor_returns",
    "read_run_weights",
    "read_year_weights",
    "reduced_panel",
    "replace_partitions",
    "require_columns",
    "require_rows",
    "work_dir",
    "write_table",
]
