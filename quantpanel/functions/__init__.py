"""Column and aggregate expression builders (all Spark built-ins)."""

from quantpanel.functions.columns import (
    SQRT_TRADING_DAYS,
    TRADING_DAYS,
    nan_to_null,
    safe_log1p,
    safe_ratio,
    utc_day,
    year_of,
)
from quantpanel.functions.stats import (
    annual_return,
    annual_sharpe,
    annual_vol,
    daily_sharpe,
    information_ratio,
    series_metrics,
    total_return,
)

__all__ = [
    "SQRT_TRADING_DAYS",
    "TRADING_DAYS",
    "annual_return",
    "annual_sharpe",
    "annual_vol",
    "daily_sharpe",
    "information_ratio",
    "nan_to_null",
    "safe_log1p",
    "safe_ratio",
    "series_metrics",
    "total_return",
    "utc_day",
    "year_of",
]
