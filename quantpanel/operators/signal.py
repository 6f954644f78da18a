"""Signal construction on the daily panel.

Two window axes: per asset through time (:func:`asset_window`) and per date across
assets (:func:`cross_window`). All per-asset windows share one specification, so after the single
exchange by ``barrid`` Spark only sorts once and chains the window operators,
filters included, inside that stage. The cross-sectional step adds one exchange
by ``date``; the evaluation tables downstream aggregate by ``date`` and reuse it.

Trailing sums use prefix sums: a running sum and count per asset, then the
difference of two lagged values. That is linear in the number of rows, where a
sliding frame re-aggregates its whole window for every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.functions.columns import nan_to_null, safe_log1p
from quantpanel.sources.schemas import PANEL_COLUMNS, SIGNAL_COLUMNS


def asset_window() -> Window:
    """Per asset through time."""
    return Window.partitionBy("barrid").orderBy("date")


def cross_window() -> Window:
    """Per date across assets."""
    return Window.partitionBy("date")


# Trailing-return recipe: 230 trailing rows of log return, skipping the latest 22 rows
# (about one month), alpha = 0.05 * score * specific risk, price screen at $5.
SIGNAL_WINDOW = 230
SIGNAL_SKIP = 22
SIGNAL_IC = 0.05
MIN_PRICE = 5.0


def with_forward_returns(
    panel: DataFrame,
    horizons: Sequence[int] = (1,),
    return_col: str = "return",
    scale: float = 0.01,
) -> DataFrame:
    """Add the asset's return ``h`` rows ahead, labelled with the formation date.

    Horizon 1 gives ``next_date`` and ``next_return``; other horizons give
    ``next_return_{h}``. Returns are multiplied by ``scale`` (percent to decimal
    by default). Rows count, not calendar days: the next row may be days later.
    Run this on the full reduced panel, before any screen removes rows.
    """
    cols: dict[str, Column] = {}
    for h in horizons:
        ahead = F.lead(return_col, h).over(asset_window()) * scale
        if h == 1:
            cols["next_date"] = F.lead("date", 1).over(asset_window())
            cols["next_return"] = ahead
        else:
            cols[f"next_return_{h}"] = ahead
    return panel.withColumns(cols)


def lagged_price_filter(df: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Keep rows whose asset's previous row priced strictly above ``min_price``.

    The asset's first row and rows with a NULL or NaN previous price drop.
    Adds ``prev_price``.
    """
    return df.withColumn("prev_price", nan_to_null(F.lag("price").over(asset_window()))).where(
        F.col("prev_price") > min_price
    )


def percent_to_decimal(df: DataFrame, cols: Sequence[str] = ("return", "specific_risk")) -> DataFrame:
    return df.withColumns({c: F.col(c) / 100 for c in cols})


def add_log_return(df: DataFrame, col: str = "return", out: str = "log_return") -> DataFrame:
    """``ln(1 + r)`` on decimal returns; NULL for a NULL return or one at or below -1."""
    return df.withColumn(out, safe_log1p(col))


# Running sums add whole steps of this size, so that the difference of two sums is
# exact: assets with equal returns in a window get equal values whatever came before.
# Sums up to 500,000 in magnitude fit.
STEP = 2.0**-44


def in_steps(col: str) -> Column:
    """A value as a whole number of steps."""
    return F.round(F.col(col) / STEP).cast("long")


STATE_COLUMNS = ("row_index", "cum_value", "cum_count")


def running_state(df: DataFrame, col: str) -> DataFrame:
    """Per asset in date order: ``row_index``, running sum ``cum_value`` in
    steps of ``STEP`` (0 before the first value) and running count ``cum_count`` of ``col``.

    Stored with a table, this state lets a later refresh continue the sums from
    an asset's latest rows instead of recomputing its history.
    """
    running = asset_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            "row_index": F.row_number().over(asset_window()),
            "cum_value": F.coalesce(F.sum(in_steps(col)).over(running), F.lit(0)),
            "cum_count": F.count(col).over(running),
        }
    )


def trailing_from_state(df: DataFrame, window: int, skip: int = 0, out: str = "trailing_sum") -> DataFrame:
    """The trailing sum over rows ``t-skip-window+1 .. t-skip`` from running state.

    NULL unless all ``window`` rows exist and hold a value. The input must hold
    each asset's rows in an unbroken run of at least ``window + skip`` rows
    before the first row whose value is wanted (or all of its rows).
    """
    far = skip + window
    w = asset_window()
    hi_s = F.lag("cum_value", skip).over(w) if skip else F.col("cum_value")
    hi_c = F.lag("cum_count", skip).over(w) if skip else F.col("cum_count")
    lo_s = F.lag("cum_value", far, 0).over(w)
    lo_c = F.lag("cum_count", far, 0).over(w)
    return df.withColumn(out, F.when((F.col("row_index") >= far) & (hi_c - lo_c == window), (hi_s - lo_s) * STEP))


def trailing_sum(
    df: DataFrame,
    col: str,
    window: int,
    skip: int = 0,
    out: str = "trailing_sum",
) -> DataFrame:
    """Per asset, the sum of ``col`` over rows ``t-skip-window+1 .. t-skip``.

    NULL unless all ``window`` rows exist and hold a non-NULL value. Computed
    from a running sum and count, in time linear in the rows.
    """
    return trailing_from_state(running_state(df, col), window, skip, out).drop(*STATE_COLUMNS)


def cross_sectional_zscore(
    df: DataFrame, col: str = "signal", out: str = "score", keys: Sequence[str] = ("date",)
) -> DataFrame:
    """Per date (or other ``keys``), ``(x - mean) / sample std`` over non-NULL values; no winsorising.

    NULL for a NULL value, and for every row of a date whose deviation is NULL
    or 0 (fewer than two values, or all equal).
    """
    x = F.col(col)
    together = Window.partitionBy(*keys)
    sd = F.stddev_samp(x).over(together)
    return df.withColumn(out, F.when(sd > 0, (x - F.avg(x).over(together)) / sd))


def scale_alpha(df: DataFrame, ic: float = SIGNAL_IC) -> DataFrame:
    """``alpha = ic * score * specific_risk`` (specific risk in decimals)."""
    return df.withColumn("alpha", F.lit(ic) * F.col("score") * F.col("specific_risk"))


def screened_decimals(assets: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Price-screened rows in decimals with their ``log_return``."""
    screened = lagged_price_filter(assets, min_price).drop("prev_price")
    return add_log_return(percent_to_decimal(screened))


def skip_month_stage(
    assets: DataFrame,
    window: int = SIGNAL_WINDOW,
    skip: int = SIGNAL_SKIP,
    min_price: float = MIN_PRICE,
) -> DataFrame:
    """:func:`skip_month_return` with the running state kept (see :func:`running_state`)."""
    state = running_state(screened_decimals(assets, min_price), "log_return")
    return trailing_from_state(state, window, skip, out="signal").drop("log_return")


def skip_month_return(
    assets: DataFrame,
    window: int = SIGNAL_WINDOW,
    skip: int = SIGNAL_SKIP,
    min_price: float = MIN_PRICE,
) -> DataFrame:
    """Screened panel in decimals with the raw trailing-return ``signal``.

    ``signal`` sums the log returns of rows ``t-skip-window+1 .. t-skip`` of the
    rows that pass the price screen, so the first value falls on an asset's
    ``(window + skip)``-th surviving row. Extra input columns pass through.
    """
    return skip_month_stage(assets, window, skip, min_price).drop(*STATE_COLUMNS)


def trailing_return_signal(
    assets: DataFrame,
    window: int = SIGNAL_WINDOW,
    skip: int = SIGNAL_SKIP,
    ic: float = SIGNAL_IC,
    min_price: float = MIN_PRICE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The trailing-return signal table: screen, decimals, trailing log-return sum,
    skip, cross-sectional z-score, alpha; rows with NULL alpha dropped.

    ``assets`` is the loader's output (universe rows in a date range). Columns in
    ``keep`` (for example ``next_return``) are carried along after the signal
    columns.
    """
    raw = skip_month_return(assets, window, skip, min_price)
    scored = scale_alpha(cross_sectional_zscore(raw, "signal", "score"), ic)
    return scored.where(F.col("alpha").isNotNull()).select(*SIGNAL_COLUMNS, *keep)


__all__ = [
    "asset_window",
    "cross_window",
    "MIN_PRICE",
    "SIGNAL_IC",
    "SIGNAL_SKIP",
    "SIGNAL_WINDOW",
    "PANEL_COLUMNS",
    "STATE_COLUMNS",
    "add_log_return",
    "cross_sectional_zscore",
    "in_steps",
    "lagged_price_filter",
    "trailing_return_signal",
    "percent_to_decimal",
    "running_state",
    "scale_alpha",
    "screened_decimals",
    "skip_month_return",
    "skip_month_stage",
    "trailing_from_state",
    "trailing_sum",
    "with_forward_returns",
]
