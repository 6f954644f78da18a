"""Shared inputs of the jobs: every job takes a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.operators.signal import trailing_return_signal, with_forward_returns
from quantpanel.sources.panel import load_assets, read_asset_days, reduced_panel
from quantpanel.sources.schemas import PANEL_COLUMNS
from quantpanel.sources.tables import clean_run_weights, path_of, read_run_weights


def raw_panel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw ``asset_days`` deliveries with the declared schema."""
    return read_asset_days(spark, path_of(table_dir, "asset_days"))


# Fields the signal needs from the panel: the loader's columns and membership.
SIGNAL_FIELDS = PANEL_COLUMNS + ["in_universe"]


def panel(spark: SparkSession, table_dir: str, columns=None) -> DataFrame:
    """``asset_days`` reduced to the latest record per key, NaN as NULL.

    ``columns`` names the fields the caller needs; only those are read.
    """
    return reduced_panel(spark, path_of(table_dir, "asset_days"), columns)


def forward_panel(spark: SparkSession, table_dir: str, horizons=(1,), columns=None) -> DataFrame:
    """The reduced panel with each asset's next-row return (decimal)."""
    needed = None if columns is None else list(columns) + ["return"]
    return with_forward_returns(panel(spark, table_dir, needed), horizons)


def signal(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trailing-return signal table with default parameters."""
    return trailing_return_signal(load_assets(panel(spark, table_dir, SIGNAL_FIELDS)))


def signal_with_forward(spark: SparkSession, table_dir: str, horizons=(1,), fields=SIGNAL_FIELDS) -> DataFrame:
    """The trailing-return signal with the assets' forward returns carried along.

    Forward returns come from the full reduced panel, computed in the same
    per-asset pass as the signal, so evaluating the signal needs no join. A job that
    also reads other ``fields`` names them here, and both then share one pass over the panel.
    """
    fwd = forward_panel(spark, table_dir, horizons, fields)
    extra = [c for c in fwd.columns if c.startswith("next_return")]
    assets = load_assets(fwd, columns=PANEL_COLUMNS + extra)
    return trailing_return_signal(assets, keep=extra)


def run_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored run weights, exact copies collapsed and NULL weights dropped."""
    return clean_run_weights(read_run_weights(spark, path_of(table_dir, "run_weights")))


def weighted_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run weights with each asset's next return (NULL for unknown assets)."""
    fwd = forward_panel(spark, table_dir, columns=[]).select("date", "barrid", "next_return")
    return run_weights(spark, table_dir).join(fwd, ["date", "barrid"], "left")


def with_panel_fields(weights: DataFrame, spark: SparkSession, table_dir: str, fields) -> DataFrame:
    """Weights with fields of the asset's latest panel record that date."""
    rec = panel(spark, table_dir, list(fields)).select("date", "barrid", *fields)
    return weights.join(rec, ["date", "barrid"], "left")


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into one row, without a join."""
    cols = [c for f in frames for c in f.columns]
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in cols])
