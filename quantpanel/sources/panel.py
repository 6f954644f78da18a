"""The daily asset panel: raw deliveries, the latest-record reduction and the loader.

Physical design. The reduction to one record per ``(date, barrid)`` is a plain
aggregation, so Spark keeps the latest record within each input split before
the shuffle: a key delivered many times over (a group of copies could hold a
large share of all records) collapses map-side and never lands whole in one
task. The per-asset windows downstream then hash the reduced rows by
``barrid``; an asset holds at most one row per trading day, so no partition
can grow beyond the calendar however large the panel gets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.functions.columns import nan_to_null
from quantpanel.sources.schemas import ASSET_DAYS, PANEL_COLUMNS, SIGNAL, SIGNAL_COLUMNS

DOUBLE_COLUMNS = ("price", "return", "specific_risk", "predicted_beta", "market_cap")

DEFAULT_START = dt.date(1996, 1, 1)
DEFAULT_END = dt.date(2024, 12, 31)


def read_asset_days(spark: SparkSession, path: str) -> DataFrame:
    """Raw panel deliveries read with the declared schema."""
    return spark.read.schema(ASSET_DAYS).parquet(path)


def require_columns(df: DataFrame, columns: Sequence[str], name: str = "input") -> DataFrame:
    """Raise when a required column is missing; extra columns pass through."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks required columns {missing}")
    return df


def require_rows(df: DataFrame, name: str = "input") -> DataFrame:
    """Raise on empty input. Triggers a job that reads at most one row."""
    if df.isEmpty():
        raise ValueError(f"{name} is empty")
    return df


def latest_records(
    raw: DataFrame, nan_as_null: bool = True, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``(date, barrid)``: the record with the latest ``loaded_at``.

    Exact copies collapse because they share ``loaded_at``. With ``nan_as_null``
    every NaN measure becomes NULL, so later comparisons such as ``price > 5``
    cannot be fooled by NaN (which Spark orders above every number).
    ``columns`` limits the carried fields: the latest record travels as one
    struct, which Catalyst cannot prune, so naming the needed fields keeps the
    Parquet scan to them (plus ``loaded_at`` for the ordering).
    """
    wanted = raw.columns if columns is None else [c for c in raw.columns if c in set(columns) | {"loaded_at"}]
    values = [c for c in wanted if c not in ("date", "barrid")]
    reduced = (
        raw.groupBy("barrid", "date")
        .agg(F.max_by(F.struct(*values), "loaded_at").alias("_rec"))
        .select("date", "barrid", *[F.col(f"_rec.{c}").alias(c) for c in values])
    )
    if nan_as_null:
        reduced = reduced.withColumns(
            {c: nan_to_null(c) for c in DOUBLE_COLUMNS if c in reduced.columns}
        )
    return reduced


def reduced_panel(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``asset_days`` at ``path`` reduced to its latest records, NaN as NULL.

    ``columns`` names the fields a job needs (all by default).
    """
    return latest_records(read_asset_days(spark, path), columns=columns)


def load_assets(
    panel: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    in_universe: bool = True,
    columns: Sequence[str] = PANEL_COLUMNS,
) -> DataFrame:
    """Rows of a reduced panel in ``[start, end]``, universe members only by default.

    A NULL ``in_universe`` is not membership. The date bound is on a grouping key
    of the reduction, so Catalyst pushes it down to the Parquet scan.
    """
    out = panel.where(F.col("date").between(F.lit(start), F.lit(end)))
    if in_universe:
        out = out.where(F.col("in_universe"))
    return out.select(*columns)


def read_signal(spark: SparkSession, path: str) -> DataFrame:
    """A stored signal table (decimals, with ``signal``, ``score`` and ``alpha``)."""
    return spark.read.schema(SIGNAL).parquet(path)


def write_signal(signal: DataFrame, path: str) -> None:
    """Store a signal table, replacing any earlier one."""
    signal.select(*SIGNAL_COLUMNS).write.mode("overwrite").parquet(path)


__all__ = [
    "DEFAULT_END",
    "DEFAULT_START",
    "DOUBLE_COLUMNS",
    "latest_records",
    "load_assets",
    "read_asset_days",
    "read_signal",
    "reduced_panel",
    "require_columns",
    "require_rows",
    "write_signal",
]
