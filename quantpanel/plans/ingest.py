"""Panel ingestion and keyed upserts.

Keyed tables are partitioned by month of ``date``. An upsert rewrites only the
months its records touch: it combines those months' stored rows with the new
records, keeps the latest record per key, stages the result in the work dir and
swaps the months in with Spark's dynamic partition overwrite. Keeping the latest
``loaded_at`` per key is idempotent and order-free, so replaying a batch, or
merging many batches at once, gives the same table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from quantpanel.functions.columns import utc_day
from quantpanel.operators import quality
from quantpanel.operators.risk import factor_covariance_estimate as estimate_factor_covariance
from quantpanel.plans.common import panel, raw_panel
from quantpanel.sources.panel import require_columns, require_rows
from quantpanel.sources.schemas import ASSET_DAYS, with_partition
from quantpanel.sources.sinks import (
    finish_swap,
    fresh_dir,
    list_partition_values,
    materialize,
    path_exists,
    remove_scratch,
    replace_partitions,
    write_table,
)
from quantpanel.sources.tables import path_of, read_backtest_runs, read_factor_returns, read_run_weights

RECORD_COLUMNS = [f.name for f in ASSET_DAYS.fields]


# Validation ----------------------------------------------------------------------


def check_panel_integrity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Data-quality counts of the raw panel; stops on missing columns or no rows.

    The column check reads the files' own schema: a declared-schema read would
    silently fill a missing column with NULLs.
    """
    require_columns(spark.read.parquet(path_of(table_dir, "asset_days")), RECORD_COLUMNS, "asset_days")
    raw = raw_panel(spark, table_dir)
    require_rows(raw, "asset_days")
    return quality.panel_integrity(raw)


def delivery_lateness_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records per delivery lag (UTC delivery day minus trading day) and their share."""
    return quality.lateness_profile(raw_panel(spark, table_dir))


CLEAN = "clean"
QUARANTINE = "quarantine"


def ingest_asset_panel(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean panel: one valid latest record per key, bad latest records quarantined.

    One pass writes both outputs under ``out_dir``, partitioned by status and
    year and replacing earlier ones: ``status=clean`` holds the clean panel,
    ``status=quarantine`` each bad key's record with its ``reason``. Returns the
    clean panel.
    """
    target = out_dir or fresh_dir(spark, "ingested_panel")
    checked = quality.validate_latest(raw_panel(spark, table_dir))
    status = F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    write_table(
        checked.withColumns({"status": status, "year": F.year("date")}), target, ["status", "year"]
    )
    return read_ingested(spark, target)


def read_ingested(spark: SparkSession, out_dir: str, status: str = CLEAN) -> DataFrame:
    """The clean panel (or the quarantined records) written by :func:`ingest_asset_panel`."""
    schema = StructType(
        ASSET_DAYS.fields
        + [StructField("reason", StringType()), StructField("status", StringType()), StructField("year", IntegerType())]
    )
    rows = spark.read.schema(schema).parquet(out_dir).where(F.col("status") == status)
    return rows.select(*RECORD_COLUMNS, *(["reason"] if status == QUARANTINE else []))


def ingest_run_weights(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean weights: one per run, day and asset; rows that can't be used are quarantined with their reason.

    Both outputs are written under ``out_dir`` in one pass, partitioned by status
    and year, and replace earlier ones. Stops if there are no weights at all.
    """
    rows = require_rows(read_run_weights(spark, path_of(table_dir, "run_weights")), "run_weights").distinct()
    runs = read_backtest_runs(spark, path_of(table_dir, "backtest_runs")).select("run_id", "start_date", "end_date")
    assets = raw_panel(spark, table_dir).select("barrid", F.lit(True).alias("known")).distinct()
    reason = (
        F.when(F.col("weight").isNull() | F.isnan("weight"), "null_weight")
        .when(F.col("start_date").isNull(), "unknown_run")
        .when(~F.col("date").between(F.col("start_date"), F.col("end_date")), "outside_window")
        .when(F.col("known").isNull(), "unknown_asset")
    )
    checked = rows.join(runs, "run_id", "left").join(assets, "barrid", "left").select(*rows.columns, reason.alias("reason"))
    target = out_dir or fresh_dir(spark, "ingested_weights")
    status = F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINE)
    write_table(checked.withColumns({"status": status, "year": F.year("date")}), target, ["status", "year"])
    return spark.read.parquet(target).where(F.col("status") == CLEAN).select("run_id", "date", "barrid", "weight")


def ticker_change_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Periods of consecutive rows under one normalised ticker, per asset."""
    return quality.ticker_periods(panel(spark, table_dir, ["ticker"]))


def daily_universe_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per date: panel size, universe size, universe mean return and total market value."""
    return quality.universe_stats(panel(spark, table_dir, ["in_universe", "return", "market_cap"]))


def universe_membership_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per date, assets entering and leaving the estimation universe."""
    return quality.membership_changes(panel(spark, table_dir, ["in_universe"]))


def factor_covariance_estimate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Annualised factor covariance from the trailing 252 complete factor-return rows."""
    return estimate_factor_covariance(read_factor_returns(spark, path_of(table_dir, "factor_returns")))


# Keyed upserts -------------------------------------------------------------------


STORE_PARTITION = "month"


def month_key(col: str = "date"):
    """Calendar month of a date as ``yyyymm``: the partition of keyed tables.

    A day's deliveries touch about one month, so an upsert rewrites about one
    month of the table rather than a year.
    """
    return (F.year(col) * 100 + F.month(col)).cast("int")


def read_keyed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A keyed table stored partitioned by month, without the partition column."""
    return spark.read.schema(with_partition(schema, STORE_PARTITION)).parquet(path).drop(STORE_PARTITION)


def merge_latest(
    updates: DataFrame,
    table_path: str,
    keys: tuple[str, ...] = ("date", "barrid"),
    order: str = "loaded_at",
) -> list[int]:
    """Upsert ``updates`` into the month-partitioned table at ``table_path``.

    Per key the row with the greatest ``order`` wins. Only the months present
    in ``updates`` are rewritten. Returns those months.
    """
    spark = updates.sparkSession
    part = STORE_PARTITION
    finish_swap(spark, table_path, [part])
    scratch: list[str] = []
    staged = materialize(updates.withColumn(part, month_key("date")), "upsert_batch", scratch)
    months = sorted(r[part] for r in staged.select(part).distinct().collect())
    if not months:
        remove_scratch(spark, scratch)
        return []
    combined = staged
    # A write that was stopped early leaves a folder without months.
    exists = bool(list_partition_values(spark, table_path, part))
    if exists:
        current = spark.read.parquet(table_path).where(F.col(part).isin(months))
        combined = current.unionByName(staged.select(*current.columns))
    values = [c for c in combined.columns if c not in keys and c != part]
    latest = (
        combined.groupBy(*keys, part)
        .agg(F.max_by(F.struct(*values), order).alias("_rec"))
        .select(*keys, part, *[F.col(f"_rec.{c}").alias(c) for c in values])
    )
    replace_partitions(latest, table_path, [part], reads_target=exists)
    remove_scratch(spark, scratch)
    return months


_STATE = StructType([StructField("day", DateType()), StructField("micros", LongType())])


def read_mark(spark: SparkSession, state_path: str) -> tuple[dt.date | None, int | None]:
    """The stored progress: last applied delivery day and high-water mark of
    ``loaded_at`` in microseconds since the epoch; ``(None, None)`` before the
    first run. Dates and integers round-trip whatever the session time zone."""
    if not path_exists(spark, state_path):
        return None, None
    rows = spark.read.schema(_STATE).parquet(state_path).collect()
    return (rows[0]["day"], rows[0]["micros"]) if rows else (None, None)


def write_mark(spark: SparkSession, state_path: str, day: dt.date | None, micros: int | None) -> None:
    """Store the progress mark, replacing the previous one."""
    spark.createDataFrame([(day, micros)], _STATE).coalesce(1).write.mode("overwrite").parquet(state_path)


def upsert_deliveries(spark: SparkSession, deliveries: DataFrame, target_dir: str, steps: int = 4) -> DataFrame:
    """Apply every delivery day not yet finished to the keyed panel under ``target_dir``.

    Batches are UTC days of ``loaded_at``. Pending days merge in order, in at most
    ``steps`` groups of neighbouring days, and the last day of each group is stored
    after its merge, so a rerun resumes where a stop left off. The last stored day
    is applied again, since more of its records may have come in since; with
    latest-wins per key that changes nothing else.
    """
    data = os.path.join(target_dir, "data")
    state = os.path.join(target_dir, "state")
    done_day, _ = read_mark(spark, state)
    day = utc_day("loaded_at")
    pending = deliveries if done_day is None else deliveries.where(day >= F.lit(done_day))
    days = sorted(r["d"] for r in pending.select(day.alias("d")).distinct().collect())
    size = max(1, -(-len(days) // steps))
    for group in (days[i : i + size] for i in range(0, len(days), size)):
        merge_latest(pending.where(day.between(F.lit(group[0]), F.lit(group[-1]))), data)
        write_mark(spark, state, group[-1], None)
    if not path_exists(spark, data):
        return deliveries.limit(0)
    return read_keyed(spark, data, ASSET_DAYS).select(*RECORD_COLUMNS)


def upsert_asset_deliveries(spark: SparkSession, table_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the panel deliveries day by day into a standing keyed table."""
    return upsert_deliveries(spark, raw_panel(spark, table_dir), target_dir or fresh_dir(spark, "panel_table"))


__all__ = [
    "check_panel_integrity",
    "daily_universe_stats",
    "delivery_lateness_profile",
    "factor_covariance_estimate",
    "ingest_asset_panel",
    "ingest_run_weights",
    "merge_latest",
    "read_mark",
    "ticker_change_log",
    "universe_membership_changes",
    "upsert_asset_deliveries",
    "upsert_deliveries",
    "write_mark",
]
