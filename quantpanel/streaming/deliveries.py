"""Structured Streaming jobs over panel deliveries and run weights.

Every job reads Parquet files as a stream and hands each micro-batch to a
``foreachBatch`` function that updates month-partitioned tables with the same
keyed, latest-wins merge the batch jobs use. The merge is idempotent, so when a
batch is replayed after a stop (Spark replays the last uncommitted batch from
its checkpoint) the tables end up exactly as if it had run once. Jobs run with
the ``availableNow`` trigger: they consume everything present, in bounded
micro-batches, and stop; scheduled again, they resume from the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql import functions as F

from quantpanel.functions.columns import utc_day
from quantpanel.operators.performance import attach_next_returns, portfolio_returns
from quantpanel.operators.quality import lag_days
from quantpanel.plans.ingest import (
    RECORD_COLUMNS,
    STORE_PARTITION,
    merge_latest,
    month_key,
    read_keyed,
)
from quantpanel.plans.live_signal import read_live_signal, refresh_signal
from quantpanel.sources.schemas import ASSET_DAYS, RUN_WEIGHTS, with_partition
from quantpanel.sources.sinks import fresh_dir, list_partition_values, path_exists, replace_partitions, write_note, write_table
from quantpanel.sources.tables import path_of


def read_stream(spark: SparkSession, source: str, schema=ASSET_DAYS, max_files: int | None = None) -> DataFrame:
    """A Parquet file or folder of files read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source.endswith(".parquet") and not os.path.isdir(source):
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def start_stream(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start ``handle`` on each micro-batch of ``stream``.

    With ``every`` (for example ``"1 minute"``) the query keeps running on that
    interval; without it, it consumes what is available and stops.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process every available micro-batch with ``handle`` and stop."""
    start_stream(stream, handle, checkpoint).awaitTermination()


def stream_panel(spark: SparkSession, source: str, store_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep a keyed panel table current from a delivery stream.

    Each micro-batch is merged by ``(date, barrid)`` with the latest
    ``loaded_at`` winning; NaN is kept as delivered.
    """
    table = os.path.join(store_dir, "panel")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table)

    run_until_caught_up(read_stream(spark, source, max_files=max_files), handle, os.path.join(store_dir, "checkpoint"))
    if not path_exists(spark, table):
        return spark.createDataFrame([], ASSET_DAYS)
    return read_keyed(spark, table, ASSET_DAYS).select(*RECORD_COLUMNS)


def start_panel_stream(
    spark: SparkSession, source: str, store_dir: str, every: str = "1 minute", max_files: int | None = None
) -> StreamingQuery:
    """Keep the keyed panel under ``store_dir`` current on an interval; returns the running query."""
    table = os.path.join(store_dir, "panel")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table)

    return start_stream(
        read_stream(spark, source, max_files=max_files), handle, os.path.join(store_dir, "checkpoint"), every
    )


def stream_signal(spark: SparkSession, source: str, store_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the trailing-return signal current as deliveries stream in.

    Each micro-batch refreshes the stored signal for the assets and dates its
    records affect (see :func:`quantpanel.plans.live_signal.refresh_signal`).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_signal(batch.sparkSession, batch, store_dir)

    run_until_caught_up(read_stream(spark, source, max_files=max_files), handle, os.path.join(store_dir, "checkpoint"))
    return read_live_signal(spark, store_dir)


BATCH_REPORT = (
    "batch_start date, records long, signal_rows long, signal_dates long, mean_abs_signal double, mean_abs_alpha double, micro_batch long"
)


def stream_signal_by_period(
    spark: SparkSession, source: str, store_dir: str, period: str = "quarter", max_files: int | None = None
) -> DataFrame:
    """Keep the signal current one ``period`` of delivery after the other, and report its state after each.

    Whatever comes in together is taken in by UTC day of ``loaded_at``: all records of one period (``quarter``,
    ``month``, ``week``), then those of the next. After each, a row with the number of its records and the size and
    mean absolute values of the signal table is stored beside the table. After a stop, periods that have their row are
    not taken in again. A period whose records come in several micro-batches has the sum of their
    records and the state after the last.
    """
    reports = os.path.join(store_dir, "reports")
    start_of = F.trunc(utc_day("loaded_at"), period)

    def stored_reports(session: SparkSession) -> DataFrame:
        # A report that was stopped half-way is no row.
        return session.read.schema(BATCH_REPORT).option("mode", "DROPMALFORMED").json(reports)

    def handle(batch: DataFrame, micro_batch: int) -> None:
        session = batch.sparkSession
        done = set()
        if path_exists(session, reports):
            done = {r["batch_start"] for r in stored_reports(session).where(F.col("micro_batch") == micro_batch).collect()}
        # Cut once, so that each period reads only its own records.
        incoming = os.path.join(store_dir, "incoming", str(micro_batch))
        write_table(batch.withColumn("start", start_of), incoming, ["start"])
        counts = session.read.schema("loaded_at timestamp, start date").parquet(incoming).groupBy("start").count()
        for start, records in sorted(tuple(r) for r in counts.collect()):
            if start in done:
                continue
            state = refresh_signal(session, session.read.schema(ASSET_DAYS).parquet(os.path.join(incoming, f"start={start}")), store_dir)
            report = {"batch_start": str(start), "records": records, **state, "micro_batch": micro_batch}
            write_note(session, os.path.join(reports, f"{micro_batch}-{start}.json"), report)

    run_until_caught_up(read_stream(spark, source, max_files=max_files), handle, os.path.join(store_dir, "checkpoint"))
    if not path_exists(spark, reports):
        return spark.createDataFrame([], BATCH_REPORT).drop("micro_batch")
    figures = ["signal_rows", "signal_dates", "mean_abs_signal", "mean_abs_alpha"]
    return (
        stored_reports(spark).groupBy("batch_start")
        .agg(F.sum("records").alias("records"), F.max_by(F.struct(*figures), "micro_batch").alias("state"))
        .select("batch_start", "records", "state.*")
    )


COUNTS = StructType(
    [
        StructField("date", DateType()),
        StructField("barrid", StringType()),
        StructField("records", LongType()),
        StructField("late_records", LongType()),
        StructField("last_loaded_at", TimestampType()),
        StructField("_batch", LongType()),
    ]
)


def stream_counts(spark: SparkSession, source: str, store_dir: str, max_files: int | None = None) -> DataFrame:
    """Per trading date: records, distinct assets, late records, last delivery.

    A streaming aggregation keeps running totals per ``(date, barrid)`` in
    Spark's checkpointed state store; in update mode each micro-batch emits
    the keys it changed with their full totals, which replace the stored rows
    of a month-partitioned table. Replaying a batch writes the same totals
    again, so nothing is double counted, and late records of any age simply
    update their key. The per-date view sums the table.
    """
    table = os.path.join(store_dir, "counts")
    totals = (
        read_stream(spark, source, max_files=max_files)
        .groupBy("date", "barrid")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(lag_days() > 1, 1)).alias("late_records"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.withColumn("_batch", F.lit(batch_id).cast("long")), table, ("date", "barrid"), "_batch")

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", os.path.join(store_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, table):
        return delivery_counts_view(spark.createDataFrame([], COUNTS))
    return delivery_counts_view(read_keyed(spark, table, COUNTS))


def delivery_counts_view(totals: DataFrame) -> DataFrame:
    """Per-date counts from the per-key totals (one row per date and asset)."""
    return totals.groupBy("date").agg(
        F.sum("records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("assets"),
        F.sum("late_records").cast("long").alias("late_records"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


ASSET_MONTHS = StructType(
    [StructField("barrid", StringType()), StructField("first_return", DoubleType()), StructField("last_date", DateType())]
)


def _stored_months(spark: SparkSession, table: str, schema: StructType, months: list[int] | None) -> DataFrame:
    """The rows of some months of a keyed table (of all without ``months``), the month included."""
    rows = spark.read.schema(with_partition(schema, STORE_PARTITION)).parquet(table)
    return rows if months is None else rows.where(F.col(STORE_PARTITION).isin(months))


def _store_asset_months(spark: SparkSession, panel_table: str, months_table: str, months: list[int]) -> None:
    """Keep each asset's first return and last date of every month, after the panel's ``months`` changed."""
    built = bool(list_partition_values(spark, months_table, STORE_PARTITION))
    ret = F.nanvl("return", F.lit(None).cast("double"))
    edges = _stored_months(spark, panel_table, ASSET_DAYS, months if built else None).groupBy("barrid", STORE_PARTITION).agg(
        F.min_by(ret, "date").alias("first_return"), F.max("date").alias("last_date")
    )
    replace_partitions(edges, months_table, [STORE_PARTITION], reads_target=False)


def _linked_days(spark: SparkSession, panel_table: str, months_table: str, months: list[int]) -> DataFrame:
    """``date, barrid, previous_date, next_return`` of the panel rows in ``months``.

    Neighbours in other months come from the table of asset months, so no other panel month is read.
    """
    by_month = Window.partitionBy("barrid").orderBy(STORE_PARTITION)
    around = spark.read.schema(with_partition(ASSET_MONTHS, STORE_PARTITION)).parquet(months_table).select(
        "barrid", STORE_PARTITION, F.lag("last_date").over(by_month).alias("_before"), F.lead("first_return").over(by_month).alias("_after")
    ).where(F.col(STORE_PARTITION).isin(months))
    within = Window.partitionBy("barrid", STORE_PARTITION).orderBy("date")
    ret = F.nanvl("return", F.lit(None).cast("double"))
    following = F.when(F.lead("date").over(within).isNull(), F.col("_after")).otherwise(F.lead(ret).over(within))
    return _stored_months(spark, panel_table, ASSET_DAYS, months).join(around, ["barrid", STORE_PARTITION]).select(
        "date", "barrid", F.coalesce(F.lag("date").over(within), "_before").alias("previous_date"), (following / 100).alias("next_return")
    )


def _returns_of(weights: DataFrame, days: DataFrame) -> DataFrame:
    """Portfolio returns of stored weights whose months ``days`` covers."""
    held = weights.where(F.col("weight").isNotNull()).select("run_id", "date", "barrid", "weight")
    return portfolio_returns(attach_next_returns(held, days))


def _store_returns(returns: DataFrame, table: str) -> None:
    merge_latest(returns.withColumn("_v", F.current_timestamp()), table, keys=("run_id", "date"), order="_v")


def stream_returns(
    spark: SparkSession,
    panel_source: str,
    weights_source: str,
    store_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Each run's daily portfolio return, kept current as weights and panel records stream in.

    A weights batch recomputes its own run days. A panel batch changes the next
    return of each record's asset on its previous date, so it recomputes every
    stored run day on those dates and on the records' own dates. Only the months of
    these dates are read.
    """
    panel_table = os.path.join(store_dir, "panel")
    months_table = os.path.join(store_dir, "asset_months")
    weights_table = os.path.join(store_dir, "weights")
    returns_table = os.path.join(store_dir, "returns")

    def on_weights(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        months = merge_latest(batch.withColumn("_batch", F.lit(batch_id)), weights_table, ("run_id", "date", "barrid"), "_batch")
        if path_exists(session, months_table):
            weights = _stored_months(session, weights_table, RUN_WEIGHTS, months)
            touched = weights.join(batch.select("run_id", "date").distinct(), ["run_id", "date"], "left_semi")
            returns = _returns_of(touched, _linked_days(session, panel_table, months_table, months))
        else:
            # Nothing is known of any asset yet; panel records will replace the days they touch.
            returns = batch.where("weight is not null").select("run_id", "date", F.lit(0.0).alias("return")).distinct()
        _store_returns(returns, returns_table)

    def on_panel(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        months = merge_latest(batch, panel_table)
        _store_asset_months(session, panel_table, months_table, months)
        if not path_exists(session, weights_table):
            return
        changed = _linked_days(session, panel_table, months_table, months).join(
            batch.select("date", "barrid").distinct(), ["date", "barrid"], "left_semi"
        )
        # No more dates than the calendar has.
        found = changed.select(F.explode(F.array("date", "previous_date")).alias("date")).where("date is not null").distinct()
        dates = [r["date"] for r in found.collect()]
        months = sorted({d.year * 100 + d.month for d in dates})
        weights = _stored_months(session, weights_table, RUN_WEIGHTS, months).where(F.col("date").isin(dates))
        _store_returns(_returns_of(weights, _linked_days(session, panel_table, months_table, months)), returns_table)

    run_until_caught_up(
        read_stream(spark, weights_source, RUN_WEIGHTS, max_files), on_weights, os.path.join(store_dir, "checkpoint_weights")
    )
    run_until_caught_up(
        read_stream(spark, panel_source, ASSET_DAYS, max_files), on_panel, os.path.join(store_dir, "checkpoint_panel")
    )
    if not path_exists(spark, returns_table):
        return spark.createDataFrame([], "run_id bigint, date date, return double")
    return spark.read.parquet(returns_table).select("run_id", "date", "return")


# Jobs over a directory of tables ------------------------------------------------------


def stream_asset_panel(spark: SparkSession, table_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keyed panel kept current from the delivery stream in ``table_dir``."""
    return stream_panel(spark, path_of(table_dir, "asset_days"), store_dir or fresh_dir(spark, "stream_panel"))


def stream_daily_signal(spark: SparkSession, table_dir: str, store_dir: str | None = None) -> DataFrame:
    """Trailing-return signal kept current from the delivery stream in ``table_dir``."""
    return stream_signal(spark, path_of(table_dir, "asset_days"), store_dir or fresh_dir(spark, "stream_signal"))


def stream_daily_signal_late_batches(spark: SparkSession, table_dir: str, store_dir: str | None = None) -> DataFrame:
    """The live signal's size and mean absolute values after each calendar quarter of deliveries in ``table_dir``."""
    return stream_signal_by_period(spark, path_of(table_dir, "asset_days"), store_dir or fresh_dir(spark, "signal_by_quarter"))


def stream_delivery_counts(spark: SparkSession, table_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per-date delivery counts kept current from the delivery stream in ``table_dir``."""
    return stream_counts(spark, path_of(table_dir, "asset_days"), store_dir or fresh_dir(spark, "stream_counts"))


def stream_portfolio_returns(spark: SparkSession, table_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run returns kept current from the weight and delivery streams in ``table_dir``."""
    return stream_returns(
        spark,
        path_of(table_dir, "asset_days"),
        path_of(table_dir, "run_weights"),
        store_dir or fresh_dir(spark, "stream_returns"),
    )


__all__ = [
    "delivery_counts_view",
    "read_stream",
    "run_until_caught_up",
    "start_panel_stream",
    "start_stream",
    "stream_asset_panel",
    "stream_counts",
    "stream_daily_signal",
    "stream_daily_signal_late_batches",
    "stream_delivery_counts",
    "stream_panel",
    "stream_portfolio_returns",
    "stream_returns",
    "stream_signal",
    "stream_signal_by_period",
]
