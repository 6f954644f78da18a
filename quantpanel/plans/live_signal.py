"""The trailing-return signal kept current as panel records arrive, late ones and corrections included.

The store under one folder has four parts:

- ``deliveries``: all records as they came, one folder per update;
- ``recent-0`` and ``recent-1``: each asset's latest rows with its running sums, written in turn;
- ``signal``: the signal table by month, with two places for each month that are written in turn;
- ``done-0`` and ``done-1``: the last finished updates, with the place and the figures of every month.

A new record changes its asset's signal from its date on and the scores of those dates. An update
continues the running sums from the recent rows, so it reads no history, and it
rewrites only the months of the dates that it touches. Only an asset with a record older than
its recent rows is built again from its deliveries. An update that was stopped is done again
from the rows before it, and doing one twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantpanel.functions.columns import nan_to_null, safe_log1p
from quantpanel.operators.signal import (
    MIN_PRICE,
    SIGNAL_SKIP,
    SIGNAL_WINDOW,
    STATE_COLUMNS,
    STEP,
    cross_sectional_zscore,
    in_steps,
    percent_to_decimal,
    scale_alpha,
)
from quantpanel.plans.ingest import RECORD_COLUMNS, STORE_PARTITION, month_key, read_mark, write_mark
from quantpanel.sources.panel import DEFAULT_END, DEFAULT_START, DOUBLE_COLUMNS
from quantpanel.sources.schemas import ASSET_DAYS, PANEL_COLUMNS, SIGNAL, SIGNAL_COLUMNS, SIGNAL_UPDATE
from quantpanel.sources.sinks import read_note, replace_partitions, write_note, write_table

REACH = SIGNAL_WINDOW + SIGNAL_SKIP
# Records up to this many of an asset's rows back are taken in without its history.
LATE_ROWS = 64
# A day number after every date.
NEVER = 2**31 - 1


def is_member() -> Column:
    """Whether a row is in the universe and the signal's date range."""
    return F.coalesce(F.col("in_universe") & F.col("date").between(F.lit(DEFAULT_START), F.lit(DEFAULT_END)), F.lit(False))


def with_running_sums(rows: pa.Table) -> pa.Table:
    """Screen the rows of each asset from its first changed date on (``fresh``) and continue its running sums.

    ``rows`` has whole assets, sorted by asset, date and ``loaded_at``. Rows before the change keep their stored
    sums. Every row in the universe carries the sums up to it, so those of the n-th screened row are found by number.

    Only the fresh rows are kept, and what later updates need of each asset: its last rows, the price before
    them, and the screened rows that sums reach back to. ``whole_from`` is the date from which no row of the asset is left
    out; NULL if none is. ``too_old`` marks an asset with a change before it, whose sums need its history.
    """
    asset = rows["barrid"].combine_chunks().dictionary_encode().indices.to_numpy()
    day = rows["date"].cast(pa.int32()).to_numpy()
    starts = np.flatnonzero(np.diff(asset, prepend=-1))
    first = np.minimum.reduceat(np.where(rows["is_new"].to_numpy(), day, NEVER), starts)
    whole_before = np.maximum.reduceat(rows["whole_from"].cast(pa.int32()).fill_null(-NEVER).to_numpy(), starts)
    latest = np.append((np.diff(asset) != 0) | (np.diff(day) != 0), True)
    rows, asset, day = rows.filter(pa.array(latest)), asset[latest], day[latest]
    fresh = day >= first[asset]

    # The sums are of the rows in the universe.
    at = np.flatnonzero(rows["member"].to_numpy())
    of, new = asset[at], fresh[at]
    begins = np.diff(of, prepend=-1) != 0
    price = rows["price"].to_numpy()[at]
    price_before = np.where(begins, np.nan, np.roll(price, 1))
    screened = np.where(new, price_before > MIN_PRICE, rows["screened"].fill_null(False).to_numpy()[at])
    steps = rows["steps"].fill_null(0).to_numpy()[at]
    known = rows["steps"].is_valid().to_numpy()[at]

    def continued(name: str, more: np.ndarray) -> np.ndarray:
        stored = rows[name].cast(pa.int64()).fill_null(0).to_numpy()[at]
        added = np.where(new, np.where(screened, more, 0), stored - np.where(begins, 0, np.roll(stored, 1)))
        total = np.cumsum(added)
        return total - (total - added)[begins][np.cumsum(begins) - 1]

    index, value, count = continued("row_index", np.ones_like(steps)), continued("cum_value", steps), continued("cum_count", known)
    numbered = of.astype("int64") * 2**32 + index

    def sums_at(back: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        there = np.searchsorted(numbered, numbered - back)
        found = numbered[there] == numbered - back
        return found, np.where(found, value[there], 0), np.where(found, count[there], 0)

    (found, high_value, high_count), (_, low_value, low_count) = sums_at(SIGNAL_SKIP), sums_at(REACH)
    complete = found & screened & (index >= REACH) & (high_count - low_count == SIGNAL_WINDOW)

    ends = np.cumsum(np.bincount(asset))
    late = np.arange(len(asset)) >= (ends - LATE_ROWS)[asset]
    keep = fresh | late
    top = np.zeros(len(ends), "int64")
    top[of] = index  # the last one stays
    keep[at[screened & (index > top[of] - REACH - LATE_ROWS)]] = True
    earlier = at[~late[at]]
    keep[earlier[np.diff(asset[earlier], append=-1) != 0]] = True
    # An asset with fewer rows never lost one.
    long = np.diff(ends, prepend=0) >= LATE_ROWS
    whole_from = np.where(long, day[np.where(long, ends - LATE_ROWS, 0)], 0)

    def column(values: np.ndarray, kind: pa.DataType, given: np.ndarray | None = None) -> pa.Array:
        """Values of the rows in the universe, NULL for the others and where they are not ``given``."""
        every, missing = np.zeros(len(asset), values.dtype), np.ones(len(asset), bool)
        every[at], missing[at] = values, False if given is None else ~given
        return pa.array(every, kind, mask=missing)

    made = {
        "screened": column(screened, pa.bool_()),
        "row_index": column(index, pa.int32()),
        "cum_value": column(value, pa.int64()),
        "cum_count": column(count, pa.int64()),
        "signal": column((high_value - low_value) * STEP, pa.float64(), complete),
        "fresh": pa.array(fresh),
        "whole_from": pa.array(whole_from[asset].astype("int32"), pa.int32(), mask=~long[asset]).cast(pa.date32()),
        "too_old": pa.array((first < whole_before)[asset]),
    }
    return pa.table({c: made[c] if c in made else rows[c] for c in SIGNAL_UPDATE.fieldNames()}).filter(pa.array(keep))


def _by_whole_assets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`with_running_sums` of sorted batches, with the rows of an asset always together."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest else table
        if rest:
            begin = pc.index(rest["barrid"], rest["barrid"][-1]).as_py()
            if begin:
                yield from with_running_sums(rest.slice(0, begin)).to_batches()
            rest = rest.slice(begin)
    if rest:
        yield from with_running_sums(rest).to_batches()


def _update_rows(recent: DataFrame, new_records: DataFrame) -> DataFrame:
    """The rows of ``recent`` and ``new_records`` after :func:`with_running_sums`."""
    new = new_records.withColumn("log_return", safe_log1p(nan_to_null("return") / 100)).select(
        *[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else c for c in RECORD_COLUMNS],
        is_member().alias("member"), F.lit(True).alias("is_new"), in_steps("log_return").alias("steps"),
    )
    kept = recent.select(*RECORD_COLUMNS, "member", "steps", "screened", *STATE_COLUMNS, "whole_from", F.lit(False).alias("is_new"))
    rows = kept.unionByName(new, allowMissingColumns=True).repartition("barrid").sortWithinPartitions("barrid", "date", "loaded_at")
    return rows.mapInArrow(_by_whole_assets, SIGNAL_UPDATE)


def _month_paths(store_dir: str, months: dict[str, dict]) -> list[str]:
    """Where the stored signal of ``months`` lies."""
    return [os.path.join(store_dir, "signal", f"place={at['place']}", f"{STORE_PARTITION}={m}") for m, at in months.items()]


def _store_scores(fresh: DataFrame, touched: list[str], months: dict[str, dict], store_dir: str) -> dict[str, dict]:
    """Put the changed rows in ``fresh`` into the signal table, score their dates again, and return the new state of the months.

    The ``touched`` months are written beside their present rows, which count until the update is done.
    """
    spark = fresh.sparkSession
    rows = percent_to_decimal(fresh).select(*PANEL_COLUMNS, "signal", F.lit(True).alias("fresh"))
    before = {m: months[m] for m in touched if m in months}
    if before:
        stored = spark.read.schema(SIGNAL).parquet(*_month_paths(store_dir, before))
        rows = rows.unionByName(stored.withColumn("fresh", F.lit(False)), allowMissingColumns=True)
    else:
        rows = rows.withColumns({c: F.lit(None).cast("double") for c in ("score", "alpha")})
    same_key = Window.partitionBy("date", "barrid").orderBy(F.desc("fresh"))
    # A changed row takes the place of the stored one.
    current = rows.repartition("date").withColumns({
        "_n": F.row_number().over(same_key), "touched": F.max("fresh").over(Window.partitionBy("date")),
    }).where("_n = 1").withColumnsRenamed({"score": "score_before", "alpha": "alpha_before"})
    scored = scale_alpha(cross_sectional_zscore(current)).withColumns(
        {c: F.expr(f"CASE WHEN touched THEN {c} ELSE {c}_before END") for c in ("score", "alpha")}
    )
    places = {m: 1 - months[m]["place"] if m in months else 0 for m in touched}
    second = F.array_contains(F.lit([int(m) for m in touched if places[m]] or [0]), month_key())
    replace_partitions(
        scored.select(*SIGNAL_COLUMNS, second.cast("int").alias("place"), month_key().alias(STORE_PARTITION)),
        os.path.join(store_dir, "signal"), ["place", STORE_PARTITION], reads_target=False,
    )
    written = {m: {"place": places[m], "rows": 0, "dates": 0, "signal": 0.0, "alpha": 0.0} for m in touched}
    by_date = spark.read.schema(SIGNAL).parquet(*_month_paths(store_dir, written)).where("alpha is not null").groupBy("date").agg(
        F.count("*"), F.sum(F.abs("signal")), F.sum(F.abs("alpha"))
    )
    # No more dates than the calendar has.
    for date, *sums in sorted(by_date.collect()):
        month = written[str(date.year * 100 + date.month)]
        for name, value in zip(("rows", "dates", "signal", "alpha"), (sums[0], 1, *sums[1:])):
            month[name] += value
    return months | written


def _read_done(spark: SparkSession, store_dir: str) -> dict:
    """The last finished update of a store and its months."""
    notes = [read_note(spark, os.path.join(store_dir, f"done-{n}")) for n in (0, 1)]
    return max((n for n in notes if n), key=lambda n: n["step"], default={"step": 0, "months": {}})


def read_live_signal(spark: SparkSession, store_dir: str) -> DataFrame:
    """The signal table of a store; empty before its first update."""
    months = {m: at for m, at in _read_done(spark, store_dir)["months"].items() if at["rows"]}
    if not months:
        return spark.createDataFrame([], SIGNAL)
    return spark.read.schema(SIGNAL).parquet(*_month_paths(store_dir, months)).where("alpha is not null").select(*SIGNAL_COLUMNS)


def refresh_signal(spark: SparkSession, new_records: DataFrame, store_dir: str) -> dict[str, float | None]:
    """Take ``new_records`` into the store under ``store_dir`` and return the size and mean absolute values of the signal table.

    Records may come in any order; the latest ``loaded_at`` of a key counts.
    """
    done = _read_done(spark, store_dir)
    step = done["step"] + 1
    arrived = [os.path.join(store_dir, "deliveries", f"step={n}") for n in range(1, step + 1)]
    updated_dir, before_dir = (os.path.join(store_dir, f"recent-{n % 2}") for n in (step, step - 1))
    recent = spark.createDataFrame([], SIGNAL_UPDATE) if step == 1 else spark.read.schema(SIGNAL_UPDATE).parquet(before_dir)
    write_table(new_records.select(*RECORD_COLUMNS), arrived[-1])
    new = spark.read.schema(ASSET_DAYS).parquet(arrived[-1])
    write_table(_update_rows(recent, new), updated_dir)
    fresh = spark.read.schema(SIGNAL_UPDATE).parquet(updated_dir).where("fresh")
    by_month = fresh.groupBy(month_key().alias("month")).agg(F.max("too_old").alias("too_old"))
    touched = by_month.collect()
    if any(r["too_old"] for r in touched):
        firsts = new.groupBy("barrid").agg(F.min("date").alias("first"))
        too_old = recent.groupBy("barrid").agg(F.max("whole_from").alias("whole_from")).join(firsts, "barrid").where("first < whole_from").select("barrid")
        history = spark.read.schema(ASSET_DAYS).parquet(*arrived).join(too_old, "barrid", "left_semi")
        records = new.join(too_old, "barrid", "left_anti").unionByName(history)
        write_table(_update_rows(recent.join(too_old, "barrid", "left_anti"), records), updated_dir)
        fresh = spark.read.schema(SIGNAL_UPDATE).parquet(updated_dir).where("fresh")
        touched = fresh.select(month_key().alias("month")).distinct().collect()
    months = done["months"]
    if touched:
        months = _store_scores(fresh, sorted(str(r["month"]) for r in touched), months, store_dir)
    write_note(spark, os.path.join(store_dir, f"done-{step % 2}"), {"step": step, "months": months})
    rows, dates, signal, alpha = (math.fsum(at[c] for at in months.values()) for c in ("rows", "dates", "signal", "alpha"))
    return {
        "signal_rows": int(rows), "signal_dates": int(dates),
        "mean_abs_signal": signal / rows if rows else None, "mean_abs_alpha": alpha / rows if rows else None,
    }


def refresh_signal_incremental(spark: SparkSession, deliveries: DataFrame, store_dir: str) -> DataFrame:
    """Refresh from every delivery after the store's high-water mark of ``loaded_at``.

    The mark is stored only after the signal is written, so a stopped refresh
    reruns from the previous mark.
    """
    state = os.path.join(store_dir, "state")
    _, mark = read_mark(spark, state)
    new = deliveries if mark is None else deliveries.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
    top = new.agg(F.max(F.unix_micros("loaded_at")).alias("top")).first()["top"]
    if top is None:
        return read_live_signal(spark, store_dir)
    refresh_signal(spark, new, store_dir)
    write_mark(spark, state, None, top)
    return read_live_signal(spark, store_dir)


__all__ = ["read_live_signal", "refresh_signal", "refresh_signal_incremental", "with_running_sums"]
