"""Streams and incremental refreshes equal their batch counterparts, however the
input is cut into batches and across restarts."""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from quantpanel.operators.signal import trailing_return_signal
from quantpanel.plans import ingest, live_signal, research
from quantpanel.sources.panel import latest_records, load_assets
from quantpanel.sources.schemas import ASSET_DAYS
from quantpanel.streaming import deliveries


def landing(spark, source: str, parts: int) -> list[str]:
    """Split deliveries into ``parts`` folders of files in ``loaded_at`` order."""
    root = tempfile.mkdtemp(prefix="landing-")
    raw = spark.read.parquet(source)
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    folders = []
    for p in range(1, parts + 1):
        folder = os.path.join(root, f"part-{p:03d}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def assert_same_signal(got, want):
    """The raw signal continues bit for bit; per-date means and deviations
    depend on summation order, so scores and alphas agree to rounding."""
    pd.testing.assert_series_equal(got["signal"], want["signal"], check_exact=True)
    pd.testing.assert_frame_equal(got, want, check_exact=False, rtol=1e-12, atol=1e-15)


def as_sorted(df, keys):
    pdf = df.toPandas()
    return pdf.sort_values(keys).reset_index(drop=True)


@pytest.fixture(scope="module")
def pieces(spark):
    return landing(spark, os.path.join(data_dir("sf0.01"), "asset_days.parquet"), 3)


def test_stream_panel_equals_batch_reduction_across_restart(spark, pieces):
    src = tempfile.mkdtemp(prefix="src-")
    store = tempfile.mkdtemp(prefix="store-")
    flat = os.path.join(src, "files")
    os.makedirs(flat)
    # first run sees two pieces, the restarted run sees all three
    for i, f in enumerate(pieces[:2]):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(flat, f"p{i}-{name}"))
    deliveries.stream_panel(spark, flat, store, max_files=1)
    for name in os.listdir(pieces[2]):
        if name.endswith(".parquet"):
            os.link(os.path.join(pieces[2], name), os.path.join(flat, f"p2-{name}"))
    got = as_sorted(deliveries.stream_panel(spark, flat, store, max_files=1), ["date", "barrid"])
    want = as_sorted(ingest.upsert_asset_deliveries(spark, data_dir("sf0.01"), tempfile.mkdtemp()), ["date", "barrid"])
    pd.testing.assert_frame_equal(got, want)


def test_stream_signal_and_counts_equal_batch(spark, pieces):
    flat = tempfile.mkdtemp(prefix="flat-")
    for i, f in enumerate(pieces):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(flat, f"p{i}-{name}"))
    sig = as_sorted(deliveries.stream_signal(spark, flat, tempfile.mkdtemp(), max_files=1), ["date", "barrid"])
    want = as_sorted(research.create_trailing_return_signal(spark, data_dir("sf0.01")), ["date", "barrid"])
    assert len(sig) == len(want)
    assert_same_signal(sig, want)
    counts = as_sorted(deliveries.stream_counts(spark, flat, tempfile.mkdtemp(), max_files=1), ["date"])
    raw = spark.read.parquet(os.path.join(data_dir("sf0.01"), "asset_days.parquet"))
    direct = raw.groupBy("date").agg(F.count(F.lit(1)).alias("records"), F.count_distinct("barrid").alias("assets"))
    direct = as_sorted(direct, ["date"])
    assert counts["records"].tolist() == direct["records"].tolist()
    assert counts["assets"].tolist() == direct["assets"].tolist()


def test_refresh_twice_changes_nothing(spark):
    folder = data_dir("sf0.01")
    raw = spark.read.parquet(os.path.join(folder, "asset_days.parquet"))
    store = tempfile.mkdtemp(prefix="refresh-")
    last = raw.agg(F.max("loaded_at")).first()[0]
    early = raw.where(F.col("loaded_at") <= F.lit(last - dt.timedelta(days=120)))
    live_signal.refresh_signal_incremental(spark, early, store)
    first = as_sorted(live_signal.refresh_signal_incremental(spark, raw, store), ["date", "barrid"])
    again = as_sorted(live_signal.refresh_signal_incremental(spark, raw, store), ["date", "barrid"])
    want = as_sorted(research.create_trailing_return_signal(spark, folder), ["date", "barrid"])
    assert_same_signal(first, want)
    pd.testing.assert_frame_equal(again, first)


def test_records_later_on_the_last_applied_day_are_not_lost(spark):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.01"), "asset_days.parquet"))
    day = raw.groupBy(F.to_date("loaded_at").alias("d")).count().orderBy(F.desc("count")).first()["d"]
    middle = raw.where(F.to_date("loaded_at") == F.lit(day)).agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    target = tempfile.mkdtemp(prefix="upsert-")
    ingest.upsert_deliveries(spark, raw.where(F.col("loaded_at") <= F.lit(middle)), target)
    assert ingest.upsert_deliveries(spark, raw, target).count() == raw.select("date", "barrid").distinct().count()


def test_upsert_in_steps_equals_all_at_once_and_reapplying_changes_nothing(spark):
    folder = data_dir("sf0.01")
    raw = spark.read.parquet(os.path.join(folder, "asset_days.parquet"))
    last = raw.agg(F.max("loaded_at")).first()[0]
    target = tempfile.mkdtemp(prefix="upsert-")
    ingest.upsert_deliveries(spark, raw.where(F.col("loaded_at") <= F.lit(last - dt.timedelta(days=200))), target)
    stepped = as_sorted(ingest.upsert_deliveries(spark, raw, target), ["date", "barrid"])
    again = as_sorted(ingest.upsert_deliveries(spark, raw, target), ["date", "barrid"])
    once = as_sorted(ingest.upsert_deliveries(spark, raw, tempfile.mkdtemp(prefix="upsert-")), ["date", "barrid"])
    pd.testing.assert_frame_equal(stepped, once)
    pd.testing.assert_frame_equal(again, once)


def test_interval_stream_keeps_the_panel_current(spark, pieces):
    flat = tempfile.mkdtemp(prefix="live-")
    store = tempfile.mkdtemp(prefix="live-store-")
    for name in os.listdir(pieces[0]):
        if name.endswith(".parquet"):
            os.link(os.path.join(pieces[0], name), os.path.join(flat, f"p0-{name}"))
    query = deliveries.start_panel_stream(spark, flat, store, every="1 second")
    try:
        query.processAllAvailable()
        first = ingest.read_keyed(spark, os.path.join(store, "panel"), ASSET_DAYS).count()
        for name in os.listdir(pieces[1]):
            if name.endswith(".parquet"):
                os.link(os.path.join(pieces[1], name), os.path.join(flat, f"p1-{name}"))
        query.processAllAvailable()
        second = ingest.read_keyed(spark, os.path.join(store, "panel"), ASSET_DAYS).count()
    finally:
        query.stop()
    assert 0 < first < second


def test_returns_stream_in_many_batches_equals_batch(spark, pieces):
    folder = data_dir("sf0.01")
    panel_flat = tempfile.mkdtemp(prefix="panel-flat-")
    for i, f in enumerate(pieces):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(panel_flat, f"p{i}-{name}"))
    weights_flat = tempfile.mkdtemp(prefix="weights-flat-")
    w = spark.read.parquet(os.path.join(folder, "run_weights.parquet"))
    w.withColumn("_part", F.ntile(3).over(Window.orderBy("date", "run_id", "barrid"))).repartition(3, "_part").drop(
        "_part"
    ).write.mode("overwrite").parquet(weights_flat)
    from quantpanel.plans import portfolios

    got = as_sorted(
        deliveries.stream_returns(spark, panel_flat, weights_flat, tempfile.mkdtemp(prefix="ret-"), max_files=1),
        ["run_id", "date"],
    )
    want = as_sorted(portfolios.portfolio_daily_returns(spark, folder), ["run_id", "date"])
    assert len(got) == len(want)
    assert np.allclose(got["return"], want["return"], rtol=1e-12, atol=1e-15)


def test_signal_by_quarter_equals_full_builds_also_after_a_stop(spark, monkeypatch):
    quarter = F.trunc("loaded_at", "quarter")
    raw = spark.read.schema(ASSET_DAYS).parquet(os.path.join(data_dir("sf0.01"), "asset_days.parquet"))
    starts = sorted(r[0] for r in raw.select(quarter).distinct().collect())
    # Made up for the test: a correction that comes long after its date, of an asset that has a signal by then.
    asset = raw.groupBy("barrid").count().orderBy(F.desc("count"), "barrid").first()["barrid"]
    late = raw.where((F.col("barrid") == asset) & (quarter == starts[0])).orderBy("date").limit(1)
    late = late.withColumns({"loaded_at": F.lit(dt.datetime.combine(starts[5], dt.time(12))), "return": F.lit(-50.0)})
    records = raw.where(quarter <= F.lit(starts[6])).unionByName(late)
    source, store = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="quarters-")
    records.coalesce(1).write.mode("overwrite").parquet(source)

    taken = []

    def stop_in_the_fifth_quarter(session, batch, folder):
        taken.append(1)
        if len(taken) == 5:
            raise RuntimeError("stopped")
        return live_signal.refresh_signal(session, batch, folder)

    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "refresh_signal", stop_in_the_fifth_quarter)
        with pytest.raises(Exception, match="stopped"):
            deliveries.stream_signal_by_period(spark, source, store)
    got = {r["batch_start"]: r for r in deliveries.stream_signal_by_period(spark, source, store).collect()}
    assert sorted(got) == starts[:7]
    for start in starts[3:7]:
        signal = trailing_return_signal(load_assets(latest_records(records.where(quarter <= F.lit(start))))).toPandas()
        row = got[start]
        assert row["records"] == records.where(quarter == F.lit(start)).count()
        assert (row["signal_rows"], row["signal_dates"]) == (len(signal), signal["date"].nunique())
        for figure, column in (("mean_abs_signal", "signal"), ("mean_abs_alpha", "alpha")):
            assert row[figure] is None if signal.empty else np.isclose(row[figure], signal[column].abs().mean(), rtol=1e-9)
    assert got[starts[6]]["signal_rows"] > 0


def test_an_update_of_the_signal_takes_few_jobs(spark):
    raw = spark.read.schema(ASSET_DAYS).parquet(os.path.join(data_dir("sf0.01"), "asset_days.parquet"))
    store = tempfile.mkdtemp(prefix="few-jobs-")
    last = F.lit(raw.agg(F.max("loaded_at")).first()[0] - dt.timedelta(days=90))
    live_signal.refresh_signal(spark, raw.where(F.col("loaded_at") <= last), store)
    context = spark.sparkContext
    try:
        context.setJobGroup("one-update", "one update")
        live_signal.refresh_signal(spark, raw.where(F.col("loaded_at") > last), store)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("one-update")) <= 12
