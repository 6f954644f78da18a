"""Signal studies, attribution and the whole report against their parts and plain NumPy."""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quantpanel.functions.columns import utc_day
from quantpanel.operators.signal import trailing_return_signal
from quantpanel.plans import backtests, ingest, portfolios, reports, research
from quantpanel.plans.common import raw_panel
from quantpanel.sources.panel import latest_records, load_assets

SF = "sf0.01"


def test_a_days_signal_uses_only_records_known_that_day(spark):
    folder = data_dir(SF)
    got = research.point_in_time_signal(spark, folder).toPandas()
    days = sorted(got["date"].unique())
    for day in (days[3], days[len(days) // 2], days[-1]):
        known = raw_panel(spark, folder).where(utc_day("loaded_at") <= F.lit(day))
        want = trailing_return_signal(load_assets(latest_records(known))).where(F.col("date") == F.lit(day)).toPandas()
        both = got[got["date"] == day].merge(want, on="barrid", suffixes=("", "_want"))
        assert len(both) == len(want) == (got["date"] == day).sum() > 0
        for c in ("signal", "score", "alpha"):
            assert np.allclose(both[c], both[f"{c}_want"], rtol=1e-9, atol=1e-12)


def test_window_sweep_holds_the_signals_own_setting(spark):
    folder = data_dir(SF)
    sweep = research.signal_window_sweep(spark, folder).toPandas()
    assert len(sweep) == 12 and not sweep.duplicated(["window", "skip", "sample"]).any()
    row = sweep[(sweep.window == 230) & (sweep.skip == 22) & (sweep["sample"] == "out")].iloc[0]
    ics = research.daily_rank_ic(spark, folder).toPandas()["ic"].astype(float)
    spread = research.quantile_portfolio_returns(spark, folder).toPandas()["spread"].astype(float)
    assert row.n_dates == len(ics)
    assert [row.ic_mean, row.icir] == pytest.approx([ics.mean(), ics.mean() / ics.std()], rel=1e-9)
    assert [row.spread_annual_return, row.spread_sharpe] == pytest.approx([252 * spread.mean(), spread.mean() / spread.std()], rel=1e-9)


def test_neutral_scores_have_no_style_exposure(spark):
    folder = data_dir(SF)
    got = research.style_neutral_alpha(spark, folder).toPandas()
    signal = research.create_trailing_return_signal(spark, folder).toPandas()
    exposures = pd.read_parquet(os.path.join(folder, "asset_exposures.parquet")).drop_duplicates(["date", "barrid"])
    rows = signal.merge(exposures, on=["date", "barrid"]).dropna(subset=["score", "predicted_beta", "size", "value"])
    rows = rows[rows.groupby("date")["barrid"].transform("size") >= 5]
    assert len(rows) == len(got)
    for day, part in list(rows.groupby("date"))[::50]:
        x = np.column_stack([np.ones(len(part)), part[["predicted_beta", "size", "value"]].to_numpy(float)])
        y = part["score"].to_numpy(float)
        residual = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        want = dict(zip(part["barrid"], residual / residual.std(ddof=1)))
        mine = got[got["date"] == day].set_index("barrid")["neutral_score"]
        assert all(mine[b] == pytest.approx(v, rel=1e-6, abs=1e-8) for b, v in want.items())


def test_attributed_parts_add_up_and_match_least_squares(spark):
    folder = data_dir(SF)
    got = portfolios.factor_return_attribution(spark, folder).toPandas()
    daily = portfolios.portfolio_daily_returns(spark, folder).toPandas()
    both = got.merge(daily, on=["run_id", "date"], suffixes=("", "_daily"))
    assert len(both) == len(got) == len(daily) and np.allclose(both["return"], both["return_daily"], atol=1e-15)
    panel = latest_records(raw_panel(spark, folder)).select("date", "barrid", "in_universe", "predicted_beta").toPandas()
    ahead = research.forward_return_alignment(spark, folder).toPandas()
    exposures = pd.read_parquet(os.path.join(folder, "asset_exposures.parquet")).drop_duplicates(["date", "barrid"])
    assets = panel.merge(ahead, on=["date", "barrid"]).merge(exposures, on=["date", "barrid"], how="left")
    weights = pd.read_parquet(os.path.join(folder, "run_weights.parquet")).dropna(subset=["weight"]).drop_duplicates()
    styles = ["predicted_beta", "size", "value"]
    for row in got.iloc[::200].itertuples():
        day = assets[assets["date"] == row.date]
        full = day[day["in_universe"].eq(True)].dropna(subset=["next_return", *styles])
        f = np.linalg.lstsq(full[styles].to_numpy(float), full["next_return"].to_numpy(float), rcond=None)[0]
        held = weights[(weights.run_id == row.run_id) & (weights.date == row.date)].merge(day, on="barrid", how="left")
        parts = [slope * np.nansum(held["weight"] * held[s].astype(float)) for slope, s in zip(f, styles)]
        assert [row.beta_return, row.size_return, row.value_return] == pytest.approx(parts, rel=1e-6, abs=1e-12)


def test_correlations_do_not_depend_on_blocks_and_constant_runs_have_none(spark):
    random = np.random.default_rng(5)
    days = [dt.date(2020, 12, 1) + dt.timedelta(days=i) for i in range(60)]
    series = {run: random.normal(0, 0.01, 60) for run in range(1, 8)} | {8: np.full(60, 0.001)}
    rows = [(run, day, float(r)) for run, values in series.items() for day, r in zip(days, values)]
    daily = spark.createDataFrame(rows, "run_id long, date date, return double")
    for size in (2, 100):
        got = {(r.run_a, r.run_b): r for r in portfolios.return_correlations(daily, runs_per_block=size).collect()}
        assert len(got) == 28 and all(r.n_common == 60 for r in got.values())
        for (a, b), r in got.items():
            want = None if b == 8 else pytest.approx(np.corrcoef(series[a], series[b])[0, 1], rel=1e-9)
            assert r.correlation == want


def test_research_report_repeats_its_sources(spark):
    folder, out = data_dir(SF), os.path.join(tempfile.mkdtemp(), "report")
    report = reports.research_report(spark, folder, out).toPandas()
    assert not report.duplicated(["section", "item", "metric"]).any()
    value = report.set_index(["section", "item", "metric"])["value"]
    for row in research.equal_weight_dashboard(spark, folder).collect():
        assert value["quantile", row["quantile"], "annual_return"] == pytest.approx(row["annual_return"], rel=1e-9)
    stats = research.signal_summary_stats(spark, folder).first().asDict()
    assert {m: value["signal", "all", m] for m in stats} == pytest.approx(stats)
    bins = research.signal_histogram(spark, folder).collect()
    assert [value["histogram", str(b["bin"]), "count"] for b in bins] == [b["count"] for b in bins]
    for row in research.quantile_factor_regression(spark, folder).collect():
        assert value["quantile_regression", row["quantile"], row["term"]] == pytest.approx(row["coefficient"], rel=1e-6)
    sweep = {r["constraints"]: r for r in backtests.mvo_constraint_sweep(spark, folder).collect()}["ZeroBeta+ZeroInvestment"]
    assert value["portfolio", "returns", "annual_vol"] == pytest.approx(sweep["annual_vol"], rel=1e-9)
    assert value["portfolio", "leverage", "mean_leverage"] == pytest.approx(sweep["mean_leverage"], rel=1e-9)
    for side in ("signal_report/ics", "signal_report/cumulative_returns", "portfolio_report/daily", "portfolio_report/coverage"):
        assert spark.read.parquet(os.path.join(out, side)).count() > 0


def test_quarantined_weights_carry_their_reason(spark):
    out = os.path.join(tempfile.mkdtemp(), "weights")
    clean = ingest.ingest_run_weights(spark, data_dir("odd"), out).count()
    stored = spark.read.parquet(out)
    distinct = spark.read.parquet(os.path.join(data_dir("odd"), "run_weights.parquet")).distinct().count()
    assert clean + stored.where("status = 'quarantine'").count() == distinct
    assert stored.where("(status = 'quarantine') <> (reason is not null)").count() == 0


def test_weights_bad_for_two_reasons_carry_the_first(spark, tmp_path):
    day, later = dt.date(2020, 1, 2), dt.date(2021, 1, 4)
    # Made-up weights: run 1 and asset A are known, the run's window is the year 2020.
    weights = {
        (1, day, "A", 0.5): None, (9, day, "A", None): "null_weight", (1, day, "A", float("nan")): "null_weight",
        (9, later, "X", 0.1): "unknown_run", (1, later, "X", 0.1): "outside_window", (1, day, "X", 0.1): "unknown_asset",
    }
    tables = {
        "run_weights": (list(weights), "run_id long, date date, barrid string, weight double"),
        "backtest_runs": ([(1, dt.date(2020, 1, 1), dt.date(2020, 12, 31))], "run_id long, start_date date, end_date date"),
        "asset_days": ([(day, "A")], "date date, barrid string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = str(tmp_path / "ingested")
    assert ingest.ingest_run_weights(spark, str(tmp_path), out).count() == 1
    reasons = sorted(str(r["reason"]) for r in spark.read.parquet(out).collect())
    assert reasons == sorted(map(str, weights.values()))
