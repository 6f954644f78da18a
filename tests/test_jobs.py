"""Jobs on the test tables checked by their laws and against NumPy/pandas."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quantpanel.operators import mvo
from quantpanel.plans import backtests, portfolios, research
from quantpanel.sources.tables import read_year_weights
from quantpanel.streaming import deliveries

SF = "sf0.01"


def pdf(df, keys):
    out = df.toPandas()
    return out.sort_values(keys).reset_index(drop=True) if keys else out


# Made-up settings as analysts might type them, valid and broken.
CONFIG_CASES = [
    (1, "50", '["ZeroBeta", "ZeroInvestment"]', 50, ["ZeroBeta", "ZeroInvestment"], None),
    (2, " 50", None, 50, [], None),
    (3, "75.5", "[]", None, [], "bad_gamma"),
    (4, "1e2", "[]", None, [], "bad_gamma"),
    (5, "fifty", "[]", None, [], "bad_gamma"),
    (6, "0", "[]", None, [], "bad_gamma"),
    (7, "-5", "[]", None, [], "bad_gamma"),
    (8, "", "[]", None, [], "bad_gamma"),
    (9, "+7", '["ZeroBeta",]', 7, [], None),
    (10, "10", "ZeroBeta", 10, [], None),
    (11, "10", ' [ "ZeroInvestment" ] ', 10, ["ZeroInvestment"], None),
    (12, "10", '["ZeroBeta", "ZeroBeta"]', 10, ["ZeroBeta"], None),
    (13, "10", '["zerobeta"]', 10, None, "bad_constraints"),
    (14, "10", '["Turnover"]', 10, None, "bad_constraints"),
    (15, "10", '"ZeroBeta"', 10, None, "bad_constraints"),
    (16, "10", "[1]", 10, None, "bad_constraints"),
    (17, "fifty", '["zerobeta"]', None, None, "bad_gamma"),
]


def test_histogram_counts_sum_to_values(spark):
    sig = research.create_trailing_return_signal(spark, data_dir(SF))
    hist = pdf(research.signal_histogram(spark, data_dir(SF)), ["bin"])
    assert hist["bin"].tolist() == list(range(1, 51))
    assert hist["count"].sum() == sig.where(F.col("signal").isNotNull()).count()
    values = np.sort(sig.toPandas()["signal"].to_numpy())
    lo, hi = values[0], values[-1]
    width = (hi - lo) / 50
    for _, row in hist.iterrows():
        lower, upper = lo + (row["bin"] - 1) * width, lo + row["bin"] * width
        inside = ((values >= lower) & (values < upper)).sum() + (values == hi).sum() * (row["bin"] == 50)
        assert row["count"] == inside


def test_summary_stats_match_numpy(spark):
    values = research.create_trailing_return_signal(spark, data_dir(SF)).toPandas()["signal"].dropna().to_numpy()
    r = research.signal_summary_stats(spark, data_dir(SF)).first()
    assert r["count"] == len(values)
    assert r["mean"] == pytest.approx(values.mean(), rel=1e-12)
    assert r["std"] == pytest.approx(values.std(ddof=1), rel=1e-9)
    assert [r.q25, r.median, r.q75] == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])), rel=1e-12)


def test_approx_quantiles_rank_bound(spark):
    alphas = np.sort(research.create_trailing_return_signal(spark, data_dir(SF)).toPandas()["alpha"].to_numpy())
    n = len(alphas)
    got = pdf(research.approx_signal_quantiles(spark, data_dir(SF)), ["percentile"])
    assert got["percentile"].tolist() == [1, 5, 25, 50, 75, 95, 99]
    assert got["value"].is_monotonic_increasing
    for _, row in got.iterrows():
        ranks = np.nonzero(alphas == row["value"])[0] + 1
        assert ranks.size and np.min(np.abs(ranks - row["percentile"] / 100 * n)) <= max(0.001 * n, 1)


def test_approx_asset_counts_within_five_percent(spark):
    panel = spark.read.parquet(os.path.join(data_dir(SF), "asset_days.parquet"))
    exact = pdf(panel.groupBy(F.year("date").alias("year")).agg(F.count_distinct("barrid").alias("n")), ["year"])
    got = pdf(research.approx_asset_counts(spark, data_dir(SF)), ["year"])
    assert np.all(np.abs(got["assets"].to_numpy() - exact["n"].to_numpy()) <= 0.05 * exact["n"].to_numpy())


def test_factor_regression_matches_lstsq(spark):
    folder = data_dir(SF)
    daily = pdf(portfolios.portfolio_daily_returns(spark, folder), ["run_id", "date"])
    factors = spark.read.parquet(os.path.join(folder, "factor_returns.parquet")).toPandas().sort_values("date")
    fdates = pd.to_datetime(factors["date"]).to_numpy()
    got = pdf(portfolios.factor_regression(spark, folder), ["run_id", "term"])
    for run in daily["run_id"].unique()[:5]:
        d = daily[daily.run_id == run]
        idx = np.searchsorted(fdates, pd.to_datetime(d["date"]).to_numpy(), side="right")
        ok = idx < len(fdates)
        f = factors.iloc[idx[ok]].reset_index(drop=True)
        y = d["return"].to_numpy()[ok]
        X = f[["mkt_rf", "smb", "hml"]].to_numpy(dtype=float)
        keep = ~np.isnan(X).any(axis=1) & ~np.isnan(y)
        A = np.column_stack([np.ones(keep.sum()), X[keep]])
        coef, rss, *_ = np.linalg.lstsq(A, y[keep], rcond=None)
        se = np.sqrt(rss[0] / (keep.sum() - 4) * np.diag(np.linalg.inv(A.T @ A)))
        mine = got[got.run_id == run].set_index("term")
        for t, term in enumerate(["intercept", "mkt_rf", "smb", "hml"]):
            assert mine.loc[term, "coefficient"] == pytest.approx(coef[t] * 252, rel=1e-7, abs=1e-10)
            assert mine.loc[term, "t_stat"] == pytest.approx(coef[t] / se[t], rel=1e-6)
            assert mine.loc[term, "n_obs"] == keep.sum()


def test_fama_macbeth_matches_numpy(spark):
    folder = data_dir(SF)
    from quantpanel.plans.common import signal_with_forward

    sig = signal_with_forward(spark, folder).toPandas().dropna(subset=["next_return", "score", "predicted_beta"])
    coefs = []
    for _, g in sig.groupby("date"):
        if len(g) < 4:
            continue
        A = np.column_stack([np.ones(len(g)), g["score"], g["predicted_beta"]])
        if np.linalg.matrix_rank(A) < 3:
            continue
        coefs.append(np.linalg.lstsq(A, g["next_return"].to_numpy(), rcond=None)[0])
    coefs = np.array(coefs)
    got = pdf(research.fama_macbeth_regression(spark, folder), ["term"]).set_index("term")
    for t, term in enumerate(["intercept", "score", "predicted_beta"]):
        mean = coefs[:, t].mean()
        assert got.loc[term, "n_dates"] == len(coefs)
        assert got.loc[term, "mean_coefficient"] == pytest.approx(mean, rel=1e-6, abs=1e-12)
        tstat = mean / (coefs[:, t].std(ddof=1) / np.sqrt(len(coefs)))
        assert got.loc[term, "t_stat"] == pytest.approx(tstat, rel=1e-6)


def test_run_return_correlations_match_pandas(spark):
    folder = data_dir(SF)
    daily = portfolios.portfolio_daily_returns(spark, folder).toPandas()
    wide = daily.pivot(index="date", columns="run_id", values="return")
    got = pdf(portfolios.run_return_correlations(spark, folder), ["run_a", "run_b"])
    expected = []
    runs = sorted(wide.columns)
    for i, a in enumerate(runs):
        for b in runs[i + 1:]:
            both = wide[[a, b]].dropna()
            if len(both) >= 20:
                expected.append((a, b, both[a].corr(both[b]), len(both)))
    assert len(got) == len(expected)
    for (a, b, c, n), (_, row) in zip(expected, got.iterrows()):
        assert (row.run_a, row.run_b, row.n_common) == (a, b, n)
        assert row.correlation == pytest.approx(c, rel=1e-7)


def test_year_weight_files_only(spark):
    root = tempfile.mkdtemp(prefix="weights-")
    schema = "date date, barrid string, weight double"
    import datetime as dt

    for name, d in [("2019.parquet", dt.date(2019, 5, 1)), ("2020.parquet", dt.date(2020, 5, 1)), ("all.parquet", dt.date(2021, 5, 1))]:
        spark.createDataFrame([(d, "A", 0.1)], schema).write.parquet(os.path.join(root, name))
    years = sorted(r.date.year for r in read_year_weights(spark, root).collect())
    assert years == [2019, 2020]


def test_run_mvo_backtest_writes_years_and_skips_them_on_rerun(spark):
    folder = data_dir(SF)
    out = tempfile.mkdtemp(prefix="mvo-")
    first = pdf(backtests.run_mvo_backtest(spark, folder, out), ["date", "barrid"])
    assert sorted(n for n in os.listdir(out) if n.startswith("year=")) == sorted(
        f"year={y}" for y in pd.to_datetime(first["date"]).dt.year.unique()
    )
    w = first.merge(research.create_trailing_return_signal(spark, folder).toPandas(), on=["date", "barrid"])
    sums = w.assign(wb=w.weight * w.predicted_beta, aw=w.weight.abs()).groupby("date")[["weight", "wb", "aw"]].sum()
    assert (sums["weight"].abs() <= 1e-9 * sums["aw"] + 1e-15).all()
    assert (sums["wb"].abs() <= 1e-9 * sums["aw"] + 1e-15).all()


def test_a_backtest_resumes_its_own_years_and_replaces_those_of_others(spark):
    sig = research.create_trailing_return_signal(spark, data_dir(SF))
    early = sig.where("date < '2024-12-01'")
    out = tempfile.mkdtemp(prefix="mvo-")
    backtests.run_backtest(early, out)
    changed = pdf(backtests.run_backtest(early, out, gamma=100), ["date", "barrid"])
    want = pdf(mvo.mvo_weights(early, 100, ["ZeroBeta", "ZeroInvestment"]), ["date", "barrid"])
    assert np.allclose(changed["weight"], want["weight"], rtol=1e-12, atol=1e-15)
    longer = backtests.run_backtest(sig, out, gamma=100)
    assert longer.agg({"date": "max"}).first()[0] == sig.agg({"date": "max"}).first()[0]
    weights, years = mvo.mvo_weights(sig, 50, []), backtests.years_of(sig)
    assert backtests.write_year_outputs(weights, years[:1], out, "ticket") == years[:1]
    assert backtests.write_year_outputs(weights, years, out, "ticket") == years[1:]
    assert backtests.write_year_outputs(weights, years, out, "ticket") == []


def test_each_decile_regression_uses_all_its_own_dates(spark):
    folder = data_dir(SF)
    got = pdf(research.signal_research_deciles(spark, folder), ["quantile", "term"])
    wide = research._wide(spark, folder, 10).toPandas()
    factors = spark.read.parquet(os.path.join(folder, "factor_returns.parquet")).toPandas().sort_values("date")
    following = np.searchsorted(factors["date"].to_numpy(), wide["date"].to_numpy(), side="right")
    assert got["n_obs"].nunique() > 1
    for series in ("p_1", "p_10", "spread"):
        there = following < len(factors)
        rows = factors.iloc[following[there]][["mkt_rf", "smb", "hml"]].reset_index(drop=True)
        rows["y"] = wide[series][there].to_numpy()
        rows = rows.dropna().astype(float)
        x = np.column_stack([np.ones(len(rows)), rows[["mkt_rf", "smb", "hml"]]])
        beta = np.linalg.lstsq(x, rows["y"], rcond=None)[0]
        mine = got[got["quantile"] == series].set_index("term")
        assert (mine["n_obs"] == len(rows)).all()
        assert np.allclose(mine["coefficient"][["intercept", "mkt_rf", "smb", "hml"]], beta, rtol=1e-8, atol=1e-12)


def test_risk_models_compare_as_in_pandas(spark):
    folder = data_dir(SF)
    got = backtests.risk_model_comparison(spark, folder).toPandas().set_index("risk_model")
    from quantpanel.plans.common import forward_panel

    returns = forward_panel(spark, folder).select("date", "barrid", "next_return").toPandas()
    for model, job in (("factor", backtests.mvo_factor_risk_weights), ("specific", backtests.mvo_both_weights)):
        w = job(spark, folder).toPandas().merge(returns, on=["date", "barrid"], how="left").sort_values("date")
        w["change"] = (w["weight"] - w.groupby("barrid")["weight"].shift()).abs().fillna(0)
        days = w.assign(r=w["weight"] * w["next_return"].fillna(0), lev=w["weight"].abs()).groupby("date")[["r", "lev", "change"]].sum()
        row = got.loc[model]
        assert row["n_obs"] == len(days)
        want = [252 * days["r"].mean(), np.sqrt(252) * days["r"].std(), days["lev"].mean(), days["change"].mean(), days["change"].max()]
        assert np.allclose(row[["annual_return", "annual_vol", "mean_leverage", "mean_turnover", "max_turnover"]].astype(float), want, rtol=1e-9)


def test_equal_windows_give_equal_signals_and_no_score(spark):
    import datetime as dt

    # Two made-up assets: the same returns in the window, different ones before.
    random = np.random.default_rng(1)
    shared = random.normal(0, 2, 60)
    rows = []
    for asset, before in (("A", random.normal(0, 3, 40)), ("B", random.normal(0, 9, 40))):
        for i, value in enumerate([*before, *shared]):
            rows.append((dt.date(2020, 1, 1) + dt.timedelta(days=i), asset, float(value)))
    panel = spark.createDataFrame(rows, "date date, barrid string, log_return double")
    from quantpanel.operators.signal import cross_sectional_zscore, trailing_sum

    last = cross_sectional_zscore(trailing_sum(panel, "log_return", 30, 5, "signal")).where("date = '2020-04-09'").toPandas()
    assert last["signal"].nunique() == 1 and last["score"].isna().all()
    assert np.isclose(last["signal"][0], shared[-35:-5].sum(), atol=1e-11)


def test_constraint_sweep_is_the_four_weight_sets(spark):
    folder = data_dir(SF)
    sweep = pdf(backtests.mvo_constraint_sweep(spark, folder), ["constraints"]).set_index("constraints")
    from quantpanel.plans.common import signal_with_forward

    sig = signal_with_forward(spark, folder).toPandas()
    for label, job in [
        ("none", backtests.mvo_unconstrained_weights),
        ("ZeroInvestment", backtests.mvo_zero_investment_weights),
        ("ZeroBeta", backtests.mvo_zero_beta_weights),
        ("ZeroBeta+ZeroInvestment", backtests.mvo_both_weights),
    ]:
        w = job(spark, folder).toPandas().merge(sig[["date", "barrid", "next_return"]], on=["date", "barrid"])
        daily = (w.weight * w.next_return.fillna(0)).groupby(w.date).sum()
        lev = w.weight.abs().groupby(w.date).sum()
        row = sweep.loc[label]
        assert row.n_obs == len(daily)
        assert row.annual_return == pytest.approx(252 * daily.mean(), rel=1e-9)
        assert row.annual_vol == pytest.approx(np.sqrt(252) * daily.std(ddof=1), rel=1e-9)
        assert row.mean_leverage == pytest.approx(lev.mean(), rel=1e-9)


def test_configured_backtests_reproduce_the_shared_run(spark):
    folder = data_dir(SF)
    out = tempfile.mkdtemp(prefix="runs-")
    runs = spark.read.parquet(os.path.join(folder, "backtest_runs.parquet")).where("run_id = 1").first()
    name = runs.signal_name.strip().lower()
    got = pdf(backtests.run_configured_backtests(spark, folder, out, signal_name=name), ["run_id", "date", "barrid"])
    both = pdf(backtests.mvo_both_weights(spark, folder), ["date", "barrid"])
    dates = pd.to_datetime(both["date"])
    window = both[(dates >= pd.Timestamp(runs.start_date)) & (dates <= pd.Timestamp(runs.end_date))].reset_index(drop=True)
    mine = got[got.run_id == 1].reset_index(drop=True)
    assert len(mine) == len(window)
    assert np.allclose(mine["weight"], window["weight"], rtol=1e-12, atol=1e-15)
    again = pdf(backtests.run_configured_backtests(spark, folder, out, signal_name=name), ["run_id", "date", "barrid"])
    pd.testing.assert_frame_equal(again, got)


def test_factor_risk_weights_equal_diagonal_ones_when_factor_risk_is_zero(spark):
    folder = data_dir(SF)
    from quantpanel.plans.common import signal

    sig = signal(spark, folder)
    expo = spark.read.parquet(os.path.join(folder, "asset_exposures.parquet")).dropDuplicates(["date", "barrid"])
    names = ["beta", "size", "value"]
    cells = F.array(*[F.struct(F.lit(a).alias("factor_1"), F.lit(b).alias("factor_2")) for a in names for b in names])
    zero = sig.select("date").distinct().select("date", F.inline(cells)).withColumn("covariance", F.lit(0.0))
    fr = pdf(mvo.factor_risk_mvo(sig, expo, zero), ["date", "barrid"])
    eligible = expo.where(F.col("size").isNotNull() & F.col("value").isNotNull()).select("date", "barrid")
    diag = pdf(mvo.mvo_weights(sig.join(eligible, ["date", "barrid"], "left_semi"), 50, ["ZeroBeta", "ZeroInvestment"]), ["date", "barrid"])
    assert len(fr) == len(diag)
    assert np.allclose(fr["weight"], diag["weight"], rtol=1e-8, atol=1e-12)


def test_horizon_one_decay_equals_ic_summary(spark):
    folder = data_dir(SF)
    decay = pdf(research.ic_horizon_decay(spark, folder), ["horizon"])
    summary = research.ic_summary(spark, folder).first()
    assert decay["horizon"].tolist() == list(range(1, 23))
    first = decay.iloc[0]
    assert first.ic_mean == pytest.approx(summary.ic_mean, rel=1e-12)
    assert first.n_dates == summary.n_dates


def test_stream_portfolio_returns_equal_batch(spark):
    folder = data_dir(SF)
    got = pdf(deliveries.stream_portfolio_returns(spark, folder, tempfile.mkdtemp()), ["run_id", "date"])
    want = pdf(portfolios.portfolio_daily_returns(spark, folder), ["run_id", "date"])
    assert len(got) == len(want)
    assert np.allclose(got["return"], want["return"], rtol=1e-12, atol=1e-15)


def test_weight_constraint_check_flags_and_enforces(spark):
    folder = data_dir(SF)
    broken = portfolios.check_weight_constraints(spark, folder)
    rows = broken.toPandas()
    assert (rows["value"].abs() > 1e-4).all()
    assert set(rows["constraint"]) <= {"ZeroBeta", "ZeroInvestment"}
    if len(rows):
        with pytest.raises(AssertionError):
            portfolios.enforce_weight_constraints(broken)


def test_pooled_ols_matches_lstsq_and_stores_coefficients(spark):
    folder = data_dir(SF)
    from quantpanel.plans.common import signal_with_forward

    rows = signal_with_forward(spark, folder).join(
        spark.read.parquet(os.path.join(folder, "asset_exposures.parquet")).dropDuplicates(["date", "barrid"]),
        ["date", "barrid"],
        "left",
    ).toPandas()
    cutoff = sorted(rows.date.unique())[rows.date.nunique() // 2]
    model_dir = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    preds = research.pooled_ols_alpha_model(spark, folder, cutoff, model_dir).toPandas()
    stored = spark.read.parquet(model_dir).toPandas().set_index("term")["coefficient"]
    feats = ["score", "predicted_beta", "specific_risk", "size", "value"]
    train = rows[rows.date <= cutoff].dropna(subset=feats + ["next_return"])
    assert len(train) > 1000
    A = np.column_stack([np.ones(len(train)), train[feats].to_numpy(float)])
    coef = np.linalg.lstsq(A, train["next_return"].to_numpy(), rcond=None)[0]
    assert [stored[term] for term in ("intercept", *feats)] == pytest.approx(list(coef), rel=1e-6, abs=1e-10)
    test = rows[rows.date > cutoff].dropna(subset=feats)
    both = preds.merge(test, on=["date", "barrid"])
    assert len(both) == len(preds) == len(test) > 0
    want = coef[0] + both[feats].to_numpy(float) @ coef[1:]
    assert np.allclose(both["predicted_return"], want, rtol=1e-6, atol=1e-10)


def test_command_line_writes_the_signal(spark):
    from quantpanel.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "signal.parquet")
    assert main(["signal", "--tables", data_dir(SF), "--out", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["date", "barrid", "ticker", "price", "return", "specific_risk", "predicted_beta", "signal", "score", "alpha"]
    assert stored.count() == research.create_trailing_return_signal(spark, data_dir(SF)).count()


def test_integrity_check_stops_on_missing_column_or_no_rows(spark):
    from quantpanel.plans import ingest
    from quantpanel.sources.schemas import ASSET_DAYS

    folder = data_dir(SF)
    raw = spark.read.parquet(os.path.join(folder, "asset_days.parquet"))
    missing = tempfile.mkdtemp(prefix="integrity-")
    raw.drop("market_cap").limit(10).write.parquet(os.path.join(missing, "asset_days.parquet"))
    with pytest.raises(ValueError, match="market_cap"):
        ingest.check_panel_integrity(spark, missing)
    empty = tempfile.mkdtemp(prefix="integrity-")
    spark.createDataFrame([], ASSET_DAYS).write.parquet(os.path.join(empty, "asset_days.parquet"))
    with pytest.raises(ValueError, match="empty"):
        ingest.check_panel_integrity(spark, empty)


def test_drawdown_episodes_match_a_plain_scan(spark):
    folder = data_dir(SF)
    dd = pdf(portfolios.portfolio_drawdown(spark, folder), ["run_id", "date"]).dropna(subset=["drawdown"])
    expected = []
    for run, g in dd.groupby("run_id"):
        dates, vals = list(g["date"]), list(g["drawdown"])
        i = 0
        while i < len(vals):
            if vals[i] < 0:
                j = i
                while j < len(vals) and vals[j] < 0:
                    j += 1
                seg = vals[i:j]
                k = int(np.argmin(seg))
                expected.append((run, dates[i - 1], dates[i + k], dates[j] if j < len(vals) else None, seg[k], j - i))
                i = j
            else:
                i += 1
    got = pdf(portfolios.drawdown_episodes(spark, folder), ["run_id", "peak_date"])
    assert len(got) == len(expected)
    for (run, peak, trough, rec, depth, length), (_, row) in zip(expected, got.iterrows()):
        assert (row.run_id, row.peak_date, row.trough_date, row.length) == (run, peak, trough, length)
        assert (row.recovery_date if not pd.isna(row.recovery_date) else None) == rec
        assert row.depth == pytest.approx(depth, rel=1e-12)


def test_ingest_splits_clean_and_quarantined_keys(spark):
    from quantpanel.plans import ingest

    out = tempfile.mkdtemp(prefix="ingest-")
    clean = ingest.ingest_asset_panel(spark, data_dir("odd"), out)
    bad = ingest.read_ingested(spark, out, ingest.QUARANTINE).toPandas()
    keys = spark.read.parquet(os.path.join(data_dir("odd"), "asset_days.parquet")).select("date", "barrid").distinct().count()
    assert clean.count() + len(bad) == keys
    assert set(bad["reason"]) <= {"bad_price", "missing_return"} and len(bad) > 0
    assert clean.where("price IS NULL OR price <= 0 OR `return` IS NULL").count() == 0


def test_results_do_not_depend_on_input_layout(spark):
    """The same records split into other files, in another order, give the same tables."""
    folder = data_dir(SF)
    shuffled = tempfile.mkdtemp(prefix="shuffled-")
    for name in ("asset_days", "run_weights"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).orderBy(F.rand(7)).repartition(7).write.parquet(
            os.path.join(shuffled, f"{name}.parquet")
        )
    for job, keys in [
        (research.create_trailing_return_signal, ["date", "barrid"]),
        (portfolios.portfolio_daily_returns, ["run_id", "date"]),
        (portfolios.daily_turnover, ["run_id", "date"]),
    ]:
        a = pdf(job(spark, folder), keys)
        b = pdf(job(spark, shuffled), keys)
        pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-12, atol=1e-15)


def test_exact_quartiles_with_heavy_ties(spark):
    from quantpanel.operators import diagnostics

    values = [1.0] * 500 + [2.0] * 3 + [3.0] * 500 + [float(v) for v in range(10, 20)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    n, qs = diagnostics.exact_quantiles(df, "x", [0.1, 0.25, 0.5, 0.75, 0.99])
    assert n == len(values)
    assert qs == pytest.approx(list(np.quantile(values, [0.1, 0.25, 0.5, 0.75, 0.99])))


def test_stored_backtest_feeds_the_portfolio_report(spark):
    folder = data_dir(SF)
    out = tempfile.mkdtemp(prefix="bt-")
    backtests.run_mvo_backtest(spark, folder, out)
    report = portfolios.stored_weights_report(spark, out, folder)
    got = pdf(report["daily"], ["date"])
    from quantpanel.plans.common import forward_panel

    w = backtests.mvo_both_weights(spark, folder).toPandas()
    fwd = forward_panel(spark, folder).select("date", "barrid", "next_return").toPandas()
    m = w.merge(fwd, on=["date", "barrid"], how="left")
    want = (m.weight * m.next_return.fillna(0)).groupby(m.date).sum().sort_index()
    assert (got["run_id"] == 0).all() and len(got) == len(want)
    assert np.allclose(got["return"].to_numpy(), want.to_numpy(), rtol=1e-12, atol=1e-15)
    out_sample = pdf(portfolios.stored_weights_report(spark, out, folder, sample="out")["daily"], ["date"])
    assert len(out_sample) == len(want)


def test_stored_signal_report_matches_the_built_one(spark):
    folder = data_dir(SF)
    path = os.path.join(tempfile.mkdtemp(prefix="sig-"), "signal.parquet")
    from quantpanel.sources.panel import write_signal

    write_signal(research.create_trailing_return_signal(spark, folder), path)
    a = pdf(research.stored_signal_report(spark, path, folder, num_bins=10)["metrics"], ["quantile"])
    b = pdf(research.quantile_performance_metrics(spark, folder), ["quantile"])
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-12)


def test_command_line_backtest_with_settings(spark):
    from quantpanel.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-bt-")
    assert main(["backtest", "--tables", data_dir(SF), "--out", out, "--gamma", "100", "--constraints", "ZeroInvestment"]) == 0
    got = pdf(spark.read.parquet(out).select("date", "barrid", "weight"), ["date", "barrid"])
    want = pdf(mvo.mvo_weights(research.create_trailing_return_signal(spark, data_dir(SF)), 100, ["ZeroInvestment"]), ["date", "barrid"])
    assert np.allclose(got["weight"], want["weight"], rtol=1e-12, atol=1e-16)
    with pytest.raises(ValueError):
        backtests.run_backtest(research.create_trailing_return_signal(spark, data_dir(SF)), tempfile.mkdtemp(), 50, ["Turnover"])
