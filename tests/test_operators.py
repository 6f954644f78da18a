"""Hand-worked cases and cross-checks of the operators on small built tables."""

import datetime as dt
import math

import numpy as np
import pytest

from quantpanel.operators import diagnostics, ic, mvo, performance, quantiles
from quantpanel.operators.signal import cross_sectional_zscore, lagged_price_filter, trailing_sum

D0 = dt.date(2020, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def test_lagged_price_filter_is_per_asset(spark):
    rows = [("A", day(i), p) for i, p in enumerate([6.0, 5.0, 7.0, 8.0])] + [
        ("B", day(i), p) for i, p in enumerate([9.0, 9.0])
    ]
    df = spark.createDataFrame(rows, "barrid string, date date, price double")
    kept = sorted((r.barrid, r.date) for r in lagged_price_filter(df).collect())
    assert kept == [("A", day(1)), ("A", day(3)), ("B", day(1))]


def test_lagged_price_filter_drops_nan_previous_price(spark):
    df = spark.createDataFrame(
        [("A", day(0), float("nan")), ("A", day(1), 10.0)], "barrid string, date date, price double"
    )
    assert lagged_price_filter(df).count() == 0


def test_trailing_sum_needs_a_full_window(spark):
    vals = [1.0, 2.0, None, 4.0, 5.0]
    df = spark.createDataFrame([("A", day(i), v) for i, v in enumerate(vals)], "barrid string, date date, x double")
    got = [r.s for r in trailing_sum(df, "x", 2, 0, "s").orderBy("date").collect()]
    assert got == [None, 3.0, None, None, 9.0]


def test_trailing_sum_with_skip(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0]
    df = spark.createDataFrame([("A", day(i), v) for i, v in enumerate(vals)], "barrid string, date date, x double")
    got = [r.s for r in trailing_sum(df, "x", 2, 1, "s").orderBy("date").collect()]
    assert got == [None, None, 3.0, 5.0, 7.0]


def test_zscore_and_constant_dates(spark):
    rows = [(day(0), "a", 1.0), (day(0), "b", 2.0), (day(0), "c", 3.0), (day(1), "a", 2.0), (day(1), "b", 2.0), (day(2), "a", 7.0)]
    df = spark.createDataFrame(rows, "date date, barrid string, signal double")
    got = {(r.date, r.barrid): r.score for r in cross_sectional_zscore(df).collect()}
    assert got[(day(0), "a")] == pytest.approx(-1) and got[(day(0), "b")] == 0 and got[(day(0), "c")] == pytest.approx(1)
    assert got[(day(1), "a")] is None and got[(day(1), "b")] is None and got[(day(2), "a")] is None


def test_histogram_two_bins_last_bin_closed(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,)], "signal double")
    got = [(r.bin, r["count"]) for r in diagnostics.histogram(df, "signal", 2).orderBy("bin").collect()]
    assert got == [(1, 1), (2, 2)]


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "signal double")
    rows = diagnostics.histogram(df, "signal", 50).orderBy("bin").collect()
    assert len(rows) == 50 and sum(r["count"] for r in rows) == 2
    assert rows[0].lower == pytest.approx(2.5) and rows[-1].upper == pytest.approx(3.5)


def test_exact_quartiles_interpolate(spark):
    vals = [float(v) for v in [5, 1, 4, 2, 3, 10, 7]]
    df = spark.createDataFrame([(v,) for v in vals], "signal double")
    n, qs = diagnostics.exact_quantiles(df, "signal", [0.25, 0.5, 0.75])
    assert n == 7
    assert qs == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75])))


def test_quantile_metrics_hand_case(spark):
    long = spark.createDataFrame([(day(0), "p_1", 0.01), (day(1), "p_1", 0.03)], "date date, quantile string, return double")
    r = quantiles.quantile_metrics(long).first()
    assert r.annual_return == pytest.approx(5.04)
    assert r.annual_vol == pytest.approx(0.224499, abs=1e-6)
    assert r.sharpe_ratio == pytest.approx(1.414214, abs=1e-6)
    assert r.total_return == pytest.approx(0.0403)
    assert r.n_obs == 2


def test_bins_differ_by_at_most_one_larger_first(spark):
    rows = [(day(0), f"a{i}", float(i % 3)) for i in range(7)]
    df = spark.createDataFrame(rows, "date date, barrid string, alpha double")
    sizes = {r.bin: r["count"] for r in quantiles.assign_quantiles(df, "alpha", 5).groupBy("bin").count().collect()}
    assert [sizes[k] for k in range(1, 6)] == [2, 2, 1, 1, 1]


def test_rank_ic_hand_case_with_ties(spark):
    rows = [(day(0), "a", 1.0, 0.1), (day(0), "b", 2.0, 0.1), (day(0), "c", 3.0, 0.2)]
    df = spark.createDataFrame(rows, "date date, barrid string, alpha double, next_return double")
    assert ic.daily_ic(df).first().ic == pytest.approx(0.866025, abs=1e-6)


def test_rank_ic_null_when_constant_or_single(spark):
    rows = [(day(0), "a", 1.0, 0.1), (day(0), "b", 2.0, 0.1), (day(1), "a", 1.0, 0.3), (day(2), "a", 1.0, None)]
    df = spark.createDataFrame(rows, "date date, barrid string, alpha double, next_return double")
    got = {r.date: r.ic for r in ic.daily_ic(df).collect()}
    assert got == {day(0): None, day(1): None, day(2): None}


def test_cumulative_ic_counts_null_as_zero(spark):
    df = spark.createDataFrame([(day(0), 0.1), (day(1), None), (day(2), -0.3)], "date date, ic double")
    got = [r.cumulative_ic for r in ic.cumulative_ic(df).orderBy("date").collect()]
    assert got == pytest.approx([0.1, 0.1, -0.2])


def test_drawdown_starts_at_first_row(spark):
    df = spark.createDataFrame([(1, day(i), r) for i, r in enumerate([-0.1, 0.2, -0.5])], "run_id long, date date, return double")
    got = [r.drawdown for r in performance.drawdown(performance.cumulative_log_return(df)).orderBy("date").collect()]
    assert got == pytest.approx([0.0, 0.0, -0.5])


def test_turnover_entries_exits_and_returning_assets(spark):
    rows = [(1, day(0), "A", 0.5), (1, day(0), "B", -0.5), (1, day(1), "A", 0.2), (1, day(1), "C", 0.3), (1, day(2), "B", -0.1)]
    df = spark.createDataFrame(rows, "run_id long, date date, barrid string, weight double")
    got = [r.two_sided_turnover for r in performance.daily_turnover(df).orderBy("date").collect()]
    assert got == pytest.approx([0.0, 0.3, 0.4])


def test_drawdown_episodes(spark):
    dd = [0.0, -0.1, -0.3, -0.2, 0.0, 0.0, -0.05]
    df = spark.createDataFrame([(1, day(i), v) for i, v in enumerate(dd)], "run_id long, date date, drawdown double")
    eps = performance.underwater_spells(df).orderBy("peak_date").collect()
    assert [(e.peak_date, e.trough_date, e.recovery_date, e.length) for e in eps] == [
        (day(0), day(2), day(4), 3),
        (day(5), day(6), None, 1),
    ]
    assert eps[0].depth == pytest.approx(-0.3)
    summary = performance.drawdown_summary(df).first()
    assert summary.longest_underwater == 3 and summary.current_drawdown == pytest.approx(-0.05)


def test_zero_investment_hand_case(spark):
    rows = [(day(0), "a", 0.02, 1.0, 0.2), (day(0), "b", 0.0, 1.0, 0.2)]
    df = spark.createDataFrame(rows, "date date, barrid string, alpha double, predicted_beta double, specific_risk double")
    got = {r.barrid: r.weight for r in mvo.mvo_weights(df, 50, ["ZeroInvestment"]).collect()}
    assert got["a"] == pytest.approx(0.005) and got["b"] == pytest.approx(-0.005)


def _kkt(alpha, beta, risk, gamma, cons, V=None):
    n = len(alpha)
    V = np.diag(risk**2) if V is None else V
    A = np.column_stack([c for c in [np.ones(n) if "ZeroInvestment" in cons else None, beta if "ZeroBeta" in cons else None] if c is not None]) if cons else np.zeros((n, 0))
    k = A.shape[1]
    K = np.zeros((n + k, n + k))
    K[:n, :n] = gamma * V
    K[:n, n:] = A
    K[n:, :n] = A.T
    rhs = np.concatenate([alpha, np.zeros(k)])
    return np.linalg.solve(K, rhs)[:n]


@pytest.mark.parametrize("cons", [[], ["ZeroInvestment"], ["ZeroBeta"], ["ZeroBeta", "ZeroInvestment"]])
def test_diagonal_mvo_matches_dense_kkt(spark, cons):
    rng = np.random.default_rng(7)
    n = 12
    alpha, beta, risk = rng.normal(0, 0.01, n), rng.uniform(0.5, 1.5, n), rng.uniform(0.1, 0.5, n)
    rows = [(day(0), f"a{i}", float(alpha[i]), float(beta[i]), float(risk[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "date date, barrid string, alpha double, predicted_beta double, specific_risk double")
    got = {r.barrid: r.weight for r in mvo.mvo_weights(df, 50, cons).collect()}
    want = _kkt(alpha, beta, risk, 50, cons)
    assert np.allclose([got[f"a{i}"] for i in range(n)], want, rtol=1e-9, atol=1e-12)
    half = {r.barrid: r.weight for r in mvo.mvo_weights(df, 100, cons).collect()}
    assert np.allclose([half[f"a{i}"] for i in range(n)], want / 2)


def test_both_constraints_fall_back_when_betas_equal(spark):
    rows = [(day(0), "a", 0.02, 1.0, 0.2), (day(0), "b", 0.0, 1.0, 0.3), (day(1), "c", 0.01, 1.2, 0.2)]
    df = spark.createDataFrame(rows, "date date, barrid string, alpha double, predicted_beta double, specific_risk double")
    got = {r.barrid: r.weight for r in mvo.mvo_weights(df, 50, ["ZeroBeta", "ZeroInvestment"]).collect()}
    assert got["a"] + got["b"] == pytest.approx(0, abs=1e-15) and got["c"] == 0.0


def test_factor_risk_mvo_matches_dense_kkt(spark):
    rng = np.random.default_rng(3)
    n = 15
    alpha, beta, risk = rng.normal(0, 0.01, n), rng.uniform(0.5, 1.5, n), rng.uniform(0.1, 0.5, n)
    size, value = rng.normal(size=n), rng.normal(size=n)
    Fm = np.array([[0.04, 0.005, 0.0], [0.005, 0.01, 0.002], [0.0, 0.002, 0.02]])
    X = np.column_stack([beta, size, value])
    V = X @ Fm @ X.T + np.diag(risk**2)
    sig = spark.createDataFrame(
        [(day(0), f"a{i}", float(alpha[i]), float(beta[i]), float(risk[i])) for i in range(n)],
        "date date, barrid string, alpha double, predicted_beta double, specific_risk double",
    )
    expo = spark.createDataFrame([(day(0), f"a{i}", float(size[i]), float(value[i])) for i in range(n)], "date date, barrid string, size double, value double")
    names = ["beta", "size", "value"]
    cov = spark.createDataFrame(
        [(day(0), names[i], names[j], float(Fm[i, j])) for i in range(3) for j in range(3)],
        "date date, factor_1 string, factor_2 string, covariance double",
    )
    got = {r.barrid: r.weight for r in mvo.factor_risk_mvo(sig, expo, cov, 50).collect()}
    want = _kkt(alpha, beta, risk, 50, ["ZeroInvestment", "ZeroBeta"], V)
    assert np.allclose([got[f"a{i}"] for i in range(n)], want, rtol=1e-8, atol=1e-12)


def test_total_return_wipeout(spark):
    df = spark.createDataFrame([(1, day(0), 0.1), (1, day(1), -1.0), (1, day(2), 0.1)], "run_id long, date date, return double")
    r = performance.returns_summary(df).first()
    assert r.total_return == -1.0
    cum = [x.cumulative_log_return for x in performance.cumulative_log_return(df).orderBy("date").collect()]
    assert cum[0] == pytest.approx(math.log1p(0.1)) and cum[1] is None and cum[2] is None
