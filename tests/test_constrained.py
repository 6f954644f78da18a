"""Weights with trading costs or bounds against an exhaustive search on small dates."""

import datetime as dt
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantpanel.operators.constrained import cost_aware_weights, long_only_weights, traded_value, weights_with_cost
from quantpanel.operators.mvo import mvo_weights

ASSETS = "date date, barrid string, alpha double, predicted_beta double, specific_risk double"


def best_by_search(alpha, sides, risk, held, gamma, cost):
    """Try every way to buy, sell or hold each asset; of the consistent ones the best is the answer."""
    best = None
    for moves in product((-1, 0, 1), repeat=len(alpha)):
        move = np.array(moves)
        free = np.flatnonzero(move)
        k = sides.shape[1]
        system = np.zeros((len(free) + k, len(free) + k))
        system[: len(free), : len(free)] = np.diag(gamma * risk[free] ** 2)
        system[: len(free), len(free):] = sides[free]
        system[len(free):, : len(free)] = sides[free].T
        fixed = np.where(move == 0, held, 0.0)
        right = np.concatenate([alpha[free] - cost * move[free], -sides.T @ fixed])
        weights = fixed.copy()
        weights[free] = np.linalg.lstsq(system, right, rcond=None)[0][: len(free)]
        if np.abs(sides.T @ weights).max() > 1e-9 or ((weights - held) * move < -1e-10).any():
            continue
        value = alpha @ weights - gamma / 2 * (risk**2 @ weights**2) - cost * np.abs(weights - held).sum()
        if best is None or value > best[0]:
            best = value, weights
    return best[1]


@pytest.mark.parametrize("seed", range(12))
def test_weights_with_cost_equal_an_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    n = 2 + seed % 5
    alpha, risk = rng.normal(0, 0.01, n), rng.uniform(0.1, 0.4, n)
    beta = np.ones(n) if seed % 4 == 0 else rng.uniform(0.5, 1.5, n)
    held = rng.normal(0, 0.01, n) * (rng.random(n) < 0.7)
    sides = np.ones((n, 1)) if seed % 4 == 0 else np.column_stack([np.ones(n), beta])
    for cost in (0.0, 0.0005, 0.003, 0.05):
        got = weights_with_cost(alpha, beta, risk, held, 50, cost)
        assert np.allclose(got, best_by_search(alpha, sides, risk, held, 50, cost), atol=1e-9)


def panel(spark, days=6, assets=40, seed=3):
    rng = np.random.default_rng(seed)
    risk, beta = rng.uniform(0.1, 0.5, assets), rng.uniform(0.4, 1.6, assets)
    rows = [
        (dt.date(2020, 1, 1 + d), f"a{i}", float(rng.normal(0, 0.02)), float(beta[i]), float(risk[i]))
        for d in range(days) for i in range(assets) if rng.random() < 0.9
    ]
    return spark.createDataFrame(rows, ASSETS)


def test_dates_follow_each_other_and_no_cost_gives_the_closed_form(spark):
    rows = panel(spark)
    nothing = spark.createDataFrame([], "cost double, date date, barrid string, weight double")
    got = cost_aware_weights(rows, nothing, [0.0, 0.001]).toPandas()
    plain = mvo_weights(rows, 50, ["ZeroBeta", "ZeroInvestment"]).toPandas()
    free = got[got["cost"] == 0].merge(plain, on=["date", "barrid"])
    assert len(free) == len(plain) and np.allclose(free["weight_x"], free["weight_y"], atol=1e-12)
    given, held = rows.toPandas(), {}
    for date, day in given.groupby("date"):
        day = day.sort_values("barrid")
        before = np.array([held.get(i, 0.0) for i in day["barrid"]])
        want = weights_with_cost(*(day[c].to_numpy() for c in ("alpha", "predicted_beta", "specific_risk")), before, 50, 0.001)
        held = dict(zip(day["barrid"], want))
        mine = got[(got["cost"] == 0.001) & (got["date"] == date)].sort_values("barrid")["weight"].to_numpy()
        assert np.allclose(mine, want, atol=1e-12)
        assert abs(mine.sum()) <= 1e-9 * np.abs(mine).sum() and abs(mine @ day["predicted_beta"]) <= 1e-9 * np.abs(mine).sum()
    # The second half continues from the first one's last weights.
    last = F.lit(dt.date(2020, 1, 3))
    held = cost_aware_weights(rows.where(F.col("date") <= last), nothing, [0.001]).where(F.col("date") == last)
    later = cost_aware_weights(rows.where(F.col("date") > last), held, [0.001]).toPandas().merge(got[got["cost"] == 0.001], on=["date", "barrid"])
    assert len(later) and np.allclose(later["weight_x"], later["weight_y"], atol=1e-12)
    traded = {r["date"]: r["traded"] for r in traded_value(mvo_weights(rows)).collect()}
    wide = mvo_weights(rows).toPandas().pivot(index="date", columns="barrid", values="weight").fillna(0.0)
    assert np.allclose([traded[d] for d in wide.index], wide.diff().fillna(wide.iloc[:1]).abs().sum(axis=1))


def test_long_only_weights_equal_a_bisection(spark):
    rows = panel(spark, days=5, assets=30, seed=5).union(spark.createDataFrame([
        # A date with one asset, one with two, and one whose best asset takes all it may.
        (dt.date(2021, 1, 1), "a", -0.01, 1.0, 0.2), (dt.date(2021, 1, 2), "a", 0.1, 1.0, 0.2), (dt.date(2021, 1, 2), "b", -9.0, 1.0, 0.2),
        *[(dt.date(2021, 1, 3), f"a{i}", a, 1.0, 0.01) for i, a in enumerate([5.0, 1.0, 1.0])],
        (dt.date(2021, 1, 3), "no", None, 1.0, 0.2), (dt.date(2021, 1, 3), "risk", 9.0, 1.0, 0.0),
    ], ASSETS))
    got = long_only_weights(rows).toPandas().set_index(["date", "barrid"])["weight"]
    usable = rows.where("alpha is not null and specific_risk > 0").toPandas()
    assert len(got) == len(usable)
    for date, day in usable.groupby("date"):
        alpha, slope, most = day["alpha"].to_numpy(), 1 / (50 * day["specific_risk"].to_numpy() ** 2), 3 / len(day)
        low, high = alpha.min() - 1e5, alpha.max()
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if np.clip((alpha - middle) * slope, 0, most).sum() > 1 else (low, middle)
        want = np.clip((alpha - high) * slope, 0, most)
        mine = got[date][day["barrid"]].to_numpy()
        assert np.allclose(mine, want, atol=1e-9) and abs(mine.sum() - 1) < 1e-9
