"""Bootstrap intervals, reference breakpoints and daily sketches against plain versions."""

import datetime as dt
import tempfile

import numpy as np
import pytest

from conftest import data_dir
from quantpanel.operators.bootstrap import block_starts, bootstrap_intervals, redrawn_moments
from quantpanel.operators.quantiles import assign_by_reference

FOLDER = data_dir("sf0.01")


def daily(spark, series):
    rows = [(name, dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for name, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "name string, date date, x double")


def test_redrawn_moments_equal_those_of_the_redrawn_values():
    values = np.random.default_rng(3).normal(0.5, 2, 50)
    starts = block_starts(50, 8, 20, 1)
    means, deviations = redrawn_moments(values, starts, 8)
    for row, mean, deviation in zip(starts, means, deviations):
        drawn = np.concatenate([np.take(values, range(s, s + 8), mode="wrap") for s in row])[:50]
        assert [mean, deviation] == pytest.approx([drawn.mean(), drawn.std(ddof=1)], rel=1e-12)


def test_intervals_repeat_whatever_the_partitioning_and_cover_odd_series(spark):
    random = np.random.default_rng(4)
    noise = random.normal(0.02, 1.0, 2000)
    slow = np.convolve(random.normal(0, 1.0, 2019), np.ones(20) / 20, "valid")
    series = {"noise": [*map(float, noise), None], "slow": [*map(float, slow)], "constant": [0.1] * 40, "one": [0.3], "none": [None]}
    rows = daily(spark, series)
    found = {r["name"]: r for r in bootstrap_intervals(rows, "x", ["name"]).collect()}
    again = {r["name"]: r for r in bootstrap_intervals(rows.repartition(7, "x"), "x", ["name"]).collect()}
    assert found == again and set(found) == set(series)
    row = found["noise"]
    assert (row.n_obs, row["mean"], row.ratio) == (2000, pytest.approx(noise.mean()), pytest.approx(noise.mean() / noise.std(ddof=1)))
    width = 2 * 1.96 * noise.std() / np.sqrt(2000)
    assert row.mean_high - row.mean_low == pytest.approx(width, rel=0.15)
    # Neighbouring dates that move together say less about the mean than independent ones.
    assert found["slow"].mean_high - found["slow"].mean_low > 2 * (2 * 1.96 * slow.std() / np.sqrt(2000))
    assert (found["constant"]["mean"], found["constant"].ratio) == (pytest.approx(0.1), None)
    assert (found["one"]["mean"], found["one"].mean_low) == (0.3, None)
    assert (found["none"].n_obs, found["none"]["mean"]) == (0, None)


def test_reference_breakpoints_with_ties_and_outsiders(spark):
    rows = [(1, float(v), v % 2 == 0) for v in range(1, 11)] + [(1, 4.0, False), (1, None, True), (1, 99.0, None), (2, 1.0, False), (3, 1.0, True)]
    got = assign_by_reference(spark.createDataFrame(rows, "date int, alpha double, big boolean"), "big").collect()
    # The breakpoints of date 1 are 2, 4, 6 and 8: a signal equal to one is not above it.
    want = {v: 1 + sum(v > b for b in (2, 4, 6, 8)) for v in [*range(1, 11), 99]}
    assert {r.alpha: r.bin for r in got if r.date == 1} == want
    assert sum(r.date == 1 for r in got) == 12
    assert [r.bin for r in got if r.date == 3] == [1] and not any(r.date == 2 for r in got)
