"""Studies of the signal and the runs against plain pandas and NumPy versions."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from quantpanel.operators.constrained import cost_aware_weights
from quantpanel.plans import backtests
from quantpanel.plans.common import signal

FOLDER = data_dir("sf0.01")


def test_cost_aware_years_follow_each_other_and_resume(spark):
    out = tempfile.mkdtemp(prefix="cost-")
    got = backtests.run_cost_aware_backtest(spark, FOLDER, out).toPandas()
    nothing = spark.createDataFrame([], backtests.NOTHING_HELD)
    whole = cost_aware_weights(backtests.eligible_assets(signal(spark, FOLDER)), nothing, [0.001]).toPandas()
    both = got.merge(whole, on=["date", "barrid"])
    assert len(both) == len(got) == len(whole) and np.allclose(both["weight_x"], both["weight_y"], atol=1e-12)
    before = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(out) for f in names if "year=" in d}
    backtests.run_cost_aware_backtest(spark, FOLDER, out)
    assert before == {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(out) for f in names if "year=" in d}


def test_costs_lower_what_is_earned_and_traded(spark):
    rows = {(r["optimiser"], r["cost_bps"]): r for r in backtests.trading_cost_sweep(spark, FOLDER, costs_bps=(0, 20)).collect()}
    free = rows["plain", 0]
    for figure in ("annual_net_return", "annual_vol", "mean_traded"):
        assert rows["cost_aware", 0][figure] == pytest.approx(free[figure], rel=1e-9)
    assert free["annual_net_return"] == free["annual_gross_return"] == rows["plain", 20]["annual_gross_return"]
    assert rows["plain", 20]["annual_net_return"] == pytest.approx(free["annual_gross_return"] - 252 * 0.002 * free["mean_traded"], rel=1e-9)
    assert rows["cost_aware", 20]["mean_traded"] < free["mean_traded"]
    assert rows["cost_aware", 20]["annual_net_return"] > rows["plain", 20]["annual_net_return"]
