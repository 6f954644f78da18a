"""Randomised checks of core operators against brute-force versions."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quantpanel.operators import ic
from quantpanel.operators.signal import trailing_sum

D0 = dt.date(2020, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.floats(-1.0, 1.0, allow_nan=False).map(lambda x: round(x, 3)))


@SETTINGS
@given(
    series=st.lists(st.lists(values, min_size=0, max_size=12), min_size=1, max_size=3),
    window=st.integers(1, 4),
    skip=st.integers(0, 3),
)
def test_trailing_sum_matches_brute_force(spark, series, window, skip):
    rows = [(f"a{k}", D0 + dt.timedelta(days=i), v) for k, s in enumerate(series) for i, v in enumerate(s)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "barrid string, date date, x double")
    got = {(r.barrid, r.date): r.s for r in trailing_sum(df, "x", window, skip, "s").collect()}
    for k, s in enumerate(series):
        for t in range(len(s)):
            lo, hi = t - skip - window + 1, t - skip
            part = s[lo : hi + 1] if lo >= 0 else None
            want = None if part is None or any(v is None for v in part) else sum(part)
            have = got[(f"a{k}", D0 + dt.timedelta(days=t))]
            assert (have is None) == (want is None)
            if want is not None:
                assert abs(have - want) < 1e-12


@SETTINGS
@given(
    pairs=st.lists(
        st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.integers(-3, 3))),
        min_size=1,
        max_size=25,
    )
)
def test_rank_ic_matches_pandas_spearman(spark, pairs):
    rows = [(D0 + dt.timedelta(days=d), f"b{i}", None if a is None else float(a), None if r is None else float(r))
            for i, (d, a, r) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "date date, barrid string, alpha double, next_return double")
    got = {r.date: r.ic for r in ic.daily_ic(df, method="rank").collect()}
    frame = pd.DataFrame(rows, columns=["date", "barrid", "alpha", "next_return"])
    for d, g in frame.groupby("date"):
        g = g.dropna(subset=["alpha", "next_return"])
        want = None
        if len(g) >= 2:
            x, y = g["alpha"].rank(), g["next_return"].rank()
            if x.std() > 0 and y.std() > 0:
                want = float(np.corrcoef(x, y)[0, 1])
        have = got[d]
        assert (have is None) == (want is None)
        if want is not None:
            assert abs(have - want) < 1e-12
