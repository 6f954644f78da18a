"""Comparison helpers for result tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

DATE_COLUMNS = {
    "date", "next_date", "month", "first_date", "last_date", "peak_date", "trough_date", "recovery_date",
    "start_date", "end_date",
}


def _is_null(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, float) and np.isnan(v)


def _text(series: pd.Series) -> np.ndarray:
    """Values as text with one spelling for every kind of NULL; lists as lists."""
    out = []
    for v in series.astype(object):
        if _is_null(v):
            out.append("NULL")
        elif isinstance(v, (list, tuple, np.ndarray)):
            out.append(str([str(x) for x in v]))
        else:
            out.append(str(v))
    return np.array(out)


def normalise(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if c in DATE_COLUMNS or str(out[c].dtype).startswith("datetime64"):
            values = pd.to_datetime(out[c])
            if getattr(values.dt, "tz", None) is not None:
                values = values.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = values
    if keys:
        out = out.sort_values(keys)
    return out.reset_index(drop=True)


def assert_frames_close(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rtol=1e-9, atol=1e-9):
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    got = normalise(got[list(want.columns)], keys)
    want = normalise(want, keys)
    assert len(got) == len(want), (len(got), len(want))
    for k in keys:
        assert (_text(got[k]) == _text(want[k])).all(), f"keys differ in {k}"
    for c in want.columns:
        if c in keys:
            continue
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(b):
            a = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            b = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            assert (np.isnan(a) == np.isnan(b)).all(), f"null pattern differs in {c}"
            ok = ~np.isnan(b)
            assert np.allclose(a[ok], b[ok], rtol=rtol, atol=atol), f"values differ in {c}"
        else:
            assert (_text(a) == _text(b)).all(), f"values differ in {c}"
