"""Sample selection shared by the evaluation jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_CUTOFF = dt.date(2018, 1, 1)
SAMPLES = ("in", "out", "full")


def sample_split(df: DataFrame, mode: str = "full", cutoff: dt.date = SAMPLE_CUTOFF) -> DataFrame:
    """In sample is ``date <= cutoff``, out of sample ``date > cutoff``, full is everything.

    The split happens before any running total, so paths restart at the cutoff.
    A date bound on a table read from Parquet reaches the scan as a pushed filter.
    """
    if mode == "in":
        return df.where(F.col("date") <= F.lit(cutoff))
    if mode == "out":
        return df.where(F.col("date") > F.lit(cutoff))
    if mode == "full":
        return df
    raise ValueError(f"unknown sample {mode!r}; use one of {SAMPLES}")


def sample_labels(cutoff: dt.date = SAMPLE_CUTOFF):
    """Each row's samples as an exploded column: ``full`` and ``in`` or ``out``."""
    side = F.when(F.col("date") <= F.lit(cutoff), F.lit("in")).otherwise(F.lit("out"))
    return F.explode(F.array(F.lit("full"), side)).alias("sample")


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows NULL in any of ``cols`` (every column by default)."""
    return df.dropna(subset=list(cols) if cols is not None else None)


__all__ = ["SAMPLES", "SAMPLE_CUTOFF", "drop_missing", "sample_labels", "sample_split"]
