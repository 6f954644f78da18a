"""Column expressions shared by the operators.

Every helper returns a ``Column`` built from Spark built-ins, so the work stays
inside whole-stage code generation. Division is always guarded: the session runs
with ANSI semantics, where a zero divisor raises instead of giving infinity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS = 252
SQRT_TRADING_DAYS = math.sqrt(TRADING_DAYS)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def trimmed(c: str | Column) -> Column:
    """Text without white space at its ends, line breaks and tabs included."""
    return F.btrim(col_(c), F.lit(" \t\n\r\f\v"))


def safe_log1p(c: str | Column) -> Column:
    """``ln(1 + r)``, NULL when ``r`` is NULL or at or below -1."""
    r = col_(c)
    return F.when(r > -1, F.log1p(r))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when the denominator is NULL or 0."""
    d = col_(den)
    return F.when(d != 0, col_(num) / d)


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / 86400).cast("int"))


def year_of(c: str | Column = "date") -> Column:
    return F.year(col_(c)).cast("int")
