"""Readers for the remaining input tables.

``path_of`` names a table inside a directory of Parquet tables, so a job can take
one directory argument and find every input it needs.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.functions.columns import nan_to_null
from quantpanel.sources.schemas import (
    ASSET_EXPOSURES,
    BACKTEST_RUNS,
    FACTOR_COVARIANCE,
    FACTOR_RETURNS,
    RUN_WEIGHTS,
    WEIGHTS,
)

def path_of(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_exposures(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ASSET_EXPOSURES).parquet(path)


def clean_exposures(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row of exposures per ``(date, barrid)``, NaN as NULL."""
    rows = read_exposures(spark, path_of(table_dir, "asset_exposures")).dropDuplicates(["date", "barrid"])
    return rows.withColumns({c: nan_to_null(c) for c in ("size", "value")})


def read_factor_covariance(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACTOR_COVARIANCE).parquet(path)


def read_factor_returns(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACTOR_RETURNS).parquet(path)


def read_backtest_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BACKTEST_RUNS).parquet(path)


def read_run_weights(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_WEIGHTS).parquet(path)


def clean_run_weights(weights: DataFrame) -> DataFrame:
    """Collapse exact copies and drop NULL weights.

    Rows equal in ``(run_id, date, barrid)`` are copies, so the key decides.
    The dedupe is a plain aggregation: copies collapse map-side before the
    shuffle, so even a row copied a great many times makes no hot task. After
    it every key holds one row per run, however large the run.
    """
    return weights.where(F.col("weight").isNotNull()).dropDuplicates(["run_id", "date", "barrid"])


YEAR_OUTPUT = re.compile(r"^(\d{4}\.parquet|year=\d{4})$")


def read_year_weights(spark: SparkSession, directory: str) -> DataFrame:
    """Weights stored one output per year.

    Reads outputs named by a four-digit year, ``2019.parquet`` files or folders
    and ``year=2019`` partition folders, and ignores anything else in the
    directory.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(directory)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = sorted(
        status.getPath().toString()
        for status in fs.listStatus(root)
        if YEAR_OUTPUT.match(status.getPath().getName())
    )
    if not paths:
        return spark.createDataFrame([], WEIGHTS)
    return spark.read.schema(WEIGHTS).parquet(*paths)


__all__ = [
    "YEAR_OUTPUT",
    "clean_exposures",
    "clean_run_weights",
    "path_of",
    "read_backtest_runs",
    "read_exposures",
    "read_factor_covariance",
    "read_factor_returns",
    "read_run_weights",
    "read_year_weights",
]
