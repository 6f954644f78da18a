"""Declared schemas of the input tables.

Reading with a declared schema skips footer inference, fixes the column types
the operators rely on, and fails fast when a delivery changes shape.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ASSET_DAYS = StructType(
    [
        StructField("date", DateType()),
        StructField("barrid", StringType()),
        StructField("ticker", StringType()),
        StructField("price", DoubleType()),
        StructField("return", DoubleType()),
        StructField("specific_risk", DoubleType()),
        StructField("predicted_beta", DoubleType()),
        StructField("market_cap", DoubleType()),
        StructField("in_universe", BooleanType()),
        StructField("loaded_at", TimestampType()),
    ]
)

ASSET_EXPOSURES = StructType(
    [
        StructField("date", DateType()),
        StructField("barrid", StringType()),
        StructField("size", DoubleType()),
        StructField("value", DoubleType()),
    ]
)

FACTOR_COVARIANCE = StructType(
    [
        StructField("date", DateType()),
        StructField("factor_1", StringType()),
        StructField("factor_2", StringType()),
        StructField("covariance", DoubleType()),
    ]
)

FACTOR_RETURNS = StructType(
    [
        StructField("date", DateType()),
        StructField("mkt_rf", DoubleType()),
        StructField("smb", DoubleType()),
        StructField("hml", DoubleType()),
        StructField("rf", DoubleType()),
    ]
)

BACKTEST_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("signal_name", StringType()),
        StructField("gamma", StringType()),
        StructField("constraints", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("submitted_at", TimestampType()),
        StructField("owner", StringType()),
        StructField("notes", StringType()),
    ]
)

RUN_WEIGHTS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("date", DateType()),
        StructField("barrid", StringType()),
        StructField("weight", DoubleType()),
    ]
)

WEIGHTS = StructType(
    [
        StructField("date", DateType()),
        StructField("barrid", StringType()),
        StructField("weight", DoubleType()),
    ]
)

PANEL_COLUMNS = ["date", "barrid", "ticker", "price", "return", "specific_risk", "predicted_beta"]

SIGNAL_COLUMNS = PANEL_COLUMNS + ["signal", "score", "alpha"]

CONSTRAINT_LIST = ArrayType(StringType())

# The signal table as stored (dates, ids, decimals).
SIGNAL = StructType(
    [
        StructField("date", DateType()),
        StructField("barrid", StringType()),
        StructField("ticker", StringType()),
        StructField("price", DoubleType()),
        StructField("return", DoubleType()),
        StructField("specific_risk", DoubleType()),
        StructField("predicted_beta", DoubleType()),
        StructField("signal", DoubleType()),
        StructField("score", DoubleType()),
        StructField("alpha", DoubleType()),
    ]
)

# Records with what their asset's signal has added up by then, as each update of a live signal leaves them.
SIGNAL_UPDATE = StructType(
    ASSET_DAYS.fields
    + [
        StructField("member", BooleanType()),
        StructField("steps", LongType()),
        StructField("screened", BooleanType()),
        StructField("row_index", IntegerType()),
        StructField("cum_value", LongType()),
        StructField("cum_count", LongType()),
        StructField("signal", DoubleType()),
        StructField("fresh", BooleanType()),
        StructField("whole_from", DateType()),
        StructField("too_old", BooleanType()),
    ]
)


def with_partition(schema: StructType, name: str) -> StructType:
    """The schema of a table stored partitioned by the integer column ``name``."""
    return StructType(schema.fields + [StructField(name, IntegerType())])


def with_year(schema: StructType) -> StructType:
    """The schema of a table stored partitioned by ``year``."""
    return with_partition(schema, "year")


RUN_YEAR_WEIGHTS = StructType(
    WEIGHTS.fields + [StructField("run_id", LongType()), StructField("year", IntegerType())]
)

__all__ = [
    "ASSET_DAYS",
    "ASSET_EXPOSURES",
    "BACKTEST_RUNS",
    "CONSTRAINT_LIST",
    "FACTOR_COVARIANCE",
    "FACTOR_RETURNS",
    "PANEL_COLUMNS",
    "RUN_WEIGHTS",
    "RUN_YEAR_WEIGHTS",
    "SIGNAL",
    "SIGNAL_UPDATE",
    "SIGNAL_COLUMNS",
    "WEIGHTS",
    "with_partition",
    "with_year",
]
