"""Data quality of panel deliveries: integrity counts, lateness, validation,
ticker histories and universe membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.functions.columns import trimmed, utc_day
from quantpanel.sources.panel import latest_records
from quantpanel.sources.schemas import ASSET_DAYS

NULL_CHECKED = (
    "ticker",
    "price",
    "return",
    "specific_risk",
    "predicted_beta",
    "market_cap",
    "in_universe",
)

INTEGRITY_CHECKS = (
    ["exact_copies", "corrected_keys"]
    + [f"null_{c}" for c in NULL_CHECKED]
    + ["nan_return", "nonpositive_price", "wipeout_return", "late_records"]
)


def lag_days(loaded_at: str = "loaded_at", date: str = "date"):
    """Whole days from the trading date to the UTC calendar day of delivery."""
    return F.datediff(utc_day(loaded_at), F.col(date))


def panel_integrity(raw: DataFrame) -> DataFrame:
    """One row per check with the number of offending records or keys.

    Distinct records come from grouping on every column, which counts copies
    map-side before the shuffle, so a record delivered a great many times
    makes no hot task. The per-key counts and the totals follow.
    """
    cols = [f.name for f in ASSET_DAYS.fields]
    records = raw.select(*cols).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_c")
    )
    c = F.col("_c")

    def weighted(cond):
        return F.sum(F.when(cond, c).otherwise(0))

    per_key = records.groupBy("date", "barrid").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(c - 1).alias("_copies"),
        *[weighted(F.col(col).isNull()).alias(f"null_{col}") for col in NULL_CHECKED],
        weighted(F.isnan("return")).alias("nan_return"),
        weighted(F.col("price").isNotNull() & (F.col("price") <= 0)).alias("nonpositive_price"),
        weighted(F.col("return") <= -100).alias("wipeout_return"),
        weighted(lag_days() > 1).alias("late_records"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("exact_copies"),
        F.count(F.when(F.col("_distinct") > 1, 1)).alias("corrected_keys"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in INTEGRITY_CHECKS[2:]],
    )
    return totals.unpivot([], list(INTEGRITY_CHECKS), "check", "violations").select(
        "check", F.col("violations").cast("long").alias("violations")
    )


def lateness_profile(raw: DataFrame) -> DataFrame:
    """Records per delivery lag in days, with their share of all records."""
    counts = raw.groupBy(lag_days().cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("records")
    )
    everything = Window.partitionBy()
    return counts.withColumn("share", F.col("records") / F.sum("records").over(everything))


def normalized_ticker(c: str = "ticker"):
    return F.upper(trimmed(c))


BAD_PRICE = "bad_price"
MISSING_RETURN = "missing_return"


def validate_latest(raw: DataFrame) -> DataFrame:
    """Latest record per key with ``reason``: NULL when good, else why it is bad.

    A record is bad when its price is NULL or not above 0, or its return is
    NULL (NaN counts as NULL). A bad latest record never falls back to an
    earlier one.
    """
    latest = latest_records(raw)
    reason = (
        F.when(F.col("price").isNull() | (F.col("price") <= 0), F.lit(BAD_PRICE))
        .when(F.col("return").isNull(), F.lit(MISSING_RETURN))
    )
    return latest.withColumn("reason", reason).withColumn("ticker", normalized_ticker())


def ticker_periods(panel: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rows with the same normalised ticker, per asset."""
    rows = panel.where(F.col("ticker").isNotNull()).withColumn("ticker", normalized_ticker())
    order = Window.partitionBy("barrid").orderBy("date")
    changed = F.coalesce(F.lag("ticker").over(order) != F.col("ticker"), F.lit(True))
    periods = rows.withColumn("_period", F.sum(F.when(changed, 1).otherwise(0)).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ))
    return periods.groupBy("barrid", "_period").agg(
        F.min("date").alias("first_date"),
        F.first("ticker").alias("ticker"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("barrid", "first_date", "ticker", "last_date", "n_rows")


def universe_stats(panel: DataFrame) -> DataFrame:
    """Per date: panel size, universe size, universe equal-weight return (decimal)
    and total universe market value."""
    inu = F.col("in_universe")
    return panel.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.count(F.when(inu, 1)).alias("n_universe"),
        F.avg(F.when(inu, F.col("return") / 100)).alias("ew_return"),
        F.sum(F.when(inu, F.col("market_cap"))).alias("total_market_cap"),
    )


def membership_changes(panel: DataFrame) -> DataFrame:
    """Per date, assets entering and leaving the universe against their previous row."""
    order = Window.partitionBy("barrid").orderBy("date")
    now = F.coalesce(F.col("in_universe"), F.lit(False))
    before = F.lag(now).over(order)
    flagged = panel.select(
        "date",
        (now & ~F.coalesce(before, F.lit(False))).alias("_in"),
        (~now & F.coalesce(before, F.lit(False))).alias("_out"),
    )
    return flagged.groupBy("date").agg(
        F.count(F.when(F.col("_in"), 1)).alias("entries"),
        F.count(F.when(F.col("_out"), 1)).alias("exits"),
    )


__all__ = [
    "BAD_PRICE",
    "INTEGRITY_CHECKS",
    "MISSING_RETURN",
    "lag_days",
    "lateness_profile",
    "membership_changes",
    "normalized_ticker",
    "panel_integrity",
    "ticker_periods",
    "universe_stats",
    "validate_latest",
]
