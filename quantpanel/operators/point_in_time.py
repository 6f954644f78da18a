"""The trailing-return signal as it was known on each day, from all deliveries.

A day's signal may only use records delivered by then. Each asset's history is
replayed in delivery order: every day applies the records that came in since the
day before, and sums the window over the rows known at that moment.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.functions.columns import nan_to_null, safe_log1p, utc_day
from quantpanel.operators.signal import (
    MIN_PRICE,
    SIGNAL_SKIP,
    SIGNAL_WINDOW,
    STEP,
    cross_sectional_zscore,
    in_steps,
    scale_alpha,
)


def replay_asset(records: pd.DataFrame, window: int, skip: int, min_price: float) -> pd.DataFrame:
    """``day, steps, specific_risk`` of each day on which the asset passes the screen as known that day.

    ``records`` holds one asset's ``date``, ``known_on`` (both as day numbers),
    ``loaded_at``, ``in_universe``, ``price``, ``steps`` (log return in whole steps,
    null if there is none) and ``specific_risk``.
    """
    records = records.sort_values(["known_on", "loaded_at"])
    days, place = np.unique(records["date"].to_numpy(), return_inverse=True)
    known_on = records["known_on"].to_numpy()
    new = {c: records[c].to_numpy(dtype=float) for c in ("price", "steps", "specific_risk")}
    member_then = records["in_universe"].to_numpy(dtype=bool)
    member = np.zeros(len(days), dtype=bool)
    price, steps, risk = (np.full(len(days), np.nan) for _ in range(3))
    found, applied, far = [], 0, window + skip
    for today, day in enumerate(days):
        until = np.searchsorted(known_on, day, side="right")
        for i in range(applied, until):
            at = place[i]
            member[at], price[at], steps[at], risk[at] = member_then[i], new["price"][i], new["steps"][i], new["specific_risk"][i]
        applied = until
        if not member[today]:
            continue
        # Look back until enough rows pass the screen; most windows need few more rows than they hold.
        reach = 2 * far
        while True:
            first = max(0, today + 1 - reach)
            rows = first + np.flatnonzero(member[first : today + 1])
            kept = rows[1:][price[rows[:-1]] > min_price]
            if len(kept) >= far or first == 0:
                break
            reach *= 2
        if len(kept) and kept[-1] == today:
            used = steps[kept[-far : len(kept) - skip]] if len(kept) >= far else np.array([np.nan])
            found.append((day, np.nan if np.isnan(used).any() else used.sum(), risk[today]))
    return pd.DataFrame(found, columns=["day", "steps", "specific_risk"])


def point_in_time_signal(
    deliveries: DataFrame, start: dt.date, end: dt.date, window: int = SIGNAL_WINDOW, skip: int = SIGNAL_SKIP,
    min_price: float = MIN_PRICE,
) -> DataFrame:
    """``date, barrid, signal, score, alpha`` of each day, from the records delivered by the end of that UTC day.

    Records delivered later never change a day's rows. Of the records of one key
    and delivery day only the latest counts, so copies collapse before the shuffle
    by asset, and an asset's group is bounded by its days and corrections.
    """
    fields = ["price", "return", "specific_risk", "in_universe"]
    latest = (
        deliveries.where(F.col("date").between(F.lit(start), F.lit(end)))
        .groupBy("barrid", "date", utc_day("loaded_at").alias("known_on"))
        .agg(F.max("loaded_at").alias("loaded_at"), F.max_by(F.struct(*fields), "loaded_at").alias("record"))
        .select("barrid", F.unix_date("date").alias("date"), F.unix_date("known_on").alias("known_on"), "loaded_at", "record.*")
        .withColumn("log_return", safe_log1p(nan_to_null("return") / 100))
        .select("barrid", "date", "known_on", "loaded_at", F.coalesce("in_universe", F.lit(False)).alias("in_universe"),
                "price", "specific_risk", in_steps("log_return").alias("steps"))
    )

    def replay(records: pd.DataFrame) -> pd.DataFrame:
        return replay_asset(records, window, skip, min_price).assign(barrid=records["barrid"].iloc[0])

    known = latest.groupBy("barrid").applyInPandas(replay, "barrid string, day int, steps double, specific_risk double")
    raw = known.select(
        F.date_from_unix_date("day").alias("date"), "barrid", (nan_to_null("steps") * STEP).alias("signal"),
        (nan_to_null("specific_risk") / 100).alias("specific_risk"),
    )
    return scale_alpha(cross_sectional_zscore(raw)).where("alpha is not null").select("date", "barrid", "signal", "score", "alpha")


__all__ = ["point_in_time_signal", "replay_asset"]
