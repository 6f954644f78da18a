"""A factor risk model estimated from the assets' own returns.

At the end of each month the last year of returns is split into its largest principal
components and a specific rest. The covariance of all assets is never formed: the
same components follow from the products of the window's dates, a matrix of 252 x 252 whatever the number of
assets. Blocks of assets add up their part of it side by side, and the components go back to the blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.functions.columns import TRADING_DAYS
from quantpanel.sources.sinks import materialize

ASSETS_PER_BLOCK = 1_024
COMPONENTS = 3
EXPOSURES = "exposure_1 double, exposure_2 double, exposure_3 double"


def month_ends(panel: DataFrame, window: int = TRADING_DAYS) -> DataFrame:
    """``date, number``: the last date of each month that has a whole window, counted over the panel's dates."""
    dates = panel.select("date").distinct().withColumn("number", F.row_number().over(Window.orderBy("date")))
    last = dates.groupBy(F.trunc("date", "month")).agg(F.max("date").alias("date"), F.max("number").alias("number"))
    return last.where(F.col("number") >= window).select("date", "number")


def return_windows(panel: DataFrame, window: int = TRADING_DAYS, least: int = TRADING_DAYS // 2) -> DataFrame:
    """``date, barrid, moves, feed_risk`` of each month end and asset in the universe with ``least`` returns in the window.

    ``moves`` has the asset's return of each of the window's dates, relative to its mean there; 0 where there is none.
    """
    dates = panel.select("date").distinct().withColumn("number", F.row_number().over(Window.orderBy("date")))
    ends = [(r["number"], r["date"]) for r in month_ends(panel, window).orderBy("number").collect()]

    def windows(asset: pd.DataFrame) -> pd.DataFrame:
        returns = np.full(int(asset["number"].max()) + 1, np.nan)
        returns[asset["number"]] = asset["return"]
        members = asset[asset["in_universe"].fillna(False).astype(bool)].set_index("number")["specific_risk"]
        found = []
        for number, date in ends:
            if number in members.index:
                recent = returns[number - window + 1 : number + 1]
                if np.isfinite(recent).sum() >= least:
                    found.append((date, np.nan_to_num(recent - np.nanmean(recent)), members[number]))
        out = pd.DataFrame(found, columns=["date", "moves", "feed_risk"])
        out.insert(1, "barrid", asset["barrid"].iloc[0])
        return out

    rows = panel.select("date", "barrid", "return", "specific_risk", "in_universe").join(dates, "date")
    return rows.groupBy("barrid").applyInPandas(windows, "date date, barrid string, moves array<double>, feed_risk double")


def statistical_risk_model(panel: DataFrame, least_assets: int = 5) -> dict[str, DataFrame]:
    """``risk``, ``exposures`` and ``variances`` of a three-component model at each month end.

    ``panel`` holds one record per date and asset, with returns and risk in decimals. ``risk`` has each asset's
    total, factor and specific risk and the feed's, all annualised; ``exposures`` its exposure to each component, and
    ``variances`` the components' annualised variances. Months with fewer than ``least_assets`` assets are left out.
    """
    windows = materialize(return_windows(panel), "return-windows")
    blocks = 1 + windows.select("barrid").distinct().count() // ASSETS_PER_BLOCK
    dealt = windows.withColumn("block", F.pmod(F.xxhash64("barrid"), F.lit(blocks)))

    def products(block: pd.DataFrame) -> pd.DataFrame:
        moves = np.stack(block["moves"].to_numpy())
        return pd.DataFrame({"date": [block["date"].iloc[0]], "assets": [len(block)], "products": [(moves.T @ moves).tobytes()]})

    def components(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p) for p in parts["products"])
        width = int(round(np.sqrt(len(total))))
        values, axes = np.linalg.eigh(total.reshape(width, width))
        axes = axes[:, ::-1][:, :COMPONENTS]
        # An axis may point either way; its largest part is made positive.
        axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(COMPONENTS)])
        return pd.DataFrame({
            "date": parts["date"].iloc[0], "component": range(1, COMPONENTS + 1),
            "variance": np.maximum(values[::-1][:COMPONENTS], 0) * TRADING_DAYS / (width - 1), "axis": list(axes.T),
        })

    summed = dealt.groupBy("date", "block").applyInPandas(products, "date date, assets long, products binary")
    enough = F.sum("assets").over(Window.partitionBy("date")) >= least_assets
    found = materialize(
        summed.withColumn("enough", enough).where("enough").groupBy("date")
        .applyInPandas(components, "date date, component int, variance double, axis array<double>"),
        "risk-components",
    )

    def split(block: pd.DataFrame, axes: pd.DataFrame) -> pd.DataFrame:
        if block.empty or axes.empty:
            return pd.DataFrame({c: [] for c in ("date", "barrid", "feed_risk", "total", "factor", *(f"exposure_{n + 1}" for n in range(COMPONENTS)))})
        axes = axes.sort_values("component")
        moves = np.stack(block["moves"].to_numpy())
        yearly = TRADING_DAYS / (moves.shape[1] - 1)
        along = moves @ np.stack(axes["axis"].to_numpy()).T * np.sqrt(yearly)
        deviation = np.sqrt(axes["variance"].to_numpy())
        exposures = np.divide(along, deviation, out=np.zeros_like(along), where=deviation > 0)
        out = block[["date", "barrid", "feed_risk"]].assign(total=(moves**2).sum(axis=1) * yearly, factor=(along**2).sum(axis=1))
        return out.assign(**{f"exposure_{n + 1}": exposures[:, n] for n in range(COMPONENTS)})

    each_block = found.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    assets = materialize(
        dealt.groupBy("date", "block").cogroup(each_block.groupBy("date", "block"))
        .applyInPandas(split, f"date date, barrid string, feed_risk double, total double, factor double, {EXPOSURES}"),
        "asset-risk",
    )
    risk = assets.select(
        "date", "barrid", F.sqrt("total").alias("total_risk"), F.sqrt("factor").alias("factor_risk"),
        F.sqrt(F.greatest(F.col("total") - F.col("factor"), F.lit(0.0))).alias("specific_risk"),
        F.nanvl("feed_risk", F.lit(None).cast("double")).alias("feed_specific_risk"),
    )
    return {
        "risk": risk,
        "exposures": assets.select("date", "barrid", *[f"exposure_{n + 1}" for n in range(COMPONENTS)]),
        "variances": found.select("date", "component", "variance"),
    }


__all__ = ["month_ends", "return_windows", "statistical_risk_model"]
