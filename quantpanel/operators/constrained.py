"""Mean-variance weights that no closed form gives: with trading costs, and without short positions.

With costs on what is traded, a date's weights depend on those of the date before, so dates are
solved in order. A date has one multiplier for each constraint. Given the multipliers,
every asset has its own solution: buy up to one level, sell down to a higher one, or hold in
between. Newton steps on the multipliers, whose number doesn't grow with the assets, find where the constraints hold.

Without short positions the one multiplier follows from the sorted points at which assets enter the
portfolio and reach their highest weight, in running sums over each date.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.operators.mvo import DEFAULT_GAMMA

TRADED_WEIGHTS = "cost double, date date, barrid string, weight double"


def weights_with_cost(
    alpha: np.ndarray, beta: np.ndarray, risk: np.ndarray, held: np.ndarray, gamma: float, cost: float
) -> np.ndarray:
    """One date's weights: the best trade-off of alpha, risk and the cost of leaving ``held``, dollar and beta neutral.

    Maximises ``sum(alpha w) - gamma/2 sum(risk^2 w^2) - cost sum(|w - held|)`` with ``sum(w) = 0`` and
    ``sum(w beta) = 0``. Equal betas leave only the first constraint.
    """
    if len(alpha) == 1:
        return np.zeros(1)
    per_unit = 1 / (gamma * risk**2)
    sides = np.ones((len(alpha), 1)) if beta.min() == beta.max() else np.column_stack([np.ones(len(alpha)), beta - beta.mean()])
    everything = (sides * per_unit[:, None]).T @ sides

    def solve(multipliers: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        gain = alpha - sides @ multipliers
        buy, sell = (gain - cost) * per_unit, (gain + cost) * per_unit
        weights = np.clip(held, buy, sell)
        value = float(gain @ weights - (weights**2 / per_unit).sum() / 2 - cost * np.abs(weights - held).sum())
        return weights, (held <= buy) | (held >= sell), value

    multipliers = np.linalg.solve(everything, sides.T @ (alpha * per_unit))
    weights, traded, value = solve(multipliers)
    for _ in range(200):
        excess = sides.T @ weights
        if (np.abs(excess) <= 1e-13 * (np.abs(sides).T @ np.abs(weights))).all():
            break
        moving = (sides * (per_unit * traded)[:, None]).T @ sides
        # Where too few assets move to satisfy the constraints, the others lend a little of their slope.
        if np.linalg.matrix_rank(moving / np.abs(everything).max(), tol=1e-12) < len(moving):
            moving = moving + 1e-3 * everything
        step, size = np.linalg.solve(moving, excess), 1.0
        while size > 1e-12:
            trial = solve(multipliers + size * step)
            if trial[2] <= value - 1e-4 * size * float(excess @ step) or size * np.abs(step).max() < 1e-17:
                break
            size /= 2
        else:
            break
        multipliers = multipliers + size * step
        weights, traded, value = trial
    return weights


def cost_aware_weights(assets: DataFrame, held: DataFrame, costs: Sequence[float], gamma: float = DEFAULT_GAMMA) -> DataFrame:
    """``cost, date, barrid, weight`` of every date in ``assets``, from the weights ``held`` before the first of them.

    ``assets`` are eligible ones (see :func:`quantpanel.operators.mvo.eligible_assets`). Dates depend
    on each other, so a task solves all of them for one cost: pass a bounded stretch, such as a year,
    and the last weights of one stretch as the ``held`` ones of the next.
    """

    def in_order(rows: pd.DataFrame) -> pd.DataFrame:
        cost = float(rows["cost"].iloc[0])
        number, _ = pd.factorize(rows["barrid"])
        before = np.zeros(number.max() + 1)
        known = rows["weight"].notna().to_numpy()
        before[number[known]] = rows["weight"][known]
        solved = []
        for _, day in rows.assign(number=number)[~known].sort_values(["date", "barrid"]).groupby("date"):
            given = (day[c].to_numpy(dtype=float) for c in ("alpha", "predicted_beta", "specific_risk"))
            weights = weights_with_cost(*given, before[day["number"]], gamma, cost)
            before[:] = 0
            before[day["number"]] = weights
            solved.append(day[["cost", "date", "barrid"]].assign(weight=weights))
        return pd.concat(solved) if solved else rows.loc[[], ["cost", "date", "barrid", "weight"]]

    each = F.explode(F.array(*[F.lit(float(c)) for c in costs])).alias("cost")
    rows = assets.select(each, "date", "barrid", "alpha", "predicted_beta", "specific_risk")
    return rows.unionByName(held.select("cost", "date", "barrid", "weight"), allowMissingColumns=True).groupBy("cost").applyInPandas(
        in_order, TRADED_WEIGHTS
    )


def traded_value(weights: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``traded`` per ``keys`` and date: the sum of all weight changes since the previous date, entries and exits included."""
    in_order = Window.partitionBy(*keys).orderBy("date")
    dates = weights.select(*keys, "date").distinct().withColumns({"day": F.row_number().over(in_order), "next": F.lead("date").over(in_order)})
    numbered = weights.join(dates, [*keys, "date"])
    asset = Window.partitionBy(*keys, "barrid").orderBy("date")
    before = F.when(F.lag("day").over(asset) == F.col("day") - 1, F.lag("weight").over(asset))
    stays = F.coalesce(F.lead("day").over(asset) == F.col("day") + 1, F.lit(False))
    moved = numbered.withColumns({"stays": stays, "before": before})
    changes = F.array(
        F.struct(F.col("date"), F.abs(F.col("weight") - F.coalesce("before", F.lit(0.0))).alias("change")),
        F.struct(F.when(~F.col("stays"), F.col("next")).alias("date"), F.abs("weight").alias("change")),
    )
    return moved.select(*keys, F.inline(changes)).where("date is not null").groupBy(*keys, "date").agg(F.sum("change").alias("traded"))


def long_only_weights(signal: DataFrame, gamma: float = DEFAULT_GAMMA, most: float = 3.0) -> DataFrame:
    """``date, barrid, weight``: fully invested without short positions, no asset above ``most`` times an equal share.

    Each date maximises ``sum(alpha w) - gamma/2 sum(risk^2 w^2)`` with ``sum(w) = 1`` over its assets with an
    alpha and a specific risk above 0. An asset's weight is ``(alpha - m) / (gamma risk^2)`` within its bounds.
    The multiplier ``m`` lies between two of the points at which an asset enters or reaches its
    bound; running sums over those points give the invested total at each.
    """
    if most < 1:
        raise ValueError("most must be 1 or above, or the weights can't sum to 1")
    date = Window.partitionBy("date")
    slope = 1.0 / (F.col("specific_risk") * F.col("specific_risk") * F.lit(float(gamma)))
    assets = signal.where(F.col("alpha").isNotNull() & (F.col("specific_risk") > 0)).select(
        "date", "barrid", "alpha", slope.alias("slope"), (F.lit(float(most)) / F.count("*").over(date)).alias("bound")
    )
    base = F.col("alpha") * F.col("slope")
    points = assets.select("date", "barrid", F.inline(F.array(
        F.struct(F.col("alpha").alias("at"), F.lit(1).alias("open"), F.col("slope").alias("slopes"), base.alias("level")),
        F.struct((F.col("alpha") - F.col("bound") / F.col("slope")).alias("at"), F.lit(-1).alias("open"), (-F.col("slope")).alias("slopes"),
                 (F.col("bound") - base).alias("level")),
    )))
    down = date.orderBy(F.desc("at"), "barrid", "open")
    so_far = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = points.select("date", "at", F.row_number().over(down).alias("n"), *[F.sum(c).over(so_far).alias(c) for c in ("open", "slopes", "level")])
    invested = F.col("level") - F.col("at") * F.col("slopes")
    # Where no asset is between its bounds, the total is flat up to the next point.
    multiplier = F.when(F.col("open") > 0, (F.col("level") - 1) / F.col("slopes")).otherwise(F.col("at"))
    multipliers = summed.where(invested <= 1).groupBy("date").agg(F.max_by(multiplier, "n").alias("multiplier"))
    weight = F.greatest(F.lit(0.0), F.least("bound", (F.col("alpha") - F.col("multiplier")) * F.col("slope")))
    return assets.join(multipliers, "date").select("date", "barrid", weight.alias("weight"))


__all__ = ["cost_aware_weights", "long_only_weights", "traded_value", "weights_with_cost"]
