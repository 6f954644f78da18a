"""Mean-variance portfolio weights, one cross-section (date) at a time.

Each date solves ``max alpha'w - (gamma/2) w'Vw`` subject to equality
constraints ``A'w = 0``, where ``A`` has a column of ones (ZeroInvestment)
and/or the predicted betas (ZeroBeta).

Diagonal risk (``V = diag(s^2)``) has a closed form: with ``u = 1/s^2``,
``w = u (alpha - A lambda) / gamma`` and ``lambda`` from a 2x2 system of
``u``-weighted sums. Those sums are window aggregates over the cross-section,
so the whole solve is column arithmetic after one exchange by date.

Factor risk (``V = X F X' + diag(s^2)``) uses the Woodbury identity
``V^-1 = D^-1 - D^-1 X (I + F X'D^-1 X)^-1 F X'D^-1``, which holds for singular
``F`` too. Every quantity it needs is a ``u``-weighted moment over the date's
assets (a 3x3, a 3x2 and a 2x2 matrix and two vectors), again window sums; the
3x3 and 2x2 solves are closed-form column expressions. No N x N matrix is ever
formed and no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ZERO_INVESTMENT = "ZeroInvestment"
ZERO_BETA = "ZeroBeta"
KNOWN_CONSTRAINTS = (ZERO_BETA, ZERO_INVESTMENT)
RISK_FACTORS = ("beta", "size", "value")
DEFAULT_GAMMA = 50.0


def _flag(value: bool | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(bool(value))


def check_constraints(constraints: Sequence[str]) -> tuple[bool, bool]:
    unknown = [c for c in constraints if c not in KNOWN_CONSTRAINTS]
    if unknown:
        raise ValueError(f"unknown constraints {unknown}; known: {list(KNOWN_CONSTRAINTS)}")
    return ZERO_INVESTMENT in constraints, ZERO_BETA in constraints


def eligible_assets(
    signal: DataFrame,
    alpha: str = "alpha",
    beta: str = "predicted_beta",
    risk: str = "specific_risk",
) -> DataFrame:
    """Rows that can hold a weight: alpha and beta known, specific risk above 0."""
    return signal.where(F.col(alpha).isNotNull() & F.col(beta).isNotNull() & (F.col(risk) > 0))


def with_cross_section_sums(
    signal: DataFrame,
    alpha: str = "alpha",
    beta: str = "predicted_beta",
    risk: str = "specific_risk",
) -> DataFrame:
    """Eligible assets with the sums of their date that every diagonal solve needs, in the struct ``sums``.

    The sums don't depend on gamma or the constraints, so one window pass serves
    any number of settings (see :func:`diagonal_weight`).
    """
    cs = Window.partitionBy("date")
    a, b = F.col(alpha), F.col(beta)
    u = 1.0 / (F.col(risk) * F.col(risk))
    sums = {
        "n": F.count(F.lit(1)),
        "u": F.sum(u),
        "ua": F.sum(u * a),
        "ub": F.sum(u * b),
        "ubb": F.sum(u * b * b),
        "uab": F.sum(u * a * b),
        "lowest_beta": F.min(b),
        "highest_beta": F.max(b),
    }
    return eligible_assets(signal, alpha, beta, risk).withColumn(
        "sums", F.struct(*[total.over(cs).alias(name) for name, total in sums.items()])
    )


def diagonal_weight(
    gamma: float | Column = DEFAULT_GAMMA,
    zero_investment: bool | Column = False,
    zero_beta: bool | Column = False,
    alpha: str = "alpha",
    beta: str = "predicted_beta",
    risk: str = "specific_risk",
) -> Column:
    """An asset's weight under ``V = diag(s^2)``, from its own values and the ``sums`` of its date.

    Constraint flags and ``gamma`` may be columns. When both constraints are asked
    for but are dependent on a date (all betas equal, or a single asset) only
    ``sum(w) = 0`` is kept; ZeroBeta alone is dropped on a date whose betas are
    all 0; a single asset under ZeroInvestment gets weight 0.
    """
    if not isinstance(gamma, Column) and float(gamma) <= 0:
        raise ValueError("gamma must be above 0")
    g = gamma if isinstance(gamma, Column) else F.lit(float(gamma))
    zi, zb = _flag(zero_investment), _flag(zero_beta)
    a, b, s = F.col(alpha), F.col(beta), F.col(risk)
    n, su, sua, sub, subb, suab = (F.col(f"sums.{c}") for c in ("n", "u", "ua", "ub", "ubb", "uab"))
    dependent = F.col("sums.lowest_beta") == F.col("sums.highest_beta")
    det = su * subb - sub * sub
    lam0 = (sua * subb - sub * suab) / det
    lam1 = (su * suab - sub * sua) / det
    resid = (
        F.when(zi & (n == 1), F.lit(0.0))
        .when(zi & zb & ~dependent, a - lam0 - lam1 * b)
        .when(zi, a - sua / su)
        .when(zb & (subb > 0), a - (suab / subb) * b)
        .otherwise(a)
    )
    return resid / (s * s * g)


def mvo_weights(
    signal: DataFrame,
    gamma: float = DEFAULT_GAMMA,
    constraints: Sequence[str] = (),
) -> DataFrame:
    """``(date, barrid, weight)`` under diagonal risk and named constraints."""
    zi, zb = check_constraints(constraints)
    return with_cross_section_sums(signal).select("date", "barrid", diagonal_weight(gamma, zi, zb).alias("weight"))


def factor_covariance_matrix(cov: DataFrame, factors: Sequence[str] = RISK_FACTORS) -> DataFrame:
    """One row per date with ``f_i_j`` for every ordered factor pair; dates
    missing any of the entries are dropped."""
    cells = []
    for i, fi in enumerate(factors):
        for j, fj in enumerate(factors):
            hit = (F.col("factor_1") == fi) & (F.col("factor_2") == fj)
            cells.append(F.max(F.when(hit, F.col("covariance"))).alias(f"f_{i}_{j}"))
    return cov.groupBy("date").agg(*cells).dropna()


def _inv3(k: list[list[Column]]) -> tuple[list[list[Column]], Column]:
    """Adjugate and determinant of a 3x3 matrix of columns."""
    adj = [
        [
            k[1][1] * k[2][2] - k[1][2] * k[2][1],
            k[0][2] * k[2][1] - k[0][1] * k[2][2],
            k[0][1] * k[1][2] - k[0][2] * k[1][1],
        ],
        [
            k[1][2] * k[2][0] - k[1][0] * k[2][2],
            k[0][0] * k[2][2] - k[0][2] * k[2][0],
            k[0][2] * k[1][0] - k[0][0] * k[1][2],
        ],
        [
            k[1][0] * k[2][1] - k[1][1] * k[2][0],
            k[0][1] * k[2][0] - k[0][0] * k[2][1],
            k[0][0] * k[1][1] - k[0][1] * k[1][0],
        ],
    ]
    det = k[0][0] * adj[0][0] + k[0][1] * adj[1][0] + k[0][2] * adj[2][0]
    return adj, det


def _named(prefix: str, rows: int, cols: int) -> list[list[Column]]:
    return [[F.col(f"{prefix}{i}{j}") for j in range(cols)] for i in range(rows)]


def _dot(terms) -> Column:
    total = None
    for t in terms:
        total = t if total is None else total + t
    return total


def factor_risk_mvo(
    signal: DataFrame,
    exposures: DataFrame,
    factor_cov: DataFrame,
    gamma: float = DEFAULT_GAMMA,
) -> DataFrame:
    """Dollar- and beta-neutral weights under ``V = X F X' + diag(s^2)``.

    ``x = (predicted_beta, size, value)`` for factors beta, size, value. Dates
    without the full 3x3 ``F`` are skipped. When the two constraints are
    dependent on a date only ``sum(w) = 0`` is kept.

    With ``u = 1/s^2`` and ``M = X'D^-1 X`` (window sums over the date), the
    Woodbury identity gives ``V^-1 = D^-1 - D^-1 X G X'D^-1`` with
    ``G = (I + F M)^-1 F``. The multipliers follow from 3x3 and 2x2 systems of
    per-date moments, solved in closed form as column expressions in staged
    projections; each asset then gets
    ``w = u (alpha - lambda_0 - lambda_1 b - x'g) / gamma``. One exchange by
    date, no Python and no join back.
    """
    if gamma <= 0:
        raise ValueError("gamma must be above 0")
    fmat = factor_covariance_matrix(factor_cov)
    assets = (
        eligible_assets(signal)
        .join(exposures.select("date", "barrid", "size", "value"), ["date", "barrid"])
        .where(F.col("size").isNotNull() & F.col("value").isNotNull())
        .join(fmat, "date")
    )
    u = 1.0 / (F.col("specific_risk") * F.col("specific_risk"))
    x = [F.col("predicted_beta"), F.col("size"), F.col("value")]
    a, b = F.col("alpha"), F.col("predicted_beta")
    cs = Window.partitionBy("date")
    sums: dict[str, Column] = {}
    for i in range(3):
        for j in range(i, 3):
            sums[f"_m{i}{j}"] = F.sum(u * x[i] * x[j]).over(cs)
        sums[f"_xa{i}"] = F.sum(u * x[i] * a).over(cs)
        sums[f"_xb{i}"] = F.sum(u * x[i]).over(cs)
    sums["_su"] = F.sum(u).over(cs)
    sums["_sua"] = F.sum(u * a).over(cs)
    sums["_dep"] = F.min(b).over(cs) == F.max(b).over(cs)
    df = assets.withColumns(sums)

    def m(i: int, j: int) -> Column:
        return F.col(f"_m{min(i, j)}{max(i, j)}")

    fm = [[F.col(f"f_{i}_{j}") for j in range(3)] for i in range(3)]
    # K = I + F M, then its adjugate and determinant.
    df = df.withColumns(
        {
            f"_k{i}{j}": _dot(fm[i][t] * m(t, j) for t in range(3)) + (1.0 if i == j else 0.0)
            for i in range(3)
            for j in range(3)
        }
    )
    adj, det = _inv3(_named("_k", 3, 3))
    df = df.withColumns({f"_ki{i}{j}": adj[i][j] for i in range(3) for j in range(3)}).withColumn("_kdet", det)
    kinv = [[F.col(f"_ki{i}{j}") / F.col("_kdet") for j in range(3)] for i in range(3)]
    # G = K^-1 F
    df = df.withColumns(
        {f"_g{i}{j}": _dot(kinv[i][t] * fm[t][j] for t in range(3)) for i in range(3) for j in range(3)}
    )
    g = _named("_g", 3, 3)
    # X'D^-1 A with A = [ones, beta] (beta is the first exposure), and X'D^-1 alpha.
    xA = [[F.col(f"_xb{i}"), m(0, i)] for i in range(3)]
    xa = [F.col(f"_xa{i}") for i in range(3)]
    stage = {f"_gA{i}{p}": _dot(g[i][t] * xA[t][p] for t in range(3)) for i in range(3) for p in range(2)}
    stage.update({f"_ga{i}": _dot(g[i][t] * xa[t] for t in range(3)) for i in range(3)})
    df = df.withColumns(stage)
    gA = _named("_gA", 3, 2)
    ga = [F.col(f"_ga{i}") for i in range(3)]
    # A'V^-1 A and A'V^-1 alpha
    AA = [[F.col("_su"), F.col("_xb0")], [F.col("_xb0"), m(0, 0)]]
    Aa = [F.col("_sua"), F.col("_xa0")]
    stage = {
        f"_v{p}{q}": AA[p][q] - _dot(xA[t][p] * gA[t][q] for t in range(3)) for p in range(2) for q in range(2)
    }
    stage.update({f"_r{p}": Aa[p] - _dot(xA[t][p] * ga[t] for t in range(3)) for p in range(2)})
    df = df.withColumns(stage)
    v = _named("_v", 2, 2)
    r = [F.col("_r0"), F.col("_r1")]
    det2 = v[0][0] * v[1][1] - v[0][1] * v[1][0]
    dep = F.col("_dep")
    df = df.withColumns(
        {
            "_lam0": F.when(dep, r[0] / v[0][0]).otherwise((r[0] * v[1][1] - v[0][1] * r[1]) / det2),
            "_lam1": F.when(dep, F.lit(0.0)).otherwise((v[0][0] * r[1] - v[1][0] * r[0]) / det2),
        }
    )
    lam = [F.col("_lam0"), F.col("_lam1")]
    # g = G X'D^-1 (alpha - A lambda)
    df = df.withColumns({f"_gv{i}": ga[i] - gA[i][0] * lam[0] - gA[i][1] * lam[1] for i in range(3)})
    resid = a - lam[0] - lam[1] * b - _dot(F.col(f"_gv{i}") * x[i] for i in range(3))
    return df.select("date", "barrid", (u * resid / F.lit(float(gamma))).alias("weight"))


__all__ = [
    "DEFAULT_GAMMA",
    "KNOWN_CONSTRAINTS",
    "RISK_FACTORS",
    "ZERO_BETA",
    "ZERO_INVESTMENT",
    "check_constraints",
    "diagonal_weight",
    "eligible_assets",
    "factor_covariance_matrix",
    "factor_risk_mvo",
    "mvo_weights",
    "with_cross_section_sums",
]
