"""Quality of documents by ordinal regression on graded ratings.

A text's words and runs of punctuation are hashed into a fixed number of weights,
shared by all grades. Ordered thresholds cut the weighted sum into grades: the
chance of a grade above ``k`` is ``sigmoid(sum - threshold[k])``. The model so
gives an expected grade and the chance of reaching a wanted grade.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+|[^\w\s]+")


class HashedText:
    """Texts as sparse rows of hashed tokens."""

    def __init__(self, size: int = 1 << 20, remembered: int = 300_000):
        self.size = size
        self.remembered = remembered
        self.known: dict[str, int] = {}

    def row(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Positions and values: the fourth root of each token's share of the text, so that rare ones count."""
        counts = Counter(TOKEN.findall(text))
        known = self.known
        for token in [t for t in counts if t not in known]:
            # Words in capitals keep a common mark beside their own, since shouting is told by its form.
            known[token] = zlib.crc32(token.lower().encode() if not token.isupper() or len(token) < 2 else b"\0capitals") % self.size
        at = np.fromiter(map(known.__getitem__, counts), dtype=np.int32, count=len(counts))
        if len(known) > self.remembered:
            known.clear()
        n = np.fromiter(counts.values(), dtype=np.float32, count=len(counts))
        return at, (n / max(n.sum(), 1)) ** 0.25


@dataclass(frozen=True)
class OrdinalModel:
    """Weights shared by all grades, and ascending thresholds between them."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, sums: np.ndarray) -> np.ndarray:
        """The chance of a grade above each threshold, one column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - sums[:, None], -500, 500)))


def fit_ordinal(
    rows: Sequence[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, size: int, rounds: int = 150,
    rate: float = 0.3, decay: float = 1e-4, least_texts: int = 20,
) -> OrdinalModel:
    """Fit grades 0 to k by gradient steps on all rows; at least two grades must occur.

    Tokens of fewer than ``least_texts`` rows get no weight.
    """
    top = int(grades.max())
    owner = np.repeat(np.arange(len(rows)), [len(at) for at, _ in rows])
    at = np.concatenate([at for at, _ in rows])
    value = np.concatenate([v for _, v in rows]).astype(np.float64)
    # Tokens of a few texts only would be learnt by heart.
    common = np.bincount(np.concatenate([np.unique(at) for at, _ in rows]), minlength=size) >= least_texts
    kept = np.flatnonzero(common)
    owner, value, at = owner[common[at]], value[common[at]], np.searchsorted(kept, at[common[at]])
    above = grades[:, None] > np.arange(top)[None, :]
    share = above.mean(axis=0).clip(1e-4, 1 - 1e-4)
    # Gaps between thresholds are kept as logarithms, which keeps the thresholds in order.
    start = -np.log(share / (1 - share))
    shape = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    width = len(kept)
    state = np.concatenate([np.zeros(width), shape])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        weights, shape = state[:width], state[width:]
        thresholds = shape[0] + np.concatenate([[0], np.cumsum(np.exp(shape[1:]))])
        sums = np.bincount(owner, weights[at] * value, minlength=len(rows))
        error = OrdinalModel(weights, thresholds).tails(sums) - above
        slope = np.bincount(at, error.sum(axis=1)[owner] * value, minlength=width) / len(rows) + decay * weights
        back = -error.mean(axis=0)
        later = np.cumsum(back[::-1])[::-1]
        gradient = np.concatenate([slope, later[:1], later[1:] * np.exp(shape[1:])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        state = state - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(size, dtype=np.float32)
    weights[kept] = state[:width]
    shape = state[width:]
    return OrdinalModel(weights, shape[0] + np.concatenate([[0], np.cumsum(np.exp(shape[1:]))]))


def ratings(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from two judgements: 2 for good and harmless, one less for each fault.

    Rows with a null are left out; of several ratings of a document the lowest counts.
    """
    grade = (F.col("quality") + 1 - F.col("toxic")).cast("int")
    return labels.select("doc_id", grade.alias("grade")).where("doc_id is not null and grade is not null").groupBy("doc_id").agg(
        F.min("grade").alias("grade")
    )


def fit_quality(docs: DataFrame, rated: DataFrame, max_rows: int = 6_000, size: int = 1 << 20) -> OrdinalModel | None:
    """Fit the model on at most ``max_rows`` rated documents.

    None if fewer than two grades occur, or if the texts are too few to give any token a weight.
    """

    @F.pandas_udf("at array<int>, value array<float>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        hasher = HashedText(size)
        return pd.DataFrame([hasher.row(t) for t in texts], columns=["at", "value"])

    order = F.xxhash64("doc_id")
    picked = rated.select("doc_id", "grade").orderBy(order, "doc_id").limit(max_rows)
    sample = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(picked), "doc_id")
        .select(order.alias("order"), "grade", hashed("text").alias("row"))
        .orderBy("order").limit(max_rows).select("grade", "row.at", "row.value").toPandas()
    )
    grades = sample["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        return None
    model = fit_ordinal(list(zip(sample["at"], sample["value"])), grades, size)
    return model if model.weights.any() else None


def score_quality(
    docs: DataFrame, rated: DataFrame, wanted_grade: int = 2, least_chance: float = 0.4, max_rows: int = 6_000
) -> DataFrame:
    """``doc_id, expected_grade, tail_probability, selected`` of every document.

    ``rated`` holds ``doc_id, grade``; at most ``max_rows`` of its documents fit the
    model. ``tail_probability`` is the chance of ``wanted_grade`` or better, and a
    document is selected if that is at least ``least_chance``. A null text counts as
    empty. If the ratings can't tell two grades apart, the scores are null and every
    document is selected. Repeated rows and null ids are kept, other columns left out.
    """
    model = fit_quality(docs, rated, max_rows)
    if model is None:
        unknown = F.lit(None).cast("double")
        return docs.select("doc_id", unknown.alias("expected_grade"), unknown.alias("tail_probability"), F.lit(True).alias("selected"))
    score = scorer(model, wanted_grade)
    return docs.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("_score")).select(
        "doc_id", "_score.*", (F.col("_score.tail_probability") >= least_chance).alias("selected")
    )


def scorer(model: OrdinalModel, wanted_grade: int):
    """A column function from texts to ``expected_grade`` and ``tail_probability``."""

    @F.pandas_udf("expected_grade double, tail_probability double")
    def score(texts: pd.Series) -> pd.DataFrame:
        hasher = HashedText(len(model.weights))
        sums = np.array([float(model.weights[at] @ value) for at, value in map(hasher.row, texts)])
        tails = model.tails(sums)
        level = min(max(wanted_grade, 1), len(model.thresholds)) - 1
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "tail_probability": tails[:, level]})

    return score


__all__ = ["HashedText", "OrdinalModel", "fit_ordinal", "fit_quality", "ratings", "score_quality", "scorer"]
