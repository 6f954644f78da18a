"""Nearest neighbours of many vectors by randomly rotated one-bit codes.

A vector is taken relative to the nearest of a few centroids, turned by a random
rotation and reduced to the signs of its components. From these packed bits and
two scalars, the vector's length and how well the signs align with it, a search
estimates distances together with a bound on the error. Cells of centroids that are too far away
are left out whole. Of the rest, only vectors whose
lower bound is within reach of the best upper bounds are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.sources.sinks import materialize

ROWS_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 4_096


@dataclass(frozen=True)
class Coder:
    """The rotation and the centroids that codes refer to."""

    rotation: np.ndarray
    centroids: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Centroid, packed signs, length and alignment of each vector."""
        squares = (self.centroids**2).sum(axis=1) - 2 * vectors @ self.centroids.T
        cell = squares.argmin(axis=1)
        turned = (vectors - self.centroids[cell]) @ self.rotation
        length = np.linalg.norm(turned, axis=1)
        signs = turned > 0
        # The inner product of the unit vector with the unit vector of its signs.
        aligned = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(vectors.shape[1])
        return cell, np.packbits(signs, axis=1), length, np.where(length > 0, aligned, 1.0)


def fit_coder(sample: np.ndarray, cells: int = 32, rounds: int = 8, seed: int = 7) -> Coder:
    """A random rotation, and centroids by k-means over a sample of the vectors."""
    random = np.random.default_rng(seed)
    width = sample.shape[1]
    rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
    centroids = sample[random.permutation(len(sample))[:cells]].copy()
    for _ in range(rounds):
        nearest = ((centroids**2).sum(axis=1) - 2 * sample @ centroids.T).argmin(axis=1)
        for c in np.unique(nearest):
            centroids[c] = sample[nearest == c].mean(axis=0)
    return Coder(rotation, centroids)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector`` as doubles, one row per id, without null, zero and non-finite vectors."""
    return (
        vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        .where("id is not null and vector is not null")
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .where(F.exists("vector", lambda x: x != 0))
        .groupBy("id").agg(F.min("vector").alias("vector"))
    )


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, coder: Coder, k: int, bound: float) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for each query, by bounds first and exactly then."""
    vectors, ids = np.stack(rows["vector"].to_numpy()), rows["id"].to_numpy()
    width = vectors.shape[1]
    cell, length, aligned = (rows[c].to_numpy() for c in ("cell", "length", "aligned"))
    packed = np.frombuffer(b"".join(rows["code"]), dtype=np.uint8).reshape(len(rows), -1)
    signs = np.unpackbits(packed, axis=1, count=width).astype(np.float32) * 2 - 1
    spread = bound * np.sqrt(np.maximum(1 - aligned**2, 0) / max(width - 1, 1)) / aligned
    groups = [(c, np.flatnonzero(cell == c)) for c in np.unique(cell)]
    centres = coder.centroids[[c for c, _ in groups]]
    radius = np.array([length[members].max() for _, members in groups])
    found = []
    for query, wanted in zip(queries["id"].to_numpy(), queries["vector"]):
        low = np.full(len(ids), np.inf)
        own = ids == query
        others = len(ids) - own.sum()
        if not others:
            continue
        # Cells come nearest first. By the triangle inequality no member is nearer than its centroid less the cell's radius.
        least = np.maximum(np.linalg.norm(centres - wanted, axis=1) - radius, 0) ** 2
        best, limit = np.empty(0), np.inf
        for at in np.argsort(least):
            if least[at] * (1 - 1e-9) > limit:
                break
            c, members = groups[at]
            turned = (wanted - coder.centroids[c]) @ coder.rotation
            reach = np.linalg.norm(turned)
            estimate = signs[members] @ turned.astype(np.float32) / np.sqrt(width) / aligned[members]
            middle = length[members] ** 2 + reach**2 - 2 * length[members] * estimate
            error = 2 * length[members] * reach * spread[members] + 1e-5 * (reach**2 + length[members] ** 2)
            low[members] = middle - error
            best = np.sort(np.concatenate([best, (middle + error)[~own[members]]]))[:k]
            if len(best) == min(k, others):
                limit = best[-1]
        near = np.flatnonzero((low <= limit) & ~own)
        score = np.sqrt(((vectors[near] - wanted) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], score))[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
    bound: float = 3.0, sample: int = 16_384,
) -> DataFrame:
    """The ``k`` nearest vectors of every query: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision, and ties go to the
    smaller id. A query is never its own neighbour. Null, zero and non-finite
    vectors take no part; an id that occurs more than once counts with its smallest
    vector, and vectors are compared with those of their own width only. ``sample``
    vectors at most fit the centroids; all are indexed. ``bound`` scales the error
    bound: larger values measure more vectors exactly.

    Rows and queries meet in blocks of bounded size, whatever their numbers.
    """
    rows = materialize(usable(vectors, key, vector), "vectors")
    asked = materialize(usable(queries, key, vector), "queries")
    results = None
    for (width,) in rows.select(F.size("vector")).distinct().collect():
        part = _search_width(
            rows.where(F.size("vector") == width), asked.where(F.size("vector") == width), k, bound, sample
        )
        results = part if results is None else results.unionByName(part)
    if results is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return results


def _search_width(rows: DataFrame, queries: DataFrame, k: int, bound: float, sample: int) -> DataFrame:
    picked = rows.orderBy(F.xxhash64("id")).limit(sample).select("vector").toPandas()["vector"]
    coder = fit_coder(np.stack(picked.to_numpy()))
    row_blocks = -(-rows.count() // ROWS_PER_BLOCK)
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cell, code, length, aligned = coder.encode(np.stack(batch["vector"].to_numpy()))
                yield batch.assign(cell=cell, code=[c.tobytes() for c in code], length=length, aligned=aligned)

    index = rows.mapInPandas(encode, "id long, vector array<double>, cell int, code binary, length double, aligned double")

    def blocked(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))
        )

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(rows, queries, coder, k, bound)

    pairs = ["row_block", "query_block"]
    found = (
        blocked(index, "row_block", row_blocks, "query_block", query_blocks).groupBy(*pairs)
        .cogroup(blocked(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*pairs))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    return (
        found.selectExpr("*", "row_number() over (partition by query_id order by score, vec_id) as rank")
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


__all__ = ["Coder", "fit_coder", "nearest_neighbours", "search_block"]
