"""Exact highest inner products by an impact-ordered index.

Vectors are whole numbers. The index rounds every component to one of a few impacts and
keeps, per block of rows, the postings of the highest impact first: which row has it in
which component, and with which sign. A search adds up one segment of equal impact after the other,
for many queries at once. What a row may still gain or lose is at most the query's length times the
length of what has not been read of the row (Cauchy-Schwarz). Reading stops once this
proves that all but a few rows are not among the best. Those few are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.sources.sinks import materialize

COMPONENTS_PER_BLOCK = 1 << 19
QUERIES_PER_BLOCK = 4_096
QUERIES_AT_ONCE = 256
IMPACTS = 8
# The share of a block's rows that may remain to be scored exactly when reading stops.
FEW = 0.02
# Sums of products of larger components might not fit a long.
LARGEST = 1 << 24

INDEX = "width int, row_block long, ids binary, vectors binary, step long, rows binary, components binary, impacts binary"


def whole_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: float = 256.0) -> DataFrame:
    """``id, vector`` with components ``floor(scale * x)``, one row per id.

    Rows without an id, null and empty vectors, and those with null or non-finite components, or
    components beyond 16 million, are left out. An id that occurs more than once keeps its smallest vector.
    """
    given = F.col(vector).cast("array<double>")
    fits = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST)) & (F.size(given) > 0)
    return (
        vectors.where(F.col(key).isNotNull() & fits)
        .select(F.col(key).cast("long").alias("id"), F.transform(given, lambda x: F.floor(x * scale).cast("int")).alias("vector"))
        .groupBy("id").agg(F.min("vector").alias("vector"))
    )


def index_block(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """One block of the index: its vectors, and their postings in order of falling impact."""
    step = max(1, -(-int(np.abs(vectors).max()) // IMPACTS))
    impacts = np.rint(vectors / step).astype(np.int8)
    rows, components = np.nonzero(impacts)
    order = np.argsort(-np.abs(impacts[rows, components]), kind="stable")
    rows, components = rows[order], components[order]
    return {
        "ids": ids.astype("<i8").tobytes(), "vectors": vectors.astype("<i4").tobytes(), "step": step,
        "rows": rows.astype("<i4").tobytes(), "components": components.astype("<i4").tobytes(),
        "impacts": impacts[rows, components].tobytes(),
    }


def build_index(vectors: DataFrame) -> DataFrame:
    """The stored index of :func:`whole_vectors`, a row for each block of about half a million components."""
    rows = materialize(vectors, "whole-vectors")
    blocks = 1 + (rows.agg(F.sum(F.size("vector"))).first()[0] or 0) // COMPONENTS_PER_BLOCK

    def build(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        built = index_block(block["id"].to_numpy(), np.stack(block["vector"].to_numpy()).astype(np.int64))
        return pd.DataFrame([{"width": key[0], "row_block": key[1], **built}])

    dealt = rows.groupBy(F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("row_block"))
    return materialize(dealt.applyInPandas(build, INDEX), "impact-index")


class BlockSearch:
    """Searches one block of the index."""

    def __init__(self, block: dict):
        self.ids = np.frombuffer(block["ids"], dtype="<i8")
        self.vectors = np.frombuffer(block["vectors"], dtype="<i4").reshape(len(self.ids), -1).astype(np.int64)
        self.places = {int(i): place for place, i in enumerate(self.ids)}
        rows, components = (np.frombuffer(block[c], dtype="<i4") for c in ("rows", "components"))
        impacts = np.frombuffer(block["impacts"], dtype=np.int8)
        ends = np.flatnonzero(np.diff(np.abs(impacts))) + 1
        self.segments = [
            (r, c, i * float(block["step"]))
            for r, c, i in zip(*(np.split(postings, ends) for postings in (rows, components, impacts)))
        ]
        unread = self.vectors.astype(np.float64)
        self.unread = []
        for r, c, i in self.segments:
            unread[r, c] -= i
            self.unread.append(np.linalg.norm(unread, axis=1))

    def possible(self, own: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query and row whether the row may be among the ``k`` best; ``own`` has each query's own place or -1."""
        scores = np.zeros((len(queries), len(self.ids)))
        itself = np.flatnonzero(own >= 0)
        lengths = np.linalg.norm(queries, axis=1)[:, None] * (1 + 1e-9)
        members = np.ones(scores.shape, dtype=bool)
        for (r, c, i), unread in zip(self.segments, self.unread):
            segment = np.zeros((self.vectors.shape[1], len(self.ids)))
            segment[c, r] = i
            scores += queries @ segment
            if len(self.ids) <= k + 1:
                break
            reach = lengths * unread
            least = scores - reach
            least[itself, own[itself]] = -np.inf
            bar = np.partition(least, len(self.ids) - k, axis=1)[:, len(self.ids) - k, None]
            members = scores + reach >= bar
            if members.mean() <= FEW:
                break
        members[itself, own[itself]] = False
        return members

    def best(self, names: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        """``query_id, vec_id, score`` of each query's ``k`` best rows here; ties go to the smaller id."""
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        for at in range(0, len(names), QUERIES_AT_ONCE):
            some, asked = names[at : at + QUERIES_AT_ONCE], queries[at : at + QUERIES_AT_ONCE]
            own = np.array([self.places.get(int(name), -1) for name in some])
            for name, query, members in zip(some, asked, self.possible(own, asked.astype(np.float64), k)):
                near = np.flatnonzero(members)
                score = self.vectors[near] @ query
                first = np.lexsort((self.ids[near], -score))[:k]
                found.append(pd.DataFrame({"query_id": name, "vec_id": self.ids[near][first], "score": score[first]}))
        return pd.concat(found)


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest inner products of each of the ``queries``.

    ``queries`` are :func:`whole_vectors`. Every block of the index meets every block of queries of its width.
    """
    asked = materialize(queries, "whole-queries")
    query_blocks = 1 + asked.count() // QUERIES_PER_BLOCK
    row_blocks = index.selectExpr("width as of_width", "row_block as met_block")
    blocked = asked.select("id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("query_block"))
    repeated = index.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))

    def search(blocks: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(blocks) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        return BlockSearch(blocks.iloc[0].to_dict()).best(queries["id"].to_numpy(), np.stack(queries["vector"].to_numpy()).astype(np.int64), k)

    met = blocked.join(row_blocks, F.col("width") == F.col("of_width"))
    found = (
        repeated.groupBy("width", "row_block", "query_block").cogroup(met.groupBy("of_width", "met_block", "query_block"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    return (
        found.selectExpr("*", "row_number() over (partition by query_id order by score desc, vec_id) as rank")
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def highest_scores(
    vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", scale: float = 256.0
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Components count as ``floor(scale * x)``, so scores are whole and exact. Ties go to the
    smaller id, and a query never finds itself. Vectors are compared with those of their own width.
    :func:`whole_vectors` says which rows take part. Other columns are left out.
    """
    return search_index(build_index(whole_vectors(vectors, key, vector, scale)), whole_vectors(queries, key, vector, scale), k)


__all__ = ["BlockSearch", "build_index", "highest_scores", "index_block", "search_index", "whole_vectors"]
