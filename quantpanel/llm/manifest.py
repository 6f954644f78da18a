"""A Merkle manifest of a dataset: one hash for all rows, and for each row a proof that it belongs.

Rows are ranked within their source, and a node of the tree is labelled with the interval of ranks
that it covers, so labels nest like the nodes do. Every three neighbours share a parent, up to
one hash a source and then one for all sources. The tree grows in passes of a few levels over buckets of
a bounded number of neighbours. On the way back, a join by level, bucket and containment attaches
to each bucket the node that covers it with the path from there to the root. Within a bucket, a node's
siblings are what is left of its parent's interval without its own.
"""

from __future__ import annotations

from typing import NamedTuple

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantpanel.llm.tables import packed
from quantpanel.sources.sinks import materialize

CHILDREN = 3
LEVELS_PER_PASS = 6
BUCKET = CHILDREN**LEVELS_PER_PASS

PATH = "array<struct<before: string, after: string>>"


class Node(NamedTuple):
    """A hash and the ranks it covers: from ``low`` up to, but without, ``high``."""

    low: int
    high: int
    digest: str


def row_digest(*values: Column) -> Column:
    """One hash of several values; lengths keep neighbouring values apart, and null differs from empty."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: str | Column) -> Column:
    """The root that follows from a row's hash and the siblings on its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def siblings(path: str | Column) -> Column:
    """All hashes of a path in one text, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def parents(nodes: list[Node]) -> list[Node]:
    """The next level: every three neighbours become one node, the last fewer."""
    groups = [nodes[i : i + CHILDREN] for i in range(0, len(nodes), CHILDREN)]
    return [Node(g[0].low, g[-1].high, sha256("".join(n.digest for n in g).encode()).hexdigest()) for g in groups]


def climb(nodes: list[Node], total: int, done: int) -> list[list[Node]]:
    """The levels above a bucket's ``nodes``, these first, in a tree of ``total`` rows with ``done`` levels below.

    The levels end after a pass, or where the whole tree has become one node.
    """
    levels = [nodes]
    while len(levels) <= LEVELS_PER_PASS and CHILDREN ** (done + len(levels) - 1) < total:
        levels.append(parents(levels[-1]))
    return levels


def paths_down(levels: list[list[Node]], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For each node of the lowest level its path to the root; ``above`` is that of the single highest node."""
    paths = [above]
    for children, level in zip(levels[-2::-1], levels[:0:-1]):
        below, at = [], 0
        for parent, path in zip(level, paths):
            inside = []
            while at < len(children) and children[at].high <= parent.high:
                inside.append(children[at])
                at += 1
            for own in inside:
                before = "".join(n.digest for n in inside if n.high <= own.low)
                below.append([(before, "".join(n.digest for n in inside if n.low >= own.high)), *path])
        paths = below
    return paths


def nodes_of(members: pa.Table) -> list[Node]:
    return list(map(Node, *(members[c].to_pylist() for c in Node._fields)))


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree, place, digest, row``) with their rank in the tree as ``low``, and the tree's ``total``.

    Leaves are ordered by place, then hash. They are sorted over all tasks at once, so a tree
    of any size is spread; each task then counts from where the ones before it end.
    """
    stored = materialize(leaves, "leaves")
    order = ["tree", F.col("place").asc_nulls_first(), "digest"]
    spread = stored.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(spread.withColumn("number", F.monotonically_increasing_id()), "ranked-leaves")
    part = F.shiftright("number", 33)
    counts = numbered.groupBy(F.col("tree").alias("of_tree"), part.alias("part")).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    starts = counts.selectExpr(
        "*", "sum(n) over (partition by of_tree order by part) - n as before", "sum(n) over (partition by of_tree) as total"
    )
    return (
        numbered.join(starts, (F.col("tree") == F.col("of_tree")) & (part == F.col("part")))
        .withColumn("low", F.col("number") - F.col("first") + F.col("before"))
        .select("tree", "low", (F.col("low") + 1).alias("high"), "total", "digest", "row")
    )


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The stored nodes after each pass over :func:`ranked` leaves, the leaves first.

    A tree is finished where a pass leaves it one node; later passes are without it.
    """
    passes = [materialize(leaves, "merkle-leaves")]
    while True:
        done = LEVELS_PER_PASS * (len(passes) - 1)
        open_nodes = passes[-1].where(F.col("total") > CHILDREN**done) if done else passes[0]
        if done and open_nodes.isEmpty():
            return passes

        def top(members: pa.Table) -> pa.Table:
            members = members.sort_by("low")
            total = members["total"][0].as_py()
            (node,) = climb(nodes_of(members), total, done)[-1]
            return pa.Table.from_pylist([{"tree": members["tree"][0].as_py(), **node._asdict(), "total": total}])

        bucket = F.floor(F.col("low") / CHILDREN ** (done + LEVELS_PER_PASS)).alias("bucket")
        grown = open_nodes.select("tree", "low", "high", "digest", "total", bucket).groupBy("tree", "bucket")
        passes.append(materialize(grown.applyInArrow(top, "tree string, low long, high long, digest string, total long"), "merkle-nodes"))


def subroots(passes: list[DataFrame]) -> DataFrame:
    """``tree, subroot`` from the passes of :func:`grow`."""
    ends = [nodes.where(F.col("total") <= CHILDREN ** (LEVELS_PER_PASS * n)) for n, nodes in enumerate(passes) if n]
    found = ends[0]
    for more in ends[1:]:
        found = found.unionByName(more)
    return found.select("tree", F.col("digest").alias("subroot"))


def attach_paths(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``subroot`` and ``path``, from ``above``: each tree's ``subroot`` and the path from there."""
    covering = None
    for n in range(len(passes) - 1, 0, -1):
        done = LEVELS_PER_PASS * (n - 1)
        span = CHILDREN ** (done + LEVELS_PER_PASS)
        finished = passes[n].where(F.col("total") <= span).join(above, "tree").select("tree", "low", "high", "subroot", "path")
        covering = finished if covering is None else finished.unionByName(covering.select(*finished.columns))
        members = passes[n - 1].where(F.col("total") > CHILDREN**done) if done else passes[0]
        kept = [c for c in members.columns if c != "total"]

        def attach(members: pa.Table, ancestors: pa.Table) -> pa.Table:
            members = members.sort_by("low")
            levels = climb(nodes_of(members), members["total"][0].as_py(), done)
            (covered,) = levels[-1]
            (ancestor,) = (a for a in ancestors.to_pylist() if a["low"] <= covered.low and covered.high <= a["high"])
            paths = paths_down(levels, [(step["before"], step["after"]) for step in ancestor["path"]])
            steps = [step for path in paths for step in path]
            sides = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], ["before", "after"])
            # All leaves of a bucket are equally far from the root.
            ends = pa.array(range(0, len(steps) + 1, len(paths[0]) or 1) if steps else [0] * (len(paths) + 1), pa.int32())
            out = members.select(kept).append_column("subroot", pa.array([ancestor["subroot"]] * len(members), pa.string()))
            return out.append_column("path", pa.ListArray.from_arrays(ends, sides))

        bucket = F.floor(F.col("low") / span).alias("bucket")
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.select(*kept).schema) + f", subroot string, path {PATH}"
        joined = members.select("*", bucket).groupBy("tree", "bucket").cogroup(covering.select("*", bucket).groupBy("tree", "bucket"))
        covering = joined.applyInArrow(attach, schema)
        if n > 1:
            covering = materialize(covering, "merkle-paths")
    return covering


def merkle_manifest(rows: DataFrame, source: str = "source", key: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """Every row in the struct ``row`` with its source's ``subroot``, the dataset's ``root`` and its ``path``.

    ``digest`` names the column with a row's hash (see :func:`row_digest`). Rows are ordered by ``key``
    within their source, nulls first and ties by hash; sources are ordered by their bytes, rows without
    one first. ``path`` has a struct for each level up to the root: the hashes of the siblings before
    and after. It is empty in a dataset of one row, whose hash is the root. An empty
    dataset gives no rows. Repeated rows each have a leaf; other columns are kept.
    """
    # A sign before every name puts rows without a source first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    leaves = packed(rows, tree=tree, place=F.col(key), digest=F.col(digest))
    passes = grow(ranked(leaves))
    tops = subroots(passes).select(F.lit("").alias("tree"), F.col("tree").alias("place"), F.col("subroot").alias("digest"), F.struct("tree").alias("row"))
    top_passes = grow(ranked(tops))
    roots = subroots(top_passes)
    end = F.array().cast(PATH)
    above = attach_paths(top_passes, roots.withColumn("path", end))
    root = roots.first()
    proven = attach_paths(passes, materialize(above.select("row.tree", F.col("digest").alias("subroot"), "path"), "source-paths"))
    return proven.select("row", "subroot", F.lit(root and root["subroot"]).cast("string").alias("root"), "path")


__all__ = ["Node", "fold", "merkle_manifest", "row_digest", "siblings"]
