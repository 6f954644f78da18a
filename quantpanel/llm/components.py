"""Connected components of a graph of links, without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.sources.sinks import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every node, or the node itself: ``node, lowest``."""
    return links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(node, other)``; the component is its smallest node.

    Alternates two steps until the links are stars: every node first hands its
    larger neighbours to its smallest one, then its smaller neighbours. Each step
    is a sum per node and a join. The sums are stored before the join, so that Spark can split
    the links of a node that has very many. Every round is stored, which also cuts the lineage.
    Null ends and links of a node to itself are ignored.
    """
    links = materialize(
        links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .where("node is not null and other is not null and node <> other").distinct(),
        "links",
    )
    before = None
    while True:
        after = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if after == before or after[0] == 0:
            break
        before = after
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (
            both.join(materialize(_nearest(both), "lowest"), "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        )
        larger = materialize(larger.distinct(), "links")
        lowest = materialize(_nearest(larger), "lowest")
        smaller = (
            larger.join(lowest, "node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
            .unionByName(lowest.select("node", F.col("lowest").alias("other")))
            .where("node <> other")
        )
        links = materialize(smaller.distinct(), "links")
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots)


__all__ = ["connected_components"]
