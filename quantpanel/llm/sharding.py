"""Placement of rows into weighted shards by a hash tree of regions, racks and shards.

A row's key descends from the root. At each node every child draws
``ln(u) / weight``, with ``u`` a hash of the key and the child's name, and the
highest draw wins. A child so receives keys in proportion to its weight. When
weights change, a key moves only if a changed subtree now wins, so all movement
ends inside subtrees whose weights changed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantpanel.sources.sinks import materialize

# The shards that a dataset starts with.
FOUNDING_SHARDS = 40
ROW_OVERHEAD = 16
ROWS_PER_SLICE = 200_000


@dataclass(frozen=True)
class Node:
    """A region or rack with children, or a shard with a number and a weight."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    weight: float = 1.0

    @property
    def total(self) -> float:
        """Weight of all shards below this node."""
        return self.weight if self.shard is not None else sum(c.total for c in self.children)


def shard_tree(shards: int, founders: int = FOUNDING_SHARDS, shards_per_rack: int = 5, racks_per_region: int = 2) -> Node:
    """A tree of ``shards`` shards of weight 1, numbered from 0.

    The first ``founders`` share racks and regions. Every later one is a region of its own, so the tree for one
    more shard is this tree with one more region, and rows move only into that. Below ``founders`` a new shard
    changes racks in use, which moves rows between them.
    """
    first = min(shards, founders)
    leaves = [Node(f"shard{s}", shard=s) for s in range(first)]
    racks = [Node(f"rack{i}", tuple(leaves[i : i + shards_per_rack])) for i in range(0, first, shards_per_rack)]
    regions = [
        Node(f"region{i}", tuple(racks[i : i + racks_per_region])) for i in range(0, len(racks), racks_per_region)
    ]
    return with_new_shards(Node("root", tuple(regions)), range(first, shards))


def with_new_shards(tree: Node, shards: Iterable[int]) -> Node:
    """``tree`` with each new shard as a region of its own, so that it takes rows only into itself.

    A shard added to a rack in use would also raise the weight of its region, and
    some of the rows that this attracts would end in the shard's neighbours.
    """
    new = tuple(Node(f"region-of-{s}", (Node(f"shard{s}", shard=s),)) for s in shards)
    return Node(tree.name, tree.children + new)


def place(df: DataFrame, key: str, tree: Node, out: str) -> DataFrame:
    """Add the column ``out``: the shard that each row's key reaches, one column per level on the way."""
    level, at, steps = [tree], None, []
    while any(n.shard is None for n in level):
        below: list[Node] = []
        choices: list[Column] = []
        for node in level:
            children = [node] if node.shard is not None else [c for c in node.children if c.total > 0]
            if not children:
                raise ValueError(f"{node.name} has no shard with a weight above 0")
            first = len(below)
            below += children
            choices.append(_winner(F.col(key), children, first))
        step = f"_{out}_{len(steps)}"
        choice = choices[0]
        if at is not None:
            choice = F.when(F.col(at) == 0, choices[0])
            for i, other in enumerate(choices[1:], 1):
                choice = choice.when(F.col(at) == i, other)
        df = df.withColumn(step, choice)
        level, at = below, step
        steps.append(step)
    numbers = F.array(*[F.lit(n.shard) for n in level])
    return df.withColumn(out, F.get(numbers, F.col(at))).drop(*steps)


def _winner(key: Column, children: list[Node], first: int) -> Column:
    """Position, counted from ``first``, of the child with the highest weighted draw."""
    if len(children) == 1:
        return F.lit(first)
    draws = []
    for i, child in enumerate(children):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 12)
        uniform = (bits.cast("double") + 0.5) / F.lit(float(1 << 52))
        draws.append(F.struct((F.ln(uniform) / F.lit(float(child.total))).alias("draw"), F.lit(first + i).alias("child")))
    return F.greatest(*draws)["child"]


def number_within(df: DataFrame, group: str, out: str, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Number the rows of each group from 0 without gaps, and without one task per group.

    Rows are dealt evenly over slices of their group. Each slice is numbered on
    its own, then shifted by the sizes of the slices before it. The rows are
    stored first, so that counting and numbering see the same slices.
    """
    stored = materialize(df.withColumn("_dealt", F.monotonically_increasing_id()), "numbered")
    slices = max(1, -(-stored.count() // rows_per_slice))
    sliced = stored.withColumn("_slice", F.pmod("_dealt", F.lit(slices)))
    before = (
        sliced.groupBy(group, "_slice").count()
        .selectExpr(
            f"`{group}` as _group", "_slice as _part",
            f"sum(count) over (partition by `{group}` order by _slice) - count as _before",
        )
    )
    within = sliced.selectExpr("*", f"row_number() over (partition by `{group}`, _slice order by _dealt) - 1 as _within")
    return (
        within.join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_part")))
        .withColumn(out, F.col("_before") + F.col("_within"))
        .select(*df.columns, out)
    )


def shard_rows(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of every row under ``shards`` shards and under one more, and its slot in the shard.

    The key and the number of shards alone decide the shard: equal keys share
    one, null keys too. From ``FOUNDING_SHARDS`` on, one more shard takes rows only into itself. A null text has size 16 and checksum 0. Repeated rows get
    a slot each. Other columns are left out.
    """
    tree = shard_tree(shards)
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key),
        (F.octet_length(body).cast("long") + ROW_OVERHEAD).alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = place(place(rows, key, tree, "shard"), key, shard_tree(shards + 1), "grown_shard")
    return number_within(rows, "shard", "slot").select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


__all__ = ["Node", "number_within", "place", "shard_rows", "shard_tree", "with_new_shards"]
