"""Near-duplicate documents by SimHash, with pivot distance tables before each comparison.

Every distinct fingerprint carries its Hamming distances to a few reference
fingerprints. By the triangle inequality, two fingerprints within the radius
differ by no more than the radius in each of these distances. Sorted by the first distance,
a fingerprint only meets those within the radius of it there. Pairs whose largest difference in the
others exceeds the radius are discarded, and the survivors are compared bit by bit.

Distances of random fingerprints crowd around half their bits, so pivots alone
would leave a share of all pairs that grows with the square of the input. Pairs
are therefore only formed where two fingerprints agree on enough whole blocks of
bits, which every pair within the radius does.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.llm.components import connected_components
from quantpanel.sources.sinks import materialize

BITS = 64
SEED = 42
ROWS_PER_PART = 250_000
ROWS_PER_TILE = 2_048


def fingerprint(text: str, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles as an unsigned number.

    A-Z are lower-cased and words are parted by ASCII white space. A text with
    fewer words than a shingle has all of them as its only one; one without words
    has the fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[start : end - 1], SEED) for start, end in zip([0, *ends], last)], dtype=">u8"
    )
    # Summing in parts keeps the unpacked bits of a very long text small.
    votes = sum(
        np.unpackbits(hashes[i : i + 4096].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), 4096)
    )
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def pivots(count: int = 8) -> np.ndarray:
    """Reference fingerprints, the same in every run."""
    return np.random.default_rng(SEED).integers(0, 1 << 64, count, dtype=np.uint64)


def block_masks(radius: int, blocks: int) -> list[int]:
    """Bit masks of every choice of blocks on which two fingerprints within the radius may agree."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    return [
        sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        for chosen in combinations(range(blocks), blocks - radius)
    ]


def block_count(fingerprints: int, radius: int) -> int:
    """How many blocks to cut fingerprints into, so that few unrelated ones share the bits of a key."""
    blocks = radius + 2
    while fingerprints >> ((blocks - radius) * BITS // blocks + 3):
        blocks += 1
    return blocks


def _find(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The root of each position."""
    while True:
        up = parent[at]
        if (up == at).all():
            return at
        at = up


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Bring the positions of each pair under one root, the smaller."""
    while len(a):
        a, b = _find(parent, a), _find(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def first_distance(prints: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The bits in which each fingerprint differs from the first reference."""
    return np.bitwise_count(prints ^ references[0])


def links_within(key: np.ndarray, side: np.ndarray, prints: np.ndarray, radius: int, references: np.ndarray) -> np.ndarray:
    """The root position of every row, after joining rows of one key within the radius.

    Rows are sorted by ``key`` and then by :func:`first_distance`. They meet the row 1, 2, ... places
    further on, as long as the key lasts and that distance is within reach. Rows of one side are compared with the other side only; side -1 is
    compared with itself.
    """
    parent = np.arange(len(key))
    table = np.bitwise_count(prints[:, None] ^ references[None, :]).astype(np.int8)
    at, lag = np.arange(len(key)), 0
    while len(at):
        lag += 1
        at = at[at + lag < len(key)]
        at = at[(key[at] == key[at + lag]) & (table[at + lag, 0] - table[at, 0] <= radius)]
        for i in range(0, len(at), 500_000):
            a = at[i : i + 500_000]
            a = a[(side[a] < 0) | (side[a] != side[a + lag])]
            b = a + lag
            near = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= radius
            a, b = a[near], b[near]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= radius
            _join(parent, a[near], b[near])
    return _find(parent, parent)


def fingerprint_links(prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Links ``node, other`` that connect all distinct ``fingerprint`` values within the radius.

    Within a task, fingerprints that already hang together get one link each, not
    one per pair. Keys with many fingerprints are cut into tiles, and every pair of
    tiles meets on its own.
    """
    references = pivots()
    masks = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in block_masks(radius, blocks)])
    keyed = materialize(
        prints.select("fingerprint").distinct().select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
        .select("fingerprint", F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key")),
        "block-keys",
    )
    shared = keyed.groupBy("key").agg(F.ceil(F.count("*") / ROWS_PER_TILE).cast("int").alias("tiles"), F.count("*").alias("n")).where("n > 1")
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    # A tile meets itself and every other tile of its key.
    meetings = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(
        F.least(other, tile).alias("low"), F.greatest(other, tile).alias("high"),
        F.when(other == tile, -1).when(tile < other, 0).otherwise(1).alias("side"),
    ))
    rows = shared.agg(F.sum(F.col("n") * F.col("tiles"))).first()[0] or 0
    parts = 1 + rows // ROWS_PER_PART
    met = (
        keyed.join(shared, "key").select("fingerprint", "key", F.inline(meetings))
        .select("fingerprint", F.xxhash64("key", "low", "high").alias("key"), "side")
        .withColumn("part", F.pmod("key", F.lit(parts)))
    )

    def link(part: pd.DataFrame) -> pd.DataFrame:
        distance = first_distance(part["fingerprint"].to_numpy().view(np.uint64), references)
        part = part.assign(distance=distance).sort_values(["key", "distance", "fingerprint"], ignore_index=True)
        nodes = part["fingerprint"].to_numpy()
        root = links_within(part["key"].to_numpy(), part["side"].to_numpy(), nodes.view(np.uint64), radius, references)
        hung = root != np.arange(len(root))
        return pd.DataFrame({"node": nodes[hung], "other": nodes[root[hung]]})

    return met.groupBy("part").applyInPandas(link, "node long, other long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id that links reach, the document's own
    included. ``fingerprint`` is a signed 64-bit number. A null text counts as
    empty. Rows without an id take part; a component without any id has a null one.
    Repeated rows are kept. Other columns are left out.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    prints = materialize(
        docs.select(F.col(key).alias("doc_id"), simhash(F.coalesce(F.col(text), F.lit(""))).alias("fingerprint")),
        "fingerprints",
    )
    # Equal fingerprints are one class; only classes are compared.
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    classes = materialize(classes, "fingerprint-classes")
    components = connected_components(fingerprint_links(classes, radius, block_count(classes.count(), radius)))
    rooted = classes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("root")
    )
    rooted = materialize(rooted, "classes")
    named = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return (
        prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
        .select("doc_id", "fingerprint", "component_id")
    )


__all__ = ["fingerprint", "fingerprint_links", "near_duplicates"]
