"""SimHash fingerprints of texts, their likeness, and all that lie within a Hamming radius of each other.

A text's terms are its pairs of neighbouring words. Each term's 64-bit hash votes
on every bit with the term's weight, its letters: long words are rare and say
more about a text. A bit of the fingerprint is set if the votes for it prevail.

Everything here is made of Spark SQL functions. Votes are summed two bits to a
number, so an exploded term costs 32 additions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.sources.sinks import materialize

SPACE_CHARACTERS = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
LOW_HALVES = 0x0000000100000001
BITS = 64
ROWS_PER_TILE = 2_048


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return F.lit(1.0) - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def from_hex(digits: Column) -> Column:
    """The fingerprint that 16 hex digits stand for, as a signed number."""
    return F.conv(digits, 16, -10).cast("long")


def simhash(texts: DataFrame, keys: list[str], text: str, out: str = "fingerprint") -> DataFrame:
    """One row per ``keys`` (which must tell rows apart) with the fingerprint of ``text``.

    A text of one word has that word as its only term; a text without words has
    the fingerprint 0.
    """
    words = F.split(F.btrim(F.col(text), F.lit(SPACE_CHARACTERS)), SPACES)
    terms = (
        texts.select(*keys, words.alias("_words"))
        .select(*keys, F.arrays_zip(
            F.col("_words").alias("a"),
            F.slice("_words", F.lit(2), F.greatest(F.size("_words") - 1, F.lit(1))).alias("b"),
        ).alias("_terms"), F.size("_words").alias("_n"))
        .select(*keys, "_n", F.explode("_terms").alias("_term"))
        # The last word has no successor; it is a term only where it is alone.
        .where(F.col("_term.b").isNotNull() | (F.col("_n") <= 1))
    )
    weight = (F.length("_term.a") + F.coalesce(F.length("_term.b"), F.lit(0))).cast("long")
    hashed = terms.select(*keys, weight.alias("_weight"), F.xxhash64("_term.a", "_term.b").alias("_hash"))
    votes = [
        F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(LOW_HALVES)) * F.col("_weight")).alias(f"_v{i}")
        for i in range(BITS // 2)
    ]
    summed = hashed.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)
    fingerprint = F.lit(0).cast("long")
    for i in range(BITS // 2):
        low = F.col(f"_v{i}").bitwiseAND(F.lit(0xFFFFFFFF))
        high = F.shiftrightunsigned(f"_v{i}", 32)
        for votes_for, bit in ((low, i), (high, i + BITS // 2)):
            value = (1 << bit) - (1 << BITS if bit == BITS - 1 else 0)
            fingerprint = fingerprint.bitwiseOR(F.when(votes_for * 2 > F.col("_all"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    return summed.select(*keys, fingerprint.alias(out))


def table_masks(radius: int, blocks: int) -> list[int]:
    """One bit mask for each permuted table: every choice of the blocks on which its keys agree, as signed numbers.

    Two fingerprints within the radius differ in at most ``radius`` of the blocks, so they agree in at least one table.
    """
    if not 0 < radius < blocks:
        raise ValueError("the radius must be at least 1 and below the number of blocks")
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _near_in_tables(classes: DataFrame, radius: int, blocks: int) -> DataFrame:
    """``left, right, copies, bits`` for distinct fingerprints within the radius, each ordered pair once.

    ``classes`` has a distinct ``fingerprint`` and its ``copies``. A block with many fingerprints is
    cut into tiles, and any two tiles meet in a place of their own. A pair that shares
    several tables counts in the first of them.
    """
    masks = table_masks(radius, blocks)
    tables = F.array(*[F.lit(m).cast("long") for m in masks])
    keyed = materialize(
        classes.select("fingerprint", "copies", F.posexplode(tables).alias("table", "mask"))
        .select("fingerprint", "copies", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block")),
        "block_tables",
    )
    shared = keyed.groupBy("table", "block").agg(F.count("*").alias("n")).where("n > 1").select(
        "table", "block", F.ceil(F.col("n") / ROWS_PER_TILE).cast("int").alias("tiles")
    )
    tiled = keyed.join(shared, ["table", "block"]).withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left = tiled.select("table", "block", F.col("own").alias("row"), others.alias("column"), F.col("fingerprint").alias("left"))
    right = tiled.select("table", "block", others.alias("row"), F.col("own").alias("column"), F.col("fingerprint").alias("right"), "copies")
    differing = F.col("left").bitwiseXOR(F.col("right"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m).cast("long")) == 0, i) for i, m in enumerate(masks)])
    return (
        left.join(right, ["table", "block", "row", "column"])
        .where((F.bit_count(differing) <= radius) & (F.col("left") != F.col("right")) & (first == F.col("table")))
        .select("left", "right", "copies", F.bit_count(differing).alias("bits"))
    )


def near_pairs(fingerprints: DataFrame, radius: int = 3, blocks: int = 6, column: str = "fingerprint") -> DataFrame:
    """All pairs ``left < right`` of distinct fingerprints that differ in 1 to ``radius`` bits; null ones are left out."""
    classes = fingerprints.select(F.col(column).alias("fingerprint")).where("fingerprint is not null").distinct()
    return _near_in_tables(classes.withColumn("copies", F.lit(1)), radius, blocks).where("left < right").select("left", "right", "bits")


def with_near_count(rows: DataFrame, radius: int = 3, blocks: int = 6, column: str = "fingerprint", out: str = "n_near") -> DataFrame:
    """Each row with the number of other rows whose fingerprint differs from its own in at most ``radius`` bits.

    Equal fingerprints are counted once for all their rows, and pairs are summed where they are
    found, never stored. A null fingerprint gets a null count. ``rows`` is read twice: store it first if it is costly.
    """
    classes = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("fingerprint")).agg(F.count("*").alias("copies"))
    classes = materialize(classes, "fingerprint_classes")
    near = _near_in_tables(classes, radius, blocks).groupBy(F.col("left").alias("fingerprint")).agg(F.sum("copies").alias("near"))
    counts = classes.join(near, "fingerprint", "left").select(
        F.col("fingerprint").alias(column), (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias(out)
    )
    return rows.join(materialize(counts, "near_counts"), column, "left").select(*rows.columns, out)


def _bucket_heads(docs: DataFrame, buckets: int) -> tuple[Column, DataFrame]:
    """Buckets of neighbouring ids: the bucket of ``_id``, and the highest id of each with the bucket before it.

    Ids descend, so bucket 0 holds the highest. Only one number per bucket
    reaches the driver.
    """
    shares = [i / buckets for i in range(1, buckets)]
    cuts = docs.agg(F.percentile_approx("_id", shares, 10 * buckets).alias("cuts")).first()["cuts"] if shares else []
    bounds = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts or []))]).cast("array<long>")
    bucket = F.size(F.filter(bounds, lambda b: b >= F.col("_id")))
    heads = docs.groupBy(bucket.alias("bucket")).agg(F.max("_id").alias("head")).orderBy("bucket").collect()
    before = [(h["head"], heads[i - 1]["bucket"]) for i, h in enumerate(heads)]
    spark: SparkSession = docs.sparkSession
    return bucket, spark.createDataFrame(before, "_head long, _before int")


def with_next_document(docs: DataFrame, key: str = "doc_id", text: str = "text", buckets: int | None = None) -> DataFrame:
    """Each document beside the text of the next one in descending order of the id; the last one's next is the first.

    Returns ``doc_id, _row, _bucket, _copy, text, next_text``. Neighbouring ids
    share a bucket, and the head of each bucket is also sent, as a copy, to the
    bucket before it: the whole order needs one shuffle and no single task. Null
    ids come last. Rows with one id follow each other in the order of their texts' hashes.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    rows = docs.select(
        F.col(key).alias("doc_id"), F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    bucket, heads = _bucket_heads(rows.select("_id"), buckets)
    # One row per bucket: small enough to broadcast whatever the input.
    placed = (
        rows.join(F.broadcast(heads), F.col("_id") == F.col("_head"), "left")
        .withColumn("_places", F.when(F.col("_head").isNull(), F.array(F.struct(bucket.alias("bucket"), F.lit(False).alias("copy"))))
                    .otherwise(F.array(F.struct(bucket.alias("bucket"), F.lit(False).alias("copy")),
                                       F.struct(F.col("_before").alias("bucket"), F.lit(True).alias("copy")))))
        .select("doc_id", "_id", "text", F.inline("_places").alias("_bucket", "_copy"))
        .withColumn("_tie", F.xxhash64("text"))
    )
    return placed.selectExpr(
        "doc_id", "_id", "_tie", "_bucket", "_copy", "text",
        "lead(text) over (partition by _bucket order by _copy, _id desc, _tie) as next_text",
    ).withColumn("_row", F.monotonically_increasing_id())


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, to show how likeness follows an edit.

    The edit replaces the last half of the text's code points by as many from the
    start of the next document in descending order of the id. A null text counts
    as empty, a null id comes last in the order, and repeated rows are kept.
    Other columns are left out.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = with_next_document(docs, key, text).withColumn(
        "edited",
        F.when(F.col("_copy"), F.lit(None)).otherwise(
            F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"),
                     F.substring(F.col("next_text"), F.lit(1), half))
        ),
    )
    place = ["_row", "_bucket", "_copy", "_id", "_tie", "doc_id"]
    both = pairs.select(
        *place, F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.inline(F.array(
            F.struct(F.lit(False).alias("e"), F.col("text").alias("t")),
            F.struct(F.lit(True).alias("e"), F.col("edited").alias("t")),
        )).alias("_edited", "_text"),
    ).where("_text is not null")
    keys = [*place, "n_chars", "edited_sha256"]
    prints = simhash(both, [*keys, "_edited"], "_text").groupBy(*keys).agg(
        F.max(F.when(~F.col("_edited"), F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("_edited"), F.col("fingerprint"))).alias("edited"),
    )
    following = prints.selectExpr(
        "*", "lead(own) over (partition by _bucket order by _copy, _id desc, _tie) as following"
    ).where("not _copy")
    return following.select(
        "doc_id", "n_chars", "edited_sha256",
        as_hex(F.col("own")).alias("fingerprint"), as_hex(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


__all__ = ["as_hex", "edited_fingerprints", "from_hex", "likeness", "near_pairs", "simhash", "table_masks", "with_near_count", "with_next_document"]
