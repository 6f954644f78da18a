"""From raw documents to packed training sequences.

Documents of low quality go, then lines that earlier documents hold, then all but
one of each group of near-duplicates; the rest is packed. Every stage's result is
stored in the session's shared folder and read back, so a lost executor costs at
most the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.line_dedup import drop_repeated_lines
from quantpanel.llm.near_dedup import near_duplicates
from quantpanel.llm.packing import pack_documents
from quantpanel.llm.quality import fit_quality, ratings, scorer
from quantpanel.llm.tables import packed, read_documents, tokenizer_file
from quantpanel.sources.sinks import materialize


def select_quality(spark: SparkSession, docs: DataFrame, tables: str, least_chance: float = 0.4) -> DataFrame:
    """The documents with a fair chance of the best grade; all of them if the ratings tell no grades apart."""
    model = fit_quality(docs, ratings(spark.read.parquet(f"{tables}/labels.parquet")))
    if model is None:
        return docs
    chance = scorer(model, 2)(F.coalesce("text", F.lit("")))["tail_probability"]
    return docs.where(chance >= least_chance)


def drop_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document without the lines that earlier ones hold; its length follows its text."""
    deduped = drop_repeated_lines(docs)
    changed = {"text": F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("kept").cast("long")).otherwise(F.col("row.n_chars"))
    return deduped.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id.

    Rows without an id stay only where no row with an id is like them. Ids may
    repeat, so rows are told apart by a number, stored so that it stays the same.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    placed = materialize(packed(docs, place=place), "placed")
    groups = materialize(near_duplicates(placed, key="place", text="row.text"), "groups")
    removed = groups.where("doc_id.number <> component_id.number").select("doc_id.number")
    return placed.join(removed, placed["place.number"] == removed["number"], "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_documents(spark, tables)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs


__all__ = ["STAGES", "run"]
