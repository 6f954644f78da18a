"""Jobs over whole tables: each takes ``(spark, tables)`` and returns what an operator finds there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.bpe import encode_documents
from quantpanel.llm.fingerprints import as_hex, edited_fingerprints, from_hex, with_near_count
from quantpanel.llm.line_dedup import drop_repeated_lines
from quantpanel.llm.near_dedup import near_duplicates
from quantpanel.llm.neighbours import nearest_neighbours
from quantpanel.llm.packing import pack_documents
from quantpanel.llm.page_text import extract_text
from quantpanel.llm.quality import ratings, score_quality
from quantpanel.llm.sharding import shard_rows
from quantpanel.llm.tables import read_documents, tokenizer_file
from quantpanel.llm.token_counts import count_tokens
from quantpanel.llm.top_scores import highest_scores
from quantpanel.sources.sinks import materialize


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document, its chance of the best grade, and whether it is selected."""
    rated = ratings(spark.read.parquet(f"{tables}/labels.parquet"))
    return score_quality(read_documents(spark, tables), rated)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, tables), tokenizer_file("word_bpe_49k.json"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in 40 shards, and its shard if there were 41."""
    return shard_rows(read_documents(spark, tables), 40)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(f"{tables}/pages.parquet"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, to watch how the embeddings cluster."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def encoding_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare encoders."""
    encoded = encode_documents(read_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, their likeness, and how many other documents are near it."""
    prints = materialize(edited_fingerprints(read_documents(spark, tables)), "edited_fingerprints")
    return with_near_count(prints.withColumn("_print", from_hex(F.col("fingerprint"))), column="_print").drop("_print")


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, named by its smallest id."""
    return near_duplicates(read_documents(spark, tables)).withColumn("fingerprint", as_hex(F.col("fingerprint")))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and word pieces of every document, to plan token budgets without encoding."""
    return count_tokens(read_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"))


def line_dedup_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that every document has and loses to earlier ones, and a digest of what it keeps."""
    return drop_repeated_lines(read_documents(spark, tables)).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def embedding_top_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, exact on components in steps of 1/256."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return highest_scores(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


__all__ = [
    "document_fingerprints", "document_quality", "document_shards", "duplicate_groups", "embedding_neighbours",
    "embedding_top_scores", "encoding_digests", "line_dedup_digests", "packed_sequences", "page_texts", "token_counts",
]
