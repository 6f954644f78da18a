"""Byte-level BPE encoding and decoding of whole texts with a lexicon of frequent words.

The most frequent words of all documents are encoded once and compiled into a
:mod:`~quantpanel.llm.lexicon`, which every worker maps into memory. Workers look
their words up there and merge only the unseen ones. The ids equal those of the
``tokenizers`` library for the same vocabulary.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantpanel.llm.lexicon import Lexicon, compile_lexicon
from quantpanel.llm.word_ids import byte_of_symbol
from quantpanel.sources.sinks import fresh_dir, materialize

# The split pattern that belongs to the vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space other than single spaces and line breaks: there, a text can't simply be cut at its spaces.
OTHER_SPACE = regex.compile("[\0\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
UNEVEN = ("  ", " \n", "\n ")
UNIT = regex.compile(r" ?\S+|\s+(?!\S)|\s+")


class Vocabulary:
    """Ids and byte strings of a byte-level vocabulary file, with exact merging."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        symbols = byte_of_symbol()
        ranks = {
            bytes(symbols[c] for c in token): number
            for token, number in parts["model"]["vocab"].items() if token not in self.special
        }
        self.merger = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = {number: spelled for spelled, number in ranks.items()}
        self.bytes_of |= {number: token.encode() for token, number in self.special.items()}
        self.lengths = np.zeros(max(self.bytes_of) + 1, dtype=np.int64)
        self.lengths[list(self.bytes_of)] = [len(b) for b in self.bytes_of.values()]
        self.spelled = [self.bytes_of.get(i, b"") for i in range(len(self.lengths))]
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def merge(self, unit: str) -> list[int]:
        """The ids of a piece of text without special tokens."""
        return self.merger.encode_ordinary(unit)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Encoder:
    """Encodes batches of texts: words of the lexicon by lookup, the others by merging."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon, remembered: int = 150_000):
        self.vocabulary = vocabulary
        self.lexicon = lexicon
        self.special = {t: np.array([i], dtype="<i4").tobytes() for t, i in vocabulary.special.items()}
        self.remembered = remembered
        self.known = dict(self.special)

    def units(self, text: str) -> list[str]:
        """The text in pieces that no token crosses: words with the space before them."""
        cut = self.vocabulary.cut
        if cut and any(t in text for t in self.special):
            return [u for part in cut.split(text) for u in ([part] if part in self.special else self._plain_units(part))]
        return self._plain_units(text)

    def _plain_units(self, text: str) -> list[str]:
        if OTHER_SPACE.search(text) or any(u in text for u in UNEVEN):
            return UNIT.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        units = [self.units(t) for t in texts]
        known = self.known
        new = [u for u in set().union(*units) if u not in known]
        places = self.lexicon.find([u.encode() for u in new])
        seen = np.flatnonzero(places >= 0)
        known.update(zip([new[i] for i in seen.tolist()], self.lexicon.ids_at(places[seen])))
        self._merge([new[i] for i in np.flatnonzero(places < 0).tolist()])
        encoded = [np.frombuffer(b"".join(map(known.__getitem__, u)), dtype="<i4") for u in units]
        if len(known) > self.remembered:
            self.known = dict(self.special)
        return encoded

    def _merge(self, unseen: list[str]) -> None:
        """Merge unseen units; words after a single space stay apart in a row, so they go in one call."""
        words = [u for u in unseen if u[:1] == " " and not u[1:2].isspace() and not u[-1].isspace()]
        if words:
            ids = np.array(self.vocabulary.merge("".join(words)), dtype="<i4")
            ends = np.cumsum(self.vocabulary.lengths[ids])
            cuts = np.searchsorted(ends, np.cumsum([len(w.encode()) for w in words])) + 1
            raw = ids.tobytes()
            self.known.update(
                (w, raw[4 * a : 4 * b]) for w, a, b in zip(words, [0, *cuts.tolist()], cuts.tolist())
            )
        for unit in unseen:
            if unit not in self.known:
                self.known[unit] = np.array(self.vocabulary.merge(unit), dtype="<i4").tobytes()


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=2)
def _encoder(tokenizer: str, lexicon: str) -> Encoder:
    return Encoder(_vocabulary(tokenizer), Lexicon(SparkFiles.get(lexicon)))


def frequent_words(docs: DataFrame, count: int, text: str = "text") -> list[str]:
    """The ``count`` most frequent words that occur more than once, counted over all documents."""
    counts = materialize(
        docs.select(F.explode(F.split(text, "[ \n]")).alias("word"))
        .groupBy("word").agg(F.count("*").alias("times")).where("times > 1 and word <> ''"),
        "word-counts",
    )
    # Leave out words far from the top first: a sorted limit gathers that many from every partition.
    above = max(0.0, 1 - count / max(counts.count(), 1))
    least = counts.agg(F.percentile_approx("times", above, 1_000_000).alias("least")).first()["least"]
    top = counts.where(F.col("times") >= F.lit(least)).orderBy(F.desc("times"), "word").limit(count)
    return [row["word"] for row in top.select("word").collect()]


def share_lexicon(docs: DataFrame, tokenizer: str, count: int = 50_000, text: str = "text") -> str:
    """Compile the lexicon of the documents' frequent words and hand it to all workers; returns its name.

    The file goes to the session's shared folder, from where Spark copies it to
    every executor, also to one that joins later.
    """
    vocabulary = _vocabulary(tokenizer)
    words = {
        f" {w}".encode(): vocabulary.merge(f" {w}") for w in frequent_words(docs, count, text)
        if not any(t in w for t in vocabulary.special)
    }
    spark = docs.sparkSession
    path = fresh_dir(spark, "lexicon")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop)
    try:
        out.write(bytearray(compile_lexicon(words)))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(
    docs: DataFrame, tokenizer: str, lexicon_words: int = 50_000, decode: bool = False, step: int = 256
) -> DataFrame:
    """``doc_id, ids`` of every document, and with ``decode`` also ``decoded``, the text that the ids give back.

    ``tokenizer`` is the path of a byte-level vocabulary that every machine has. A
    null or empty text has no ids. A special token's name in a text is that token.
    Repeated rows and null ids are kept. Other columns are left out. Texts are
    encoded ``step`` at a time, which bounds a worker's memory.
    """
    lexicon = share_lexicon(docs, tokenizer, lexicon_words)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer, lexicon)
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at : at + step]
                ids = encoder.encode(part["text"].tolist())
                out = pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").to_numpy(), "ids": ids})
                yield out.assign(decoded=[encoder.vocabulary.decode(i) for i in ids]) if decode else out

    schema = "doc_id long, ids array<int>" + ", decoded string" * decode
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(encode, schema)


def decode_ids(ids: str, tokenizer: str) -> Column:
    """The text of a column of ids; special tokens are spelled out."""

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(_vocabulary(tokenizer).decode)

    return decode(F.col(ids))


__all__ = ["Encoder", "Vocabulary", "decode_ids", "encode_documents", "frequent_words", "share_lexicon"]
