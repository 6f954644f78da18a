"""Numbers of word pieces per text, by an automaton that never builds the pieces.

Greedy longest-match splitting takes the longest vocabulary entry at the front of
a word, again and again. The trie of the vocabulary gets a failure link at every
node: when no entry goes on with the next byte, the link leads to the node for
what is left after the entries matched so far are popped, and their number is
precomputed with it. Each byte is so read once, however the word splits.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.llm.word_ids import byte_of_symbol

NOWHERE = -1


class PieceCounter:
    """Counts the greedy longest-match pieces of words over a vocabulary of byte strings."""

    def __init__(self, vocabulary: Iterable[bytes], remembered: int = 300_000):
        # An edge's key is its node and its byte in one number.
        self.edges: dict[int, int] = {}
        self.remembered = remembered
        self.known: dict[bytes, int] = {}
        order: list[tuple[int, int, int]] = []
        complete = [False]
        for entry in vocabulary:
            node = 0
            for byte in entry:
                edge = node << 8 | byte
                below = self.edges.get(edge)
                if below is None:
                    below = self.edges[edge] = len(complete)
                    complete.append(False)
                    order.append((node, byte, below))
                node = below
            complete[node] = node != 0
        self.link = [NOWHERE] * len(complete)
        self.popped = [0] * len(complete)
        self._add_links(order, complete)

    def _add_links(self, order: list[tuple[int, int, int]], complete: list[bool]) -> None:
        """Set the failure links, parents before children."""
        depth = [0] * len(complete)
        for parent, _, node in order:
            depth[node] = depth[parent] + 1
        for parent, byte, node in sorted(order, key=lambda edge: depth[edge[2]]):
            if complete[node]:
                self.link[node], self.popped[node] = 0, 1
                continue
            rest, count = self.link[parent], self.popped[parent]
            while rest != NOWHERE and rest << 8 | byte not in self.edges:
                count += self.popped[rest]
                rest = self.link[rest]
            if rest != NOWHERE:
                self.link[node], self.popped[node] = self.edges[rest << 8 | byte], count

    def count(self, word: bytes) -> int:
        """Number of pieces of ``word``; 1 if the vocabulary can't spell it, as for one unknown piece."""
        edges, link, popped = self.edges, self.link, self.popped
        node = pieces = 0
        for byte in word:
            below = edges.get(node << 8 | byte)
            while below is None:
                pieces += popped[node]
                node = link[node]
                if node == NOWHERE:
                    return 1
                below = edges.get(node << 8 | byte)
            node = below
        while node:
            pieces += popped[node]
            node = link[node]
            if node == NOWHERE:
                return 1
        return pieces

    def count_text(self, text: str) -> tuple[int, int]:
        """Words and pieces of a text; every word is spelled with a space before it."""
        words = text.encode("utf-8", "surrogatepass").split()
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        total = 0
        for word in words:
            pieces = known.get(word)
            if pieces is None:
                pieces = known[word] = self.count(b" " + word)
            total += pieces
        return len(words), total


@lru_cache(maxsize=2)
def piece_counter(tokenizer: str) -> PieceCounter:
    """The counter for a byte-level tokenizer file, made once per worker."""
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    symbols = byte_of_symbol()
    return PieceCounter(bytes(symbols[c] for c in token) for token in vocabulary if all(c in symbols for c in token))


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every document.

    Words are parted by ASCII white space. ``tokenizer`` is the path of a
    byte-level vocabulary that every machine has. A null or empty text has no
    words. Repeated rows and null ids are kept. Other columns are left out.
    """

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        counter = piece_counter(tokenizer)
        return pd.DataFrame([counter.count_text(t) for t in texts], columns=["n_words", "n_tokens"], dtype="int64")

    return docs.select(F.col(key), counts(F.coalesce(F.col(text), F.lit(""))).alias("_counts")).select(key, "_counts.*")


__all__ = ["PieceCounter", "count_tokens", "piece_counter"]
