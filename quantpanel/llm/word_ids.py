"""Token ids of whole texts under a BPE vocabulary with word ends, in bulk.

The result equals that of the ``tokenizers`` library for the same file. White
space never joins two tokens, so a text's ids are those of its space-separated
chunks one after another. Chunks recur, so their ids are remembered; new ones of
plain Latin text are merged together in one call of a rank-based encoder, and
the rest goes to the library itself.
"""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Printable ASCII and Latin letters that Unicode composition leaves alone and whose lower case is one letter.
PLAIN = regex.compile(r"[\x21-\x7e¡-įĲ-ňŊ-ž]+")
PIECE = regex.compile(r"\x01|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}\x01]+")
WORD_END = "</w>"


def byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class WordIds:
    """Encoder of texts into little-endian 32-bit ids, without added special tokens."""

    def __init__(self, path: str, remembered: int = 300_000):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.remembered = remembered
        self.known: dict[str, bytes] = {"": b""}
        self._merger, self._id_of_rank = self._rank_encoder(parts["model"]["vocab"])

    def _rank_encoder(self, vocabulary: dict[str, int]) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The vocabulary as ranks of byte strings, a zero byte marking the end of a word."""
        symbols = byte_of_symbol()
        entries = []
        for token, number in vocabulary.items():
            if token not in self.special:
                word = token.removesuffix(WORD_END)
                spelled = bytes(symbols[c] for c in word) + b"\0" * token.endswith(WORD_END)
                # A word's last byte and its end are one symbol, so they join before all else.
                entries.append((len(spelled) > 1 + spelled.endswith(b"\0"), len(spelled) > 1, number, spelled))
        entries.sort()
        ranks = {spelled: rank for rank, (*_, spelled) in enumerate(entries)}
        numbers = np.array([number for *_, number, _ in entries], dtype="<u4")
        return tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={}), numbers

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        chunks = [t.replace("\n", " ").split(" ") for t in texts]
        new = [c for c in set().union(*chunks) if c not in self.known]
        odd = self._not_plain(new)
        self._learn_plain([c for c in new if c not in odd] if odd else new)
        for chunk in odd:
            ids = self.library.encode(chunk, add_special_tokens=False).ids
            self.known[chunk] = np.array(ids, dtype="<u4").tobytes()
        out = [b"".join(map(self.known.__getitem__, c)) for c in chunks]
        if len(self.known) > self.remembered:  # the first chunks seen hold the frequent ones; later ones are let go
            for chunk in new:
                if chunk:
                    del self.known[chunk]
        return out

    def _not_plain(self, chunks: list[str]) -> set[str]:
        """The chunks that only the library may encode."""
        together = "\x02".join(chunks)
        if not PLAIN.fullmatch("".join(set(together) - {"\x02"}) or "a"):
            return {c for c in chunks if not PLAIN.fullmatch(c) or any(s in c for s in self.special)}
        return {c for c in chunks if any(s in c for s in self.special)} if any(s in together for s in self.special) else set()

    def _learn_plain(self, chunks: list[str]) -> None:
        if not chunks:
            return
        pieces = PIECE.findall("\x01".join(chunks).lower() + "\x01")
        ranks = np.array(self._merger.encode_ordinary("\0".join(pieces) + "\0"))
        ids = self._id_of_rank[ranks]
        # The separator is a word of its own with one id.
        [end] = self._id_of_rank[self._merger.encode_ordinary("\x01\0")]
        cuts = np.flatnonzero(ids == end)
        raw = ids.tobytes()
        starts = np.concatenate([[0], cuts[:-1] + 1])
        self.known.update(zip(chunks, [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), cuts.tolist())]))


__all__ = ["WordIds", "byte_of_symbol"]
