"""Packing of tokenised documents into fixed windows by the sum-of-squares rule.

Every document ends with a separator id. Full windows are cut off its front, and
the rest goes to the open window whose choice keeps the sum of the squared
numbers of open windows per fill level smallest. That keeps many different fill
levels available, so that later rests find a window they close exactly.

Each input partition packs its own documents in one pass: no shuffle, and memory
holds one Arrow batch and the open windows. At its end the open windows are
poured together, so at most one window per partition needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.llm.word_ids import WordIds

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
SEQUENCE_BITS = 33


class OpenWindows:
    """Partly filled windows, counted in a level array and kept per fill level."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.windows: list[list[list]] = [[] for _ in range(size + 1)]

    def add(self, piece: tuple, length: int) -> list | None:
        """Place a piece shorter than a window; the pieces of the window if that fills it."""
        # Moving a window from level h to h + length changes the sum of squares by
        # 2 * (counts[h + length] - counts[h]) + 2; level 0 and full windows don't count.
        counts, size = self.counts, self.size
        change = 2 * (counts[length:] - counts[: size + 1 - length]) + 2
        change[0] = 2 * counts[length] + 1
        change[-1] = 1 - 2 * counts[size - length]
        usable = counts[: size + 1 - length] > 0
        usable[0] = True
        change[~usable] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        window = []
        if level:
            window = self.windows[level].pop()
            counts[level] -= 1
        window.append(piece)
        if level + length == size:
            return window
        self.windows[level + length].append(window)
        counts[level + length] += 1
        return None

    def drain(self) -> Iterator[tuple]:
        """The pieces of all open windows, fullest windows first."""
        for level in reversed(self.windows):
            for window in level:
                yield from window


def pack_stream(docs: Iterator[tuple[int, bytes]], size: int, first_sequence: int) -> Iterator[tuple]:
    """Rows of ``PIECES`` for ``(doc_id, ids as little-endian 32-bit bytes)`` in any order.

    Documents are cut only where a full window ends, and where the last open
    windows are poured together.
    """
    sequence = first_sequence
    open_windows = OpenWindows(size)

    def rows(window: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in window:
            length = len(ids) // 4
            yield doc_id, start, length, zlib.crc32(ids), doc_tokens, sequence, offset
            offset += length

    for doc_id, ids in docs:
        total = len(ids) // 4
        rest = total % size
        for start in range(0, total - rest, size):
            yield from rows([(doc_id, start, ids[4 * start : 4 * (start + size)], total)])
            sequence += 1
        if rest:
            full = open_windows.add((doc_id, total - rest, ids[4 * (total - rest) :], total), rest)
            if full:
                yield from rows(full)
                sequence += 1
    window, room = [], size
    for doc_id, start, ids, total in open_windows.drain():
        while ids:
            part, ids = ids[: 4 * room], ids[4 * room :]
            window.append((doc_id, start, part, total))
            start += len(part) // 4
            room -= len(part) // 4
            if not room:
                yield from rows(window)
                sequence += 1
                window, room = [], size
    if window:
        yield from rows(window)


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 2048, separator: int = 1, rows_per_step: int = 256
) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens; one row per piece.

    ``tokenizer`` is the path of a word-end BPE file that every machine has. A
    null or empty text is its separator alone. A null id stays null. Repeated rows
    are packed once each. Columns other than the id and the text are not read.
    """
    end = np.array([separator], dtype="<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _word_ids(tokenizer)

        def encoded() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for at in range(0, len(batch), rows_per_step):
                    part = batch.iloc[at : at + rows_per_step]
                    ids = [None if pd.isna(i) else int(i) for i in part["doc_id"]]
                    yield from zip(ids, [x + end for x in encoder.encode(part["text"].tolist())])

        names = [c.split()[0] for c in PIECES.split(", ")]
        done: list[tuple] = []
        for row in pack_stream(encoded(), size, TaskContext.get().partitionId() << SEQUENCE_BITS):
            done.append(row)
            if len(done) == 20_000:
                yield _frame(done, names)
                done = []
        yield _frame(done, names)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(pack, PIECES)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({c: "Int64" if c == "doc_id" else "int64" for c in names})


__all__ = ["OpenWindows", "pack_documents", "pack_stream"]
