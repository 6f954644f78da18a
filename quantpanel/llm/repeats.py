"""Stretches of text that repeat one passage over and over.

Words are read one by one. For every power of two there is a catcher that holds the
last completed block of that many words. With each word, the suffix of that length
is compared with the block; a match is a square whose period lies between the length
and twice the length. Catchers see a long run many times, so squares of one period merge into the run
that they lie in, which is then extended word by word to both sides. A run of four
periods or more holds a whole block that comes back twice, so no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantpanel.llm.tables import packed

REPEATS = 4
LEAST_WORDS = 6
RUNS = "array<struct<start: long, length: long, period: long>>"


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are equal."""
    end, at, step = min(len(a), len(b)), 0, 16
    while at < end:
        differing = np.flatnonzero(a[at : min(at + step, end)] != b[at : min(at + step, end)])
        if len(differing):
            return at + int(differing[0])
        at, step = at + step, step * 4
    return end


def caught_squares(suffixes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of blocks of ``size`` words that come back twice, one and two periods later.

    ``suffixes`` has a hash for the ``size`` words from each place on.
    """
    blocks = -(-len(suffixes) // size)
    ahead = np.zeros(blocks * size, dtype=np.uint64)
    ahead[: len(suffixes)] = suffixes
    catchers = ahead[:-size:size]
    met = np.flatnonzero(ahead[size:].reshape(-1, size) == catchers[:, None])
    start = met // size * size
    period = met + size - start
    third = start + 2 * period
    again = third < len(suffixes)
    again[again] = suffixes[third[again]] == suffixes[start[again]]
    return start[again], period[again]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every maximal run, by start and period.

    ``words`` has a number for each word. A run has its smallest period, repeats it
    four times or more and has at least six words.
    """
    runs: list[tuple[int, int, int]] = []
    suffixes = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    # For each place the end of the runs of shorter periods that hold it.
    held_until = np.zeros(len(words), dtype=np.int64)
    size = 1
    while REPEATS * size <= len(words):
        starts, periods = caught_squares(suffixes, size)
        # A square inside a run of a shorter period repeats a multiple of that period.
        new = held_until[starts] < starts + periods + size
        merged: dict[int, int] = {}
        longer = []
        for start, period in zip(starts[new].tolist(), periods[new].tolist()):
            if merged.get(period, 0) >= start + period + size:
                continue
            alike = common_length(words[start + period :], words[start:])
            if alike < size:
                continue  # only the hashes were equal
            end = merged[period] = start + period + alike
            first = start - common_length(words[:start][::-1], words[: start + period][::-1])
            if end - first >= max(LEAST_WORDS, REPEATS * period):
                longer.append((first, end - first, period))
        for first, length, _ in longer:
            np.maximum(held_until[first : first + length], first + length, out=held_until[first : first + length])
        runs += longer
        mixed = (suffixes ^ (suffixes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        suffixes = mixed[:-size] + suffixes[size:]
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: Sequence[bytes], runs: Iterable[tuple[int, int, int]]) -> bytes:
    """The words that are not a run's second or later repeat, joined by spaces."""
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    if not steps.any():
        return b" ".join(words)
    return b" ".join([word for word, dropped in zip(words, np.cumsum(steps).tolist()) if not dropped])


def read_text(text: str | None) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text's words, and the text without repeats; words are parted by ASCII white space."""
    words = (text or "").encode().split()
    numbers: dict[bytes, int] = {}
    coded = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), dtype=np.int64, count=len(words))
    # Without a word that is there four times there is no run.
    runs = find_runs(coded) if len(words) - len(numbers) >= REPEATS - 1 else []
    return runs, without_repeats(words, runs)


def repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` in the struct ``row``, with the ``runs`` of its text and the text ``collapsed``.

    A run is a stretch of words with a smallest period that repeats four times or more
    and has at least six words; neighbouring words would break the period. ``runs``
    holds structs of the first word's number (from 0), the length and the period, both in
    words. ``collapsed`` keeps only the first repeat of each run and joins words by one space.
    A null, empty or blank text has no runs and collapses to an empty one. Repeated
    rows, null ids and other columns are kept.
    """

    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def read(texts: pa.Array) -> pa.Array:
        found, collapsed = [], []
        for value in texts:
            runs, rest = read_text(value.as_py())
            found.append(runs)
            collapsed.append(rest.decode())
        ends = np.concatenate([[0], np.cumsum([len(runs) for runs in found])]).astype(np.int32)
        flat = np.array([run for runs in found for run in runs], dtype=np.int64).reshape(-1, 3)
        structs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), structs), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return packed(docs).withColumn("_read", read(F.col(f"row.`{text}`"))).select("row", "_read.runs", "_read.collapsed")


def run_digest(runs: str = "runs") -> list[Column]:
    """Columns that sum up an array of runs: their number, the longest one and a digest of all.

    The longest run of a row without runs is null. Ties go to the smallest start, then period.
    """
    longest = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))))
    lines = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return [
        F.size(runs).cast("long").alias("n_runs"),
        longest["s"].alias("start"),
        (-longest["l"]).alias("length"),
        longest["p"].alias("period"),
        F.floor(-longest["l"] * 1000 / longest["p"]).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size(runs) > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
    ]


__all__ = ["find_runs", "read_text", "repeated_passages", "run_digest", "without_repeats"]
