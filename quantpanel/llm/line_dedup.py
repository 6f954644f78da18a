"""Removal of lines that earlier documents already hold, batch after batch.

The hashes of all lines seen so far lie in levelled runs: tables sorted and
bucketed by the hash. A new batch of documents is merged against each run without
moving the run, and what it holds anew becomes a run of level 0. When a level has
``fan_in`` runs they are merged into one of the next level, so a line's hash is
rewritten once per level and a batch meets few runs.

Only hashes and ids are shuffled by line. Texts move once, to meet the hashes of
the lines they lose.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.tables import packed
from quantpanel.sources.sinks import fresh_dir, materialize, remove_scratch

SPACE_CHARACTERS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASHES = ["hash", "check"]


def line_key(line: Column) -> Column:
    """A line without outer white space and with A-Z in lower case; other letters keep their case."""
    bare = F.btrim(line, F.lit(SPACE_CHARACTERS))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def _order(key: str) -> Column:
    """Ids as numbers in processing order; documents without an id come last, as one document."""
    return F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1))


class LineRuns:
    """The hashes of all lines seen so far, in levelled sorted runs."""

    def __init__(self, spark: SparkSession, min_chars: int = 10, fan_in: int = 3):
        self.spark = spark
        self.min_chars = min_chars
        self.fan_in = fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.paths: dict[str, str] = {}

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Take in a batch; returns ``document, lines``: the hashes of the lines that each document loses.

        A document loses a line that an earlier batch holds, or a document of this
        batch with a smaller id.
        """
        lines = docs.select(
            _order(key).alias("document"), F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("line")
        )
        hashed = materialize(
            lines.select("document", line_key(F.col("line")).alias("line"))
            .where(F.length("line") >= self.min_chars)
            .select("document", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("check")),
            "line-hashes",
        )
        held = hashed.groupBy(*HASHES).agg(F.min("document").alias("first"))
        fresh = held
        for run in self._runs():
            fresh = fresh.join(self.spark.table(run), HASHES, "left_anti")
        new_run = self._write(fresh)
        # A line outside the new run was seen in an earlier batch. The run is read without
        # its buckets here, so that Spark can split the rows of a very common line.
        known = self.spark.read.schema(fresh.schema).parquet(self.paths[new_run])
        lost = (
            hashed.join(known, HASHES, "left").where("first is null or document > first")
            .groupBy("document").agg(F.collect_set("hash").alias("lines"))
        )
        lost = materialize(lost, "lost-lines")
        self.levels[0].append(new_run)
        self._compact()
        return lost

    def drop(self) -> None:
        """Remove all runs; what :meth:`add` returned stays."""
        for name in self.paths:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        remove_scratch(self.spark, list(self.paths.values()))
        self.levels, self.paths = [[]], {}

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _compact(self) -> None:
        """Merge the runs of each full level into one run of the next."""
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fan_in:
                merged = self.spark.table(level[0])
                for run in level[1:]:
                    merged = merged.unionByName(self.spark.table(run))
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._write(merged))
                self.levels[depth] = []

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex[:12]}"
        self.paths[name] = fresh_dir(self.spark, name)
        (
            run.repartition(self.buckets, *HASHES)
            .write.bucketBy(self.buckets, *HASHES).sortBy(*HASHES)
            .option("path", self.paths[name]).format("parquet").saveAsTable(name)
        )
        return name


def without_lines(docs: DataFrame, lost: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (the document's columns), ``n_lines``, ``n_dropped`` and ``kept``, the text without its lost lines."""
    lines = F.split(F.coalesce(F.col(f"row.{text}"), F.lit("")), "\n")
    kept = F.when(F.col("lines").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.coalesce(F.array_contains("lines", F.xxhash64(line_key(x))), F.lit(False)))
    )
    return (
        packed(docs, _order=_order(key))
        .join(lost, F.col("_order") == F.col("document"), "left")
        .select("row", lines.alias("_all"), kept.alias("_kept"))
        .select(
            "row", F.size("_all").cast("long").alias("n_lines"),
            (F.size("_all") - F.size("_kept")).cast("long").alias("n_dropped"), F.array_join("_kept", "\n").alias("kept"),
        )
    )


def drop_repeated_lines(
    docs: DataFrame, batches: int = 4, min_chars: int = 10, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document without the lines that a document with a smaller id holds.

    Returns ``row`` (all columns of the document), ``n_lines``, ``n_dropped`` and
    ``kept``. Lines are compared by :func:`line_key`; those shorter than
    ``min_chars`` characters always stay. Documents go through in ``batches`` of
    ascending ids. A null or empty text is one empty line. Rows that share an id
    count as one document, as do all rows without an id, which come last. An empty
    table gives an empty result.
    """
    shares = [i / batches for i in range(1, batches)]
    order = _order(key)
    cuts = docs.agg(F.percentile_approx(order, shares, 1000).alias("cuts")).first()["cuts"] if shares else []
    runs = LineRuns(docs.sparkSession, min_chars)
    lost = None
    bounds = [None, *sorted(set(cuts or [])), None]
    for low, high in zip(bounds, bounds[1:]):
        batch = docs
        if high is not None:
            batch = batch.where(F.col(key) <= high)
        if low is not None:
            above = F.col(key) > low
            batch = batch.where(above if high is not None else above | F.col(key).isNull())
        dropped = runs.add(batch, key, text)
        lost = dropped if lost is None else lost.unionByName(dropped)
    runs.drop()
    return without_lines(docs, lost, key, text)


__all__ = ["LineRuns", "drop_repeated_lines", "line_key", "without_lines"]
