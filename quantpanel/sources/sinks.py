"""Writers: whole tables, year outputs and in-place partition replacement.

Jobs that must survive lost executors write their results to shared storage
and read them back, which also cuts the lineage. Scratch space comes from the
session's ``spark.checkpoint.dir``; only a local session without one gets a
fresh temporary folder.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_SCRATCH: dict[int, str] = {}
_OPEN_BLOCKS: list[list[str]] = []


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one. A local session
    without it gets one temporary folder for its lifetime; a non-local session
    without it is an error, since a machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    key = id(spark.sparkContext)
    if key not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="quantpanel-")
        spark.sparkContext.setCheckpointDir(_LOCAL_SCRATCH[key])
    return spark.sparkContext.getCheckpointDir() or _LOCAL_SCRATCH[key]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work dir for one output of one run."""
    return os.path.join(work_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str, scratch: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage, so a lost executor recomputes from the stored table, not
    from the raw inputs. When ``scratch`` is given the folder is recorded there,
    so the caller can remove it with :func:`remove_scratch` once done. Otherwise it
    stays until the surrounding :func:`temporary_tables` block ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    if scratch is None and _OPEN_BLOCKS:
        scratch = _OPEN_BLOCKS[-1]
    if scratch is not None:
        scratch.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_scratch(spark: SparkSession, scratch: list[str]) -> None:
    """Delete the folders this run created with :func:`materialize`, and only those."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while scratch:
        hpath = jvm.org.apache.hadoop.fs.Path(scratch.pop())
        hpath.getFileSystem(conf).delete(hpath, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables of the jobs run within the block when it ends, also after an error.

    The jobs' results read those tables, so store or collect them inside the block.
    """
    made: list[str] = []
    _OPEN_BLOCKS.append(made)
    try:
        yield
    finally:
        _OPEN_BLOCKS.remove(made)
        remove_scratch(spark, made)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a whole table, replacing any earlier one."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table under ``folder`` by its name, several at a time, and read them all back."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda name: write_table(tables[name], os.path.join(folder, name)), tables))
    return {name: spark.read.schema(table.schema).parquet(os.path.join(folder, name)) for name, table in tables.items()}


def _swap_in(spark: SparkSession, staged: str, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions that the table ``staged`` holds."""
    (
        spark.read.parquet(staged).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    )


def _note_swap(spark: SparkSession, path: str, staged: str | None) -> None:
    """Note the staged table that is being swapped into ``path``, or that none is."""
    spark.createDataFrame([(staged,)], "staged string").coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "_swap"))


def finish_swap(spark: SparkSession, path: str, partition_by: Sequence[str]) -> bool:
    """Complete a partition swap that was stopped half-way; whether there was one.

    Call this before reading a table that :func:`replace_partitions` maintains.
    """
    if not path_exists(spark, os.path.join(path, "_swap", "_SUCCESS")):
        return False
    staged = spark.read.schema("staged string").parquet(os.path.join(path, "_swap")).first()["staged"]
    if staged is None:
        return False
    _swap_in(spark, staged, path, partition_by)
    _note_swap(spark, path, None)
    return True


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], reads_target: bool = True
) -> None:
    """Replace only the partitions present in ``df``; others stay as they are.

    When ``df`` may read from ``path`` itself it is first stored in a fresh
    staging folder, so the overwrite never reads the files it replaces. The swap
    is noted beside the table until it is done: after a stop, :func:`finish_swap`
    completes it from the staged copy.
    """
    if not reads_target:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
        return
    spark = df.sparkSession
    scratch: list[str] = []
    materialize(df, "staging", scratch)
    _note_swap(spark, path, scratch[0])
    _swap_in(spark, scratch[0], path, partition_by)
    _note_swap(spark, path, None)
    remove_scratch(spark, scratch)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Store a few values as one line of JSON, without a Spark job; replaces an earlier note."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    try:
        out.write(bytearray(json.dumps(note).encode()))
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> dict | None:
    """A note of :func:`write_note`; None if there is none or its writing was stopped half-way."""
    if not path_exists(spark, path):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stored = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return json.loads(bytes(stored.readAllBytes()))
    except ValueError:
        return None
    finally:
        stored.close()


def list_partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of ``column=...`` directories directly under ``path``."""
    if not path_exists(spark, path):
        return set()
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    out = set()
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.add(name[len(prefix):])
    return out


__all__ = [
    "finish_swap",
    "fresh_dir",
    "list_partition_values",
    "materialize",
    "path_exists",
    "read_note",
    "remove_scratch",
    "replace_partitions",
    "store_tables",
    "temporary_tables",
    "work_dir",
    "write_note",
    "write_table",
]
