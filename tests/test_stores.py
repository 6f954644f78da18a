"""Stored tables after a stop in the middle of a write."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quantpanel.__main__ import main
from quantpanel.sources import sinks


def test_a_stopped_partition_swap_is_finished_later(spark, monkeypatch):
    table = os.path.join(tempfile.mkdtemp(), "table")
    rows = spark.range(30).select("id", (F.col("id") % 3).cast("int").alias("month"))
    sinks.replace_partitions(rows, table, ["month"])
    assert not sinks.finish_swap(spark, table, ["month"])

    def stop_after_removing_a_month(session, staged, path, partition_by):
        shutil.rmtree(os.path.join(path, "month=1"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_swap_in", stop_after_removing_a_month)
        with pytest.raises(KeyboardInterrupt):
            changed = spark.read.parquet(table).where("month = 1").withColumn("id", F.col("id") + 100)
            sinks.replace_partitions(changed, table, ["month"])
    assert sinks.finish_swap(spark, table, ["month"])
    stored = sorted(r["id"] for r in spark.read.parquet(table).collect())
    assert stored == sorted([i for i in range(30) if i % 3 != 1] + [i + 100 for i in range(30) if i % 3 == 1])


def test_intermediate_tables_go_when_their_block_ends(spark):
    before = sinks.materialize(spark.range(3), "kept")
    with pytest.raises(ValueError), sinks.temporary_tables(spark):
        inside = sinks.materialize(spark.range(5), "dropped")
        files = inside.inputFiles()
        assert inside.count() == 5
        raise ValueError
    assert files and not any(sinks.path_exists(spark, os.path.dirname(f)) for f in files)
    assert before.count() == 3


def test_weight_check_fails_the_command_on_a_violation(spark):
    out = os.path.join(tempfile.mkdtemp(), "violations")
    status = main(["check-weights", "--tables", data_dir("sf0.01"), "--out", out])
    assert status == (0 if spark.read.parquet(out).isEmpty() else 1)
