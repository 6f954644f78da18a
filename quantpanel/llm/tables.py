"""Readers for the text tables, and helpers to carry whole rows through a join."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed(df: DataFrame, **extra: Column) -> DataFrame:
    """Every column of ``df`` in one struct ``row``, beside the ``extra`` columns.

    A join can then add columns of any name without a clash; ``row.*`` gives the
    original columns back.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[c.alias(n) for n, c in extra.items()])


__all__ = ["packed", "read_documents", "tokenizer_file"]
