"""Reads of the corpus tables and cuts of lineage that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacebook.sources.tables import source_path, work_root


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus folder: ``<folder>/<name>.parquet``."""
    return spark.read.parquet(source_path(folder, name))


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def small_or_shuffled(df: DataFrame, most: int = 2_000_000, items: Column | None = None) -> DataFrame:
    """Let a join broadcast ``df`` if it has at most ``most`` rows, and shuffle it else.

    Where rows hold lists, ``items`` says how many values a row counts for.
    """
    n = df.limit(most + 1).count() if items is None else df.agg(F.sum(items)).first()[0] or 0
    return F.broadcast(df) if n <= most else df
