"""Scans and sinks: raw tables with declared schemas, CSV, and committed Parquet tables.

Writes replace a table whole with Spark's overwrite mode; reads of a written table require
the ``_SUCCESS`` marker that Spark's committer leaves only after every task committed, so
a run stopped half-way is never read as if it were complete. Shared work folders come from
the session's ``spark.checkpoint.dir``; only a local session without one gets a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacebook.schemas import RAW_SCHEMAS


class RawTables(NamedTuple):
    """The three raw inputs of the analysis."""

    results: DataFrame
    races: DataFrame
    standards: DataFrame


def source_path(base_dir: str, table: str) -> str:
    """Location of one raw table: ``<base_dir>/<table>.parquet``."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema (no inference, no schema merging)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(source_path(base_dir, table))


def read_raw_tables(spark: SparkSession, base_dir: str) -> RawTables:
    """Read runner_results, race_calendar and qualifying_standards from one folder."""
    return RawTables(
        read_source(spark, base_dir, "runner_results"),
        read_source(spark, base_dir, "race_calendar"),
        read_source(spark, base_dir, "qualifying_standards"),
    )


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headed CSV file or folder; every column is a nullable string unless a schema
    is given. Short rows are padded with NULL and extra fields are ignored. Quotes inside a
    value are doubled, and values may hold line breaks, so one file is read by one task."""
    reader = spark.read.options(header=True, mode="PERMISSIVE", multiLine=True, quote='"', escape='"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Replace a headed CSV folder with ``df``; every value is quoted and kept as it is.

    Files hold at most ``rows_per_file`` rows, so that many tasks can share the next read.
    """
    _refuse_self_overwrite(df, path)
    df.write.mode("overwrite").options(
        header=True, quoteAll=True, quote='"', escape='"', maxRecordsPerFile=rows_per_file, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    ).csv(path)


def _normal(path: str) -> str:
    path = path.removeprefix("file:")
    return path.rstrip("/") if "://" in path else os.path.normpath(path)


def _refuse_self_overwrite(df: DataFrame, path: str) -> None:
    """Reject writing a table over a folder that one of its own input files lives in."""
    target = _normal(path) + "/"
    for f in df.inputFiles():
        if (_normal(f) + "/").startswith(target):
            raise ValueError(f"refusing to overwrite {path}: it holds an input of the same job")


def write_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df``, optionally partitioned."""
    _refuse_self_overwrite(df, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return os.path.exists(_normal(path))
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a table folder carries the marker of a fully committed write."""
    return _exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a table this library wrote, with its declared schema.

    Partition columns come back with their declared types (an int year, a boolean flag)
    instead of the types inferred from folder names.
    """
    if not is_committed(spark, path):
        raise FileNotFoundError(f"{path} holds no completely written table")
    # Partition columns come back last; restore the declared column order.
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, stream checkpoints and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without one
    gets a fresh private folder, which is also made the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="pacebook-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/pacebook/{job}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join only after checking that ``df`` holds at most ``max_rows`` rows.

    Larger inputs are returned as they are, so the join falls back to a shuffle join that
    adaptive execution can split when a key is skewed.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
