"""Sinks keep values and types, replace tables whole and never overwrite their input."""

from __future__ import annotations

import os
import tempfile

import pytest

from pacebook import schemas
from pacebook.plans.curated import CURATED_TABLES, build_curated, curate
from pacebook.plans.files import STAGERS, stage_csv_files
from pacebook.sources.tables import (
    csv_scan, csv_sink, is_committed, read_raw_tables, read_source, read_table, write_table,
)
from tests.helpers import normalised


def test_curated_tables_round_trip_with_declared_types(spark, small_dir):
    root = tempfile.mkdtemp(prefix="curated-")
    raw = read_raw_tables(spark, small_dir)
    run = build_curated(spark, raw, root)
    lazy = curate(raw)
    for name in CURATED_TABLES:
        written = getattr(run.tables, name)
        assert written.schema == CURATED_TABLES[name][0], name
        assert normalised(written.collect()) == normalised(getattr(lazy, name).collect()), name
    assert run.step_counts["valid_gender"] == lazy.clean_results.count()
    # qualified is partitioned by a boolean and still reads back as one
    assert dict(run.tables.qualified_results.dtypes)["qualified"] == "boolean"
    listing = set(os.listdir(f"{root}/qualified_results"))
    assert {"_SUCCESS", "qualified=false", "qualified=true"} <= listing


def test_rewrite_replaces_whole_table(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(10).selectExpr("id", "id % 2 AS k"), path, ("k",))
    write_table(spark.range(3).selectExpr("id", "id % 2 AS k"), path, ("k",))
    assert spark.read.parquet(path).count() == 3
    assert is_committed(spark, path)


def test_refuses_to_overwrite_its_input(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(5), path)
    df = spark.read.parquet(path)
    with pytest.raises(ValueError):
        write_table(df.where("id > 1"), path)


def test_uncommitted_table_is_not_read(spark, tmp_path):
    os.makedirs(tmp_path / "half")
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "half"), schemas.CLEAN_RESULTS)


def test_csv_round_trip_keeps_text(spark, tmp_path):
    df = spark.createDataFrame([("1", ' a "b", \\ \n\u00e9 '), ("2", None)], "x string, y string")
    csv_sink(df, str(tmp_path / "c"))
    back = csv_scan(spark, str(tmp_path / "c"))
    assert back.columns == ["x", "y"]
    assert sorted(r["x"] for r in back.collect()) == ["1", "2"]
    assert {r["y"] for r in back.where("x = '1'").collect()} == {' a "b", \\ \n\u00e9 '}


def test_csv_files_are_bounded(spark, tmp_path):
    csv_sink(spark.range(25).coalesce(1), str(tmp_path / "c"), rows_per_file=10)
    assert sum(name.endswith(".csv") for name in os.listdir(tmp_path / "c")) == 3
    assert sorted(int(r["id"]) for r in csv_scan(spark, str(tmp_path / "c")).collect()) == list(range(25))


def test_rows_of_one_landed_file_are_staged_by_many_tasks(spark, small_dir, tmp_path):
    for name in STAGERS:
        csv_sink(read_source(spark, small_dir, name).coalesce(1), f"{tmp_path}/landed/{name}.csv")
    # So few rows would otherwise be joined into one partition again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        staged = stage_csv_files(spark, f"{tmp_path}/landed", f"{tmp_path}/staged")["runner_results"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(staged.inputFiles()) > 1
    assert staged.count() == read_source(spark, small_dir, "runner_results").count()
