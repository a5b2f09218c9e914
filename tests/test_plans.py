"""Physical plans: dimension joins broadcast, scans are pruned, no Python in the core."""

from __future__ import annotations

import re

import pytest

from pacebook import jobs, schemas
from pacebook.plans.incremental import LATEST, ResultStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_qualified_results_broadcasts_dimensions_and_prunes_columns(spark, small_dir):
    df = jobs.qualified_results(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "name" not in [c.strip() for c in scan.split("ReadSchema: struct<")[-1].split(">")[0].split(",")]


def test_cells_aggregate_partially_before_the_shuffle(spark, small_dir):
    df = jobs.qualifier_cells(spark, small_dir)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in text
    df.collect()
    plan = _plan(df)
    assert "HashAggregate" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.finish_time_histogram(spark, small_dir)
    explained = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schema_lines = [ln for ln in explained.splitlines() if ln.startswith("ReadSchema")]
    assert schema_lines and all("source_file" not in ln and "name:" not in ln for ln in schema_lines)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_quartiles_reuse_the_shuffle_of_cleaning(spark, small_dir, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        for job in (jobs.clean_results, jobs.qualifier_cells):
            df = job(spark, small_dir)
            df.collect()
            plan = _plan(df)
            assert "ReusedExchange [result_id" in plan
            if adaptive == "false":
                assert plan.count("FileScan parquet [result_id") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("job", [jobs.result_quarantine, jobs.cleaning_step_counts, jobs.report_rate_grid])
def test_results_are_grouped_once(spark, small_dir, job):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _plan(job(spark, small_dir)).count("FileScan parquet [result_id") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_judging_landed_results_is_compiled(spark, tmp_path):
    """The JVM interprets methods of over 8000 bytes, which makes every row many times slower."""
    def table(schema, rows=()):
        return spark.createDataFrame(rows, schema)

    races = table(schemas.CLEAN_RACES)
    store = ResultStore(spark, str(tmp_path), races, table(schemas.CLEAN_STANDARDS))
    table(LATEST).write.parquet(f"{tmp_path}/landed")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        judged = store._judge(spark.read.schema(LATEST).parquet(f"{tmp_path}/landed"))
        code = spark.sparkContext._jvm.PythonSQLUtils.explainString(judged._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000
