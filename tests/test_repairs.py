"""Repairs of differently written values, on made-up rows and on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from pacebook.plans import repairs
from pacebook.plans.curated import curate
from pacebook.sources.tables import RawTables, read_raw_tables
from tests.helpers import normalised


def _column(spark, repair, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(repair(F.col("t"))).collect()]


def test_single_values(spark):
    assert _column(spark, repairs.repaired_gender, [" m", "F", "n b", None]) == ["M", "F", "NB", None]
    assert _column(spark, repairs.repaired_band, ["65 - 69", "under20", "80 AND over", "66-69", None]) == [
        "65-69", "Under 20", "80 and Over", "66-69", None]
    assert _column(spark, repairs.repaired_seconds, ["3:05:09", "12:00:00", "3:60:00", "3:05", "11000", None]) == [
        "11109", "43200", "3:60:00", "3:05", "11000", None]
    assert _column(spark, repairs.repaired_date, ["9/1/2024", "02/30/2024", "13/1/2024", "2024-09-01", None]) == [
        "2024-09-01", "02/30/2024", "13/1/2024", "2024-09-01", None]


def test_repairs_bring_back_every_rewritten_value(spark, small_dir, tmp_path):
    raw = read_raw_tables(spark, small_dir)
    right = RawTables(*[t.checkpoint() for t in repairs.repaired_tables(raw, repairs.with_repairs(raw))])
    assert all(r.repaired == 0 for r in repairs.repair_counts(repairs.with_repairs(right)).collect())

    known = [r[0] for r in right.races.select("race").distinct().collect()]
    spaced = F.regexp_replace(F.lower("age_group"), "-", " - ")
    seconds = F.col("finish").try_cast("int")
    clock = F.when(seconds.between(0, 359_999), F.format_string(
        "%d:%02d:%02d", (seconds / 3600).cast("int"), (seconds / 60).cast("int") % 60, seconds % 60))
    rewritten = RawTables(
        right.results.withColumns({
            "gender": F.lower("gender"), "age_group": spaced, "finish": F.coalesce(clock, "finish"),
            "race": F.when(F.col("race").isin(known), F.upper("race")).otherwise(F.col("race"))}).checkpoint(),
        right.races, right.standards.withColumn("age_group", spaced).checkpoint())
    got = repairs.judge_repaired(spark, rewritten, str(tmp_path))
    assert normalised(got.collect()) == normalised(curate(right).qualified_results.collect())
    counts = {(r.table_name, r.column_name): r.repaired for r in spark.read.parquet(f"{tmp_path}/repair_counts").collect()}
    assert counts["results", "finish"] > 0 and counts["races", "race"] == 0
