"""Streams over landed files: a restart resumes without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pacebook import jobs
from pacebook.operators import cleaning, staging
from pacebook.schemas import RAW_RESULTS, RAW_SCHEMAS
from pacebook.sources.tables import read_raw_tables
from pacebook.streaming import results as rs
from tests.helpers import normalised


def _land(spark, small_dir: str, landing: str, parts: list[int]) -> None:
    """Copy runner_results into ``landing`` as files of rows with ingested_at ranks in parts."""
    raw = spark.read.schema(RAW_RESULTS).parquet(os.path.join(small_dir, "runner_results.parquet"))
    bucket = F.ntile(4).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingested_at", "result_id"))
    ranked = raw.withColumn("_b", bucket)
    for p in parts:
        ranked.where(F.col("_b") == p).drop("_b").coalesce(1).write.parquet(f"{landing}/part={p}")


def test_ingest_resumes_exactly_once(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out, ck = f"{base}/landing", f"{base}/staged", f"{base}/ck"
    _land(spark, small_dir, landing, [1, 2])
    rs.start_ingest(rs.landed_results(spark, landing, max_files_per_batch=1), out, ck).awaitTermination()
    first = spark.read.parquet(out).count()
    _land(spark, small_dir, landing, [3, 4])
    rs.start_ingest(rs.landed_results(spark, landing, max_files_per_batch=1), out, ck).awaitTermination()
    rs.start_ingest(rs.landed_results(spark, landing), out, ck).awaitTermination()
    staged = spark.read.parquet(out).select(*rs.LANDED_COLUMNS)
    raw = spark.read.schema(RAW_RESULTS).parquet(os.path.join(small_dir, "runner_results.parquet"))
    assert 0 < first < staged.count()
    assert normalised(staged.collect()) == normalised(rs.stage_stream(raw).collect())


def test_judged_stream_matches_batch_and_dedups_across_batches(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-")
    landing = f"{base}/landing"
    _land(spark, small_dir, landing, [1, 2, 3, 4])
    raw = read_raw_tables(spark, small_dir)
    races = cleaning.clean_races(staging.stage_races(raw.races))
    standards = cleaning.clean_standards(staging.stage_standards(raw.standards))
    staged = staging.stage_results(raw.results)
    parsed = cleaning.parse_result_numbers(cleaning.require_age_group(cleaning.distinct_rows(staged)))
    f = cleaning.finish_fences(parsed).first()
    judged = rs.judged_stream(rs.landed_results(spark, landing, max_files_per_batch=1), races, standards,
                              f["lower_fence"], f["upper_fence"])
    rs.start_judging(judged, f"{base}/q", f"{base}/ck").awaitTermination()
    judged2 = rs.judged_stream(rs.landed_results(spark, landing, max_files_per_batch=1), races, standards,
                               f["lower_fence"], f["upper_fence"])
    rs.start_running_counts(judged2, f"{base}/by_year", f"{base}/ck2").awaitTermination()
    from pacebook.plans.curated import curate
    from pacebook.operators import aggregates
    batch = curate(raw).qualified_results
    assert normalised(spark.read.parquet(f"{base}/q").collect()) == normalised(batch.collect())
    by_year = aggregates.qualifiers_by_year(aggregates.qualifier_cells(batch))
    assert normalised(spark.read.parquet(f"{base}/by_year").collect()) == normalised(by_year.collect())


def test_rows_later_than_the_watermark_are_reported(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-")
    # The newest quarter lands first, so the oldest comes long after its days were closed.
    for parts in ([4], [1]):
        _land(spark, small_dir, f"{base}/landing", parts)
        query = rs.start_arrival_counts(rs.landed_results(spark, f"{base}/landing"), f"{base}/days", f"{base}/ck")
        if parts == [4]:
            rs.await_complete_counts(query)
        else:
            with pytest.raises(rs.LateRows):
                rs.await_complete_counts(query)


@pytest.fixture(scope="module")
def in_parts(spark, small_dir):
    """The small tables with the results as a folder of files."""
    base = tempfile.mkdtemp(prefix="tables-")
    for name in RAW_SCHEMAS:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.repartition(3 if name == "runner_results" else 1).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job", [
    jobs.stream_arrivals_by_day, jobs.stream_ingest_results, jobs.stream_qualifiers_by_year, jobs.stream_late_result_alerts,
])
def test_streams_read_tables_of_one_or_many_files(spark, small_dir, in_parts, job):
    whole, parts = (normalised(job(spark, folder).collect()) for folder in (small_dir, in_parts))
    assert whole and whole == parts
