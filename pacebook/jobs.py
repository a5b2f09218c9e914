"""Runnable jobs: one function per query, each taking a SparkSession and the folder that
holds ``runner_results``, ``race_calendar`` and ``qualifying_standards`` as Parquet.

Each job reads the raw tables with their declared schemas and returns a DataFrame; jobs
that must write tables write them under a fresh folder inside the session's shared work
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacebook.operators import (
    aggregates, analysis, approximate, cleaning, courses, hypotheses, modeling, profiling, qualification,
    quality, reports, staging,
)
from pacebook.plans import analytics as analytics_plan
from pacebook.plans import curated as curated_plan
from pacebook.plans import refresh as refresh_plan
from pacebook.plans import repairs as repairs_plan
from pacebook.plans.curated import curate
from pacebook import schemas
from pacebook.rules import DEFAULT_RULES
from pacebook.streaming import results as results_stream
from pacebook.sources.tables import new_run_dir, read_raw_tables, read_source, source_path


def _curated(spark: SparkSession, base_dir: str):
    return curate(read_raw_tables(spark, base_dir), DEFAULT_RULES)


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.qualifier_cells(_curated(spark, base_dir).qualified_results)


# Staging and cleaning -------------------------------------------------------------------

def ingest_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_results(read_source(spark, base_dir, "runner_results"))


def ingest_races(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_races(read_source(spark, base_dir, "race_calendar"))


def ingest_standards(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_standards(read_source(spark, base_dir, "qualifying_standards"))


def clean_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_results(ingest_results(spark, base_dir))


def course_pace_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return courses.course_pace_factors(clean_results(spark, base_dir).select("athlete_id", "race", "finish"))


def clean_races(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_races(ingest_races(spark, base_dir))


def clean_standards(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_standards(ingest_standards(spark, base_dir))


def race_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return _curated(spark, base_dir).race_results


def qualified_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return _curated(spark, base_dir).qualified_results


def parse_result_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_source(spark, base_dir, "runner_results")
    return cleaning.parse_result_numbers(raw.select("result_id", "year", "age", "finish"))


def parse_race_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    from pacebook.functions.text import lenient_date, trim_blank
    raw = read_source(spark, base_dir, "race_calendar")
    return raw.select("race_id", "race", "year", trim_blank("race_date").alias("race_date_text"),
                      lenient_date("race_date").alias("race_date"))


# Aggregates and reports -------------------------------------------------------------------

def qualifier_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cells(spark, base_dir)


def qualifiers_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.qualifiers_by_year(_cells(spark, base_dir))


def qualifiers_by_age_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.qualifiers_by_age_gender(_cells(spark, base_dir))


def qualifiers_by_race(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.qualifiers_by_race(_cells(spark, base_dir))


def qualifier_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.qualifier_rollup(_cells(spark, base_dir))


def rates_by_race_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.rates_by_race_year(_cells(spark, base_dir))


def era_rates_by_age_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.era_rates_by_age_gender(_cells(spark, base_dir))


def mean_cell_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mean_cell_rates(_cells(spark, base_dir))


def report_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_domains(_cells(spark, base_dir))


def report_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_year(aggregates.qualifiers_by_year(_cells(spark, base_dir)))


def report_age_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_age_gender(aggregates.qualifiers_by_age_gender(_cells(spark, base_dir)))


def report_large_races(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_large_races(aggregates.qualifiers_by_race(_cells(spark, base_dir)))


def report_rate_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_rate_grid(_cells(spark, base_dir))


# Audits -----------------------------------------------------------------------------------

def _distinct_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    distinct = cleaning.distinct_rows(ingest_results(spark, base_dir))
    return cleaning.parse_result_numbers(cleaning.require_age_group(distinct))


def finish_iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.finish_fences(_distinct_parsed(spark, base_dir))


def approx_finish_iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.approx_finish_fences(_distinct_parsed(spark, base_dir))


def finish_outlier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = _distinct_parsed(spark, base_dir)
    return profiling.outlier_counts(parsed, cleaning.finish_fences(parsed))


def null_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    distinct_races = cleaning.distinct_rows(ingest_races(spark, base_dir))
    return (profiling.null_profile(cleaning.distinct_rows(ingest_results(spark, base_dir)),
                                   "results", "after_distinct")
            .unionByName(profiling.null_profile(distinct_races, "races", "before_repair"))
            .unionByName(profiling.null_profile(cleaning.repair_races(distinct_races),
                                                "races", "after_repair"))
            .unionByName(profiling.null_profile(
                cleaning.distinct_rows(ingest_standards(spark, base_dir)),
                "standards", "after_distinct")))


def missing_age_group_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    distinct = cleaning.distinct_rows(ingest_results(spark, base_dir))
    from pyspark.sql import functions as F
    return profiling.describe_columns(distinct.where(F.col("age_group").isNull()))


def cleaning_step_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    judged = cleaning.judged_rows(ingest_results(spark, base_dir))
    joined = qualification.attach_races(cleaning.accepted_rows(judged), clean_races(spark, base_dir))
    finishes = qualification.judge(joined, clean_standards(spark, base_dir))
    qualified = finishes.agg(F.count_if("qualified").alias("qualified"))
    return profiling.step_counts({
        "results": cleaning.step_totals(judged).withColumn("qualified", qualified.scalar()),
        "races": profiling.repeat_totals(ingest_races(spark, base_dir)),
        "standards": profiling.repeat_totals(ingest_standards(spark, base_dir)),
    })


def preview_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.preview(qualified_results(spark, base_dir), 20)


def result_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.quarantine(ingest_results(spark, base_dir))


def cast_failure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, base_dir)
    return profiling.cast_failures(raw.results, raw.races, raw.standards)


# Data quality -----------------------------------------------------------------------------

def duplicate_result_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_result_ids(read_source(spark, base_dir, "runner_results"))


def race_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _curated(spark, base_dir)
    return quality.race_key_conflicts(cur.clean_races, cur.clean_results)


def unmatched_results_report(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _curated(spark, base_dir)
    return quality.unmatched_results(cur.clean_results, cur.clean_races, cur.clean_standards)


def standards_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _curated(spark, base_dir)
    return quality.standards_coverage_gaps(cur.clean_results, cur.clean_standards)


def age_group_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.age_group_mismatches(clean_results(spark, base_dir))


def race_finisher_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _curated(spark, base_dir)
    return quality.race_finisher_reconciliation(cur.clean_races, cur.clean_results)


def late_arrivals_by_race(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_arrivals_by_race(read_source(spark, base_dir, "runner_results"),
                                         clean_races(spark, base_dir))


def latest_result_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.latest_result_versions(read_source(spark, base_dir, "runner_results"))


# Analyses ---------------------------------------------------------------------------------

def race_rate_rank_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.race_rate_rank_by_year(aggregates.rates_by_race_year(_cells(spark, base_dir)))


def race_rate_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.race_rate_year_over_year(aggregates.rates_by_race_year(_cells(spark, base_dir)))


def rates_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.rates_by_location(qualified_results(spark, base_dir))


def distinct_qualified_athletes_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.distinct_qualified_athletes_by_year(qualified_results(spark, base_dir))


def finish_percentiles_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.finish_percentiles_by_band(clean_results(spark, base_dir), clean_standards(spark, base_dir))


def standards_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.standards_change_impact(clean_results(spark, base_dir), clean_standards(spark, base_dir))


def entry_cutoff_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _curated(spark, base_dir)
    return analysis.entry_cutoff_curve(cur.race_results, cur.clean_standards)


def entry_take_up(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _curated(spark, base_dir)
    return analysis.entry_take_up(cur.race_results, cur.clean_standards, cur.clean_results)


def races_to_first_qualification(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.races_to_first_qualification(qualified_results(spark, base_dir))


def qualification_rate_by_course_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.qualification_rate_by_course_month(qualified_results(spark, base_dir))


def athlete_improvement(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.athlete_improvement(qualified_results(spark, base_dir))


def athlete_qualification_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.athlete_qualification_history(qualified_results(spark, base_dir))


def repeat_qualifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.repeat_qualifiers(qualified_results(spark, base_dir))


def qualification_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _curated(spark, base_dir)
    return qualification.qualification_margins(cur.race_results, cur.clean_standards)


def margin_percentiles_by_era(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.margin_percentiles_by_era(qualification_margins(spark, base_dir))


def finish_time_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.finish_time_histogram(clean_results(spark, base_dir))


# Sketches ---------------------------------------------------------------------------------

def approx_clean_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_results(ingest_results(spark, base_dir), approximate=True)


def approx_margin_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_margin_percentiles(qualification_margins(spark, base_dir))


def approx_median_finish_by_race(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_median_finish_by_race(clean_results(spark, base_dir))


def approx_distinct_athletes_by_race_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_distinct_athletes(clean_results(spark, base_dir))


# Qualification model ----------------------------------------------------------------------

def glm_design(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.glm_design(_cells(spark, base_dir))


def _model(spark: SparkSession, base_dir: str, with_race: bool = False):
    return modeling.fit_qualification_model(_cells(spark, base_dir), with_race)


def glm_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.glm_coefficients(spark, _model(spark, base_dir))


def glm_fit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.glm_fit_stats(spark, _model(spark, base_dir))


def glm_with_race_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.glm_coefficients(spark, _model(spark, base_dir, with_race=True))


def hypothesis_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether race location, year and age group each matter for qualifying."""
    return hypotheses.hypothesis_tests(spark, qualified_results(spark, base_dir))


def glm_likelihood_ratio_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.glm_likelihood_ratio_tests(spark, _model(spark, base_dir))


def glm_predicted_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.glm_predicted_rates(_model(spark, base_dir))


def glm_pearson_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.glm_pearson_residuals(_model(spark, base_dir))


def era_odds_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.era_odds_ratio(glm_design(spark, base_dir))


def glm_per_race(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.glm_per_race(glm_design(spark, base_dir))


# Pipelines that write tables ------------------------------------------------------------

def build_curated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every curated table under a fresh run folder; return the qualified results."""
    run = curated_plan.build_curated(spark, read_raw_tables(spark, base_dir),
                                     new_run_dir(spark, "build_curated"))
    return run.tables.qualified_results


def repaired_qualified_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judged results after values written differently are repaired."""
    return repairs_plan.judge_repaired(spark, read_raw_tables(spark, base_dir), new_run_dir(spark, "repairs"))


def build_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write aggregates, reports and model tables from the judged results; return the cells."""
    tables = analytics_plan.build_analytics(spark, qualified_results(spark, base_dir),
                                            new_run_dir(spark, "build_analytics"))
    return tables["qualifier_cells"]


def daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curation then analytics; one row per written table with its row count."""
    return refresh_plan.daily_refresh(spark, read_raw_tables(spark, base_dir),
                                      new_run_dir(spark, "daily_refresh"))


# Streams ----------------------------------------------------------------------------------
# Each job streams runner_results out of the input folder with an available-now trigger,
# into a fresh run folder, and returns the final sink table.

def _streamed_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return results_stream.table_stream(spark, source_path(base_dir, "runner_results"))


def _batch_fences(spark: SparkSession, base_dir: str) -> tuple[float, float]:
    row = cleaning.finish_fences(_distinct_parsed(spark, base_dir)).first()
    if row is None:
        return 0.0, 0.0
    return row["lower_fence"], row["upper_fence"]


def _judged_stream(spark: SparkSession, base_dir: str):
    lower, upper = _batch_fences(spark, base_dir)
    return results_stream.judged_stream(
        _streamed_results(spark, base_dir),
        clean_races(spark, base_dir), clean_standards(spark, base_dir), lower, upper)


def stream_ingest_results(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_ingest_results")
    q = results_stream.start_ingest(_streamed_results(spark, base_dir),
                                    f"{run}/staged", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/staged").select(*results_stream.LANDED_COLUMNS)


def stream_qualified_results(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_qualified_results")
    q = results_stream.start_judging(_judged_stream(spark, base_dir), f"{run}/qualified",
                                     f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(schemas.QUALIFIED_RESULTS).parquet(f"{run}/qualified")


def stream_qualifiers_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_qualifiers_by_year")
    q = results_stream.start_running_counts(_judged_stream(spark, base_dir), f"{run}/by_year",
                                            f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/by_year").orderBy("year", "new_standard")


def stream_arrivals_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days closed by the stream's watermark, plus the still-open days counted in batch."""
    from pyspark.sql import functions as F
    run = new_run_dir(spark, "stream_arrivals_by_day")
    q = results_stream.start_arrival_counts(
        _streamed_results(spark, base_dir), f"{run}/arrivals",
        f"{run}/checkpoint")
    results_stream.await_complete_counts(q)
    closed = spark.read.parquet(f"{run}/arrivals").select("arrival_date", "race", "landed", "result_ids")
    last_closed = closed.agg(F.max("arrival_date")).first()[0]
    open_days = results_stream.open_day_counts(read_source(spark, base_dir, "runner_results"),
                                               last_closed)
    return closed.unionByName(open_days)


def stream_late_result_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_late_result_alerts")
    alerts = results_stream.late_alerts(_streamed_results(spark, base_dir),
                                        clean_races(spark, base_dir))
    q = results_stream.start_late_alerts(alerts, f"{run}/alerts", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/alerts").select("result_id", "race", "year", "race_date",
                                                      "ingested_at", "lag_days")
