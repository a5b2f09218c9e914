"""Each job against the reference SQL that states its result, run in DuckDB over the same
tables: the same column names and the same rows as a multiset."""

from __future__ import annotations

import os

import pytest

from pacebook import jobs
from pacebook import reference_sql as ref
from tests.helpers import assert_same_rows

CASES = {
    "ingest_results": ref.INGESTED_RESULTS,
    "ingest_races": ref.INGESTED_RACES,
    "ingest_standards": ref.INGESTED_STANDARDS,
    "clean_results": ref.CLEANED_RESULTS,
    "clean_races": ref.CLEANED_RACES,
    "clean_standards": ref.CLEANED_STANDARDS,
    "race_results": ref.RESULTS_WITH_RACES,
    "qualified_results": ref.JUDGED_RESULTS,
    "parse_result_numbers": ref.PARSED_RESULT_NUMBERS,
    "parse_race_dates": ref.PARSED_RACE_DATES,
    "finish_iqr_fences": ref.FINISH_FENCES,
    "finish_outlier_counts": ref.FINISH_OUTLIERS,
    "qualifier_cells": ref.CELLS,
    "qualifiers_by_year": ref.COUNTS_BY_YEAR,
    "qualifiers_by_age_gender": ref.COUNTS_BY_AGE_GENDER,
    "qualifiers_by_race": ref.COUNTS_BY_RACE,
    "rates_by_race_year": ref.RATES_BY_EDITION,
    "era_rates_by_age_gender": ref.RATES_BY_ERA_AGE_GENDER,
    "mean_cell_rates": ref.MEAN_SIZEABLE_CELL_RATES,
    "report_domains": ref.GRID_DOMAINS,
    "report_year": ref.YEAR_REPORT,
    "report_age_gender": ref.AGE_GENDER_REPORT,
    "report_large_races": ref.LARGE_RACE_REPORT,
    "report_rate_grid": ref.RATE_GRID_REPORT,
    "qualifier_rollup": ref.ROLLUP_OF_COUNTS,
    "null_profiles": ref.NULL_COUNTS,
    "cleaning_step_counts": ref.STEP_COUNTS,
    "result_quarantine": ref.QUARANTINED_RESULTS,
    "cast_failure_report": ref.CAST_FAILURES,
    "duplicate_result_ids": ref.DUPLICATED_RESULT_IDS,
    "race_key_conflicts": ref.CALENDAR_KEY_CONFLICTS,
    "unmatched_results_report": ref.UNMATCHED_RESULTS,
    "standards_coverage_gaps": ref.STANDARDS_GAPS,
    "age_group_mismatches": ref.BAND_MISMATCHES,
    "race_finisher_reconciliation": ref.FINISHER_RECONCILIATION,
    "late_arrivals_by_race": ref.LATE_ARRIVALS,
    "race_rate_rank_by_year": ref.RATE_RANKS_BY_YEAR,
    "race_rate_year_over_year": ref.RATE_CHANGES,
    "rates_by_location": ref.RATES_BY_PLACE,
    "distinct_qualified_athletes_by_year": ref.ATHLETES_BY_YEAR,
    "finish_percentiles_by_band": ref.FINISH_QUARTILES_BY_BAND,
    "standards_change_impact": ref.IMPACT_OF_NEW_LIMITS,
    "entry_cutoff_curve": ref.ATHLETES_BY_BUFFER,
    "entry_take_up": ref.TAKE_UP_BY_BUFFER,
    "races_to_first_qualification": ref.CHANCES_BY_RACE_NUMBER,
    "qualification_rate_by_course_month": ref.RATES_BY_MONTH,
    "athlete_improvement": ref.CHANGES_BETWEEN_RACES,
    "athlete_qualification_history": ref.ATHLETE_HISTORY,
    "repeat_qualifiers": ref.REPEAT_QUALIFIER_COUNTS,
    "qualification_margins": ref.MARGINS,
    "margin_percentiles_by_era": ref.MARGIN_PERCENTILES,
    "finish_time_histogram": ref.FINISH_HISTOGRAM,
    "preview_stage": ref.PREVIEW,
    "glm_design": ref.GLM_DESIGN_CELLS,
    "era_odds_ratio": ref.ERA_ODDS_RATIOS,
    "latest_result_versions": ref.NEWEST_RESULT_VERSIONS,
    "build_curated": ref.JUDGED_RESULTS,
    "build_analytics": ref.CELLS,
    "stream_ingest_results": ref.STAGED_LANDINGS,
    "stream_qualified_results": ref.JUDGED_RESULTS,
    "stream_qualifiers_by_year": ref.COUNTS_BY_YEAR,
    "stream_arrivals_by_day": ref.ARRIVALS_PER_DAY,
    "stream_late_result_alerts": ref.LATE_ALERTS,
}


def _dirs(data_root: str) -> list[str]:
    out = [os.path.join(data_root, "sf0.001"), os.path.join(data_root, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name):
    for base in _dirs(data_root):
        df = getattr(jobs, name)(spark, base)
        assert_same_rows(df, base, CASES[name])
