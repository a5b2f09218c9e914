"""The daily refresh writes every table, and its row counts equal the jobs' own counts."""

from __future__ import annotations

from pacebook import jobs


def test_refresh_counts_match_jobs(spark, medium_dir):
    counts = {r["table_name"]: r["row_count"] for r in jobs.daily_refresh(spark, medium_dir).collect()}
    assert len(counts) == 18
    for name in ("clean_results", "clean_races", "clean_standards", "race_results",
                 "qualified_results", "qualifier_cells", "qualifiers_by_year",
                 "qualifiers_by_age_gender", "qualifiers_by_race", "report_year",
                 "report_age_gender", "report_large_races", "report_rate_grid",
                 "glm_coefficients", "glm_fit_stats"):
        assert counts[name] == getattr(jobs, name)(spark, medium_dir).count(), name
    assert counts["staged_results"] == jobs.ingest_results(spark, medium_dir).count()
    by_year = jobs.qualifiers_by_year(spark, medium_dir).groupBy().sum("total_runners").first()[0]
    assert by_year == counts["qualified_results"]
