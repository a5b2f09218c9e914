"""Different versions of a result are counted by digests of their rows."""

from __future__ import annotations

import datetime as dt

from pacebook.operators.quality import duplicate_result_ids, latest_result_versions

COLUMNS = ("result_id bigint, athlete_id bigint, year string, race string, name string, gender string, age string, "
           "age_group string, finish string, source_file string, ingested_at timestamp")


def _results(spark):
    # Made-up rows that look alike once their columns are joined; the first comes twice.
    at = dt.datetime(2024, 5, 1)
    pairs = [("ab", "c"), ("ab", "c"), ("a", "bc"), (None, "c"), ("-", "c"), ("", "c")]
    return spark.createDataFrame([(1, 7, "2024", r, n, "F", "30", "30-34", "9000", "a.csv", at) for r, n in pairs], COLUMNS)


def test_versions_differ_in_any_column(spark):
    repeated, latest = duplicate_result_ids(_results(spark)).first(), latest_result_versions(_results(spark)).first()
    assert (repeated.copies, repeated.versions) == (6, 5)
    assert (latest.versions, latest.race, latest.athlete_id) == (5, "ab", 7)
