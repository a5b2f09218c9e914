"""The pipeline on a small hand-worked input: every rule of cleaning and judging."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pacebook.operators import aggregates, cleaning, profiling, qualification, staging
from pacebook.plans.curated import curate
from pacebook.schemas import RAW_RACES, RAW_RESULTS, RAW_STANDARDS
from pacebook.sources.tables import RawTables

# Made-up results: (result_id, athlete_id, year, race, country, gender, age, age_group, finish).
RESULTS = [
    (1, 1, "2024", "Valley Marathon", "US", "M", "31", "30-34", "600"),
    (2, 2, "2024", "Valley Marathon", "US", "M", "31", "30-34", "6000"),
    (3, 3, "2024", "Valley Marathon", "US", "M", "31", "30-34", "7179"),
    (4, 4, "2024", "Valley Marathon", "US", "M", "31", "30-34", "7180"),
    (5, 5, "2024", "Valley Marathon", "US", "M", "31", "30-34", "10799"),
    (5, 5, "2024", "Valley Marathon", "US", "M", "31", "30-34", "10799"),
    (6, 6, "2024", "Valley Marathon", "US", "M", "31", "30-34", "10800"),
    (7, 7, "2024", "Unlisted Marathon", None, "F", "32", "30-34", "11000"),
    (8, 8, "2024", "Harbor Marathon", "US", "U", "32", "30-34", "12000"),
    (9, 9, "2024", "Harbor Marathon", "US", None, "32", "30-34", "12100"),
    (10, 10, "2024", "Harbor Marathon", "US", "F", "32", "30-34", "12299"),
    (11, 11, "2024", "Harbor Marathon", "US", "F", "32", "30-34", "12300"),
    (12, 12, "2024", "Valley Marathon", "US", "F", "32", "30-34", "12400"),
    (13, 13, "2024", "Harbor Marathon", "US", "F", "32", "30-34", "12400"),
    (14, 14, "2024", "Tokyo Marathon", "JP", " X ", "33", "30-34", "12500"),
    (15, 15, "2024", "Boston Marathon", "US", "F", "42", "40-44", "13000.9"),
    (16, 16, "2025", "Tokyo Marathon", "JP", "M", "82", "80 and Over", "14000"),
    (17, 17, "2025", "Valley Marathon", "US", "F", "32", "30-34", "15000"),
    (18, 18, "2025", "Tokyo Marathon", "JP", "F", "42", "40-44", "16000"),
    (19, 19, "2024", "Boston Marathon", "US", "M", "31", "30-34", "18799"),
    (20, 20, "2024", "Boston Marathon", "US", "M", "31", "30-34", "18800"),
    (21, 21, "2024", "Boston Marathon", "US", "M", "31", "30-34", "40000"),
    (22, 22, "2024", "Boston Marathon", "US", "M", "31", "30-34", "DNF"),
    (23, 23, "2024", "Boston Marathon", "US", "M", "1", None, "13000"),
]

# Made-up calendar: (race_id, year, race, race_date, finishers, city, state).
RACES = [
    (1, "2024", "Valley Marathon", "2024-08-31", "500", "Valley", "CO"),
    (2, "2024", "Harbor Marathon", "2024-09-01", "800", "Harbor", "ME"),
    (2, "2024", "Harbor Marathon", "2024-09-01", "800", "Harbor", "ME"),
    (3, "2025", "Tokyo Marathon", "2025-03-02", "900", None, None),
    (4, "2024", "Tokyo Marathon", "2024-03-03", "900", "Shinjuku", None),
    (5, "2024", "Boston Marathon", "2024-04-15", "950", "Boston", "MA"),
    (6, "2025", "Valley Marathon", "8/30/2025", "500", "Valley", "CO"),
]

# Made-up limits: (gender, age_group, limit_2013, limit_2020, limit_2026).
STANDARDS = [
    ("M", "30-34", "11100", "10800", "10500"), ("F", "30-34", "12900", "12600", "12300"),
    ("X", "30-34", "12900", "12600", "12300"), ("F", "40-44", "13500", "13200", "12900"),
]


def _raw(spark, results=RESULTS, races=RACES, standards=STANDARDS):
    res = [(r[0], r[1], r[2], r[3], None, r[4], None, None, None, r[5], r[6], r[7], r[8], None,
            None, "results/x.csv", None) for r in results]
    cal = [r + (None,) * 7 for r in races]
    return RawTables(spark.createDataFrame(res, RAW_RESULTS), spark.createDataFrame(cal, RAW_RACES),
                     spark.createDataFrame(standards, RAW_STANDARDS))


@pytest.fixture(scope="module")
def curated(spark):
    return curate(_raw(spark))


def test_fences_and_step_counts(spark, curated):
    distinct = cleaning.distinct_rows(curated.staged_results)
    parsed = cleaning.parse_result_numbers(cleaning.require_age_group(distinct))
    f = cleaning.finish_fences(parsed).first()
    assert (f["q1"], f["q3"], f["lower_fence"], f["upper_fence"]) == (10800, 14000, 6000.0, 18800.0)
    assert distinct.count() == 23 and parsed.count() == 22
    assert curated.clean_results.count() == 14
    o = profiling.outlier_counts(parsed, cleaning.finish_fences(parsed)).first()
    assert (o["below"], o["above"], o["on_fence"], o["null_finish"]) == (1, 1, 2, 1)


def test_judgements(curated):
    rows = {r["result_id"]: r for r in curated.qualified_results.collect()}
    assert sorted(rows) == [4, 5, 6, 7, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19]
    qualified = {i for i, r in rows.items() if r["qualified"]}
    assert qualified == {4, 5, 10, 12, 14, 15}
    assert rows[7]["new_standard"] is None and rows[17]["new_standard"] is None
    assert (rows[14]["city"], rows[14]["state"], rows[14]["gender"]) == ("Tokyo", "OCONUS", "X")
    assert rows[15]["finish"] == 13000
    assert rows[7]["state"] is None


def test_year_counts(spark, curated):
    got = [tuple(r) for r in aggregates.qualifiers_by_year(
        aggregates.qualifier_cells(curated.qualified_results)).collect()]
    assert got == [(2024, None, 1, 0), (2024, False, 7, 5), (2024, True, 3, 1),
                   (2025, None, 1, 0), (2025, True, 2, 0)]


def test_calendar_fan_out_doubles_results(spark):
    races = RACES + [(7, "2024", "Harbor Marathon", "2024-09-01", "800", "Harbour", "ME")]
    cur = curate(_raw(spark, races=races))
    harbor = cur.race_results.where(F.col("race") == "Harbor Marathon").count()
    assert harbor == 2 * cur.clean_results.where(F.col("race") == "Harbor Marathon").count()


def test_rows_differing_only_in_country_both_survive(spark):
    rows = RESULTS + [(12, 12, "2024", "Valley Marathon", "CA", "F", "32", "30-34", "12400")]
    cur = curate(_raw(spark, results=rows))
    assert cur.clean_results.where(F.col("result_id") == 12).count() == 2


def test_constant_finish_drops_everything(spark):
    rows = [(i, i, "2024", "Valley Marathon", "US", "M", "31", "30-34", "12000") for i in range(5)]
    assert curate(_raw(spark, results=rows)).clean_results.count() == 0


def test_empty_input_gives_no_rows(spark):
    cur = curate(_raw(spark, results=[]))
    assert cur.clean_results.count() == 0
    distinct = cleaning.distinct_rows(cur.staged_results)
    parsed = cleaning.parse_result_numbers(cleaning.require_age_group(distinct))
    assert cleaning.finish_fences(parsed).count() == 0
    assert [tuple(r) for r in profiling.outlier_counts(parsed, cleaning.finish_fences(parsed)).collect()] == [(0, 0, 0, 0)]


def test_quarantine_plus_clean_equals_staged(spark, curated):
    q = cleaning.quarantine(curated.staged_results)
    reasons = {r["result_id"]: r["reason"] for r in q.collect() if r["result_id"] != 5}
    assert reasons == {1: "outside_fences", 2: "outside_fences", 3: "below_floor", 8: "invalid_gender",
                       9: "invalid_gender", 20: "outside_fences", 21: "outside_fences",
                       22: "unparsable_finish", 23: "no_age_group"}
    assert q.where(F.col("result_id") == 5).first()["reason"] == "duplicate"
    assert q.count() + curated.clean_results.count() == curated.staged_results.count()


def test_report_age_gender_fills_absent_genders(spark, curated):
    by_ag = aggregates.qualifiers_by_age_gender(aggregates.qualifier_cells(curated.qualified_results))
    from pacebook.operators import reports
    rows = [tuple(r) for r in reports.report_age_gender(by_ag).collect()]
    assert rows == [(4, "30-34", 2, 2, 1), (6, "40-44", 0, 1, 0), (14, "80 and Over", 0, 0, 0)]


def test_staging_keeps_ids_and_repeats(spark):
    staged = staging.stage_results(_raw(spark).results)
    assert staged.count() == len(RESULTS)
    assert staged.columns == ["result_id", "athlete_id", "year", "race", "country", "gender", "age",
                              "age_group", "finish"]
    assert qualification.QUALIFIED_COLUMNS[-2:] == ("new_standard", "qualified")


def test_columns_are_described_by_the_values_that_read_as_numbers(spark):
    rows = [(9, " 42 ", "x"), (10, "12.5", None), (11, "word", None), (None, "9", None)]
    df = spark.createDataFrame(rows, "result_id long, age string, finish string")
    got = {r.column_name: tuple(r)[1:] for r in profiling.describe_columns(df).collect()}
    assert got["result_id"] == (3, 10.0, 1.0, "9", "11")
    assert got["age"][:2] == (4, pytest.approx(63.5 / 3)) and got["age"][3:] == (" 42 ", "word")
    assert got["finish"] == (1, None, None, "x", "x")


def test_sorted_reports_keep_their_order(spark):
    # Made-up cells: one large race with a low rate, and two of equal size.
    cells = spark.createDataFrame(
        [(2024, False, "30-34", "M", race, n, q) for race, n, q in (("B", 50, 5), ("A", 50, 40), ("C", 900, 9))],
        "year int, new_standard boolean, age_group string, gender string, race string, total_runners long, qualified_runners long",
    )
    sizes = [r.total_runners for r in aggregates.qualifiers_by_race(cells).collect()]
    assert sizes == sorted(sizes, reverse=True)


def test_a_row_repeated_very_often_comes_back_as_often(spark):
    columns = ["result_id", "athlete_id", *staging.RESULT_COLUMNS[2:]]
    row = spark.range(25_001).select(*[F.lit("7").alias(c) for c in columns])
    reasons = {r["reason"]: r["count"] for r in cleaning.quarantine(row).groupBy("reason").count().collect()}
    assert reasons == {"duplicate": 25_000, "outside_fences": 1}
