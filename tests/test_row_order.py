"""Row order of aggregates and reports that promise one, as lists."""

from __future__ import annotations

from pacebook.operators import aggregates, reports

# Made-up cells: (year, new_standard, age_group, gender, race, total_runners, qualified_runners).
CELLS = [
    (2024, True, "30-34", "M", "Valley", 40, 4), (2023, False, "30-34", "M", "Valley", 60, 30),
    (2024, False, "30-34", "M", "Valley", 10, 2), (2023, False, "20-24", "F", "Harbor", 70, 7),
    (2023, False, "30-34", "F", "Valley", 20, 10), (2023, False, "20-24", "F", "Alpine", 70, 7),
    (2023, False, "20-24", "M", "Canyon", 300, 3),
]
SCHEMA = ("year int, new_standard boolean, age_group string, gender string, race string, "
          "total_runners bigint, qualified_runners bigint")


def test_cells_are_sorted_by_year_race_band_gender_and_era(spark):
    finishes = [(*keys, n < passed) for *keys, total, passed in CELLS for n in range(total)]
    judged = spark.createDataFrame(finishes, SCHEMA.split(", total")[0] + ", qualified boolean")
    got = [tuple(r) for r in aggregates.qualifier_cells(judged.repartition(5)).collect()]
    assert got == sorted(CELLS, key=lambda c: (c[0], c[4], c[2], c[3], c[1]))


def test_races_are_sorted_by_size_and_by_rate(spark):
    by_race = aggregates.qualifiers_by_race(spark.createDataFrame(CELLS, SCHEMA).repartition(5))
    assert [r.race for r in by_race.collect()] == ["Canyon", "Valley", "Alpine", "Harbor"]
    rates = reports.report_large_races(by_race, min_runners=50).collect()
    assert [(r.race, r.qualification_rate) for r in rates] == [
        ("Canyon", 0.01), ("Alpine", 0.1), ("Harbor", 0.1), ("Valley", 46 / 130)]
