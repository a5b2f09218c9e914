"""Declared schemas of the raw inputs and of every table the pipeline writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, B, D, T = StringType(), IntegerType(), LongType(), BooleanType(), DateType(), TimestampType()

RAW_RESULTS = _struct(
    ("result_id", L), ("athlete_id", L), ("year", S), ("race", S), ("name", S), ("country", S),
    ("zip", S), ("city", S), ("state", S), ("gender", S), ("age", S), ("age_group", S),
    ("finish", S), ("overall_place", S), ("gender_place", S), ("source_file", S),
    ("ingested_at", T),
)

RAW_RACES = _struct(
    ("race_id", L), ("year", S), ("race", S), ("race_date", S), ("finishers", S), ("city", S),
    ("state", S), ("country", S), ("continent", S), ("race_type", S), ("include_flag", S),
    ("age_band", S), ("net", S), ("adjustment", S),
)

RAW_STANDARDS = _struct(
    ("gender", S), ("age_group", S), ("limit_2013", S), ("limit_2020", S), ("limit_2026", S),
)

STAGED_RESULTS = _struct(
    ("result_id", L), ("athlete_id", L), ("year", S), ("race", S), ("country", S),
    ("gender", S), ("age", S), ("age_group", S), ("finish", S),
)

STAGED_RACES = _struct(
    ("race_id", L), ("year", S), ("race", S), ("race_date", S), ("finishers", S),
    ("city", S), ("state", S),
)

STAGED_STANDARDS = _struct(("gender", S), ("age_group", S), ("limit_2020", S), ("limit_2026", S))

CLEAN_RESULTS = _struct(
    ("result_id", L), ("athlete_id", L), ("year", I), ("race", S), ("gender", S), ("age", I),
    ("age_group", S), ("finish", I),
)

CLEAN_RACES = _struct(
    ("race_id", L), ("year", I), ("race", S), ("race_date", S), ("finishers", S), ("city", S),
    ("state", S),
)

CLEAN_STANDARDS = _struct(("gender", S), ("age_group", S), ("limit_2020", I), ("limit_2026", I))

RACE_RESULTS = _struct(
    ("result_id", L), ("athlete_id", L), ("year", I), ("race", S), ("gender", S), ("age", I),
    ("age_group", S), ("finish", I), ("race_date", S), ("city", S), ("state", S),
)

QUALIFIED_RESULTS = _struct(
    ("result_id", L), ("athlete_id", L), ("year", I), ("race", S), ("gender", S), ("age", I),
    ("age_group", S), ("finish", I), ("race_date", D), ("city", S), ("state", S),
    ("new_standard", B), ("qualified", B),
)

QUALIFIER_CELLS = _struct(
    ("year", I), ("new_standard", B), ("age_group", S), ("gender", S), ("race", S),
    ("total_runners", L), ("qualified_runners", L),
)

# Raw input schema of each named source table.
RAW_SCHEMAS = {
    "runner_results": RAW_RESULTS,
    "race_calendar": RAW_RACES,
    "qualifying_standards": RAW_STANDARDS,
}
