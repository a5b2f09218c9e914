"""Staging: drop unused and personal columns, trim every text value, blanks to NULL.

Staging keeps every row (repeats included) and parses nothing; it only fixes what a
duplicate is, because the whole-row distinct of cleaning runs over the staged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pacebook.functions.text import trim_blank

RESULT_COLUMNS = ("result_id", "athlete_id", "year", "race", "country", "gender", "age",
                  "age_group", "finish")
RACE_COLUMNS = ("race_id", "year", "race", "race_date", "finishers", "city", "state")
STANDARD_COLUMNS = ("gender", "age_group", "limit_2020", "limit_2026")


def stage_columns(df: DataFrame, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep ``keep`` in that order; text columns are trimmed with blanks made NULL."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(*[
        trim_blank(F.col(c)).alias(c) if isinstance(types[c], StringType) else F.col(c)
        for c in keep
    ])


def stage_results(raw_results: DataFrame) -> DataFrame:
    """Staged results: ids, year, race, country, gender, age, age_group and finish."""
    return stage_columns(raw_results, RESULT_COLUMNS)


def stage_races(raw_races: DataFrame) -> DataFrame:
    """Staged calendar: race_id, year, race, race_date, finishers, city and state."""
    return stage_columns(raw_races, RACE_COLUMNS)


def stage_standards(raw_standards: DataFrame) -> DataFrame:
    """Staged standards: gender, age_group and the two limits in force."""
    return stage_columns(raw_standards, STANDARD_COLUMNS)
