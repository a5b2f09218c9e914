"""Curation: three raw tables -> staged, clean, joined and judged tables.

``curate`` returns the lazy DataFrames of every stage. ``build_curated`` writes them under a
root folder the caller names, each stage reading the previous stage's written table, so
every hand-off cuts the lineage and a lost executor only recomputes from the last table.
The distinct results are checkpointed once, because the quartiles, the clean rows, the
rejected rows and the step counts all read them and would otherwise repeat the dedup shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacebook import schemas
from pacebook.functions.text import lenient_date
from pacebook.operators import cleaning, qualification, staging
from pacebook.rules import DEFAULT_RULES, Rules
from pacebook.sources.tables import RawTables, read_table, write_table


class Curated(NamedTuple):
    """Every stage of curation as a DataFrame."""

    staged_results: DataFrame
    staged_races: DataFrame
    staged_standards: DataFrame
    clean_results: DataFrame
    clean_races: DataFrame
    clean_standards: DataFrame
    race_results: DataFrame
    qualified_results: DataFrame


def curate(raw: RawTables, rules: Rules = DEFAULT_RULES, approximate: bool = False) -> Curated:
    """The whole curation as one lazy plan per stage."""
    staged_results = staging.stage_results(raw.results)
    staged_races = staging.stage_races(raw.races)
    staged_standards = staging.stage_standards(raw.standards)
    clean_results = cleaning.clean_results(staged_results, rules, approximate)
    clean_races = cleaning.clean_races(staged_races, rules)
    clean_standards = cleaning.clean_standards(staged_standards)
    race_results = qualification.attach_races(clean_results, clean_races, rules)
    # Dates are read once an edition instead of once a result.
    dated_races = clean_races.withColumn("race_date", lenient_date("race_date"))
    qualified = qualification.judge(
        qualification.attach_races(clean_results, dated_races, rules), clean_standards, rules)
    return Curated(staged_results, staged_races, staged_standards, clean_results, clean_races,
                   clean_standards, race_results, qualified)


# Table name -> (schema read back, partition columns).
CURATED_TABLES = {
    "staged_results": (schemas.STAGED_RESULTS, ()),
    "staged_races": (schemas.STAGED_RACES, ()),
    "staged_standards": (schemas.STAGED_STANDARDS, ()),
    "clean_results": (schemas.CLEAN_RESULTS, ("year",)),
    "clean_races": (schemas.CLEAN_RACES, ("year",)),
    "clean_standards": (schemas.CLEAN_STANDARDS, ("gender",)),
    "race_results": (schemas.RACE_RESULTS, ("year",)),
    "qualified_results": (schemas.QUALIFIED_RESULTS, ("qualified",)),
}


class CuratedRun(NamedTuple):
    """Written curated tables read back, plus the audit counts of the results cleaning."""

    tables: Curated
    step_counts: dict[str, int]
    fences: dict[str, float | int | None]


def _write_and_read(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    schema, partition_by = CURATED_TABLES[name]
    path = f"{root}/{name}"
    write_table(df.select(*schema.names), path, partition_by)
    return read_table(spark, path, schema)


def build_curated(spark: SparkSession, raw: RawTables, root: str,
                  rules: Rules = DEFAULT_RULES) -> CuratedRun:
    """Write the three staged tables, the three clean tables, race results and qualified
    results under ``root``; return them read back with their declared schemas."""
    staged_results = _write_and_read(spark, staging.stage_results(raw.results), root, "staged_results")
    staged_races = _write_and_read(spark, staging.stage_races(raw.races), root, "staged_races")
    staged_standards = _write_and_read(spark, staging.stage_standards(raw.standards), root,
                                       "staged_standards")

    # Clean rows, rejected rows and step counts come from one grouping of the staged results.
    counted = cleaning.counted_rows(staged_results).checkpoint(eager=True)
    fence_row = cleaning.counted_fences(counted, rules).first()
    fences = fence_row.asDict() if fence_row else {}
    lower, upper = (F.lit(fences.get(f"{side}_fence")).cast("double") for side in ("lower", "upper"))
    judged = cleaning.with_rejection(counted, lower, upper, rules)
    clean_results = _write_and_read(spark, cleaning.accepted_rows(judged), root, "clean_results")
    write_table(cleaning.rejected_rows(judged), f"{root}/quarantined_results")
    step_counts = cleaning.step_totals(judged).first().asDict()

    clean_races = _write_and_read(spark, cleaning.clean_races(staged_races, rules), root, "clean_races")
    clean_standards = _write_and_read(spark, cleaning.clean_standards(staged_standards), root,
                                      "clean_standards")
    race_results = _write_and_read(
        spark, qualification.attach_races(clean_results, clean_races, rules), root, "race_results")
    qualified = _write_and_read(
        spark, qualification.judge(race_results, clean_standards, rules), root, "qualified_results")
    tables = Curated(staged_results, staged_races, staged_standards, clean_results, clean_races,
                     clean_standards, race_results, qualified)
    return CuratedRun(tables, step_counts, fences)
