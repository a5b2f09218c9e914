"""Joining clean results to their race edition and judging each finish.

Both dimensions are small and fixed-size (a race calendar and a standards table), so each
join broadcasts its dimension after a row-count check and the fact side never shuffles.
Dimensions are distinct on the whole row, not on the join key: two different calendar
rows for one edition repeat that edition's results, and that fan-out is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from pacebook.functions.text import lenient_date
from pacebook.rules import DEFAULT_RULES, Rules
from pacebook.sources.tables import bounded_broadcast

RACE_RESULT_COLUMNS = ("result_id", "athlete_id", "year", "race", "gender", "age",
                       "age_group", "finish", "race_date", "city", "state")
QUALIFIED_COLUMNS = RACE_RESULT_COLUMNS + ("new_standard", "qualified")


def attach_races(clean_results: DataFrame, clean_races: DataFrame,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Left join on exact race text and year; adds race_date (text), city and state."""
    races = bounded_broadcast(clean_races.select("race", "year", "race_date", "city", "state"),
                              rules.broadcast_max_rows)
    return clean_results.join(races, ["race", "year"], "left").select(*RACE_RESULT_COLUMNS)


def era_flag(race_date: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True on or after the cutover, false before, NULL for an unknown date."""
    return race_date >= F.lit(rules.cutover)


def limit_in_force(new_standard: Column) -> Column:
    """The limit of the row's era; NULL when the era is unknown."""
    return (F.when(new_standard, F.col("limit_2026"))
             .when(~new_standard, F.col("limit_2020")))


def attach_standards(race_results: DataFrame, clean_standards: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed race date and era, plus the limits of the row's own (age_group, gender).

    A race date that is a date already stays as it is; text is read row by row."""
    typed = isinstance(race_results.schema["race_date"].dataType, DateType)
    dated = race_results if typed else race_results.withColumn("race_date", lenient_date("race_date"))
    dated = dated.withColumn("new_standard", era_flag(F.col("race_date"), rules))
    standards = bounded_broadcast(
        clean_standards.select("age_group", "gender", "limit_2020", "limit_2026"),
        rules.broadcast_max_rows)
    return dated.join(standards, ["age_group", "gender"], "left")


def judge(race_results: DataFrame, clean_standards: DataFrame,
          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """qualified = finish strictly under the limit of its era; unknown counts as false."""
    joined = attach_standards(race_results, clean_standards, rules)
    qualified = F.coalesce(F.col("finish") < limit_in_force(F.col("new_standard")), F.lit(False))
    return joined.withColumn("qualified", qualified).select(*QUALIFIED_COLUMNS)


def qualification_margins(race_results: DataFrame, clean_standards: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Seconds under (positive) or over the limit in force, for rows with a known limit."""
    joined = attach_standards(race_results, clean_standards, rules)
    limit = limit_in_force(F.col("new_standard"))
    return (
        joined.where(F.col("new_standard").isNotNull())
        .withColumn("limit_seconds", limit)
        .where(F.col("limit_seconds").isNotNull())
        .select("result_id", "year", "race", "gender", "age_group", "new_standard", "finish",
                "limit_seconds",
                (F.col("limit_seconds") - F.col("finish")).alias("margin_seconds"),
                F.coalesce(F.col("finish") < F.col("limit_seconds"), F.lit(False)).alias("qualified"))
    )
