"""Judging finishes that are lost only because a value is written differently.

Genders, age bands, race names, times and race dates are brought to the form that curation reads;
then the usual rules apply. Values that are right already, or that no repair fits, stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacebook import schemas
from pacebook.functions.text import lenient_date, trim_blank
from pacebook.plans.curated import curate
from pacebook.rules import DEFAULT_RULES, Rules
from pacebook.sources.tables import RawTables, bounded_broadcast, read_table, write_table

CLOCK_TIME = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$"
MONTH_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
REPAIRED_COLUMNS = {
    "results": ("gender", "age_group", "race", "finish"),
    "races": ("race", "race_date"),
    "standards": ("gender", "age_group", "limit_2020", "limit_2026"),
}


def _plain(text: Column) -> Column:
    """Text without case and white space, for comparison."""
    return F.lower(F.regexp_replace(text, r"\s+", ""))


def repaired_gender(text: Column) -> Column:
    return F.upper(F.regexp_replace(text, r"\s+", ""))


def repaired_band(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The age band that the text equals but for case and white space."""
    bands = F.create_map(*[part for band in rules.age_bands for part in (_plain(F.lit(band)), F.lit(band))])
    return F.coalesce(F.try_element_at(bands, _plain(text)), text)


def repaired_seconds(text: Column) -> Column:
    """h:mm:ss as seconds."""
    hours, minutes, seconds = (F.regexp_extract(text, CLOCK_TIME, n).try_cast("int") for n in (1, 2, 3))
    return F.when(text.rlike(CLOCK_TIME), (hours * 3600 + minutes * 60 + seconds).cast("string")).otherwise(text)


def repaired_date(text: Column) -> Column:
    """M/D/YYYY, month first, as YYYY-MM-DD; impossible days stay as they are."""
    month, day, year = (F.regexp_extract(text, MONTH_FIRST_DATE, n) for n in (1, 2, 3))
    found = lenient_date(F.concat_ws("-", year, month, day)).cast("string")
    return F.when(text.rlike(MONTH_FIRST_DATE), F.coalesce(found, text)).otherwise(text)


def with_repairs(raw: RawTables, rules: Rules = DEFAULT_RULES) -> RawTables:
    """The raw tables with the trimmed and repaired values in further columns ``_trimmed`` and
    ``_repaired``, both structs. Race names take the calendar's spelling, the least of several."""
    name = trim_blank("race")
    spellings = raw.races.where(name.isNotNull()).groupBy(_plain(name).alias("_plain")).agg(F.min(name).alias("_spelling"))
    spellings = bounded_broadcast(spellings, rules.broadcast_max_rows)
    repairs = {"gender": repaired_gender, "age_group": lambda text: repaired_band(text, rules),
               "race": lambda text: F.coalesce("_spelling", text), "race_date": repaired_date,
               "finish": repaired_seconds, "limit_2020": repaired_seconds, "limit_2026": repaired_seconds}

    def repaired(table: str, df: DataFrame) -> DataFrame:
        columns = REPAIRED_COLUMNS[table]
        if "race" in columns:
            df = df.join(spellings, _plain(name) == F.col("_plain"), "left")
        return df.withColumn("_trimmed", F.struct(*[trim_blank(c).alias(c) for c in columns])).withColumn(
            "_repaired", F.struct(*[repairs[c](F.col(f"_trimmed.{c}")).alias(c) for c in columns]))

    return RawTables(*[repaired(table, df) for table, df in raw._asdict().items()])


def repair_counts(found: RawTables) -> DataFrame:
    """Number of values that a repair changed, per table and column."""
    parts = []
    for table, df in found._asdict().items():
        columns = REPAIRED_COLUMNS[table]
        counts = df.agg(*[F.count_if(~F.col(f"_trimmed.{c}").eqNullSafe(F.col(f"_repaired.{c}"))).alias(c) for c in columns])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("repaired"))
            for c in columns]))))
    return reduce(DataFrame.unionByName, parts)


def repaired_tables(raw: RawTables, found: RawTables) -> RawTables:
    """The raw tables with their repaired values in place."""
    return RawTables(*[
        df.withColumns({c: F.col(f"_repaired.{c}") for c in REPAIRED_COLUMNS[table]}).select(*before.columns)
        for (table, df), before in zip(found._asdict().items(), raw)])


def judge_repaired(spark: SparkSession, raw: RawTables, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the judged results without and with repairs, and the number of repairs, under
    ``root``; return the repaired ones read back."""
    found = with_repairs(raw, rules)
    write_table(repair_counts(found), f"{root}/repair_counts")
    write_table(curate(raw, rules).qualified_results, f"{root}/qualified_results")
    write_table(curate(repaired_tables(raw, found), rules).qualified_results, f"{root}/repaired_qualified_results")
    return read_table(spark, f"{root}/repaired_qualified_results", schemas.QUALIFIED_RESULTS)
