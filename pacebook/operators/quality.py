"""Data-quality reports on the raw feed and on how well the three tables fit together.

Every report groups by a key first (with map-side partial aggregation) and only then joins
the small per-key results, so no report moves whole result rows through a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacebook.functions.text import implied_age_band, lenient_date, lenient_int, trim_blank
from pacebook.operators.qualification import era_flag, limit_in_force
from pacebook.rules import DEFAULT_RULES, Rules
from pacebook.sources.tables import bounded_broadcast


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def row_digest(df: DataFrame) -> Column:
    """The first 128 bits of a whole row's SHA-256. They stand for the row where the different rows of
    one id are counted, so that names and places need not be shuffled."""
    def part(column: str, kind: str) -> Column:
        text = (F.unix_micros(column) if kind == "timestamp" else F.col(column)).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.substring(F.sha2(F.concat(*[part(*c) for c in df.dtypes]), 256), 1, 32))


def duplicate_result_ids(raw_results: DataFrame) -> DataFrame:
    """Result ids delivered in two or more rows, with copies, distinct versions (NULLs
    equal, text compared exactly) and the first and last arrival."""
    return (raw_results.select("result_id", "ingested_at", row_digest(raw_results).alias("_row"))
            .groupBy("result_id").agg(
                F.count(F.lit(1)).alias("copies"),
                F.count_distinct("_row").alias("versions"),
                F.min("ingested_at").alias("first_ingested_at"),
                F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("copies") >= 2)
            .orderBy("result_id"))


def results_per_edition(clean_results: DataFrame) -> DataFrame:
    """Clean result rows per (race, year)."""
    return clean_results.groupBy("race", "year").agg(F.count(F.lit(1)).alias("counted"))


def race_key_conflicts(clean_races: DataFrame, clean_results: DataFrame) -> DataFrame:
    """Editions listed by two or more distinct calendar rows, with the clean results each
    would repeat."""
    conflicts = (clean_races.groupBy("race", "year").agg(F.count(F.lit(1)).alias("calendar_rows"))
                 .where(F.col("calendar_rows") >= 2))
    return (conflicts.join(results_per_edition(clean_results), ["race", "year"], "left")
            .select("race", "year", "calendar_rows",
                    F.coalesce(F.col("counted"), F.lit(0)).cast("long").alias("clean_results"))
            .orderBy("race", "year"))


def unmatched_results(clean_results: DataFrame, clean_races: DataFrame,
                      clean_standards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Four counts over the judged rows (join multiplicities kept): no race edition, an
    edition without a readable date, no standards row, and a NULL limit for a known era."""
    races = bounded_broadcast(
        clean_races.select("race", "year", "race_date", F.lit(True).alias("_race_match")),
        rules.broadcast_max_rows)
    standards = bounded_broadcast(
        clean_standards.select("age_group", "gender", "limit_2020", "limit_2026",
                               F.lit(True).alias("_standard_match")),
        rules.broadcast_max_rows)
    joined = (clean_results.join(races, ["race", "year"], "left")
              .withColumn("race_date", lenient_date("race_date"))
              .withColumn("new_standard", era_flag(F.col("race_date"), rules))
              .join(standards, ["age_group", "gender"], "left"))
    race_match = F.col("_race_match").isNotNull()
    standard_match = F.col("_standard_match").isNotNull()
    counts = joined.agg(
        F.count_if(~race_match).alias("no_race_edition"),
        F.count_if(race_match & F.col("race_date").isNull()).alias("bad_race_date"),
        F.count_if(~standard_match).alias("no_standard"),
        F.count_if(standard_match & F.col("new_standard").isNotNull()
                   & limit_in_force(F.col("new_standard")).isNull()).alias("null_limit"))
    reasons = ("no_race_edition", "bad_race_date", "no_standard", "null_limit")
    rows = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("row_count")) for r in reasons])
    return counts.select(F.inline(rows))


def standards_coverage_gaps(clean_results: DataFrame, clean_standards: DataFrame) -> DataFrame:
    """(gender, age_group) pairs of clean results that no standard matches ('missing') or
    whose matching standard has a NULL limit."""
    pairs = clean_results.groupBy("gender", "age_group").agg(F.count(F.lit(1)).alias("results"))
    coverage = clean_standards.groupBy("gender", "age_group").agg(
        F.count_if(F.col("limit_2020").isNull()).alias("_null_2020"),
        F.count_if(F.col("limit_2026").isNull()).alias("_null_2026"),
        F.lit(True).alias("_present"))
    joined = pairs.join(coverage, ["gender", "age_group"], "left")
    problems = F.filter(F.array(
        F.when(F.col("_present").isNull(), F.lit("missing")),
        F.when(F.col("_null_2020") > 0, F.lit("null_limit_2020")),
        F.when(F.col("_null_2026") > 0, F.lit("null_limit_2026"))), lambda p: p.isNotNull())
    return (joined.select("gender", "age_group", F.explode(problems).alias("problem"), "results")
            .orderBy("gender", "age_group", "problem"))


def age_group_mismatches(clean_results: DataFrame) -> DataFrame:
    """Counts of clean results whose stated band differs from the band their age implies."""
    implied = implied_age_band("age")
    return (clean_results.where(F.col("age").isNotNull())
            .select("age_group", implied.alias("implied_group"))
            .where(~F.col("age_group").eqNullSafe(F.col("implied_group")))
            .groupBy("age_group", "implied_group").agg(F.count(F.lit(1)).alias("results"))
            .orderBy("age_group", "implied_group"))


def race_finisher_reconciliation(clean_races: DataFrame, clean_results: DataFrame) -> DataFrame:
    """Each calendar row's published finishers against the clean results held for it."""
    counted = results_per_edition(clean_results)
    published = lenient_int("finishers")
    return (clean_races.join(counted, ["race", "year"], "left")
            .select("race_id", "race", "year", published.alias("published"),
                    F.coalesce(F.col("counted"), F.lit(0)).cast("long").alias("counted"))
            .withColumn("gap", F.col("published").cast("long") - F.col("counted"))
            .orderBy("race", "year", "race_id"))


def edition_dates(clean_races: DataFrame) -> DataFrame:
    """Earliest readable race date per (race, year) of the calendar."""
    return (clean_races.select("race", "year", lenient_date("race_date").alias("race_date"))
            .where(F.col("race_date").isNotNull())
            .groupBy("race", "year").agg(F.min("race_date").alias("race_date")))


def arrival_lags(raw_results: DataFrame, clean_races: DataFrame,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw rows (repeats kept) of dated editions with their arrival lag in days."""
    dates = bounded_broadcast(edition_dates(clean_races), rules.broadcast_max_rows)
    keyed = raw_results.select("result_id", trim_blank("race").alias("race"),
                               lenient_int("year").alias("year"), "ingested_at")
    return (keyed.join(dates, ["race", "year"], "inner")
            .withColumn("lag_days", F.datediff(utc_date(F.col("ingested_at")), F.col("race_date"))))


def late_arrivals_by_race(raw_results: DataFrame, clean_races: DataFrame, late_days: int = 30,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per dated edition: rows landed, rows landed more than ``late_days`` after race day,
    and the longest lag."""
    return (arrival_lags(raw_results, clean_races, rules)
            .groupBy("race", "year").agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if(F.col("lag_days") > F.lit(late_days)).alias("late_rows"),
                F.max("lag_days").cast("int").alias("max_lag_days"))
            .orderBy("race", "year"))


def latest_result_versions(raw_results: DataFrame) -> DataFrame:
    """The newest delivered version of every result id.

    The kept row has the greatest ingested_at, then the greatest (source_file, year, race,
    gender, age, age_group, finish) as raw text (NULL lowest), then the smallest
    athlete_id. ``versions`` counts distinct raw rows.
    """
    text = ("year", "race", "gender", "age", "age_group", "finish")
    rank_key = F.struct("ingested_at", "source_file", *text, (-F.col("athlete_id")).alias("neg_athlete"))
    latest = (raw_results.select("result_id", rank_key.alias("k"), row_digest(raw_results).alias("_row"))
              .groupBy("result_id").agg(F.max("k").alias("v"), F.count_distinct("_row").alias("versions")))
    return latest.select(
        "result_id", (-F.col("v.neg_athlete")).alias("athlete_id"), *[trim_blank(f"v.{c}").alias(c) for c in text],
        "v.ingested_at", "versions")


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Result ids whose judged rows differ between two states of the same table.

    Equal rows are first counted together on each side, so repeats count and NULL equals NULL; a
    result id sent very often then has few rows left to gather.
    """
    columns = before.columns
    sides = before.withColumn("_later", F.lit(0)).unionByName(after.withColumn("_later", F.lit(1)))
    rows = sides.groupBy(*columns).agg(F.count_if(F.col("_later") == 0).alias("_before"),
                                       F.count_if(F.col("_later") == 1).alias("_after"))
    per_id = rows.groupBy("result_id").agg(
        F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
        F.max(F.when(F.col("_before") > 0, F.col("qualified"))).alias("qualified_before"),
        F.max(F.when(F.col("_after") > 0, F.col("qualified"))).alias("qualified_after"),
        F.max(F.col("_before") != F.col("_after")).alias("_differs"))
    change = (F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed")
              .otherwise("changed"))
    return per_id.where("_differs").select("result_id", change.alias("change"), "rows_before", "rows_after",
                                           "qualified_before", "qualified_after")
