"""Cleaning of staged results, races and standards.

Results cleaning runs in a fixed order, because the order changes the answer:
whole-row distinct over the staged columns -> drop country -> require an age group ->
lenient int parse -> table-wide IQR fences -> plausibility floor -> valid genders.
The quartiles are computed after the age-group filter and before the floor and gender
filters, so rows those later filters reject still move the fences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacebook.functions.text import lenient_int
from pacebook.rules import DEFAULT_RULES, Rules

CLEAN_RESULT_COLUMNS = ("result_id", "athlete_id", "year", "race", "gender", "age",
                        "age_group", "finish")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; partial aggregation drops map-side repeats before the shuffle."""
    return df.distinct()


def require_age_group(distinct_staged: DataFrame) -> DataFrame:
    """Drop country (only after the distinct) and rows without an age group."""
    return distinct_staged.drop("country").where(F.col("age_group").isNotNull())


def parse_result_numbers(df: DataFrame) -> DataFrame:
    """year, age and finish as ints by lenient parse; other columns unchanged."""
    return df.withColumns({c: lenient_int(c) for c in ("year", "age", "finish")})


def exact_lower_percentile(column: str, share: float) -> Column:
    """Smallest value with at least ``share`` of the values at or below it.

    Spark's ``percentile_disc`` aggregates a map of distinct values to counts with
    map-side partial aggregation, so its memory grows with distinct values, not rows.
    """
    return F.expr(f"percentile_disc({float(share)!r}) WITHIN GROUP (ORDER BY `{column}`)")


def fence_frame(values: DataFrame, q1: Column, q3: Column, rules: Rules) -> DataFrame:
    """One row of quartiles and fences from an aggregate over ``values``; no row when empty."""
    k = float(rules.iqr_multiplier)
    return (
        values.agg(q1.cast("int").alias("q1"), q3.cast("int").alias("q3"),
                   F.count("finish").alias("values_used"))
        .where(F.col("values_used") > 0)
        .select(
            "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
            (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).cast("double").alias("lower_fence"),
            (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).cast("double").alias("upper_fence"),
            "values_used",
        )
    )


def finish_fences(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Exact table-wide quartiles of finish and the IQR fences, as one row."""
    values = parsed.select("finish").where(F.col("finish").isNotNull())
    return fence_frame(values, exact_lower_percentile("finish", rules.lower_quantile),
                       exact_lower_percentile("finish", rules.upper_quantile), rules)


def approx_finish_fences(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quartiles from Spark's Greenwald-Khanna sketch within ``rules.sketch_rank_error``
    (run ten times tighter, as Spark's sketch can overshoot its nominal error)."""
    accuracy = int(round(10.0 / rules.sketch_rank_error))
    values = parsed.select("finish").where(F.col("finish").isNotNull())
    q = F.percentile_approx("finish", [rules.lower_quantile, rules.upper_quantile], accuracy)
    return fence_frame(values, q[0], q[1], rules)


def fence_values(fences: DataFrame) -> tuple[Column, Column]:
    """Both fences from one scalar subquery (a struct), so the quartiles run once."""
    pair = fences.select(F.struct("lower_fence", "upper_fence")).scalar()
    return pair.getField("lower_fence"), pair.getField("upper_fence")


def inside_fences(parsed: DataFrame, fences: DataFrame) -> DataFrame:
    """Keep rows strictly between the fences; a NULL finish, or no fences at all (an empty
    input), drops the row."""
    lower, upper = fence_values(fences)
    return parsed.where((F.col("finish") > lower) & (F.col("finish") < upper))


def apply_floor_and_genders(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep finishes at or above the floor and genders exactly in the valid list."""
    return (df.where(F.col("finish") >= F.lit(rules.floor_seconds))
              .where(F.col("gender").isin(*rules.valid_genders)))


def clean_results(staged: DataFrame, rules: Rules = DEFAULT_RULES,
                  approximate: bool = False) -> DataFrame:
    """Staged results -> clean results (distinct, then steps 2 to 6).

    The quartiles and the filters share one scan and one shuffle. For that, both must read the
    same aggregate, so finish is parsed inside it, and no filter may slide below it: the fences
    and the floor test that parsed value, and the genders are tested in one expression with it.
    """
    parsed = (
        staged.where(F.col("age_group").isNotNull()).groupBy(*staged.columns)
        .agg(F.max(lenient_int("finish")).alias("_seconds"))
        .drop("country", "finish").withColumnRenamed("_seconds", "finish")
    )
    fences = approx_finish_fences(parsed, rules) if approximate else finish_fences(parsed, rules)
    kept = inside_fences(parsed, fences).where(
        F.when(F.col("finish") >= F.lit(rules.floor_seconds), F.col("gender").isin(*rules.valid_genders)))
    return kept.withColumns({c: lenient_int(c) for c in ("year", "age")}).select(*CLEAN_RESULT_COLUMNS)


def clean_results_with_fences(staged: DataFrame, lower_fence: float, upper_fence: float,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleaning steps 2 to 6 with fences given as numbers (a stream cannot keep exact
    quartiles); ``staged`` must already be distinct."""
    parsed = parse_result_numbers(require_age_group(staged))
    kept = parsed.where((F.col("finish") > F.lit(float(lower_fence)))
                        & (F.col("finish") < F.lit(float(upper_fence))))
    return apply_floor_and_genders(kept, rules).select(*CLEAN_RESULT_COLUMNS)


def repair_races(distinct_races: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Force the override race's city, then fill a NULL state."""
    city = (F.when(F.col("race") == F.lit(rules.city_override_race),
                   F.lit(rules.city_override_value)).otherwise(F.col("city")))
    return (distinct_races.withColumn("city", city)
            .withColumn("state", F.coalesce(F.col("state"), F.lit(rules.missing_state))))


def clean_races(staged_races: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct calendar rows with city and state repaired and an int year."""
    repaired = repair_races(distinct_rows(staged_races), rules)
    return repaired.select("race_id", lenient_int("year").alias("year"), "race", "race_date",
                           "finishers", "city", "state")


def clean_standards(staged_standards: DataFrame) -> DataFrame:
    """Distinct standards rows with both limits in force as int seconds."""
    return distinct_rows(staged_standards).select(
        "gender", "age_group", lenient_int("limit_2020").alias("limit_2020"),
        lenient_int("limit_2026").alias("limit_2026"))


# The rules a distinct staged row can fail, in the order in which they are tried.
REJECTIONS = ("no_age_group", "unparsable_finish", "outside_fences", "below_floor", "invalid_gender")
COPIES_PER_ARRAY = 10_000


def counted_rows(staged: DataFrame) -> DataFrame:
    """Each distinct staged row once, with its number of copies and its finish in seconds.

    Clean rows, rejected rows and step counts all follow from this frame. Map-side partial
    aggregation keeps the copies of a row repeated very often out of the shuffle.
    """
    return staged.groupBy(*staged.columns).agg(
        F.count(F.lit(1)).alias("_copies"), F.max(lenient_int("finish")).alias("_seconds"))


def counted_fences(counted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The fences of :func:`counted_rows`. Age group and copies are tested in one expression, so
    no filter slides below the grouping and the quartiles share its shuffle with other readers."""
    banded = counted.where(F.when(F.col("_copies") > 0, F.col("age_group").isNotNull()))
    return finish_fences(banded.select(F.col("_seconds").alias("finish")), rules)


def with_rejection(counted: DataFrame, lower: Column, upper: Column, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``_reason``: the first rule that a row fails, NULL for clean rows. Without fences (NULL)
    every parsed finish counts as outside."""
    seconds = F.col("_seconds")
    failed = (F.col("age_group").isNull(), seconds.isNull(),
              ~F.coalesce((seconds > lower) & (seconds < upper), F.lit(False)),
              seconds < F.lit(rules.floor_seconds),
              ~F.coalesce(F.col("gender").isin(*rules.valid_genders), F.lit(False)))
    return counted.withColumn("_reason", F.coalesce(*[F.when(f, F.lit(r)) for f, r in zip(failed, REJECTIONS)]))


def accepted_rows(judged: DataFrame) -> DataFrame:
    """Clean results among the rows of :func:`with_rejection`. The test reads the copies for the
    same reason as in :func:`counted_fences`."""
    clean = F.when(F.col("_copies") > 0, F.col("_reason").isNull())
    kept = judged.where(clean).drop("finish").withColumnRenamed("_seconds", "finish")
    return kept.withColumns({c: lenient_int(c) for c in ("year", "age")}).select(*CLEAN_RESULT_COLUMNS)


def rejected_rows(judged: DataFrame) -> DataFrame:
    """Every staged row that cleaning removes, once, with the first rule it failed.

    Extra copies come back as 'duplicate' rows, generated from the count in arrays of bounded
    length, so a row may be repeated any number of times.
    """
    staged = [c for c in judged.columns if c not in ("_copies", "_seconds", "_reason")]
    size = F.lit(COPIES_PER_ARRAY)
    full, rest = F.floor((F.col("_copies") - 1) / size), ((F.col("_copies") - 1) % size).cast("int")
    groups = F.concat(F.array(F.struct(F.col("_reason").alias("reason"), F.col("_reason").isNotNull().cast("int").alias("n")),
                              F.struct(F.lit("duplicate").alias("reason"), rest.alias("n"))),
                      F.array_repeat(F.struct(F.lit("duplicate").alias("reason"), size.alias("n")), full.cast("int")))
    return (judged.where((F.col("_copies") > 1) | F.col("_reason").isNotNull())
            .select(*staged, F.explode(groups).alias("_group"))
            .select(*staged, F.explode(F.array_repeat("_group.reason", F.col("_group.n"))).alias("reason")))


def step_totals(judged: DataFrame) -> DataFrame:
    """Rows left after each cleaning step, one column per step, in one aggregate."""
    def passed(rules_tried: int) -> Column:
        failed = F.coalesce(F.col("_reason").isin(*REJECTIONS[:rules_tried]), F.lit(False))
        return F.count_if(~failed)

    return judged.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("staged"), F.count(F.lit(1)).alias("distinct"),
        passed(1).alias("with_age_group"), passed(3).alias("inside_fences"),
        passed(4).alias("at_or_above_floor"), passed(5).alias("valid_gender"))


def judged_rows(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct staged rows with the first cleaning rule each fails, by one shuffle."""
    counted = counted_rows(staged)
    return with_rejection(counted, *fence_values(counted_fences(counted, rules)), rules)


def quarantine(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every staged row that cleaning removes, with the reason (see :func:`rejected_rows`)."""
    return rejected_rows(judged_rows(staged, rules))
