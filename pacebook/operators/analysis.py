"""Further questions over the judged results: rates by edition, era and place, athletes,
margins under the limit and the finish-time distribution.

Window functions partition by year or by race over per-edition rows, so a window
partition holds at most one row per race edition, never result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacebook.operators.aggregates import qualifier_counts, rate
from pacebook.operators.cleaning import exact_lower_percentile
from pacebook.operators.qualification import attach_standards, limit_in_force


def race_rate_rank_by_year(rates_by_edition: DataFrame, k: int = 5,
                           min_runners: int = 1000) -> DataFrame:
    """Per year, editions of at least ``min_runners`` with rank <= k by rate (ties share)."""
    w = Window.partitionBy("year").orderBy(F.col("rate").desc())
    return (rates_by_edition.where(F.col("total_runners") >= F.lit(min_runners))
            .withColumn("rate_rank", F.rank().over(w).cast("int"))
            .where(F.col("rate_rank") <= F.lit(k))
            .select("year", "race", "total_runners", "qualified_runners", "rate", "rate_rank")
            .orderBy("year", "rate_rank", "race"))


def race_rate_year_over_year(rates_by_edition: DataFrame) -> DataFrame:
    """Each edition's rate against the race's previous edition present in the data."""
    # A row without a readable year is no previous edition of any other.
    w = Window.partitionBy("race", F.col("year").isNull()).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_rate = F.lag("rate").over(w)
    return (rates_by_edition.select("race", "year", "rate", prev_year.alias("previous_year"),
                                    prev_rate.alias("previous_rate"))
            .withColumn("change", F.col("rate") - F.col("previous_rate"))
            .orderBy("race", "year"))


def rates_by_location(judged: DataFrame) -> DataFrame:
    """Rate per race state and city (unmatched results form the NULL group), with the
    number of distinct race names in each place."""
    return (judged.groupBy("state", "city").agg(
                F.count(F.lit(1)).alias("total_runners"),
                F.count_if(F.col("qualified")).alias("qualified_runners"),
                F.count_distinct("race").alias("races"))
            .select("state", "city", "total_runners", "qualified_runners", rate().alias("rate"),
                    "races")
            .orderBy("state", "city"))


def distinct_qualified_athletes_by_year(judged: DataFrame) -> DataFrame:
    """Finishes, distinct athletes and distinct qualifying athletes per year and era.

    Finishes are first reduced to one row per athlete, which keeps map-side combining even
    when one year holds most rows.
    """
    per_athlete = judged.groupBy("year", "new_standard", "athlete_id").agg(
        F.count(F.lit(1)).alias("finishes"), F.max("qualified").alias("qualified"))
    return (per_athlete.groupBy("year", "new_standard").agg(
                F.sum("finishes").alias("finishes"),
                F.count("athlete_id").alias("athletes"),
                F.count(F.when(F.col("qualified"), F.col("athlete_id"))).alias("qualified_athletes"))
            .orderBy("year", "new_standard"))


def finish_percentiles_by_band(clean_results: DataFrame, clean_standards: DataFrame) -> DataFrame:
    """Exact quartiles of finish per gender and age band beside the band's limits; a band with
    several pairs of limits has a row for each."""
    shares = {"p25_finish": 0.25, "p50_finish": 0.5, "p75_finish": 0.75}
    bands = clean_results.groupBy("gender", "age_group").agg(
        F.count(F.lit(1)).alias("finishes"),
        *[exact_lower_percentile("finish", share).cast("int").alias(name) for name, share in shares.items()])
    limits = clean_standards.select("gender", "age_group", "limit_2020", "limit_2026").distinct()
    return bands.join(limits, ["gender", "age_group"], "left").select(
        "gender", "age_group", "limit_2020", "limit_2026", "finishes", *shares)


def standards_change_impact(clean_results: DataFrame, clean_standards: DataFrame) -> DataFrame:
    """Finishes under the old and under the new limit per year, gender and age band, whatever the
    race day; lost and gained count those that only one of two known limits lets through."""
    old, new = F.col("finish") < F.col("limit_2020"), F.col("finish") < F.col("limit_2026")
    joined = clean_results.join(clean_standards, ["gender", "age_group"], "left")
    return joined.groupBy("year", "gender", "age_group").agg(
        F.count(F.lit(1)).alias("finishes"), F.count_if(old).alias("under_2020"), F.count_if(new).alias("under_2026"),
        F.count_if(old & ~new).alias("lost"), F.count_if(new & ~old).alias("gained"))


def entry_margins(race_results: DataFrame, clean_standards: DataFrame) -> DataFrame:
    """Each qualified athlete's best margin per entry year, in whole minutes under the limit.

    Races from September two years before an entry year to August of the year before count for it.
    """
    date = F.col("race_date")
    margin = limit_in_force(F.col("new_standard")) - F.col("finish")
    return (attach_standards(race_results, clean_standards)
            .select("athlete_id", (F.year(date) + F.when(F.month(date) >= 9, 2).otherwise(1)).alias("entry_year"),
                    margin.alias("margin"))
            .where((F.col("margin") > 0) & F.col("athlete_id").isNotNull())
            .groupBy("entry_year", "athlete_id").agg(F.floor(F.max("margin") / 60).cast("int").alias("minute")))


def entry_cutoff_curve(race_results: DataFrame, clean_standards: DataFrame) -> DataFrame:
    """Athletes who beat their limit by at least each whole number of minutes, per entry year.

    Finishes are reduced to athletes, and those to minutes, before the windows, which hold one
    row per minute.
    """
    minutes = entry_margins(race_results, clean_standards).groupBy("entry_year", "minute").agg(
        F.count(F.lit(1)).alias("n"))
    rising = Window.partitionBy("entry_year").orderBy("minute")
    from_here = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Minutes that are nobody's best margin count the same athletes as the next one that is.
    first = F.coalesce(F.lag("minute").over(rising) + 1, F.lit(0))
    return (minutes.select("entry_year", "minute", first.alias("first"), F.sum("n").over(from_here).alias("athletes"))
            .select("entry_year", F.explode(F.sequence("first", "minute")).alias("buffer_minutes"), "athletes"))


def entry_take_up(race_results: DataFrame, clean_standards: DataFrame, clean_results: DataFrame,
                  entry_race: str = "Boston Marathon") -> DataFrame:
    """Qualified athletes per entry year and minutes under their limit, and how many of them then
    ran ``entry_race`` that year. Years without a finish there are left out."""
    entrants = clean_results.where(F.col("race") == entry_race).select(
        F.col("year").alias("entry_year"), "athlete_id", F.lit(True).alias("ran")).distinct()
    margins = entry_margins(race_results, clean_standards).join(
        entrants.select("entry_year").distinct(), "entry_year", "left_semi")
    ran = F.count_if("ran")
    return (margins.join(entrants, ["entry_year", "athlete_id"], "left")
            .groupBy("entry_year", F.col("minute").alias("buffer_minutes"))
            .agg(F.count(F.lit(1)).alias("qualified_athletes"), ran.alias("ran"),
                 (ran / F.count(F.lit(1))).alias("take_up")))


def races_to_first_qualification(judged: DataFrame) -> DataFrame:
    """Of the athletes who start an n-th race without having qualified, how many qualify there,
    and the share expected to have qualified by then if all kept racing (a Kaplan-Meier estimate,
    so athletes who stop early count only for the races they ran).

    All finishes of an athlete on one day are one race. The last window holds one row per race
    number.
    """
    races = judged.where(F.col("race_date").isNotNull()).groupBy("athlete_id", "race_date").agg(
        F.max("qualified").alias("qualified"))
    in_order = Window.partitionBy("athlete_id").orderBy("race_date")
    earlier = F.max("qualified").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbers = (races.select("qualified", F.row_number().over(in_order).alias("race_number"), earlier.alias("earlier"))
               .where(~F.coalesce("earlier", F.lit(False)))
               .groupBy("race_number").agg(F.count(F.lit(1)).alias("at_risk"),
                                           F.count_if("qualified").alias("first_qualified"))
               .withColumn("chance", F.col("first_qualified") / F.col("at_risk")))
    so_far = Window.orderBy("race_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return numbers.withColumn("share_qualified", 1 - F.product(1 - F.col("chance")).over(so_far))


def qualification_rate_by_course_month(judged: DataFrame) -> DataFrame:
    """Rate per calendar month of the race, beside the rate that the month's places alone would
    give: the mean over its finishes of their state's rate in all months. Finishes without a race
    date form one row without an expected rate."""
    state = Window.partitionBy("state", F.col("race_month").isNull())
    cells = (
        judged.groupBy(F.month("race_date").alias("race_month"), "state")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if("qualified").alias("passed"))
        .withColumn("state_rate", F.sum("passed").over(state) / F.sum("total").over(state))
    )
    total = F.sum("total")
    return cells.groupBy("race_month").agg(
        total.alias("total_runners"), F.sum("passed").alias("qualified_runners"), (F.sum("passed") / total).alias("rate"),
        F.when(F.col("race_month").isNotNull(), F.sum(F.col("total") * F.col("state_rate")) / total).alias("expected_rate"))


def athlete_improvement(judged: DataFrame) -> DataFrame:
    """Each athlete's races but the first, against the race before: change in seconds, and whether
    the athlete moved across the limit. All finishes of an athlete on one day are one race, with
    the best of them; finishes without a race date are left out."""
    races = judged.where(F.col("race_date").isNotNull()).groupBy("athlete_id", "race_date").agg(
        F.min("finish").alias("finish"), F.max("qualified").alias("qualified"))
    before = Window.partitionBy("athlete_id").orderBy("race_date")
    return races.select(
        "*", *[F.lag(c).over(before).alias(f"previous_{name}")
               for c, name in (("race_date", "date"), ("finish", "finish"), ("qualified", "qualified"))],
    ).where(F.col("previous_date").isNotNull()).select(
        "*", (F.col("finish") - F.col("previous_finish")).alias("change_seconds"),
        (F.col("qualified") != F.col("previous_qualified")).alias("crossed"))


def athlete_qualification_history(judged: DataFrame) -> DataFrame:
    """Per athlete: finishes, qualifying finishes, active years, first qualifying year and
    best finish."""
    q = F.col("qualified")
    return judged.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("finishes"),
        F.count_if(q).alias("qualified_finishes"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min(F.when(q, F.col("year"))).alias("first_qualified_year"),
        F.min("finish").alias("best_finish"))


def repeat_qualifiers(judged: DataFrame) -> DataFrame:
    """Number of athletes who qualified in exactly n distinct years, per n >= 1."""
    per_athlete = (judged.where(F.col("qualified")).select("athlete_id", "year").distinct()
                   .groupBy("athlete_id").agg(F.count(F.lit(1)).cast("int").alias("years_qualified")))
    return (per_athlete.groupBy("years_qualified").agg(F.count(F.lit(1)).alias("athletes"))
            .orderBy("years_qualified"))


def margin_percentiles_by_era(margins: DataFrame) -> DataFrame:
    """Exact lower median and 90th percentile of qualifiers' margins per year and era."""
    return (margins.where(F.col("qualified")).groupBy("year", "new_standard").agg(
                F.count(F.lit(1)).alias("qualifiers"),
                exact_lower_percentile("margin_seconds", 0.5).cast("int").alias("p50_margin"),
                exact_lower_percentile("margin_seconds", 0.9).cast("int").alias("p90_margin"))
            .orderBy("year", "new_standard"))


def finish_time_histogram(clean: DataFrame, bin_seconds: int = 600) -> DataFrame:
    """Clean finishes per gender in fixed-width bins; empty bins get no row."""
    bin_start = (F.floor(F.col("finish") / F.lit(bin_seconds)) * F.lit(bin_seconds)).cast("int")
    return (clean.groupBy("gender", bin_start.alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("finishes"))
            .orderBy("gender", "bin_start"))


def rates_by_edition_from_judged(judged: DataFrame) -> DataFrame:
    """Rate of every (race, year) straight from judged rows."""
    return qualifier_counts(judged, ("race", "year")).withColumn("rate", rate())
