"""The tables behind the four report charts, computed on Spark from the aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacebook.operators.aggregates import rate
from pacebook.rules import DEFAULT_RULES, Rules


def report_year(by_year: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(year text, standard label, qualified_runners), one row per year-and-era row.

    A NULL era carries the old label, as a falsy flag would, and rows are not merged.
    """
    label = (F.when(F.col("new_standard"), F.lit(rules.new_standard_label))
             .otherwise(F.lit(rules.old_standard_label)))
    return (by_year.orderBy("year", "new_standard")
            .select(F.col("year").cast("string").alias("year"), label.alias("standard"),
                    "qualified_runners"))


def report_age_gender(by_age_gender: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Qualifiers per listed age band with one column per gender, youngest band first.

    Labels outside the band list are dropped, absent bands are not added, and a gender
    with no row (even one wholly absent) shows 0.
    """
    bands = F.array(*[F.lit(b) for b in rules.age_bands])
    ranked = (by_age_gender.withColumn("age_rank", F.array_position(bands, F.col("age_group")).cast("int"))
              .where(F.col("age_rank") > 0))
    pivoted = (ranked.groupBy("age_rank", "age_group")
               .pivot("gender", list(rules.valid_genders)).agg(F.sum("qualified_runners")))
    return pivoted.select(
        "age_rank", "age_group",
        *[F.coalesce(F.col(g), F.lit(0)).cast("long").alias(g) for g in rules.valid_genders]
    ).orderBy("age_rank")


def report_large_races(by_race: DataFrame, rules: Rules = DEFAULT_RULES,
                       min_runners: int | None = None, excluded: str | None = None) -> DataFrame:
    """Rates of races with more than ``min_runners`` finishes, without the excluded race
    (a NULL race is kept), lowest rate first."""
    min_runners = rules.large_race_runners if min_runners is None else min_runners
    excluded = rules.excluded_race if excluded is None else excluded
    return (by_race.where(F.col("total_runners") > F.lit(min_runners))
            .where(~F.col("race").eqNullSafe(F.lit(excluded)))
            .select("race", "total_runners", "qualified_runners", rate().alias("qualification_rate"))
            .orderBy("qualification_rate", "race"))


def sizeable_cells(cells: DataFrame, min_runners: int) -> DataFrame:
    """Cells with at least ``min_runners`` finishes, with their rate."""
    return (cells.where(F.col("total_runners") >= F.lit(min_runners))
            .withColumn("rate", rate()))


def mean_cell_rates(cells: DataFrame, rules: Rules = DEFAULT_RULES,
                    min_runners: int | None = None) -> DataFrame:
    """Unweighted mean of sizeable cell rates per race, gender and age band."""
    min_runners = rules.sizeable_cell_runners if min_runners is None else min_runners
    return (sizeable_cells(cells, min_runners)
            .groupBy("race", "gender", "age_group")
            .agg(F.avg("rate").alias("mean_rate"), F.count(F.lit(1)).alias("cells"))
            .orderBy("race", "gender", "age_group"))


DOMAINS = ("race", "gender", "age_group")


def report_domains(cells: DataFrame, rules: Rules = DEFAULT_RULES,
                   min_runners: int | None = None) -> DataFrame:
    """Distinct races, genders and age bands of sizeable cells with their text-order rank.

    A domain holds distinct labels only, so each window partition is bounded by the number
    of races or bands, never by the number of results.
    """
    min_runners = rules.sizeable_cell_runners if min_runners is None else min_runners
    sized = sizeable_cells(cells, min_runners)
    values = None
    for d in DOMAINS:
        part = sized.select(F.lit(d).alias("domain"), F.col(d).alias("value")).distinct()
        values = part if values is None else values.unionByName(part)
    order = Window.partitionBy("domain").orderBy("value")
    return (values.withColumn("position", F.row_number().over(order).cast("int"))
            .orderBy("domain", "position"))


def report_rate_grid(cells: DataFrame, rules: Rules = DEFAULT_RULES,
                     min_runners: int | None = None) -> DataFrame:
    """Mean cell rate for every race x gender x age band of the domains, 0.0 where the
    combination has no sizeable cell.

    The gender and band axes are a few distinct labels, gathered as sorted arrays by one scalar
    subquery. Each race holds its rates in a map of at most genders x bands entries, which is read
    at every point of the axes, so the grid needs neither a cross join nor a join back.
    """
    means = mean_cell_rates(cells, rules, min_runners)
    # The always true test on the rate keeps the subquery's input equal to the grid's, so that both share its shuffle.
    axes = means.where(F.col("mean_rate") >= 0).agg(F.struct(
        F.sort_array(F.collect_set("gender")).alias("genders"),
        F.sort_array(F.collect_set("age_group")).alias("bands"))).scalar()
    point = F.struct("gender", "age_group")
    return (means.groupBy("race").agg(F.map_from_entries(F.collect_list(F.struct(point, "mean_rate"))).alias("rates"))
            .select("race", "rates", F.explode(axes.getField("genders")).alias("gender"))
            .select("race", "rates", "gender", F.explode(axes.getField("bands")).alias("age_group"))
            .select("race", "gender", "age_group",
                    F.coalesce(F.try_element_at("rates", point), F.lit(0.0)).alias("mean_rate"))
            .orderBy("race", "gender", "age_group"))
