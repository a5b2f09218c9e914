"""Binomial counts of finishes and qualifying finishes.

The five-key cells are the only aggregate that scans the judged results; every coarser
aggregate re-sums the cells, which are orders of magnitude smaller than the results.
Partial aggregation before the shuffle absorbs the skew of very large races.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEYS = ("year", "new_standard", "age_group", "gender", "race")


def qualifier_counts(judged: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """total_runners (rows) and qualified_runners (rows with qualified true) per key."""
    return judged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_runners"),
        F.count_if(F.col("qualified")).alias("qualified_runners"))


def resum(counts: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Re-sum finer counts to coarser keys; sums of counts stay exact longs."""
    return counts.groupBy(*keys).agg(
        F.sum("total_runners").cast("long").alias("total_runners"),
        F.sum("qualified_runners").cast("long").alias("qualified_runners"))


def rate(qualified: str = "qualified_runners", total: str = "total_runners") -> Column:
    """Unrounded qualified / total as a double."""
    return F.col(qualified).cast("double") / F.col(total).cast("double")


def qualifier_cells(judged: DataFrame) -> DataFrame:
    """Counts per year, era, age band, gender and race, by year, race, band, gender."""
    return (qualifier_counts(judged, CELL_KEYS)
            .orderBy("year", "race", "age_group", "gender", "new_standard"))


def qualifiers_by_year(cells: DataFrame) -> DataFrame:
    """Counts per year and era (NULL era first, then false, then true)."""
    return resum(cells, ("year", "new_standard")).orderBy("year", "new_standard")


def qualifiers_by_age_gender(cells: DataFrame) -> DataFrame:
    """Counts per gender and age band, ordered by both as plain text."""
    return resum(cells, ("gender", "age_group")).orderBy("gender", "age_group")


def qualifiers_by_race(cells: DataFrame) -> DataFrame:
    """Counts per race over all years, largest first, ties by race."""
    return (resum(cells, ("race",))
            .orderBy(F.col("total_runners").desc(), F.col("race").asc()))


def rates_by_race_year(cells: DataFrame) -> DataFrame:
    """Rate of every race edition present."""
    return (resum(cells, ("race", "year")).withColumn("rate", rate())
            .orderBy("race", "year"))


def era_rates_by_age_gender(cells: DataFrame) -> DataFrame:
    """Rate per gender, age band and era (NULL era its own group)."""
    return (resum(cells, ("gender", "age_group", "new_standard")).withColumn("rate", rate())
            .orderBy("gender", "age_group", "new_standard"))


# Grouping sets of the rollup, named, with the keys each one groups by.
ROLLUP_SETS = (
    ("year_era", ("year", "new_standard")),
    ("age_gender", ("gender", "age_group")),
    ("race", ("race",)),
    ("cell", CELL_KEYS),
    ("total", ()),
)


def qualifier_rollup(cells: DataFrame) -> DataFrame:
    """All four aggregates and the grand total as one grouping-sets table.

    Runs over the cells, not the results, so the grouping-sets expansion multiplies only
    the small cell table. ``grouping_id`` tells a key left out of a set from a NULL key.
    """
    sets = [[F.col(k) for k in keys] for _, keys in ROLLUP_SETS]
    gid = F.grouping_id(*[F.col(k) for k in CELL_KEYS])
    grouped = cells.groupingSets(sets, *[F.col(k) for k in CELL_KEYS]).agg(
        gid.alias("_gid"),
        F.sum("total_runners").cast("long").alias("total_runners"),
        F.sum("qualified_runners").cast("long").alias("qualified_runners"))
    name = None
    for set_name, keys in ROLLUP_SETS:
        bits = sum(1 << (len(CELL_KEYS) - 1 - i) for i, k in enumerate(CELL_KEYS) if k not in keys)
        name = (F.when(F.col("_gid") == bits, F.lit(set_name)) if name is None
                else name.when(F.col("_gid") == bits, F.lit(set_name)))
    return grouped.select(name.alias("grouping_set"), *CELL_KEYS, "total_runners",
                          "qualified_runners")
