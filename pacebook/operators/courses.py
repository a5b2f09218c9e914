"""How fast each race's course is, told apart from who runs it.

The model is ln(finish) = race effect + athlete effect, fitted by least squares over all finishes.
For given race effects the best athlete effects are means, so these drop out, and a system of equations
between races is left. Spark sums it up from one row per athlete and race. Races are a small dimension, so
the sums of their pairs are solved in the calling process; athletes and finishes never get there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from pacebook.sources.tables import work_root

COURSE_FACTORS = StructType(
    [StructField("race", StringType())] + [StructField(c, LongType()) for c in ("finishes", "athletes", "linked_races")]
    + [StructField("pace_factor", DoubleType())])


def _linked(weights: np.ndarray) -> np.ndarray:
    """A group number for every race; races with a weight between them share it."""
    group = np.full(len(weights), -1)
    for first in range(len(weights)):
        if group[first] < 0:
            reached = np.zeros(len(weights), bool)
            reached[first] = True
            edge = reached
            while edge.any():
                edge = (weights[edge] != 0).any(axis=0) & ~reached
                reached = reached | edge
            group[reached] = first
    return group


def course_pace_factors(clean_results: DataFrame, most_races: int = 5000) -> DataFrame:
    """Rows (race, finishes, athletes, linked_races, pace_factor), one per race over all years.

    A factor of 1.03 means that the same runners take 3% longer than on the average course of the race's
    group, weighted by finishes. Races are in one group if runners link them, directly or through other races; factors
    of different groups don't compare, and a race on its own has the factor 1. Runners of a single race
    don't change the factors within a group but for their common mean. A NULL race is a race of its own. More
    than ``most_races`` races are refused, as the equations between them would not fit in memory.
    """
    work_root(clean_results.sparkSession)
    runs = clean_results.groupBy("athlete_id", "race").agg(F.count("*").alias("n"), F.sum(F.log("finish")).alias("total")).checkpoint()
    races = runs.groupBy("race").agg(F.sum("n").alias("finishes"), F.count("*").alias("athletes")).orderBy("race").limit(most_races + 1).collect()
    if len(races) > most_races:
        raise ValueError(f"more than {most_races} races")
    place = {r.race: i for i, r in enumerate(races)}

    # An athlete has at most one row per race, however many finishes.
    athletes = runs.groupBy("athlete_id").agg(
        F.collect_list(F.struct("race", "n", "total")).alias("runs"), F.sum("n").alias("all"), (F.sum("total") / F.sum("n")).alias("mean"),
    ).where(F.size("runs") > 1)
    one = athletes.select("runs", "all", "mean", F.explode("runs").alias("one"))
    left_over = one.groupBy("one.race").agg(F.sum(F.col("one.total") - F.col("one.n") * F.col("mean")).alias("y"), F.sum("one.n").alias("n"))
    shared = one.select("one", "all", F.explode("runs").alias("other")).groupBy(F.col("one.race").alias("race"), F.col("other.race").alias("other")).agg(
        F.sum(F.col("one.n") * F.col("other.n") / F.col("all")).alias("weight"))

    y, weights, own = np.zeros(len(races)), np.zeros((len(races), len(races))), np.zeros(len(races))
    for r in left_over.collect():
        y[place[r.race]], own[place[r.race]] = r.y, r.n
    for r in shared.collect():
        weights[place[r.race], place[r.other]] = r.weight
    finishes, effects, group = np.array([r.finishes for r in races], float), np.zeros(len(races)), _linked(weights)
    for k in np.unique(group):
        members = np.flatnonzero(group == k)
        if len(members) > 1:
            equations = np.diag(own[members]) - weights[np.ix_(members, members)]
            found = np.linalg.lstsq(equations, y[members], rcond=None)[0]
            effects[members] = found - np.average(found, weights=finishes[members])
    sizes = {k: int((group == k).sum()) for k in np.unique(group)}
    rows = [(r.race, r.finishes, r.athletes, sizes[group[i]], float(np.exp(effects[i]))) for i, r in enumerate(races)]
    return clean_results.sparkSession.createDataFrame(rows, COURSE_FACTORS)
