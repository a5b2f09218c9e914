"""Sketch-based variants for very large inputs: quantiles from Spark's Greenwald-Khanna
sketch at a given rank error and distinct counts from HyperLogLog++. Both sketches are
mergeable, so they aggregate partially on every partition before a small final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacebook.rules import DEFAULT_RULES, Rules


def sketch_accuracy(rules: Rules) -> int:
    """Sketch accuracy parameter for the stated rank error.

    Spark's sketch can overshoot its nominal error on small groups, so it runs ten times
    tighter than the stated error; memory still grows only with 1/error, not with rows.
    """
    return int(round(10.0 / rules.sketch_rank_error))


def approx_margin_percentiles(margins: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sketch median and 90th percentile of qualifiers' margins per year and era."""
    q = F.percentile_approx("margin_seconds", [0.5, 0.9], sketch_accuracy(rules))
    return (margins.where(F.col("qualified")).groupBy("year", "new_standard")
            .agg(F.count(F.lit(1)).alias("qualifiers"), q.alias("_q"))
            .select("year", "new_standard", "qualifiers",
                    F.col("_q")[0].cast("int").alias("p50_margin"),
                    F.col("_q")[1].cast("int").alias("p90_margin"))
            .orderBy("year", "new_standard"))


def approx_median_finish_by_race(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Exact finish count and sketch median finish of every race over all years."""
    return (clean.groupBy("race").agg(
                F.count(F.lit(1)).alias("finishes"),
                F.percentile_approx("finish", 0.5, sketch_accuracy(rules)).cast("int").alias("median_finish"))
            .orderBy("race"))


def approx_distinct_athletes(clean: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Exact finishes and HyperLogLog++ distinct athletes per race edition.

    The estimate is clamped to [1, finishes], bounds that hold for the exact count.
    """
    est = F.approx_count_distinct("athlete_id", rsd=relative_sd)
    return (clean.groupBy("race", "year").agg(F.count(F.lit(1)).alias("finishes"),
                                              est.alias("_est"))
            .select("race", "year", "finishes",
                    F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("finishes"))
                    .cast("long").alias("athletes_estimate"))
            .orderBy("race", "year"))
