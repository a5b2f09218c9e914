"""Does race location, year or age group matter for qualifying?

One binomial logit model with gender, age band, location and era answers for all three. Athletes
finish many races, and their finishes resemble each other, so the usual standard errors would be
too small. The estimates' covariance is therefore taken from sums over athletes (a sandwich
estimate clustered by athlete), and each factor gets a Wald test.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacebook.functions.statistics import chi2_upper_p
from pacebook.operators.aggregates import CELL_KEYS, qualifier_counts
from pacebook.operators.modeling import (
    QualificationModel, fit_qualification_model, glm_design, model_features, nonzero_entries, scored_cells,
    sum_of_products,
)
from pacebook.rules import DEFAULT_RULES, Rules
from pacebook.sources.tables import work_root

TEST_SCHEMA = "factor string, df int, wald double, p_value double"


def clustered_covariance(model: QualificationModel, athlete_cells: DataFrame) -> np.ndarray:
    """Covariance of the non-aliased estimates, allowing for finishes of one athlete to depend on
    each other. Years count from near their mean, which changes the intercept only.

    ``athlete_cells`` holds model cells per athlete. An athlete's scores have at most one value per
    term, and only sums over pairs of terms reach the driver.
    """
    middle = model.design.agg(F.round(F.avg("year")).cast("int")).first()[0]
    entries = nonzero_entries(model.levels, model.terms)
    size = len(model.terms)

    def vectors(scored: DataFrame) -> DataFrame:
        return scored.withColumn("year", F.col("year") - F.lit(middle)).withColumn("entries", entries)

    p = F.col("_p")
    information = sum_of_products(vectors(scored_cells(model)), size, F.col("total_runners") * p * (1 - p))
    fitted = model.fit.model.transform(
        athlete_cells.withColumn("_features", model_features(model.terms, model.fit.aliased)))
    scores = (vectors(fitted.withColumnRenamed("_fitted", "_p"))
              .select("athlete_id", (F.col("successes") - F.col("total_runners") * p).alias("rest"), F.inline("entries"))
              .groupBy("athlete_id", "i").agg(F.sum(F.col("rest") * F.col("v")).alias("v"))
              .groupBy("athlete_id").agg(F.collect_list(F.struct("i", "v")).alias("entries")))
    active = np.flatnonzero(~np.array(model.fit.aliased))
    bread = np.linalg.inv(information[np.ix_(active, active)])
    return bread @ sum_of_products(scores, size)[np.ix_(active, active)] @ bread


def hypothesis_tests(spark: SparkSession, judged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Wald tests of location, year and age group over finishes with a known era.

    A finish without a state belongs to the location that stands for missing states. The model's
    race terms hold the location here.
    """
    work_root(spark)
    located = judged.where(F.col("new_standard").isNotNull()).withColumn(
        "race", F.coalesce("state", F.lit(rules.missing_state)))
    counts = qualifier_counts(located, ("athlete_id", *CELL_KEYS)).checkpoint()
    cells = counts.groupBy(*CELL_KEYS).agg(F.sum("total_runners").alias("total_runners"),
                                           F.sum("qualified_runners").alias("qualified_runners"))
    model = fit_qualification_model(cells, with_race=True)
    covariance = clustered_covariance(model, glm_design(counts, "athlete_id"))
    kept = [(t.factor, b) for t, b, aliased in zip(model.terms, model.fit.estimates, model.fit.aliased) if not aliased]
    rows = []
    for name, factor in (("location", "race"), ("year", "year"), ("age_group", "age_group")):
        at = [i for i, (f, _) in enumerate(kept) if f == factor]
        if not at:
            rows.append((name, 0, None, None))
            continue
        b = np.array([kept[i][1] for i in at])
        wald = float(b @ np.linalg.solve(covariance[np.ix_(at, at)], b))
        rows.append((name, len(at), wald, chi2_upper_p(wald, len(at))))
    return spark.createDataFrame(rows, TEST_SCHEMA)
