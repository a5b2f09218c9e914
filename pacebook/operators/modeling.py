"""Grouped binomial logit model of qualifying, fitted with Spark ML.

Cells (successes out of total finishes per year, era, band, gender and race) are the model
rows; race is not a predictor unless asked for, but cells stay split by race. The design
is dummy-coded with the first level of each factor in ascending text order as baseline.

Before fitting, the Gram matrix X'X is built on Spark (each cell contributes the products
of its few nonzero terms) and a sequential rank check flags terms that are constant or a
linear combination of earlier terms; those are reported as aliased and left out of the
fit. A factor level without successes or without failures has no finite maximum
likelihood, so the fit refuses to run; a fit that hits its iteration cap also fails.
The fitted ``GeneralizedLinearRegression`` (binomial family, logit link, weighted by
finishes) iterates over a checkpointed design, never over the lineage of the results.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from pacebook.sources.tables import work_root
from pacebook.functions.statistics import (
    Z_95, aliased_terms, chi2_upper_p, is_separated, normal_two_sided_p,
)

COEFFICIENT_SCHEMA = StructType([
    StructField("term", StringType()), StructField("estimate", DoubleType()),
    StructField("std_error", DoubleType()), StructField("z_value", DoubleType()),
    StructField("p_value", DoubleType()), StructField("ci_lower", DoubleType()),
    StructField("ci_upper", DoubleType()), StructField("aliased", BooleanType()),
])

FIT_STATS_SCHEMA = StructType([
    StructField("cells", LongType()), StructField("trials", LongType()),
    StructField("df_model", IntegerType()), StructField("df_resid", IntegerType()),
    StructField("log_likelihood", DoubleType()), StructField("deviance", DoubleType()),
    StructField("null_deviance", DoubleType()), StructField("pearson_chi2", DoubleType()),
    StructField("aic", DoubleType()), StructField("pseudo_r2_cs", DoubleType()),
])

CATEGORICAL = ("gender", "age_group", "race")
MAX_ITERATIONS = 25
#: The fit counts years from here, as rounding of large numbers would keep it from settling.
FIRST_YEAR = 2000.0


class NoFiniteMaximum(ValueError):
    """The likelihood grows without bound (a level with no successes or no failures)."""


class NotConverged(RuntimeError):
    """The iteratively reweighted least squares fit reached its iteration cap."""


def glm_design(cells: DataFrame, *keys: str) -> DataFrame:
    """Model cells with a known era: successes, failures and predictors per cell, after any
    further ``keys`` of the cells."""
    return (cells.where(F.col("new_standard").isNotNull())
            .select(*keys, "year", "gender", "age_group", "race", "new_standard",
                    F.when(F.col("new_standard"), 1).otherwise(0).cast("int").alias("era"),
                    "total_runners", F.col("qualified_runners").alias("successes"),
                    (F.col("total_runners") - F.col("qualified_runners")).alias("failures")))


@dataclass(frozen=True)
class Term:
    """One model column: its reported name, its factor and its value as an expression."""

    name: str
    factor: str
    value: Column


def factor_levels(design: DataFrame, factors: tuple[str, ...]) -> dict[str, list[str]]:
    """Distinct levels of each categorical factor in ascending text order.

    Only distinct labels reach the driver, one small aggregate for all factors."""
    row = design.agg(*[F.sort_array(F.collect_set(f)).alias(f) for f in factors]).first()
    return {f: list(row[f]) if row is not None and row[f] is not None else [] for f in factors}


def model_terms(levels: dict[str, list[str]], with_race: bool = False) -> list[Term]:
    """intercept, year, gender[L], age_group[L], optionally race[L], new_standard[true]."""
    terms = [Term("intercept", "intercept", F.lit(1.0)), Term("year", "year", F.col("year").cast("double"))]
    for factor in ("gender", "age_group") + (("race",) if with_race else ()):
        for level in levels.get(factor, [])[1:]:
            terms.append(Term(f"{factor}[{level}]", factor,
                              (F.col(factor) == F.lit(level)).cast("double")))
    terms.append(Term("new_standard[true]", "new_standard", F.col("era").cast("double")))
    return terms


def nonzero_entries(levels: dict[str, list[str]], terms: list[Term]) -> Column:
    """Array of (index, value) for the nonzero design entries of a cell: at most one per
    factor, found by the level's position instead of testing every dummy column."""
    index = {t.name: i for i, t in enumerate(terms)}
    entries = [F.struct(F.lit(0).alias("i"), F.lit(1.0).alias("v")),
               F.struct(F.lit(index["year"]).alias("i"), F.col("year").cast("double").alias("v"))]
    for factor in CATEGORICAL:
        names = [f"{factor}[{lv}]" for lv in levels.get(factor, [])[1:] if f"{factor}[{lv}]" in index]
        if not names:
            continue
        offsets = F.create_map(*[x for n, lv in zip(names, levels[factor][1:])
                                 for x in (F.lit(lv), F.lit(index[n]))])
        pos = F.try_element_at(offsets, F.col(factor))
        entries.append(F.when(pos.isNotNull(), F.struct(pos.alias("i"), F.lit(1.0).alias("v"))))
    entries.append(F.when(F.col("era") == 1, F.struct(F.lit(index["new_standard[true]"]).alias("i"),
                                                      F.lit(1.0).alias("v"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def gram_matrix(design: DataFrame, levels: dict[str, list[str]], terms: list[Term]) -> np.ndarray:
    """X'X of the design, aggregated on Spark from the products of each cell's nonzero
    entries; only the p x p sums reach the driver."""
    entries = design.select(nonzero_entries(levels, terms).alias("entries"))
    return centred_year(sum_of_products(entries, len(terms)), [t.name for t in terms])


def sum_of_products(vectors: DataFrame, size: int, weight: Column | None = None) -> np.ndarray:
    """The weighted sum of v v' over sparse vectors, given as an array ``entries`` of (i, v)."""
    pairs = (vectors.select((F.lit(1.0) if weight is None else weight).alias("w"), "entries",
                            F.explode("entries").alias("a"))
             .select("w", "a", F.explode("entries").alias("b"))
             .groupBy(F.col("a.i").alias("i"), F.col("b.i").alias("j"))
             .agg(F.sum(F.col("w") * F.col("a.v") * F.col("b.v")).alias("s")))
    total = np.zeros((size, size))
    for r in pairs.collect():
        total[r["i"], r["j"]] = r["s"]
    return total


def centred_year(gram: np.ndarray, names: list[str]) -> np.ndarray:
    """The Gram matrix with years counted from near their mean.

    All sums are whole numbers, so the shift is exact; with calendar years as they are, a term
    that follows the year drowns in rounding.
    """
    if not {"intercept", "year"} <= set(names) or not gram[0, 0]:
        return gram
    i, j = names.index("intercept"), names.index("year")
    shift = np.eye(len(names))
    shift[i, j] = -round(gram[i, j] / gram[i, i])
    return shift.T @ gram @ shift


def check_finite_maximum(design: DataFrame, factors: tuple[str, ...]) -> None:
    """Raise when any level of a model factor has no successes or no failures."""
    labels = [F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level"))
              for f in factors]
    labels.append(F.struct(F.lit("all cells").alias("factor"), F.lit("").alias("level")))
    bad = (design.select(F.explode(F.array(*labels)).alias("l"), "successes", "failures")
           .groupBy("l").agg(F.sum("successes").alias("s"), F.sum("failures").alias("f"))
           .where((F.col("s") == 0) | (F.col("f") == 0)).limit(1).collect())
    if bad:
        lv = bad[0]["l"]
        raise NoFiniteMaximum(f"{lv['factor']} = {lv['level']} has no successes or no failures; "
                              "the model has no finite maximum likelihood")


@dataclass
class BinomialFit:
    """A fitted model: estimates per term (None where aliased) and fit statistics."""

    terms: list[Term]
    aliased: list[bool]
    estimates: list[float | None]
    std_errors: list[float | None]
    deviance: float
    aic: float
    rank: int
    model: object
    features: DataFrame


def _slopes(terms: list[Term], aliased: list[bool]) -> list[Column]:
    """Values of the non-aliased terms but the intercept; years count from ``FIRST_YEAR``."""
    return [t.value - F.lit(FIRST_YEAR) if t.name == "year" else t.value
            for t, a in zip(terms, aliased) if not a and t.name != "intercept"]


def model_features(terms: list[Term], aliased: list[bool]) -> Column:
    """Vector of the non-aliased terms but the intercept, which is Spark's own."""
    slopes = _slopes(terms, aliased)
    return array_to_vector(F.array(*slopes) if slopes else F.array().cast("array<double>"))


def fit_binomial(design: DataFrame, terms: list[Term], aliased: list[bool]) -> BinomialFit:
    """Fit the non-aliased terms with Spark ML; the intercept is Spark's own, and its
    estimate is turned back to calendar years after the fit.

    Cells weigh their share of all finishes. Spark starts from each cell's own rate as far as its
    weight allows, and from large cells without a qualifier the fit would run off to infinity.
    """
    finishes = float(design.agg(F.sum("total_runners")).first()[0] or 1)
    data = design.select(
        "*", model_features(terms, aliased).alias("_features"),
        (F.col("successes").cast("double") / F.col("total_runners").cast("double")).alias("_rate"),
        (F.col("total_runners") / F.lit(finishes)).alias("_weight"))
    glr = GeneralizedLinearRegression(
        family="binomial", link="logit", fitIntercept=True, maxIter=MAX_ITERATIONS, tol=1e-6,
        labelCol="_rate", featuresCol="_features", weightCol="_weight",
        predictionCol="_fitted", linkPredictionCol="_eta")
    model = glr.fit(data)
    if model.summary.numIterations >= MAX_ITERATIONS:
        raise NotConverged(f"the fit did not converge in {MAX_ITERATIONS} iterations")
    coef = np.append(model.intercept, model.coefficients.toArray())
    values = [F.lit(1.0), *_slopes(terms, aliased)]
    entries = F.array(*[F.struct(F.lit(i).alias("i"), v.alias("v")) for i, v in enumerate(values)])
    p = F.col("_fitted")
    information = sum_of_products(
        model.transform(data).withColumn("entries", F.filter(entries, lambda e: e["v"] != 0)),
        len(coef), F.col("total_runners") * p * (1 - p))
    calendar = np.eye(len(coef))
    active = [t.name for t, a in zip(terms, aliased) if not a]
    if "year" in active:
        calendar[0, active.index("year")] = -FIRST_YEAR
    se = np.sqrt(np.diag(calendar @ np.linalg.inv(information) @ calendar.T)).tolist()
    coef = (calendar @ coef).tolist()
    estimates: list[float | None] = []
    errors: list[float | None] = []
    k = 0
    for a in aliased:
        if a:
            estimates.append(None)
            errors.append(None)
        else:
            estimates.append(coef[k])
            errors.append(se[k])
            k += 1
    whole = model.evaluate(data.withColumn("_weight", F.col("total_runners").cast("double")))
    return BinomialFit(terms, aliased, estimates, errors, float(whole.deviance),
                       float(whole.aic), len(coef), model, data)


def coefficient_rows(fit: BinomialFit) -> list[tuple]:
    rows = []
    for t, a, b, se in zip(fit.terms, fit.aliased, fit.estimates, fit.std_errors):
        if a or b is None or se is None:
            rows.append((t.name, None, None, None, None, None, None, bool(a)))
            continue
        z = b / se if se > 0 else None
        rows.append((t.name, b, se, z, normal_two_sided_p(z), b - Z_95 * se, b + Z_95 * se, False))
    return rows


@dataclass
class QualificationModel:
    """Everything the model reports share: design, levels, terms, Gram and full fit."""

    design: DataFrame
    levels: dict[str, list[str]]
    terms: list[Term]
    gram: np.ndarray
    fit: BinomialFit


def fit_qualification_model(cells: DataFrame, with_race: bool = False) -> QualificationModel:
    """Checkpoint the design, flag aliased terms, check for a finite maximum and fit."""
    work_root(cells.sparkSession)
    design = glm_design(cells).checkpoint(eager=True)
    levels = factor_levels(design, CATEGORICAL)
    terms = model_terms(levels, with_race)
    gram = gram_matrix(design, levels, terms)
    aliased = aliased_terms(gram)
    factors = tuple(dict.fromkeys(("era" if t.factor == "new_standard" else t.factor)
                                  for t, a in zip(terms, aliased)
                                  if not a and t.factor in CATEGORICAL + ("new_standard",)))
    check_finite_maximum(design, factors)
    return QualificationModel(design, levels, terms, gram, fit_binomial(design, terms, aliased))


def glm_coefficients(spark: SparkSession, model: QualificationModel) -> DataFrame:
    """One row per term: estimate, standard error, z, p, 95% interval and aliasing."""
    return spark.createDataFrame(coefficient_rows(model.fit), COEFFICIENT_SCHEMA)


def _deviance_part(k: Column, n: Column, p: Column) -> Column:
    """2 [k ln(k / n p) + (n - k) ln((n - k) / (n - n p))] with 0 ln 0 = 0."""
    first = F.when(k > 0, k * F.log(k / (n * p))).otherwise(F.lit(0.0))
    second = F.when(n - k > 0, (n - k) * F.log((n - k) / (n - n * p))).otherwise(F.lit(0.0))
    return F.lit(2.0) * (first + second)


def scored_cells(model: QualificationModel) -> DataFrame:
    """Design cells with the fitted probability ``_p`` and linear predictor ``_eta``."""
    return model.fit.model.transform(model.fit.features).withColumnRenamed("_fitted", "_p")


def glm_fit_stats(spark: SparkSession, model: QualificationModel) -> DataFrame:
    """Sizes, degrees of freedom, likelihood, deviances, Pearson chi-square, AIC and the
    Cox-Snell pseudo-R-squared of the fit."""
    n = F.col("total_runners").cast("double")
    k = F.col("successes").cast("double")
    p = F.col("_p")
    totals = model.design.agg(F.count(F.lit(1)).alias("cells"), F.sum("total_runners").alias("trials"),
                              F.sum("successes").alias("k")).first()
    null_p = totals["k"] / totals["trials"]
    agg = scored_cells(model).agg(
        F.sum((k - n * p) * (k - n * p) / (n * p * (F.lit(1.0) - p))).alias("pearson"),
        F.sum(_deviance_part(k, n, F.lit(null_p))).alias("null_dev")).first()
    rank = model.fit.rank
    cells = int(totals["cells"])
    aic = model.fit.aic
    row = (cells, int(totals["trials"]), rank - 1, cells - rank, rank - aic / 2.0, model.fit.deviance,
           float(agg["null_dev"]), float(agg["pearson"]), aic,
           1.0 - math.exp((model.fit.deviance - float(agg["null_dev"])) / cells))
    return spark.createDataFrame([row], FIT_STATS_SCHEMA)


CELL_COLUMNS = ("year", "new_standard", "age_group", "gender", "race")


def glm_predicted_rates(model: QualificationModel) -> DataFrame:
    """Every model cell with its fitted probability and expected qualifiers."""
    return scored_cells(model).select(
        *CELL_COLUMNS, "total_runners",
        (F.col("successes").cast("double") / F.col("total_runners")).alias("observed_rate"),
        F.col("_p").alias("predicted_rate"),
        (F.col("total_runners") * F.col("_p")).alias("expected_qualified"))


def glm_pearson_residuals(model: QualificationModel) -> DataFrame:
    """Per-cell Pearson and signed deviance residuals."""
    n = F.col("total_runners").cast("double")
    k = F.col("successes").cast("double")
    p = F.col("_p")
    return scored_cells(model).select(
        *CELL_COLUMNS,
        ((k - n * p) / F.sqrt(n * p * (F.lit(1.0) - p))).alias("pearson_residual"),
        (F.signum(k - n * p) * F.sqrt(F.greatest(_deviance_part(k, n, p), F.lit(0.0))))
        .alias("deviance_residual"))


LRT_SCHEMA = StructType([
    StructField("factor", StringType()), StructField("df", IntegerType()),
    StructField("lr_statistic", DoubleType()), StructField("p_value", DoubleType()),
])


def glm_likelihood_ratio_tests(spark: SparkSession, model: QualificationModel) -> DataFrame:
    """Drop each of year, gender, age band and era in turn, refit on the same cells and
    compare deviances; aliasing is re-checked for every reduced design."""
    rows = []
    for factor in ("year", "gender", "age_group", "new_standard"):
        df = sum(1 for t, a in zip(model.terms, model.fit.aliased) if t.factor == factor and not a)
        if df == 0:
            rows.append((factor, 0, None, None))
            continue
        keep = [i for i, t in enumerate(model.terms) if t.factor != factor]
        reduced_terms = [model.terms[i] for i in keep]
        reduced_alias = aliased_terms(model.gram[np.ix_(keep, keep)])
        reduced = fit_binomial(model.design, reduced_terms, reduced_alias)
        lr = max(reduced.deviance - model.fit.deviance, 0.0)
        rows.append((factor, df, lr, chi2_upper_p(lr, df)))
    return spark.createDataFrame(rows, LRT_SCHEMA)


ODDS_SCHEMA_COLUMNS = ("gender", "age_group", "new_qualified", "new_failed", "old_qualified",
                       "old_failed", "log_odds_ratio", "std_error")


def era_odds_ratio(design: DataFrame) -> DataFrame:
    """Closed-form log odds ratio (new vs old standard) overall and per gender and band."""
    era = F.col("era") == 1

    def total(c: str, cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("long")

    counts = design.groupingSets([["gender", "age_group"], []], "gender", "age_group").agg(
        total("successes", era).alias("a"), total("failures", era).alias("b"),
        total("successes", ~era).alias("c"), total("failures", ~era).alias("d"))
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    ok = (F.col("a") > 0) & (F.col("b") > 0) & (F.col("c") > 0) & (F.col("d") > 0)
    return counts.select(
        "gender", "age_group", F.col("a").alias("new_qualified"), F.col("b").alias("new_failed"),
        F.col("c").alias("old_qualified"), F.col("d").alias("old_failed"),
        F.when(ok, F.log((a * d) / (b * c))).alias("log_odds_ratio"),
        F.when(ok, F.sqrt(1.0 / a + 1.0 / b + 1.0 / c + 1.0 / d)).alias("std_error"))


# Per-race models -------------------------------------------------------------------------

PER_RACE_SCHEMA = StructType([StructField("race", StringType())] + list(COEFFICIENT_SCHEMA.fields))


def _irls(x: np.ndarray, k: np.ndarray, n: np.ndarray, max_iter: int = 200,
          tol: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """Newton / IRLS fit of a weighted binomial logit that has a finite maximum: estimates and
    their covariance. A fit that does not settle raises :class:`NotConverged`."""
    mu = (k + 0.5) / (n + 1.0)
    eta = np.log(mu / (1.0 - mu))
    dev_old = None
    for _ in range(max_iter):
        w = n * mu * (1.0 - mu)
        z = eta + (k - n * mu) / w
        xtwx = x.T @ (w[:, None] * x)
        beta = np.linalg.solve(xtwx, x.T @ (w * z))
        eta = x @ beta
        mu = 1.0 / (1.0 + np.exp(-eta))
        mu = np.clip(mu, 1e-12, 1.0 - 1e-12)
        with np.errstate(divide="ignore", invalid="ignore"):
            dev = 2.0 * np.sum(np.where(k > 0, k * np.log(k / (n * mu)), 0.0)
                               + np.where(n - k > 0, (n - k) * np.log((n - k) / (n - n * mu)), 0.0))
        if dev_old is not None and abs(dev - dev_old) / (abs(dev) + 0.1) < tol:
            w = n * mu * (1.0 - mu)
            cov = np.linalg.inv(x.T @ (w[:, None] * x))
            return beta, cov
        dev_old = dev
    raise NotConverged(f"the fit of one race did not converge in {max_iter} iterations")


def _race_model(cells: pd.DataFrame) -> pd.DataFrame:
    """Fit one race's cells; a single cell or no finite maximum gives a NULL intercept."""
    race = cells["race"].iloc[0]
    empty = pd.DataFrame([(race, "intercept", None, None, None, None, None, None, False)],
                         columns=PER_RACE_SCHEMA.names)
    if len(cells) < 2:
        return empty
    k = cells["successes"].to_numpy(dtype=float)
    n = cells["total_runners"].to_numpy(dtype=float)
    names = ["intercept", "year"]
    cols = [np.ones(len(cells)), cells["year"].to_numpy(float) - cells["year"].min()]
    for factor in ("gender", "age_group"):
        for level in sorted(cells[factor].unique())[1:]:
            names.append(f"{factor}[{level}]")
            cols.append((cells[factor] == level).to_numpy(float))
    names.append("new_standard[true]")
    cols.append(cells["era"].to_numpy(float))
    x_all = np.column_stack(cols)
    aliased = aliased_terms(x_all.T @ x_all)
    active = [i for i, a in enumerate(aliased) if not a]
    if is_separated(x_all[:, active], k, n):
        return empty
    beta, cov = _irls(x_all[:, active], k, n)
    if not aliased[1]:  # years were counted from the race's first
        back = np.eye(len(beta))
        back[0, 1] = -float(cells["year"].min())
        beta, cov = back @ beta, back @ cov @ back.T
    se = np.sqrt(np.diag(cov))
    rows, j = [], 0
    for i, name in enumerate(names):
        if aliased[i]:
            rows.append((race, name, None, None, None, None, None, None, True))
            continue
        b, s = float(beta[j]), float(se[j])
        j += 1
        z = b / s
        rows.append((race, name, b, s, z, normal_two_sided_p(z), b - Z_95 * s, b + Z_95 * s, False))
    return pd.DataFrame(rows, columns=PER_RACE_SCHEMA.names)


def glm_per_race(design: DataFrame) -> DataFrame:
    """The model fitted separately for every race, in parallel across races.

    Each group holds one race's cells (at most years x eras x bands x genders rows,
    whatever the number of results), so the grouped pandas fit stays small per task.
    """
    _ship_by_value()
    cols = ["race", "year", "gender", "age_group", "era", "total_runners", "successes"]
    return design.select(*cols).groupBy("race").applyInPandas(_race_model, PER_RACE_SCHEMA)


def _ship_by_value() -> None:
    """Pickle the per-race fit and its helpers by value, so Python workers run it even
    where this package is not installed on the executors."""
    from pyspark import cloudpickle

    from pacebook.functions import statistics

    for module in (sys.modules[__name__], statistics):
        cloudpickle.register_pickle_by_value(module)
