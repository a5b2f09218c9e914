"""The qualification model against a small worked fixture with known estimates."""

from __future__ import annotations

import math

import pytest

from pacebook.functions.statistics import aliased_terms, chi2_upper_p, normal_two_sided_p
from pacebook.operators import modeling

# Made-up cells: (year, gender, age_group, new_standard, total_runners, qualified_runners).
FIXTURE = [
    (2023, "F", "20-24", False, 100, 12), (2023, "M", "20-24", False, 120, 10),
    (2023, "F", "40-44", False, 80, 16), (2024, "M", "40-44", False, 150, 27),
    (2024, "F", "20-24", True, 90, 7), (2024, "M", "20-24", False, 110, 12),
    (2024, "F", "40-44", True, 70, 11), (2025, "M", "40-44", True, 130, 19),
    (2025, "F", "20-24", True, 60, 6), (2025, "M", "20-24", True, 40, 0),
]

EXPECTED = {
    "intercept": (-421.1109, 622.9700, 0.499058),
    "year": (0.207148, 0.307950, 0.501159),
    "gender[M]": (-0.387037, 0.310117, 0.212019),
    "age_group[40-44]": (0.759608, 0.205433, 0.000218),
    "new_standard[true]": (-0.629020, 0.429781, 0.143308),
}


def _cells(spark, rows, race="Lakefront Marathon"):
    return spark.createDataFrame(
        [(y, era, band, g, race, n, k) for (y, g, band, era, n, k) in rows],
        "year int, new_standard boolean, age_group string, gender string, race string, "
        "total_runners bigint, qualified_runners bigint")


@pytest.fixture(scope="module")
def model(spark):
    return modeling.fit_qualification_model(_cells(spark, FIXTURE))


def test_coefficients_match_fixture(spark, model):
    rows = {r["term"]: r for r in modeling.glm_coefficients(spark, model).collect()}
    assert list(rows) == list(EXPECTED)
    for term, (est, se, p) in EXPECTED.items():
        r = rows[term]
        tol = 1e-6 * abs(est) if term == "intercept" else 1e-5
        assert r["estimate"] == pytest.approx(est, abs=max(tol, 5e-5))
        assert r["std_error"] == pytest.approx(se, rel=1e-4)
        assert r["p_value"] == pytest.approx(p, abs=2e-6)
        assert r["ci_lower"] == pytest.approx(r["estimate"] - 1.959964 * r["std_error"], rel=1e-6)
        assert r["aliased"] is False


@pytest.fixture(scope="module")
def few_and_many(spark):
    """Models of the same rates over few and over many finishes."""
    # Made-up cells: women of 40-44 qualify, men of that band never do.
    rows = [(y, g, b, e, n, 0 if (g, b) == ("M", "40-44") else k) for (y, g, b, e, n, k) in FIXTURE]
    return [modeling.fit_qualification_model(_cells(spark, [(*r[:4], r[4] * times, r[5] * times) for r in rows]))
            for times in (1, 1_000_000)]


def test_many_finishes_without_a_qualifier_do_not_stop_the_fit(spark, few_and_many):
    few, many = (modeling.glm_coefficients(spark, m).collect() for m in few_and_many)
    for a, b in zip(few, many, strict=True):
        assert (b.term, b.estimate, b.std_error * 1000) == (
            a.term, pytest.approx(a.estimate, rel=1e-5), pytest.approx(a.std_error, rel=1e-5))


def test_fit_stats_match_fixture(spark, model):
    s = modeling.glm_fit_stats(spark, model).first()
    assert (s["cells"], s["trials"], s["df_model"], s["df_resid"]) == (10, 950, 4, 5)
    assert s["deviance"] == pytest.approx(6.130201, abs=1e-5)
    assert s["null_deviance"] == pytest.approx(23.944521, abs=1e-5)
    assert s["aic"] == pytest.approx(53.963595, abs=1e-5)
    assert s["log_likelihood"] == pytest.approx(-21.981798, abs=1e-5)
    assert s["pearson_chi2"] == pytest.approx(3.513531, abs=1e-5)
    assert s["pseudo_r2_cs"] == pytest.approx(1 - math.exp((6.130201 - 23.944521) / 10), abs=1e-6)


def test_residuals_and_predictions_obey_their_laws(spark, model):
    stats = modeling.glm_fit_stats(spark, model).first()
    res = modeling.glm_pearson_residuals(model).collect()
    assert sum(r["pearson_residual"] ** 2 for r in res) == pytest.approx(stats["pearson_chi2"], rel=1e-9)
    assert sum(r["deviance_residual"] ** 2 for r in res) == pytest.approx(stats["deviance"], rel=1e-6)
    pred = modeling.glm_predicted_rates(model).collect()
    assert sum(r["expected_qualified"] for r in pred) == pytest.approx(sum(k for *_, k in FIXTURE), rel=1e-6)
    for g in ("F", "M"):
        want = sum(k for (_, gg, _, _, _, k) in FIXTURE if gg == g)
        assert sum(r["expected_qualified"] for r in pred if r["gender"] == g) == pytest.approx(want, rel=1e-5)


def test_era_aliased_with_year_is_reported_not_fitted(spark):
    # With two years and era = (year == 2025), the era column is year minus 2024.
    rows = [(y, g, b, y == 2025, n, k) for (y, g, b, _, n, k) in FIXTURE if k > 0 and y >= 2024]
    m = modeling.fit_qualification_model(_cells(spark, rows))
    coef = {r["term"]: r for r in modeling.glm_coefficients(spark, m).collect()}
    assert coef["new_standard[true]"]["aliased"] is True
    assert coef["new_standard[true]"]["estimate"] is None
    assert coef["year"]["aliased"] is False
    lrt = {r["factor"]: r for r in modeling.glm_likelihood_ratio_tests(spark, m).collect()}
    assert lrt["new_standard"]["df"] == 0 and lrt["new_standard"]["lr_statistic"] is None
    assert lrt["year"]["df"] == 1 and lrt["year"]["lr_statistic"] >= 0


def test_level_without_successes_has_no_finite_maximum(spark):
    rows = [(y, g, b, e, n, 0 if b == "40-44" else k) for (y, g, b, e, n, k) in FIXTURE]
    with pytest.raises(modeling.NoFiniteMaximum):
        modeling.fit_qualification_model(_cells(spark, rows))


def test_per_race_fit_matches_the_global_fit_on_one_race(spark, model):
    design = modeling.glm_design(_cells(spark, FIXTURE))
    per_race = {r["term"]: r for r in modeling.glm_per_race(design).collect()}
    for term, (est, se, _) in EXPECTED.items():
        assert per_race[term]["estimate"] == pytest.approx(est, rel=1e-4, abs=1e-5)
        assert per_race[term]["std_error"] == pytest.approx(se, rel=1e-4)


def test_per_race_single_cell_gets_a_null_intercept(spark):
    cells = _cells(spark, FIXTURE[:1], race="Tiny Marathon")
    rows = modeling.glm_per_race(modeling.glm_design(cells)).collect()
    assert [(r["race"], r["term"], r["estimate"], r["aliased"]) for r in rows] == [
        ("Tiny Marathon", "intercept", None, False)]


def test_odds_ratio_closed_form(spark):
    design = modeling.glm_design(_cells(spark, FIXTURE))
    overall = [r for r in modeling.era_odds_ratio(design).collect() if r["gender"] is None][0]
    a, b, c, d = 43, 347, 77, 483
    assert (overall["new_qualified"], overall["new_failed"], overall["old_qualified"],
            overall["old_failed"]) == (a, b, c, d)
    assert overall["log_odds_ratio"] == pytest.approx(math.log(a * d / (b * c)))
    assert overall["std_error"] == pytest.approx(math.sqrt(1 / a + 1 / b + 1 / c + 1 / d))


def test_tail_probabilities():
    assert normal_two_sided_p(1.959963984540054) == pytest.approx(0.05, rel=1e-12)
    assert chi2_upper_p(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_p(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_p(0.0, 3) == 1.0


def test_alias_check_flags_constant_and_dependent_columns():
    import numpy as np
    x = np.column_stack([np.ones(5), np.arange(5.0), np.zeros(5), 2 * np.arange(5.0) + 1])
    assert aliased_terms(x.T @ x) == [False, False, True, True]


def test_era_that_follows_the_year_is_aliased():
    import numpy as np
    import pandas as pd

    from pacebook.operators.modeling import _race_model

    random = np.random.default_rng(4)
    for _ in range(50):
        rows = [
            ("Race", year, gender, band, year == 2025, n, int(random.integers(1, n)))
            for year in (2024, 2025) for gender in "FM" for band in ("20-24", "25-29", "30-34")
            for n in [int(random.integers(20, 5000))]
        ]
        cells = pd.DataFrame(rows, columns=["race", "year", "gender", "age_group", "era", "total_runners", "successes"])
        fitted = _race_model(cells).set_index("term")
        assert bool(fitted.loc["new_standard[true]", "aliased"])
        assert fitted["std_error"].drop("new_standard[true]").notna().all()


def _race_cells(rows):
    import pandas as pd

    return pd.DataFrame([("Race", *r) for r in rows],
                        columns=["race", "year", "gender", "age_group", "era", "total_runners", "successes"])


def test_groups_that_always_or_never_qualify_have_no_finite_maximum():
    # Every single level has both outcomes; only gender and band together tell them apart.
    cells = [(2023, "F", "20-24", 0, 50, 50), (2023, "F", "25-29", 0, 50, 20), (2023, "M", "20-24", 0, 50, 20)]
    fitted = modeling._race_model(_race_cells([*cells, (2023, "M", "25-29", 0, 50, 0)]))
    assert fitted[["term", "estimate"]].values.tolist() == [["intercept", None]]
    fitted = modeling._race_model(_race_cells([*cells, (2023, "M", "25-29", 0, 50, 1)])).set_index("term")
    assert fitted["std_error"].drop(["year", "new_standard[true]"]).between(0, 10).all()


def test_separation_agrees_with_a_search_over_all_directions():
    import itertools

    import numpy as np

    from pacebook.functions.statistics import is_separated

    # With values 0 and 1 in three columns, a separating direction can be found among small whole numbers.
    directions = np.array([d for d in itertools.product(range(-4, 5), repeat=3) if any(d)], dtype=float)
    random = np.random.default_rng(7)
    seen = set()
    for _ in range(400):
        x = np.column_stack([np.ones(6), random.integers(0, 2, (6, 2))]).astype(float)
        if np.linalg.matrix_rank(x) < 3:
            continue
        trials = np.full(6, 3.0)
        successes = random.choice([0.0, 0.0, 1.0, 3.0, 3.0], 6)
        moves = directions @ x.T
        ok = np.where(successes == 3, moves >= 0, np.where(successes == 0, moves <= 0, moves == 0))
        expected = bool((ok.all(axis=1) & (moves != 0).any(axis=1)).any())
        assert is_separated(x, successes, trials) == expected
        seen.add(expected)
    assert seen == {True, False}
