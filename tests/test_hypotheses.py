"""Clustered Wald tests against the same formulas in numpy, a row per finish."""

from __future__ import annotations

import numpy as np
import pytest

from pacebook.operators.hypotheses import hypothesis_tests

COLUMNS = ("athlete_id bigint, year int, gender string, age_group string, state string, new_standard boolean, "
           "qualified boolean, race string")


def _finishes():
    """Made-up finishes: 300 athletes with one to six each, some in races without a state."""
    random = np.random.default_rng(11)
    rows = []
    for athlete in range(300):
        gender, band, form = random.choice(["F", "M"]), random.choice(["20-24", "40-44", "60-64"]), random.normal()
        for _ in range(random.integers(1, 7)):
            year, state = int(random.integers(2019, 2026)), random.choice(["MA", "NY", None])
            chance = 1 / (1 + np.exp(-(form - 0.3 + 0.6 * (state == "MA") + 0.5 * (band == "60-64"))))
            era = bool(year == 2025 or (year == 2024 and random.random() < 0.5))
            rows.append((athlete, year, str(gender), str(band), state, era, bool(random.random() < chance), "Any Race"))
    return rows


def _expected(rows):
    def column(test):
        return np.array([float(test(r)) for r in rows])

    x = np.column_stack([
        np.ones(len(rows)), column(lambda r: r[1] - 2022), column(lambda r: r[2] == "M"),
        column(lambda r: r[3] == "40-44"), column(lambda r: r[3] == "60-64"),
        column(lambda r: r[4] == "NY"), column(lambda r: r[4] is None), column(lambda r: r[5])])
    y, b = column(lambda r: r[6]), np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        information = x.T @ (x * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(information, x.T @ (y - p))
    scores = np.zeros((300, x.shape[1]))
    np.add.at(scores, [r[0] for r in rows], x * (y - p)[:, None])
    bread = np.linalg.inv(information)
    covariance = bread @ scores.T @ scores @ bread
    terms = {"location": [5, 6], "year": [1], "age_group": [3, 4]}
    return {f: (len(i), b[i] @ np.linalg.solve(covariance[np.ix_(i, i)], b[i])) for f, i in terms.items()}


def test_wald_tests_match_numpy(spark):
    rows = _finishes()
    got = hypothesis_tests(spark, spark.createDataFrame(rows, COLUMNS)).collect()
    expected = _expected(rows)
    assert [r.factor for r in got] == list(expected)
    for r in got:
        df, wald = expected[r.factor]
        assert r.df == df and r.wald == pytest.approx(wald, rel=1e-5)
        assert 0 < r.p_value <= 1


def test_a_single_location_has_nothing_to_test(spark):
    rows = [(*r[:4], "MA", *r[5:]) for r in _finishes()]
    location = hypothesis_tests(spark, spark.createDataFrame(rows, COLUMNS)).first()
    assert (location.df, location.wald, location.p_value) == (0, None, None)
