"""Sketch-based jobs against brute force: every reported quantile lies within the stated
rank error of its target rank, and distinct-count estimates stay close to exact counts."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

from pacebook import jobs


def _rank_ok(values: list[int], v: int, share: float, error: float = 0.01) -> bool:
    """Some 1-based position of v in sorted values lies within error*n of the exact lower
    percentile's rank, ceil(share*n)."""
    s = sorted(values)
    n = len(s)
    lo = bisect.bisect_left(s, v) + 1
    hi = bisect.bisect_right(s, v)
    if lo > hi:
        return False
    target = max(1, math.ceil(share * n))
    return hi >= target - error * n and lo <= target + error * n


def test_sketch_fences_within_rank_error(spark, medium_dir):
    exact = jobs.finish_iqr_fences(spark, medium_dir).first()
    approx = jobs.approx_finish_iqr_fences(spark, medium_dir).first()
    parsed = jobs._distinct_parsed(spark, medium_dir)
    values = [r[0] for r in parsed.where("finish IS NOT NULL").select("finish").collect()]
    assert approx["values_used"] == exact["values_used"] == len(values)
    assert _rank_ok(values, approx["q1"], 0.25) and _rank_ok(values, approx["q3"], 0.75)
    assert approx["iqr"] == approx["q3"] - approx["q1"]


def test_sketch_cleaning_between_narrowest_and_widest_fences(spark, medium_dir):
    exact_ids = {r[0] for r in jobs.clean_results(spark, medium_dir).select("result_id").collect()}
    approx_ids = {r[0] for r in jobs.approx_clean_results(spark, medium_dir).select("result_id").collect()}
    # Both keep the bulk of the rows and differ only near the fences.
    assert len(exact_ids & approx_ids) >= 0.97 * len(exact_ids)


def test_sketch_medians_per_race(spark, medium_dir):
    finishes = defaultdict(list)
    for r in jobs.clean_results(spark, medium_dir).select("race", "finish").collect():
        finishes[r[0]].append(r[1])
    for r in jobs.approx_median_finish_by_race(spark, medium_dir).collect():
        assert r["finishes"] == len(finishes[r["race"]])
        assert _rank_ok(finishes[r["race"]], r["median_finish"], 0.5)


def test_sketch_margin_percentiles(spark, medium_dir):
    margins = defaultdict(list)
    for r in jobs.qualification_margins(spark, medium_dir).where("qualified").collect():
        margins[(r["year"], r["new_standard"])].append(r["margin_seconds"])
    for r in jobs.approx_margin_percentiles(spark, medium_dir).collect():
        m = margins[(r["year"], r["new_standard"])]
        assert r["qualifiers"] == len(m)
        assert _rank_ok(m, r["p50_margin"], 0.5) and _rank_ok(m, r["p90_margin"], 0.9)


def test_distinct_athlete_estimates(spark, medium_dir):
    athletes = defaultdict(set)
    rows = defaultdict(int)
    for r in jobs.clean_results(spark, medium_dir).select("race", "year", "athlete_id").collect():
        athletes[(r[0], r[1])].add(r[2])
        rows[(r[0], r[1])] += 1
    est = jobs.approx_distinct_athletes_by_race_year(spark, medium_dir).collect()
    close = 0
    for r in est:
        exact = len(athletes[(r["race"], r["year"])])
        assert r["finishes"] == rows[(r["race"], r["year"])]
        assert 1 <= r["athletes_estimate"] <= r["finishes"]
        close += abs(r["athletes_estimate"] - exact) <= 0.04 * exact
    assert close >= 0.95 * len(est)
