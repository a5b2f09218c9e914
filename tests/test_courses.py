"""Course factors against dense least squares over all finishes."""

import random

import numpy as np
import pytest

from pacebook import jobs
from pacebook.operators.courses import course_pace_factors


def _dense(rows):
    races, athletes = (sorted({r[k] for r in rows}, key=str) for k in (1, 0))
    x = np.zeros((len(rows), len(races) + len(athletes)))
    for i, (athlete, race, _) in enumerate(rows):
        x[i, races.index(race)] = x[i, len(races) + athletes.index(athlete)] = 1
    return dict(zip(races, np.linalg.lstsq(x, np.log([r[2] for r in rows]), rcond=None)[0]))


def test_factors_match_dense_least_squares(spark):
    random.seed(4)
    groups = [["A", "B", "C", "D"], ["E", None], ["alone"]]
    rows = []
    for athlete in range(90):
        races = groups[athlete % 3]
        base = random.randrange(9000, 16000)
        rows += [(athlete, race, int(base * (1 + 0.05 * len(str(race))) + random.randrange(600))) for race in random.choices(races, k=random.randrange(1, 6))]
    effects = _dense(rows)
    got = {r.race: r for r in course_pace_factors(spark.createDataFrame(rows, "athlete_id long, race string, finish int")).collect()}
    assert set(got) == {race for _, race, _ in rows}
    for races in groups:
        own = np.array([effects[race] for _, race, _ in rows if race in races])
        for race in races:
            r = got[race]
            assert r.linked_races == len(races) and r.finishes == sum(x[1] == race for x in rows)
            assert r.athletes == len({x[0] for x in rows if x[1] == race})
            assert r.pace_factor == pytest.approx(np.exp(effects[race] - own.mean()), rel=1e-9)


def test_single_races_are_average(spark):
    rows = [(1, "A", 9000), (2, "B", 12000)]
    assert [r.pace_factor for r in course_pace_factors(spark.createDataFrame(rows, "athlete_id long, race string, finish int")).collect()] == [1.0, 1.0]
    assert course_pace_factors(spark.createDataFrame([], "athlete_id long, race string, finish int")).count() == 0


def test_all_clean_results_count(spark, small_dir):
    got = jobs.course_pace_factors(spark, small_dir)
    assert got.agg({"finishes": "sum"}).first()[0] == jobs.clean_results(spark, small_dir).count()
