"""Bootstrap intervals against exact distributions, and how often they hold the true average."""

import itertools
import math
import random

import numpy as np

from crease.operators.career_intervals import career_average_intervals, resampled_bounds

SCHEMA = "match_id long, batsman string, runs long, is_out boolean"


def average(innings):
    outs = sum(bool(out) for _, out in innings)
    return sum(runs for runs, _ in innings) / outs if outs else math.inf


def test_bounds_lie_at_the_exact_quantiles(spark):
    rng = random.Random(3)
    careers = {f"p{k}": [(rng.choice([0, 4, 17, 60]), rng.choice([True, True, False, None])) for _ in range(1 + k % 6)] for k in range(30)}
    rows = [(i, name, *x) for name, career in careers.items() for i, x in enumerate(career)]
    odd = [(0, None, 5, True), (50, "p0", None, True)]
    found = {r.batsman: r for r in career_average_intervals(spark.createDataFrame(rows + rows[:9] + odd, SCHEMA)).collect()}
    again = {r.batsman: r for r in career_average_intervals(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).collect()}
    assert found == again and set(found) == set(careers)
    for name, career in careers.items():
        r, exact = found[name], [average(x) for x in itertools.product(career, repeat=len(career))]
        assert (r.innings, r.dismissals) == (len(career), sum(bool(out) for _, out in career))
        assert r.batting_average == (None if math.isinf(average(career)) else average(career))
        for bound, q in ((r.lower_bound, 0.025), (r.upper_bound, 0.975)):
            bound = math.inf if bound is None else bound
            assert sum(a < bound for a in exact) / len(exact) <= q + 0.02
            assert sum(a <= bound for a in exact) / len(exact) >= q - 0.02


def test_intervals_hold_the_true_average_about_as_often_as_they_claim():
    rng, held = np.random.default_rng(5), 0
    for _ in range(300):
        # Geometric scores with mean 30, nine of ten innings ended by a dismissal.
        runs, outs = rng.geometric(1 / 31, 80) - 1, (rng.random(80) < 0.9).astype(np.int64)
        low, high = resampled_bounds(runs, outs, np.ones(80, np.int64), 0.95, 500, rng)
        held += low <= 30 / 0.9 <= high
    assert 0.89 <= held / 300 <= 0.99


def test_no_innings(spark):
    assert career_average_intervals(spark.createDataFrame([], SCHEMA)).count() == 0
