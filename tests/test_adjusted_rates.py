"""Adjusted rates against the same regression solved as one dense system."""

import random

import numpy as np

from crease.operators.adjusted_rates import opposition_adjusted_rates

SCHEMA = "match_id long, over long, ball long, batsman long, bowler_id long, runs long, extratype string"


def test_rates_equal_a_dense_solution(spark):
    # Made-up deliveries: a hot batter, players who meet few others, and one person in both roles.
    rng = random.Random(2)
    rows = [(1, i // 6, i % 6, 7 if rng.random() < 0.4 else rng.randint(1, 25), rng.choice([7, *range(30, 42)]), rng.choice([0, 0, 1, 2, 4, 6]),
             rng.choice([None, None, "noball", "legbye"])) for i in range(3000)]
    rows += [(2, 0, i, 90, 91, 6, None) for i in range(5)]
    left_out = [(3, 0, 0, 7, 30, 6, " Wide "), (3, 0, 1, None, 30, 6, None), (3, 0, 2, 7, None, 6, None), (3, 0, 3, 7, 30, None, None)]
    found = {(r.role, r.player_id): r for r in
             opposition_adjusted_rates(spark.createDataFrame(rows + left_out + rows[:50], SCHEMA)).collect()}
    players = sorted({("batting", str(r[3])) for r in rows} | {("bowling", str(r[4])) for r in rows})
    place = {p: i for i, p in enumerate(players)}
    x, runs = np.zeros((len(rows), len(players))), np.array([r[5] for r in rows], float)
    for i, r in enumerate(rows):
        x[i, place["batting", str(r[3])]] = x[i, place["bowling", str(r[4])]] = 1
    effects = np.linalg.solve(x.T @ x + 60 * np.eye(len(players)), x.T @ (runs - runs.mean()))
    assert set(found) == set(players)
    for p, i in place.items():
        assert found[p].balls == x[:, i].sum() and abs(found[p].runs_per_ball - runs @ x[:, i] / x[:, i].sum()) < 1e-12
        assert abs(found[p].adjusted_runs_per_ball - runs.mean() - effects[i]) < 1e-8


def test_no_deliveries(spark):
    assert opposition_adjusted_rates(spark.createDataFrame([], SCHEMA)).count() == 0
