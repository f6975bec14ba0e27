"""Duel scores against a dense solution of the same equations."""

import random

import numpy as np

from crease.operators.duels import player_duel_rank

SCHEMA = "match_id long, over long, ball long, batsman long, bowler_id long, runs long, extratype string, wickettype string"


def solved(rows):
    """The scores by one dense linear system."""
    nodes = sorted({("batting", str(r[3])) for r in rows} | {("bowling", str(r[4])) for r in rows})
    place, gifts = {n: i for i, n in enumerate(nodes)}, np.zeros((len(nodes), len(nodes)))
    for r in rows:
        batter, bowler = place["batting", str(r[3])], place["bowling", str(r[4])]
        gifts[batter, bowler] += r[7] is not None and r[7].strip().lower() not in ("", "run out", "retired hurt")
        gifts[bowler, batter] += r[5] or 0
    for row in gifts:
        row[:] = row / row.sum() if row.sum() else 1 / len(nodes)
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * gifts.T, np.full(len(nodes), 0.15 / len(nodes)))))


def made_up_deliveries():
    """Made-up balls: two groups that never meet, players who never give, one person in both roles."""
    rng = random.Random(4)
    rows = [(1, i // 6, i % 6, 7 if rng.random() < 0.3 else rng.randint(1, 20), rng.choice([7, *range(30, 40)]), rng.choice([None, 0, 1, 4]),
             None, rng.choice([None, None, " Bowled", "run out", "retired hurt", ""])) for i in range(600)]
    return rows + [(2, 0, i, 90 + i % 2, 95, i % 2, None, "lbw" if i == 3 else None) for i in range(6)] + [(3, 0, 0, 98, 99, 0, None, None)]


def test_scores_equal_a_dense_solution(spark):
    rows = made_up_deliveries()
    # Only proportions count, so doubled runs must give the same scores.
    doubled = [(*r[:5], r[5] and 2 * r[5], *r[6:]) for r in rows]
    table = spark.createDataFrame(doubled + doubled[:40] + [(4, 0, 0, None, 30, 6, None, None)], SCHEMA)
    found, want = {(r.role, r.player_id): r.score for r in player_duel_rank(table).collect()}, solved(rows)
    assert set(found) == set(want) and abs(sum(found.values()) - 1) < 1e-11
    assert max(abs(found[n] - want[n]) for n in want) < 1e-11


def test_no_deliveries(spark):
    assert player_duel_rank(spark.createDataFrame([], SCHEMA)).count() == 0
