"""Pairs of nearly equal names against comparing every two players."""

import datetime
import random
from itertools import combinations

from crease.operators.aliases import player_alias_pairs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_near_pair_is_found(spark):
    # Made-up names over few letters, so that many are near each other.
    rng = random.Random(9)
    born = [None, datetime.date(1990, 1, 1), datetime.date(1991, 2, 3)]
    names = ["", "a", "Ab", "é b", " Ab  c ", "ab c", None] + ["".join(rng.choices("abé ", k=rng.randint(2, 9))) for _ in range(90)]
    rows = [(str(i % 70), name, rng.choice(born)) for i, name in enumerate(names)] + [(None, "ab c", None)]
    found = player_alias_pairs(spark.createDataFrame(rows + rows[:10], "player_id string, player_name string, dob date"))
    players = {}
    for player, name, date in rows:
        if player is not None and name is not None:
            known = players.setdefault(player, (set(), set()))
            known[0].add(" ".join(x for x in name.lower().replace("\u00a0", " ").split(" ") if x))
            known[1].update({date} - {None})
    want = {}
    for a, b in combinations(sorted(players), 2):
        distance = min(edits(x, y) for x in players[a][0] for y in players[b][0])
        if distance <= 2:
            dates = players[a][1], players[b][1]
            want[a, b] = (distance, bool(dates[0] & dates[1]) if all(dates) else None)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == want


def test_no_side_of_the_pairs_is_gathered_in_the_driver(spark):
    players = spark.createDataFrame([("1", "ab c", None), ("2", "abc", None)], "player_id string, player_name string, dob date")
    found = player_alias_pairs(players)
    assert found.count() == 1
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
