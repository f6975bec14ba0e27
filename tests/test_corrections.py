"""Standings that take corrections, after arrivals in any order, repeats and restarts."""

import os
import random

from crease.streaming import corrections

SCHEMA = "match_id string, version int, match_result_text string, match_winner string, team1_name string, team2_name string"


def plain_standings(rows):
    order = lambda r: tuple((x is not None, x.encode() if isinstance(x, str) else x or 0) for x in r[1:])
    best = {}
    for r in rows:
        if r[0] is not None and (r[0] not in best or order(r) > order(best[r[0]])):
            best[r[0]] = r
    out = {}
    for _, _, _, winner, *teams in best.values():
        for team in set(teams) - {None}:
            counts = out.setdefault(team, [0, 0, 0, 0])
            counts[0] += 1
            counts[3 if winner is None else 1 if winner == team else 2] += 1
    return {(team, *counts) for team, counts in out.items()}


def test_standings_follow_corrections(spark, scratch_dir):
    # Made-up results: some versions change the winner, some the teams.
    rng = random.Random(8)
    teams = ["A", "B", "C", "Ä", None]
    rows = [(rng.choice([None, *map(str, range(25))]), rng.choice([1, 2, 2, None]), rng.choice(["x", "y", None]), rng.choice(teams), *rng.choices(teams, k=2))
            for _ in range(120)]
    rows += [("only", 1, None, None, "Gone", None), ("only", 2, None, None, "Here", "Here")]
    source, root = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "out")
    for start in (0, 60, 90):
        spark.createDataFrame(rows[start:start + (60 if not start else 30 if start < 90 else 99)], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        corrections.publish_standings(stream, root, "streams", "standings_test", os.path.join(scratch_dir, "state")).awaitTermination()
        found = corrections.standings_before(spark, root, "streams", "standings_test")
        arrived = rows[:start + 60] if not start else rows[:90] if start < 90 else rows
        assert {tuple(r) for r in found.collect()} == plain_standings(arrived)
    # The matches are kept in files, not in the memory of a state store.
    assert not os.path.exists(os.path.join(scratch_dir, "state", "state"))
    # An attempt that is repeated builds on the standings before it.
    first = corrections.standings_before(spark, root, "streams", "standings_test", "batch-000000001")
    assert {tuple(r) for r in first.collect()} == plain_standings(rows[:60])
