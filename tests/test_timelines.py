"""Tours and team histories against plain loops over each team's and player's dates."""

import datetime
import random
import re
from collections import defaultdict

from crease.operators import timelines

DAY = datetime.date(2020, 1, 1)


def day(n):
    return None if n is None else DAY + datetime.timedelta(days=n)


def test_tours(spark):
    rng = random.Random(5)
    rows = [(str(rng.randint(0, 200)), "T", rng.choice(["U", "V", "T", None]), day(rng.choice([None, *range(0, 900, 7)])),
             rng.choice([None, 1, 2]), rng.choice(["X", "Y"]), rng.randint(0, 1)) for _ in range(150)]
    rows += [("a", "T", "W", day(0), 1, "X", 1), ("b", "T", "W", day(30), 1, "X", 0), ("c", "T", "W", day(61), 1, "X", 0), (None, "T", "W", day(31), 1, "X", 1)]
    table = spark.createDataFrame(rows + rows[:20], "match_id string, team_name string, venue_country string, match_date date, series_id long, "
                                                    "opposition_name string, win_flag long")
    want = set()
    for country in "UVW":
        matches = sorted((r for r in rows if r[2] == country and r[3] and r[0]), key=lambda r: r[3])
        runs = []
        for r in matches:
            if not runs or (r[3] - runs[-1][-1][3]).days > 30:
                runs.append([])
            runs[-1].append(r)
        want |= {("T", country, x[0][3], x[-1][3], len({r[0] for r in x}), len({r[0] for r in x if r[6]}), len({r[4] for r in x} - {None}),
                  len({r[5] for r in x})) for x in runs}
    found = timelines.team_tours(table)
    assert {tuple(r) for r in found.select("team_name", "venue_country", "start_date", "end_date", "matches", "wins", "series", "opponents").collect()} == want
    assert ("T", "W", day(0), day(30), 2, 1, 1, 1) in want


def test_tenure(spark):
    rng = random.Random(6)
    dates = {str(m): (rng.randint(0, 60) if m % 9 else None) for m in range(80)}
    batting = [(rng.choice(["p", "q", None]), rng.choice(["A", "A", "B", None]), str(rng.randint(0, 85))) for _ in range(120)]
    bowling = [(rng.choice(["p", "r"]), rng.choice(["A", "B"]), str(rng.randint(0, 85))) for _ in range(60)]
    matches = [(m, day(n), rng.choice(["p", "q", "r", "nobody", None])) for m, n in dates.items()]
    tables = [spark.createDataFrame(batting + batting[:9], "batsman string, team string, match_id string"),
              spark.createDataFrame(bowling, "bowler_id string, team string, match_id string"),
              spark.createDataFrame(matches + matches[:9], "match_id string, match_date date, player_of_match string")]
    played = defaultdict(lambda: defaultdict(set))
    for player, team, match in batting + bowling:
        if player and team and dates.get(match) is not None:
            played[player][dates[match]].add((team, match))
    want = set()
    for player, days in played.items():
        spells = []
        for n in sorted(days):
            team = min(days[n])[0]
            if not spells or spells[-1][0] != team:
                spells.append([team, n, set()])
            spells[-1][2] |= {m for t, m in days[n] if t == team}
        for (team, start, held), after in zip(spells, [*spells[1:], None]):
            end = after[1] - 1 if after else None
            won = {m for m, date, best in matches if best == player and date and day(start) <= date and (end is None or date <= day(end))}
            want.add((player, team, day(start), day(end), len(held), len(won)))
    assert {tuple(r) for r in timelines.player_team_tenure(*tables).collect()} == want


def test_card_rows_are_dealt_out_before_they_are_made_distinct(spark):
    cards = [spark.range(9).selectExpr("string(id) AS match_id", f"string(id) AS {player}", "'A' AS team") for player in ("batsman", "bowler_id")]
    matches = spark.range(9).selectExpr("string(id) AS match_id", "DATE'2020-01-01' AS match_date", "string(id) AS player_of_match")
    plan = timelines.player_team_tenure(*cards, matches)._jdf.queryExecution().executedPlan().toString()
    # The plan names each step above the one it reads from.
    assert re.search(r"Exchange hashpartitioning\(match_id[^\n]*\n[^\n]*Union", plan)
