"""The hand-worked scorecard set through every model."""

import pytest

from golden import raw_tables

from crease.plans.models import ScorecardModels


@pytest.fixture(scope="module")
def models(spark):
    return ScorecardModels(raw_tables(spark))


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_match_summary_and_dimension(models):
    rows = by(models.dim_match.collect(), "match_id")
    assert [rows[m]["result_type"] for m in "1234"] == [
        "Won By Runs", "Won By Wickets", "No Result", "Other"]
    assert [rows[m]["run_difference"] for m in "1234"] == [50, 1, 0, 1]
    assert [rows[m]["match_day_name"] for m in "1234"] == ["Mon", "Sat", None, "Tue"]
    assert rows["3"]["match_date"] is None
    assert rows["1"]["toss_decision_group"] == "Bat First"
    assert rows["3"]["toss_decision_group"] == "Field First"
    summary = by(models.int_match_summary.collect(), "match_id")
    assert summary["3"]["venue_key"] == "Unknown Stadium_Unknown City_Unknown Country"
    assert summary["3"]["venue_full_name"] == ", , "
    assert summary["4"]["winning_team"] == "B" and summary["4"]["losing_team"] == "A"
    assert summary["3"]["winning_team"] is None


def test_batting_measures(models):
    rows = models.int_batting_performance.collect()
    got = sorted((r["match_id"], r["boundary_ball_percentage"], r["runs_bucket"],
                  r["strike_rate_bucket"], r["dismissal_group"]) for r in rows)
    assert got == [
        ("1", 15.0, "100+", "Fast", "Caught"),
        ("2", 14.38, "50-99", "Slow", "Not Out"),
        ("3", 0.0, "Duck", "No Score", "Not Out"),
        ("9", 10.0, "10-29", "Fast", "Other"),
    ]
    orphan = [r for r in rows if r["match_id"] == "9"][0]
    assert orphan["match_date"] is None and orphan["batsman_team_won_flag"] == 0
    for r in rows:
        assert r["boundary_runs"] + r["non_boundary_runs"] == (r["runs"] or 0)


def test_bowling_measures(models):
    rows = by(models.int_bowling_performance.collect(), "bowler_id")
    p1, p2 = rows["p1"], rows["p2"]
    assert (p1["dot_ball_percentage"], p1["boundary_ball_percentage_conceded"]) == (62.5, 4.17)
    assert (p1["wicket_bucket"], p1["economy_bucket"], p1["discipline_bucket"]) == (
        "5+ wickets", "Good", "Acceptable")
    assert (p2["dot_ball_percentage"], p2["boundary_ball_percentage_conceded"]) == (0.0, 0.0)
    assert (p2["wicket_bucket"], p2["economy_bucket"], p2["discipline_bucket"]) == (
        "No wicket", "Unknown", "Poor Discipline")
    assert p1["five_wicket_haul_flag"] == 1 and p1["four_plus_wicket_flag"] == 1


def test_team_dimension(models):
    rows = by(models.dim_team.collect(), "team_name")
    cols = ["total_matches_played", "total_wins", "total_losses", "total_toss_wins",
            "win_percentage", "toss_to_match_win_percentage", "avg_runs_scored",
            "avg_wickets_lost", "avg_runs_conceded", "avg_wickets_taken",
            "highest_team_score", "lowest_team_score"]
    assert [rows["A"][c] for c in cols] == [4, 2, 1, 2, 50.0, 50.0, 162.75, 4.5, 200.33, 9.67,
                                           300, 150]
    assert [rows["B"][c] for c in cols] == [4, 1, 2, 2, 25.0, 0.0, 200.33, 9.67, 162.75, 4.5,
                                           250, 151]
    assert rows["A"]["team_id"] == "10" and len(rows) == 2


def test_venue_dimension(models):
    rows = by(models.dim_venue.collect(), "venue_key")
    cols = ["total_matches_hosted", "avg_total_match_runs", "avg_team1_score", "avg_team2_score",
            "highest_innings_score", "bat_first_win_percentage", "chasing_win_percentage",
            "toss_winner_win_percentage"]
    assert [rows["Oval_X_Y"][c] for c in cols] == [3, 417.33, 217.0, 200.33, 300, 33.33, 33.33,
                                                  33.33]
    unknown = rows["Unknown Stadium_Unknown City_Unknown Country"]
    assert [unknown[c] for c in cols] == [1, 0.0, 0.0, None, 0, 0.0, 0.0, 0.0]


def test_player_dimension(models):
    rows = by(models.dim_player.collect(), "player_name")
    p1 = rows["p1"]
    assert (p1["team_name"], p1["player_role_group"], p1["batting_matches"], p1["total_runs"],
            p1["total_ducks"], p1["highest_score"], p1["batting_average"],
            p1["career_strike_rate"]) == ("A", "All-rounder", 3, 199, 1, 100, 199.0, 82.92)
    assert (p1["total_wickets"], p1["bowling_average"], p1["career_economy_rate"],
            p1["bowling_strike_rate"]) == (5, 5.0, 3.13, 9.6)
    p2 = rows["p2"]
    assert (p2["player_role_group"], p2["batting_matches"], p2["total_wickets"],
            p2["highest_score"], p2["bowling_average"]) == ("Bowler", 0, 0, None, None)
    p3 = rows["p3"]
    assert p3["team_name"] is None and p3["player_role_group"] == "Batter"
    assert (p3["batting_matches"], p3["total_runs"], p3["highest_score"],
            p3["batting_average"]) == (0, 0, None, None)


def test_fact(models):
    rows = models.fact_odi_performance.collect()
    kinds = sorted(r["performance_type"] for r in rows)
    assert kinds.count("TEAM") == 8 and kinds.count("BATTING") == 4 and kinds.count("BOWLING") == 2
    match3 = [r for r in rows if r["match_id"] == "3"]
    assert {r["loss_flag"] for r in match3 if r["performance_type"] == "TEAM"} == {0}
    assert [r["loss_flag"] for r in match3 if r["performance_type"] == "BATTING"] == [1]
    assert all(len(r["player_key"]) == 32 for r in rows)


def test_team_innings_mirror(models):
    rows = models.int_team_innings_performance.collect()
    assert len(rows) == 2 * 4
    margins = {}
    for r in rows:
        if r["team_run_margin"] is not None:
            margins.setdefault(r["match_id"], []).append(r["team_run_margin"])
    assert all(sum(v) == 0 for v in margins.values())
    match3 = [r for r in rows if r["match_id"] == "3"]
    assert {r["scoring_result"] for r in match3} == {"Equal Score"}
