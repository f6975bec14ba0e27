"""Par scores on hand-worked matches."""

import pytest

from crease.operators.par_scores import venue_par_score

SCHEMA = ("match_id string, venue_key string, team1_name string, team2_name string, toss_winner string, "
          "toss_decision_group string, team1_runs_scored long, team2_runs_scored long, winning_team string")


def test_par_score_of_each_venue(spark):
    # Made-up matches. Each win at 250 + d has a loss at 250 - d, so the par is 250.
    rows = [(str(i), "even", "A", "B", "A", "Bat First", score, 1, winner)
            for i, (score, winner) in enumerate([(240, "A"), (290, "A"), (300, "A"), (260, "B"), (210, "B")])]
    rows += [("5", "even", "A", "B", "A", "Field First", 1, 200, "A")] * 2  # B bats first and loses; the row repeats
    rows += [("6", "even", "A", "B", "C", "Bat First", 999, 1, "A"), ("7", "even", "A", "B", "A", "Unknown", 999, 1, "A"),
             ("8", "even", "A", "B", "A", "Bat First", None, 1, "A"), ("9", "even", "A", "B", "A", "Bat First", 999, 1, None),
             ("9", "even", None, "B", None, "Bat First", 999, 1, "B")]  # none of these counts
    rows += [("10", "split", "A", "B", "B", "Bat First", 1, 300, "B"), ("11", "split", "A", "B", "B", "Bat First", 1, 200, "A")]
    rows += [("12", "won", "A", "B", "A", "Bat First", 300, 1, "A")]
    found = {r["venue_key"]: r for r in venue_par_score(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: (r["matches"], r["wins"]) for k, r in found.items()} == {"even": (6, 3), "split": (2, 1), "won": (1, 1)}
    assert found["even"]["par_score"] == pytest.approx(250, abs=1e-9)
    assert found["split"]["par_score"] is None and found["won"]["par_score"] is None
