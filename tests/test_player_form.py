"""Rolling form of a batter whose innings span several blocks."""

import datetime

import pytest

from crease.operators import player_records


def test_rolling_form_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(player_records, "FORM_BLOCK", 12)
    # Made-up innings, one on each day.
    runs = [i * i % 37 for i in range(60)]
    first = datetime.date(2020, 1, 1)
    batting = spark.createDataFrame([("p", f"{i:02}", 1, r) for i, r in enumerate(runs)],
                                    "batsman string, match_id string, innings long, runs long")
    matches = spark.createDataFrame([(f"{i:02}", first + datetime.timedelta(i)) for i in range(60)],
                                    "match_id string, match_date date")
    found = {int(r["match_id"]): r for r in player_records.player_rolling_form(batting, matches).collect()}
    assert len(found) == 60
    for i in range(60):
        last = runs[max(0, i - 9):i + 1]
        assert found[i]["window_innings"] == len(last)
        assert found[i]["rolling_average"] == pytest.approx(sum(last) / len(last), abs=0.00501)
