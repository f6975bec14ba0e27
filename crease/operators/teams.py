"""Team innings: each match summary row unpivoted into two mirrored side rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import sql_flag, sql_ladder

TEAM_INNINGS_COLUMNS = [
    "match_id", "odi_match_no", "match_name", "series_id", "series_name", "match_date",
    "team_position", "team_id", "team_name", "opposition_id", "opposition_name",
    "runs_scored", "wickets_lost", "extras_received", "runs_conceded", "wickets_taken",
    "extras_conceded", "venue_key", "venue_stadium", "venue_city", "venue_country",
    "toss_winner", "toss_winner_choice", "match_winner", "match_result_text", "result_type",
    "run_difference", "team_match_key", "win_flag", "loss_flag", "toss_win_flag",
    "toss_and_match_win_flag", "all_out_flag", "score_bucket", "batting_stability_bucket",
    "scoring_result", "team_run_margin",
]

_SHARED = [
    "match_id", "odi_match_no", "match_name", "series_id", "series_name", "match_date",
    "venue_key", "venue_stadium", "venue_city", "venue_country", "toss_winner",
    "toss_winner_choice", "match_winner", "match_result_text", "result_type", "run_difference",
]


def _side_sql(position: int) -> str:
    own, other = (1, 2) if position == 1 else (2, 1)
    return (f"named_struct('team_position', cast({position} AS bigint), "
            f"'team_id', team{own}_id, 'team_name', team{own}_name, "
            f"'opposition_id', team{other}_id, 'opposition_name', team{other}_name, "
            f"'runs_scored', team{own}_runs_scored, 'wickets_lost', team{own}_wickets_fell, "
            f"'extras_received', team{own}_extras_received, "
            f"'runs_conceded', team{other}_runs_scored, 'wickets_taken', team{other}_wickets_fell, "
            f"'extras_conceded', team{other}_extras_received)")


def unpivot_team_sides(summary: DataFrame) -> DataFrame:
    """Two rows per match in one pass: ``inline`` of a two-element struct array."""
    return summary.selectExpr(*_SHARED, f"inline(array({_side_sql(1)}, {_side_sql(2)}))")


def score_bucket_sql(runs: str = "runs_scored") -> str:
    return sql_ladder([
        (f"{runs} >= 350", "350+"), (f"{runs} >= 300", "300-349"), (f"{runs} >= 250", "250-299"),
        (f"{runs} >= 200", "200-249"), (f"{runs} >= 150", "150-199"), (f"{runs} > 0", "Below 150"),
    ], "Unknown")


def score_bucket(runs: str = "runs_scored") -> Column:
    """Score band of a team total; zero and NULL are 'Unknown'."""
    return F.expr(score_bucket_sql(runs))


# Outcome flags, buckets and margin of a side row, in output order, as SQL text.
TEAM_DERIVED = [
    "match_id || '_' || team_name AS team_match_key",
    f"{sql_flag('match_winner = team_name')} AS win_flag",
    f"{sql_flag('match_winner IS NOT NULL AND match_winner <> team_name')} AS loss_flag",
    f"{sql_flag('toss_winner = team_name')} AS toss_win_flag",
    f"{sql_flag('toss_winner = team_name AND match_winner = team_name')} "
    "AS toss_and_match_win_flag",
    f"{sql_flag('wickets_lost = 10')} AS all_out_flag",
    f"{score_bucket_sql()} AS score_bucket",
    sql_ladder([("wickets_lost <= 3", "Strong Batting"), ("wickets_lost <= 6", "Average Batting"),
                ("wickets_lost <= 9", "Weak Batting"), ("wickets_lost = 10", "All Out")],
               "Unknown") + " AS batting_stability_bucket",
    sql_ladder([("runs_scored > runs_conceded", "Outscored Opposition"),
                ("runs_scored < runs_conceded", "Scored Less Than Opposition")],
               "Equal Score") + " AS scoring_result",
    "cast(runs_scored - runs_conceded AS bigint) AS team_run_margin",
]


def int_team_innings_performance(summary: DataFrame) -> DataFrame:
    """Each match as two side rows with scored/conceded figures, flags and buckets."""
    sides = unpivot_team_sides(summary)
    return sides.selectExpr(*TEAM_INNINGS_COLUMNS[:27], *TEAM_DERIVED)
