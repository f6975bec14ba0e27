"""Match summary: one row per staged match with derived labels and outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import sql_flag, sql_ilike, sql_ladder, sql_z

# Toss-choice spellings grouped into a decision (compared lower-cased).
BAT_FIRST_CHOICES = ("bat", "bat first", "batting")
FIELD_FIRST_CHOICES = ("field", "bowl", "field first", "bowling")

SUMMARY_COLUMNS = [
    "match_id", "odi_match_no", "match_name", "series_id", "series_name", "match_date",
    "match_format", "team1_id", "team1_name", "team2_id", "team2_name",
    "team1_runs_scored", "team1_wickets_fell", "team1_extras_received",
    "team2_runs_scored", "team2_wickets_fell", "team2_extras_received",
    "venue_stadium", "venue_city", "venue_country", "toss_winner", "toss_winner_choice",
    "match_winner", "match_result_text", "player_of_match",
    "match_display_name", "venue_full_name", "venue_key", "winning_team", "losing_team",
    "toss_winner_won_match_flag", "toss_decision_group", "higher_scoring_team",
    "run_difference", "result_type", "team1_all_out_flag", "team2_all_out_flag",
]


def toss_decision_group_sql(choice: str = "toss_winner_choice") -> str:
    c = f"lower({choice})"
    bat = ", ".join(f"'{v}'" for v in BAT_FIRST_CHOICES)
    field = ", ".join(f"'{v}'" for v in FIELD_FIRST_CHOICES)
    return sql_ladder([(f"{c} IN ({bat})", "Bat First"), (f"{c} IN ({field})", "Field First")],
                      "Unknown")


def toss_decision_group(choice: str = "toss_winner_choice") -> Column:
    """'Bat First', 'Field First' or 'Unknown' from the toss choice."""
    return F.expr(toss_decision_group_sql(choice))


def match_result_type_sql(text: str = "match_result_text") -> str:
    return sql_ladder([
        (sql_ilike(text, "runs"), "Won By Runs"),
        (sql_ilike(text, "wicket"), "Won By Wickets"),
        (sql_ilike(text, "tie"), "Tie"),
        (sql_ilike(text, "no result"), "No Result"),
    ], "Other")


def match_result_type(text: str = "match_result_text") -> Column:
    """Result type read from the result text, case-insensitively, first match wins."""
    return F.expr(match_result_type_sql(text))


# Derived columns of the summary, in output order, as SQL text.
SUMMARY_DERIVED = [
    # Display name is NULL when a side is unnamed; venue parts default to ''.
    "team1_name || ' vs ' || team2_name AS match_display_name",
    "concat(coalesce(venue_stadium, ''), ', ', coalesce(venue_city, ''), ', ', "
    "coalesce(venue_country, '')) AS venue_full_name",
    # Never NULL: each missing part has a placeholder.
    "concat(coalesce(venue_stadium, 'Unknown Stadium'), '_', coalesce(venue_city, 'Unknown City'),"
    " '_', coalesce(venue_country, 'Unknown Country')) AS venue_key",
    "CASE WHEN match_winner = team1_name THEN team1_name "
    "WHEN match_winner = team2_name THEN team2_name END AS winning_team",
    "CASE WHEN match_winner = team1_name THEN team2_name "
    "WHEN match_winner = team2_name THEN team1_name END AS losing_team",
    f"{sql_flag('toss_winner = match_winner')} AS toss_winner_won_match_flag",
    f"{toss_decision_group_sql()} AS toss_decision_group",
    "CASE WHEN team1_runs_scored > team2_runs_scored THEN team1_name "
    "WHEN team2_runs_scored > team1_runs_scored THEN team2_name END AS higher_scoring_team",
    f"cast(abs({sql_z('team1_runs_scored')} - {sql_z('team2_runs_scored')}) AS bigint) "
    "AS run_difference",
    f"{match_result_type_sql()} AS result_type",
    f"{sql_flag('team1_wickets_fell = 10')} AS team1_all_out_flag",
    f"{sql_flag('team2_wickets_fell = 10')} AS team2_all_out_flag",
]


def int_match_summary(stg_matches: DataFrame) -> DataFrame:
    """One row per staged match row, repeats kept: 25 staged columns plus derived ones.

    A single projection; captains, officials, playing elevens and debutants
    are not carried.
    """
    return stg_matches.selectExpr(*SUMMARY_COLUMNS[:25], *SUMMARY_DERIVED)
