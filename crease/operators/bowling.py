"""Bowling performance: each staged bowling row with match context and measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import sql_flag, sql_ladder, sql_ratio, sql_z
from crease.operators.batting import MATCH_CONTEXT, join_match_context

BOWLING_COLUMNS = [
    "match_id", "innings", "team", "opposition", "bowler_id", *MATCH_CONTEXT,
    "overs", "balls", "maidens", "runs_conceded", "wickets", "economy", "dots", "fours",
    "sixes", "wides", "no_balls", "bowler_match_key", "team_bowler_key", "extras_conceded",
    "boundaries_conceded", "boundary_runs_conceded", "dot_ball_percentage",
    "boundary_ball_percentage_conceded", "five_wicket_haul_flag", "four_plus_wicket_flag",
    "wicket_bucket", "economy_bucket", "discipline_bucket", "bowler_team_won_flag",
]


def wicket_bucket_sql(wickets: str = "wickets") -> str:
    return sql_ladder([
        (f"{wickets} >= 5", "5+ wickets"), (f"{wickets} = 4", "4 wickets"),
        (f"{wickets} = 3", "3 wickets"), (f"{wickets} = 2", "2 wickets"),
        (f"{wickets} = 1", "1 wicket"),
    ], "No wicket")


def wicket_bucket(wickets: str = "wickets") -> Column:
    """Wickets band of a spell; NULL is 'No wicket'."""
    return F.expr(wicket_bucket_sql(wickets))


def economy_bucket_sql(economy: str = "economy") -> str:
    return sql_ladder([
        (f"{economy} <= 3", "Excellent"), (f"{economy} <= 5", "Good"),
        (f"{economy} <= 7", "Average"), (f"{economy} > 7", "Expensive"),
    ], "Unknown")


def economy_bucket(economy: str = "economy") -> Column:
    """Economy band; NULL economy is 'Unknown'."""
    return F.expr(economy_bucket_sql(economy))


_EXTRAS = f"{sql_z('wides')} + {sql_z('no_balls')}"
_BOUNDARIES = f"{sql_z('fours')} + {sql_z('sixes')}"

# Keys, concessions, percentages, hauls and buckets of a bowling row, in output order.
BOWLING_DERIVED = [
    "match_id || '_' || bowler_id AS bowler_match_key",
    "team || '_' || bowler_id AS team_bowler_key",
    f"cast({_EXTRAS} AS bigint) AS extras_conceded",
    f"cast({_BOUNDARIES} AS bigint) AS boundaries_conceded",
    f"cast(4 * {sql_z('fours')} + 6 * {sql_z('sixes')} AS bigint) AS boundary_runs_conceded",
    f"CASE WHEN balls > 0 THEN {sql_ratio(sql_z('dots'), 'balls', 100)}"
    " ELSE cast(0 AS double) END AS dot_ball_percentage",
    f"CASE WHEN balls > 0 THEN {sql_ratio(_BOUNDARIES, 'balls', 100)}"
    " ELSE cast(0 AS double) END AS boundary_ball_percentage_conceded",
    # A five-wicket haul sets both flags.
    f"{sql_flag('wickets >= 5')} AS five_wicket_haul_flag",
    f"{sql_flag('wickets >= 4')} AS four_plus_wicket_flag",
    f"{wicket_bucket_sql()} AS wicket_bucket",
    f"{economy_bucket_sql()} AS economy_bucket",
    sql_ladder([(f"{_EXTRAS} = 0", "Disciplined"), (f"{_EXTRAS} <= 2", "Acceptable")],
               "Poor Discipline") + " AS discipline_bucket",
    f"{sql_flag('team = match_winner')} AS bowler_team_won_flag",
]


def int_bowling_performance(stg_bowling: DataFrame, summary: DataFrame) -> DataFrame:
    """Bowling rows with match context, keys, concessions, percentages and buckets."""
    joined = join_match_context(stg_bowling, summary)
    return joined.selectExpr(*BOWLING_COLUMNS[:23], *BOWLING_DERIVED)
