"""Batting performance: each staged batting row with match context and measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import sql_flag, sql_ilike, sql_ladder, sql_ratio, sql_z

# Columns a card row takes from the match summary.
MATCH_CONTEXT = [
    "series_id", "series_name", "match_date", "venue_key", "venue_city", "venue_country",
    "match_winner",
]

BATTING_COLUMNS = [
    "match_id", "innings", "team", "batsman", *MATCH_CONTEXT,
    "runs", "balls", "fours", "sixes", "strike_rate", "is_out", "wicket_type", "bowler",
    "fielders", "batsman_match_key", "team_batsman_key", "runs_from_fours", "runs_from_sixes",
    "total_boundaries", "boundary_runs", "non_boundary_runs", "boundary_ball_percentage",
    "hundred_flag", "fifty_flag", "duck_flag", "runs_bucket", "strike_rate_bucket",
    "dismissal_group", "batsman_team_won_flag",
]


def join_match_context(card: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join of card rows to the match summary on ``match_id``.

    Only the seven context columns cross the shuffle.  Repeated match rows
    repeat the card row; card rows with no match keep NULL context.  The
    summary grows with the data, so the join strategy is left to the planner
    (adaptive execution turns it into a broadcast only when measured small).
    """
    context = summary.select("match_id", *MATCH_CONTEXT)
    return card.join(context, on="match_id", how="left")


def runs_bucket_sql(runs: str = "runs") -> str:
    return sql_ladder([
        (f"{runs} >= 100", "100+"), (f"{runs} >= 50", "50-99"), (f"{runs} >= 30", "30-49"),
        (f"{runs} >= 10", "10-29"), (f"{runs} > 0", "1-9"), (f"{runs} = 0", "Duck"),
    ], "Unknown")


def runs_bucket(runs: str = "runs") -> Column:
    """Score band of an innings; NULL runs are 'Unknown'."""
    return F.expr(runs_bucket_sql(runs))


def strike_rate_bucket_sql(rate: str = "strike_rate") -> str:
    return sql_ladder([
        (f"{rate} >= 150", "Explosive"), (f"{rate} >= 100", "Fast"), (f"{rate} >= 70", "Moderate"),
        (f"{rate} > 0", "Slow"),
    ], "No Score")


def strike_rate_bucket(rate: str = "strike_rate") -> Column:
    """Strike-rate band; zero and NULL are 'No Score'."""
    return F.expr(strike_rate_bucket_sql(rate))


def dismissal_group_sql(is_out: str = "is_out", wicket_type: str = "wicket_type") -> str:
    return sql_ladder([
        (f"NOT {is_out}", "Not Out"),
        (sql_ilike(wicket_type, "caught"), "Caught"),
        (sql_ilike(wicket_type, "bowled"), "Bowled"),
        (sql_ilike(wicket_type, "lbw"), "LBW"),
        (sql_ilike(wicket_type, "run out"), "Run Out"),
        (sql_ilike(wicket_type, "stumped"), "Stumped"),
        (f"{wicket_type} IS NULL", "Unknown"),
    ], "Other")


def dismissal_group(is_out: str = "is_out", wicket_type: str = "wicket_type") -> Column:
    """'Not Out' for a batter not out; otherwise the dismissal read from the text."""
    return F.expr(dismissal_group_sql(is_out, wicket_type))


_BOUNDARY_RUNS = f"4 * {sql_z('fours')} + 6 * {sql_z('sixes')}"

# Keys, boundaries, milestones and buckets of a batting row, in output order.
BATTING_DERIVED = [
    "match_id || '_' || batsman AS batsman_match_key",
    "team || '_' || batsman AS team_batsman_key",
    f"cast(4 * {sql_z('fours')} AS bigint) AS runs_from_fours",
    f"cast(6 * {sql_z('sixes')} AS bigint) AS runs_from_sixes",
    f"cast({sql_z('fours')} + {sql_z('sixes')} AS bigint) AS total_boundaries",
    f"cast({_BOUNDARY_RUNS} AS bigint) AS boundary_runs",
    # Not clamped: NULL runs with boundaries give a negative remainder.
    f"cast({sql_z('runs')} - ({_BOUNDARY_RUNS}) AS bigint) AS non_boundary_runs",
    f"CASE WHEN balls > 0 THEN {sql_ratio(sql_z('fours') + ' + ' + sql_z('sixes'), 'balls', 100)}"
    " ELSE cast(0 AS double) END AS boundary_ball_percentage",
    f"{sql_flag('runs >= 100')} AS hundred_flag",
    f"{sql_flag('runs >= 50 AND runs < 100')} AS fifty_flag",
    # A nought counts as a duck whether or not the batter was out.
    f"{sql_flag('runs = 0')} AS duck_flag",
    f"{runs_bucket_sql()} AS runs_bucket",
    f"{strike_rate_bucket_sql()} AS strike_rate_bucket",
    f"{dismissal_group_sql()} AS dismissal_group",
    f"{sql_flag('team = match_winner')} AS batsman_team_won_flag",
]


def int_batting_performance(stg_batting: DataFrame, summary: DataFrame) -> DataFrame:
    """Batting rows with match context, keys, boundaries, milestones and buckets."""
    joined = join_match_context(stg_batting, summary)
    return joined.selectExpr(*BATTING_COLUMNS[:20], *BATTING_DERIVED)
