"""Star-schema dimensions: match, team, venue and player.

Aggregations are declared once per grain and merged with the fewest
shuffles: ``dim_venue`` is a single ``groupBy``; ``dim_player`` aggregates each
card once, stacks the two results and merges them in one more ``groupBy``
instead of joining four scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import ratio, sql_ladder, sql_ratio, sql_z, z

DIM_MATCH_COLUMNS = [
    "match_key", "match_id", "odi_match_no", "match_name", "match_display_name", "series_id",
    "series_name", "match_date", "match_year", "match_month", "match_quarter", "match_day_name",
    "match_format", "team1_id", "team1_name", "team2_id", "team2_name", "team1_runs_scored",
    "team1_wickets_fell", "team1_extras_received", "team2_runs_scored", "team2_wickets_fell",
    "team2_extras_received", "toss_winner", "toss_winner_choice", "toss_decision_group",
    "toss_winner_won_match_flag", "match_winner", "winning_team", "losing_team",
    "match_result_text", "result_type", "run_difference", "player_of_match", "venue_full_name",
    "venue_stadium", "venue_city", "venue_country", "team1_all_out_flag", "team2_all_out_flag",
]

DIM_TEAM_COLUMNS = [
    "team_key", "team_key_by_name", "team_id", "team_name", "total_matches_played",
    "total_wins", "total_losses", "total_toss_wins", "total_toss_and_match_wins",
    "win_percentage", "toss_to_match_win_percentage", "avg_runs_scored", "avg_wickets_lost",
    "avg_runs_conceded", "avg_wickets_taken", "highest_team_score", "lowest_team_score",
]

DIM_VENUE_COLUMNS = [
    "venue_key_hash", "venue_key", "venue_full_name", "venue_stadium", "venue_city",
    "venue_country", "total_matches_hosted", "avg_total_match_runs", "avg_team1_score",
    "avg_team2_score", "highest_innings_score", "matches_won_by_runs", "matches_won_by_wickets",
    "bat_first_win_percentage", "chasing_win_percentage", "toss_winner_win_percentage",
]

DIM_PLAYER_COLUMNS = [
    "player_key", "player_name", "team_name", "player_role_group", "has_batting_record",
    "has_bowling_record", "batting_matches", "total_runs", "total_balls_faced", "total_fours",
    "total_sixes", "total_hundreds", "total_fifties", "total_ducks", "highest_score",
    "batting_average", "career_strike_rate", "bowling_matches", "total_wickets",
    "total_runs_conceded", "total_balls_bowled", "total_dot_balls", "total_maidens",
    "total_five_wicket_hauls", "best_wickets_in_match", "bowling_average",
    "career_economy_rate", "bowling_strike_rate",
]


# Calendar parts of the match date; all NULL for an undated match.
DATE_PARTS = [
    "cast(year(match_date) AS bigint) AS match_year",
    "cast(month(match_date) AS bigint) AS match_month",
    "cast(quarter(match_date) AS bigint) AS match_quarter",
    "dayname(match_date) AS match_day_name",
]


def dim_match(summary: DataFrame) -> DataFrame:
    """Match summary with a hashed key and calendar parts; one projection."""
    derived = {"match_key": "md5(match_id) AS match_key",
               **{e.rsplit(" AS ", 1)[1]: e for e in DATE_PARTS}}
    return summary.selectExpr(*[derived.get(c, c) for c in DIM_MATCH_COLUMNS])


# ---------------------------------------------------------------------------
# Team
# ---------------------------------------------------------------------------

def distinct_teams(team_innings: DataFrame) -> DataFrame:
    """Distinct (team_id, team_name) pairs with at least one of them present."""
    return (team_innings.select("team_id", "team_name")
            .where(F.col("team_id").isNotNull() | F.col("team_name").isNotNull())
            .distinct())


def team_statistics(team_innings: DataFrame) -> DataFrame:
    """Per team name: record counts, NULL-skipping means and extreme scores."""
    def mean(c):
        return ratio(F.sum(c), F.count(c), 1)

    return (team_innings.where(F.col("team_name").isNotNull())
            .groupBy("team_name")
            .agg(
                F.count_distinct("match_id").alias("total_matches_played"),
                F.sum("win_flag").alias("total_wins"),
                F.sum("loss_flag").alias("total_losses"),
                F.sum("toss_win_flag").alias("total_toss_wins"),
                F.sum("toss_and_match_win_flag").alias("total_toss_and_match_wins"),
                mean("runs_scored").alias("avg_runs_scored"),
                mean("wickets_lost").alias("avg_wickets_lost"),
                mean("runs_conceded").alias("avg_runs_conceded"),
                mean("wickets_taken").alias("avg_wickets_taken"),
                F.max("runs_scored").alias("highest_team_score"),
                F.min(F.nullif(F.col("runs_scored"), F.lit(0))).alias("lowest_team_score"),
            ))


def dim_team(team_innings: DataFrame) -> DataFrame:
    """Each (team_id, team_name) pair with the statistics of its name.

    Statistics attach by name, so two IDs sharing a name repeat them; a pair
    with no name gets zero counts and NULL rates.
    """
    pairs = distinct_teams(team_innings)
    stats = team_statistics(team_innings)
    j = pairs.join(stats, on="team_name", how="left")
    counts = ["total_matches_played", "total_wins", "total_losses", "total_toss_wins",
              "total_toss_and_match_wins"]
    return j.selectExpr(
        "md5(coalesce(team_id, team_name)) AS team_key",
        "md5(coalesce(team_name, '')) AS team_key_by_name",
        "team_id", "team_name",
        *[f"cast({sql_z(c)} AS bigint) AS {c}" for c in counts],
        f"{sql_ratio(sql_z('total_wins'), 'total_matches_played', 100)} AS win_percentage",
        f"{sql_ratio(sql_z('total_toss_and_match_wins'), 'total_toss_wins', 100)} "
        "AS toss_to_match_win_percentage",
        "avg_runs_scored", "avg_wickets_lost", "avg_runs_conceded", "avg_wickets_taken",
        "highest_team_score", "lowest_team_score")


# ---------------------------------------------------------------------------
# Venue
# ---------------------------------------------------------------------------

def dim_venue(summary: DataFrame) -> DataFrame:
    """Per venue key, names, scoring and outcome rates in a single aggregation.

    ``venue_key`` is never NULL, so the attribute and statistics aggregates
    share one ``groupBy`` instead of a join of two.
    """
    r1, r2 = F.col("team1_runs_scored"), F.col("team2_runs_scored")
    agg = summary.groupBy("venue_key").agg(
        F.max("venue_full_name").alias("venue_full_name"),
        F.max("venue_stadium").alias("venue_stadium"),
        F.max("venue_city").alias("venue_city"),
        F.max("venue_country").alias("venue_country"),
        F.count_distinct("match_id").alias("total_matches_hosted"),
        ratio(F.sum(z(r1) + z(r2)), F.count(F.lit(1)), 1).alias("avg_total_match_runs"),
        ratio(F.sum(r1), F.count(r1), 1).alias("avg_team1_score"),
        ratio(F.sum(r2), F.count(r2), 1).alias("avg_team2_score"),
        F.max(F.greatest(z(r1), z(r2))).cast("bigint").alias("highest_innings_score"),
        F.count_if(F.col("result_type") == "Won By Runs").alias("matches_won_by_runs"),
        F.count_if(F.col("result_type") == "Won By Wickets").alias("matches_won_by_wickets"),
        F.count_if(F.col("toss_winner_won_match_flag") == 1).alias("toss_winner_match_wins"),
    )
    hosted = "total_matches_hosted"
    return agg.selectExpr(
        "md5(venue_key) AS venue_key_hash",
        "venue_key", "venue_full_name", "venue_stadium", "venue_city", "venue_country",
        f"cast({hosted} AS bigint) AS {hosted}",
        "avg_total_match_runs", "avg_team1_score", "avg_team2_score", "highest_innings_score",
        "cast(matches_won_by_runs AS bigint) AS matches_won_by_runs",
        "cast(matches_won_by_wickets AS bigint) AS matches_won_by_wickets",
        f"{sql_ratio('matches_won_by_runs', hosted, 100)} AS bat_first_win_percentage",
        f"{sql_ratio('matches_won_by_wickets', hosted, 100)} AS chasing_win_percentage",
        f"{sql_ratio('toss_winner_match_wins', hosted, 100)} AS toss_winner_win_percentage")


# ---------------------------------------------------------------------------
# Player
# ---------------------------------------------------------------------------

_BAT_STATS = {
    "batting_matches": "bigint", "total_runs": "bigint", "total_balls_faced": "bigint",
    "total_fours": "bigint", "total_sixes": "bigint", "total_hundreds": "bigint",
    "total_fifties": "bigint", "total_ducks": "bigint", "highest_score": "bigint",
    "total_dismissals": "bigint",
}
_BOWL_STATS = {
    "bowling_matches": "bigint", "total_wickets": "bigint", "total_runs_conceded": "bigint",
    "total_balls_bowled": "bigint", "total_dot_balls": "bigint", "total_maidens": "bigint",
    "total_five_wicket_hauls": "bigint", "best_wickets_in_match": "bigint",
}


def batting_career(batting: DataFrame) -> DataFrame:
    """Per (batsman, team), NULL teams included: career batting totals."""
    return (batting.where(F.col("batsman").isNotNull())
            .groupBy(F.col("batsman").alias("player_name"), F.col("team").alias("team_name"))
            .agg(
                F.count_distinct("match_id").alias("batting_matches"),
                F.sum("runs").alias("total_runs"),
                F.sum("balls").alias("total_balls_faced"),
                F.sum("fours").alias("total_fours"),
                F.sum("sixes").alias("total_sixes"),
                F.sum("hundred_flag").alias("total_hundreds"),
                F.sum("fifty_flag").alias("total_fifties"),
                F.sum("duck_flag").alias("total_ducks"),
                F.max("runs").alias("highest_score"),
                F.count_if(F.col("is_out")).alias("total_dismissals"),
            ))


def bowling_career(bowling: DataFrame) -> DataFrame:
    """Per (bowler_id, team), NULL teams included: career bowling totals."""
    return (bowling.where(F.col("bowler_id").isNotNull())
            .groupBy(F.col("bowler_id").alias("player_name"), F.col("team").alias("team_name"))
            .agg(
                F.count_distinct("match_id").alias("bowling_matches"),
                F.sum("wickets").alias("total_wickets"),
                F.sum("runs_conceded").alias("total_runs_conceded"),
                F.sum("balls").alias("total_balls_bowled"),
                F.sum("dots").alias("total_dot_balls"),
                F.sum("maidens").alias("total_maidens"),
                F.sum("five_wicket_haul_flag").alias("total_five_wicket_hauls"),
                F.max("wickets").alias("best_wickets_in_match"),
            ))


def dim_player(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Each (player, team) on either card with role, career totals and rates.

    The roster is the union of the two career aggregates, so each card is
    scanned and aggregated once.  A player whose team is NULL stays in the
    roster with zero totals and NULL bests and rates.
    """
    bat = batting_career(batting).selectExpr(
        "player_name", "team_name", "1 AS is_bat", "0 AS is_bowl",
        *[f"cast({c} AS {t}) AS {c}" for c, t in _BAT_STATS.items()],
        *[f"cast(NULL AS {t}) AS {c}" for c, t in _BOWL_STATS.items()])
    bowl = bowling_career(bowling).selectExpr(
        "player_name", "team_name", "0 AS is_bat", "1 AS is_bowl",
        *[f"cast(NULL AS {t}) AS {c}" for c, t in _BAT_STATS.items()],
        *[f"cast({c} AS {t}) AS {c}" for c, t in _BOWL_STATS.items()])
    # Each (player, team) has at most one row per side, so max() picks it.
    merged = bat.unionByName(bowl).groupBy("player_name", "team_name").agg(
        F.expr("cast(max(is_bat) AS bigint) AS has_batting_record"),
        F.expr("cast(max(is_bowl) AS bigint) AS has_bowling_record"),
        *[F.expr(f"max({c}) AS {c}") for c in [*_BAT_STATS, *_BOWL_STATS]])

    def stat(c: str) -> str:
        # Totals attach only to players with a known team.
        return f"CASE WHEN team_name IS NOT NULL THEN {c} END"

    def total(c: str) -> str:
        return f"cast({sql_z(stat(c))} AS bigint) AS {c}"

    role = sql_ladder([
        ("has_batting_record = 1 AND has_bowling_record = 1", "All-rounder"),
        ("has_batting_record = 1", "Batter"),
        ("has_bowling_record = 1", "Bowler"),
    ], "Unknown")
    return merged.selectExpr(
        "md5(concat(coalesce(player_name, ''), '_', coalesce(team_name, ''))) AS player_key",
        "player_name", "team_name", f"{role} AS player_role_group",
        "has_batting_record", "has_bowling_record",
        *[total(c) for c in ["batting_matches", "total_runs", "total_balls_faced", "total_fours",
                             "total_sixes", "total_hundreds", "total_fifties", "total_ducks"]],
        f"{stat('highest_score')} AS highest_score",
        f"{sql_ratio(sql_z(stat('total_runs')), stat('total_dismissals'))} AS batting_average",
        f"{sql_ratio(sql_z(stat('total_runs')), stat('total_balls_faced'), 100)} "
        "AS career_strike_rate",
        *[total(c) for c in ["bowling_matches", "total_wickets", "total_runs_conceded",
                             "total_balls_bowled", "total_dot_balls", "total_maidens",
                             "total_five_wicket_hauls"]],
        f"{stat('best_wickets_in_match')} AS best_wickets_in_match",
        f"{sql_ratio(sql_z(stat('total_runs_conceded')), stat('total_wickets'))} "
        "AS bowling_average",
        f"{sql_ratio(sql_z(stat('total_runs_conceded')), stat('total_balls_bowled'), 6)} "
        "AS career_economy_rate",
        f"{sql_ratio(sql_z(stat('total_balls_bowled')), stat('total_wickets'))} "
        "AS bowling_strike_rate")
