"""Team and match records built on the match summary and the team innings rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.aggregates import distinct_counts
from crease.functions.columns import ratio, year_of
from crease.operators.teams import score_bucket


def head_to_head_records(team_innings: DataFrame) -> DataFrame:
    """Per ordered pair of named teams: meetings, wins, losses, no-decisions, win rate."""
    sides = team_innings.where(F.col("team_name").isNotNull()
                               & F.col("opposition_name").isNotNull())
    per_match = sides.groupBy("team_name", "opposition_name", "match_id").agg(
        F.sum("win_flag").alias("wins"), F.sum("loss_flag").alias("losses"),
        F.max("win_flag").alias("any_win"), F.max("loss_flag").alias("any_loss"))
    known = F.col("match_id").isNotNull()
    out = per_match.groupBy("team_name", "opposition_name").agg(
        F.count("match_id").alias("matches"),
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
        F.count_if(known & (F.col("any_win") == 0) & (F.col("any_loss") == 0)).alias("no_decision"),
    )
    return out.select(
        "team_name", "opposition_name", F.col("matches").cast("bigint").alias("matches"),
        F.col("wins").cast("bigint").alias("wins"), F.col("losses").cast("bigint").alias("losses"),
        F.col("no_decision").cast("bigint").alias("no_decision"),
        ratio("wins", "matches", 100).alias("win_percentage"))


def team_season_records(team_innings: DataFrame) -> DataFrame:
    """Per team and calendar year (undated matches as their own group)."""
    sides = team_innings.where(F.col("team_name").isNotNull()) \
        .withColumn("match_year", year_of("match_date"))
    out = distinct_counts(sides, ["team_name", "match_year"], "match_id", {"matches": None},
                          {"wins": F.col("win_flag"), "losses": F.col("loss_flag")})
    return out.select(
        "team_name", "match_year", "matches", F.col("wins").cast("bigint").alias("wins"),
        F.col("losses").cast("bigint").alias("losses"),
        ratio("wins", "matches", 100).alias("win_percentage"))


def series_results(summary: DataFrame) -> DataFrame:
    """Per series: dates, matches, decided matches and the single leading team."""
    rows = summary.where(F.col("series_id").isNotNull())
    series = rows.groupBy("series_id").agg(
        F.max("series_name").alias("series_name"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"))
    counts = distinct_counts(rows, ["series_id"], "match_id", {
        "matches": None, "decided": F.col("winning_team").isNotNull()})
    team_wins = distinct_counts(rows.where(F.col("winning_team").isNotNull()),
                                ["series_id", "winning_team"], "match_id", {"wins": None})
    # One row per team that won in the series: bounded by the teams in it.
    most = team_wins.withColumn("top", F.max("wins").over(Window.partitionBy("series_id")))
    leaders = most.where(F.col("wins") == F.col("top")).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_top"), F.max("winning_team").alias("team"),
        F.max("wins").alias("leader_wins"))
    out = series.join(counts, "series_id").join(leaders, "series_id", "left")
    return out.select(
        "series_id", "series_name", "first_date", "last_date", "matches", "decided",
        F.when((F.col("n_top") == 1) & (F.col("leader_wins") > 0), F.col("team")).alias("leader"),
        F.coalesce(F.col("leader_wins"), F.lit(0)).cast("bigint").alias("leader_wins"))


def venue_toss_effect(summary: DataFrame) -> DataFrame:
    out = distinct_counts(summary, ["venue_key", "toss_decision_group"], "match_id", {
        "matches": None, "toss_winner_wins": F.col("toss_winner_won_match_flag") == 1})
    return out.select("venue_key", "toss_decision_group", "matches", "toss_winner_wins",
                      ratio("toss_winner_wins", "matches", 100).alias("toss_winner_win_percentage"))


def toss_decision_trends(summary: DataFrame) -> DataFrame:
    rows = summary.where(F.col("toss_winner").isNotNull()) \
        .withColumn("match_year", year_of("match_date"))
    g = F.col("toss_decision_group")
    out = distinct_counts(rows, ["match_year"], "match_id", {
        "matches": None, "bat": g == "Bat First", "field": g == "Field First",
        "toss_wins": F.col("toss_winner_won_match_flag") == 1})
    return out.select(
        "match_year", "matches",
        ratio("bat", "matches", 100).alias("bat_first_share"),
        ratio("field", "matches", 100).alias("field_first_share"),
        ratio("toss_wins", "matches", 100).alias("toss_winner_win_percentage"))


def home_advantage(team_innings: DataFrame) -> DataFrame:
    """Results where the venue country is the team's own name, against elsewhere."""
    sides = team_innings.where(F.col("team_name").isNotNull())
    home = F.coalesce(F.col("venue_country") == F.col("team_name"), F.lit(False))
    out = distinct_counts(sides, ["team_name"], "match_id",
                          {"home_matches": home, "away_matches": ~home},
                          {"home_wins": F.when(home, F.col("win_flag")).otherwise(0),
                           "away_wins": F.when(~home, F.col("win_flag")).otherwise(0)})
    return out.select(
        "team_name", "home_matches", F.col("home_wins").cast("bigint").alias("home_wins"),
        ratio("home_wins", "home_matches", 100).alias("home_win_percentage"),
        "away_matches", F.col("away_wins").cast("bigint").alias("away_wins"),
        ratio("away_wins", "away_matches", 100).alias("away_win_percentage"))


def batting_order(summary: DataFrame) -> DataFrame:
    """Matches whose toss decision names the side batting first.

    Keeps summary rows with a bat/field decision and a toss winner equal to a
    side, adding the first-innings runs, the second-innings runs and the name
    of the side batting second.
    """
    g = F.col("toss_decision_group")
    toss = F.col("toss_winner")
    rows = summary.where(g.isin("Bat First", "Field First")
                         & ((toss == F.col("team1_name")) | (toss == F.col("team2_name"))))
    toss_pos = F.when(toss == F.col("team1_name"), 1).otherwise(2)
    first_pos = F.when(g == "Bat First", toss_pos).otherwise(3 - toss_pos)

    def by_pos(pos: Column, c1: str, c2: str) -> Column:
        return F.when(pos == 1, F.col(c1)).otherwise(F.col(c2))

    return rows.select(
        "*",
        by_pos(first_pos, "team1_runs_scored", "team2_runs_scored").alias("first_innings_runs"),
        by_pos(first_pos, "team2_runs_scored", "team1_runs_scored").alias("second_innings_runs"),
        by_pos(first_pos, "team2_name", "team1_name").alias("chasing_team"))


def chase_success_by_target(summary: DataFrame) -> DataFrame:
    rows = batting_order(summary).withColumn(
        "score_bucket", score_bucket("first_innings_runs"))
    out = distinct_counts(rows, ["score_bucket"], "match_id", {
        "matches": None, "chasing_wins": F.col("winning_team") == F.col("chasing_team")})
    return out.select("score_bucket", "matches", "chasing_wins",
                      ratio("chasing_wins", "matches", 100).alias("chase_win_percentage"))


def venue_innings_profile(summary: DataFrame) -> DataFrame:
    rows = batting_order(summary)
    first, second = F.col("first_innings_runs"), F.col("second_innings_runs")
    out = rows.groupBy("venue_key").agg(
        F.count(F.lit(1)).alias("matches"),
        ratio(F.sum(first), F.count(first), 1).alias("avg_first_innings"),
        ratio(F.sum(second), F.count(second), 1).alias("avg_second_innings"),
        F.count_if(F.col("winning_team") == F.col("chasing_team")).alias("chasing_wins"))
    return out.select(
        "venue_key", F.col("matches").cast("bigint").alias("matches"), "avg_first_innings",
        "avg_second_innings", F.col("chasing_wins").cast("bigint").alias("chasing_wins"),
        ratio("chasing_wins", "matches", 100).alias("chase_win_percentage"))


def captain_records(stg_matches: DataFrame) -> DataFrame:
    sides = stg_matches.select(
        "match_id", "match_winner",
        F.inline(F.array(
            F.struct(F.col("team1_captain").alias("captain"), F.col("team1_name").alias("team_name")),
            F.struct(F.col("team2_captain").alias("captain"), F.col("team2_name").alias("team_name")),
        ))).where(F.col("captain").isNotNull() & F.col("team_name").isNotNull())
    out = distinct_counts(sides, ["captain", "team_name"], "match_id", {
        "matches": None, "wins": F.col("match_winner") == F.col("team_name")})
    return out.select("captain", "team_name", "matches", "wins",
                      ratio("wins", "matches", 100).alias("win_percentage"))


def umpire_appearances(stg_matches: DataFrame) -> DataFrame:
    ump = stg_matches.select(
        "match_id", "match_date",
        F.explode(F.array("umpire_1", "umpire_2")).alias("umpire")
    ).where(F.col("umpire").isNotNull())
    counts = distinct_counts(ump, ["umpire"], "match_id", {"matches": None})
    dates = ump.groupBy("umpire").agg(F.min("match_date").alias("first_date"),
                                      F.max("match_date").alias("last_date"))
    return counts.join(dates, "umpire").select("umpire", "matches", "first_date", "last_date")


def team_identity_conflicts(team_innings: DataFrame) -> DataFrame:
    """Names used with several IDs, and IDs used with several names."""
    pairs = team_innings.where(F.col("team_id").isNotNull() & F.col("team_name").isNotNull()) \
        .select("team_id", "team_name").distinct()

    def conflicts(kind: str, key: str, other: str) -> DataFrame:
        return (pairs.groupBy(key)
                .agg(F.sort_array(F.collect_set(other)).alias("variants"))
                .where(F.size("variants") >= 2)
                .select(F.lit(kind).alias("kind"), F.col(key).alias("value"), "variants"))

    return conflicts("name", "team_name", "team_id").unionByName(
        conflicts("id", "team_id", "team_name"))


def team_win_streaks(team_innings: DataFrame) -> DataFrame:
    """Each team's longest run of consecutive wins, earliest first on ties.

    Matches of a team are first reduced to one row per (team, match).  The
    wins of one streak are exactly the wins preceded by the same number of
    non-wins, so streaks are a ``groupBy`` on that running count, which
    :func:`crease.operators.player_records.day_positions` computes without
    any window over a team's whole history.
    """
    from crease.operators.player_records import day_positions

    games = (team_innings
             .where(F.col("team_name").isNotNull() & F.col("match_date").isNotNull())
             .groupBy("team_name", "match_id")
             .agg(F.min("match_date").alias("match_date"), F.max("win_flag").alias("win"))
             .withColumn("not_won", 1 - F.col("win")))
    numbered = day_positions(games, "team_name", [F.col("match_id").asc_nulls_last()], "not_won")
    streaks = numbered.where(F.col("win") == 1).groupBy("team_name", F.col("cum").alias("island")) \
        .agg(F.count(F.lit(1)).alias("length"), F.min("match_date").alias("start"),
             F.max("match_date").alias("end"))
    best = streaks.groupBy("team_name").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("island"), F.col("start"),
                       F.col("end"))).alias("b"))
    teams = games.select("team_name").distinct()
    out = teams.join(best, "team_name", "left")
    return out.select(
        "team_name",
        F.coalesce(-F.col("b.neg"), F.lit(0)).cast("bigint").alias("longest_win_streak"),
        F.col("b.start").alias("streak_start_date"),
        F.col("b.end").alias("streak_end_date"))
