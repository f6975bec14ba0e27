"""Partnership and fall-of-wicket analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import ratio

PARTNERSHIP_RECORD_COLUMNS = [
    "for_wicket", "partnership_runs", "partnership_balls", "team", "opposition", "player1",
    "player2", "match_id", "innings",
]


def partnership_records(stg_partnerships: DataFrame) -> DataFrame:
    """Highest stand for each wicket 1-10; ties give several rows."""
    rows = stg_partnerships.where(F.col("for_wicket").between(1, 10)
                                  & F.col("partnership_runs").isNotNull()).distinct()
    # At most ten rows (one per wicket), so the join side has a proven size bound.
    best = rows.groupBy("for_wicket").agg(F.max("partnership_runs").alias("best"))
    j = rows.join(F.broadcast(best), "for_wicket")
    return j.where(F.col("partnership_runs") == F.col("best")).select(*PARTNERSHIP_RECORD_COLUMNS)


def partnership_by_wicket(stg_partnerships: DataFrame) -> DataFrame:
    rows = stg_partnerships.where(F.col("for_wicket").isNotNull())
    r = F.col("partnership_runs")
    out = rows.groupBy("team", "for_wicket").agg(
        F.count(F.lit(1)).alias("partnerships"),
        ratio(F.sum(r), F.count(r), 1).alias("average_runs"),
        F.count_if((r >= 50) & (r <= 99)).alias("fifty_stands"),
        F.count_if(r >= 100).alias("hundred_stands"))
    return out.select("team", "for_wicket",
                      F.col("partnerships").cast("bigint").alias("partnerships"), "average_runs",
                      F.col("fifty_stands").cast("bigint").alias("fifty_stands"),
                      F.col("hundred_stands").cast("bigint").alias("hundred_stands"))


def collapse_detection(stg_fow: DataFrame, wickets: int = 5, max_runs: int = 30) -> DataFrame:
    """Innings where ``wickets`` consecutive wickets fell for at most ``max_runs`` runs.

    Falls are reduced to one row per (innings, wicket number) with its lowest
    score, plus wicket 0 at 0 runs.  A start ``a`` qualifies when wickets
    ``a-1`` to ``a+4`` are all present: in the ordered distinct wicket numbers
    the fifth one after ``a-1`` is then exactly ``a+4``.  Windows are per
    innings, whose size is bounded by the distinct wicket numbers in it.
    """
    keys = ["match_id", "innings", "team"]
    rows = stg_fow.where(F.col("match_id").isNotNull() & F.col("innings").isNotNull()
                         & F.col("wicket_number").isNotNull() & F.col("team_runs").isNotNull())
    falls = rows.select(*keys, "wicket_number", "team_runs")
    zero = falls.select(*keys).distinct().select(
        *keys, F.lit(0).cast("bigint").alias("wicket_number"),
        F.lit(0).cast("bigint").alias("team_runs"))
    per_wicket = falls.unionByName(zero).groupBy(*keys, "wicket_number") \
        .agg(F.min("team_runs").alias("team_runs"))
    w = Window.partitionBy(*keys).orderBy("wicket_number")
    ahead = per_wicket.select(
        *keys, "wicket_number", "team_runs",
        F.lead("wicket_number", wickets).over(w).alias("w_end"),
        F.lead("team_runs", wickets).over(w).alias("r_end"))
    start = F.col("wicket_number") + 1
    hits = ahead.where(start.between(1, 10 - wickets + 1)
                       & (F.col("w_end") == F.col("wicket_number") + wickets)
                       & (F.col("r_end") - F.col("team_runs") <= max_runs))
    return hits.groupBy(*keys).agg(
        F.min(start).cast("bigint").alias("start_wicket"),
        F.min(F.col("r_end") - F.col("team_runs")).cast("bigint").alias("runs_added"))


def overs_to_balls(overs):
    """Overs written as overs.balls (7.3 is 45 balls) converted to balls."""
    whole = F.floor(overs)
    return whole * 6 + F.round((overs - whole) * 10, 0)


def wicket_score_profile(stg_fow: DataFrame) -> DataFrame:
    rows = stg_fow.where(F.col("team").isNotNull() & F.col("wicket_number").isNotNull())
    runs = F.col("team_runs")
    balls = overs_to_balls(F.col("over_number")).cast("bigint")
    out = rows.groupBy("team", "wicket_number").agg(
        F.count(F.lit(1)).alias("falls"),
        ratio(F.sum(runs), F.count(runs), 1).alias("avg_team_runs"),
        ratio(F.sum(balls), F.count(balls) * 6, 1).alias("avg_over"))
    return out.select("team", "wicket_number", F.col("falls").cast("bigint").alias("falls"),
                      "avg_team_runs", "avg_over")
