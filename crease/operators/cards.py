"""Batting, bowling and fall-of-wicket cards written from single deliveries.

Deliveries are cleaned, and each innings' running score is added, in one table
that is stored once. The fall of wickets is then a filter on it, and the two
other cards are plain aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import z
from crease.operators.deliveries import lower_word

INNINGS = ["match_id", "innings"]
COLUMNS = ["card", *INNINGS, "batting_team", "player_id", "runs", "balls", "fours", "sixes", "wickets"]


def scored_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each delivery once, with its kind of wicket and the innings' score after it.

    Rows without match, innings, over or ball are left out. Two rows for one
    ball both count in the score after that ball. An innings is batted by its
    first named team in byte order.
    """
    kind, extra = lower_word("wickettype"), lower_word("extratype")
    balls = deliveries.distinct().where("match_id IS NOT NULL AND innings IS NOT NULL AND over IS NOT NULL AND ball IS NOT NULL").select(
        F.col("match_id").cast("string").alias("match_id"), "innings", "over", "ball", F.nullif(F.trim("team"), F.lit("")).alias("team"),
        F.col("batsman").cast("string").alias("batsman"), F.col("bowler_id").cast("string").alias("bowler_id"),
        z("runs").alias("runs"), z("extras").alias("extras"), F.coalesce(extra, F.lit("")).alias("extra"),
        F.when(kind != "retired hurt", kind).alias("wicket"))
    # No innings has more than some hundred balls.
    innings = Window.partitionBy(*INNINGS)
    so_far = innings.orderBy("over", "ball")
    return balls.select("*", F.min("team").over(innings).alias("batting_team"),
                        F.sum(F.col("runs") + F.col("extras")).over(so_far).alias("score"), F.count("wicket").over(so_far).alias("wickets_down"))


def batting_card(scored: DataFrame) -> DataFrame:
    """One row per innings and batter; a wide is no ball faced."""
    return scored.groupBy(*INNINGS, "batting_team", F.col("batsman").alias("player_id")).agg(
        F.sum("runs").alias("runs"), F.count_if(F.col("extra") != "wide").alias("balls"), F.count_if(F.col("runs") == 4).alias("fours"),
        F.count_if(F.col("runs") == 6).alias("sixes"), F.count("wicket").alias("wickets")).select(F.lit("batting").alias("card"), "*")


def bowling_card(scored: DataFrame) -> DataFrame:
    """One row per innings and bowler, who answers for wides and no-balls but not for run outs."""
    own = F.col("extra").isin("wide", "noball")
    return scored.groupBy(*INNINGS, "batting_team", F.col("bowler_id").alias("player_id")).agg(
        F.sum(F.col("runs") + F.when(own, F.col("extras")).otherwise(0)).alias("runs"), F.count_if(~own).alias("balls"),
        F.count_if(F.col("runs") == 4).alias("fours"), F.count_if(F.col("runs") == 6).alias("sixes"),
        F.count_if(F.col("wicket") != "run out").alias("wickets")).select(F.lit("bowling").alias("card"), "*")


def fall_of_wicket_card(scored: DataFrame) -> DataFrame:
    """One row per wicket: who was out, and the innings' runs and wickets after that ball."""
    none = F.lit(None).cast("bigint")
    return scored.where("wicket IS NOT NULL").select(
        F.lit("fall of wicket").alias("card"), *INNINGS, "batting_team", F.col("batsman").alias("player_id"), F.col("score").alias("runs"),
        none.alias("balls"), none.alias("fours"), none.alias("sixes"), F.col("wickets_down").alias("wickets"))


CARDS = {"batting_card": batting_card, "bowling_card": bowling_card, "fall_of_wicket_card": fall_of_wicket_card}

SCORECARDS_FROM_DELIVERIES_SQL = """WITH d AS (
  SELECT DISTINCT * FROM odi_deliveries WHERE match_id IS NOT NULL AND innings IS NOT NULL AND over IS NOT NULL AND ball IS NOT NULL),
e AS (SELECT cast(match_id AS varchar) AS match_id, innings, over, ball, cast(batsman AS varchar) AS batsman,
    cast(bowler_id AS varchar) AS bowler_id, coalesce(runs, 0) AS r, coalesce(extras, 0) AS x,
    coalesce(lower(trim(extratype, ' ')), '') AS kind, coalesce(lower(trim(wickettype, ' ')), '') AS how,
    coalesce(lower(trim(wickettype, ' ')), '') NOT IN ('', 'retired hurt') AS fell FROM d),
t AS (SELECT cast(match_id AS varchar) AS match_id, innings, min(nullif(trim(team, ' '), '')) AS batting_team FROM d GROUP BY ALL),
c AS (
  SELECT 'batting' AS card, match_id, innings, batsman AS player_id, sum(r) AS runs, count(*) FILTER (kind <> 'wide') AS balls,
    count(*) FILTER (r = 4) AS fours, count(*) FILTER (r = 6) AS sixes, count(*) FILTER (fell) AS wickets FROM e GROUP BY ALL
  UNION ALL
  SELECT 'bowling', match_id, innings, bowler_id, sum(CASE WHEN kind IN ('wide', 'noball') THEN r + x ELSE r END),
    count(*) FILTER (kind NOT IN ('wide', 'noball')), count(*) FILTER (r = 4), count(*) FILTER (r = 6),
    count(*) FILTER (fell AND how <> 'run out') FROM e GROUP BY ALL
  UNION ALL
  SELECT 'fall of wicket', w.match_id, w.innings, w.batsman,
    (SELECT sum(r + x) FROM e WHERE e.match_id = w.match_id AND e.innings = w.innings AND (e.over, e.ball) <= (w.over, w.ball)), NULL, NULL, NULL,
    (SELECT count(*) FROM e WHERE e.match_id = w.match_id AND e.innings = w.innings AND (e.over, e.ball) <= (w.over, w.ball) AND fell)
  FROM e w WHERE fell)
SELECT card, match_id, innings, batting_team, player_id, cast(runs AS bigint) AS runs, balls, fours, sixes, wickets
FROM c JOIN t USING (match_id, innings)"""
