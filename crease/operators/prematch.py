"""What was known of both sides before a match began, as input for forecasts.

Team and player histories are summed to one row for each date first. A running
total over the dates before then holds everything earlier and nothing of the
same day, and matches find it by an ordinary join on the date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import sqltext as q
from crease.functions.columns import list_items, ratio, z
from crease.operators.records_sql import text_items
from crease.operators.staging import STG_ODI_BATTING_CARD_CTE, STG_ODI_BOWLING_CARD_CTE, STG_ODI_MATCHES_DATA_CTE

SIDE = ["match_id", "team_name"]
TALLIES = ["runs", "outs", "conceded", "wickets"]


def earlier_totals(by_date: DataFrame, key: str, values: list[str]) -> DataFrame:
    """``by_date`` (one row per key and match_date) with the sum of each value over all earlier dates."""
    before = Window.partitionBy(key).orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    return by_date.select(key, "match_date", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(v) for v in values])


def named_elevens(stg_matches: DataFrame) -> DataFrame:
    """Each player listed for a side on any row of its match, once."""
    sides = F.array(*[F.struct(F.col(f"team{k}_name").alias("team_name"), list_items(f"team{k}_playing_11").alias("eleven")) for k in (1, 2)])
    return stg_matches.select("match_id", F.inline(sides)).select(*SIDE, F.explode("eleven").alias("player_id")).distinct()


def prematch_features(stg_matches: DataFrame, team_innings: DataFrame, stg_batting: DataFrame, stg_bowling: DataFrame) -> DataFrame:
    """Earlier matches and wins of each side, and the earlier averages of its eleven.

    A match with several dates counts on its first; matches without a date, and
    rows without match or team, are left out. Card rows that are equal count once.
    """
    dates = (stg_matches.where("match_id IS NOT NULL").groupBy("match_id").agg(F.min("match_date").alias("match_date"))
             .where("match_date IS NOT NULL"))
    sides = (team_innings.where("match_id IS NOT NULL AND team_name IS NOT NULL").groupBy(*SIDE)
             .agg(F.max(F.when(F.col("win_flag") == 1, 1).otherwise(0)).alias("wins")).join(dates, "match_id"))
    records = earlier_totals(sides.groupBy("team_name", "match_date").agg(F.count("*").alias("matches"), F.sum("wins").alias("wins")),
                             "team_name", ["matches", "wins"])

    none = F.lit(0).cast("bigint")
    batted = stg_batting.distinct().groupBy("match_id", F.col("batsman").alias("player_id")).agg(
        F.sum(z("runs")).alias("runs"), F.count_if("is_out").alias("outs"), none.alias("conceded"), none.alias("wickets"))
    bowled = stg_bowling.distinct().groupBy("match_id", F.col("bowler_id").alias("player_id")).agg(
        none.alias("runs"), none.alias("outs"), F.sum(z("runs_conceded")).alias("conceded"), F.sum(z("wickets")).alias("wickets"))
    elevens = named_elevens(stg_matches.where("match_id IS NOT NULL")).where("team_name IS NOT NULL").join(dates, "match_id")
    # Days on which a player was only listed get a row too, so that every match finds its players' totals.
    listed = elevens.select("player_id", "match_date", *[none.alias(t) for t in TALLIES])
    played = batted.unionByName(bowled).where("player_id IS NOT NULL").join(dates, "match_id").drop("match_id")
    days = played.unionByName(listed).groupBy("player_id", "match_date").agg(*[F.sum(t).alias(t) for t in TALLIES])
    known = elevens.join(earlier_totals(days, "player_id", TALLIES), ["player_id", "match_date"]).groupBy(*SIDE).agg(
        F.count("*").alias("eleven_size"), *[F.sum(t).alias(t) for t in TALLIES])
    return sides.drop("wins").join(records, ["team_name", "match_date"]).join(known, SIDE, "left").select(
        *SIDE, "match_date", F.col("matches").alias("earlier_matches"), F.col("wins").alias("earlier_wins"), z("eleven_size").alias("eleven_size"),
        ratio("runs", "outs").alias("eleven_batting_average"), ratio("conceded", "wickets").alias("eleven_bowling_average"))


PREMATCH_FEATURES_SQL = q.with_ctes(
    STG_ODI_MATCHES_DATA_CTE, STG_ODI_BATTING_CARD_CTE, STG_ODI_BOWLING_CARD_CTE,
    "d AS (SELECT match_id, min(match_date) AS day FROM stg_odi_matches_data WHERE match_id IS NOT NULL GROUP BY 1 HAVING day IS NOT NULL)",
    """s AS (SELECT match_id, team_name, day, max(CASE WHEN win_flag = 1 THEN 1 ELSE 0 END) AS won
  FROM int_team_innings_performance JOIN d USING (match_id) WHERE team_name IS NOT NULL GROUP BY ALL)""",
    f"""x AS (SELECT match_id, team1_name AS team_name, unnest({text_items('team1_playing_11')}) AS player_id FROM stg_odi_matches_data
  UNION SELECT match_id, team2_name, unnest({text_items('team2_playing_11')}) FROM stg_odi_matches_data)""",
    "b AS (SELECT c.*, day FROM (SELECT DISTINCT * FROM stg_odi_batting_card) c JOIN d USING (match_id))",
    "w AS (SELECT c.*, day FROM (SELECT DISTINCT * FROM stg_odi_bowling_card) c JOIN d USING (match_id))",
    """bt AS (SELECT s.match_id, s.team_name, sum(coalesce(runs, 0)) AS n, count(*) FILTER (is_out) AS k
  FROM s JOIN x USING (match_id, team_name) JOIN b ON b.batsman = x.player_id AND b.day < s.day GROUP BY ALL)""",
    """bw AS (SELECT s.match_id, s.team_name, sum(coalesce(runs_conceded, 0)) AS n, sum(coalesce(wickets, 0)) AS k
  FROM s JOIN x USING (match_id, team_name) JOIN w ON w.bowler_id = x.player_id AND w.day < s.day GROUP BY ALL)""",
    final=f"""SELECT match_id, team_name, day AS match_date,
  (SELECT count(*) FROM s o WHERE o.team_name = s.team_name AND o.day < s.day) AS earlier_matches,
  (SELECT count(*) FROM s o WHERE o.team_name = s.team_name AND o.day < s.day AND won = 1) AS earlier_wins,
  (SELECT count(*) FROM x WHERE x.match_id = s.match_id AND x.team_name = s.team_name) AS eleven_size,
  {q.ratio('bt.n', 'bt.k')} AS eleven_batting_average, {q.ratio('bw.n', 'bw.k')} AS eleven_bowling_average
FROM s LEFT JOIN bt USING (match_id, team_name) LEFT JOIN bw USING (match_id, team_name)""")
