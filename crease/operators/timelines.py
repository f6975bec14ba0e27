"""Histories over calendar dates: tours of teams, and players' time with each team.

Both reduce their rows to one for each date first, so the windows that walk
through a history are bounded by the calendar, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOUR_GAP_DAYS = 30


def team_tours(team_innings: DataFrame, gap_days: int = TOUR_GAP_DAYS) -> DataFrame:
    """Runs of a team's matches in one foreign country, each at most ``gap_days`` after the one before."""
    place = ["team_name", "venue_country"]
    abroad = team_innings.where("match_id IS NOT NULL AND match_date IS NOT NULL AND team_name <> venue_country").select(
        *place, "match_date", "match_id", "series_id", "opposition_name", (F.col("win_flag") == 1).alias("won")).distinct()
    by_date = Window.partitionBy(*place).orderBy("match_date")
    dates = abroad.select(*place, "match_date").distinct().withColumn("before", F.lag("match_date").over(by_date))
    begins = F.when(F.col("before").isNull() | (F.date_diff("match_date", "before") > gap_days), F.col("match_date"))
    tours = dates.select(*place, "match_date", F.last(begins, ignorenulls=True).over(by_date).alias("start_date"))
    return abroad.join(tours, [*place, "match_date"]).groupBy(*place, "start_date").agg(
        F.max("match_date").alias("end_date"), F.count_distinct("match_id").alias("matches"),
        F.count_distinct(F.when(F.col("won"), F.col("match_id"))).alias("wins"),
        F.count_distinct("series_id").alias("series"), F.count_distinct("opposition_name").alias("opponents"))


def player_team_tenure(stg_batting: DataFrame, stg_bowling: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """Each player's spells with their teams, and the awards won during each.

    A spell lasts until the day before the next begins. On a date with several
    teams the first in byte order counts. Awards join the same history as
    appearances do, so no join by date range is needed.
    """
    dates = stg_matches.where("match_id IS NOT NULL").groupBy("match_id").agg(F.min("match_date").alias("day")).where("day IS NOT NULL")
    played = stg_batting.select(F.col("batsman").alias("player_id"), "team", "match_id").unionByName(
        stg_bowling.select(F.col("bowler_id").alias("player_id"), "team", "match_id"))
    # Dealt out by match first, so that no task gathers the distinct rows of all it has read.
    # A fixed number of parts is not joined into larger ones.
    parts = int(stg_batting.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    played = (played.where("player_id IS NOT NULL AND team IS NOT NULL AND match_id IS NOT NULL")
              .repartition(parts, "match_id").distinct().join(dates, "match_id"))
    # A match has one date, so matches of different dates are different ones.
    days = played.groupBy("player_id", "day", "team").agg(F.count("*").alias("matches")).groupBy("player_id", "day").agg(
        F.min(F.struct("team", "matches")).alias("side")).select("player_id", "day", "side.*", F.lit(0).cast("long").alias("awards"))
    awards = (stg_matches.select(F.col("player_of_match").alias("player_id"), "match_id").where("player_id IS NOT NULL").distinct()
              .join(dates, "match_id").groupBy("player_id", "day").agg(F.count("*").alias("awards"))
              .select("player_id", "day", F.lit(None).cast("string").alias("team"), F.lit(0).cast("long").alias("matches"), "awards"))
    history = days.unionByName(awards).groupBy("player_id", "day").agg(
        F.max("team").alias("team"), F.sum("matches").alias("matches"), F.sum("awards").alias("awards"))
    by_day = Window.partitionBy("player_id").orderBy("day")
    before = F.last("team", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("team").isNotNull() & ~F.col("team").eqNullSafe(F.col("before")), F.col("day"))
    spells = (history.withColumn("before", before).withColumn("valid_from", F.last(begins, ignorenulls=True).over(by_day))
              .where("valid_from IS NOT NULL").groupBy("player_id", "valid_from").agg(
                  F.max("team").alias("team"), F.sum("matches").alias("matches"), F.sum("awards").alias("awards")))
    after = F.lead("valid_from").over(Window.partitionBy("player_id").orderBy("valid_from"))
    return spells.select("player_id", "team", "valid_from", F.date_sub(after, 1).alias("valid_to"), "matches", "awards")
