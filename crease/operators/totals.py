"""Totals of the fact table by team, year and host country, at every level."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import year_of, z

LEVELS = {"team_name": "all_teams", "match_year": "all_years", "venue_country": "all_countries"}


def performance_cube(fact: DataFrame) -> DataFrame:
    """Matches, wins, runs and wickets with all subtotals and the grand total.

    The fact rows are first summed per match, so the eight levels copy those few
    sums and not the rows, and distinct matches are plain counts afterwards.
    """
    kind = F.col("performance_type")
    won = (kind == "TEAM") & (F.col("win_flag") == 1)
    per_match = fact.withColumn("match_year", year_of("match_date")).groupBy(*LEVELS, "match_id").agg(
        F.max(F.when(won, 1).otherwise(0)).alias("won"),
        F.sum(F.when(kind == "BATTING", z("runs_scored")).otherwise(0)).alias("runs"),
        F.sum(F.when(kind == "BOWLING", z("wickets_taken")).otherwise(0)).alias("wickets"))
    kept = [[c for c, keep in zip(LEVELS, choice) if keep] for choice in product([True, False], repeat=len(LEVELS))]
    per_level = per_match.groupingSets([[*columns, "match_id"] for columns in kept], *LEVELS, "match_id").agg(
        *[F.grouping(c).cast("boolean").alias(flag) for c, flag in LEVELS.items()],
        F.max("won").alias("won"), F.sum("runs").alias("runs"), F.sum("wickets").alias("wickets"))
    return per_level.groupBy(*LEVELS, *LEVELS.values()).agg(
        F.count("match_id").alias("matches"),
        F.sum(F.when(F.col("match_id").isNotNull(), F.col("won")).otherwise(0)).cast("bigint").alias("wins"),
        F.sum("runs").cast("bigint").alias("runs"), F.sum("wickets").cast("bigint").alias("wickets"))


PERFORMANCE_CUBE_SQL = """SELECT team_name, match_year, venue_country, grouping(team_name) = 1 AS all_teams,
  grouping(match_year) = 1 AS all_years, grouping(venue_country) = 1 AS all_countries,
  count(DISTINCT match_id) AS matches,
  count(DISTINCT match_id) FILTER (performance_type = 'TEAM' AND win_flag = 1) AS wins,
  cast(coalesce(sum(runs_scored) FILTER (performance_type = 'BATTING'), 0) AS bigint) AS runs,
  cast(coalesce(sum(wickets_taken) FILTER (performance_type = 'BOWLING'), 0) AS bigint) AS wickets
FROM (SELECT *, year(match_date) AS match_year FROM fact_odi_performance)
GROUP BY CUBE (team_name, match_year, venue_country)"""
