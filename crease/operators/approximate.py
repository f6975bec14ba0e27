"""Approximate distinct counts and quantiles with bounded per-group state.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna sketch
behind ``percentile_approx`` both merge partial sketches on the map side, so
memory per group stays fixed however many rows a team or venue holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: fine enough that two of
# a few dozen values rarely share a register, so small counts stay exact.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketch: rank error at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_batters(stg_batting: DataFrame) -> DataFrame:
    """Batters used per team.

    The (team, batter) domain is bounded by the number of players, not by the
    rows, so rows collapse to distinct pairs on the map side and the count of
    pairs is exact.  A sketch tight enough to hold 5% on teams with a dozen
    batters costs more per group (its registers are shuffled and merged) than
    this exact two-stage count; ``approx_distinct`` keeps the sketch for
    domains that do grow with the data.
    """
    rows = stg_batting.where(F.col("team").isNotNull() & F.col("batsman").isNotNull())
    pairs = rows.groupBy("team", "batsman").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("team").agg(
        F.count(F.lit(1)).cast("double").alias("batters_estimate"),
        F.sum("n").cast("bigint").alias("rows"))


def approx_distinct(df: DataFrame, keys: list[str], column: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ distinct count of ``column`` per ``keys``, fixed memory per group."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd).cast("double").alias("distinct_estimate"))


def approx_strike_rate_quantiles(stg_batting: DataFrame) -> DataFrame:
    rows = stg_batting.where(F.col("team").isNotNull() & F.col("strike_rate").isNotNull()
                             & (F.col("balls") >= 10))
    q = F.percentile_approx("strike_rate", [0.25, 0.5, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy("team").agg(F.count(F.lit(1)).cast("bigint").alias("innings"), q.alias("q"))
    return out.select("team", "innings", F.col("q")[0].cast("double").alias("p25"),
                      F.col("q")[1].cast("double").alias("p50"),
                      F.col("q")[2].cast("double").alias("p90"))


def approx_venue_score_quantiles(team_innings: DataFrame) -> DataFrame:
    rows = team_innings.where(F.col("runs_scored").isNotNull())
    q = F.percentile_approx("runs_scored", [0.5, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy("venue_key").agg(F.count(F.lit(1)).cast("bigint").alias("innings"),
                                        q.alias("q"))
    return out.select("venue_key", "innings", F.col("q")[0].cast("double").alias("median_score"),
                      F.col("q")[1].cast("double").alias("p90_score"))
