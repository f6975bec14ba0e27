"""Live standings from results that may be corrected later.

Of each match one arrival counts, the greatest so far. When a better one arrives,
the standings change by minus what the old arrival had counted, plus what the new
one counts. Each micro-batch adds its changes to the standings published before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from crease.streaming import running

ARRIVAL = ["version", "match_result_text", "match_winner", "team1_name", "team2_name"]
COUNTS = ["matches", "wins", "losses", "undecided"]
STANDINGS = StructType([StructField("team_name", StringType()), *[StructField(c, LongType()) for c in COUNTS]])


def _counted(arrival: Column, sign: int) -> Column:
    """What one arrival adds to the counts of its teams, or takes from them with sign -1."""
    winner = arrival["match_winner"]
    teams = F.array_compact(F.array_distinct(F.array(arrival["team1_name"], arrival["team2_name"])))
    return F.transform(teams, lambda team: F.struct(team.alias("team_name"), *[
        F.when(met, sign).otherwise(0).cast("bigint").alias(c)
        for c, met in zip(COUNTS, (F.lit(True), winner == team, winner != team, winner.isNull()))]))


def standings_changes(improved: DataFrame) -> DataFrame:
    """Changes of the standings from matches whose ``arrival`` is better than the ``old`` one, NULL for new matches."""
    changes = F.concat(_counted(F.col("arrival"), 1), _counted(F.col("old"), -1))
    return improved.select(F.explode(changes).alias("x")).select("x.*")


def standings_before(spark: SparkSession, root: str, database: str, name: str, run_id: str | None = None) -> DataFrame:
    """The standings last published, or those before the run ``run_id``; empty before the first."""
    return running.counts_before(spark, root, database, name, STANDINGS, run_id)


def publish_standings(arrivals: DataFrame, root: str, database: str, name: str, checkpoint: str) -> StreamingQuery:
    """Keep the standings up to date from a stream of results: match_id and the ``ARRIVAL`` columns.

    Resumes from the checkpoint after a stop. Structs compare as arrivals do: by
    their columns in order, texts by their bytes, NULL lowest.
    """
    typed = arrivals.where("match_id IS NOT NULL").select("match_id", F.struct(
        F.col("version").cast("bigint").alias("version"), *ARRIVAL[1:]).alias("arrival"))
    return running.publish_counts(typed, ["match_id"], "arrival", standings_changes, STANDINGS, root, database, name, checkpoint)
