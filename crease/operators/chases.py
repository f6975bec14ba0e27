"""How likely the side batting second is to win, over by over.

A chase after over k is described by what is known then: the runs still needed,
the balls and wickets left, and how fast this side and the other one scored. A
logistic regression over the states of earlier chases turns that into a
probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import z
from crease.plans.publish import new_run_id
from crease.sources.landing import ensure_checkpoint_dir

CUTOFF = "2020-01-01"
INNINGS_OVERS = 50
# A first innings without a record counts as an average one.
USUAL_TOTAL = 240

FEATURES = ["required_rate", "pressure", "wickets_down", "wickets_early", "margin", "late_margin", "reached"]


def dated_results(match_summary: DataFrame) -> DataFrame:
    """match_id, match_date and winning_team of every dated match, the smallest of each where rows differ."""
    return (match_summary.where("match_id IS NOT NULL").groupBy("match_id")
            .agg(F.min("match_date").alias("match_date"), F.min("winning_team").alias("winning_team")).where("match_date IS NOT NULL"))


def chase_states(deliveries: DataFrame) -> DataFrame:
    """The state of each second innings after each of its overs but the last.

    match_id, over, chasing_team and the features. Every feature is taken from
    the first innings and the second up to that over. Repeated rows count once.
    """
    wicket = ~F.coalesce(F.lower(F.trim("wickettype")), F.lit("")).isin("", "retired hurt")
    # All that follows is within a match, so deliveries move once. A fixed number of parts is not joined into larger ones.
    parts = int(deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balls = (deliveries.where("match_id IS NOT NULL AND over IS NOT NULL AND innings IN (1, 2)")
             .withColumn("match_id", F.col("match_id").cast("string")).repartition(parts, "match_id").distinct())
    overs = balls.groupBy("match_id", "innings", "over").agg(
        F.sum(z("runs") + z("extras")).alias("runs"), F.count_if(wicket).alias("wickets"),
        F.min(F.nullif(F.trim("team"), F.lit(""))).alias("team"))
    # An innings has one row for each over, so these windows are small.
    innings = Window.partitionBy("match_id", "innings")
    so_far = innings.orderBy("over").rowsBetween(Window.unboundedPreceding, 0)
    chase = overs.select(
        "match_id", "innings", "over", F.sum("runs").over(so_far).alias("scored"), F.sum("wickets").over(so_far).alias("down"),
        F.min("team").over(innings).alias("chasing_team"), F.max("over").over(innings).alias("last"),
        F.sum(F.when(F.col("innings") == 1, F.col("runs"))).over(Window.partitionBy("match_id")).alias("target"))
    chase = chase.where("innings = 2 AND over < last")
    left = F.greatest(F.lit(INNINGS_OVERS) - F.col("over"), F.lit(0.5))
    needed = F.coalesce("target", F.lit(USUAL_TOTAL)) + 1 - F.col("scored")
    share_left, usual_rate = left / INNINGS_OVERS, F.coalesce("target", F.lit(USUAL_TOTAL)) / INNINGS_OVERS
    # Runs beyond those needed if the side goes on at the pace of both innings, in units of their usual spread.
    pace = (F.col("scored") + 10 * usual_rate) / (F.col("over") + 10)
    margin = F.greatest(F.least((pace * left - needed) / F.sqrt(left), F.lit(15.0)), F.lit(-15.0))
    rate = F.least(F.greatest(needed / left, F.lit(0.0)), F.lit(20.0))
    down = F.least("down", F.lit(10)).cast("double")
    return chase.select(
        "match_id", F.col("over").cast("bigint").alias("over"), "chasing_team", rate.alias("required_rate"),
        (rate * down / 10).alias("pressure"), down.alias("wickets_down"), (down * share_left).alias("wickets_early"),
        margin.alias("margin"), (margin * (1 - share_left)).alias("late_margin"), (needed <= 0).cast("double").alias("reached"))


def chase_win_probability(deliveries: DataFrame, match_summary: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """match_id, over and batting_win_probability for chases from ``cutoff`` on, learned from those before.

    Only decided matches are learned from. Where all of them ended alike, or there
    are none, every state has their smoothed share of wins.
    """
    spark = deliveries.sparkSession
    states = chase_states(deliveries).join(dated_results(match_summary), "match_id")
    # Read for the counts, the fit and the forecast, but built once.
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/chases-{new_run_id()}"
    states.write.parquet(path)
    states = spark.read.schema(states.schema).parquet(path)
    earlier = F.col("match_date") < F.lit(cutoff).cast("date")
    train = states.where(earlier & F.col("winning_team").isNotNull()).withColumn(
        "label", F.coalesce(F.col("winning_team") == F.col("chasing_team"), F.lit(False)).cast("double"))
    later = states.where(~earlier)
    wins, rows = train.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if wins in (0, rows):
        return later.select("match_id", "over", F.lit((wins + 1) / (rows + 2)).alias("batting_win_probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LogisticRegression(maxIter=100, regParam=0.001)]).fit(train)
    return model.transform(later).select("match_id", "over", vector_to_array("probability")[1].alias("batting_win_probability"))
