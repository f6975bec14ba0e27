"""Win probabilities of chases: better than the base rate, and blind to what comes later."""

import math
import os

from conftest import data_dir
from pyspark.sql import functions as F

from crease.operators import chases
from crease.plans.models import ScorecardModels
from crease.sources.raw import read_table


def test_probabilities_beat_the_base_rate_and_see_no_later_ball(spark):
    folder = os.path.join(data_dir(), "sf0.1")
    deliveries = read_table(spark, folder, "odi_deliveries")
    summary = ScorecardModels.from_folder(spark, folder).int_match_summary.select("match_id", "match_date", "winning_team").checkpoint()
    results = chases.dated_results(summary)
    sides = deliveries.where("innings = 2").groupBy(F.col("match_id").cast("string").alias("match_id")).agg(F.min(F.trim("team")).alias("side"))
    labels = {r.match_id: (r.match_date.year < 2020, float(r.won)) for r in
              results.join(sides, "match_id").where("winning_team IS NOT NULL").withColumn("won", F.col("winning_team") == F.col("side")).collect()}
    found = {(r.match_id, r.over): r.batting_win_probability for r in chases.chase_win_probability(deliveries, summary).collect()}
    states = [r.match_id for r in chases.chase_states(deliveries).select("match_id").collect()]
    before = [labels[m][1] for m in states if m in labels and labels[m][0]]
    usual = sum(before) / len(before)

    def loss(pairs):
        return -sum(math.log(p if won else 1 - p) for p, won in pairs) / len(pairs)

    tested = [(p, labels[m][1]) for (m, _), p in found.items() if m in labels]
    assert all(0 <= p <= 1 for p in found.values()) and len(tested) > 1000
    assert loss(tested) < 0.8 * loss([(usual, won) for _, won in tested])

    # Later matches whose second innings take another course after over 20.
    later = results.where("match_date >= '2020-01-01'").select(F.col("match_id").cast("long").alias("match_id"), F.lit(True).alias("later"))
    changed = F.coalesce("later", F.lit(False)) & (F.col("innings") == 2) & (F.col("over") > 20)
    other = deliveries.join(later, "match_id", "left").withColumn("runs", F.when(changed, 6 - F.col("runs")).otherwise(F.col("runs"))).withColumn(
        "wickettype", F.when(changed, "bowled").otherwise(F.col("wickettype"))).drop("later")
    again = {(r.match_id, r.over): r.batting_win_probability for r in chases.chase_win_probability(other, summary).collect()}
    assert set(again) == set(found)
    assert all(abs(again[k] - p) < 1e-6 for k, p in found.items() if k[1] <= 20)
    assert any(abs(again[k] - p) > 0.01 for k, p in found.items() if k[1] > 20)


def test_one_outcome_only(spark):
    # Made-up deliveries of two matches.
    rows = [(m, i, o, 1, "A" if i == 2 else "B", 3, 0, None) for m in (1, 2) for i in (1, 2) for o in (1, 2, 3)]
    table = spark.createDataFrame(rows, "match_id long, innings long, over long, ball long, team string, runs long, extras long, wickettype string")
    summary = spark.createDataFrame([("1", "2001-01-01", "A"), ("2", "2021-01-01", None)], "match_id string, d string, winning_team string") \
        .withColumn("match_date", F.to_date("d"))
    assert {tuple(r) for r in chases.chase_win_probability(table, summary).collect()} == {("2", 1, 0.75), ("2", 2, 0.75)}


def test_deliveries_are_shuffled_once(spark):
    schema = "match_id long, innings long, team string, over long, ball long, runs long, extras long, wickettype string"
    plan = chases.chase_states(spark.createDataFrame([], schema))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
