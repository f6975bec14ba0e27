"""Models trained with Spark MLlib on features known before a match starts.

Features of a match use only what is known before play: the two sides, the
toss, whether team 1 plays in its own country, and each side's record over
*strictly earlier-dated* matches.  Prior records are built from one row per
(team, day), so the per-team window that accumulates them is bounded by the
number of calendar days, however many rows a team has.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUTOFF = "2020-01-01"

_FEATURES = [
    "t1_prior_rate", "t2_prior_rate", "rate_gap", "t1_log_games", "t2_log_games",
    "h2h_rate", "toss_team1", "toss_bat", "team1_home",
]


def match_facts(summary: DataFrame) -> DataFrame:
    """One row per match ID: date, sides, toss, venue country and result."""
    rows = summary.where(F.col("match_id").isNotNull() & F.col("match_date").isNotNull())
    # Repeated or corrected copies of a match keep their latest-looking row.
    best = rows.groupBy("match_id").agg(F.max(F.struct(
        "match_date", "team1_name", "team2_name", "toss_winner", "toss_decision_group",
        "venue_country", "winning_team")).alias("m"))
    return best.select("match_id", "m.*")


def prior_records(facts: DataFrame) -> DataFrame:
    """Per (team, date): decided matches won and played on strictly earlier dates."""
    sides = facts.select("match_date", F.explode(F.array(
        F.struct(F.col("team1_name").alias("team"), (F.col("winning_team") == F.col("team1_name"))
                 .alias("won")),
        F.struct(F.col("team2_name").alias("team"), (F.col("winning_team") == F.col("team2_name"))
                 .alias("won")))).alias("s"), "winning_team")
    daily = sides.where(F.col("s.team").isNotNull()).groupBy(
        F.col("s.team").alias("team"), "match_date").agg(
        F.count_if(F.col("winning_team").isNotNull()).alias("played"),
        F.count_if(F.coalesce(F.col("s.won"), F.lit(False))).alias("won"))
    before = (Window.partitionBy("team").orderBy("match_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    return daily.select("team", "match_date",
                        F.coalesce(F.sum("played").over(before), F.lit(0)).alias("prior_played"),
                        F.coalesce(F.sum("won").over(before), F.lit(0)).alias("prior_won"))


def head_to_head_prior(facts: DataFrame) -> DataFrame:
    """Per (pair, date the pair met): earlier decided meetings and wins of the first name."""
    pair = F.array_sort(F.array("team1_name", "team2_name"))
    daily = facts.groupBy(pair[0].alias("a"), pair[1].alias("b"), "match_date").agg(
        F.count_if(F.col("winning_team").isNotNull()).alias("games"),
        F.count_if(F.col("winning_team") == pair[0]).alias("a_wins"))
    before = (Window.partitionBy("a", "b").orderBy("match_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    return daily.select("a", "b", "match_date",
                        F.coalesce(F.sum("games").over(before), F.lit(0)).alias("h2h_games"),
                        F.coalesce(F.sum("a_wins").over(before), F.lit(0)).alias("h2h_a_wins"))


def _as_of(records: DataFrame, facts: DataFrame, side: str) -> DataFrame:
    """Each match with its side's record from the latest record date on or before it."""
    r = records.select(F.col("team").alias(f"{side}_name"), F.col("match_date").alias("rd"),
                       "prior_played", "prior_won")
    # Records exist for every date the team played, including this match's date.
    matched = facts.select("match_id", F.col("match_date").alias("rd"), f"{side}_name") \
        .join(r, [f"{side}_name", "rd"])
    return matched.select("match_id", F.col("prior_played").alias(f"{side}_played"),
                          F.col("prior_won").alias(f"{side}_won"))


def match_features(summary: DataFrame) -> DataFrame:
    facts = match_facts(summary)
    records = prior_records(facts)
    t1 = _as_of(records, facts, "team1")
    t2 = _as_of(records, facts, "team2")
    h2h = head_to_head_prior(facts)
    pair = F.array_sort(F.array("team1_name", "team2_name"))
    # Left joins: a match with an unnamed side still gets features (no history).
    f = (facts.withColumn("a", pair[0]).withColumn("b", pair[1])
         .join(t1, "match_id", "left").join(t2, "match_id", "left")
         .join(h2h, ["a", "b", "match_date"], "left"))
    for c in ("team1_won", "team1_played", "team2_won", "team2_played"):
        f = f.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    # Laplace-smoothed rates: a side with no history starts at one half.
    t1_rate = (F.col("team1_won") + 1) / (F.col("team1_played") + 2)
    t2_rate = (F.col("team2_won") + 1) / (F.col("team2_played") + 2)
    a_is_t1 = F.col("a") == F.col("team1_name")
    t1_h2h_wins = F.when(a_is_t1, F.col("h2h_a_wins")).otherwise(
        F.col("h2h_games") - F.col("h2h_a_wins"))
    h2h_rate = (F.coalesce(t1_h2h_wins, F.lit(0)) + 1) / (F.coalesce(F.col("h2h_games"), F.lit(0)) + 2)
    toss1 = F.coalesce(F.col("toss_winner") == F.col("team1_name"), F.lit(False))
    toss_bat = F.coalesce(F.col("toss_decision_group") == "Bat First", F.lit(False))
    home = F.coalesce(F.col("venue_country") == F.col("team1_name"), F.lit(False))
    return f.select(
        "match_id", "match_date", "team1_name", "team2_name", "winning_team",
        t1_rate.alias("t1_prior_rate"), t2_rate.alias("t2_prior_rate"),
        (t1_rate - t2_rate).alias("rate_gap"),
        F.log1p("team1_played").alias("t1_log_games"), F.log1p("team2_played").alias("t2_log_games"),
        h2h_rate.alias("h2h_rate"),
        toss1.cast("double").alias("toss_team1"),
        (toss1 == toss_bat).cast("double").alias("toss_bat"),
        home.cast("double").alias("team1_home"))


def match_outcome_model(summary: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Probability that team 1 wins each match dated on or after ``cutoff``.

    Trained with a regularised logistic regression on decided matches dated
    before the cutoff; only pre-match features are used.
    """
    feats = match_features(summary)
    train = feats.where((F.col("match_date") < F.lit(cutoff).cast("date"))
                        & F.col("winning_team").isNotNull()).withColumn(
        "label", F.coalesce(F.col("winning_team") == F.col("team1_name"), F.lit(False))
        .cast("double"))
    test = feats.where(F.col("match_date") >= F.lit(cutoff).cast("date"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("match_id", vector_to_array("probability")[1].alias(
        "team1_win_probability"))


# ---------------------------------------------------------------------------
# Innings total forecast
# ---------------------------------------------------------------------------

def innings_total_forecast(stg_fow: DataFrame, summary: DataFrame,
                           cutoff: str = CUTOFF) -> DataFrame:
    """Forecast a first innings' final total at each fall of wicket.

    For every first innings, each fall of wicket but the tenth, which ends
    the innings, gives a checkpoint: wickets down, balls used and score.  A linear regression trained on innings of
    matches dated before ``cutoff`` maps the checkpoint to the final total the
    match record gives for the batting side; innings dated on or after the
    cutoff are forecast.
    """
    from crease.operators.innings_progress import overs_to_balls

    facts = match_facts(summary)
    side_runs = summary.where(F.col("match_id").isNotNull()).select(
        "match_id", F.explode(F.array(
            F.struct(F.col("team1_name").alias("team"), F.col("team1_runs_scored").alias("total")),
            F.struct(F.col("team2_name").alias("team"), F.col("team2_runs_scored").alias("total"))
        )).alias("s")).groupBy("match_id", F.col("s.team").alias("team")).agg(
        F.max("s.total").alias("final_total"))
    falls = (stg_fow.where((F.col("innings") == 1) & F.col("match_id").isNotNull()
                           & F.col("team").isNotNull() & (F.col("wicket_number") < 10)
                           & F.col("team_runs").isNotNull() & F.col("over_number").isNotNull())
             .groupBy("match_id", "team", "wicket_number")
             .agg(F.min("team_runs").alias("runs_at_fall"),
                  F.min(overs_to_balls(F.col("over_number"))).alias("balls_at_fall")))
    rows = (falls.join(side_runs, ["match_id", "team"])
            .join(facts.select("match_id", "match_date"), "match_id")
            .where(F.col("final_total").isNotNull() & (F.col("balls_at_fall") > 0)))
    rows = rows.select(
        "*",
        (F.col("runs_at_fall") * 6.0 / F.col("balls_at_fall")).alias("run_rate"),
        F.greatest(F.lit(0.0), 300.0 - F.col("balls_at_fall")).alias("balls_left"),
        (10.0 - F.col("wicket_number")).alias("wickets_left"))
    rows = rows.withColumn("projected", F.col("runs_at_fall")
                           + F.col("run_rate") * F.col("balls_left") / 6.0)
    cols = ["runs_at_fall", "balls_at_fall", "run_rate", "balls_left", "wickets_left",
            "projected"]
    train = rows.where(F.col("match_date") < F.lit(cutoff).cast("date")) \
        .withColumn("label", F.col("final_total").cast("double"))
    test = rows.where(F.col("match_date") >= F.lit(cutoff).cast("date"))
    model = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"),
                             LinearRegression(regParam=0.1)]).fit(train)
    out = model.transform(test)
    return out.select("match_id", "team", F.col("wicket_number").cast("bigint"),
                      F.col("balls_at_fall").cast("bigint"), F.col("runs_at_fall").cast("bigint"),
                      F.round("prediction", 1).alias("forecast_total"),
                      F.col("final_total").cast("bigint").alias("actual_total"))
