"""Ratings and models: a brute-force fit, held-out accuracy, and sketch bounds."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir

from crease import jobs
from crease.operators import prediction, ratings
from crease.plans.models import ScorecardModels


def brute_force_strengths(games, iterations=5000):
    teams = sorted({t for g in games for t in g})
    idx = {t: i for i, t in enumerate(teams)}
    n = np.zeros((len(teams), len(teams)))
    wins = np.zeros(len(teams))
    for w, loser in games:
        n[idx[w], idx[loser]] += 1
        n[idx[loser], idx[w]] += 1
        wins[idx[w]] += 1
    s = np.ones(len(teams))
    for _ in range(iterations):
        denom = (n / (s[:, None] + s[None, :])).sum(axis=1) + 2.0 / (s + 1.0)
        s = (wins + 1.0) / denom
        s = s / math.exp(np.log(s).mean())
    return dict(zip(teams, s))


def test_strength_fit_matches_brute_force(spark):
    # Made-up results between four teams, including an unbeaten one.
    games = [("A", "B")] * 5 + [("B", "A")] * 2 + [("B", "C")] * 3 + [("C", "D")] * 4 + \
        [("A", "D")] * 2 + [("D", "B")]
    rows = [(str(i), w, loser) for i, (w, loser) in enumerate(games)]
    summary = spark.createDataFrame(rows, "match_id string, winning_team string, losing_team string")
    got = {r["team_name"]: r["strength"] for r in
           ratings.team_strength_fit(summary, tolerance=1e-9).collect()}
    want = brute_force_strengths(games)
    assert set(got) == set(want)
    for team in want:
        assert abs(got[team] - want[team]) < 1e-5


def test_outcome_model_beats_the_label_mean(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    summary = ScorecardModels.from_folder(spark, folder).int_match_summary
    pred = jobs.match_outcome_model(spark, folder)
    facts = prediction.match_facts(summary)
    assert pred.count() == pred.select("match_id").distinct().count() == \
        facts.where(F.col("match_date") >= "2020-01-01").count()
    label = (F.col("winning_team") == F.col("team1_name")).cast("double")
    mean = facts.where((F.col("match_date") < "2020-01-01") & F.col("winning_team").isNotNull()) \
        .select(F.avg(label)).first()[0]
    test = facts.where((F.col("match_date") >= "2020-01-01") & F.col("winning_team").isNotNull()) \
        .select("match_id", label.alias("y")).join(pred, "match_id").collect()
    assert all(0.0 <= r["team1_win_probability"] <= 1.0 for r in test)

    def loss(p, y):
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(loss(r["team1_win_probability"], r["y"]) for r in test) / len(test)
    base = sum(loss(mean, r["y"]) for r in test) / len(test)
    assert model < base


def test_forecast_beats_current_score(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    rows = jobs.innings_total_forecast(spark, folder).collect()
    assert rows
    model = sum(abs(r["forecast_total"] - r["actual_total"]) for r in rows) / len(rows)
    naive = sum(abs(r["runs_at_fall"] - r["actual_total"]) for r in rows) / len(rows)
    assert model < naive


def test_approximate_reports_within_bounds(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    m = ScorecardModels.from_folder(spark, folder)
    stg = m.stg_odi_batting_card
    exact = {r["team"]: r["n"] for r in stg.where(F.col("team").isNotNull()
                                                  & F.col("batsman").isNotNull())
             .groupBy("team").agg(F.count_distinct("batsman").alias("n")).collect()}
    got = {r["team"]: r["batters_estimate"] for r in jobs.approx_distinct_batters(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[t] - exact[t]) <= 0.05 * exact[t] for t in exact)

    rows = stg.where(F.col("team").isNotNull() & F.col("strike_rate").isNotNull()
                     & (F.col("balls") >= 10)).select("team", "strike_rate").collect()
    values = {}
    for r in rows:
        values.setdefault(r["team"], []).append(r["strike_rate"])
    for r in jobs.approx_strike_rate_quantiles(spark, folder).collect():
        v = sorted(values[r["team"]])
        n = len(v)
        assert r["innings"] == n
        for q, got_q in ((0.25, r["p25"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got_q]
            assert any(abs(k / n - q) <= 0.01 for k in ranks), (r["team"], q)
