"""Par scores: the first-innings total that wins half of the matches at a venue."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _par(score: np.ndarray, won: np.ndarray, lost: np.ndarray) -> float | None:
    """Where the logistic curve of winning by score passes one half; None without a finite rising curve."""
    if not won.any() or not lost.any():
        return None
    wins, losses = score[won > 0], score[lost > 0]
    if (wins.max() <= losses.min() or losses.max() <= wins.min()
            or np.average(score, weights=won) <= np.average(score, weights=lost)):
        return None
    centre, spread = score.mean(), score.std()
    x = np.stack([np.ones(len(score)), (score - centre) / spread], axis=1)
    n, curve = won + lost, np.zeros(2)

    def misfit(c):
        return n @ np.logaddexp(0, x @ c) - won @ (x @ c)

    for _ in range(200):  # Newton's method
        p = (1 + np.tanh(x @ curve / 2)) / 2
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x, x.T @ (won - n * p))
        while misfit(curve + step) > misfit(curve) + 1e-9:
            step /= 2
        curve += step
        if np.abs(step).max() < 1e-12 * (1 + np.abs(curve).max()):
            break
    return float(centre - spread * curve[0] / curve[1])


def venue_par_score(match_summary: DataFrame) -> DataFrame:
    """Matches, wins of the side batting first, and par score of each venue.

    A venue's matches are first counted by score, so a fit sees as many rows as
    there are different scores, however many matches the venue has held.
    """
    first = "(toss_winner <=> team1_name) = (toss_decision_group = 'Bat First')"
    matches = (match_summary
               .where("toss_decision_group IN ('Bat First', 'Field First') AND winning_team IS NOT NULL "
                      "AND (toss_winner <=> team1_name OR toss_winner <=> team2_name) AND toss_winner IS NOT NULL")
               .selectExpr("match_id", "venue_key",
                           f"cast(if({first}, team1_runs_scored, team2_runs_scored) AS double) AS score",
                           f"if({first}, team1_name, team2_name) <=> winning_team AS won")
               .where("score IS NOT NULL").distinct())
    by_score = matches.groupBy("venue_key", "score").agg(
        F.count_if("won").alias("won"), F.count_if(~F.col("won")).alias("lost"))

    def fit(venue: pd.DataFrame) -> pd.DataFrame:
        won, lost = venue["won"].to_numpy(), venue["lost"].to_numpy()
        return pd.DataFrame({"venue_key": venue["venue_key"][:1], "matches": (won + lost).sum(), "wins": won.sum(),
                             "par_score": pd.Series([_par(venue["score"].to_numpy(), won, lost)], dtype="float64")})

    return by_score.groupBy("venue_key").applyInPandas(
        fit, "venue_key string, matches bigint, wins bigint, par_score double")
