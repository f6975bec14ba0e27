"""Team strengths fitted to decided matches (Bradley-Terry model).

Under the model, team i beats team j with probability s_i / (s_i + s_j).  The
maximum-likelihood strengths are found with the minorization-maximization
update

    s_i <- (W_i + 1) / (sum_j n_ij / (s_i + s_j) + 2 / (s_i + 1))

where W_i is i's wins and n_ij the decided meetings of i and j.  The ``+1``
and ``2 / (s_i + 1)`` terms are one win and one loss against a virtual team of
strength 1, which keeps unbeaten or winless teams finite.  Strengths are
rescaled to a geometric mean of 1 after every step.

The matches are aggregated once into a pair table (one row per pair of
teams that met), so each iteration is a join and a ``groupBy`` over that
table, whose size depends on the number of teams, not on the number of
matches.  The loop stops when no log-strength moves more than ``tolerance``;
each iteration's strengths are written under the session's checkpoint folder
and read back, so the plan of the next iteration starts from a plain scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.plans.publish import new_run_id
from crease.sources.landing import ensure_checkpoint_dir


def decided_pairs(summary: DataFrame) -> DataFrame:
    """One row per distinct decided match: winner and loser names."""
    rows = summary.where(F.col("match_id").isNotNull() & F.col("winning_team").isNotNull()
                         & F.col("losing_team").isNotNull()
                         & (F.col("winning_team") != F.col("losing_team")))
    return rows.groupBy("match_id").agg(F.max(F.struct("winning_team", "losing_team")).alias("m")) \
        .select(F.col("m.winning_team").alias("winner"), F.col("m.losing_team").alias("loser"))


def team_strength_fit(summary: DataFrame, tolerance: float = 1e-6,
                      max_iterations: int = 500) -> DataFrame:
    spark = summary.sparkSession
    scratch = f"{ensure_checkpoint_dir(spark).rstrip('/')}/strength-fit-{new_run_id()}"
    games = decided_pairs(summary)
    both = games.select(F.col("winner").alias("team"), F.col("loser").alias("opponent"),
                        F.lit(1).alias("won")) \
        .unionByName(games.select(F.col("loser").alias("team"), F.col("winner").alias("opponent"),
                                  F.lit(0).alias("won")))
    pairs = both.groupBy("team", "opponent").agg(
        F.count(F.lit(1)).alias("n"), F.sum("won").alias("w")).checkpoint()
    wins = pairs.groupBy("team").agg(F.sum("w").alias("wins"), F.sum("n").alias("games")) \
        .checkpoint()
    strengths = wins.select("team", F.lit(1.0).alias("s"))
    iterations = 0
    for iterations in range(1, max_iterations + 1):
        opp = strengths.select(F.col("team").alias("opponent"), F.col("s").alias("s_opp"))
        denom = (pairs.join(strengths, "team").join(opp, "opponent")
                 .groupBy("team").agg(F.sum(F.col("n") / (F.col("s") + F.col("s_opp")))
                                      .alias("d")))
        # One row per team: the window that rescales strengths is bounded by the teams.
        step = (wins.join(denom, "team").join(strengths, "team")
                .select("team", "s", ((F.col("wins") + 1.0)
                                      / (F.col("d") + 2.0 / (F.col("s") + 1.0))).alias("raw")))
        scale = F.exp(F.avg(F.log("raw")).over(Window.partitionBy()))
        # Each step reads the strengths three times, so lineage would triple per
        # iteration; the small per-team table is written and read back every time.
        path = f"{scratch}/iteration-{iterations:04d}"
        step.select("team", "s", (F.col("raw") / scale).alias("s_new")).write.parquet(path)
        updated = spark.read.parquet(path)
        change = updated.agg(F.max(F.abs(F.log("s_new") - F.log("s")))).first()[0]
        strengths = updated.select("team", F.col("s_new").alias("s"))
        if change is None or change < tolerance:
            break
    else:
        raise RuntimeError(f"team strengths still change after {max_iterations} iterations")
    out = wins.join(strengths, "team")
    return out.select(
        F.col("team").alias("team_name"), F.col("s").alias("strength"),
        F.log("s").alias("log_strength"),
        F.col("games").cast("bigint").alias("decided_matches"),
        F.col("wins").cast("bigint").alias("wins"),
        F.lit(iterations).cast("bigint").alias("iterations"))
