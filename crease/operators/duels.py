"""Ranking players by whom they got the better of.

Batters and bowlers are the nodes of one graph. A batter hands their score to
the bowlers who dismissed them, a bowler to the batters who scored off them, so
a wicket of a strong batter is worth more than one of a weak batter. A fixed
part of all scores is spread evenly, which makes the solution unique.

Repeating that rule alone takes over a hundred steps. Each step here starts from
the mix of the last few results that leaves the least error (Anderson's method),
which needs their inner products only and gets there in a fraction of the steps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.deliveries import batter_bowler_matchups
from crease.operators.player_graph import numbered_players, passed_along, player_links
from crease.plans.publish import new_run_id
from crease.sources.landing import ensure_checkpoint_dir

MEMORY = 8


def best_mix(products: np.ndarray) -> np.ndarray:
    """Weights with sum 1 for which the mixed errors are smallest, from the errors' inner products."""
    sizes = np.sqrt(products.diagonal())
    weights = np.linalg.pinv(products / np.outer(sizes, sizes), rcond=1e-13, hermitian=True) @ (1 / sizes) / sizes
    return weights / weights.sum()


def player_duel_rank(deliveries: DataFrame, passed_on: float = 0.85, tolerance: float = 1e-10, max_steps: int = 500) -> DataFrame:
    """role, player_id and score of every batter and bowler; scores sum to 1.

    Stops when all scores together are within ``tolerance`` of the solution,
    and fails if that takes more than ``max_steps``. A node with nobody to give
    to gives to all alike: that adds the same to every score, so it is left out
    of the steps and made up for by the scale in the end.
    """
    spark = deliveries.sparkSession
    scratch = f"{ensure_checkpoint_dir(spark).rstrip('/')}/duels-{new_run_id()}"

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch}/{name}")

    pairs = kept(batter_bowler_matchups(deliveries).select(
        F.col("batsman").alias("batter"), F.col("bowler_id").alias("bowler"), "dismissals", F.greatest("runs", F.lit(0)).alias("runs")), "pairs")
    players = kept(numbered_players(pairs, [F.sum("dismissals").alias("whole")], [F.sum("runs").alias("whole")]), "players")
    links = player_links(pairs, players, *[F.when(F.col(amount) > 0, F.col(amount) / F.col(giver)["whole"])
                                           for amount, giver in (("dismissals", "a"), ("runs", "b"))])
    try:
        scores = _settled(links, players.select("node"), kept, passed_on, tolerance, max_steps)
    finally:
        links.unpersist()
    return players.join(scores.hint("merge"), "node").select("role", "player_id", "score")


def _settled(links: DataFrame, nodes: DataFrame, kept: Callable[[DataFrame, str], DataFrame], passed_on: float, tolerance: float,
             max_steps: int) -> DataFrame:
    """The score of each node once another step changes next to nothing."""
    state = nodes.select("node", F.array(F.struct(F.lit(1.0).alias("score"), F.lit(1.0).alias("error"))).alias("past"))
    held = 1
    for step in range(max_steps):
        error = [F.col("past")[k]["error"] for k in range(held)]
        pairs = [(i, j) for i in range(held) for j in range(i, held)]
        total, off, *sums = state.agg(F.sum(F.col("past")[held - 1]["score"]), F.sum(F.abs(error[-1])),
                                      *[F.sum(error[i] * error[j]) for i, j in pairs]).first()
        # Each step shrinks the distance to the solution by passed_on at least.
        if total is None or off * passed_on <= tolerance * (1 - passed_on) * total:
            return state.select("node", (F.col("past")[held - 1]["score"] / F.lit(total)).alias("score"))
        products = np.zeros((held, held))
        for (i, j), value in zip(pairs, sums):
            products[i, j] = products[j, i] = value
        mixed = sum(float(weight) * F.col("past")[k]["score"] for k, weight in enumerate(best_mix(products)))
        state = state.select("node", "past", mixed.alias("mixed"))
        taken = passed_along(links, state.select("node", F.col("mixed").alias("value")))
        score = 1 + passed_on * F.coalesce("taken", F.lit(0.0))
        newest = F.array(F.struct(score.alias("score"), (score - F.col("mixed")).alias("error")))
        state = kept(state.join(taken.hint("merge"), "node", "left").select(
            "node", F.slice(F.concat("past", newest), max(1, held + 2 - MEMORY), MEMORY).alias("past")), f"step-{step:04d}")
        held = min(held + 1, MEMORY)
    raise RuntimeError(f"duel scores still change after {max_steps} steps")
