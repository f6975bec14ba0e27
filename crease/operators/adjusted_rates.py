"""Runs per ball of batters and bowlers, adjusted for the opponents they faced.

Each batter and each bowler gets one effect, so that the mean plus both effects
comes as near as possible to the runs of every delivery, while all effects stay
small (ridge regression). Deliveries are first summed to one row for each pair of
players. The effects then solve a sparse linear system over the graph of these
pairs by conjugate gradients: each step is one join and one aggregation over the
pairs, and they end when the residual is small enough.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.player_graph import numbered_players, passed_along, player_links
from crease.plans.publish import new_run_id
from crease.sources.landing import ensure_checkpoint_dir


def pair_totals(deliveries: DataFrame) -> DataFrame:
    """Balls and runs of each batter against each bowler; repeated rows count once, wides not at all."""
    wide = F.lower(F.trim("extratype")).eqNullSafe("wide")
    return (deliveries.distinct().where("batsman IS NOT NULL AND bowler_id IS NOT NULL AND runs IS NOT NULL").where(~wide)
            .groupBy(F.col("batsman").cast("string").alias("batter"), F.col("bowler_id").cast("string").alias("bowler"))
            .agg(F.count("*").alias("balls"), F.sum("runs").alias("runs")))


def opposition_adjusted_rates(deliveries: DataFrame, penalty: float = 60.0, tolerance: float = 1e-9,
                              max_steps: int = 1000) -> DataFrame:
    """role, player_id, balls, runs_per_ball and adjusted_runs_per_ball of every batter and bowler.

    ``penalty`` weighs the squared effects against the squared errors: an effect
    seen on so many balls is halved. Stops when the residual is below
    ``tolerance`` of where it began, and fails if that takes too many steps.
    """
    spark = deliveries.sparkSession
    scratch = f"{ensure_checkpoint_dir(spark).rstrip('/')}/adjusted-rates-{new_run_id()}"

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch}/{name}")

    pairs = kept(pair_totals(deliveries), "pairs")
    total = pairs.agg(F.sum("runs") / F.sum("balls")).first()[0]
    totals = [F.sum("balls").alias("balls"), F.sum("runs").alias("runs")]
    # Scaled by its own weight, every player has 1 on the diagonal of the system.
    players = kept(numbered_players(pairs, totals, totals).withColumn("scale", F.sqrt(F.col("balls") + F.lit(penalty))), "players")
    gap = (F.col("runs") - F.coalesce(F.lit(total), F.lit(0.0)) * F.col("balls")) / F.col("scale")
    state = players.select("node", F.lit(0.0).alias("effect"), gap.alias("rest"), gap.alias("way"))
    weight = F.col("balls") / F.col("a")["scale"] / F.col("b")["scale"]
    links = player_links(pairs, players, weight, weight)
    try:
        state = _solved(links, state, kept, tolerance, max_steps)
    finally:
        links.unpersist()
    return players.join(state.hint("merge"), "node").select(
        "role", "player_id", "balls", (F.col("runs") / F.col("balls")).alias("runs_per_ball"),
        (F.lit(total) + F.col("effect") / F.col("scale")).alias("adjusted_runs_per_ball"))


def _solved(links: DataFrame, state: DataFrame, kept: Callable[[DataFrame, str], DataFrame], tolerance: float, max_steps: int) -> DataFrame:
    """The effect of each node, by conjugate gradients from ``state``: node, effect, rest and way."""
    first = None
    for step in range(max_steps):
        pulls = passed_along(links, state.select("node", F.col("way").alias("value")))
        state = kept(state.join(pulls.hint("merge"), "node").select("*", (F.col("way") + F.col("taken")).alias("image")).drop("taken"), f"step-{step:04d}")
        rest, image = F.col("rest"), F.col("image")
        size, along, across, length = state.agg(
            F.sum(rest * rest), F.sum(F.col("way") * image), F.sum(rest * image), F.sum(image * image)).first()
        first = first or size
        if not size or not along:
            return state
        stride = size / along
        left = max(0.0, size - 2 * stride * across + stride * stride * length)
        new_rest = rest - F.lit(stride) * image
        state = state.select("node", (F.col("effect") + F.lit(stride) * F.col("way")).alias("effect"),
                             new_rest.alias("rest"), (new_rest + F.lit(left / size) * F.col("way")).alias("way"))
        if left <= tolerance ** 2 * first:
            return state
    raise RuntimeError(f"adjusted rates still change after {max_steps} steps")
