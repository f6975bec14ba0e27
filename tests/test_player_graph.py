"""Passes over the graph of players leave its links where they are."""

from pyspark.sql import functions as F

from crease.operators.player_graph import numbered_players, passed_along, player_links


def test_a_pass_moves_players_only(spark, scratch_dir):
    # Made-up pairs: two batters, two bowlers, and one pair that hands nothing to the bowler.
    pairs = spark.createDataFrame([("1", "8", 2), ("1", "9", 0), ("2", "9", 3)], "batter string, bowler string, amount long")
    numbered_players(pairs, [F.sum("amount").alias("whole")], [F.sum("amount").alias("whole")]).write.parquet(f"{scratch_dir}/players")
    players = spark.read.parquet(f"{scratch_dir}/players")
    links = player_links(pairs, players, F.col("amount"), F.lit(1))
    taken = passed_along(links, players.select("node", F.lit(10).alias("value")))
    plan = taken._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    found = {r.player_id: r.taken for r in players.join(taken, "node").collect()}
    links.unpersist()
    assert found == {"1": 20, "2": 10, "8": 20, "9": 30}
    # The links join where they are stored, and no table is sent to all tasks.
    assert "Broadcast" not in plan and "Exchange" not in plan[plan.index("ShuffledHashJoin"):]
