"""Connected components of an edge table, without bringing a component together."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crease.llm.storage import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge with the least right end of its left end.

    The minima are joined by the negated node, which Spark takes for a new key:
    it deals both sides anew and can then split the edges of a hub.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select((-F.col("a")).alias("minus"), "least")
    return edges.join(least, -F.col("a") == F.col("minus")).drop("minus")


def components(edges: DataFrame) -> DataFrame:
    """node and component (the least node that edges lead to), for every node with an edge.

    ``edges`` holds two columns of longs; direction, repeats and loops do not
    matter. Rows with a null end are ignored. Rounds of two steps pull all
    neighbours of a node to the least of them until nothing changes; the number
    of rounds grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    # Larger node first; a node that only has a loop stays out until the end.
    # Written first, since whatever makes the edges would otherwise run twice.
    edges = stored(edges.dropna().select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    loops = edges.where("a = b").select("a").distinct()
    edges = edges.where("a > b")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        ways = edges.union(edges.select("b", "a"))
        pulled = (_with_least(ways).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        pulled = _with_least(pulled)
        edges = stored(
            pulled.select("a", F.col("least").alias("b"))
            .union(pulled.where("b > least").select("b", "least")).distinct(), "edges")
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = loops.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return found.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))
