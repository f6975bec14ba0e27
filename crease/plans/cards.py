"""Publishing the scorecards of matches that have a ball-by-ball record."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from crease.operators.cards import CARDS, scored_deliveries
from crease.plans.publish import new_run_id, publish_table
from crease.sources.landing import ensure_checkpoint_dir

DATABASE = "scorecards"


def publish_scorecards(deliveries: DataFrame, root: str) -> DataFrame:
    """Publish the batting, bowling and fall-of-wicket cards as tables; return the rows of all three.

    The scored deliveries are stored once, so that the three cards don't clean
    and sort them again.
    """
    spark, run_id = deliveries.sparkSession, new_run_id()
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/scored-deliveries-{run_id}"
    scored = scored_deliveries(deliveries)
    scored.write.parquet(path)
    scored = spark.read.schema(scored.schema).parquet(path)
    cards = [spark.read.parquet(publish_table(spark, build(scored), root, DATABASE, name, run_id)) for name, build in CARDS.items()]
    return reduce(DataFrame.unionByName, cards)
