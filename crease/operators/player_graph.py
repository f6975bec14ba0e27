"""The graph of batters and bowlers who met, laid out for many passes over it.

Players get numbers, and links are shuffled once, by the player they start from.
Each pass then moves one number for each player and the sums along the links; the
links stay where they are, and no pass gathers a table in one place.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered_players(pairs: DataFrame, batting: list[Column], bowling: list[Column]) -> DataFrame:
    """node, role, player_id and the given aggregates of every batter and bowler of ``pairs``.

    The numbers hold only once the rows are written: write them before any use.
    """
    sides = [pairs.groupBy(F.lit(role).alias("role"), F.col(player).alias("player_id")).agg(*totals)
             for role, player, totals in (("batting", "batter", batting), ("bowling", "bowler", bowling))]
    return sides[0].unionByName(sides[1]).select(F.monotonically_increasing_id().alias("node"), "*")


def player_links(pairs: DataFrame, players: DataFrame, from_batter: Column, from_bowler: Column) -> DataFrame:
    """Links (giver, taker, weight) both ways for each pair, without those of no weight.

    The weights may use the columns of ``pairs`` and the structs ``a`` and ``b``, the
    batter's and the bowler's row of ``players``. The caller unpersists the links.
    """
    batters, bowlers = (players.where(F.col("role") == role).select(F.col("player_id").alias(name), F.struct("*").alias(short))
                        for role, name, short in (("batting", "batter", "a"), ("bowling", "bowler", "b")))
    both = F.array(*[F.struct(F.col(giver)["node"].alias("giver"), F.col(taker)["node"].alias("taker"), weight.alias("weight"))
                     for giver, taker, weight in (("a", "b", from_batter), ("b", "a", from_bowler))])
    links = pairs.join(batters, "batter").join(bowlers, "bowler").select(F.explode(both).alias("x")).select("x.*").where("weight > 0")
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = links.repartition(parts, "giver").persist(StorageLevel.DISK_ONLY)
    # Plans made from here on know how the stored links are partitioned.
    links.count()
    return links


def passed_along(links: DataFrame, values: DataFrame) -> DataFrame:
    """node and taken: the weighted sum of the ``value`` of all players with a link to it."""
    given = values.select(F.col("node").alias("giver"), "value").hint("shuffle_hash")
    return links.join(given, "giver").groupBy(F.col("taker").alias("node")).agg(F.sum(F.col("weight") * F.col("value")).alias("taken"))
