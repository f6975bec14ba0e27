"""Pairs of player IDs whose names are nearly the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def comparable_name(name: Column) -> Column:
    """Lower case, any blanks as single spaces, none outside."""
    return F.trim(F.regexp_replace(F.lower(F.translate(name, "\u00a0", " ")), " +", " "))


def _without_one(names: Column) -> Column:
    """Each name with each single character left out, and the names themselves."""
    def shorter(name):
        places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))

    return F.array_distinct(F.concat(names, F.flatten(F.transform(names, shorter))))


def near_names(names: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """name, other and name_distance for every pair of different names within ``most_edits``, name before other.

    Two names within k edits become equal when each loses at most k characters. So
    only names that share such a remainder are compared, and no pair is missed.
    A name has about a hundred remainders, which Spark's size estimate leaves out. So
    the join is told to sort both sides: a broadcast would gather them all in the driver.
    """
    rests = F.array("name")
    for _ in range(most_edits):
        rests = _without_one(rests)
    keyed = names.select("name", F.explode(rests).alias("rest")).select("name", F.xxhash64("rest").alias("rest"))
    pairs = keyed.join(keyed.select(F.col("name").alias("other"), "rest").hint("merge"), "rest").where("name < other").select("name", "other").distinct()
    distance = F.levenshtein("name", "other", most_edits)
    return pairs.withColumn("name_distance", distance.cast("bigint")).where("name_distance >= 0")


def player_alias_pairs(stg_players: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """player_id_a, player_id_b, name_distance and same_dob of every two IDs with names within ``most_edits``.

    An ID with several names or birth dates counts with the nearest name and with
    any date. same_dob is NULL where one of the two has no date. Pairs can be far
    more than players and pack well, so their joins sort too.
    """
    named = stg_players.where("player_id IS NOT NULL AND player_name IS NOT NULL")
    names = named.select("player_id", comparable_name(F.col("player_name")).alias("name")).distinct()
    born = named.groupBy("player_id").agg(F.collect_set("dob").alias("born"))
    near = near_names(names.select("name").distinct(), most_edits)
    either_way = near.unionByName(near.select(F.col("other").alias("name"), F.col("name").alias("other"), "name_distance"))
    same = names.select("name", F.col("name").alias("other"), F.lit(0).cast("bigint").alias("name_distance")).distinct()
    a, b = (names.select(F.col("player_id").alias(f"player_id_{x}"), F.col("name").alias(c)).hint("merge") for x, c in (("a", "name"), ("b", "other")))
    pairs = (either_way.unionByName(same).join(a, "name").join(b, "other").where("player_id_a < player_id_b")
             .groupBy("player_id_a", "player_id_b").agg(F.min("name_distance").alias("name_distance")))
    dates = [born.select(F.col("player_id").alias(f"player_id_{x}"), F.col("born").alias(f"born_{x}")).hint("merge") for x in "ab"]
    known = (F.size("born_a") > 0) & (F.size("born_b") > 0)
    return pairs.join(dates[0], "player_id_a").join(dates[1], "player_id_b").select(
        "player_id_a", "player_id_b", "name_distance", F.when(known, F.arrays_overlap("born_a", "born_b")).alias("same_dob"))
