"""Aggregation patterns that stay distributed under skew.

``distinct_counts`` replaces several ``count(DISTINCT ...)`` in one ``agg``
(which Spark plans with an ``Expand`` that copies every row once per distinct
aggregate) by two ordinary aggregations: first per (keys, id), then per keys.
Both stages combine partially on the map side, so a hot key never gathers its
raw rows in one task.

``top_with_ties`` filters on the rank itself, so Spark drops in every partition
what cannot rank within k, before the few rows left meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, keys: Sequence[str], id_col: str,
                    conditions: dict[str, Column | None],
                    sums: dict[str, Column] | None = None) -> DataFrame:
    """Per ``keys``: the number of distinct non-NULL ``id_col`` values meeting each condition.

    ``conditions`` maps an output name to a condition (``None`` counts every
    id).  ``sums`` maps output names to expressions summed over all rows,
    repeats included, NULL ids included.
    """
    sums = sums or {}
    inner = [F.max(F.when(c, 1).otherwise(0) if c is not None else F.lit(1)).alias(f"__c_{n}")
             for n, c in conditions.items()]
    inner += [F.sum(e).alias(f"__s_{n}") for n, e in sums.items()]
    per_id = df.groupBy(*keys, id_col).agg(*inner)
    known = F.col(id_col).isNotNull()
    outer = [F.sum(F.when(known, F.col(f"__c_{n}")).otherwise(0)).cast("bigint").alias(n)
             for n in conditions]
    outer += [F.sum(f"__s_{n}").alias(n) for n in sums]
    return per_id.groupBy(*keys).agg(*outer)


def top_with_ties(df: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose value ranks within the top ``k`` (rank = 1 + rows strictly greater).

    Ties at the edge are all kept.  NULL values are never ranked.
    """
    place = F.rank().over(Window.orderBy(F.col(value).desc()))
    ranked = df.where(F.col(value).isNotNull()).withColumn(rank_name, place).where(F.col(rank_name) <= k)
    return ranked.withColumn(rank_name, F.col(rank_name).cast("bigint"))
