"""Running counts from a stream whose rows may come late, repeatedly or better than before.

Each micro-batch keeps what arrived, one row for each key, in a folder of its own.
Only keys that are new, or whose value is greater than all before, change the
counts. To find them, a batch scans what earlier ones kept; a small one moves only
the keys it has in common with them. No state lives in memory, so its size is bounded by
storage alone. A batch that runs again looks only at those before it, so it counts
the same.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crease.plans.publish import MANIFEST, MANIFEST_SCHEMA, publish_table

FEW = 50_000


def improved(arrived: DataFrame, keys: list[str], value: str, path: str, batch_id: int) -> DataFrame:
    """The keys whose greatest ``value`` grew with this batch: ``keys``, ``value`` and ``old``, NULL for new keys.

    Keys must not be NULL. What arrived is kept under ``path`` for later batches.
    """
    spark = arrived.sparkSession
    best = arrived.groupBy(*keys).agg(F.max(value).alias(value)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    here = f"{path}/{batch_id:09d}-{uuid.uuid4().hex[:8]}"
    best.write.parquet(here)
    new = spark.read.schema(best.schema).parquet(here).drop("batch_id")
    known = spark.read.schema(best.schema).parquet(f"{path}/*").where(F.col("batch_id") < batch_id)
    # Only a small batch is sent to all tasks; its compressed files say too little about its size.
    way = "broadcast" if new.count() <= FEW else "merge"
    old = known.join(new.select(*keys).hint(way), keys, "left_semi").groupBy(*keys).agg(F.max(value).alias("old"))
    return new.join(old.hint(way), keys, "left").where(F.col("old").isNull() | (F.col(value) > F.col("old")))


def counts_before(spark: SparkSession, root: str, database: str, name: str, schema: StructType,
                  run_id: str | None = None) -> DataFrame:
    """The counts last published, or those before the run ``run_id``; empty before the first."""
    empty = spark.createDataFrame([], schema)
    try:
        entries = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/{MANIFEST}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    entries = entries.where((F.col("database_name") == database) & (F.col("object_name") == name))
    if run_id is not None:
        entries = entries.where(F.col("run_id") < run_id)
    newest = entries.agg(F.max(F.struct("run_id", "path"))["path"]).first()[0]
    return spark.read.schema(schema).parquet(newest) if newest else empty


def publish_counts(arrivals: DataFrame, keys: list[str], value: str, changes, schema: StructType, root: str, database: str,
                   name: str, checkpoint: str) -> StreamingQuery:
    """Keep counts per team up to date from a stream, resuming from the checkpoint after a stop.

    ``changes`` turns the rows of ``improved`` into rows of ``schema``, which are
    added to the counts published before: a team_name and what its counts gain.
    """
    spark = arrivals.sparkSession

    def publish(arrived: DataFrame, batch_id: int) -> None:
        batch = f"batch-{batch_id:09d}"
        gained = changes(improved(arrived, keys, value, f"{root}/{database}/{name}_arrivals", batch_id))
        rows = counts_before(spark, root, database, name, schema, batch).unionByName(gained)
        counts = rows.groupBy("team_name").agg(*[F.sum(c).alias(c) for c in schema.names[1:]]).where("matches > 0")
        publish_table(spark, counts, root, database, name, f"{batch}-{uuid.uuid4().hex[:8]}")

    return (arrivals.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(availableNow=True).start())
