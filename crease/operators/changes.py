"""Differences between two versions of a table whose key may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.plans.publish import new_run_id
from crease.sources.landing import ensure_checkpoint_dir

# Bits of the filter for changed keys: 32 MB when all are needed, however many keys there are.
FILTER_BITS = 1 << 28


def row_digest(columns: list[str]) -> Column:
    """128 bits that tell rows apart, NULLs included."""
    # The hash passes over NULLs, so their places are hashed as well.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(*[F.xxhash64(F.lit(seed), nulls, *columns).alias(f"half_{seed}") for seed in (1, 2)])


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is among ``keys``, and a few others, without a shuffle of the rows.

    The keys set bits of a bitmap of bounded size, which every task gets whole.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bitmaps = keys.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1
    return rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("_bucket")).where(is_set).select(*rows.columns)


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """A row for each ``key`` whose rows differ between two versions with the same columns.

    ``change`` is 'inserted', 'deleted' or 'changed', rows_before and rows_after
    count the key's rows, and changed_columns names the columns whose values
    differ, in order; it is NULL unless the key is in both versions. Rows are
    compared in any order, repeats count, and NULL equals NULL. So with another
    number of rows every column differs, the key included.

    Keys and digests of all rows are compared first, and the changed keys stored.
    Only the rows of changed keys are then moved whole, for which both versions are
    read again. Equal rows cancel out before columns are compared, and a key with
    very many equal rows is counted before its rows meet.
    """
    columns = before.columns
    stacked = before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    counts = [F.sum("_before").alias("_before"), F.sum("_after").alias("_after")]
    differs = F.col("_before") != F.col("_after")
    digests = stacked.select(key, row_digest(columns).alias("_row"), "_before", "_after").groupBy(key, "_row").agg(*counts)
    keys = digests.groupBy(key).agg(F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
                                    F.bool_or(differs).alias("_differs")).where("_differs").drop("_differs")
    spark = before.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/changed-keys-{new_run_id()}"
    keys.write.parquet(path)
    keys = spark.read.schema(keys.schema).parquet(path)
    rows = rows_with_keys(stacked, keys.where("rows_before > 0 AND rows_after > 0"), key).groupBy(*columns).agg(*counts)
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    # Once a key's rows are together, so are their many cells.
    cells = rows.where(differs).repartition(key).select(key, (F.col("_after") - F.col("_before")).alias("_more"), F.explode(values).alias("cell"))
    changed = (cells.groupBy(key, "cell").agg(F.sum("_more").alias("_more")).where("_more <> 0")
               .groupBy(key).agg(F.sort_array(F.collect_set("cell.column")).alias("changed_columns"))
               .withColumnRenamed(key, "_key"))
    change = F.when(F.col("rows_before") == 0, "inserted").when(F.col("rows_after") == 0, "deleted").otherwise("changed")
    none = F.array().cast("array<string>")
    return keys.join(changed, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key, change.alias("change"), "rows_before", "rows_after",
        F.when(change == "changed", F.coalesce("changed_columns", none)).alias("changed_columns"))
