"""Reading the six raw scorecard tables.

Raw tables are stored one Parquet dataset per table, named by the table in
lower case, all inside one folder (``<folder>/<name>.parquet``).  Readers here
only declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "odi_matches_data",
    "odi_batting_card",
    "odi_bowling_card",
    "odi_fow_card",
    "odi_partnership_card",
    "players_info",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table of ``folder`` by name."""
    return spark.read.parquet(table_path(folder, name))


class RawTables(dict):
    """The raw tables of one folder, each opened on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self.spark, self.folder = spark, folder

    def __missing__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        df = read_table(self.spark, self.folder, name)
        self[name] = df
        return df


def read_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six raw tables of ``folder`` keyed by name, opened lazily."""
    return RawTables(spark, folder)


def read_catalog_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Scan a raw table registered in the catalog, e.g. ``staging.odi_fow_card``."""
    return spark.table(qualified_name)
