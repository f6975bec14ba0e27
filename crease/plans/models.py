"""The model graph: every staging, intermediate and mart model from raw tables.

``ScorecardModels`` wires the pure model functions together in dependency
order.  Each property builds its DataFrame lazily, once; nothing is computed
until an action runs, so asking for one mart plans only what it reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crease.operators import batting, bowling, dimensions, fact, matches, staging, teams
from crease.sources.raw import RAW_TABLES, read_catalog_table, read_raw, table_path

STAGING_MODELS = (
    "stg_odi_matches_data", "stg_odi_batting_card", "stg_odi_bowling_card",
    "stg_odi_fow_card", "stg_odi_partnership_card", "stg_players_info",
)
INTERMEDIATE_MODELS = (
    "int_match_summary", "int_batting_performance", "int_bowling_performance",
    "int_team_innings_performance",
)
MART_MODELS = ("dim_match", "dim_team", "dim_venue", "dim_player", "fact_odi_performance")
ALL_MODELS = STAGING_MODELS + INTERMEDIATE_MODELS + MART_MODELS


class ScorecardModels:
    """All fifteen models over one set of raw tables.

    ``relations`` names each raw table as SQL text, for views that later
    sessions can read.
    """

    def __init__(self, raw: dict[str, DataFrame], relations: dict[str, str] | None = None):
        self.raw, self.relations = raw, relations or {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ScorecardModels":
        return cls(read_raw(spark, folder),
                   {name: f"parquet.`{table_path(folder, name)}`" for name in RAW_TABLES})

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "ScorecardModels":
        """Over raw tables that the CSV loader left in a database."""
        names = {name: f"`{database}`.`{name}`" for name in RAW_TABLES}
        return cls({name: read_catalog_table(spark, qualified) for name, qualified in names.items()}, names)

    # staging --------------------------------------------------------------
    @cached_property
    def stg_odi_matches_data(self) -> DataFrame:
        return staging.stg_odi_matches_data(self.raw["odi_matches_data"])

    @cached_property
    def stg_odi_batting_card(self) -> DataFrame:
        return staging.stg_odi_batting_card(self.raw["odi_batting_card"])

    @cached_property
    def stg_odi_bowling_card(self) -> DataFrame:
        return staging.stg_odi_bowling_card(self.raw["odi_bowling_card"])

    @cached_property
    def stg_odi_fow_card(self) -> DataFrame:
        return staging.stg_odi_fow_card(self.raw["odi_fow_card"])

    @cached_property
    def stg_odi_partnership_card(self) -> DataFrame:
        return staging.stg_odi_partnership_card(self.raw["odi_partnership_card"])

    @cached_property
    def stg_players_info(self) -> DataFrame:
        return staging.stg_players_info(self.raw["players_info"])

    # intermediate ---------------------------------------------------------
    @cached_property
    def int_match_summary(self) -> DataFrame:
        return matches.int_match_summary(self.stg_odi_matches_data)

    @cached_property
    def int_batting_performance(self) -> DataFrame:
        return batting.int_batting_performance(self.stg_odi_batting_card, self.int_match_summary)

    @cached_property
    def int_bowling_performance(self) -> DataFrame:
        return bowling.int_bowling_performance(self.stg_odi_bowling_card, self.int_match_summary)

    @cached_property
    def int_team_innings_performance(self) -> DataFrame:
        return teams.int_team_innings_performance(self.int_match_summary)

    # marts ----------------------------------------------------------------
    @cached_property
    def dim_match(self) -> DataFrame:
        return dimensions.dim_match(self.int_match_summary)

    @cached_property
    def dim_team(self) -> DataFrame:
        return dimensions.dim_team(self.int_team_innings_performance)

    @cached_property
    def dim_venue(self) -> DataFrame:
        return dimensions.dim_venue(self.int_match_summary)

    @cached_property
    def dim_player(self) -> DataFrame:
        return dimensions.dim_player(self.int_batting_performance, self.int_bowling_performance)

    @cached_property
    def fact_odi_performance(self) -> DataFrame:
        return fact.fact_odi_performance(
            self.int_team_innings_performance, self.int_batting_performance,
            self.int_bowling_performance)

    def model(self, name: str) -> DataFrame:
        if name not in ALL_MODELS:
            raise KeyError(name)
        return getattr(self, name)
