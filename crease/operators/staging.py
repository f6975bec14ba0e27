"""Staging: typed, cleaned copies of the six raw tables.

Each staging model is one narrow ``select`` over its raw table that keeps every
row.  Column specs declare the output name, the raw column and the target
kind; the cast for each column is chosen from the raw column's actual type, so
the same spec serves tables inferred from CSV (where IDs with blanks arrive as
doubles) and typed Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import sqltext as q
from crease.functions.columns import (
    clean_text_sql,
    parse_date_sql,
    quoted,
    to_bigint_sql,
    to_boolean_sql,
    to_double_sql,
)

# (output column, raw column, kind); kinds: text, upper, lower, bigint, double, boolean, date
MATCHES_SPEC = [
    ("odi_match_no", "odi_match_no", "bigint"),
    ("match_id", "match_id", "text"),
    ("match_name", "match_name", "text"),
    ("series_id", "series_id", "text"),
    ("series_name", "series_name", "text"),
    ("match_date", "match_date", "date"),
    ("match_format", "match_format", "upper"),
    ("team1_id", "team1_id", "text"),
    ("team1_name", "team1_name", "text"),
    ("team1_captain", "team1_captain", "text"),
    ("team1_runs_scored", "team1_runs_scored", "bigint"),
    ("team1_wickets_fell", "team1_wickets_fell", "bigint"),
    ("team1_extras_received", "team1_extras_rec", "bigint"),
    ("team2_id", "team2_id", "text"),
    ("team2_name", "team2_name", "text"),
    ("team2_captain", "team2_captain", "text"),
    ("team2_runs_scored", "team2_runs_scored", "bigint"),
    ("team2_wickets_fell", "team2_wickets_fell", "bigint"),
    ("team2_extras_received", "team2_extras_rec", "bigint"),
    ("venue_stadium", "match_venue_stadium", "text"),
    ("venue_city", "match_venue_city", "text"),
    ("venue_country", "match_venue_country", "text"),
    ("umpire_1", "umpire_1", "text"),
    ("umpire_2", "umpire_2", "text"),
    ("match_referee", "match_referee", "text"),
    ("toss_winner", "toss_winner", "text"),
    ("toss_winner_choice", "toss_winner_choice", "lower"),
    ("match_winner", "match_winner", "text"),
    ("match_result_text", "match_result_text", "text"),
    ("player_of_match", "mom_player", "text"),
    ("team1_playing_11", "team1_playing_11", "text"),
    ("team2_playing_11", "team2_playing_11", "text"),
    ("debut_players", "debut_players", "text"),
]

BATTING_SPEC = [
    ("match_id", "match_id", "text"),
    ("innings", "innings", "bigint"),
    ("team", "team", "text"),
    ("batsman", "batsman", "text"),
    ("runs", "runs", "bigint"),
    ("balls", "balls", "bigint"),
    ("fours", "fours", "bigint"),
    ("sixes", "sixes", "bigint"),
    ("strike_rate", "strikerate", "double"),
    ("is_out", "isout", "boolean"),
    ("wicket_type", "wickettype", "text"),
    ("fielders", "fielders", "text"),
    ("bowler", "bowler", "text"),
]

BOWLING_SPEC = [
    ("match_id", "match_id", "text"),
    ("innings", "innings", "bigint"),
    ("team", "team", "text"),
    ("opposition", "opposition", "text"),
    ("bowler_id", "bowler_id", "text"),
    ("overs", "overs", "double"),
    ("balls", "balls", "bigint"),
    ("maidens", "maidens", "bigint"),
    ("runs_conceded", "conceded", "bigint"),
    ("wickets", "wickets", "bigint"),
    ("economy", "economy", "double"),
    ("dots", "dots", "bigint"),
    ("fours", "fours", "bigint"),
    ("sixes", "sixes", "bigint"),
    ("wides", "wides", "bigint"),
    ("no_balls", "noballs", "bigint"),
]

FOW_SPEC = [
    ("match_id", "match_id", "text"),
    ("innings", "innings", "bigint"),
    ("team", "team", "text"),
    ("player", "player", "text"),
    ("wicket_number", "wicket", "bigint"),
    ("over_number", "over", "double"),
    ("team_runs", "runs", "bigint"),
]

PARTNERSHIP_SPEC = [
    ("match_id", "match_id", "text"),
    ("innings", "innings", "bigint"),
    ("for_wicket", "for_wicket", "bigint"),
    ("team", "team", "text"),
    ("opposition", "opposition", "text"),
    ("player1", "player1", "text"),
    ("player2", "player2", "text"),
    ("player1_runs", "player1_runs", "bigint"),
    ("player2_runs", "player2_runs", "bigint"),
    ("player1_balls", "player1_balls", "bigint"),
    ("player2_balls", "player2_balls", "bigint"),
    ("partnership_runs", "partnership_runs", "bigint"),
    ("partnership_balls", "partnership_balls", "bigint"),
]

PLAYERS_SPEC = [
    ("player_id", "player_id", "text"),
    ("player_object_id", "player_object_id", "text"),
    ("player_name", "player_name", "text"),
    ("dob", "dob", "date"),
    ("dod", "dod", "date"),
    ("gender", "gender", "lower"),
    ("batting_style", "batting_style", "text"),
    ("bowling_style", "bowling_style", "text"),
    ("country_id", "country_id", "text"),
]

SPECS = {
    "stg_odi_matches_data": ("odi_matches_data", MATCHES_SPEC),
    "stg_odi_batting_card": ("odi_batting_card", BATTING_SPEC),
    "stg_odi_bowling_card": ("odi_bowling_card", BOWLING_SPEC),
    "stg_odi_fow_card": ("odi_fow_card", FOW_SPEC),
    "stg_odi_partnership_card": ("odi_partnership_card", PARTNERSHIP_SPEC),
    "stg_players_info": ("players_info", PLAYERS_SPEC),
}


def _raw_types(raw: DataFrame) -> dict[str, object]:
    return {f.name.lower(): (f.name, f.dataType) for f in raw.schema.fields}


def staged_sql(raw_name: str, kind: str, types: dict[str, object]) -> str:
    """The staged expression for one raw column as SQL text, chosen by the raw type."""
    if raw_name.lower() not in types:
        raise KeyError(f"raw column {raw_name!r} is missing")
    actual, dtype = types[raw_name.lower()]
    if kind == "text":
        return clean_text_sql(actual, dtype)
    if kind == "upper":
        return f"upper({clean_text_sql(actual, dtype)})"
    if kind == "lower":
        return f"lower({clean_text_sql(actual, dtype)})"
    if kind == "bigint":
        return to_bigint_sql(actual, dtype)
    if kind == "double":
        return to_double_sql(actual, dtype)
    if kind == "boolean":
        return to_boolean_sql(actual, dtype)
    if kind == "date":
        return parse_date_sql(actual, dtype)
    raise ValueError(kind)


def staged_column(raw: DataFrame, raw_name: str, kind: str, out: str,
                  types: dict[str, object] | None = None) -> Column:
    """The staged expression for one raw column, chosen by the raw type."""
    types = types if types is not None else _raw_types(raw)
    return F.expr(staged_sql(raw_name, kind, types)).alias(out)


def stage(raw: DataFrame, spec) -> DataFrame:
    """One projection, handed to Spark as SQL text in a single call."""
    types = _raw_types(raw)  # one schema lookup per table, not per column
    return raw.selectExpr(*[f"{staged_sql(src, kind, types)} AS {quoted(out)}"
                            for out, src, kind in spec])


def view_sql(name: str, raw: DataFrame, relation: str) -> str:
    """The staging model ``name`` as a SQL statement over the relation that ``raw`` reads."""
    types = _raw_types(raw)
    columns = ", ".join(f"{staged_sql(src, kind, types)} AS {quoted(out)}" for out, src, kind in SPECS[name][1])
    return f"SELECT {columns} FROM {relation}"


def stg_odi_matches_data(raw: DataFrame) -> DataFrame:
    """Typed matches; format upper-cased, toss choice lower-cased, renames applied."""
    return stage(raw, MATCHES_SPEC)


def stg_odi_batting_card(raw: DataFrame) -> DataFrame:
    """Typed batting card: ``strikerate``, ``isout`` and ``wickettype`` renamed."""
    return stage(raw, BATTING_SPEC)


def stg_odi_bowling_card(raw: DataFrame) -> DataFrame:
    """Typed bowling card: ``conceded`` and ``noballs`` renamed."""
    return stage(raw, BOWLING_SPEC)


def stg_odi_fow_card(raw: DataFrame) -> DataFrame:
    """Typed fall-of-wicket card with wicket, over and score renamed."""
    return stage(raw, FOW_SPEC)


def stg_odi_partnership_card(raw: DataFrame) -> DataFrame:
    """Typed partnership card, names unchanged."""
    return stage(raw, PARTNERSHIP_SPEC)


def stg_players_info(raw: DataFrame) -> DataFrame:
    """Typed player register: dates parsed, gender lower-cased, images dropped."""
    return stage(raw, PLAYERS_SPEC)


# ---------------------------------------------------------------------------
# Plain-SQL statements (DuckDB) of the staging models over the stored raw
# tables, used by the tests as an independent statement of each model.
# ---------------------------------------------------------------------------

STG_ODI_MATCHES_DATA_CTE = f"""stg_odi_matches_data AS (
  SELECT
    cast(odi_match_no as bigint) AS odi_match_no,
    {q.text('match_id')} AS match_id,
    {q.text('match_name')} AS match_name,
    {q.text('series_id')} AS series_id,
    {q.text('series_name')} AS series_name,
    {q.date_of_text('match_date')} AS match_date,
    upper({q.text('match_format')}) AS match_format,
    {q.text('team1_id')} AS team1_id,
    {q.text('team1_name')} AS team1_name,
    {q.text('team1_captain')} AS team1_captain,
    {q.bigint_of_double('team1_runs_scored')} AS team1_runs_scored,
    {q.bigint_of_double('team1_wickets_fell')} AS team1_wickets_fell,
    {q.bigint_of_double('team1_extras_rec')} AS team1_extras_received,
    {q.text('team2_id')} AS team2_id,
    {q.text('team2_name')} AS team2_name,
    {q.text('team2_captain')} AS team2_captain,
    {q.bigint_of_double('team2_runs_scored')} AS team2_runs_scored,
    {q.bigint_of_double('team2_wickets_fell')} AS team2_wickets_fell,
    {q.bigint_of_double('team2_extras_rec')} AS team2_extras_received,
    {q.text('match_venue_stadium')} AS venue_stadium,
    {q.text('match_venue_city')} AS venue_city,
    {q.text('match_venue_country')} AS venue_country,
    {q.text('umpire_1')} AS umpire_1,
    {q.text('umpire_2')} AS umpire_2,
    {q.text('match_referee')} AS match_referee,
    {q.text('toss_winner')} AS toss_winner,
    lower({q.text('toss_winner_choice')}) AS toss_winner_choice,
    {q.text('match_winner')} AS match_winner,
    {q.text('match_result_text')} AS match_result_text,
    {q.text_of_double('mom_player')} AS player_of_match,
    {q.text('team1_playing_11')} AS team1_playing_11,
    {q.text('team2_playing_11')} AS team2_playing_11,
    {q.text('debut_players')} AS debut_players
  FROM odi_matches_data
)"""

STG_ODI_BATTING_CARD_CTE = f"""stg_odi_batting_card AS (
  SELECT
    {q.text('match_id')} AS match_id,
    cast(innings as bigint) AS innings,
    {q.text('team')} AS team,
    {q.text('batsman')} AS batsman,
    cast(runs as bigint) AS runs,
    cast(balls as bigint) AS balls,
    cast(fours as bigint) AS fours,
    cast(sixes as bigint) AS sixes,
    cast(strikerate as double) AS strike_rate,
    cast(isout as boolean) AS is_out,
    {q.text('wickettype')} AS wicket_type,
    {q.text('fielders')} AS fielders,
    {q.text_of_double('bowler')} AS bowler
  FROM odi_batting_card
)"""

STG_ODI_BOWLING_CARD_CTE = f"""stg_odi_bowling_card AS (
  SELECT
    {q.text('match_id')} AS match_id,
    cast(innings as bigint) AS innings,
    {q.text('team')} AS team,
    {q.text('opposition')} AS opposition,
    {q.text('bowler_id')} AS bowler_id,
    cast(overs as double) AS overs,
    cast(balls as bigint) AS balls,
    cast(maidens as bigint) AS maidens,
    cast(conceded as bigint) AS runs_conceded,
    cast(wickets as bigint) AS wickets,
    cast(economy as double) AS economy,
    cast(dots as bigint) AS dots,
    cast(fours as bigint) AS fours,
    cast(sixes as bigint) AS sixes,
    cast(wides as bigint) AS wides,
    cast(noballs as bigint) AS no_balls
  FROM odi_bowling_card
)"""

STG_ODI_FOW_CARD_CTE = f"""stg_odi_fow_card AS (
  SELECT
    {q.text('match_id')} AS match_id,
    cast(innings as bigint) AS innings,
    {q.text('team')} AS team,
    {q.text('player')} AS player,
    cast(wicket as bigint) AS wicket_number,
    cast("over" as double) AS over_number,
    cast(runs as bigint) AS team_runs
  FROM odi_fow_card
)"""

STG_ODI_PARTNERSHIP_CARD_CTE = f"""stg_odi_partnership_card AS (
  SELECT
    {q.text('match_id')} AS match_id,
    cast(innings as bigint) AS innings,
    cast(for_wicket as bigint) AS for_wicket,
    {q.text('team')} AS team,
    {q.text('opposition')} AS opposition,
    {q.text('player1')} AS player1,
    {q.text('player2')} AS player2,
    cast(player1_runs as bigint) AS player1_runs,
    cast(player2_runs as bigint) AS player2_runs,
    cast(player1_balls as bigint) AS player1_balls,
    cast(player2_balls as bigint) AS player2_balls,
    cast(partnership_runs as bigint) AS partnership_runs,
    cast(partnership_balls as bigint) AS partnership_balls
  FROM odi_partnership_card
)"""

STG_PLAYERS_INFO_CTE = f"""stg_players_info AS (
  SELECT
    {q.text('player_id')} AS player_id,
    {q.text('player_object_id')} AS player_object_id,
    {q.text('player_name')} AS player_name,
    {q.date_of_text('dob')} AS dob,
    {q.date_of_text('dod')} AS dod,
    lower({q.text('gender')}) AS gender,
    {q.text('batting_style')} AS batting_style,
    {q.text('bowling_style')} AS bowling_style,
    {q.text('country_id')} AS country_id
  FROM players_info
)"""

STG_ODI_MATCHES_DATA_SQL = q.with_ctes(STG_ODI_MATCHES_DATA_CTE, final="SELECT * FROM stg_odi_matches_data")
STG_ODI_BATTING_CARD_SQL = q.with_ctes(STG_ODI_BATTING_CARD_CTE, final="SELECT * FROM stg_odi_batting_card")
STG_ODI_BOWLING_CARD_SQL = q.with_ctes(STG_ODI_BOWLING_CARD_CTE, final="SELECT * FROM stg_odi_bowling_card")
STG_ODI_FOW_CARD_SQL = q.with_ctes(STG_ODI_FOW_CARD_CTE, final="SELECT * FROM stg_odi_fow_card")
STG_ODI_PARTNERSHIP_CARD_SQL = q.with_ctes(STG_ODI_PARTNERSHIP_CARD_CTE,
                                           final="SELECT * FROM stg_odi_partnership_card")
STG_PLAYERS_INFO_SQL = q.with_ctes(STG_PLAYERS_INFO_CTE, final="SELECT * FROM stg_players_info")
