"""The performance fact: team, batting and bowling rows in one schema.

Three branches are aligned to one column list (missing measures become typed
NULLs) and stacked with ``unionByName``; Catalyst flattens the union, and each
branch hashes its own keys, so no shuffle is added beyond the two card-match
joins the branches already carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Fact column -> type, in output order (hashed keys first).
FACT_TYPES = {
    "performance_key": "string", "match_key": "string", "team_key_by_name": "string",
    "player_key": "string", "venue_key_hash": "string", "match_id": "string",
    "performance_natural_key": "string", "performance_type": "string", "team_name": "string",
    "player_name": "string", "opposition_name": "string", "innings": "bigint",
    "runs_scored": "bigint", "wickets_lost": "bigint", "extras_received": "bigint",
    "runs_conceded": "bigint", "wickets_taken": "bigint", "extras_conceded": "bigint",
    "balls_faced": "bigint", "fours": "bigint", "sixes": "bigint", "strike_rate": "double",
    "overs": "double", "balls_bowled": "bigint", "maidens": "bigint", "economy": "double",
    "dots": "bigint", "wides": "bigint", "no_balls": "bigint", "win_flag": "bigint",
    "loss_flag": "bigint", "toss_win_flag": "bigint", "toss_and_match_win_flag": "bigint",
    "all_out_flag": "bigint", "hundred_flag": "bigint", "fifty_flag": "bigint",
    "duck_flag": "bigint", "five_wicket_haul_flag": "bigint", "performance_bucket": "string",
    "secondary_bucket": "string", "run_margin": "bigint", "match_date": "date",
    "series_id": "string", "series_name": "string", "venue_key": "string",
    "venue_city": "string", "venue_country": "string", "match_winner": "string",
}
FACT_COLUMNS = list(FACT_TYPES)

_CONTEXT = ["match_id", "match_date", "series_id", "series_name", "venue_key", "venue_city",
            "venue_country", "match_winner"]


def _align(df: DataFrame, kind: str, mapping: dict[str, str]) -> DataFrame:
    """Project one branch onto the fact columns; unmapped ones are typed NULLs.

    ``mapping`` gives a SQL expression per fact column; the projection is
    handed to Spark as text in one call.
    """
    cols = []
    for name in FACT_COLUMNS[5:]:
        if name == "performance_type":
            e = f"'{kind}'"
        elif name in mapping:
            e = mapping[name]
        elif name in _CONTEXT:
            e = name
        else:
            e = "NULL"
        cols.append(f"cast({e} AS {FACT_TYPES[name]}) AS {name}")
    return df.selectExpr(*cols)


def team_branch(team_innings: DataFrame) -> DataFrame:
    same = ["runs_scored", "wickets_lost", "extras_received", "runs_conceded", "wickets_taken",
            "extras_conceded", "win_flag", "loss_flag", "toss_win_flag",
            "toss_and_match_win_flag", "all_out_flag"]
    mapping = {c: c for c in same}
    mapping.update({
        "performance_natural_key": "team_match_key", "team_name": "team_name",
        "opposition_name": "opposition_name", "innings": "team_position",
        "performance_bucket": "score_bucket", "secondary_bucket": "batting_stability_bucket",
        "run_margin": "team_run_margin",
    })
    return _align(team_innings, "TEAM", mapping)


def batting_branch(batting: DataFrame) -> DataFrame:
    same = ["innings", "fours", "sixes", "strike_rate", "hundred_flag", "fifty_flag", "duck_flag"]
    mapping = {c: c for c in same}
    mapping.update({
        "performance_natural_key": "batsman_match_key", "team_name": "team",
        "player_name": "batsman", "runs_scored": "runs", "balls_faced": "balls",
        "win_flag": "batsman_team_won_flag",
        # A card row with no match, or a match with no winner, counts as a loss.
        "loss_flag": "1 - batsman_team_won_flag",
        "performance_bucket": "runs_bucket", "secondary_bucket": "strike_rate_bucket",
    })
    return _align(batting, "BATTING", mapping)


def bowling_branch(bowling: DataFrame) -> DataFrame:
    same = ["innings", "runs_conceded", "extras_conceded", "fours", "sixes", "overs", "maidens",
            "economy", "dots", "wides", "no_balls", "five_wicket_haul_flag"]
    mapping = {c: c for c in same}
    mapping.update({
        "performance_natural_key": "bowler_match_key", "team_name": "team",
        "player_name": "bowler_id", "opposition_name": "opposition",
        "wickets_taken": "wickets", "balls_bowled": "balls",
        "win_flag": "bowler_team_won_flag",
        "loss_flag": "1 - bowler_team_won_flag",
        "performance_bucket": "wicket_bucket", "secondary_bucket": "economy_bucket",
    })
    return _align(bowling, "BOWLING", mapping)


# The five hashed keys of the fact (lower-case hex MD5); NULL parts hash as ''
# except the match key, which stays NULL for a NULL match ID.
SURROGATE_KEYS = [
    "md5(concat(coalesce(match_id, ''), '_', coalesce(performance_natural_key, ''), '_', "
    "coalesce(performance_type, ''))) AS performance_key",
    "md5(match_id) AS match_key",
    "md5(coalesce(team_name, '')) AS team_key_by_name",
    "md5(concat(coalesce(player_name, ''), '_', coalesce(team_name, ''))) AS player_key",
    "md5(coalesce(venue_key, '')) AS venue_key_hash",
]


def fact_odi_performance(team_innings: DataFrame, batting: DataFrame,
                         bowling: DataFrame) -> DataFrame:
    """Team, batting and bowling rows stacked behind five hashed keys."""
    stacked = (team_branch(team_innings)
               .unionByName(batting_branch(batting))
               .unionByName(bowling_branch(bowling)))
    return stacked.selectExpr(*SURROGATE_KEYS, *FACT_COLUMNS[5:])
