"""A hand-worked scorecard set: four matches, four batting rows, two bowling rows.

The rows are made up for the tests.  Team A has ID 10 and team B has ID 20.
Raw column names and types are those of the stored raw tables.
"""

from __future__ import annotations

MATCH_COLUMNS = (
    "odi_match_no bigint, match_id bigint, match_name string, series_id bigint, "
    "series_name string, match_date string, match_format string, team1_id bigint, "
    "team1_name string, team1_captain bigint, team1_runs_scored double, "
    "team1_wickets_fell double, team1_extras_rec double, team2_id bigint, team2_name string, "
    "team2_captain bigint, team2_runs_scored double, team2_wickets_fell double, "
    "team2_extras_rec double, match_venue_stadium string, match_venue_city string, "
    "match_venue_country string, umpire_1 string, umpire_2 string, match_referee string, "
    "toss_winner string, toss_winner_choice string, match_winner string, "
    "match_result_text string, mom_player double, team1_playing_11 string, "
    "team2_playing_11 string, debut_players string")

BATTING_COLUMNS = (
    "match_id bigint, innings bigint, team string, batsman string, runs bigint, balls bigint, "
    "fours bigint, sixes bigint, strikerate double, isout boolean, wickettype string, "
    "fielders string, bowler double")

BOWLING_COLUMNS = (
    "match_id bigint, innings bigint, team string, opposition string, bowler_id string, "
    "overs double, balls bigint, maidens bigint, conceded bigint, wickets bigint, "
    "economy double, dots bigint, fours bigint, sixes bigint, wides bigint, noballs bigint")

FOW_COLUMNS = ("match_id bigint, innings bigint, team string, player bigint, wicket bigint, "
               "over double, runs bigint")
PARTNERSHIP_COLUMNS = (
    "match_id bigint, innings bigint, for_wicket bigint, team string, opposition string, "
    "player1 bigint, player2 bigint, player1_runs bigint, player2_runs bigint, "
    "player1_balls bigint, player2_balls bigint, partnership_runs bigint, "
    "partnership_balls bigint")
PLAYER_COLUMNS = (
    "player_id bigint, player_object_id bigint, player_name string, dob string, dod string, "
    "gender string, batting_style string, bowling_style string, country_id bigint, "
    "image_url string, image_metadata string")


def _match(no, mid, date, t1, t2, r1, w1, r2, w2, venue, toss, choice, winner, text):
    ids = {"A": 10, "B": 20}
    stadium, city, country = venue
    return (no, mid, None, 1, "Series", date, "ODI", ids[t1], t1, None, r1, w1, None,
            ids[t2], t2, None, r2, w2, None, stadium, city, country, None, None, None,
            toss, choice, winner, text, None, None, None, None)


MATCHES = [
    _match(1, 1, "2024-01-01", "A", "B", 300.0, 5.0, 250.0, 10.0, ("Oval", "X", "Y"),
           "A", "Bat", "A", "A won by 50 runs"),
    _match(2, 2, "2024-04-06", "B", "A", 200.0, 10.0, 201.0, 3.0, ("Oval", "X", "Y"),
           "B", "bat", "A", "A won by 7 wickets"),
    _match(3, 3, "tbc", "A", "B", 0.0, 0.0, None, None, (None, None, None),
           "B", "bowl", None, "No result"),
    _match(4, 4, "2024-12-31", "B", "A", 151.0, 9.0, 150.0, 10.0, ("Oval", "X", "Y"),
           "A", "field", "B", "B won by 1 run"),
]

BATTING = [
    (1, 1, "A", "p1", 100, 80, 10, 2, 125.0, True, "caught and bowled", None, None),
    (2, 2, "A", "p1", 99, 160, 23, 0, 61.88, False, None, None, None),
    (3, 1, "A", "p1", 0, 0, None, None, 0.0, False, None, None, None),
    (9, 1, None, "p3", 10, 10, 1, 0, 100.0, None, "hit wicket", None, None),
]

BOWLING = [
    (1, 2, "A", "B", "p1", 8.0, 48, 0, 25, 5, 3.13, 30, 2, 0, 1, 1),
    (1, 1, "B", "A", "p2", 0.0, 0, 0, 5, None, None, None, None, None, 5, None),
]


def raw_tables(spark):
    """The six raw tables of the hand-worked set as DataFrames."""
    return {
        "odi_matches_data": spark.createDataFrame(MATCHES, MATCH_COLUMNS),
        "odi_batting_card": spark.createDataFrame(BATTING, BATTING_COLUMNS),
        "odi_bowling_card": spark.createDataFrame(BOWLING, BOWLING_COLUMNS),
        "odi_fow_card": spark.createDataFrame([], FOW_COLUMNS),
        "odi_partnership_card": spark.createDataFrame([], PARTNERSHIP_COLUMNS),
        "players_info": spark.createDataFrame([], PLAYER_COLUMNS),
    }
