"""Cleaning, casting, rounding and ladder thresholds."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.columns import (
    clean_text,
    list_items,
    parse_date,
    ratio,
    sql_ratio,
    to_bigint,
)
from crease.operators.batting import runs_bucket, strike_rate_bucket
from crease.operators.bowling import economy_bucket, wicket_bucket
from crease.operators.matches import match_result_type, toss_decision_group
from crease.operators.teams import score_bucket


def one(spark, value, ddl, expr):
    df = spark.createDataFrame([(value,)], f"v {ddl}")
    return df.select(expr(df.schema["v"].dataType).alias("o")).collect()[0]["o"]


def test_clean_text_keeps_no_break_space_and_prints_whole_doubles(spark):
    assert one(spark, "  Aldoria ", "string", lambda t: clean_text("v", t)) == "Aldoria"
    assert one(spark, "\u00a0x ", "string", lambda t: clean_text("v", t)) == "\u00a0x"
    assert one(spark, "   ", "string", lambda t: clean_text("v", t)) is None
    assert one(spark, 1900036.0, "double", lambda t: clean_text("v", t)) == "1900036"
    assert one(spark, 2.5, "double", lambda t: clean_text("v", t)) == "2.5"
    assert one(spark, 12345678.0, "double", lambda t: clean_text("v", t)) == "12345678"


def test_bigint_casts_round_half_away_and_reject_junk(spark):
    assert one(spark, 2.5, "double", lambda t: to_bigint("v", t)) == 3
    assert one(spark, -2.5, "double", lambda t: to_bigint("v", t)) == -3
    assert one(spark, "12.0", "string", lambda t: to_bigint("v", t)) == 12
    assert one(spark, " ", "string", lambda t: to_bigint("v", t)) is None
    with pytest.raises(Exception):
        one(spark, "abc", "string", lambda t: to_bigint("v", t))


@pytest.mark.parametrize("text,expected", [
    ("2024-01-31", datetime.date(2024, 1, 31)),
    ("2024-1-5", datetime.date(2024, 1, 5)),
    ("2019-01-10 00:00:00", datetime.date(2019, 1, 10)),
    ("31-Jan-2024", datetime.date(2024, 1, 31)),
    ("01/31/2024", datetime.date(2024, 1, 31)),
    ("2024-02-30", None),
    ("2024", None),
    ("tbc", None),
    ("00-00-0000", None),
    ("", None),
])
def test_date_layouts(spark, text, expected):
    assert one(spark, text, "string", lambda t: parse_date("v", t)) == expected


@pytest.mark.parametrize("n,d,k,expected", [
    (23, 160, 100, 14.38), (41, 40, 1, 1.03), (25, 48, 6, 3.13), (1, 3, 100, 33.33),
    (2, 3, 100, 66.67), (5, 0, 1, None), (5, None, 1, None),
])
def test_ratio_rounds_exact_quotient_half_up(spark, n, d, k, expected):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    assert df.select(ratio("n", "d", k).alias("r")).collect()[0]["r"] == expected


def test_list_items(spark):
    df = spark.createDataFrame([("[1600012, 1600009]",), ("[]",), (None,), ("[ 7 ,, 8]",)], "v string")
    got = [r["o"] for r in df.select(list_items("v").alias("o")).collect()]
    assert got == [["1600012", "1600009"], [], [], ["7", "8"]]


def ladder_values(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r["o"] for r in df.select(expr("x").alias("o")).collect()]


def test_runs_bucket_edges(spark):
    got = ladder_values(spark, [100, 99, 50, 49, 30, 29, 10, 9, 1, 0, None], "bigint", runs_bucket)
    assert got == ["100+", "50-99", "50-99", "30-49", "30-49", "10-29", "10-29", "1-9", "1-9",
                   "Duck", "Unknown"]


def test_strike_rate_bucket_edges(spark):
    df = spark.createDataFrame([(v,) for v in [150.0, 149.99, 100.0, 70.0, 69.9, 0.1, 0.0, None]],
                               "strike_rate double")
    got = [r["o"] for r in df.select(strike_rate_bucket().alias("o")).collect()]
    assert got == ["Explosive", "Fast", "Fast", "Moderate", "Slow", "Slow", "No Score", "No Score"]


def test_wicket_and_economy_buckets(spark):
    got = ladder_values(spark, [6, 5, 4, 3, 2, 1, 0, None], "bigint", wicket_bucket)
    assert got == ["5+ wickets", "5+ wickets", "4 wickets", "3 wickets", "2 wickets", "1 wicket",
                   "No wicket", "No wicket"]
    df = spark.createDataFrame([(v,) for v in [3.0, 3.01, 5.0, 7.0, 7.01, None]], "economy double")
    got = [r["o"] for r in df.select(economy_bucket().alias("o")).collect()]
    assert got == ["Excellent", "Good", "Good", "Average", "Expensive", "Unknown"]


def test_score_bucket_edges(spark):
    got = ladder_values(spark, [350, 349, 300, 250, 200, 150, 149, 1, 0, None], "bigint",
                        score_bucket)
    assert got == ["350+", "300-349", "300-349", "250-299", "200-249", "150-199", "Below 150",
                   "Below 150", "Unknown", "Unknown"]


def test_result_type_and_toss_decision(spark):
    texts = ["A won by 5 runs", "A won by 1 run", "B won by 3 wickets", "Match tied",
             "No result", None]
    got = ladder_values(spark, texts, "string", match_result_type)
    assert got == ["Won By Runs", "Other", "Won By Wickets", "Tie", "No Result", "Other"]
    choices = ["bat", "batting", "bat first", "field", "bowl", "bowling", "field first", "other",
               None]
    got = ladder_values(spark, choices, "string", toss_decision_group)
    assert got == ["Bat First"] * 3 + ["Field First"] * 4 + ["Unknown", "Unknown"]


def test_staging_keeps_types_of_double_ids(spark):
    from crease.operators.staging import stg_odi_batting_card
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("match_id", T.LongType()), ("innings", T.LongType()), ("team", T.StringType()),
        ("batsman", T.LongType()), ("runs", T.DoubleType()), ("balls", T.LongType()),
        ("fours", T.LongType()), ("sixes", T.LongType()), ("strikerate", T.DoubleType()),
        ("isout", T.BooleanType()), ("wickettype", T.StringType()),
        ("fielders", T.StringType()), ("bowler", T.DoubleType())]])
    raw = spark.createDataFrame([(1, 1, " A ", 7, 2.5, 3, None, None, None, True, "lbw ", "[]",
                                  1900036.0)], schema)
    row = stg_odi_batting_card(raw).collect()[0]
    assert (row["team"], row["batsman"], row["runs"], row["wicket_type"], row["bowler"]) == (
        "A", "7", 3, "lbw", "1900036")


@pytest.mark.parametrize("n, d, k, expected", [
    (100, 20001, 1, 0.0), (101, 20001, 1, 0.01), (23, 160, 100, 14.38), (-23, 160, 100, -14.38),
    (1, 200, 1, 0.01), (99999, 20000, 1, 5.0), (7, 0, 1, None), (None, 3, 1, None), (0, 12345, 100, 0.0),
])
def test_ratio_rounds_once(spark, n, d, k, expected):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    assert tuple(df.select(ratio("n", "d", k), F.expr(sql_ratio("n", "d", k))).first()) == (expected, expected)
