"""Physical plans: no Python evaluation, one scan for the unpivot, pruned reads."""

import contextlib
import inspect
import io
import os
import re

import pytest

from conftest import data_dir

from crease import jobs

# Jobs that write or stream as part of building their result.
EFFECTFUL = {"load_csv_folder", "upsert_landed_matches", "refresh_star_schema",
             "resume_interrupted_refresh", "stream_batting_ingest", "stream_match_summary",
             "stream_team_innings_totals", "stream_team_standings", "team_strength_fit",
             "match_outcome_model", "innings_total_forecast", "opposition_adjusted_rates",
             "chase_win_probability", "player_duel_rank", "scorecards_from_deliveries"}
LAZY = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == "crease.jobs" and not n.startswith("_") and n not in EFFECTFUL)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


@pytest.mark.parametrize("name", LAZY)
def test_no_python_evaluation(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_team_innings_reads_matches_once(spark, folder):
    text = plan(jobs.int_team_innings_performance(spark, folder))
    assert len(re.findall(r"FileScan parquet", text)) == 1
    assert "Generate inline" in text


def test_venue_dimension_has_no_join(spark, folder):
    text = plan(jobs.dim_venue(spark, folder))
    assert "Join" not in text


def formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, folder):
    text = formatted(jobs.dim_venue(spark, folder))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "umpire_1" not in schema and "team1_playing_11" not in schema
    assert "match_venue_stadium" in schema
