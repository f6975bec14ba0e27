"""Streams fed in several arrivals end equal to the batch models, exactly once."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir

from crease import jobs
from crease.functions.columns import z
from crease.plans.models import ScorecardModels
from pyspark.sql import functions as F


def land(folder, table, parts, upto):
    """Write the first ``upto`` of ``parts`` slices of a stored table as arriving files."""
    rows = pq.read_table(os.path.join(data_dir(), "sf0.001", f"{table}.parquet"))
    step = (rows.num_rows + parts - 1) // parts
    for i in range(upto):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(rows.slice(i * step, step), path)
    if not os.path.exists(os.path.join(folder, f"{table}.parquet")):
        # The schema reference for the stream: an empty file of the table.
        pq.write_table(rows.slice(0, 0), os.path.join(folder, f"{table}.parquet"))


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def arrivals(scratch_dir):
    return os.path.join(scratch_dir, "arrivals")


def test_batting_ingest_and_totals_over_arrivals(spark, arrivals):
    os.makedirs(arrivals)
    expected = ScorecardModels.from_folder(spark, os.path.join(data_dir(), "sf0.001"))
    land(arrivals, "odi_batting_card", 3, 1)
    first = jobs.stream_batting_ingest(spark, arrivals).count()
    land(arrivals, "odi_batting_card", 3, 3)
    got = jobs.stream_batting_ingest(spark, arrivals)
    assert 0 < first < got.count()
    assert multiset(got) == multiset(expected.stg_odi_batting_card)
    # A restart with nothing new neither loses nor repeats rows.
    assert multiset(jobs.stream_batting_ingest(spark, arrivals)) == multiset(got)

    totals = jobs.stream_team_innings_totals(spark, arrivals)
    want = expected.stg_odi_batting_card.groupBy("match_id", "innings", "team").agg(
        F.sum(z("runs")).alias("runs"), F.sum(z("balls")).alias("balls"),
        F.count_if(F.col("is_out")).alias("wickets"), F.count(F.lit(1)).alias("batters"))
    assert multiset(totals) == multiset(want)


def test_match_summary_and_standings_over_arrivals(spark, arrivals):
    os.makedirs(arrivals)
    expected = ScorecardModels.from_folder(spark, os.path.join(data_dir(), "sf0.001"))
    land(arrivals, "odi_matches_data", 2, 1)
    jobs.stream_match_summary(spark, arrivals)
    partial = jobs.stream_team_standings(spark, arrivals).count()
    land(arrivals, "odi_matches_data", 2, 2)
    summary = jobs.stream_match_summary(spark, arrivals)
    assert multiset(summary) == multiset(expected.int_match_summary)
    standings = jobs.stream_team_standings(spark, arrivals)
    assert partial > 0
    stg = expected.stg_odi_matches_data.where(F.col("match_id").isNotNull())
    sides = stg.select("match_id", "match_winner",
                       F.explode(F.array("team1_name", "team2_name")).alias("team_name")) \
        .where(F.col("team_name").isNotNull())
    want = sides.groupBy("team_name").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct(F.when(F.col("match_winner") == F.col("team_name"), F.col("match_id")))
        .alias("wins"))
    assert multiset(standings) == multiset(want)


def test_dataset_folders_and_a_half_written_batch(spark, arrivals):
    """A table stored as a folder of part files is read whole, also after a stop within a batch."""
    stored = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "odi_matches_data.parquet"))
    stored.repartition(3).write.parquet(os.path.join(arrivals, "odi_matches_data.parquet"))
    _, root = jobs._stream_paths(spark, "stream_team_standings", arrivals)
    # What a stopped run leaves: a version folder of the first batch that no entry names.
    os.makedirs(os.path.join(root.removeprefix("file:"), "streams", "team_standings", "v-batch-000000000"))
    expected = ScorecardModels.from_folder(spark, os.path.join(data_dir(), "sf0.001"))
    assert multiset(jobs.stream_match_summary(spark, arrivals)) == multiset(expected.int_match_summary)
    standings = jobs.stream_team_standings(spark, arrivals)
    teams = expected.int_team_innings_performance.where("team_name is not null and match_id is not null")
    assert standings.count() == teams.select("team_name").distinct().count()


@pytest.mark.parametrize("name, table", [("stream_team_innings_totals", "odi_batting_card"), ("stream_team_standings", "odi_matches_data")])
def test_many_small_files_are_one_batch(spark, arrivals, name, table):
    os.makedirs(arrivals)
    land(arrivals, table, 6, 6)
    assert getattr(jobs, name)(spark, arrivals).count() > 0
    checkpoint, _ = jobs._stream_paths(spark, name, arrivals)
    assert [f for f in os.listdir(os.path.join(checkpoint.removeprefix("file:"), "commits")) if f.isdigit()] == ["0"]


def test_standings_hold_no_state_in_memory(spark, arrivals):
    """A match that comes again with its winner adds a win only; no batch keeps matches in a state store."""
    os.makedirs(arrivals)
    # Made-up matches: the second file repeats both and adds who won the first.
    for i, winner in enumerate((None, "A")):
        rows = pq.read_table(os.path.join(data_dir(), "sf0.001", "odi_matches_data.parquet")).slice(0, 2).to_pylist()
        for k, row in enumerate(rows):
            row.update(match_id=k + 1, team1_name="A", team2_name="B", match_winner=winner if k == 0 else "B")
        schema = pq.read_schema(os.path.join(data_dir(), "sf0.001", "odi_matches_data.parquet"))
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(arrivals, f"odi_matches_data{'-1' * i}.parquet"))
        found = {tuple(r) for r in jobs.stream_team_standings(spark, arrivals).collect()}
        assert found == {("A", 2, i), ("B", 2, 1)}
    checkpoint, _ = jobs._stream_paths(spark, "stream_team_standings", arrivals)
    assert not os.path.exists(os.path.join(checkpoint.removeprefix("file:"), "state"))
