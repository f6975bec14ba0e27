"""Job entry points: each builds one published result from a folder of raw tables.

Every function takes a ``SparkSession`` and the folder holding the raw tables
(one Parquet dataset per table) and returns a lazy DataFrame; the caller
decides whether to collect, write or stream it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import (
    adjusted_rates,
    aliases,
    approximate,
    career_intervals,
    chases,
    deliveries,
    duels,
    innings_progress,
    par_scores,
    player_records,
    prediction,
    prematch,
    quality,
    ratings,
    team_records,
    timelines,
    totals,
)
from crease.plans import cards, refresh
from crease.plans.models import ScorecardModels
from crease.sources import landing
from crease.streaming import running, scorecards
from crease.sources.raw import read_table


def _models(spark: SparkSession, folder: str) -> ScorecardModels:
    return ScorecardModels.from_folder(spark, folder)


# Staging ------------------------------------------------------------------

def stg_odi_matches_data(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_odi_matches_data


def stg_odi_batting_card(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_odi_batting_card


def stg_odi_bowling_card(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_odi_bowling_card


def stg_odi_fow_card(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_odi_fow_card


def stg_odi_partnership_card(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_odi_partnership_card


def stg_players_info(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_players_info


# Intermediate ---------------------------------------------------------------

def int_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).int_match_summary


def int_batting_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).int_batting_performance


def int_bowling_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).int_bowling_performance


def int_team_innings_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).int_team_innings_performance


# Marts ----------------------------------------------------------------------

def dim_match(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_match


def dim_team(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_team


def dim_venue(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_venue


def dim_player(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_player


def fact_odi_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).fact_odi_performance


# Team and match records -------------------------------------------------------

def head_to_head_records(spark: SparkSession, folder: str) -> DataFrame:
    return team_records.head_to_head_records(_models(spark, folder).int_team_innings_performance)


def team_season_records(spark: SparkSession, folder: str) -> DataFrame:
    return team_records.team_season_records(_models(spark, folder).int_team_innings_performance)


def series_results(spark: SparkSession, folder: str) -> DataFrame:
    return team_records.series_results(_models(spark, folder).int_match_summary)


def venue_toss_effect(spark: SparkSession, folder: str) -> DataFrame:
    return team_records.venue_toss_effect(_models(spark, folder).int_match_summary)


def toss_decision_trends(spark: SparkSession, folder: str) -> DataFrame:
    return team_records.toss_decision_trends(_models(spark, folder).int_match_summary)


def home_advantage(spark: SparkSession, folder: str) -> DataFrame:
    return team_records.home_advantage(_models(spark, folder).int_team_innings_performance)


def chase_success_by_target(spark: SparkSession, folder: str) -> DataFrame:
    return team_records.chase_success_by_target(_models(spark, folder).int_match_summary)


def venue_innings_profile(spark: SparkSession, folder: str) -> DataFrame:
    return team_records.venue_innings_profile(_models(spark, folder).int_match_summary)


def captain_records(spark: SparkSession, folder: str) -> DataFrame:
    return team_records.captain_records(_models(spark, folder).stg_odi_matches_data)


def umpire_appearances(spark: SparkSession, folder: str) -> DataFrame:
    return team_records.umpire_appearances(_models(spark, folder).stg_odi_matches_data)


def team_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return team_records.team_identity_conflicts(_models(spark, folder).int_team_innings_performance)


def team_win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return team_records.team_win_streaks(_models(spark, folder).int_team_innings_performance)


# Player records ---------------------------------------------------------------

def player_season_batting(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.player_season_batting(_models(spark, folder).int_batting_performance)


def player_season_bowling(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.player_season_bowling(_models(spark, folder).int_bowling_performance)


def batter_vs_opposition(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return player_records.batter_vs_opposition(m.stg_odi_batting_card, m.stg_odi_matches_data)


def bowler_dismissal_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.bowler_dismissal_pairs(_models(spark, folder).stg_odi_batting_card)


def fielding_dismissals(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.fielding_dismissals(_models(spark, folder).stg_odi_batting_card)


def dismissal_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.dismissal_type_distribution(
        _models(spark, folder).int_batting_performance)


def top_run_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.top_run_scorers(_models(spark, folder).dim_player)


def top_wicket_takers(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.top_wicket_takers(_models(spark, folder).dim_player)


def highest_individual_scores(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return player_records.highest_individual_scores(m.stg_odi_batting_card, m.stg_odi_matches_data)


def best_bowling_figures(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.best_bowling_figures(_models(spark, folder).stg_odi_bowling_card)


def same_match_all_round(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return player_records.same_match_all_round(m.stg_odi_batting_card, m.stg_odi_bowling_card)


def series_top_performers(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return player_records.series_top_performers(m.int_batting_performance,
                                                m.int_bowling_performance)


def batting_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.batting_consistency(_models(spark, folder).stg_odi_batting_card)


def player_career_span(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return player_records.player_career_span(m.stg_odi_batting_card, m.stg_odi_bowling_card,
                                             m.stg_odi_matches_data)


def player_team_moves(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return player_records.player_team_moves(m.stg_odi_batting_card, m.stg_odi_bowling_card)


def player_profile_enriched(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return player_records.player_profile_enriched(m.dim_player, m.stg_players_info)


def player_alias_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Players who may be registered under two IDs, by nearly equal names."""
    return aliases.player_alias_pairs(_models(spark, folder).stg_players_info)


def player_age_at_debut(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return player_records.player_age_at_debut(m.stg_odi_batting_card, m.stg_odi_bowling_card,
                                              m.stg_odi_matches_data, m.stg_players_info)


def player_of_match_awards(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.player_of_match_awards(_models(spark, folder).stg_odi_matches_data)


def debut_counts(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.debut_counts(_models(spark, folder).stg_odi_matches_data)


def playing_xi_appearances(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.playing_xi_appearances(_models(spark, folder).stg_odi_matches_data)


def player_rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return player_records.player_rolling_form(m.stg_odi_batting_card, m.stg_odi_matches_data)


def boundary_share_by_team_year(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.boundary_share_by_team_year(
        _models(spark, folder).int_batting_performance)


def extras_discipline_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return player_records.extras_discipline_by_team(_models(spark, folder).stg_odi_bowling_card)


# Partnerships and falls of wicket --------------------------------------------

def partnership_records(spark: SparkSession, folder: str) -> DataFrame:
    return innings_progress.partnership_records(_models(spark, folder).stg_odi_partnership_card)


def partnership_by_wicket(spark: SparkSession, folder: str) -> DataFrame:
    return innings_progress.partnership_by_wicket(_models(spark, folder).stg_odi_partnership_card)


def collapse_detection(spark: SparkSession, folder: str) -> DataFrame:
    return innings_progress.collapse_detection(_models(spark, folder).stg_odi_fow_card)


def wicket_score_profile(spark: SparkSession, folder: str) -> DataFrame:
    return innings_progress.wicket_score_profile(_models(spark, folder).stg_odi_fow_card)


# Data quality -------------------------------------------------------------------

def validate_raw_casts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_raw_casts(_models(spark, folder).raw)


def scorecard_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return quality.scorecard_reconciliation(m.stg_odi_batting_card, m.int_team_innings_performance)


def bowling_figures_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bowling_figures_consistency(_models(spark, folder).stg_odi_bowling_card)


def duplicate_match_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_match_report(_models(spark, folder).stg_odi_matches_data)


def orphan_card_rows(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    cards = {"batting": m.stg_odi_batting_card, "bowling": m.stg_odi_bowling_card,
             "fow": m.stg_odi_fow_card, "partnership": m.stg_odi_partnership_card}
    return quality.orphan_card_rows(cards, m.stg_odi_matches_data)


def player_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.player_identity_conflicts(_models(spark, folder).stg_players_info)


def star_schema_key_check(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    dims = {"match_key": (m.dim_match, "match_key"),
            "team_key_by_name": (m.dim_team, "team_key_by_name"),
            "player_key": (m.dim_player, "player_key"),
            "venue_key_hash": (m.dim_venue, "venue_key_hash")}
    return quality.star_schema_key_check(m.fact_odi_performance, dims)


def result_margin_parse(spark: SparkSession, folder: str) -> DataFrame:
    return quality.result_margin_parse(_models(spark, folder).stg_odi_matches_data)


# Single deliveries ---------------------------------------------------------------

def batter_bowler_matchups(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.batter_bowler_matchups(read_table(spark, folder, "odi_deliveries"))


def bowling_phase_economy(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.bowling_phase_economy(read_table(spark, folder, "odi_deliveries"),
                                            _models(spark, folder).stg_odi_matches_data)


def innings_run_resources(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.innings_run_resources(read_table(spark, folder, "odi_deliveries"))


def opposition_adjusted_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per ball of every batter and bowler, adjusted for the opponents they faced."""
    return adjusted_rates.opposition_adjusted_rates(read_table(spark, folder, "odi_deliveries"))


def player_duel_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Batters and bowlers ranked by whom they got the better of."""
    return duels.player_duel_rank(read_table(spark, folder, "odi_deliveries"))


def career_average_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each batter's career average with a bootstrap interval."""
    return career_intervals.career_average_intervals(_models(spark, folder).stg_odi_batting_card)


def prematch_features(spark: SparkSession, folder: str) -> DataFrame:
    """What each side and its eleven had achieved before the day of a match."""
    m = _models(spark, folder)
    return prematch.prematch_features(m.stg_odi_matches_data, m.int_team_innings_performance, m.stg_odi_batting_card, m.stg_odi_bowling_card)


def scorecards_from_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three cards of every match with a ball-by-ball record."""
    return cards.publish_scorecards(read_table(spark, folder, "odi_deliveries"), refresh.warehouse_root(spark))


def team_tours(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's tours of foreign countries, with their results."""
    return timelines.team_tours(_models(spark, folder).int_team_innings_performance)


def player_team_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Which team each player belonged to, from when to when, with the awards won there."""
    m = _models(spark, folder)
    return timelines.player_team_tenure(m.stg_odi_batting_card, m.stg_odi_bowling_card, m.stg_odi_matches_data)


def performance_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Totals by team, year and host country, with every subtotal."""
    return totals.performance_cube(_models(spark, folder).fact_odi_performance)


# Approximate aggregates ---------------------------------------------------------

def approx_distinct_batters(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_batters(_models(spark, folder).stg_odi_batting_card)


def approx_strike_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_strike_rate_quantiles(_models(spark, folder).stg_odi_batting_card)


def approx_venue_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_venue_score_quantiles(
        _models(spark, folder).int_team_innings_performance)


# Ingestion and publishing -----------------------------------------------------

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")


def load_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed CSV file into a raw table; report each file's outcome."""
    return landing.load_csv_folders(spark, _landing(spark, folder),
                                    refresh.warehouse_root(spark, "landing"))


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    return landing.csv_schema_inference(_landing(spark, folder))


def upsert_landed_matches(spark: SparkSession, folder: str) -> DataFrame:
    # One merged table for each source folder, so two sources never mix.
    root = scorecards.stream_location(refresh.warehouse_root(spark, "landing"), "matches", folder)
    return landing.upsert_landed_matches(spark, _landing(spark, folder), root)


def refresh_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refresh_star_schema(spark, folder, refresh.warehouse_root(spark))


def resume_interrupted_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.resume_interrupted_refresh(spark, folder, refresh.warehouse_root(spark))


# Ratings and models -----------------------------------------------------------

def venue_par_score(spark: SparkSession, folder: str) -> DataFrame:
    """First-innings score that wins half of the matches at each venue."""
    return par_scores.venue_par_score(_models(spark, folder).int_match_summary)


def team_strength_fit(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.team_strength_fit(_models(spark, folder).int_match_summary)


def match_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    return prediction.match_outcome_model(_models(spark, folder).int_match_summary)


def chase_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the side batting second is to win after each over of later chases."""
    return chases.chase_win_probability(read_table(spark, folder, "odi_deliveries"), _models(spark, folder).int_match_summary)


def innings_total_forecast(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return prediction.innings_total_forecast(m.stg_odi_fow_card, m.int_match_summary)


# Streams ----------------------------------------------------------------------
# Each stream keeps its output and, beside it, its checkpoint in the warehouse,
# per source folder, so the two always move together; running a job again
# resumes from the checkpoint and only reads files that arrived since.

def _stream_paths(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    base = scorecards.stream_location(refresh.warehouse_root(spark, "streams"), name, folder)
    return f"{base}/_checkpoint", f"{base}/data"


def stream_batting_ingest(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint, sink = _stream_paths(spark, "stream_batting_ingest", folder)
    staged = scorecards.staged_batting_stream(
        scorecards.table_stream(spark, folder, "odi_batting_card"))
    scorecards.append_stream(staged, sink, checkpoint).awaitTermination()
    return spark.read.schema(staged.schema).parquet(sink)


def stream_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint, sink = _stream_paths(spark, "stream_match_summary", folder)
    summary = scorecards.match_summary_stream(
        scorecards.table_stream(spark, folder, "odi_matches_data"))
    scorecards.append_stream(summary, sink, checkpoint).awaitTermination()
    return spark.read.schema(summary.schema).parquet(sink)


def stream_team_innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint, root = _stream_paths(spark, "stream_team_innings_totals", folder)
    totals = scorecards.innings_totals_stream(
        scorecards.table_stream(spark, folder, "odi_batting_card"))
    scorecards.write_changes(totals, root, checkpoint).awaitTermination()
    return scorecards.newest_rows(spark, root, ["match_id", "innings", "team"], totals.schema)


def stream_team_standings(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint, root = _stream_paths(spark, "stream_team_standings", folder)
    results = scorecards.team_results_stream(
        scorecards.table_stream(spark, folder, "odi_matches_data"))
    scorecards.publish_standings(results, root, "streams", "team_standings", checkpoint).awaitTermination()
    return running.counts_before(spark, root, "streams", "team_standings", scorecards.STANDINGS)
