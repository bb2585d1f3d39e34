"""Runnable jobs: each takes a session and a folder holding the feed tables.

The folder holds ``game_feed``, ``linescore_feed`` and ``runner_feed`` as
Parquet. Every job reads the feeds with their declared schemas, builds the
tables it needs through the shared manifest and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.operators.games import game_winners as _game_winners
from ballpark.operators.innings import winner_max_deficit as _winner_max_deficit
from ballpark.operators.runners import runner_counters as _runner_counters
from ballpark.plans import appearances, audits, baserunning, checks, load, models, ratings, season, teams
from ballpark.plans.tables import SeasonBuild, season_from_folder
from ballpark.schemas import PLATE_FEED
from ballpark.session import scratch_path
from ballpark.sources.deliveries import file_report
from ballpark.sources.feeds import read_feeds
from ballpark.streaming.folders import incremental_load as _incremental_load


def _build(spark: SparkSession, folder: str) -> SeasonBuild:
    return season_from_folder(spark, folder)


# Tables -------------------------------------------------------------------

def build_game(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).game


def build_linescore(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).linescore


def build_runner_play(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).runner_play


# Checks -------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(_build(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_primary_key(_build(spark, folder))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_types(_build(spark, folder))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.quarantine_report(_build(spark, folder))


# Season questions -----------------------------------------------------------

def team_wins(spark: SparkSession, folder: str) -> DataFrame:
    return season.team_wins(_build(spark, folder).game)


def stolen_base_leaders(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return season.stolen_base_leaders(b.runner_play, b.game)


def extra_base_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return season.extra_base_leaders(_build(spark, folder).runner_play)


def largest_comeback(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return season.largest_comeback(b.linescore, b.game)


def comeback_wins(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return season.comeback_wins(b.linescore, b.game)


def aggressive_baserunners(spark: SparkSession, folder: str) -> DataFrame:
    return season.aggressive_baserunners(_build(spark, folder).runner_play)


def game_winners(spark: SparkSession, folder: str) -> DataFrame:
    return _game_winners(_build(spark, folder).game)


def winner_max_deficit(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return _winner_max_deficit(b.linescore, b.game)


def runner_counters(spark: SparkSession, folder: str) -> DataFrame:
    return _runner_counters(_build(spark, folder).runner_play)


# Teams and games ------------------------------------------------------------

def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    return teams.team_standings(_build(spark, folder).game)


def team_run_differential(spark: SparkSession, folder: str) -> DataFrame:
    return teams.team_run_differential(_build(spark, folder).game)


def head_to_head_records(spark: SparkSession, folder: str) -> DataFrame:
    return teams.head_to_head_records(_build(spark, folder).game)


def home_away_splits(spark: SparkSession, folder: str) -> DataFrame:
    return teams.home_away_splits(_build(spark, folder).game)


def walk_off_wins(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return teams.walk_off_wins(b.game, b.linescore)


def blown_leads(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return teams.blown_leads(b.game, b.linescore)


def extra_inning_records(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return teams.extra_inning_records(b.game, b.linescore)


def lead_changes(spark: SparkSession, folder: str) -> DataFrame:
    return teams.lead_changes(_build(spark, folder).linescore)


def longest_win_streak(spark: SparkSession, folder: str) -> DataFrame:
    return teams.longest_win_streak(_build(spark, folder).game)


def team_rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    return teams.team_rolling_form(_build(spark, folder).game)


def daily_game_counts(spark: SparkSession, folder: str) -> DataFrame:
    return teams.daily_game_counts(_build(spark, folder).game)


def venue_run_environment(spark: SparkSession, folder: str) -> DataFrame:
    return teams.venue_run_environment(_build(spark, folder).game)


def inning_run_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return teams.inning_run_distribution(_build(spark, folder).linescore)


def win_expectancy_table(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return teams.win_expectancy_table(b.game, b.linescore)


def score_mismatch_check(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return teams.score_mismatch_check(b.game, b.linescore)


def state_score_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return teams.state_score_consistency(_build(spark, folder).game)


def margin_of_victory_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return teams.margin_of_victory_distribution(_build(spark, folder).game)


def one_run_game_records(spark: SparkSession, folder: str) -> DataFrame:
    return teams.one_run_game_records(_build(spark, folder).game)


def team_runs_by_inning(spark: SparkSession, folder: str) -> DataFrame:
    return teams.team_runs_by_inning(_build(spark, folder).linescore)


def comeback_distribution(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return teams.comeback_distribution(b.game, b.linescore)


def team_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return teams.team_season_summary(b.game, b.linescore)


def team_pythagorean_record(spark: SparkSession, folder: str) -> DataFrame:
    return teams.team_pythagorean_record(_build(spark, folder).game)


def team_comeback_rate(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return teams.team_comeback_rate(b.game, b.linescore)


# Baserunning ----------------------------------------------------------------

def extra_base_rates(spark: SparkSession, folder: str) -> DataFrame:
    return baserunning.extra_base_rates(_build(spark, folder).runner_play)


def runner_season_profile(spark: SparkSession, folder: str) -> DataFrame:
    return baserunning.runner_season_profile(_build(spark, folder).runner_play)


def runner_steal_value(spark: SparkSession, folder: str) -> DataFrame:
    return baserunning.runner_steal_value(_build(spark, folder).runner_play)


def runner_advancement_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return baserunning.runner_advancement_matrix(_build(spark, folder).runner_play)


def first_to_third_rates(spark: SparkSession, folder: str) -> DataFrame:
    return baserunning.first_to_third_rates(_build(spark, folder).runner_play)


def steal_attempts_by_base(spark: SparkSession, folder: str) -> DataFrame:
    return baserunning.steal_attempts_by_base(_build(spark, folder).runner_play)


def risp_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return baserunning.risp_scoring(_build(spark, folder).runner_play)


def steals_by_game_type(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return baserunning.steals_by_game_type(b.runner_play, b.game)


def runner_game_log(spark: SparkSession, folder: str) -> DataFrame:
    return baserunning.runner_game_log(_build(spark, folder).runner_play)


def double_steals(spark: SparkSession, folder: str) -> DataFrame:
    return baserunning.double_steals(_build(spark, folder).runner_play)


def outs_by_base_and_reason(spark: SparkSession, folder: str) -> DataFrame:
    return baserunning.outs_by_base_and_reason(_build(spark, folder).runner_play)


# Feed audits ------------------------------------------------------------------

def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return audits.snapshot_manifest(_build(spark, folder).feeds.games)


def feed_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return audits.feed_inventory(_build(spark, folder).feeds)


def approx_feed_game_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_feed_game_counts(_build(spark, folder).feeds)


def orphan_child_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_child_lines(_build(spark, folder).feeds)


def stale_child_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.stale_child_lines(_build(spark, folder).feeds)


def games_without_children(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return audits.games_without_children(b.game, b.feeds)


def two_team_rule_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return audits.two_team_rule_rejects(_build(spark, folder).feeds)


def game_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.game_revisions(_build(spark, folder).feeds.games)


def postponement_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.postponement_report(_build(spark, folder).feeds.games)


def late_game_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_game_lines(_build(spark, folder).feeds.games)


def read_game_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.read_game_lines(_build(spark, folder).feeds.games)


def superseded_runner_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.superseded_runner_lines(_build(spark, folder).feeds)


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return audits.name_variants(b.game, b.runner_play)


def playid_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return audits.playid_consistency(_build(spark, folder).movements(audits.id_bytes("playid")))


def event_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audits.event_text_variants(_build(spark, folder).runner_play)


def name_directory(spark: SparkSession, folder: str) -> DataFrame:
    return audits.name_directory(_build(spark, folder).feeds)


def game_history(spark: SparkSession, folder: str) -> DataFrame:
    return audits.game_history(_build(spark, folder).feeds.games)


def csv_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each file in the table ``feed_file`` of the folder brought."""
    return file_report(spark.read.parquet(f"{folder.rstrip('/')}/feed_file.parquet"))


# Plate appearances ------------------------------------------------------------
# These also read the table ``plate_feed`` of the folder.

def _appearances(spark: SparkSession, folder: str, build: SeasonBuild) -> DataFrame:
    return appearances.plate_appearances(spark.read.schema(PLATE_FEED).parquet(f"{folder.rstrip('/')}/plate_feed.parquet"), build.manifest)


def batter_season_lines(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return appearances.batter_season_lines(_appearances(spark, folder, b), b.runner_play_with("rbi"))


def pitcher_season_lines(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return appearances.pitcher_season_lines(_appearances(spark, folder, b), b.runner_play_with("earned", "responsiblepitcherid"))


def run_expectancy_matrix(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return appearances.run_expectancy_matrix(_appearances(spark, folder, b), b.movements(F.col("reachedbase")))


def half_inning_endings(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return appearances.half_inning_endings(b.game, b.linescore, _appearances(spark, folder, b))


def base_state_replay(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return appearances.base_state_replay(_appearances(spark, folder, b), b.runner_play)


# Ratings ----------------------------------------------------------------------

def comeback_odds(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return ratings.comeback_odds(b.game, b.linescore)


def player_run_values(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return ratings.player_run_values(_appearances(spark, folder, b), b.movements(F.col("reachedbase")))


def run_expectancy_chain(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return ratings.run_expectancy_chain(_appearances(spark, folder, b), b.movements(F.col("reachedbase")))


def team_strength(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.team_strength(_build(spark, folder).game)


# Loads ------------------------------------------------------------------------
# Loads write under a new folder below the session's shared checkpoint root.

def load_season(spark: SparkSession, folder: str) -> DataFrame:
    return load.load_season(spark, read_feeds(spark, folder), scratch_path(spark, "season"))


def season_report(spark: SparkSession, folder: str) -> DataFrame:
    return load.season_report(spark, read_feeds(spark, folder), scratch_path(spark, "season_report"))


def incremental_load(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Apply the feeds' folders in ``batches`` consecutive date ranges, oldest
    first. The folder dates (one per delivery day) are the only values brought
    to the driver."""
    feeds = read_feeds(spark, folder)
    dates = [r[0] for r in feeds.games.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    size = max(1, -(-len(dates) // batches))
    chunks = [dates[i:i + size] for i in range(0, len(dates), size)]
    return _incremental_load(spark, feeds, scratch_path(spark, "incremental"), chunks)


# Models -----------------------------------------------------------------------

def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return models.win_probability_table(b.game, b.linescore)
