"""Plans that must hold when the feeds grow."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ballpark.operators.manifest import latest_snapshot, restrict_to_manifest
from ballpark.plans import appearances, audits, models, ratings, teams
from ballpark.plans.tables import build_season
from tests.feeds import D0, game_line, innings_lines, make_feeds, runner_line


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def season(spark):
    return build_season(make_feeds(spark, [game_line(1), game_line(2, scores=(2, 0))], innings_lines(1, [3, 0], [0, 4]) + innings_lines(2, [2, 0], [0, 0])))


def test_only_the_table_of_situations_is_broadcast_for_comeback_odds(season):
    odds = ratings.comeback_odds(season.game, season.linescore)
    assert _plan(odds).count("BroadcastExchange") == 1
    assert {r.gamepk: (r.team_id, r.inning, r.half, r.margin) for r in odds.collect()} == {1: (2, 1, 0, 0), 2: (1, 1, 0, 0)}


def test_training_rows_are_made_without_a_broadcast(season):
    rows = models.situations(season.game, season.linescore)
    assert "Broadcast" not in _plan(rows)
    assert rows.count() == 8


def test_tables_with_a_row_per_game_are_not_collected_on_the_driver(season):
    plan = _plan(teams.win_expectancy_table(season.game, season.linescore))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_lines_that_lie_together_by_game_are_not_shuffled_for_the_manifest(spark):
    # Made-up season: game 1 moved to a later day and keeps a line of the first; no games file holds game 3.
    late = D0 + dt.timedelta(1)
    feeds = make_feeds(spark, [game_line(1), game_line(1, day=late), game_line(2)],
                       innings_lines(1, [3], [4]) + innings_lines(1, [5], [6], day=late) + innings_lines(2, [1], [0]) + innings_lines(3, [1], [0]))
    dealt = feeds.linescores.repartition("gamePk")
    kept = restrict_to_manifest(dealt, latest_snapshot(feeds.games))
    assert _plan(kept).count("Exchange hashpartitioning") == 2  # the lines and the manifest, once each
    assert sorted((r.gamePk, r.runs) for r in kept.collect()) == [(1, 5), (1, 6), (2, 0), (2, 1)]
    both_days = restrict_to_manifest(dealt, feeds.games.select("gamePk", "snapshot_date"))
    assert sorted((r.gamePk, r.runs) for r in both_days.collect()) == [(1, 3), (1, 4), (1, 5), (1, 6), (2, 0), (2, 1)]


def test_play_ids_are_compared_in_one_pass_over_the_feed(spark):
    # Made-up ids: play 1 has two, the second of which is also that of play 2 in capitals.
    a, b, c = (f"{n}0000000-aaaa-bbbb-cccc-00000000000{n}" for n in (1, 2, 3))
    steals = [runner_line(1, 0, play, runner, line, start="1B", end="2B", play_id=id)
              for line, (play, runner, id) in enumerate([(1, 7, a), (1, 8, b), (2, 7, b.upper()), (3, 7, c)], 1)]
    season = build_season(make_feeds(spark, [game_line(1)], runners=steals))
    found = audits.playid_consistency(season.movements(audits.id_bytes("playid")))
    assert _plan(found).count("Scan ExistingRDD") == 2  # games and runners
    assert {tuple(r) for r in found.collect()} == {("many_ids", 1, 0, 1, 2), ("shared_id", 1, 0, 1, 2), ("shared_id", 1, 0, 2, 1)}


def test_runs_of_appearances_take_one_pass_over_the_movements(spark):
    runs = [runner_line(1, at_bat, 0, runner, runner, start="3B", end="score") for at_bat, runner in ((0, 7), (0, 8), (2, 9))]
    season = build_season(make_feeds(spark, [game_line(1), game_line(2)], runners=runs))
    seen = spark.createDataFrame([(game, at_bat, 1, 0, [], 0, 3) for game in (1, 2) for at_bat in range(3)],
                                 "gamepk long, atbatindex int, inning int, half int, onBase array<string>, outsBefore int, outsAfter int")
    rows = appearances.halves_with_runs(seen, season.movements(F.col("reachedbase")))
    assert _plan(rows).count("Scan ExistingRDD") == 3  # appearances, games and runners
    assert sorted((r.gamepk, r.atbatindex, r.runs, r.to_come) for r in rows.collect()) == [(1, 0, 2, 3), (1, 1, 0, 1), (1, 2, 1, 1)]
