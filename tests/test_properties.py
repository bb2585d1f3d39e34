"""Invariants that hold whatever the data: partitioning, sums and keys."""

import os

import pytest
from pyspark.sql import functions as F

from ballpark.plans import teams
from ballpark.plans.tables import build_season
from ballpark.sources.feeds import read_feeds


@pytest.fixture(scope="module")
def built(spark, data_root):
    return build_season(read_feeds(spark, os.path.join(data_root, "odd")))


def test_first_half_of_each_team_starts_level(built):
    first = built.linescore.groupBy("gamepk", "battingteamid").agg(
        F.min_by("battingteam_score", F.struct("inning", "half")).alias("s"))
    assert first.filter(F.col("s") != 0).count() == 0
    opening = built.linescore.filter((F.col("inning") == 1) & (F.col("half") == 0))
    assert opening.filter(F.col("battingteam_score_diff") != 0).count() == 0


def test_keys_are_unique(built):
    for df, keys in ((built.game, ["gamepk"]), (built.linescore, ["gamepk", "inning", "half"]),
                     (built.runner_play, ["gamepk", "atbatindex", "playindex", "runnerid"])):
        assert df.groupBy(*keys).count().filter("count > 1").count() == 0


def test_head_to_head_is_symmetric(built):
    h = teams.head_to_head_records(built.game).alias("a")
    r = teams.head_to_head_records(built.game).alias("b")
    pairs = h.join(r, (F.col("a.team_id") == F.col("b.opponent_id")) & (F.col("a.opponent_id") == F.col("b.team_id")))
    assert pairs.filter(F.col("a.wins") != F.col("b.losses")).count() == 0
    assert pairs.count() == h.count()
