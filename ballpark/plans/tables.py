"""Build the three tables from the raw feeds with one shared manifest."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from ballpark.operators import quality as Q
from ballpark.operators.games import game_candidates
from ballpark.operators.innings import linescore_candidates
from ballpark.operators.manifest import latest_snapshot
from ballpark.operators.runners import checked_movements, runner_candidates, steal_candidates
from ballpark.schemas import GAME, LINESCORE, RUNNER_PLAY
from ballpark.session import use_utc
from ballpark.sources.feeds import Feeds, read_feeds


@dataclass
class SeasonBuild:
    """Lazy plans of the candidate rows and accepted rows of every table.

    ``manifest`` is the one winning-folder choice shared by the three tables.
    Accessors are cached so a plan object is built once per run; the plans stay
    lazy until an action or a write.
    """

    feeds: Feeds
    manifest: DataFrame
    shared_for_games: bool = False

    @cached_property
    def game_candidates(self) -> DataFrame:
        return game_candidates(self.feeds.games, self.manifest if self.shared_for_games else None)

    @cached_property
    def linescore_candidates(self) -> DataFrame:
        return linescore_candidates(self.feeds.linescores, self.manifest)

    @cached_property
    def runner_candidates(self) -> DataFrame:
        return runner_candidates(self.feeds.runners, self.manifest)

    @cached_property
    def steal_candidates(self) -> DataFrame:
        return steal_candidates(self.feeds.runners, self.manifest)

    @cached_property
    def game(self) -> DataFrame:
        return Q.accepted_rows(self.game_candidates, GAME)

    @cached_property
    def linescore(self) -> DataFrame:
        return Q.accepted_rows(self.linescore_candidates, LINESCORE)

    @cached_property
    def runner_play(self) -> DataFrame:
        return Q.accepted_rows(self.runner_candidates, RUNNER_PLAY)

    def runner_play_with(self, *columns: str) -> DataFrame:
        """``runner_play`` with further columns of the feed line that each row came from."""
        return Q.accepted_rows(runner_candidates(self.feeds.runners, self.manifest, columns), RUNNER_PLAY, keep=columns)

    def movements(self, *columns: Column) -> DataFrame:
        """The key of each ``runner_play`` row with ``columns`` only, which takes far less shuffling than the whole table."""
        return checked_movements(self.feeds.runners, self.manifest, columns)

    def candidates(self) -> dict[str, DataFrame]:
        return {
            "game": self.game_candidates,
            "linescore": self.linescore_candidates,
            "runner_play": self.runner_candidates,
        }

    def tables(self) -> dict[str, DataFrame]:
        return {"game": self.game, "linescore": self.linescore, "runner_play": self.runner_play}


def build_season(feeds: Feeds, manifest: DataFrame | None = None) -> SeasonBuild:
    """Plans for all three tables over ``feeds``.

    Without ``manifest`` each game's winning folder is its latest one. A given
    manifest of ``(gamePk, snapshot_date)`` pairs is used by all three tables;
    with several pairs per game, each folder is built as if it won.
    """
    if manifest is None:
        return SeasonBuild(feeds=feeds, manifest=latest_snapshot(feeds.games))
    return SeasonBuild(feeds=feeds, manifest=manifest, shared_for_games=True)


def season_from_folder(spark: SparkSession, folder: str) -> SeasonBuild:
    """Plans over the feed tables stored in ``folder``."""
    use_utc(spark)
    return build_season(read_feeds(spark, folder))
