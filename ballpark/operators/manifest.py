"""Which snapshot folder wins for each game.

A game can be delivered in many daily folders. The latest folder that holds
the game in its games file wins for the whole game: the game row and all of
its child lines come from that folder only, even when it has no child lines.
The manifest is computed once from the games feed and shared by all tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.schemas import LINE_KEY

# Columns that identify one game's processing unit once a feed is restricted to
# winning folders. ``snapshot_date`` is constant per game there, unless several
# folders are built side by side.
GAME_UNIT = ["gamePk", "snapshot_date"]


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Count identical repeated lines once (same folder, game and line).

    A grouped aggregation whose partial step runs before the shuffle, so even
    a line delivered a huge number of times reaches the shuffle as at most one
    row per task.
    """
    return feed.dropDuplicates(LINE_KEY)


def latest_snapshot(game_feed: DataFrame) -> DataFrame:
    """``(gamePk, snapshot_date)``: the winning folder of every game.

    A grouped ``max`` with partial aggregation, so a game delivered in many
    folders (or many copies) is combined before the shuffle.
    """
    return game_feed.groupBy("gamePk").agg(F.max("snapshot_date").alias("snapshot_date"))


def restrict_to_manifest(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keep the feed lines of games in the manifest, from their winning folder.

    Lines of games that no games file holds, and lines in other folders, drop
    out. This is a sort-merge semi join by game alone, with the folder as a further
    condition: lines that already lie together by game are not shuffled again, and
    the later per-game windows reuse the partitioning.
    """
    won = manifest.select(F.col("gamePk").alias("_won_game"), F.col("snapshot_date").alias("_won_folder"))
    same_folder = F.datediff("snapshot_date", "_won_folder") == 0
    return feed.join(merged_by_game(won), (F.col("gamePk") == F.col("_won_game")) & same_folder, "left_semi")


def merged_by_game(per_game: DataFrame) -> DataFrame:
    """``per_game``, to be joined by sorting and merging.

    Tables with a row per game grow with the feeds, but compress so well that the planner takes them for small ones.
    It would collect them on the driver and send them to every executor.
    """
    return per_game.hint("merge")
