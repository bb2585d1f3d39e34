"""Read the three raw feeds as stored columnar tables.

A feed table holds one row per CSV line of a daily snapshot folder with the
folder date and line position already attached (see
:mod:`ballpark.sources.snapshots` for reading the CSV folders themselves).
Reads always use the declared schema; the scan prunes to the columns a plan
needs and receives pushed-down filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ballpark.schemas import FEEDS


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds of one or more seasons."""

    games: DataFrame
    linescores: DataFrame
    runners: DataFrame


def read_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read one feed table (a Parquet file or folder) with its declared schema."""
    _, _, schema = FEEDS[feed]
    return spark.read.schema(schema).parquet(path)


def feed_path(folder: str, feed: str) -> str:
    table, _, _ = FEEDS[feed]
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read ``game_feed``, ``linescore_feed`` and ``runner_feed`` from ``folder``."""
    return Feeds(
        games=read_feed(spark, feed_path(folder, "games"), "games"),
        linescores=read_feed(spark, feed_path(folder, "linescores"), "linescores"),
        runners=read_feed(spark, feed_path(folder, "runners"), "runners"),
    )
