"""Alerts for games that have no final line some days after their date, from a stream of arriving games files.

Each batch is reduced to the last line of a game in each folder and stored under the batch's number. Running a batch
again after a stop replaces what it stored, so nothing is lost or counted twice. The alerts follow from all
stored lines, whatever the order in which folders arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballpark.functions.scalar import parse_game_date
from ballpark.schemas import FEEDS
from ballpark.streaming.streams import landing_path

#: States in which a game is settled: final and cancelled.
SETTLED = ("F", "C")
UNIT = ["gamePk", "snapshot_date"]


def collect_game_days(spark: SparkSession, landing: str, state_root: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Read the games files that landed since the last call; returns the last line of every game and folder seen so far."""
    stored, schema = f"{state_root.rstrip('/')}/game_days", FEEDS["games"][2]

    last = F.max(F.struct("line_no", "officialDate", "codedGameState")).alias("last")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*UNIT).agg(last).write.mode("overwrite").parquet(f"{stored}/batch={batch_id}")

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).option("basePath", landing_path(landing, "games"))
              .parquet(landing_path(landing, "games")))
    progress = f"{state_root.rstrip('/')}/game_days_progress"
    stream.writeStream.foreachBatch(store).option("checkpointLocation", progress).trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(stored).groupBy(*UNIT).agg(F.max("last").alias("last")).select(*UNIT, "last.*")


def overdue_games(game_days: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """``(gamepk, alert_date, officialdate, codedgamestate, settled_date)`` of every game that was ever overdue.

    A game's line holds from its folder's day until the next folder with the game. The game is overdue on a day more than
    ``max_lag_days`` after the official date in that line, unless the line is final or cancelled. ``alert_date`` is the first such
    day up to the latest folder, and ``settled_date`` the first later day with a final or cancelled line. Dates that don't convert
    are never overdue.
    """
    latest = game_days.agg(F.max("snapshot_date")).first()[0]
    by_day = Window.partitionBy("gamePk").orderBy("snapshot_date")
    settled = F.coalesce(F.col("codedGameState").isin(*SETTLED), F.lit(False))
    later = F.min(F.when(settled, F.col("snapshot_date"))).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    held = game_days.select(
        F.col("gamePk").alias("gamepk"), parse_game_date("officialDate").alias("officialdate"), F.col("codedGameState").alias("codedgamestate"), "snapshot_date",
        settled.alias("settled"), later.alias("settled_date"), F.coalesce(F.date_sub(F.lead("snapshot_date").over(by_day), 1), F.lit(latest)).alias("until"))
    overdue = held.where("not settled and officialdate is not null").withColumn(
        "alert_date", F.greatest("snapshot_date", F.date_add("officialdate", max_lag_days + 1))).where("alert_date <= until")
    first = F.min(F.struct("alert_date", "officialdate", "codedgamestate", "settled_date")).alias("first")
    return overdue.groupBy("gamepk").agg(first).select("gamepk", "first.*")


def overdue_game_alerts(spark: SparkSession, landing: str, state_root: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Take in what has landed and return all alerts; calling it again carries on from there."""
    return overdue_games(collect_game_days(spark, landing, state_root, max_files_per_trigger))
