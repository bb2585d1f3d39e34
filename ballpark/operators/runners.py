"""The ``runner_play`` table: normalised, flagged runner movements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.functions import bases as B
from ballpark.operators import quality as Q
from ballpark.operators.manifest import GAME_UNIT, restrict_to_manifest
from ballpark.schemas import RUNNER_PLAY

PLAY_RUNNER_KEY = ["atBatIndex", "playIndex", "runnerid"]
# Raw columns carried to the kept line of a (play, runner) key.
RUNNER_VALUE_COLUMNS = [
    "playId", "runnerfullName", "start", "end", "outBase", "isOut", "event", "movementReason",
]


def keep_last_line(lines: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Per ``(game, atBatIndex, playIndex, runnerid)`` keep the greatest ``line_no``.

    Written as a grouped ``max`` over ``struct(line_no, values…)`` rather than a
    ranking window: partial aggregation collapses repeated keys and identical
    copies on the map side, so a hot key cannot pile up in one task. Raw columns named in ``more`` are carried along.
    """
    last = F.max(F.struct("line_no", *RUNNER_VALUE_COLUMNS, *more)).alias("_last")
    return lines.groupBy(*GAME_UNIT, *PLAY_RUNNER_KEY).agg(last).select(
        *GAME_UNIT, *PLAY_RUNNER_KEY, "_last.*"
    )


def derive_movement(df: DataFrame) -> DataFrame:
    """Add normalised bases and flags to raw movement columns.

    ``endbase`` is the normalised out base for an out, else the normalised
    ``end``; ``reachedbase`` is the last base held safely. A null out flag
    counts as safe here, while ``is_out`` keeps its null.
    """
    return (
        df.withColumn("startbase", B.normalize_base("start"))
        .withColumn("endbase", B.resolve_end_base("outBase", "end", "isOut"))
        .withColumn("reachedbase", B.resolve_reached_base("endbase", "isOut"))
        .withColumn("is_risp", B.flag_risp("startbase"))
        .withColumn("is_firsttothird", B.flag_first_to_third("startbase", "endbase", "event"))
        .withColumn("is_secondtohome", B.flag_second_to_home("startbase", "endbase", "event"))
    )


def project_runner_columns(df: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Rename to the table's columns; ``eventtype`` comes from ``event``. Columns in ``more`` stay as they are."""
    return df.select(
        F.col("gamePk").alias("gamepk"),
        F.col("atBatIndex").alias("atbatindex"),
        F.col("playIndex").alias("playindex"),
        "runnerid",
        F.col("playId").alias("playid"),
        F.col("runnerfullName").alias("runnerfullname"),
        "startbase",
        "endbase",
        "reachedbase",
        F.col("isOut").alias("is_out"),
        F.col("event").alias("eventtype"),
        F.col("movementReason").alias("movementreason"),
        "is_risp",
        "is_firsttothird",
        "is_secondtohome",
        F.col("snapshot_date").alias("_snapshot_date"),
        F.col("line_no").alias("_line_no"),
        *more,
    )


def runner_candidates(runner_feed: DataFrame, manifest: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Candidate ``runner_play`` rows (after keep-last) with violations, and the raw columns in ``more``.

    Keep-last runs before the manifest join: its key holds the folder date, so
    the result is the same, and its partial aggregation collapses copies and
    superseded legs before any shuffle.
    """
    kept = project_runner_columns(derive_movement(restrict_to_manifest(keep_last_line(runner_feed, more), manifest)), more)
    annotated = Q.with_violations(kept, Q.contract_checks(RUNNER_PLAY))
    return Q.flag_rejected_games(annotated, ["gamepk", "_snapshot_date"])


def narrow_candidates(runner_feed: DataFrame, manifest: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """The game, folder, play and runner of every candidate ``runner_play`` row, with the verdict and ``columns`` made from that table's columns.

    Lines are checked before the last of each key is picked, so that only the key, ``columns`` and the verdict
    are shuffled, and not the names and texts of all movements.
    """
    key = RUNNER_PLAY.key
    lines = Q.with_violations(project_runner_columns(derive_movement(runner_feed)), Q.contract_checks(RUNNER_PLAY))
    last = F.max(F.struct("_line_no", Q.ROW_BAD, *columns)).alias("_last")
    kept = lines.withColumnRenamed("_snapshot_date", "snapshot_date").groupBy("snapshot_date", *key).agg(last)
    return Q.flag_rejected_games(restrict_to_manifest(kept, manifest).select("snapshot_date", *key, "_last.*"), GAME_UNIT)


def checked_movements(runner_feed: DataFrame, manifest: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """The game, play and runner of every ``runner_play`` row, with ``columns`` made from that table's columns."""
    rows = narrow_candidates(runner_feed, manifest, columns)
    return rows.where(~F.col(Q.REJECTED)).drop("snapshot_date", "_line_no", Q.ROW_BAD, Q.REJECTED)


def steal_candidates(runner_feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """The candidate ``runner_play`` rows with a steal, successful or not, and those that break a rule."""
    steal = B.is_steal_reason("movementreason")
    values = [F.when(steal, F.col(c)).alias(c) for c in ("runnerfullname", "movementreason", "is_out")]
    rows = narrow_candidates(runner_feed, manifest, [F.col(Q.VIOLATIONS), *values])
    return rows.where(F.col("movementreason").isNotNull() | F.col(Q.ROW_BAD)).withColumnRenamed("snapshot_date", "_snapshot_date")


def build_runner_play(runner_feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """The ``runner_play`` table of each game's winning folder."""
    return Q.accepted_rows(runner_candidates(runner_feed, manifest), RUNNER_PLAY)


def runner_counters(runner_play: DataFrame, *more: Column) -> DataFrame:
    """Per runner: plays, aggressive advances, steals, caught stealing, extra bases, and ``more`` aggregates.

    One pass with conditional counts; a null condition counts 0, so a steal
    reason with a null out flag is neither a steal nor caught.
    """
    return runner_play.groupBy("runnerid", "runnerfullname").agg(
        F.count("*").alias("total_plays"),
        F.count_if(B.aggressive_advance()).alias("aggressive_runs"),
        F.count_if(B.successful_steal()).alias("successful_stolen_bases"),
        F.count_if(B.caught_stealing()).alias("caught_stealing"),
        F.count_if(B.extra_base_on_single()).alias("extra_bases_on_singles"),
        F.count_if(B.extra_base_on_double()).alias("extra_bases_on_doubles"),
        *more,
    )
