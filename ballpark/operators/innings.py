"""The ``linescore`` table: half-innings with the running score before each.

All per-game work runs on one hash partitioning of the game unit: the
two-team rule, the key check and both running windows are window functions
over the same partitions, so the feed is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.operators import quality as Q
from ballpark.operators.games import game_winners
from ballpark.operators.manifest import GAME_UNIT, distinct_lines, restrict_to_manifest
from ballpark.schemas import LINESCORE

# Order of a game's half-innings: inning, then half, as numbers, missing
# values last; repeated half-innings keep their line order.
def half_inning_order() -> list[Column]:
    return [F.col("inning").asc_nulls_last(), F.col("half").asc_nulls_last(), F.col("line_no").asc()]


def winning_linescore_lines(linescore_feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Distinct line-score lines of each game's winning folder, with team count.

    Copies are removed before anything is keyed by game, so repeated lines
    are combined map-side. ``_team_count`` counts distinct batting-team ids
    of the game, a null counting as one more value.
    """
    lines = restrict_to_manifest(distinct_lines(linescore_feed), manifest)
    w = Window.partitionBy(*GAME_UNIT)
    team_count = F.size(F.collect_set("battingteamid").over(w)) + F.max(
        F.col("battingteamid").isNull().cast("int")
    ).over(w)
    return lines.withColumn("_team_count", team_count)


def two_team_games(lines: DataFrame) -> DataFrame:
    """Lines of games whose line scores name exactly two batting teams."""
    return lines.filter(F.col("_team_count") == 2)


def running_scores(lines: DataFrame) -> DataFrame:
    """Add ``battingteam_score`` and ``battingteam_score_diff`` before each half.

    The score is the batting team's runs over its earlier halves, 0 in its
    first; the margin subtracts the other team's earlier runs. A null run
    count poisons what follows it: the team's later scores and all later
    margins are null. Both are guarded by null counts over the same frames.
    """
    before = (Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*GAME_UNIT).orderBy(*half_inning_order()).rowsBetween(*before)
    w_own = Window.partitionBy(*GAME_UNIT, "battingteamid").orderBy(*half_inning_order()).rowsBetween(*before)
    runs = F.col("runs")
    own_runs = F.coalesce(F.sum(runs).over(w_own), F.lit(0))
    own_nulls = F.coalesce(F.count_if(runs.isNull()).over(w_own), F.lit(0))
    all_runs = F.coalesce(F.sum(runs).over(w_all), F.lit(0))
    all_nulls = F.coalesce(F.count_if(runs.isNull()).over(w_all), F.lit(0))
    return (
        lines.withColumn("battingteam_score", F.when(own_nulls == 0, own_runs).cast("int"))
        .withColumn(
            "battingteam_score_diff",
            F.when(all_nulls == 0, F.lit(2) * own_runs - all_runs).cast("int"),
        )
    )


def linescore_candidates(linescore_feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Candidate ``linescore`` rows with violations and the game verdict.

    Games failing the two-team rule carry only the ``team_count`` violation;
    the others get scores, margins and the contract and key checks.
    """
    lines = winning_linescore_lines(linescore_feed, manifest)
    scored_lines = running_scores(lines).withColumn(
        "_key_rows", F.count("*").over(Window.partitionBy(*GAME_UNIT, "inning", "half"))
    )
    out = scored_lines.select(
        F.col("gamePk").alias("gamepk"),
        "inning",
        "half",
        "battingteamid",
        "runs",
        "hits",
        "errors",
        F.col("leftOnBase").alias("leftonbase"),
        "battingteam_score",
        "battingteam_score_diff",
        F.col("snapshot_date").alias("_snapshot_date"),
        F.col("line_no").alias("_line_no"),
        "_team_count",
        "_key_rows",
    )
    # Games failing the two-team rule report that rule only.
    two_teams = F.col("_team_count") == 2
    checks = [c.only_when(two_teams) for c in Q.contract_checks(LINESCORE)]
    checks += [
        Q.Check(two_teams & (F.col("_key_rows") > 1), "primary_key"),
        Q.Check(~two_teams, "team_count"),
    ]
    annotated = Q.with_violations(out, checks)
    return Q.flag_rejected_games(annotated, ["gamepk", "_snapshot_date"])


def build_linescore(linescore_feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """The ``linescore`` table: half-innings of each game's winning folder."""
    return Q.accepted_rows(linescore_candidates(linescore_feed, manifest), LINESCORE)


def winner_max_deficit(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """``(gamepk, team_id, team_name, max_deficit)`` of every decided game.

    The winner's least margin at the start of its own batting halves; negative
    means it trailed. Line scores are first reduced to one row per game and
    batting team (partial aggregation), then joined to the winners.
    """
    per_team = linescore.groupBy("gamepk", "battingteamid").agg(
        F.min("battingteam_score_diff").alias("max_deficit")
    )
    return join_winner_innings(per_team, game_winners(game)).select(
        "gamepk", "team_id", "team_name", F.col("max_deficit").cast("int").alias("max_deficit")
    )


def join_winner_innings(linescore: DataFrame, winners: DataFrame) -> DataFrame:
    """Line-score rows batted by the game's winner (join on game and team)."""
    ls = linescore.withColumnRenamed("gamepk", "_gamepk")
    return winners.join(
        ls, (winners.gamepk == ls._gamepk) & (winners.team_id == ls.battingteamid), "inner"
    ).drop("_gamepk")
