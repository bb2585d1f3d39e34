"""The ``game`` table and the game-level relations derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.functions.scalar import parse_game_date, parse_game_time
from ballpark.operators import quality as Q
from ballpark.operators.manifest import GAME_UNIT, distinct_lines, merged_by_game, restrict_to_manifest
from ballpark.schemas import GAME

def typed_game_lines(lines: DataFrame) -> DataFrame:
    """Games-file lines with lower-cased names and converted date columns.

    ``gamedate`` is the ISO-8601 instant of ``gameDate`` and ``officialdate``
    the date of ``officialDate``; texts that do not convert become null and
    their raw text is kept for the type check. All other values are as given.
    """
    return lines.select(
        F.col("gamePk").alias("gamepk"),
        parse_game_time("gameDate").alias("gamedate"),
        parse_game_date("officialDate").alias("officialdate"),
        F.col("sportId").alias("sportid"),
        F.col("gameType").alias("gametype"),
        F.col("codedGameState").alias("codedgamestate"),
        F.col("detailedState").alias("detailedstate"),
        "awayteamid",
        "awayteamname",
        "awayteamscore",
        "hometeamid",
        "hometeamname",
        "hometeamscore",
        "venueid",
        "venuename",
        F.col("scheduledInnings").alias("scheduledinnings"),
        F.col("gameDate").alias("_gamedate_text"),
        F.col("officialDate").alias("_officialdate_text"),
        F.col("snapshot_date").alias("_snapshot_date"),
        F.col("line_no").alias("_line_no"),
        *[c for c in lines.columns if c == "_key_rows"],
    )


def winning_game_lines(game_feed: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Each game's distinct lines in its winning folder, with ``_key_rows``.

    Copies are removed first (combined map-side). Without a manifest the
    winning folder is then found with a window over the game.
    """
    lines = distinct_lines(game_feed)
    if manifest is None:
        w = Window.partitionBy("gamePk")
        lines = lines.withColumn("_win", F.max("snapshot_date").over(w)).filter(
            F.col("snapshot_date") == F.col("_win")
        ).drop("_win")
        unit = ["gamePk"]
    else:
        lines = restrict_to_manifest(lines, manifest)
        unit = GAME_UNIT
    return lines.withColumn("_key_rows", F.count("*").over(Window.partitionBy(*unit)))


def game_candidates(game_feed: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Candidate ``game`` rows with their violations and the game-level verdict."""
    typed = typed_game_lines(winning_game_lines(game_feed, manifest))
    checks = Q.contract_checks(GAME)
    checks += [
        Q.Check(
            F.col("_gamedate_text").isNotNull() & F.col("gamedate").isNull(),
            "bad_value", "gamedate", F.col("_gamedate_text"),
        ),
        Q.Check(
            F.col("_officialdate_text").isNotNull() & F.col("officialdate").isNull(),
            "bad_value", "officialdate", F.col("_officialdate_text"),
        ),
        Q.Check(F.col("_key_rows") > 1, "primary_key"),
    ]
    annotated = Q.with_violations(typed, checks)
    return Q.flag_rejected_games(annotated, ["gamepk", "_snapshot_date"])


def build_game(game_feed: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """The ``game`` table: the latest snapshot line of every game, in any state.

    A game is left out when its winning folder holds it on two lines, a date
    does not convert, a required value is null or a string is too long.
    """
    return Q.accepted_rows(game_candidates(game_feed, manifest), GAME)


# ---------------------------------------------------------------------------
# Game-level relations over the game table
# ---------------------------------------------------------------------------

def filter_game_type(game: DataFrame, gametype: str | None) -> DataFrame:
    """Exact, case-sensitive game-type filter; ``None`` keeps every type."""
    return game if gametype is None else game.filter(F.col("gametype") == F.lit(gametype))


def scored(game: DataFrame) -> Column:
    return F.col("awayteamscore").isNotNull() & F.col("hometeamscore").isNotNull()


def decided(game: DataFrame | None = None) -> Column:
    """Both scores present and different; ties and missing scores drop out."""
    return (F.col("hometeamscore") > F.col("awayteamscore")) | (F.col("awayteamscore") > F.col("hometeamscore"))


def filter_decided_games(game: DataFrame) -> DataFrame:
    return game.filter(decided())


def game_winners(game: DataFrame) -> DataFrame:
    """``(gamepk, team_id, team_name)``: the winner of every decided game.

    The home and away branches are disjoint, so one pass with a conditional
    replaces a union of two filtered scans.
    """
    home_won = F.col("hometeamscore") > F.col("awayteamscore")
    return merged_by_game(filter_decided_games(game).select(
        "gamepk",
        F.when(home_won, F.col("hometeamid")).otherwise(F.col("awayteamid")).alias("team_id"),
        F.when(home_won, F.col("hometeamname")).otherwise(F.col("awayteamname")).alias("team_name"),
    ))


def game_losers(game: DataFrame) -> DataFrame:
    """``(gamepk, team_id, team_name)``: the loser of every decided game."""
    home_won = F.col("hometeamscore") > F.col("awayteamscore")
    return merged_by_game(filter_decided_games(game).select(
        "gamepk",
        F.when(home_won, F.col("awayteamid")).otherwise(F.col("hometeamid")).alias("team_id"),
        F.when(home_won, F.col("awayteamname")).otherwise(F.col("hometeamname")).alias("team_name"),
    ))


def team_sides(game: DataFrame, *extra: str) -> DataFrame:
    """One row per (game, side): the team's id, name, own and opponent's score.

    ``side`` is ``home`` or ``away``. Each game appears twice, which turns
    per-team questions into a plain group-by on ``team_id``.
    """
    home = F.struct(
        F.lit("home").alias("side"),
        F.col("hometeamid").alias("team_id"),
        F.col("hometeamname").alias("team_name"),
        F.col("awayteamid").alias("opponent_id"),
        F.col("hometeamscore").alias("runs_for"),
        F.col("awayteamscore").alias("runs_against"),
    )
    away = F.struct(
        F.lit("away").alias("side"),
        F.col("awayteamid").alias("team_id"),
        F.col("awayteamname").alias("team_name"),
        F.col("hometeamid").alias("opponent_id"),
        F.col("awayteamscore").alias("runs_for"),
        F.col("hometeamscore").alias("runs_against"),
    )
    return game.select("gamepk", *extra, F.explode(F.array(home, away)).alias("s")).select(
        "gamepk", *extra, "s.*"
    )


def side_outcome() -> Column:
    """``win``, ``loss``, ``tie`` or ``no_result`` of a team side."""
    rf, ra = F.col("runs_for"), F.col("runs_against")
    return (
        F.when(rf.isNull() | ra.isNull(), F.lit("no_result"))
        .when(rf > ra, F.lit("win"))
        .when(rf < ra, F.lit("loss"))
        .otherwise(F.lit("tie"))
    )
