"""Ratings of teams, players and situations that weigh each result by what could be expected."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballpark.operators.games import filter_decided_games, filter_game_type, game_winners
from ballpark.plans.appearances import HALF, expected_runs, halves_with_runs
from ballpark.plans.teams import situation_odds
from ballpark.session import cut_lineage

STATE = ["outs", "bases"]


def comeback_odds(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """Per decided game with line scores, the smallest chance that the winner had at the start of any half-inning.

    ``margin`` is the winner's lead in that half, the latest one if several share the chance. Chances are those of
    :func:`ballpark.plans.teams.win_expectancy_table`, each as one division, so that equal shares are equal numbers.
    """
    halves = cut_lineage(linescore.join(game_winners(game), "gamepk").select(
        "gamepk", "team_id", "inning", "half", F.col("battingteam_score_diff").alias("ahead"), (F.col("battingteamid") == F.col("team_id")).alias("bats")), "halves")
    # The same situations recur in all seasons, so their table stays small.
    odds = F.broadcast(situation_odds(halves.withColumnRenamed("ahead", "margin"), F.col("bats")).select(
        F.col("inning").alias("_inning"), F.col("half").alias("_half"), F.col("margin").alias("_margin"), "situations", "batting_team_won"))
    same = F.col("inning").eqNullSafe(F.col("_inning")) & F.col("half").eqNullSafe(F.col("_half")) & F.col("ahead").eqNullSafe(F.col("_margin"))
    won = F.when(F.col("bats"), F.col("batting_team_won")).otherwise(F.col("situations") - F.col("batting_team_won"))
    lowest = F.min(F.struct(
        (won / F.col("situations")).alias("lowest_chance"), (-F.col("inning")).alias("inning"), (-F.col("half")).alias("half"),
        F.when(F.col("bats"), F.col("ahead")).otherwise(-F.col("ahead")).alias("margin"))).alias("at")
    return halves.join(odds, same).groupBy("gamepk", "team_id").agg(lowest).select(
        "gamepk", "team_id", (-F.col("at.inning")).alias("inning"), (-F.col("at.half")).alias("half"), "at.margin", "at.lowest_chance")


def player_run_values(appearances: DataFrame, runner_play: DataFrame) -> DataFrame:
    """Per batter and pitcher, by how many runs their appearances beat what was to be expected.

    An appearance is worth its runs and the expected runs of the situation it leaves, less those of the one it found.
    Appearances next to an unknown situation don't count. Pitchers get the negated sum.
    """
    rows = cut_lineage(halves_with_runs(appearances, runner_play).where("finished"), "finished_halves")
    worth = expected_runs(rows).select(*STATE, F.col("expected_runs").alias("worth"))
    order = Window.partitionBy(*HALF).orderBy("atbatindex")
    after = F.when(F.lead(F.lit(True)).over(order), F.lead("worth").over(order)).otherwise(0.0)
    valued = rows.join(worth, STATE, "left").withColumn("value", F.col("runs") + after - F.col("worth")).where("value is not null")
    sides = F.inline(F.array(
        F.struct(F.lit("batter").alias("role"), F.col("batterid").alias("playerid"), F.col("value").alias("won")),
        F.struct(F.lit("pitcher").alias("role"), F.col("pitcherid").alias("playerid"), (-F.col("value")).alias("won"))))
    return valued.select(sides).where("playerid is not null").groupBy("role", "playerid").agg(
        F.count("*").alias("appearances"), F.round(F.sum("won"), 4).alias("run_value"))


def run_expectancy_chain(appearances: DataFrame, runner_play: DataFrame) -> DataFrame:
    """Runs and batters still to come per number of outs and bases taken, from the odds of moving between situations.

    Only halves that ended with three outs and whose situations are all known count. Spark counts the moves; there are at most a
    few dozen situations, so the driver solves the equations between them.
    """
    half = Window.partitionBy(*HALF)
    order = half.orderBy("atbatindex")
    known = F.min(F.col("outs").isNotNull() & F.col("bases").isNotNull()).over(half)
    rows = halves_with_runs(appearances, runner_play).select(
        "*", known.alias("known"), F.max_by("outsAfter", "atbatindex").over(half).alias("outs_at_end"), F.lead(F.struct(*STATE)).over(order).alias("next"))
    moves = rows.where("known and outs_at_end = 3").groupBy(*STATE, "next").agg(F.count("*").alias("n"), F.sum("runs").alias("runs")).collect()
    states = sorted({(m["outs"], m["bases"]) for m in moves})
    place = {state: at for at, state in enumerate(states)}
    odds, totals = np.zeros((len(states), len(states))), np.zeros((len(states), 2))
    for move in moves:
        at = place[move["outs"], move["bases"]]
        totals[at] += move["n"], move["runs"]
        if move["next"]:
            odds[at, place[tuple(move["next"])]] += move["n"]
    count = totals[:, :1]
    solved = np.linalg.solve(np.eye(len(states)) - odds / count, np.c_[totals[:, 1:] / count, np.ones(len(states))]) if states else []
    found = [(*state, int(n), float(runs), float(batters)) for state, (n, _), (runs, batters) in zip(states, totals, solved, strict=True)]
    return appearances.sparkSession.createDataFrame(found, "outs int, bases string, appearances long, expected_runs double, expected_batters double")


def team_strength(game: DataFrame) -> DataFrame:
    """``(team_id, strength, games, wins)`` over regular-season games: a team of strength s beats one of strength t with chance s / (s + t).

    The strengths make all results together most likely, with one win and one loss more for every team against a side of
    strength 1. Spark counts the games of each pair of teams. Only these counts, as many as there are pairings, reach the driver,
    which finds the maximum by Newton's method.
    """
    won = F.col("hometeamscore") > F.col("awayteamscore")
    pairs = filter_decided_games(filter_game_type(game, "R")).where("hometeamid <> awayteamid").select(
        F.least("hometeamid", "awayteamid").alias("a"), F.greatest("hometeamid", "awayteamid").alias("b"),
        (won == (F.col("hometeamid") < F.col("awayteamid"))).alias("a_won")).groupBy("a", "b").agg(
        F.count("*").alias("games"), F.count_if("a_won").alias("wins")).collect()
    teams = sorted({team for pair in pairs for team in pair[:2]})
    place = {team: at for at, team in enumerate(teams)}
    games, wins = np.zeros((2, len(teams), len(teams)))
    for a, b, n, w in pairs:
        a, b = place[a], place[b]
        games[a, b] = games[b, a] = n
        wins[a, b], wins[b, a] = w, n - w
    level, step = np.zeros(len(teams)), np.ones(len(teams))  # logarithms of the strengths
    while len(teams) and np.abs(step).max() > 1e-12:
        chance, alone = 1 / (1 + np.exp(level - level[:, None])), 1 / (1 + np.exp(-level))
        slope = (wins - games * chance).sum(axis=1) + 1 - 2 * alone
        bend = games * chance * (1 - chance)
        step = np.linalg.solve(np.diag(bend.sum(axis=1) + 2 * alone * (1 - alone)) - bend, slope)
        level += step / max(1, np.abs(step).max())
    found = [(team, float(np.exp(s)), int(n), int(w)) for team, s, n, w in zip(teams, level, games.sum(axis=1), wins.sum(axis=1), strict=True)]
    return game.sparkSession.createDataFrame(found, "team_id int, strength double, games long, wins long")
