"""Ratings and the base replay against plain Python over whole tables, step by step."""

import os
from collections import defaultdict
from fractions import Fraction

import pytest

from ballpark.plans import jobs, ratings
from ballpark.plans.tables import build_season
from ballpark.sources.feeds import read_feeds
from tests.feeds import game_line, make_feeds


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def season(spark, data_root, request):
    """The folder, its tables as rows, and the appearances of each half in order with the movements of each."""
    folder = os.path.join(data_root, request.param)
    build = build_season(read_feeds(spark, folder))
    moves = defaultdict(list)
    for row in build.runner_play.collect():
        moves[row.gamepk, row.atbatindex].append(row)
    known, halves = {game for game, _ in moves}, defaultdict(list)
    for row in sorted(jobs._appearances(spark, folder, build).collect(), key=lambda r: r.atbatindex):
        if row.inning is not None and row.half is not None and row.gamepk in known:
            halves[row.gamepk, row.inning, row.half].append(row)
    return spark, folder, build, halves, moves


def bases(row):
    return None if row.onBase is None else "".join(sorted({b for b in row.onBase if b}))


def runs(moves, row):
    return sum(m.reachedbase == "HM" for m in moves.get((row.gamepk, row.atbatindex), []))


def test_base_replay_follows_every_movement(season):
    spark, folder, _, halves, moves = season
    expected = set()
    for rows in halves.values():
        taken = None
        for row in rows:
            if taken is not None and row.onBase is not None and "".join(sorted(taken)) != bases(row):
                expected.add((row.gamepk, row.atbatindex, row.inning, row.half, "".join(sorted(taken)), bases(row)))
            taken = set(row.onBase) if row.onBase is not None else taken or set()
            plays = defaultdict(list)
            for move in moves.get((row.gamepk, row.atbatindex), []):
                plays[move.playindex].append(move)
            for _, together in sorted(plays.items(), key=lambda play: (play[0] is not None, play[0])):
                taken -= {m.startbase for m in together}
                taken |= {m.endbase for m in together if not m.is_out and m.endbase in ("1B", "2B", "3B")}
    assert {tuple(r) for r in jobs.base_state_replay(spark, folder).collect()} == expected


def test_run_values_and_chain_follow_each_half(season):
    spark, folder, _, halves, moves = season
    finished = [rows for rows in halves.values() if any(r.outsAfter == 3 for r in rows)]
    coming = defaultdict(list)
    for rows in finished:
        for at, row in enumerate(rows):
            if row.outsBefore is not None and row.onBase is not None:
                coming[row.outsBefore, bases(row)].append(sum(runs(moves, r) for r in rows[at:]))
    worth = {state: sum(found) / len(found) for state, found in coming.items()}
    value, count = defaultdict(float), defaultdict(int)
    for rows in finished:
        for row, after in zip(rows, [*rows[1:], None], strict=True):
            ends = [worth.get((r.outsBefore, bases(r))) if r else 0 for r in (row, after)]
            if None not in ends:
                for role, player, sign in (("batter", row.batterid, 1), ("pitcher", row.pitcherid, -1)):
                    if player is not None:
                        value[role, player] += sign * (runs(moves, row) + ends[1] - ends[0])
                        count[role, player] += 1
    got = {(r.role, r.playerid): r for r in jobs.player_run_values(spark, folder).collect()}
    assert {key: r.appearances for key, r in got.items()} == count
    assert all(r.run_value == pytest.approx(value[key], abs=1e-4) for key, r in got.items())

    usable = [rows for rows in finished if rows[-1].outsAfter == 3 and all(r.outsBefore is not None and r.onBase is not None for r in rows)]
    chain = {(r.outs, r.bases): r for r in jobs.run_expectancy_chain(spark, folder).collect()}
    found = defaultdict(list)
    for rows in usable:
        for row, after in zip(rows, [*rows[1:], None], strict=True):
            next_state = chain[after.outsBefore, bases(after)] if after else None
            found[row.outsBefore, bases(row)].append((runs(moves, row) + (next_state.expected_runs if next_state else 0), 1 + (next_state.expected_batters if next_state else 0)))
    assert found.keys() == chain.keys()
    for state, outcomes in found.items():  # the solution reproduces itself
        assert chain[state].appearances == len(outcomes)
        assert chain[state].expected_runs == pytest.approx(sum(r for r, _ in outcomes) / len(outcomes))
        assert chain[state].expected_batters == pytest.approx(sum(b for _, b in outcomes) / len(outcomes))


def test_comeback_odds_compare_exact_shares(season):
    spark, folder, build, _, _ = season
    winners = {r.gamepk: r.hometeamid if r.hometeamscore > r.awayteamscore else r.awayteamid for r in build.game.collect()
               if None not in (r.hometeamscore, r.awayteamscore) and r.hometeamscore != r.awayteamscore}
    halves = [r for r in build.linescore.collect() if r.gamepk in winners]
    won = defaultdict(list)
    for r in halves:
        won[r.inning, r.half, r.battingteam_score_diff].append(winners[r.gamepk] == r.battingteamid)
    lowest = {}
    for r in halves:
        outcomes, bats = won[r.inning, r.half, r.battingteam_score_diff], winners[r.gamepk] == r.battingteamid
        margin = r.battingteam_score_diff if bats or r.battingteam_score_diff is None else -r.battingteam_score_diff
        chance = (Fraction(outcomes.count(bats), len(outcomes)), -r.inning, -r.half, margin)
        lowest[r.gamepk] = min(lowest.get(r.gamepk, chance), chance, key=lambda c: c[:3])
    got = {r.gamepk: (r.team_id, r.inning, r.half, r.margin, r.lowest_chance) for r in jobs.comeback_odds(spark, folder).collect()}
    assert got == {g: (winners[g], -inning, -half, margin, float(chance)) for g, (chance, inning, half, margin) in lowest.items()}


def test_team_strength_explains_the_results(season):
    spark, folder, build, _, _ = season
    strength = {r.team_id: r for r in jobs.team_strength(spark, folder).collect()}
    wins, expected = defaultdict(int), defaultdict(float)
    for r in build.game.where("gametype = 'R' and hometeamscore <> awayteamscore and hometeamid <> awayteamid").collect():
        wins[r.hometeamid if r.hometeamscore > r.awayteamscore else r.awayteamid] += 1
        for team, other in ((r.hometeamid, r.awayteamid), (r.awayteamid, r.hometeamid)):
            expected[team] += strength[team].strength / (strength[team].strength + strength[other].strength)
    assert strength.keys() == expected.keys()
    for team, r in strength.items():  # at the maximum, every team has won as often as its strength makes likely
        assert r.wins == wins[team]
        assert r.wins + 1 == pytest.approx(expected[team] + 2 * r.strength / (1 + r.strength), abs=1e-6)


def test_strength_of_a_team_that_won_its_only_game(spark):
    """Winner and loser have strengths s and 1 / s, at which the winner could expect the two wins that it is credited with."""
    game = build_season(make_feeds(spark, [game_line(1, scores=(5, 2))])).game
    found = sorted(r.strength for r in ratings.team_strength(game).collect())
    assert found[0] * found[1] == pytest.approx(1)
    s = found[1]
    assert 2 == pytest.approx(s * s / (s * s + 1) + 2 * s / (1 + s))
    assert ratings.team_strength(game.limit(0)).count() == 0
