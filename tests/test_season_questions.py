"""The season questions on a few made-up games whose answers are worked out by hand."""

import pytest

from ballpark.operators.innings import winner_max_deficit
from ballpark.plans import teams
from ballpark.plans.tables import build_season
from tests.feeds import game_line, innings_lines, make_feeds, runner_line


@pytest.fixture(scope="module")
def built(spark):
    """Club 1 wins games 1 (from 0-3 down) and 2, club 2 wins 3 (from 0-1 down) and spring game 4; game 5 is a tie."""
    scores = {1: (4, 3), 2: (5, 1), 3: (1, 2), 4: (0, 1), 5: (2, 2)}
    games = [game_line(g, line_no=g, scores=s, gametype="S" if g == 4 else "R") for g, s in scores.items()]
    halves = [
        row for g, away, home in ((1, [0, 4], [3, 0]), (2, [5, 0], [1, 0]), (3, [1, 0], [0, 2]), (4, [0, 0], [0, 1]), (5, [2, 0], [2, 0]))
        for row in innings_lines(g, away, home, start_line=10 * g)
    ]
    steal = {"start": "1B", "end": "2B", "event": "Stolen Base 2B"}
    runners = [runner_line(1, i, 0, 50, i + 1, reason="r_stolen_base_2b", **steal) for i in range(33)]
    runners += [
        runner_line(1, 40, 0, 50, 41, reason="STOLEN BASE", **steal),  # a blank is as good as an underscore
        runner_line(1, 41, 0, 50, 42, reason="r_stolen_base_2b", is_out=None, **steal),  # unknown outcome: not counted
        runner_line(4, 42, 0, 50, 43, reason="r_stolen_base_2b", **steal),  # spring game
        runner_line(2, 43, 0, 50, 44, reason="r_stolen_base_2b", **steal),  # the 35th
        runner_line(1, 60, 0, 60, 61, start="1B", end="3B"),
        runner_line(1, 61, 0, 60, 62, start="2B", end="score"),
        runner_line(1, 62, 0, 60, 63, start="1B", end="score", event="Double"),
        runner_line(1, 63, 0, 60, 64, start="1B", out_base="4B", is_out=True, event="Double"),  # out at home: reached third
        runner_line(1, 64, 0, 60, 65, start="1B", end="2B"),
    ]
    return build_season(make_feeds(spark, games, halves, runners))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_team_season_summary(built):
    got = {r.team_id: (r.wins, r.losses, r.ties, r.runs_scored, r.runs_allowed, r.comeback_wins, r.walk_off_wins)
           for r in teams.team_season_summary(built.game, built.linescore).collect()}
    assert got == {1: (2, 2, 1, 12, 9, 1, 0), 2: (2, 2, 1, 9, 12, 1, 2)}
