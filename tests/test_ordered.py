"""Ordered per-team operators against plain Python replays of the same rules."""

import os
from collections import defaultdict

import pytest

from ballpark.plans import teams
from ballpark.plans.tables import build_season
from ballpark.sources.feeds import read_feeds


@pytest.fixture(scope="module")
def games(spark, data_root):
    game = build_season(read_feeds(spark, os.path.join(data_root, "sf0.01"))).game
    rows = game.select("gamepk", "gamedate", "gametype", "hometeamid", "awayteamid", "hometeamscore",
                       "awayteamscore").collect()
    return game, sorted(rows, key=lambda r: (r.gamedate, r.gamepk))


def _decided(rows, gametype=None):
    return [r for r in rows if r.hometeamscore is not None and r.awayteamscore is not None
            and r.hometeamscore != r.awayteamscore and (gametype is None or r.gametype == gametype)]


def test_longest_win_streak_matches_replay(spark, games):
    game, rows = games
    best, cur = defaultdict(int), defaultdict(int)
    teams_r = {t for r in rows if r.gametype == "R" for t in (r.hometeamid, r.awayteamid)}
    for r in _decided(rows, "R"):
        for team, won in ((r.hometeamid, r.hometeamscore > r.awayteamscore),
                          (r.awayteamid, r.awayteamscore > r.hometeamscore)):
            cur[team] = cur[team] + 1 if won else 0
            best[team] = max(best[team], cur[team])
    expected = sorted((t, best[t]) for t in teams_r)
    assert sorted(tuple(r) for r in teams.longest_win_streak(game).collect()) == expected


def test_rolling_form_matches_replay(spark, games):
    game, rows = games
    history = defaultdict(list)
    expected = []
    for r in _decided(rows):
        for team, won in ((r.hometeamid, r.hometeamscore > r.awayteamscore),
                          (r.awayteamid, r.awayteamscore > r.hometeamscore)):
            history[team].append(won)
            last = history[team][-10:]
            expected.append((team, r.gamepk, len(last), sum(last)))
    got = [(r.team_id, r.gamepk, r.window_games, r.last10_wins) for r in teams.team_rolling_form(game).collect()]
    assert sorted(got) == sorted(expected)
