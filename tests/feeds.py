"""Small hand-built feeds for tests. All teams, players and ids are made up."""

from __future__ import annotations

import datetime as dt
import uuid

from ballpark.schemas import GAME_FEED, LINESCORE_FEED, RUNNER_FEED
from ballpark.sources.feeds import Feeds

D0 = dt.date(2025, 5, 1)


def game_line(gamepk, day=D0, line_no=1, away=(1, "Away Club"), home=(2, "Home Club"), scores=(3, 4),
              gametype="R", state=("F", "Final"), game_date=None, official=None, venue=(10, "Made-up Park"),
              innings=9):
    return {
        "gamePk": gamepk,
        "gameDate": game_date or f"{day.isoformat()}T19:05:00Z",
        "officialDate": official or day.isoformat(),
        "sportId": 1,
        "gameType": gametype,
        "codedGameState": state[0],
        "detailedState": state[1],
        "awayteamid": away[0],
        "awayteamname": away[1],
        "awayteamscore": scores[0],
        "hometeamid": home[0],
        "hometeamname": home[1],
        "hometeamscore": scores[1],
        "venueid": venue[0],
        "venuename": venue[1],
        "scheduledInnings": innings,
        "snapshot_date": day,
        "line_no": line_no,
    }


def half_line(gamepk, inning, half, team, runs, line_no, day=D0):
    return {
        "gamePk": gamepk, "inning": inning, "half": half, "battingteamid": team, "runs": runs,
        "hits": 0, "errors": 0, "leftOnBase": 0, "snapshot_date": day, "line_no": line_no,
    }


def innings_lines(gamepk, away_runs, home_runs, away=1, home=2, day=D0, start_line=1):
    """Interleaved half-innings; ``None`` in ``home_runs`` gives an unplayed half."""
    rows, n = [], start_line
    for i, (a, h) in enumerate(zip(away_runs, home_runs), start=1):
        rows.append(half_line(gamepk, i, 0, away, a, n, day)); n += 1
        rows.append(half_line(gamepk, i, 1, home, h, n, day)); n += 1
    return rows


def runner_line(gamepk, at_bat, play, runner, line_no, start=None, end=None, out_base=None, is_out=False,
                event="Single", reason=None, name=None, play_id=None, day=D0):
    return {
        "gamePk": gamepk, "atBatIndex": at_bat, "playIndex": play,
        "playId": play_id if play_id is not None else str(uuid.uuid5(uuid.NAMESPACE_OID, f"{gamepk}-{at_bat}-{play}")),
        "runnerid": runner, "runnerfullName": name or f"Runner {runner}", "originBase": start, "start": start,
        "end": end, "event": event, "eventType": (event or "").lower().replace(" ", "_"), "movementReason": reason,
        "isOut": is_out, "outBase": out_base, "outNumber": None, "isScoringEvent": None, "rbi": None,
        "earned": None, "teamUnearned": None, "responsiblepitcherid": None, "snapshot_date": day, "line_no": line_no,
    }


def make_feeds(spark, games, linescores=(), runners=()) -> Feeds:
    def frame(rows, schema):
        names = [f.name for f in schema.fields]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)

    return Feeds(frame(games, GAME_FEED), frame(linescores, LINESCORE_FEED), frame(runners, RUNNER_FEED))
