"""Reference SQL (DuckDB dialect) for the three loaded tables.

These statements restate the table rules in plain SQL over the raw feed
views ``game_feed``, ``linescore_feed`` and ``runner_feed``, in a different
formulation from the Spark plans (a self-join instead of running windows, a
ranking instead of a grouped maximum). Tests run them next to the Spark
queries and compare results. ``with_tables(sql)`` prefixes a query over
``game``, ``linescore`` and ``runner_play`` with the table definitions.
"""

from __future__ import annotations

INSTANT_RE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"
DATE_RE = r"\d{4}-\d{2}-\d{2}"
UUID_RE = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"


def _norm(x: str) -> str:
    """SQL text of the base normalisation applied to column ``x``."""
    return (
        f"CASE WHEN {x} IS NULL OR {x} = '' THEN 'B' "
        f"WHEN contains({x}, '1') THEN '1B' WHEN contains({x}, '2') THEN '2B' "
        f"WHEN contains({x}, '3') THEN '3B' "
        f"WHEN contains(lower({x}), 'score') OR contains(lower({x}), 'home') THEN 'HM' "
        f"ELSE {x} END"
    )


MANIFEST_CTE = """
manifest AS (
    SELECT gamePk, max(snapshot_date) AS snapshot_date FROM game_feed GROUP BY gamePk
)"""

GAME_CTES = f"""
game_win AS (
    SELECT DISTINCT ON (f.snapshot_date, f.gamePk, f.line_no) f.*
    FROM game_feed f JOIN manifest m ON f.gamePk = m.gamePk AND f.snapshot_date = m.snapshot_date
),
game_typed AS (
    SELECT gamePk AS gamepk,
        CASE WHEN regexp_full_match(gameDate, '{INSTANT_RE}')
             THEN try_cast(gameDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS gamedate,
        CASE WHEN regexp_full_match(officialDate, '{DATE_RE}')
             THEN try_cast(officialDate AS DATE) END AS officialdate,
        sportId AS sportid, gameType AS gametype, codedGameState AS codedgamestate,
        detailedState AS detailedstate, awayteamid, awayteamname, awayteamscore,
        hometeamid, hometeamname, hometeamscore, venueid, venuename,
        scheduledInnings AS scheduledinnings,
        gameDate AS gamedate_text, officialDate AS officialdate_text,
        count(*) OVER (PARTITION BY gamePk) AS key_rows
    FROM game_win
),
game_cand AS (
    SELECT *,
        (gamedate IS NULL OR officialdate IS NULL OR sportid IS NULL OR gametype IS NULL
         OR codedgamestate IS NULL OR detailedstate IS NULL OR awayteamid IS NULL
         OR awayteamname IS NULL OR hometeamid IS NULL OR hometeamname IS NULL
         OR venueid IS NULL OR venuename IS NULL OR scheduledinnings IS NULL
         OR length(gametype) > 1 OR length(codedgamestate) > 10 OR length(detailedstate) > 50
         OR length(awayteamname) > 100 OR length(hometeamname) > 100 OR length(venuename) > 100
         OR key_rows > 1) AS bad
    FROM game_typed
),
game AS (
    SELECT gamepk, gamedate, officialdate, sportid, gametype, codedgamestate, detailedstate,
        awayteamid, awayteamname, awayteamscore, hometeamid, hometeamname, hometeamscore,
        venueid, venuename, scheduledinnings
    FROM game_cand WHERE gamepk NOT IN (SELECT gamepk FROM game_cand WHERE bad)
)"""

LINESCORE_CTES = """
ls_win AS (
    SELECT DISTINCT ON (f.snapshot_date, f.gamePk, f.line_no) f.*
    FROM linescore_feed f JOIN manifest m ON f.gamePk = m.gamePk AND f.snapshot_date = m.snapshot_date
),
ls_teams AS (
    SELECT gamePk, count(DISTINCT battingteamid) + max(CASE WHEN battingteamid IS NULL THEN 1 ELSE 0 END) AS team_count,
        count(*) AS half_innings
    FROM ls_win GROUP BY gamePk
),
ls_two AS (
    SELECT w.*, row_number() OVER (PARTITION BY w.gamePk ORDER BY w.inning NULLS LAST, w.half NULLS LAST, w.line_no) AS pos
    FROM ls_win w JOIN ls_teams t ON w.gamePk = t.gamePk WHERE t.team_count = 2
),
ls_cand AS (
    SELECT r.gamePk AS gamepk, r.line_no, r.inning, r.half, r.battingteamid, r.runs, r.hits,
        r.errors, r.leftOnBase AS leftonbase,
        CASE WHEN count(e.line_no) FILTER (WHERE e.battingteamid IS NOT DISTINCT FROM r.battingteamid AND e.runs IS NULL) = 0
             THEN coalesce(sum(e.runs) FILTER (WHERE e.battingteamid IS NOT DISTINCT FROM r.battingteamid), 0) END
            AS battingteam_score,
        CASE WHEN count(e.line_no) FILTER (WHERE e.runs IS NULL) = 0
             THEN coalesce(sum(e.runs) FILTER (WHERE e.battingteamid IS NOT DISTINCT FROM r.battingteamid), 0)
                - coalesce(sum(e.runs) FILTER (WHERE e.battingteamid IS DISTINCT FROM r.battingteamid), 0) END
            AS battingteam_score_diff
    FROM ls_two r LEFT JOIN ls_two e
        ON e.gamePk = r.gamePk AND e.pos < r.pos
    GROUP BY r.gamePk, r.line_no, r.inning, r.half, r.battingteamid, r.runs, r.hits, r.errors, r.leftOnBase
),
ls_flag AS (
    SELECT *, count(*) OVER (PARTITION BY gamepk, inning, half) AS key_rows FROM ls_cand
),
ls_bad AS (
    SELECT DISTINCT gamepk FROM ls_flag
    WHERE inning IS NULL OR half IS NULL OR battingteamid IS NULL OR battingteam_score IS NULL
        OR battingteam_score_diff IS NULL OR key_rows > 1
),
linescore AS (
    SELECT gamepk, inning, half, battingteamid, runs, hits, errors, leftonbase,
        CAST(battingteam_score AS INTEGER) AS battingteam_score,
        CAST(battingteam_score_diff AS INTEGER) AS battingteam_score_diff
    FROM ls_flag WHERE gamepk NOT IN (SELECT gamepk FROM ls_bad)
)"""

RUNNER_CTES = f"""
rn_win AS (
    SELECT DISTINCT ON (f.snapshot_date, f.gamePk, f.line_no) f.*
    FROM runner_feed f JOIN manifest m ON f.gamePk = m.gamePk AND f.snapshot_date = m.snapshot_date
),
rn_last AS (
    SELECT * FROM rn_win
    QUALIFY row_number() OVER (PARTITION BY gamePk, atBatIndex, playIndex, runnerid ORDER BY line_no DESC) = 1
),
rn_bases AS (
    SELECT *, coalesce(isOut, false) AS out_flag, {_norm('start')} AS startbase,
        CASE WHEN coalesce(isOut, false) THEN {_norm('outBase')} ELSE {_norm('"end"')} END AS endbase,
        coalesce(contains(lower(event), 'home run') OR contains(lower(event), 'homerun'), false) AS hr
    FROM rn_last
),
rn_cand AS (
    SELECT gamePk AS gamepk, atBatIndex AS atbatindex, playIndex AS playindex, runnerid,
        playId AS playid, runnerfullName AS runnerfullname, startbase, endbase,
        CASE WHEN NOT out_flag THEN endbase
             WHEN endbase = '2B' THEN '1B' WHEN endbase = '3B' THEN '2B' WHEN endbase = 'HM' THEN '3B'
             ELSE 'B' END AS reachedbase,
        isOut AS is_out, event AS eventtype, movementReason AS movementreason,
        startbase IN ('2B', '3B') AS is_risp,
        startbase = '1B' AND endbase = '3B' AND NOT hr AS is_firsttothird,
        startbase = '2B' AND endbase = 'HM' AND NOT hr AS is_secondtohome
    FROM rn_bases
),
rn_bad AS (
    SELECT DISTINCT gamepk FROM rn_cand
    WHERE atbatindex IS NULL OR playindex IS NULL OR runnerid IS NULL OR runnerfullname IS NULL
        OR eventtype IS NULL OR length(startbase) > 2 OR length(endbase) > 2 OR length(reachedbase) > 2
        OR length(eventtype) > 50 OR length(movementreason) > 50 OR length(runnerfullname) > 100
        OR (playid IS NOT NULL AND NOT regexp_full_match(playid, '{UUID_RE}'))
),
runner_play AS (
    SELECT * FROM rn_cand WHERE gamepk NOT IN (SELECT gamepk FROM rn_bad)
)"""

TABLE_CTES = ",".join([MANIFEST_CTE, GAME_CTES, LINESCORE_CTES, RUNNER_CTES])


def with_tables(query: str) -> str:
    """Prefix ``query`` (which may start with its own ``WITH`` items after a
    comma) with the definitions of ``game``, ``linescore`` and ``runner_play``."""
    body = query.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {TABLE_CTES},\n{body[5:]}"
    return f"WITH {TABLE_CTES}\n{body}"


GAME_SQL = with_tables("SELECT * FROM game")
LINESCORE_SQL = with_tables("SELECT * FROM linescore")
RUNNER_PLAY_SQL = with_tables("SELECT * FROM runner_play")
