"""Declared schemas of the raw feeds and contracts of the three loaded tables.

Feeds are always read with these schemas; nothing is inferred. A table
contract names the output columns with their types, the columns that must not
be null, the length limits of strings and the primary key. The load checks
(:mod:`ballpark.operators.quality`) are driven by these contracts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Raw feeds: one row per CSV line of a daily snapshot folder, with the folder
# date (``snapshot_date``) and the line position in that day's file
# (``line_no``, 1 = first data line) added at the scan.
# ---------------------------------------------------------------------------

GAME_CSV_COLUMNS = T.StructType([
    T.StructField("gamePk", T.LongType()),
    T.StructField("gameDate", T.StringType()),
    T.StructField("officialDate", T.StringType()),
    T.StructField("sportId", T.IntegerType()),
    T.StructField("gameType", T.StringType()),
    T.StructField("codedGameState", T.StringType()),
    T.StructField("detailedState", T.StringType()),
    T.StructField("awayteamid", T.IntegerType()),
    T.StructField("awayteamname", T.StringType()),
    T.StructField("awayteamscore", T.IntegerType()),
    T.StructField("hometeamid", T.IntegerType()),
    T.StructField("hometeamname", T.StringType()),
    T.StructField("hometeamscore", T.IntegerType()),
    T.StructField("venueid", T.IntegerType()),
    T.StructField("venuename", T.StringType()),
    T.StructField("scheduledInnings", T.IntegerType()),
])

LINESCORE_CSV_COLUMNS = T.StructType([
    T.StructField("gamePk", T.LongType()),
    T.StructField("inning", T.IntegerType()),
    T.StructField("half", T.IntegerType()),
    T.StructField("battingteamid", T.IntegerType()),
    T.StructField("runs", T.IntegerType()),
    T.StructField("hits", T.IntegerType()),
    T.StructField("errors", T.IntegerType()),
    T.StructField("leftOnBase", T.IntegerType()),
])

RUNNER_CSV_COLUMNS = T.StructType([
    T.StructField("gamePk", T.LongType()),
    T.StructField("atBatIndex", T.IntegerType()),
    T.StructField("playIndex", T.IntegerType()),
    T.StructField("playId", T.StringType()),
    T.StructField("runnerid", T.LongType()),
    T.StructField("runnerfullName", T.StringType()),
    T.StructField("originBase", T.StringType()),
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("movementReason", T.StringType()),
    T.StructField("isOut", T.BooleanType()),
    T.StructField("outBase", T.StringType()),
    T.StructField("outNumber", T.StringType()),
    T.StructField("isScoringEvent", T.StringType()),
    T.StructField("rbi", T.StringType()),
    T.StructField("earned", T.StringType()),
    T.StructField("teamUnearned", T.StringType()),
    T.StructField("responsiblepitcherid", T.StringType()),
])

SNAPSHOT_COLUMNS = [
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("line_no", T.IntegerType()),
]


def _with_snapshot(columns: T.StructType) -> T.StructType:
    return T.StructType(list(columns.fields) + SNAPSHOT_COLUMNS)


GAME_FEED = _with_snapshot(GAME_CSV_COLUMNS)
LINESCORE_FEED = _with_snapshot(LINESCORE_CSV_COLUMNS)
RUNNER_FEED = _with_snapshot(RUNNER_CSV_COLUMNS)

PLATE_FEED = T.StructType([
    T.StructField("gamePk", T.LongType()),
    T.StructField("atBatIndex", T.IntegerType()),
    T.StructField("inning", T.IntegerType()),
    T.StructField("half", T.IntegerType()),
    T.StructField("batterid", T.LongType()),
    T.StructField("pitcherid", T.LongType()),
    T.StructField("onBase", T.ArrayType(T.StringType())),
    T.StructField("outsBefore", T.IntegerType()),
    T.StructField("outsAfter", T.IntegerType()),
    T.StructField("result", T.StringType()),
    *SNAPSHOT_COLUMNS,
])

# Feed name -> (table name used for parquet feeds, CSV file stem, schema).
FEEDS = {
    "games": ("game_feed", "games", GAME_FEED),
    "linescores": ("linescore_feed", "linescores", LINESCORE_FEED),
    "runners": ("runner_feed", "runners", RUNNER_FEED),
}

# Line identity inside the feeds: rows equal in these columns are copies.
LINE_KEY = ["snapshot_date", "gamePk", "line_no"]


# ---------------------------------------------------------------------------
# Loaded tables
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class TableContract:
    """Columns, required columns, length limits and key of a loaded table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    optional: frozenset[str] = frozenset()
    max_lengths: dict[str, int] = field(default_factory=dict)
    uuid_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]


GAME = TableContract(
    name="game",
    schema=T.StructType([
        T.StructField("gamepk", T.LongType()),
        T.StructField("gamedate", T.TimestampType()),
        T.StructField("officialdate", T.DateType()),
        T.StructField("sportid", T.IntegerType()),
        T.StructField("gametype", T.StringType()),
        T.StructField("codedgamestate", T.StringType()),
        T.StructField("detailedstate", T.StringType()),
        T.StructField("awayteamid", T.IntegerType()),
        T.StructField("awayteamname", T.StringType()),
        T.StructField("awayteamscore", T.IntegerType()),
        T.StructField("hometeamid", T.IntegerType()),
        T.StructField("hometeamname", T.StringType()),
        T.StructField("hometeamscore", T.IntegerType()),
        T.StructField("venueid", T.IntegerType()),
        T.StructField("venuename", T.StringType()),
        T.StructField("scheduledinnings", T.IntegerType()),
    ]),
    key=("gamepk",),
    optional=frozenset({"awayteamscore", "hometeamscore"}),
    max_lengths={
        "gametype": 1,
        "codedgamestate": 10,
        "detailedstate": 50,
        "awayteamname": 100,
        "hometeamname": 100,
        "venuename": 100,
    },
)

LINESCORE = TableContract(
    name="linescore",
    schema=T.StructType([
        T.StructField("gamepk", T.LongType()),
        T.StructField("inning", T.IntegerType()),
        T.StructField("half", T.IntegerType()),
        T.StructField("battingteamid", T.IntegerType()),
        T.StructField("runs", T.IntegerType()),
        T.StructField("hits", T.IntegerType()),
        T.StructField("errors", T.IntegerType()),
        T.StructField("leftonbase", T.IntegerType()),
        T.StructField("battingteam_score", T.IntegerType()),
        T.StructField("battingteam_score_diff", T.IntegerType()),
    ]),
    key=("gamepk", "inning", "half"),
    optional=frozenset({"runs", "hits", "errors", "leftonbase"}),
)

RUNNER_PLAY = TableContract(
    name="runner_play",
    schema=T.StructType([
        T.StructField("gamepk", T.LongType()),
        T.StructField("atbatindex", T.IntegerType()),
        T.StructField("playindex", T.IntegerType()),
        T.StructField("runnerid", T.LongType()),
        T.StructField("playid", T.StringType()),
        T.StructField("runnerfullname", T.StringType()),
        T.StructField("startbase", T.StringType()),
        T.StructField("endbase", T.StringType()),
        T.StructField("reachedbase", T.StringType()),
        T.StructField("is_out", T.BooleanType()),
        T.StructField("eventtype", T.StringType()),
        T.StructField("movementreason", T.StringType()),
        T.StructField("is_risp", T.BooleanType()),
        T.StructField("is_firsttothird", T.BooleanType()),
        T.StructField("is_secondtohome", T.BooleanType()),
    ]),
    key=("gamepk", "atbatindex", "playindex", "runnerid"),
    optional=frozenset({"playid", "is_out", "movementreason"}),
    max_lengths={
        "startbase": 2,
        "endbase": 2,
        "reachedbase": 2,
        "eventtype": 50,
        "movementreason": 50,
        "runnerfullname": 100,
    },
    uuid_columns=("playid",),
)

TABLES = {c.name: c for c in (GAME, LINESCORE, RUNNER_PLAY)}

#: The part of ``runner_play`` that tells who stole a base.
STEALS = T.StructType([f for f in RUNNER_PLAY.schema if f.name in ("gamepk", "runnerid", "runnerfullname", "movementreason", "is_out")])

# Quarantine reason labels, in the order they are reported.
