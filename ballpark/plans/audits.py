"""Audits of the raw feeds: deliveries, revisions, orphans and dirty values.

These read the feeds directly (and the manifest) to explain what the load
keeps and drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.functions.scalar import parse_game_date, parse_game_time
from ballpark.operators.manifest import GAME_UNIT, distinct_lines, latest_snapshot, restrict_to_manifest
from ballpark.operators.relational import union_batches
from ballpark.operators.runners import PLAY_RUNNER_KEY
from ballpark.plans.tables_sql import with_tables
from ballpark.sources.feeds import Feeds

def snapshot_manifest(game_feed: DataFrame) -> DataFrame:
    """``(gamepk, snapshot_date, folders, lines)``: winning folder of every game."""
    lines = distinct_lines(game_feed.select("gamePk", "snapshot_date", "line_no"))
    return lines.groupBy(F.col("gamePk").alias("gamepk")).agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.countDistinct("snapshot_date").alias("folders"),
        F.count("*").alias("lines"),
    )


def feed_inventory(feeds: Feeds) -> DataFrame:
    """``(feed, snapshot_date, lines, repeated_lines, games, winning_games)``."""
    manifest = latest_snapshot(feeds.games).withColumnRenamed("snapshot_date", "_win")
    parts = []
    for label, feed in (("games", feeds.games), ("linescores", feeds.linescores), ("runners", feeds.runners)):
        copies = feed.groupBy("snapshot_date", "gamePk", "line_no").agg(F.count("*").alias("_copies"))
        flagged = copies.join(manifest, "gamePk", "left").withColumn(
            "_wins", F.coalesce(F.col("_win") == F.col("snapshot_date"), F.lit(False))
        )
        parts.append(
            flagged.groupBy("snapshot_date")
            .agg(
                F.count("*").alias("lines"),
                F.count_if(F.col("_copies") > 1).alias("repeated_lines"),
                F.countDistinct("gamePk").alias("games"),
                F.countDistinct(F.when(F.col("_wins"), F.col("gamePk"))).alias("winning_games"),
            )
            .select(F.lit(label).alias("feed"), "*")
        )
    return union_batches(parts)


def approx_feed_game_counts(feeds: Feeds, rsd: float = 0.01) -> DataFrame:
    """``(feed, snapshot_date, approx_games)``: HyperLogLog++ estimate of the
    distinct games per feed and folder, one pass and no shuffle of game ids."""
    parts = [
        feed.groupBy("snapshot_date")
        .agg(F.approx_count_distinct("gamePk", rsd).cast("double").alias("approx_games"))
        .select(F.lit(label).alias("feed"), "snapshot_date", "approx_games")
        for label, feed in (("games", feeds.games), ("linescores", feeds.linescores), ("runners", feeds.runners))
    ]
    return union_batches(parts)


def orphan_child_lines(feeds: Feeds) -> DataFrame:
    """``(feed, gamepk, lines, folders, first_snapshot, last_snapshot)`` of child
    lines whose game id no games file holds."""
    known = feeds.games.select("gamePk").distinct()
    parts = []
    for label, feed in (("linescore", feeds.linescores), ("runner", feeds.runners)):
        lines = distinct_lines(feed.select("snapshot_date", "gamePk", "line_no")).join(known, "gamePk", "left_anti")
        parts.append(
            lines.groupBy(F.col("gamePk").alias("gamepk"))
            .agg(
                F.count("*").alias("lines"),
                F.countDistinct("snapshot_date").alias("folders"),
                F.min("snapshot_date").alias("first_snapshot"),
                F.max("snapshot_date").alias("last_snapshot"),
            )
            .select(F.lit(label).alias("feed"), "*")
        )
    return union_batches(parts)


def stale_child_lines(feeds: Feeds) -> DataFrame:
    """``(feed, gamepk, snapshot_date, lines, winning_snapshot)``: child lines of
    known games outside the game's winning folder."""
    manifest = latest_snapshot(feeds.games).withColumnRenamed("snapshot_date", "winning_snapshot")
    parts = []
    for label, feed in (("linescore", feeds.linescores), ("runner", feeds.runners)):
        lines = distinct_lines(feed.select("snapshot_date", "gamePk", "line_no")).join(manifest, "gamePk")
        parts.append(
            lines.filter(F.col("snapshot_date") != F.col("winning_snapshot"))
            .groupBy(F.col("gamePk").alias("gamepk"), "snapshot_date", "winning_snapshot")
            .agg(F.count("*").alias("lines"))
            .select(F.lit(label).alias("feed"), "gamepk", "snapshot_date", "lines", "winning_snapshot")
        )
    return union_batches(parts)


def games_without_children(game: DataFrame, feeds: Feeds) -> DataFrame:
    """``(gamepk, has_linescore, has_runners)`` of final games missing child lines
    in their winning folder."""
    manifest = latest_snapshot(feeds.games)

    def present(feed: DataFrame, name: str) -> DataFrame:
        return (
            restrict_to_manifest(feed.select(*GAME_UNIT), manifest)
            .select(F.col("gamePk").alias("gamepk"))
            .distinct()
            .withColumn(name, F.lit(True))
        )

    finals = game.filter(F.col("codedgamestate") == "F").select("gamepk")
    return (
        finals.join(present(feeds.linescores, "has_linescore"), "gamepk", "left")
        .join(present(feeds.runners, "has_runners"), "gamepk", "left")
        .select(
            "gamepk",
            F.coalesce("has_linescore", F.lit(False)).alias("has_linescore"),
            F.coalesce("has_runners", F.lit(False)).alias("has_runners"),
        )
        .filter(~F.col("has_linescore") | ~F.col("has_runners"))
    )


def two_team_rule_rejects(feeds: Feeds) -> DataFrame:
    """``(gamepk, team_count, half_innings)`` of games whose winning-folder line
    scores do not name exactly two batting teams."""
    lines = distinct_lines(restrict_to_manifest(feeds.linescores, latest_snapshot(feeds.games)))
    return (
        lines.groupBy(F.col("gamePk").alias("gamepk"))
        .agg(
            (F.countDistinct("battingteamid") + F.max(F.col("battingteamid").isNull().cast("long"))).alias("team_count"),
            F.count("*").alias("half_innings"),
        )
        .filter(F.col("team_count") != 2)
    )


def game_revisions(game_feed: DataFrame) -> DataFrame:
    """``(gamepk, folders, first_snapshot, last_snapshot, states, final_scores)``."""
    final = (F.col("codedGameState") == "F") & F.col("awayteamscore").isNotNull() & F.col("hometeamscore").isNotNull()
    return (
        game_feed.groupBy(F.col("gamePk").alias("gamepk"))
        .agg(
            F.countDistinct("snapshot_date").alias("folders"),
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
            F.array_sort(F.collect_set("codedGameState")).alias("states"),
            F.countDistinct(F.when(final, F.struct("awayteamscore", "hometeamscore"))).alias("final_scores"),
        )
        .filter(F.col("folders") >= 2)
    )


def postponement_report(game_feed: DataFrame) -> DataFrame:
    """``(gamepk, postponed_date, played_date, days_delayed)``: games postponed in
    an earlier folder and played in their winning folder."""
    lines = distinct_lines(game_feed).withColumn("_od", parse_game_date("officialDate"))
    w = Window.partitionBy("gamePk")
    lines = lines.withColumn("_win", F.max("snapshot_date").over(w))
    winning = (
        lines.filter(F.col("snapshot_date") == F.col("_win"))
        .groupBy("gamePk")
        .agg(F.count("*").alias("_n"), F.first("codedGameState").alias("_state"), F.first("_od").alias("played_date"))
        .filter((F.col("_n") == 1) & (F.col("_state") == "F") & F.col("played_date").isNotNull())
    )
    postponed = (
        lines.filter((F.col("snapshot_date") < F.col("_win")) & (F.col("codedGameState") == "D") & F.col("_od").isNotNull())
        .groupBy("gamePk")
        .agg(F.max("_od").alias("postponed_date"))
    )
    return winning.join(postponed, "gamePk").select(
        F.col("gamePk").alias("gamepk"),
        "postponed_date",
        "played_date",
        F.datediff("played_date", "postponed_date").alias("days_delayed"),
    )


def late_game_lines(game_feed: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """``(gamepk, late_lines, max_lag, last_snapshot)``: games with lines arriving
    more than ``max_lag_days`` after their official date."""
    lines = distinct_lines(game_feed).withColumn("_od", parse_game_date("officialDate")).filter(F.col("_od").isNotNull())
    lag = F.datediff("snapshot_date", "_od")
    return (
        lines.groupBy(F.col("gamePk").alias("gamepk"))
        .agg(
            F.count_if(lag > max_lag_days).alias("late_lines"),
            F.max(lag).alias("max_lag"),
            F.max("snapshot_date").alias("last_snapshot"),
        )
        .filter(F.col("late_lines") > 0)
    )


def read_game_lines(game_feed: DataFrame) -> DataFrame:
    """Every distinct games-file line with converted dates and the names of the
    fields that did not convert."""
    lines = distinct_lines(game_feed)
    gd, od = parse_game_time("gameDate"), parse_game_date("officialDate")
    bad = F.array(
        F.when(F.col("gameDate").isNotNull() & gd.isNull(), F.lit("gamedate")),
        F.when(F.col("officialDate").isNotNull() & od.isNull(), F.lit("officialdate")),
    )
    return lines.select(
        "snapshot_date",
        F.col("gamePk").alias("gamepk"),
        "line_no",
        gd.alias("gamedate"),
        od.alias("officialdate"),
        F.col("gameType").alias("gametype"),
        F.col("codedGameState").alias("codedgamestate"),
        "awayteamid",
        "awayteamscore",
        "hometeamid",
        "hometeamscore",
        F.filter(bad, lambda x: x.isNotNull()).alias("bad_fields"),
    )


def superseded_runner_lines(feeds: Feeds) -> DataFrame:
    """``(gamepk, atbatindex, playindex, runnerid, lines, kept_line_no, dropped_starts)``."""
    lines = distinct_lines(restrict_to_manifest(feeds.runners, latest_snapshot(feeds.games)))
    grouped = (
        lines.groupBy(*GAME_UNIT, *PLAY_RUNNER_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.max("line_no").alias("kept_line_no"),
            F.array_sort(F.collect_list(F.struct("line_no", "start"))).alias("_legs"),
        )
        .filter(F.col("lines") >= 2)
    )
    return grouped.select(
        F.col("gamePk").alias("gamepk"),
        F.col("atBatIndex").alias("atbatindex"),
        F.col("playIndex").alias("playindex"),
        "runnerid",
        "lines",
        "kept_line_no",
        F.transform(
            F.filter("_legs", lambda x: x["line_no"] != F.col("kept_line_no")), lambda x: x["start"]
        ).alias("dropped_starts"),
    )


def name_variants(game: DataFrame, runner_play: DataFrame) -> DataFrame:
    """``(kind, id, names, rows)`` for ids seen under more than one name."""
    teams = game.select(
        F.explode(
            F.array(
                F.struct(F.col("hometeamid").cast("long").alias("id"), F.col("hometeamname").alias("name")),
                F.struct(F.col("awayteamid").cast("long").alias("id"), F.col("awayteamname").alias("name")),
            )
        ).alias("s")
    ).select(F.lit("team").alias("kind"), "s.*")
    runners = runner_play.select(
        F.lit("runner").alias("kind"), F.col("runnerid").alias("id"), F.col("runnerfullname").alias("name")
    )
    return (
        teams.unionByName(runners)
        .groupBy("kind", "id")
        .agg(F.array_sort(F.collect_set("name")).alias("names"), F.count("*").alias("rows"))
        .filter(F.size("names") >= 2)
    )


def name_directory(feeds: Feeds) -> DataFrame:
    """``(kind, id, name, first_seen, last_seen)``: the latest name of every team, venue and runner id.

    Names lose white space at both ends. A grouped minimum picks the latest line, then the first name in order.
    """
    def pairs(feed: DataFrame, *named: tuple[str, str, str]) -> DataFrame:
        entries = [F.struct(F.lit(kind).alias("kind"), F.col(key).cast("long").alias("id"), F.col(name).alias("name")) for kind, key, name in named]
        return feed.select("snapshot_date", "line_no", F.explode(F.array(*entries)).alias("e")).select("snapshot_date", "line_no", "e.*")

    seen = pairs(feeds.games, ("team", "awayteamid", "awayteamname"), ("team", "hometeamid", "hometeamname"), ("venue", "venueid", "venuename"))
    seen = seen.unionByName(pairs(feeds.runners, ("runner", "runnerid", "runnerfullName")))
    seen = seen.withColumn("name", F.regexp_replace("name", r"(?U)\A\s+|\s+\z", "")).where("id is not null and name <> ''")
    latest = F.min(F.struct(-F.unix_date("snapshot_date"), -F.col("line_no"), "name")).alias("latest")
    return seen.groupBy("kind", "id").agg(latest, F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen")).select(
        "kind", "id", "latest.name", "first_seen", "last_seen")


def game_history(game_feed: DataFrame) -> DataFrame:
    """One row per version of a game, with the folder dates between which it held (``valid_to`` is null for the latest).

    A version begins where the date, state or score differs from the folder before. The windows hold the folders of one game.
    """
    told = ["officialDate", "codedGameState", "detailedState", "awayteamscore", "hometeamscore"]
    folders = game_feed.groupBy("gamePk", "snapshot_date").agg(F.max(F.struct("line_no", *told)).alias("last")).select(
        "gamePk", "snapshot_date", F.struct(*[f"last.{c}" for c in told]).alias("told"))
    by_date = Window.partitionBy("gamePk").orderBy("snapshot_date")
    begins = ~F.col("told").eqNullSafe(F.lag("told").over(by_date))
    return folders.withColumn("begins", begins).where("begins").select(
        F.col("gamePk").alias("gamepk"), F.row_number().over(by_date).alias("version"), F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(by_date).alias("valid_to"), *[F.col(f"told.{c}").alias(c.lower()) for c in told])


def id_bytes(name: str) -> Column:
    """The UUID in a text column as its 16 bytes: the same for upper and lower case."""
    return F.unhex(F.translate(name, "-", "")).alias(name)


def playid_consistency(movements: DataFrame) -> DataFrame:
    """``(issue, gamepk, atbatindex, playindex, ids)``: plays with several ids and
    ids shared by several plays.

    ``playid`` is given as by :func:`id_bytes`. Plays are reduced to their distinct ids once; these are then
    brought together by id.
    """
    play = ["gamepk", "atbatindex", "playindex"]
    plays = movements.where("playid is not null").groupBy(*play).agg(F.collect_set("playid").alias("pids"))
    each = plays.select(*play, F.size("pids").cast("long").alias("ids"), F.explode("pids").alias("pid"))
    known = each.withColumn("shared", F.count("*").over(Window.partitionBy("pid")) > 1).where("shared or ids > 1")
    issues = F.array(F.when(F.max("ids") > 1, "many_ids"), F.when(F.bool_or("shared"), "shared_id"))
    found = known.groupBy(*play).agg(F.max("ids").alias("ids"), F.array_compact(issues).alias("issues"))
    return found.select(F.explode("issues").alias("issue"), *play, "ids")


def event_text_variants(runner_play: DataFrame) -> DataFrame:
    """``(folded, spellings, rows)``: play texts spelled in more than one way."""
    folded = F.regexp_replace(F.lower("eventtype"), r"(?U)[\s_]", "")
    return (
        runner_play.filter(F.col("eventtype").isNotNull())
        .groupBy(folded.alias("folded"))
        .agg(F.array_sort(F.collect_set("eventtype")).alias("spellings"), F.count("*").alias("rows"))
        .filter(F.size("spellings") >= 2)
    )


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

SNAPSHOT_MANIFEST_SQL = """
SELECT gamePk AS gamepk, max(snapshot_date) AS snapshot_date, count(DISTINCT snapshot_date) AS folders,
    count(DISTINCT (snapshot_date, line_no)) AS lines
FROM game_feed GROUP BY gamePk
"""


def _inventory_branch(feed_table: str, label: str) -> str:
    return f"""
SELECT '{label}' AS feed, c.snapshot_date, count(*) AS lines, count(*) FILTER (WHERE c.copies > 1) AS repeated_lines,
    count(DISTINCT c.gamePk) AS games, count(DISTINCT c.gamePk) FILTER (WHERE m.snapshot_date = c.snapshot_date) AS winning_games
FROM (SELECT snapshot_date, gamePk, line_no, count(*) AS copies FROM {feed_table} GROUP BY ALL) c
LEFT JOIN (SELECT gamePk, max(snapshot_date) AS snapshot_date FROM game_feed GROUP BY gamePk) m ON m.gamePk = c.gamePk
GROUP BY c.snapshot_date"""


FEED_INVENTORY_SQL = "\nUNION ALL\n".join(
    _inventory_branch(t, label)
    for t, label in (("game_feed", "games"), ("linescore_feed", "linescores"), ("runner_feed", "runners"))
)

ORPHAN_CHILD_LINES_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{label}' AS feed, gamePk AS gamepk, count(DISTINCT (snapshot_date, line_no)) AS lines,
    count(DISTINCT snapshot_date) AS folders, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot
FROM {t} WHERE gamePk NOT IN (SELECT gamePk FROM game_feed) GROUP BY gamePk"""
    for t, label in (("linescore_feed", "linescore"), ("runner_feed", "runner"))
)

STALE_CHILD_LINES_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{label}' AS feed, f.gamePk AS gamepk, f.snapshot_date, count(DISTINCT f.line_no) AS lines,
    m.snapshot_date AS winning_snapshot
FROM {t} f JOIN (SELECT gamePk, max(snapshot_date) AS snapshot_date FROM game_feed GROUP BY gamePk) m
    ON f.gamePk = m.gamePk
WHERE f.snapshot_date <> m.snapshot_date GROUP BY f.gamePk, f.snapshot_date, m.snapshot_date"""
    for t, label in (("linescore_feed", "linescore"), ("runner_feed", "runner"))
)

GAMES_WITHOUT_CHILDREN_SQL = with_tables("""
SELECT g.gamepk,
    EXISTS (SELECT 1 FROM linescore_feed l JOIN manifest m ON l.gamePk = m.gamePk AND l.snapshot_date = m.snapshot_date
            WHERE l.gamePk = g.gamepk) AS has_linescore,
    EXISTS (SELECT 1 FROM runner_feed r JOIN manifest m ON r.gamePk = m.gamePk AND r.snapshot_date = m.snapshot_date
            WHERE r.gamePk = g.gamepk) AS has_runners
FROM game g WHERE g.codedgamestate = 'F' AND NOT (has_linescore AND has_runners)
""")

TWO_TEAM_RULE_REJECTS_SQL = with_tables("""
SELECT gamePk AS gamepk, team_count, half_innings FROM ls_teams WHERE team_count <> 2
""")

GAME_REVISIONS_SQL = """
SELECT gamePk AS gamepk, count(DISTINCT snapshot_date) AS folders, min(snapshot_date) AS first_snapshot,
    max(snapshot_date) AS last_snapshot,
    list_sort(list(DISTINCT codedGameState) FILTER (WHERE codedGameState IS NOT NULL)) AS states,
    count(DISTINCT (awayteamscore, hometeamscore)) FILTER (
        WHERE codedGameState = 'F' AND awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL) AS final_scores
FROM game_feed GROUP BY gamePk HAVING count(DISTINCT snapshot_date) >= 2
"""

POSTPONEMENT_REPORT_SQL = """
WITH lines AS (
    SELECT DISTINCT ON (snapshot_date, gamePk, line_no) *,
        CASE WHEN regexp_full_match(officialDate, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(officialDate AS DATE) END AS od,
        max(snapshot_date) OVER (PARTITION BY gamePk) AS win
    FROM game_feed
),
played AS (
    SELECT gamePk, min(od) AS played_date FROM lines WHERE snapshot_date = win
    GROUP BY gamePk HAVING count(*) = 1 AND min(codedGameState) = 'F' AND min(od) IS NOT NULL
),
postponed AS (
    SELECT gamePk, max(od) AS postponed_date FROM lines
    WHERE snapshot_date < win AND codedGameState = 'D' AND od IS NOT NULL GROUP BY gamePk
)
SELECT p.gamePk AS gamepk, q.postponed_date, p.played_date,
    CAST(p.played_date - q.postponed_date AS INTEGER) AS days_delayed
FROM played p JOIN postponed q ON p.gamePk = q.gamePk
"""

LATE_GAME_LINES_SQL = """
WITH lines AS (
    SELECT DISTINCT ON (snapshot_date, gamePk, line_no) gamePk, snapshot_date,
        CAST(snapshot_date - try_cast(officialDate AS DATE) AS INTEGER) AS lag
    FROM game_feed WHERE regexp_full_match(officialDate, '\\d{4}-\\d{2}-\\d{2}') AND try_cast(officialDate AS DATE) IS NOT NULL
)
SELECT gamePk AS gamepk, count(*) FILTER (WHERE lag > 2) AS late_lines, max(lag) AS max_lag,
    max(snapshot_date) AS last_snapshot
FROM lines GROUP BY gamePk HAVING count(*) FILTER (WHERE lag > 2) > 0
"""

READ_GAME_LINES_SQL = """
WITH lines AS (
    SELECT DISTINCT ON (snapshot_date, gamePk, line_no) *,
        CASE WHEN regexp_full_match(gameDate, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
             THEN try_cast(gameDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS gd,
        CASE WHEN regexp_full_match(officialDate, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(officialDate AS DATE) END AS od
    FROM game_feed
)
SELECT snapshot_date, gamePk AS gamepk, line_no, gd AS gamedate, od AS officialdate, gameType AS gametype,
    codedGameState AS codedgamestate, awayteamid, awayteamscore, hometeamid, hometeamscore,
    list_filter(['gamedate', 'officialdate'], lambda x: (x = 'gamedate' AND gameDate IS NOT NULL AND gd IS NULL)
        OR (x = 'officialdate' AND officialDate IS NOT NULL AND od IS NULL)) AS bad_fields
FROM lines
"""

SUPERSEDED_RUNNER_LINES_SQL = with_tables("""
WITH legs AS (
    SELECT gamePk, atBatIndex, playIndex, runnerid, line_no, start,
        max(line_no) OVER (PARTITION BY gamePk, atBatIndex, playIndex, runnerid) AS kept,
        count(*) OVER (PARTITION BY gamePk, atBatIndex, playIndex, runnerid) AS n
    FROM rn_win
)
SELECT gamePk AS gamepk, atBatIndex AS atbatindex, playIndex AS playindex, runnerid, min(n) AS lines,
    min(kept) AS kept_line_no, list(start ORDER BY line_no) FILTER (WHERE line_no <> kept) AS dropped_starts
FROM legs WHERE n >= 2 GROUP BY ALL
""")

NAME_VARIANTS_SQL = with_tables("""
WITH names AS (
    SELECT 'team' AS kind, CAST(hometeamid AS BIGINT) AS id, hometeamname AS name FROM game
    UNION ALL SELECT 'team', awayteamid, awayteamname FROM game
    UNION ALL SELECT 'runner', runnerid, runnerfullname FROM runner_play
)
SELECT kind, id, list_sort(list(DISTINCT name)) AS names, count(*) AS rows
FROM names GROUP BY kind, id HAVING count(DISTINCT name) >= 2
""")

PLAYID_CONSISTENCY_SQL = with_tables("""
WITH ids AS (SELECT DISTINCT gamepk, atbatindex, playindex, lower(playid) AS pid FROM runner_play WHERE playid IS NOT NULL),
per_play AS (SELECT gamepk, atbatindex, playindex, count(*) AS ids FROM ids GROUP BY ALL),
shared AS (SELECT pid FROM ids GROUP BY pid HAVING count(*) >= 2)
SELECT 'many_ids' AS issue, gamepk, atbatindex, playindex, ids FROM per_play WHERE ids >= 2
UNION ALL
SELECT 'shared_id', p.gamepk, p.atbatindex, p.playindex, p.ids FROM per_play p
WHERE EXISTS (SELECT 1 FROM ids i JOIN shared s ON i.pid = s.pid
              WHERE i.gamepk = p.gamepk AND i.atbatindex = p.atbatindex AND i.playindex = p.playindex)
""")

EVENT_TEXT_VARIANTS_SQL = with_tables("""
SELECT regexp_replace(lower(eventtype), '[\\s\\x0B\\x{85}\\p{Z}_]', '', 'g') AS folded, list_sort(list(DISTINCT eventtype)) AS spellings,
    count(*) AS rows
FROM runner_play WHERE eventtype IS NOT NULL GROUP BY 1 HAVING count(DISTINCT eventtype) >= 2
""")

NAME_DIRECTORY_SQL = """WITH pairs AS (
  SELECT 'team' AS kind, awayteamid::BIGINT AS id, awayteamname AS name, snapshot_date, line_no FROM game_feed
  UNION ALL SELECT 'team', hometeamid, hometeamname, snapshot_date, line_no FROM game_feed
  UNION ALL SELECT 'venue', venueid, venuename, snapshot_date, line_no FROM game_feed
  UNION ALL SELECT 'runner', runnerid, runnerfullName, snapshot_date, line_no FROM runner_feed),
clean AS (SELECT * REPLACE (regexp_replace(name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS name) FROM pairs WHERE id IS NOT NULL),
named AS (SELECT * FROM clean WHERE name <> '')
SELECT kind, id, name, first_seen, last_seen FROM (
  SELECT *, min(snapshot_date) OVER (PARTITION BY kind, id) AS first_seen, max(snapshot_date) OVER (PARTITION BY kind, id) AS last_seen,
    row_number() OVER (PARTITION BY kind, id ORDER BY snapshot_date DESC, line_no DESC, name) AS n FROM named) WHERE n = 1"""

GAME_HISTORY_SQL = """WITH days AS (
  SELECT * FROM game_feed QUALIFY row_number() OVER (PARTITION BY gamePk, snapshot_date ORDER BY line_no DESC) = 1),
steps AS (SELECT d.*, NOT EXISTS (
    SELECT 1 FROM days p WHERE p.gamePk = d.gamePk AND p.snapshot_date = (SELECT max(snapshot_date) FROM days q WHERE q.gamePk = d.gamePk AND q.snapshot_date < d.snapshot_date)
      AND p.officialDate IS NOT DISTINCT FROM d.officialDate AND p.codedGameState IS NOT DISTINCT FROM d.codedGameState
      AND p.detailedState IS NOT DISTINCT FROM d.detailedState AND p.awayteamscore IS NOT DISTINCT FROM d.awayteamscore
      AND p.hometeamscore IS NOT DISTINCT FROM d.hometeamscore) AS fresh FROM days d)
SELECT gamePk AS gamepk, (row_number() OVER w)::INT AS version, snapshot_date AS valid_from, lead(snapshot_date) OVER w AS valid_to,
  officialDate AS officialdate, codedGameState AS codedgamestate, detailedState AS detailedstate, awayteamscore, hometeamscore
FROM steps WHERE fresh WINDOW w AS (PARTITION BY gamePk ORDER BY snapshot_date)"""
