"""Batting, pitching and run-expectancy reports over plate appearances.

The plate feed has one line per plate appearance. As for the other child feeds, only lines of a game's winning folder
count, and the last line of an appearance replaces earlier ones. Runner movements tell what came of an appearance. Both
sides are reduced to one row per appearance before players are grouped, so a busy player costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.functions import bases as B
from ballpark.operators.manifest import GAME_UNIT, merged_by_game, restrict_to_manifest
from ballpark.plans.tables_sql import with_tables
from ballpark.plans.teams import walk_off_wins

#: Bases a batter gains by each kind of hit.
HIT_BASES = {"single": 1, "double": 2, "triple": 3, "home_run": 4}
WALKS = ("walk", "intent_walk")
STRIKEOUT = "strikeout"
PLAY = ["gamepk", "atbatindex"]
HALF = ["gamepk", "inning", "half"]


def plate_appearances(plate_feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per plate appearance: the last line of each in the game's winning folder."""
    values = ["inning", "half", "batterid", "pitcherid", "onBase", "outsBefore", "outsAfter", "result"]
    last = F.max(F.struct("line_no", *values)).alias("last")
    lines = plate_feed.where(F.col("atBatIndex").isNotNull()).groupBy(*GAME_UNIT, "atBatIndex").agg(last)
    kept = restrict_to_manifest(lines, manifest)
    return kept.select(F.col("gamePk").alias("gamepk"), F.col("atBatIndex").alias("atbatindex"), *[f"last.{v}" for v in values])


def base_number(base: Column) -> Column:
    """Bases gained on reaching ``base``: 1 to 4, and 0 for the batter's box or an unknown code."""
    numbers = {B.FIRST: 1, B.SECOND: 2, B.THIRD: 3, B.HOME: 4}
    return F.coalesce(*[F.when(base == code, number) for code, number in numbers.items()], F.lit(0))


def hit_bases(result: Column) -> Column:
    """Bases of the hit that ``result`` names, else 0."""
    return F.coalesce(*[F.when(result == hit, number) for hit, number in HIT_BASES.items()], F.lit(0))


def batter_season_lines(appearances: DataFrame, runner_play: DataFrame) -> DataFrame:
    """Per batter: appearances, hits, bases, walks, strikeouts, bases gained beyond the hits, and runs batted in.

    ``runner_play`` carries ``rbi``.
    """
    legs = runner_play.select(*PLAY, "runnerid", "startbase", "reachedbase", "rbi")
    batter_leg = (F.col("runnerid") == F.col("batterid")) & (F.col("startbase") == B.BATTER)
    each = (
        appearances.where(F.col("batterid").isNotNull()).select(*PLAY, "batterid", "result")
        .join(legs, PLAY, "left")
        .groupBy(*PLAY, "batterid", "result")
        .agg(F.max(F.when(batter_leg, base_number(F.col("reachedbase")))).alias("reached"), F.count_if(F.col("rbi") == "True").alias("batted_in"))
        .withColumn("bases", hit_bases(F.col("result")))
    )
    beyond = F.when(F.col("bases") > 0, F.greatest(F.coalesce("reached", F.lit(0)) - F.col("bases"), F.lit(0))).otherwise(0)
    return each.groupBy("batterid").agg(
        F.count("*").alias("appearances"),
        F.count_if(F.col("bases") > 0).alias("hits"),
        F.sum("bases").alias("total_bases"),
        F.count_if(F.col("result") == "home_run").alias("home_runs"),
        F.count_if(F.col("result").isin(*WALKS)).alias("walks"),
        F.count_if(F.col("result") == STRIKEOUT).alias("strikeouts"),
        F.sum(beyond).alias("extra_bases"),
        F.sum("batted_in").alias("runs_batted_in"),
    )


def pitcher_season_lines(appearances: DataFrame, runner_play: DataFrame) -> DataFrame:
    """Per pitcher: batters faced, outs, strikeouts, walks, hits, runs charged, earned runs and earned run average.

    A run is charged to the pitcher responsible for the runner, whoever was pitching. ``runner_play`` carries
    ``earned`` and ``responsiblepitcherid``.
    """
    result, outs = F.col("result"), F.coalesce(F.greatest(F.col("outsAfter") - F.col("outsBefore"), F.lit(0)), F.lit(0))
    outs = F.when(F.col("outsAfter").isNotNull() & F.col("outsBefore").isNotNull(), outs).otherwise(0)
    faced = appearances.groupBy("pitcherid").agg(
        F.count("*").alias("batters_faced"), F.sum(outs).alias("outs"), F.count_if(result == STRIKEOUT).alias("strikeouts"),
        F.count_if(result.isin(*WALKS)).alias("walks"), F.count_if(result.isin(*HIT_BASES)).alias("hits"))
    number = F.when(F.col("responsiblepitcherid").rlike(r"\A[0-9]+\z"), F.col("responsiblepitcherid")).try_cast("long")
    charged = runner_play.where(F.col("reachedbase") == B.HOME).groupBy(number.alias("pitcherid")).agg(
        F.count("*").alias("runs"), F.count_if(F.col("earned") == "True").alias("earned_runs"))
    counts = ["batters_faced", "outs", "strikeouts", "walks", "hits", "runs", "earned_runs"]
    lines = faced.unionByName(charged, allowMissingColumns=True).where("pitcherid is not null")
    lines = lines.groupBy("pitcherid").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return lines.withColumn("earned_run_average", F.when(F.col("outs") > 0, 27 * F.col("earned_runs") / F.col("outs")))


def halves_with_runs(appearances: DataFrame, runner_play: DataFrame) -> DataFrame:
    """Appearances of known halves in games with runner movements, with ``outs`` and ``bases`` before them and the ``runs`` they brought.

    ``finished`` tells whether the half had a third out, and ``to_come`` counts its runs from the appearance on.
    """
    # One pass over the movements: a game has a row if it has any, with the appearance of each of its few runs.
    scoring = runner_play.groupBy("gamepk").agg(F.collect_list(F.when(F.col("reachedbase") == B.HOME, F.col("atbatindex"))).alias("scoring"))
    runs = F.size(F.filter("scoring", lambda play: play == F.col("atbatindex"))).cast("long")
    half = Window.partitionBy(*HALF)
    onwards = half.orderBy("atbatindex").rowsBetween(0, Window.unboundedFollowing)
    return (
        appearances.where("inning is not null and half is not null")
        .join(merged_by_game(scoring), "gamepk")
        .withColumns({"runs": runs, "outs": F.col("outsBefore"), "bases": bases_taken(F.col("onBase"))})
        .drop("scoring")
        .withColumn("to_come", F.sum("runs").over(onwards))
        .withColumn("finished", F.max(F.coalesce(F.col("outsAfter") == 3, F.lit(False))).over(half))
    )


def bases_taken(bases: Column) -> Column:
    """A list of bases as text, each once and in order."""
    return F.array_join(F.array_sort(F.array_distinct(bases)), "")


def expected_runs(rows: DataFrame) -> DataFrame:
    """Per ``outs`` and ``bases`` of :func:`halves_with_runs`: appearances, mean runs to come, and how often any came."""
    return rows.where("outs is not null and bases is not null").groupBy("outs", "bases").agg(
        F.count("*").alias("appearances"), F.avg("to_come").alias("expected_runs"), F.avg((F.col("to_come") > 0).cast("int")).alias("scoring_share"))


def run_expectancy_matrix(appearances: DataFrame, runner_play: DataFrame) -> DataFrame:
    """Mean runs still to come in the half, and how often any come, per number of outs and bases taken.

    Only finished halves of games with runner movements count. An appearance whose outs or bases are unknown is in no
    group, but its runs count for those before it.
    """
    return expected_runs(halves_with_runs(appearances, runner_play).where("finished"))


def base_state_replay(appearances: DataFrame, runner_play: DataFrame) -> DataFrame:
    """Appearances whose recorded bases differ from those that the movements of the one before left taken.

    For each base only the latest event counts: a record of the taken bases, or a movement that frees or takes it. Movements of
    one play happen together, and a base that is freed and taken in one is taken. So no half has to be replayed step by step, and
    since every record starts anew, an error shows once.
    """
    codes = (B.FIRST, B.SECOND, B.THIRD)
    safe = ~F.coalesce("is_out", F.lit(False))
    latest = [F.max(F.when((F.col("startbase") == code) | (F.col("endbase") == code) & safe,
                           F.struct("playindex", F.coalesce((F.col("endbase") == code) & safe, F.lit(False)).alias("taken")))).alias(f"at_{code}") for code in codes]
    moved = runner_play.groupBy(*PLAY).agg(*latest)
    order = Window.partitionBy(*HALF).orderBy("atbatindex")
    left = [F.last(F.coalesce(F.col(f"at_{code}.taken"), F.array_contains("onBase", code)), ignorenulls=True).over(order).alias(f"left_{code}") for code in codes]
    rows = halves_with_runs(appearances, runner_play).join(moved, PLAY, "left").select(*PLAY, "inning", "half", "bases", *left)
    replayed = F.concat(*[F.when(F.col(f"left_{code}"), code).otherwise("") for code in codes])
    compared = rows.select(*PLAY, "inning", "half", F.lag(replayed).over(order).alias("replayed"), F.col("bases").alias("onbase"))
    return compared.where("replayed <> onbase")


def half_inning_endings(game: DataFrame, linescore: DataFrame, appearances: DataFrame) -> DataFrame:
    """Each half-inning with its outs and how it ended: ``complete``, ``walk_off``, ``cut_short`` or ``unknown``."""
    outs = appearances.groupBy(*HALF).agg(F.max("outsAfter").alias("outs"))
    last = linescore.groupBy("gamepk").agg(F.max(F.struct("inning", "half")).alias("last"))
    won = last.join(walk_off_wins(game, linescore).select("gamepk"), "gamepk", "left_semi").select("gamepk", "last.*", F.lit(True).alias("won"))
    ending = (
        F.when(F.col("outs").isNull(), "unknown").when(F.col("outs") >= 3, "complete")
        .when(F.col("won"), "walk_off").otherwise("cut_short")
    )
    halves = linescore.where(F.col("runs").isNotNull()).select(*HALF, "runs")
    return halves.join(outs, HALF, "left").join(won, HALF, "left").select(*HALF, "runs", "outs", ending.alias("ending"))


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

_SEEN = """seen AS (
  SELECT p.* FROM plate_feed p JOIN manifest m ON m.gamePk = p.gamePk AND m.snapshot_date = p.snapshot_date
  WHERE atBatIndex IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.gamePk, atBatIndex ORDER BY line_no DESC) = 1)"""
_LEGS = """legs AS (
  SELECT r.*, f.rbi, f.earned, f.responsiblepitcherid FROM runner_play r JOIN (
    SELECT x.* FROM runner_feed x JOIN manifest m ON m.gamePk = x.gamePk AND m.snapshot_date = x.snapshot_date
    QUALIFY row_number() OVER (PARTITION BY x.gamePk, atBatIndex, playIndex, runnerid ORDER BY line_no DESC) = 1
  ) f ON f.gamePk = r.gamepk AND f.atBatIndex = r.atbatindex AND f.playIndex = r.playindex AND f.runnerid = r.runnerid)"""

BATTER_SEASON_LINES_SQL = with_tables(f"""WITH {_SEEN}, {_LEGS},
tagged AS (SELECT s.*, CASE result WHEN 'single' THEN 1 WHEN 'double' THEN 2 WHEN 'triple' THEN 3 WHEN 'home_run' THEN 4 ELSE 0 END AS tb FROM seen s),
full_rows AS (SELECT t.*,
  (SELECT coalesce(max(CASE reachedbase WHEN '1B' THEN 1 WHEN '2B' THEN 2 WHEN '3B' THEN 3 WHEN 'HM' THEN 4 ELSE 0 END), 0) FROM legs l
   WHERE l.gamepk = t.gamePk AND l.atbatindex = t.atBatIndex AND l.runnerid = t.batterid AND l.startbase = 'B') AS got,
  (SELECT count(*) FROM legs l WHERE l.gamepk = t.gamePk AND l.atbatindex = t.atBatIndex AND l.rbi = 'True') AS rb FROM tagged t)
SELECT batterid, count(*) AS appearances, count(*) FILTER (tb > 0) AS hits, sum(tb) AS total_bases, count(*) FILTER (tb = 4) AS home_runs,
  count(*) FILTER (result IN ('walk', 'intent_walk')) AS walks, count(*) FILTER (result = 'strikeout') AS strikeouts,
  sum(CASE WHEN tb > 0 AND got > tb THEN got - tb ELSE 0 END) AS extra_bases, sum(rb) AS runs_batted_in
FROM full_rows WHERE batterid IS NOT NULL GROUP BY batterid""")

PITCHER_SEASON_LINES_SQL = with_tables(f"""WITH {_SEEN}, {_LEGS},
runs AS (SELECT TRY_CAST(responsiblepitcherid AS BIGINT) AS id, count(*) AS r, count(*) FILTER (earned = 'True') AS er
  FROM legs WHERE reachedbase = 'HM' AND regexp_full_match(responsiblepitcherid, '[0-9]+') GROUP BY 1),
own AS (SELECT pitcherid AS id, count(*) AS bf, sum(CASE WHEN outsAfter > outsBefore THEN outsAfter - outsBefore ELSE 0 END) AS outs,
  count(*) FILTER (result = 'strikeout') AS k, count(*) FILTER (result IN ('walk', 'intent_walk')) AS bb,
  count(*) FILTER (result IN ('single', 'double', 'triple', 'home_run')) AS h FROM seen WHERE pitcherid IS NOT NULL GROUP BY 1)
SELECT coalesce(own.id, runs.id) AS pitcherid, coalesce(bf, 0) AS batters_faced, coalesce(outs, 0) AS outs, coalesce(k, 0) AS strikeouts,
  coalesce(bb, 0) AS walks, coalesce(h, 0) AS hits, coalesce(r, 0) AS runs, coalesce(er, 0) AS earned_runs,
  CASE WHEN outs > 0 THEN 27.0::DOUBLE * coalesce(er, 0) / outs END AS earned_run_average
FROM own FULL JOIN runs ON own.id = runs.id""")

RUN_EXPECTANCY_MATRIX_SQL = with_tables(f"""WITH {_SEEN},
scored AS (SELECT gamepk, atbatindex, count(*) AS n FROM runner_play WHERE reachedbase = 'HM' GROUP BY ALL),
usable AS (SELECT s.*, coalesce(n, 0) AS n FROM seen s LEFT JOIN scored r ON r.gamepk = s.gamePk AND r.atbatindex = s.atBatIndex
  WHERE inning IS NOT NULL AND half IS NOT NULL AND s.gamePk IN (SELECT gamepk FROM runner_play)),
coming AS (SELECT a.gamePk, a.atBatIndex, any_value(a.outsBefore) AS outs, any_value(a.onBase) AS taken, sum(b.n) AS runs
  FROM usable a JOIN usable b ON a.gamePk = b.gamePk AND a.inning = b.inning AND a.half = b.half AND b.atBatIndex >= a.atBatIndex
  WHERE (a.gamePk, a.inning, a.half) IN (SELECT (gamePk, inning, half) FROM usable WHERE outsAfter = 3) GROUP BY ALL)
SELECT outs, array_to_string(list_sort(list_distinct(taken)), '') AS bases, count(*) AS appearances, avg(runs) AS expected_runs,
  avg(CASE WHEN runs > 0 THEN 1 ELSE 0 END) AS scoring_share
FROM coming WHERE outs IS NOT NULL AND taken IS NOT NULL GROUP BY ALL""")
