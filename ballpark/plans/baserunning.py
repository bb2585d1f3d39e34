"""Baserunning analytics over the ``runner_play`` table.

Runner groups are few (hundreds of players) while rows grow with the data,
and one runner can hold a large share of all rows. Every query here is a
grouped aggregation, whose partial (map-side) step collapses each task's rows
per group before the shuffle, so a hot runner costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.functions import bases as B
from ballpark.functions.scalar import ratio
from ballpark.operators.runners import runner_counters
from ballpark.plans.tables_sql import with_tables

RUNNER = ["runnerid", "runnerfullname"]


def runner_season_profile(runner_play: DataFrame) -> DataFrame:
    """Every counter of :func:`runner_counters` plus games, runs scored and
    scoring-position starts, per runner as stored."""
    return runner_counters(
        runner_play,
        F.countDistinct("gamepk").alias("games"),
        F.count_if((F.col("reachedbase") == B.HOME) & ~B.out_or_false("is_out")).alias("runs_scored"),
        F.count_if(F.col("is_risp")).alias("risp_starts"),
    ).select(
        *RUNNER, "games", "total_plays", "aggressive_runs", "successful_stolen_bases", "caught_stealing",
        "extra_bases_on_singles", "extra_bases_on_doubles", "runs_scored", "risp_starts",
    )


def runner_steal_value(runner_play: DataFrame) -> DataFrame:
    """Per runner with a steal, a caught stealing or a pickoff: bases stolen, times out, bases lost by that, and the balance."""
    lost = F.col("is_out") & B.is_out_running("movementreason")
    held = F.coalesce(*[F.when(F.col("startbase") == base, n) for n, base in enumerate((B.FIRST, B.SECOND, B.THIRD), 1)], F.lit(0))
    return (
        runner_play.groupBy(*RUNNER)
        .agg(F.count_if(B.successful_steal()).alias("stolen_bases"), F.count_if(lost).alias("times_out"),
             F.coalesce(F.sum(F.when(lost, held)), F.lit(0)).alias("bases_lost"))
        .where("stolen_bases + times_out > 0")
        .withColumn("net_bases", F.col("stolen_bases") - F.col("bases_lost"))
    )


def runner_advancement_matrix(runner_play: DataFrame) -> DataFrame:
    """``(eventtype, startbase, reachedbase, is_out, movements)``."""
    return runner_play.groupBy("eventtype", "startbase", "reachedbase", "is_out").agg(
        F.count("*").alias("movements")
    )


def first_to_third_rates(runner_play: DataFrame) -> DataFrame:
    """``(runnerid, runnerfullname, chances, taken, rate)`` on singles from first."""
    chances = runner_play.filter((F.col("eventtype") == B.SINGLE) & (F.col("startbase") == B.FIRST))
    return (
        chances.groupBy(*RUNNER)
        .agg(
            F.count("*").alias("chances"),
            F.count_if(F.col("reachedbase").isin(B.THIRD, B.HOME)).alias("taken"),
        )
        .withColumn("rate", ratio("taken", "chances"))
    )


def steal_attempts_by_base(runner_play: DataFrame) -> DataFrame:
    """``(endbase, attempts, successes, caught, success_rate)``."""
    attempts = runner_play.filter(B.is_steal_reason("movementreason") & F.col("is_out").isNotNull())
    return (
        attempts.groupBy("endbase")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~F.col("is_out")).alias("successes"),
            F.count_if(F.col("is_out")).alias("caught"),
        )
        .withColumn("success_rate", ratio("successes", "attempts"))
    )


def risp_scoring(runner_play: DataFrame) -> DataFrame:
    """``(runnerid, runnerfullname, risp_starts, scored, rate)``."""
    return (
        runner_play.filter(F.col("is_risp"))
        .groupBy(*RUNNER)
        .agg(F.count("*").alias("risp_starts"), F.count_if(F.col("reachedbase") == B.HOME).alias("scored"))
        .withColumn("rate", ratio("scored", "risp_starts"))
    )


def steals_by_game_type(runner_play: DataFrame, game: DataFrame) -> DataFrame:
    """``(gametype, runnerid, runnerfullname, stolen_bases, caught_stealing)``.

    Steal rows are counted per game and runner first, so the join with the
    games carries one row per (game, runner).
    """
    per_game = (
        runner_play.filter(B.is_steal_reason("movementreason") & F.col("is_out").isNotNull())
        .groupBy("gamepk", *RUNNER)
        .agg(
            F.count_if(B.successful_steal()).alias("sb"),
            F.count_if(B.caught_stealing()).alias("cs"),
        )
    )
    return (
        per_game.join(game.select("gamepk", "gametype"), "gamepk")
        .groupBy("gametype", *RUNNER)
        .agg(F.sum("sb").cast("long").alias("stolen_bases"), F.sum("cs").cast("long").alias("caught_stealing"))
        .filter((F.col("stolen_bases") > 0) | (F.col("caught_stealing") > 0))
    )


def runner_game_log(runner_play: DataFrame) -> DataFrame:
    """``(gamepk, runnerid, runnerfullname, plays, stolen_bases, runs_scored, aggressive_runs)``."""
    return runner_play.groupBy("gamepk", *RUNNER).agg(
        F.count("*").alias("plays"),
        F.count_if(B.successful_steal()).alias("stolen_bases"),
        F.count_if(F.col("reachedbase") == B.HOME).alias("runs_scored"),
        F.count_if(B.aggressive_advance()).alias("aggressive_runs"),
    )


def double_steals(runner_play: DataFrame) -> DataFrame:
    """``(gamepk, atbatindex, playindex, runners)``: plays with two or more steals."""
    return (
        runner_play.filter(B.successful_steal())
        .groupBy("gamepk", "atbatindex", "playindex")
        .agg(F.countDistinct("runnerid").alias("runners"))
        .filter(F.col("runners") >= 2)
    )


def outs_by_base_and_reason(runner_play: DataFrame) -> DataFrame:
    """``(endbase, movementreason, outs)`` of runners put out."""
    return runner_play.filter(F.col("is_out")).groupBy("endbase", "movementreason").agg(F.count("*").alias("outs"))


def extra_base_rates(runner_play: DataFrame) -> DataFrame:
    """``(runnerid, runnerfullname, single_chances, single_taken, double_chances,
    double_taken, chances, taken, rate)``: extra bases taken out of the chances.

    A chance is a runner on first or second on an exact ``Single``, or on first
    on an exact ``Double``; taken follows the extra-base rule. Counts alone
    favour runners who are often on base; the rate does not.
    """
    single = (F.col("eventtype") == B.SINGLE) & F.col("startbase").isin(B.FIRST, B.SECOND)
    double = (F.col("eventtype") == B.DOUBLE) & (F.col("startbase") == B.FIRST)
    return (
        runner_play.filter(single | double)
        .groupBy(*RUNNER)
        .agg(
            F.count_if(single).alias("single_chances"),
            F.count_if(B.extra_base_on_single()).alias("single_taken"),
            F.count_if(double).alias("double_chances"),
            F.count_if(B.extra_base_on_double()).alias("double_taken"),
        )
        .withColumn("chances", F.col("single_chances") + F.col("double_chances"))
        .withColumn("taken", F.col("single_taken") + F.col("double_taken"))
        .withColumn("rate", ratio("taken", "chances"))
    )


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

STEAL_SQL = "movementreason ILIKE '%stolen_base%'"
SINGLE_XB_SQL = ("eventtype = 'Single' AND ((startbase = '1B' AND reachedbase IN ('3B', 'HM')) "
              "OR (startbase = '2B' AND reachedbase = 'HM'))")
DOUBLE_XB_SQL = "eventtype = 'Double' AND startbase = '1B' AND reachedbase = 'HM'"

COUNTERS_SQL = f"""
    count(*) AS total_plays,
    count(*) FILTER (WHERE is_firsttothird OR is_secondtohome) AS aggressive_runs,
    count(*) FILTER (WHERE {STEAL_SQL} AND is_out = FALSE) AS successful_stolen_bases,
    count(*) FILTER (WHERE {STEAL_SQL} AND is_out = TRUE) AS caught_stealing,
    count(*) FILTER (WHERE {SINGLE_XB_SQL}) AS extra_bases_on_singles,
    count(*) FILTER (WHERE {DOUBLE_XB_SQL}) AS extra_bases_on_doubles"""

RUNNER_COUNTERS_SQL = with_tables(f"SELECT runnerid, runnerfullname, {COUNTERS_SQL} FROM runner_play GROUP BY ALL")

RUNNER_SEASON_PROFILE_SQL = with_tables(f"""
SELECT runnerid, runnerfullname, count(DISTINCT gamepk) AS games, {COUNTERS_SQL},
    count(*) FILTER (WHERE reachedbase = 'HM' AND is_out IS NOT TRUE) AS runs_scored,
    count(*) FILTER (WHERE is_risp) AS risp_starts
FROM runner_play GROUP BY runnerid, runnerfullname
""")

RUNNER_ADVANCEMENT_MATRIX_SQL = with_tables(
    "SELECT eventtype, startbase, reachedbase, is_out, count(*) AS movements FROM runner_play GROUP BY ALL"
)

FIRST_TO_THIRD_RATES_SQL = with_tables("""
SELECT runnerid, runnerfullname, count(*) AS chances,
    count(*) FILTER (WHERE reachedbase IN ('3B', 'HM')) AS taken,
    count(*) FILTER (WHERE reachedbase IN ('3B', 'HM')) / count(*) AS rate
FROM runner_play WHERE eventtype = 'Single' AND startbase = '1B' GROUP BY ALL
""")

STEAL_ATTEMPTS_BY_BASE_SQL = with_tables(f"""
SELECT endbase, count(*) AS attempts, count(*) FILTER (WHERE NOT is_out) AS successes,
    count(*) FILTER (WHERE is_out) AS caught, count(*) FILTER (WHERE NOT is_out) / count(*) AS success_rate
FROM runner_play WHERE {STEAL_SQL} AND is_out IS NOT NULL GROUP BY endbase
""")

RISP_SCORING_SQL = with_tables("""
SELECT runnerid, runnerfullname, count(*) AS risp_starts, count(*) FILTER (WHERE reachedbase = 'HM') AS scored,
    count(*) FILTER (WHERE reachedbase = 'HM') / count(*) AS rate
FROM runner_play WHERE is_risp GROUP BY ALL
""")

STEALS_BY_GAME_TYPE_SQL = with_tables(f"""
SELECT g.gametype, r.runnerid, r.runnerfullname,
    count(*) FILTER (WHERE {STEAL_SQL} AND r.is_out = FALSE) AS stolen_bases,
    count(*) FILTER (WHERE {STEAL_SQL} AND r.is_out = TRUE) AS caught_stealing
FROM runner_play r JOIN game g ON r.gamepk = g.gamepk
GROUP BY ALL
HAVING count(*) FILTER (WHERE {STEAL_SQL} AND r.is_out IS NOT NULL) > 0
""")

RUNNER_GAME_LOG_SQL = with_tables(f"""
SELECT gamepk, runnerid, runnerfullname, count(*) AS plays,
    count(*) FILTER (WHERE {STEAL_SQL} AND is_out = FALSE) AS stolen_bases,
    count(*) FILTER (WHERE reachedbase = 'HM') AS runs_scored,
    count(*) FILTER (WHERE is_firsttothird OR is_secondtohome) AS aggressive_runs
FROM runner_play GROUP BY ALL
""")

DOUBLE_STEALS_SQL = with_tables(f"""
SELECT gamepk, atbatindex, playindex, count(DISTINCT runnerid) AS runners
FROM runner_play WHERE {STEAL_SQL} AND is_out = FALSE GROUP BY ALL HAVING count(DISTINCT runnerid) >= 2
""")

OUTS_BY_BASE_AND_REASON_SQL = with_tables(
    "SELECT endbase, movementreason, count(*) AS outs FROM runner_play WHERE is_out GROUP BY ALL"
)

EXTRA_BASE_RATES_SQL = with_tables(f"""
WITH c AS (
    SELECT runnerid, runnerfullname,
        count(*) FILTER (WHERE eventtype = 'Single' AND startbase IN ('1B', '2B')) AS single_chances,
        count(*) FILTER (WHERE {SINGLE_XB_SQL}) AS single_taken,
        count(*) FILTER (WHERE eventtype = 'Double' AND startbase = '1B') AS double_chances,
        count(*) FILTER (WHERE {DOUBLE_XB_SQL}) AS double_taken
    FROM runner_play
    WHERE (eventtype = 'Single' AND startbase IN ('1B', '2B')) OR (eventtype = 'Double' AND startbase = '1B')
    GROUP BY ALL
)
SELECT *, single_chances + double_chances AS chances, single_taken + double_taken AS taken,
    (single_taken + double_taken) / (single_chances + double_chances) AS rate
FROM c
""")

RUNNER_STEAL_VALUE_SQL = with_tables("""
SELECT runnerid, runnerfullname, count(*) FILTER (NOT is_out) AS stolen_bases, count(*) FILTER (is_out) AS times_out,
  coalesce(sum(CASE startbase WHEN '1B' THEN 1 WHEN '2B' THEN 2 WHEN '3B' THEN 3 ELSE 0 END) FILTER (is_out), 0) AS bases_lost,
  stolen_bases - bases_lost AS net_bases
FROM runner_play
WHERE (NOT is_out AND movementreason ILIKE '%stolen_base%')
   OR (is_out AND (movementreason ILIKE '%stolen_base%' OR movementreason ILIKE '%caught_stealing%' OR movementreason ILIKE '%pickoff%'))
GROUP BY runnerid, runnerfullname""")
