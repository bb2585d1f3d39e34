"""Hand-worked cases of the load and query rules, on small built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from ballpark.functions.bases import extra_base_on_double, extra_base_on_single
from ballpark.operators.runners import runner_counters
from ballpark.functions.scalar import rounded_ratio
from ballpark.plans.tables import build_season
from tests.feeds import D0, game_line, innings_lines, make_feeds, runner_line

D1 = D0 + dt.timedelta(days=1)

# start, end, outBase, isOut, event -> startbase, endbase, reachedbase, risp, 1st->3rd, 2nd->home, extra base
MOVEMENTS = [
    ((None, "1B", None, False, "Single"), ("B", "1B", "1B", False, False, False, None)),
    ((None, "2B", None, False, "Single"), ("B", "2B", "2B", False, False, False, None)),
    (("1B", "3B", None, False, "Single"), ("1B", "3B", "3B", False, True, False, "single")),
    (("1B", "3B", None, False, "single"), ("1B", "3B", "3B", False, True, False, None)),
    (("2B", "score", None, False, "Single"), ("2B", "HM", "HM", True, False, True, "single")),
    (("1B", "score", None, False, "Double"), ("1B", "HM", "HM", False, False, False, "double")),
    (("2B", "score", None, False, "Double"), ("2B", "HM", "HM", True, False, True, None)),
    (("2B", "score", None, False, "Home Run"), ("2B", "HM", "HM", True, False, False, None)),
    (("2B", "score", None, False, "home_run"), ("2B", "HM", "HM", True, False, True, None)),
    (("1B", None, "3B", True, "Single"), ("1B", "3B", "2B", False, True, False, None)),
    (("1B", None, "Home", True, "Single"), ("1B", "HM", "3B", False, False, False, "single")),
    (("2B", None, "4B", True, "Single"), ("2B", "4B", "B", True, False, False, None)),
    (("1B", None, "1B", True, "Pickoff"), ("1B", "1B", "B", False, False, False, None)),
    ((None, None, None, None, "Strikeout"), ("B", "B", "B", False, False, False, None)),
]


def test_runner_movement_rules(spark):
    runners = [
        runner_line(1, i, 0, 100 + i, i + 1, start=s, end=e, out_base=o, is_out=out, event=ev)
        for i, ((s, e, o, out, ev), _) in enumerate(MOVEMENTS)
    ]
    b = build_season(make_feeds(spark, [game_line(1)], runners=runners))
    got = {
        r["atbatindex"]: r
        for r in b.runner_play.withColumn(
            "xb",
            F.when(extra_base_on_single(), "single").when(extra_base_on_double(), "double"),
        ).collect()
    }
    for i, (_, expected) in enumerate(MOVEMENTS):
        r = got[i]
        assert (r.startbase, r.endbase, r.reachedbase, r.is_risp, r.is_firsttothird, r.is_secondtohome, r.xb) == expected, i
    # A null out flag stays null in the table.
    assert got[len(MOVEMENTS) - 1].is_out is None


def test_unplayed_last_half_is_harmless(spark):
    ls = innings_lines(4, [1, 0, 2], [0, 5, None])
    b = build_season(make_feeds(spark, [game_line(4, scores=(3, 5))], ls))
    last = [r for r in b.linescore.collect() if (r.inning, r.half) == (3, 1)][0]
    assert last.runs is None and last.battingteam_score == 5 and last.battingteam_score_diff == 2


def test_steal_patterns_and_null_out(spark):
    runners = [
        runner_line(1, 0, 0, 1, 1, start="1B", end="2B", event="Stolen Base 2B", reason="r_stolen_base_2b"),
        runner_line(1, 1, 0, 1, 2, start="1B", end="2B", event="Stolen Base 2B", reason="STOLEN BASE"),
        runner_line(1, 2, 0, 1, 3, start="1B", end="2B", event="Stolen Base 2B", reason="r_stolen-base_2b"),
        runner_line(1, 3, 0, 1, 4, start="1B", end="2B", event="Stolen Base 2B", reason="r_stolen_base_2b", is_out=None),
        runner_line(1, 4, 0, 1, 5, start="1B", out_base="2B", is_out=True, event="Caught Stealing",
                    reason="r_caught_stealing_2b"),
    ]
    b = build_season(make_feeds(spark, [game_line(1)], runners=runners))
    c = runner_counters(b.runner_play).first()
    assert (c.successful_stolen_bases, c.caught_stealing) == (3, 0)


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(1, 32), (57, 800), (1, 3), (2, 3), (0, 5), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [0.0313, 0.0713, 0.3333, 0.6667, 0.0, None]
