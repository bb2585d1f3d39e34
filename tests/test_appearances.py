"""How half-innings end, on made-up games."""

from ballpark.plans.appearances import half_inning_endings, plate_appearances
from ballpark.plans.tables import build_season
from ballpark.schemas import PLATE_FEED
from tests.feeds import D0, game_line, innings_lines, make_feeds


def plate_line(gamepk, at_bat, inning, half, outs_after, line_no):
    return (gamepk, at_bat, inning, half, 7, 8, [], 0, outs_after, "field_out", D0, line_no)


def test_half_inning_endings(spark):
    """Game 1 is won in the last half, game 2 is broken off in it; nothing is known of the first half of game 2."""
    games = [game_line(1, scores=(1, 2)), game_line(2, scores=(3, 1))]
    halves = innings_lines(1, [1, 0], [0, 2]) + innings_lines(2, [3], [1], start_line=10)
    plates = [plate_line(1, n, 1 + n // 2, n % 2, 3, n) for n in range(3)]
    plates += [plate_line(1, 3, 2, 1, 3, 4), plate_line(1, 3, 2, 1, 1, 5), plate_line(2, 1, 1, 1, 2, 6)]  # line 5 replaces line 4
    build = build_season(make_feeds(spark, games, halves))
    seen = plate_appearances(spark.createDataFrame(plates, PLATE_FEED), build.manifest)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in half_inning_endings(build.game, build.linescore, seen).collect()}
    assert found == {
        (1, 1, 0): (1, 3, "complete"), (1, 1, 1): (0, 3, "complete"), (1, 2, 0): (0, 3, "complete"), (1, 2, 1): (2, 1, "walk_off"),
        (2, 1, 0): (3, None, "unknown"), (2, 1, 1): (1, 2, "cut_short")}
