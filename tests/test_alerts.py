"""Alerts for overdue games, on made-up games lines that arrive out of order."""

from datetime import date, timedelta

from ballpark.schemas import FEEDS
from ballpark.streaming.alerts import overdue_game_alerts

DAY = date(2025, 5, 1)


def land(spark, landing, lines):
    """Write lines of (game, folder day, line, official day or text, state), days counted from DAY."""
    names = FEEDS["games"][2].fieldNames()
    rows = []
    for game, folder, line_no, official, state in lines:
        official = str(DAY + timedelta(official)) if isinstance(official, int) else official
        known = {"gamePk": game, "snapshot_date": DAY + timedelta(folder), "line_no": line_no, "officialDate": official, "codedGameState": state}
        rows.append(tuple(known.get(name) for name in names))
    spark.createDataFrame(rows, FEEDS["games"][2]).write.mode("append").partitionBy("snapshot_date").parquet(f"{landing}/games")


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    lines = [
        (1, 0, 1, 0, "S"), (1, 6, 1, 0, "F"),                       # open until its final line on day 6: overdue from day 3
        (2, 0, 1, 0, "S"), (2, 3, 1, 0, "F"),                       # settled on the first day that it would be overdue
        (3, 0, 1, 0, "S"), (3, 2, 1, 5, "D"), (3, 9, 2, 5, None),   # postponed to day 5: overdue from day 8, never settled
        (4, 0, 1, "TBD", "S"),                                      # no date
        (5, 0, 1, 0, "F"), (5, 0, 2, 0, "I"), (5, 4, 1, 0, "C"),    # the later line of a folder counts
        (6, 1, 1, -9, "S"), (6, 2, 1, -9, "F"), (6, 7, 1, -9, "I"), (6, 8, 1, -9, "F"),  # overdue at once; the first settling day counts
        (7, 7, 1, 7, "S"), (8, 10, 1, 10, "F"),                     # overdue from day 10, the last day
    ]
    expected = {(1, 3, 0, "S", 6), (3, 8, 5, "D", None), (5, 3, 0, "I", 4), (6, 1, -9, "S", 2), (7, 10, 7, "S", None)}
    found = []
    for run, arrivals in enumerate([[lines], [lines[9:], lines[:9]]]):
        landing, state = str(tmp_path / f"landing{run}"), str(tmp_path / f"state{run}")
        for arrival in arrivals:
            land(spark, landing, arrival)
            result = overdue_game_alerts(spark, landing, state, max_files_per_trigger=3)
        result = overdue_game_alerts(spark, landing, state)  # nothing new has landed
        days = lambda day: None if day is None else (day - DAY).days
        found.append({(r.gamepk, days(r.alert_date), days(r.officialdate), r.codedgamestate, days(r.settled_date)) for r in result.collect()})
    assert found == [expected, expected]
