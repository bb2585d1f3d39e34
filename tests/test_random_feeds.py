"""Random small games feeds: the Spark queries agree with the reference SQL.

The feeds are made up for the test: a few game ids delivered in a few
folders, with repeated lines, missing scores, unconvertible dates and
over-long names drawn at random.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ballpark.plans import audits, tables_sql, teams
from ballpark.plans.tables import build_season
from ballpark.schemas import GAME_FEED, LINESCORE_FEED, RUNNER_FEED
from ballpark.sources.feeds import read_feeds
from tests.feeds import game_line
from tests.oracle import assert_same

DAYS = [dt.date(2025, 6, d) for d in (1, 2, 3)]

line = st.fixed_dictionaries({
    "gamepk": st.integers(1, 6),
    "day": st.sampled_from(DAYS),
    "line_no": st.integers(1, 3),
    "scores": st.sampled_from([(1, 2), (3, 3), (5, 0), (None, None), (4, None)]),
    "state": st.sampled_from([("F", "Final"), ("D", "Postponed"), ("I", "In Progress"), ("F", "Final: Tied")]),
    "gametype": st.sampled_from(["R", "R", "S", "r"]),
    "game_date": st.sampled_from([None, None, "TBD", "2025-06-01 19:05:00+00:00"]),
    "home": st.sampled_from([(2, "Home Club"), (3, "Other Club"), (2, "H" * 101)]),
})

_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32(), "boolean": pa.bool_()}


def _write(folder, name, schema, rows):
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    arrow = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields])
    pq.write_table(pa.table(cols, schema=arrow), os.path.join(folder, f"{name}.parquet"))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=12))
def test_random_games_feed_matches_sql(spark, lines):
    rows, seen = [], set()
    for x in lines:
        key = (x["day"], x["gamepk"], x["line_no"])
        if key in seen:
            continue  # rows equal in folder, game and line are copies; keep one
        seen.add(key)
        rows.append(game_line(x["gamepk"], day=x["day"], line_no=x["line_no"], scores=x["scores"], state=x["state"],
                              gametype=x["gametype"], game_date=x["game_date"], home=x["home"]))
    rows += rows[:2]  # identical repeats
    folder = tempfile.mkdtemp(prefix="ballpark-random-")
    _write(folder, "game_feed", GAME_FEED, rows)
    _write(folder, "linescore_feed", LINESCORE_FEED, [])
    _write(folder, "runner_feed", RUNNER_FEED, [])
    b = build_season(read_feeds(spark, folder))
    assert_same(b.game, tables_sql.GAME_SQL, folder)
    assert_same(teams.team_standings(b.game), teams.TEAM_STANDINGS_SQL, folder)
    assert_same(audits.snapshot_manifest(b.feeds.games), audits.SNAPSHOT_MANIFEST_SQL, folder)


half = st.fixed_dictionaries({
    "gamepk": st.integers(1, 3),
    "inning": st.integers(1, 4),
    "half": st.integers(0, 1),
    "team_pick": st.sampled_from([0, 0, 0, 1]),
    "runs": st.sampled_from([0, 0, 1, 2, 3, None]),
})


leg = st.fixed_dictionaries({
    "gamepk": st.integers(1, 2),
    "at_bat": st.integers(0, 3),
    "play": st.integers(0, 1),
    "runner": st.integers(1, 3),
    "start": st.sampled_from([None, "", "1B", "2B", "3B", "1b", "second"]),
    "end": st.sampled_from([None, "1B", "2B", "3B", "score", "Home"]),
    "out_base": st.sampled_from([None, "1B", "2B", "3B", "4B", "Home"]),
    "is_out": st.sampled_from([True, False, False, None]),
    "event": st.sampled_from(["Single", "single", "Double", "Home Run", "home_run", "Walk", None]),
    "reason": st.sampled_from([None, "r_stolen_base_2b", "STOLEN BASE", "r_caught_stealing_2b", "r_adv_play"]),
    "play_id": st.sampled_from([None, "0f8fad5b-d9cb-469f-a165-70867728950e", "abc"]),
})
