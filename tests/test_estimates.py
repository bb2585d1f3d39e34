"""Approximate distinct counts stay inside their error bound."""

import os

from pyspark.sql import functions as F

from ballpark.plans import audits
from ballpark.sources.feeds import read_feeds


def test_approx_game_counts_within_bounds(spark, data_root):
    feeds = read_feeds(spark, os.path.join(data_root, "sf0.1"))
    approx = audits.approx_feed_game_counts(feeds)
    exact = audits.feed_inventory(feeds).select("feed", "snapshot_date", "games")
    both = exact.join(approx, ["feed", "snapshot_date"], "full").collect()
    assert all(r.games is not None and r.approx_games is not None for r in both)
    err = [abs(r.approx_games - r.games) / r.games for r in both]
    assert sum(e <= 0.05 for e in err) >= 0.95 * len(err)
    assert max(err) <= 0.20
    assert all(r.approx_games == r.games for r in both if r.games <= 1)


def test_repeated_lines_do_not_change_estimate(spark, data_root):
    feeds = read_feeds(spark, os.path.join(data_root, "sf0.01"))
    doubled = type(feeds)(feeds.games.unionByName(feeds.games), feeds.linescores, feeds.runners)
    a = audits.approx_feed_game_counts(feeds).filter(F.col("feed") == "games")
    b = audits.approx_feed_game_counts(doubled).filter(F.col("feed") == "games")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
