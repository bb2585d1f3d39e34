"""The win-probability model beats the base rate on held-out games."""

import os

from ballpark.plans import models
from ballpark.plans.tables import build_season
from ballpark.sources.feeds import read_feeds


def test_held_out_accuracy_beats_base_rate(spark, data_root):
    b = build_season(read_feeds(spark, os.path.join(data_root, "sf0.01")))
    rows = models.situations(b.game, b.linescore)
    train, test = models.held_out(rows)
    assert train.join(test, "gamepk", "left_semi").count() == 0
    model = models.fit_win_probability(train)
    m = models.evaluate(model, test).first()
    majority = max(m.base_rate, 1 - m.base_rate)
    assert m.rows > 0
    assert m.accuracy > majority + 0.05
    assert m.log_loss < 0.69


def test_probability_rises_with_margin(spark, data_root):
    b = build_season(read_feeds(spark, os.path.join(data_root, "sf0.01")))
    table = models.win_probability_table(b.game, b.linescore)
    late = {r.margin: r.win_probability for r in table.filter("inning = 8 AND half = 0").collect()}
    ms = sorted(late)
    assert all(late[a] <= late[b] for a, b in zip(ms, ms[1:]))
