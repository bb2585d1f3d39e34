"""Plan shape: native expressions only, pruned scans, no cartesian products."""

import os

import pytest

from ballpark.plans import jobs

CHECKED = ["build_runner_play", "build_linescore", "team_wins", "stolen_base_leaders", "comeback_wins",
           "aggressive_baserunners", "longest_win_streak", "team_rolling_form", "check_types"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_has_no_python_udf_or_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.team_wins(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema" in plan
    # The games scan of the win ranking never reads the runner feed.
    assert "runner_feed" not in plan
