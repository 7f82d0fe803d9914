"""Physical-plan checks: no Python in the marts, filters at the scan, equi-joins for windows."""

from __future__ import annotations

import pytest

from wattbook.plans import energy, learning, readings
from wattbook.sources.tables import load_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
                                 energy.pre_post_usage, readings.monthly_site_usage])
def test_marts_run_without_python(spark, data_root, job):
    text = plan_text(job(load_tables(spark, f"{data_root}/sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_window_joins_keep_the_site_key(spark, data_root):
    text = plan_text(energy.pre_post_usage(load_tables(spark, f"{data_root}/sf0.001")))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_readings_are_shuffled_before_they_are_compared(spark, data_root):
    text = plan_text(energy.staged_readings(load_tables(spark, f"{data_root}/sf0.001")))
    assert text.count("Exchange ") == 1 and "HashAggregate" not in text[text.index("Exchange "):]


def test_anomaly_scores_shuffle_readings_once(spark, data_root):
    text = plan_text(learning.reading_anomaly_scores(load_tables(spark, f"{data_root}/sf0.001")))
    assert text.count("Exchange ") == 1
    assert "Join" not in text
