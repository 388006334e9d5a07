"""Plan checks: filters and column pruning reach the scans, and the hot paths
stay in the JVM (no Python evaluation nodes)."""

from __future__ import annotations

import pytest

from conftest import folder
from leadforge.plans import accounts, activity, dispatch, expert, lists


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_filter_and_pruning_reach_the_scan(spark, data_dir):
    plan = _plan(accounts.approved_profile(spark, folder(data_dir, "sf0.001")))
    assert "EqualTo(state,2)" in plan
    scan = [line for line in plan.splitlines() if "accounts.parquet" in line][0]
    assert "is_mvp" not in scan


def test_click_log_scan_reads_three_columns(spark, data_dir):
    plan = _plan(activity.event_type_counts(spark, folder(data_dir, "sf0.001")))
    scan = [line for line in plan.splitlines() if "operator_log.parquet" in line][0]
    assert "created_at" not in scan and "received_at" not in scan
    assert "IsNotNull(user_id)" in plan


@pytest.mark.parametrize("job", [accounts.feature_matrix, lists.candidate_pool, expert.expert_scores,
                                 expert.segment_counts, dispatch.quota_lead_list, activity.orphan_event_counts])
def test_no_python_evaluation(spark, data_dir, job):
    plan = _plan(job(spark, folder(data_dir, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
