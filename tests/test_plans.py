"""Physical plans: Python only where decisions are sequential, no single-partition windows,
filters in the scans."""

from __future__ import annotations

import re

import pytest

from helpers import plan_text
from ledgerflow.plans import comparison, reporting, reservations

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = {
    "diff_status": comparison.diff_status, "diff_columns": comparison.diff_columns,
    "consecutive_pack_changes": comparison.consecutive_pack_changes,
    "fact_version_ranges": comparison.fact_version_ranges, "fact_change_frequency": comparison.fact_change_frequency,
    "monthly_report": reporting.monthly_report, "top_per_group": reporting.top_per_group,
    "region_monthly_totals": reporting.region_monthly_totals, "monthly_top_seller": reporting.monthly_top_seller,
    "reserve_batch": reservations.reserve_batch, "cancel_batch": reservations.cancel_batch,
    "validate_keys": reservations.validate_keys,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_global_window(spark, sf_dir, name):
    plan = plan_text(JOBS[name](spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        if line.startswith("Arguments: [") and "windowspecdefinition(" in line:
            assert not re.search(r"\], \[\], \[", line), line


def test_python_only_in_the_ordered_replay(spark, sf_dir):
    plan = plan_text(reservations.replay_requests(spark, sf_dir))
    assert plan.count("MapInArrow") >= 1
    assert "Exchange" in plan and "hashpartitioning(pool_id" in plan


def test_monthly_report_prunes_columns_and_rows(spark, sf_dir):
    plan = plan_text(reporting.monthly_report(spark, sf_dir))
    scan = next(line for line in plan.splitlines() if line.startswith("PushedFilters") and "dt," in line)
    assert "GreaterThanOrEqual(dt,2024-11-01T00:00)" in scan and "LessThan(dt,2025-11-01T00:00)" in scan
    assert "ReadSchema: struct<id:bigint,dt:timestamp_ntz,employee_id:bigint,amount:decimal(18,2)>" in plan
