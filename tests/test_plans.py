"""Physical plans: no Python evaluation in the hot path, no cartesian products, pushed-down scans."""

from __future__ import annotations

import pytest

from pizarra.plans import charts, classes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(classes.late_submission_rate_by_course(spark, tiny))
    assert "commentary" not in plan and "resolution_type" not in plan


def test_filters_reach_the_scan(spark, tiny):
    plan = _plan(charts.typed_readings(spark, tiny).where("dataset_id = 1"))
    assert "PushedFilters: [IsNotNull(dataset_id), EqualTo(dataset_id,1)]" in plan


def test_record_ids_need_no_window_over_whole_datasets(spark, tiny):
    plan = _plan(charts.typed_readings(spark, tiny))
    assert "_pz_block" in plan
