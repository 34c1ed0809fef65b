"""Physical-plan checks: everything stays on the JVM, lookups are broadcast, scans are pruned."""

from __future__ import annotations

import pytest

from scrubjay.jobs import campaigns as campaign_jobs
from scrubjay.jobs import learner as learner_jobs
from scrubjay.jobs import quality as quality_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    learner_jobs.learner_kpis, learner_jobs.geo_drill_down, learner_jobs.top_institutions,
    campaign_jobs.campaign_kpis, campaign_jobs.campaign_drill_down, quality_jobs.raw_missing_profile,
    quality_jobs.orphan_application_keys,
])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_lookup_tables_are_broadcast(spark, sf0001):
    plan = _plan(learner_jobs.master_rows(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 2


def test_master_scan_reads_only_needed_account_columns(spark, sf0001):
    plan = _plan(learner_jobs.master_rows(spark, sf0001))
    account_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "user_id" in line]
    assert account_scans
    for line in account_scans:
        read = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
        assert "email" not in read and "user_create_date" not in read


def test_applications_are_counted_before_they_meet_the_learners(spark, sf0001):
    plan = _plan(learner_jobs.learners_by_country(spark, sf0001))
    # A printed plan lists what runs first last.
    assert plan.index("Join [enrollment_id") < plan.index("HashAggregate(keys=[enrollment_id")
