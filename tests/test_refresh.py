"""The learner refresh writes six tables all or nothing, and a rerun replaces them."""

from __future__ import annotations

import pytest

from scrubjay.errors import ValidationError
from scrubjay.jobs import campaigns as campaign_jobs
from scrubjay.jobs import learner as learner_jobs
from scrubjay.sources.sinks import read_table, write_new
from tests.compare import normalised

TABLES = ["cognito_raw_staging", "user_data_staging", "learner_opportunity_staging", "cohort_data_staging",
          "opportunity_staging", "master_table"]


def _copy_raw(spark, src, dst, cohorts=None):
    for name in ("cognito_raw", "user_data", "learner_opportunity_raw", "cohort_raw", "opportunity_data",
                 "marketing_campaigns"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "cohort_raw" and cohorts is not None:
            df = cohorts(df)
        df.write.parquet(f"{dst}/{name}.parquet")


def test_refresh_writes_master_and_reruns_cleanly(spark, sf0001, tmp_path):
    target = str(tmp_path / "tables")
    learner_jobs.refresh_learner_tables(spark, sf0001, target)
    master = read_table(spark, target, "master_table")
    rows = master.collect()
    assert sorted(r.index_no for r in rows) == list(range(1, len(rows) + 1))
    expected = learner_jobs.master_rows(spark, sf0001).collect()
    assert normalised([tuple(r)[1:] for r in rows]) == normalised(expected)
    before = {t: read_table(spark, target, t).count() for t in TABLES}
    learner_jobs.refresh_learner_tables(spark, sf0001, target)
    assert {t: read_table(spark, target, t).count() for t in TABLES} == before


def test_failed_refresh_leaves_previous_tables(spark, sf0001, tmp_path):
    target = str(tmp_path / "tables")
    learner_jobs.refresh_learner_tables(spark, sf0001, target)
    before = {t: normalised(read_table(spark, target, t).collect()) for t in ("cohort_data_staging", "master_table")}
    bad = str(tmp_path / "bad")
    # A cohort row repeated: the cohort key breaks, so nothing may be written.
    _copy_raw(spark, sf0001, bad, cohorts=lambda df: df.unionByName(df.limit(1)))
    with pytest.raises(ValidationError):
        learner_jobs.refresh_learner_tables(spark, bad, target)
    after = {t: normalised(read_table(spark, target, t).collect()) for t in before}
    assert after == before


def test_refresh_stopped_between_writes_leaves_previous_tables(spark, sf0001, tmp_path, monkeypatch):
    target = str(tmp_path / "tables")
    learner_jobs.refresh_learner_tables(spark, sf0001, target)
    before = {t: read_table(spark, target, t).inputFiles() for t in TABLES}
    done = []

    def failing(df, root, name):
        if len(done) == 2:
            raise OSError("no space left")
        done.append(name)
        return write_new(df, root, name)

    monkeypatch.setattr(learner_jobs, "write_new", failing)
    with pytest.raises(OSError):
        learner_jobs.refresh_learner_tables(spark, sf0001, target)
    assert len(done) == 2
    assert {t: read_table(spark, target, t).inputFiles() for t in TABLES} == before


def test_stage_replaces_its_own_table_only(spark, sf0001, tmp_path):
    target = str(tmp_path / "tables")
    learner_jobs.stage_cohorts(spark, sf0001, target)
    cohorts = read_table(spark, target, "cohort_data_staging").inputFiles()
    first = learner_jobs.stage_opportunities(spark, sf0001, target)
    second = learner_jobs.stage_opportunities(spark, sf0001, target)
    assert normalised(first.collect()) == normalised(second.collect())
    assert read_table(spark, target, "opportunity_staging").inputFiles() == second.inputFiles() != first.inputFiles()
    assert read_table(spark, target, "cohort_data_staging").inputFiles() == cohorts


def test_audit_finds_a_report_loaded_twice(spark, sf0001):
    once = campaign_jobs.loaded_rows(spark, sf0001).count()
    twice = campaign_jobs.reload_campaigns_twice(spark, sf0001)
    found = {r.metric: r.value for r in campaign_jobs.audit_load(campaign_jobs.raw_campaigns(spark, sf0001), twice).collect()}
    assert (found["loaded_rows"], found["duplicate_groups"], found["duplicate_rows"]) == (2 * once, once, 2 * once)


def test_reload_twice_doubles_and_overwrite_does_not(spark, sf0001):
    once = campaign_jobs.loaded_rows(spark, sf0001).collect()
    assert normalised(campaign_jobs.reload_campaigns_twice(spark, sf0001).collect()) == normalised(once + once)
    assert normalised(campaign_jobs.load_campaigns_overwrite(spark, sf0001).collect()) == normalised(once)
