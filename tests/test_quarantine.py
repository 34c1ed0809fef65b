"""Rows that would stop a refresh are set aside.  All rows here are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from scrubjay.functions.text import col
from scrubjay.jobs import learner as learner_jobs
from scrubjay.jobs import quality as quality_jobs
from scrubjay.plans import learner as L
from scrubjay.plans import quality as Q
from tests.compare import normalised


def test_copies_go_before_repeated_keys(spark):
    ms = "1672531200000"
    rows = [("1", "A", ms, None, "5")] * 3 + [("2", "B", ms, None, "5"), ("3", "B", ms, None, "6"), ("3", "B", ms, None, "6")]
    rows += [("4", None, ms, None, "7"), ("5", "C", ms, None, "many"), ("6", "C", ms, None, "8"), (None, "", None, None, None)]
    raw = spark.createDataFrame(rows, "cohort_id string, cohort_code string, start_date string, end_date string, size string")
    good, aside = Q.quarantine_rows("cohort_raw", raw, L.cohort_keep(), L.cohort_value_checks(), col("cohort_code"))
    # The last row is no cohort, so the stage drops it and it can't do harm.
    assert normalised(good.collect()) == normalised([rows[0], rows[8], rows[9]])
    assert sorted((r.reason, r.row_count) for r in aside.collect()) == [
        ("bad_size", 1), ("copy of another row", 1), ("copy of another row", 2), ("missing key", 1), ("repeated key", 1), ("repeated key", 1)]
    assert aside.where("reason = 'missing key'").first().raw_row == (
        '{"cohort_id":"4","cohort_code":null,"start_date":"1672531200000","end_date":null,"size":"7"}')


def test_clean_tables_give_the_usual_master(spark, sf0001):
    rows = lambda df: normalised(df.drop("index_no").collect())
    assert rows(learner_jobs.refresh_master_quarantine(spark, sf0001)) == rows(learner_jobs.master_rows(spark, sf0001))


def test_repeated_cohorts_do_not_stop_the_refresh(spark):
    master = learner_jobs.refresh_master_quarantine(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert master.count() == master.select("index_no").distinct().count() > 0


def test_cohort_fills_add_up_to_the_staged_rows(spark, sf0001):
    found = {r.assigned_cohort: r for r in quality_jobs.cohort_fill_rate(spark, sf0001).collect()}
    staged = learner_jobs.checked_applications(spark, sf0001).groupBy("assigned_cohort").count().collect()
    assert {k: r.given + r.filled for k, r in found.items()} == {r[0]: r[1] for r in staged}
    assert sum(r.filled > 0 for r in found.values()) <= 1


def test_reading_the_good_rows_shuffles_nothing_again(spark, capsys):
    raw = spark.createDataFrame([("Learner#1", "A"), ("Learner#2", "B"), ("Learner#2", "C")], "learner_id string, degree string")
    good, _ = Q.quarantine_rows("user_data", raw, F.lit(True), {}, col("learner_id"))
    assert [tuple(r) for r in good.collect()] == [("Learner#1", "A")]
    capsys.readouterr()
    good.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
