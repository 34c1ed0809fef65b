"""Approximate and predictive jobs checked against exact brute-force values."""

from __future__ import annotations

import bisect
import math

import numpy as np

from scrubjay.functions import parse as P
from scrubjay.jobs import learner as learner_jobs
from scrubjay.jobs import quality as quality_jobs
from scrubjay.plans import learner as L
from scrubjay.sources.tables import LearnerSources


def _rank_span(ordered, value):
    """1-based ranks that ``value`` occupies in the sorted list."""
    return bisect.bisect_left(ordered, value) + 1, bisect.bisect_right(ordered, value)


def test_approx_learner_kpis_within_two_percent(spark, sf001):
    exact = learner_jobs.learner_kpis(spark, sf001).first().asDict()
    approx = learner_jobs.approx_learner_kpis(spark, sf001).first().asDict()
    assert approx["applications"] == exact["applications"]
    for k in ("learners", "opportunities", "countries", "institutions", "cohorts"):
        assert abs(approx[k] - exact[k]) <= 0.02 * exact[k], k


def test_approx_learners_by_country_within_five_percent(spark, sf001):
    exact = {r.country: (r.learners, r.applications) for r in learner_jobs.learners_by_country(spark, sf001).collect()}
    approx = {r.country: (r.learners_estimate, r.applications)
              for r in learner_jobs.approx_learners_by_country(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for country, (learners, applications) in exact.items():
        est, apps = approx[country]
        assert apps == applications
        assert abs(est - learners) <= 0.05 * learners, country


def test_approx_birthdate_median_rank(spark, sf001):
    raw = LearnerSources(spark, sf001).accounts
    dates = sorted(r.d for r in raw.select(P.day_month_year("birthdate").alias("d")).collect() if r.d is not None)
    row = quality_jobs.approx_birthdate_median(spark, sf001).first()
    n = len(dates)
    assert row.n_dates == n
    lo, hi = _rank_span(dates, row.approx_median)
    target = (n + 1) // 2
    assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_apply_date_deciles_rank(spark, sf001):
    times = sorted(r.apply_date for r in learner_jobs.stage_applications(spark, sf001).collect()
                   if r.apply_date is not None)
    n = len(times)
    rows = sorted(quality_jobs.approx_apply_date_quantiles(spark, sf001).collect(), key=lambda r: r.p)
    assert [round(r.p, 1) for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in rows:
        lo, hi = _rank_span(times, r.value)
        target = math.ceil(r.p * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, r.p


def test_corrected_profile_repairs_markers(spark, sf001):
    src = LearnerSources(spark, sf001)
    staged = L.stage_all(src, L.CORRECTED)
    bad = staged.accounts.where(
        "email = 'NULL' OR city = 'NULL' OR state = 'NULL' OR upper(trim(gender)) IN ('', 'NULL')").count()
    assert bad == 0
    assert staged.opportunities.where("opportunity_name = 'NULL' OR tracking_questions = 'NULL'").count() == 0
    # Cohort codes keep their case: every staged code is a trimmed raw code or the mode.
    raw_codes = {r[0] for r in src.applications.selectExpr("trim(assigned_cohort)").distinct().collect()}
    mode = staged.fills["applications"].cohort_mode
    staged_codes = {r[0] for r in staged.applications.select("assigned_cohort").distinct().collect()}
    assert staged_codes <= raw_codes | {mode}
