"""Dashboard metrics on small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from scrubjay.functions import parse as P
from scrubjay.plans import metrics as M


def test_funnel_by_account_divides_the_sums_of_a_month(spark):
    rows = spark.createDataFrame(
        [("A", datetime(2024, 1, 5), 100, 50), ("A", datetime(2024, 1, 9), 300, 50), ("A", datetime(2024, 2, 1), 0, 7), ("a", datetime(2024, 1, 1), None, 1)],
        "ad_account_name string, reporting_starts timestamp_ntz, outbound_clicks int, landing_page_views int",
    )
    found = {(r[0], r[1]): tuple(r[2:]) for r in M.campaign_funnel_by_account(rows).collect()}
    assert found == {
        ("A", date(2024, 1, 1)): (400, 100, 0.25, 0.75), ("A", date(2024, 2, 1)): (0, 7, None, None), ("a", date(2024, 1, 1)): (None, 1, None, None),
    }


def test_activation_keeps_countries_without_applicants(spark):
    profiles = spark.createDataFrame([("1", "X"), ("2", "X"), ("3", "Y")], "learner_id string, country string")
    accounts = spark.createDataFrame([("1",), ("3",)], "user_id string")
    counted = spark.createDataFrame([("1", 2)], "learner_id string, applications long")
    found = {tuple(r) for r in M.learner_activation_by_country(profiles, accounts, counted).collect()}
    assert found == {("X", 2, 1, 1, 2, 0.5), ("Y", 1, 1, 0, 0, 0.0)}


def test_cohort_size_by_year_skips_a_gap(spark):
    rows = [("a", 2022, 10), ("a", 2022, 10), ("b", 2022, 5), ("c", 2024, 7), ("d", 2025, 1)]
    counted = spark.createDataFrame([(c, datetime(y, 3, 1), n, 1) for c, y, n in rows],
                                    "cohort_code string, start_date timestamp_ntz, size int, applications long")
    found = [tuple(r) for r in M.cohort_size_by_year(counted).orderBy("start_year").collect()]
    assert found == [(2022, 25, 15, 2, None, None), (2024, 7, 7, 1, None, None), (2025, 1, 1, 1, 7, -6)]


def test_stage_and_report_share_the_value_tests(spark):
    df = spark.createDataFrame([("1e30", "2024-01-01T00:00:00+0530"), ("1.6e12", "2024-01-01T00:00:00+05:30")], "n string, t string")
    rows = df.select(P.epoch_millis_ok("n"), P.instant_ok("t")).collect()
    assert [tuple(r) for r in rows] == [(False, False), (True, True)]


def test_retention_counts_a_learner_once_a_month(spark):
    rows = [("a", date(2024, 11, 1), 3), ("a", date(2025, 1, 1), 1), ("b", date(2024, 11, 1), 1), ("c", date(2025, 1, 1), 2)]
    found = {tuple(r) for r in M.learner_retention(spark.createDataFrame(rows, "learner_id string, month date, applications long")).collect()}
    assert found == {(date(2024, 11, 1), 0, 2, 2, 1.0), (date(2024, 11, 1), 2, 2, 1, 0.5), (date(2025, 1, 1), 0, 1, 1, 1.0)}


def test_recommendations_follow_shared_choices(spark):
    # x and y are chosen together twice, x and z once, y and z once; w stands alone.
    chosen = {"a": "x", "b": "xy", "c": "xyz", "d": "w", "e": "y"}
    counted = spark.createDataFrame([(u, o) for u, own in chosen.items() for o in own], "learner_id string, opportunity_id string")
    names = spark.createDataFrame([(o, "Same name") for o in "wxyz"], "opportunity_id string, opportunity_name string")
    found = {(r.learner_id, r["rank"], r.opportunity_id, r.score) for r in M.recommend_opportunities(counted, names).collect()}
    assert found == {("a", 1, "y", 2), ("a", 2, "z", 1), ("b", 1, "z", 2), ("e", 1, "x", 2), ("e", 2, "z", 1)}
    assert {r.learner_id for r in M.recommend_opportunities(counted, names, k=1).where("opportunity_id = 'z'").collect()} == {"b"}


def test_benchmark_is_the_mean_of_the_year_before(spark):
    counted = spark.createDataFrame([("a", date(2023, 1, 1), 2), ("b", date(2023, 1, 1), 2), ("a", date(2024, 1, 1), 6), ("a", date(2024, 2, 1), 3)],
                                    "learner_id string, month date, applications long")
    loaded = spark.createDataFrame([(datetime(2024, 1, 5), 0, 4, 1.0), (datetime(2024, 2, 5), 4, 2, 1.0), (datetime(2024, 3, 5), None, 2, 1.0)],
                                   "reporting_starts timestamp_ntz, outbound_clicks int, landing_page_views int, amount_spent_aed double")
    found = {(r.kpi, r.month.isoformat()[:7]): (r.value, r.benchmark, r.ratio) for r in M.monthly_kpi_benchmark(counted, loaded).collect()}
    assert found == {
        ("applications", "2023-01"): (4.0, None, None), ("applications", "2024-01"): (6.0, 4.0, 1.5), ("applications", "2024-02"): (3.0, 6.0, 0.5),
        ("learners", "2023-01"): (2.0, None, None), ("learners", "2024-01"): (1.0, 2.0, 0.5), ("learners", "2024-02"): (1.0, 1.0, 1.0),
        ("outbound_clicks", "2024-01"): (0.0, None, None), ("outbound_clicks", "2024-02"): (4.0, 0.0, None),
        ("conversion", "2024-02"): (0.5, None, None), ("cost_per_click", "2024-02"): (0.25, None, None),
    }
