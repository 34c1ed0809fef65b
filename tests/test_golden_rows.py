"""Small hand-built tables with expected output derived by hand from the cleaning rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from scrubjay.errors import ValidationError
from scrubjay.plans import campaigns as C
from scrubjay.plans import learner as L
from scrubjay.sources.tables import CAMPAIGN_SCHEMA, RAW_TEXT_COLUMNS, LearnerSources

TS = "2024-01-02T03:04:05.678Z"

ACCOUNTS = [
    (" u1 ", " a@x.io ", "Male", TS, TS, "02-01-2000", "Pune", "411001", "MH"),
    ("u2", "", "Male", TS, TS, "10-05-1990", "", "AB1", "MH"),
    ("u3", "NULL", "Don%27t want to specify", TS, TS, "25-03-1995", "Pune", " 00501 ", "NULL"),
    ("u4", None, "null", TS, TS, "NULL", "NULL", "411001", None),
    ("u5", "e@x.io", "NULL", TS, TS, None, "NULL", "null", "NULL"),
    ("u6", "f@x.io", None, TS, TS, "28-12-1985", "NULL", "", "NULL"),
    ("u7", "g@x.io", "", TS, TS, "3/2/2001", "Lagos", None, "la"),
]


def _text_df(spark, name, rows):
    schema = ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS[name])
    return spark.createDataFrame(rows, schema)


def _by_first(rows):
    return {r[0]: tuple(r) for r in rows}


def test_accounts(spark):
    raw = _text_df(spark, "cognito_raw", ACCOUNTS)
    fills = L.account_fills(raw)
    assert (fills.gender_mode, fills.city_mode, fills.zip_mode, fills.state_mode) == ("MALE", "PUNE", 411001, "MH")
    assert fills.birthdate_median_text == "25-03-1995"
    out = _by_first(L.stage_accounts(raw, fills).collect())
    t = dt.datetime(2024, 1, 2, 3, 4, 5, 678000)
    med = dt.date(1995, 3, 25)
    assert set(out) == {"u1", "u2", "u3", "u4", "u7"}
    assert out["u1"] == ("u1", "A@X.IO", "MALE", t, t, dt.date(2000, 1, 2), "PUNE", 411001, "MH")
    assert out["u2"] == ("u2", "UNKNOWN", "MALE", t, t, dt.date(1990, 5, 10), "PUNE", 411001, "MH")
    assert out["u3"] == ("u3", "NULL", "DO NOT WANT TO SPECIFY", t, t, med, "PUNE", 501, "NULL")
    assert out["u4"] == ("u4", "UNKNOWN", "MALE", t, t, med, "NULL", 411001, "MH")
    assert out["u7"] == ("u7", "G@X.IO", "", t, t, med, "LAGOS", 411001, "LA")


def test_accounts_corrected_median_orders_dates(spark):
    raw = _text_df(spark, "cognito_raw", ACCOUNTS)
    fills = L.account_fills(raw, L.CORRECTED)
    # Real dates 2000-01-02, 1990-05-10, 1995-03-25, 1985-12-28: the lower median is 1990-05-10.
    assert fills.birthdate_median_days == (dt.date(1990, 5, 10) - dt.date(1970, 1, 1)).days


def test_stage_all_matches_stepwise_stages(spark, tmp_path):
    """The fused statistics jobs give the same staged rows as the per-table functions."""
    root = str(tmp_path)
    _text_df(spark, "cognito_raw", ACCOUNTS).write.parquet(f"{root}/cognito_raw.parquet")
    _text_df(spark, "user_data", [("Learner#u1", "Graduate", "Uni A", "Physics", "India"),
                                  ("Learner#u2", "NULL", "null", "n a", "NULL")]).write.parquet(f"{root}/user_data.parquet")
    _text_df(spark, "learner_opportunity_raw", [
        ("Learner#u1", "O1", "C1", "2024-03-01T10:00:00Z", "1070"),
        ("Learner#u2", " O1 ", "", "NULL", "NULL"),
    ]).write.parquet(f"{root}/learner_opportunity_raw.parquet")
    _text_df(spark, "cohort_raw", [("Cohort#1", "C1", "1672531200000", "1675209600000", "100")]).write.parquet(
        f"{root}/cohort_raw.parquet")
    _text_df(spark, "opportunity_data", [("O1", "Data Intern", "Internship", "a1", "q1")]).write.parquet(
        f"{root}/opportunity_data.parquet")
    src = LearnerSources(spark, root)
    staged = L.stage_all(src)
    expected = L.stage_accounts(src.accounts, L.account_fills(src.accounts))
    assert sorted(staged.accounts.collect()) == sorted(expected.collect())
    apps = sorted(staged.applications.collect())
    assert [(r.enrollment_id, r.learner_id, r.assigned_cohort, r.status) for r in apps] == [
        ("u1", "O1", "C1", 1070), ("u2", "O1", "C1", 1070)]
    master = L.build_master(staged).collect()
    assert sorted(r.index_no for r in master) == [1, 2]


def test_profiles(spark):
    raw = _text_df(spark, "user_data", [
        ("Learner#u1", "Graduate", "Uni A", "Physics", "India"),
        ("Learner#u2", "NULL", "null", "n a", "NULL"),
        ("Learner#u3", "Graduate", "Uni A", None, ""),
        ("Learner#u4", "", None, "Physics", None),
        ("Learner#u5", "PhD", "Uni B", "NULL", "Ghana"),
    ])
    out = _by_first(L.stage_profiles(raw, L.profile_fills(raw)).collect())
    assert out["u1"] == ("u1", "GRADUATE", "UNI A", "PHYSICS", "INDIA")
    assert out["u2"] == ("u2", "GRADUATE", "UNI A", "UNKNOWN", "UNKNOWN")
    assert out["u3"] == ("u3", "GRADUATE", "UNI A", "PHYSICS", "")
    assert out["u4"] == ("u4", "", "UNI A", "PHYSICS", "UNKNOWN")
    assert out["u5"] == ("u5", "PHD", "UNI B", "UNKNOWN", "GHANA")


def test_applications(spark):
    raw = _text_df(spark, "learner_opportunity_raw", [
        ("Learner#u1", "O1", "C1", "2024-03-01T10:00:00Z", "1070"),
        ("Learner#u1", " O2 ", "", "NULL", "NULL"),
        ("Learner#u2", "O1", "C1", "2024-06-01T05:30:00+05:30", "1070"),
        ("Learner#u3", "O2", "C2", "2023-02-01T00:00:00Z", "1030"),
        ("Learner#u3", "O3", "C2", "2023-01-01T00:00:00Z", " 1030 "),
        ("Learner#u4", "O1", "NULL", None, ""),
        ("Learner#u5", "O1", "C1", "2023-05-05T00:00:00Z", "1070"),
        ("NULL", "NULL", "NULL", "NULL", "NULL"),
        (None, None, None, None, None),
    ])
    fills = L.application_fills(raw)
    latest = dt.datetime(2024, 6, 1, 0, 0)
    assert (fills.cohort_mode, fills.status_mode) == ("C1", 1070)
    rows = sorted(L.stage_applications(raw, fills).collect(), key=lambda r: (r[0], r[1]))
    assert len(rows) == 8
    got = {(r.enrollment_id, r.learner_id): (r.assigned_cohort, r.apply_date, r.status) for r in rows}
    assert got[("u1", "O2")] == ("C1", latest, 1070)
    assert got[("u2", "O1")] == ("C1", latest, 1070)
    assert got[("u3", "O3")] == ("C2", dt.datetime(2023, 1, 1), 1030)
    assert got[("u4", "O1")] == ("NULL", latest, 1070)
    assert got[("", "NULL")] == ("NULL", latest, 1070)


def test_cohorts(spark):
    raw = _text_df(spark, "cohort_raw", [
        ("Cohort#1", "C1", "1672531200000", "1675209600000", "100"),
        ("Cohort#2", "C2", "1.7E+12", "1700000000123", "40"),
        ("", None, None, None, None),
    ])
    out = _by_first(L.stage_cohorts(raw).collect())
    assert set(out) == {"Cohort#1", "Cohort#2"}
    assert out["Cohort#1"][2:] == (dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1), 100)
    assert out["Cohort#2"][2:] == (dt.datetime(2023, 11, 14, 22, 13, 20),
                                   dt.datetime(2023, 11, 14, 22, 13, 20, 123000), 40)


def test_opportunities(spark):
    raw = _text_df(spark, "opportunity_data", [
        ("O1", " Data Intern ", "Internship", "a1", "q1"),
        ("O2", "null", "Course", None, "NULL"),
        ("O3", "Hackathon", "Event", "c3", ""),
    ])
    out = _by_first(L.stage_opportunities(raw).collect())
    assert out == {
        "O1": ("O1", "DATA INTERN", "INTERNSHIP", "A1", "Q1"),
        "O2": ("O2", "NULL", "COURSE", "UNKNOWN", "NULL"),
    }


def _campaign_rows(spark, rows):
    base = ("acct", None, None, "campaign", 100, None, None, "Link Clicks", 5, Decimal("1.0000000000"),
            Decimal("10.0000000000"), None, dt.datetime(2024, 1, 1))
    full = []
    for name, status, clicks, views, cpc in rows:
        r = list(base)
        r[1], r[2], r[5], r[6], r[11] = name, status, clicks, views, cpc
        full.append(tuple(r))
    return spark.createDataFrame(full, CAMPAIGN_SCHEMA)


def test_campaign_load(spark):
    raw = _campaign_rows(spark, [
        ("jan.promo", "not_delivering", 2, 1, Decimal("0.10")),
        ("jan.promo", "NOT_DELIVERING", 2, 1, Decimal("0.10")),
        (None, "active", None, None, None),
        ("SPRING sale", "active", 3, 2, Decimal("0.15")),
        ("fall-2024", None, 3, 2, Decimal("0.15")),
    ])
    fills = C.campaign_fills(raw)
    assert (fills.campaign_name_mode, fills.clicks_fill, fills.views_fill, fills.cpc_fill) == (
        "jan.promo", 3, 2, Decimal("0.13"))
    got = sorted((r.campaign_name, r.delivery_status, r.outbound_clicks, r.landing_page_views, r.cpc_cost_per_link_click)
                 for r in C.load_rows(raw, fills).collect())
    assert got == sorted([
        ("Jan.Promo", "Not_Delivering", 2, 1, Decimal("0.1000000000")),
        ("Jan.Promo", "Active", 3, 2, Decimal("0.1300000000")),
        ("Spring Sale", "Active", 3, 2, Decimal("0.1500000000")),
        ("Fall-2024", None, 3, 2, Decimal("0.1500000000")),
    ])


# --------------------------------------------------------------------------- failures

STAGE_TABLES = {
    "accounts": ("cognito_raw", "cognito_raw_staging"),
    "profiles": ("user_data", "user_data_staging"),
    "applications": ("learner_opportunity_raw", "learner_opportunity_staging"),
    "cohorts": ("cohort_raw", "cohort_data_staging"),
    "opportunities": ("opportunity_data", "opportunity_staging"),
}


class _Raw:
    """Raw learner tables: the given ones, the others empty."""

    def __init__(self, spark, **given):
        for attr, (raw_name, _) in STAGE_TABLES.items():
            setattr(self, attr, given.get(attr, _text_df(spark, raw_name, [])))


def _staged(spark, **given):
    """Staged learner tables: the given ones, the others empty with their staging schema."""
    frames = {attr: given.get(attr, spark.createDataFrame([], L.STAGING_SCHEMAS[staging]))
              for attr, (_, staging) in STAGE_TABLES.items()}
    return L.StagedLearners(**frames)


def test_repeated_trimmed_user_id_fails(spark):
    raw = _text_df(spark, "cognito_raw", [ACCOUNTS[0], ("u1",) + ACCOUNTS[1][1:]])
    staged = _staged(spark, accounts=L.stage_accounts(raw, L.account_fills(raw)))
    with pytest.raises(ValidationError) as e:
        L.validate_learners(_Raw(spark, accounts=raw), staged)
    assert "bad_key_user_id" in str(e.value)


def test_impossible_birthdate_fails(spark):
    raw = _text_df(spark, "cognito_raw", [("u1", "a", "Male", TS, TS, "01-01-2000", "Pune", "1", "MH"),
                                          ("u2", "a", "Male", TS, TS, "31-02-2001", "Pune", "1", "MH")])
    staged = _staged(spark, accounts=L.stage_accounts(raw, L.account_fills(raw)))
    with pytest.raises(ValidationError) as e:
        L.validate_learners(_Raw(spark, accounts=raw), staged)
    assert "bad_birthdate" in str(e.value)


def test_impossible_median_birthdate_fails(spark):
    raw = _text_df(spark, "cognito_raw", [("u1", "a", "Male", TS, TS, "31-02-2001", "Pune", "1", "MH")])
    with pytest.raises(ValidationError):
        L.account_fills(raw)


def test_lowercase_null_status_fails(spark):
    raw = _text_df(spark, "learner_opportunity_raw", [("Learner#u1", "O1", "C1", "2024-03-01T10:00:00Z", "null")])
    with pytest.raises(ValidationError) as e:
        L.validate_learners(_Raw(spark, applications=raw), _staged(spark))
    assert "bad_status" in str(e.value)


def test_status_mode_that_is_not_an_integer_fails(spark):
    rows = [("Learner#u1", "O1", "C1", "2024-03-01T10:00:00Z", "NULL")] * 2 + [
        ("Learner#u2", "O1", "C1", "2024-03-01T10:00:00Z", "1070")]
    raw = _text_df(spark, "learner_opportunity_raw", rows)
    with pytest.raises(ValidationError):
        L.application_fills(raw)


def test_profile_ids_without_separator_collide(spark):
    raw = _text_df(spark, "user_data", [("u1", "a", "b", "c", "d"), ("u2", "a", "b", "c", "d")])
    staged = _staged(spark, profiles=L.stage_profiles(raw, L.profile_fills(raw)))
    with pytest.raises(ValidationError):
        L.validate_learners(_Raw(spark, profiles=raw), staged)


def test_long_campaign_name_fails(spark):
    raw = _campaign_rows(spark, [("x" * 151, "active", 1, 1, Decimal("0.1"))])
    with pytest.raises(ValidationError):
        C.load_rows(raw)


def test_trailing_spaces_do_not_count_towards_the_limit(spark):
    raw = _campaign_rows(spark, [("x" * 150 + "   ", "active", 1, 1, Decimal("0.1"))])
    assert C.load_rows(raw).count() == 1


def test_all_null_campaign_column_keeps_rows(spark):
    raw = _campaign_rows(spark, [("a", "active", None, 1, None), ("b", "active", None, 2, None)])
    rows = C.load_rows(raw).collect()
    assert len(rows) == 2 and all(r.outbound_clicks is None and r.cpc_cost_per_link_click is None for r in rows)


def test_empty_tables_give_empty_outputs(spark):
    raw = _text_df(spark, "cognito_raw", [])
    fills = L.account_fills(raw)
    assert fills.gender_mode is None and fills.birthdate_median_days is None
    assert L.stage_accounts(raw, fills).count() == 0


def test_profiles_corrected_fill_missing_majors_and_keep_junk_apart(spark):
    rows = [("Learner#1", "BSC", "X", m, "Y") for m in ("Law", " law ", "null", " NULL ", "", None, "xyz", "Art")]
    raw = spark.createDataFrame(rows, "learner_id string, degree string, institution string, major string, country string")
    staged = L.stage_profiles(raw, L.profile_fills(raw, L.CORRECTED), L.CORRECTED)
    assert sorted(r["major"] for r in staged.collect()) == ["ART"] + ["LAW"] * 6 + ["UNKNOWN"]
