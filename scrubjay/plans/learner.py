"""The learner pipeline: five staging jobs and the master-table build.

Each staging job is split into three parts:

* ``*_fills``: table-wide fill values (modes, a median, the latest date),
  computed over *all* raw rows, before any row is dropped;
* ``stage_*``: a lazy projection of the raw table using those fills;
* ``*_problems``: counts of values or keys that would make the stage fail.

Two profiles are supported.  ``literal`` reproduces the original cleaning
rules exactly, including their inconsistent definitions of "missing" (a mode
can be ``''``, ``'NULL'`` survives in some columns, the birthdate median
sorts text).  ``corrected`` applies one missing-value test per column
(NULL, blank or any case of ``null``) to both voting and filling, votes on
normalised values, takes the median of real dates, keeps the cohort code's
case, and turns unparseable values into fills; it fails only where a column has no fill.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.errors import ValidationError
from scrubjay.functions import parse as P
from scrubjay.functions.text import col, is_null_or_blank, key_part, null_or_marker, nullif, trim, ut
from scrubjay.operators.constraints import key_violations
from scrubjay.operators.numbering import number_rows
import datetime as _dt
import re

from scrubjay.operators.stats import (
    ModeSpec, lower_median, median_at, mode_frame, modes_from_counts, vote_counts,
)
from scrubjay.sources.tables import MASTER_SCHEMA, STAGING_SCHEMAS, LearnerSources, conform

LITERAL = "literal"
CORRECTED = "corrected"
PROFILES = (LITERAL, CORRECTED)
LEARNER_TABLES = ("cognito_raw", "user_data", "learner_opportunity_raw", "cohort_raw", "opportunity_data")

# Free-text answers to "major" that mean no answer; matched after trimming and lower-casing.
JUNK_MAJORS = ("na", "n a", "nil", "not", "none", "no", "nou", "ntg", "xyz", "job", "hii", "hey", "null")

# The one recoded gender answer (a URL-escaped apostrophe in the export).
GENDER_RECODE = ("DON%27T WANT TO SPECIFY", "DO NOT WANT TO SPECIFY")

UNKNOWN = "UNKNOWN"


def _check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, got {profile!r}")


def _missing(c: str | Column) -> Column:
    """The corrected profile's single missing-value test."""
    x = col(c)
    return x.isNull() | (trim(x) == F.lit("")) | (F.lower(trim(x)) == F.lit("null"))


def _lit_or_null(value: Any, dtype: str) -> Column:
    return F.lit(value).cast(dtype) if value is not None else F.lit(None).cast(dtype)


def _date_lit(days: int | None) -> Column:
    return F.date_from_unix_date(F.lit(days)) if days is not None else F.lit(None).cast("date")


def _ts_lit(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros)) if micros is not None else F.lit(None).cast("timestamp")


# --------------------------------------------------------------------------- accounts

ACCOUNT_MISSING_TOKENS = ("NULL", "", "null")


@dataclass(frozen=True)
class AccountFills:
    gender_mode: str | None
    city_mode: str | None
    zip_mode: int | None
    state_mode: str | None
    birthdate_median_days: int | None  # days since 1970-01-01
    birthdate_median_text: str | None = None
    n_birthdates: int = 0


def account_mode_specs(profile: str = LITERAL) -> dict[str, ModeSpec]:
    _check_profile(profile)
    if profile == LITERAL:
        text = {
            f"{c}_mode": ModeSpec(col(c), ~null_or_marker(c), F.upper) for c in ("gender", "city", "state")
        }
        zip_spec = ModeSpec(col("zip"), P.is_digits("zip"), P.digits_to_long, strict=True)
    else:
        g = ut("gender")
        gender_value = F.when(g == F.lit(GENDER_RECODE[0]), F.lit(GENDER_RECODE[1])).otherwise(g)
        text = {"gender_mode": ModeSpec(gender_value, ~_missing("gender"))}
        text.update({f"{c}_mode": ModeSpec(ut(c), ~_missing(c)) for c in ("city", "state")})
        zip_spec = ModeSpec(P.digits_to_long("zip").cast("string"), P.digits_to_long("zip").isNotNull(),
                            lambda v: v.cast("bigint"))
    return {"gender_mode": text["gender_mode"], "city_mode": text["city_mode"],
            "zip_mode": zip_spec, "state_mode": text["state_mode"]}


def account_fills(raw: DataFrame, profile: str = LITERAL) -> AccountFills:
    """Modes of gender, city, zip and state and the birthdate median, over all raw rows."""
    _check_profile(profile)
    specs = account_mode_specs(profile)
    m = _collect_modes(raw, specs, "cognito_raw")
    if profile == LITERAL:
        n, text = lower_median(raw, col("birthdate"))
        days = None
        if text is not None:
            row = raw.sparkSession.range(1).select(
                F.unix_date(F.try_to_date(F.trim(F.lit(text)), "dd-MM-yyyy")).alias("d")
            ).first()
            days = row["d"]
            if days is None:
                raise ValidationError("cognito_raw", {"birthdate_median_unparseable": 1})
        return AccountFills(m["gender_mode"], m["city_mode"], m["zip_mode"], m["state_mode"], days, text, n)
    n, days = lower_median(raw, F.unix_date(P.day_month_year("birthdate")))
    return AccountFills(m["gender_mode"], m["city_mode"], m["zip_mode"], m["state_mode"], days, None, n)


def _collect_modes(raw: DataFrame, specs: dict[str, ModeSpec], table: str) -> dict[str, Any]:
    frame = mode_frame(raw, specs, keep_raw=True)
    row = frame.first().asDict()
    for name, spec in specs.items():
        if spec.strict and row[f"{name}__raw"] is not None and row[name] is None:
            raise ValidationError(table, {f"{name}_unparseable": 1})
    return {name: row[name] for name in specs}


def account_keep(profile: str = LITERAL) -> Column:
    """Rows are dropped when gender, city, zip and state are all missing."""
    if profile == LITERAL:
        miss = [col(c).isNull() | trim(c).isin(list(ACCOUNT_MISSING_TOKENS)) for c in ("gender", "city", "zip", "state")]
    else:
        miss = [_missing(c) for c in ("gender", "city", "zip", "state")]
    return ~(miss[0] & miss[1] & miss[2] & miss[3])


def stage_accounts(raw: DataFrame, fills: AccountFills, profile: str = LITERAL) -> DataFrame:
    """Typed, cleaned accounts (``cognito_raw_staging``)."""
    _check_profile(profile)
    g = ut("gender")
    gender = F.when(g == F.lit(GENDER_RECODE[0]), F.lit(GENDER_RECODE[1])).otherwise(nullif(g, "NULL"))
    email = nullif(ut("email"), "")
    city, state = nullif(ut("city"), ""), nullif(ut("state"), "")
    if profile == CORRECTED:
        gender = F.when(_missing("gender"), F.lit(None)).otherwise(gender)
        email = F.when(_missing("email"), F.lit(None)).otherwise(email)
        city = F.when(_missing("city"), F.lit(None)).otherwise(city)
        state = F.when(_missing("state"), F.lit(None)).otherwise(state)
    zip_fill = _lit_or_null(fills.zip_mode, "bigint")
    if profile == LITERAL:
        zip_col = F.when(P.is_digits("zip"), P.digits_to_long("zip")).otherwise(zip_fill)
    else:
        zip_col = F.coalesce(P.digits_to_long("zip"), zip_fill)
    out = raw.where(account_keep(profile)).select(
        trim("user_id").alias("user_id"),
        F.coalesce(email, F.lit(UNKNOWN)).alias("email"),
        F.coalesce(gender, _lit_or_null(fills.gender_mode, "string")).alias("gender"),
        P.millis_z_timestamp("user_create_date").alias("user_create_date"),
        P.millis_z_timestamp("user_last_modified_date").alias("user_last_modified_date"),
        F.coalesce(P.day_month_year("birthdate"), _date_lit(fills.birthdate_median_days)).alias("birthdate"),
        F.coalesce(city, _lit_or_null(fills.city_mode, "string")).alias("city"),
        zip_col.alias("zip"),
        F.coalesce(state, _lit_or_null(fills.state_mode, "string")).alias("state"),
    )
    return conform(out, STAGING_SCHEMAS["cognito_raw_staging"])


def account_value_checks(profile: str = LITERAL) -> dict[str, Column]:
    """Per-row tests for values that cannot be typed (applied to kept rows).

    The corrected profile fills a bad birthdate or zip; the two times have no fill, so a bad one still fails.
    """
    if profile == CORRECTED:
        return {f"bad_{c}": ~_missing(c) & ~P.millis_z_timestamp_ok(c) for c in ("user_create_date", "user_last_modified_date")}
    return {
        "bad_user_create_date": col("user_create_date").isNotNull() & ~P.millis_z_timestamp_ok("user_create_date"),
        "bad_user_last_modified_date": col("user_last_modified_date").isNotNull()
        & ~P.millis_z_timestamp_ok("user_last_modified_date"),
        "bad_birthdate": P.has_day_month_year_shape("birthdate") & P.day_month_year("birthdate").isNull(),
        "bad_zip": P.is_digits("zip") & P.digits_to_long("zip").isNull(),
    }


# --------------------------------------------------------------------------- profiles


@dataclass(frozen=True)
class ProfileFills:
    degree_mode: str | None
    institution_mode: str | None
    major_mode: str | None


def profile_mode_specs(profile: str = LITERAL) -> dict[str, ModeSpec]:
    _check_profile(profile)
    if profile == LITERAL:
        return {
            f"{c}_mode": ModeSpec(col(c), ~trim(c).isin("NULL", ""), F.upper)
            for c in ("degree", "institution", "major")
        }
    specs = {f"{c}_mode": ModeSpec(ut(c), ~_missing(c)) for c in ("degree", "institution")}
    specs["major_mode"] = ModeSpec(ut("major"), ~_missing("major") & ~F.lower(trim("major")).isin(list(JUNK_MAJORS)))
    return specs


def profile_fills(raw: DataFrame, profile: str = LITERAL) -> ProfileFills:
    m = _collect_modes(raw, profile_mode_specs(profile), "user_data")
    return ProfileFills(m["degree_mode"], m["institution_mode"], m["major_mode"])


def stage_profiles(raw: DataFrame, fills: ProfileFills, profile: str = LITERAL) -> DataFrame:
    """Cleaned learner profiles (``user_data_staging``); no row is dropped."""
    _check_profile(profile)
    degree, institution = nullif(ut("degree"), "NULL"), nullif(ut("institution"), "NULL")
    major = F.when(F.lower(trim("major")).isin(list(JUNK_MAJORS)), F.lit(UNKNOWN)).otherwise(ut("major"))
    country = nullif(ut("country"), "NULL")
    if profile == CORRECTED:
        degree = F.when(_missing("degree"), F.lit(None)).otherwise(degree)
        institution = F.when(_missing("institution"), F.lit(None)).otherwise(institution)
        # A missing answer is filled, also where the junk list has its marker.
        major = F.when(_missing("major"), F.lit(None)).otherwise(major)
        country = F.when(_missing("country"), F.lit(None)).otherwise(country)
    out = raw.select(
        key_part("learner_id").alias("learner_id"),
        F.coalesce(degree, _lit_or_null(fills.degree_mode, "string")).alias("degree"),
        F.coalesce(institution, _lit_or_null(fills.institution_mode, "string")).alias("institution"),
        F.coalesce(major, _lit_or_null(fills.major_mode, "string")).alias("major"),
        F.coalesce(country, F.lit(UNKNOWN)).alias("country"),
    )
    return conform(out, STAGING_SCHEMAS["user_data_staging"])


# --------------------------------------------------------------------------- applications


@dataclass(frozen=True)
class ApplicationFills:
    cohort_mode: str | None
    status_mode: int | None
    latest_apply_micros: int | None  # microseconds since the epoch


def _apply_date_present(profile: str = LITERAL) -> Column:
    d = col("apply_date")
    return d.isNotNull() & (F.upper(trim(d)) != F.lit("NULL")) & (
        F.lit(True) if profile == LITERAL else (trim(d) != F.lit(""))
    )


def application_mode_specs(profile: str = LITERAL) -> dict[str, ModeSpec]:
    _check_profile(profile)
    if profile == LITERAL:
        return {
            "cohort_mode": ModeSpec(col("assigned_cohort"), ~is_null_or_blank("assigned_cohort"), F.upper),
            "status_mode": ModeSpec(col("status"), col("status").isNotNull(), P.strict_int, strict=True),
        }
    return {
        "cohort_mode": ModeSpec(trim("assigned_cohort"), ~_missing("assigned_cohort")),
        "status_mode": ModeSpec(P.strict_int("status").cast("string"), P.strict_int("status").isNotNull(),
                                lambda v: v.cast("int")),
    }


def application_fills(raw: DataFrame, profile: str = LITERAL) -> ApplicationFills:
    m = _collect_modes(raw, application_mode_specs(profile), "learner_opportunity_raw")
    latest = raw.agg(F.max(F.when(_apply_date_present(profile), P.instant("apply_date"))).alias("t")).select(
        F.unix_micros("t").alias("t")
    ).first()["t"]
    return ApplicationFills(m["cohort_mode"], m["status_mode"], latest)


def application_fill_parts(raw: DataFrame) -> DataFrame:
    """Mergeable pieces of the application fills: cohort and status vote counts and the latest instant.

    Parts of disjoint row sets (stream micro-batches) add up to the parts of
    their union; ``application_fills_from_parts`` combines them.
    """
    specs = application_mode_specs(LITERAL)
    votes = vote_counts([(raw, specs)]).select(F.col("k").alias("kind"), F.col("v").alias("value"), "n")
    latest = raw.agg(F.max(F.when(_apply_date_present(), F.unix_micros(P.instant("apply_date")))).cast("long").alias("n"))
    return votes.unionByName(latest.select(F.lit("latest").alias("kind"), F.lit(None).cast("string").alias("value"), "n"))


def application_fills_from_parts(parts: DataFrame) -> ApplicationFills:
    specs = application_mode_specs(LITERAL)
    counts = parts.where(F.col("kind") != "latest").groupBy(F.col("kind").alias("k"), F.col("value").alias("v")).agg(
        F.sum("n").alias("n"))
    row = modes_from_counts(counts, specs, keep_raw=True).first().asDict()
    for name, spec in specs.items():
        if spec.strict and row[f"{name}__raw"] is not None and row[name] is None:
            raise ValidationError("learner_opportunity_raw", {f"{name}_unparseable": 1})
    latest = parts.where(F.col("kind") == "latest").agg(F.max("n").alias("n")).first()["n"]
    return ApplicationFills(row["cohort_mode"], row["status_mode"], latest)


def application_has_date() -> Column:
    """Rows with a date of their own, readable or not."""
    return _apply_date_present()


def application_needs_fill() -> Column:
    """Kept rows whose staged form depends on the fill values."""
    return is_null_or_blank("assigned_cohort") | ~_apply_date_present() | _status_missing(LITERAL)


def application_keep(profile: str = LITERAL) -> Column:
    """Rows are dropped only when all five fields are missing."""
    if profile == LITERAL:
        ids = [col(c).isNull() | (trim(c) == F.lit("NULL")) for c in ("enrollment_id", "learner_id", "assigned_cohort")]
        date_missing = col("apply_date").isNull() | (F.upper(trim("apply_date")) == F.lit("NULL"))
        status_missing = col("status").isNull() | (trim("status") == F.lit(""))
    else:
        ids = [_missing(c) for c in ("enrollment_id", "learner_id", "assigned_cohort")]
        date_missing = _missing("apply_date")
        status_missing = _missing("status")
    return ~(ids[0] & ids[1] & ids[2] & date_missing & status_missing)


def _status_missing(profile: str) -> Column:
    s = col("status")
    if profile == LITERAL:
        return s.isNull() | (s == F.lit("NULL")) | (trim(s) == F.lit(""))
    return _missing(s)


def stage_applications(raw: DataFrame, fills: ApplicationFills, profile: str = LITERAL) -> DataFrame:
    """Cleaned applications (``learner_opportunity_staging``); repeated rows are kept."""
    _check_profile(profile)
    cohort = nullif(trim("assigned_cohort"), "")
    if profile == CORRECTED:
        cohort = F.when(_missing("assigned_cohort"), F.lit(None)).otherwise(cohort)
    latest = _ts_lit(fills.latest_apply_micros)
    apply_date = F.when(_apply_date_present(profile), P.instant("apply_date")).otherwise(latest)
    status = F.when(_status_missing(profile), _lit_or_null(fills.status_mode, "int")).otherwise(P.strict_int("status"))
    if profile == CORRECTED:
        apply_date = F.coalesce(apply_date, latest)
        status = F.coalesce(status, _lit_or_null(fills.status_mode, "int"))
    out = raw.where(application_keep(profile)).select(
        key_part("enrollment_id").alias("enrollment_id"),
        trim("learner_id").alias("learner_id"),
        F.coalesce(cohort, _lit_or_null(fills.cohort_mode, "string")).alias("assigned_cohort"),
        apply_date.alias("apply_date"),
        status.alias("status"),
    )
    return conform(out, STAGING_SCHEMAS["learner_opportunity_staging"])


def application_value_checks() -> dict[str, Column]:
    return {
        "bad_apply_date": _apply_date_present(LITERAL) & ~P.instant_ok("apply_date"),
        "bad_status": ~_status_missing(LITERAL) & P.strict_int("status").isNull(),
    }


# --------------------------------------------------------------------------- cohorts


def cohort_keep(profile: str = LITERAL) -> Column:
    if profile == LITERAL:
        ids = [is_null_or_blank(c) for c in ("cohort_id", "cohort_code")]
    else:
        return ~(_missing("cohort_id") & _missing("cohort_code") & _missing("start_date") & _missing("end_date") & _missing("size"))
    rest = col("start_date").isNull() & col("end_date").isNull() & col("size").isNull()
    return ~(ids[0] & ids[1] & rest)


def stage_cohorts(raw: DataFrame, profile: str = LITERAL) -> DataFrame:
    """Typed cohorts (``cohort_data_staging``): epoch-millisecond text to timestamps."""
    _check_profile(profile)
    out = raw.where(cohort_keep(profile)).select(
        col("cohort_id"),
        col("cohort_code"),
        P.epoch_millis_ntz("start_date").alias("start_date"),
        P.epoch_millis_ntz("end_date").alias("end_date"),
        P.strict_int("size").alias("size"),
    )
    return conform(out, STAGING_SCHEMAS["cohort_data_staging"])


def cohort_value_checks(profile: str = LITERAL) -> dict[str, Column]:
    present = (lambda c: col(c).isNotNull()) if profile == LITERAL else (lambda c: ~_missing(c))
    checks = {f"bad_{c}": present(c) & P.epoch_millis_ntz(c).isNull() for c in ("start_date", "end_date")}
    checks["bad_size"] = present("size") & P.strict_int("size").isNull()
    return checks


# --------------------------------------------------------------------------- opportunities

REQUIRED_OPPORTUNITY_FIELDS = ("opportunity_id", "opportunity_name", "category", "tracking_questions")


@dataclass(frozen=True)
class OpportunityFills:
    name_mode: str | None = None
    category_mode: str | None = None


def opportunity_mode_specs(profile: str = LITERAL) -> dict[str, ModeSpec]:
    _check_profile(profile)
    if profile == LITERAL:
        return {
            "name_mode": ModeSpec(col("opportunity_name"), ~is_null_or_blank("opportunity_name"), F.upper),
            "category_mode": ModeSpec(col("category"), ~is_null_or_blank("category"), F.upper),
        }
    return {
        "name_mode": ModeSpec(ut("opportunity_name"), ~_missing("opportunity_name")),
        "category_mode": ModeSpec(ut("category"), ~_missing("category")),
    }


def opportunity_fills(raw: DataFrame, profile: str = LITERAL) -> OpportunityFills:
    m = _collect_modes(raw, opportunity_mode_specs(profile), "opportunity_data")
    return OpportunityFills(m["name_mode"], m["category_mode"])


def opportunity_keep(profile: str = LITERAL) -> Column:
    """Rows with every required field; the corrected profile fills all of them but the id."""
    if profile == CORRECTED:
        return ~_missing("opportunity_id")
    keep = F.lit(True)
    for c in REQUIRED_OPPORTUNITY_FIELDS:
        keep = keep & ~is_null_or_blank(c)
    return keep


def stage_opportunities(raw: DataFrame, fills: OpportunityFills | None = None, profile: str = LITERAL) -> DataFrame:
    """Cleaned opportunities (``opportunity_staging``), chosen by ``opportunity_keep``.

    In the literal profile the name and category modes can never apply (kept
    rows have both fields), so ``fills`` may be omitted.
    """
    _check_profile(profile)
    name, category = ut("opportunity_name"), ut("category")
    code = F.coalesce(ut("opportunity_code"), F.lit(UNKNOWN))
    questions = ut("tracking_questions")
    if profile == CORRECTED:
        fills = fills or OpportunityFills()
        name = F.when(_missing("opportunity_name"), _lit_or_null(fills.name_mode, "string")).otherwise(name)
        category = F.when(_missing("category"), _lit_or_null(fills.category_mode, "string")).otherwise(category)
        code = F.when(_missing("opportunity_code"), F.lit(UNKNOWN)).otherwise(code)
        questions = F.when(_missing("tracking_questions"), F.lit(UNKNOWN)).otherwise(questions)
    out = raw.where(opportunity_keep(profile)).select(
        col("opportunity_id"),
        name.alias("opportunity_name"),
        category.alias("category"),
        code.alias("opportunity_code"),
        questions.alias("tracking_questions"),
    )
    return conform(out, STAGING_SCHEMAS["opportunity_staging"])


# --------------------------------------------------------------------------- validation


def problem_rows(table: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """(table_name, check, n): how many rows of ``df`` fail each check."""
    return _as_rows(table, df, {k: F.count_if(c) for k, c in checks.items()})


def keyed_problem_rows(table: str, kept: DataFrame, key: str, value: Column, checks: dict[str, Column]) -> DataFrame:
    """``problem_rows`` and the check of key ``key``, staged as ``value``, from one scan."""
    by_key = kept.groupBy(value.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(c).alias(k) for k, c in checks.items()])
    broken = F.count_if((F.col("_rows") > 1) | F.col("_key").isNull())
    return _as_rows(table, by_key, {k: F.sum(k) for k in checks} | {f"bad_key_{key}": broken})


def _as_rows(table: str, df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    agg = df.agg(*[m.cast("long").alias(k) for k, m in measures.items()])
    return agg.select(F.explode(F.array(*[F.struct(F.lit(k).alias("check"), F.col(k).alias("n")) for k in measures])).alias("p")).select(
        F.lit(table).alias("table_name"), "p.check", "p.n")


def key_problem_rows(table: str, staged: DataFrame, key: str, allow_null: bool = False) -> DataFrame:
    return key_violations(staged, key, allow_null).agg(F.count(F.lit(1)).cast("long").alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(f"bad_key_{key}").alias("check"), "n"
    )


@dataclass
class StagedLearners:
    """The five staged learner tables and the fills that made them."""

    accounts: DataFrame
    profiles: DataFrame
    applications: DataFrame
    cohorts: DataFrame
    opportunities: DataFrame
    fills: dict[str, Any] = field(default_factory=dict)

    def as_tables(self) -> dict[str, DataFrame]:
        return {
            "cognito_raw_staging": self.accounts,
            "user_data_staging": self.profiles,
            "learner_opportunity_staging": self.applications,
            "cohort_data_staging": self.cohorts,
            "opportunity_staging": self.opportunities,
        }


def learner_problems(src: LearnerSources, staged: StagedLearners, profile: str = LITERAL, tables: Sequence[str] = LEARNER_TABLES) -> DataFrame:
    """(table_name, check, n) for every value and key check of the stages of ``tables``.

    One Spark job evaluates all of them.  In the corrected profile a bad value
    becomes a fill where its column has one, so only the other columns are checked.
    """
    parts = {
        "cognito_raw": lambda: keyed_problem_rows(
            "cognito_raw", src.accounts.where(account_keep(profile)), "user_id", trim("user_id"), account_value_checks(profile)),
        "user_data": lambda: key_problem_rows("user_data", staged.profiles, "learner_id"),
        "cohort_raw": lambda: keyed_problem_rows(
            "cohort_raw", src.cohorts.where(cohort_keep(profile)), "cohort_code", col("cohort_code"), cohort_value_checks(profile)),
        "opportunity_data": lambda: key_problem_rows("opportunity_data", staged.opportunities, "opportunity_id"),
    }
    if profile == LITERAL:
        parts["learner_opportunity_raw"] = lambda: problem_rows(
            "learner_opportunity_raw", src.applications.where(application_keep()), application_value_checks())
    return reduce(DataFrame.unionByName, [part() for name, part in parts.items() if name in tables])


def validate_learners(src: LearnerSources, staged: StagedLearners, profile: str = LITERAL) -> None:
    """Raise ``ValidationError`` if any stage would fail; nothing is written either way."""
    _raise_problems([r for r in learner_problems(src, staged, profile).collect() if r["n"]])


def _day_month_year_days(text: str | None) -> int | None:
    """Days since 1970-01-01 of ``dd-MM-yyyy`` text (surrounding spaces allowed), else None."""
    if text is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text.strip(" ")):
        return None
    d, m, y = (int(x) for x in text.strip(" ").split("-"))
    try:
        return (_dt.date(y, m, d) - _dt.date(1970, 1, 1)).days
    except ValueError:
        return None


def _stage_all_corrected(src: LearnerSources, validate: bool) -> StagedLearners:
    af = account_fills(src.accounts, CORRECTED)
    pf = profile_fills(src.profiles, CORRECTED)
    lf = application_fills(src.applications, CORRECTED)
    of = opportunity_fills(src.opportunities, CORRECTED)
    staged = StagedLearners(
        accounts=stage_accounts(src.accounts, af, CORRECTED),
        profiles=stage_profiles(src.profiles, pf, CORRECTED),
        applications=stage_applications(src.applications, lf, CORRECTED),
        cohorts=stage_cohorts(src.cohorts, CORRECTED),
        opportunities=stage_opportunities(src.opportunities, of, CORRECTED),
        fills={"accounts": af, "profiles": pf, "applications": lf, "opportunities": of},
    )
    if validate:
        validate_learners(src, staged, CORRECTED)
    return staged


NO_ACCOUNT_FILLS = AccountFills(None, None, None, None, None)
NO_PROFILE_FILLS = ProfileFills(None, None, None)


def _kv(table: str, check: str, n: Column | None = None, v: Column | None = None) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(check).alias("check"),
            (n if n is not None else F.lit(None)).cast("long").alias("n"),
            (v if v is not None else F.lit(None)).cast("string").alias("v")]


def stage_all(src: LearnerSources, profile: str = LITERAL, validate: bool = True, tables: Sequence[str] = LEARNER_TABLES) -> StagedLearners:
    """Compute the fills and the lazy staged tables, validating them unless told not to.

    The literal profile can stage just some ``tables``; the others are None. It needs two
    small jobs however many statistics there are, and scans a table twice. The first job counts the votes of
    all tables (their scans run side by side) and, in a second scan, evaluates all value and key checks
    and the latest application date: none of these depends on a fill value. The second ranks the
    birthdate histogram.
    """
    _check_profile(profile)
    if profile == CORRECTED:
        return _stage_all_corrected(src, validate)
    hist_key = "birthdate__hist"
    birthdates = {hist_key: ModeSpec(col("birthdate"), col("birthdate").isNotNull())}
    voting = {
        "cognito_raw": (lambda: src.accounts, account_mode_specs()),
        "user_data": (lambda: src.profiles, profile_mode_specs()),
        "learner_opportunity_raw": (lambda: src.applications, application_mode_specs()),
    }
    voting = {name: v for name, v in voting.items() if name in tables}
    specs = {k: (name, spec) for name, (_, table_specs) in voting.items() for k, spec in table_specs.items()}
    counts = vote_counts([(df(), s | (birthdates if name == "cognito_raw" else {})) for name, (df, s) in voting.items()]).persist()
    try:
        winners = modes_from_counts(counts, {k: spec for k, (_, spec) in specs.items()}, keep_raw=True)
        names = list(specs) + [f"{n}__raw" for n in specs]
        parts = [
            winners.select(F.explode(F.array(*[F.struct(*_kv("modes", n, v=F.col(n))) for n in names])).alias("r"))
            .select("r.*"),
            counts.where(F.col("k") == hist_key).agg(F.sum("n").alias("t")).select(
                *_kv("cognito_raw", "hist_total", n=F.col("t"))),
        ]
        # Key columns and raw-value checks never depend on fills, so they are checked now.
        staged = StagedLearners(
            accounts=None, applications=None,
            profiles=stage_profiles(src.profiles, NO_PROFILE_FILLS) if "user_data" in tables else None,
            cohorts=stage_cohorts(src.cohorts) if "cohort_raw" in tables else None,
            opportunities=stage_opportunities(src.opportunities) if "opportunity_data" in tables else None,
        )
        problems = []
        if "learner_opportunity_raw" in tables:
            # Every row with a date is kept, so one aggregate serves the checks and the latest date.
            latest = F.max(F.when(_apply_date_present(), F.unix_micros(P.instant("apply_date"))))
            checks = {k: F.count_if(c) for k, c in application_value_checks().items()} if validate else {}
            problems.append(_as_rows("learner_opportunity_raw", src.applications.where(application_keep()), checks | {"latest_apply_micros": latest}))
        others = [name for name in tables if name != "learner_opportunity_raw"]
        if validate and others:
            problems.append(learner_problems(src, staged, LITERAL, others))
        parts += [p.select("table_name", "check", F.col("n").cast("long"), F.lit(None).cast("string").alias("v")) for p in problems]
        results = reduce(DataFrame.unionByName, parts).collect()
        values = {(r["table_name"], r["check"]): (r["n"], r["v"]) for r in results}
        if validate:
            _raise_problems([r for r in results if r["check"].startswith("bad_") and r["n"]])
        total = values[("cognito_raw", "hist_total")][0] or 0
        median_text = median_at(counts.where(F.col("k") == hist_key).select("v", "n"), total) if total else None
    finally:
        counts.unpersist()

    row = {n: values[("modes", n)][1] for n in names}
    for name, (table, spec) in specs.items():
        if spec.strict and row[f"{name}__raw"] is not None and row[name] is None:
            raise ValidationError(table, {f"{name}_unparseable": 1})
    median_days = _day_month_year_days(median_text)
    if median_text is not None and median_days is None:
        raise ValidationError("cognito_raw", {"birthdate_median_unparseable": 1})

    def as_int(v: str | None) -> int | None:
        return None if v is None else int(v)

    if "cognito_raw" in tables:
        af = AccountFills(row["gender_mode"], row["city_mode"], as_int(row["zip_mode"]), row["state_mode"], median_days, median_text, total)
        staged.accounts, staged.fills["accounts"] = stage_accounts(src.accounts, af), af
    if "user_data" in tables:
        pf = ProfileFills(row["degree_mode"], row["institution_mode"], row["major_mode"])
        staged.profiles, staged.fills["profiles"] = stage_profiles(src.profiles, pf), pf
    if "learner_opportunity_raw" in tables:
        lf = ApplicationFills(row["cohort_mode"], as_int(row["status_mode"]), values[("learner_opportunity_raw", "latest_apply_micros")][0])
        staged.applications, staged.fills["applications"] = stage_applications(src.applications, lf), lf
    return staged


def raise_problems_of(problems: DataFrame) -> None:
    """Raise ``ValidationError`` if any (table_name, check, n) row of ``problems`` has n > 0."""
    _raise_problems([r for r in problems.collect() if r["n"]])


def _raise_problems(bad: list) -> None:
    if bad:
        by_table: dict[str, dict[str, int]] = {}
        for r in bad:
            by_table.setdefault(r["table_name"], {})[r["check"]] = r["n"]
        table = sorted(by_table)[0]
        raise ValidationError(table, {f"{t}.{k}": v for t, checks in by_table.items() for k, v in checks.items()})


# --------------------------------------------------------------------------- master

MASTER_COLUMNS = [f.name for f in MASTER_SCHEMA.fields]


def placed_applications(staged: StagedLearners, *more: str) -> DataFrame:
    """Applications with their cohort and opportunity, and ``more`` columns of their own.

    The planner broadcasts the cohorts and opportunities when their size allows,
    so the application table is then not shuffled for them.
    """
    lo = staged.applications.select(
        "enrollment_id", F.col("learner_id").alias("opportunity_key"), "assigned_cohort", "apply_date", "status", *more
    )
    c = staged.cohorts.select("cohort_code", "start_date", "end_date", "size")
    o = staged.opportunities.select("opportunity_id", "opportunity_name", "category")
    return lo.join(c, lo["assigned_cohort"] == c["cohort_code"]).join(o, lo["opportunity_key"] == o["opportunity_id"])


def known_learners(staged: StagedLearners) -> DataFrame:
    """Learners with both a profile and an account; both tables are partitioned on the learner key once."""
    a = staged.accounts.select("user_id", "gender", "birthdate", "city", "state")
    p = staged.profiles.select("learner_id", "institution", "country", "degree", "major")
    return p.join(a, p["learner_id"] == a["user_id"])


def join_master(staged: StagedLearners) -> DataFrame:
    """The master rows without ``index_no``: one per application matching all four dimensions."""
    facts, learners = placed_applications(staged), known_learners(staged)
    joined = facts.join(learners, facts["enrollment_id"] == learners["user_id"])
    return joined.select([c for c in MASTER_COLUMNS if c != "index_no"])


def count_applications(staged: StagedLearners, *by: str | Column) -> DataFrame:
    """The master rows counted in ``applications``: one row per learner and value of the ``by`` columns.

    ``by`` names columns of the application, its cohort or its opportunity.  The count
    comes before the learner join, so a learner with very many applications
    reaches that join as one row for each value.  Learner attributes are added after it.
    """
    counts = placed_applications(staged).groupBy("enrollment_id", *by).agg(F.count(F.lit(1)).alias("applications"))
    learners = known_learners(staged)
    joined = counts.join(learners, counts["enrollment_id"] == learners["user_id"])
    return joined.drop("enrollment_id", "user_id")


def with_own_dates(src: LearnerSources, staged: StagedLearners) -> StagedLearners:
    """``staged`` without the applications that only have the filled latest date, for series over time."""
    undated = replace(staged.fills["applications"], latest_apply_micros=None)
    return replace(staged, applications=stage_applications(src.applications, undated).where("apply_date IS NOT NULL"))


def build_master(staged: StagedLearners) -> DataFrame:
    """The ``master_table``: the joined rows numbered 1..N in ``index_no``."""
    return conform(number_rows(join_master(staged), "index_no"), MASTER_SCHEMA)
