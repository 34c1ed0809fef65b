"""Learner jobs: staging, the master table, the refresh, and metrics over them.

Every job takes a session and a table folder holding ``<name>.parquet`` for
each raw table, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.errors import ValidationError
from scrubjay.plans import learner as L
from scrubjay.plans import metrics as M
from scrubjay.plans import quality as Q
from scrubjay.session import new_workspace, prepare
from scrubjay.sources.sinks import read_table, switch_tables, write_new
from scrubjay.sources.tables import LearnerSources


def _sources(spark: SparkSession, root: str) -> LearnerSources:
    prepare(spark)
    return LearnerSources(spark, root)


def _validate_one(table: str, kept: DataFrame, checks: dict, staged: DataFrame | None, key: str | None,
                  allow_null: bool = False) -> None:
    parts = []
    if checks:
        parts.append(L.problem_rows(table, kept, checks))
    if key is not None:
        parts.append(L.key_problem_rows(table, staged, key, allow_null))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    bad = {r["check"]: r["n"] for r in df.collect() if r["n"]}
    if bad:
        raise ValidationError(table, bad)


def checked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned accounts; fails on untypeable kept values or a broken ``user_id`` key."""
    return L.stage_all(_sources(spark, root), tables=["cognito_raw"]).accounts


def checked_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned learner profiles; fails when the extracted learner key is NULL or repeated."""
    return L.stage_all(_sources(spark, root), tables=["user_data"]).profiles


def checked_applications(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned applications, repeats kept; fails on an unparseable kept date or status."""
    return L.stage_all(_sources(spark, root), tables=["learner_opportunity_raw"]).applications


def own_dated_applications(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned applications with a date of their own; gaps in cohort and status stay open."""
    raw = _sources(spark, root).applications
    _validate_one("learner_opportunity_raw", raw.where(L.application_keep()), L.application_value_checks(), None, None)
    # All dates are readable by now, so the raw text tells which rows have one, without parsing it twice.
    return L.stage_applications(raw.where(L.application_has_date()), L.ApplicationFills(None, None, None))


def created_accounts(spark: SparkSession, root: str) -> DataFrame:
    """``user_id`` and ``user_create_date`` of the cleaned accounts that have a creation date; no fill is computed."""
    raw = _sources(spark, root).accounts
    staged = L.stage_accounts(raw, L.NO_ACCOUNT_FILLS)
    _validate_one("cognito_raw", raw.where(L.account_keep()), L.account_value_checks(), staged, "user_id")
    # All dates are readable by now, so the raw text tells which rows have one, without parsing it twice.
    return L.stage_accounts(raw.where("user_create_date IS NOT NULL"), L.NO_ACCOUNT_FILLS).select("user_id", "user_create_date")


def checked_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Typed cohorts; fails on a NULL or repeated kept cohort code or an unparseable value."""
    raw = _sources(spark, root).cohorts
    staged = L.stage_cohorts(raw)
    _validate_one("cohort_raw", raw.where(L.cohort_keep()), L.cohort_value_checks(), staged, "cohort_code")
    return staged


def checked_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned opportunities with every required field; fails on a repeated id."""
    raw = _sources(spark, root).opportunities
    staged = L.stage_opportunities(raw)
    _validate_one("opportunity_data", raw, {}, staged, "opportunity_id", allow_null=True)
    return staged


def _replaced(df: DataFrame, target: str | None, name: str) -> DataFrame:
    """Replace table ``name`` under ``target`` (a fresh folder by default) and return what was written."""
    spark = df.sparkSession
    target = target or new_workspace(spark, "learner-tables")
    switch_tables(spark, target, {name: write_new(df, target, name)})
    return read_table(spark, target, name)


def stage_accounts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace ``cognito_raw_staging`` by the cleaned accounts; a failing check leaves the table as it was."""
    return _replaced(checked_accounts(spark, root), target, "cognito_raw_staging")


def stage_profiles(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace ``user_data_staging`` by the cleaned profiles."""
    return _replaced(checked_profiles(spark, root), target, "user_data_staging")


def stage_applications(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace ``learner_opportunity_staging`` by the cleaned applications."""
    return _replaced(checked_applications(spark, root), target, "learner_opportunity_staging")


def stage_cohorts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace ``cohort_data_staging`` by the typed cohorts."""
    return _replaced(checked_cohorts(spark, root), target, "cohort_data_staging")


def stage_opportunities(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace ``opportunity_staging`` by the cleaned opportunities."""
    return _replaced(checked_opportunities(spark, root), target, "opportunity_staging")


def staged_learners(spark: SparkSession, root: str, profile: str = L.LITERAL) -> L.StagedLearners:
    return L.stage_all(_sources(spark, root), profile)


def master_rows(spark: SparkSession, root: str) -> DataFrame:
    """The validated master rows without ``index_no`` (what the metrics aggregate)."""
    return L.join_master(staged_learners(spark, root))


def counted_applications(spark: SparkSession, root: str, *by: str | Column) -> DataFrame:
    """The validated master rows counted per learner and ``by`` (what most metrics aggregate)."""
    return L.count_applications(staged_learners(spark, root), *by)


def dated_applications(spark: SparkSession, root: str, by: Column | None = None) -> DataFrame:
    """The master rows that had a date of their own, counted per learner and ``by`` (default: ``month``)."""
    src = _sources(spark, root)
    by = M.month_of("apply_date").alias("month") if by is None else by
    return L.count_applications(L.with_own_dates(src, L.stage_all(src)), by)


def build_master_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace ``master_table``, numbered 1..N, computed from the raw tables."""
    return _replaced(L.build_master(staged_learners(spark, root)), target, "master_table")


def refresh_learner_tables(spark: SparkSession, root: str, target: str, profile: str = L.LITERAL, quarantine: bool = False) -> None:
    """Stage, validate and join, then replace the five staging tables and the master under ``target`` together.

    With ``quarantine``, raw rows that would make a stage fail go to the table
    ``learner_quarantine``, replaced with the others, and the refresh runs on the rest.

    Each table goes to a new folder and the master is joined from the written ones.
    Readers see the new tables once all six are complete; a refresh that fails or is
    stopped before that leaves every previous table in place.
    """
    src, aside = _sources(spark, root), {}
    if quarantine:
        good, bad = Q.quarantine_learners(src)
        src, aside = LearnerSources(spark, root, good), {"learner_quarantine": write_new(bad, target, "learner_quarantine")}
    staged = L.stage_all(src, profile)
    folders = {name: write_new(df, target, name) for name, df in staged.as_tables().items()}
    written = L.StagedLearners(*[spark.read.parquet(f"{target}/{folder}") for folder in folders.values()], fills=staged.fills)
    folders["master_table"] = write_new(L.build_master(written), target, "master_table")
    switch_tables(spark, target, folders | aside)


def refresh_master(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole learner refresh into a fresh folder and return the written master."""
    target = new_workspace(spark, "learner-refresh")
    refresh_learner_tables(spark, root, target)
    return read_table(spark, target, "master_table")


def refresh_master_corrected(spark: SparkSession, root: str) -> DataFrame:
    """The learner refresh with one consistent missing-value rule per column."""
    target = new_workspace(spark, "learner-refresh-corrected")
    refresh_learner_tables(spark, root, target, profile=L.CORRECTED)
    return read_table(spark, target, "master_table")


def refresh_master_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The learner refresh with unreadable rows and broken keys set aside instead of stopping it."""
    target = new_workspace(spark, "learner-refresh-quarantine")
    refresh_learner_tables(spark, root, target, quarantine=True)
    return read_table(spark, target, "master_table")


# --------------------------------------------------------------------------- metrics over the master


def learner_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.learner_kpis(counted_applications(spark, root, "cohort_code", "opportunity_name"))


def avg_cohort_size_per_application(spark: SparkSession, root: str) -> DataFrame:
    return M.avg_cohort_size_per_application(counted_applications(spark, root, "size"))


def avg_cohort_size_per_cohort(spark: SparkSession, root: str) -> DataFrame:
    return M.avg_cohort_size_per_cohort(counted_applications(spark, root, "cohort_code", "size"))


def learners_by_country(spark: SparkSession, root: str) -> DataFrame:
    return M.breakdown(counted_applications(spark, root), ["country"])


def learners_by_state(spark: SparkSession, root: str) -> DataFrame:
    return M.breakdown(counted_applications(spark, root), ["state"])


def learners_by_city(spark: SparkSession, root: str) -> DataFrame:
    return M.breakdown(counted_applications(spark, root), ["city"])


def gender_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return M.breakdown(counted_applications(spark, root), ["gender"])


def degree_major_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return M.breakdown(counted_applications(spark, root), ["degree", "major"])


def geo_drill_down(spark: SparkSession, root: str) -> DataFrame:
    return M.geo_drill_down(counted_applications(spark, root))


def cohort_size_by_year(spark: SparkSession, root: str) -> DataFrame:
    return M.cohort_size_by_year(counted_applications(spark, root, "cohort_code", "size", "start_date"))


def applications_by_month(spark: SparkSession, root: str) -> DataFrame:
    return M.applications_by(counted_applications(spark, root, M.month_of("apply_date").alias("month")), "month")


def applications_by_status(spark: SparkSession, root: str) -> DataFrame:
    return M.applications_by(counted_applications(spark, root, "status"), "status")


def applications_by_category(spark: SparkSession, root: str) -> DataFrame:
    return M.applications_by_category(counted_applications(spark, root, "category", "opportunity_name"))


def top_institutions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return M.top_institutions(counted_applications(spark, root), k)


def opportunity_popularity(spark: SparkSession, root: str) -> DataFrame:
    return M.opportunity_popularity(counted_applications(spark, root, "opportunity_name", "category", "cohort_code"))


def applications_per_learner(spark: SparkSession, root: str) -> DataFrame:
    return M.applications_per_learner(counted_applications(spark, root))


def cohort_application_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.cohort_application_counts(counted_applications(spark, root, "cohort_code", "size", "start_date", "end_date"))


def new_accounts_by_month(spark: SparkSession, root: str) -> DataFrame:
    return M.new_accounts_by_month(checked_accounts(spark, root))


def repeat_applications(spark: SparkSession, root: str) -> DataFrame:
    return M.repeat_applications(checked_applications(spark, root))


def approx_learner_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline distinct counts from HyperLogLog++ sketches (about 0.5% standard error)."""
    m = master_rows(spark, root)
    rsd = 0.005
    return m.agg(
        F.count(F.lit(1)).alias("applications"),
        *[F.approx_count_distinct(c, rsd).cast("double").alias(n) for n, c in [
            ("learners", "learner_id"), ("opportunities", "opportunity_name"), ("countries", "country"),
            ("institutions", "institution"), ("cohorts", "cohort_code"),
        ]],
    )


def approx_learners_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct learners per country from mergeable sketches, with exact application counts."""
    return master_rows(spark, root).groupBy("country").agg(
        F.approx_count_distinct("learner_id", 0.01).cast("double").alias("learners_estimate"),
        F.count(F.lit(1)).alias("applications"),
    )


def learner_activation_by_country(spark: SparkSession, root: str) -> DataFrame:
    staged = staged_learners(spark, root)
    return M.learner_activation_by_country(staged.profiles, staged.accounts, L.count_applications(staged))


def learner_retention(spark: SparkSession, root: str) -> DataFrame:
    return M.learner_retention(dated_applications(spark, root))


def recommend_opportunities(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    staged = staged_learners(spark, root)
    return M.recommend_opportunities(L.count_applications(staged, "opportunity_id"), staged.opportunities, k)
