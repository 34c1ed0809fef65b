"""Data-quality jobs over the raw and staged tables.

Every job takes a session and a table folder holding ``<name>.parquet`` for
each raw table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions import parse as P
from scrubjay.jobs.campaigns import raw_campaigns
from scrubjay.jobs.learner import _sources, checked_accounts, checked_applications, checked_profiles, staged_learners
from scrubjay.operators.dependencies import column_dependencies as dependencies_of
from scrubjay.operators.stats import lower_median
from scrubjay.plans import learner as L
from scrubjay.plans import quality as Q
from scrubjay.plans.campaigns import campaign_fills


def _one_row(df: DataFrame) -> DataFrame:
    """A single row derived from ``df`` (present even when ``df`` is empty), to hang statistics on."""
    return df.limit(1).groupBy().agg(F.count(F.lit(1)).alias("_rows"))


def account_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return Q.account_key_violations(_sources(spark, root).accounts)


def profile_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return Q.profile_key_violations(_sources(spark, root).profiles)


def cohort_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return Q.cohort_key_violations(_sources(spark, root).cohorts)


def opportunity_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return Q.opportunity_key_violations(_sources(spark, root).opportunities)


def staging_abort_values(spark: SparkSession, root: str) -> DataFrame:
    return Q.staging_abort_values(_sources(spark, root))


def staging_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.staging_row_counts(_sources(spark, root))


def master_join_losses(spark: SparkSession, root: str) -> DataFrame:
    return Q.master_join_losses(staged_learners(spark, root))


def account_profile_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Uses only the account and profile stages, so only their checks can stop it."""
    return Q.account_profile_coverage(checked_accounts(spark, root), checked_profiles(spark, root))


def orphan_application_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphan_application_keys(staged_learners(spark, root))


def cohort_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    raw = _sources(spark, root).applications
    return Q.cohort_fill_rate(raw, L.application_fills(raw))


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    src = _sources(spark, root)
    tables = {name: src.table(name) for name in
              ("cognito_raw", "user_data", "learner_opportunity_raw", "cohort_raw", "opportunity_data")}
    tables["marketing_campaigns"] = raw_campaigns(spark, root)
    return tables


def raw_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.raw_value_counts(_raw_tables(spark, root))


def raw_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.raw_missing_profile(_raw_tables(spark, root))


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the raw tables determine others, with the exceptions."""
    found = [dependencies_of(df).select(F.lit(name).alias("table_name"), "*") for name, df in _raw_tables(spark, root).items()]
    return reduce(DataFrame.unionByName, found)


def imputation_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.imputation_counts(_sources(spark, root), raw_campaigns(spark, root))


# --------------------------------------------------------------------------- fill values


def account_fill_values(spark: SparkSession, root: str) -> DataFrame:
    raw = _sources(spark, root).accounts
    f = L.account_fills(raw)
    return _one_row(raw).select(
        F.lit(f.gender_mode).cast("string").alias("gender_mode"),
        F.lit(f.city_mode).cast("string").alias("city_mode"),
        F.lit(f.zip_mode).cast("bigint").alias("zip_mode"),
        F.lit(f.state_mode).cast("string").alias("state_mode"),
        (F.date_from_unix_date(F.lit(f.birthdate_median_days)) if f.birthdate_median_days is not None
         else F.lit(None).cast("date")).alias("birthdate_median"),
    )


def profile_fill_values(spark: SparkSession, root: str) -> DataFrame:
    raw = _sources(spark, root).profiles
    f = L.profile_fills(raw)
    return _one_row(raw).select(
        F.lit(f.degree_mode).cast("string").alias("degree_mode"),
        F.lit(f.institution_mode).cast("string").alias("institution_mode"),
        F.lit(f.major_mode).cast("string").alias("major_mode"),
    )


def application_fill_values(spark: SparkSession, root: str) -> DataFrame:
    raw = _sources(spark, root).applications
    f = L.application_fills(raw)
    return _one_row(raw).select(
        F.lit(f.cohort_mode).cast("string").alias("cohort_mode"),
        F.lit(f.status_mode).cast("int").alias("status_mode"),
        (F.timestamp_micros(F.lit(f.latest_apply_micros)) if f.latest_apply_micros is not None
         else F.lit(None).cast("timestamp")).alias("latest_apply_date"),
    )


def opportunity_fill_values(spark: SparkSession, root: str) -> DataFrame:
    raw = _sources(spark, root).opportunities
    f = L.opportunity_fills(raw)
    return _one_row(raw).select(
        F.lit(f.name_mode).cast("string").alias("name_mode"),
        F.lit(f.category_mode).cast("string").alias("category_mode"),
    )


def campaign_fill_values(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_campaigns(spark, root)
    f = campaign_fills(raw)
    return _one_row(raw).select(
        F.lit(f.campaign_name_mode).cast("string").alias("campaign_name_mode"),
        F.lit(f.clicks_fill).cast("int").alias("clicks_fill"),
        F.lit(f.views_fill).cast("int").alias("views_fill"),
        F.lit(None if f.cpc_fill is None else str(f.cpc_fill)).cast("decimal(28,10)").alias("cpc_fill"),
    )


def birthdate_date_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of well-formed birthdates, ordered as dates."""
    raw = _sources(spark, root).accounts
    n, days = lower_median(raw, F.unix_date(P.day_month_year("birthdate")))
    return _one_row(raw).select(
        F.lit(n).cast("long").alias("n_dates"),
        (F.date_from_unix_date(F.lit(days)) if days is not None else F.lit(None).cast("date")).alias("median_birthdate"),
    )


def approx_birthdate_median(spark: SparkSession, root: str) -> DataFrame:
    """Median of well-formed birthdates from a mergeable quantile sketch (rank error about 0.01%)."""
    raw = _sources(spark, root).accounts
    d = F.unix_date(P.day_month_year("birthdate"))
    return raw.agg(
        F.count(d).alias("n_dates"),
        F.percentile_approx(d, 0.5, 10000).alias("m"),
    ).select(
        "n_dates",
        F.when(F.col("m").isNotNull(), F.date_from_unix_date(F.col("m"))).alias("approx_median"),
    )


def approx_apply_date_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Deciles of staged application times from a mergeable quantile sketch."""
    apps = checked_applications(spark, root)
    ps = [round(0.1 * i, 1) for i in range(1, 10)]
    q = apps.agg(F.percentile_approx(F.unix_micros("apply_date"), ps, 10000).alias("q"))
    # One row per decile; an empty table gives NULL values.
    return q.select(F.posexplode(F.array(*[F.lit(p) for p in ps])).alias("i", "p"), "q").select(
        F.col("p").cast("double").alias("p"),
        F.timestamp_micros(F.element_at("q", F.col("i") + 1)).alias("value"),
    )
