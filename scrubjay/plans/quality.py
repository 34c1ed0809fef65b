"""Data-quality reports: key and length violations, quarantines, profiles, fills.

These answer "what would break, and what did cleaning change?" before or
after a load.  All of them are aggregations over the raw or staged tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.functions import parse as P
from scrubjay.functions.text import col, is_null_or_blank, key_part, nullif, trim, ut
from scrubjay.operators.audit import missing_profile, value_counts
from scrubjay.operators.constraints import key_violations
from scrubjay.plans import learner as L
from scrubjay.plans.campaigns import CampaignFills, clean_campaigns, cleaned_length_violations
from scrubjay.sources.sinks import stored


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------------- keys


def account_key_violations(raw: DataFrame) -> DataFrame:
    kept = raw.where(L.account_keep()).select(trim("user_id").alias("user_id"))
    return key_violations(kept, "user_id")


def profile_key_violations(raw: DataFrame) -> DataFrame:
    return key_violations(raw.select(key_part("learner_id").alias("learner_id")), "learner_id")


def cohort_key_violations(raw: DataFrame) -> DataFrame:
    return key_violations(raw.where(L.cohort_keep()).select("cohort_code"), "cohort_code")


def opportunity_key_violations(raw: DataFrame) -> DataFrame:
    return key_violations(raw.where(L.opportunity_keep()).select("opportunity_id"), "opportunity_id", allow_null=True)


def campaign_length_violations(raw: DataFrame, fills: CampaignFills) -> DataFrame:
    return cleaned_length_violations(clean_campaigns(raw, fills))


# --------------------------------------------------------------------------- quarantine


def _bad_values(table: str, kept: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """(table_name, column_name, value, row_count) for values failing their column's check."""
    hits = F.array(*[
        F.when(bad, F.struct(F.lit(c).alias("column_name"), col(c).alias("value"))) for c, bad in checks.items()
    ])
    return (
        kept.select(F.explode(hits).alias("h"))
        .where(F.col("h").isNotNull())
        .groupBy(F.col("h.column_name").alias("column_name"), F.col("h.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count")
    )


def staging_abort_values(src) -> DataFrame:
    """Raw values in kept rows that would make a staging job fail."""
    accounts = {
        "user_create_date": col("user_create_date").isNotNull() & ~P.millis_z_timestamp_ok("user_create_date"),
        "user_last_modified_date": col("user_last_modified_date").isNotNull()
        & ~P.millis_z_timestamp_ok("user_last_modified_date"),
        "birthdate": P.has_day_month_year_shape("birthdate") & P.day_month_year("birthdate").isNull(),
        "zip": P.is_digits("zip") & P.digits_to_long("zip").isNull(),
    }
    applications = L.application_value_checks()
    apps = {"apply_date": applications["bad_apply_date"], "status": applications["bad_status"]}
    cohorts = {
        "start_date": col("start_date").isNotNull() & ~P.epoch_millis_ok("start_date"),
        "end_date": col("end_date").isNotNull() & ~P.epoch_millis_ok("end_date"),
        "size": col("size").isNotNull() & P.strict_int("size").isNull(),
    }
    return _union([
        _bad_values("cognito_raw", src.accounts.where(L.account_keep()), accounts),
        _bad_values("learner_opportunity_raw", src.applications.where(L.application_keep()), apps),
        _bad_values("cohort_raw", src.cohorts.where(L.cohort_keep()), cohorts),
    ])


# --------------------------------------------------------------------------- counts


def staging_row_counts(src) -> DataFrame:
    """Raw, kept and dropped rows per learner table; a stage keeps exactly the rows its filter passes."""
    keeps = [
        ("cognito_raw", src.accounts, L.account_keep()),
        ("user_data", src.profiles, F.lit(True)),
        ("learner_opportunity_raw", src.applications, L.application_keep()),
        ("cohort_raw", src.cohorts, L.cohort_keep()),
        ("opportunity_data", src.opportunities, L.opportunity_keep()),
    ]
    return _union([
        raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(keep).alias("kept_rows")).select(
            F.lit(name).alias("table_name"), "raw_rows", "kept_rows",
            (F.col("raw_rows") - F.col("kept_rows")).alias("dropped_rows"),
        )
        for name, raw, keep in keeps
    ])


def master_join_losses(staged: L.StagedLearners) -> DataFrame:
    """Why staged applications miss the master: the first failing lookup, or ``kept``."""
    spark = staged.applications.sparkSession
    learners = (
        staged.accounts.select(F.col("user_id").alias("k"))
        .join(staged.profiles.select(F.col("learner_id").alias("k")), "k", "left_semi")
        .select("k", F.lit(True).alias("has_learner"))
    )
    cohorts = staged.cohorts.select(F.col("cohort_code").alias("c"), F.lit(True).alias("has_cohort")).distinct()
    opps = staged.opportunities.select(F.col("opportunity_id").alias("o"), F.lit(True).alias("has_opp")).distinct()
    apps = staged.applications
    flagged = (
        apps.join(cohorts, apps["assigned_cohort"] == F.col("c"), "left")
        .join(opps, apps["learner_id"] == F.col("o"), "left")
        .join(learners, apps["enrollment_id"] == F.col("k"), "left")
    )
    reason = (
        F.when(F.col("has_learner").isNull(), "no_learner")
        .when(F.col("has_cohort").isNull(), "no_cohort")
        .when(F.col("has_opp").isNull(), "no_opportunity")
        .otherwise("kept")
    )
    counts = flagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("applications"))
    # The four reasons form a fixed dimension, so every reason appears.
    reasons = spark.createDataFrame([(r,) for r in ("no_learner", "no_cohort", "no_opportunity", "kept")], "reason string")
    return reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce("applications", F.lit(0)).cast("long").alias("applications")
    )


def account_profile_coverage(staged_accounts: DataFrame, staged_profiles: DataFrame) -> DataFrame:
    accounts = staged_accounts.select("user_id")
    profiles = staged_profiles.select("learner_id")
    matched = accounts.join(profiles, accounts["user_id"] == profiles["learner_id"], "left_semi")
    counts = _union([
        accounts.agg(F.lit("accounts").alias("k"), F.count(F.lit(1)).alias("n")),
        profiles.agg(F.lit("profiles").alias("k"), F.count(F.lit(1)).alias("n")),
        matched.agg(F.lit("matched").alias("k"), F.count(F.lit(1)).alias("n")),
    ])
    row = counts.groupBy().pivot("k", ["accounts", "profiles", "matched"]).agg(F.first("n"))
    return row.select(
        F.col("accounts").cast("long").alias("accounts"), F.col("profiles").cast("long").alias("profiles"),
        F.col("matched").cast("long").alias("matched"),
        (F.col("accounts") - F.col("matched")).cast("long").alias("accounts_only"),
        (F.col("profiles") - F.col("matched")).cast("long").alias("profiles_only"),
    )


def orphan_application_keys(staged: L.StagedLearners) -> DataFrame:
    """Staged application keys with no exact match, and whether a case-insensitive match exists."""
    apps = staged.applications
    kinds = [
        ("learner", "enrollment_id", staged.accounts.select(F.col("user_id").alias("t"))),
        ("cohort", "assigned_cohort", staged.cohorts.select(F.col("cohort_code").alias("t"))),
        ("opportunity", "learner_id", staged.opportunities.select(F.col("opportunity_id").alias("t"))),
    ]
    frames = []
    for kind, key, targets in kinds:
        values = apps.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("value")).agg(
            F.count(F.lit(1)).alias("applications")
        )
        exact = targets.where(F.col("t").isNotNull()).distinct()
        orphans = values.join(exact, values["value"] == exact["t"], "left_anti")
        folded = targets.where(F.col("t").isNotNull()).select(F.lower("t").alias("lt")).distinct().withColumn(
            "case_match", F.lit(True)
        )
        frames.append(
            orphans.join(folded, F.lower(orphans["value"]) == folded["lt"], "left").select(
                F.lit(kind).alias("key_kind"), "value", "applications",
                F.coalesce("case_match", F.lit(False)).alias("case_match"),
            )
        )
    return _union(frames)


# --------------------------------------------------------------------------- profiles of raw data

VALUE_COUNT_COLUMNS = {
    "cognito_raw": ["gender", "city", "zip", "state"],
    "user_data": ["degree", "institution", "major", "country"],
    "learner_opportunity_raw": ["assigned_cohort", "status"],
    "opportunity_data": ["category"],
    "marketing_campaigns": ["campaign_name", "delivery_status", "delivery_level", "result_type"],
}


def raw_value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([value_counts(tables[t], t, cols) for t, cols in VALUE_COUNT_COLUMNS.items()])


def raw_missing_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([missing_profile(df, name) for name, df in tables.items()])


# --------------------------------------------------------------------------- imputation


def imputation_counts(src, campaigns: DataFrame) -> DataFrame:
    """Per filled column, how many output rows took the fill instead of their own value."""
    def rows(table: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
        agg = df.agg(F.count(F.lit(1)).alias("output_rows"), *[F.count_if(c).alias(k) for k, c in checks.items()])
        return agg.select(
            F.explode(F.array(*[
                F.struct(F.lit(k).alias("column_name"), F.col(k).cast("long").alias("filled_rows")) for k in checks
            ])).alias("s"),
            "output_rows",
        ).select(F.lit(table).alias("table_name"), "s.column_name", "s.filled_rows",
                 F.col("output_rows").cast("long").alias("output_rows"))

    junk = F.lower(trim("major")).isin(list(L.JUNK_MAJORS))
    frames = [
        rows("cognito_raw", src.accounts.where(L.account_keep()), {
            "email": is_null_or_blank("email"),
            "gender": col("gender").isNull() | (ut("gender") == F.lit("NULL")),
            "city": is_null_or_blank("city"),
            "zip": ~F.coalesce(P.is_digits("zip"), F.lit(False)),
            "state": is_null_or_blank("state"),
            "birthdate": ~F.coalesce(P.has_day_month_year_shape("birthdate"), F.lit(False)),
        }),
        rows("user_data", src.profiles, {
            "degree": col("degree").isNull() | (ut("degree") == F.lit("NULL")),
            "institution": col("institution").isNull() | (ut("institution") == F.lit("NULL")),
            "major": col("major").isNull() | F.coalesce(junk, F.lit(False)),
            "country": col("country").isNull() | (ut("country") == F.lit("NULL")),
        }),
        rows("learner_opportunity_raw", src.applications.where(L.application_keep()), {
            "assigned_cohort": is_null_or_blank("assigned_cohort"),
            "apply_date": ~L._apply_date_present(),
            "status": L._status_missing(L.LITERAL),
        }),
        rows("opportunity_data", src.opportunities.where(L.opportunity_keep()), {
            "opportunity_code": col("opportunity_code").isNull(),
        }),
        rows("marketing_campaigns", campaigns, {
            "campaign_name": col("campaign_name").isNull(),
            "outbound_clicks": col("outbound_clicks").isNull(),
            "landing_page_views": col("landing_page_views").isNull(),
            "cpc_cost_per_link_click": col("cpc_cost_per_link_click").isNull(),
        }),
    ]
    return _union(frames)


def cohort_fill_rate(raw: DataFrame, fills: L.ApplicationFills) -> DataFrame:
    """Per staged cohort code, the applications that named it and those that took it as the mode."""
    own = raw.where(L.application_keep()).groupBy(nullif(trim("assigned_cohort"), "").alias("own")).agg(F.count(F.lit(1)).alias("n"))
    code = F.coalesce("own", F.lit(fills.cohort_mode).cast("string")).alias("assigned_cohort")
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    out = own.groupBy(code).agg(total(F.col("own").isNotNull()).alias("given"), total(F.col("own").isNull()).alias("filled"))
    return out.withColumn("fill_rate", F.col("filled") / (F.col("given") + F.col("filled")))


# --------------------------------------------------------------------------- setting bad rows aside


def _first_failure(checks: dict[str, Column]) -> Column:
    return F.coalesce(F.lit(None).cast("string"), *[F.when(bad, F.lit(name)) for name, bad in checks.items()])


def _set_aside(table: str, rows: DataFrame, columns: list[str], n: Column) -> DataFrame:
    """Quarantine rows: the raw row as JSON with the number of times it goes."""
    row = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return rows.select(F.lit(table).alias("table_name"), "reason", row.alias("raw_row"), n.cast("long").alias("row_count"))


def quarantine_rows(table: str, raw: DataFrame, keep: Column, checks: dict[str, Column], key: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a raw table into the rows a stage can take and those that would make it fail.

    Among the rows that the stage keeps, those with an unreadable value go.  With a
    ``key``, extra copies of equal rows go next, then every row whose key is NULL or
    still repeated.  Rows that the stage drops anyway stay, as they take part in votes.
    """
    columns = raw.columns
    marked = raw.withColumn("kept", F.coalesce(keep, F.lit(False))).withColumn("reason", F.when(F.col("kept"), _first_failure(checks)))
    unreadable = _set_aside(table, marked.where("reason IS NOT NULL"), columns, F.lit(1))
    good = marked.where("reason IS NULL")
    if key is None:
        return good.select(columns), unreadable
    # Copies are counted before anything is joined, so a row that fills a third of the table is one row from here on.
    distinct = stored(good.where("kept").groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("row_key", key), f"distinct-{table}")
    # Stored too: the table is read several times, and isn't shuffled again if few keys repeat.
    repeated = stored(distinct.groupBy("row_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND row_key IS NOT NULL").select("row_key"), f"repeated-{table}")
    judged = distinct.join(repeated.withColumn("is_repeated", F.lit(True)), "row_key", "left").withColumn(
        "reason", F.when(F.col("row_key").isNull(), "missing key").when(F.col("is_repeated"), "repeated key"))
    copies = judged.where("copies > 1").withColumn("reason", F.lit("copy of another row"))
    aside = _union([unreadable, _set_aside(table, copies, columns, F.col("copies") - 1),
                    _set_aside(table, judged.where("reason IS NOT NULL"), columns, F.lit(1))])
    return good.where("NOT kept").select(columns).unionByName(judged.where("reason IS NULL").select(columns)), aside


def quarantine_learners(src) -> tuple[dict[str, DataFrame], DataFrame]:
    """The five raw learner tables without the rows that would stop a refresh, and those rows."""
    split = {
        "cognito_raw": quarantine_rows("cognito_raw", src.accounts, L.account_keep(), L.account_value_checks(), trim("user_id")),
        "user_data": quarantine_rows("user_data", src.profiles, F.lit(True), {}, key_part("learner_id")),
        "learner_opportunity_raw": quarantine_rows(
            "learner_opportunity_raw", src.applications, L.application_keep(), L.application_value_checks()),
        "cohort_raw": quarantine_rows("cohort_raw", src.cohorts, L.cohort_keep(), L.cohort_value_checks(), col("cohort_code")),
        "opportunity_data": quarantine_rows("opportunity_data", src.opportunities, L.opportunity_keep(), {}, col("opportunity_id")),
    }
    return {name: good for name, (good, _) in split.items()}, _union([aside for _, aside in split.values()])
