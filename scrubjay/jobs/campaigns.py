"""Campaign jobs: load the ad report, audit the load, and report on it.

Every job takes a session and a table folder holding ``marketing_campaigns.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.operators.audit import duplicate_groups, null_counts
from scrubjay.operators.outliers import far_from_median
from scrubjay.plans import campaigns as C
from scrubjay.plans import metrics as M
from scrubjay.session import new_workspace, prepare
from scrubjay.sources.sinks import read_campaign_table, switch_tables, write_append, write_new
from scrubjay.sources.tables import CAMPAIGN_COLUMNS, read_campaigns

CAMPAIGN_TABLE = "marketing_campaigns_table"


def raw_campaigns(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_campaigns(spark, root)


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, distinct rows one load appends (computed, not written)."""
    return C.load_rows(raw_campaigns(spark, root))


def append_load(spark: SparkSession, root: str, target: str) -> None:
    """One run of the campaign load: clean, check lengths, append to ``target``'s campaign table."""
    write_append(loaded_rows(spark, root), target, CAMPAIGN_TABLE)


def overwrite_load(spark: SparkSession, root: str, target: str) -> None:
    """Rerun-safe campaign load: replace the campaign table with one load's rows."""
    switch_tables(spark, target, {CAMPAIGN_TABLE: write_new(loaded_rows(spark, root), target, CAMPAIGN_TABLE)})


def load_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Load the report once onto an empty target and return the target's rows."""
    target = new_workspace(spark, "campaign-load")
    append_load(spark, root, target)
    return read_campaign_table(spark, target)


def reload_campaigns_twice(spark: SparkSession, root: str) -> DataFrame:
    """Append the same report twice, as a rerun would: every row ends up twice."""
    target = new_workspace(spark, "campaign-reload")
    append_load(spark, root, target)
    append_load(spark, root, target)
    return read_campaign_table(spark, target)


def load_campaigns_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Run the replacing load twice; the target still holds one load's rows."""
    target = new_workspace(spark, "campaign-overwrite")
    overwrite_load(spark, root, target)
    overwrite_load(spark, root, target)
    return read_campaign_table(spark, target)


def audit_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Load the report once onto an empty target and audit that target."""
    return audit_load(raw_campaigns(spark, root), load_campaigns(spark, root))


def audit_load(raw: DataFrame, loaded: DataFrame) -> DataFrame:
    """Row and null counts of the report and of the loaded table, and the duplicate groups the table holds."""
    cols = {
        "campaign_name_nulls": "campaign_name",
        "outbound_clicks_nulls": "outbound_clicks",
        "landing_page_views_nulls": "landing_page_views",
        "cpc_nulls": "cpc_cost_per_link_click",
    }
    raw_stats = null_counts(raw, {f"raw_{k}": v for k, v in cols.items()}, total="raw_rows")
    loaded_stats = null_counts(loaded, {f"loaded_{k}": v for k, v in cols.items()}, total="loaded_rows")
    dups = duplicate_groups(loaded, CAMPAIGN_COLUMNS).agg(
        F.count(F.lit(1)).alias("duplicate_groups"), F.coalesce(F.sum("duplicate_count"), F.lit(0)).alias("duplicate_rows")
    )

    def melt(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value")) for c in df.columns
        ])).alias("m")).select("m.metric", "m.value")

    return melt(raw_stats).unionByName(melt(loaded_stats)).unionByName(melt(dups))


def audit_appended_reports(spark: SparkSession, reports: list[DataFrame]) -> DataFrame:
    """Append the reports to an empty campaign table one after the other; the rows it then holds more than once."""
    target = new_workspace(spark, "campaign-reports")
    for report in reports:
        write_append(C.load_rows(report), target, CAMPAIGN_TABLE)
    return duplicate_groups(read_campaign_table(spark, target), CAMPAIGN_COLUMNS)


def raw_campaign_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_groups(raw_campaigns(spark, root), CAMPAIGN_COLUMNS)


def campaign_cleaning_merges(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_campaigns(spark, root)
    counts = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    distinct_raw = raw.distinct().agg(F.count(F.lit(1)).alias("distinct_raw_rows"))
    loaded = C.load_rows(raw).agg(F.count(F.lit(1)).alias("loaded_rows"))
    parts = counts.select(F.lit("raw_rows").alias("k"), F.col("raw_rows").alias("n")).unionByName(
        distinct_raw.select(F.lit("distinct_raw_rows").alias("k"), F.col("distinct_raw_rows").alias("n"))
    ).unionByName(loaded.select(F.lit("loaded_rows").alias("k"), F.col("loaded_rows").alias("n")))
    row = parts.groupBy().pivot("k", ["raw_rows", "distinct_raw_rows", "loaded_rows"]).agg(F.first("n"))
    return row.select(
        F.col("raw_rows").cast("long"), F.col("distinct_raw_rows").cast("long"), F.col("loaded_rows").cast("long"),
        (F.col("distinct_raw_rows") - F.col("loaded_rows")).cast("long").alias("merged_rows"),
    )


def campaign_length_violations(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_campaigns(spark, root)
    return C.cleaned_length_violations(C.clean_campaigns(raw, C.campaign_fills(raw)))


# --------------------------------------------------------------------------- metrics over the loaded rows


def campaign_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.campaign_kpis(loaded_rows(spark, root))


def top_campaigns_by_clicks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return M.top_campaigns_by_clicks(loaded_rows(spark, root), k)


def funnel_dropoff_total(spark: SparkSession, root: str) -> DataFrame:
    return M.funnel_dropoff(loaded_rows(spark, root))


def funnel_dropoff_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return M.funnel_dropoff(loaded_rows(spark, root), ["campaign_name"])


def cost_efficiency_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return M.cost_efficiency_by_campaign(loaded_rows(spark, root))


def campaign_drill_down(spark: SparkSession, root: str) -> DataFrame:
    return M.campaign_drill_down(loaded_rows(spark, root))


def campaign_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return M.campaign_monthly_trend(loaded_rows(spark, root))


def delivery_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.delivery_status_summary(loaded_rows(spark, root))


def result_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.result_type_summary(loaded_rows(spark, root))


def campaign_funnel_by_account(spark: SparkSession, root: str) -> DataFrame:
    return M.campaign_funnel_by_account(loaded_rows(spark, root))


def unusual_campaign_days(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Days on which a campaign spent far more or less than it usually does."""
    daily = loaded_rows(spark, root).groupBy("campaign_name", F.to_date("reporting_starts").alias("day")).agg(
        F.sum("amount_spent_aed").cast("decimal(38,10)").alias("amount_spent"))
    return far_from_median(daily, "campaign_name", "amount_spent", threshold).withColumnRenamed("usual", "usual_spent")
