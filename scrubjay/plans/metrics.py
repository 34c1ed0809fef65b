"""Dashboard metrics over the master rows and the loaded campaign rows.

Learner metrics take the master rows already counted per learner (and per month,
cohort or whatever else the metric groups by), with the count in ``applications``.
Where a group holds each learner once, its learners are then its rows.  Group keys
are compared exactly as staged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.operators.drilldown import drill_down
from scrubjay.operators.shared_choices import suggestions

MONEY_SUM = "decimal(38,10)"


def _rows(name: str = "applications") -> Column:
    return F.count(F.lit(1)).alias(name)


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).alias(c)


def month_of(c: str | Column) -> Column:
    """First day of the calendar month, as a date (UTC)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(x), "month")


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    The limit is planned as a top-k per task (``TakeOrderedAndProject``), so
    only ``k`` rows per task are ever shuffled; numbering happens on those.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


# --------------------------------------------------------------------------- learners


def learner_kpis(counted: DataFrame) -> DataFrame:
    """Over applications counted per learner, cohort and opportunity name."""
    return counted.agg(
        _total("applications"),
        F.count_distinct("learner_id").alias("learners"),
        F.count_distinct("opportunity_name").alias("opportunities"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("institution").alias("institutions"),
        F.count_distinct("cohort_code").alias("cohorts"),
    )


def avg_cohort_size_per_application(counted: DataFrame) -> DataFrame:
    """Over applications counted per learner and cohort size."""
    sized = counted.where(F.col("size").isNotNull()).agg(
        F.sum(F.col("size") * F.col("applications")).alias("total"), F.sum("applications").alias("n"))
    return sized.select((F.col("total").cast("double") / F.col("n")).alias("avg_size"), F.coalesce("n", F.lit(0)).alias("rows_used"))


def avg_cohort_size_per_cohort(counted: DataFrame) -> DataFrame:
    cohorts = counted.where(F.col("size").isNotNull()).select("cohort_code", "size").distinct()
    return cohorts.agg(F.avg(F.col("size").cast("double")).alias("avg_size"), F.count(F.lit(1)).alias("cohorts_used"))


def breakdown(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Learners and applications per combination of ``keys``, in each of which a learner has one row."""
    return counted.groupBy(*keys).agg(_rows("learners"), _total("applications"))


def applications_by(counted: DataFrame, key: str) -> DataFrame:
    """The same for one column of the application, applications first."""
    return breakdown(counted, [key]).select(key, "applications", "learners")


def opportunity_popularity(counted: DataFrame) -> DataFrame:
    """Over applications counted per learner, opportunity name, category and cohort."""
    return counted.groupBy("opportunity_name", "category").agg(
        _total("applications"), F.count_distinct("learner_id").alias("learners"), F.count_distinct("cohort_code").alias("cohorts")
    )


def cohort_application_counts(counted: DataFrame) -> DataFrame:
    """Over applications counted per learner and cohort (code, size and dates)."""
    return counted.groupBy("cohort_code").agg(
        _total("applications"), _rows("learners"),
        F.max("size").alias("size"), F.max("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
    )


def applications_per_learner(counted: DataFrame) -> DataFrame:
    return counted.groupBy("applications").agg(_rows("learners"))


def top_institutions(counted: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("learners").desc(), F.col("applications").desc(), F.col("institution").asc_nulls_last()]
    return top_k(breakdown(counted, ["institution"]), order, k).select("rank", "institution", "learners", "applications")


def geo_drill_down(counted: DataFrame) -> DataFrame:
    """A learner lives in one city, so the cities' learners add up to those of the larger areas."""
    levels = ["country", "state", "city"]
    return drill_down(breakdown(counted, levels), levels, [_total("learners"), _total("applications")])


def applications_by_category(counted: DataFrame) -> DataFrame:
    """Over applications counted per learner, category and opportunity name."""
    return drill_down(counted, ["category", "opportunity_name"],
                      [_total("applications"), F.count_distinct("learner_id").alias("learners")])


def cohort_size_by_year(counted: DataFrame) -> DataFrame:
    """Cohort size per start year, per application and per cohort, with the change from the year before."""
    dated = counted.where(F.col("start_date").isNotNull())
    cohorts = dated.groupBy(F.year("start_date").alias("start_year"), "cohort_code", "size").agg(F.sum("applications").alias("n"))
    years = cohorts.groupBy("start_year").agg(
        F.sum(F.col("size") * F.col("n")).alias("size_per_application"),
        F.sum("size").alias("size_per_cohort"), F.count_distinct("cohort_code").alias("cohorts"),
    )
    # One row per year is left to order.
    before = Window.orderBy("start_year")
    follows = F.lag("start_year").over(before) == F.col("start_year") - 1
    out = years.withColumn("prev_size_per_application", F.when(follows, F.lag("size_per_application").over(before)))
    return out.select(
        F.col("start_year").cast("int").alias("start_year"),
        F.col("size_per_application").cast("long").alias("size_per_application"),
        F.col("size_per_cohort").cast("long").alias("size_per_cohort"),
        F.col("cohorts").cast("long").alias("cohorts"),
        F.col("prev_size_per_application").cast("long").alias("prev_size_per_application"),
        (F.col("size_per_application") - F.col("prev_size_per_application")).cast("long").alias("change"),
    )


def learner_retention(counted: DataFrame) -> DataFrame:
    """Over applications counted per learner and month: who applies again, by month of the first application.

    One row per first month and number of months since in which any of its learners applied.
    """
    # A learner has one row for each month, so these windows stay small.
    first = F.min("month").over(Window.partitionBy("learner_id"))
    apart = (F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")
    active = counted.withColumn("first_month", first).groupBy("first_month", apart.cast("int").alias("months_since")).agg(
        _rows("active_learners"))
    new = F.max(F.when(F.col("months_since") == 0, F.col("active_learners"))).over(Window.partitionBy("first_month"))
    return active.withColumn("new_learners", new).select(
        "first_month", "months_since", "new_learners", "active_learners", ratio("active_learners", "new_learners").alias("retention"))


def recommend_opportunities(counted: DataFrame, opportunities: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` opportunities for each applicant that learners with the same applications also chose.

    ``counted`` has a row per learner and opportunity.  An opportunity scores the
    learners it shares with each of the applicant's own; ties go to the smaller id.
    """
    chosen = counted.groupBy(F.col("learner_id").alias("who")).agg(F.collect_set("opportunity_id").alias("own")).checkpoint()
    advice = suggestions(chosen, k).select(F.col("who").alias("learner_id"), "rank", F.col("item").alias("opportunity_id"), "score")
    return advice.join(opportunities.select("opportunity_id", "opportunity_name"), "opportunity_id").select(
        "learner_id", "rank", "opportunity_id", "opportunity_name", "score")


def new_accounts_by_month(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy(month_of("user_create_date").alias("month")).agg(F.count(F.lit(1)).alias("accounts"))


def repeat_applications(applications: DataFrame) -> DataFrame:
    pairs = applications.where(F.col("enrollment_id").isNotNull() & F.col("learner_id").isNotNull())
    return (
        pairs.groupBy("enrollment_id", "learner_id")
        .agg(_rows(), F.min("apply_date").alias("first_apply"), F.max("apply_date").alias("last_apply"))
        .where(F.col("applications") > 1)
    )


# --------------------------------------------------------------------------- campaigns


def _spend() -> Column:
    return F.sum("amount_spent_aed").cast(MONEY_SUM).alias("amount_spent")


def _sum(c: str, name: str | None = None) -> Column:
    return F.sum(F.col(c).cast("long")).alias(name or c)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; NULL when the divisor is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != F.lit(0), n.cast("double") / d.cast("double"))


def campaign_kpis(loaded: DataFrame) -> DataFrame:
    return loaded.agg(
        F.count(F.lit(1)).alias("row_count"), _spend(), _sum("reach"), _sum("outbound_clicks"),
        _sum("landing_page_views"), _sum("results"),
    )


def top_campaigns_by_clicks(loaded: DataFrame, k: int = 10) -> DataFrame:
    per = loaded.groupBy("campaign_name").agg(_sum("outbound_clicks"), _sum("landing_page_views"), _spend())
    order = [F.col("outbound_clicks").desc_nulls_last(), F.col("campaign_name").asc_nulls_last()]
    return top_k(per, order, k).select("rank", "campaign_name", "outbound_clicks", "landing_page_views", "amount_spent")


def funnel_dropoff(loaded: DataFrame, by: list[str] | None = None) -> DataFrame:
    aggs = [_sum("outbound_clicks"), _sum("landing_page_views")]
    grouped = loaded.groupBy(*by).agg(*aggs) if by else loaded.agg(*aggs)
    conv = ratio("landing_page_views", "outbound_clicks")
    return grouped.select(*(by or []), "outbound_clicks", "landing_page_views",
                          conv.alias("conversion"), (F.lit(1.0) - conv).alias("dropoff"))


def cost_efficiency_by_campaign(loaded: DataFrame) -> DataFrame:
    per = loaded.groupBy("campaign_name").agg(_spend(), _sum("results"), _sum("outbound_clicks"))
    return per.select(
        "campaign_name", "amount_spent", "results", "outbound_clicks",
        ratio("amount_spent", "results").alias("cost_per_result"),
        ratio("amount_spent", "outbound_clicks").alias("cost_per_click"),
    )


def campaign_drill_down(loaded: DataFrame) -> DataFrame:
    return drill_down(
        loaded, ["ad_account_name", "campaign_name", "delivery_level"],
        [_spend(), _sum("outbound_clicks"), _sum("landing_page_views"), _sum("results")],
    )


def campaign_monthly_trend(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy(month_of("reporting_starts").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("campaign_name").alias("campaigns"), _spend(),
        _sum("outbound_clicks"), _sum("landing_page_views"), _sum("results"),
    )


def delivery_status_summary(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("campaign_name").alias("campaigns"), _spend(),
        _sum("outbound_clicks"),
    )


def result_type_summary(loaded: DataFrame) -> DataFrame:
    per = loaded.groupBy("result_type").agg(F.count(F.lit(1)).alias("row_count"), _sum("results"), _spend())
    return per.select("result_type", "row_count", "results", "amount_spent",
                      ratio("amount_spent", "results").alias("cost_per_result"))


def monthly_applications_vs_clicks(counted: DataFrame, loaded: DataFrame) -> DataFrame:
    """Over applications counted per learner and month."""
    apps = counted.groupBy("month").agg(_total("applications"))
    ads = loaded.groupBy(month_of("reporting_starts").alias("month")).agg(_sum("outbound_clicks"), _spend())
    both = apps.join(ads, "month", "full")
    return both.select(
        "month",
        F.coalesce("applications", F.lit(0)).cast("long").alias("applications"),
        F.coalesce("outbound_clicks", F.lit(0)).cast("long").alias("outbound_clicks"),
        F.coalesce("amount_spent", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("amount_spent"),
    )


def campaign_funnel_by_account(rows: DataFrame) -> DataFrame:
    """Clicks, landing-page views and their ratio per ad account and month."""
    sums = rows.groupBy("ad_account_name", month_of("reporting_starts").alias("month")).agg(
        F.sum("outbound_clicks").alias("outbound_clicks"), F.sum("landing_page_views").alias("landing_page_views")
    )
    conversion = F.when(F.col("outbound_clicks") != 0, F.col("landing_page_views") / F.col("outbound_clicks"))
    return sums.withColumn("conversion", conversion).withColumn("dropoff", 1 - F.col("conversion"))


def learner_activation_by_country(profiles: DataFrame, accounts: DataFrame, counted: DataFrame) -> DataFrame:
    """Profiles, those with an account and those that applied, per country; countries without applicants stay."""
    applied = counted.select("learner_id", "applications")
    known = accounts.select(F.col("user_id").alias("learner_id"), F.lit(1).alias("account"))
    learners = profiles.select("learner_id", "country").join(known, "learner_id", "left").join(applied, "learner_id", "left")
    out = learners.groupBy("country").agg(
        F.count(F.lit(1)).alias("profiles"), F.count("account").alias("with_account"),
        F.count("applications").alias("applicants"), F.coalesce(F.sum("applications"), F.lit(0)).alias("applications"),
    )
    return out.withColumn("activation_rate", F.col("applicants") / F.col("profiles"))


def monthly_kpi_benchmark(counted: DataFrame, loaded: DataFrame) -> DataFrame:
    """Monthly learner and campaign KPIs beside their mean over the twelve calendar months before.

    ``counted`` holds applications per learner and month.  A KPI without a value in a month has no row there.
    """
    learners = counted.groupBy("month").agg(F.sum("applications").alias("applications"), _rows("learners"))
    clicks, views, spend = F.sum("outbound_clicks"), F.sum("landing_page_views"), F.sum("amount_spent_aed")
    ads = loaded.groupBy(month_of("reporting_starts").alias("month")).agg(
        clicks.alias("outbound_clicks"), ratio(views, clicks).alias("conversion"), ratio(spend, clicks).alias("cost_per_click"))
    values = learners.unpivot("month", [F.col(c).cast("double").alias(c) for c in ("applications", "learners")], "kpi", "value").unionByName(
        ads.unpivot("month", [F.col(c).cast("double").alias(c) for c in ("outbound_clicks", "conversion", "cost_per_click")], "kpi", "value"))
    # A KPI has one row for each month.
    year_before = Window.partitionBy("kpi").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -1)
    out = values.where("month IS NOT NULL AND value IS NOT NULL").withColumn("benchmark", F.avg("value").over(year_before))
    return out.select("kpi", "month", "value", "benchmark", ratio("value", "benchmark").alias("ratio"))
