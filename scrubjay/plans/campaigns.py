"""The campaign pipeline: clean the ad-platform report and load it.

Fill values come from all raw rows, duplicates included: the most frequent
campaign name, and exact means of clicks, landing-page views (rounded to
integers) and cost per click (rounded to cents), halves away from zero.
Labels are title-cased word by word.  Cleaning can make different raw rows
equal, so duplicates are removed after cleaning, with one full-row shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.errors import ValidationError
from scrubjay.functions.text import title_case
from scrubjay.operators.constraints import length_violations
from scrubjay.operators.stats import round_half_away
from scrubjay.sources.tables import CAMPAIGN_COLUMNS, CAMPAIGN_SCHEMA, CAMPAIGN_TEXT_COLUMNS, conform

# Text columns of the campaign table hold at most this many characters.
TEXT_LIMIT = 150


@dataclass(frozen=True)
class CampaignFills:
    campaign_name_mode: str | None
    clicks_fill: int | None
    views_fill: int | None
    cpc_fill: Decimal | None


MEAN_COLUMNS = {"clicks": ("outbound_clicks", 0), "views": ("landing_page_views", 0), "cpc": ("cpc_cost_per_link_click", 2)}
PARTS_SCHEMA = "kind string, value string, n bigint, s decimal(38,10)"


def campaign_fill_parts(raw: DataFrame) -> DataFrame:
    """Mergeable pieces of the fill values: name counts, and sum and count per averaged column.

    Parts of disjoint sets of rows (for example, stream micro-batches) add up
    to the parts of their union, so fills over a growing input never need the
    old rows again.  Counts are combined map-side before the shuffle.
    """
    names = raw.where(F.col("campaign_name").isNotNull()).groupBy(F.col("campaign_name").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.lit("name").alias("kind"), "value", "n", F.lit(None).cast("decimal(38,10)").alias("s"))
    sums = raw.agg(*[
        F.struct(F.count(F.col(c)).alias("n"), F.sum(F.col(c).cast("decimal(38,10)")).alias("s")).alias(k)
        for k, (c, _) in MEAN_COLUMNS.items()
    ])
    means = sums.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.lit(None).cast("string").alias("value"),
                 F.col(f"{k}.n").alias("n"), F.col(f"{k}.s").alias("s"))
        for k in MEAN_COLUMNS
    ])).alias("p")).select("p.*")
    return names.unionByName(means)


def fills_from_parts(parts: DataFrame) -> CampaignFills:
    """Combine fill parts (of any number of disjoint row sets) into the fill values."""
    names = parts.where(F.col("kind") == "name").groupBy("value").agg(F.sum("n").alias("n"))
    best = names.agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("b")).select(
        F.lit("name_mode").alias("kind"), F.col("b.v").alias("value"), F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("decimal(38,10)").alias("s"))
    sums = parts.where(F.col("kind") != "name").groupBy("kind").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("s").cast("decimal(38,10)").alias("s")
    ).select("kind", F.lit(None).cast("string").alias("value"), "n", "s")
    rows = {r["kind"]: r for r in best.unionByName(sums).collect()}
    means = {}
    for k, (_, places) in MEAN_COLUMNS.items():
        r = rows.get(k)
        means[k] = None if r is None or not r["n"] else round_half_away(Fraction(r["s"]) / r["n"], places)
    name = rows["name_mode"]["value"] if "name_mode" in rows else None
    return CampaignFills(
        name,
        None if means["clicks"] is None else int(means["clicks"]),
        None if means["views"] is None else int(means["views"]),
        means["cpc"],
    )


def campaign_fills(raw: DataFrame) -> CampaignFills:
    """The name mode and exact rounded means over every raw row, duplicates included."""
    return fills_from_parts(campaign_fill_parts(raw))


def needs_fill() -> Column:
    """Rows whose cleaned form depends on the fill values."""
    return (F.col("campaign_name").isNull() | F.col("outbound_clicks").isNull()
            | F.col("landing_page_views").isNull() | F.col("cpc_cost_per_link_click").isNull())


def _fill(c: str, value, dtype: str) -> Column:
    lit = F.lit(None).cast(dtype) if value is None else F.lit(str(value) if isinstance(value, Decimal) else value).cast(dtype)
    return F.coalesce(F.col(c), lit)


def clean_campaigns(raw: DataFrame, fills: CampaignFills) -> DataFrame:
    """Fill and title-case every raw row; duplicates are still present."""
    out = raw.select(
        "ad_account_name",
        title_case(_fill("campaign_name", fills.campaign_name_mode, "string")).alias("campaign_name"),
        title_case("delivery_status").alias("delivery_status"),
        title_case("delivery_level").alias("delivery_level"),
        "reach",
        _fill("outbound_clicks", fills.clicks_fill, "int").alias("outbound_clicks"),
        _fill("landing_page_views", fills.views_fill, "int").alias("landing_page_views"),
        title_case("result_type").alias("result_type"),
        "results",
        "cost_per_result",
        "amount_spent_aed",
        _fill("cpc_cost_per_link_click", fills.cpc_fill, "decimal(28,10)").alias("cpc_cost_per_link_click"),
        "reporting_starts",
    )
    return conform(out, CAMPAIGN_SCHEMA)


def cleaned_length_violations(cleaned: DataFrame) -> DataFrame:
    """Cleaned text values over the column limit, ignoring trailing spaces."""
    return length_violations(cleaned, CAMPAIGN_TEXT_COLUMNS, TEXT_LIMIT)


def check_lengths(cleaned: DataFrame) -> None:
    """Raise ``ValidationError`` when a cleaned text value is too long to load."""
    n = cleaned_length_violations(cleaned).agg(F.sum("row_count").alias("n")).first()["n"]
    if n:
        raise ValidationError("marketing_campaigns", {"text_over_150_characters": n})


def load_rows(raw: DataFrame, fills: CampaignFills | None = None, validate: bool = True) -> DataFrame:
    """The rows one load adds to the campaign table: distinct cleaned rows.

    NULL equals NULL for the purpose of duplicates, as in ``DISTINCT``.
    """
    fills = fills or campaign_fills(raw)
    cleaned = clean_campaigns(raw, fills)
    if validate:
        check_lengths(cleaned)
    return cleaned.distinct().select(CAMPAIGN_COLUMNS)
