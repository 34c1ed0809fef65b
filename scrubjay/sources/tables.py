"""Raw and output table schemas, and readers for a folder of Parquet tables.

A *table folder* holds one ``<name>.parquet`` dataset per table.  The five
learner tables are exported as text, so they are read with every column cast
to string; the campaign report is typed and is conformed to its schema.
Column pruning and filter pushdown still reach the Parquet scan, because the
casts are plain projections on top of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

# Raw learner tables: every column is text.
RAW_TEXT_COLUMNS: dict[str, list[str]] = {
    "cognito_raw": [
        "user_id", "email", "gender", "user_create_date", "user_last_modified_date",
        "birthdate", "city", "zip", "state",
    ],
    "user_data": ["learner_id", "degree", "institution", "major", "country"],
    "learner_opportunity_raw": ["enrollment_id", "learner_id", "assigned_cohort", "apply_date", "status"],
    "cohort_raw": ["cohort_id", "cohort_code", "start_date", "end_date", "size"],
    "opportunity_data": [
        "opportunity_id", "opportunity_name", "category", "opportunity_code", "tracking_questions",
    ],
}

MONEY = T.DecimalType(28, 10)

# The campaign report and the campaign target share this schema.
CAMPAIGN_SCHEMA = T.StructType([
    T.StructField("ad_account_name", S),
    T.StructField("campaign_name", S),
    T.StructField("delivery_status", S),
    T.StructField("delivery_level", S),
    T.StructField("reach", T.IntegerType()),
    T.StructField("outbound_clicks", T.IntegerType()),
    T.StructField("landing_page_views", T.IntegerType()),
    T.StructField("result_type", S),
    T.StructField("results", T.IntegerType()),
    T.StructField("cost_per_result", MONEY),
    T.StructField("amount_spent_aed", MONEY),
    T.StructField("cpc_cost_per_link_click", MONEY),
    T.StructField("reporting_starts", T.TimestampNTZType()),
])

CAMPAIGN_COLUMNS = [f.name for f in CAMPAIGN_SCHEMA.fields]
CAMPAIGN_TEXT_COLUMNS = [f.name for f in CAMPAIGN_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# Typed staging and master tables.
STAGING_SCHEMAS: dict[str, T.StructType] = {
    "cognito_raw_staging": T.StructType([
        T.StructField("user_id", S), T.StructField("email", S), T.StructField("gender", S),
        T.StructField("user_create_date", T.TimestampNTZType()),
        T.StructField("user_last_modified_date", T.TimestampNTZType()),
        T.StructField("birthdate", T.DateType()), T.StructField("city", S),
        T.StructField("zip", T.LongType()), T.StructField("state", S),
    ]),
    "user_data_staging": T.StructType([
        T.StructField("learner_id", S), T.StructField("degree", S), T.StructField("institution", S),
        T.StructField("major", S), T.StructField("country", S),
    ]),
    "learner_opportunity_staging": T.StructType([
        T.StructField("enrollment_id", S), T.StructField("learner_id", S),
        T.StructField("assigned_cohort", S), T.StructField("apply_date", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
    ]),
    "cohort_data_staging": T.StructType([
        T.StructField("cohort_id", S), T.StructField("cohort_code", S),
        T.StructField("start_date", T.TimestampNTZType()), T.StructField("end_date", T.TimestampNTZType()),
        T.StructField("size", T.IntegerType()),
    ]),
    "opportunity_staging": T.StructType([
        T.StructField("opportunity_id", S), T.StructField("opportunity_name", S),
        T.StructField("category", S), T.StructField("opportunity_code", S),
        T.StructField("tracking_questions", S),
    ]),
}

MASTER_SCHEMA = T.StructType([
    T.StructField("index_no", T.LongType()),
    T.StructField("gender", S), T.StructField("birthdate", T.DateType()),
    T.StructField("city", S), T.StructField("state", S),
    T.StructField("learner_id", S), T.StructField("institution", S), T.StructField("country", S),
    T.StructField("degree", S), T.StructField("major", S),
    T.StructField("status", T.IntegerType()), T.StructField("apply_date", T.TimestampType()),
    T.StructField("cohort_code", S), T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()), T.StructField("size", T.IntegerType()),
    T.StructField("opportunity_name", S), T.StructField("category", S),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to its types, in its order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw learner table with every column as text."""
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(c).cast(S).alias(c) for c in RAW_TEXT_COLUMNS[name]])


def read_campaigns(spark: SparkSession, root: str, name: str = "marketing_campaigns") -> DataFrame:
    """Read the campaign report with its typed schema."""
    return conform(spark.read.parquet(table_path(root, name)), CAMPAIGN_SCHEMA)


class LearnerSources:
    """The five raw learner tables of one table folder, each planned once and read lazily.

    Tables given in ``frames`` stand in for those of the folder.
    """

    def __init__(self, spark: SparkSession, root: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_text_table(self.spark, self.root, name)
        return self._frames[name]

    @property
    def accounts(self) -> DataFrame:
        return self.table("cognito_raw")

    @property
    def profiles(self) -> DataFrame:
        return self.table("user_data")

    @property
    def applications(self) -> DataFrame:
        return self.table("learner_opportunity_raw")

    @property
    def cohorts(self) -> DataFrame:
        return self.table("cohort_raw")

    @property
    def opportunities(self) -> DataFrame:
        return self.table("opportunity_data")
