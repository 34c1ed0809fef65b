"""Writing tables: replacing one or several together, and appending.

Every write of a whole table goes to a new folder below the table's name.  A log
beside the tables says which folder of a table is the current one.  The log grows
by one small file for each replacement, however many tables it covers, and that
file is written last: tables replaced together switch together, and a failed or
stopped write leaves the previous tables in place.  Earlier folders stay until the
storage's own retention removes them.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubjay.session import new_workspace
from scrubjay.sources.tables import CAMPAIGN_SCHEMA

LOG = "current_tables"
LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("table_name", T.StringType()), T.StructField("folder", T.StringType()),
])


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows under ``path``, none where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_replace(df: DataFrame, path: str) -> None:
    """Overwrite one folder, for output that is computed again if the write fails."""
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh folder and read back, so that it isn't computed again and the planner knows its size."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_new(df: DataFrame, root: str, name: str, *partition_by: str) -> str:
    """Write ``df`` to a new folder of table ``name``; readers see it after ``switch_tables``."""
    folder = f"{name}/{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).parquet(table_dir(root, folder))
    return folder


def switch_tables(spark: SparkSession, root: str, folders: dict[str, str]) -> None:
    """Make the folders the current ones of their tables, all at once."""
    log = table_dir(root, LOG)
    last = read_or_empty(spark, log, LOG_SCHEMA).agg(F.max("version")).first()[0] or 0
    rows = [(last + 1, name, folder) for name, folder in folders.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def current_folder(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder that holds table ``name`` now; None if it was never written."""
    log = read_or_empty(spark, table_dir(root, LOG), LOG_SCHEMA).where(F.col("table_name") == name)
    folder = log.agg(F.max_by("folder", "version")).first()[0]
    return folder and table_dir(root, folder)


def write_parts(df: DataFrame, root: str, name: str, part_col: str, parts: list[int]) -> dict[str, str]:
    """Write ``df`` by the values of ``part_col``; what it returns makes ``switch_tables`` replace just these ``parts`` of table ``name``."""
    folder = write_new(df.hint("rebalance", part_col), root, name, part_col)
    rows = df.sparkSession.read.schema(df.schema).parquet(table_dir(root, folder))
    written = {r[0] for r in rows.select(part_col).distinct().collect()}
    # A part that has no rows any more has no folder.
    return {f"{name}/{part}": f"{folder}/{part_col}={part}" if part in written else "" for part in parts}


def part_folders(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """The current folder of each part of a table written by ``write_parts``, '' for parts without rows; empty if it was never written."""
    log = read_or_empty(spark, table_dir(root, LOG), LOG_SCHEMA).where(F.col("table_name").startswith(f"{name}/"))
    newest = log.groupBy("table_name").agg(F.max_by("folder", "version").alias("folder")).collect()
    return {int(r["table_name"].rpartition("/")[2]): r["folder"] and table_dir(root, r["folder"]) for r in newest}


def read_folders(spark: SparkSession, folders: Iterable[str], schema: T.StructType) -> DataFrame:
    """The rows of those folders of ``part_folders`` that have any."""
    paths = [folder for folder in folders if folder]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_append(df: DataFrame, root: str, name: str) -> None:
    """Add ``df``'s rows to table ``name``, which the first call creates."""
    folder = current_folder(spark := df.sparkSession, root, name)
    if folder is None:
        switch_tables(spark, root, {name: write_new(df, root, name)})
    else:
        df.write.mode("append").parquet(folder)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    folder = current_folder(spark, root, name)
    if folder is None:
        raise FileNotFoundError(f"table {name} was never written under {root}")
    return spark.read.parquet(folder)


def read_campaign_table(spark: SparkSession, root: str, name: str = "marketing_campaigns_table") -> DataFrame:
    """The campaign target, or an empty frame with its schema when it was never written."""
    folder = current_folder(spark, root, name)
    return spark.createDataFrame([], CAMPAIGN_SCHEMA) if folder is None else spark.read.schema(CAMPAIGN_SCHEMA).parquet(folder)
