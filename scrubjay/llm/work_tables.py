"""Bounded memory and intermediate tables for jobs over long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scrubjay.session import new_workspace

BATCH_BYTES = 8_000_000


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, its session set to hand texts to Python workers by ``BATCH_BYTES``, not by thousands of rows."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh folder and read back.

    A lost executor then costs a reread instead of the work before it, and the
    planner knows the size of the table.
    """
    path = new_workspace(df.sparkSession, label)
    in_small_batches(df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
