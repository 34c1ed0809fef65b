"""Table constraints checked before a table is written: keys and text lengths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.functions.text import length_without_trailing_spaces


def key_violations(df: DataFrame, key: str, allow_null: bool = False) -> DataFrame:
    """Keys that are NULL or held by more than one row, with ``row_count``.

    A grouped count with map-side combine: a key held by a third of all rows
    is reduced to one partial count per task before the shuffle.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = F.col("row_count") > 1
    if not allow_null:
        bad = bad | F.col(key).isNull()
    return counts.where(bad)


def length_violations(df: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """(column_name, value, value_length, row_count) for text longer than ``limit``.

    Trailing spaces do not count towards the length.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])
    long_values = (
        df.select(F.explode(pairs).alias("p"))
        .select("p.column_name", "p.value")
        .where(length_without_trailing_spaces("value") > F.lit(limit))
    )
    return long_values.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(
        "column_name", "value",
        length_without_trailing_spaces("value").cast("int").alias("value_length"),
        "row_count",
    )
