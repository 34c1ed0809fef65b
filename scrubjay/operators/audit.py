"""Profiling and audit operators: null counts, value counts, duplicate groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_counts(df: DataFrame, columns: dict[str, str], total: str | None = None) -> DataFrame:
    """One row: for each output name, the number of SQL NULLs in the mapped column.

    With ``total`` the row count comes first under that name; all counts
    share one scan.
    """
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    return df.agg(*aggs, *[F.count_if(F.col(c).isNull()).alias(name) for name, c in columns.items()])


def value_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value, row_count) for every exact value, NULL included.

    The columns are unpivoted and counted in one aggregation; map-side
    combining keeps a hot value from skewing the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        df.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count")
    )


def duplicate_groups(df: DataFrame, columns: Sequence[str] | None = None, count_name: str = "duplicate_count") -> DataFrame:
    """Groups of rows equal in all ``columns`` (NULL equal to NULL) holding more than one row."""
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def missing_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: total rows, NULLs, blanks, ``null`` markers and distinct non-NULL values.

    Counts come from one aggregation; distinct values are counted exactly
    from a second, unpivoted (column, value) aggregation, which spreads the
    work over all columns' values instead of one task per column.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("__total")]
    for c in df.columns:
        x = F.col(c)
        aggs.append(F.count_if(x.isNull()).alias(f"{c}__nulls"))
        if c in text_cols:
            aggs.append(F.count_if(F.trim(x) == F.lit("")).alias(f"{c}__blanks"))
            aggs.append(F.count_if(F.lower(F.trim(x)) == F.lit("null")).alias(f"{c}__markers"))
    counts = df.agg(*aggs)
    long_counts = counts.select(
        F.col("__total").alias("total_rows"),
        F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").alias("nulls"),
                (F.col(f"{c}__blanks") if c in text_cols else F.lit(0).cast("long")).alias("blanks"),
                (F.col(f"{c}__markers") if c in text_cols else F.lit(0).cast("long")).alias("null_markers"),
            )
            for c in df.columns
        ])).alias("s"),
    ).select("total_rows", "s.*")
    # Values are compared as written; the text form of typed values is exact for
    # integers, decimals and timestamps.
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    distinct = (
        df.select(F.explode(pairs).alias("p"))
        .where(F.col("p.value").isNotNull())
        .select("p.column_name", "p.value")
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return (
        long_counts.join(distinct, "column_name", "left")
        .select(
            F.lit(table).alias("table_name"), "column_name", "total_rows", "nulls", "blanks", "null_markers",
            F.coalesce(F.col("distinct_values"), F.lit(0).cast("long")).alias("distinct_values"),
        )
    )
