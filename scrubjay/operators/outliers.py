"""Values far from what their group usually has."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT = "decimal(30,10)"


def far_from_median(values: DataFrame, group: str, value: str, threshold: int | str | Decimal = 5) -> DataFrame:
    """Rows whose decimal ``value`` lies more than ``threshold`` spreads from their group's median.

    The spread is the median distance from the median. Adds ``usual`` (the median) and ``distance`` (in
    spreads, negative below the median, NULL where the spread is 0; there every other value is far).
    Decisions are exact: doubled medians stay decimal. NULL values are left out. A group
    is ordered by one task, which spills to disk, so sum up its rows first, for instance by day.
    """
    known = values.where(F.col(value).isNotNull()).withColumn("_value", F.col(value).cast(EXACT))
    centred = _with_doubled_median(known, group, "_value", "_median2")
    off = centred.withColumn("_off2", 2 * F.col("_value") - F.col("_median2")).withColumn("_far2", F.abs("_off2"))
    spread = _with_doubled_median(off, group, "_far2", "_spread4")
    far = spread.where(2 * F.col("_far2") > F.lit(Decimal(threshold)) * F.col("_spread4"))
    distance = F.when(F.col("_spread4") != 0, 2 * F.col("_off2").cast("double") / F.col("_spread4").cast("double"))
    return far.select(*values.columns, (F.col("_median2").cast("double") / 2).alias("usual"), distance.alias("distance"))


def _with_doubled_median(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Adds the sum of the two middle values of each group; they are one and the same in a group of odd size."""
    everyone = Window.partitionBy(group)
    ranked = rows.withColumn("_rank", F.row_number().over(everyone.orderBy(value))).withColumn("_size", F.count(F.lit(1)).over(everyone))
    middle = [F.max(F.when(F.col("_rank") == F.expr(place), F.col(value))).over(everyone) for place in ("(_size + 1) div 2", "_size div 2 + 1")]
    return ranked.withColumn(name, middle[0] + middle[1]).drop("_rank", "_size")
