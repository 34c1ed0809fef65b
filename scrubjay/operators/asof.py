"""The latest earlier row of each group, for every calendar day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(daily: DataFrame, group: str, day: str, until: dt.date | None, name: str = "as_of") -> DataFrame:
    """``daily`` (one row for each ``group`` and ``day``) laid out by the days for which a row is the group's latest earlier one.

    A row holds from the day after its own up to its group's next row, that day included, or up to
    ``until``.  Adding those days as ``name`` turns an as-of join into a join on equal days:
    the result has one row for each group and calendar day, whatever the size of
    the table it is joined with, and that table is not sorted.  Rows with a NULL day hold
    for no day, and neither does a group's last row if ``until`` is None.
    """
    following = F.lead(day).over(Window.partitionBy(group).orderBy(day))
    last = F.least(following, F.lit(until).cast("date"))
    held = daily.where(F.col(day).isNotNull()).withColumn("_last", last).where(F.date_add(day, 1) <= F.col("_last"))
    return held.select(*daily.columns, F.explode(F.sequence(F.date_add(day, 1), F.col("_last"))).alias(name))
