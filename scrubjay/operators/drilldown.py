"""Drill-down totals over a hierarchy, with subtotals and a grand total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drill_down(df: DataFrame, levels: Sequence[str], measures: Sequence[Column], where: Column | None = None) -> DataFrame:
    """``rollup`` over ``levels`` with a ``level`` column telling subtotals from real NULLs.

    ``where`` optionally restricts the rows first (a dashboard filter).
    ``level`` is the number of hierarchy columns the row is grouped by: the
    grand total is level 0 and the finest grouping is ``len(levels)``.  A NULL
    in a level column is a rolled-up subtotal only when the column index is at
    or above ``level``.
    """
    if where is not None:
        df = df.where(where)
    n = len(levels)
    out = df.rollup(*levels).agg(*measures, F.grouping_id(*levels).alias("_gid"))
    # grouping_id sets bit (n-1-i) when levels[i] is rolled up; rollup only rolls
    # up suffixes, so the number of grouped columns is n minus the set bits.
    rolled = sum((F.shiftright(F.col("_gid"), i).bitwiseAND(F.lit(1)) for i in range(n)), F.lit(0))
    return out.select(
        (F.lit(n) - rolled).cast("int").alias("level"),
        *levels,
        *[c for c in out.columns if c not in levels and c != "_gid"],
    )
