"""Groups of linked values: connected components by star contraction.

Each round points every node at the smallest value around it, first from the side of the
larger neighbours, then from the smaller.  Links turn into stars around each group's
smallest value in a few rounds, long chains included.  A round is made of aggregations
and joins on single links, so no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round over links ``high > low``."""
    both = links.select(F.inline(F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("other")),
    )))
    centre = both.groupBy("node").agg(F.min("other").alias("smallest")).select("node", F.least("node", "smallest").alias("smallest"))
    large = both.where("other > node").join(centre, "node").select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct()
    own = large.groupBy("high").agg(F.min("low").alias("smallest"))
    handed_on = large.join(own, "high").where("low != smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    return handed_on.unionByName(own.select("high", F.col("smallest").alias("low"))).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its smallest member) for every value that is linked to another.

    ``links`` has two columns of one type.  Their order, repeats, links of a value to itself
    and links with a NULL make no difference.
    """
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a) != F.col(b)).distinct().checkpoint()
    while True:
        contracted = _towards_smallest(stars).checkpoint()
        # Every round keeps the groups; once no link changes, all of them end at a smallest value.
        if contracted.exceptAll(stars).isEmpty() and stars.exceptAll(contracted).isEmpty():
            break
        stars = contracted
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("group"))
    return members.unionByName(members.select(F.col("group").alias("node"), "group").distinct())
