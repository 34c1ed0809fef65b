"""Spellings that may mean the same: names that share most of their letter groups.

A name's parts are its groups of three neighbouring characters.  Of two similar names at
least one of the few rarest parts of the one is among those of the other.  Names only
meet through such a part, and only where their numbers of parts allow the
similarity, so common parts such as those of UNIVERSITY bring no one together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.operators.components import linked_groups

PART = 3


def name_parts(name: Column) -> Column:
    """The distinct parts of a name, sorted; NULL where it has no letter or digit.

    Anything between letters and digits counts as one space.  A text shorter than a part is one itself.
    """
    plain = F.trim(F.regexp_replace(name, r"[^\p{L}\p{Nd}]+", " "))
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length(plain) - (PART - 1), F.lit(1))), lambda at: F.substring(plain, at, F.lit(PART)))
    return F.when(plain != "", F.array_sort(F.array_distinct(cut)))


def similar_pairs(sets: DataFrame, percent: int = 80) -> DataFrame:
    """All pairs ``a, b`` of rows ``name, parts`` whose shared parts are at least ``percent`` of the parts in either."""
    sized = sets.select("name", "parts", F.size("parts").alias("n"))
    single = sized.select("name", "parts", "n", F.explode("parts").alias("part"))
    common = single.groupBy("part").agg(F.count(F.lit(1)).alias("names"))
    chosen = single.join(common, "part").groupBy("name", "n").agg(F.collect_list(F.struct("names", "part")).alias("ranked"))
    # With one part more than a similar name may lack, at least one of these is shared.
    rarest = F.slice(F.array_sort("ranked"), F.lit(1), F.expr(f"cast(n - (n * {percent} + 99) div 100 + 1 as int)"))
    keyed = chosen.select("name", "n", F.explode(rarest["part"]).alias("part")).join(sized.select("name", "parts"), "name")
    longer = keyed.select(F.col("name").alias("a"), F.col("parts").alias("a_parts"), F.col("n").alias("size"), "part")
    sizes = F.explode(F.sequence(F.col("n"), F.expr(f"cast(n * 100 div {percent} as int)")))
    shorter = keyed.select(F.col("name").alias("b"), F.col("parts").alias("b_parts"), F.col("n").alias("b_size"), "part", sizes.alias("size"))
    shared = F.size(F.array_intersect("a_parts", "b_parts"))
    similar = shared * (100 + percent) >= percent * (F.col("size") + F.col("b_size"))
    met = longer.join(shorter, ["part", "size"]).where((F.col("b_size") < F.col("size")) | (F.col("b") < F.col("a")))
    return met.where(similar).select("a", "b").distinct()


def similar_names(names: DataFrame, name: str, weight: str, percent: int = 80) -> DataFrame:
    """Groups of similar names: ``name, weight, suggested_name, group_names`` for each name that has company.

    ``names`` has one row for each name.  Names joined by any chain of similar pairs form a
    group, and its heaviest name is suggested, the smallest of several.  Names with equal
    parts are compared with others once.  NULL names and those without a letter or digit are skipped.
    """
    parted = names.select(F.col(name).alias("name"), F.col(weight).alias("weight"), name_parts(F.col(name)).alias("parts")).where("parts IS NOT NULL")
    parted = parted.checkpoint()
    sets = parted.groupBy("parts").agg(F.min("name").alias("name"))
    groups = linked_groups(similar_pairs(sets, percent))
    grouped = sets.withColumnRenamed("name", "node").join(groups, "node", "left").select("parts", F.coalesce("group", "node").alias("group"))
    members = parted.join(grouped, "parts").select("name", "weight", "group")
    heaviest = F.min_by("name", F.struct(-F.col("weight"), F.col("name")))
    totals = members.groupBy("group").agg(heaviest.alias("suggested_name"), F.count(F.lit(1)).alias("group_names")).where("group_names > 1")
    return members.join(totals, "group").select(F.col("name").alias(name), F.col("weight").alias(weight), "suggested_name", "group_names")
