"""Table-wide statistics used as fill values: modes, lower medians, rounded means.

All of them are computed with distributed aggregations; only the final one-row
result reaches the driver.

* Modes unpivot the voting columns into (column, value) pairs, count them with
  a partial and a final hash aggregation, and keep the most frequent value per
  column.  A value held by a third of all rows collapses in the map-side
  combine, so hot values do not skew the shuffle.  Ties go to the smallest
  value in binary order, so results are repeatable.
* The lower median is the value at rank ``floor((n + 1) / 2)``.  It is found on
  the histogram of distinct values, which is range-partitioned and sorted by a
  distributed sort; only one range partition is ever scanned in order.
* Means are returned exactly: sums are decimal, and the rounding (halves away
  from zero) is done on the exact rational value.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from decimal import Decimal
from typing import Any, Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModeSpec:
    """One mode to compute.

    ``value`` is the text that votes, ``eligible`` says which rows vote, and
    ``finish`` maps the winning text to the reported fill value.
    """

    value: Column
    eligible: Column
    finish: Callable[[Column], Column] = lambda c: c
    strict: bool = False  # the winner must survive ``finish`` (checked by the caller)


def vote_counts(parts: list[tuple[DataFrame, dict[str, ModeSpec]]]) -> DataFrame:
    """(k, v, n): how many eligible rows hold each value, for every spec of every table.

    Tables are unpivoted and unioned before one grouped count, so several
    tables are counted in one job, their scans running side by side.
    """
    frames = []
    for df, specs in parts:
        votes = F.array(*[
            F.when(s.eligible & s.value.isNotNull(), F.struct(F.lit(n).alias("k"), s.value.cast("string").alias("v")))
            for n, s in specs.items()
        ])
        frames.append(df.select(F.explode(votes).alias("kv")).where(F.col("kv").isNotNull()).select("kv.k", "kv.v"))
    pairs = frames[0]
    for f in frames[1:]:
        pairs = pairs.unionByName(f)
    return pairs.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))


def modes_from_counts(counts: DataFrame, specs: dict[str, ModeSpec], keep_raw: bool = False) -> DataFrame:
    """One-row DataFrame with the finished mode of every spec, from ``vote_counts`` output."""
    names = list(specs)
    best = counts.where(F.col("k").isin(names)).groupBy("k").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("v").alias("v"))).alias("b")
    )
    # Global aggregate: always exactly one row, even on empty input.
    winners = best.agg(*[F.max(F.when(F.col("k") == F.lit(n), F.col("b.v"))).alias(n) for n in names])
    raw = [F.col(n).alias(f"{n}__raw") for n in names] if keep_raw else []
    return winners.select(*[specs[n].finish(F.col(n)).alias(n) for n in names], *raw)


def mode_frame(df: DataFrame, specs: dict[str, ModeSpec], keep_raw: bool = False) -> DataFrame:
    """One-row DataFrame with the finished mode of every spec (NULL when nobody votes).

    With ``keep_raw`` each mode also appears unfinished as ``<name>__raw``.
    """
    return modes_from_counts(vote_counts([(df, specs)]), specs, keep_raw)


def modes(df: DataFrame, specs: dict[str, ModeSpec]) -> dict[str, Any]:
    """The finished modes as Python values (one small job)."""
    row = mode_frame(df, specs).first()
    return row.asDict() if row is not None else {n: None for n in specs}


def value_at_rank(hist: DataFrame, value: str, count: str, rank: int) -> Any:
    """The value at 1-based ``rank`` in ascending order of a (value, count) histogram.

    The histogram is sorted with a distributed range-partitioned sort and
    checkpointed, which fixes which range each partition holds.  Per-partition
    totals locate the partition containing the rank; only that partition is
    ordered to finish the search.
    """
    if rank < 1:
        return None
    ordered = hist.select(F.col(value).alias("v"), F.col(count).cast("long").alias("n")).orderBy("v").checkpoint(eager=True)
    totals = (
        ordered.groupBy(F.spark_partition_id().alias("pid"))
        .agg(F.sum("n").alias("n"))
        .orderBy("pid")
        .collect()
    )
    before = 0
    target = None
    for r in totals:
        if before + r["n"] >= rank:
            target = r["pid"]
            break
        before += r["n"]
    if target is None:
        return None
    inside = rank - before
    part = ordered.where(F.spark_partition_id() == F.lit(target))
    running = part.withColumn("cum", F.sum("n").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)))
    row = running.where(F.col("cum") >= F.lit(inside)).agg(F.min("v").alias("v")).first()
    return row["v"] if row is not None else None


def lower_median(df: DataFrame, value: Column) -> tuple[int, Any]:
    """(n, value at rank floor((n+1)/2)) over the non-NULL values of ``value``.

    Values are compared in their own order: binary for text, chronological
    for dates or numbers.
    """
    hist = df.select(value.alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    return median_of_histogram(hist)


def median_of_histogram(hist: DataFrame) -> tuple[int, Any]:
    """(n, lower median) of a (v, n) histogram of distinct values."""
    n = hist.agg(F.sum("n").alias("n")).first()["n"] or 0
    return n, median_at(hist, n)


def median_at(hist: DataFrame, total: int) -> Any:
    """Lower median of a (v, n) histogram whose total count is known."""
    return value_at_rank(hist, "v", "n", (total + 1) // 2)


def round_half_away(q: Fraction, places: int) -> Decimal:
    """Round an exact rational to ``places`` decimals, halves away from zero."""
    scale = Fraction(10) ** places
    whole = int(abs(q) * scale + Fraction(1, 2))  # floor, as the operand is non-negative
    signed = -whole if q < 0 else whole
    return Decimal(signed).scaleb(-places)


def rounded_means(df: DataFrame, columns: dict[str, tuple[str, int]]) -> dict[str, Decimal | None]:
    """Exact means of non-NULL values, rounded half away from zero.

    ``columns`` maps an output name to (source column, decimal places).  Sums
    are taken as decimals so neither overflow nor floating point can move a
    half.  A column without values gives None.
    """
    aggs = []
    for name, (src, _) in columns.items():
        aggs.append(F.sum(F.col(src).cast("decimal(38,10)")).alias(f"{name}__s"))
        aggs.append(F.count(F.col(src)).alias(f"{name}__n"))
    row = df.agg(*aggs).first()
    out: dict[str, Decimal | None] = {}
    for name, (_, places) in columns.items():
        s, n = row[f"{name}__s"], row[f"{name}__n"]
        out[name] = None if not n else round_half_away(Fraction(s) / n, places)
    return out
