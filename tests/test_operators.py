"""Operators checked against brute force on small tables built here, odd rows included."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from scrubjay.functions.text import title_case
from scrubjay.operators.drilldown import drill_down
from scrubjay.operators.stats import lower_median, round_half_away, rounded_means, value_at_rank


def test_value_at_rank_matches_sorting(spark):
    rng = random.Random(7)
    words = ["", " a", "a", "A", "ab", "b", "NULL", "null", "ß", "é", "10", "9"] + [
        "".join(rng.choice("xyzXYZ019 -") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    values = [rng.choice(words) for _ in range(2000)]
    hist = spark.createDataFrame([(v,) for v in values], "v string").groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    ordered = sorted(values, key=lambda s: s.encode("utf-8"))
    for rank in (1, 2, 500, 1000, 1001, 1999, 2000):
        assert value_at_rank(hist.repartition(6), "v", "n", rank) == ordered[rank - 1]
    assert value_at_rank(hist, "v", "n", 2001) is None


def test_lower_median_counts_repeats(spark):
    df = spark.createDataFrame([(3,), (1,), (2,), (2,), (None,), (9,)], "x int")
    n, m = lower_median(df, F.col("x"))
    assert (n, m) == (5, 2)
    n, m = lower_median(df.where("x > 2"), F.col("x"))
    assert (n, m) == (2, 3)


def test_round_half_away_from_zero():
    assert round_half_away(Fraction(5, 2), 0) == Decimal(3)
    assert round_half_away(Fraction(-5, 2), 0) == Decimal(-3)
    assert round_half_away(Fraction(1, 8), 2) == Decimal("0.13")
    assert round_half_away(Fraction(2499999, 1000000), 0) == Decimal(2)


def test_title_case(spark):
    cases = {
        "not_delivering": "Not_Delivering",
        "2023abc": "2023abc",
        "SPRING sale": "Spring Sale",
        "fall-2024": "Fall-2024",
        "jan.promo": "Jan.Promo",
        "": "",
        "  two  spaces ": "  Two  Spaces ",
        "élan vital": "Élan Vital",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", title_case("s").alias("t")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_drill_down_levels_and_real_nulls(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("a", None, 2), ("b", "y", 3), ("b", "y", 4)], "g string, h string, v int")
    out = {(r.level, r.g, r.h): r.total for r in drill_down(df, ["g", "h"], [F.sum("v").alias("total")]).collect()}
    assert out == {
        (2, "a", "x"): 1, (2, "a", None): 2, (2, "b", "y"): 7,
        (1, "a", None): 3, (1, "b", None): 7,
        (0, None, None): 10,
    }


def test_drill_down_with_filter(spark):
    df = spark.createDataFrame([("a", "x", 1), ("b", "y", 3)], "g string, h string, v int")
    out = {(r.level, r.g, r.h): r.total
           for r in drill_down(df, ["g", "h"], [F.sum("v").alias("total")], where=F.col("g") == "b").collect()}
    assert out == {(2, "b", "y"): 3, (1, "b", None): 3, (0, None, None): 3}


def test_rounded_means_are_exact(spark):
    df = spark.createDataFrame([(1, "0.10"), (2, "0.15"), (None, None), (2, "0.125")], "a int, b string").selectExpr(
        "a", "cast(b as decimal(28,10)) as b")
    got = rounded_means(df, {"a": ("a", 0), "b": ("b", 2), "none": ("a", 0)})
    assert got["a"] == Decimal(2)  # 5/3 rounds to 2
    assert got["b"] == Decimal("0.13")  # 0.375/3 = 0.125 exactly: half rounds up
    empty = rounded_means(df.where("a > 10"), {"a": ("a", 0)})
    assert empty["a"] is None
