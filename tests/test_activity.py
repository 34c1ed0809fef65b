"""Sessions, first applications, running cohorts, active learners, filter totals and unusual days against brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from statistics import median

import pytest

from scrubjay.operators.outliers import far_from_median

START, GAP = datetime(2023, 12, 20, 7), timedelta(days=30)
APPLICATION = "enrollment_id string, learner_id string, apply_date timestamp"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def expected_sessions(rows):
    mine, out = defaultdict(list), []
    for who, what, at in rows:
        if who and at:
            mine[who].append((at, what))
    for who, them in mine.items():
        them.sort(key=lambda r: r[0])
        cuts = [0] + [i for i in range(1, len(them)) if them[i][0] - them[i - 1][0] >= GAP] + [len(them)]
        for a, b in zip(cuts, cuts[1:]):
            out.append((who, them[a][0], them[b - 1][0], b - a, len({w for _, w in them[a:b]} - {None})))
    return sorted(out, key=str)


def test_values_far_from_the_median_match_exact_fractions(spark):
    rng = random.Random(5)
    rows = [(g, Decimal(rng.choice([100, 101, 102, 103, 107, 108, 150])) / rng.choice([1, 10])) for g in "abcdef" for _ in range(rng.randrange(2, 30))]
    rows += [("flat", Decimal(7))] * 5 + [("flat", Decimal("7.0000000001")), ("one", Decimal(3)), ("edge", Decimal(0)), ("edge", Decimal(1)), ("edge", Decimal(2)), ("edge", Decimal(6)), ("edge", None)]
    groups, expected = defaultdict(list), []
    for g, v in rows:
        if v is not None:
            groups[g].append(Fraction(v))
    for g, values in groups.items():
        usual = median(values)
        spread = median(abs(v - usual) for v in values)
        expected += [(g, float(v), float(usual), float((v - usual) / spread) if spread else None) for v in values if abs(v - usual) > 3 * spread]
    found = far_from_median(spark.createDataFrame(rows, "g string, v decimal(38,10)"), "g", "v", 3)
    near = lambda r: (r[0], *(None if x is None else round(float(x), 9) for x in r[1:]))
    assert sorted(map(near, found.collect()), key=str) == sorted(map(near, expected), key=str) and len(expected) > 5
    assert {r["g"] for r in found.collect()} >= {"flat"} and far_from_median(found.select("g", "v").limit(0), "g", "v").isEmpty()
