"""Ad exposure, similar names and the updated master against brute force. All names and rows are made up for the tests."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta
from itertools import combinations

import pytest
from scrubjay.operators.asof import latest_before
from scrubjay.operators.components import linked_groups
from scrubjay.operators.similar_names import similar_names
from scrubjay.sources.sinks import LOG


def test_latest_before_matches_brute_force(spark):
    rng, start = random.Random(1), date(2024, 2, 20)
    rows = [*{(rng.choice("abc"), start + timedelta(rng.randrange(40))) for _ in range(40)}, (None, start), ("late", start + timedelta(50))]
    daily = spark.createDataFrame([*[(g, d, i) for i, (g, d) in enumerate(rows, 1)], ("a", None, 0)], "g string, d date, n int")
    until = start + timedelta(45)
    expected = []
    for day in (start + timedelta(k) for k in range(46)):
        for group in {g for g, _ in rows}:
            earlier = [(d, i) for i, (g, d) in enumerate(rows, 1) if g == group and d < day]
            expected += [(group, *max(earlier), day)] if earlier else []
    key = lambda r: (str(r[0]), r[3])
    assert sorted(map(tuple, latest_before(daily, "g", "d", until).collect()), key=key) == sorted(expected, key=key)
    assert latest_before(daily.limit(0), "g", "d", until).count() == latest_before(daily.where("g = 'late'"), "g", "d", None).count() == 0


def test_linked_groups_of_a_path_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (5, 4), (4, 5), (300, 300)]
    found = {r["node"]: r["group"] for r in linked_groups(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}
    assert linked_groups(spark.createDataFrame([], "x long, y long")).count() == 0


def test_similar_names_match_brute_force(spark):
    rng = random.Random(2)
    base = ["UNIVERSITY OF " + "".join(rng.choices("ABCD", k=rng.randint(1, 12))) for _ in range(60)]
    edited = [n[:k] + rng.choice("-. XÉ") + n[k + rng.randint(0, 1):] for n in base * 2 for k in [rng.randrange(len(n))]]
    names = sorted({*base, *edited, "A", "a!", "A.", "AB", "A B", "...", "", "日本大学", "日本大学!"})
    heads = {n: rng.randint(1, 4) for n in names}

    def parts(name):
        text = re.sub(r"[\W_]+", " ", name).strip()
        return {text[i : i + 3] for i in range(max(1, len(text) - 2))} if text else set()

    cut = {n: parts(n) for n in names if parts(n)}
    group = {n: {n} for n in cut}
    for a, b in combinations(cut, 2):
        if 5 * len(cut[a] & cut[b]) >= 4 * len(cut[a] | cut[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    expected = {(n, heads[n], min(g, key=lambda m: (-heads[m], m.encode())), len(g)) for n, g in group.items() if len(g) > 1}
    table = spark.createDataFrame([*heads.items(), (None, 9)], "name string, parts int")
    assert set(map(tuple, similar_names(table, "name", "parts").collect())) == expected and len(expected) > 50
    assert similar_names(table.limit(0), "name", "parts").count() == 0


def _parts_switched(spark, target):
    return spark.read.parquet(f"{target}/{LOG}").count()
