"""Predicted repeat applicants, judged by what they did later. The learners are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from scrubjay.plans.prediction import repeat_applicants

HISTORY, END = "learner_id string, apply_date timestamp, applications long", datetime(2025, 1, 1)


def ranked_right(rows):
    """Share of pairs of one who applied again and one who did not in which the first has the higher score."""
    again, not_again = ([r["score"] for r in rows if r["applied_again"] is flag] for flag in (True, False))
    return sum((a > b) + (a == b) / 2 for a in again for b in not_again) / (len(again) * len(not_again))


def test_later_applicants_score_higher_and_never_feed_the_scores(spark):
    rng, rows = random.Random(1), [("last", END, 1)]
    for k in range(300):
        start, stop, pause = rng.randrange(900), rng.randrange(-200, 600), rng.choice([10, 40, 200])
        rows += [(f"L{k}", END - timedelta(days=d + rng.random()), rng.randint(1, 3)) for d in range(max(stop, 1), start, pause)]
    cutoff = END - timedelta(days=90)
    rows.append(("edge", cutoff, 1))
    found = {r["learner_id"]: r for r in repeat_applicants(spark.createDataFrame(rows, HISTORY)).collect()}
    assert set(found) == {who for who, at, _ in rows if at < cutoff}
    for who, r in found.items():
        assert r["applications"] == sum(n for w, at, n in rows if w == who and at < cutoff) and 0 <= r["score"] <= 1
        assert r["applied_again"] == any(w == who and at >= cutoff for w, at, _ in rows)
    assert ranked_right(found.values()) > 0.8
    unseen = repeat_applicants(spark.createDataFrame([r for r in rows if r[1] < cutoff or r[0] == "last"], HISTORY)).collect()
    assert {r["learner_id"]: round(r["score"], 9) for r in unseen} == {w: round(r["score"], 9) for w, r in found.items()}


def test_short_and_empty_histories(spark):
    rows = [("a", END, 1), ("b", END - timedelta(days=91), 2)]
    assert [tuple(r) for r in repeat_applicants(spark.createDataFrame(rows, HISTORY)).collect()] == [("b", 2, False, 0.5)]
    rows.append(("b", END - timedelta(days=200), 1))
    assert [r["score"] for r in repeat_applicants(spark.createDataFrame(rows, HISTORY)).collect()] == [1.0]
    assert repeat_applicants(spark.createDataFrame([], HISTORY)).isEmpty()
