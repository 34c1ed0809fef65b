"""Packing, ranked search and hard negatives against brute force. All rows are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scrubjay.llm import grouped_packing, hard_negatives, lexical_search


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(n))


def first_fit(lengths: list[int]) -> int:
    """Sequences that the plain rule needs: longest first, each into the first sequence with room."""
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, left in enumerate(room) if left >= length), len(room))
        room[at:at + 1] = [(room[at] if at < len(room) else 2048) - length]
    return len(room)


@pytest.mark.parametrize("low, high", [(1, 2049), (300, 900), (600, 1100), (2048, 2049), (1, 40)])
def test_plan_places_every_piece_in_few_sequences(low, high):
    counts = np.bincount(np.random.default_rng(3).integers(low, high, 3000), minlength=2049)
    plan = grouped_packing.plan_sequences(counts)
    filled = np.zeros(plan.sequences, np.int64)
    slots = sorted(plan.slots)
    for slot, after in zip(slots, [*slots[1:], None], strict=True):
        length, first_piece, each, sequence, offset = slot
        last = after[1] if after and after[0] == length else counts[length]
        for k in range(last - first_piece):
            assert offset + k % each * length + length <= 2048
            filled[sequence + k // each] += length
    assert filled.max() <= 2048 and filled.sum() == (counts * np.arange(2049)).sum()
    assert plan.sequences <= first_fit(np.repeat(np.arange(2049), counts).tolist())


def test_packed_documents_hold_the_library_ids(spark, tokenizer_file):
    rng = random.Random(21)
    texts = [None, "", "a", "é" * 3000, "x<|endoftext|> y", *[prose(rng, rng.choice([5, 300, 900, 4000])) for _ in range(40)]]
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in enumerate(texts)] + [(2, "a", 1, "s")], "doc_id long, text string, length int, sequence_id string")
    packed = grouped_packing.pack(grouped_packing.token_pieces(docs.repartition(3), tokenizer_file, ids=True)).cache()
    rows = packed.collect()
    library = Tokenizer.from_file(tokenizer_file)
    own, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"], r["sequence_id"])):
        assert r["start"] == 2048 * r["piece"] and r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        own[r["doc_id"]] += r["ids"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    expected = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    expected[2] *= 2
    assert own == expected
    for parts in places.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 2048
    assert len(places) <= first_fit([r["length"] for r in rows])
    whole = {r["sequence_id"]: len(r["ids"]) for r in grouped_packing.sequences(packed).collect()}
    assert whole == {k: sum(n for _, n in parts) for k, parts in places.items()}
    assert grouped_packing.pack(grouped_packing.token_pieces(docs.limit(0), tokenizer_file)).count() == 0


def test_packing_refuses_lengths_beyond_the_capacity(spark):
    with pytest.raises(Exception, match="not between 1 and 10"):
        grouped_packing.pack(spark.createDataFrame([(11,)], "length long"), capacity=10).collect()


def brute_ranking(docs, items, top):
    """The scoring rule word by word, over all documents."""
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(cut(text))) for i, text in docs]
    n_texts, n_all = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    frequency = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_texts // n_all
            weight = lambda term: math.floor(1000 * math.log((2 * n_texts + 2) / (2 * frequency[term] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(cut(text)) if c[t]), i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top]) if score < 0]
    return out


def test_ranked_documents_match_brute_force(spark, monkeypatch):
    rng = random.Random(22)
    texts = [None, "", "...", "É é ß日本 A1", "a " * 5000, *[prose(rng, rng.randint(1, 60)) for _ in range(400)]]
    texts += texts[10:40] * 2
    docs = list(enumerate(texts))
    items = [(1, prose(rng, 20)), (2, texts[12]), (3, "é A1 a-a"), (4, None), (5, "?!"), (6, "zzzz"), (7, texts[4])]
    # Small blocks and leaves, so that trees have several levels and tasks several trees.
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 900)
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 300)
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, id string, score int").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical_search.ranked_documents(table, asked, top=7)
    assert sorted(map(tuple, found.collect())) == brute_ranking(docs, items, 7)
    assert lexical_search.ranked_documents(table.limit(0), asked).count() == lexical_search.ranked_documents(table, asked.limit(0)).count() == 0


def test_ball_bounds_hold_for_every_document():
    rng = np.random.default_rng(4)
    size = rng.integers(0, 9, 500)
    block = lexical_search.Block(np.arange(500), np.append(0, np.cumsum(size)), np.concatenate([rng.choice(50, n, replace=False) for n in size]), rng.integers(1, 10**9, size.sum()))
    waiting, seen = [lexical_search.ball_tree(block, 50, leaf=8)], []
    query = (rng.random(50) < 0.3).astype(np.int64)

    def documents(ball):
        return np.concatenate([documents(half) for half in ball.halves]) if ball.leaf is None else ball.leaf.ids

    while waiting:
        ball = waiting.pop()
        assert block.take(documents(ball)).products(query).max() <= ball.bound(query, math.sqrt(query.sum()))
        if ball.leaf is None:
            waiting += ball.halves
        else:
            seen += ball.leaf.ids.tolist()
    assert sorted(seen) == list(range(500))


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    rng = random.Random(23)
    vectors = [[rng.gauss(0.3, 0.4) for _ in range(6)] for _ in range(200)]
    rows = [(i, i % 3, v) for i, v in enumerate(vectors + vectors[:30])] + [(500, 1, vectors[0][:4]), (510, 9, vectors[0])]
    odd = [(520, None, vectors[1]), (530, 1, None), (540, 1, [0.1, None]), (550, 1, [math.nan] * 6), (560, 1, [math.inf] * 6), (None, 1, vectors[1])]
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 8)
    table = spark.createDataFrame([(*r, "x", 1) for r in [*rows, *odd, rows[5]]], "key long, label int, v array<float>, id string, anchor int").repartition(4)
    found = hard_negatives.hard_negatives(table, F.col("id") % 10 == 0, "key", "label", "v")
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows}
    expected = []
    for anchor, (label, own) in whole.items():
        scores = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i) for i, (_, v) in whole.items() if i != anchor)
        for reach, positive in [s for s in scores if whole[s[1]][0] == label][:5] if anchor % 10 == 0 else []:
            inside = [s for s in scores if whole[s[1]][0] != label and 30 * -reach <= 100 * -s[0] <= 90 * -reach][:10]
            expected += [(anchor, positive, k + 1, i, -reach, -score) for k, (score, i) in enumerate(inside)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True), "key", "label", "v").count() == 0


def test_inner_products_stay_exact_beyond_double_precision():
    left, right = np.array([[2**40 + 1, 3]]), np.array([[2**20 + 1, 5]])
    assert hard_negatives.inner_products(left, right).tolist() == [[(2**40 + 1) * (2**20 + 1) + 15]]
    with pytest.raises(OverflowError):
        hard_negatives.inner_products(left << 20, right << 20)
