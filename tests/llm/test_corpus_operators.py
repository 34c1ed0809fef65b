"""Corpus operators against brute-force versions, exact round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scrubjay.llm import (
    components, domain_mixing, hamming_search, huffman, length_buckets, licence_texts, license_scan, near_duplicates,
    preference_scores, quality_ledger, queries, repeated_passages, text_arrays, token_counts, token_files,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, key string, id string"


def words(rng: random.Random, n: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    """Documents with columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "k", "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    return [None, "", " \n ", "a", "é" * 50_000, words(rng, 30), words(rng, 30), "the " * 400]


def twins() -> list[str]:
    """Two different words that a polynomial hash modulo a power of two can't tell apart."""
    first = "a"
    for _ in range(10):
        first += first.translate({97: "b", 98: "a"})
    return [first, first.translate({97: "b", 98: "a"})]


def twin_texts() -> list[str]:
    return ["\n".join(twins()), "\n".join([*twins(), twins()[0]])]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def brute_measures(text):
    found = WORD.findall(text or "")
    windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
    covered = {k for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_ledger_measures_match_brute_force(odd_texts):
    rng = random.Random(1)
    texts = odd_texts + twin_texts() + ["".join(rng.choices("ab \n*é|", k=rng.randrange(120))) for _ in range(300)]
    measured = quality_ledger.measure(pa.array(texts)).to_pylist()
    assert [tuple(m[name] for name in quality_ledger.MEASURES[:5]) for m in measured] == [brute_measures(t) for t in texts]


def test_policy_keeps_prose_and_ablation_counts_single_reasons(spark):
    rng = random.Random(2)
    good = [words(rng, 60) for _ in range(5)]
    docs = documents(spark, [*good, "few words", " ".join(w + "***" for w in words(rng, 60).split()), None])
    policy = quality_ledger.POLICIES["prose", 2]
    kept = quality_ledger.keep_documents(docs, policy)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 3, 4}
    ablation = {r["rule"]: r["only_this_rule"] for r in quality_ledger.ablation(quality_ledger.build_ledger(docs), policy).collect()}
    assert ablation["few_words"] >= 1 and ablation["symbols"] == 1


def test_bag_signatures_estimate_weighted_jaccard():
    rng, size = random.Random(3), 500
    left = [words(rng, 3, "ab") + " " + words(rng, 60, "abc") for _ in range(60)]
    right = [" ".join(x if rng.random() > 0.03 else "edit" for x in t.split()) + " " + t[:40] for t in left]
    truth = near_duplicates.multiset_similarity(pa.array(left), pa.array(right)).to_numpy()

    def signed(texts):
        parts = list(near_duplicates.text_slices(pa.array(texts)))
        return np.concatenate([near_duplicates.bag_signatures(*near_duplicates._bags(near_duplicates.split_words(p)), len(p), size) for p in parts])

    error = (signed(left) == signed(right)).mean(axis=1) - truth
    assert abs(error.mean()) < 0.01 and np.abs(error).max() < 0.12


def test_near_duplicate_classes(spark, odd_texts):
    rng = random.Random(4)
    base = words(rng, 200).split()
    edited = " ".join(["changed", *base[1:]])
    texts = [*odd_texts, " ".join(base), edited, " ".join(base), words(rng, 200), ""]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert found == {**{i: i for i in range(len(texts))}, 9: 8, 10: 8, 12: 1}
    kept = near_duplicates.drop_near_duplicates(documents(spark, texts))
    assert kept.columns == documents(spark, ["a"]).columns and kept.count() == len(texts) - 3


def test_repeated_passages_are_found_and_cut(spark, odd_texts):
    rng = random.Random(6)
    passage, short = words(rng, 55), words(rng, 30)
    first, second = words(rng, 90), words(rng, 80)
    texts = [*odd_texts, f"{first} {passage} {first[:50]}", f"{second} {passage}", f"{words(rng, 70)} {short}", f"{short} {words(rng, 70)}"]
    docs = documents(spark, texts)
    places = {r["doc_id"]: r for r in repeated_passages.repeated_passages(docs).collect()}
    assert set(places) == {8, 9} and not places[8]["removed"] and places[9]["removed"]
    assert (places[9]["word"], places[9]["n_words"]) == (80, 55)
    left = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert left[9].split() == second.split()
    assert {i: t for i, t in left.items() if i != 9} == {i: t for i, t in enumerate(texts) if i != 9}


def test_edited_passages_are_found_like_by_brute_force(spark):
    rng = random.Random(14)
    texts, accepted = [], set()
    for n, edits in [(55, 1)] * 150 + [(60, 3)] * 150:
        passage = words(rng, n).split()
        edited = list(passage)
        for at in rng.sample(range(n), edits):
            edited[at] = "edit"
        sides = [words(rng, 40).split() + p + words(rng, 40).split() for p in (passage, edited)]
        own, other = (np.array([zlib.crc32(w.encode()) for w in side], np.uint64) for side in sides)
        if repeated_passages.common_passages(own, other, np.array([0])):
            accepted.add(len(texts) + 1)
        texts += [" ".join(side) for side in sides]
    found = {r["doc_id"] for r in repeated_passages.repeated_passages(documents(spark, texts)).filter("removed").collect()}
    assert found <= accepted and len(found) >= 0.99 * len(accepted)


def test_longer_passages_around_a_common_line_are_found(spark):
    rng = random.Random(15)
    line = words(rng, 46)
    texts = [f"{words(rng, 60)} {line}"]
    for i in range(40):
        longer = f"{words(rng, 5)} {line}".split()
        copy = longer if i % 2 else [*longer[:14], "edit", *longer[15:]]
        texts += [" ".join([words(rng, 60), *side]) for side in (longer, copy)]
    removed = repeated_passages.repeated_passages(documents(spark, texts)).filter("removed").collect()
    assert {r["doc_id"] for r in removed} == set(range(2, 81, 2))
    assert all((r["word"], r["n_words"]) == (60, 51) for r in removed)


def test_components_of_a_path_a_star_and_odd_links(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (5, 4)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}


def test_mixing_meets_targets(spark):
    rng = random.Random(8)
    vocabularies = [words(rng, 30, letters).split() for letters in ("abcd", "wxyz")]
    texts = [" ".join(rng.choices(vocabularies[i >= 60], k=40)) for i in range(80)] + [None, ""]
    docs = documents(spark, texts)
    labelled = docs.select("doc_id", F.when(F.col("doc_id") < 60, "first").otherwise("second").alias("domain")).filter("doc_id < 80 and doc_id % 2 = 0")
    rates = {r["doc_id"]: r for r in domain_mixing.mixing_rates(docs, labelled, {"first": 0.5, "second": 0.5}).collect()}
    total = lambda ids: sum(rates[i]["rate"] * rates[i]["n_words"] for i in ids)
    assert total(range(60)) == pytest.approx(total(range(60, 80)), rel=0.03)
    assert total(range(80)) == pytest.approx(80 * 40, rel=0.02) and rates[80]["rate"] == rates[81]["rate"] == 1
    mixed = domain_mixing.mix_documents(docs, labelled, {"first": 0.5, "second": 0.5}, least=1.0)
    assert {r["doc_id"] for r in mixed.collect()} == set(range(82)) and mixed.columns == docs.columns


def test_mixing_targets_count_tokens(spark, tokenizer_dir):
    rng = random.Random(16)
    short, long = "the of and to in is".split(), words(rng, 30, "wxyz").split()
    docs = documents(spark, [" ".join(rng.choices(long if i % 2 else short, k=40)) for i in range(80)])
    labelled = docs.select("doc_id", (F.col("doc_id") % 2).cast("string").alias("domain"))
    rates = domain_mixing.mixing_rates(docs, labelled, {"0": 0.5, "1": 0.5}, n_tokens=queries.token_length()).collect()
    totals = [sum(r["rate"] * r["n_tokens"] for r in rates if r["doc_id"] % 2 == k) for k in (0, 1)]
    assert totals[0] == pytest.approx(totals[1], rel=0.03)
    assert sum(r["n_tokens"] for r in rates) > 1.5 * sum(r["n_words"] for r in rates)


def test_boundaries_pad_least(spark):
    rng = np.random.default_rng(9)
    lengths, counts = np.arange(1, 9), rng.integers(1, 50, 8)

    def padded(bounds):
        return sum(c * min(b for b in bounds if b >= x) for x, c in zip(lengths, counts, strict=True))

    from itertools import combinations
    best = min(padded((*inner, 8)) for inner in combinations(range(1, 8), 2))
    assert padded(length_buckets.best_boundaries(lengths, counts, 3)) == best
    sized = spark.createDataFrame([(i, n) for i, n in enumerate([5, 900, 0, None, 2500, 7, 7])], "doc_id long, length long")
    rows = length_buckets.pack(sized, max_length=1000, buckets=3, batch_tokens=2000).collect()
    assert sum(r["piece_length"] for r in rows) == 5 + 900 + 2500 + 7 + 7
    batches = Counter((r["padded_length"], r["batch"]) for r in rows)
    assert all(n * padded_length <= 2000 for (padded_length, _), n in batches.items())
    assert len({(r["padded_length"], r["batch"], r["slot"]) for r in rows}) == len(rows)


def test_batches_hold_tokens_not_words(spark, odd_texts, tokenizer_dir):
    library = token_files.Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    texts = [*odd_texts, "a  \n b<|endoftext|>", "x\u00a0 y", "unbroken" * 2000]
    sizes = Counter()
    for r in queries.packed(documents(spark, texts)).collect():
        sizes[r["doc_id"]] += r["piece_length"]
    assert sizes == Counter({i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)})


def test_token_counts_match_the_library(odd_texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = token_counts.Tokenizer.from_file(path)
    rng = random.Random(10)
    texts = [*odd_texts, *twin_texts(), "a<|endoftext|> b", "I'm İ ΣΑΣ 12"] + ["".join(rng.choices("ab'sé1 \n.ΣİǺ<|>日", k=40)) for _ in range(200)]
    with open(path, encoding="utf-8") as file:
        counted = token_counts.count_texts(pa.array(texts), file.read()).to_pylist()
    assert [c["n_tokens"] for c in counted] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_token_files_round_trip(spark, tmp_path, odd_texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = token_files.Tokenizer.from_file(path)
    rng = random.Random(11)
    texts = [*odd_texts, "a  \n b<|endoftext|>", "x  y"] + ["".join(rng.choices("ab c,\n  \t", k=60)) for _ in range(200)]
    token_files.write_token_files(documents(spark, texts).repartition(3), str(tmp_path / "ids"), path)
    start = 0
    for row, text in zip(token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect(), texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert row["ids"] == ids and (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_candidate_texts_are_found_by_stored_ids(spark, monkeypatch, capsys):
    write, plans = near_duplicates.stored, {}

    def noted(df, label):
        capsys.readouterr()
        df.explain(True)
        plans[label] = capsys.readouterr().out
        return write(df, label)

    monkeypatch.setattr(near_duplicates, "stored", noted)
    text = words(random.Random(13), 200)
    classes = near_duplicates.near_duplicate_classes(documents(spark, [text, text + " more", words(random.Random(14), 200)]))
    assert {r["doc_id"]: r["class_id"] for r in classes.collect()} == {0: 0, 1: 0, 2: 2}
    # Ids that are still to be computed have no known size, and all documents would be shuffled for them.
    assert "LeftSemi" in plans["candidate-texts"] and "explode" not in plans["candidate-texts"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_mark_follows(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    with open(path, encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    library = token_files.Tokenizer.from_file(path)
    rng = random.Random(12)
    # Made-up texts, some with the noncharacter that the encoder puts between pieces.
    texts = ["", " word, word. word! word#** word", "", "word", ".", "a\ufdd0b c\ufdd0", "x<|endoftext|>, y"]
    texts += ["".join(rng.choices("ab's.,?é1 \n.ΣİǺ<|>)日\u0301\ufdd0", k=40)) for _ in range(200)]
    (part,) = text_arrays.text_slices(pa.array(texts))
    ids, n = encoder.ids(part)
    expected = [[*library.encode(t, add_special_tokens=False).ids, 0] for t in texts]
    assert [own.tolist() for own in np.split(ids, np.cumsum(n)[:-1])] == expected
    assert encoder.lengths(part).tolist() == [len(own) - 1 for own in expected]
    assert not {b" word,", b"word,", b" word.", b"word!"} & set(encoder._known)


def test_huffman_lengths_keep_the_limit_and_fill_the_code():
    counts = np.array([2**i for i in range(40)] + [0])
    lengths = huffman.code_lengths(counts)
    assert lengths.max() == huffman.MAX_BITS and lengths[-1] == 0
    assert sum(2.0 ** -lengths[lengths > 0]) == 1


@pytest.mark.parametrize("width", [5, 64, 100])
def test_nearest_vectors_match_brute_force(spark, width):
    rng = random.Random(width)
    vectors = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(150)]
    vectors += vectors[:5] * 8 + [vectors[7][: width // 2], None, [None] * width, []]
    rows = spark.createDataFrame([*enumerate(vectors), (3, vectors[3])], "id long, v array<double>")
    codes = rows.select("id", hamming_search.sign_code(F.col("v")).alias("code"))
    found = {}
    for r in hamming_search.nearest_codes(codes, F.col("id") % 50 == 0, k=4).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["distance"], r["neighbour_id"])
    positive = {i: {j for j, x in enumerate(v) if x is not None and x > 0} for i, v in enumerate(vectors) if v is not None}
    for q in (0, 50, 100, 150):
        truth = sorted((len(positive[q] ^ own), i) for i, own in positive.items() if i != q)[:4]
        assert [found[q][k] for k in (1, 2, 3, 4)] == truth
    assert hamming_search.nearest_codes(codes.limit(0), F.lit(True)).count() == 0


def test_preference_scores_on_held_out_labels(spark):
    rng = random.Random(13)
    texts = [words(rng, 60) if i % 4 else " ".join(w + "$$$" for w in words(rng, 60).split()) for i in range(200)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("good"))
    rows = preference_scores.preference_scores(docs, labels, F.col("doc_id") % 3 != 1).collect()
    assert len(rows) == 202 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == int(r["doc_id"] % 4 != 0) for r in rows if r["doc_id"] % 3 == 1 and r["doc_id"] < 200)


def test_licences_are_stated_or_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "plain"), ("a/y.txt", "Licensed under the Apache License, Version 2.0.\ncode"),
        ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("z/x.txt", None), (None, "x"), ("a/y.txt", "twice"),
    ]
    found = {r["path"]: (r["licence"], r["licence_path"]) for r in license_scan.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/COPYING": ("GPL-3.0", "a/b/COPYING"), "a/b/c/x.txt": ("GPL-3.0", "a/b/COPYING"),
        "a/y.txt": ("Apache-2.0", "a/y.txt"), "z/x.txt": (None, None),
    }


def test_usual_licence_files_and_headers_are_told_apart(spark):
    """The files are made up; the licence words in them are the usual ones."""
    mit, bsd, isc = (licence_texts.TEMPLATES[name][-1] for name in ("MIT", "BSD-3-Clause", "ISC"))
    apache, mpl = licence_texts.TEMPLATES["Apache-2.0"][-1], licence_texts.TEMPLATES["MPL-2.0"][2]
    without_names = "\n\n".join(p for p in bsd.split("\n\n") if not p.startswith("Neither"))
    commented = lambda text: "\n".join(f"# {line}" for line in text.split("\n"))
    files = {
        "mit": ("MIT", f"MIT License\n\nCopyright (c) 2020 Jo Example\n\n{mit}\n"), "mit header": ("MIT", f"{commented(mit)}\n\nimport os\n" + "x = 1\n" * 99),
        "bsd": ("BSD-3-Clause", f"Copyright 2021, Example Ltd.\nAll rights reserved.\n\n{bsd}"), "bsd 2": ("BSD-2-Clause", f"Copyright 2021, Example Ltd.\n\n{without_names}"),
        "isc": ("ISC", f"Copyright 2022 Jo Example\n\n{isc}"), "apache header": ("Apache-2.0", f"A tool.\n\n{commented(apache)}\npackage x"),
        "gpl 2": ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nEveryone is permitted to copy"), "gpl 3": ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"),
        "lgpl": ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nversion 3 of the GNU General Public License"),
        "spdx": ("MIT", "// SPDX-License-Identifier: MIT\nint x;"), "bsd title": ("BSD-3-Clause", "BSD 3-Clause License"), "mpl": ("MPL-2.0", mpl), "no version": ("GPL", "GNU General Public License"),
        "mpl 1.1": ("MPL-1.1", "MOZILLA PUBLIC LICENSE\nVersion 1.1\n---"), "unknown version": (None, "Apache License, Version 9"),
        "prose": (None, "You need permission and a driving licence.\nAll copyright is reserved."), "null": (None, None), "empty": (None, ""), "long line": (None, "licence " + "word " * 200_000),
    }
    table = spark.createDataFrame([(name, text) for name, (_, text) in files.items()], "path string, text string")
    found = {r["path"]: r["licence"] for r in license_scan.file_licences(table).collect()}
    assert found == {name: licence for name, (licence, _) in files.items()}
    assert license_scan.file_licences(table.limit(0)).isEmpty()


def test_empty_tables(spark, tokenizer_dir):
    docs = documents(spark, ["a"]).filter("doc_id < 0")
    labels = docs.select("doc_id", F.lit(1).alias("good"))
    none = docs.select("doc_id", F.lit("d").alias("domain"))
    assert near_duplicates.near_duplicate_classes(docs).count() == 0
    assert repeated_passages.repeated_passages(docs).count() == repeated_passages.remove_repeated_passages(docs).count() == 0
    assert domain_mixing.mixing_rates(docs, none, {"d": 1.0}).count() == 0
    assert preference_scores.preference_scores(docs, labels, F.lit(True)).count() == 0
    assert length_buckets.pack(docs.select("doc_id", F.lit(3).alias("length"))).count() == 0
    assert quality_ledger.build_ledger(docs).count() == 0
