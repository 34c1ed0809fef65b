"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

A document is a bag: each shingle weighs as often as it occurs.  BagMinHash gives
every shingle a random process of points in time.  A point is visible from some
weight level on, and it belongs to one of the signature's components; a component
keeps the earliest point that any shingle of the document shows.  Two documents
then agree in a component with a chance equal to their weighted Jaccard
similarity.  Weight levels come in doubling intervals, each with one process whose
rate follows the interval's width, so the work hardly depends on the weights, and
points later than the expected end of the signature are never drawn.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.components import connected_components
from scrubjay.llm.text_arrays import Words, mix, split_words, text_slices
from scrubjay.llm.work_tables import stored

SHINGLE = 5
SIMILARITY = 0.8
#: A pair at the threshold shares no band with a chance of (1 - 0.8**5)**25, or 0.00005.
BANDS, ROWS = 25, 5
#: Texts on each side of a block of signature comparisons.
TILE = 500

_HASH_BITS = np.uint64(44)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text: text, 44-bit fingerprint, number of occurrences."""
    keys, whole = words.windows(SHINGLE)
    keys = (words.text[whole].astype(np.uint64) << _HASH_BITS) | (keys[whole] >> (np.uint64(64) - _HASH_BITS))
    keys.sort()
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    keys, weight = keys[new], np.diff(np.append(new, len(keys)))
    return (keys >> _HASH_BITS).astype(np.int64), keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), weight


def _intervals(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
    """One row for each shingle and weight interval (0,1], (1,2], (2,4], (4,8], ... that its weight reaches."""
    rows = [(text, shingle, weight, np.zeros(len(text), np.int64), np.ones(len(text), np.int64))]
    low = 1
    while (more := weight > low).any():
        text, shingle, weight = text[more], shingle[more], weight[more]
        rows.append((text, shingle, weight, np.full(len(text), low), np.full(len(text), low)))
        low *= 2
    return tuple(np.concatenate(column) for column in zip(*rows, strict=True))


def bag_signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Arrival times, ``size`` for each text; infinite for a text with no shingle."""
    signature = np.full(n_texts * size, np.inf)
    total = np.bincount(text, weights=weight, minlength=n_texts)
    open_texts = total > 0
    limit = (np.log(size) + 4) / np.maximum(total, 1)
    text, shingle, weight, low, width = _intervals(text, shingle, weight)
    while open_texts.any():
        chosen = open_texts[text]
        at, w, lo, wide = text[chosen], weight[chosen], low[chosen], width[chosen]
        state = mix(shingle[chosen] + lo.astype(np.uint64) * _STEP)
        time = np.zeros(len(at))
        while len(at):
            state = state + _STEP
            draw = mix(state)
            time = time - np.log1p((draw >> np.uint64(11)) * -(2.0**-53)) / (size * wide)
            early = time <= limit[at]
            at, w, lo, wide, state, time, draw = (x[early] for x in (at, w, lo, wide, state, time, draw))
            second = mix(draw ^ _STEP)
            level = lo + (((second >> np.uint64(32)) * wide.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            component = ((second & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
            seen = level < w
            np.minimum.at(signature, at[seen] * size + component[seen].astype(np.int64), time[seen])
        # A component without an early point is rare; those texts are drawn again with a later end.
        open_texts &= np.isinf(signature.reshape(n_texts, size)).any(axis=1)
        limit *= 2
    return signature.reshape(n_texts, size)


def signatures(texts: pa.Array, bands: int = BANDS, rows: int = ROWS) -> pa.Array:
    """For each text its band ``keys`` and 16 bits of each component (``marks``); NULLs for a text shorter than a shingle."""
    keys, marks = [], []
    for part in text_slices(texts):
        bags = _bags(split_words(part))
        n = len(part)
        times = bag_signatures(*bags, n, bands * rows).view(np.uint64)
        key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands)).copy()
        for r in range(rows):
            key = mix(key * _STEP + times[:, r::rows])
        short = np.bincount(bags[0], minlength=n) == 0
        keys.append(pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * bands, pa.int32()), pa.array(key.view(np.int64).ravel()), mask=pa.array(short)))
        width = 2 * bands * rows
        bits = (mix(times) >> np.uint64(48)).astype(np.uint16).tobytes()
        marks.append(pa.array([None if short[i] else bits[i * width : (i + 1) * width] for i in range(n)], pa.binary()))
    kinds = (pa.list_(pa.int64()), pa.binary())
    columns = [pa.chunked_array(c, kind).combine_chunks() for c, kind in zip((keys, marks), kinds, strict=True)]
    return pa.StructArray.from_arrays(columns, names=["keys", "marks"])


def _overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two bags whose occurrences are told apart."""
    both = np.sort(np.concatenate([a, b]))
    common = np.count_nonzero(both[1:] == both[:-1])
    return common / max(len(both) - common, 1)


def multiset_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the shingles of each pair of texts; 0 where neither has any."""
    sides = [_bags_of_each(side) for side in (left, right)]
    return pa.array([_overlap(a, b) for a, b in zip(*sides, strict=True)], pa.float64())


def _bags_of_each(texts: pa.Array) -> list[np.ndarray]:
    """For each text one number for every occurrence of a shingle, the k-th occurrence alike in all texts."""
    out = []
    for part in text_slices(texts):
        text, shingle, weight = _bags(split_words(part))
        first = np.cumsum(weight) - weight
        occurrence = np.arange(weight.sum()) - np.repeat(first, weight)
        marks = mix(np.repeat(shingle, weight) + occurrence.astype(np.uint64) * _STEP)
        ends = np.cumsum(np.bincount(text, weights=weight, minlength=len(part)).astype(np.int64))
        out += np.split(marks, ends[:-1])
    return out


def _signature_column(text: Column) -> Column:
    def signed(texts: pa.Array) -> pa.Array:
        return signatures(texts)

    return F.arrow_udf(signed, "struct<keys:array<bigint>,marks:binary>").asNondeterministic()(text)


def _similarity_column(left: Column, right: Column) -> Column:
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        return multiset_similarity(a, b)

    return F.arrow_udf(similarity, "double").asNondeterministic()(left, right)


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Band buckets of two or more texts: ``key``, ``id`` and how many bucket mates the text has in all (``mates``)."""
    members = stored(texts.select("id", F.explode("keys").alias("key")), "band-members")
    crowded = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = stored(members.join(crowded, "key"), "band-buckets")
    return shared.join(shared.groupBy("id").agg(F.sum("n").alias("mates")), "id").select("key", "id", "mates")


def _with_leaders(buckets: DataFrame) -> DataFrame:
    """Each bucket member beside the member with the most bucket mates: edited copies lie closer to their origin than to each other."""
    central = F.struct(F.col("mates"), F.struct("id").alias("id"))
    leaders = buckets.groupBy("key").agg(F.max(central)["id"]["id"].alias("leader"))
    return buckets.join(leaders, "key").filter("id != leader").select("id", "leader").distinct()


def _compared(pairs: DataFrame, needed: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``id, leader`` with whether their texts reach the similarity."""
    left = pairs.join(needed.withColumnRenamed("text", "left"), "id")
    both = left.join(needed.select(F.col("id").alias("leader"), F.col("text").alias("right")), "leader")
    return both.select("id", "leader", (_similarity_column(F.col("left"), F.col("right")) >= similarity).alias("alike"))


def _linked_in_tile(tile: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links that join the unlike members of a tile to any of its texts, or to each other, by exact similarity.

    Only signatures within four standard deviations of the similarity are looked into,
    the closest first, and texts already joined are not compared again.
    """
    unlike = np.flatnonzero(tile["unlike"])
    marks = np.frombuffer(b"".join(tile["marks"]), np.uint16).reshape(len(tile), -1)
    least = similarity - 4 * (similarity * (1 - similarity) / marks.shape[1]) ** 0.5
    agree = [(marks == marks[i]).mean(axis=1) for i in unlike]
    pairs = sorted((-share[j], i, j) for i, share in zip(unlike, agree, strict=True) for j in np.flatnonzero(share >= least) if i != j)
    if not pairs:
        return pd.DataFrame({"id": [], "leader": []})
    ids, bags = tile["id"].to_numpy(), _bags_of_each(pa.array(tile["text"], pa.string()))
    group = {x: x for x in ids}

    def root(x):
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    found = []
    for _, i, j in pairs:
        a, b = root(ids[i]), root(ids[j])
        if a != b and _overlap(bags[i], bags[j]) >= similarity:
            group[a] = b
            found.append((ids[i], ids[j]))
    return pd.DataFrame(found, columns=["id", "leader"])


def _missed_by_leaders(compared: DataFrame, texts: DataFrame, needed: DataFrame, similarity: float) -> DataFrame:
    """Links of members that are unlike the leader of the buckets they share with others.

    They are held against all texts that met this leader, in tiles of bounded size
    however large the group is.
    """
    met = compared.select("leader", "id", (~F.col("alike")).alias("unlike"))
    sizes = met.groupBy("leader").agg(
        F.ceil(F.count_if("unlike") / TILE).alias("rows"), F.ceil(F.count(F.lit(1)) / TILE).alias("columns"), F.count(F.lit(1)).alias("n")
    ).filter("rows > 0 and n > 1").drop("n")
    met = met.join(sizes, "leader").join(texts.select("id", "marks"), "id").join(needed, "id")
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = ["leader", "id", "marks", "text"]
    unlike = met.filter("unlike").select(*own, "unlike", place("rows").alias("row"), every("columns").alias("column"))
    others = met.select(*own, F.lit(False).alias("unlike"), every("rows").alias("row"), place("columns").alias("column"))
    # A text on both sides of a tile stands in it once.
    tiles = unlike.unionByName(others).groupBy("leader", "row", "column", "id").agg(
        F.any_value("marks").alias("marks"), F.any_value("text").alias("text"), F.bool_or("unlike").alias("unlike")
    )
    kind = dict(texts.dtypes)["id"]

    def linked(tile: pd.DataFrame) -> pd.DataFrame:
        return _linked_in_tile(tile, similarity)

    return tiles.groupBy("leader", "row", "column").applyInPandas(linked, f"id {kind}, leader {kind}")


def _links(texts: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Verified links ``id, leader`` between different texts.

    Every bucket member is compared with the bucket's leader, so the comparisons
    follow the number of members, not of pairs, also in a bucket that holds a third
    of the corpus.  Members unlike their leader are then held against its other members.
    """
    pairs = stored(_with_leaders(_shared_buckets(texts)), "leader-pairs")
    # Stored, so that the planner knows how few they are and need not shuffle all documents to find their texts.
    ids = stored(pairs.select(F.explode(F.array("id", "leader")).alias("id")).distinct(), "candidate-ids")
    needed = stored(docs.join(ids, "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")
    compared = stored(_compared(pairs, needed, similarity), "compared")
    missed = _missed_by_leaders(compared, texts, needed, similarity)
    return stored(compared.filter("alike").select("id", "leader").unionByName(missed), "links")


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Every row's ``id_col`` with ``class_id``, the smallest id among its near duplicates, and the class's size.

    Texts are near duplicates when the weighted Jaccard similarity of their
    five-word shingles is at least ``similarity``, directly or through others.
    Equal texts always share a class, also those too short for a shingle, and only
    one of them is compared with other texts.  A NULL text is in a class of its own.
    Rows that repeat an id share its class.  Other columns play no part.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = docs.select("id", F.md5("text").alias("digest"), _signature_column(F.col("text")).alias("signature"))
    marked = stored(signed.select("id", "digest", "signature.*"), "signatures")
    texts = stored(
        marked.filter("digest is not null").groupBy("digest").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value(F.struct("keys", "marks")).alias("signature")
        ).select("digest", "id", "copies", "signature.*"),
        "texts",
    )
    links = _links(texts.filter("marks is not null").select("id", "keys", "marks"), docs, similarity)
    grouped = connected_components(links).withColumnsRenamed({"node": "id", "component": "class_id"})
    named = stored(
        texts.join(grouped, "id", "left").filter("copies > 1 or class_id is not null")
        .select("digest", "copies", F.coalesce("class_id", "id").alias("class_id")),
        "duplicate-texts",
    )
    totals = named.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    classes = named.join(totals, "class_id").select("digest", "class_id", "class_size")
    return marked.select("id", "digest").join(classes, "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``docs`` without the rows whose near duplicate has a smaller id; rows with a NULL id stay, and so do the columns."""
    classes = near_duplicate_classes(docs, id_col, text_col, similarity)
    extra = stored(classes.filter(F.col(id_col) != F.col("class_id")).select(id_col).distinct(), "extra")
    return docs.join(extra, id_col, "left_anti").select(docs.columns)
