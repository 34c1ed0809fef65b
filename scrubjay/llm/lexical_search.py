"""Exact ranked search by words, over ball trees of sparse document vectors.

A document is a vector of whole numbers, one for each term: the term's weight times a
saturated share of its occurrences.  A query's score is the sum over its terms, which is
an inner product, so every document of a ball scores at most what the ball's centre
scores plus the ball's radius times the query's length.  Each task builds trees over
blocks of its documents and walks them from the most promising ball on, until no ball
left can reach the scores already found.  Bounds are rounded up; scores are whole numbers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.llm.work_tables import in_small_batches, stored

TOP = 50
#: Terms of a block of documents that share a tree, and documents of a leaf.
BLOCK_TERMS, LEAF = 2_000_000, 64
#: Bytes of query text whose terms are looked for in one pass over the documents.
PASS_BYTES = 8_000_000
#: One document in so many is searched first, to know what scores are worth looking for.
PREVIEW = 50
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: ASCII letters and digits and all bytes of other characters.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and all other non-ASCII characters, A to Z lower-cased."""
    return _TERM.findall((text or "").encode().translate(_LOWER))


def term_weight(n_texts: int, frequency: int) -> int:
    return math.floor(1000 * math.log((2 * n_texts + 2) / (2 * frequency + 1)))


@dataclass
class Block:
    """Sparse vectors of documents: entries ``first[i]`` to ``first[i + 1]`` belong to document i."""

    ids: np.ndarray
    first: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> Block:
        size = np.diff(self.first)[rows]
        first = np.append(0, np.cumsum(size))
        at = np.repeat(self.first[rows] - first[:-1], size) + np.arange(first[-1])
        return Block(self.ids[rows], first, self.term[at], self.value[at])

    def products(self, vector: np.ndarray) -> np.ndarray:
        """Each document's inner product with a vector over all terms."""
        running = np.append(0, np.cumsum(self.value * vector[self.term]))
        return running[self.first[1:]] - running[self.first[:-1]]


@dataclass
class Ball:
    """A subtree: the centre's entries, a radius that is surely large enough, and two halves or the documents."""

    term: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[Ball, Ball] | None
    leaf: Block | None

    def bound(self, query: np.ndarray, length: float) -> float:
        """More than any document of the ball can score."""
        return (float(query[self.term] @ self.centre) + length * self.radius) * (1 + 1e-9) + 1


def ball_tree(block: Block, n_terms: int, leaf: int = LEAF) -> Ball:
    """Split the documents at the median between two that lie far apart, until ``leaf`` are left."""
    n = len(block.ids)
    total = np.bincount(block.term, weights=block.value, minlength=n_terms)
    centre = total / n
    norms = np.bincount(np.repeat(np.arange(n), np.diff(block.first)), weights=block.value.astype(float) ** 2, minlength=n)
    away = norms - 2 * block.products(centre) + centre @ centre
    # What rounding may have lost is far below this share of the squared lengths.
    radius = math.sqrt(max(away.max(), 0) + 1e-9 * (norms.max() + centre @ centre))
    some = np.flatnonzero(centre)
    if n <= leaf:
        return Ball(some, centre[some], radius, None, block)

    def dense(row: int) -> np.ndarray:
        own = slice(block.first[row], block.first[row + 1])
        return np.bincount(block.term[own], weights=block.value[own], minlength=n_terms)

    one = int(away.argmax())
    start = dense(one)
    other = int((norms - 2 * block.products(start)).argmax())
    order = np.argsort(block.products(dense(other) - start), kind="stable")
    halves = tuple(ball_tree(block.take(np.sort(part)), n_terms, leaf) for part in (order[: n // 2], order[n // 2 :]))
    return Ball(some, centre[some], radius, halves, None)


def search(tree: Ball, query: np.ndarray, length: float, best: list[tuple[int, int]], floor: int, top: int) -> list[tuple[int, int]]:
    """``best`` (score, -id; highest first) with what the tree adds; scores below ``floor`` don't count."""
    least = lambda: max(floor, best[-1][0]) if len(best) == top else floor
    waiting, order = [(-tree.bound(query, length), 0, tree)], 0
    while waiting:
        bound, _, ball = heappop(waiting)
        # A document that only equals the last one found may still have the smaller id.
        if -bound < least():
            break
        if ball.leaf is None:
            for half in ball.halves:
                order += 1
                heappush(waiting, (-half.bound(query, length), order, half))
            continue
        scores = ball.leaf.products(query)
        at = np.flatnonzero(scores >= max(least(), 1))
        if len(at):
            best = sorted([*best, *zip(scores[at].tolist(), (-ball.leaf.ids[at]).tolist(), strict=True)], reverse=True)[:top]
    return best


def _blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_texts: int, n_all: int) -> Iterator[Block]:
    """Documents as vectors, in blocks of about ``BLOCK_TERMS`` entries."""
    parts, size = [], 0

    def joined() -> Block:
        sizes = np.concatenate([np.diff(p.first) for p in parts])
        return Block(*[np.concatenate(c) for c in ([p.ids for p in parts], [[0], np.cumsum(sizes)], [p.term for p in parts], [p.value for p in parts])])

    for batch in batches:
        if not len(batch):
            continue
        found, times = batch.column("terms"), batch.column("times")
        first = found.offsets.to_numpy().astype(np.int64)
        # Python numbers, as these products may exceed 64 bits.
        shortness = np.array([50 + 50 * n * n_texts // n_all for n in batch.column("n_terms").to_pylist()], np.int64)
        term, tf = found.flatten().to_numpy(), times.flatten().to_numpy()
        saturated = 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(shortness, np.diff(first)))
        parts.append(Block(batch.column("id").to_numpy(), first - first[0], term, weights[term] * saturated))
        size += len(term)
        if size >= BLOCK_TERMS:
            yield joined()
            parts, size = [], 0
    if parts:
        yield joined()


def _ranked(counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_texts: int, n_all: int, floors: list[int], top: int) -> DataFrame:
    """``query`` (a number), ``id`` and ``score`` of the best documents of every task, no score being below the query's floor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        vector = np.zeros(len(weights), np.int64)
        for block in _blocks(batches, weights, n_texts, n_all):
            tree = ball_tree(block, len(weights))
            for i, query in enumerate(queries):
                vector[query] = 1
                best[i] = search(tree, vector, math.sqrt(len(query)), best[i], floors[i], top)
                vector[query] = 0
        rows = [(i, -other, score) for i, own in enumerate(best) for score, other in own]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query", "id", "score"])

    found = in_small_batches(counted).mapInArrow(find, "query bigint, id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _searched(docs: DataFrame, items: list, top: int) -> DataFrame:
    """The answers to queries that fit into one pass."""
    number: dict[bytes, int] = {}
    queries = [np.array(sorted({number.setdefault(t, len(number)) for t in terms(row["text"])}), np.int64) for row in items]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found, times, ends = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                own = terms(text)
                counts = Counter(map(number.get, own))
                counts.pop(None, None)
                n.append(len(own))
                found.extend(counts.keys())
                times.extend(counts.values())
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, pa.int64())) for c in (found, times)]
            yield pa.record_batch([batch.column("id"), pa.array(n, pa.int64()), *lists], ["id", "n_terms", "terms", "times"])

    kind = "id bigint, n_terms bigint, terms array<bigint>, times array<bigint>"
    counted = stored(in_small_batches(docs).mapInArrow(count, kind), "query-terms")
    n_texts, n_all = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # At most one number for each term of the queries.
    frequencies = np.zeros(len(number), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        frequencies[row["term"]] = row["count"]
    weights = np.array([term_weight(n_texts, f) for f in frequencies.tolist()], np.int64)
    matching = counted.filter(F.size("terms") > 0)
    rank = lambda part, floors: _ranked(part, queries, weights, n_texts, max(n_all, 1), floors, top)
    floors = [0] * len(queries)
    for row in rank(matching.filter(F.pmod(F.xxhash64("id"), F.lit(PREVIEW)) == 0), floors).filter(F.col("rank") == top).collect():
        floors[row["query"]] = row["score"]
    names = docs.sparkSession.createDataFrame([(i, row["id"]) for i, row in enumerate(items)], "query long, item_id long")
    return rank(matching, floors).join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("doc_id"), "score")


def ranked_documents(
    docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """For each row of ``items`` the ``top`` documents that score highest above 0: ``item_id, rank, doc_id, score``.

    A term weighs ``1000 ln((2N + 2) / (2 df + 1))``, rounded down, in a corpus of N
    documents with terms, df of them with this one.  Each different term of the item adds its
    weight times a share of up to a million that grows with its occurrences and shrinks
    with the document's length.  Equal scores rank by the smaller document id.

    NULL and empty texts have no terms: such items have no rows, such documents don't
    count.  Repeated rows of ``docs`` are documents of their own, those with a NULL id are left
    out; repeated rows of ``items`` are asked once.  Queries are handled by ``PASS_BYTES`` of text.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    asked = items.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).dropna().distinct()
    passes = 1 + int((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES)
    out = None
    for k in range(passes):
        own = asked.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).collect()
        part = _searched(plain, own, top)
        out = part if out is None else out.unionByName(part)
    return out
