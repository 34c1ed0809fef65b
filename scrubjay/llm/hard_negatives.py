"""Hard negatives: for an anchor and one of its nearest rows of the same label, rows of other labels that score almost as high.

All rows meet all anchors in blocks, as matrix products of whole numbers.  A block only
passes on what can matter: its best rows of the anchor's label, then its best rows of
other labels within reach of the anchor's positives.  These scores are sorted by anchor
and falling score on their way through a shuffle.  A single pass over the sorted rows
opens a window at each positive and emits the negatives that fall into it, so no anchor
is ever held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.llm.work_tables import in_small_batches, stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these hundredths of its positive's.
LOWEST, HIGHEST = 30, 90
#: Rows of a block, and anchors that it meets at once.
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 512

_BLOCK = "ids binary, labels binary, vectors binary"


def whole_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id, label, vector`` with components rounded down to whole numbers of 1 / ``scale``; one row for each id."""
    plain = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform("v", lambda x: F.floor(x.cast("double") * scale))
    usable = plain.dropna().filter(finite).select("id", "label", whole.alias("vector"))
    return usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """The rows in blocks of up to ``size``, their vectors as a matrix filled up with zeros; a column ``reach`` stays a list."""
    reach = "reach" in rows.columns

    def packed(block: pa.Table) -> pa.RecordBatch:
        vectors = block["vector"].combine_chunks()
        size = np.diff(vectors.offsets.to_numpy())
        matrix = np.zeros((len(size), size.max()), np.int64)
        matrix[np.arange(size.max()) < size[:, None]] = vectors.flatten().to_numpy()
        columns = [block["id"].to_numpy(), block["label"].to_numpy(), matrix]
        arrays = [pa.array([c.tobytes()], pa.binary()) for c in columns]
        if reach:
            arrays.append(pa.array([block["reach"].to_pylist()], pa.list_(pa.list_(pa.int64()))))
        return pa.record_batch(arrays, ["ids", "labels", "vectors", "reach"][: len(arrays)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            waiting = part if waiting is None else pa.concat_tables([waiting, part])
            while len(waiting) >= size:
                yield packed(waiting.slice(0, size))
                waiting = waiting.slice(size)
        if waiting:
            yield packed(waiting)

    return rows.mapInArrow(pack, _BLOCK + ", reach array<array<bigint>>" * reach)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, as 64-bit numbers; an error where one doesn't fit."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    if not width:
        return np.zeros((len(left), len(right)), np.int64)
    if float(np.abs(left).max()) * float(np.abs(right).max()) * width < 2**53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return np.array((left.astype(object) @ right.T.astype(object)).tolist(), np.int64)


def best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, equal ones by the smaller id."""
    at = np.arange(len(scores))
    if len(at) > 4 * n:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    return at[np.lexsort((ids[at], -scores[at]))[:n]]


def _met(anchors: DataFrame, blocks: DataFrame, slices: int, pick) -> DataFrame:
    """``anchor, score, id`` of the rows that ``pick`` chooses from each block for each anchor.

    The blocks of rows are dealt into slices, and every block of anchors goes to every slice once.
    """
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice")
    asking = anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in anchors.columns], every)
    dealt = blocks.withColumn("slice", F.pmod(F.xxhash64("ids"), F.lit(slices)))
    # What is sent says little about the work, so the number of tasks is set here.
    pairs = dealt.repartition(slices, "slice").join(asking.repartition(slices, "slice").hint("merge"), "slice")

    def numbers(cell: pa.Scalar) -> np.ndarray:
        return np.frombuffer(cell.as_buffer(), np.int64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cell = {name: batch.column(name)[row] for name in batch.schema.names}
                ids, labels = numbers(cell["ids"]), numbers(cell["labels"])
                own, own_labels = numbers(cell["anchor_ids"]), numbers(cell["anchor_labels"])
                scores = inner_products(numbers(cell["anchor_vectors"]).reshape(len(own), -1), numbers(cell["vectors"]).reshape(len(ids), -1))
                found = []
                for anchor, label, reach, score in zip(own, own_labels, cell["anchor_reach"].as_py(), scores, strict=True):
                    at = pick((labels == label) & (ids != anchor), labels != label, reach, score, ids)
                    found.append((np.full(len(at), anchor), score[at], ids[at]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["anchor", "score", "id"])

    return in_small_batches(pairs.drop("slice")).mapInArrow(compare, "anchor bigint, score bigint, id bigint")


def _windows(batches: Iterator[pa.RecordBatch], negatives: int, lowest: int, highest: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, falling score, positives first and id, turned into each positive's first negatives."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    current, windows = None, []
    for batch in batches:
        found = []
        for anchor, score, negative, other in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([other, score, 0])
                continue
            for window in windows:
                positive, reach, n = window
                if n < negatives and lowest * reach <= 100 * score <= highest * reach:
                    window[2] += 1
                    found.append((anchor, positive, n + 1, other, reach, score))
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "id", label_col: str = "label", vector_col: str = "vector",
    positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its nearest ``positives`` rows of the same label, the best ``negatives`` rows of other labels in its window.

    Scores are inner products of components rounded down to whole numbers of 1 / ``scale``.
    Higher scores come first, equal ones by the smaller id.  A negative must score
    between ``lowest`` and ``highest`` hundredths of the positive.  Columns: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a NULL, or with a component that is NULL, NaN or infinite, take no part.  Of
    rows that repeat an id, the one with the smallest label and vector counts.  Vectors of
    different lengths are compared as if filled up with zeros.  ``is_anchor`` is a
    condition on the column ``id``.
    """

    def nearest(same: np.ndarray, other: np.ndarray, reach: list[int], scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(same)
        return at[best(scores[at], ids[at], positives)]

    def within_reach(same: np.ndarray, other: np.ndarray, reach: list[int], scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        chosen = np.zeros(len(ids), bool)
        for score in set(reach):
            at = np.flatnonzero(other & (100 * scores >= lowest * score) & (100 * scores <= highest * score))
            chosen[at[best(scores[at], ids[at], negatives)]] = True
        return np.flatnonzero(chosen)

    rows = stored(whole_vectors(vectors, id_col, label_col, vector_col, scale), "whole-vectors")
    blocks = stored(_blocks(rows, BLOCK_ROWS), "vector-blocks")
    anchors = stored(rows.filter(is_anchor), "anchors")
    groups = -(-anchors.count() // BLOCK_ANCHORS) or 1
    slices = min(blocks.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))) or 1
    asking = lambda table: stored(_blocks(table.repartition(groups), BLOCK_ANCHORS), "anchor-blocks")

    met = _met(asking(anchors.withColumn("reach", F.array().cast("array<bigint>"))), blocks, slices, nearest)
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    own = stored(met.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= positives).drop("_rank"), "positives")
    reach = own.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("reach"))
    others = _met(asking(anchors.join(reach, "id")), blocks, slices, within_reach)

    scored = own.withColumn("negative", F.lit(False)).unionByName(others.withColumn("negative", F.lit(True)))
    ordered = scored.select("anchor", "score", "negative", "id").repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _windows(batches, negatives, lowest, highest)

    kind = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return ordered.mapInArrow(emit, kind)
