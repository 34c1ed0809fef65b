"""Batches of similar length: bucket boundaries with the least padding, then batches of a token budget."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.llm.work_tables import in_small_batches

MAX_LENGTH = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets that pad least, by dynamic programming.

    ``lengths`` ascend.  A sequence is padded to its bucket's upper bound, which is
    always one of the lengths.  The best cost of the first j lengths in k buckets is the
    least, over the last bucket's start i, of the best for i in k - 1 plus that bucket's cost.
    """
    n = len(lengths)
    if not n:
        return []
    rows = np.append(0, np.cumsum(counts)).astype(float)
    best = np.append(0.0, np.full(n, np.inf))
    cuts = []
    for _ in range(min(buckets, n)):
        cost, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        cost[0] = 0
        for j in range(1, n + 1):
            # Padded tokens; the tokens themselves are the same for every choice.
            total = best[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            cut[j] = np.argmin(total)
            cost[j] = total[cut[j]]
        best = cost
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j == 0:
            break
        bounds.append(int(lengths[j - 1]))
        j = cut[j]
    return bounds[::-1]


def pack(
    sized: DataFrame, length_col: str = "length", max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Every row of ``sized`` in pieces of at most ``max_length`` tokens, each with its place in a batch.

    Adds ``piece`` (from 0), ``piece_length``, ``padded_length`` (the bucket), ``batch``
    (numbered from 0 in each bucket) and ``slot``.  A batch holds as many pieces as fit
    its token budget when padded.  Rows of length 0 or NULL need no place and go.  The
    histogram has at most ``max_length`` rows whatever the size of the corpus.
    """
    pieces = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_length") - 1) / max_length))
    cut = in_small_batches(sized).withColumn("_length", F.col(length_col).cast("long")).filter("_length > 0").withColumn("piece", F.explode(pieces))
    cut = cut.withColumn("piece_length", F.least(F.lit(max_length).cast("long"), F.col("_length") - F.col("piece") * max_length))
    cut = cut.drop("_length").checkpoint(eager=True)
    histogram = cut.groupBy("piece_length").count().orderBy("piece_length").toPandas()
    bounds = best_boundaries(histogram["piece_length"].to_numpy(), histogram["count"].to_numpy(), buckets)
    bound = F.array_min(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds or [max_length]]), lambda b: b >= F.col("piece_length")))
    placed = cut.withColumn("padded_length", bound).withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    # Pieces are numbered within a partition and bucket; one small row for each of those tells where its numbers begin.
    counts = placed.groupBy("padded_length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("padded_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("padded_length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    own = Window.partitionBy("padded_length", "_part").orderBy("_row")
    numbered = placed.withColumn("_number", F.row_number().over(own) - 1).join(offsets, ["padded_length", "_part"])
    place = F.col("_number") + F.col("_offset")
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    return numbered.select(
        *sized.columns, "piece", "piece_length", "padded_length", F.floor(place / rows).alias("batch"), (place % rows).alias("slot")
    )
