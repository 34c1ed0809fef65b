"""Exact nearest binary codes by incremental multi-index hashing.

A code is cut into segments.  Two codes that differ in d bits agree up to d // m
bits in one of m segments, so looking up all segment values within a growing radius
finds every code within a growing distance.  A query is finished once its k-th
nearest verified neighbour lies within the distance searched in full.

A code is an array of 64-bit numbers, as many as its bits need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.llm.work_tables import stored

WORD = 64


def sign_code(vector: Column) -> Column:
    """A bit for each entry of a vector, set where the entry is above 0; NULL for a NULL vector."""
    whole = lambda n: F.lit(n).cast("long")
    bit = lambda word, i: F.when(F.get(vector, (word * WORD + i).cast("int")) > 0, F.call_function("shiftleft", whole(1), i.cast("int"))).otherwise(whole(0))
    code = lambda word: F.aggregate(F.sequence(whole(0), whole(WORD - 1)), whole(0), lambda bits, i: bits.bitwiseOR(bit(word, i)))
    last = F.greatest(F.ceil(F.size(vector) / WORD) - 1, whole(0))
    return F.when(vector.isNotNull(), F.transform(F.sequence(whole(0), last), code))


def _segments(n_codes: int, words: int) -> list[tuple[int, int, int]]:
    """Word, first bit and width of each segment.

    A value has some four codes: with wider segments most of the many more values to look up would have none.
    """
    m = max(2, round(WORD / max(4, n_codes.bit_length() - 3)))
    bounds = [WORD * i // m for i in range(m + 1)]
    return [(word, a, b - a) for word in range(words) for a, b in zip(bounds, bounds[1:], strict=False)]


def _own_values(segments: list[tuple[int, int, int]]) -> Column:
    """Rows of segment number, value and width for a code's own segments; no bit is flipped yet."""
    rows = [
        F.struct(
            F.lit(i).alias("segment"), F.shiftrightunsigned(F.get("code", F.lit(word)), low).bitwiseAND(F.lit((1 << width) - 1)).alias("value"),
            F.lit(width).alias("width"), F.lit(-1).alias("flipped"),
        )
        for i, (word, low, width) in enumerate(segments)
    ]
    return F.inline(F.array(*rows))


def _one_bit_further(probes: DataFrame) -> DataFrame:
    """All values that differ in one more bit, each once: only bits above the last one flipped are tried."""
    bits = F.filter(F.sequence(F.lit(0), F.col("width") - 1), lambda b: b > F.col("flipped"))
    flipped = probes.select("query", "segment", "value", "width", F.explode(bits).alias("flipped"))
    mask = F.expr("shiftleft(1L, flipped)")
    return flipped.withColumn("value", F.col("value").bitwiseXOR(mask))


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query row its ``k`` nearest other rows: ``query_id, neighbour_id, distance, rank``.

    ``codes`` has ``id`` and ``code``; ``is_query`` picks the queries by ``id``.  Equal
    distances are ranked by id.  Rows with a NULL are neither found nor search, and
    shorter codes are filled up with zeros.  With fewer than ``k`` other rows all of
    them are returned; an empty table has no answers.  Equal codes are looked up once,
    and no more than ``k + 1`` of their rows can matter.  Repeated rows count once.
    """
    rows = codes.select("id", "code").dropna()
    words = rows.agg(F.max(F.size("code"))).first()[0] or 1
    fill = F.array_repeat(F.lit(0).cast("long"), F.lit(words) - F.size("code"))
    rows = rows.withColumn("code", F.concat("code", fill))
    first = Window.partitionBy("code").orderBy("id")
    members = rows.distinct().withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= k + 1)
    index = stored(members.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-codes")
    segments = _segments(index.count(), words)
    table = stored(index.select("code", F.size("ids").alias("n"), _own_values(segments)).drop("width", "flipped"), "segment-index")
    queries = stored(rows.filter(is_query).distinct(), "queries")
    searching = queries.select(F.col("code").alias("query")).distinct()
    probes = searching.withColumn("code", F.col("query")).select("query", _own_values(segments))
    differing = F.zip_with("query", "code", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    distance = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    closer = Window.partitionBy("query").orderBy("distance").rangeBetween(Window.unboundedPreceding, -1)
    found, finished = None, []
    for radius in range(max(width for *_, width in segments) + 1):
        if radius:
            probes = _one_bit_further(probes.join(searching, "query", "left_semi"))
        probes = stored(probes, "probes")
        # Probes and index both grow with the number of codes, so neither is sent to every task.
        met = probes.hint("merge").join(table, ["segment", "value"]).select("query", "code", "n", distance.alias("distance"))
        if found is not None:
            met = met.unionByName(found.join(searching, "query", "left_semi"))
        # A code with more than k rows nearer to the query can't be among its answers.
        ranked = met.distinct().withColumn("_closer", F.coalesce(F.sum("n").over(closer), F.lit(0)))
        found = stored(ranked.filter(F.col("_closer") <= k).drop("_closer"), "near-codes")
        searched = len(segments) * (radius + 1) - 1
        within = F.sum(F.when(F.col("distance") <= searched, F.col("n")).otherwise(0)) > k
        done = found.groupBy("query").agg(within.alias("done")).filter("done").select("query")
        finished.append(found.join(done, "query", "left_semi"))
        searching = stored(searching.join(done, "query", "left_anti"), "searching")
        if searching.isEmpty():
            break
    else:
        finished.append(found.join(searching, "query", "left_semi"))
    near = finished[0]
    for part in finished[1:]:
        near = near.unionByName(part)
    answers = near.join(index, "code").select("query", "distance", F.explode("ids").alias("neighbour_id"))
    each = queries.withColumnsRenamed({"id": "query_id", "code": "query"}).join(answers, "query").filter("query_id != neighbour_id")
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return each.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "neighbour_id", "distance", "rank")
