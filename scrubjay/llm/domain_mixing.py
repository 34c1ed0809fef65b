"""Sampling rates that bring a corpus to target shares of tokens per domain.

A document may belong to several domains in part.  A classifier learnt from a
labelled table gives each document a posterior over the domains; document rates are
then fitted so that the expected tokens of each domain meet their targets.
Without token counts, words stand for tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.text_arrays import split_words, text_slices
from scrubjay.llm.work_tables import in_small_batches, stored

WORD_BITS = 14
#: Labelled documents the classifier learns from at most.
MAX_LABELLED = 20_000
#: The evidence of a text counts as that of this many average words, so mixed texts keep mixed posteriors.
EVIDENCE_WORDS = 5
ROUNDS, TOLERANCE = 40, 0.002


def _word_buckets(part) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(part)
    return words.text, (words.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def fit_domains(docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[list[str], np.ndarray]:
    """Domain names and the log-probabilities of hashed words in each, learnt by naive Bayes.

    ``docs`` has ``id, text`` and ``labelled`` ``id, domain``; rows with a NULL are
    ignored.  The model uses the ``max_labelled`` labelled rows of lowest id hash.
    """
    chosen = labelled.dropna().distinct().orderBy(F.xxhash64("id"), "id", "domain").limit(max_labelled)
    learnt = docs.dropna(subset=["id", "text"]).join(F.broadcast(chosen), "id").select("domain", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            domain = np.array(batch.column("domain").to_pylist(), object)
            row = 0
            for part in text_slices(batch.column("text")):
                text, bucket = _word_buckets(part)
                own = domain[row : row + len(part)]
                for name in set(own):
                    totals.setdefault(name, np.zeros(1 << WORD_BITS, np.int64))
                    totals[name] += np.bincount(bucket[(own == name)[text]], minlength=1 << WORD_BITS)
                row += len(part)
        for name, counts in totals.items():
            some = np.flatnonzero(counts)
            yield pa.record_batch({"domain": pa.array([name] * len(some), pa.string()), "bucket": pa.array(some), "n": pa.array(counts[some])})

    counts = learnt.withColumn("domain", F.col("domain").cast("string")).mapInArrow(count, "domain string, bucket bigint, n bigint")
    # At most one row for each domain and word bucket.
    rows = counts.groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["domain"].unique())
    table = np.ones((max(len(names), 1), 1 << WORD_BITS))
    for k, name in enumerate(names):
        own = rows[rows["domain"] == name]
        table[k, own["bucket"]] += own["n"]
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def domain_posteriors(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """For each text its number of words and its posterior over the domains; even where there is no word."""
    words, posteriors = [], []
    for part in text_slices(texts):
        text, bucket = _word_buckets(part)
        n = np.bincount(text, minlength=len(part))
        score = np.stack([np.bincount(text, weights=row[bucket], minlength=len(part)) for row in model], axis=1)
        score *= (np.minimum(n, EVIDENCE_WORDS) / np.maximum(n, 1))[:, None]
        share = np.exp(score - score.max(axis=1, keepdims=True))
        words.append(n)
        posteriors.append(share / share.sum(axis=1, keepdims=True))
    n = np.concatenate(words) if words else np.zeros(0, np.int64)
    shares = np.concatenate(posteriors).ravel() if posteriors else np.zeros(0)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * len(model), pa.int32()), pa.array(shares))
    return pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), lists], names=["n_words", "posterior"])


def _posterior_column(text: Column, model: np.ndarray) -> Column:
    def predicted(texts: pa.Array) -> pa.Array:
        return domain_posteriors(texts, model)

    return F.arrow_udf(predicted, "struct<n_words:bigint,posterior:array<double>>").asNondeterministic()(text)


def _rate(steps: list[list[float]], least: float) -> Column:
    """A document's rate after the given descent steps: start at 1, move against the gradient, project onto ``rate >= least``."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*[F.lit(float(g)) for g in step]) for step in steps])
    pull = lambda step: F.aggregate(F.zip_with("posterior", step, lambda p, g: p * g), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(moves, F.lit(1.0), lambda rate, step: F.greatest(F.lit(float(least)), rate - pull(step)))


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0,
    id_col: str = "doc_id", text_col: str = "text", max_labelled: int = MAX_LABELLED,
    n_tokens: Column | None = None,
) -> DataFrame:
    """``id_col, n_words, n_tokens, posterior, rate, copies`` for every row of ``docs``.

    ``n_tokens`` counts a row's tokens; its words count where it is not given.

    ``labelled`` has ``id_col`` and ``domain``.  ``targets`` gives each domain's share
    of all tokens; domains without one share nothing, and targets of domains that no
    labelled row shows are left out.  The rates minimise the squared relative error of
    the expected domain totals by projected gradient descent, one aggregation of a few
    sums for each step; no rate falls below ``least``.  With ``least`` 0 the corpus keeps
    its size; otherwise it grows until every target can be met without going below it.
    ``copies`` rounds a rate up or down at random by the id, so its mean is the rate.

    Texts without words, NULL ones too, keep rate 1.  With no labelled row or no word at
    all every rate is 1.  Repeated rows count and are rated each on its own.
    """
    counted = [] if n_tokens is None else [n_tokens.alias("n_tokens")]
    plain = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    domains, model = fit_domains(plain, labelled.select(F.col(id_col).alias("id"), "domain"), max_labelled)
    posterior = _posterior_column(F.col(text_col), model).alias("j")
    judged = docs.select(F.col(id_col).alias("id"), posterior, *counted).select("id", "j.*", *(["n_tokens"] if counted else []))
    judged = stored(judged if counted else judged.withColumn("n_tokens", F.col("n_words")), "posteriors")
    sums = [F.sum(F.when(F.col("n_words") > 0, F.col("n_tokens")).otherwise(0) * F.col("posterior")[k] * F.col("rate")) for k in range(len(model))]
    totals = lambda steps: np.array(judged.withColumn("rate", _rate(steps, least)).agg(*sums).first(), float)
    steps: list[list[float]] = []
    goal = np.array([max(0.0, targets.get(name, 0.0)) for name in domains])
    now = totals(steps)
    if goal.sum() > 0 and np.nansum(now) > 0:
        start = np.maximum(now, 1e-9)
        share = goal / goal.sum()
        size = start.sum() if least <= 0 else max(s * least / g for s, g in zip(start, share, strict=True) if g > 0)
        for _ in range(ROUNDS):
            gap = now - share * size
            if np.abs(gap).max() <= TOLERANCE * size:
                break
            steps.append((gap / start).tolist())
            now = totals(steps)
    rate = F.when(F.col("n_words") > 0, _rate(steps, least)).otherwise(1.0)
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    rated = judged.withColumn("rate", rate)
    copies = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).alias("copies")
    return rated.select(F.col("id").alias(id_col), "n_words", "n_tokens", "posterior", "rate", copies)


def mix_documents(
    docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0, id_col: str = "doc_id", text_col: str = "text",
    n_tokens: Column | None = None,
) -> DataFrame:
    """``docs`` with each row as often as its ``copies`` say; ids must be unique for exact counts."""
    rates = mixing_rates(docs, labelled, targets, least, id_col, text_col, n_tokens=n_tokens)
    copies = stored(rates.groupBy(F.col(id_col).alias("id")).agg(F.max("copies").alias("copies")).filter("copies != 1"), "copies")
    # The row travels as one value, so that none of its columns can clash with a name used here.
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row")).join(copies, "id", "left")
    again = F.expr("explode(array_repeat(row, cast(coalesce(copies, 1) as int)))")
    return rows.select(again.alias("row")).select("row.*")
