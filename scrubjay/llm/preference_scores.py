"""Document quality as a Bradley-Terry score learnt from preference pairs.

In each pair a document labelled good is preferred to one labelled bad.  The chance
of that preference is the logistic function of the difference of their scores, and a
score is linear in the document's features, so learning is logistic regression on
feature differences.  Where good ends is a quantile of the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.quality_ledger import measurements
from scrubjay.llm.work_tables import in_small_batches, stored

#: Labelled documents that the pairs are drawn from at most, and pairs for each bad document.
MAX_LABELLED = 20_000
PAIRS_EACH = 30
RIDGE = 1e-3

#: Shares are taken of the words, or of the lines, of a document.
FEATURES = {
    "size": lambda: F.least(F.log1p("n_words"), F.lit(5.0)),
    "word_length": lambda: F.least(F.col("word_chars") / F.greatest("n_words", F.lit(1)), F.lit(20.0)),
    "symbols": lambda: F.least(F.col("n_symbols") / F.greatest("n_words", F.lit(1)), F.lit(1.0)),
    "repeated_windows": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "repeated_lines": lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    "capitals": lambda: F.col("n_upper_words") / F.greatest("n_words", F.lit(1)),
    "exclamations": lambda: F.col("n_shouts") / F.greatest("n_words", F.lit(1)),
}


def document_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and the feature vector of every document; a NULL text has the features of an empty one."""
    measured = in_small_batches(docs).select(F.col(id_col).alias("id"), measurements(F.col(text_col)).alias("m")).select("id", "m.*")
    return measured.select("id", F.array(*[f().cast("double") for f in FEATURES.values()]).alias("features"))


def fit_preferences(good: np.ndarray, bad: np.ndarray, pairs_each: int = PAIRS_EACH, steps: int = 25) -> np.ndarray:
    """Weights that make good rows score above bad ones, by Newton's method on the ridge logistic loss."""
    rng = np.random.default_rng(7)
    chosen = rng.integers(0, len(good), (len(bad), pairs_each))
    difference = (good[chosen] - bad[:, None, :]).reshape(-1, good.shape[1])
    scale = np.maximum(np.abs(difference).max(axis=0), 1e-9)
    x, weights = difference / scale, np.zeros(good.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (chance - 1) / len(x) + RIDGE * weights
        curvature = (x * (chance * (1 - chance))[:, None]).T @ x / len(x) + RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(curvature, gradient)
    return weights / scale


@dataclass(frozen=True)
class PreferenceModel:
    weights: tuple[float, ...]
    threshold: float

    def raw_score(self) -> Column:
        terms = [F.col("features")[i] * F.lit(float(w)) for i, w in enumerate(self.weights)]
        return sum(terms[1:], terms[0])

    def score(self) -> Column:
        """From 0 to 1; 0.5 at the threshold."""
        return 1 / (1 + F.exp(F.lit(self.threshold) - self.raw_score()))


def learn(features: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> PreferenceModel:
    """A model from ``features`` (``id, features``) and ``labels`` (``id, good`` as 0 or 1; NULLs are ignored).

    Weights come from the ``max_labelled`` labelled documents of lowest id hash.  The
    threshold is the quantile of all labelled documents' scores at the share of bad
    labels.  If one of the labels is absent, nothing can be ranked: every score is then
    above 0.5 without bad labels, and below it with bad ones only.
    """
    labelled = stored(features.join(labels.dropna().distinct(), "id"), "labelled-features")
    sample = labelled.orderBy(F.xxhash64("id"), "id", "good").limit(max_labelled).toPandas()
    x, y = np.array(sample["features"].tolist()).reshape(-1, len(FEATURES)), sample["good"].to_numpy()
    if len(set(y)) < 2:
        return PreferenceModel((0.0,) * len(FEATURES), 1.0 if len(y) and y[0] == 0 else -1.0)
    model = PreferenceModel(tuple(fit_preferences(x[y == 1], x[y == 0])), 0.0)
    scored = labelled.select("good", model.raw_score().alias("score"))
    n, bad = scored.agg(F.count(F.lit(1)), F.count_if(F.col("good") == 0)).first()
    # Halfway between the two scores around the quantile.
    edges = scored.agg(F.percentile_approx("score", [(bad - 0.5) / n, min(1.0, (bad + 0.5) / n)], 1_000_000)).first()[0]
    return PreferenceModel(model.weights, float(sum(edges) / 2))


def preference_scores(
    docs: DataFrame, labels: DataFrame, learnable: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row of ``docs``.

    ``labels`` has ``id_col`` and ``good``; only rows for which ``learnable`` holds are
    learnt from.  Scores depend on the text alone.  Repeated rows get equal scores.
    """
    features = stored(document_features(docs, id_col, text_col), "features")
    model = learn(features, labels.filter(learnable).select(F.col(id_col).alias("id"), F.col("good").cast("int").alias("good")))
    scored = features.select(F.col("id").alias(id_col), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
