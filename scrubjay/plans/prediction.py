"""Which learners will apply again soon, learnt from earlier months."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

#: An application's weight falls to 1/e in so many days; one sum for each.
MEMORIES = (14, 45, 150, 500)


def habits(history: DataFrame, until: int) -> DataFrame:
    """Each learner's habits before the instant ``until`` (microseconds since 1970), as numbers to learn from."""
    age = (F.lit(until) - F.unix_micros("apply_date")) / F.lit(MICROS_PER_DAY)
    past = history.where(F.unix_micros("apply_date") < until).withColumn("age", age)
    fading = [F.log1p(F.sum(F.col("applications") * F.exp(-F.col("age") / m))).alias(f"recent_{m}") for m in MEMORIES]
    return past.groupBy("learner_id").agg(
        F.sum("applications").alias("applications"), F.log1p(F.sum("applications")).alias("total"),
        F.log1p(F.min("age")).alias("since_last"), F.log1p(F.max("age")).alias("since_first"), *fading)


def with_outcome(known: DataFrame, history: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Adds ``applied_again``: whether a learner has an application from ``start`` on, and before ``end``."""
    at = F.unix_micros("apply_date")
    later = history.where((at >= start) & (F.lit(True) if end is None else at < end)).select("learner_id").distinct()
    return known.join(later.withColumn("_again", F.lit(True)), "learner_id", "left").withColumn(
        "applied_again", F.coalesce("_again", F.lit(False))).drop("_again")


def repeat_applicants(history: DataFrame, days: int = 90) -> DataFrame:
    """The probability that each learner applies in the latest ``days`` days, and whether they did.

    ``history`` has ``learner_id``, ``apply_date`` and ``applications``. A logistic regression learns from the
    ``days`` days before those: nothing that happened in the latest ones feeds a score. If no one had
    applied before the training days, every score is 0.5.
    """
    latest = history.agg(F.unix_micros(F.max("apply_date"))).first()[0]
    cutoff = (latest or 0) - days * MICROS_PER_DAY
    before = cutoff - days * MICROS_PER_DAY
    known = with_outcome(habits(history, cutoff), history, cutoff)
    lessons = with_outcome(habits(history, before), history, before, cutoff).withColumn("label", F.col("applied_again").cast("double"))
    output = ["learner_id", "applications", "applied_again"]
    if lessons.isEmpty():
        return known.select(*output, F.lit(0.5).alias("score"))
    numbers = VectorAssembler(inputCols=["total", "since_last", "since_first", *[f"recent_{m}" for m in MEMORIES]], outputCol="features")
    model = LogisticRegression(regParam=1e-3).fit(numbers.transform(lessons))
    return model.transform(numbers.transform(known)).select(*output, vector_to_array("probability")[1].alias("score"))
