"""From raw documents to training batches: filter, deduplicate, mix, pack.

``run(spark, folder)`` applies the stages to the documents of a folder of tables.
Each stage's result is written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubjay.llm import domain_mixing, near_duplicates, quality_ledger, queries, repeated_passages
from scrubjay.llm.work_tables import stored
from scrubjay.session import prepare


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the current prose policy rejects."""
    return quality_ledger.keep_documents(docs, quality_ledger.POLICIES["prose", 2])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave a passage that several documents share only where it stands first."""
    return repeated_passages.remove_repeated_passages(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of scarce languages until the languages have their target shares; none is dropped."""
    labelled = queries.language_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return domain_mixing.mix_documents(docs, labelled, queries.LANGUAGE_SHARES, least=1.0, n_tokens=queries.token_length())


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in batches of similar length."""
    return queries.packed(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("domain mixing", mix_domains),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The batches made of ``documents`` in the folder."""
    docs = prepare(spark).read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
