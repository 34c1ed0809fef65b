"""Corpus jobs: each applies one operator, with production settings, to whole tables in a folder.

Every function takes ``(spark, table_folder)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm import (
    domain_mixing,
    grouped_packing,
    hamming_search,
    length_buckets,
    lexical_search,
    near_duplicates,
    preference_scores,
    quality_ledger,
    repeated_passages,
    token_counts,
    token_files,
)
from scrubjay.llm.work_tables import in_small_batches
from scrubjay.session import new_workspace, prepare

#: Share of all tokens that each language should have.
LANGUAGE_SHARES = {"en": 0.52, "de": 0.17, "fr": 0.17, "es": 0.14}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measurements, failed rules and the verdict of the current prose policy."""
    ledger = quality_ledger.build_ledger(_table(spark, folder, "documents"))
    base = quality_ledger.mask_of(quality_ledger.BASE_RULES)
    base_failed = F.col("failures").bitwiseAND(F.lit(base)) != 0
    policy = quality_ledger.POLICIES["prose", 2]
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & quality_ledger.passes(policy)).alias("kept"),
        "failures",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to; the smallest id of a class is kept."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def repeated_passage_places(spark: SparkSession, folder: str) -> DataFrame:
    """Every place of a passage of 50 or more words that several documents share."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` of the documents whose label vouches for them: the language tag of a good, non-toxic text."""
    trusted = labels.filter("quality = 1 and toxic = 0").select("doc_id")
    return docs.select("doc_id", F.col("lang").alias("domain")).join(trusted, "doc_id", "left_semi")


def language_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its language posterior and the sampling rate that gives the languages their target shares."""
    docs = _table(spark, folder, "documents")
    return domain_mixing.mixing_rates(docs, language_labels(docs, _table(spark, folder, "labels")), LANGUAGE_SHARES, n_tokens=token_length())


def token_length() -> Column:
    """Tokens of ``text`` in the vocabulary that the token files use."""
    return token_files.token_length(F.col("text"), _tokenizer("byte_bpe_50k.json"))


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the place of each of its pieces in batches of 65,536 tokens."""
    return length_buckets.pack(in_small_batches(docs).select("doc_id", token_length().alias("length")))


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in batches of similar length with the least padding."""
    return packed(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    docs = in_small_batches(_table(spark, folder, "documents"))
    counted = docs.select("doc_id", token_counts.token_counts(F.col("text"), _tokenizer("word_bpe_49k.json")).alias("c"))
    return counted.select("doc_id", "c.*", (F.col("c.n_tokens") > 2048).alias("over_limit"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then report each document as read back from the files."""
    path = new_workspace(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path, ids=False)


def nearest_sign_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors, by the Hamming distance of their signs, of every vector whose id is divisible by 100."""
    vectors = _table(spark, folder, "embeddings")
    codes = vectors.select(F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(codes, F.col("id") % 100 == 0)


def document_preference_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a third of the documents, chosen by a checksum of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"))
    scores = preference_scores.preference_scores(_table(spark, folder, "documents"), labels, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training sequences of 2,048 tokens, as few as possible; only longer documents are cut."""
    return grouped_packing.pack(grouped_packing.token_pieces(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json")))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words, to look for leaked test items."""
    return lexical_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
