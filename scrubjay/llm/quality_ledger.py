"""Rule ledger: every quality rule is evaluated once per document, policies are applied afterwards.

The ledger holds each document's measurements and one integer whose bit i says
that rule i failed.  A policy is a named, versioned set of rules, stored as a bit
mask: a document is rejected when ``failures & mask`` is not 0.  Changing a policy
or asking what one rule contributes therefore never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.text_arrays import TextSlice, Words, distinct_spans, split_words, sum_by_text, text_slices
from scrubjay.llm.work_tables import in_small_batches

WINDOW = 8
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_shouts",
)


@dataclass(frozen=True)
class Rule:
    """``fails`` is a condition on the measurements of one document."""

    name: str
    fails: Callable[[], Column]


#: The position of a rule is its bit. Append new rules; never reorder.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 20),
    Rule("repeated_windows", lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    Rule("symbols", lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words")),
    Rule("repeated_lines", lambda: (F.col("n_dup_lines") > 3) & (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))),
    Rule("word_length", lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))),
    Rule("capitals", lambda: 10 * F.col("n_upper_words") > 5 * F.col("n_words")),
    Rule("exclamations", lambda: 10 * F.col("n_shouts") > 5 * F.col("n_words")),
)
BASE_RULES = ("few_words", "repeated_windows")


@dataclass(frozen=True)
class Policy:
    """Rules that reject a document. Publish a changed set under a new version."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return mask_of(self.rules)


def mask_of(names: tuple[str, ...]) -> int:
    bits = {rule.name: 1 << i for i, rule in enumerate(RULES)}
    return sum(bits[name] for name in dict.fromkeys(names))


POLICIES = {
    ("prose", 1): Policy("prose", 1, BASE_RULES),
    ("prose", 2): Policy("prose", 2, tuple(rule.name for rule in RULES)),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_LOWER = np.zeros(256, bool)
_LOWER[ord("a") : ord("z") + 1] = True


def _repeated_window_words(words: Words, n_texts: int) -> np.ndarray:
    """Per text, the words inside any window of eight words that the text holds at least twice."""
    keys, whole = words.windows(WINDOW)
    at = np.flatnonzero(whole)
    keys = keys[at] ^ (words.text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return np.zeros(n_texts, np.int64)
    # Equal fingerprints only pick the windows that are then compared word by word.
    suspects = at[np.isin(keys, np.unique(repeated))]
    content = np.column_stack([words.text[suspects], words.code[suspects[:, None] + np.arange(WINDOW)]]).astype(np.int32)
    rows = pa.Array.from_buffers(pa.binary(4 * content.shape[1]), len(content), [None, pa.py_buffer(np.ascontiguousarray(content))])
    same = rows.dictionary_encode().indices.to_numpy()
    suspects = suspects[np.bincount(same)[same] > 1]
    steps = np.zeros(len(words.code) + 1, np.int64)
    np.add.at(steps, suspects, 1)
    np.add.at(steps, suspects + WINDOW, -1)
    return sum_by_text(np.cumsum(steps)[:-1] > 0, words.first)


def _repeated_lines(part: TextSlice, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines with a word, and those of them equal to an earlier line."""
    breaks = np.flatnonzero(part.data == 0x0A)
    start = np.union1d(part.bounds[:-1], breaks + 1)
    start = start[start < len(part.data)]
    end = np.append(start[1:], len(part.data))
    line_break = part.data[end - 1] == 0x0A
    text = np.searchsorted(part.bounds, start, side="right") - 1
    end = end - line_break
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[filled], end[filled], text[filled]
    _, code = distinct_spans(part, start, end)
    n = len(part)
    lines = np.bincount(text, minlength=n)
    different = np.unique(text.astype(np.int64) << 32 | code) >> 32
    return lines, lines - np.bincount(different, minlength=n)


def measure_slice(part: TextSlice) -> dict[str, np.ndarray]:
    words = split_words(part)
    per_text = lambda flags: sum_by_text(flags, part.bounds)
    has = lambda table: np.add.reduceat(np.append(table[part.data], False), words.start, dtype=np.int64)[: len(words.start)] if len(words.start) else np.zeros(0, np.int64)
    upper, lower = has(_UPPER), has(_LOWER)
    shouts = part.data[words.end - 1] == ord("!") if len(words.end) else np.zeros(0, bool)
    lines, repeated_lines = _repeated_lines(part, words)
    solid = np.zeros(len(part.data) + 1, np.int8)
    np.add.at(solid, words.start, 1)
    np.add.at(solid, words.end, -1)
    in_word = np.cumsum(solid[:-1], dtype=np.int8).astype(bool)
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(in_word & ((part.data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[part.data]),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": _repeated_window_words(words, len(part)),
        "n_lines": lines,
        "n_upper_words": sum_by_text((upper >= 2) & (lower == 0), words.first),
        "n_shouts": sum_by_text(shouts, words.first),
    }


def measure(texts: pa.Array) -> pa.Array:
    """One struct of ``MEASURES`` for each text."""
    parts = [measure_slice(part) for part in text_slices(texts)]
    columns = [np.concatenate([p[name] for p in parts]).astype(np.int64) if parts else np.zeros(0, np.int64) for name in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))


def measurements(text: Column) -> Column:
    """A struct of ``MEASURES`` for every text."""
    kind = "struct<" + ",".join(f"{name}:bigint" for name in MEASURES) + ">"

    def measured(texts: pa.Array) -> pa.Array:
        return measure(texts)

    return F.arrow_udf(measured, kind).asNondeterministic()(text)


def build_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the measurements and the bits of the failed rules (``failures``), one row per document.

    A NULL text measures as an empty one: no words, so it fails ``few_words``.
    Repeated rows are measured each on its own; an empty table gives an empty ledger.
    Other columns of ``docs``, whatever their names, play no part.
    """
    measured = in_small_batches(docs).select(F.col(id_col), measurements(F.col(text_col)).alias("_measured"))
    return with_failures(measured.select(id_col, "_measured.*"))


def with_failures(measured: DataFrame) -> DataFrame:
    bits = [F.when(rule.fails(), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failures", total.cast("long"))


def passes(policy: Policy, failures: Column | None = None) -> Column:
    """Whether a ledger row satisfies the policy."""
    failures = F.col("failures") if failures is None else failures
    return failures.bitwiseAND(F.lit(policy.mask)) == 0


def keep_documents(docs: DataFrame, policy: Policy, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that satisfy the policy, with all their columns."""
    row = in_small_batches(docs).select(F.struct("*").alias("_row"), measurements(F.col(text_col)).alias("_measured"))
    judged = with_failures(row.select("_row", "_measured.*"))
    return judged.filter(passes(policy)).select("_row.*")


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule contributes to a policy: documents it fails, and those that only it rejects.

    Documents are first counted by their failure bits, at most one row for each
    combination of rules, so the ablation of every rule comes from one small table.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failures")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rules = [F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).cast("long").alias("bit")) for r in policy.rules]
    each = patterns.select("failures", "n", F.explode(F.array(*rules)).alias("r"))
    failed = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule"),
    )
