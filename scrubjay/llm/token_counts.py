"""Token counts under a byte-pair vocabulary, without producing any ids.

A word's merges are replayed on a linked list of symbols, a heap giving the
adjacent pair of lowest rank; the count is the number of first symbols less the
number of merges.  A text is cut into words at white space, which no token
crosses, and each worker merges a word only when it first meets it.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scrubjay.llm.text_arrays import Words, split_words, sum_by_text, text_slices

#: Words, and bytes of words, whose counts a worker remembers; it starts anew beyond.
MAX_REMEMBERED, MAX_REMEMBERED_BYTES = 1_000_000, 20_000_000


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left after all merges, lowest rank first and leftmost among equals."""
    n = count = len(symbols)
    symbols = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pair = lambda i: (symbols[i], symbols[after[i]])
    heap = [(ranks[p], i, p) for i in range(n - 1) if (p := pair(i)) in ranks]
    heapify(heap)
    while heap:
        _, i, expected = heappop(heap)
        j = after[i]
        # A symbol merged away is None; a pair changed since it was pushed is stale.
        if symbols[i] is None or j >= n or (symbols[i], symbols[j]) != expected:
            continue
        symbols[i] += symbols[j]
        symbols[j] = None
        count -= 1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] < n and (p := pair(k)) in ranks:
                heappush(heap, (ranks[p], k, p))
    return count


class WordCounter:
    """Token counts of words by the rules in a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model = rules["model"]
        merges = (tuple(m.split(" ", 1)) if isinstance(m, str) else tuple(m) for m in model["merges"])
        ranks = {pair: rank for rank, pair in enumerate(merges)}
        suffix = model.get("end_of_word_suffix") or ""
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        special = [re.escape(t["content"]) for t in rules["added_tokens"]]
        self._special = re.compile("|".join(special)) if special else None
        self._piece = lru_cache(1_000_000)(lambda piece: merged_length([*piece[:-1], piece[-1] + suffix], ranks))
        self._counts: dict[bytes, int] = {}
        self._bytes = 0

    def _plain(self, text: str) -> int:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return sum(self._piece(piece) for piece, _ in self._splitter.pre_tokenize_str(text) if piece)

    def count(self, word: str) -> int:
        """Tokens of a text without white space; a special token's string counts as one."""
        found = self._special.findall(word) if self._special else []
        if not found:
            return self._plain(word)
        return len(found) + sum(self._plain(part) for part in self._special.split(word) if part)

    def counts(self, words: Words) -> np.ndarray:
        """Tokens of each word of a slice."""
        if len(self._counts) > MAX_REMEMBERED or self._bytes > MAX_REMEMBERED_BYTES:
            self._counts, self._bytes = {}, 0
        known = self._counts
        for word in words.distinct:
            if word not in known:
                known[word] = self.count(word.decode())
                self._bytes += len(word)
        return np.fromiter(map(known.__getitem__, words.distinct), np.int64, len(words.distinct))[words.code]


@lru_cache(2)
def _counter(definition: str) -> WordCounter:
    return WordCounter(definition)


def count_texts(texts: pa.Array, definition: str) -> pa.Array:
    """``n_bytes`` and ``n_tokens`` of each text; NULL counts as empty."""
    counter, sizes, tokens = _counter(definition), [], []
    for part in text_slices(texts):
        words = split_words(part)
        sizes.append(np.diff(part.bounds))
        tokens.append(sum_by_text(counter.counts(words), words.first))
    columns = [pa.array(np.concatenate(c) if c else np.zeros(0, np.int64), pa.int64()) for c in (sizes, tokens)]
    return pa.StructArray.from_arrays(columns, names=["n_bytes", "n_tokens"])


def token_counts(text: Column, tokenizer_file: str) -> Column:
    """A struct of ``n_bytes`` (UTF-8) and ``n_tokens`` for every text, whatever its length; both 0 for NULL.

    ``tokenizer_file`` is the JSON file of a byte-pair tokenizer.  Executors get its
    content, so only the caller needs to reach it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def counted(texts: pa.Array) -> pa.Array:
        return count_texts(texts, definition)

    return F.arrow_udf(counted, "struct<n_bytes:bigint,n_tokens:bigint>").asNondeterministic()(text)
