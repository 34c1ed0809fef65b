"""Words and word windows of many texts at once, as NumPy arrays over Arrow buffers.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return.  Those separators are single bytes in UTF-8, so a text
can be split without decoding it.  Equal words of a slice share a ``code``, found
by comparing their bytes.  Between slices and workers words are compared by a 64-bit
fingerprint: among a billion different words a pair agrees with a chance of about 3%.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2_000_000

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 5


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class TextSlice:
    """Consecutive texts: their joined bytes and where each one begins (one entry more than texts)."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts in order, in slices of about ``max_bytes``; one longer text is a slice of its own. NULL reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1
        end = min(n, max(row + 1, end))
        yield TextSlice(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def distinct_spans(part: TextSlice, start: np.ndarray, end: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The different contents of the spans and, for each span, which of them it has.  Spans ascend, aren't empty and don't overlap."""
    steps = np.zeros(len(part.data) + 1, np.int8)
    steps[start] += 1
    steps[end] -= 1
    inside = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    offsets = np.append(0, np.cumsum(end - start))
    spans = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(part.data[inside])])
    coded = spans.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()


@dataclass
class Words:
    """Words of a slice of texts, in order."""

    part: TextSlice
    text: np.ndarray  # the text each word belongs to
    start: np.ndarray  # first byte
    end: np.ndarray  # byte after the last
    first: np.ndarray  # for each text, its first word; one entry more than texts

    @cached_property
    def _contents(self) -> tuple[list[bytes], np.ndarray]:
        return distinct_spans(self.part, self.start, self.end)

    @property
    def distinct(self) -> list[bytes]:
        """The different words of the slice."""
        return self._contents[0]

    @property
    def code(self) -> np.ndarray:
        """Which of the different words each word is."""
        return self._contents[1]

    @cached_property
    def hash(self) -> np.ndarray:
        """64-bit fingerprints, the same in every slice and worker."""
        return np.fromiter(map(xxh3_64_intdigest, self.distinct), np.uint64, len(self.distinct))[self.code]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of the windows of ``size`` words that begin at each word, and which of them lie in one text."""
        n = len(self.text)
        out = np.zeros(n, np.uint64)
        whole = np.zeros(n, bool)
        if n >= size:
            acc = np.zeros(n - size + 1, np.uint64)
            for k in range(size):
                acc = acc * np.uint64(_BASE) + self.hash[k : n - size + 1 + k]
            out[: n - size + 1] = mix(acc)
            whole[: n - size + 1] = self.text[size - 1 :] == self.text[: n - size + 1]
        return out, whole


def split_words(part: TextSlice) -> Words:
    """The words of every text of the slice."""
    solid = ~SEPARATOR[part.data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = part.bounds[1:-1]
    edges = edges[edges < len(solid)]
    begins[edges] = solid[edges]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    inner = edges[edges > 0]
    ends[inner - 1] = solid[inner - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    first = np.searchsorted(start, part.bounds)
    text = np.repeat(np.arange(len(part)), np.diff(first))
    return Words(part, text, start, end, first)


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one for each byte or word) between consecutive bounds."""
    running = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=running[1:])
    return np.diff(running[bounds])
