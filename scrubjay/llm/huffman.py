"""Canonical length-limited Huffman codes over NumPy arrays of ids."""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
#: Ids between two recorded bit offsets; a block is decoded from all its offsets side by side.
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code length, at most ``limit`` bits, of each id by package-merge; 0 for a count of 0.

    From the longest codes up, the cheapest items of a level are paired into packages
    for the next.  An id's length is the number of levels on which it is chosen.
    """
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit in codes of {limit} bits")
    out = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        out[used] = 1
        return out
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(limit):
        items = np.concatenate([leaves, packages])
        rank = np.argsort(items, kind="stable")
        levels.append(np.append(0, np.cumsum(rank < len(leaves))))
        items = items[rank]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    chosen = 2 * len(leaves) - 2
    for leaves_among_first in reversed(levels):
        n = leaves_among_first[chosen]
        out[order[:n]] += 1
        chosen = 2 * (chosen - n)
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: shorter codes first, equal lengths in order of the ids."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    own = lengths[order].astype(np.int64)
    # In units of the longest code, each code begins where the one before it ends.
    widths = np.int64(1) << (MAX_BITS - own)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = ((np.cumsum(widths) - widths) >> (MAX_BITS - own)).astype(np.uint64)
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream of the ids and the bit offset of every ``CHECKPOINT``-th of them."""
    size = lengths[ids]
    ends = np.cumsum(size)
    begins = ends - size
    if not len(ids):
        return b"", begins
    word = begins >> 5
    wide = codes[ids] << (64 - (begins & 31) - size).astype(np.uint64)
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    # A code lies in its own 32-bit word and perhaps the next; their bits never overlap, so sums join them.
    out = np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
    out[word[first]] = np.add.reduceat(wide >> np.uint64(32), first)
    out[word[first] + 1] += np.add.reduceat(wide & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], begins[::CHECKPOINT]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value of the next ``MAX_BITS`` bits, the id they begin with and its length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widths = np.int64(1) << (MAX_BITS - lengths[order].astype(np.int64))
    ids, sizes = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.uint8)
    ids[: widths.sum()] = np.repeat(order, widths)
    sizes[: widths.sum()] = np.repeat(lengths[order], widths)
    return ids, sizes


def decode(payload: bytes, offsets: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a bit stream."""
    ids, sizes = table
    data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
    ahead = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    at = np.array(offsets, np.int64)
    out = np.zeros((CHECKPOINT, len(at)), np.uint32)
    last = len(ahead) - 1
    for step in range(min(CHECKPOINT, n)):
        bits = (ahead[np.minimum(at >> 3, last)] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32)) & np.uint32((1 << MAX_BITS) - 1)
        out[step] = ids[bits]
        at += sizes[bits]
    return out.T.ravel()[:n]
