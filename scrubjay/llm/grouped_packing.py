"""Documents in as few fixed-size sequences as possible, by linear grouping.

Lengths are whole numbers up to the capacity, so a histogram describes the whole corpus.
Large pieces are sorted and cut into groups of equally many, each rounded up to its
longest.  With so few sizes, the best mix of sequence layouts is a small linear program,
solved by generating layouts as they pay off.  Pieces of the real lengths then take their
group's places, and small pieces fill the gaps, the tightest gap first.

The plan speaks of runs of equally filled sequences, so its size follows the number of
different lengths and not the corpus.  Tasks then look up each piece's place in it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.llm.text_arrays import text_slices
from scrubjay.llm.token_files import text_encoder
from scrubjay.llm.work_tables import in_small_batches, stored

CAPACITY = 2048
#: Groups of large pieces. Where large begins depends on the corpus, so the best of these shares of the capacity is taken.
GROUPS, LARGE = 60, (1 / 8, 1 / 4, 1 / 3, 1 / 2)
#: By how much the mix of layouts may exceed the least possible number of sequences.
SLACK = 0.001


def best_layout(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put into one sequence so that their values add up to the most."""
    best, last = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        options = np.full((len(sizes), capacity + 1), -np.inf)
        for i, size in enumerate(sizes):
            options[i, size:] = best[: capacity + 1 - size] + values[i]
        pick = options.argmax(axis=0)
        gain = options[pick, np.arange(capacity + 1)]
        last.append(np.where(gain > best + 1e-12, pick, -1))
        best = np.maximum(best, gain)
    layout, room = np.zeros(len(sizes), np.int64), capacity
    for pick in reversed(last):
        if pick[room] >= 0:
            layout[pick[room]] += 1
            room -= sizes[pick[room]]
    return layout


def best_layouts(sizes: np.ndarray, demand: np.ndarray, capacity: int, steps: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Layouts (one column each) and how often to use them, as fractions, so that the fewest sequences meet the demand.

    The simplex method with a knapsack for the next layout.  The best layout's value
    bounds what is still to be gained, so it ends within ``SLACK`` of the optimum, or
    after ``steps`` with what it has, which meets the demand too.
    """
    layouts = np.diag(capacity // sizes).astype(float)
    used = demand / np.diag(layouts)
    for _ in range(steps):
        values = np.linalg.solve(layouts.T, np.ones(len(sizes)))
        new = best_layout(sizes, values, capacity)
        if values @ new <= 1 + SLACK:
            break
        change = np.linalg.solve(layouts, new.astype(float))
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        layouts[:, ratio.argmin()] = new
        used = np.maximum(np.linalg.solve(layouts, demand.astype(float)), 0)
    return layouts.astype(np.int64), used


class Plan:
    """Where the pieces of each length go.

    A slot places ``each`` pieces of one length into every sequence of a run, from
    ``offset`` on: ``length, first_piece, each, first_sequence, offset``.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.slots: list[tuple[int, int, int, int, int]] = []
        self._placed = np.zeros(capacity + 1, np.int64)
        self._gaps: list[int] = []
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def _open(self, first: int, n: int, gap: int) -> None:
        if n and gap:
            if gap not in self._runs:
                self._runs[gap] = []
                insort(self._gaps, gap)
            self._runs[gap].append((first, n))

    def new_run(self, lengths: list[int], n: int) -> None:
        """``n`` new sequences that hold these lengths."""
        offset = 0
        for length in sorted(set(lengths)):
            each = lengths.count(length)
            self._put(length, each, self.sequences, n, offset)
            offset += each * length
        self._open(self.sequences, n, self.capacity - offset)
        self.sequences += n

    def _put(self, length: int, each: int, first: int, n: int, offset: int) -> None:
        self.slots.append((length, int(self._placed[length]), each, first, offset))
        self._placed[length] += each * n

    def fill(self, length: int, n: int) -> None:
        """Put ``n`` pieces of one length where they leave the smallest gaps, as many as fit in each; then into new sequences."""
        while n:
            at = bisect_left(self._gaps, length)
            if at == len(self._gaps):
                self._open(self.sequences, -(-n // (self.capacity // length)), self.capacity)
                self.sequences += -(-n // (self.capacity // length))
                continue
            gap = self._gaps[at]
            first, size = self._runs[gap].pop()
            if not self._runs[gap]:
                del self._runs[gap], self._gaps[at]
            each = min(gap // length, n)
            filled = min(size, n // each)
            self._put(length, each, first, filled, self.capacity - gap)
            self._open(first, filled, gap - each * length)
            self._open(first + filled, size - filled, gap)
            n -= each * filled


def _groups(lengths: np.ndarray, counts: np.ndarray, groups: int) -> list[deque]:
    """Runs ``[length, n]``, longest first, cut into groups of about equally many pieces."""
    target = -(-int(counts.sum()) // groups)
    out, room = [deque()], target
    for length, n in zip(lengths[::-1].tolist(), counts[::-1].tolist(), strict=True):
        while n:
            if not room:
                out.append(deque())
                room = target
            part = min(n, room)
            out[-1].append([length, part])
            n, room = n - part, room - part
    return [g for g in out if g]


def _take(group: deque, n: int) -> list[int]:
    """The next ``n`` lengths of a group."""
    taken = []
    while len(taken) < n:
        part = min(n - len(taken), group[0][1])
        taken += [group[0][0]] * part
        group[0][1] -= part
        if not group[0][1]:
            group.popleft()
    return taken


def plan_sequences(counts: np.ndarray, groups: int = GROUPS, large: tuple[float, ...] = LARGE) -> Plan:
    """The plan with the fewest sequences for ``counts[n]`` pieces of each length n; the last length is the capacity."""
    return min((_plan(counts, groups, share) for share in large), key=lambda plan: plan.sequences)


def _plan(counts: np.ndarray, groups: int, large: float) -> Plan:
    capacity = len(counts) - 1
    plan = Plan(capacity)
    if counts[capacity]:
        plan.new_run([capacity], int(counts[capacity]))
    lengths = np.flatnonzero(counts)
    lengths = lengths[(lengths > 0) & (lengths < capacity)]
    big = lengths[lengths > large * capacity]
    cut = _groups(big, counts[big], groups) if len(big) else []
    # Groups that are rounded up to one size are one.
    rounded: dict[int, deque] = {}
    for group in cut:
        rounded.setdefault(group[0][0], deque()).extend(group)
    if rounded:
        sizes, waiting = np.array(list(rounded)), list(rounded.values())
        demand = np.array([sum(n for _, n in group) for group in waiting])
        for layout, times in zip(*(lambda a, x: (a.T, np.floor(x + 1e-6).astype(np.int64)))(*best_layouts(sizes, demand, capacity)), strict=True):
            left, parts = int(times), [(i, int(k)) for i, k in enumerate(layout) if k]
            while left and all(sum(n for _, n in waiting[i]) >= k for i, k in parts):
                # As many equal sequences as the next length of every group allows, at least one of mixed lengths.
                equal = max(1, min([left, *(waiting[i][0][1] // k for i, k in parts)]))
                lengths_here = [length for i, k in parts for length in _take(waiting[i], k)]
                for i, k in parts:
                    if equal > 1:
                        waiting[i][0][1] -= k * (equal - 1)
                        if not waiting[i][0][1]:
                            waiting[i].popleft()
                plan.new_run(lengths_here, equal)
                left -= equal
        for group in waiting:
            for length, n in group:
                plan.fill(length, n)
    for length in lengths[lengths <= large * capacity][::-1].tolist():
        plan.fill(length, int(counts[length]))
    return plan


def _occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value stood before in the array."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.searchsorted(ordered, ordered)
    out = np.empty(len(values), np.int64)
    out[order] = np.arange(len(values)) - first
    return out


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", ids: bool = False
) -> DataFrame:
    """Every row's text as token ids with an end id 0, cut only where it is longer than ``capacity``.

    One row for each piece: ``id_col``, ``piece`` (from 0), ``start`` (ids of the text
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers)
    and, if asked for, the ``ids``.  A NULL text counts as empty and has the end id
    alone.  Repeated rows are texts of their own; other columns play no part.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in text_slices(batch.column("text")):
                tokens, n = text_encoder(definition).ids(part)
                tokens = tokens.astype("<u4")
                pieces = -(-n // capacity)
                owner = np.repeat(np.arange(len(n)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, n[owner] - start)
                begin = (np.cumsum(n) - n)[owner] + start
                own = [tokens[a:b] for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                columns = {
                    "id": batch.column("id").take(pa.array(row + owner)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                    "length": pa.array(length), "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64()),
                }
                yield pa.record_batch(columns | ({"ids": pa.array(own, pa.list_(pa.int64()))} if ids else {}))
                row += len(part)

    plain = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = f"id {dict(plain.dtypes)['id']}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<bigint>" * ids
    return plain.mapInArrow(cut, kind).withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence that each is in (``sequence_id``) and its place there (``offset``).

    ``length`` must lie between 1 and ``capacity``.  Sequences are filled from offset 0
    without gaps.  Input columns named ``sequence_id`` or ``offset`` are replaced.
    Pieces of one length are interchangeable, so each is numbered among those of its
    length; the histogram of lengths is all that leaves the cluster.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, before = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            if len(length) and (length.min() < 1 or length.max() > capacity):
                raise ValueError(f"a piece's length is not between 1 and {capacity}")
            numbers = before[length] + _occurrences(length)
            before += np.bincount(length, minlength=capacity + 1)
            yield batch.append_column("_part", pa.array(np.full(len(length), partition, np.int32))).append_column("_number", pa.array(numbers))

    kept = pieces.drop("sequence_id", "offset")
    kind = ", ".join([f"`{name}` {kind}" for name, kind in kept.dtypes] + ["_part int", "_number bigint"])
    numbered = stored(kept.mapInArrow(number, kind), "numbered-pieces")
    sizes = numbered.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    histogram = sizes.groupBy("length").agg(F.sum("_n").alias("n")).toPandas()
    counts = np.zeros(capacity + 1, np.int64)
    counts[histogram["length"]] = histogram["n"]
    slots = np.array(sorted(plan_sequences(counts).slots), np.int64).reshape(-1, 5)

    def place(length: pa.Array, n: pa.Array) -> pa.Array:
        length, n = length.to_numpy(), n.to_numpy()
        # Slots are sorted by length and first piece; one number stands for both.
        order = lambda a, b: a * (counts.max() + 1) + b
        slot = slots[np.searchsorted(order(slots[:, 0], slots[:, 1]), order(length, n), side="right") - 1]
        further = n - slot[:, 1]
        columns = [pa.array(slot[:, 3] + further // slot[:, 2]), pa.array(slot[:, 4] + further % slot[:, 2] * length)]
        return pa.StructArray.from_arrays(columns, names=["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    placed = numbered.join(earlier, ["length", "_part"]).withColumn(
        "_place", F.arrow_udf(place, "struct<sequence_id:bigint,offset:bigint>")("length", F.col("_number") + F.col("_earlier"))
    )
    return placed.select(*kept.columns, "_place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and all ``ids`` of each sequence, joined from packed pieces that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
