"""Token-id files: texts as Huffman-coded ids in document order, written and read in parallel.

A file set is a Parquet folder of blocks.  A block holds consecutive documents: their
ids' bit stream, its bit-offset checkpoints, the number of ids of each document, and
where the block stands among all ids.  ``codes`` beside it holds the code lengths,
which are all a reader needs to rebuild the canonical codes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from scrubjay.llm import huffman
from scrubjay.llm.text_arrays import TextSlice, distinct_spans, split_words, text_slices
from scrubjay.llm.work_tables import in_small_batches, stored

END_ID = 0
#: Pieces of text, and bytes of them, whose ids a worker remembers; it starts anew beyond.
MAX_REMEMBERED, MAX_REMEMBERED_BYTES = 1_000_000, 20_000_000
#: A noncharacter that stands between pieces handed to the tokenizer together, and how many these are.
BETWEEN, AT_ONCE = "\ufdd0", 50
#: White space other than the separators of words, or the start of a special token: what stands around these matters.
_OTHER_SPACE = [*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_UNSAFE = re.compile("[" + "".join(map(chr, _OTHER_SPACE)) + r"]|<\|")

MARKS = ".,;:!?*#$%&)"
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK[list(MARKS.encode())] = True


def cut_at_marks(part: TextSlice, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of the pieces, cut where a punctuation mark follows a letter, so that a word is the same with and without it."""
    cut = np.flatnonzero(_LETTER[part.data[:-1]] & _MARK[part.data[1:]]) + 1
    cut = cut[part.bounds[np.searchsorted(part.bounds, cut)] != cut]
    start, end = (np.sort(np.concatenate([side, cut]), kind="stable") for side in (start, end))
    return start, end, np.searchsorted(part.bounds, start, side="right") - 1


def text_units(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of pieces that a byte-level tokenizer encodes alike wherever they stand.

    Such a tokenizer splits at white space: a single space goes with the word after it,
    the last other white-space character before a word stands alone, and the rest of
    the run stays together.
    """
    words = split_words(part)
    spaced = (words.start > part.bounds[words.text]) & (part.data[words.start - 1] == 0x20) if len(words.start) else np.zeros(0, bool)
    start = words.start - spaced
    previous = np.append(0, words.end[:-1]) if len(start) else start
    new_text = np.append(True, words.text[1:] != words.text[:-1]) if len(start) else spaced
    previous = np.where(new_text, part.bounds[words.text], previous)
    single = ~spaced & (start > previous)
    filled = words.first[1:] > words.first[:-1]
    tail = part.bounds[:-1].copy()
    tail[filled] = words.end[words.first[1:][filled] - 1]
    texts = np.arange(len(part))
    starts = np.concatenate([previous, (start - 1)[single], start, tail])
    ends = np.concatenate([start - single, start[single], words.end, part.bounds[1:]])
    owner = np.concatenate([words.text, words.text[single], words.text, texts])
    some = ends > starts
    starts, ends, owner = starts[some], ends[some], owner[some]
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order], owner[order]


class TextEncoder:
    """Ids of texts as the tokenizers library gives them, each distinct piece of text encoded once."""

    def __init__(self, definition: str):
        self._definition, self._tokenizer = definition, Tokenizer.from_str(definition)
        own, splitter = self._tokenizer.get_added_tokens_decoder().values(), self._tokenizer.pre_tokenizer
        self._cuts_at_marks = bool(splitter) and all(splitter.pre_tokenize_str("a" + mark)[0][1] == (0, 1) for mark in MARKS) and not any(
            re.search(f"[A-Za-z][{re.escape(MARKS)}]", token.content) for token in own)
        # A special token splits a text before any other rule sees it, so each piece is encoded as if it stood alone.
        self._tokenizer.add_special_tokens([AddedToken(BETWEEN, normalized=False)])
        self._between = self._tokenizer.token_to_id(BETWEEN)
        self._drops_space = not self._encode(" ")
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._bytes = 0
        self._begin, self._length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool, self._filled = np.zeros(1 << 20, np.uint32), 0

    @cached_property
    def _unchanged(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _encode(self, text: str) -> list[int]:
        tokenizer = self._unchanged if BETWEEN in text else self._tokenizer
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and how many each has.  One call for many short texts takes half the time of a call for each."""
        parts = []
        for i in range(0, len(texts), AT_ONCE):
            joined = BETWEEN.join([*texts[i : i + AT_ONCE], ""])
            if joined.count(BETWEEN) == len(texts[i : i + AT_ONCE]):
                parts.append(np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32))
            else:
                parts += [np.array([*self._encode(text), self._between], np.uint32) for text in texts[i : i + AT_ONCE]]
        ids = np.concatenate(parts)
        ends = np.flatnonzero(ids == self._between)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _learn(self, pieces: list[bytes]) -> None:
        texts = [piece.decode() for piece in pieces]
        ids, length = self._encode_pieces(texts)
        while self._filled + len(ids) > len(self._pool):
            self._pool = np.append(self._pool, np.zeros(len(self._pool), np.uint32))
        self._pool[self._filled : self._filled + len(ids)] = ids
        begin = self._filled + np.cumsum(length) - length
        self._filled += len(ids)
        # A length of -1 marks a piece that must be encoded with its surroundings.
        if not self._drops_space and _UNSAFE.search("".join(texts)):
            length[[bool(_UNSAFE.search(t)) for t in texts]] = -1
        self._known.update(zip(pieces, range(len(self._length), len(self._length) + len(pieces)), strict=True))
        self._bytes += sum(map(len, pieces))
        self._begin, self._length = np.append(self._begin, begin), np.append(self._length, length)

    def _units(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The remembered piece and the text of every piece of a slice; new pieces are encoded."""
        if self._drops_space:
            words = split_words(part)
            start, end, owner = words.start, words.end, words.text
        else:
            start, end, owner = text_units(part)
        if self._cuts_at_marks:
            start, end, owner = cut_at_marks(part, start, end)
        pieces, each = distinct_spans(part, start, end)
        if len(self._known) > MAX_REMEMBERED or self._bytes > MAX_REMEMBERED_BYTES:
            self._forget()
        if new := [piece for piece in pieces if piece not in self._known]:
            self._learn(new)
        return np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))[each], owner

    def lengths(self, part: TextSlice) -> np.ndarray:
        """Number of ids of each text of a slice, without an end mark."""
        unit, owner = self._units(part)
        length = self._length[unit]
        whole = np.unique(owner[length < 0])
        out = np.bincount(owner, weights=np.maximum(length, 0), minlength=len(part)).astype(np.int64)
        texts = [part.data[part.bounds[i] : part.bounds[i + 1]].tobytes().decode() for i in whole]
        out[whole] = [len(self._encode(text)) for text in texts]
        return out

    def ids(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, ``END_ID`` after each text, and the number of ids of each text."""
        unit, owner = self._units(part)
        data = part.data.tobytes()
        length = self._length[unit]
        whole = np.unique(owner[length < 0])
        length = np.where(np.isin(owner, whole), 0, length)
        per_text = np.bincount(owner, weights=length, minlength=len(part)).astype(np.int64)
        before = np.cumsum(length) - length
        ids = self._pool[np.repeat(self._begin[unit] - before, length) + np.arange(int(length.sum()))]
        texts = [data[part.bounds[i] : part.bounds[i + 1]].decode() for i in whole]
        for i, own in zip(whole[::-1].tolist(), map(self._encode, texts[::-1]), strict=True):
            ids = np.insert(ids, int(per_text[:i].sum()), np.array(own, np.uint32))
            per_text[i] = len(own)
        return np.insert(ids, np.cumsum(per_text), np.uint32(END_ID)), per_text + 1


@lru_cache(2)
def text_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def token_length(text: Column, tokenizer_file: str) -> Column:
    """Number of ids of each text, without an end mark; 0 for NULL."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def counted(texts: pa.Array) -> pa.Array:
        parts = [text_encoder(definition).lengths(part) for part in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())

    return F.arrow_udf(counted, "bigint").asNondeterministic()(text)


def _tokenized(docs: DataFrame, definition: str) -> DataFrame:
    """Blocks of consecutive documents in id order, with their plain ids (``raw``)."""
    small = Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            docs_of_batch, row = batch.column("doc_id"), 0
            for part in text_slices(batch.column("text")):
                ids, per_text = text_encoder(definition).ids(part)
                yield pa.record_batch({
                    "part": pa.array([partition], pa.int32()), "before": pa.array([before], pa.int64()),
                    "doc_ids": pa.array([docs_of_batch[row : row + len(part)].to_pylist()], pa.list_(pa.int64())),
                    "n_ids": pa.array([per_text], pa.list_(pa.int64())), "wide": pa.array([not small]),
                    "raw": pa.array([ids.astype("<u2" if small else "<u4").tobytes()], pa.binary()),
                })
                before += len(ids)
                row += len(part)

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(tokenize, "part int, before bigint, doc_ids array<bigint>, n_ids array<bigint>, wide boolean, raw binary")


def _raw_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for raw, wide in zip(batch.column("raw"), batch.column("wide").to_pylist(), strict=True):
        yield np.frombuffer(raw.as_buffer(), "<u4" if wide else "<u2")


def _id_counts(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _raw_ids(batch):
                own = np.bincount(ids, minlength=len(total))
                own[: len(total)] += total
                total = own
        some = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(some, pa.int64()), "n": pa.array(total[some], pa.int64())})

    # At most one row for each entry of the vocabulary.
    rows = blocks.select("wide", "raw").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text, ``END_ID`` after each, to a new folder in ascending order of ``id_col``.

    A NULL text counts as empty, so it has the end id alone.  Rows of one id stand
    together in an open order.  Other columns are not written.  ``tokenizer_file`` is
    the JSON file of a byte-level tokenizer without a prefix space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    plain = in_small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = stored(_tokenized(plain, definition), "plain-ids")
    lengths = huffman.code_lengths(_id_counts(blocks))
    codes = huffman.canonical_codes(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [huffman.encode(ids, lengths, codes) for ids in _raw_ids(batch)]
            kept = {name: batch.column(name) for name in ("part", "before", "doc_ids", "n_ids")}
            yield pa.record_batch(kept | {
                "offsets": pa.array([offsets for _, offsets in coded], pa.list_(pa.int64())),
                "payload": pa.array([payload for payload, _ in coded], pa.binary()),
            })

    spark = docs.sparkSession
    kind = "part int, before bigint, doc_ids array<bigint>, n_ids array<bigint>, offsets array<bigint>, payload binary"
    blocks.mapInArrow(encode, kind).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(lengths.tolist(),)], "lengths array<int>").write.parquet(f"{path}/codes")


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids`` of every document of a file set.

    ``start`` is the number of ids of all documents before it; the checksum is over
    the ids as little-endian 32-bit integers.
    """
    lengths = np.array(spark.read.parquet(f"{path}/codes").first()["lengths"])
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # One number for each written partition.
    begins, total = {}, 0
    for row in sizes.orderBy("part").collect():
        begins[row["part"]] = total
        total += row["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for block in batch.to_pylist():
                n = np.array(block["n_ids"], np.int64)
                found = huffman.decode(block["payload"], block["offsets"], int(n.sum()), table).astype("<u4")
                ends = np.cumsum(n)
                own = [found[a:b] for a, b in zip(ends - n, ends, strict=True)]
                columns = {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": pa.array(begins[block["part"]] + block["before"] + ends - n, pa.int64()),
                    "n_tokens": pa.array(n, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64()),
                }
                yield pa.record_batch(columns | ({"ids": pa.array(own, pa.list_(pa.int64()))} if ids else {}))

    kind = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * ids
    return in_small_batches(blocks).mapInArrow(decode, kind)
