"""Passages that stand in several documents, found by short pieces they have in common.

A copied passage may sit anywhere in a text, so the pieces are not cut at line breaks
but where the content says so.  Every run of ``REACH`` neighbouring eight-word shingles
is a band of one MinHash row: its smallest fingerprint.  A shingle that is the smallest
of any run is an anchor, and the same words have the same anchors in every document.
Documents that share an anchor are compared word by word around it, and the stretch
counts as repeated when it is long enough and enough of its words agree.

Each document meets the earliest one with the same anchor.  Where that one shares only
a common line, all documents with the anchor meet once more by whole windows of 50
words around it, so a longer passage of two later documents is found too.  Repeated
stretches are clustered by connected components and the earliest of a cluster stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.components import connected_components
from scrubjay.llm.text_arrays import Words, mix, split_words, text_slices
from scrubjay.llm.work_tables import in_small_batches, stored

#: Fewest neighbouring words that count as agreeing.
SHINGLE = 5
SIMILARITY = 0.8
MIN_WORDS = 50
#: Words of an anchor.
ANCHOR = 8
#: Any 20 equal words in a row hold the same anchor; a passage of 60 words with two edits has such a run.
REACH = 20 - ANCHOR + 1
#: Words compared before and after an anchor that was met elsewhere; a repeated passage has its next anchor well within them.
MARGIN = 2 * MIN_WORDS
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over the ``size`` values from each position on; shorter at the end."""
    out, span = values.copy(), 1
    while span < size:
        step = min(span, size - span)
        out[:-step] = pick(out[:-step], out[step:]) if step < len(out) else out[:-step]
        span += step
    return out


def anchor_places(words: Words, shingles: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Words at which an anchor begins, in texts long enough for a passage."""
    n = len(shingles)
    if n < MIN_WORDS:
        return np.zeros(0, np.int64)
    least = _sliding(shingles, REACH, np.minimum)
    inside = np.zeros(n, bool)
    last = REACH + ANCHOR - 2
    inside[: n - last] = words.text[last:] == words.text[: n - last]
    least = np.where(inside, least, np.uint64(0))
    # A shingle is an anchor if it is the smallest of any full run that holds it.
    best = _sliding(least[::-1], REACH, np.maximum)[::-1]
    chosen = whole & (best == shingles) & (shingles > 0) & (np.diff(words.first) >= MIN_WORDS)[words.text]
    chosen[1:] &= shingles[1:] != shingles[:-1]
    return np.flatnonzero(chosen)


def anchors(texts: pa.Array) -> pa.Array:
    """For each text the list of its anchors: ``word`` (position of the first word) and ``key``."""
    counts, places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for part in text_slices(texts):
        words = split_words(part)
        shingles, whole = words.windows(ANCHOR)
        at = anchor_places(words, shingles, whole)
        counts.append(np.bincount(words.text[at], minlength=len(part)))
        places.append(at - words.first[words.text[at]])
        keys.append(shingles[at])
    ends = pa.array(np.append(0, np.cumsum(np.concatenate(counts))), pa.int32())
    columns = [pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(keys).view(np.int64))]
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, names=["word", "key"]))


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for part in text_slices(texts):
        words = split_words(part)
        out += np.split(words.hash, words.first[1:-1])
    return out


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def common_passages(own: np.ndarray, other: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of ``own`` (first word, word after the last) that repeat ``other`` at one of the offsets.

    Agreeing runs of at least a shingle are joined over gaps of up to a shingle.
    A stretch counts from ``MIN_WORDS`` words on, ``SIMILARITY`` of them agreeing.
    """
    agree = np.zeros(len(own), bool)
    for offset in offsets:
        low, high = max(0, offset), min(len(own), len(other) + offset)
        start, end = _runs(own[low:high] == other[low - offset : high - offset])
        for s, e in zip(start + low, end + low, strict=True):
            if e - s >= SHINGLE:
                agree[s:e] = True
    start, end = _runs(agree)
    if not len(start):
        return []
    apart = start[1:] - end[:-1] > SHINGLE
    start, end = start[np.append(True, apart)], end[np.append(apart, True)]
    matched = np.append(0, np.cumsum(agree))
    good = (end - start >= MIN_WORDS) & (matched[end] - matched[start] >= SIMILARITY * (end - start))
    return list(zip(start[good].tolist(), end[good].tolist(), strict=True))


def surroundings(texts: pa.Array, places: pa.Array) -> pa.Array:
    """For each text its stretches of words around the listed places: the first ``word`` and 32-bit fingerprints."""
    out = []
    for hashes, at in zip(_word_hashes(texts), places.to_pylist(), strict=True):
        near = np.zeros(len(hashes), bool)
        for word in at:
            near[max(0, word - MARGIN) : word + ANCHOR + MARGIN] = True
        start, end = _runs(near)
        out.append([{"word": int(s), "hashes": hashes[s:e].astype(np.uint32).tobytes()} for s, e in zip(start, end, strict=True)])
    return pa.array(out, pa.list_(pa.struct([("word", pa.int32()), ("hashes", pa.binary())])))


def _laid_out(stretches: list[dict], blank: int) -> np.ndarray:
    """The stretches at their places in the text, with ``blank`` for the words between them."""
    parts = [(s["word"], np.frombuffer(s["hashes"], np.uint32)) for s in stretches]
    words = np.full(max((at + len(part) for at, part in parts), default=0), blank, np.uint64)
    for at, part in parts:
        words[at : at + len(part)] = part
    return words


def _compare(left: pa.Array, right: pa.Array, seeds: pa.Array) -> pa.Array:
    """For each pair the stretches ``found`` and the leader's places that lie in none of them (``missed``)."""
    out = []
    for own, other, places in zip(left.to_pylist(), right.to_pylist(), seeds.to_pylist(), strict=True):
        pairs = np.array(sorted((p["word"], p["leader_word"]) for p in places), np.int64)
        # The two blanks are no fingerprints and differ, so words that were left out never agree.
        found = common_passages(_laid_out(own, 1 << 32), _laid_out(other, 1 << 33), np.unique(pairs[:, 0] - pairs[:, 1]))
        rows, missed = [], np.ones(len(pairs), bool)
        for start, end in found:
            inside = (pairs[:, 0] >= start) & (pairs[:, 0] < end)
            if inside.any():
                word, leader_word = pairs[inside][0].tolist()
                rows.append({"word": start, "n_words": end - start, "seed": word, "leader_seed": leader_word})
            missed &= ~inside
        out.append({"found": rows, "missed": np.unique(pairs[missed, 1]).tolist()})
    stretch = pa.struct([(name, pa.int32()) for name in ("word", "n_words", "seed", "leader_seed")])
    return pa.array(out, pa.struct([("found", pa.list_(stretch)), ("missed", pa.list_(pa.int32()))]))


def passage_windows(stretches: pa.Array, places: pa.Array) -> pa.Array:
    """For each text the windows of ``MIN_WORDS`` words that hold a listed place: first ``word`` and ``key``.

    One key stands for all words of the window, another for its first and last
    ``SHINGLE`` words, which an edit between them leaves alone.
    """
    out = []
    for own, at in zip(stretches.to_pylist(), places.to_pylist(), strict=True):
        words = _laid_out(own, 1 << 32)
        n = len(words) - MIN_WORDS + 1
        if n < 1:
            out.append([])
            continue
        at = np.array(at, np.int64)
        start = np.unique(at[:, None] - np.arange(MIN_WORDS - ANCHOR + 1))
        start = start[(start >= 0) & (start < n)]
        window = words[start[:, None] + np.arange(MIN_WORDS)]
        whole, ends = np.zeros(len(start), np.uint64), np.ones(len(start), np.uint64)
        for k in range(MIN_WORDS):
            whole = mix(whole * _STEP + window[:, k])
            if k < SHINGLE or k >= MIN_WORDS - SHINGLE:
                ends = mix(ends * _STEP + window[:, k])
        keys = np.concatenate([whole, ends]).view(np.int64)
        out.append([{"word": w, "key": k} for w, k in zip(np.tile(start, 2).tolist(), keys.tolist(), strict=True)])
    return pa.array(out, pa.list_(pa.struct([("word", pa.int32()), ("key", pa.int64())])))


def _anchor_column(text: Column) -> Column:
    def cut(texts: pa.Array) -> pa.Array:
        return anchors(texts)

    return F.arrow_udf(cut, "array<struct<word:int,key:bigint>>")(text)


def _surroundings_column(text: Column, places: Column) -> Column:
    def cut(texts: pa.Array, at: pa.Array) -> pa.Array:
        return surroundings(texts, at)

    return F.arrow_udf(cut, "array<struct<word:int,hashes:binary>>")(text, places)


def _passage_column(left: Column, right: Column, seeds: Column) -> Column:
    def compared(a: pa.Array, b: pa.Array, places: pa.Array) -> pa.Array:
        return _compare(a, b, places)

    kind = "struct<found:array<struct<word:int,n_words:int,seed:int,leader_seed:int>>,missed:array<int>>"
    return F.arrow_udf(compared, kind).asNondeterministic()(left, right, seeds)


def _window_column(around: Column, places: Column) -> Column:
    def keyed(stretches: pa.Array, at: pa.Array) -> pa.Array:
        return passage_windows(stretches, at)

    return F.arrow_udf(keyed, "array<struct<word:int,key:bigint>>")(around, places)


def _met(keyed: DataFrame) -> DataFrame:
    """Pairs ``id, leader`` with the places (``seeds``) of the keys they share; ``leader`` is the earliest with a key.

    A leader that has a key at further places is paired with itself.
    """
    # Both the leaders and the join below read this one shuffle. The join would add the filter to its side alone and so undo that.
    keyed = keyed.filter("id IS NOT NULL AND key IS NOT NULL").repartition("key")
    leaders = keyed.groupBy("key").agg(F.min(F.struct("id", "word")).alias("first"), F.max("id").alias("last")).filter("first.id < last")
    met = keyed.join(leaders, "key").filter("id > first.id OR word > first.word")
    seed = F.struct("word", F.col("first.word").alias("leader_word"))
    return met.groupBy("id", F.col("first.id").alias("leader")).agg(F.collect_set(seed).alias("seeds"))


def _compared(pairs: DataFrame, needed: DataFrame) -> DataFrame:
    """``id, leader, found, missed`` for the pairs of different documents."""
    both = pairs.filter("id != leader").join(needed.withColumnRenamed("around", "left"), "id").join(
        needed.select(F.col("id").alias("leader"), F.col("around").alias("right")), "leader"
    )
    return both.select("id", "leader", _passage_column(F.col("left"), F.col("right"), F.col("seeds")).alias("c")).select("id", "leader", "c.*")


def _met_again(pairs: DataFrame, compared: DataFrame, needed: DataFrame) -> DataFrame:
    """Pairs that share a window of ``MIN_WORDS`` words around an anchor whose leader was unlike one of its documents."""
    unlike = compared.select("leader", F.explode("missed").alias("leader_word")).distinct()
    members = pairs.select("id", "leader", F.inline("seeds")).join(unlike, ["leader", "leader_word"]).select("id", "word")
    members = members.unionByName(unlike.select(F.col("leader").alias("id"), F.col("leader_word").alias("word")))
    places = members.groupBy("id").agg(F.collect_set("word").alias("places"))
    windows = needed.join(places, "id").select("id", F.explode(_window_column(F.col("around"), F.col("places"))).alias("w"))
    return _met(windows.select("id", "w.word", "w.key"))


def _repeats(docs: DataFrame) -> DataFrame:
    """Stretches ``word, n_words`` of ``id`` that stand in the earlier document ``leader`` too."""
    cut = in_small_batches(docs).select("id", F.explode(_anchor_column(F.col("text"))).alias("p"))
    pairs = stored(_met(cut.select("id", "p.word", "p.key")), "anchor-pairs")
    met_places = pairs.select("id", F.explode("seeds.word").alias("word")).unionByName(
        pairs.select(F.col("leader").alias("id"), F.explode("seeds.leader_word").alias("word"))
    )
    places = stored(met_places.groupBy(F.col("id").alias("place_id")).agg(F.collect_set("word").alias("places")), "anchor-places")
    # Whole texts meet only their own places; what is compared between documents are the words around these.
    around = docs.join(places, F.col("id") == F.col("place_id")).select("id", _surroundings_column(F.col("text"), F.col("places")).alias("around"))
    needed = stored(around.dropDuplicates(["id"]), "passage-surroundings")
    compared = stored(_compared(pairs, needed), "compared-passages")
    again = _compared(stored(_met_again(pairs, compared, needed), "window-pairs"), needed)
    found = compared.select("id", "leader", F.inline("found")).unionByName(again.select("id", "leader", F.inline("found")))
    return stored(found.distinct(), "repeats")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every passage of at least 50 words that stands in more than one document, one row for each place.

    ``word`` and ``n_words`` tell where it stands, ``first_id`` and ``first_word``
    name its cluster by the earliest place, and ``removed`` is false at that place
    alone.  Documents that share nothing have no row; neither have NULL, empty and
    shorter texts.  Repetition within one text, or in rows of the same id, is not
    looked at.  Other columns play no part.
    """
    repeats = _repeats(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    place = lambda doc, word: F.struct(F.col(doc).alias("id"), F.col(word).alias("word"))
    links = repeats.select(place("id", "seed").alias("a"), place("leader", "leader_seed").alias("b"))
    clusters = connected_components(links)
    copies = repeats.withColumn("node", place("id", "seed")).join(clusters, "node")
    copies = stored(
        copies.groupBy("id", "component").agg(F.min("word").alias("word"), F.max(F.col("word") + F.col("n_words")).alias("end")), "passages"
    )
    removed = copies.select(
        F.col("id").alias(id_col), "word", (F.col("end") - F.col("word")).alias("n_words"),
        F.col("component.id").alias("first_id"), F.col("component.word").alias("first_word"), F.lit(True).alias("removed"),
    )
    kept = removed.groupBy("first_id", "first_word").agg(F.max("n_words").alias("n_words")).select(
        F.col("first_id").alias(id_col), F.col("first_word").alias("word"), "n_words", "first_id", "first_word", F.lit(False).alias("removed")
    )
    return removed.unionByName(kept)


def cut_passages(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """The texts without the listed stretches of words; what stands between the other words stays."""
    out = []
    stretches = cuts.to_pylist()
    for part in text_slices(texts):
        words = split_words(part)
        for i in range(len(part)):
            begin, end = part.bounds[i], part.bounds[i + 1]
            keep = np.ones(end - begin, bool)
            first, after = words.first[i], words.first[i + 1]
            for c in stretches[len(out)] or ():
                a, b = first + c["word"], min(first + c["word"] + c["n_words"], after)
                stop = words.start[b] if b < after else end
                keep[words.start[a] - begin : stop - begin] = False
            out.append(part.data[begin:end][keep].tobytes().decode())
    return pa.array(out, pa.string())


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size_col: str = "n_chars") -> DataFrame:
    """``docs`` with each repeated passage left only where it stands first; documents with no word left go.

    The other columns stay as they are, but a column ``size_col`` gets the length of a shortened text.
    """
    repeats = _repeats(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    cuts = stored(repeats.groupBy("id").agg(F.collect_set(F.struct("word", "n_words")).alias("cuts")), "cuts")

    def cut(texts: pa.Array, where: pa.Array) -> pa.Array:
        return cut_passages(texts, where)

    # The row travels as one value, so that none of its columns can clash with a name used here.
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row")).join(cuts, "id", "left")
    whole = rows.filter("cuts is null").select("row.*")
    shortened = rows.filter("cuts is not null").withColumn("text", F.arrow_udf(cut, "string").asNondeterministic()(F.col("row")[text_col], "cuts"))
    shortened = shortened.filter(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    new = {text_col: F.col("text")} | ({size_col: F.length("text").cast(dict(docs.dtypes)[size_col])} if size_col in docs.columns else {})
    return whole.unionByName(shortened.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]))
