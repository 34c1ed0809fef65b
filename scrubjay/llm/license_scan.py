"""Licences of files: what a file states itself, else what its nearest ancestor directory says.

Lines, paragraphs and whole headers that name a licence term are compared with titles, notices, standard
headers and full licence texts by the cosine of TF-IDF vectors.  Only words of the templates need a
measured frequency; any other word counts as the rarest possible.  Text around a licence doesn't
weaken it, because each paragraph and each run of them is compared by itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.licence_texts import TEMPLATES
from scrubjay.llm.work_tables import in_small_batches, stored

SIMILARITY = 0.8
TERMS = r"(?i)licen[sc]e|copyright|spdx|permission|redistribut|warrant|public domain|creative commons|\b[al]?gpl"
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.\-_].*)?$"

_WORD = re.compile(r"[^\W_]+")
_TERM = re.compile(TERMS)


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def statements(text: str) -> Iterator[str]:
    """The parts of a text that may state its licence.

    These are each line with a licence term, alone and with the line after it (titles often go on there); each
    paragraph with such a term; and each unbroken run of such paragraphs. Lines without
    a letter or digit, as in comment frames, separate paragraphs.
    """
    header: list[str] = []
    for filled, group in groupby(text.split("\n"), key=lambda line: _WORD.search(line) is not None):
        if not filled:
            continue
        lines = list(group)
        speaking = [i for i, line in enumerate(lines) if _TERM.search(line)]
        for i in speaking:
            yield lines[i]
            if i + 1 < len(lines):
                yield f"{lines[i]}\n{lines[i + 1]}"
        if speaking:
            header.append("\n".join(lines))
            if len(lines) > 2:
                yield header[-1]
        elif header:
            if len(header) > 1:
                yield "\n".join(header)
            header = []
    if len(header) > 1:
        yield "\n".join(header)


def _speaking_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    hits = pc.fill_null(pc.match_substring_regex(texts, TERMS), False)
    for i in pc.indices_nonzero(hits).to_pylist():
        yield i, texts[i].as_py()


def document_frequencies(files: DataFrame, words: list[str]) -> tuple[int, dict[str, int]]:
    """Number of lines with a licence term, and in how many of them each of the words stands."""
    wanted = set(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for _, text in _speaking_texts(batch.column("text")):
                for line in filter(_TERM.search, text.split("\n")):
                    found.update(wanted & set(_words(line)))
                    found[""] += 1
        yield pa.record_batch({"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    rows = files.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {row["word"]: row["n"] for row in rows}
    return counts.pop("", 0), counts


class LicenceMatcher:
    """Cosine of TF-IDF vectors between statements and templates."""

    def __init__(self, templates: Mapping[str, Sequence[str]], n: int, frequencies: Mapping[str, int]):
        self._n, self._frequencies = n, dict(frequencies)
        self._names: list[str] = []
        self._numbers: list[set[str]] = []
        self._weights: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for name, texts in templates.items():
            for text in texts:
                for word, weight in self._vector(text).items():
                    self._weights[word].append((len(self._names), weight))
                self._names.append(name)
                self._numbers.append({w for w in _words(text) if w.isdigit()})

    def _vector(self, text: str) -> dict[str, float]:
        weights = {w: c * (1 + math.log((1 + self._n) / (1 + self._frequencies.get(w, 0)))) for w, c in Counter(_words(text)).items()}
        size = math.sqrt(sum(x * x for x in weights.values())) or 1.0
        return {w: x / size for w, x in weights.items()}

    def best(self, statement: str) -> tuple[float, int, str]:
        """Similarity to the most similar template, how many different words the statement has, and the licence.

        Only templates whose numbers all stand in the statement count, so versions aren't mixed up.
        """
        scores, own = [0.0] * len(self._names), self._vector(statement)
        for word, weight in own.items():
            for template, other in self._weights.get(word, ()):
                scores[template] += weight * other
        fitting = ((round(s, 6), name) for s, name, numbers in zip(scores, self._names, self._numbers) if numbers <= own.keys())
        score, name = max(fitting, default=(0.0, ""))
        return score, len(own), name


def stated_licences(files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``path, licence, score`` of the files with a statement like a template.

    The most similar statement counts; of equally similar ones the one with the most different words.
    """
    n, frequencies = document_frequencies(files, [w for texts in templates.values() for t in texts for w in _words(t)])
    matcher = LicenceMatcher(templates, n, frequencies)

    def scan(texts: pa.Array) -> pa.Array:
        rows: list[dict | None] = [None] * len(texts)
        for i, text in _speaking_texts(texts):
            score, _, licence = max(map(matcher.best, statements(text)), default=(0.0, 0, ""))
            rows[i] = {"score": score, "licence": licence}
        return pa.array(rows, pa.struct([("score", pa.float64()), ("licence", pa.string())]))

    scanned = files.select("path", F.arrow_udf(scan, "struct<score:double,licence:string>").asNondeterministic()("text").alias("s"))
    return scanned.filter(F.col("s.score") >= similarity).select("path", "s.licence", "s.score")


def file_licences(
    files: DataFrame, path_col: str = "path", text_col: str = "text", templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> DataFrame:
    """``path_col, licence, score, licence_path`` for every distinct path of ``files``.

    ``licence_path`` is the file that states the licence: the file itself, or a licence
    file in its directory or the nearest one above.  All three are NULL where nothing
    is stated.  Of several licence files in a directory the most similar to its
    template speaks, then the first by path.  Paths are separated by ``/``; rows with a
    NULL path are left out, a NULL text states nothing, and an empty table gives an empty one.
    """
    plain = in_small_batches(files).select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).filter("path is not null")
    best = F.max_by(F.struct("licence", "score"), F.struct("score", "licence"))
    own = stored(stated_licences(plain, templates).groupBy("path").agg(best.alias("s")).select("path", "s.*"), "stated-licences")
    folder = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    speaking = own.filter(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
    folders = speaking.groupBy(folder(F.col("path")).alias("above")).agg(
        F.min_by(F.struct("licence", "score", F.col("path").alias("licence_path")), F.struct(-F.col("score"), F.col("path"))).alias("s")
    )
    paths = plain.select("path").distinct().withColumn("folder", folder(F.col("path")))
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    # Each directory looks up its ancestors once, however many files it holds.
    inherited = (
        paths.select("folder").distinct().select("folder", F.explode(F.array_distinct(ancestors)).alias("above"))
        .join(folders, "above").groupBy("folder").agg(F.max_by("s", F.length("above")).alias("s"))
    )
    stated = own.select("path", F.struct("licence", "score", F.col("path").alias("licence_path")).alias("own"))
    found = F.coalesce("own", "s")
    joined = paths.join(stated, "path", "left").join(inherited, "folder", "left").select("path", found.alias("f"))
    return joined.select(F.col("path").alias(path_col), "f.licence", "f.score", "f.licence_path")
