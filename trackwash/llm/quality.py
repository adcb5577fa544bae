"""Rules that reject low-quality texts.

Two base rules look for texts with few words and for texts that repeat
themselves.  The third compares a text's histograms with references: one of
character classes, one of common words.  The distance is Jensen-Shannon's, from
0 (equal shares) to 1 (nothing in common).  References are the shares in all
documents of a language, and the nearest language counts, so the rule needs no
label of the text it judges.  Short texts have ragged histograms and are judged
by the base rules alone.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.20
WINDOW = 5
# From so many words on a text's histograms are compared.
MIN_COMPARED_WORDS = 50
MAX_DISTANCE = 0.24

SYMBOLS = "#*$%&|<>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Frequent function words of the languages that references are kept for.
COMMON_WORDS = tuple(dict.fromkeys(
    # English
    "the of and to in a is that it for was on are as with by at be this from or an "
    # French
    "le la de et les des en un une du que qui dans pour est sur pas au plus ce "
    # German
    "der die und das den von zu mit sich ist im dem nicht ein eine auf als auch es "
    # Spanish
    "el los las y del se por con no su para como más al lo o".split()
))
_WORD_PLACES = {w: i for i, w in enumerate(COMMON_WORDS)}

LOWER, UPPER, DIGIT, SPACE, PUNCTUATION, SYMBOL, OTHER = range(7)


def _class_of(char: str) -> int:
    kind = unicodedata.category(char)
    if char in SYMBOLS or kind[0] == "S":
        return SYMBOL
    if char.isspace():
        return SPACE
    return {"Lu": UPPER, "Nd": DIGIT}.get(kind, {"L": LOWER, "P": PUNCTUATION}.get(kind[0], OTHER))


# The classes of the basic multilingual plane; what lies beyond is OTHER.
_CLASSES = np.array([*(_class_of(chr(c)) for c in range(0x10000)), OTHER], "u1")
BINS = 7 + len(COMMON_WORDS) + 1


def histograms(text: str, words: list[str]) -> np.ndarray:
    """Characters by class, then common words and all other words."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "u4")
    counts = np.zeros(BINS, "i8")
    counts[:7] = np.bincount(_CLASSES[np.minimum(codes, 0x10000)], minlength=7)
    common = Counter(map(_WORD_PLACES.get, words))
    counts[-1] = common.pop(None, 0)
    for place, n in common.items():
        counts[7 + place] = n
    return counts


def _shares(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    classes, words = counts[..., :7], counts[..., 7:]
    return (classes / np.maximum(classes.sum(axis=-1, keepdims=True), 1),
            words / np.maximum(words.sum(axis=-1, keepdims=True), 1))


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance of the shares p from each row of q: the root of the divergence in bits."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.maximum(parts.sum(axis=-1) / 2, 0))


def language_references(documents: DataFrame) -> np.ndarray:
    """Summed histograms of all documents with ``lang, text``, a row for each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(BINS, "i8"))
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                totals[lang] += histograms(text, _WORD.findall(text))
        for lang, counts in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * BINS), pa.array(range(BINS), pa.int32()), pa.array(counts)], ["lang", "bin", "n"]
            )

    labelled = documents.where("lang is not null and text is not null").select("lang", "text")
    table = labelled.mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    rows = table.toPandas().pivot(index="lang", columns="bin", values="n").sort_index()
    return rows.to_numpy("i8").reshape(-1, BINS)


def repeated_words(words: list[str]) -> int:
    """Words inside runs of WINDOW words that occur twice or more, the first time included."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = np.zeros(len(words) + 1, "i8")
    again = np.array([i for i, w in enumerate(windows) if times[w] > 1])
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


class QualityRules:
    """Measures texts and judges them against the references."""

    def __init__(self, references: np.ndarray):
        self.compares = len(references) > 0
        self.classes, self.words = _shares(references)

    def measure(self, text: str | None) -> dict:
        text = text or ""
        words = _WORD.findall(text)
        lines = [line for line in text.split("\n") if _WORD.search(line)]
        repeated = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeated > 100 * MAX_REPEATED_SHARE * len(words)
        distance = None
        if self.compares and len(words) >= MIN_COMPARED_WORDS:
            classes, common = _shares(histograms(text, words))
            distance = float((jensen_shannon(classes, self.classes) + jensen_shannon(common, self.words)).min() / 2)
        return {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(map(text.count, SYMBOLS)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated,
            "base_failed": failed,
            "kept": not failed and (distance is None or distance <= MAX_DISTANCE),
            "distance": distance,
        }


MEASURES = pa.schema([
    *((name, pa.int64()) for name in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("distance", pa.float64()),
])


def measure_quality(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Measures and verdict of every row with ``doc_id, text``; a null text has no words.

    ``distance`` is that from the nearest language, the mean of the distances of
    both histograms, and null for a text under MIN_COMPARED_WORDS.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pylist([{"doc_id": i} | rules.measure(t) for i, t in rows], schema=MEASURES)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, distance double",
    )


def keep_good(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """The rows, with all their columns, whose texts pass the rules."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([rules.measure(t)["kept"] for t in batch.column("text").to_pylist()], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, compared with the corpus's own languages."""
    documents = read_table(spark, folder, "documents")
    return measure_quality(documents, QualityRules(language_references(documents)))
