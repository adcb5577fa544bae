"""Language identification with unigram models over the pieces of a public vocabulary.

Every language has a probability for each piece.  A word can be written as
pieces in many ways; the forward algorithm sums the probabilities of all of
them, so no single segmentation has to be chosen.  A text's likelihood is the
product over its words, and its language the one that makes it likeliest.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.llm.lattice import BLANK, LONGEST_WORD, Lattice, load_pieces, load_tree, pieces_path
from trackwash.sources.tables import read_table

UNDETERMINED = "und"
# Added to the count of every piece, so that a piece not seen in a language stays possible.
PRIOR_COUNT = 0.5
_WORDS = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    """Lower-case runs of letters with the vocabulary's mark of a word's start, long ones cut."""
    # The pattern also takes numerals such as fractions, which are no letters.
    found = [BLANK + w for w in _WORDS.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))] if text else []
    if any(len(w) > LONGEST_WORD for w in found):
        found = [w[a : a + LONGEST_WORD] for w in found for a in range(0, len(w), LONGEST_WORD)]
    return found


def _slices(batch: pa.RecordBatch, rows: int = 2000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def count_pieces(labelled: DataFrame, vocabulary: str) -> DataFrame:
    """``lang, piece, n``: how often each piece occurs in the texts of each language.

    Occurrences overlap: a piece counts wherever it is part of some segmentation.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, totals = load_tree(vocabulary), defaultdict(Counter)
        for rows in (part for batch in batches for part in _slices(batch)):
            words = defaultdict(Counter)
            for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
                words[lang].update(_words(text))
            for lang, counts in words.items():
                lattice = Lattice(tree, list(counts))
                times = np.repeat(np.fromiter(counts.values(), "i8", len(counts)), lattice.sizes + 1)
                for edges in lattice.edges.T:
                    found = edges >= 0
                    n = np.bincount(edges[found], times[found]).astype("i8")
                    totals[lang].update(dict(zip(np.flatnonzero(n).tolist(), n[n > 0].tolist())))
        for lang, counts in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.int32()),
                 pa.array(list(counts.values()), pa.int64())],
                ["lang", "piece", "n"],
            )

    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    return rows.mapInArrow(count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Piece probabilities of each language; its size is bounded by vocabulary times languages."""

    def __init__(self, counts: DataFrame, vocabulary: str):
        table = counts.toPandas()
        self.vocabulary = vocabulary
        self.languages = sorted(table["lang"].unique())
        n = np.full((len(load_pieces(vocabulary)), len(self.languages)), PRIOR_COUNT)
        n[table["piece"], np.searchsorted(self.languages, table["lang"])] += table["n"]
        self.unknown = PRIOR_COUNT / n.sum(axis=0)
        self.weights = n / n.sum(axis=0)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its share of the summed likelihoods; ``und`` and 0 without letters."""
        split = [_words(text) for text in texts]
        places = {w: i for i, w in enumerate(set().union(*split))}
        if not places or not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        lattice = Lattice(load_tree(self.vocabulary), list(places))
        logs = np.log(lattice.forward(self.weights, self.unknown)[lattice.starts + lattice.sizes])
        found = []
        for words in split:
            if not words:
                found.append((UNDETERMINED, 0.0))
                continue
            score = logs[list(map(places.__getitem__, words))].sum(axis=0)
            best = int(score.argmax())
            found.append((self.languages[best], float(1 / np.exp(score - score[best]).sum())))
        return found


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row with ``doc_id, text``; only the text decides."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in _slices(batch)):
            langs, scores = zip(*model.predict(rows.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows, with all their columns, whose texts have a language; all rows if the model knows none."""
    if not model.languages:
        return documents

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in _slices(batch)):
            found = model.predict(rows.column("text").to_pylist())
            yield rows.filter(pa.array([lang != UNDETERMINED for lang, _ in found], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def held_out() -> Column:
    """A quarter of the documents, by checksum of their ids; null ids are not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on(documents: DataFrame, vocabulary: str | None = None) -> LanguageModel:
    """A model of all documents that are labelled and not held out."""
    vocabulary = vocabulary or pieces_path()
    return LanguageModel(count_pieces(documents.where(~held_out()), vocabulary), vocabulary)


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    found = identify_languages(documents, train_on(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
