"""Collocations: phrases of two to five words that occur together more often than their parts suggest.

Texts are stored in chunks of one language.  Rabin-Karp fingerprints of word
groups come from prefix polynomials, computed for a whole chunk at once.

1. Each chunk counts its single words and pairs, with a pointer to one occurrence
   of each.  A shuffle adds up the counts by fingerprint.
2. Back in the chunks, three words are counted where both pairs in them are
   frequent, since no others can be frequent.
3. One pointer of each frequent group is followed to the text, and only these
   phrases are written out.  Longer ones are counted there by their text, where
   all groups of three words in them are frequent.

Phrases with one fingerprint are told apart: within a chunk by their words, across
chunks by a second hash, and each is read from the text by a pointer of its own.

A phrase never crosses a mark, a line end or a document.  A null text counts as
empty and a null language as ``und``.  Repeated rows count each time, and other
columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwash.session import new_work_dir
from trackwash.sources.tables import read_table

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
# A phrase is left out if a longer one has at least this share of its occurrences.
ABSORBED_PERCENT = 100
CHUNK_BYTES = 8 << 20
# Marks and line ends all become one mark between blanks, which no word can hold.
MARK = b"."
CLEANED = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", MARK * 10 + b" ")
BASE = 0x9E3779B97F4A7C15
CHUNKS = "lang string, n_words long, size long, text binary"
POINTERS = "fingerprint long, second int, words int, times long, chunk long, place int"


class Chunk:
    """The words of a stretch of text in one language, and fingerprints of any group of them."""

    def __init__(self, lang: str, data: bytes):
        self.words = [MARK, *data.split(), MARK]
        numbers = {word: number for number, word in enumerate(dict.fromkeys(self.words))}
        self.ids = np.array(list(map(numbers.__getitem__, self.words)), np.int64)
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(word, seed) for word in numbers]), np.uint64).reshape(-1, 2)
        powers, self._inverse = (
            np.cumprod(np.full(len(self.ids), base, np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64))
        )
        self._prefixes = [np.append(np.uint64(0), np.cumsum(half[self.ids] * powers)) for half in hashes.T]
        self._marks = np.append(0, np.cumsum(self.ids == 0))

    def places(self, words: int) -> np.ndarray:
        """Where groups of so many words start that no mark cuts."""
        return np.flatnonzero(self._marks[words:] == self._marks[:-words])

    def fingerprints(self, places: np.ndarray, words: int, which: int = 0) -> np.ndarray:
        prefix = self._prefixes[which]
        return ((prefix[places + words] - prefix[places]) * self._inverse[places]).view(np.int64)

    def going_on(self, known: pa.Array, short: int, words: int) -> np.ndarray:
        """Where groups of ``words`` start in which all groups of ``short`` words equal one at a ``known`` place."""
        places, known = self.places(short), known.to_numpy().astype(np.int64)
        equal = np.zeros(len(self.words), bool)
        equal[places[np.isin(self.fingerprints(places, short), self.fingerprints(known, short))]] = True
        last = words - short
        return np.flatnonzero(np.logical_and.reduce([equal[k : len(equal) - last + k] for k in range(last + 1)]))

    def counted(self, chunk: int, places: np.ndarray, words: int) -> pa.RecordBatch:
        """``POINTERS`` of the groups at the places, one row for equal groups."""
        prints = self.fingerprints(places, words)
        order = np.argsort(prints, kind="stable")
        prints, places = prints[order], places[order]
        new = prints[1:] != prints[:-1]
        for k in range(words):
            ids = self.ids[places + k]
            new |= ids[1:] != ids[:-1]
        first = np.flatnonzero(np.append(True, new)) if len(places) else places
        times, places = np.diff(np.append(first, len(places))), places[first]
        second = (self.fingerprints(places, words, 1) >> 32).astype("i4")
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[first]), pa.array(second), pa.array(np.full(len(first), words, "i4")), pa.array(times),
             pa.array(np.full(len(first), chunk)), pa.array(places.astype("i4"))],
            ["fingerprint", "second", "words", "times", "chunk", "place"],
        )


def _cut_texts(documents: DataFrame, chunk_bytes: int) -> DataFrame:
    """``CHUNKS``: lower-cased texts of one language, compressed and cut at a mark near ``chunk_bytes``."""

    def row(lang: str, data: bytes) -> pa.RecordBatch:
        n_words = len(data.split()) - data.count(MARK)
        columns = [pa.array([lang]), pa.array([n_words]), pa.array([len(data)]), pa.array([pa.compress(data, "zstd", asbytes=True)])]
        return pa.RecordBatch.from_arrays(columns, ["lang", "n_words", "size", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, bytearray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
                data = waiting.setdefault(lang, bytearray())
                data += (text.as_py() or b"").lower().translate(CLEANED).replace(MARK, b" . ") + b" . "
                while len(data) >= chunk_bytes:
                    end = data.find(b" . ", chunk_bytes - 3) + 3
                    yield row(lang, bytes(data[:end]))
                    del data[:end]
            if sum(map(len, waiting.values())) >= 8 * chunk_bytes:
                yield from (row(lang, bytes(data)) for lang, data in waiting.items())
                waiting.clear()
        yield from (row(lang, bytes(data)) for lang, data in waiting.items() if data)

    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(cut, CHUNKS)


def _in_chunks(chunks: DataFrame, work: Callable[..., Iterator[pa.RecordBatch]], columns: str) -> DataFrame:
    """``work`` on each chunk, with its other columns as arguments."""

    def open_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: column[k] for name, column in zip(batch.schema.names, batch.columns)}
                data = pa.decompress(row.pop("text").as_buffer(), row.pop("size").as_py(), "zstd", asbytes=True)
                lang = row.pop("lang").as_py()
                yield from work(Chunk(lang, data), lang, row.pop("chunk").as_py(), **row)

    return chunks.drop("n_words").mapInArrow(open_each, columns)


def _frequent(pointers: DataFrame, min_count: int) -> DataFrame:
    """The pointers whose fingerprint is frequent over all chunks."""
    total = F.sum("times").over(Window.partitionBy("fingerprint"))
    return pointers.withColumn("total", total).where(F.col("total") >= min_count).drop("total")


def frequent_phrases(documents: DataFrame, folder: str, min_count: int = MIN_COUNT, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``lang, phrase, words, times, n`` for ``lang, text``: phrases of one to five words, and the language's number of words.

    Tables on the way go to ``folder``.
    """
    spark = documents.sparkSession

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def count_short(chunk: Chunk, lang: str, number: int) -> Iterator[pa.RecordBatch]:
        for words in (1, 2):
            yield chunk.counted(number, chunk.places(words), words)

    def count_threes(chunk: Chunk, lang: str, number: int, pairs: pa.ListScalar) -> Iterator[pa.RecordBatch]:
        yield chunk.counted(number, chunk.going_on(pairs.values, 2, 3), 3)

    def read(chunk: Chunk, lang: str, number: int, pointers: pa.ListScalar, threes: pa.ListScalar) -> Iterator[pa.RecordBatch]:
        found = list(zip(*(column.to_pylist() for column in pointers.values.flatten()))) if pointers.is_valid else []
        if threes.is_valid:
            for words in range(4, LONGEST + 1):
                longer = chunk.counted(number, chunk.going_on(threes.values, 3, words), words)
                found += zip(*(longer.column(name).to_pylist() for name in ("place", "words", "times")))
        phrases = pa.array([b" ".join(chunk.words[place : place + words]) for place, words, _ in found], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), phrases.cast(pa.string()),
             pa.array([words for _, words, _ in found], pa.int32()), pa.array([times for *_, times in found], pa.int64())],
            ["lang", "phrase", "words", "times"],
        )

    chunks = store(_cut_texts(documents, chunk_bytes).withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    short = store(_frequent(_in_chunks(chunks, count_short, POINTERS), min_count), "short")
    pairs = short.where("words = 2").groupBy("chunk").agg(F.collect_list("place").alias("pairs"))
    threes = store(_frequent(_in_chunks(chunks.join(pairs, "chunk"), count_threes, POINTERS), min_count), "threes")
    groups = short.union(threes).groupBy("fingerprint", "second", "words").agg(
        F.sum("times").alias("times"), F.min(F.struct("chunk", "place")).alias("at")
    ).where(F.col("times") >= min_count)
    pointers = groups.groupBy("at.chunk").agg(F.collect_list(F.struct("at.place", "words", "times")).alias("pointers"))
    marked = pointers.join(threes.groupBy("chunk").agg(F.collect_list("place").alias("threes")), "chunk", "full")
    phrases = _in_chunks(chunks.join(marked, "chunk"), read, "lang string, phrase string, words int, times long")
    counts = phrases.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times")).where(F.col("times") >= min_count)
    return store(counts.join(chunks.groupBy("lang").agg(F.sum("n_words").alias("n")), "lang"), "phrases")


def score_cuts(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, words, a, l, r, n, score`` of phrases of two words or more, by the cut where they hold together least.

    ``l`` and ``r`` count the parts before and after the cut; the score is 1000 times
    the count over what independent parts would have, without its fraction.
    """
    cuts = phrases.where("words > 1").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    parts = phrases.select("lang", "phrase", "times")
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    exact = "(1000 * cast(times as decimal(16, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))"
    weakest = cuts.groupBy("lang", "phrase", "words", "times", "n").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "words", F.col("times").alias("a"), "cut.l", "cut.r", "n", "cut.score")


def without_absorbed(phrases: DataFrame, percent: int = ABSORBED_PERCENT) -> DataFrame:
    """Without phrases that lie in a longer one with ``percent`` of their count ``a`` or more."""
    split = phrases.where("words > 2").withColumn("parts", F.split("phrase", " "))
    inner = "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(parts, i, n), ' '))))"
    longer = split.select("lang", F.explode(F.expr(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left")
    return kept.where(F.expr(f"longer is null or 100 * longer < {percent} * a")).drop("longer")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language."""
    folder = new_work_dir(documents.sparkSession, "phrases")
    kept = without_absorbed(score_cuts(frequent_phrases(documents, folder, min_count)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    return collocations(read_table(spark, folder, "documents"))
