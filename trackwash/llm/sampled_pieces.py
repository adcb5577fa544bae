"""Sampled segmentations of texts into pieces, reproducible by row key, and their lossless decoding.

A model that sees words cut in different ways learns to cope with any cut.
For each word the forward pass sums the weights of all ways to write what comes
before a character; walking back from the word's end, each piece is drawn in
proportion to the weights of the ways that end with it.  The draws come from a
hash of the row's key and the place in the text, so a row gets the same pieces
in every run and on every executor.

A blank becomes the vocabulary's word mark.  Characters that are no piece, and
word marks that stand in the text itself, are written as their UTF-8 bytes, so
decoding returns exactly the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.llm.lattice import BLANK, LONGEST_WORD, Lattice, load_pieces, load_tree, pieces_path
from trackwash.sources.tables import read_table

# Stands for a word mark of the text itself while texts are split; no vocabulary has it.
_LITERAL_MARK = "﷐"
_LONG_WORD = re.compile(f".{{1,{LONGEST_WORD}}}", re.DOTALL)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceSampler:
    """Draws segmentations; a piece's weight falls with its rank in the vocabulary (Zipf's law).

    ``sharpness`` is the power of the weights: higher values favour the likeliest segmentation.
    """

    def __init__(self, vocabulary: str, sharpness: float = 1.0):
        self.tree, pieces = load_tree(vocabulary), load_pieces(vocabulary)
        self.first_byte = pieces.index("<0x00>")
        ranks = np.maximum(np.arange(len(pieces)) - self.first_byte - 255, 1)
        self.weights = (1 / (ranks + 2.7)) ** sharpness
        self.weights /= self.weights.sum()
        self.unknown = self.weights.min() ** 1.5
        self.bytes = [p.replace(BLANK, " ").encode() for p in pieces]
        self.bytes[self.first_byte : self.first_byte + 256] = [bytes([b]) for b in range(256)]

    def encode(self, keys: list[int], texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; its key decides which segmentation it gets."""
        split = []
        for text in texts:
            first, *rest = (text or "").replace(BLANK, _LITERAL_MARK).split(" ")
            words = [*([first] if first else []), *(BLANK + w for w in rest)]
            if any(len(w) > LONGEST_WORD for w in words):
                words = [part for w in words for part in _LONG_WORD.findall(w)]
            split.append(words)
        places = {w: i for i, w in enumerate(set().union(*split))}
        if not places:
            return [np.zeros(0, "i4") for _ in texts]
        lattice = Lattice(self.tree, list(places))
        sums = lattice.forward(self.weights, self.unknown)

        # For every character the chances that the piece before it has 1, 2, ... characters, added up.
        chances = np.zeros(lattice.edges.shape)
        for depth in range(chances.shape[1]):
            at = np.flatnonzero(lattice.edges[:, depth] >= 0)
            chances[at + depth + 1, depth] = sums[at] * self.weights[lattice.edges[at, depth]]
        unknown = lattice.edges[:, 0] < 0
        unknown[lattice.starts + lattice.sizes] = False
        at = np.flatnonzero(unknown)
        chances[at + 1, 0] = sums[at] * self.unknown
        chances = np.cumsum(chances, axis=1)

        sizes = [len(words) for words in split]
        word = np.fromiter((places[w] for words in split for w in words), "i8", sum(sizes))
        nth = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seeds = mixed(np.array([(k or 0) & (1 << 64) - 1 for k in keys], "u8"))
        seeds = mixed(np.repeat(seeds, sizes) + nth.astype("u8") * np.uint64(0x9E3779B97F4A7C15))
        active, end = np.arange(len(word)), lattice.starts[word] + lattice.sizes[word]
        drawn = []
        while len(active):
            draw = mixed(seeds[active] + (end - lattice.starts[word[active]]).astype("u8")) >> np.uint64(11)
            draw = draw * 2.0**-53 * chances[end, -1]
            depth = np.minimum((draw[:, None] >= chances[end]).sum(axis=1), chances.shape[1] - 1)
            start = end - depth - 1
            pieces = lattice.edges[start, depth]
            drawn.append((active * 64 + start - lattice.starts[word[active]], np.where(pieces >= 0, pieces, -1 - lattice.codes[start])))
            more = start > lattice.starts[word[active]]
            active, end = active[more], start[more]
        order = np.concatenate([o for o, _ in drawn])
        by_place = np.argsort(order)
        ids, owner = np.concatenate([p for _, p in drawn])[by_place], order[by_place] // 64

        unknown = np.flatnonzero(ids < 0)
        written = [chr(-1 - c).replace(_LITERAL_MARK, BLANK).encode("utf-8", "surrogatepass") for c in ids[unknown].tolist()]
        times = np.ones(len(ids), "i8")
        times[unknown] = [len(b) for b in written]
        ids, owner = np.repeat(ids, times), np.repeat(owner, times)
        ids[ids < 0] = np.frombuffer(b"".join(written), "u1").astype("i8") + self.first_byte
        return np.split(ids.astype("i4"), np.searchsorted(owner, np.cumsum(sizes)[:-1]))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")


def sample_pieces(documents: DataFrame, vocabulary: str, sharpness: float = 1.0) -> DataFrame:
    """``doc_id, pieces, restored`` of every row with ``doc_id, text``.

    ``pieces`` are ids of the vocabulary; ``restored`` tells whether decoding
    them gave the text again.  A null or empty text has no pieces; a null id
    counts as 0; equal rows get equal pieces.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(vocabulary, sharpness)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = rows.column("text").to_pylist()
                ids = sampler.encode(rows.column("doc_id").to_pylist(), texts)
                restored = [sampler.decode(i) == (t or "") for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), lists, pa.array(restored)], ["doc_id", "pieces", "restored"]
                )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(sample, "doc_id long, pieces array<int>, restored boolean")


def sampled_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return sample_pieces(read_table(spark, folder, "documents"), pieces_path())
