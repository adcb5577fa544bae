"""Byte-pair encoding of whole texts to the ids of a rank file, and back.

A text is first cut into slices: words, numbers and marks, each with the blank
before it, English contractions, and white space.  Cutting needs no regular
expression.  Every code point has a class, and every class is a function from the
state before a character to the state after it.  Composing functions is
associative and there are few of them, so numpy composes those of many blocks of
text at once and then carries the state from block to block.

The bytes of all slices that are new are merged by rank together, one pair of each
slice at a time, and their ids are remembered.  The ids of a text come with the
byte at which each token starts, so that any part of it can be decoded.

A null text counts as empty and has no ids.  Repeated rows and null ids are
separate documents, and other columns are not read.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.llm.tokens import tokenizer_path
from trackwash.sources.tables import read_table

# Texts are cut together, with a code point between them that no text can hold.
BETWEEN = "\ud800"
BLOCK_CHARACTERS = 1 << 20
REMEMBERED_SLICES = 300_000
SHORT_SLICE = 200
NO_MERGE = 1 << 30
DECODED = "doc_id long, ids binary, decoded binary"

# Classes of characters.  White space is told apart by whether more white space (or nothing) follows.
BREAK, LETTER, NUMBER, OTHER, SPACES, LAST_BLANK, LAST_SPACE, SHORT_ENDING, LONG_ENDING = range(9)
# States: the last slice has ended, goes on with its own kind, or lacks letters of a contraction.
ENDED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, IN_SPACES, ONE_MORE, TWO_MORE = range(8)
# By class: the state after a character that starts a slice, and the states in which it starts none, with those after them.
STEPS = {
    BREAK: (ENDED, {}),
    LETTER: (IN_LETTERS, {IN_LETTERS: IN_LETTERS, AFTER_BLANK: IN_LETTERS, ONE_MORE: ENDED, TWO_MORE: ONE_MORE}),
    NUMBER: (IN_NUMBERS, {IN_NUMBERS: IN_NUMBERS, AFTER_BLANK: IN_NUMBERS}),
    OTHER: (IN_OTHERS, {IN_OTHERS: IN_OTHERS, AFTER_BLANK: IN_OTHERS}),
    SPACES: (IN_SPACES, {IN_SPACES: IN_SPACES}),
    LAST_BLANK: (AFTER_BLANK, {}),
    LAST_SPACE: (ENDED, {}),
    SHORT_ENDING: (ONE_MORE, {IN_OTHERS: IN_OTHERS, AFTER_BLANK: IN_OTHERS}),
    LONG_ENDING: (TWO_MORE, {IN_OTHERS: IN_OTHERS, AFTER_BLANK: IN_OTHERS}),
}
STARTS = np.array([state not in goes_on for _, goes_on in STEPS.values() for state in range(8)])


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the classes' functions compose to.

    The number of each class's function; the functions themselves, 8 states each;
    and for each function the number of it followed by every other.
    """
    steps = [tuple(goes_on.get(state, start) for state in range(8)) for start, goes_on in STEPS.values()]
    number = {step: i for i, step in enumerate(dict.fromkeys(steps))}
    pending = list(number)
    for f in pending:
        for step in steps:
            both = tuple(step[state] for state in f)
            if both not in number:
                number[both] = len(number)
                pending.append(both)
    following = [[number[tuple(g[state] for state in f)] for g in number] for f in number]
    return np.array([number[s] for s in steps], np.uint8), np.array(list(number), np.uint8).ravel(), np.array(following, np.uint8).ravel()


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Class by code point, from the Unicode version that the tiktoken library has."""
    import tiktoken

    classes = np.full(0x110000, OTHER, np.uint8)
    classes[ord(BETWEEN)] = BREAK
    single = {bytes([b]): b for b in range(256)}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACES, r"\s")):
        matches = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        classes[np.frombuffer(bytes(matches).decode().encode("utf-32-le"), "<u4")] = kind
    return classes


def _classes(points: np.ndarray) -> np.ndarray:
    """Class of each code point, by what follows it too."""
    classes = _character_classes()[points]
    after = np.append(classes[1:], BREAK)
    last = (classes == SPACES) & (after != SPACES) & (after != BREAK)
    classes[last] = np.where(points[last] == ord(" "), LAST_BLANK, LAST_SPACE)
    marks = np.flatnonzero(points[:-1] == ord("'"))
    one, two = points[marks + 1], points[np.minimum(marks + 2, len(points) - 1)]
    classes[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
    for first, second in ("re", "ve", "ll"):
        classes[marks[(one == ord(first)) & (two == ord(second))]] = LONG_ENDING
    return classes


def slice_starts(points: np.ndarray) -> np.ndarray:
    """Where the slices of a text, given as code points, start; ``BETWEEN`` is a slice of its own and ends the one before."""
    classes = _classes(points)
    step, states, following = _functions()
    # Column j holds block j, so that one step goes on in all blocks.
    height = int(len(classes) ** 0.5) + 1
    padded = np.full(height * -(-len(classes) // height), BREAK, np.uint8)
    padded[: len(classes)] = classes
    so_far = np.ascontiguousarray(step[padded].reshape(-1, height).T)
    functions = np.uint8(len(states) // 8)
    for above, row in pairwise(so_far):
        row[:] = following.take(above * functions + row)
    entry = [ENDED]
    for whole in so_far[-1].tolist():
        entry.append(int(states[whole * 8 + entry[-1]]))
    before = np.empty(so_far.shape, np.uint8)
    before[0] = entry[:-1]
    before[1:] = states.take(so_far[:-1] * np.uint8(8) + before[0])
    return np.flatnonzero(STARTS.take(padded * np.uint8(8) + before.T.ravel())[: len(classes)])


class BytePairs(dict):
    """The vocabulary of a rank file; as a dict it holds the ids (4 bytes each) of slices met before."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.words = [b""] * (max(self.ranks.values()) + 1)
        for word, rank in self.ranks.items():
            self.words[rank] = word
        self.lengths = np.array([len(word) for word in self.words])
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        # Every two tokens that together are one, as a single number, with the rank of that one.
        pairs = {
            self.ranks[word[:i]] * len(self.words) + self.ranks[word[i:]]: rank
            for word, rank in self.ranks.items() for i in range(1, len(word)) if word[:i] in self.ranks and word[i:] in self.ranks
        }
        self.pairs = np.array(sorted(pairs))
        self.pair_ranks = np.array([pairs[pair] for pair in self.pairs.tolist()])

    def _rank_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        pair = first * len(self.words) + second
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NO_MERGE)

    def merge(self, slices: list[bytes]) -> Iterator[bytes]:
        """The ids of each slice: the first pair of least rank is merged until no pair has one."""
        sizes = np.array([len(data) for data in slices])
        tokens = self.bytes[np.frombuffer(b"".join(slices), np.uint8)]
        owner = np.repeat(np.arange(len(slices)), sizes)
        ranks = np.append(self._rank_of(tokens[:-1], tokens[1:]), NO_MERGE)
        ranks[np.cumsum(sizes) - 1] = NO_MERGE
        done = []
        while len(tokens):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(owner))))
            whole = least == NO_MERGE
            done.append((owner[whole], tokens[whole]))
            at = np.flatnonzero((ranks == least) & ~whole)
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])] if len(at) else at
            tokens[at] = ranks[at]
            keep = ~whole
            keep[at + 1] = False
            ranks[at] = np.where(ranks[at + 1] == NO_MERGE, NO_MERGE, 0)
            place = np.cumsum(keep) - 1
            at, tokens, owner, ranks = place[at], tokens[keep], owner[keep], ranks[keep]
            for left in (at, at[at > 0] - 1):
                left = left[left + 1 < len(tokens)]
                together = owner[left] == owner[left + 1]
                ranks[left] = NO_MERGE
                left = left[together]
                ranks[left] = self._rank_of(tokens[left], tokens[left + 1])
            if len(ranks):
                ranks[-1] = NO_MERGE
        owner, tokens = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(owner, kind="stable")
        packed, ends = tokens[order].astype("<u4").tobytes(), np.cumsum(np.bincount(owner, minlength=len(slices))) * 4
        return (packed[a:b] for a, b in pairwise([0, *ends.tolist()]))

    def merge_long(self, data: bytes) -> bytes:
        """As ``merge`` for one long slice, with the pairs in a heap; those that have changed since are passed over."""
        n = len(data)
        end, start = list(range(1, n + 1)), list(range(-1, n))
        pairs = [(rank, i, i + 2) for i in range(n - 1) if (rank := self.ranks.get(data[i : i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, at, until = heappop(pairs)
            middle = end[at]
            if middle in (0, n) or end[middle] != until:
                continue
            end[at], end[middle] = until, 0
            if until < n:
                start[until] = at
            for a, b in ((start[at], until), (at, end[until] if until < n else 0)):
                if a >= 0 and b and (rank := self.ranks.get(data[a:b])) is not None:
                    heappush(pairs, (rank, a, b))
        found, at = [], 0
        while at < n:
            found.append(self.ranks[data[at : end[at]]])
            at = end[at]
        return np.array(found, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        joined = BETWEEN.join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        data = joined.encode("utf-8", "surrogatepass")
        widths = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        starts = (np.cumsum(widths) - widths)[slice_starts(points)].tolist()
        slices = [data[a:b] for a, b in pairwise([*starts, len(data)])]
        if len(self) > REMEMBERED_SLICES:
            self.clear()
        self[BETWEEN.encode("utf-8", "surrogatepass")] = b""
        new = {*slices} - self.keys()
        short = [data for data in new if len(data) <= SHORT_SLICE]
        if short:
            self.update(zip(short, self.merge(short)))
        long = {data: self.merge_long(data) for data in new if len(data) > SHORT_SLICE}
        found = [self.get(data) or long.get(data, b"") for data in slices] if long else list(map(self.__getitem__, slices))
        encoded, first = [], 0
        # An empty entry is the end of a text.
        for _ in texts:
            last = found.index(b"", first)
            encoded.append(b"".join(found[first:last]))
            first = last + 1
        return encoded


@lru_cache(maxsize=1)
def load_byte_pairs(path: str) -> BytePairs:
    """One vocabulary per worker process."""
    return BytePairs(path)


def _blocks(texts: Iterator[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _encoded(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    pairs = load_byte_pairs(ranks)
    for batch in batches:
        at = 0
        for block in _blocks(text.as_py() or "" for text in batch.column("text")):
            encoded, starts = pairs.encode(block), []
            for ids in encoded:
                lengths = pairs.lengths[np.frombuffer(ids, "<u4")]
                starts.append((np.cumsum(lengths) - lengths).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(block)), pa.array(encoded, pa.binary()), pa.array(starts, pa.binary())],
                ["doc_id", "ids", "starts"],
            )
            at += len(block)


def _decoded(batches: Iterator[pa.RecordBatch], ranks: str, first: int = 0, end: int | None = None) -> Iterator[pa.RecordBatch]:
    words = load_byte_pairs(ranks).words
    for batch in batches:
        texts = []
        for ids, starts in zip(batch.column("ids"), batch.column("starts")):
            ids, starts = (np.frombuffer(column.as_py(), "<u4") for column in (ids, starts))
            a = max(int(np.searchsorted(starts, first, "right")) - 1, 0)
            b = len(ids) if end is None else int(np.searchsorted(starts, end))
            skipped = first - int(starts[a]) if len(ids) else 0
            text = b"".join([words[i] for i in ids[a:b].tolist()])
            texts.append(text[skipped : None if end is None else max(skipped + end - first, 0)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"]
        )


def encode_texts(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids, starts`` for ``doc_id, text``.

    ``ids`` are the tokens by the rank file, ``starts`` the byte of the text at
    which each begins, both as unsigned little-endian 4-byte integers.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda batches: _encoded(batches, ranks), "doc_id long, ids binary, starts binary")


def decode_texts(tokens: DataFrame, ranks: str, first: int = 0, end: int | None = None) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes of each text from ``first`` to before ``end``; only their tokens are decoded."""
    return tokens.mapInArrow(lambda batches: _decoded(batches, ranks, first, end), DECODED)


def encode_and_decode(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids, decoded`` of whole texts, both ways in one worker and a block of texts at a time."""
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda batches: _decoded(_encoded(batches, ranks), ranks), DECODED)


def document_byte_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return its number of tokens and digests of both."""
    return encode_and_decode(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.tiktoken")).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
