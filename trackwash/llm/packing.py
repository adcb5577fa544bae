"""Best-fit packing of documents into training sequences of a fixed capacity.

Documents longer than the capacity are cut; then whole lengths are packed, not
single documents.  How many pieces there are of each length fits in a table of
``capacity`` numbers, however large the corpus, and the packing is planned on
that table:

1. Pieces above a third of the capacity go at most two to a sequence: the
   longest is matched with the longest that fits beside it.
2. Shorter pieces, longest first, go where the least room remains that still
   holds them; a new sequence starts only where none has room.

The plan says for each length which ranks go to which sequences, and every
piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackwash.llm.tokens import load_tokenizer, tokenizer_path
from trackwash.session import new_work_dir
from trackwash.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids binary"


class Run(NamedTuple):
    """Pieces of one length, from rank ``first``, that fill consecutive sequences alike."""

    length: int
    first: int
    sequence: int
    per_sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces go, given how many there are of each length from 1 to the capacity."""
    left = {length: n for length, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    runs: list[Run] = []
    rooms: list[tuple[int, int, int]] = []  # room, first sequence, sequences: ascending
    opened = 0

    def put(length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        runs.append(Run(length, placed[length], sequence, each, offset))
        placed[length] += sequences * each
        left[length] -= sequences * each

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect_left(large, capacity - length + 1) - 1
            while at >= 0 and left[large[at]] < 1 + (large[at] == length):
                at -= 1
            partner = large[at] if at >= 0 else 0
            n = min(left[length], left[partner]) if partner else left[length]
            n = left[length] // 2 if partner == length else n
            put(length, opened, n, 1, 0)
            if partner:
                put(partner, opened, n, 1, length)
            insort(rooms, (capacity - length - partner, opened, n))
            opened += n
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while n := left[length]:
            at = bisect_left(rooms, (length, -1, 0))
            if at == len(rooms):
                size = -(-n // (capacity // length))
                rooms.append((capacity, opened, size))
                opened += size
            room, sequence, sequences = rooms.pop(at)
            each = min(room // length, n)
            filled = min(sequences, n // each)
            put(length, sequence, filled, each, capacity - room)
            insort(rooms, (room - each * length, sequence, filled))
            if filled < sequences:
                insort(rooms, (room, sequence + filled, sequences - filled))
    return runs


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of ``doc_id, text`` plus ``end_id``, in pieces of at most ``capacity`` ids.

    Only longer documents are cut, and only their first piece is shorter than
    the capacity.  ``ids`` holds unsigned 32-bit integers.  A null or empty text
    is a piece with the end id alone; equal rows give equal pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = load_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc, piece, start, length, ids = [], [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                encoded = words.encode(text) + end
                size = len(encoded) // 4
                bounds = [0, *range(size % capacity or capacity, size + 1, capacity)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    doc.append(doc_id), piece.append(k), start.append(a), length.append(b - a)
                    ids.append(encoded[4 * a : 4 * b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _with(rows: DataFrame, **more: T.DataType) -> T.StructType:
    return T.StructType([*rows.schema.fields, *(T.StructField(name, kind) for name, kind in more.items())])


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to the capacity.

    The pieces are written once to the shared folder, so that ranks stay as they
    are when tasks run again.
    """
    spark, names = pieces.sparkSession, pieces.columns
    schema = _with(pieces, _part=T.IntegerType(), _nth=T.LongType())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(capacity + 1, "i8"), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            nth = np.empty(len(lengths), "i8")
            nth[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(nth), part, "i4")), pa.array(nth)],
                [*batch.schema.names, "_part", "_nth"],
            )

    path = new_work_dir(spark, "pieces")
    pieces.mapInArrow(number, schema).write.parquet(path)
    numbered = spark.read.schema(schema).parquet(path)

    by_part = numbered.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_packing(counts, capacity)), "i8").reshape(-1, len(Run._fields))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_first").to_numpy() + batch.column("_nth").to_numpy()
            _, first, sequence, each, offset = runs[np.searchsorted(starts, length << 48 | rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names),
                 pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)],
                [*names, "sequence_id", "offset"],
            )

    return numbered.join(firsts, ["length", "_part"]).mapInArrow(
        place, _with(pieces, sequence_id=T.LongType(), offset=T.LongType())
    )


def pack_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Place of every piece of the documents, with the CRC-32 of its ids.

    The pieces are written before they are numbered: in one stage, each task
    would hold two Python workers, and in time all of them a tokenizer.
    """
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "cut")
    pieces = cut_documents(documents, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    pieces.write.parquet(path)
    return pack_pieces(spark.read.schema(pieces.schema).parquet(path))


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
