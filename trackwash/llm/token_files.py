"""Documents as token ids in ORC files that are read by stripe and pruned by document id.

Files hold the documents in ascending order of their ids.  ORC writes integers
in run-length encoding and cuts a file into stripes, which tasks read in
parallel.  Row indexes and a Bloom filter on ``doc_id`` let a reader that asks
for single documents skip the stripes and row groups that can't hold them.

Null ids come first.  Documents with one id stay separate rows, in the order of
their texts.  A null or empty text is stored as the end id alone.  Other columns
of the input are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwash.llm.tokens import load_tokenizer, tokenizer_path
from trackwash.session import new_work_dir
from trackwash.sources.tables import read_table

STORED = "part int, doc_id long, part_start long, n_tokens long, ids array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``doc_id, text`` with the tokenizer file and write the ids, each document ending in ``end_id``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = load_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            encoded = [words.encode(text) + end for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(encoded), part, "i4")), batch.column("doc_id"),
                 pa.array(start + ends[:-1]), pa.array(np.diff(ends)), ids],
                ["part", "doc_id", "part_start", "n_tokens", "ids"],
            )
            start += int(ends[-1])

    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, STORED)
        .write.options(**ORC_OPTIONS).orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before."""
    stored = spark.read.schema(STORED).orc(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return stored.join(starts, "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the stored ids replaced by the CRC-32 of their 4-byte form."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, at = lists.values.to_numpy(zero_copy_only=False).astype("<i4"), lists.offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
            size = pa.array(np.diff(at).astype("i8"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), size, pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return position, size and checksum of each."""
    path = new_work_dir(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return checksums(read_token_files(spark, path))
