"""Removal of long byte strings that occur more than once in a corpus.

A suffix array finds repeats as neighbours with long common prefixes.  One array
of a whole corpus fits nowhere, but strings of ``length`` bytes only have to
meet their equals.  Every such string has an anchor, the run of 16 bytes with
the least hash in it; equal strings have equal anchors, and around an anchor the
strings that share it also share a core of bytes.  Neighbouring strings with one
anchor form a stretch of text, stretches meet by the hash of their cores, and
those whose core occurs once are dropped before any text moves.

Stretches that differ are sorted in two stages: only suffixes smaller than their
successors are sorted directly, all others are induced by scanning the buckets
of first bytes in order.  A stretch whose core only comes with equal stretches
needs no sorting: each of its suffixes has its copy as neighbour.  Where a core
has more different stretches than fit in a block, its strings are dealt out by
their own hashes and counted, so no task holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.llm.sampled_pieces import mixed
from trackwash.session import new_work_dir
from trackwash.sources.tables import read_table

LENGTH = 200
ANCHOR = 16
# Symbols of 9 bits (a byte plus one; 0 ends a stretch) in a 64-bit word.
PACKED = 7
# Bytes of stretches that are sorted at a time; a core with more is not sorted but counted by string.
BLOCK_BYTES = 256 << 10
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, "u8")])


def stretches(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """First byte, end, hash of the core and hash of the text of every stretch.

    ``data`` has the bytes of texts that lie one after the other and end at ``ends``.
    """
    span = length - ANCHOR + 1
    n = len(data) - length + 1
    if n < 1:
        return (np.zeros(0, "i8"),) * 2 + (np.zeros(0, "u8"),) * 2
    run = data.astype("u8")
    for size in (1, 2, 4, 8):
        run = run[: len(run) - size] * np.uint64(_BASE + 2 * size) + run[size:]
        run ^= run >> np.uint64(29)
    # The place in the low bits lets the minimum carry it, and makes the first of equals win.
    ranked = (mixed(run) & ~np.uint64((1 << 27) - 1)) | np.arange(len(run), dtype="u8")
    blocks = np.full(-(-len(ranked) // span) * span + span, np.iinfo("u8").max, "u8")
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    anchor = (np.minimum(back[:n], ahead[span - 1 : span - 1 + n]) & np.uint64((1 << 27) - 1)).astype("i8")
    del ranked, blocks, ahead, back, run

    start = np.arange(n)
    half = span // 2
    late = anchor - start > half
    inside = np.zeros(n + 1, "i8")
    first = np.r_[0, ends[:-1]]
    whole = ends - first >= length
    np.add.at(inside, first[whole], 1)
    np.add.at(inside, ends[whole] - length + 1, -1)
    inside = np.cumsum(inside[:n]) > 0
    group = np.where(inside, anchor * 2 + late, -1)
    change = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    last = np.r_[change[1:], n] - 1
    valid = group[change] >= 0
    begin, last, anchor, late = change[valid], last[valid], anchor[change[valid]], late[change[valid]]

    sums = np.r_[np.uint64(0), np.cumsum((data.astype("u8") + np.uint64(1)) * _powers(_BASE, len(data))[: len(data)])]
    shift = _powers(_INVERSE, len(data))
    text = lambda a, b: mixed((sums[b] - sums[a]) * shift[a] + (b - a).astype("u8"))
    core = np.where(late, text(anchor - np.where(late, half + 1, 0), anchor + ANCHOR), text(anchor, np.where(late, anchor, anchor - half + length)))
    return begin, last + length, core ^ late.astype("u8"), text(begin, last + length)


def string_hashes(text: bytes, length: int = LENGTH) -> np.ndarray:
    """A hash of each string of ``length`` bytes in the text."""
    data = np.frombuffer(text, "u1").astype("u8") + np.uint64(1)
    sums = np.r_[np.uint64(0), np.cumsum(data * _powers(_BASE, len(data))[: len(data)])]
    return mixed((sums[length:] - sums[:-length]) * _powers(_INVERSE, len(data))[: len(data) - length + 1])


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of an array of numbers from 0 to 256 in order of their first ``depth`` symbols at least."""
    n = len(symbols)
    words = packed_words(symbols)
    # A suffix is smaller than its successor if the next different symbol is larger.
    differs = np.r_[symbols[1:] != symbols[:-1], True]
    following = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    smaller = np.r_[symbols, -1][following + 1] > symbols

    order = np.flatnonzero(smaller)
    order = order[np.argsort(words[order], kind="stable")]
    group = np.cumsum(np.r_[0, words[order][1:] != words[order][:-1]]) if len(order) else order
    for done in range(PACKED, depth, PACKED):
        tied = np.flatnonzero(np.r_[False, group[1:] == group[:-1]] | np.r_[group[1:] == group[:-1], False]) if len(order) else order
        if not len(tied):
            break
        keys = words[np.minimum(order[tied] + done, n)]
        by_key = np.lexsort((keys, group[tied]))
        order[tied], keys = order[tied][by_key], keys[by_key]
        new = np.r_[False, (keys[1:] != keys[:-1]) & (group[tied][1:] == group[tied][:-1])]
        step = np.zeros(len(order), "i8")
        step[tied] = new
        group = group + np.cumsum(step)

    heads = np.searchsorted(symbols[order], np.arange(258))
    induced: list[list[np.ndarray]] = [[] for _ in range(257)]
    if n:
        induced[symbols[-1]].append(np.array([n - 1]))
    found = []
    for symbol in range(257):
        larger, at = induced[symbol], 0
        while at < len(larger):
            before = larger[at][larger[at] > 0] - 1
            before = before[(symbols[before] == symbol)]
            if len(before):
                larger.append(before)
            at += 1
        bucket = np.concatenate([*larger, order[heads[symbol] : heads[symbol + 1]]])
        found.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[symbols[before] > symbol]
        first = symbols[before]
        by_first = np.argsort(first.astype("u2"), kind="stable")
        before, first = before[by_first], first[by_first]
        for part in np.split(before, np.flatnonzero(first[1:] != first[:-1]) + 1):
            if len(part):
                induced[symbols[part[0]]].append(part)
    return np.concatenate(found).astype("i8")


def packed_words(symbols: np.ndarray) -> np.ndarray:
    """For each place, and the one after the last, the next seven symbols as one number."""
    padded = np.r_[symbols, np.zeros(PACKED, "i8")].astype("i8")
    words = np.zeros(len(symbols) + 1, "i8")
    for k in range(PACKED):
        words = words << 9 | padded[k : k + len(words)]
    return words


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text the places where a string of ``length`` bytes starts that also starts elsewhere in the texts."""
    sizes = np.array([len(t) for t in texts]) + 1
    data = np.frombuffer(b"\0".join(texts) + b"\0", "u1").astype("i8") + 1
    ends = np.cumsum(sizes)
    data[ends - 1] = 0
    room = np.repeat(ends - 1, sizes) - np.arange(len(data))
    order = suffix_order(data, length)
    order = order[room[order] >= length]
    words = packed_words(data)
    # Common prefixes of neighbours, as far as they matter; the last word overlaps the one before.
    pair = np.arange(len(order) - 1)
    for done in [*range(0, length - PACKED, PACKED), length - PACKED]:
        pair = pair[words[order[pair] + done] == words[order[pair + 1] + done]]
    again = np.zeros(len(data), bool)
    again[order[pair]] = again[order[pair + 1]] = True
    return [np.flatnonzero(part) for part in np.split(again, ends[:-1])]


def _covered(starts: np.ndarray, length: int) -> list[dict]:
    """The bytes of strings that start at the given places, as ranges."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return [{"from": int(a), "to": int(b) + length} for a, b in zip(starts[np.r_[0, gap + 1]], starts[np.r_[gap, -1]])]


_RANGES = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
RANGES = "array<struct<`from`: long, `to`: long>>"


def repeated_ranges(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``node, ranges``: the repeated bytes of each text, by ``node``, the text's xxhash64."""
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "repeats")
    rows = documents.select(F.xxhash64("text").alias("node"), "text").where(F.octet_length("text") >= length)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Equal texts of a batch are split once and counted.
            nodes, once, copies = np.unique(batch.column("node").to_numpy(), return_index=True, return_counts=True)
            batch = pa.RecordBatch.from_arrays(
                [pa.array(nodes), batch.column("text").take(pa.array(once)), pa.array(copies)], ["node", "text", "copies"]
            )
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t.encode("utf-8") for t in part.column("text").to_pylist()]
                ends = np.cumsum([len(t) for t in texts])
                begin, end, core, text = stretches(np.frombuffer(b"".join(texts), "u1"), ends, length)
                owner = np.searchsorted(ends, begin, "right")
                first = begin - np.r_[0, ends[:-1]][owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core.view("i8")), pa.array(text.view("i8")), pa.array(part.column("node").to_numpy()[owner]),
                     pa.array(first.astype("i4")), pa.array((end - begin).astype("i4")), pa.array(part.column("copies").to_numpy()[owner])],
                    ["core", "stretch", "node", "first", "size", "copies"],
                )

    found = rows.mapInArrow(split, "core long, stretch long, node long, first int, size int, copies long")
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    common = found.groupBy("core").agg(F.sum("copies").alias("times")).where("times > 1").select("core")
    repeated = found.join(common, "core")
    repeated.write.parquet(f"{folder}/stretches")
    repeated = spark.read.parquet(f"{folder}/stretches")

    place = F.struct("node", "first", "size")
    kinds = repeated.groupBy("core", "stretch").agg(F.sum("copies").alias("times"), F.min(place).alias("at"))
    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    cores = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"))
    kinds = kinds.join(cores, "core")
    alone = kinds.where("kinds = 1").select(
        "core", "stretch", F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("at.size").cast("long").alias("to"))).alias("ranges")
    )

    def texts_with(kinds: DataFrame) -> DataFrame:
        """The texts that have the given stretches, with their places."""
        wanted = kinds.groupBy(F.col("at.node").alias("node")).agg(
            F.collect_list(F.struct("core", "stretch", "times", "at.first", "at.size")).alias("wanted")
        )
        return rows.join(wanted, "node")

    most = BLOCK_BYTES // length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, parts in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                data = text.encode("utf-8")
                out += [{"core": p["core"], "stretch": p["stretch"], "times": p["times"],
                         "text": data[p["first"] : p["first"] + p["size"]]} for p in parts]
            yield pa.RecordBatch.from_pylist(out, schema=cut_schema)

    whole = pa.int64()
    cut_schema = pa.schema([("core", whole), ("stretch", whole), ("times", whole), ("text", pa.binary())])
    texts = texts_with(kinds.where(F.col("kinds").between(2, most))).mapInArrow(cut, "core long, stretch long, times long, text binary")
    # Equal documents give the same stretches again.
    texts = texts.repartition("core").sortWithinPartitions("core", "stretch")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges(kinds: dict[tuple[int, int], tuple[int, bytes]]) -> pa.RecordBatch:
            found = repeated_starts([text for _, text in kinds.values()], length)
            out = []
            for ((core, stretch), (times, text)), starts in zip(kinds.items(), found):
                starts = np.arange(len(text) - length + 1) if times > 1 else starts
                out.append({"core": core, "stretch": stretch, "ranges": _covered(starts, length)})
            return pa.RecordBatch.from_pylist(out, schema=range_schema)

        kinds, size, last = {}, 0, None
        for batch in batches:
            for core, stretch, times, text in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= BLOCK_BYTES and core != last:
                    yield ranges(kinds)
                    kinds, size = {}, 0
                if (core, stretch) not in kinds:
                    kinds[core, stretch] = times, text
                    size += len(text)
                last = core
        if kinds:
            yield ranges(kinds)

    range_schema = pa.schema([("core", whole), ("stretch", whole), ("ranges", _RANGES)])
    sorted_kinds = texts.mapInArrow(sort, f"core long, stretch long, ranges {RANGES}").where(F.size("ranges") > 0)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            for core, stretch, times, text in zip(*(c.to_pylist() for c in batch.columns)):
                strings = string_hashes(text, length).view("i8")
                same = [pa.array(np.full(len(strings), x)) for x in (core, stretch, times)]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(np.arange(len(strings))), pa.array(strings)], ["core", "stretch", "times", "start", "string"]
                )

    once = texts_with(kinds.where(F.col("kinds") > most)).dropDuplicates(["node"])
    once.mapInArrow(hashed, "core long, stretch long, times long, start long, string long").write.parquet(f"{folder}/strings")
    strings = spark.read.parquet(f"{folder}/strings")
    again = strings.groupBy("core", "string").agg(F.sum("times").alias("n")).where("n > 1").drop("n")
    # Strings of one stretch overlap, so the first and the last bound what is repeated.
    counted = strings.join(again, ["core", "string"]).groupBy("core", "stretch").agg(
        F.array(F.struct(F.min("start").alias("from"), (F.max("start") + length).alias("to"))).alias("ranges")
    )
    spans = repeated.join(alone.unionAll(sorted_kinds).unionAll(counted), ["core", "stretch"]).select(
        "node", F.transform("ranges", lambda r: F.struct((r["from"] + F.col("first")).alias("from"), (r["to"] + F.col("first")).alias("to"))).alias("ranges")
    ).distinct()
    return spans.groupBy("node").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every row with ``doc_id, text``.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere
    else too, in the same text or another; strings never cross texts.  ``kept``
    holds the remaining bytes, which may cut a character.  A null text is empty.
    Of equal texts long enough nothing stays.
    """
    ranges = repeated_ranges(documents, length)
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("node"), "text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ranges"))):
                data = (text or "").encode("utf-8")
                kept, at, spans = [], 0, 0
                for start, end in sorted((r["from"], r["to"]) for r in ranges or ()):
                    spans += start > at or not spans
                    kept.append(data[at:start])
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                out.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans, "kept": kept})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    whole = pa.int64()
    schema = pa.schema([("doc_id", whole), ("n_bytes", whole), ("n_removed", whole), ("n_spans", whole), ("kept", pa.binary())])
    return rows.join(ranges, "node", "left").drop("node").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_strings_job(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 200 bytes that occur twice."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
