"""Near-duplicate documents by weighted MinHash signatures and exact verification.

A document is the multiset of its runs of five words.  Signatures follow
BagMinHash: every run owns Poisson processes over its possible weights, in
intervals that double in width; points beyond the weight it has in a document
are ignored, and each of the signature's slots keeps its earliest point.  Two
documents agree in a slot with the probability of their weighted Jaccard
similarity.  Only as many points are drawn as can still change a signature.

Bands of slots collect candidates in buckets.  A bucket's members are compared
with its most central member, not with each other.  Where a bucket then still holds
several groups, its members are compared across the groups, so no link between
different texts is lost to the shortcut.  Every link is verified on the
multisets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.llm.sampled_pieces import mixed
from trackwash.operators.components import connected_components
from trackwash.session import new_work_dir
from trackwash.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Two texts of similarity 0.8 share no band with a probability of 3e-6.
BANDS, BAND_SLOTS = 24, 4
SLOTS = BANDS * BAND_SLOTS
# Shingles in a block of texts that are compared with another block, and columns of it compared at a time.
BLOCK_SHINGLES = 200_000
BLOCK_COLUMNS = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_key() -> Column:
    """Equal for equal texts."""
    return F.md5(F.col("text").cast("binary"))


def word_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of five words of each text: index of the text, hash, times it occurs.

    A text of fewer words is one run; a text without words has none.
    """
    split = [text.split() for text in texts]
    split = [w + [""] * (SHINGLE_WORDS - len(w)) if w else w for w in split]
    hashes = {w: xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in set().union(*split)}
    sizes = np.array([len(w) for w in split])
    words = np.fromiter((hashes[w] for part in split for w in part), "u8", sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    n = max(len(words) - SHINGLE_WORDS + 1, 0)
    runs = np.zeros(n, "u8")
    for k in range(SHINGLE_WORDS):
        runs = mixed(runs + words[k : k + n] + _STEP)
    inside = owner[:n] == owner[len(owner) - n :]
    owner, runs = owner[:n][inside], runs[inside]
    order = np.lexsort((runs, owner))
    owner, runs = owner[order], runs[order]
    first = np.flatnonzero(np.r_[True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])][: len(runs)])
    return owner[first], runs[first], np.diff(np.r_[first, len(runs)])


def bag_signatures(n_texts: int, owner: np.ndarray, items: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A row of SLOTS arrival times for each text; infinite for a text without items."""
    signatures = np.full(n_texts * SLOTS, np.inf)
    # The weight intervals [0, 1), [1, 2), [2, 4), ... that begin below an item's weight.
    levels = np.ceil(np.log2(weights)).astype("i8") + 1
    item = np.repeat(np.arange(len(items)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    owner, weight = owner[item], weights[item]
    seed = mixed(items[item] + level.astype("u8") * _STEP)
    time = np.zeros(len(item))
    while len(owner):
        seed = mixed(seed + _STEP)
        time = time - np.log(((seed >> np.uint64(11)).astype("f8") + 1) * 2.0**-53) / width
        place = mixed(seed ^ _STEP)
        slot = (place % np.uint64(SLOTS)).astype("i8")
        counts = low + width * ((place >> np.uint64(20)).astype("f8") * 2.0**-44) < weight
        np.minimum.at(signatures, (owner * SLOTS + slot)[counts], time[counts])
        latest = signatures.reshape(n_texts, SLOTS).max(axis=1)
        more = time < latest[owner]
        owner, weight, seed, time, low, width = (x[more] for x in (owner, weight, seed, time, low, width))
    return signatures.reshape(n_texts, SLOTS)


def signed_texts(texts: DataFrame) -> DataFrame:
    """``key, bands, shingles`` of rows ``key, text`` that have words.

    ``shingles`` holds a 32-bit number for each run of words and each further
    time it occurs, so a plain intersection gives the overlap of the multisets.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                owner, items, weights = word_shingles(rows.column("text").to_pylist())
                slots = bag_signatures(rows.num_rows, owner, items, weights).view("u8").reshape(-1, BANDS, BAND_SLOTS)
                bands = np.broadcast_to(np.arange(BANDS, dtype="u8"), slots.shape[:2])
                for k in range(BAND_SLOTS):
                    bands = mixed(bands + slots[:, :, k] + _STEP)
                again = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
                single = mixed(np.repeat(items, weights) + again.astype("u8")) >> np.uint64(32)
                ends = np.r_[0, np.cumsum(np.bincount(np.repeat(owner, weights), minlength=rows.num_rows))]
                shingles = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(single.astype("u4").view("i4")))
                bands = pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1).view("i8")), BANDS)
                found = pa.RecordBatch.from_arrays(
                    [rows.column("key"), bands.cast(pa.list_(pa.int64())), shingles], ["key", "bands", "shingles"]
                )
                yield found.filter(pa.array(np.diff(ends) > 0))

    return texts.mapInArrow(sign, "key string, bands array<long>, shingles array<int>")


def _verified(pairs: DataFrame, shingles: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs ``a, b`` of keys whose multisets are similar enough."""
    of_a = shingles.select(F.col("key").alias("a"), F.col("shingles").alias("sa"))
    of_b = shingles.select(F.col("key").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    similar = both >= min_similarity * (F.size("sa") + F.size("sb") - both)
    return pairs.join(of_a, "a").join(of_b, "b").where(similar).select("a", "b")


def _linked_across(members: DataFrame, min_similarity: float) -> DataFrame:
    """Verified pairs ``a, b`` in a band with different labels, at least one of them not the ``main`` label.

    Members meet in blocks of bounded size, and only pairs that are similar enough leave them.
    """
    sizes = members.groupBy("band").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("blocks"))
    texts = members.join(sizes, "band").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    text = F.struct("key", "label", "shingles")
    outside = texts.where("label <> main").groupBy("band", "block").agg(F.collect_list(text).alias("a"))
    everyone = texts.groupBy("band", "block").agg(F.collect_list(text).alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [batch.column(side).slice(row, 1).flatten() for side in ("a", "b")]
                keys, labels = ([s.field(i).to_numpy(zero_copy_only=False) for s in sides] for i in (0, 1))
                lists = [s.field(2) for s in sides]
                sizes = [np.diff(x.offsets.to_numpy()) for x in lists]
                items = [x.flatten().to_numpy() for x in lists]
                shared = np.intersect1d(*items)
                tables = []
                for size, item in zip(sizes, items):
                    place = np.minimum(np.searchsorted(shared, item), max(len(shared) - 1, 0))
                    hit = shared[place] == item if len(shared) else np.zeros(len(item), bool)
                    tables.append((np.repeat(np.arange(len(size)), size)[hit], place[hit]))
                both = np.zeros((len(sizes[0]), len(sizes[1])), "f4")
                for at in range(0, len(shared), BLOCK_COLUMNS):
                    dense = []
                    for size, (owner, place) in zip(sizes, tables):
                        inside = (place >= at) & (place < at + BLOCK_COLUMNS)
                        table = np.zeros((len(size), BLOCK_COLUMNS), "f4")
                        table[owner[inside], place[inside] - at] = 1
                        dense.append(table)
                    both += dense[0] @ dense[1].T
                similar = both >= min_similarity * (sizes[0][:, None] + sizes[1] - both)
                a, b = np.nonzero(similar & (labels[0][:, None] != labels[1]))
                yield pa.RecordBatch.from_arrays([pa.array(keys[0][a], pa.string()), pa.array(keys[1][b], pa.string())], ["a", "b"])

    return outside.drop("block").join(everyone.drop("block"), "band").select("a", "b").mapInArrow(
        compare, "a string, b string"
    ).distinct()


def duplicate_classes(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, key, class, class_id, class_size``, a row for each row with ``doc_id, text``.

    Documents that are linked, directly or over others, form a class; its id is
    its least ``doc_id``.  Equal texts are always one class.  Texts without words
    (null, empty or blank) are alike only if they are equal.  ``key`` is equal for
    equal texts, and ``class`` is the key of one text of the class.
    """
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "near_duplicates")
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", text_key().alias("key"), "text")
    signed_texts(rows.select("key", "text")).write.option("compression", "zstd").parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")

    keyed = signed.select("key", F.explode("bands").alias("band")).distinct()
    sizes = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    keyed.join(sizes, "band").write.parquet(f"{folder}/buckets")
    members = spark.read.parquet(f"{folder}/buckets")
    shingles = signed.join(members.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    shingles.select("key", "shingles").write.option("compression", "zstd").parquet(f"{folder}/shingles")
    shingles = spark.read.parquet(f"{folder}/shingles")

    # The text that copies were made from shares more buckets with them than they do with each other.
    central = members.groupBy("key").agg(F.sum("size").alias("company"))
    centres = members.join(central, "key").groupBy("band").agg(F.max(F.struct("company", "key")).alias("centre"))
    stars = members.join(centres, "band").select(F.col("key").alias("a"), F.col("centre.key").alias("b"))
    stars = stars.where("a <> b").distinct()
    _verified(stars, shingles, min_similarity).write.parquet(f"{folder}/links/round=0")
    links = spark.read.parquet(f"{folder}/links/round=0")
    grouped = connected_components(links)

    # Buckets that still hold several groups: compare the texts outside the centre's group with all others.
    labelled = members.select("band", "key").join(grouped.withColumnRenamed("node", "key"), "key", "left").select(
        "band", "key", F.coalesce("label", "key").alias("label")
    )
    main = labelled.join(centres.select("band", F.col("centre.key").alias("key")), ["band", "key"])
    sided = labelled.join(main.select("band", F.col("label").alias("main")), "band")
    several = sided.where("label <> main").select("band").distinct()
    left = sided.join(several, "band", "left_semi").join(shingles, "key")
    _linked_across(left, min_similarity).write.parquet(f"{folder}/links/round=1")
    more = spark.read.parquet(f"{folder}/links/round=1")
    if not more.isEmpty():
        grouped = connected_components(links.unionAll(more))

    labels = (
        rows.select("doc_id", "key")
        .join(grouped.withColumnRenamed("node", "key"), "key", "left")
        .select("doc_id", "key", F.coalesce("label", "key").alias("label"))
    )
    classes = labels.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return labels.join(classes, "label").select(
        "doc_id", "key", F.col("label").alias("class"), "class_id", "class_size"
    )


def keep_one_per_class(documents: DataFrame) -> DataFrame:
    """The documents without all but one of each class: the text with the least id, and of equal rows one."""
    classes = duplicate_classes(documents)
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = classes.groupBy("class").agg(F.min(row).alias("kept")).select(F.col("kept.doc_id").alias("_id"), F.col("kept.key").alias("_key"))
    keyed = documents.withColumn("_key", F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    same = (keyed["_key"] == kept["_key"]) & keyed["doc_id"].eqNullSafe(kept["_id"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_key"]).select(*documents.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, folder, "documents")).drop("key", "class")
