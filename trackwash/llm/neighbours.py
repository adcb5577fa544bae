"""Nearest neighbours by cosine over an inverted multi-index.

Unit vectors are cut in halves, and each half is assigned to the nearest of its
own centroids; a pair of centroids is a cell.  A query visits cells in order of
the summed distances of its halves, which a heap yields one by one, until they
hold enough entries, and ranks those entries by their exact cosine.

Equal vectors are one entry with the least of their ids, as many as a result can
show.  Entries and queries of a cell meet in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwash.session import new_work_dir
from trackwash.sources.tables import read_table

CENTROIDS = 32
# The centroids are fitted on so many vectors at most; all vectors are indexed.
SAMPLE = 20_000
# Share of all entries that a query looks at, and the least number of them.  The share
# finds nine in ten neighbours even where vectors have no clusters; clustered ones need far less.
VISITED_SHARE = 0.46
VISITED_LEAST = 1_000
BLOCK = 1_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype("f8")
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def fit_centroids(points: np.ndarray, n: int = CENTROIDS, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spread starting points; as many centroids as there are different points at most."""
    points = np.unique(points, axis=0)
    centroids = points[np.linspace(0, len(points) - 1, min(n, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> list[int]:
    """Cells by rising sum of the halves' distances until they hold enough entries."""
    rows, columns = np.argsort(first), np.argsort(second)
    heap, cells, held = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        if n := counts[rows[i], columns[j]]:
            cells.append(int(rows[i] * len(second) + columns[j]))
            held += int(n)
        if j + 1 < len(second):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k nearest found for each row of ``queries``.

    Both tables have ``vec_id, embedding``; queries are rows of ``vectors`` and do
    not find themselves.  Ties go to the smaller id.  Vectors that are null, zero
    or hold null or non-finite numbers take no part; repeated rows count once.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "neighbours")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.size("embedding") > 0
    usable = usable & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)

    first_ids = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = vectors.where(usable).select(F.col("vec_id").cast("long"), "embedding").distinct()
    entries = distinct.withColumn("n", F.row_number().over(first_ids)).where(F.col("n") <= k + 1)
    entries = entries.groupBy("embedding").agg(F.collect_list("vec_id").alias("ids"))
    entries.withColumn("entry", F.monotonically_increasing_id()).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")

    sample = entries.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).toPandas()["embedding"]
    schema = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], schema)
    points = _unit(np.stack(sample))
    half = (points.shape[1] + 1) // 2
    books = fit_centroids(points[:, :half]), fit_centroids(points[:, half:])
    width = len(books[1])

    def halves(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        units = _unit(_matrix(batch.column("embedding")))
        return _distances(units[:, :half], books[0]), _distances(units[:, half:], books[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = halves(batch)
            cells = first.argmin(axis=1) * width + second.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype("i4"))], [*batch.schema.names, "cell"])

    entries.select("entry", "ids", "embedding").mapInArrow(
        assign, "entry long, ids array<long>, embedding array<float>, cell int"
    ).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    sizes = index.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).toPandas()
    counts = np.zeros(len(books[0]) * width, "i8")
    counts[sizes["cell"]] = sizes["n"]
    counts = counts.reshape(-1, width)
    enough = max(VISITED_LEAST, int(VISITED_SHARE * counts.sum()))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [visited_cells(a, b, counts, enough) for a, b in zip(*halves(batch))]
            rows = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
            found = batch.select(["entry", "embedding"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(np.concatenate(cells).astype("i4"))], ["entry", "embedding", "cell"])

    asked = queries.select(F.col("vec_id").cast("long").alias("query_id"), "embedding").distinct().join(
        entries.select("entry", "embedding"), "embedding"
    ).select("query_id", "entry")
    visits = entries.join(asked.select("entry").distinct(), "entry", "left_semi").mapInArrow(
        visit, "entry long, embedding array<float>, cell int"
    )

    def blocks(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        """Rows of a cell in lists of about BLOCK."""
        n = rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
        block = F.pmod(F.xxhash64("entry"), F.col("blocks")).alias("block")
        return rows.join(n, "cell").groupBy("cell", block).agg(F.collect_list(F.struct(*columns)).alias(name)).drop("block")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asking, there = (batch.column(c).slice(row, 1).flatten() for c in ("asking", "there"))
                a, b = _matrix(asking.field(1)), _matrix(there.field(1))
                near = _unit(a) @ _unit(b).T
                best = np.argpartition(-near, min(k, near.shape[1] - 1), axis=1)[:, : k + 1]
                # Ties with the last one count too; equal vectors are one entry, so these are few.
                i, j = np.nonzero(near >= np.take_along_axis(near, best, 1).min(axis=1, keepdims=True) - 1e-12)
                x, y = a[i].astype("f8"), b[j].astype("f8")
                score = (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))
                yield pa.RecordBatch.from_arrays(
                    [asking.field(0).take(pa.array(i)), there.field(0).take(pa.array(j)), pa.array(score)],
                    ["entry", "ids", "score"],
                )

    meeting = blocks(visits, "asking", "entry", "embedding").join(blocks(index, "there", "ids", "embedding"), "cell")
    found = meeting.select("asking", "there").mapInArrow(rank, "entry long, ids array<long>, score double")
    order = [F.desc("score"), "vec_id"]
    found = found.select("entry", F.explode("ids").alias("vec_id"), "score")
    found = found.withColumn("n", F.row_number().over(Window.partitionBy("entry").orderBy(*order))).where(F.col("n") <= k + 1)
    ranked = asked.join(found, "entry").where("query_id <> vec_id")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
