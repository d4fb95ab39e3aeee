"""Nearest vectors by inner product, through an inverted multi-index.

Vectors are cut in two halves, and each half is assigned to the nearest of a
few centroids of its own. The pairs of centroids are the cells of the index. A
query visits cells in the order of their summed distances, found with a heap,
until they hold the wanted share of all vectors; what they hold is ranked by
the exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.session import new_run_dir
from tableworks.sources.parquet import scan_table, table_path, write_table

CENTROIDS = 32
BLOCK_VECTORS = 20_000


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 15, seed: int = 1) -> np.ndarray:
    """Up to ``count`` centroids by k-means."""
    vectors = np.unique(vectors, axis=0)
    centroids = np.random.default_rng(seed).permutation(vectors)[:count]
    for _ in range(rounds):
        nearest = _distances(vectors, centroids).argmin(axis=1)
        for k in np.unique(nearest):
            centroids[k] = vectors[nearest == k].mean(axis=0)
    return centroids


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less the vectors' own squared lengths."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def nearest_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> Iterator[tuple[int, int]]:
    """Cells in the order of ``left[i] + right[j]`` until they hold ``wanted`` vectors.

    A cell enters the heap once its neighbours with the next nearer centroid on either side have left it.
    """
    rows, columns = np.argsort(left), np.argsort(right)
    left, right = left[rows].tolist(), right[columns].tolist()
    heap, reached = [(left[0] + right[0], 0, 0)], [0] * len(left)
    while heap and wanted > 0:
        _, i, j = heapq.heappop(heap)
        reached[i] = j + 1
        cell = int(rows[i]), int(columns[j])
        yield cell
        wanted -= sizes[cell]
        if i + 1 < len(left) and reached[i + 1] == j:
            heapq.heappush(heap, (left[i + 1] + right[j], i + 1, j))
        if j + 1 < len(right) and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(heap, (left[i] + right[j + 1], i, j + 1))


def _best(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, top: int) -> tuple[list, list]:
    """The ``top`` candidates by exact score, then id. ``rough`` scores may be off by rounding."""
    if len(ids) > top:
        close = rough >= np.partition(rough, -top)[-top] - 1e-9 * (1 + np.abs(rough).max())
        ids, vectors = ids[close], vectors[close]
    scores = (vectors * query).sum(axis=1)
    order = np.lexsort((ids, -scores))[:top]
    return ids[order].tolist(), scores[order].tolist()


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    folder: str,
    top: int = 20,
    share: float = 0.65,
    sample: int = 20_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``top`` vectors found for every query: ``(query_id, rank, vec_id, score)``, ``rank`` from 1.

    ``queries`` has the columns of ``vectors``. A vector is no result of a query with its id. Ties
    go to the smaller id. Centroids are fitted on up to ``sample`` vectors; all are indexed.
    ``share`` is the part of the index that each query visits: the more alike all distances
    are, the more it takes to find the nearest.

    Rows without an id, and vectors that are null, zero, of another length than most, or that hold
    null or non-finite components, take no part. Repeated rows are results each. Vectors go to ``folder``.
    """
    spark = vectors.sparkSession
    index, found = _usable(vectors, id_column, vector_column), _usable(queries, id_column, vector_column)
    lengths = index.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 0
    index, found = (rows.where(F.size("vector") == length) for rows in (index, found))
    fitted = index.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toPandas()["vector"]
    half = length // 2
    fitted = np.stack(fitted.to_list()) if len(fitted) else np.zeros((1, length))
    halves = spark.sparkContext.broadcast([fit_centroids(fitted[:, :half], CENTROIDS), fit_centroids(fitted[:, half:], CENTROIDS)])

    def distances(rows: pd.DataFrame) -> list[np.ndarray]:
        matrix = np.stack(rows["vector"].to_list())
        return [_distances(part, c) for part, c in zip((matrix[:, :half], matrix[:, half:]), halves.value)]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (b for b in batches if len(b)):
            first, second = (d.argmin(axis=1) for d in distances(rows))
            yield rows.assign(first=first, second=second)

    cells = index.mapInPandas(assign, "id bigint, vector array<double>, first int, second int")
    cells = write_table(cells, f"{folder}/index")
    sizes = np.zeros((CENTROIDS, CENTROIDS), np.int64)
    for first, second, count in cells.groupBy("first", "second").count().collect():  # at most one row per cell
        sizes[first, second] = count
    wanted = max(share * sizes.sum(), 5 * (top + 1))

    # A group joins one block of vectors under a first centroid with one block of the queries that visit it.
    blocks = (sizes.sum(axis=1) // BLOCK_VECTORS + 1).tolist()
    query_blocks = found.count() // BLOCK_VECTORS + 1
    stored = cells.select(
        "id", "vector", "first", "second",
        F.pmod(F.xxhash64("id", "vector"), F.element_at(F.lit(blocks), F.col("first") + 1)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
    )

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (b for b in batches if len(b)):
            for at in range(0, len(rows), 500):
                some, out = rows.iloc[at : at + 500], []
                for query, vector, part, left, right in zip(some["id"], some["vector"], some["query_block"], *distances(some)):
                    visited: dict[int, list[int]] = {}
                    for first, second in nearest_cells(left, right, sizes, wanted):
                        visited.setdefault(first, []).append(second)
                    out += [(query, vector, first, seconds, block, part)
                            for first, seconds in visited.items() for block in range(blocks[first])]
                yield pd.DataFrame(out, columns=["id", "vector", "first", "seconds", "block", "query_block"])

    part = F.pmod(F.xxhash64("id", "vector"), F.lit(query_blocks)).alias("query_block")
    visits = found.select("id", "vector", part).mapInPandas(
        visit, "id bigint, vector array<double>, first int, seconds array<int>, block bigint, query_block int"
    )

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(vectors) and len(queries):
            matrix, ids, second = np.stack(vectors["vector"].to_list()), vectors["id"].to_numpy(), vectors["second"].to_numpy()
            for at in range(0, len(queries), 200):
                some = queries.iloc[at : at + 200]
                wanted = np.stack(some["vector"].to_list())
                for query, vector, seconds, rough in zip(some["id"], wanted, some["seconds"], wanted @ matrix.T):
                    seen = np.flatnonzero(np.isin(second, seconds) & (ids != query))
                    out.append((query, *_best(vector, ids[seen], matrix[seen], rough[seen], top)))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    groups = ["first", "block", "query_block"]
    best = stored.groupBy(*groups).cogroup(visits.groupBy(*groups)).applyInPandas(
        search, "query_id bigint, vec_id array<bigint>, score array<double>"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        best.select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
        .withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of rows with an id and a finite vector other than zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def run_vector_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every vector whose id is divisible by 20."""
    vectors = scan_table(spark, table_path(source_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), new_run_dir(spark, "vector-search"))
