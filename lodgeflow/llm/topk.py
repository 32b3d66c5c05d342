"""Exact nearest neighbours by integer inner product, in tiles of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.batches import map_batches, read_table

SCALE = 1024
NEIGHBOURS = 10
TILE_BYTES = 512 * 1024
#: Query tiles whose running top lists one task holds at a time.
HELD_TILES = 64
TILE_SCHEMA = "tile long, width int, ids binary, components binary"


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(vec_id, components)`` with every component as ``floor(scale * x)``; unusable vectors dropped."""
    components = F.col("v")
    usable = (F.size(components) > 0) & F.forall(
        components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return (
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where(F.col("vec_id").isNotNull() & components.isNotNull() & usable)
        .select("vec_id", F.transform("v", lambda x: F.floor(x * scale)).alias("components"))
    )


def tiles(vectors: DataFrame) -> DataFrame:
    """Vectors packed into matrices: one row per tile, ids ascending inside a tile."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def tile(width: int) -> pa.RecordBatch:
            ids, rows = zip(*sorted(held.pop(width)))
            ids = np.array(ids, np.int64)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([int(ids[0])], pa.int64()),
                    pa.array([width], pa.int32()),
                    pa.array([ids.tobytes()], pa.binary()),
                    pa.array([np.array(rows, np.int64).tobytes()], pa.binary()),
                ],
                names=["tile", "width", "ids", "components"],
            )

        for batch in batches:
            for vec_id, row in zip(batch.column("vec_id").to_pylist(), batch.column("components").to_pylist()):
                held.setdefault(len(row), []).append((vec_id, row))
                if 8 * len(row) * len(held[len(row)]) >= TILE_BYTES:
                    yield tile(len(row))
        for width in list(held):
            yield tile(width)

    return map_batches(vectors, pack, TILE_SCHEMA)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products: by floating point where every sum stays below 2**53."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if bound < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -(2**63) + 1, 2**63 - 1).astype(np.int64)


def best_of_tile(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's ``k`` highest scores, ties to the earlier column."""
    n = scores.shape[1]
    if n <= k:
        return np.tile(np.arange(n), (len(scores), 1))
    if np.abs(scores).max(initial=0) < 2**62 // n:
        return np.argpartition(np.arange(n) - scores * n, k - 1, axis=1)[:, :k]
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def merge_top(lists: tuple[np.ndarray, np.ndarray] | None, ids: np.ndarray, scores: np.ndarray, k: int):
    """Each query's ``k`` best out of its list so far and the new candidates."""
    if lists is not None:
        ids, scores = np.hstack([lists[0], ids]), np.hstack([lists[1], scores])
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = SCALE,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other vectors of every query.

    Each tile of vectors belongs to one shard and each tile of queries visits
    every shard once, so a task multiplies matrices and never holds all
    queries or all vectors. Its top lists are merged in the task and then per
    query. Ties go to the smaller id. Vectors that are NULL or empty, or hold
    a NULL or non-finite component, take no part; vectors are compared with
    those of the same length only. Other columns are ignored.
    """
    spark = vectors.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sharded = tiles(quantised(vectors, id_col, vector_col, scale)).withColumn(
        "shard", F.pmod(F.xxhash64("tile"), F.lit(shards))
    )
    asked = (
        tiles(quantised(queries, id_col, vector_col, scale).repartition(max(1, shards // 8), "vec_id"))
        .select(
            F.col("tile").alias("query_tile"),
            "width",
            F.col("ids").alias("query_ids"),
            F.col("components").alias("query_components"),
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], tuple] = {}

        def top(key: tuple[int, int]) -> pa.RecordBatch:
            query_ids, (ids, scores) = held.pop(key)
            owners = np.repeat(query_ids, ids.shape[1])
            real = ids.ravel() != owners
            return pa.RecordBatch.from_arrays(
                [pa.array(x[real], pa.int64()) for x in (owners, ids.ravel(), scores.ravel())],
                names=["query_id", "vec_id", "score"],
            )

        for batch in batches:
            for row in batch.to_pylist():
                key = (row["query_tile"], row["width"])
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                scores = inner_products(
                    np.frombuffer(row["query_components"], np.int64).reshape(-1, row["width"]),
                    np.frombuffer(row["components"], np.int64).reshape(-1, row["width"]),
                )
                # One more than asked, as a query may find itself.
                best = best_of_tile(scores, k + 1)
                before = held.get(key, (None, None))[1]
                merged = merge_top(before, ids[best], np.take_along_axis(scores, best, 1), k + 1)
                held[key] = (query_ids, merged)
                if len(held) > HELD_TILES:
                    yield top(next(iter(held)))
        for key in list(held):
            yield top(key)

    found = map_batches(
        # A tile is far larger than Spark expects of a binary column, so no side may be broadcast.
        asked.hint("merge").join(sharded, ["shard", "width"]).drop("shard", "tile"),
        search,
        "query_id long, vec_id long, score long",
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding, as ground truth for approximate indexes."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
