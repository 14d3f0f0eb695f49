"""Approximate nearest neighbours by counting collisions on random projections.

Vectors are cut into blocks.  In a block, every random projection keeps its own
sorted array.  A query opens a window around its own value in each array; a
vector that falls into enough of the windows collides with the query and is
verified with the exact measure.  While too few vectors collide, the windows
widen (virtual rehashing: the arrays stay as they are).  The best of each block
are merged.

The measure is the inner product.  One more coordinate gives all vectors of a
block the same length, so that the largest product is the smallest distance.

Vectors that are null, zero, or hold null or non-finite components take no part,
neither as queries nor as candidates.  Vectors of different lengths never meet.
Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.tables import stored

BLOCK_ROWS = 8192
PROJECTIONS = 24
#: Windows out of all projections in which a vector must lie to be verified.
COLLISIONS = 14
#: Share of a block that has to collide before the windows stop widening.
VERIFIED = 0.6


def usable(vector: Column) -> Column:
    """Whether a vector is not null and not zero, with finite components only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column of equal lengths as a matrix in double precision."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def collision_search(base: np.ndarray, queries: np.ndarray, least: int, seed: int = 5) -> list[np.ndarray]:
    """For each query, the rows of ``base`` that collide with it often enough, at least ``least`` of them if there are."""
    norms = (base ** 2).sum(1)
    longest = max(norms.max(), 1e-300)
    base = np.column_stack([base, np.sqrt(np.maximum(longest - norms, 0))])
    queries = queries / np.sqrt((queries ** 2).sum(1, keepdims=True)) * np.sqrt(longest)
    directions = np.random.default_rng(seed).normal(size=(base.shape[1], PROJECTIONS))
    placed, wanted = base @ directions, queries @ directions[:-1]
    order = np.argsort(placed, axis=0).T.astype(np.int32)
    arrays = np.sort(placed, axis=0).T.copy()
    goal = min(len(base), max(least, int(VERIFIED * len(base))))
    found: list[np.ndarray | None] = [None] * len(queries)
    width, open_queries = 1.0 * np.sqrt(longest), np.arange(len(queries))
    while len(open_queries):
        low = np.stack([np.searchsorted(a, w - width) for a, w in zip(arrays, wanted[open_queries].T)], 1).tolist()
        high = np.stack([np.searchsorted(a, w + width) for a, w in zip(arrays, wanted[open_queries].T)], 1).tolist()
        still = []
        for query, starts, ends in zip(open_queries.tolist(), low, high):
            hits = np.bincount(np.concatenate([o[s:e] for o, s, e in zip(order, starts, ends)]), minlength=len(base))
            near = np.flatnonzero(hits >= COLLISIONS)
            if len(near) >= goal:
                found[query] = near
            else:
                still.append(query)
        open_queries = np.array(still, np.int64)
        width *= 1.2
    return found


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """The ``count`` nearest rows of each row for which ``queries`` holds, itself left out.

    ``vectors`` holds ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``.
    """
    rows = stored(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("length"),
        F.coalesce(queries, F.lit(False)).alias("asks")), "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, chunks = -(-total // BLOCK_ROWS) or 1, -(-asking // BLOCK_ROWS) or 1
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    chunk = F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")
    # Every block of queries meets every block of candidates once.  Both sides number them by the
    # same type: equal numbers of different types would be sent to different tasks.
    candidates = rows.select("vec_id", "embedding", "length", own.alias("b"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("c"))
    asked = rows.where("asks").select("vec_id", "embedding", "length", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"), chunk.alias("c"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if left.num_rows and right.num_rows:
            base_ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            base, query = matrix(left["embedding"]), matrix(right["embedding"])
            rough = base.astype(np.float32)
            for near, identity, vector in zip(collision_search(base, query, 16 * count), query_ids.tolist(), query):
                near = near[base_ids[near] != identity]
                score = rough[near] @ vector.astype(np.float32)
                if len(near) > 2 * count:
                    # Rounding cannot push one of the best below this mark.
                    mark = np.partition(score, -count)[-count]
                    near = near[score >= mark - 1e-4 * max(np.abs(score).max(), 1e-30)]
                score = (base[near] * vector).sum(1)
                best = np.lexsort([base_ids[near], -score])[:count]
                out.append((np.full(len(best), identity), base_ids[near[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    pair = ["b", "c", "length"]
    found = candidates.groupBy(*pair).cogroup(asked.groupBy(*pair)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
