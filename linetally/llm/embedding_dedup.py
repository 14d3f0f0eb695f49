"""Near copies among embeddings, found by comparing all vectors that may be close.

Equal vectors are taken together first.  A label of moderate size is compared as
a whole.  A larger one is split into buckets by random planes, several times
over: close vectors are seldom parted, and the more vectors there are, the more
often the split is repeated.  The chance to miss a pair exactly at the threshold
stays below one in a million divided by the number of vectors, at every size.
The pairs found connect vectors to groups.  Each group is then compared as a
whole in bounded tiles, so that all links within it count.

Only vectors with equal, non-null labels are compared.  Null or zero vectors and
those with null or non-finite components link with nothing; they are still
returned, each as its own component.  All other vectors must have one length.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.components import connected_components
from linetally.llm.nearest import matrix, usable
from linetally.llm.tables import stored

TILE = 1024
#: Labels of up to so many distinct vectors are compared as a whole.
WHOLE = 1 << 16
# Vectors in one tile while pairs are searched; a task compares two tiles at a time.
_PAIR_TILE = 2048
# Chance to miss a pair at the threshold, times the vectors of its label.
_MISSED = 1e-6


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    rows = matrix(column)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def _splits(size: int, threshold: float, whole: int) -> tuple[int, int]:
    """How often to split a label of ``size`` vectors into buckets, and by how many planes each time."""
    if size <= whole:
        return 1, 0
    planes = ceil(log2(16 * size / whole))
    together = (1 - acos(threshold) / pi) ** planes
    return ceil(log(_MISSED / size) / log1p(-min(together, 0.999))), planes


def near_pairs(vectors: DataFrame, threshold: float, whole: int = WHOLE, seed: int = 3) -> DataFrame:
    """Pairs (``u``, ``v``) at or above the threshold, enough of them to connect all that is linked.

    ``vectors`` holds distinct vectors as ``node``, ``label`` and ``embedding``.
    """

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = table["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = table.filter(pa.array(sizes == size)).drop_columns(["size"])
                rows = matrix(part["embedding"])
                splits, planes = _splits(size, threshold, whole)
                for number in range(splits):
                    directions = np.random.default_rng([seed, number]).normal(size=(rows.shape[1], planes))
                    bucket = (rows @ directions > 0) @ (1 << np.arange(planes)) + (number << 40)
                    yield from part.append_column("bucket", pa.array(bucket.astype(np.int64))).to_batches()

    def connect(table: pa.Table) -> pa.Table:
        node, unit = table["node"].to_numpy(), _unit(table["embedding"])
        linked = np.concatenate([unit[i:i + 512] @ unit.T >= threshold for i in range(0, len(unit), 512)])
        np.fill_diagonal(linked, False)
        # A spanning forest of the links says as much as all of them.
        waiting, edges = linked.any(1), [(np.zeros(0, np.int64),) * 2]
        for start in np.flatnonzero(waiting):
            reached = np.array([start] if waiting[start] else [], np.int64)
            waiting[start] = False
            while len(reached):
                near = linked[reached]
                new = np.flatnonzero(near.any(0) & waiting)
                edges.append((node[new], node[reached[near[:, new].argmax(0)]]))
                waiting[new] = False
                reached = new
        return pa.table(dict(zip(["u", "v"], map(np.concatenate, zip(*edges)))))

    sizes = vectors.groupBy("label").agg(F.count("*").alias("size"))
    spread = vectors.select("node", "label", "embedding").join(sizes, "label").select("node", "label", "embedding", "size").mapInArrow(
        buckets, "node long, label long, embedding array<double>, bucket long")
    filled = spread.groupBy("label", "bucket").agg(F.ceil(F.count("*") / _PAIR_TILE).cast("int").alias("tiles"))
    tiled = spread.join(filled, ["label", "bucket"]).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    # Each two tiles of a bucket meet once; that also compares each of them with itself.
    met = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).where("tiles = 1 or tile != other")
    return met.select("label", "bucket", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"), "node", "embedding").groupBy(
        "label", "bucket", "one", "two").applyInArrow(connect, "u long, v long")


def shared_calls(vectors: int) -> int:
    """Task calls among which small groups are dealt, so that each holds about one tile of ``vectors`` at most."""
    return max(256, -(-vectors // TILE))


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.col("label").cast("long").alias("label"))
    good = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull())
    distinct = stored(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    groups = connected_components(near_pairs(distinct, threshold))
    members = stored(groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct()), "vector-groups")
    grouped = distinct.join(members, "node")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = grouped.join(sizes, "component").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    # Each tile of a group meets every other one, once as the counted side.
    sides = tiled.select("component", "tile", other.alias("against"), F.lit(True).alias("counted"), "node", "copies", "embedding").unionByName(
        tiled.select("component", other.alias("tile"), F.col("tile").alias("against"), F.lit(False).alias("counted"), "node", "copies", "embedding"))
    # Small groups share a task call; the group number keeps them apart.
    batch = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(shared_calls(members.count())))).otherwise(F.xxhash64("component"))
    sides = sides.join(sizes, "component").withColumn("batch", batch)

    def count(table: pa.Table) -> pa.Table:
        group, side = table["component"].to_numpy(), table["counted"].to_numpy(zero_copy_only=False)
        node, copies, unit = table["node"].to_numpy(), table["copies"].to_numpy(), _unit(table["embedding"])
        order = np.argsort(group, kind="stable")
        out = [(np.zeros(0, np.int64),) * 2]
        for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            one, two = part[side[part]], part[~side[part]]
            linked = (unit[one] @ unit[two].T >= threshold) | (node[one][:, None] == node[two])
            out.append((node[one], linked @ copies[two]))
        found = [np.concatenate(c) for c in zip(*out)]
        return pa.table(dict(zip(["node", "links"], found)))

    counted = sides.groupBy("batch", "tile", "against").applyInArrow(count, "node long, links long")
    links = counted.groupBy("node").agg(F.sum("links").alias("links"))
    labels = distinct.select("label", "embedding", "node", "copies").join(links, "node", "left").join(members, "node", "left").select(
        "label", "embedding", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    ids = good.join(labels, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    rest = rows.where(~usable(F.col("embedding")) | F.col("label").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return ids.unionByName(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def audit_recall(vectors: DataFrame, linked: DataFrame, threshold: float = 0.93, every: int = 50) -> float:
    """Share of the links of every ``every``-th vector, compared with all others of its label, that ``linked`` counts."""
    rows = vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull()).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("e"))
    asked = rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("q"), "label", F.col("e").alias("f"))

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    cosine = dot(F.col("e"), F.col("f")) / F.sqrt(dot(F.col("e"), F.col("e")) * dot(F.col("f"), F.col("f")))
    true = rows.join(asked, "label").where((F.col("vec_id") != F.col("q")) & (cosine >= threshold)).count()
    found = linked.where(F.col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0] or 0
    return found / true if true else 1.0


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among the embeddings of each label, at a cosine of 0.93."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
