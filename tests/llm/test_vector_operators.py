"""Vector operators agree with brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from linetally.llm import embedding_dedup, nearest


def _frame(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(300, 16))
    near = base[:1] + rng.normal(scale=0.1, size=(40, 16))
    rows = np.concatenate([base, near, base[5:6], base[5:6]])
    data = [(i, [float(x) for x in row], i % 2 if i < 300 else 0) for i, row in enumerate(rows)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [None] * 16, 0), (903, [float("nan")] * 16, 0), (904, data[0][1], None)]
    return spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int"), rows


def test_neighbours_by_inner_product(spark):
    frame, rows = _frame(spark)
    # Vectors that take no part, and one of another length, which meets no other.
    other = spark.createDataFrame([(950, [1.0, 2.0, 3.0], 0)], frame.schema)
    got = nearest.nearest_neighbours(frame.where("vec_id < 904").unionByName(other), F.col("vec_id") % 10 == 0, 5).toPandas()
    products = rows @ rows.T
    np.fill_diagonal(products, -np.inf)
    assert set(got.query_id) == set(range(0, len(rows), 10))
    hits = 0
    for query, part in got.groupby("query_id"):
        true = np.lexsort([np.arange(len(rows)), -products[query]])[:5]
        hits += len(set(true) & set(part.vec_id))
        assert np.allclose(part.score, products[query, part.vec_id]) and sorted(part["rank"]) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * len(got)
    assert nearest.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_near_copies_of_a_label(spark):
    frame, rows = _frame(spark)
    linked = embedding_dedup.link_vectors(frame)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked.collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    label = np.array([i % 2 if i < 300 else 0 for i in range(len(rows))])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.minimum(component, np.where(links, component, len(rows)).min(1))
    expected = {i: (int(links[i].sum()), int(component[i]), bool(component[i] == i)) for i in range(len(rows))}
    assert got == expected | {i: (0, i, True) for i in range(900, 905)}
    assert embedding_dedup.audit_recall(frame, linked, every=1) == 1.0


def test_dense_groups_with_weaker_links_between_them(spark):
    # Made-up vectors: 60 near copies around each of two centres, at cosine 0.99 within and 0.94 across.
    rng = np.random.default_rng(8)
    noise = rng.normal(size=(120, 62))
    noise *= 0.1 / np.linalg.norm(noise, axis=1, keepdims=True)
    angle = np.repeat([0.0, np.arccos(0.94 / 0.99)], 60)
    rows = np.column_stack([np.sqrt(0.99) * np.cos(angle), np.sqrt(0.99) * np.sin(angle), noise])
    frame = spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    got = {(r.n_links, r.component_id) for r in embedding_dedup.link_vectors(frame).collect()}
    assert got == {(119, 0)}


def _pairs_among_others(spark, others):
    """Made-up vectors: 200 pairs just above a cosine of 0.93, ids 2i and 2i + 1, among evenly spread ones."""
    rng = np.random.default_rng(9)
    one, two = rng.normal(size=(2, 200, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    two -= (two * one).sum(1, keepdims=True) * one
    two *= np.sqrt(1 - 0.9301 ** 2) / np.linalg.norm(two, axis=1, keepdims=True)
    rows = np.concatenate([np.stack([one, 0.9301 * one + two], 1).reshape(400, 64), rng.normal(size=(others, 64))])
    ids = pa.array(range(len(rows)), pa.int64())
    return spark.createDataFrame(pa.table({"vec_id": ids, "node": ids, "embedding": pa.array(rows.tolist()), "label": pa.array([0] * len(rows), pa.int64())}))


def test_lone_pairs_are_found_in_a_large_label(spark):
    linked = embedding_dedup.link_vectors(_pairs_among_others(spark, 20_000).drop("node"))
    assert sorted(r.vec_id for r in linked.where("n_links = 1").collect()) == list(range(400))


def test_lone_pairs_are_found_in_buckets(spark):
    pairs = embedding_dedup.near_pairs(_pairs_among_others(spark, 4000), 0.93, whole=1000)
    assert {(min(r), max(r)) for r in pairs.collect()} == {(i, i + 1) for i in range(0, 400, 2)}


def test_task_calls_do_not_grow_with_the_vectors():
    assert all(vectors / embedding_dedup.shared_calls(vectors) <= embedding_dedup.TILE for vectors in (0, 1000, 10 ** 6, 10 ** 10))
