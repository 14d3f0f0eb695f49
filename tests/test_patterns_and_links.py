"""Frequent word sets and link scores equal a direct computation."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from landing_data import duck, tables_dir
from linetally.plans import link_ranking, word_sets
from linetally.plans.link_ranking import phone_host_ranking, rank_links
from linetally.plans.word_sets import frequent_sets


@pytest.mark.parametrize("percent", [5, 20])
def test_frequent_sets_equal_a_count_of_all_sets(spark, percent):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefgé", weights=[8, 7, 6, 5, 1, 1, 1, 1], k=rng.randint(0, 6))) for _ in range(300)]
    sets = [set(t.split()) for t in texts if t.split()]
    counts: dict = {}
    for words in sets:
        for size in range(1, len(words) + 1):
            for some in combinations(sorted(words), size):
                counts[some] = counts.get(some, 0) + 1
    got = frequent_sets(spark.createDataFrame([(t,) for t in texts], "line string"), percent).collect()
    assert {tuple(r.words): r.lines for r in got} == {w: n for w, n in counts.items() if 100 * n >= percent * len(sets)}
    assert len(got) == len({tuple(r.words) for r in got})


def test_frequent_sets_add_up_over_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(word_sets, "BLOCK_BYTES", 64)
    monkeypatch.setattr(word_sets, "SETS_AT_ONCE", 2)
    texts = ["a b c d"] * 70 + ["b c d e"] * 70 + ["f"] * 60
    lines = spark.createDataFrame([(t,) for t in texts], "line string").repartition(3)
    got = {tuple(r.words): r.lines for r in frequent_sets(lines, 35).collect()}
    subsets = {some for held in ("abcd", "bcde") for size in range(1, 5) for some in combinations(held, size)}
    assert got == {some: 140 if set(some) <= set("bcd") else 70 for some in subsets}
    block = next(word_sets._line_bits(["a", "b"])(iter([pa.record_batch({"items": [["a", "x"], ["b", "a"]]})] * 9)))
    assert block.column("bits")[0].as_buffer().size == 64


def _scores(edges):
    nodes = sorted({(0, a) for a, _ in edges} | {(1, b) for _, b in edges})
    place = {node: i for i, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        matrix[place[0, a], place[1, b]] = matrix[place[1, b], place[0, a]] = 1
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * matrix / matrix.sum(0), np.full(len(nodes), 0.15 / len(nodes)))
    return {(("phone", "host")[side], name): (int(matrix[i].sum()), exact[i]) for i, (side, name) in enumerate(nodes)}


def _assert_scores(rows, expected):
    assert {(r.kind, r.name) for r in rows} == expected.keys() and len(rows) == len(expected)
    for row in rows:
        links, score = expected[row.kind, row.name]
        assert row.links == links and row.score == pytest.approx(score, rel=1e-3)


def test_link_scores_equal_the_exact_solution(spark):
    rng = random.Random(8)
    edges = {(f"n{int(rng.paretovariate(0.7)) % 150}", f"n{int(rng.paretovariate(0.5)) % 90}") for _ in range(600)} | {("alone", "too")}
    rows = [*edges, *list(edges)[:50], (None, "n1"), ("n1", None)]
    frame = spark.createDataFrame(rows, "phone string, host string")
    _assert_scores(rank_links(frame, "phone", "host").collect(), _scores(edges))
    assert rank_links(frame.limit(0), "phone", "host").count() == 0


@pytest.mark.parametrize("shared", [0, 500])
@pytest.mark.parametrize("ends", [("phone", "host"), ("host", "phone")])
def test_link_scores_do_not_depend_on_where_links_lie(spark, monkeypatch, shared, ends):
    monkeypatch.setattr(link_ranking, "SHARED_NODES", shared)
    edges = {(f"n{i}", f"n{i * i % 7}") for i in range(40)} | {(f"n{i}", "n1") for i in range(0, 40, 3)}
    frame = spark.createDataFrame(sorted(edges), list(ends))
    names = dict(zip(("phone", "host"), ends))
    _assert_scores(rank_links(frame, *ends).collect(), {(names[kind], n): score for (kind, n), score in _scores(edges).items()})
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_ranking_of_the_traffic_records(spark):
    root = tables_dir("sf0.001")
    edges = duck(root).execute("SELECT DISTINCT phone, host FROM flow_records WHERE phone IS NOT NULL AND host IS NOT NULL").fetchall()
    rows = phone_host_ranking(spark, root).collect()
    _assert_scores(rows, _scores(edges))
    assert sum(r.score for r in rows) == pytest.approx(1, rel=1e-4)
