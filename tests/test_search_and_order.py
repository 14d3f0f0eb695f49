"""Ordered groups, phrases, spelling variants and quantiles of spans, on small made-up rows and the test tables."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from landing_data import duck, tables_dir
from linetally.operators.custom import longest_run, reduce_groups
from linetally.plans.corpus import lines_of_words
from linetally.plans.phrases import build_phrase_index, find_phrases, word_places
from linetally.plans.reference_sql import reference_sql
from linetally.plans.spelling import core_word_counts, one_edit_pairs
from linetally.plans.upload_quantiles import QUANTILES, upload_quantiles_by_span


def test_reducers_get_ordered_values(spark):
    rows = [(k, (7 * i + k) % 50, f"v{i}") for k in range(5) for i in range(50)] + [(None, 2, "b"), (None, 1, "a"), (None, None, "0")]
    frame = spark.createDataFrame(rows, "k long, place long, v string").repartition(7)

    def join(key, batches):
        yield key, " ".join(v for batch in batches for v in batch.column("value").to_pylist())

    got = {r.k: r.vs for r in reduce_groups(frame, "k", "v", join, "k long, vs string", arrow=True, order_by=("place",)).collect()}
    expected = {k: " ".join(v for _, v in sorted((p, v) for key, p, v in rows if key == k)) for k in range(5)}
    assert got == {**expected, None: "0 a b"}
    with pytest.raises(ValueError):
        reduce_groups(frame, "k", "v", join, "k long, vs string", combine=True, order_by=("place",))


@pytest.mark.parametrize("size", [1, 2, 3, 20])
def test_longest_run_goes_on_across_batches(size):
    names = ["a", "a", None, "a", "b", "b", "b", None, None, None, None, "c", "c", "c"]
    values = pa.array([{"name": n, "at": i} for i, n in enumerate(names)], pa.struct([("name", pa.string()), ("at", pa.int64())]))
    batches = [pa.RecordBatch.from_arrays([values[i:i + size]], ["value"]) for i in range(0, len(names), size)]
    assert list(longest_run("k", iter(batches))) == [("k", "b", 3, 4)]
    assert list(longest_run("k", iter([]))) == []


def test_phrases_are_found_where_they_stand(spark, tmp_path):
    rows = [(1, 0, "* * * *"), (1, 9, "to be or  not\tto be"), (2, 0, "to be"), (2, 7, "be to"), (3, 0, "")] + [
        (9, i, f"filler{i} line") for i in range(20_000)]
    lines = spark.createDataFrame(rows, "file_id long, byte_offset long, line string")
    path = build_phrase_index(lines, str(tmp_path / "index"), block_bytes=64 << 10)
    got = sorted(map(tuple, find_phrases(spark, path, ["* *", "to be", " to  be or", "be be", "", "to be"]).collect()))
    assert got == [(" to  be or", 1, 9, 1), ("* *", 1, 0, 1), ("* *", 1, 0, 2), ("* *", 1, 0, 3), ("to be", 1, 9, 1),
                   ("to be", 1, 9, 5), ("to be", 2, 0, 1)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its scans and their metrics
    try:
        found = find_phrases(spark, path, ["to be"])
        found.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
    scan = next(leaf for leaf in map(leaves.apply, range(leaves.size())) if "FileScan parquet" in leaf.toString())
    assert scan.metrics().apply("numOutputRows").value() < 20_000  # of 40,013 rows in the index


@pytest.mark.parametrize("all_keys", ["false", "true"])
def test_words_move_once_to_the_lines_that_hold_them(spark, all_keys):
    rows = [(2, 0, "b a b"), (1, 7, "a\ta"), (1, 7, "a\ta"), (1, 3, "a"), (1, 3, "c"), (1, None, "to a"), (None, 3, "b"),
            (None, 1, "b"), (3, None, "to"), (1, 0, ""), (1, 9, None)]
    before = spark.conf.get("spark.sql.requireAllClusterKeysForDistribution")
    spark.conf.set("spark.sql.requireAllClusterKeysForDistribution", all_keys)
    try:
        index = lines_of_words(spark.createDataFrame(rows, "file_id long, byte_offset long, line string"))
        assert list(map(tuple, index.collect())) == [
            ("a", 1, [3, 7]), ("a", 2, [0]), ("b", None, [1, 3]), ("b", 2, [0]), ("c", 1, [3]), ("to", 1, []), ("to", 3, [])]
        plan = index._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.requireAllClusterKeysForDistribution", before)
    assert "rangepartitioning(word" in plan and "hashpartitioning(word" not in plan


def test_word_places_are_sorted_once_and_never_gathered(spark, tmp_path):
    rows = [(2, 0, "b a b"), (1, 7, "a\ta"), (1, None, "to be"), (1, None, "to be or"), (None, 3, "b"), (1, 0, ""), (1, 3, None)]
    places = word_places(spark.createDataFrame(rows, "file_id long, byte_offset long, line string"))
    assert list(map(tuple, places.collect())) == [
        ("a", 1, 7, 1), ("a", 1, 7, 2), ("a", 2, 0, 2), ("b", None, 3, 1), ("b", 2, 0, 1), ("b", 2, 0, 3),
        ("be", 1, None, 2), ("be", 1, None, 2), ("or", 1, None, 3), ("to", 1, None, 1), ("to", 1, None, 1)]
    plan = places._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Repartition") == 1
    lines = spark.createDataFrame(rows, "file_id long, byte_offset long, line string")
    path = build_phrase_index(lines, str(tmp_path / "index"))
    got = find_phrases(spark, path, ["to be", "b", "a a"]).collect()
    # Two lines under one key count as one line that holds every place twice.
    assert sorted(map(str, map(tuple, got))) == ["('a a', 1, 7, 1)", "('b', 2, 0, 1)", "('b', 2, 0, 3)", "('b', None, 3, 1)"]


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:] and len(b) == len(a) + 1)


@pytest.mark.parametrize("long_word", [100, 4])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, long_word):
    rng = random.Random(3)
    words = {"".join(rng.choices("aab😀é", k=rng.randint(1, 8))): rng.randint(1, 4) for _ in range(400)}
    got = one_edit_pairs(spark.createDataFrame(list(words.items()), "word string, cnt long"), long_word).collect()
    expected = []
    for a in words:
        for b in words:
            if _one_edit(a, b) and (-words[a], a.encode()) < (-words[b], b.encode()):
                expected.append((a, b, words[a], words[b]))
    assert sorted(map(tuple, got)) == sorted(expected)


def test_words_move_once_to_meet_their_variants(spark, tmp_path):
    words = [("aab", 2), ("ab", 2), ("aaab", 1), ("b", None), (None, 3), ("abcdef", 1), ("abcde", 1), ("abcdeg", 4)]
    spark.createDataFrame(words, "word string, cnt long").write.parquet(str(tmp_path / "words"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pairs = one_edit_pairs(spark.read.parquet(str(tmp_path / "words")), long_word=5)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, pairs.collect()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == [("aab", "aaab", 2, 1), ("aab", "ab", 2, 2), ("ab", "b", 2, 2), ("abcde", "abcdef", 1, 1),
                   ("abcdeg", "abcde", 4, 1), ("abcdeg", "abcdef", 4, 1)]
    # One exchange for each way to meet, and one to drop repeated meetings of long words.
    assert plan.count("ReusedExchange") == 2 and plan.count("- Exchange hashpartitioning") == 3


def test_words_lose_what_surrounds_their_letters(spark):
    tokens = [('"word,"', 2), ("word", 1), ("...", 5), ("7", 1), ("x", 1), ("(x)", 1), ("a-b́!", 1), ("\n1a\nb2", 1)]
    got = {r.word: r.cnt for r in core_word_counts(spark.createDataFrame(tokens, "word string, cnt long")).collect()}
    assert got == {"word": 3, "x": 2, "a-b́": 1, "a\nb": 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_of_spans_stay_within_their_error(spark, scale):
    root = tables_dir(scale)
    days: dict = {}
    sql = reference_sql("flowlog_records").replace("SELECT * FROM parsed", """
        SELECT CAST(regexp_extract(path, '/dt=([0-9-]{10})/', 1) AS DATE), up_bytes FROM parsed JOIN source_files USING (file_id)
        WHERE up_bytes IS NOT NULL AND regexp_extract(path, '/dt=([0-9-]{10})/', 1) != ''""")
    for day, size in duck(root).execute(sql).fetchall():
        days.setdefault(day, []).append(size)
    rows = upload_quantiles_by_span(spark, root).collect()
    assert len(rows) == len(days) * (len(days) + 1) // 2
    for row in rows:
        values = [v for day, some in days.items() if row.first_day <= day <= row.last_day for v in some]
        assert row.records == len(values)
        for name, q in QUANTILES.items():
            assert sum(v < row[name] for v in values) <= (q + 0.005) * len(values)
            assert sum(v <= row[name] for v in values) >= (q - 0.005) * len(values) and row[name] in values
