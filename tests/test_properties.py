"""Laws the operators obey, checked against brute-force versions of the same result."""

from __future__ import annotations

from collections import Counter
from typing import Any, Iterator, Tuple

import pandas as pd
import pytest
from pyspark.sql import functions as F

from landing_data import duck, tables_dir
from linetally import flat_map_pairs, reduce_groups, tokenize, word_count
from linetally.operators.aggregate import field_totals, sum_by_key
from linetally.operators.custom import token_lengths
from linetally.operators.sketch import approx_distinct
from linetally.operators.sort import sort_by_key
from linetally.plans import corpus, traffic
from linetally.plans.inputs import corpus_text
from linetally.plans.reference_sql import reference_sql
from linetally.sources.landing import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDTF", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tokenize_keeps_odd_spaces_inside_tokens(spark):
    df = spark.createDataFrame([("a\x0bb c\u00a0d",), ("",), (None,), (" \t\f\r\n",)], "t string")
    assert [r.word for r in tokenize(df, "t").collect()] == ["a\x0bb", "c\u00a0d"]


def test_word_counts_add_up_and_ignore_partitioning(spark):
    lines = read_table(spark, tables_dir("odd"), "text_lines")
    tokens = tokenize(lines, "line").count()
    few = {tuple(r) for r in word_count(lines.repartition(3), "line").collect()}
    many = {tuple(r) for r in word_count(lines.repartition(11), "line").collect()}
    assert few == many
    assert sum(c for _, c in few) == tokens
    halves = lines.randomSplit([0.5, 0.5], seed=7)
    total = Counter()
    for half in halves:
        total.update({w: c for w, c in word_count(half, "line").collect()})
    assert dict(total) == dict(few)


def test_sum_by_key_over_split_input_sums_again(spark):
    records = read_table(spark, tables_dir("odd"), "flow_records")
    whole = {tuple(r) for r in sum_by_key(records, "host", "down_bytes").collect()}
    parts = [sum_by_key(p, "host", "down_bytes") for p in records.randomSplit([0.3, 0.7], seed=3)]
    again = sum_by_key(parts[0].unionByName(parts[1]), "key", "value")
    assert {tuple(r) for r in again.collect()} == whole


def test_user_map_and_reduce_reproduce_word_count(spark):
    lines = read_table(spark, tables_dir("odd"), "text_lines")
    pairs = flat_map_pairs(lines, "line", lambda text: ((w, 1) for w, _ in token_lengths(text)))

    def total(key: Any, batches: Iterator[pd.DataFrame]) -> Iterator[Tuple[Any, int]]:
        yield key, int(sum(int(b["value"].sum()) for b in batches))

    counted = reduce_groups(pairs, "key", "value", total, "word string, cnt bigint")
    expected = {tuple(r) for r in word_count(lines, "line").collect()}
    assert {tuple(r) for r in counted.collect()} == expected


@pytest.mark.parametrize("arrow", [False, True])
def test_reduce_groups_sees_a_large_group_in_one_call(spark, arrow):
    df = spark.range(50_000).select(F.lit("hot").alias("k"), F.col("id").alias("v"))
    df = df.unionByName(spark.createDataFrame([("cold", 5)], "k string, v long"))

    def describe(key: Any, batches: Iterator[pd.DataFrame]) -> Iterator[Tuple[Any, int, int]]:
        sizes = [len(b) for b in batches]
        yield key, len(sizes), sum(sizes)

    rows = {r.k: r for r in reduce_groups(df, "k", "v", describe,
                                          "k string, batches long, n long", arrow=arrow).collect()}
    assert rows["hot"].n == 50_000 and rows["hot"].batches > 1
    assert rows["cold"].n == 1


@pytest.mark.parametrize("arrow", [False, True])
def test_reducers_are_exact_for_large_values_and_nulls(spark, arrow):
    from linetally.operators import custom

    big = 2 ** 62
    rows = [("a", big + 3), ("a", big + 1), ("a", None), ("b", None), (None, 7),
            ("c", -1), ("c", 5)]
    df = spark.createDataFrame(rows, "k string, v long")
    median = custom.lower_median_arrow if arrow else custom.lower_median
    total = custom.sum_values_arrow if arrow else custom.sum_values
    for combine in (False, True):
        got = {tuple(r) for r in reduce_groups(df, "k", "v", median, "key string, value bigint",
                                               combine=combine, arrow=arrow).collect()}
        assert got == {("a", big + 1), ("b", None), (None, 7), ("c", -1)}
    # Sums stay below 2^63 but far above 2^53, where floats would round.
    small = 2 ** 60
    shifted = [(k, None if v is None else v - big + small) if k == "a" else (k, v)
               for k, v in rows]
    sums = spark.createDataFrame(shifted, "k string, v long")
    for combine in (False, True):
        got = {tuple(r) for r in reduce_groups(sums, "k", "v", total, "key string, value bigint",
                                               combine=combine, arrow=arrow).collect()}
        assert got == {("a", 2 * small + 4), ("b", None), (None, 7), ("c", 4)}


def test_flat_map_pairs_yields_nothing_for_some_lines(spark):
    df = spark.createDataFrame([("a bb",), ("",), (None,)], "t string")
    pairs = sorted(tuple(r) for r in flat_map_pairs(df, "t", token_lengths).collect())
    assert pairs == [("a", 1), ("bb", 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_words_estimate_within_five_percent(spark, scale):
    root = tables_dir(scale)
    estimate = corpus.distinct_words_approx(spark, root).collect()[0].distinct_words
    exact = len(duck(root).execute(reference_sql("corpus_word_counts")).fetchall())
    assert abs(estimate - exact) <= 0.05 * exact
    reshuffled = tokenize(corpus_text(spark, root).repartition(5), "line")
    again = approx_distinct(reshuffled, "word").collect()[0][0]
    assert abs(again - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_phones_estimate_within_five_percent_per_host(spark, scale):
    root = tables_dir(scale)
    estimates = {r.host: r.phones for r in traffic.distinct_phones_approx(spark, root).collect()}
    exact = dict(duck(root).execute(
        "SELECT host, count(DISTINCT phone) FROM flow_records GROUP BY host").fetchall())
    assert estimates.keys() == exact.keys()
    for host, n in exact.items():
        assert abs(estimates[host] - n) <= 0.05 * n, host


def test_jvm_operators_have_no_python_and_combine_before_shuffle(spark):
    root = tables_dir("sf0.001")
    lines = read_table(spark, root, "text_lines")
    records = read_table(spark, root, "flow_records")
    plans = {
        "word_count": word_count(lines, "line"),
        "sum_by_key": sum_by_key(records, "host", "down_bytes"),
        "field_totals": field_totals(records, "phone", ["up_bytes", "down_bytes"]),
        "sort_by_key": sort_by_key(records, "phone"),
        "tokenize": tokenize(lines, "line"),
    }
    for name, df in plans.items():
        text = _plan(df)
        assert not any(node in text for node in PYTHON_NODES), name
        if name in ("word_count", "sum_by_key", "field_totals"):
            assert "partial_" in df._jdf.queryExecution().executedPlan().toString() or \
                "partial_" in df._jdf.queryExecution().sparkPlan().toString(), name


def test_scan_reads_only_needed_columns(spark):
    root = tables_dir("sf0.001")
    df = traffic.host_down_bytes(spark, root)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<host:string,down_bytes:bigint>" in text


def test_corpus_scan_pushes_the_dataset_filter_and_prunes_columns(spark):
    text = corpus.corpus_word_counts(spark, tables_dir("sf0.001"))._jdf.queryExecution() \
        .sparkPlan().toString()
    assert "EqualTo(dataset,corpus)" in text
    assert "ReadSchema: struct<file_id:bigint,byte_offset:bigint,line:string>" in text
    assert "ReadSchema: struct<file_id:bigint,path:string,dataset:string>" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_operators_compose_with_transform(spark):
    df = spark.createDataFrame([("b a b",), ("a",)], "line string")
    counts = df.transform(word_count, "line").transform(sort_by_key, "word")
    assert [tuple(r) for r in counts.collect()] == [("a", 2), ("b", 2)]
    totals = (spark.createDataFrame([("k", 1, None), ("k", 2, 5)], "key string, u long, d long")
              .transform(field_totals, "key", ["u", "d"]))
    assert [tuple(r) for r in totals.collect()] == [("k", 3, 5)]
