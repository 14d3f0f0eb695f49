"""Dropping re-delivered copies, and counting each line once."""

from __future__ import annotations

import re

import pytest

from landing_data import tables_dir
from linetally.operators.aggregate import count_tokens
from linetally.operators.once import count_tokens_once
from linetally.operators.tokenize import tokenize
from linetally.sources.landing import drop_copies, read_table, visible_lines


def _rows(spark):
    lines = read_table(spark, tables_dir("odd"), "text_lines")
    return lines.withColumn("bucket", lines.file_id % 3)


def _expected(rows, by):
    unique = rows.select("file_id", "byte_offset", *by, "line").distinct()
    return {tuple(r) for r in count_tokens(tokenize(unique, "line", keep=by), by).collect()}


@pytest.mark.parametrize("by", [(), ("bucket",)])
def test_each_line_counts_once(spark, by):
    rows = _rows(spark)
    got = {tuple(r) for r in count_tokens_once(rows, "line", by=by).collect()}
    assert got == _expected(rows, list(by))


def test_hot_copy_group_counts_once(spark):
    # One made-up line delivered 5,000 times next to a few single lines.
    rows = spark.createDataFrame(
        [(1, 0, "hot hot line")] * 5000 + [(1, 20, "cold line"), (2, 0, "line")],
        "file_id long, byte_offset long, line string")
    got = {tuple(r) for r in count_tokens_once(rows, "line").collect()}
    assert got == {("hot", 2), ("line", 3), ("cold", 1)}


@pytest.mark.parametrize("table", ["text_lines", "flow_lines", "count_lines"])
def test_drop_copies_keeps_one_row_per_key(spark, table):
    rows = read_table(spark, tables_dir("odd"), table)
    kept = drop_copies(rows).collect()
    assert sorted(map(tuple, kept)) == sorted(map(tuple, rows.distinct().collect()))
    assert len({(r.file_id, r.byte_offset) for r in kept}) == len(kept)


def test_drop_copies_handles_a_hot_copy_group(spark):
    # One made-up line delivered 5,000 times next to two single lines.
    rows = spark.createDataFrame(
        [(1, 0, "hot")] * 5000 + [(1, 4, "a"), (2, 0, "b")],
        "file_id long, byte_offset long, line string")
    kept = drop_copies(rows).collect()
    assert sorted(map(tuple, kept)) == [(1, 0, "hot"), (1, 4, "a"), (2, 0, "b")]


def test_dropping_copies_spreads_lines_by_more_than_their_file(spark):
    # With a tiny broadcast threshold the file filter shuffles by file; the distinct must not keep that.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        root = tables_dir("odd")
        lines = visible_lines(read_table(spark, root, "source_files"), read_table(spark, root, "text_lines"), "corpus")
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"hashpartitioning\(file_id#\d+L, byte_offset#\d+L, line#\d+", plan)
