"""Streams end with the batch results across restarts, re-deliveries and late files."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from linetally.operators.aggregate import field_totals, word_count
from linetally.sources.tsv import parse_flow_lines
from linetally.streaming.flow_totals import (compact_flow_totals, read_flow_totals, read_quarantine,
                                            start_flow_totals_stream)
from linetally.streaming.update_table import batch_writer, compact, read_latest
from linetally.streaming.word_count import (LINE_SCHEMA, read_line_stream, read_word_counts,
                                            start_word_count_stream)

FILES = "file_id long, path string, dataset string, size_bytes long, modified_at timestamp_ntz"


def _files(spark, dataset):
    when = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([
        (1, f"/landing/{dataset}/dt=2026-03-01/a", dataset, 1, when),
        (2, f"/landing/{dataset}/dt=2026-03-01/b", dataset, 1, when),
        (3, f"/landing/{dataset}/dt=2026-03-01/.c", dataset, 1, when),
        (4, f"/landing/{dataset}/dt=2026-02-20/late", dataset, 1, when + dt.timedelta(days=9)),
    ], FILES)


def _deliver(spark, folder: Path, name: str, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(str(folder / name))


def _run(start):
    start().awaitTermination()


def test_word_count_stream_survives_restart_and_redelivery(spark, tmp_path):
    src, table, cp = tmp_path / "src", str(tmp_path / "table"), str(tmp_path / "cp")
    files = _files(spark, "corpus")
    first = [(1, 0, "\ufeffa b a"), (1, 6, "b\r"), (3, 0, "hidden words"), (2, 0, "c")]
    second = [(1, 6, "b\r"), (2, 0, "c"), (4, 0, "a late\x0bword"), (2, 2, "")]
    _deliver(spark, src, "part-1", first)

    def start():
        lines = read_line_stream(spark, str(src / "*"), max_files_per_trigger=1)
        return start_word_count_stream(lines, files, table, cp, available_now=True,
                                       compact_every=2)

    _run(start)
    counts = {tuple(r) for r in read_word_counts(spark, table).collect()}
    assert counts == {("a", 2), ("b", 2), ("c", 1)}
    # Restart with the same checkpoint after more lines, some of them re-delivered.
    _deliver(spark, src, "part-2", second)
    _run(start)
    _run(start)
    expected_rows = {r for r in first + second if r[0] != 3}
    batch = word_count(spark.createDataFrame(sorted(expected_rows), LINE_SCHEMA)
                       .selectExpr("CASE WHEN byte_offset = 0 "
                                   "THEN regexp_replace(line, '^\\uFEFF', '') "
                                   "ELSE line END AS line"), "line")
    assert ({tuple(r) for r in read_word_counts(spark, table).collect()}
            == {tuple(r) for r in batch.collect()})
    assert any(name.startswith("_snapshot-") for name in os.listdir(table))


def test_flow_totals_stream_quarantines_once(spark, tmp_path):
    src, table, q, cp = (tmp_path / "src", str(tmp_path / "t"), str(tmp_path / "q"),
                         str(tmp_path / "cp"))
    files = _files(spark, "flowlog")
    first = [(1, 0, "r\tp1\th\t5\t1\r"), (1, 12, "header"), (2, 0, "r\t\th\t\t")]
    second = [(1, 12, "header"), (1, 0, "r\tp1\th\t5\t1\r"), (4, 0, "r\tp1\th\t-1\t9"),
              (3, 0, "r\tp1\th\t100\t100"), (4, 20, "r\tp1\th\t1e3\t1")]

    def start():
        lines = read_line_stream(spark, str(src / "*"), max_files_per_trigger=1)
        return start_flow_totals_stream(lines, files, table, q, cp, available_now=True)

    _deliver(spark, src, "part-1", first)
    _run(start)
    compact_flow_totals(spark, table)
    _deliver(spark, src, "part-2", second)
    _run(start)
    rows = sorted({r for r in first + second if r[0] != 3})
    parsed, rejected = parse_flow_lines(spark.createDataFrame(rows, LINE_SCHEMA))
    totals = field_totals(parsed, "phone", ["up_bytes", "down_bytes"])
    expected = {tuple(r) for r in totals.collect()}
    assert {tuple(r) for r in read_flow_totals(spark, table).collect()} == expected
    assert sorted(tuple(r) for r in read_quarantine(spark, q).collect()) == sorted(
        tuple(r) for r in rejected.collect())


def test_update_table_batches_apply_once_and_compact(spark, tmp_path):
    table = str(tmp_path / "t")
    write = batch_writer(table)
    schema = "word string, cnt long"
    write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    write(spark.createDataFrame([("a", 3)], schema), 1)
    write(spark.createDataFrame([("a", 99)], schema), 1)
    latest = read_latest(spark, table, "word", ["cnt"], schema)
    assert {tuple(r) for r in latest.collect()} == {("a", 3), ("b", 1)}
    compact(spark, table, "word", ["cnt"], schema)
    write(spark.createDataFrame([("b", 2)], schema), 2)
    latest = read_latest(spark, table, "word", ["cnt"], schema)
    assert {tuple(r) for r in latest.collect()} == {("a", 3), ("b", 2)}


def test_replayed_flow_batch_is_applied_once(spark, tmp_path):
    from linetally.streaming.flow_totals import _apply_batch

    table, q = str(tmp_path / "t"), str(tmp_path / "q")
    apply = _apply_batch(table, q)
    batch = spark.createDataFrame([(1, 0, "r\tp\th\t1\t2"), (1, 9, "bad")], LINE_SCHEMA)
    apply(batch, 0)
    apply(batch, 0)
    assert [tuple(r) for r in read_flow_totals(spark, table).collect()] == [("p", 1, 2)]
    assert [r.line for r in read_quarantine(spark, q).collect()] == ["bad"]


def test_stream_state_partitions_apply_to_that_query_only(spark, tmp_path):
    src, table, cp = tmp_path / "src", str(tmp_path / "table"), tmp_path / "cp"
    _deliver(spark, src, "part-1", [(1, 0, "a b")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    lines = read_line_stream(spark, str(src / "*"))
    start_word_count_stream(lines, _files(spark, "corpus"), table, str(cp), available_now=True,
                            state_partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert '"spark.sql.shuffle.partitions":"3"' in (cp / "offsets" / "0").read_text()
    assert {tuple(r) for r in read_word_counts(spark, table).collect()} == {("a", 1), ("b", 1)}


def test_stream_restarts_after_a_batch_was_published_but_not_committed(spark, tmp_path):
    src, table, cp = tmp_path / "src", str(tmp_path / "table"), tmp_path / "cp"

    def start():
        lines = read_line_stream(spark, str(src / "*"), max_files_per_trigger=1)
        return start_word_count_stream(lines, _files(spark, "corpus"), table, str(cp), available_now=True)

    _deliver(spark, src, "part-1", [(1, 0, "a b")])
    _run(start)
    # Without its commit, the batch looks as if the query had died right after publishing it.
    for name in ("0", ".0.crc"):
        if (cp / "commits" / name).exists():
            (cp / "commits" / name).unlink()
    _deliver(spark, src, "part-2", [(1, 20, "a")])
    _run(start)
    assert {tuple(r) for r in read_word_counts(spark, table).collect()} == {("a", 2), ("b", 1)}


def test_lines_wait_until_their_file_is_listed(spark, tmp_path):
    src, listing, table, cp = (tmp_path / n for n in ("src", "listing", "table", "cp"))
    listed = "file_id long, path string, dataset string"

    def run():
        lines, files = read_line_stream(spark, str(src / "*")), spark.readStream.schema(listed).parquet(str(listing / "*"))
        start_word_count_stream(lines, files, str(table), str(cp), available_now=True, state_partitions=3).awaitTermination()
        return {tuple(r) for r in read_word_counts(spark, str(table)).collect()}

    def name(part, rows):
        spark.createDataFrame(rows, listed).write.parquet(str(listing / part))

    name("part-1", [(1, "/in/a", "corpus")])
    _deliver(spark, src, "part-1", [(1, 0, "\ufeffa b"), (2, 0, "\ufeffb c"), (2, 9, "c"), (2, 9, "c"), (3, 0, "hidden"), (4, 0, "log")])
    assert run() == {("a", 1), ("b", 1)}
    name("part-2", [(2, "/in/b", "corpus"), (3, "/in/_c", "corpus"), (4, "/in/d", "flowlog"), (1, "/in/a", "corpus")])
    _deliver(spark, src, "part-2", [(2, 9, "c"), (3, 5, "hidden"), (2, 20, "d")])
    assert run() == {("a", 1), ("b", 2), ("c", 2), ("d", 1)}
    _deliver(spark, src, "part-3", [(1, 0, "\ufeffa b"), (2, 30, "d")])
    assert run() == {("a", 1), ("b", 2), ("c", 2), ("d", 2)}
