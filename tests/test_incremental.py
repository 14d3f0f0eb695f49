"""Daily outputs recount only changed days; the count table applies a batch once."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from linetally.plans.count_table import (load_new_files, read_count_table, read_loads, table_runs,
                                         upsert_counts)
from linetally.plans.daily import (daily_flow_totals_job, daily_word_count_job,
                                   read_daily_word_counts)
from linetally.sources.landing import id_ranges, rows_of_files

FILES = "file_id long, path string, dataset string, size_bytes long, modified_at timestamp_ntz"
LINES = "file_id long, byte_offset long, line string"


def _tables(spark, folder: Path, files, text_lines, flow_lines=()):
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows, schema in [("source_files", files, FILES), ("text_lines", text_lines, LINES),
                               ("flow_lines", list(flow_lines), LINES)]:
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(
            str(folder / f"{name}.parquet"))
    return str(folder)


def _when(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, 12, 0)


def _day_state(out: Path) -> dict[str, list[str]]:
    return {d: sorted(os.listdir(out / d)) for d in sorted(os.listdir(out)) if d.startswith("day=")}


def test_daily_word_count_recounts_only_days_with_late_files(spark, tmp_path):
    files = [
        (1, "/landing/corpus/dt=2026-03-01/a.txt", "corpus", 10, _when(1)),
        (2, "/landing/corpus/dt=2026-03-02/b.txt", "corpus", 10, _when(2)),
        (3, "/landing/corpus/dt=2026-03-02/_b.tmp", "corpus", 10, _when(2)),
    ]
    lines = [(1, 0, "\ufeffx y x"), (1, 6, "y"), (1, 6, "y"), (2, 0, "x z"), (3, 0, "hidden")]
    out = tmp_path / "out"
    root = _tables(spark, tmp_path / "t1", files, lines)
    assert daily_word_count_job(spark, root, str(out)) == ["2026-03-01", "2026-03-02"]
    first = _day_state(out)
    day1_parts = (out / "day=2026-03-01").stat().st_mtime_ns

    # Nothing changed: nothing is recounted.
    assert daily_word_count_job(spark, root, str(out)) == []

    # A late file lands in the folder of March 1st, on March 5th.
    late = files + [(4, "/landing/corpus/dt=2026-03-01/late.txt", "corpus", 5, _when(5))]
    root2 = _tables(spark, tmp_path / "t2", late, lines + [(4, 0, "z x")])
    assert daily_word_count_job(spark, root2, str(out)) == ["2026-03-01"]
    second = _day_state(out)
    assert second["day=2026-03-02"] == first["day=2026-03-02"]
    assert second["day=2026-03-01"] != first["day=2026-03-01"]
    assert day1_parts <= (out / "day=2026-03-01").stat().st_mtime_ns

    rows = {(str(r.day), r.word, r.cnt) for r in read_daily_word_counts(spark, str(out)).collect()}
    assert rows == {("2026-03-01", "x", 3), ("2026-03-01", "y", 2), ("2026-03-01", "z", 1),
                    ("2026-03-02", "x", 1), ("2026-03-02", "z", 1)}


def test_daily_flow_totals_quarantines_and_sums(spark, tmp_path):
    files = [(1, "/landing/flowlog/dt=2026-03-03/f.log", "flowlog", 10, _when(3))]
    flow = [(1, 0, "r\tp1\th\t5\t\r"), (1, 9, "r\tp1\th\t-2\t7"), (1, 20, "header\tx"),
            (1, 30, "r\t\th\t1\t1"), (1, 40, "r\tp1\th\t 1\t1")]
    root = _tables(spark, tmp_path / "t", files, [], flow)
    out = tmp_path / "out"
    daily_flow_totals_job(spark, root, str(out))
    totals = {(r.phone, r.up_bytes, r.down_bytes)
              for r in spark.read.parquet(str(out)).collect()}
    assert totals == {("p1", 3, 7), (None, 1, 1)}
    bad = {r.byte_offset for r in spark.read.parquet(str(out / "_quarantine")).collect()}
    assert bad == {20, 40}


def test_a_day_without_files_loses_its_outputs(spark, tmp_path):
    files = [(1, "/landing/flowlog/dt=2026-03-03/f.log", "flowlog", 10, _when(3)),
             (2, "/landing/flowlog/dt=2026-03-04/g.log", "flowlog", 10, _when(4))]
    flow = [(1, 0, "r\tp1\th\t5\t1"), (1, 20, "bad"), (2, 0, "r\tp2\th\t5\t1"), (2, 20, "bad")]
    out = tmp_path / "out"
    daily_flow_totals_job(spark, _tables(spark, tmp_path / "t1", files, [], flow), str(out))
    left = _tables(spark, tmp_path / "t2", files[1:], [], flow)
    assert daily_flow_totals_job(spark, left, str(out)) == ["2026-03-03"]
    assert [r.phone for r in spark.read.parquet(str(out)).collect()] == ["p2"]
    assert [r.file_id for r in spark.read.parquet(str(out / "_quarantine")).collect()] == [2]
    assert daily_flow_totals_job(spark, left, str(out)) == []


def test_loads_count_each_file_once(spark, tmp_path):
    files = [(1, "/landing/corpus/a", "corpus", 1, _when(1)), (2, "/landing/corpus/b", "corpus", 1, _when(2)),
             (3, "/landing/corpus/_c", "corpus", 1, _when(2)), (4, "/landing/corpus/d", "corpus", 1, _when(4))]
    lines = [(1, 0, "x y x"), (1, 0, "x y x"), (2, 0, "y z"), (3, 0, "hidden"), (4, 0, "x new")]
    table = str(tmp_path / "table")
    assert load_new_files(spark, _tables(spark, tmp_path / "t1", files[:3], lines), table) == 2
    root = _tables(spark, tmp_path / "t2", files, lines)
    assert load_new_files(spark, root, table) == 1
    assert load_new_files(spark, root, table) == 0
    assert len(os.listdir(table)) == 2
    assert {tuple(r) for r in read_count_table(spark, table).collect()} == {("x", 3), ("y", 2), ("z", 1), ("new", 1)}
    assert [(r.load_day.day, *r[1:]) for r in read_loads(spark, table).orderBy("load_day").collect()] == [
        (1, 1, 3, 2, 2), (2, 1, 2, 1, 3), (4, 1, 2, 1, 4)]


def test_daily_outputs_with_no_rows_read_back_empty(spark, tmp_path):
    from linetally.plans.daily import read_daily_flow_totals

    files = [(1, "/landing/flowlog/dt=2026-03-03/f.log", "flowlog", 0, _when(3)),
             (2, "/landing/corpus/dt=2026-03-03/c.txt", "corpus", 0, _when(3))]
    root = _tables(spark, tmp_path / "t", files, [], [])
    words, flows = tmp_path / "words", tmp_path / "flows"
    assert daily_word_count_job(spark, root, str(words)) == ["2026-03-03"]
    assert daily_flow_totals_job(spark, root, str(flows)) == ["2026-03-03"]
    assert read_daily_word_counts(spark, str(words)).count() == 0
    assert read_daily_flow_totals(spark, str(flows)).columns == [
        "day", "phone", "up_bytes", "down_bytes"]
    assert daily_word_count_job(spark, root, str(words)) == []


def test_upsert_applies_a_batch_once(spark, tmp_path):
    table = str(tmp_path / "counts")
    first = spark.createDataFrame([("a", 2), ("b", 1)], "word string, cnt long")
    upsert_counts(spark, table, first, "batch-1")
    new = spark.createDataFrame([("b", 4), ("c", 1), ("", 3)], "word string, cnt long")
    after = {tuple(r) for r in upsert_counts(spark, table, new, "batch-2").collect()}
    assert after == {("a", 2), ("b", 5), ("c", 1), ("", 3)}
    again = {tuple(r) for r in upsert_counts(spark, table, new, "batch-2").collect()}
    assert again == after
    assert {tuple(r) for r in read_count_table(spark, table).collect()} == after
    versions = sorted(n for n in os.listdir(table) if n.startswith("v="))
    assert versions == ["v=00000001", "v=00000002"]
    assert read_count_table(spark, str(tmp_path / "none")).count() == 0


def test_upserts_write_in_proportion_to_their_batches(spark, tmp_path):
    table = str(tmp_path / "counts")
    words = spark.range(2000).selectExpr("concat('w', id) AS word", "1L AS cnt")
    upsert_counts(spark, table, words, "first")
    written = 0
    for number in range(16):
        fresh = spark.createDataFrame([(f"w{number}", 2), (f"new{number}", 1)], "word string, cnt long")
        upsert_counts(spark, table, fresh, f"batch-{number}")
        written += spark.read.parquet(f"{table}/v={number + 2:08d}/counts").count()
    # 16 batches of two words write each word a few times, and never the 2,000 words of the table.
    assert written <= 32 * 5
    runs = table_runs(spark, table)
    assert runs[0] == (1, 2000) and len(runs) <= 6
    assert all(older > 2 * newer for (_, older), (_, newer) in zip(runs, runs[1:]))
    got = {r.word: r.cnt for r in read_count_table(spark, table).collect()}
    assert got == {**{f"w{i}": 3 if i < 16 else 1 for i in range(2000)}, **{f"new{i}": 1 for i in range(16)}}
    upsert_counts(spark, table, words, "batch-3")
    assert table_runs(spark, table) == runs


def test_a_new_file_reads_only_the_row_groups_around_it(spark, tmp_path):
    path = str(tmp_path / "lines")
    lines = spark.range(100_000).selectExpr("id div 100 AS file_id", "id % 100 AS byte_offset", "concat('a line ', id) AS line")
    lines.coalesce(1).sortWithinPartitions("file_id").write.option("parquet.block.size", 64 << 10).option(
        "parquet.page.size", 4 << 10).parquet(path)
    files = spark.createDataFrame([(3, "x"), (700, "y"), (702, "z")], "file_id long, day string")
    assert id_ranges(files, 2) == [(3, 3), (700, 702)]
    assert id_ranges(files.limit(0)) == []
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its scans and their metrics
    try:
        found = rows_of_files(spark.read.parquet(path), files)
        assert len(found.collect()) == 300
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
    scan = next(leaf for leaf in map(leaves.apply, range(leaves.size())) if "FileScan parquet" in leaf.toString())
    assert "PushedFilters: [Or(" in scan.toString()
    assert 300 <= scan.metrics().apply("numOutputRows").value() < 20_000
