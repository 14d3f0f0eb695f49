"""File-level behaviour of the scans, the sink and the file-to-file job."""

from __future__ import annotations

import bz2
import gzip
import os
from pathlib import Path

import pytest
from landing_data import tables_dir
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linetally import kv_text_sink, sort_by_key, sum_by_key, text_scan, tsv_scan
from linetally.operators.aggregate import field_totals
from linetally.plans import jobs
from linetally.plans.jobs import flow_totals_file_job, word_count_job
from linetally.sources import fs, sink

# A made-up traffic log in the shape of a collector's output: tabs, CRLF
# line ends, one record sent twice, a leading zero and no final line break.
ACCESS_LOG = (
    b"100000001\t10000000001\ta.example\t10\t200\r\n"
    b"100000002\t00000000002\tb.example\t2\t10\r\n"
    b"100000001\t10000000001\ta.example\t10\t200\r\n"
    b"100000001\t00000000002\ta.example\t5\t2"
)
ACCESS_LOG_TOTALS = [("00000000002", 7, 12), ("10000000001", 20, 400)]
ACCESS_LOG_COUNTS = (
    b"00000000002\t2\n10\t3\n10000000001\t2\n100000001\t3\n100000002\t1\n"
    b"2\t2\n200\t2\n5\t1\na.example\t3\nb.example\t1\n"
)
PROSE = b"the cat  The\tcat,\n\n the end \n"
PROSE_COUNTS = b"The\t1\ncat\t1\ncat,\t1\nend\t1\nthe\t2\n"


def _write(path: Path, data: bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    return str(path)


def _part_bytes(folder: Path) -> bytes:
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return b"".join((folder / p).read_bytes() for p in parts)


@pytest.mark.parametrize("data,expected", [(ACCESS_LOG, ACCESS_LOG_COUNTS), (PROSE, PROSE_COUNTS)])
def test_word_count_job_output_bytes(spark, tmp_path, data, expected):
    src = _write(tmp_path / "in" / "a.txt", data)
    out = tmp_path / "out"
    word_count_job(spark, src, str(out))
    assert _part_bytes(out) == expected
    assert (out / "_SUCCESS").exists()
    assert not [p for p in os.listdir(tmp_path) if p.startswith(".out")]


def test_flow_totals_file_job_totals_and_quarantines(spark, tmp_path):
    src = _write(tmp_path / "in" / "log.tsv", ACCESS_LOG + b"\r\nheader\tonly\r\n")
    out, bad = tmp_path / "out", tmp_path / "bad"
    flow_totals_file_job(spark, src, str(out))
    assert _part_bytes(out) == b"00000000002\t7\t12\n10000000001\t20\t400\n"
    assert [r.line for r in spark.read.parquet(str(out / "_quarantine")).collect()] == ["header\tonly"]


@pytest.mark.parametrize("combine,arrow", [(False, False), (True, False), (True, True)])
@pytest.mark.parametrize("data,expected", [(ACCESS_LOG, ACCESS_LOG_COUNTS), (PROSE, PROSE_COUNTS)])
def test_map_reduce_job_with_word_count_functions_matches_the_job(spark, tmp_path, data, expected,
                                                                   combine, arrow):
    from linetally.operators.custom import sum_values, sum_values_arrow, token_ones
    from linetally.plans.jobs import map_reduce_job

    src = _write(tmp_path / "in" / "a.txt", data)
    out = tmp_path / "out"
    reducer = sum_values_arrow if arrow else sum_values
    map_reduce_job(spark, src, str(out), token_ones, reducer, combine=combine, arrow=arrow)
    assert _part_bytes(out) == expected
    assert (out / "_SUCCESS").exists()


def test_word_count_job_refuses_existing_folder(spark, tmp_path):
    src = _write(tmp_path / "in" / "a.txt", PROSE)
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        word_count_job(spark, src, str(tmp_path / "out"))


JOBS_OVER_TABLES = [jobs.corpus_word_count_job, jobs.flowlog_word_count_job, jobs.flow_totals_job,
                    jobs.merge_count_outputs_job]


@pytest.mark.parametrize("job", JOBS_OVER_TABLES)
def test_rerun_after_a_failed_text_export_writes_one_complete_output(spark, tmp_path, monkeypatch, job):
    out = tmp_path / "out"
    with monkeypatch.context() as patch:
        patch.setattr(sink, "kv_line", lambda *_: F.raise_error(F.lit("made to fail")).cast("string"))
        with pytest.raises(Exception, match="made to fail"):
            job(spark, tables_dir("odd"), str(out))
    assert not out.exists()
    table = job(spark, tables_dir("odd"), str(out))
    assert (out / "_SUCCESS").exists()
    assert table.count() == spark.read.parquet(str(out / "_table")).count() > 0
    with pytest.raises(FileExistsError):
        job(spark, tables_dir("odd"), str(out))


def test_file_job_reruns_after_a_failed_text_export(spark, tmp_path, monkeypatch):
    src, out = _write(tmp_path / "in" / "a.txt", ACCESS_LOG), tmp_path / "out"
    with monkeypatch.context() as patch:
        patch.setattr(sink, "kv_line", lambda *_: F.raise_error(F.lit("made to fail")).cast("string"))
        with pytest.raises(Exception, match="made to fail"):
            flow_totals_file_job(spark, src, str(out))
    assert flow_totals_file_job(spark, src, str(out)).count() == len(ACCESS_LOG_TOTALS)


def test_rename_refuses_an_existing_folder(spark, tmp_path):
    (tmp_path / "new").mkdir()
    (tmp_path / "old").mkdir()
    with pytest.raises(FileExistsError):
        fs.rename(spark, str(tmp_path / "new"), str(tmp_path / "old"))
    assert (tmp_path / "new").exists() and not list((tmp_path / "old").iterdir())


def test_word_count_job_fails_on_missing_input_or_argument(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        word_count_job(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    with pytest.raises(ValueError):
        word_count_job(spark, "", str(tmp_path / "out"))


def test_rerun_after_failed_attempt_writes_one_output(spark, tmp_path):
    src = _write(tmp_path / "in" / "a.txt", PROSE)
    out = tmp_path / "out"
    # A failed attempt leaves only a hidden staging folder behind.
    (tmp_path / ".out.attempt-dead").mkdir()
    (tmp_path / ".out.attempt-dead" / "part-00000").write_bytes(b"junk\t1\n")
    word_count_job(spark, src, str(out))
    assert _part_bytes(out) == PROSE_COUNTS


def test_sink_orders_keys_across_many_part_files(spark, tmp_path):
    words = [f"w{i:05d}" for i in range(3000)]
    df = spark.createDataFrame([(w, i) for i, w in enumerate(reversed(words))],
                               "word string, cnt long")
    out = tmp_path / "out"
    # Keep the shuffle's partitions apart so the output has several part files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kv_text_sink(df.repartition(7), str(out), "word", "cnt")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) > 1
    keys = [line.split("\t")[0] for line in _part_bytes(out).decode().splitlines()]
    assert keys == sorted(words)


def test_sink_single_file_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([(None, 1), ("b", 2), ("a", None)], "word string, cnt long")
    out = tmp_path / "one"
    kv_text_sink(df, str(out), "word", "cnt", single_file=True)
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 1
    assert _part_bytes(out) == b"\t1\na\t\nb\t2\n"


def test_sink_writes_empty_output(spark, tmp_path):
    df = spark.createDataFrame([], "word string, cnt long")
    out = tmp_path / "empty"
    kv_text_sink(df, str(out), "word", "cnt")
    assert (out / "_SUCCESS").exists()
    assert _part_bytes(out) == b""


def test_text_scan_line_breaks_bom_hidden_and_compressed(spark, tmp_path):
    folder = tmp_path / "in"
    _write(folder / "a.txt", b"\xef\xbb\xbfa\r\nb\rc\n\nd")
    _write(folder / "b.txt.gz", gzip.compress(b"g1\ng2\n"))
    _write(folder / "c.txt.bz2", bz2.compress(b"z1\n"))
    _write(folder / "_x", b"hidden\n")
    _write(folder / ".y", b"hidden\n")
    _write(folder / "empty.txt", b"")
    lines = sorted(r.line for r in text_scan(spark, str(folder)).collect())
    assert lines == sorted(["a", "b", "c", "", "d", "g1", "g2", "z1"])


def test_text_scan_skips_plain_sub_folders(spark, tmp_path):
    _write(tmp_path / "in" / "a.txt", b"top\n")
    _write(tmp_path / "in" / "sub" / "b.txt", b"nested\n")
    assert [r.line for r in text_scan(spark, str(tmp_path / "in")).collect()] == ["top"]


def test_text_scan_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        text_scan(spark, str(tmp_path / "missing")).collect()


def test_tsv_scan_quotes_empty_fields_and_totals(spark, tmp_path):
    path = _write(tmp_path / "log.tsv", ACCESS_LOG)
    records = tsv_scan(spark, path)
    totals = field_totals(records, "phone", ["up_bytes", "down_bytes"]).collect()
    assert sorted(tuple(r) for r in totals) == ACCESS_LOG_TOTALS
    quoted = _write(tmp_path / "q.tsv", b'"1\t\t h\t1\t2\n')
    row = tsv_scan(spark, quoted).collect()[0]
    assert row.record_id == '"1' and row.phone is None and row.host == " h"


def test_tsv_scan_fails_on_bad_number(spark, tmp_path):
    path = _write(tmp_path / "bad.tsv", b"1\t2\th\toops\t3\n")
    with pytest.raises(Exception):
        tsv_scan(spark, path).collect()


def test_tsv_scan_fails_on_short_record_when_all_columns_are_read(spark, tmp_path):
    path = _write(tmp_path / "short.tsv", b"1\t2\th\t3\n")
    with pytest.raises(Exception):
        tsv_scan(spark, path).collect()


def test_sum_by_key_widens_to_64_bits(spark):
    df = spark.createDataFrame([("k", 2147483647), ("k", 1)], "k string, v int")
    assert [tuple(r) for r in sum_by_key(df, "k", "v").collect()] == [("k", 2147483648)]


def test_sort_by_key_uses_utf8_byte_order(spark):
    keys = ["a", "B", "10", "2", "\u00e9", "\uff5e", "\U0001F600"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r.k for r in sort_by_key(df, "k").collect()] == sorted(keys, key=lambda k: k.encode())
