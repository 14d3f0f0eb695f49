"""Row order where order is part of the result."""

from __future__ import annotations

from landing_data import tables_dir
from linetally.plans import corpus, jobs


def test_sink_round_trip_returns_lines_in_word_byte_order(spark):
    lines = [r.line for r in jobs.all_line_counts_round_trip(spark, tables_dir("odd")).collect()]
    words = [line.split("\t", 1)[0] for line in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert all(line.count("\t") == 1 for line in lines)


def test_top_words_ranks_are_consecutive_and_counts_fall(spark):
    rows = corpus.top_words(spark, tables_dir("odd")).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == 100
    for a, b in zip(rows, rows[1:]):
        assert a.cnt > b.cnt or (a.cnt == b.cnt and a.word.encode() < b.word.encode())


def test_line_reader_rows_hold_no_line_breaks(spark):
    rows = corpus.corpus_line_reader(spark, tables_dir("odd")).collect()
    assert not any("\r" in r.line or "\n" in r.line for r in rows)
    keys = [(r.file_id, r.byte_offset) for r in rows]
    assert len(keys) == len(set(keys))
