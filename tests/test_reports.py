"""Each report equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import re

import pytest

from landing_data import assert_same_rows, duck, tables_dir
from linetally.plans import audit, corpus, count_table, daily, inputs, jobs, phrases, traffic
from linetally.plans.reference_sql import reference_sql
from linetally.streaming import flow_totals, word_count

REPORTS = {
    "visible_file_listing": inputs.input_file_listing,
    "all_line_word_counts": corpus.all_line_word_counts,
    "all_line_tokens": corpus.all_line_tokens,
    "all_line_token_bytes": corpus.all_line_token_bytes,
    "all_line_token_lengths": corpus.all_line_token_lengths,
    "documents_word_count": corpus.documents_word_count,
    "corpus_word_counts": corpus.corpus_word_counts,
    "letter_word_count": corpus.letter_word_count,
    "top_words": corpus.top_words,
    "word_count_per_file": corpus.word_count_per_file,
    "corpus_line_reader": corpus.corpus_line_reader,
    "phone_traffic_totals": traffic.phone_traffic_totals,
    "host_traffic_totals": traffic.host_traffic_totals,
    "record_traffic_totals": traffic.record_traffic_totals,
    "host_down_bytes": traffic.host_down_bytes,
    "phone_total_bytes": traffic.phone_total_bytes,
    "phone_totals_by_phone_order": traffic.phone_totals_by_phone_order,
    "phone_up_bytes_median": traffic.phone_up_bytes_median,
    "flowlog_records": traffic.flowlog_records,
    "all_sources_phone_totals": traffic.all_sources_phone_totals,
    "count_output_records": jobs.count_output_records,
    "count_output_quarantine": jobs.count_output_quarantine,
    "flowlog_quarantine": jobs.flowlog_quarantine,
    "phone_traffic_ranking": traffic.phone_traffic_ranking,
    "phone_top_hosts": traffic.phone_top_hosts,
    "file_keywords": corpus.file_keywords,
    "word_index": corpus.word_index,
    "landing_file_audit": audit.landing_file_audit,
    "count_run_changes": audit.count_run_changes,
    "word_count_loads": count_table.run_word_count_loads,
    "phone_longest_host_run": traffic.phone_longest_host_run,
    "phrase_search": phrases.phrase_search,
}

# Jobs that write files, with the reference SQL of what they return.
JOBS = {
    "corpus_word_counts": jobs.run_corpus_word_count_job,
    "flowlog_word_counts": jobs.run_flowlog_word_count_job,
    "flowlog_phone_totals": jobs.run_flow_totals_job,
    "merged_count_outputs": jobs.run_merge_count_outputs,
    "all_line_count_lines": jobs.all_line_counts_round_trip,
    "daily_word_counts": daily.run_daily_word_count,
    "daily_flow_totals": daily.run_daily_flow_totals,
    "upserted_word_counts": count_table.run_word_count_upsert,
}

# Streams run to completion over the tables, ending with the batch results.
STREAMS = {
    "word_count_stream": (word_count.run_word_count_stream, word_count.FINAL_WORD_COUNTS_SQL),
    "flow_totals_stream": (flow_totals.run_flow_totals_stream,
                           flow_totals.FINAL_FLOW_TOTALS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, name, scale):
    root = tables_dir(scale)
    actual = REPORTS[name](spark, root)
    expected_con = duck(root).execute(reference_sql(name))
    expected_cols = [d[0] for d in expected_con.description]
    expected = expected_con.fetchall()
    assert actual.columns == expected_cols
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sql_name, scale):
    root = tables_dir(scale)
    actual = JOBS[sql_name](spark, root)
    expected = duck(root).execute(reference_sql(sql_name)).fetchall()
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_ends_with_batch_result(spark, name):
    root = tables_dir("odd")
    run, sql = STREAMS[name]
    assert_same_rows(run(spark, root).collect(), duck(root).execute(sql).fetchall())


def test_sorted_report_is_in_byte_order(spark):
    rows = traffic.phone_totals_by_phone_order(spark, tables_dir("odd")).collect()
    phones = [r.phone for r in rows if r.phone is not None]
    assert phones == sorted(phones, key=lambda p: p.encode("utf-8"))
    assert all(r.phone is not None for r in rows[1:]) or rows[0].phone is None


def test_tasks_that_count_words_by_file_grow_with_the_text(spark, monkeypatch):
    root = tables_dir("sf0.001")
    expected = corpus.word_count_per_file(spark, root).collect()
    monkeypatch.setattr(corpus, "BYTES_PER_COUNT", 1000)
    monkeypatch.setattr(corpus, "STRETCH_BYTES", 100)
    counts = corpus.word_count_per_file(spark, root)
    tasks = [int(n) for n in re.findall(r"RepartitionByExpression .*, (\d+)", counts._jdf.queryExecution().optimizedPlan().toString())]
    assert tasks and tasks[0] > spark.sparkContext.defaultParallelism
    assert_same_rows(counts.collect(), expected)
