"""Relations between reports that must hold on any input (checked on the odd tables)."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from landing_data import tables_dir
from linetally.plans import corpus, daily, jobs, traffic
from linetally.plans.inputs import corpus_text, count_output_lines, flowlog_lines


def _rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_daily_word_counts_add_up_to_the_job(spark):
    root = tables_dir("odd")
    per_day = daily.run_daily_word_count(spark, root).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert _rows(per_day) == _rows(corpus.corpus_word_counts(spark, root))


def test_daily_flow_totals_add_up_to_the_job(spark):
    root = tables_dir("odd")
    per_day = daily.run_daily_flow_totals(spark, root).groupBy("phone").agg(
        F.sum("up_bytes").alias("up_bytes"), F.sum("down_bytes").alias("down_bytes"))
    assert _rows(per_day) == _rows(traffic.flowlog_phone_totals(spark, root))


def test_parsed_and_quarantined_lines_cover_every_visible_line_once(spark):
    root = tables_dir("odd")
    for lines, parsed, rejected in [
        (flowlog_lines(spark, root), traffic.flowlog_records(spark, root),
         jobs.flowlog_quarantine(spark, root)),
        (count_output_lines(spark, root), jobs.count_output_records(spark, root),
         jobs.count_output_quarantine(spark, root)),
    ]:
        keys = Counter((r.file_id, r.byte_offset) for r in parsed.select("file_id", "byte_offset")
                       .union(rejected.select("file_id", "byte_offset")).collect())
        assert set(keys.values()) == {1}
        assert set(keys) == {(r.file_id, r.byte_offset) for r in lines.collect()}


def test_host_totals_agree_with_sum_by_key_and_record_totals_with_phone_totals(spark):
    root = tables_dir("odd")
    hosts = {r.host: r.down_bytes for r in traffic.host_traffic_totals(spark, root).collect()}
    assert hosts == {r.key: r.value for r in traffic.host_down_bytes(spark, root).collect()}
    sums = [traffic.record_traffic_totals(spark, root).agg(F.sum("up_bytes"), F.sum("down_bytes")),
            traffic.phone_traffic_totals(spark, root).agg(F.sum("up_bytes"), F.sum("down_bytes"))]
    assert tuple(sums[0].first()) == tuple(sums[1].first())


def test_all_sources_are_the_sum_of_records_and_logs(spark):
    root = tables_dir("odd")
    both = {r.phone: (r.up_bytes, r.down_bytes)
            for r in traffic.all_sources_phone_totals(spark, root).collect()}
    total: dict = {}
    parts = (traffic.phone_traffic_totals(spark, root), traffic.flowlog_phone_totals(spark, root))
    for part in parts:
        for r in part.collect():
            up, down = total.get(r.phone, (None, None))
            total[r.phone] = (
                up if r.up_bytes is None else (r.up_bytes + (up or 0)),
                down if r.down_bytes is None else (r.down_bytes + (down or 0)))
    assert both == total


def test_token_laws(spark):
    root = tables_dir("odd")
    counts = {r.word: r.cnt for r in corpus.all_line_word_counts(spark, root).collect()}
    totals = {r.word: r.total_bytes for r in corpus.all_line_token_bytes(spark, root).collect()}
    assert totals == {w: c * len(w.encode("utf-8")) for w, c in counts.items()}
    keys = Counter(r.key for r in corpus.all_line_token_lengths(spark, root).collect())
    assert keys == Counter(r.word for r in corpus.all_line_tokens(spark, root).collect())
    assert sum(counts.values()) == corpus.all_line_tokens(spark, root).count()


def test_line_reader_rows_number_visible_lines_plus_inner_breaks(spark):
    root = tables_dir("odd")
    lines = corpus_text(spark, root).collect()
    inner = sum(r.line[:-1].count("\r") if r.line.endswith("\r") else r.line.count("\r")
                for r in lines)
    assert corpus.corpus_line_reader(spark, root).count() == len(lines) + inner


def test_upsert_is_the_sum_of_merged_outputs_and_new_counts(spark):
    from linetally.plans.count_table import run_word_count_upsert

    root = tables_dir("odd")
    total = Counter({r.word: r.cnt for r in jobs.run_merge_count_outputs(spark, root).collect()})
    total.update({r.word: r.cnt for r in corpus.corpus_word_counts(spark, root).collect()})
    assert {r.word: r.cnt for r in run_word_count_upsert(spark, root).collect()} == dict(total)
