"""Keyed aggregation over large text collections and delimited logs, on Spark.

Reads lines and tab-separated records, tokenizes text, counts words, totals
fields by key, runs user map and reduce functions, and writes key-ordered
text output, all as DataFrame operations that compose with ``df.transform``.
"""

from linetally.operators.aggregate import field_totals, sum_by_key, word_count
from linetally.operators.custom import flat_map_pairs, reduce_groups
from linetally.operators.sort import sort_by_key
from linetally.operators.tokenize import tokenize
from linetally.plans.jobs import flow_totals_file_job, word_count_job
from linetally.sources.sink import kv_text_sink
from linetally.sources.text import text_scan
from linetally.sources.tsv import tsv_scan

__all__ = [
    "field_totals", "flat_map_pairs", "flow_totals_file_job", "kv_text_sink", "reduce_groups",
    "sort_by_key", "sum_by_key", "text_scan", "tokenize", "tsv_scan", "word_count",
    "word_count_job",
]
