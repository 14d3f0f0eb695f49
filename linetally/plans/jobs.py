"""Batch jobs that write their results: word counts, traffic totals, merges.

Every job refuses an existing output folder, publishes all its outputs with one
rename once they are complete (so a failed attempt leaves nothing behind and a
rerun writes one complete output), and writes ``word<TAB>count`` style text
in ascending UTF-8 byte order of the key, with ``_SUCCESS`` last.

Results are first written as a Parquet table and the text export is made
from that table: the table is the exact result (text cannot hold a key with
a line break), and the export does not recompute the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.aggregate import field_totals, word_count
from linetally.operators.custom import (GroupFunction, PairFunction, flat_map_pairs,
                                        reduce_groups)
from linetally.operators.once import count_tokens_once
from linetally.plans.corpus import corpus_word_counts
from linetally.plans.inputs import count_output_lines, flowlog_text_rows
from linetally.plans.traffic import flowlog_phone_amounts, flowlog_rejects
from linetally.session import new_work_dir
from linetally.sources import fs
from linetally.sources.landing import read_table, spread_small_input
from linetally.sources.sink import (kv_text_sink, publish_result, read_kv_text,
                                    write_table)
from linetally.sources.text import text_scan
from linetally.sources.tsv import BYTE_FIELDS, parse_count_lines, parse_flow_lines


def _require(spark: SparkSession | None = None, **args: str | None) -> None:
    """Fail before any work on a missing argument or an existing destination.

    Every keyword except ``root``/``src`` names an output folder.
    """
    missing = [name for name, value in args.items() if not value]
    if missing:
        raise ValueError(f"missing argument: {', '.join(missing)}")
    if spark is not None:
        for name, path in args.items():
            if name not in ("root", "src") and fs.exists(spark, path):
                raise FileExistsError(f"output folder already exists: {path}")


def word_count_job(spark: SparkSession, src: str, dst: str, single_file: bool = False) -> str:
    """Count the tokens of the text files at ``src`` into ``word<TAB>count`` lines at ``dst``.

    The file-to-file form of the job: lines as a line reader sees them (LF,
    CR or CRLF breaks, hidden files skipped, compressed files decompressed),
    tokens split on space, tab, LF, CR and form feed.  A missing argument or
    input path fails before anything is written.
    """
    _require(spark, src=src, dst=dst)
    counts = word_count(text_scan(spark, src), "line")
    return kv_text_sink(counts, dst, "word", "cnt", single_file=single_file)


def map_reduce_job(spark: SparkSession, src: str, dst: str, mapper: PairFunction,
                   reducer: GroupFunction, schema: str = "key STRING, value BIGINT",
                   combine: bool = False, single_file: bool = False,
                   arrow: bool = False) -> str:
    """Run a mapper and a reducer over the text files at ``src``, like a map-reduce job.

    ``mapper(line)`` yields (key, value) pairs for each line a line reader
    sees (:func:`flat_map_pairs`); ``reducer(key, batches)`` is called once
    per key with all its values and yields rows of ``schema``, whose first
    two columns are written as ``key<TAB>value`` lines sorted by key at
    ``dst`` (:func:`reduce_groups`, :func:`kv_text_sink`).  ``combine=True``
    counts equal values per key before the shuffle, the job's combiner;
    ``arrow=True`` hands the reducer Arrow batches instead of pandas frames.
    """
    _require(spark, src=src, dst=dst)
    pairs = flat_map_pairs(text_scan(spark, src), "line", mapper)
    reduced = reduce_groups(pairs, "key", "value", reducer, schema, combine=combine, arrow=arrow)
    key, value = reduced.columns[:2]
    return kv_text_sink(reduced, dst, key, value, single_file=single_file)


def flow_totals_file_job(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Total the byte fields per phone over the traffic-log files at ``src``.

    The file-to-file form of the traffic job: every line a line reader sees
    is parsed strictly as five tab-separated fields; well-formed lines are
    totalled into ``phone<TAB>up<TAB>down`` lines sorted by phone at ``dst``,
    and the others go, with the path of their file, to its quarantine table.
    Files carry no line identity, so a line repeated in the files counts each
    time.
    """
    _require(spark, src=src, dst=dst)
    lines = spark.read.text(src).select(F.col("_metadata.file_path").alias("file"),
                                        F.col("value").alias("line"))
    parsed, rejected = parse_flow_lines(lines, keep=("file",))
    return publish_result(field_totals(parsed, "phone", BYTE_FIELDS), dst, "phone", BYTE_FIELDS,
                          rejected)


def corpus_word_count_job(spark: SparkSession, root: str, dst: str) -> DataFrame:
    """Word counts of the visible corpus files, written as sorted text at ``dst``."""
    _require(spark, root=root, dst=dst)
    return publish_result(corpus_word_counts(spark, root), dst, "word", ["cnt"])


def flowlog_word_count_job(spark: SparkSession, root: str, dst: str) -> DataFrame:
    """The word count job, unchanged, over the visible traffic-log lines, unparsed.

    As for the corpus, a byte-order mark that starts a file is not text.
    """
    _require(spark, root=root, dst=dst)
    return publish_result(count_tokens_once(flowlog_text_rows(spark, root), "line"), dst,
                          "word", ["cnt"])


def flow_totals_job(spark: SparkSession, root: str, dst: str) -> DataFrame:
    """Per-phone byte totals of the well-formed visible traffic-log lines.

    Writes ``phone<TAB>up<TAB>down`` lines sorted by phone at ``dst`` (NULLs
    as empty fields) and the malformed lines, with file_id and byte_offset,
    to its quarantine table.
    """
    _require(spark, root=root, dst=dst)
    totals = field_totals(flowlog_phone_amounts(spark, root), "phone", BYTE_FIELDS)
    return publish_result(totals, dst, "phone", BYTE_FIELDS, flowlog_rejects(spark, root))


def merge_count_outputs_job(spark: SparkSession, root: str, dst: str) -> DataFrame:
    """Add up the valid lines of earlier ``word<TAB>count`` outputs per word.

    Invalid lines go to the quarantine table; merged counts are written
    sorted by word at ``dst``.  Merging is a sum, so merging the files in any
    grouping gives the same rows.
    """
    _require(spark, root=root, dst=dst)
    parsed, rejected = parse_count_lines(count_output_lines(spark, root))
    merged = parsed.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    return publish_result(merged, dst, "word", ["cnt"], rejected)


def all_line_counts_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write word counts of every stored corpus line as sorted text, then read it back.

    Returns the written lines in file-name order and then file order, which
    is ascending UTF-8 byte order of the word.
    """
    counts = word_count(spread_small_input(read_table(spark, root, "text_lines")), "line")
    path = new_work_dir(spark, "kv-text")
    kv_text_sink(counts, path, "word", "cnt")
    line = F.col("value")
    return (spark.read.text(path).orderBy(F.substring_index(line, "\t", 1))
            .select(line.alias("line")))


def run_corpus_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the corpus word count job into a new folder and return its counts."""
    dst = new_work_dir(spark, "word-count")
    corpus_word_count_job(spark, root, dst)
    return read_kv_text(spark, dst)


def run_flowlog_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the word count job over the traffic logs and return its counts."""
    dst = new_work_dir(spark, "log-word-count")
    flowlog_word_count_job(spark, root, dst)
    return read_kv_text(spark, dst)


def run_flow_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the traffic totals job into a new folder and return its totals."""
    return flow_totals_job(spark, root, new_work_dir(spark, "flow-totals"))


def run_merge_count_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Merge the earlier count outputs into a new folder and return the totals."""
    return merge_count_outputs_job(spark, root, new_work_dir(spark, "merged-counts"))


def flowlog_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the malformed visible traffic-log lines to their own table and return it."""
    path = new_work_dir(spark, "flowlog-quarantine")
    write_table(flowlog_rejects(spark, root), path)
    return spark.read.parquet(path)


def count_output_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid visible ``word<TAB>count`` lines of earlier runs, parsed."""
    parsed, _ = parse_count_lines(count_output_lines(spark, root))
    return parsed


def count_output_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the invalid visible ``word<TAB>count`` lines to their own table and return it."""
    _, rejected = parse_count_lines(count_output_lines(spark, root))
    path = new_work_dir(spark, "counts-quarantine")
    write_table(rejected, path)
    return spark.read.parquet(path)
