"""Inputs shared by the corpus, traffic-log and count jobs.

Each function takes the folder that holds the landing tables and returns
the lines a folder read of one dataset would see: visible files only, one
row per (file_id, byte_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.lines import drop_leading_bom
from linetally.sources.landing import (COUNTS, CORPUS, FLOWLOG, read_table,
                                       visible_files, visible_lines, visible_rows)


def input_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every visible file of the listing: what a folder read of the landing area takes."""
    return visible_files(read_table(spark, root, "source_files")).select(
        "file_id", "path", "dataset", "size_bytes", "modified_at")


def without_bom(lines: DataFrame) -> DataFrame:
    """``lines`` less the byte-order mark that starts a file."""
    return lines.select(*[c for c in lines.columns if c != "line"],
                        drop_leading_bom(F.col("line"), F.col("byte_offset")).alias("line"))


def corpus_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible corpus lines, one per (file_id, byte_offset), leading byte-order mark removed."""
    return without_bom(visible_lines(read_table(spark, root, "source_files"),
                                      read_table(spark, root, "text_lines"), CORPUS))


def corpus_rows(spark: SparkSession, root: str) -> DataFrame:
    """Visible corpus rows with re-delivered copies still in, leading byte-order mark removed.

    For counts that drop copies themselves
    (:func:`linetally.operators.once.count_tokens_once`) or that copies
    cannot change, such as distinct tokens.
    """
    return without_bom(visible_rows(read_table(spark, root, "source_files"),
                                     read_table(spark, root, "text_lines"), CORPUS))


def flowlog_text_rows(spark: SparkSession, root: str) -> DataFrame:
    """Visible traffic-log rows as text, copies still in, leading byte-order mark removed."""
    return without_bom(visible_rows(read_table(spark, root, "source_files"),
                                     read_table(spark, root, "flow_lines"), FLOWLOG))


def flowlog_lines(spark: SparkSession, root: str) -> DataFrame:
    """Visible traffic-log lines, exactly as stored."""
    return visible_lines(read_table(spark, root, "source_files"),
                         read_table(spark, root, "flow_lines"), FLOWLOG)


def flowlog_rows(spark: SparkSession, root: str) -> DataFrame:
    """Visible traffic-log rows with re-delivered copies still in.

    Copies are exact, so whatever is derived from a row (its parsed fields,
    its validity) is equal across copies; callers drop copies after parsing
    and projecting, which shuffles only the columns they keep.
    """
    ids = visible_files(read_table(spark, root, "source_files"), FLOWLOG).select("file_id")
    return read_table(spark, root, "flow_lines").join(ids, "file_id", "left_semi")


def count_output_lines(spark: SparkSession, root: str) -> DataFrame:
    """Visible lines of earlier ``word<TAB>count`` outputs, exactly as stored."""
    return visible_lines(read_table(spark, root, "source_files"),
                         read_table(spark, root, "count_lines"), COUNTS)
