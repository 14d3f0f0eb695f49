"""Checks over landed files: what each file held, and how counts moved between runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.plans.inputs import count_output_lines
from linetally.sources.landing import COUNTS, CORPUS, FLOWLOG, read_table, visible_files
from linetally.sources.tsv import count_line_is_valid, flow_line_is_valid, parse_count_lines

AUDIT_COUNTS = ("rows_read", "lines_read", "bad_lines", "missing_bytes")


def _measured(lines: DataFrame, dataset: str, bad: Column) -> DataFrame:
    return lines.select(F.lit(dataset).alias("dataset"), "file_id", "byte_offset",
                        (F.octet_length("line") + 1).cast("bigint").alias("size"),
                        bad.cast("bigint").alias("bad"))


def landing_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct lines, malformed lines and missing bytes of every visible file.

    Missing bytes are the gaps between a file's start and the end of its last
    line that no stored line covers.  Only sizes and flags are shuffled, and
    the copies of a line are combined before its file is summed up.
    """
    line = F.col("line")
    rows = (_measured(read_table(spark, root, "text_lines"), CORPUS, F.lit(False))
            .unionByName(_measured(read_table(spark, root, "flow_lines"), FLOWLOG,
                                   ~flow_line_is_valid(line)))
            .unionByName(_measured(read_table(spark, root, "count_lines"), COUNTS,
                                   ~count_line_is_valid(line))))
    lines = rows.groupBy("dataset", "file_id", "byte_offset").agg(
        F.count(F.lit(1)).alias("copies"), F.max("size").alias("size"), F.max("bad").alias("bad"))
    sums = lines.groupBy("dataset", "file_id").agg(
        F.sum("copies").alias("rows_read"), F.count(F.lit(1)).alias("lines_read"),
        F.sum("bad").alias("bad_lines"),
        (F.max(F.col("byte_offset") + F.col("size")) - F.sum("size")).alias("missing_bytes"))
    listing = visible_files(read_table(spark, root, "source_files"))
    return listing.join(sums, ["dataset", "file_id"], "left").select(
        "file_id", "path", "dataset",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in AUDIT_COUNTS])


def count_run_changes(spark: SparkSession, root: str) -> DataFrame:
    """Words whose count differs between a run and the run before it.

    Every valid count is sent to its own run and, as the previous count, to
    the next one, so a single aggregation compares all runs.  Files outside a
    ``run=`` folder belong to no run.
    """
    run = F.regexp_extract("path", r"/run=([^/]*)/[^/]*$", 1)
    files = (visible_files(read_table(spark, root, "source_files"), COUNTS)
             .filter(F.col("path").rlike(r"/run=[^/]*/[^/]*$")).select("file_id", run.alias("run")))
    parsed, _ = parse_count_lines(count_output_lines(spark, root))
    counts = parsed.join(files, "file_id").groupBy("run", "word").agg(F.sum("cnt").alias("cnt"))
    # One row per run.
    in_order = Window.orderBy("run")
    runs = counts.select("run").distinct().select(
        "run", F.lag("run").over(in_order).isNotNull().alias("compared"),
        F.lead("run").over(in_order).alias("next"))
    none = F.lit(None).cast("bigint")
    sides = F.array(
        F.struct(F.when(F.col("compared"), F.col("run")).alias("run"),
                 none.alias("previous_cnt"), F.col("cnt").alias("cnt")),
        F.struct(F.col("next").alias("run"), F.col("cnt").alias("previous_cnt"), none.alias("cnt")))
    return (counts.join(runs, "run").select("word", F.explode(sides).alias("side"))
            .filter("side.run IS NOT NULL")
            .groupBy(F.col("side.run").alias("run"), "word")
            .agg(F.sum("side.previous_cnt").alias("previous_cnt"), F.sum("side.cnt").alias("cnt"))
            .filter(~F.col("cnt").eqNullSafe(F.col("previous_cnt"))))
