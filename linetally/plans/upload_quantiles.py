"""Quantiles of upload sizes for any span of days, from one stored sketch a day.

A day's summary is a KLL sketch of its upload sizes with their exact number.  Sketches merge,
so a span is answered from the summaries of its days, without the log lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.daily import DAY, DailyOutput, day_files, refresh_days, stored_marks
from linetally.session import new_work_dir
from linetally.sources.landing import FLOWLOG, drop_copies, read_table, rows_of_files
from linetally.sources.tsv import parse_flow_lines

# Items a sketch keeps at a level: ranks are then within 0.2% of the exact ones.
SKETCH_SIZE = 2048
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SUMMARY_SCHEMA = "records BIGINT, sketch BINARY, day DATE"


def refresh_upload_summaries(spark: SparkSession, root: str, out_root: str) -> list[str]:
    """Bring the daily summaries of the visible traffic logs up to date.

    Only days whose file set changed are summarised again.  Returns these days.
    """
    files = day_files(read_table(spark, root, "source_files"), FLOWLOG)

    def build(changed: DataFrame) -> list[DailyOutput]:
        rows = rows_of_files(read_table(spark, root, "flow_lines"), changed.select("file_id", DAY))
        parsed, _ = parse_flow_lines(rows, keep=("file_id", "byte_offset", DAY))
        sizes = drop_copies(parsed.select("file_id", "byte_offset", DAY, "up_bytes").where("up_bytes IS NOT NULL"))
        return [("", "parquet", sizes.groupBy(DAY).agg(
            F.count("up_bytes").alias("records"), F.kll_sketch_agg_bigint("up_bytes", SKETCH_SIZE).alias("sketch")))]

    return refresh_days(spark, out_root, files, build)


def quantiles_by_span(spark: SparkSession, out_root: str) -> DataFrame:
    """Exact number and approximate quantiles of every span between two days that have records."""
    if not stored_marks(spark, out_root):
        days = spark.createDataFrame([], SUMMARY_SCHEMA)
    else:
        days = spark.read.schema(SUMMARY_SCHEMA).parquet(out_root)
    # One row for each day: the spans, not the records, make up the work.
    ends = days.agg(F.sort_array(F.collect_set(DAY)).alias("days")).select(F.explode("days").alias("first_day"), "days")
    spans = ends.select("first_day", F.explode(F.filter("days", lambda d: d >= F.col("first_day"))).alias("last_day"), "days").select(
        "first_day", "last_day", F.explode(F.filter("days", lambda d: d.between(F.col("first_day"), F.col("last_day")))).alias(DAY))
    merged = spans.join(days, DAY).groupBy("first_day", "last_day").agg(
        F.sum("records").alias("records"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("first_day", "last_day", "records", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def upload_quantiles_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Summarise the visible traffic logs by day and answer all spans of days."""
    out_root = new_work_dir(spark, "upload-summaries")
    refresh_upload_summaries(spark, root, out_root)
    return quantiles_by_span(spark, out_root)
