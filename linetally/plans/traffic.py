"""Traffic totals over parsed records and over raw traffic-log lines.

``flow_records`` are records a collector already parsed; traffic-log lines
are parsed here, strictly, with malformed lines set aside for inspection.
Keys (phone, host, record_id) compare by exact characters: no trimming,
case folding or prefix removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.lines import day_of_path
from linetally.operators.aggregate import field_totals, sum_by_key
from linetally.operators.custom import longest_run, lower_median_arrow, reduce_groups
from linetally.operators.ranking import rank_all, top_per_group
from linetally.operators.sketch import approx_distinct
from linetally.operators.sort import sort_by_key
from linetally.plans.inputs import flowlog_rows
from linetally.sources.landing import FLOWLOG, drop_copies, read_table, visible_files
from linetally.sources.tsv import BYTE_FIELDS, parse_flow_lines

TOP_HOSTS = 3


def records(spark: SparkSession, root: str) -> DataFrame:
    """The parsed traffic records (``flow_records``)."""
    return read_table(spark, root, "flow_records")


def phone_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Upload and download bytes per phone over all parsed records."""
    return field_totals(records(spark, root), "phone", BYTE_FIELDS)


def host_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Upload and download bytes per host over all parsed records."""
    return field_totals(records(spark, root), "host", BYTE_FIELDS)


def record_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Upload and download bytes per record_id over all parsed records."""
    return field_totals(records(spark, root), "record_id", BYTE_FIELDS)


def host_down_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Download bytes per host as (key, value) pairs."""
    return sum_by_key(records(spark, root), "host", "down_bytes")


def phone_total_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Upload plus download bytes per phone, one pair per known byte count.

    A record contributes each non-NULL byte count; phones with no known count
    at all have no row.
    """
    pairs = records(spark, root).select(
        "phone", F.explode(F.array(*[F.col(c) for c in BYTE_FIELDS])).alias("bytes")
    ).filter(F.col("bytes").isNotNull())
    return pairs.groupBy("phone").agg(F.sum("bytes").cast("bigint").alias("total_bytes"))


def phone_traffic_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All phones by total traffic, highest first, with the running total."""
    return rank_all(phone_total_bytes(spark, root), "total_bytes", "phone", "running_bytes")


def phone_top_hosts(spark: SparkSession, root: str, k: int = TOP_HOSTS) -> DataFrame:
    """The ``k`` hosts with the most upload plus download bytes of each phone.

    Records without a phone or host are left out; unknown byte counts add nothing.
    """
    named = records(spark, root).filter("phone IS NOT NULL AND host IS NOT NULL")
    total = sum((F.coalesce(F.sum(c), F.lit(0)) for c in BYTE_FIELDS[1:]),
                F.coalesce(F.sum(BYTE_FIELDS[0]), F.lit(0)))
    totals = named.groupBy("phone", "host").agg(total.alias("total_bytes"))
    return top_per_group(totals, "phone", k, "total_bytes", "host").select(
        "phone", "rank", "host", "total_bytes")


def phone_totals_by_phone_order(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone totals in ascending UTF-8 byte order of the phone."""
    return sort_by_key(phone_traffic_totals(spark, root), "phone")


def phone_up_bytes_median(spark: SparkSession, root: str) -> DataFrame:
    """Lower median of each phone's up_bytes, from a per-group Python reducer.

    Equal values are counted before the shuffle, so the busiest phone's group
    reaches its reducer as distinct values with multiplicities; the reducer
    works on Arrow batches, which keeps the cost per phone small.
    """
    return reduce_groups(records(spark, root), "phone", "up_bytes", lower_median_arrow,
                         "key string, value bigint", combine=True, arrow=True)


def distinct_phones_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct phones per host."""
    return approx_distinct(records(spark, root), "phone", by=("host",), alias="phones")


def flowlog_records(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed visible traffic-log lines as typed five-field records, one per line."""
    parsed, _ = parse_flow_lines(flowlog_rows(spark, root))
    return drop_copies(parsed)


def flowlog_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Visible traffic-log lines that are not well-formed records, as stored, one per line.

    The validity test runs before copies are dropped, so only rejected
    lines reach the shuffle.
    """
    _, rejected = parse_flow_lines(flowlog_rows(spark, root))
    return drop_copies(rejected)


def flowlog_phone_amounts(spark: SparkSession, root: str) -> DataFrame:
    """(phone, up_bytes, down_bytes) of each well-formed visible log line, copies dropped.

    Copies are dropped on the parsed, projected columns, so the shuffle that
    finds them carries no record ids or hosts.
    """
    parsed, _ = parse_flow_lines(flowlog_rows(spark, root))
    return (drop_copies(parsed.select("file_id", "byte_offset", "phone", *BYTE_FIELDS))
            .select("phone", *BYTE_FIELDS))


def flowlog_phone_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone totals of the well-formed visible traffic-log lines."""
    return field_totals(flowlog_phone_amounts(spark, root), "phone", BYTE_FIELDS)


def all_sources_phone_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone totals over parsed records and well-formed log lines together.

    The two inputs are stacked and aggregated once, which equals adding the
    two per-source totals while shuffling only partial sums.
    """
    cols = ["phone", *BYTE_FIELDS]
    both = records(spark, root).select(*cols).unionByName(flowlog_phone_amounts(spark, root))
    return field_totals(both, "phone", BYTE_FIELDS)


def phone_longest_host_run(spark: SparkSession, root: str) -> DataFrame:
    """Each phone's longest run of successive log lines to one host, and where it starts.

    A phone's lines are ordered by the day of their file's folder, then file, then offset.
    """
    days = visible_files(read_table(spark, root, "source_files"), FLOWLOG).select(
        "file_id", day_of_path(F.col("path")).alias("day"))
    lines = flowlog_records(spark, root).where("phone IS NOT NULL").join(days, "file_id").select(
        "phone", "day", "file_id", "byte_offset", F.struct("host", "file_id", "byte_offset").alias("visit"))
    return reduce_groups(lines, "phone", "visit", longest_run,
                         "phone string, host string, run_lines bigint, file_id bigint, byte_offset bigint",
                         arrow=True, order_by=("day", "file_id", "byte_offset"))
