"""Per-phone traffic totals kept current while log lines arrive as a stream.

One streaming query de-duplicates arriving lines by (file_id, byte_offset)
in its state, with no watermark: a re-delivered line is ignored however late
it comes, and no line is dropped for lateness.  Each micro-batch of new
lines is then handled by ``foreachBatch``: it is persisted once, its
malformed lines are appended to the quarantine table, and its well-formed
lines are summed per phone into a delta table.  Both writes publish one
``batch_id=N`` folder each and skip a folder that already exists, so a batch
replayed after a restart is applied once.  The running totals are the sums
of the deltas (:func:`read_flow_totals`); :func:`compact_flow_totals` folds
them into a snapshot.

The query's only state is the set of line keys seen, kept in RocksDB; the
totals themselves live in the durable delta table, not in the state store.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.operators.aggregate import field_totals
from linetally.plans.reference_sql import reference_sql
from linetally.session import new_work_dir
from linetally.sizing import partitions_for
from linetally.sources import fs
from linetally.sources.landing import FLOWLOG, read_table
from linetally.sources.tsv import BYTE_FIELDS, parse_flow_lines
from linetally.streaming.update_table import COMPACT_EVERY, compact, read_sums, write_batch_once
from linetally.streaming.word_count import (read_line_stream, start_query, table_stream_path,
                                            unique_visible_lines, use_rocksdb_state)

# Once every line has arrived, the stream holds the batch job's per-phone
# totals: this reference SQL over the landing tables states them.
FINAL_FLOW_TOTALS_SQL = reference_sql("flowlog_phone_totals")

TOTALS_SCHEMA = "phone STRING, up_bytes BIGINT, down_bytes BIGINT"


def _apply_batch(table_path: str, quarantine_path: str, compact_every: int | None = None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parsed, rejected = parse_flow_lines(lines)
            write_batch_once(rejected, quarantine_path, batch_id)
            write_batch_once(field_totals(parsed, "phone", BYTE_FIELDS), table_path, batch_id)
        finally:
            lines.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_flow_totals(batch.sparkSession, table_path)
    return apply


def start_flow_totals_stream(lines: DataFrame, files: DataFrame, table_path: str,
                             quarantine_path: str, checkpoint: str,
                             available_now: bool = False,
                             compact_every: int | None = COMPACT_EVERY,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Start keeping per-phone totals of ``lines`` and quarantining bad lines.

    ``files`` lists the files, as a table or as a stream of listing rows; with a stream,
    lines that arrive before their file is listed wait for it.
    ``checkpoint`` holds the query's progress and its de-duplication state;
    restart with the same checkpoint and tables to resume.  ``compact_every``
    folds the delta table into a snapshot after every that many micro-batches;
    ``state_partitions`` sets the query's state partitions, as for
    :func:`linetally.streaming.word_count.start_word_count_stream`.
    """
    use_rocksdb_state(lines.sparkSession)
    fresh = unique_visible_lines(lines, files, FLOWLOG)
    writer = (fresh.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_apply_batch(table_path, quarantine_path, compact_every)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_query(writer, lines.sparkSession, state_partitions)


def read_flow_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The current (phone, up_bytes, down_bytes) totals of a delta table."""
    return read_sums(spark, table_path, "phone", BYTE_FIELDS, TOTALS_SCHEMA)


def compact_flow_totals(spark: SparkSession, table_path: str) -> None:
    """Fold the delta table's batches into one snapshot."""
    compact(spark, table_path, "phone", BYTE_FIELDS, TOTALS_SCHEMA, sums=True)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every quarantined line: file_id, byte_offset and the line as stored."""
    names = [n for n in fs.list_names(spark, quarantine_path) if n.startswith("batch_id=")]
    if not names:
        return spark.createDataFrame([], "file_id BIGINT, byte_offset BIGINT, line STRING")
    return (spark.read.option("basePath", quarantine_path)
            .parquet(*[f"{quarantine_path}/{n}" for n in names])
            .select("file_id", "byte_offset", F.col("line")))


def run_flow_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the traffic-log lines under ``root`` to completion and return the totals."""
    work = new_work_dir(spark, "flow-totals-stream")
    files = read_table(spark, root, "source_files")
    lines = read_line_stream(spark, table_stream_path(root, "flow_lines"))
    query = start_flow_totals_stream(
        lines, files, f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint",
        available_now=True, state_partitions=partitions_for(read_table(spark, root, "flow_lines")))
    query.awaitTermination()
    return read_flow_totals(spark, f"{work}/table")
