"""Word counts of the corpus kept current while lines arrive as a stream.

Lines of visible corpus files are de-duplicated by (file_id, byte_offset)
in the query's state, with no watermark: a re-delivered line is ignored
however late it comes, and no line is ever dropped for lateness.  The words of
each micro-batch's new lines are counted into a durable table of per-batch counts
(:mod:`linetally.streaming.update_table`), whose sums are the running counts.

The file listing is a table, or a stream of its own.  With a stream, lines that
arrive before their file is listed wait for it (:mod:`linetally.streaming.late_files`).

The state grows with the data (one entry per distinct line), so the state store is
RocksDB, which keeps it on local disk instead of the executor heap and checkpoints it
incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions.lines import drop_leading_bom
from linetally.operators.aggregate import word_count
from linetally.plans.reference_sql import reference_sql
from linetally.session import new_work_dir
from linetally.sizing import partitions_for
from linetally.sources.landing import CORPUS, read_table, visible_files
from linetally.streaming.late_files import lines_of_listed_files
from linetally.streaming.update_table import COMPACT_EVERY, compact, read_sums, write_batch_once

# Once every line has arrived, the stream holds the batch job's word counts:
# this reference SQL over the landing tables states them.
FINAL_WORD_COUNTS_SQL = reference_sql("corpus_word_counts")

LINE_SCHEMA = "file_id BIGINT, byte_offset BIGINT, line STRING"
COUNTS_SCHEMA = "word STRING, cnt BIGINT"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB for queries started from now on."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """A stream of (file_id, byte_offset, line) rows from Parquet files arriving at ``path``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_query(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer``; with ``state_partitions``, the query's shuffles and state use that many.

    A stream clones the session when it starts and records the count in its
    checkpoint, so the setting holds for that query and its restarts only.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def unique_visible_lines(lines: DataFrame, files: DataFrame, dataset: str) -> DataFrame:
    """Streamed lines of visible files of ``dataset``, each (file_id, byte_offset) once.

    With a streamed listing, a line comes out once its file is listed.
    """
    if files.isStreaming:
        return lines_of_listed_files(lines.dropDuplicates(["file_id", "byte_offset"]), files, dataset)
    ids = visible_files(files, dataset).select("file_id")
    return lines.join(ids, "file_id", "left_semi").dropDuplicates(["file_id", "byte_offset"])


def _count_batch(table_path: str, compact_every: int | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        text = batch.select(drop_leading_bom(F.col("line"), F.col("byte_offset")).alias("line"))
        write_batch_once(word_count(text, "line"), table_path, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, table_path, "word", ["cnt"], COUNTS_SCHEMA, sums=True)
    return handle


def start_word_count_stream(lines: DataFrame, files: DataFrame, table_path: str,
                            checkpoint: str, available_now: bool = False,
                            processing_time: str | None = None,
                            compact_every: int | None = COMPACT_EVERY,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Start keeping the counts of ``lines`` in the table at ``table_path``.

    ``files`` lists the files, as a table or as a stream of listing rows.
    ``checkpoint`` holds the query's progress and state; restart with the
    same checkpoint and table to resume.  ``available_now`` processes what
    has arrived and stops; otherwise the query runs until stopped.
    ``compact_every`` folds the table into a snapshot after every that many
    micro-batches, keeping reads cheap on a long-running stream; ``None`` never does.
    ``state_partitions`` sets the query's shuffle and state partitions
    (default: the session's ``spark.sql.shuffle.partitions``); it is fixed
    by the first start of a checkpoint.
    """
    use_rocksdb_state(lines.sparkSession)
    writer = (unique_visible_lines(lines, files, CORPUS).writeStream
              .outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_count_batch(table_path, compact_every)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_query(writer, lines.sparkSession, state_partitions)


def read_word_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current (word, cnt) rows of a word count table."""
    return read_sums(spark, table_path, "word", ["cnt"], COUNTS_SCHEMA)


def table_stream_path(root: str, name: str) -> str:
    """A stream source path that takes the landing table ``name`` under ``root``.

    A file stream source watches a folder or a glob; this glob matches the
    table's own file (or folder) and anything later delivered beside it
    under the same name prefix.
    """
    return f"{root.rstrip('/')}/{name}.parquet*"


def run_word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the corpus lines under ``root`` to completion and return the counts."""
    work = new_work_dir(spark, "word-count-stream")
    files = read_table(spark, root, "source_files")
    lines = read_line_stream(spark, table_stream_path(root, "text_lines"))
    query = start_word_count_stream(
        lines, files, f"{work}/table", f"{work}/checkpoint", available_now=True,
        state_partitions=partitions_for(read_table(spark, root, "text_lines")))
    query.awaitTermination()
    return read_word_counts(spark, f"{work}/table")
