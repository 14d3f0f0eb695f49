"""A stored word-count table that new counts are added into, once per batch.

The table lives in a folder of numbered versions, ``v=00000001/`` and up.  Each
version holds one run of counts (word, cnt) with the batches it came from, and names
the earlier runs that still count; the table is the sum of these runs.  An update
writes its new counts as a run of their own, together with those of earlier runs that are
not much larger.  So every run is more than twice as large as all that came after
it: a table has few runs, and over time an update writes in proportion to its batch,
not to the table.

A version is published with one rename: readers see the old table or the new one,
never a mix, and two concurrent updates cannot both publish the same number.  A
batch id already applied leaves the table as it is, so a rerun with the same input
changes nothing.  Runs that no version needs any more are left for a retention job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators.once import count_tokens_once
from linetally.plans.corpus import corpus_word_counts
from linetally.plans.inputs import without_bom
from linetally.plans.jobs import count_output_records
from linetally.session import new_work_dir
from linetally.sources import fs
from linetally.sources.landing import COUNTS, CORPUS, read_table, rows_of_files, visible_files
from linetally.sources.sink import write_table

VERSION = "v="
RUN = "_run="
COUNTS_SCHEMA = "word STRING, cnt BIGINT"
BATCHES_SCHEMA = "batch_id STRING"
FILES_SCHEMA = "file_id BIGINT, load_day DATE"
LOADS_SCHEMA = "load_day DATE, files BIGINT, tokens BIGINT, new_words BIGINT"
LOAD_SUMS = ("files", "tokens", "new_words")
# An earlier run is written anew if it has at most this many times the words of what comes after it.
FOLD = 2


def _versions(spark: SparkSession, table_path: str) -> list[int]:
    return sorted(int(name[len(VERSION):]) for name in fs.list_names(spark, table_path)
                  if name.startswith(VERSION) and name[len(VERSION):].isdigit())


def _version_path(table_path: str, version: int) -> str:
    return f"{table_path}/{VERSION}{version:08d}"


def table_runs(spark: SparkSession, table_path: str) -> list[tuple[int, int]]:
    """The runs of the newest version as (version that wrote it, its words), oldest first."""
    versions = _versions(spark, table_path)
    if not versions:
        return []
    names = fs.list_names(spark, _version_path(table_path, versions[-1]))
    return sorted(tuple(map(int, name[len(RUN):].split("-"))) for name in names if name.startswith(RUN))


def _read(spark: SparkSession, table_path: str, runs: list[tuple[int, int]], name: str, schema: str) -> DataFrame:
    # The schema is given: a write without rows may leave no file to read it from.
    paths = [f"{_version_path(table_path, version)}/{name}" for version, _ in runs]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _sums(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum(F.col("cnt").cast("bigint")).alias("cnt"))


def read_count_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest version's counts (word, cnt); empty if the table has none."""
    runs = table_runs(spark, table_path)
    counts = _read(spark, table_path, runs, "counts", COUNTS_SCHEMA)
    return _sums(counts) if len(runs) > 1 else counts


def _add_counts(spark: SparkSession, table_path: str, new_counts: DataFrame,
                records: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Publish the next version: ``new_counts`` and ``records`` on top of the newest one."""
    versions, runs = _versions(spark, table_path), table_runs(spark, table_path)
    number = (versions[-1] if versions else 0) + 1
    staging = f"{table_path}/.{VERSION}attempt-{uuid.uuid4().hex}"
    _sums(new_counts).write.parquet(f"{staging}/fresh")
    fresh = spark.read.schema(COUNTS_SCHEMA).parquet(f"{staging}/fresh")
    words, folded = fresh.count(), []
    while runs and runs[-1][1] <= FOLD * (words + sum(n for _, n in folded)):
        folded.append(runs.pop())
    if folded:
        _sums(fresh.unionByName(_read(spark, table_path, folded, "counts", COUNTS_SCHEMA))).write.parquet(f"{staging}/counts")
        words = spark.read.schema(COUNTS_SCHEMA).parquet(f"{staging}/counts").count()
        fs.remove_own(spark, f"{staging}/fresh")
    else:
        fs.rename(spark, f"{staging}/fresh", f"{staging}/counts")
    for name, (schema, rows) in records.items():
        earlier = _read(spark, table_path, folded, name, schema)
        (rows.unionByName(earlier) if folded else rows).write.parquet(f"{staging}/{name}")
    for version, size in [*runs, (number, words)]:
        fs.touch(spark, f"{staging}/{RUN}{version}-{size}")
    fs.rename(spark, staging, _version_path(table_path, number))
    return read_count_table(spark, table_path)


def upsert_counts(spark: SparkSession, table_path: str, new_counts: DataFrame, batch_id: str) -> DataFrame:
    """Add ``new_counts`` (word, cnt) into the table at ``table_path`` once.

    Words present on either side get the existing total (0 if absent) plus
    the new count (0 if absent).  Returns the table's counts after the update.
    """
    applied = _read(spark, table_path, table_runs(spark, table_path), "batches", BATCHES_SCHEMA)
    if applied.filter(F.col("batch_id") == batch_id).limit(1).count():
        return read_count_table(spark, table_path)
    batch = spark.createDataFrame([(batch_id,)], BATCHES_SCHEMA)
    return _add_counts(spark, table_path, new_counts, {"batches": (BATCHES_SCHEMA, batch)})


def load_new_files(spark: SparkSession, root: str, table_path: str) -> int:
    """Count the visible corpus files that the table has not counted yet, each file once.

    All files that landed on one date form a load.  Loads that wait are added
    together, in one version that also holds the list of counted files and
    what each load added: they are all applied, or none is.  Only the lines around
    the new files are read.  The table must be fed by this function alone.  Returns the
    number of files added; without new files the table stays as it is.
    """
    runs = table_runs(spark, table_path)
    files = visible_files(read_table(spark, root, "source_files"), CORPUS).select(
        "file_id", F.to_date("modified_at").alias("load_day"))
    files = files.join(_read(spark, table_path, runs, "files", FILES_SCHEMA), "file_id", "left_anti")
    added = files.count()
    if not added:
        return 0
    lines = without_bom(rows_of_files(read_table(spark, root, "text_lines"), files))
    daily = spark.read.parquet(write_table(count_tokens_once(lines, "line", by=("load_day",)),
                                           new_work_dir(spark, "load-counts")))
    first = daily.groupBy("word").agg(F.min("load_day").alias("load_day")).join(
        _read(spark, table_path, runs, "counts", COUNTS_SCHEMA), "word", "left_anti")
    none = F.lit(0).cast("bigint")
    loads = (files.select("load_day", F.lit(1).cast("bigint").alias("files"), none.alias("tokens"), none.alias("new_words"))
             .unionByName(daily.select("load_day", none.alias("files"), F.col("cnt").alias("tokens"), none.alias("new_words")))
             .unionByName(first.select("load_day", none.alias("files"), none.alias("tokens"), F.lit(1).cast("bigint").alias("new_words")))
             .groupBy("load_day").agg(*[F.sum(c).alias(c) for c in LOAD_SUMS]))
    _add_counts(spark, table_path, daily.select("word", "cnt"), {"files": (FILES_SCHEMA, files), "loads": (LOADS_SCHEMA, loads)})
    return added


def read_loads(spark: SparkSession, table_path: str) -> DataFrame:
    """What each load added to the table, and its number of words afterwards, by date."""
    loads = _read(spark, table_path, table_runs(spark, table_path), "loads", LOADS_SCHEMA)
    # One row per date.
    return loads.groupBy("load_day").agg(*[F.sum(c).alias(c) for c in LOAD_SUMS]).withColumn(
        "table_words", F.sum("new_words").over(Window.orderBy("load_day")))


def run_word_count_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load all visible corpus files into a new count table and report each load."""
    table = new_work_dir(spark, "loaded-word-counts")
    load_new_files(spark, root, table)
    return read_loads(spark, table)


def file_set_id(files: DataFrame, prefix: str) -> str:
    """An id for a set of input files: their number and an XOR of their hashes."""
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("file_id", "path", "size_bytes", "modified_at")).alias("h")
                    ).collect()[0]
    return f"{prefix}:{row.n}-{(row.h or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def run_word_count_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Seed a count table with the merged earlier outputs, then add the corpus counts.

    Each input is applied under the id of its file set, so running this
    again against the same table would change nothing.
    """
    files = read_table(spark, root, "source_files")
    table = new_work_dir(spark, "word-count-table")
    earlier = count_output_records(spark, root).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    upsert_counts(spark, table, earlier, file_set_id(visible_files(files, COUNTS), COUNTS))
    return upsert_counts(spark, table, corpus_word_counts(spark, root),
                         file_set_id(visible_files(files, CORPUS), CORPUS))
