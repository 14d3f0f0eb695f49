"""Per-day outputs that are recomputed only for days whose input changed.

Files land under ``.../dt=YYYY-MM-DD/`` folders, and a file may land days
after the day it belongs to.  A daily job keeps one output folder per day,
``<out>/day=YYYY-MM-DD/``, and stores in it a marker naming the set of input
files it was computed from.  Each run fingerprints every day's current file
set, recomputes only the days whose fingerprint changed (new days, and days
that gained a late file), and swaps their folders in one rename each.  The
other days' folders are not touched.  A replaced folder is moved to
``<out>/_superseded/`` rather than deleted, so nothing is lost if a reader
still has it open; folder readers skip names starting with '_'.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.lines import day_of_path, drop_leading_bom
from linetally.operators.aggregate import field_totals
from linetally.operators.once import count_tokens_once
from linetally.session import new_work_dir
from linetally.sources import fs
from linetally.sources.landing import (CORPUS, FLOWLOG, drop_copies, read_table, rows_of_files,
                                       visible_files)
from linetally.sources.sink import QUARANTINE, kv_line, read_kv_text
from linetally.sources.tsv import BYTE_FIELDS, parse_flow_lines

MARKER = "_FILES-"
DAY = "day"

# One output of a daily job: (sub-folder, format, frame with a ``day`` column).
DailyOutput = tuple[str, str, DataFrame]


def day_files(files: DataFrame, dataset: str) -> DataFrame:
    """Visible files of ``dataset`` with the day of their ``dt=`` folder.

    The day comes from the path, never from ``modified_at``: a late file
    counts for the day it belongs to.  Files outside any day folder are left
    out, since they belong to no day.
    """
    return (visible_files(files, dataset)
            .withColumn(DAY, day_of_path(F.col("path")))
            .filter(F.col(DAY).isNotNull()))


def file_set_marks(files: DataFrame) -> dict[str, str]:
    """A fingerprint of each day's file set, as {'YYYY-MM-DD': mark}.

    The mark combines the number of files with an order-independent XOR of
    a hash of each file's id, path, size and landing time, so a new, changed
    or removed file changes it.  Only one small row per day reaches the
    driver.
    """
    rows = (files.groupBy(F.date_format(DAY, "yyyy-MM-dd").alias("d"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.bit_xor(F.xxhash64("file_id", "path", "size_bytes", "modified_at")).alias("h"))
            .collect())
    return {r.d: f"{r.n}-{r.h & 0xFFFFFFFFFFFFFFFF:016x}" for r in rows}


def stored_marks(spark: SparkSession, out_root: str) -> dict[str, str]:
    """The file-set marks of the day folders already published under ``out_root``."""
    marks = {}
    for name in fs.list_names(spark, out_root):
        if name.startswith(f"{DAY}="):
            for inner in fs.list_names(spark, f"{out_root}/{name}"):
                if inner.startswith(MARKER):
                    marks[name.split("=", 1)[1]] = inner[len(MARKER):]
    return marks


def _move_aside(spark: SparkSession, out_root: str, sub: str, name: str, run: str) -> None:
    aside = f"{out_root}/_superseded/{sub or 'main'}/{name}.{run}"
    fs.mkdirs(spark, fs.parent_and_name(aside)[0])
    fs.rename(spark, f"{out_root}/{sub}/{name}" if sub else f"{out_root}/{name}", aside)


def refresh_days(spark: SparkSession, out_root: str, files: DataFrame,
                 build: Callable[[DataFrame], list[DailyOutput]],
                 parts: tuple[str, ...] = ("",)) -> list[str]:
    """Recompute and publish the day folders whose file set changed.

    ``files`` are the current visible files with a ``day`` column.
    ``build(files_of_changed_days)`` returns the outputs to write; the first
    is the day's main output (at ``out_root``) and the rest go to their own
    sub-folders, named in ``parts``.  A day that has lost all its files is
    moved aside.  Returns the days recomputed or moved aside, in order.
    """
    wanted = file_set_marks(files)
    have = stored_marks(spark, out_root)
    todo = sorted(d for d, mark in wanted.items() if have.get(d) != mark)
    run = uuid.uuid4().hex
    gone = sorted(set(have) - set(wanted))
    # The main output goes last: until then, the next run finds the day again.
    for sub in reversed(parts):
        target_root = f"{out_root}/{sub}" if sub else out_root
        published = set(fs.list_names(spark, target_root))
        for name in (f"{DAY}={day}" for day in gone):
            if name in published:
                _move_aside(spark, out_root, sub, name, run)
    if not todo:
        return gone
    staging = f"{out_root}/_staging-{run}"
    changed = files.filter(F.date_format(DAY, "yyyy-MM-dd").isin(todo))
    outputs = build(changed)
    for index, (sub, fmt, frame) in enumerate(outputs):
        (frame.write.mode("errorifexists").partitionBy(DAY)
         .format(fmt).save(f"{staging}/{index}"))
    # The main output carries the file-set marker, so it is published last:
    # a run that stops part-way leaves old or missing marks, and the next
    # run recomputes those days in full.
    for index in reversed(range(len(outputs))):
        sub = outputs[index][0]
        built_root = f"{staging}/{index}"
        built_days = set(fs.list_names(spark, built_root))
        target_root = f"{out_root}/{sub}" if sub else out_root
        fs.mkdirs(spark, target_root)
        published = set(fs.list_names(spark, target_root))
        for day in todo:
            name = f"{DAY}={day}"
            built = f"{built_root}/{name}"
            if name not in built_days:
                fs.mkdirs(spark, built)
            if index == 0:
                fs.touch(spark, f"{built}/{MARKER}{wanted[day]}")
            if name in published:
                _move_aside(spark, out_root, sub, name, run)
            fs.rename(spark, built, f"{target_root}/{name}")
    fs.remove_own(spark, staging)
    return sorted(todo + gone)


def daily_word_count_job(spark: SparkSession, root: str, out_root: str) -> list[str]:
    """Bring the per-day word counts of the visible corpus files up to date.

    Each ``day=`` folder holds ``word<TAB>count`` lines of that day's files,
    in UTF-8 byte order of the word.  Returns the days recomputed.
    """
    files = day_files(read_table(spark, root, "source_files"), CORPUS)

    def build(changed: DataFrame) -> list[DailyOutput]:
        rows = rows_of_files(read_table(spark, root, "text_lines"), changed.select("file_id", DAY))
        text = rows.select("file_id", "byte_offset", DAY,
                           drop_leading_bom(F.col("line"), F.col("byte_offset")).alias("line"))
        counts = count_tokens_once(text, "line", by=(DAY,)).orderBy(DAY, "word")
        return [("", "text", counts.select(DAY, kv_line("word", "cnt").alias("value")))]

    return refresh_days(spark, out_root, files, build)


def daily_flow_totals_job(spark: SparkSession, root: str, out_root: str) -> list[str]:
    """Bring the per-day, per-phone traffic totals of the visible logs up to date.

    Each ``day=`` folder holds a Parquet table (phone, up_bytes, down_bytes);
    malformed lines of the day go to ``_quarantine/day=.../`` with file_id,
    byte_offset and the line as stored.  Returns the days recomputed.
    """
    files = day_files(read_table(spark, root, "source_files"), FLOWLOG)

    def build(changed: DataFrame) -> list[DailyOutput]:
        rows = rows_of_files(read_table(spark, root, "flow_lines"), changed.select("file_id", DAY))
        parsed, rejected = parse_flow_lines(rows, keep=("file_id", "byte_offset", DAY))
        amounts = drop_copies(parsed.select("file_id", "byte_offset", DAY, "phone", *BYTE_FIELDS))
        totals = field_totals(amounts, [DAY, "phone"], BYTE_FIELDS)
        # Each task then writes the files of few days, not one for every day.
        return [("", "parquet", totals.repartitionByRange(DAY, "phone")),
                (QUARANTINE, "parquet",
                 drop_copies(rejected).repartitionByRange(DAY, "file_id", "byte_offset"))]

    return refresh_days(spark, out_root, files, build, parts=("", QUARANTINE))


def _has_rows(spark: SparkSession, out_root: str, suffix: str) -> bool:
    return any(name.startswith(f"{DAY}=") and any(
        inner.startswith("part-") and inner.endswith(suffix)
        for inner in fs.list_names(spark, f"{out_root}/{name}"))
        for name in fs.list_names(spark, out_root))


def read_daily_word_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """All (day, word, cnt) rows of a daily word count output."""
    if not _has_rows(spark, out_root, ".txt"):
        return spark.createDataFrame([], "day date, word string, cnt bigint")
    counts = read_kv_text(spark, out_root)
    return counts.select(F.col(DAY).cast("date").alias(DAY), "word", "cnt")


def read_daily_flow_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """All (day, phone, up_bytes, down_bytes) rows of a daily traffic totals output."""
    if not _has_rows(spark, out_root, ".parquet"):
        return spark.createDataFrame(
            [], "day date, phone string, up_bytes bigint, down_bytes bigint")
    return spark.read.parquet(out_root).select(
        F.col(DAY).cast("date").alias(DAY), "phone", "up_bytes", "down_bytes")


def run_daily_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily word count into a new output folder and return (day, word, cnt)."""
    out_root = new_work_dir(spark, "daily-word-count")
    daily_word_count_job(spark, root, out_root)
    return read_daily_word_counts(spark, out_root)


def run_daily_flow_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily traffic totals into a new output folder and return them."""
    out_root = new_work_dir(spark, "daily-flow-totals")
    daily_flow_totals_job(spark, root, out_root)
    return read_daily_flow_totals(spark, out_root)
