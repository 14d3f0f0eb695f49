"""The landing tables: a file listing plus the lines read from those files.

``source_files`` lists every file found under the landing folders;
``text_lines``, ``flow_lines`` and ``count_lines`` hold the lines of the
corpus, traffic-log and earlier-count files, keyed by (file_id, byte_offset);
``flow_records`` holds traffic records a collector already parsed.

A re-delivered chunk repeats rows exactly, so a line is identified by
(file_id, byte_offset), and :func:`drop_copies` keeps one row per key.  A
folder reader never sees hidden files, whose names start with '.' or '_';
:func:`visible_lines` applies both rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.lines import is_visible
from linetally.sizing import SMALL_INPUT_BYTES, estimated_bytes

CORPUS = "corpus"
FLOWLOG = "flowlog"
COUNTS = "counts"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread_small_input(df: DataFrame, limit: int = SMALL_INPUT_BYTES) -> DataFrame:
    """Round-robin a small input over the session's cores; return large ones as they are.

    A small table written as a single Parquet row group is read by one task,
    which then tokenizes everything alone; spreading it first (one cheap
    shuffle) lets every core tokenize and pre-aggregate a share.  Inputs
    above ``limit`` (estimated) come from many files and row groups, which
    the scan already splits across tasks, and a shuffle of their raw text
    would only cost, so they are returned as they are.
    """
    spark = df.sparkSession
    if estimated_bytes(df) > limit:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def visible_files(files: DataFrame, dataset: str | None = None) -> DataFrame:
    """Rows of ``source_files`` a folder read takes, optionally of one dataset."""
    keep = is_visible(F.col("path"))
    if dataset is not None:
        keep = keep & (F.col("dataset") == dataset)
    return files.filter(keep)


# Ids that are looked at one by one to find the gaps between them, and ranges a scan is given.
LISTED_IDS = 10_000
ID_RANGES = 16


def id_ranges(files: DataFrame, most: int = ID_RANGES) -> list[tuple[int, int]]:
    """At most ``most`` ranges of ``file_id`` that hold all ``files``, cut at the widest gaps.

    More than :data:`LISTED_IDS` files get one range from the lowest id to the highest.
    """
    ids = sorted(r.file_id for r in files.select("file_id").where("file_id is not null").limit(LISTED_IDS + 1).collect())
    if len(ids) > LISTED_IDS:
        return [tuple(files.agg(F.min("file_id"), F.max("file_id")).first())]
    widest = sorted(range(1, len(ids)), key=lambda i: ids[i - 1] - ids[i])[:most - 1]
    cuts = [0, *sorted(widest), len(ids)]
    return [(ids[low], ids[high - 1]) for low, high in zip(cuts, cuts[1:]) if low < high]


def rows_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``lines`` that belong to ``files``, with the other columns of ``files``.

    The ranges of the files' ids reach the scan, which skips the row groups outside
    them: a table written in the order files arrive is read only where these files are.
    """
    inside = F.lit(False)
    for low, high in id_ranges(files):
        inside = inside | F.col("file_id").between(low, high)
    return lines.where(inside).join(files, "file_id")


LINE_KEY = ("file_id", "byte_offset")


def drop_copies(rows: DataFrame) -> DataFrame:
    """One row per line, where rows sharing :data:`LINE_KEY` are exact copies.

    A distinct over all columns: copies are combined within each task before
    the shuffle, which spreads lines by all their columns (see
    ``spark.sql.requireAllClusterKeysForDistribution`` in the recommended
    settings), so neither a line copied many times nor a very large file
    gathers in one task.
    """
    return rows.distinct()


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, byte_offset): re-delivered copies dropped."""
    return drop_copies(lines.select("file_id", "byte_offset", "line"))


def visible_rows(files: DataFrame, lines: DataFrame, dataset: str) -> DataFrame:
    """Rows of the visible files of ``dataset``, re-delivered copies still in."""
    ids = visible_files(files, dataset).select("file_id")
    return lines.join(ids, "file_id", "left_semi")


def visible_lines(files: DataFrame, lines: DataFrame, dataset: str) -> DataFrame:
    """Unique lines of the visible files of ``dataset``.

    The file filter is a semi join against the (small) file listing; Spark
    broadcasts it when its size is under the broadcast threshold, and adaptive
    execution re-checks that with the real size at run time.
    """
    return unique_lines(visible_rows(files, lines, dataset))


def visible_lines_with_path(files: DataFrame, lines: DataFrame, dataset: str) -> DataFrame:
    """Like :func:`visible_lines`, plus the file's ``path``."""
    listing = visible_files(files, dataset).select("file_id", "path")
    return visible_lines(files, lines, dataset).join(listing, "file_id")
