"""Lines of a stream that wait until their file is listed.

Line files and file listings arrive on their own, in any order.  A line whose file is
not listed yet is held in the query's state and released once the listing names a visible
file of the wanted dataset; lines of other files are dropped then.  State survives
restarts with the checkpoint, so a held line is neither lost nor released twice.

Lines of one file are dealt into :data:`BUCKETS` groups of state by their offset, so a very
large file does not wait in one task; each listing row goes to every group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from linetally.functions.lines import is_visible

BUCKETS = 16
_COLUMNS = ["file_id", "byte_offset", "line"]
_SCHEMA = "file_id BIGINT, byte_offset BIGINT, line STRING"


class HeldLines(StatefulProcessor):
    """Passes the lines of listed files on, and holds those of files without a listing."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.taken = handle.getValueState("taken", "taken BOOLEAN")
        self.held = handle.getListState("held", "byte_offset BIGINT, line STRING")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        parts = list(rows)
        arrived = pd.concat(parts, ignore_index=True)
        listed = arrived["taken"].dropna()
        lines = arrived[arrived["taken"].isna()][_COLUMNS]
        taken = self.taken.get()[0] if self.taken.exists() else None
        if taken is None and len(listed):
            taken = bool(listed.iloc[0])
            self.taken.update((taken,))
            if self.held.exists():
                if taken:
                    held = pd.DataFrame(list(self.held.get()), columns=_COLUMNS[1:])
                    held.insert(0, "file_id", key[0])
                    yield held
                self.held.clear()
        if taken is None:
            self.held.appendList(list(lines[_COLUMNS[1:]].itertuples(index=False, name=None)))
        elif taken and len(lines):
            yield lines

    def close(self) -> None:
        pass


def lines_of_listed_files(lines: DataFrame, listing: DataFrame, dataset: str) -> DataFrame:
    """Streamed ``lines`` of the visible files of ``dataset``, as soon as the streamed ``listing`` names them.

    The first listing row of a file decides.  Repeated lines must be dropped before.
    """
    bucket = F.pmod(F.xxhash64("byte_offset"), F.lit(BUCKETS)).cast("int")
    waiting = lines.select(*_COLUMNS, bucket.alias("bucket"), F.lit(None).cast("boolean").alias("taken"))
    # An offset without nulls stays a whole number in pandas.
    files = listing.select("file_id", F.lit(0).cast("bigint").alias("byte_offset"), F.lit("").alias("line"),
                           F.explode(F.sequence(F.lit(0), F.lit(BUCKETS - 1))).alias("bucket"),
                           F.coalesce(is_visible(F.col("path")) & (F.col("dataset") == dataset), F.lit(False)).alias("taken"))
    return waiting.unionByName(files).groupBy("file_id", "bucket").transformWithStateInPandas(
        HeldLines(), _SCHEMA, "append", "none")
