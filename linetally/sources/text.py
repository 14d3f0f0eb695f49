"""Reading text as lines.

:func:`text_scan` reads real files the way a line reader does.
:func:`split_line_breaks` gives the same view of lines that were stored
split at LF only, by also breaking them at CR and dropping a file's leading
byte-order mark, with exact byte offsets for every resulting line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.lines import BOM, CR


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files at ``path`` (a file, folder or glob) as ``line``.

    LF, CR and CRLF all end a line; files whose names start with '_' or '.'
    are skipped; ``.gz`` and ``.bz2`` files are decompressed.  Sub-folders
    are not read.  Only the ``value`` column is kept, so ``k=v`` folder names
    add no columns.
    """
    return spark.read.text(path).select(F.col("value").alias("line"))


def split_line_breaks(lines: DataFrame) -> DataFrame:
    """Re-split stored lines at CR, as a line reader would.

    Input columns: file_id, byte_offset, line (a line split at LF only, one
    row per (file_id, byte_offset)).  A line at byte_offset 0 loses a
    leading U+FEFF; every line loses one trailing CR and is then cut at each
    remaining CR.  Each piece becomes a row whose byte_offset is the stored
    offset plus the UTF-8 bytes before it in the stored line.  Empty pieces
    are kept as empty lines.

    Most lines hold no inner CR and pass through as one piece.  Only lines
    that do are exploded, and their piece offsets are a running sum over a
    window holding that one line, so the work stays linear in the line's
    length however many CRs it holds.
    """
    line = F.col("line")
    has_bom = (F.col("byte_offset") == 0) & line.startswith(BOM)
    bom_bytes = F.when(has_bom, F.lit(len(BOM.encode("utf-8")))).otherwise(F.lit(0))
    body = F.when(has_bom, F.substr(line, F.lit(2))).otherwise(line)
    body = F.when(body.endswith(CR), F.left(body, F.char_length(body) - 1)).otherwise(body)
    staged = lines.select("file_id", (F.col("byte_offset") + bom_bytes).alias("_start"),
                          "byte_offset", body.alias("_body"))
    single = (staged.filter(~F.col("_body").contains(CR))
              .select("file_id", F.col("_start").alias("byte_offset"),
                      F.col("_body").alias("line")))
    pieces = (staged.filter(F.col("_body").contains(CR))
              .select("file_id", "byte_offset", "_start",
                      F.posexplode(F.split("_body", CR, -1)).alias("_pos", "line")))
    before = (Window.partitionBy("file_id", "byte_offset").orderBy("_pos")
              .rowsBetween(Window.unboundedPreceding, -1))
    offset = F.col("_start") + F.coalesce(
        F.sum(F.octet_length("line") + 1).over(before), F.lit(0)).cast("bigint")
    split = pieces.select("file_id", offset.alias("byte_offset"), "line")
    return single.unionByName(split)
