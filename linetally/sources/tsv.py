"""Tab-separated records: reading files, and parsing stored lines strictly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linetally.functions.lines import drop_trailing_cr
from linetally.functions.numbers import is_strict_long, strict_long

# The five fields of a traffic-log record, in file order.
FLOW_FIELDS = ("record_id", "phone", "host", "up_bytes", "down_bytes")
# The two byte counts of a record, the fields the traffic jobs total.
BYTE_FIELDS = FLOW_FIELDS[3:]
FLOW_SCHEMA = ("record_id STRING, phone STRING, host STRING, "
               "up_bytes BIGINT, down_bytes BIGINT")


def tsv_scan(spark: SparkSession, path: str, schema: StructType | str = FLOW_SCHEMA) -> DataFrame:
    """Read headerless tab-separated files into typed columns.

    Quotes are data, empty fields are NULL, and a malformed value fails the
    read.  Spark checks only the columns a query uses, so select all of them
    when the whole record must be valid.
    """
    return spark.read.csv(path, schema=schema, sep="\t", quote="", escape="",
                          header=False, mode="FAILFAST", nullValue="",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def _fields(line: Column) -> Column:
    return F.split(drop_trailing_cr(line), "\t", -1)


def _nullif_empty(value: Column) -> Column:
    return F.when(value != "", value)


def flow_line_is_valid(line: Column) -> Column:
    """True for five tab-separated fields whose byte fields are empty or integers."""
    parts = _fields(line)
    up, down = F.get(parts, 3), F.get(parts, 4)
    return ((F.size(parts) == 5)
            & ((up == "") | is_strict_long(up))
            & ((down == "") | is_strict_long(down)))


def parse_flow_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_id", "byte_offset")
                     ) -> tuple[DataFrame, DataFrame]:
    """Split ``line`` rows into parsed records and rejects, keeping the ``keep`` columns.

    A line, less one trailing CR, is well formed with exactly five
    tab-separated fields whose 4th and 5th are empty or an optional sign and
    ASCII digits within 64 bits.  Empty fields become NULL; nothing is trimmed
    or unquoted.  Returns (records, quarantine); the quarantine keeps each
    rejected line exactly as stored.
    """
    flagged = lines.withColumn("_ok", flow_line_is_valid(F.col("line")))
    parts = _fields(F.col("line"))
    records = flagged.filter("_ok").select(
        *keep,
        *[_nullif_empty(F.get(parts, i)).alias(name) for i, name in enumerate(FLOW_FIELDS[:3])],
        strict_long(F.get(parts, 3)).alias("up_bytes"),
        strict_long(F.get(parts, 4)).alias("down_bytes"))
    quarantine = flagged.filter(~F.col("_ok")).select(*keep, "line")
    return records, quarantine


def count_line_is_valid(line: Column) -> Column:
    """True for ``word<TAB>count`` with exactly one tab and an integer count."""
    parts = _fields(line)
    return (F.size(parts) == 2) & is_strict_long(F.get(parts, 1))


def parse_count_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split earlier ``word<TAB>count`` output lines into (parsed, quarantine).

    Less one trailing CR, a valid line holds exactly one tab, and the text
    after it is an optional sign and digits within 64 bits.  The word is the
    text before the tab, as is, possibly empty.
    """
    flagged = lines.withColumn("_ok", count_line_is_valid(F.col("line")))
    parts = _fields(F.col("line"))
    parsed = flagged.filter("_ok").select(
        "file_id", "byte_offset", F.get(parts, 0).alias("word"),
        strict_long(F.get(parts, 1)).alias("cnt"))
    quarantine = flagged.filter(~F.col("_ok")).select("file_id", "byte_offset", "line")
    return parsed, quarantine
