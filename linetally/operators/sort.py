"""Ordering rows by a key's UTF-8 bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows in ascending UTF-8 byte order of ``key`` (code point order), NULL first.

    Spark compares strings by their UTF-8 bytes, so '10' precedes '2' and
    'B' precedes 'a'.  The sort range-partitions by key: the output stays
    spread over many tasks, each writing a contiguous key range.
    """
    return df.orderBy(F.col(key).asc_nulls_first())
