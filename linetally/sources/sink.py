"""Writing key-ordered text output and tables, published all at once.

Every writer here refuses an existing destination, writes into a hidden
staging folder beside it, and renames the finished folder into place.  A
failed attempt therefore never leaves a half-written destination behind, and
a rerun after it writes one complete output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.sources import fs

# Sub-folders of a job's text output that hold its tables.
TABLE = "_table"
QUARANTINE = "_quarantine"


def _refuse_existing(spark, path: str) -> None:
    if fs.exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


@contextmanager
def published(spark, path: str) -> Iterator[str]:
    """Give a staging folder to write into, and rename it to ``path`` once all went well."""
    _refuse_existing(spark, path)
    parent, name = fs.parent_and_name(path)
    staging = f"{parent}/.{name}.attempt-{uuid.uuid4().hex}"
    yield staging
    fs.rename(spark, staging, path)


def publish(df: DataFrame, path: str, write: Callable[[object, str], None]) -> str:
    """Run ``write(df.write, staging)`` and rename the staging folder to ``path``."""
    with published(df.sparkSession, path) as staging:
        write(df.write.mode("errorifexists"), staging)
    return path


def kv_line(key: Column | str, *values: Column | str) -> Column:
    """``key<TAB>value...`` with NULLs written as empty fields."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (key, *values)]
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def kv_text_sink(df: DataFrame, path: str, key: str, value: str | list[str] | tuple[str, ...],
                 single_file: bool = False) -> str:
    """Write ``key<TAB>value`` lines in ascending UTF-8 byte order of ``key``.

    Part files are range partitions of the key, so reading them in name order
    gives key order across files; ``_SUCCESS`` marks a complete folder.
    ``single_file`` writes one part file, sorted by a single task (only for
    outputs that fit one task).  NULLs become empty fields; keys holding a
    tab or line break do not round-trip.
    """
    values = [value] if isinstance(value, str) else list(value)
    if single_file:
        ordered = df.repartition(1).sortWithinPartitions(F.col(key).asc_nulls_first())
    else:
        ordered = df.orderBy(F.col(key).asc_nulls_first())
    lines = ordered.select(kv_line(key, *values).alias("value"))
    return publish(lines, path, lambda writer, dst: writer.text(dst))


def publish_result(result: DataFrame, path: str, key: str, values: Sequence[str],
                   rejected: DataFrame | None = None) -> DataFrame:
    """Publish a job's outputs with one rename, and return its result table.

    ``path`` holds the sorted text; its sub-folders ``_table`` and
    ``_quarantine``, which folder readers skip, hold the exact result and the
    ``rejected`` lines as tables.  The text is made from the stored table.
    """
    spark = result.sparkSession
    with published(spark, path) as staging:
        if rejected is not None:
            rejected.write.parquet(f"{staging}/{QUARANTINE}")
        result.write.parquet(f"{staging}/{TABLE}")
        ordered = spark.read.parquet(f"{staging}/{TABLE}").orderBy(F.col(key).asc_nulls_first())
        ordered.select(kv_line(key, *values).alias("value")).write.mode("append").text(staging)
    return spark.read.parquet(f"{path}/{TABLE}")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a Parquet table at a new ``path``."""
    def _write(writer, dst):
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(dst)
    return publish(df, path, _write)


def read_kv_text(spark, path: str, value_names: tuple[str, ...] = ("cnt",),
                 key_name: str = "word", empty_key_is_null: bool = False) -> DataFrame:
    """Read ``key<TAB>value...`` lines back as typed columns (values as BIGINT).

    The key is the text before the first tab, kept as is (or NULL when empty
    and ``empty_key_is_null``); an empty value field reads as NULL.  Columns
    found from ``name=value`` folder names come first.
    """
    parts = F.split(F.col("value"), "\t", -1)
    key = parts.getItem(0)
    if empty_key_is_null:
        key = F.when(key != "", key)
    cols = [key.alias(key_name)]
    for i, name in enumerate(value_names, start=1):
        field = parts.getItem(i)
        cols.append(F.when(field != "", field.cast("bigint")).alias(name))
    frame = spark.read.text(path)
    extra = [c for c in frame.columns if c != "value"]
    return frame.select(*extra, *cols)

