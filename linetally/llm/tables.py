"""Steps shared by the operators: stored intermediates and partition counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linetally.session import checkpoint_root, new_work_dir
from linetally.sizing import estimated_bytes
from linetally.sources.fs import remove_own

# Spark estimates data whose size it cannot tell, such as rows made by a program, far above this.
_UNKNOWN_BYTES = 1 << 50
# Bits that mark wanted ids: 2 MB at every input size.
_ID_BITS = 1 << 24


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that were
    running, and later steps never repeat the work before this one.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`stored` whose files go when the block ends, so nothing lazy may still read them."""
    made = []

    def store(df: DataFrame, name: str) -> DataFrame:
        made.append(new_work_dir(spark, name))
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield store
    finally:
        for path in made:
            remove_own(spark, path)


def likely_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted``, and a few others.

    Before a join that keeps few rows, this leaves most of the others out of the shuffle.
    """

    def number(df: DataFrame) -> DataFrame:
        return df.withColumn("__bit", F.pmod(F.xxhash64(key), F.lit(_ID_BITS)) + 1)

    bits = number(wanted).groupBy(F.bitmap_bucket_number("__bit").alias("__part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("__bit")).alias("__bits"))
    place = F.bitmap_bit_position("__bit")
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return number(rows).withColumn("__part", F.bitmap_bucket_number("__bit")).join(F.broadcast(bits), "__part").where(
        byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0).select(*rows.columns)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small, short-lived frame with a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def partitions_by_bytes(df: DataFrame, bytes_each: int) -> int:
    """Partitions of about ``bytes_each`` stored bytes, at least the session's shuffle partitions.

    Python tasks hold a share of a partition in memory, so unlike the JVM's own
    shuffles they need a count that follows the input.
    """
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = estimated_bytes(df)
    return configured if size >= _UNKNOWN_BYTES else max(configured, -(-size // bytes_each))


def schema_with(df: DataFrame, columns: str) -> StructType:
    """The columns of ``df`` followed by others, given as ``name type, ...``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])
