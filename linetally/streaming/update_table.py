"""Durable tables fed by streaming queries, one folder per micro-batch.

:func:`write_batch_once` stores a micro-batch's rows as ``batch_id=N``,
published with one rename; a batch re-run after a restart finds its folder
already there and writes nothing, so no batch is ever applied twice.

Two kinds of table are read back from those folders:

* latest-value tables, fed by a streaming aggregation in update mode, which
  emits the new totals of the keys that changed: :func:`read_latest` takes,
  for every key, the value from the highest batch;
* delta tables, fed by per-batch partial sums: :func:`read_sums` adds the
  deltas of every batch per key (SQL sums, so NULLs are ignored and a key
  whose values are all NULL stays NULL).

:func:`compact` folds everything up to the newest batch into a
``_snapshot-N`` folder; later reads start from the newest snapshot and only
add the batches after it.  Folded batch folders are left in place for a
retention job to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources import fs

BATCH = "batch_id"
SNAPSHOT = "_snapshot-"
# Micro-batches after which a stream folds its table, unless told otherwise.
COMPACT_EVERY = 100


def write_batch_once(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Publish ``rows`` as the table's ``batch_id=N`` folder unless it exists.

    A batch that is replayed after a restart still runs, into nothing: its state
    has to be committed although its rows are published already.
    """
    spark = rows.sparkSession
    target = f"{table_path}/{BATCH}={batch_id}"
    if fs.exists(spark, target):
        rows.write.format("noop").mode("overwrite").save()
        return
    staging = f"{table_path}/_attempt-{batch_id}-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(staging)
    fs.rename(spark, staging, target)


def batch_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, table_path, batch_id)
    return write


def _layout(spark: SparkSession, table_path: str) -> tuple[int | None, list[int]]:
    names = fs.list_names(spark, table_path)
    snapshots = [int(n[len(SNAPSHOT):]) for n in names
                 if n.startswith(SNAPSHOT) and n[len(SNAPSHOT):].isdigit()]
    batches = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{BATCH}="))
    return (max(snapshots) if snapshots else None), batches


def _rows(spark: SparkSession, table_path: str, schema: str) -> DataFrame | None:
    snapshot, batches = _layout(spark, table_path)
    newer = [b for b in batches if snapshot is None or b > snapshot]
    frames = []
    if snapshot is not None:
        frames.append(spark.read.parquet(f"{table_path}/{SNAPSHOT}{snapshot}"))
    if newer:
        frames.append(spark.read.option("basePath", table_path).parquet(
            *[f"{table_path}/{BATCH}={b}" for b in newer]))
    if not frames:
        return None
    rows = frames[0]
    for extra in frames[1:]:
        rows = rows.unionByName(extra)
    return rows


def read_latest(spark: SparkSession, table_path: str, key: str, values: Sequence[str],
                schema: str) -> DataFrame:
    """The latest ``values`` of every ``key`` (an empty frame of ``schema`` if none)."""
    rows = _rows(spark, table_path, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*values), BATCH).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{v}").alias(v) for v in values])


def read_sums(spark: SparkSession, table_path: str, key: str, values: Sequence[str],
              schema: str) -> DataFrame:
    """The per-key sums of ``values`` over every batch (an empty frame of ``schema`` if none)."""
    rows = _rows(spark, table_path, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.groupBy(key).agg(*[F.sum(v).alias(v) for v in values])


def compact(spark: SparkSession, table_path: str, key: str, values: Sequence[str],
            schema: str, sums: bool = False) -> None:
    """Fold the table up to its newest batch into one snapshot folder.

    ``sums`` says the table holds deltas (read with :func:`read_sums`)
    rather than latest values.
    """
    snapshot, batches = _layout(spark, table_path)
    if not batches or (snapshot is not None and snapshot >= batches[-1]):
        return
    newest = batches[-1]
    read = read_sums if sums else read_latest
    folded = read(spark, table_path, key, values, schema).withColumn(
        BATCH, F.lit(newest).cast("long"))
    staging = f"{table_path}/_attempt-compact-{uuid.uuid4().hex}"
    folded.write.mode("errorifexists").parquet(staging)
    fs.rename(spark, staging, f"{table_path}/{SNAPSHOT}{newest}")
