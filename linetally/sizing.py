"""Size checks that choose between plans before any data is read."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Inputs below this estimated size are cheap to shuffle whole: a plan that
# saves a shuffle with extra passes only pays off above it.
SMALL_INPUT_BYTES = 1 << 30

# Target input bytes per partition when a count is chosen from the data.
BYTES_PER_PARTITION = 128 << 20


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (no data is read)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def partitions_for(df: DataFrame, bytes_per_partition: int = BYTES_PER_PARTITION) -> int:
    """A partition count sized to ``df``: one per ``bytes_per_partition``.

    At least the session's cores, at most ``spark.sql.shuffle.partitions``
    (the cluster's own bound for a shuffle), so small inputs do not pay for
    hundreds of near-empty tasks and large ones get the full count.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    ceiling = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    wanted = -(-estimated_bytes(df) // bytes_per_partition)
    return int(min(ceiling, max(cores, wanted)))
