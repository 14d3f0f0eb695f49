"""Sizes estimated from files choose partition counts."""

from __future__ import annotations

from linetally.sizing import estimated_bytes


def test_estimate_reads_no_data(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(1000).write.parquet(path)
    assert 0 < estimated_bytes(spark.read.parquet(path)) < 1 << 20


def test_partition_count_is_bounded_by_cores_and_shuffle_partitions(spark, tmp_path):
    from linetally.sizing import partitions_for

    path = str(tmp_path / "t")
    spark.range(1000).write.parquet(path)
    small = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    assert partitions_for(small) == cores
    assert partitions_for(small, bytes_per_partition=1) == max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
