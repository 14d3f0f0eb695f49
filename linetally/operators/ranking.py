"""Ranked reports: the best rows overall or per group, and full rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import new_work_dir
from linetally.sources.sink import write_table


def top_k(df: DataFrame, k: int, score: str, tie_break: str, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``score``, ties by ascending ``tie_break``.

    Each task keeps only its own best ``k`` rows before one task merges them
    (Spark's take-ordered plan), so the merge handles at most k rows per task.
    ``rank`` numbers the result 1..k.
    """
    order = [F.col(score).desc(), F.col(tie_break).asc_nulls_first()]
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank), "*")


def top_per_group(df: DataFrame, group: str, k: int, score: str, tie_break: str) -> DataFrame:
    """The ``k`` rows with the highest ``score`` of each ``group``, with their ``rank``.

    Every task drops all but its own best ``k`` rows of a group before the
    shuffle, so a group of any size sends few rows.
    """
    order = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(tie_break).asc())
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def rank_all(df: DataFrame, score: str, tie_break: str, running: str) -> DataFrame:
    """All rows ranked by ``score``, highest first, with the ``running`` sum of the score.

    Ties go by ascending ``tie_break``, NULL last.  The rows are sorted in
    parallel and written with the number of their partition; each partition
    is then ranked on its own, after the rows and sums of the partitions
    before it.  Only one row per partition meets in a single task.
    """
    spark = df.sparkSession
    order = [F.col(score).desc(), F.col(tie_break).asc_nulls_last()]
    path = write_table(df.orderBy(*order).withColumn("_part", F.spark_partition_id()),
                       new_work_dir(spark, "ranking"))
    rows = spark.read.parquet(path)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(score).alias("_sum"))
    starts = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows"),
                          F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy(*order)
    return rows.join(starts, "_part").select(
        (F.col("_rows") + F.row_number().over(inside)).alias("rank"), *df.columns,
        (F.col("_before") + F.sum(score).over(
            inside.rowsBetween(Window.unboundedPreceding, 0))).alias(running))
