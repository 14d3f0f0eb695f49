"""Approximate distinct counts with HyperLogLog sketches.

Each group keeps a sketch: tasks build partial sketches and only those cross
the shuffle, so the estimate costs no shuffle of the values themselves, and
the merge (a register-wise maximum) does not depend on input order or
partitioning.  The sketch is Spark's DataSketches HLL: a small group keeps
the list of its distinct hashes and is counted almost exactly, and only a
group with many distinct values switches to a fixed 2^lg_k register array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: relative standard error about 1.04 / sqrt(2^14) = 0.8%, so
# a 5% error is six standard errors away for every group of a large report.
DEFAULT_LG_K = 14


def approx_distinct(df: DataFrame, column: str, by: Sequence[str] = (),
                    alias: str = "distinct", lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated number of distinct non-NULL ``column`` values, per ``by`` group.

    A group with no non-NULL value gets 0.  Sketches skip empty strings, so each
    value is counted with a letter before it.
    """
    value = F.concat(F.lit("v"), F.col(column).cast("string"))
    sketch = F.hll_sketch_agg(value, lg_k)
    estimate = F.coalesce(F.hll_sketch_estimate(sketch).cast("double"), F.lit(0.0)).alias(alias)
    if by:
        return df.groupBy(*by).agg(estimate)
    return df.agg(estimate)
