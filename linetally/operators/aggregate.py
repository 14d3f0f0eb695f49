"""Keyed aggregations: sums by key and token counts.

All of them plan as a partial aggregate before the shuffle and a final one
after it, so a key holding a large share of the rows costs one partial row
per task, not one shuffled row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.tokens import TOKEN_PATTERN
from linetally.operators.tokenize import tokenize


def _sum(column: str) -> F.Column:
    # SQL sum: NULLs ignored, NULL when a group has no values; 64-bit.
    return F.sum(F.col(column).cast("bigint"))


def sum_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Total ``value`` per distinct ``key`` as columns (key, value).

    NULL keys form one group.  Sums over any split of the input, summed again
    by key, give the same rows.
    """
    return df.groupBy(F.col(key).alias("key")).agg(_sum(value).alias("value"))


def field_totals(df: DataFrame, key: str | Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Total each of ``measures`` per distinct ``key``: columns (key, *measures).

    ``key`` may name several columns; NULL key values form one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[_sum(m).alias(m) for m in measures])


def count_tokens(tokens: DataFrame, by: Sequence[str] = (), word: str = "word") -> DataFrame:
    """Occurrences of each distinct token, optionally within ``by`` groups."""
    return tokens.groupBy(*by, word).agg(F.count(F.lit(1)).alias("cnt"))


def word_count(df: DataFrame, column: str, pattern: str = TOKEN_PATTERN,
               by: Sequence[str] = ()) -> DataFrame:
    """Count each distinct token of ``column``: columns (*by, word, cnt)."""
    return count_tokens(tokenize(df, column, keep=by, pattern=pattern), by)


def token_byte_totals(df: DataFrame, column: str, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """UTF-8 bytes taken by each distinct token over all its occurrences.

    Counting first and multiplying by the token's length afterwards gives the
    same total as summing per-occurrence lengths, with no per-token work
    before the partial aggregate.
    """
    counts = word_count(df, column, pattern)
    return counts.select(
        "word", (F.col("cnt") * F.octet_length("word")).cast("bigint").alias("total_bytes"))
