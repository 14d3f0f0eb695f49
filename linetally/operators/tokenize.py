"""Splitting text columns into one row per token."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.tokens import TOKEN_PATTERN, token_array


def tokenize(df: DataFrame, column: str, keep: Sequence[str] = (),
             pattern: str = TOKEN_PATTERN, word: str = "word") -> DataFrame:
    """One row per token of ``column``: the ``keep`` columns plus ``word``.

    Empty and NULL text give no rows, and no token is empty.  Tokens keep
    case, punctuation and Unicode form; ``pattern`` (a Java regular
    expression matching one token) replaces the default whitespace rule.
    """
    return df.select(*keep, F.explode(token_array(F.col(column), pattern)).alias(word))
