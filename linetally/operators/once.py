"""Counting tokens of lines that may arrive more than once.

Lines are identified by a key, and rows sharing a key are exact copies
(re-delivered chunks).  :func:`count_tokens_once` drops the copies with
:func:`linetally.sources.landing.drop_copies` and then counts tokens, combining
map-side before the shuffle by word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linetally.functions.tokens import TOKEN_PATTERN
from linetally.operators.aggregate import count_tokens
from linetally.operators.tokenize import tokenize
from linetally.sources.landing import LINE_KEY, drop_copies


def count_tokens_once(lines: DataFrame, text: str, key: Sequence[str] = LINE_KEY,
                      by: Sequence[str] = (), pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Token counts (``*by, word, cnt``) counting each keyed line once.

    ``by`` columns must be the same on every copy of a line (they are
    derived from the row).
    """
    by = list(by)
    unique = drop_copies(lines.select(*key, *by, text))
    return count_tokens(tokenize(unique, text, keep=by, pattern=pattern), by)
