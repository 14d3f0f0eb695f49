"""Token patterns and column expressions that split text into tokens.

All of them run inside the JVM (Java regular expressions over code points),
so tokenizing stays in whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than the five delimiters of
# Java's StringTokenizer: space, tab, line feed, carriage return, form feed.
# Vertical tab, no-break space and other Unicode spaces are token characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A word made only of Unicode letters (general category L).  Digits,
# punctuation, combining marks, symbols and every space separate words.
LETTER_PATTERN = r"\p{L}+"


def token_array(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of the tokens of ``text`` in order; NULL text gives NULL."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def utf8_length(text: Column) -> Column:
    """Length of a string in UTF-8 bytes, as a 64-bit integer."""
    return F.octet_length(text).cast("bigint")
