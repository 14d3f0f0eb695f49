"""Strict parsing of decimal integers.

Spark's own string-to-integer cast forgives surrounding spaces; log fields
must not be forgiven, so the text is checked against a pattern first and
cast afterwards.  A NULL from the cast then means the number does not fit
in 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign then ASCII digits, anchored with \z so that a trailing line
# terminator never matches (Java's $ would accept one).
SIGNED_DECIMAL = r"^[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """The 64-bit value of ``text``, or NULL unless it is a signed decimal in range."""
    return F.when(text.rlike(SIGNED_DECIMAL), text.try_cast("bigint"))


def is_strict_long(text: Column) -> Column:
    """True when ``text`` is an optional sign and digits within 64 bits."""
    return F.coalesce(strict_long(text).isNotNull(), F.lit(False))
