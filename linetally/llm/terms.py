"""Terms of texts, found on their UTF-8 bytes.

Bytes that separate terms become spaces and A-Z lower case by one table
lookup; a plain split then finds the terms.  Characters beyond ASCII always
belong to a term and stay as they are.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa

# Longer texts are worked on in parts of about this size.
PART_BYTES = 4 << 20


def term_table(ascii_kept: str) -> bytes:
    """A table for ``bytes.translate``: A-Z lower-cased, other ASCII outside ``ascii_kept`` a space."""
    kept = set(ascii_kept.encode())
    return bytes(b if b >= 128 or b in kept else 32 for b in (ord(chr(b).lower()) if b < 128 else b for b in range(256)))


LETTERS = term_table(string.ascii_lowercase)
LETTERS_AND_DIGITS = term_table(string.ascii_lowercase + string.digits)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null is empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def parts(text: bytes) -> Iterator[bytes]:
    """A text as it is, or a very long one cut at spaces."""
    start = 0
    while len(text) - start > PART_BYTES and (end := text.find(b" ", start + PART_BYTES)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def strings(values: list[bytes]) -> pa.Array:
    """UTF-8 bytes as a string column."""
    return pa.array(values, pa.binary()).cast(pa.string(), safe=False)
