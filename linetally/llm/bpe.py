"""Byte-pair encoding and decoding through tables of distinct words.

Byte-pair merges never cross a word, so a word has the same ids wherever it
stands.  Each task splits its texts into words, keeps a table of the distinct
ones, encodes each of them once, and joins the ids back by position.  Decoding
joins each id with the bytes of its piece in the vocabulary.

The tables stay within a task: texts are never shuffled, and a table that has
grown past a fixed size starts anew, so memory does not grow with the corpus.

A null text counts as empty: no ids, and an empty decoded text.  Rows are
independent of each other, so repeated rows and extra columns do not matter.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from linetally.llm.flat_text import gather
from linetally.llm.tables import schema_with

# White space as the vocabulary's own split pattern understands it.
_SPACE = "\\t-\\r \\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A word with the space before it, or white space up to the last character before a word.
_WORDS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# How a byte-level model parts words further before it merges bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are worked on in groups of about this many characters. Every word of a group is a
# Python string for a while, which takes over ten times the memory of its text.
_GROUP_CHARS = 512 << 10
# A task starts its table anew beyond this many words: about 40 MB.
_REMEMBERED = 250_000


def _vocabulary(definition: str) -> tuple[dict[int, bytes], dict[str, int]]:
    """Pieces by id as bytes, and the ids of strings that are always one id."""
    content = json.loads(definition)
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    # Byte-level vocabularies write every byte as one printable character.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    vocabulary = content["model"]["vocab"]
    return {i: bytes(map(byte_of.__getitem__, piece)) for piece, i in vocabulary.items() if piece not in added}, added


@lru_cache(maxsize=2)
def _encoder(definition: str) -> tuple[tiktoken.Encoding, dict[str, int]]:
    pieces, added = _vocabulary(definition)
    return tiktoken.Encoding("words", pat_str=_PARTS, mergeable_ranks={p: i for i, p in pieces.items()}, special_tokens={}), added


class WordTable:
    """Ids of distinct words: a flat array of ids, with a start and a length by word."""

    def __init__(self, definition: str):
        self.encoder, self.added = _encoder(definition)
        names = sorted(self.added, key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, names))})") if names else None
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def split(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return _WORDS.findall(text)
        return [word for number, part in enumerate(self.special.split(text))
                for word in ([part] if number % 2 else _WORDS.findall(part))]

    def learn(self, words: list[str]) -> None:
        encode, added = self.encoder.encode_ordinary, self.added
        ids = [[added[word]] if word in added else encode(word) for word in words]
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, ids), np.int64, len(ids))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text."""
        if len(self.places) > _REMEMBERED:
            self.clear()
        words = [self.split(text) for text in texts]
        self.learn(list(set().union(*words) - self.places.keys()))
        counts = np.fromiter(map(len, words), np.int64, len(words))
        place = np.fromiter(map(self.places.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        lengths = self.lengths[place]
        running = np.concatenate([[0], np.cumsum(lengths)])
        edges = np.concatenate([[0], np.cumsum(counts)])
        return gather(self.ids, (np.cumsum(self.lengths) - self.lengths)[place], lengths), np.diff(running[edges])


class PieceTable:
    """Bytes of each id, for decoding."""

    def __init__(self, pieces: list[bytes]):
        self.flat = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts = np.cumsum(self.lengths) - self.lengths

    @classmethod
    def of(cls, definition: str) -> PieceTable:
        pieces, added = _vocabulary(definition)
        pieces |= {i: text.encode() for text, i in added.items()}
        return cls([pieces.get(i, b"") for i in range(max(pieces) + 1)])

    def join(self, ids: np.ndarray) -> bytes:
        return gather(self.flat, self.starts[ids], self.lengths[ids]).tobytes()


def _groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in groups of bounded size, each with its first row; a null is empty."""
    first, size, texts = 0, 0, []
    for row, text in enumerate(column):
        text = text.as_py() or ""
        if texts and size + len(text) > _GROUP_CHARS:
            yield first, texts
            first, size, texts = row, 0, []
        texts.append(text)
        size += len(text)
    if texts:
        yield first, texts


def encode_text(documents: DataFrame, definition: str, column: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text ``column`` by the array of its token ids.

    ``definition`` is the content of a tokenizer file in JSON with a byte-level
    model whose ids follow the order of its merges.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(definition)
        for batch in batches:
            rest = batch.drop_columns([column])
            for first, texts in _groups(batch.column(column)):
                flat, lengths = table.encode(texts)
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
                part = rest.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, pa.array(flat))],
                                                 [*part.schema.names, ids])

    rest = documents.drop(ids)
    return rest.mapInArrow(run, schema_with(rest.drop(column), f"`{ids}` array<int>"))


def decode_ids(encoded: DataFrame, definition: str, ids: str = "ids", column: str = "text") -> DataFrame:
    """Add the text that the token ids stand for; bytes that are not UTF-8 become U+FFFD."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceTable.of(definition)
        for batch in batches:
            texts = [pieces.join(row.values.to_numpy()).decode("utf-8", "replace") if row.is_valid else ""
                     for row in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, column])

    encoded = encoded.drop(column)
    return encoded.mapInArrow(run, schema_with(encoded, f"`{column}` string"))


def token_digests(documents: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every text in one pass.

    The text gives way to ``n_tokens``, the SHA-256 of the decimal ids joined by
    commas, and the SHA-256 of the decoded text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pieces = WordTable(definition), PieceTable.of(definition)
        decimals = PieceTable([b"%d," % i for i in range(len(pieces.lengths))])
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for _, texts in _groups(batch.column("text")):
                flat, lengths = table.encode(texts)
                edges = np.concatenate([[0], np.cumsum(lengths)])
                for first, last in zip(edges[:-1], edges[1:]):
                    ids = flat[first:last]
                    ids_digests.append(hashlib.sha256(decimals.join(ids)[:-1]).hexdigest())
                    decoded = pieces.join(ids).decode("utf-8", "replace")
                    text_digests.append(hashlib.sha256(decoded.encode()).hexdigest())
                counts.append(lengths)
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())], [*rest.schema.names, "n_tokens", "ids_sha256", "decoded_sha256"])

    documents = documents.drop("n_tokens", "ids_sha256", "decoded_sha256")
    return documents.mapInArrow(run, schema_with(documents.drop("text"), "n_tokens long, ids_sha256 string, decoded_sha256 string"))


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the byte-level one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return token_digests(documents, tokenizer_definition())
