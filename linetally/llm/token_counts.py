"""Token counts of whole texts, through lengths of words in two tiers.

For a tokenizer whose tokens never cross white space, a text has as many tokens
as its words have together.  A first pass finds the frequent words; their
lengths travel to every worker in one compact table.  Words outside it are
encoded by the worker that meets them and remembered there for a while.  Words
are never shuffled: a task reports only those that make up a fair share of what
it read.

A null text counts as empty: no bytes and no tokens.  Rows are independent of
each other, so repeated rows and extra columns do not matter.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linetally.llm.bpe import tokenizer_definition
from linetally.llm.tables import schema_with
from linetally.llm.terms import parts, text_bytes

# The shared table holds at most this many words, each no longer than this.
SHARED_WORDS = 1 << 16
SHARED_WORD_BYTES = 64
# A word is reported if one in this many of a period's words is the same.
_FAIR_SHARE = 100_000
# A period of counting, and a worker's memory of rare words, end at this many distinct words or bytes.
_REMEMBERED = 500_000
_REMEMBERED_BYTES = 32 << 20


# How such tokenizers part a word before they merge its characters.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for lower-case words of ASCII and Latin letters, and the words that this holds for.
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^0-9a-zß-öø-ſ]+")
_LATIN = re.compile("[!-~À-ÖØ-öø-ſ]+")
_JOINED = 1000


class PartLengths(dict):
    """Tokens of words and of their parts, by string; unknown parts are encoded many at a time."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        content = json.loads(definition)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in content["added_tokens"]) or "(?!)")
        self.ending = content["model"].get("end_of_word_suffix")
        if self.ending and json.dumps(_SPLIT) in json.dumps(content["pre_tokenizer"]):
            vocabulary = self.tokenizer.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for piece, i in vocabulary.items() if piece.endswith(self.ending)]] = True
        else:
            self.ending = None

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def of(self, words: list[bytes]) -> list[int]:
        """Tokens of each word.  A part ends with a piece that ends words, so joined parts can be told apart."""
        texts = [word.decode("utf-8", "replace") for word in words]
        parted = [_PARTS.findall(t.lower()) if self.ending and _LATIN.fullmatch(t) and not self.special.search(t) else None for t in texts]
        new = list({part for found in parted if found for part in found if part not in self})
        for first in range(0, len(new), _JOINED):
            some = new[first:first + _JOINED]
            lengths = np.diff(np.flatnonzero(self.last[self._encode([" ".join(some)])[0]]), prepend=-1)
            self.update(zip(some, lengths.tolist(), strict=True))
        whole = iter(map(len, self._encode([t for t, found in zip(texts, parted) if found is None])))
        return [next(whole) if found is None else sum(map(self.__getitem__, found)) for found in parted]


@lru_cache(maxsize=2)
def _lengths_of(definition: str) -> PartLengths:
    return PartLengths(definition)


def frequent_words(documents: DataFrame, column: str = "text", limit: int = SHARED_WORDS) -> DataFrame:
    """The most frequent words (word binary, cnt) between white space, at most ``limit``.

    A word with a fair share of all texts has at least that share in some period of
    some task, so it is found.  Counts are those of the periods that reported the word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def report() -> pa.RecordBatch:
            least = max(2, seen.total() // _FAIR_SHARE)
            found = [(w, n) for w, n in seen.items() if n >= least and len(w) <= SHARED_WORD_BYTES]
            seen.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in found], pa.binary()),
                                               "cnt": pa.array([n for _, n in found], pa.int64())})

        for batch in batches:
            for text in text_bytes(batch.column(0)):
                for part in parts(text):
                    seen.update(part.split())
                    if len(seen) > _REMEMBERED:
                        yield report()
        yield report()

    reported = documents.select(column).mapInArrow(run, "word binary, cnt long")
    return reported.groupBy("word").agg(F.sum("cnt").alias("cnt")).orderBy(F.desc("cnt"), "word").limit(limit)


class WordLengths(dict):
    """Tokens of each word: the shared table, and rare words until they take too much room."""

    def __init__(self, definition: str, shared: dict[bytes, int]):
        super().__init__(shared)
        self.parts, self.shared, self.size = _lengths_of(definition), shared, 0

    def count(self, text: bytes) -> int:
        total = 0
        for part in parts(text):
            words = part.split()
            missing = [word for word in set(words) if word not in self]
            if missing:
                if len(self) - len(self.shared) > _REMEMBERED or self.size > _REMEMBERED_BYTES:
                    self.clear()
                    self.parts.clear()
                    self.update(self.shared)
                    self.size, missing = 0, [word for word in set(words) if word not in self]
                self.update(zip(missing, self.parts.of(missing)))
                self.size += sum(map(len, missing))
            total += sum(map(self.__getitem__, words))
        return total


def count_tokens(documents: DataFrame, definition: str, column: str = "text") -> DataFrame:
    """Replace the text ``column`` by ``n_bytes``, its UTF-8 length, and ``n_tokens``.

    ``definition`` is the content of a tokenizer file in JSON.  Its words must end
    at white space, which is not encoded itself.  Tokens added at the start or end of a
    text are not counted; special strings within a text count as the tokenizer has them.
    """
    words = [bytes(row.word) for row in frequent_words(documents, column).collect()]
    shared = documents.sparkSession.sparkContext.broadcast(dict(zip(words, _lengths_of(definition).of(words))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = WordLengths(definition, shared.value)
        for batch in batches:
            texts = text_bytes(batch.column(column))
            rest = batch.drop_columns([column])
            counts = [np.fromiter(map(size, texts), np.int64, len(texts)) for size in (len, lengths.count)]
            yield pa.RecordBatch.from_arrays([*rest.columns, *map(pa.array, counts)], [*rest.schema.names, "n_bytes", "n_tokens"])

    documents = documents.drop(*{"n_bytes", "n_tokens"} - {column})
    return documents.mapInArrow(run, schema_with(documents.drop(column), "n_bytes long, n_tokens long"))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of all documents, and whether a document has more than ``limit`` tokens."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    definition = tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return count_tokens(documents, definition).withColumn("over_limit", F.col("n_tokens") > limit)
