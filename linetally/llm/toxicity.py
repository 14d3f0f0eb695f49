"""Toxicity scores from subword embeddings and a linear softmax.

A text is the bag of the byte n-grams of its lower-cased words, each word
framed by spaces.  Every n-gram has a small embedding; their average feeds a
linear softmax, and both are trained together with numpy.  A misspelt word
still shares most of its n-grams with the word it hides.

The softmax of an average is linear in the n-grams, so a trained model folds
into one weight per n-gram, and scoring a text is one average of weights.

Nulls and texts without words get the score of an average over nothing: the
bias alone.  Repeated rows are scored alike; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.flat_text import WORD_SEPARATORS, byte_codes, prefix_sums, rolling_hashes, slices
from linetally.llm.tables import schema_with

GRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 18
#: An n-gram is kept if its correlation with the label is at least this many standard errors.
SCREEN = 6.0
#: Most labelled rows that a model is fitted on, half of them of each label.
MAX_TRAINING_ROWS = 6000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[list(WORD_SEPARATORS)] = 32


def subword_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the buckets of all n-grams and how many start before each text."""
    count = len(offsets) - 1
    framed = np.full(len(data) + 2 * count, 32, dtype=np.uint8)
    shift = np.repeat(np.arange(count) * 2 + 1, np.diff(offsets))
    framed[np.arange(len(data)) + shift] = _FOLD[data]
    starts = offsets + 2 * np.arange(count + 1)
    spaces = np.concatenate([[0], np.cumsum(framed == 32)])
    sums = prefix_sums(byte_codes(framed))
    for size in GRAM_SIZES:
        grams = rolling_hashes(sums, size)
        if not len(grams):
            yield np.zeros(0, np.int64), np.zeros(count + 1, np.int64)
            continue
        # A space may frame an n-gram but not lie inside it.
        inner = spaces[size - 1:len(grams) + size - 1] == spaces[1:len(grams) + 1]
        where = np.flatnonzero(inner)
        yield (grams[where] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.searchsorted(where, starts)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by bucket
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text of an Arrow column."""
        out = np.zeros(len(column))
        for first, data, offsets in slices(column):
            total = np.zeros(len(offsets) - 1)
            grams = np.zeros(len(offsets) - 1)
            for buckets, starts in subword_buckets(data, offsets):
                running = np.concatenate([[0.0], np.cumsum(self.weights[buckets])])
                total += running[starts[1:]] - running[starts[:-1]]
                grams += np.diff(starts)
            out[first:first + len(total)] = total / np.maximum(grams, 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def _shares(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By slice: text, bucket, and the share of the text's n-grams that fall into the bucket."""
    size = 1 << BUCKET_BITS
    for first, data, offsets in slices(texts):
        key = np.concatenate([np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * size + buckets
                              for buckets, starts in subword_buckets(data, offsets)])
        key, times = np.unique(key, return_counts=True)
        row = key // size
        yield row + first, key % size, times / np.bincount(row, times, minlength=len(offsets) - 1)[row]


def fit(texts: pa.Array, labels: np.ndarray, dims: int = 4, steps: int = 200, rate: float = 0.02,
        decay: float = 1e-4, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together by full-batch gradient steps (Adam)."""
    size, count = 1 << BUCKET_BITS, len(labels)
    if len(np.unique(labels)) < 2:
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if count else 0.01
        return ToxicityModel(np.zeros(size), float(np.log(share / (1 - share))))
    # Scale each n-gram by its spread over the texts, and keep those whose link with
    # label 1 is far beyond chance: the rest, most of them, would only add noise.
    centred = (labels - labels.mean()) / labels.std()
    texts_with, mean, square, link = np.zeros((4, size))
    for row, column, value in _shares(texts):
        for total, weight in ((texts_with, None), (mean, value), (square, value ** 2), (link, value * centred[row])):
            total += np.bincount(column, weight, size)
    mean /= count
    spread = np.sqrt(np.maximum(square / count - mean ** 2, 1e-18))
    link = np.where(texts_with < 3, 0, link / count / spread)
    chosen = (link >= min(SCREEN / np.sqrt(count), np.partition(link, -20)[-20])) & (link > 0)
    kept = [(row[k], column[k], value[k]) for row, column, value in _shares(texts) for k in [chosen[column]]]
    row, column, value = map(np.concatenate, zip(*kept))
    names, column = np.unique(column, return_inverse=True)
    mean, spread = mean[names], spread[names]
    value = value / spread[column]
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 1e-3, (len(names), dims))
    softmax = rng.normal(0, 1, (dims, 2))
    bias = np.zeros(2)
    target = np.eye(2)[labels.astype(int)]
    balance = (0.5 / np.maximum(target.mean(0), 1e-9))[labels.astype(int)]
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (embedding, softmax, bias)]
    centre = mean / spread
    for step in range(1, steps + 1):
        pooled = np.stack([np.bincount(row, value * embedding[column, k], len(labels)) for k in range(dims)], 1)
        pooled -= centre @ embedding
        logits = pooled @ softmax + bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        error = (p - target) * balance[:, None] / len(labels)
        back = error @ softmax.T
        slope = np.stack([np.bincount(column, value * back[row, k], len(names)) for k in range(dims)], 1)
        slope -= np.outer(centre, back.sum(0))
        slopes = (slope + decay * embedding, pooled.T @ error + 1e-4 * softmax, error.sum(0))
        for parameter, (first, second), g, speed in zip((embedding, softmax, bias), state, slopes, (rate * 0.2, rate, rate)):
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            parameter -= speed * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-10)
    difference = softmax[:, 1] - softmax[:, 0]
    weights = np.zeros(size)
    weights[names] = (embedding @ difference) / spread
    return ToxicityModel(weights, float(bias[1] - bias[0] - (centre @ embedding) @ difference))


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; nulls are skipped, and of
    repeated rows the largest label counts).  At most ``max_rows / 2`` documents
    of each label are used, chosen by a hash of their id; that bounds what is
    broadcast here and what reaches the driver.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(max_rows // 2).unionByName(
        known.where("toxic = 0").orderBy(order).limit(max_rows // 2))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    return fit(rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string()),
               np.asarray(rows["toxic"].to_pylist(), dtype=np.int64))


def score_toxicity(documents: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """Add the column ``score`` (0 to 1, higher: likelier toxic) to ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score])

    documents = documents.drop(score)
    return documents.mapInArrow(run, schema_with(documents, f"`{score}` double"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents outside a held-out fifth."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(documents, train_toxicity(documents, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
