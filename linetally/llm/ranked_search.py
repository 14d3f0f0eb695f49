"""Ranked search: the best documents for each query text, from a stored index.

The index is cut into shards, each made by one task from the documents it reads,
so texts and postings are not shuffled when it is built.  A shard holds, for every
term, the documents and counts in compressed blocks of ``BLOCK`` postings, with the
highest count and the shortest document of each block.

A search reads the lists of its terms only.  In a shard, the highest possible score of
each list splits them: the lists that a good document must be in are read whole, and the
others only where a block's maximum still lets a candidate reach the best scores.  A task
carries the best scores from shard to shard; the last step merges those of all tasks.

Documents without terms are not found and not counted; those without an id, and
queries without an id, are left out.  Repeated rows are documents of their own.  Queries
that share an id are one query.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.flat_text import gather
from linetally.llm.tables import partitions_by_bytes, stored
from linetally.llm.terms import LETTERS_AND_DIGITS, parts, strings, text_bytes

BLOCK = 128
# A shard ends at this many terms, repeats included.
_SHARD_TERMS = 4_000_000
# Queries that are searched together, and postings data in a search task.
_QUERIES = 1000
_TASK_BYTES = 64 << 20
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The row of the empty term holds the documents: their lengths in ``firsts``, their ids in ``postings``.
INDEX_SCHEMA = ("shard long, term string, holders int, firsts array<int>, most array<int>, shortest array<int>, "
                "sizes array<int>, postings binary")


def _pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as many bytes as each needs, 7 bits a byte; a high bit says that more follow."""
    sizes = 1 + (values >= 1 << 7) + (values >= 1 << 14) + (values >= 1 << 21) + (values >= 1 << 28)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for place in range(int(sizes.max(initial=0))):
        longer = sizes > place
        packed[starts[longer] + place] = (values[longer] >> 7 * place & 127) | np.where(sizes[longer] > place + 1, 128, 0)
    return packed, sizes


def _unpack(packed: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(np.concatenate([[True], packed[:-1] < 128]))
    place = np.arange(len(packed)) - np.repeat(starts, np.diff(np.append(starts, len(packed))))
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * place, starts)


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))


class _Shard:
    """Documents of a shard while it is built."""

    def __init__(self):
        self.numbers: defaultdict = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids, self.lengths, self.words, self.size = [], [], [], 0

    def add(self, doc_id: int, text: bytes) -> None:
        length = 0
        for part in parts(text.translate(LETTERS_AND_DIGITS)):
            words = part.split()
            self.words.append((len(self.ids), np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))))
            length += len(words)
        if length:
            self.ids.append(doc_id)
            self.lengths.append(length)
            self.size += length
        else:
            self.words.pop()

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        """One row for each term, in order, after the row of the documents."""
        lengths, count = np.array(self.lengths, np.int64), len(self.ids)
        names = sorted(self.numbers)
        order = np.empty(len(names), np.int64)
        order[np.fromiter(map(self.numbers.__getitem__, names), np.int64, len(names))] = np.arange(len(names))
        keys = np.concatenate([order[words] * count + doc for doc, words in self.words])
        keys, repeats = np.unique(keys, return_counts=True)
        term, doc = np.divmod(keys, count)
        holders = np.bincount(term, minlength=len(names))
        first = np.cumsum(holders) - holders
        place = np.arange(len(keys)) - first[term]
        start = np.flatnonzero(place % BLOCK == 0)
        sizes = np.diff(np.append(start, len(keys)))
        gaps = np.diff(doc, prepend=0)
        gaps[start] = 0
        # A block has its gaps first, then its counts.
        block = np.repeat(np.arange(len(start)), sizes)
        values = np.empty(2 * len(keys), np.int64)
        at = np.arange(len(keys)) + start[block]
        values[at], values[at + sizes[block]] = gaps, repeats
        packed, width = _pack(values)
        block_bytes = np.add.reduceat(width, 2 * start)
        edges = np.append(np.searchsorted(start, first), len(start))
        byte_edges = np.concatenate([[0], np.cumsum(block_bytes)])[edges]
        columns = [np.maximum.reduceat(repeats, start), np.minimum.reduceat(lengths[doc], start), block_bytes]
        payload = pa.Array.from_buffers(pa.binary(), len(names), [None, pa.py_buffer(byte_edges.astype(np.int32)), pa.py_buffer(packed)])
        fields = ["shard", "term", "holders", "firsts", "most", "shortest", "sizes", "postings"]
        none = pa.array([[]], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard]), pa.array([""]), pa.array([count], pa.int32()), _lists(np.array([0, count]), lengths), none, none, none,
             pa.array([np.array(self.ids, np.int64).tobytes()], pa.binary())], fields)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(names), shard)), strings(names), pa.array(holders.astype(np.int32)), _lists(edges, doc[start]),
             *[_lists(edges, c) for c in columns], payload], fields)


def index_documents(documents: DataFrame, shard_documents: int = 1 << 16) -> DataFrame:
    """The index (:data:`INDEX_SCHEMA`) of all texts, to be written as a table.

    A shard ends at ``shard_documents`` documents, or earlier if they are long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = _Shard(), 0
        for batch in batches:
            if len(batch) and not number:
                number = batch.column("task")[0].as_py() << 32 | 1
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                shard.add(doc_id, text)
                if shard.size >= _SHARD_TERMS or len(shard.ids) >= shard_documents:
                    yield from shard.rows(number)
                    shard, number = _Shard(), number + 1
        if shard.ids:
            yield from shard.rows(number)

    rows = documents.where("doc_id is not null").select("doc_id", "text", F.spark_partition_id().cast("long").alias("task"))
    return rows.mapInArrow(run, INDEX_SCHEMA)


class _Norms:
    """How a document's length weakens a count."""

    def __init__(self, documents: int, terms: int):
        self.documents, self.terms = documents, terms

    def points(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        norms = 50 + 50 * lengths * self.documents // self.terms
        return 1_000_000_000 * counts // (1000 * counts + 20 * norms)


class _List:
    """The postings of a term in a shard; blocks are unpacked when they are needed."""

    def __init__(self, row: dict, lengths: np.ndarray, norms: _Norms):
        self.firsts, self.holders, self.weight = np.array(row["firsts"], np.int64), row["holders"], row["weight"]
        self.packed, self.sizes = np.frombuffer(row["postings"], np.uint8), np.array(row["sizes"], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bounds = self.weight * norms.points(np.array(row["most"], np.int64), np.array(row["shortest"], np.int64))
        self.bound, self.lengths, self.norms, self.whole = int(self.bounds.max()), lengths, norms, None

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks, in order, and what the term adds to their scores."""
        if self.whole is None and 2 * len(blocks) < len(self.firsts):
            return self._unpacked(blocks)
        if self.whole is None:
            self.whole = self._unpacked(np.arange(len(self.firsts)))
        return self.whole

    def _unpacked(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = _unpack(gather(self.packed, self.starts[blocks], self.sizes[blocks]))
        filled = np.minimum(BLOCK, self.holders - BLOCK * blocks)
        before = np.cumsum(filled) - filled
        at = np.arange(int(filled.sum())) + np.repeat(before, filled)
        gaps = np.cumsum(values[at])
        docs = gaps + np.repeat(self.firsts[blocks] - gaps[before], filled)
        return docs, self.weight * self.norms.points(values[at + np.repeat(filled, filled)], self.lengths[docs])


def _best(lists: list[_List], documents: int, floor: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that score ``floor`` or more and may be among the best ``limit``, with their scores."""
    lists = sorted(lists, key=lambda one: -one.bound)
    left = np.append(np.cumsum([one.bound for one in lists][::-1])[::-1], 0)
    scores = np.zeros(documents, np.int64)
    read = 0
    while left[read] >= floor and read < len(lists):
        docs, points = lists[read].read(np.arange(len(lists[read].firsts)))
        scores[docs] += points
        read += 1
        if documents >= limit and read & (read - 1) == 0:
            floor = max(floor, int(np.partition(scores, documents - limit)[documents - limit]))
    found = np.flatnonzero(scores + left[read] >= floor)
    for one, rest in zip(lists[read:], left[read + 1:]):
        block = np.searchsorted(one.firsts, found, side="right") - 1
        possible = scores[found] + np.where(block < 0, 0, one.bounds[block]) + rest >= floor
        found, block = found[possible], block[possible]
        needed = np.unique(block[block >= 0])
        if len(needed):
            docs, points = one.read(needed)
            place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            hit = docs[place] == found
            scores[found[hit]] += points[place[hit]]
    found = found[scores[found] >= floor]
    return found, scores[found]


def _search_tasks(norms: _Norms, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, of_block in groupby(rows, key=lambda r: r["block"]):
            best: dict = {}
            for _, of_shard in groupby(of_block, key=lambda r: r["shard"]):
                documents = next(of_shard)
                ids, lengths = np.frombuffer(documents["postings"], np.int64), np.array(documents["firsts"], np.int64)
                queries = defaultdict(list)
                for row in of_shard:
                    one = _List(row, lengths, norms)
                    for query in row["queries"]:
                        queries[query].append(one)
                for query, lists in queries.items():
                    scores, docs = best.get(query, (np.zeros(0, np.int64),) * 2)
                    floor = int(scores[-1]) if len(scores) == limit else 1
                    found, points = _best(lists, len(ids), floor, limit)
                    scores, docs = np.append(scores, points), np.append(docs, ids[found])
                    order = np.lexsort((docs, -scores))[:limit]
                    best[query] = scores[order], docs[order]
            for query, (scores, docs) in best.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), query)), pa.array(docs), pa.array(scores)],
                                                 ["item_id", "doc_id", "score"])
    return run


def query_terms(text: Column) -> Column:
    """The distinct terms of a query text."""
    upper = "".join(map(chr, range(65, 91)))
    return F.array_distinct(F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(_TERM), F.lit(0)))


def search(index: DataFrame, items: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` documents with the highest scores above 0 for each item (item_id, text).

    Returns (item_id, rank, doc_id, score); equal scores are in order of doc_id.
    """
    of_documents = index.where("term = ''")
    length = F.aggregate("firsts", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = of_documents.agg(F.sum("holders").alias("documents"), F.sum(length).alias("terms")).first()
    norms = _Norms(totals.documents or 0, totals.terms or 1)
    wanted = items.where("item_id is not null").select("item_id", F.explode(query_terms(F.col("text"))).alias("term")).distinct()
    blocks = max(1, -(-items.count() // _QUERIES))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")
    queries = wanted.groupBy("term", block.alias("block")).agg(F.collect_list("item_id").alias("queries"))
    lists = index.join(queries.select("term").distinct(), "term", "left_semi")
    ratio = F.lit(2.0 * norms.documents + 2) / (2 * F.col("holders") + 1)
    weights = lists.groupBy("term").agg(F.sum("holders").alias("holders")).select(
        "term", F.floor(1000 * F.ln(ratio)).cast("long").alias("weight"))
    # Stored, so that its size is known and few terms find their lists without a shuffle of the index.
    weighed = stored(queries.join(weights.where("weight > 0"), "term"), "query-terms")
    none = F.lit(None)
    tasks = index.join(weighed, "term").unionByName(of_documents.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), none.cast("array<long>").alias("queries"),
        none.cast("long").alias("weight")))
    dealt = tasks.repartition(partitions_by_bytes(index, _TASK_BYTES), "block", "shard").sortWithinPartitions("block", "shard", "term")
    found = dealt.mapInArrow(_search_tasks(norms, limit), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each text of ``benchmark``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text")
    return search(stored(index_documents(documents), "search-index"), items)
