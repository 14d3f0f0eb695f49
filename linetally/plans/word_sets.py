"""Sets of words that often stand together in a line, found size by size.

For every frequent word, blocks of lines keep one bit a line that says whether the line
holds it.  A larger set is counted only if the two sets it is joined from are frequent:
each block counts the lines whose bits are set for all its words, and the blocks' counts
are added up.  No task holds more than one block, however many lines there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.tokens import token_array
from linetally.plans.inputs import corpus_text
from linetally.session import new_work_dir
from linetally.sources.sink import write_table

# Lines, in a hundred, that must hold a set.
PERCENT = 1
# Bytes of bits after which a block is complete.
BLOCK_BYTES = 4 << 20
# Frequent sets, about, that a block is handed at once to build larger ones from.
SETS_AT_ONCE = 10_000


def _line_bits(words: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns lines, as arrays of words, into blocks with a row of bits for each of ``words``."""
    def block(parts: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"bits": pa.array([np.hstack(parts).tobytes()], pa.binary())})

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        for batch in batches:
            items = batch.column(0)
            word = pc.index_in(items.flatten(), value_set=pa.array(words, items.type.value_type))
            known = pc.is_valid(word)
            held = np.zeros((len(words), -(-len(items) // 64) * 64), dtype=bool)
            held[word.filter(known).to_numpy(), pc.list_parent_indices(items).filter(known).to_numpy()] = True
            parts.append(np.packbits(held, axis=1))
            if sum(part.nbytes for part in parts) >= BLOCK_BYTES:
                yield block(parts)
                parts = []
        if parts:
            yield block(parts)
    return build


def _count_larger(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that counts, in each block, the lines that hold ``start`` and any two of its ``ends``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bits, groups in zip(batch.column("bits"), batch.column("groups")):
                block = np.frombuffer(bits.as_buffer(), dtype=np.uint64).reshape(words, -1)
                for group in groups.as_py():
                    start, ends = group["start"], np.array(group["ends"], dtype=np.int32)
                    rows = block[ends]
                    if start:
                        rows &= np.bitwise_and.reduce(block[start], axis=0)
                    for i in range(len(ends) - 1):
                        lines = np.bitwise_count(rows[i + 1:] & rows[i]).sum(axis=1, dtype=np.int64)
                        some = lines > 0
                        sets = np.empty((some.sum(), len(start) + 2), dtype=np.int32)
                        sets[:, :-2], sets[:, -2], sets[:, -1] = start, ends[i], ends[i + 1:][some]
                        offsets = np.arange(len(sets) + 1, dtype=np.int32) * sets.shape[1]
                        yield pa.RecordBatch.from_pydict({
                            "items": pa.ListArray.from_arrays(offsets, sets.ravel()), "lines": lines[some]})
    return count


def _larger_sets(blocks: DataFrame, sets: DataFrame, words: int, least: int) -> DataFrame:
    """The frequent sets (items, lines) with one word more than the frequent ``sets``."""
    start = F.slice("items", F.lit(1), F.size("items") - 1)
    groups = (sets.groupBy(start.alias("start")).agg(F.sort_array(F.collect_list(F.element_at("items", -1))).alias("ends"))
              .where(F.size("ends") > 1))
    pieces = 1 + sets.count() // SETS_AT_ONCE
    handed = (groups.groupBy(F.pmod(F.xxhash64("start"), F.lit(pieces)).alias("piece"))
              .agg(F.collect_list(F.struct("start", "ends")).alias("groups")))
    counts = (blocks.crossJoin(F.broadcast(handed)).select("bits", "groups")
              .mapInArrow(_count_larger(words), "items array<int>, lines bigint"))
    return counts.groupBy("items").agg(F.sum("lines").alias("lines")).where(F.col("lines") >= least)


def frequent_sets(lines: DataFrame, percent: int = PERCENT) -> DataFrame:
    """All sets of distinct words that at least ``percent`` of the lines with words hold: (words, lines).

    ``words`` is in byte order.  Only words that are frequent themselves are looked at
    together, and a set grows only while it stays frequent.
    """
    spark = lines.sparkSession
    held = lines.select(F.array_distinct(token_array(F.col("line"))).alias("items")).where(F.size("items") > 0)
    stored = spark.read.parquet(write_table(held, new_work_dir(spark, "line-words")))
    least = max(1, -(-stored.count() * percent // 100))
    # Few: a line of n words adds to the lines of n words, and each word here needs its share of all lines.
    single = sorted(stored.select(F.explode("items").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("lines"))
                    .where(F.col("lines") >= least).collect())
    if not single:
        return spark.createDataFrame([], "words array<string>, lines bigint")
    words = [row.word for row in single]
    blocks = spark.read.parquet(write_table(stored.mapInArrow(_line_bits(words), "bits binary"), new_work_dir(spark, "line-bits")))
    sets = spark.createDataFrame([([i], row.lines) for i, row in enumerate(single)], "items array<int>, lines bigint")
    paths = []
    while True:
        paths.append(write_table(sets, new_work_dir(spark, "word-sets")))
        found = spark.read.parquet(paths[-1])
        if found.isEmpty():
            break
        sets = _larger_sets(blocks, found, len(words), least)
    named = F.transform("items", lambda i: F.element_at(F.lit(words), i + 1))
    return spark.read.parquet(*paths).select(named.alias("words"), "lines")


def frequent_word_sets(spark: SparkSession, root: str) -> DataFrame:
    """Word sets that at least one in a hundred lines of the visible corpus holds."""
    return frequent_sets(corpus_text(spark, root))
