"""Searching the corpus for phrases through a stored index of word positions.

The index holds a row for each place where a word stands.  It is sorted by word and cut into
small row groups, so a search reads only the row groups around the phrase's words, whatever
the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.tokens import TOKEN_PATTERN, token_array
from linetally.plans.corpus import INDEX_BLOCK_BYTES, INDEXED_BYTES
from linetally.plans.inputs import corpus_text
from linetally.session import new_work_dir
from linetally.sizing import partitions_for
from linetally.sources.sink import publish

PHRASES = ("All rights reserved.", "may contain errors.", "* *")


def word_places(lines: DataFrame) -> DataFrame:
    """Every place (word, file_id, byte_offset, position) of the words of ``lines``, sorted.

    Positions count a line's words from 1.  Each place is a row of its own, so nothing is
    gathered by word or line before the sort, and no row grows with the corpus or a line.
    """
    places = lines.select(F.posexplode(token_array(F.col("line"))).alias("place", "word"), "file_id", "byte_offset")
    order = ("word", "file_id", "byte_offset", "position")
    return (places.select("word", "file_id", "byte_offset", (F.col("place") + 1).alias("position"))
            .repartitionByRange(partitions_for(lines, INDEXED_BYTES), *order).sortWithinPartitions(*order))


def build_phrase_index(lines: DataFrame, path: str, block_bytes: int = INDEX_BLOCK_BYTES) -> str:
    """Write the :func:`word_places` of ``lines``, whose keys are unique."""
    return publish(word_places(lines), path,
                   lambda writer, dst: writer.option("parquet.block.size", block_bytes).parquet(dst))


def find_phrases(spark: SparkSession, index_path: str, phrases: Sequence[str]) -> DataFrame:
    """Every place (phrase, file_id, byte_offset, position) where one of ``phrases`` stands.

    A phrase is a sequence of words; white space around and between them does not matter.
    Each of its words proposes the position at which the phrase would start, and the phrase
    stands where all its words propose the same.  A phrase without words stands nowhere.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    words = asked.select("phrase", F.posexplode(F.regexp_extract_all("phrase", F.lit(TOKEN_PATTERN), F.lit(0))).alias("place", "word"),
                         F.size(token_array(F.col("phrase"))).alias("length"))
    wanted = sorted({row.word for row in words.select("word").collect()})
    # Single comparisons reach the scan one by one; a long list of values would become one wide range.
    lists = spark.read.parquet(index_path).where(reduce(or_, [F.col("word") == w for w in wanted], F.lit(False)))
    starts = lists.join(F.broadcast(words), "word").select(
        "phrase", "length", "file_id", "byte_offset", (F.col("position") - F.col("place")).alias("position"))
    return (starts.groupBy("phrase", "length", "file_id", "byte_offset", "position")
            .count().where("count = length").select("phrase", "file_id", "byte_offset", F.col("position").cast("bigint").alias("position")))


def phrase_search(spark: SparkSession, root: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Index the visible corpus and find all places of ``phrases``."""
    path = build_phrase_index(corpus_text(spark, root), new_work_dir(spark, "phrase-index"))
    return find_phrases(spark, path, phrases)
