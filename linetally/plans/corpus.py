"""Token statistics over the corpus: counts, per-file counts, top words.

Functions taking ``(spark, root)`` read the landing tables under ``root``
and return a DataFrame; the counting itself is in
:mod:`linetally.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.tokens import LETTER_PATTERN, TOKEN_PATTERN
from linetally.operators.aggregate import token_byte_totals, word_count
from linetally.operators.custom import flat_map_pairs, token_lengths
from linetally.operators.ranking import top_k, top_per_group
from linetally.operators.sketch import approx_distinct
from linetally.operators.tokenize import tokenize
from linetally.operators.once import count_tokens_once
from linetally.plans.inputs import corpus_rows, corpus_text
from linetally.sources.landing import (CORPUS, read_table, spread_small_input, unique_lines, visible_files,
                                       visible_lines)
from linetally.session import new_work_dir
from linetally.sizing import estimated_bytes, partitions_for
from linetally.sources.sink import publish, write_table
from linetally.sources.text import split_line_breaks

TOP_WORDS = 100
KEYWORDS = 10
# Bytes of an index row group: what a lookup of one word reads at least.
INDEX_BLOCK_BYTES = 8 << 20
# Bytes of the stored lines, about, whose words one task sorts for an index.
INDEXED_BYTES = 4 << 20
# Bytes of the stored lines, about, whose words one task counts by file.
BYTES_PER_COUNT = 8 << 20
# Bytes of a file that are counted together.
STRETCH_BYTES = 4 << 20


def all_line_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count every token over every stored corpus line, hidden files and copies included."""
    return word_count(_all_lines(spark, root), "line")


def _all_lines(spark: SparkSession, root: str) -> DataFrame:
    return spread_small_input(read_table(spark, root, "text_lines"))


def all_line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of every stored corpus line, with its file_id and byte_offset."""
    return tokenize(_all_lines(spark, root), "line",
                    keep=("file_id", "byte_offset"))


def all_line_token_bytes(spark: SparkSession, root: str) -> DataFrame:
    """UTF-8 bytes taken by each distinct token over every stored corpus line."""
    return token_byte_totals(_all_lines(spark, root), "line")


def all_line_token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """(token, UTF-8 length) pairs from a per-line Python mapper over every stored line."""
    return flat_map_pairs(_all_lines(spark, root), "line", token_lengths)


def documents_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Count every token of the ``documents`` table's ``text``."""
    documents = read_table(spark, root, "documents").select("text")
    return word_count(spread_small_input(documents), "text")


def corpus_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the visible corpus files, the result of the word count job.

    Each (file_id, byte_offset) line counts once however often it was delivered.
    """
    return count_tokens_once(corpus_rows(spark, root), "line")


def letter_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Count words made of Unicode letters only over the visible corpus files."""
    return count_tokens_once(corpus_rows(spark, root), "line", pattern=LETTER_PATTERN)


def top_words(spark: SparkSession, root: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent tokens of the visible corpus, ranked 1..k."""
    return top_k(corpus_word_counts(spark, root), k, "cnt", "word")


def distinct_words_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct tokens in the visible corpus (one row).

    A copy of a line adds no new token, so copies are not dropped: the
    sketches are built straight from the scan with no shuffle of lines.
    """
    tokens = tokenize(corpus_rows(spark, root), "line")
    return approx_distinct(tokens, "word", alias="distinct_words")


def file_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each token within each visible corpus file: (file_id, word, cnt).

    Lines lie together by file, in stretches of :data:`STRETCH_BYTES`, so most counts of a
    file add up within a task.  The number of tasks follows the size of the text, which
    keeps the words that one task counts few.
    """
    size = estimated_bytes(read_table(spark, root, "text_lines"))
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // BYTES_PER_COUNT))
    stretch = F.floor(F.col("byte_offset") / STRETCH_BYTES)
    return word_count(corpus_text(spark, root).repartition(tasks, "file_id", stretch), "line", by=("file_id",))


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Count each token within each visible corpus file, with the file's path.

    Counting happens before the path is attached, so the join carries one row
    per (file, token) instead of one per occurrence.
    """
    counts = file_word_counts(spark, root)
    paths = visible_files(read_table(spark, root, "source_files"), CORPUS).select("file_id", "path")
    return counts.join(paths, "file_id").select("file_id", "path", "word", "cnt")


def corpus_line_reader(spark: SparkSession, root: str) -> DataFrame:
    """The visible corpus files as a line reader sees them, with byte offsets."""
    lines = visible_lines(read_table(spark, root, "source_files"),
                          read_table(spark, root, "text_lines"), CORPUS)
    return split_line_breaks(lines)


def file_keywords(spark: SparkSession, root: str, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words of each visible corpus file that set it apart from the others.

    A word weighs its count in the file times the logarithm of (files / files
    holding the word), so a word that every file holds weighs nothing.
    """
    path = write_table(file_word_counts(spark, root), new_work_dir(spark, "file-words"))
    counts = spark.read.parquet(path)
    files = counts.select("file_id").distinct().count()
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    weight = F.round(F.col("cnt") * F.ln(F.lit(float(files)) / F.col("holders")), 6)
    weighed = counts.join(holders, "word").select("file_id", "word", "cnt", weight.alias("weight"))
    return top_per_group(weighed, "file_id", k, "weight", "word").select(
        "file_id", "rank", "word", "cnt", "weight")


def lines_of_words(rows: DataFrame) -> DataFrame:
    """The lines that hold each word, (word, file_id, offsets), sorted by word over all files.

    Words are dealt out by the order of the result, so that they are moved once, and into as
    many tasks as the size of the text asks for, so that each gathers few.  Copies of a line
    are dropped before, or the words of a line with many copies would meet in a few tasks.
    """
    words = F.array_distinct(F.regexp_extract_all("line", F.lit(TOKEN_PATTERN), F.lit(0)))
    held = unique_lines(rows).select(F.explode(words).alias("word"), "file_id", "byte_offset")
    return (held.repartitionByRange(partitions_for(rows, INDEXED_BYTES), "word", "file_id")
            .groupBy("word", "file_id").agg(F.sort_array(F.collect_set("byte_offset")).alias("offsets"))
            .sortWithinPartitions("word", "file_id"))


def build_word_index(rows: DataFrame, path: str) -> str:
    """Write an index of the lines that hold each word: (word, file_id, offsets).

    The index is sorted by word over all its files and cut into small row
    groups, so that a filter on ``word`` reads only the row groups around it.
    """
    return publish(lines_of_words(rows), path, lambda writer, dst: writer.option(
        "parquet.block.size", INDEX_BLOCK_BYTES).parquet(dst))


def find_word(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """Files and line offsets that hold ``word``, from a stored index."""
    return spark.read.parquet(index_path).filter(F.col("word") == word)


def word_index(spark: SparkSession, root: str) -> DataFrame:
    """Build the index of the visible corpus in a new folder and return it."""
    path = build_word_index(corpus_rows(spark, root), new_work_dir(spark, "word-index"))
    return spark.read.parquet(path)
