"""Words that differ by a single edit, found without comparing all words.

Two words of equal length differ by one replaced character exactly if they are equal
once the character at one place is deleted from both; a word lacks one character of another
exactly if it equals the other with one deleted.  So words meet by their single deletions, and
every two that meet are a pair.

A very long word would have too many deletions.  Two long words within one edit share
their first or their last half, so they meet by halves, and each meeting is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.corpus import corpus_word_counts
from linetally.session import new_work_dir
from linetally.sources.sink import write_table

# From the first to the last letter or combining mark of a token.
CORE = r"(?s)[\p{L}\p{M}](?:.*[\p{L}\p{M}])?"
# Words up to this many characters meet by deletions, longer ones by halves.
LONG_WORD = 100


def core_word_counts(counts: DataFrame) -> DataFrame:
    """Counts of tokens less what stands before their first and after their last letter or mark."""
    cores = counts.select(F.regexp_extract("word", CORE, 0).alias("word"), "cnt").where("word != ''")
    return cores.groupBy("word").agg(F.sum("cnt").alias("cnt"))


def _meetings(rows: DataFrame, condition: str) -> DataFrame:
    """Every two words of ``rows``, named a and b, for which ``condition`` holds.

    As long as no part of it restricts one of the two alone, Spark moves the rows once for both.
    """
    return rows.alias("a").join(rows.alias("b"), F.expr(condition)).select(
        "a.word", "a.cnt", F.col("b.word").alias("longer"), F.col("b.cnt").alias("longer_cnt"))


def one_edit_pairs(counts: DataFrame, long_word: int = LONG_WORD) -> DataFrame:
    """All pairs of distinct words (word, cnt) that differ by one inserted, deleted or replaced character.

    Returns (word, variant, cnt, variant_cnt), the more frequent word first, equal counts in byte order.
    """
    sized = counts.withColumn("length", F.char_length("word"))
    # At place 0 nothing is deleted, so a word also meets those that lack one of its characters.
    rests = sized.where(F.col("length") <= long_word + 1).select(
        "word", "cnt", F.explode(F.expr("sequence(0, length)")).alias("place")
    ).withColumn("rest", F.expr("concat(left(word, place - 1), substr(word, place + 1))"))
    # Deleting any of several equal neighbours leaves the same, so only the last of them counts.
    replaced = "a.place = b.place and a.word < b.word"
    missing = "a.place = 0 and b.place > 0 and substr(b.word, b.place, 1) != substr(b.word, b.place + 1, 1)"
    # Two long words meet by halves.
    met = _meetings(rests, f"a.rest = b.rest and ({replaced} or {missing})").where(
        F.least(F.char_length("word"), F.char_length("longer")) <= long_word)
    # Halves are cut for the shorter word of a pair, which may be this one or have one character less.
    halves = sized.where(F.col("length") > long_word).select(
        "word", "cnt", F.explode(F.expr("array_distinct(array(length div 2, (length - 1) div 2))")).alias("half")).select(
        "word", "cnt", F.explode(F.expr("array(struct('first' AS side, left(word, half) AS part), struct('last' AS side, right(word, half) AS part))")).alias("key"))
    near = _meetings(halves, "a.key = b.key").where("word < longer").distinct().where(F.levenshtein("word", "longer", 1) == 1)
    first = "cnt > longer_cnt or (cnt = longer_cnt and word < longer)"
    return met.unionByName(near).select(
        F.expr(f"if({first}, word, longer)").alias("word"), F.expr(f"if({first}, longer, word)").alias("variant"),
        F.greatest("cnt", "longer_cnt").alias("cnt"), F.least("cnt", "longer_cnt").alias("variant_cnt"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of words of the visible corpus that differ by one edit, with their counts."""
    path = write_table(core_word_counts(corpus_word_counts(spark, root)), new_work_dir(spark, "core-words"))
    return one_edit_pairs(spark.read.parquet(path))
