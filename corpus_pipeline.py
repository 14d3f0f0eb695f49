"""From raw documents to token ids for training, in five stages.

Each stage takes all documents the one before it kept and returns documents with
the same columns; the last one returns token ids.  ``run`` writes every result
as Parquet to the shared checkpoint folder and reads it again, so a failure
repeats one stage at most.

Documents are told apart by ``doc_id``.  Null or empty texts are neither toxic
nor copies of each other; they pass until sources are mixed, where documents
without words are not taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import bpe, jaccard_join, mixing, substring_dedup, toxicity
from linetally.llm.tables import stored


def _rows_of(docs: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """Join by ``doc_id``, where nulls are equal too; ``chosen`` calls it ``id``."""
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["id"]), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, model, "toxicity")
    return scored.where("toxicity < 0.5").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, where null comes last.

    Rows may share an id or have none, so each gets a key of its own.
    """
    keyed = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    groups = jaccard_join.link_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"), words=5, percent=80)
    ids = keyed.select("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key").alias("place"))
    first = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(ids, "row_key").groupBy("component_id").agg(
        F.min("place")["row_key"].alias("row_key"))
    return keyed.join(first, "row_key", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of 13 words and more that an earlier document holds."""
    kept = substring_dedup.repeated_words(docs, keep_layout=True).select(F.col("doc_id").alias("id"), F.col("text").alias("kept"))
    rest = docs.drop("text", "n_chars").dropDuplicates(["doc_id"])
    return _rows_of(rest, kept, "inner").withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance domains, languages and sources; a document taken for several epochs is repeated."""
    counted = stored(docs.select("doc_id", "lang", "source", mixing.source_domain(F.col("source")).alias("domain"),
                                 mixing.word_tokens(F.col("text")).alias("n_words")), "document-words")
    taken = mixing.mix_sources(counted, ["domain", "lang", "source"], {"lang": mixing.LANGUAGE_WEIGHTS}, "n_words")
    taken = taken.groupBy(F.col("doc_id").alias("id")).agg(F.max("epochs").alias("epochs"))
    return _rows_of(docs, taken, "inner").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("epochs")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode_text(docs.select("doc_id", "lang", "source", "text"), bpe.tokenizer_definition())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
