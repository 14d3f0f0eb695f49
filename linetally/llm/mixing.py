"""Mixing sources to target weights under a token budget.

Sources form a tree (for example domain, language, source) and every level has
weights.  The budget flows down in proportion to them.  A branch that cannot
use its share, because it has too few tokens even when repeated ``max_epochs``
times, takes all it can; its siblings share what is left by their weights, and
only what all of them together cannot use goes back to their parent's siblings.

Each source then contributes the first tokens of an endless seeded order: every
epoch is one pass over its documents, shuffled anew by a hash of seed, epoch
and ``doc_id``.  A document counts as reached if the prefix covers any of it.

Everything is DataFrame and SQL functions.  A source of any size is cut into
hash ranges first, so that only the one range in which its prefix ends has to
be put in order.

Nulls in a level column form a branch of their own.  Documents without tokens
are never selected.  Repeated rows count, and are selected, each on its own or
together.  An empty table, or a budget of zero, selects nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.tables import stored

# Documents that one hash range of a source holds on average.
_RANGE_ROWS = 20_000


def word_tokens(text: Column) -> Column:
    """Number of words of a text (0 for null)."""
    plain = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    words = F.length(plain) - F.length(F.replace(plain, F.lit(" "))) + 1
    doubled = F.length(plain) - F.length(F.regexp_replace(plain, "  +", " "))
    return F.when(F.length(plain) > 0, words - F.when(F.contains(plain, F.lit("  ")), doubled).otherwise(0)).otherwise(0).cast("long")


def _share(budgets: DataFrame, above: Sequence[str], name: str) -> DataFrame:
    """Split ``budget`` of each branch among its children by ``weight``, none above its ``capacity``."""
    # Children fill up in order of capacity per weight.  A child is full if at the level at
    # which it fills, all later ones filled to the same level use no more than the budget.
    order = Window.partitionBy(*above).orderBy(F.col("capacity") / F.col("weight"), name)
    all_rows = Window.partitionBy(*above)
    full = F.col("before") + F.col("capacity") / F.col("weight") * F.col("rest_weight") <= F.col("budget")
    return (budgets
            .withColumn("before", F.sum("capacity").over(order) - F.col("capacity"))
            .withColumn("rest_weight", F.sum("weight").over(all_rows) - F.sum("weight").over(order) + F.col("weight"))
            .withColumn("full", full)
            .withColumn("left_budget", F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(all_rows), F.lit(0)))
            .withColumn("left_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(all_rows))
            .withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(
                F.least(F.col("capacity"), F.col("left_budget") * F.col("weight") / F.col("left_weight"))))
            .drop("before", "rest_weight", "full", "left_budget", "left_weight"))


def leaf_budgets(sizes: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float | None = None,
                 max_epochs: int = 4) -> DataFrame:
    """Budget of every leaf of the tree.

    ``sizes`` has one row for each leaf: the ``levels`` from the root down, and its
    ``tokens``.  ``weights`` maps a level to the weights of its values; a value
    without a weight has 1, and only the ratio among siblings matters.  Without a
    ``budget``, it is the number of tokens there are.
    """
    tree = sizes.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    # An empty level value cannot be told from a null one in a join, so branches go by a text key.
    keys = [f"_{level}" for level in levels]
    for level, key in zip(levels, keys):
        tree = tree.withColumn(key, F.to_json(F.struct(F.col(level).alias("v"))))
    total = tree.agg(F.coalesce(F.sum("tokens") if budget is None else F.lit(float(budget)), F.lit(0)).cast("double").alias("budget"))
    shares = total.withColumn("_root", F.lit(""))
    for depth, level in enumerate(levels):
        known = weights.get(level, {})
        weight = F.lit(1.0)
        for value, given in known.items():
            weight = F.when(F.col(level) == value, F.lit(float(given))).otherwise(weight)
        above = ["_root", *keys[:depth]]
        children = tree.withColumn("_root", F.lit("")).groupBy(*above, keys[depth]).agg(
            F.sum("capacity").alias("capacity"), F.greatest(F.max(weight), F.lit(1e-12)).alias("weight"))
        shares = _share(children.where("capacity > 0").join(shares.select(*above, "budget"), above), above, keys[depth])
    return tree.join(shares.select(*keys, "budget"), keys).drop(*keys, "capacity")


def mix_sources(documents: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], tokens: str,
                budget: float | None = None, max_epochs: int = 4, seed: int = 1) -> DataFrame:
    """Documents that the mixture takes.

    Returns ``doc_id``, ``epochs`` (how many times the document is taken),
    ``taken_tokens`` and the ``levels``.  ``tokens`` names the column that holds
    each document's number of tokens.
    """
    rows = documents.where(F.col(tokens) > 0).select("doc_id", *levels, F.col(tokens).cast("long").alias("tokens"))
    sizes = rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
    plan = stored(leaf_budgets(sizes, levels, weights, budget, max_epochs).select(
        *levels,
        F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("whole"),
        F.col("budget").alias("leaf_budget"), F.col("tokens").alias("leaf_tokens"),
        F.ceil(F.col("documents") / _RANGE_ROWS).alias("ranges")), "mixture-budgets")
    same = [rows[level].eqNullSafe(plan[level]) for level in levels]
    condition = same[0]
    for other in same[1:]:
        condition &= other
    joined = rows.join(plan, condition).select(rows["*"], "whole", "leaf_budget", "leaf_tokens", "ranges")
    place = F.xxhash64(F.lit(seed), "whole", "doc_id")
    joined = joined.withColumn("place", place).withColumn("range", F.pmod(F.shiftrightunsigned("place", 20), "ranges"))
    rest = F.col("leaf_budget") - F.col("whole") * F.col("leaf_tokens")
    # How much of the last epoch each hash range may use: the budget less all ranges before it.
    before = Window.partitionBy(*levels).orderBy("range")
    ranges = joined.groupBy(*levels, "range").agg(F.sum("tokens").alias("range_tokens"), F.max(rest).alias("rest")).select(
        *levels, "range", "range_tokens", (F.col("rest") - F.sum("range_tokens").over(before) + F.col("range_tokens")).alias("room"))
    ranges = stored(ranges, "mixture-ranges")
    condition = joined["range"] == ranges["range"]
    for level in levels:
        condition &= joined[level].eqNullSafe(ranges[level])
    ranged = joined.join(ranges, condition).select(joined["*"], "range_tokens", "room")
    kept = ["doc_id", *levels, "tokens", "whole"]
    decided = ranged.where("room <= 0.5 or room >= range_tokens").select(*kept, (F.col("room") > 0.5).cast("int").alias("last"))
    order = Window.partitionBy(*levels, "range").orderBy("place", "doc_id")
    cut = ranged.where("room > 0.5 and room < range_tokens").withColumn("until", F.sum("tokens").over(order)).select(
        *kept, (F.col("until") - F.col("tokens") < F.col("room") - 0.5).cast("int").alias("last"))
    epochs = F.col("whole") + F.col("last")
    return decided.unionByName(cut).where(epochs > 0).select(
        "doc_id", *levels, epochs.alias("epochs"), (epochs * F.col("tokens")).alias("taken_tokens"))


#: Parts of the target mixture by language; other languages weigh 1.
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def source_domain(source: Column) -> Column:
    """Domain of a source: sources are numbered, and every fifth belongs to the same domain."""
    return F.concat(F.lit("domain"), F.try_to_number(F.regexp_extract(source, r"(\d+)$", 1), F.lit("999999999")).cast("long") % 5)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that a balanced mixture over domains, languages and sources takes, as many tokens as there are."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "lang", "source", source_domain(F.col("source")).alias("domain"), word_tokens(F.col("text")).alias("n_words"))
    counted = stored(documents, "document-words")
    return mix_sources(counted, ["domain", "lang", "source"], {"lang": LANGUAGE_WEIGHTS}, "n_words")
