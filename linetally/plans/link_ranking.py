"""Ranking phones and hosts by the links between them.

Every node passes its score on along its links, in equal shares.  Links run only between
phones and hosts, so each half of the nodes is computed anew from the other half in turn.
Steps overshoot by a growing factor (Chebyshev acceleration), which takes about a quarter of the
steps that plain repetition needs.  Scores and links stay distributed throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from linetally.plans.traffic import records
from linetally.session import checkpoint_root, new_work_dir
from linetally.sizing import partitions_for
from linetally.sources.sink import write_table

PASSED_ON = 0.85
# Scores are done once no score changes by more than this share of itself.
TOLERANCE = 1e-5
# Scores of the smaller half are sent to every task if it has at most this many nodes.
SHARED_NODES = 500_000


def rank_links(links: DataFrame, one: str, two: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Scores (kind, name, links, score) of the nodes in columns ``one`` and ``two`` of ``links``.

    A node's score is 0.15 / N plus 0.85 times what its neighbours pass to it, for N nodes.
    Rows with a NULL end are left out and repeated rows count once.  Scores sum to 1.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    pairs = links.select(one, two).where(F.col(one).isNotNull() & F.col(two).isNotNull()).distinct()
    edges = spark.read.parquet(write_table(pairs, new_work_dir(spark, "links")))
    degrees = {kind: edges.groupBy(kind).agg(F.count(F.lit(1)).alias("links")).checkpoint() for kind in (one, two)}
    total, nodes = edges.count(), {kind: d.count() for kind, d in degrees.items()}
    if not total:
        return spark.createDataFrame([], "kind string, name string, links bigint, score double")
    # Links lie with their node of the larger half, so that steps move scores and not links.
    larger, smaller = (one, two) if nodes[one] >= nodes[two] else (two, one)
    parts = partitions_for(edges, 32 << 20)
    placed = edges.repartition(parts, larger).sortWithinPartitions(larger).persist(StorageLevel.DISK_ONLY)
    base = (1 - PASSED_ON) / sum(nodes.values())
    # Without the base, scores would be in proportion to the number of links.
    scores = {kind: d.withColumns({"score": base + PASSED_ON * F.col("links") / (2.0 * total), "change": F.lit(1.0)})
              for kind, d in degrees.items()}
    scores[larger] = scores[larger].repartition(parts, larger)
    factor, largest, step = 1.0, {one: 1.0, two: 1.0}, 0
    while max(largest.values()) > tolerance:
        kind, other = (one, two) if step % 2 == 0 else (two, one)
        passed = scores[other].select(other, (F.col("score") / F.col("links")).alias("part"))
        if other == smaller and nodes[smaller] <= SHARED_NODES:
            passed = F.broadcast(passed)
        received = placed.join(passed, other).groupBy(kind).agg(F.sum("part").alias("received"))
        moved = F.col("score") + factor * (base + PASSED_ON * F.col("received") - F.col("score"))
        scores[kind] = (scores[kind].join(received, kind).withColumn("moved", moved)
                        .select(kind, "links", F.col("moved").alias("score"), F.abs(1 - F.col("score") / F.col("moved")).alias("change"))
                        .checkpoint())
        largest[kind] = scores[kind].agg(F.max("change")).first()[0]
        step += 1
        factor = 1 / (1 - PASSED_ON ** 2 / 2) if step == 1 else 1 / (1 - PASSED_ON ** 2 * factor / 4)
    placed.unpersist()
    ranked = [scores[kind].select(F.lit(kind).alias("kind"), F.col(kind).alias("name"), "links", "score") for kind in (one, two)]
    return ranked[0].unionByName(ranked[1])


def phone_host_ranking(spark: SparkSession, root: str) -> DataFrame:
    """How central each phone and host is among the visits of the parsed traffic records."""
    return rank_links(records(spark, root), "phone", "host")
