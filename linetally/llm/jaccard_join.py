"""Linking documents whose sets of word n-grams have a high Jaccard similarity.

Equal sets count as one.  Shingles are ordered from rare to frequent, by counts over all documents, and a
set is listed under its first ones only: so many that two linked sets must share one of them.  Passages that
many documents share are frequent, so they bring sets together only where little else is in them.

Block skipping: an index list is cut into blocks of similar set sizes, and a set looks only into the blocks
that can hold a partner.  There it skips every set that, by the positions of the shared shingle, has too few
shingles left for a link.

Answers from similar sets: each set is first compared with the first set of each of its lists.  Those that
link take over its answer, its group, and are not compared among themselves; only sets of the same list
that are still in different groups are.

The result is exact up to collisions of 64-bit hashes.  A document with fewer words than ``words`` has its
whole sequence as the only shingle.  Null texts and texts without words have no shingles and link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.components import connected_components
from linetally.llm.flat_text import byte_codes, mix, prefix_sums, rolling_hashes, slices, span_hashes, word_spans
from linetally.llm.tables import likely_in, stored, stored_for_now

# Shingles are counted in 2**18 buckets by their first bits: a table of 2 MB at every input size.
_BUCKET_BITS = 18
_REST_BITS = np.uint64(64 - _BUCKET_BITS)
# Shingles that one Arrow batch of sets holds before the next one starts.
_BATCH_SHINGLES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text, with A to Z in lower case."""
    for _, data, offsets in slices(texts):
        data = _LOWER[data]
        starts, ends, before = word_spans(data, offsets)
        sums = prefix_sums(span_hashes(prefix_sums(byte_codes(data)), starts, ends))
        grams = rolling_hashes(sums, words)
        for first, last in zip(before[:-1].tolist(), before[1:].tolist()):
            if last - first >= words:
                yield np.unique(grams[first:last - words + 1])
            elif last > first:
                yield span_hashes(sums, np.array([first]), np.array([last]))
            else:
                yield np.zeros(0, np.uint64)


def _name(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(0x5555)), keepdims=True)).view(np.int64)[0])


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> _REST_BITS).astype(np.int64)


def rarity_ranks(texts: DataFrame, words: int) -> np.ndarray:
    """The place of each bucket of shingles when all are ordered from rare to frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words):
                np.add.at(counts, _buckets(shingles), 1)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(counts[filled])], ["bucket", "n"])

    total = np.zeros(1 << _BUCKET_BITS, np.int64)
    found = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    ranks = np.empty(len(total), np.uint32)
    ranks[np.argsort(total, kind="stable")] = np.arange(len(total), dtype=np.uint32)
    return ranks


def rarest_shingles(shingles: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, rarest first: one more than a linked set may lack.

    The place of a shingle's bucket takes the position of its first bits, so different shingles stay different.
    """
    listed = len(shingles) + 1 - -(-len(shingles) * percent // 100)
    places = ranks[_buckets(shingles)].astype(np.uint64) << _REST_BITS
    return np.sort(places | (shingles & np.uint64((1 << int(_REST_BITS)) - 1)))[:listed]


def _arrays(sets: list[np.ndarray]) -> pa.Array:
    """A column of arrays of signed 64-bit numbers."""
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))


def link_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Documents link if at least ``percent`` of the shingles in either are in both.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranks = rarity_ranks(texts, words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, listed = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                names.append(_name(shingles) if len(shingles) else None)
                listed.append(rarest_shingles(shingles, ranks, percent) if len(shingles) else shingles)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), _arrays(listed)],
                                             ["doc_id", "n_shingles", "name", "listed"])

    with stored_for_now(documents.sparkSession) as store:
        sizes = store(texts.mapInArrow(index, "doc_id long, n_shingles long, name long, listed array<long>"), "shingle-index")
        named = sizes.where("name is not null")
        shared = store(_shared_lists(named), "shared-lists")
        texts_of_sets = named.groupBy("name").agg(F.min("doc_id").alias("doc_id"))

        def linked(pairs: DataFrame) -> DataFrame:
            # Stored pairs and ids have a known size: Spark broadcasts them if they are small.  Only lists and texts
            # that pairs need are shuffled.
            pairs = store(pairs, "set-pairs")
            members = store(_ends(pairs).join(texts_of_sets, "name"), "paired-names")
            parts = store(likely_in(named, members, "doc_id").join(members, ["name", "doc_id"]).select("name", "n_shingles", "listed"), "paired-lists")
            pairs = store(_enough_in_common(pairs, parts, percent), "close-pairs")
            members = store(_ends(pairs).join(members, "name"), "paired-sets")
            sets = store(_sets_of(likely_in(texts, members, "doc_id").join(members, "doc_id").select("name", "text"), words), "shingle-sets")
            return store(_similar(pairs, sets, percent), "set-links")

        links = linked(_first_pairs(shared, percent))
        others = linked(_open_pairs(shared, connected_components(links), percent, store))
        groups = connected_components(links.unionByName(others))

        grouped = sizes.join(groups, sizes["name"] == groups["node"], "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "name").alias("group"))
        smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
        return stored(grouped.join(smallest, "group", "left").select(
            "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")), "linked-documents")


def _shared_lists(named: DataFrame) -> DataFrame:
    """Entries (``shingle``, ``name``, ``n``, ``position``) of lists with several sets, and the ``first`` set of each list.

    The first set of a list has the fewest shingles that are rarer than the shared one: most likely the text that
    the others were copied from, so that nearly all sets with a link in the list link to it too.
    """
    entries = named.select("name", F.col("n_shingles").cast("int").alias("n"), F.posexplode("listed").alias("position", "shingle"))
    whole = Window.partitionBy("shingle").orderBy("position", "name").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lists = entries.withColumns({"first": F.first("name").over(whole), "least": F.min("name").over(whole), "most": F.max("name").over(whole)})
    # Equal sets bring equal entries: one of them is enough.
    return lists.where("least != most").select("shingle", "name", "n", "position", "first").distinct()


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("u", "v")).alias("name")).distinct()


def _sets_of(texts: DataFrame, words: int) -> DataFrame:
    """``name`` and ``shingles`` of each text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, found = 0, []
            for number, shingles in enumerate(shingle_sets(batch.column(1), words), 1):
                found.append(shingles)
                if number == batch.num_rows or sum(map(len, found[-64:])) * len(found) > 64 * _BATCH_SHINGLES:
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:number], _arrays(found)], ["name", "shingles"])
                    start, found = number, []

    return texts.mapInArrow(collect, "name long, shingles array<long>")


def _enough_in_common(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``u``, ``v``) whose listed shingles, a small part of each set, still allow a link.

    A shingle in both sets that is not listed in both stands behind the listed ones of the set whose list ends first.
    """
    one = parts.select(F.col("name").alias("u"), F.col("n_shingles").alias("n_u"), F.col("listed").alias("left"))
    two = parts.select(F.col("name").alias("v"), F.col("n_shingles").alias("n_v"), F.col("listed").alias("right"))
    most = F.size(F.array_intersect("left", "right")) + F.greatest(F.col("n_u") - F.size("left"), F.col("n_v") - F.size("right"))
    return pairs.join(one, "u").join(two, "v").where(
        (100 + percent) * most >= percent * (F.col("n_u") + F.col("n_v"))).select("u", "v").distinct()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``u``, ``v``) of sets that are similar enough."""
    one = sets.select(F.col("name").alias("u"), F.col("shingles").alias("left"))
    two = sets.select(F.col("name").alias("v"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return pairs.join(one, "u").join(two, "v").withColumn("common", common).where(
        100 * F.col("common") >= percent * (F.size("left") + F.size("right") - F.col("common"))).select("u", "v")


def _may_link(percent: int) -> Column:
    """Whether sizes, and the shingles left after the shared one in either set, allow a link between ``u`` and ``v``."""
    left_over = F.least(F.col("n_u") - F.col("at_u"), F.col("n_v") - F.col("at_v"))
    return ((100 * F.least("n_u", "n_v") >= percent * F.greatest("n_u", "n_v"))
            & ((100 + percent) * left_over >= percent * (F.col("n_u") + F.col("n_v"))))


def _first_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs (``u``, ``v``) of a set and the first set of one of its lists that may link."""
    one = shared.where("name != first").select("shingle", F.col("name").alias("u"), F.col("n").alias("n_u"), F.col("position").alias("at_u"))
    two = shared.where("name = first").select("shingle", F.col("name").alias("v"), F.col("n").alias("n_v"), F.col("position").alias("at_v"))
    return one.join(two, "shingle").where(_may_link(percent)).select("u", "v").distinct()


def _open_pairs(shared: DataFrame, groups: DataFrame, percent: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs (``u``, ``v``) of sets in a list that may link and are not in the same group yet."""
    # Sizes of linked sets differ by less than one block, so a set looks into its own and the next one.
    block = F.floor(F.log("n") / F.log(F.lit(100 / percent * (1 + 1e-6)))).cast("int")
    placed = shared.join(groups, shared["name"] == groups["node"], "left").select(
        "shingle", "name", "n", "position", "first", F.coalesce("component", "name").alias("group"), block.alias("block"))
    whole = Window.partitionBy("shingle")
    placed = placed.withColumns({"least": F.min("group").over(whole), "most": F.max("group").over(whole)})
    placed = store(placed.where("least != most").drop("least", "most"), "open-lists")
    small = placed.select("shingle", F.explode(F.array("block", F.col("block") + 1)).alias("block"), F.col("name").alias("u"),
                          F.col("n").alias("n_u"), F.col("position").alias("at_u"), F.col("group").alias("group_u"))
    large = placed.select("shingle", "block", F.col("name").alias("v"), F.col("n").alias("n_v"), F.col("position").alias("at_v"),
                          F.col("group").alias("group_v"), "first")
    return small.join(large, ["shingle", "block"]).where(
        (F.struct("n_u", "u") < F.struct(F.col("n_v").alias("n_u"), F.col("v").alias("u"))) & (F.col("group_u") != F.col("group_v"))
        & (F.col("u") != F.col("first")) & (F.col("v") != F.col("first"))  # these were compared before
        & _may_link(percent)).select("u", "v").distinct()


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by nine tenths of their three-word shingles."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return link_documents(documents, words=3, percent=90)
