"""How much the sources of a language differ in their words.

A group is a language and a source.  Each language keeps the terms that enough of
its documents hold.  A group gives every kept term a share of ``SCALE``, smoothed
so that absent terms have one too, and a term's surprise is the squared difference
of two shares over the one compared with, rounded down.

Terms of a language are dealt into slices and numbered within them.  A task gets
the groups' sorted (term number, share) arrays of one slice and merges them pair by
pair: the shorter array looks up its terms in the longer one, which prices common
terms, terms of one side only, and terms of neither, in both directions at once.

Null languages, sources and texts count as empty.  Every row is a document, also a
repeated one.  A language without kept terms has pairs of value 0.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.tables import stored
from linetally.llm.terms import LETTERS, parts, strings, text_bytes

SCALE = 1_000_000_000
GROUP = ["lang", "source"]
# (group, term) pairs that a task counts before it passes them on.
_COUNTED = 1_000_000
# Terms of a slice, and groups that a task compares with as many others.
_SLICE_TERMS = 50_000
_TILE = 32


def _surprise(own: str, other: str) -> str:
    return f"(({own}) - ({other})) * (({own}) - ({other})) div ({other})"


def _share(count: str, total: str) -> str:
    # Decimals hold the product of any count; the quotient fits 64 bits.
    return f"1 + (cast({SCALE} as decimal(10,0)) * (({count}) + 1)) div ({total})"


def group_terms(documents: DataFrame) -> DataFrame:
    """Occurrences and documents of each term in each group: (lang, source, term, cnt, docs).

    The empty term stands for the group itself, so a group without terms has a row too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)

        def report() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in counts.items():
                size, docs = len(terms), holders[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), strings(list(terms)),
                     pa.array(terms.values(), pa.int64()), pa.array([docs[t] for t in terms], pa.int64())],
                    [*GROUP, "term", "cnt", "docs"])
            counts.clear()
            holders.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in GROUP), text_bytes(batch.column("text"))):
                found = Counter({b"": 0})
                for part in parts(text.translate(LETTERS)):
                    found.update(part.split())
                group, docs = counts[lang, source], holders[lang, source]
                held -= len(group)
                group.update(found)
                docs.update(found.keys())
                held += len(group)
                if held > _COUNTED:
                    yield from report()
                    held = 0
        yield from report()

    named = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in GROUP], "text")
    partial = named.mapInArrow(run, "lang string, source string, term string, cnt long, docs long")
    return partial.groupBy(*GROUP, "term").agg(F.sum("cnt").alias("cnt"), F.sum("docs").alias("docs"))


def _merge(one: dict, two: dict) -> tuple[int, int, int]:
    """Surprise of ``one`` against ``two`` and the reverse over the terms that either has, and their number."""
    swap = len(one["terms"]) > len(two["terms"])
    few, many = (two, one) if swap else (one, two)
    place = np.searchsorted(many["terms"], few["terms"])
    common = np.zeros(len(few["terms"]), bool)
    inside = place < len(many["terms"])
    common[inside] = many["terms"][place[inside]] == few["terms"][inside]
    alone = np.ones(len(many["terms"]), bool)
    alone[place[common]] = False
    a = np.concatenate([few["shares"], np.full(int(alone.sum()), few["absent"])])
    b = np.full(len(a), many["absent"])
    b[:len(common)][common] = many["shares"][place[common]]
    b[len(common):] = many["shares"][alone]
    squares = (a - b) * (a - b)
    sums = int((squares // b).sum()), int((squares // a).sum())
    return *(sums[::-1] if swap else sums), len(a)


def _pairs_of_slice(key: tuple, table: pa.Table) -> pa.Table:
    """Merge every two groups of the two tiles of a task."""
    groups = [{"source": r["source"], "tile": r["tile"], "absent": r["absent"],
               "terms": np.asarray(r["terms"], np.int64), "shares": np.asarray(r["shares"], np.int64)}
              for r in table.select(["source", "tile", "absent", "terms", "shares"]).to_pylist()]
    lang, _, low, high = (k.as_py() for k in key)
    rows = []
    for place, one in enumerate(groups):
        for two in groups[place + 1:]:
            if {one["tile"], two["tile"]} == {low, high}:
                forth, back, seen = _merge(one, two)
                rows.append((lang, one["source"], two["source"], one["absent"], two["absent"], forth, seen))
                rows.append((lang, two["source"], one["source"], two["absent"], one["absent"], back, seen))
    names = ["lang", "source", "item", "absent", "other_absent", "value", "seen"]
    types = [pa.string()] * 3 + [pa.int64()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names=names)


def source_divergence(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Rank, for each group, the other sources of its language and the terms that mark it.

    Returns (lang, source, part, item, value, rank).  Part ``pair`` has all other
    sources by the sum of surprises over the language's terms; part ``term`` has the
    ``top_terms`` terms that are more frequent in the group than in its language.
    """
    counted = stored(group_terms(documents), "group-terms")
    in_lang = (counted.where("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("cnt").alias("lang_cnt"))
               .where(F.col("docs") >= least_documents).drop("docs"))
    kept = stored(counted.join(in_lang, ["lang", "term"]).select(*GROUP, "term", "cnt", "lang_cnt"), "kept-terms")
    terms = stored(kept.select("lang", "term", "lang_cnt").distinct(), "language-terms")
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_cnt").alias("lang_total"))
    groups = (counted.where("term = ''").select(*GROUP).join(kept.groupBy(*GROUP).agg(F.sum("cnt").alias("total")), GROUP, "left")
              .join(langs, "lang", "left").fillna(0, ["total", "n_terms", "lang_total"]))
    # With no terms at all the totals do not matter, but must not be 0.
    sized = stored(groups.withColumns({"total": F.expr("greatest(total + n_terms, 1)"), "lang_total": F.expr("greatest(lang_total + n_terms, 1)")})
                   .withColumns({"absent": F.expr(_share("0", "total")), "tile": F.floor((F.row_number().over(
                       Window.partitionBy("lang").orderBy("source")) - 1) / _TILE).cast("int")}), "source-groups")
    slices = max(1, -(-terms.count() // _SLICE_TERMS))

    slice_of = F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int")
    numbers = terms.select("lang", "term", slice_of.alias("slice")).withColumn(
        "number", F.row_number().over(Window.partitionBy("lang", "slice").orderBy("term")))
    shares = kept.join(sized.select(*GROUP, "total", "lang_total"), GROUP).withColumns(
        {"share": F.expr(_share("cnt", "total")), "lang_share": F.expr(_share("lang_cnt", "lang_total"))})
    arrays = (shares.join(numbers, ["lang", "term"]).groupBy(*GROUP, "slice")
              .agg(F.sort_array(F.collect_list(F.struct("number", "share"))).alias("terms"))
              .select(*GROUP, "slice", F.col("terms.number").alias("terms"), F.col("terms.share").alias("shares")))
    # Every group takes part in every slice, also without terms there, and meets each tile of groups once.
    tiles = sized.groupBy("lang").agg(F.max("tile").alias("last"))
    tasks = (sized.select(*GROUP, "absent", "tile", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
             .join(arrays, [*GROUP, "slice"], "left")
             .withColumns({c: F.coalesce(c, F.expr(f"cast(array() as array<{t}>)")) for c, t in (("terms", "int"), ("shares", "long"))})
             .join(tiles, "lang").withColumn("other", F.explode(F.expr("sequence(0, last)")))
             .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("last", "other"))
    merged = tasks.groupBy("lang", "slice", "low", "high").applyInArrow(
        _pairs_of_slice, "lang string, source string, item string, absent long, other_absent long, value long, seen long")
    unseen = f"(n_terms - seen) * ({_surprise('absent', 'other_absent')})"
    pairs = (merged.groupBy(*GROUP, "item", "absent", "other_absent").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
             .join(sized.select(*GROUP, "n_terms"), GROUP)
             .select(*GROUP, F.lit("pair").alias("part"), "item", F.expr(f"value + {unseen}").alias("value")))
    marks = shares.where("cnt > 0 and share > lang_share").select(
        *GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_surprise("share", "lang_share")).alias("value"))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of ``documents``."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet").select("text", *GROUP))
