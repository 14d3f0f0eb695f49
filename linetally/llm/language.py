"""Language identification with character models of interpolated Kneser-Ney smoothing.

Every language gets a model of the characters within its words, learnt from
counts over all given documents.  Each sequence of characters that occurs is in
the model.  A model too large to be shared stays a distributed table; distinct
words then look up what they need in it.  A text belongs to the language whose model
needs the fewest nats per character for it (the lowest length-normalised
cross-entropy).  A text that fits none of them well enough can be rejected:
see :func:`calibrate_rejection`.

A text that is null or holds no letter is ``und`` with score 0.  Rows with a
null or empty language, or no text, teach nothing.  Rows are scored
independently, so repeated rows and extra columns do not matter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.flat_text import mix, prefix_sums, rolling_hashes, slices, span_hashes
from linetally.llm.tables import schema_with, stored

UNKNOWN = "und"
ORDER = 5
#: Largest model that every task gets a copy of, in sequences times languages.
SHARED_CELLS = 20_000_000
# Distinct words that look up their sequences together when the model is not shared.
_WORDS_TOGETHER = 20_000
_DISCOUNT = 0.75
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_REMEMBERED = 500_000
# Text that is split into words at once.
_SPLIT_BYTES = 2 << 20
# Chance of a character that no model has seen.
_UNSEEN = 1e-4


def _split(texts: pa.Array) -> Iterator[tuple[int, pa.ListArray]]:
    """Words of some rows at a time, after the number of the first row; a text without words has an empty one."""
    for first, _, offsets in slices(texts, _SPLIT_BYTES):
        yield first, pc.utf8_split_whitespace(texts.slice(first, len(offsets) - 1).fill_null(""))


def _letters(word: str) -> str:
    """A word in lower case, less all that is no letter; fractions, raised digits and Roman numerals are none."""
    word = word.lower()
    if word.isalpha():
        return word
    rest = _NOT_LETTERS.sub("", word)
    return rest if not rest or rest.isalpha() else "".join(filter(str.isalpha, rest))


def _codes(text: str) -> np.ndarray:
    return mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1 << 33))


def _framed(words: list[str]) -> tuple[str, np.ndarray]:
    """Words with a space before and after each, and each character's distance from the last space before it."""
    text = f" {' '.join(words)} "
    spaces = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    position = np.arange(len(text))
    before = spaces[np.maximum(np.searchsorted(spaces, position, side="left") - 1, 0)]
    return text, position - before


def count_grams(documents: DataFrame, order: int = ORDER, text: str = "text", lang: str = "lang") -> DataFrame:
    """Character sequences within words (``lang``, ``gram``, ``count``) over all rows.

    Each character of a word, and the space that ends it, counts once, with up
    to ``order - 1`` characters of the same word before it.
    """

    def grams(counts: dict[str, Counter]) -> pa.RecordBatch:
        langs, found, times = [], [], []
        for name, words in counts.items():
            clean: Counter = Counter()
            for word, count in words.items():
                clean[_letters(word)] += count
            clean.pop("", None)
            if not clean:
                continue
            framed, depth = _framed(list(clean))
            weight = np.repeat(np.fromiter(clean.values(), np.int64, len(clean)),
                               np.fromiter(map(len, clean), np.int64, len(clean)) + 1)
            size = np.minimum(depth, order - 1)[1:] + 1
            sums = prefix_sums(_codes(framed))
            for length in range(2, order + 1):
                ends = np.flatnonzero(size == length) + 1
                hashes = rolling_hashes(sums, length)[ends - length + 1]
                _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
                found += [framed[end - length + 1:end + 1] for end in ends[first].tolist()]
                times.append(np.bincount(group, weight[ends - 1], len(first)).astype(np.int64))
                langs += [name] * len(first)
        counts.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(found, pa.string()), pa.array(np.concatenate([np.zeros(0, np.int64), *times]))],
            ["lang", "gram", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for name in batch.column(0).unique().to_pylist():
                for _, words in _split(batch.filter(pc.equal(batch.column(0), name)).column(1)):
                    found = words.flatten().value_counts()
                    counts[name].update(dict(zip(*(found.field(i).to_numpy(zero_copy_only=False).tolist() for i in (0, 1)))))
                    if len(counts[name]) > _REMEMBERED:
                        yield grams(counts)
        yield grams(counts)

    rows = documents.where(F.col(text).isNotNull() & (F.col(lang) != "")).select(lang, text)
    return rows.mapInArrow(run, "lang string, gram string, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def smoothed(grams: DataFrame) -> DataFrame:
    """For each ``lang`` and ``gram`` its discounted ``share``, and the ``weight`` it leaves to shorter sequences.

    The share is null for a sequence that only comes before others, the weight
    for one that comes before none.
    """
    before, rest = F.expr("substring(gram, 1, length(gram) - 1)"), F.expr("substring(gram, 2)")
    start = F.explode(F.sequence(F.lit(1), F.length("gram")))
    ends = grams.select("lang", "gram", "count", start.alias("start")).select(
        "lang", F.expr("substring(gram, start)").alias("gram"), F.when(F.col("start") == 1, F.col("count")).otherwise(0).alias("count"))
    ends = ends.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    # A shorter sequence also counts in how many longer ones it occurs.
    longer = ends.where(F.length("gram") > 1).select("lang", rest.alias("gram"), F.lit(1).cast("long").alias("count"))
    counts = ends.unionByName(longer).groupBy("lang", "gram").agg(F.sum("count").alias("count")).withColumn("before", before)
    contexts = counts.groupBy("lang", "before").agg(F.sum("count").alias("total"), F.count("*").alias("kinds"))
    shares = counts.join(contexts, ["lang", "before"]).select(
        "lang", "gram", (F.greatest(F.col("count") - _DISCOUNT, F.lit(0.0)) / F.col("total")).alias("share"), F.lit(None).cast("double").alias("weight"))
    weights = contexts.select("lang", F.col("before").alias("gram"), F.lit(None).cast("double").alias("share"),
                              (_DISCOUNT * F.col("kinds") / F.col("total")).alias("weight"))
    return shares.unionByName(weights).groupBy("lang", "gram").agg(F.max("share").alias("share"), F.max("weight").alias("weight"))


def _find(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted hash would be among sorted ones, and whether it is there."""
    place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return place, hashes[place] == wanted


def _lookup_tables(rows: pa.Table, languages: list[str], order: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tables of :class:`LanguageModels` from rows of :func:`smoothed`.

    What a sequence leaves to shorter ones is added up here, once, so a character
    needs only the longest known sequence that ends with it.
    """
    lengths = pc.utf8_length(rows["gram"]).to_numpy()
    place = pc.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()
    share, weight = pc.fill_null(rows["share"], 0.0).to_numpy(), pc.fill_null(rows["weight"], 1.0).to_numpy()
    nothing = np.zeros(1, np.uint64)
    left = np.ones((1, len(languages)), np.float32)
    left[0, place[lengths == 0]] = weight[lengths == 0]
    chance = np.full(left.shape, _UNSEEN)
    tables = [(nothing, -np.log(chance), left)]
    for length in range(1, order + 1):
        here = np.flatnonzero(lengths == length)
        hashes = [np.zeros((0, 3), np.uint64)]
        for first in range(0, len(here), 100_000):
            text = "".join(rows["gram"].take(pa.array(here[first:first + 100_000])).to_pylist())
            sums, starts = prefix_sums(_codes(text)), np.arange(0, len(text), length)
            ends = starts + length
            # Each sequence, the one before its last character, and the one after its first.
            hashes.append(np.column_stack([span_hashes(sums, a, b) for a, b in ((starts, ends), (starts, ends - 1), (starts + 1, ends))]))
        own, before, after = np.concatenate(hashes).T
        known, one, row = np.unique(own, return_index=True, return_inverse=True)
        # Every part of a known sequence is known too.
        chance = chance[_find(tables[-1][0], after[one])[0]]
        chance *= left[_find(tables[-1][0], before[one])[0]]
        chance[row, place[here]] += share[here].astype(np.float32)
        left = np.ones(chance.shape, np.float32)
        left[row, place[here]] = weight[here]
        if not len(known):
            known, chance, left = nothing, np.ones((1, len(languages))), np.ones((1, len(languages)), np.float32)
        tables.append((known, -np.log(chance), left))
    return tables


@dataclass
class LanguageModels:
    languages: list[str]
    #: By length of sequence: sorted hashes, and by language the nats of each sequence's last character and the weight it leaves.
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    #: Nats per character beyond which a text is rejected.
    limit: float = float("inf")
    #: Rows of :func:`smoothed`, instead of ``tables``, when the model is too large to be shared.
    stored: DataFrame | None = field(default=None, repr=False)
    places: dict[str, int] = field(default_factory=dict, repr=False)
    learnt: list[np.ndarray] = field(default_factory=list, repr=False)

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Nats that each language's model needs for each word, then the number of characters."""
        clean = [_letters(word) for word in words]
        text, depth = _framed(clean)
        sums = prefix_sums(_codes(text))
        nats = np.zeros((len(text), len(self.languages)))
        # Most characters end a known sequence of full length; the others fall back to shorter ones.
        rest = np.arange(1, len(text))
        for length in range(len(self.tables) - 1, 0, -1):
            fits = depth[rest] >= length - 1
            ends = rest[fits]
            place, known = _find(self.tables[length][0], span_hashes(sums, ends - length + 1, ends + 1))
            nats[ends[known]] += self.tables[length][1][place[known]]
            ends = ends[~known]
            hashes, _, left = self.tables[length - 1]
            place, known = _find(hashes, span_hashes(sums, ends - length + 1, ends))
            nats[ends[known]] -= np.log(left[place[known]], dtype=np.float64)
            rest = np.concatenate([rest[~fits], ends])
        nats[rest] += self.tables[0][1]
        costs = np.concatenate([[np.zeros(len(self.languages))], np.cumsum(nats[1:], axis=0)])
        sizes = np.fromiter(map(len, clean), np.int64, len(clean))
        edges = np.concatenate([[0], np.cumsum(sizes + 1)])
        return np.column_stack([np.diff(costs[edges], axis=0), sizes + 1]) * (sizes > 0)[:, None]

    def costs(self, texts: pa.Array) -> np.ndarray:
        """Sums of :meth:`word_costs` over each text; each distinct word is worked out once."""
        out = np.zeros((len(texts), len(self.languages) + 1))
        for first, split in _split(texts):
            if len(self.places) > _REMEMBERED:
                self.places.clear()
                self.learnt.clear()
            coded = split.flatten().dictionary_encode()
            words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            new = [word for word in words if word not in self.places]
            if new:
                self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
                self.learnt[:] = [np.concatenate([*self.learnt, *(self.word_costs(new[i:i + 50_000]) for i in range(0, len(new), 50_000))])]
            known = self.learnt[0][np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]
            counts = pc.list_value_length(split).to_numpy()
            out[first:first + len(split)] = np.add.reduceat(known[coded.indices.to_numpy()], np.cumsum(counts) - counts)
        return out


def train_languages(documents: DataFrame, order: int = ORDER, shared_cells: int = SHARED_CELLS) -> LanguageModels:
    """Learn one model for each value of ``lang`` from all rows with a text."""
    counts = stored(count_grams(documents, order), "sequence-counts")
    rows = stored(smoothed(counts), "language-models")
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    if rows.select("gram").distinct().count() * len(languages) > shared_cells:
        return LanguageModels(languages, [], stored=rows)
    return LanguageModels(languages, _lookup_tables(rows.toArrow(), languages, order))


def _looked_up_costs(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``__costs``, as :meth:`LanguageModels.costs` gives them, without sharing the model."""
    languages, size = models.languages, len(models.languages) + 1
    order = models.stored.agg(F.max(F.length("gram"))).first()[0]
    rows = stored(documents.withColumn("__row", F.monotonically_increasing_id()), "language-rows")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, times = [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = Counter(_letters(word) for word in (text.as_py() or "").split())
                counts.pop("", None)
                rows += [row] * len(counts)
                found += counts.keys()
                times += counts.values()
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(found, pa.string()), pa.array(times, pa.int64())], ["row", "word", "times"])

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = {(part, text[i:i + length]) for part, word in zip(*(c.to_pylist() for c in batch.columns)) for text in [f" {word} "]
                     for length in range(order + 1) for i in range(len(text) - length + 1)}
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.string())], ["part", "gram"])

    def measure(left: pa.Table, right: pa.Table) -> pa.Table:
        found = left["word"].to_pylist()
        costs = LanguageModels(languages, _lookup_tables(right, languages, order)).word_costs(found) if found else np.zeros((0, size))
        return pa.table({"word": pa.array(found, pa.string()), "word_costs": pa.array(costs.tolist(), pa.list_(pa.float64()))})

    used = stored(rows.select(F.col("__row").alias("row"), "text").mapInArrow(words, "row long, word string, times long"), "language-words")
    distinct = used.select("word").distinct()
    parts = -(-distinct.count() // _WORDS_TOGETHER) or 1
    distinct = distinct.select(F.pmod(F.xxhash64("word"), F.lit(parts)).alias("part"), "word")
    grams = distinct.mapInArrow(needed, "part long, gram string").distinct().join(models.stored, "gram")
    costs = distinct.groupBy("part").cogroup(grams.groupBy("part")).applyInArrow(measure, "word string, word_costs array<double>")
    sums = used.join(costs, "word").groupBy(F.col("row").alias("__row")).agg(F.array(*(F.sum(F.col("word_costs")[i] * F.col("times")) for i in range(size))).alias("__costs"))
    return rows.join(sums, "__row", "left").drop("__row")


def identify_language(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1, how clearly it wins) and ``cross_entropy`` (nats per character)."""
    names = ["lang_pred", "score", "cross_entropy"]
    documents = documents.drop(*names)
    schema = schema_with(documents, "lang_pred string, score double, cross_entropy double")
    looked_up, languages, limit = models.stored is not None, models.languages, models.limit
    shared = documents.sparkSession.sparkContext.broadcast(None if looked_up else models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = np.zeros((len(batch), len(languages) + 1))
            if looked_up:
                for row, value in enumerate(batch.column(len(batch.columns) - 1).to_pylist()):
                    costs[row] = value or 0
                batch = batch.select(batch.schema.names[:-1])
            elif languages:
                costs = shared.value.costs(batch.column("text"))
            size = costs[:, -1]
            rate = costs[:, :-1] / np.maximum(size, 1)[:, None] if languages else np.zeros((len(batch), 1))
            best = rate.min(1)
            # Beyond some fifty characters the rates hardly become surer.
            score = 1 / np.exp(-np.minimum(size, 50)[:, None] * (rate - best[:, None])).sum(1)
            known = (size > 0) & (best <= limit)
            label = np.array([*languages, UNKNOWN], object)[np.where(known, rate.argmin(1), -1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(label, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(best)], [*batch.schema.names, *names])

    return (_looked_up_costs(documents, models) if looked_up else documents).mapInArrow(run, schema)


def calibrate_rejection(models: LanguageModels, documents: DataFrame, accepted: float = 0.999) -> LanguageModels:
    """Models that reject texts whose cross-entropy is above that of a share ``accepted`` of ``documents``."""
    known = identify_language(documents, replace(models, limit=float("inf"))).where(F.col("lang_pred") != UNKNOWN)
    limit = known.select(F.percentile_approx("cross_entropy", accepted, 10_000)).first()[0]
    return replace(models, limit=float("inf") if limit is None else limit)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents outside a held-out quarter."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = train_languages(documents.where(~held_out))
    return identify_language(documents.select("doc_id", "text"), models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
