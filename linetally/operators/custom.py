"""User-supplied map and reduce steps, in the shape of a classic mapper and reducer.

``flat_map_pairs`` runs a per-line function that yields (key, value) pairs;
``reduce_groups`` calls a function once per key with all of that key's
values.  Both move rows to Python in Arrow batches; prefer the built-in
aggregations in :mod:`linetally.operators.aggregate` whenever they can
express the step, since they stay in the JVM and combine before the shuffle.
"""

import itertools
import re
from itertools import islice
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Tuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linetally.sizing import partitions_for

PairFunction = Callable[[Any], Iterable[Tuple[Any, Any]]]
GroupFunction = Callable[[Any, Iterator[pd.DataFrame]], Iterable[Tuple[Any, ...]]]

# Pairs that a mapper task holds before it passes them on.
PAIRS_PER_BATCH = 50_000

# Token rule of the per-line mapper, the same as TOKEN_PATTERN in the JVM.
_TOKEN = re.compile(r"[^ \t\n\r\f]+")


def flat_map_pairs(df: DataFrame, column: str, fn: PairFunction,
                   key_type: str = "string", value_type: str = "bigint") -> DataFrame:
    """Apply ``fn(text)`` to each row's ``column`` and return every yielded pair.

    ``fn`` may yield zero or more ``(key, value)`` pairs per row; NULL text is
    passed as ``None``.  Rows are handed over in Arrow batches, and pairs are
    produced in the same task, so no data moves between executors.  They are
    returned every :data:`PAIRS_PER_BATCH` pairs, however many a row yields.
    """
    schema = f"key {key_type}, value {value_type}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = (pair for batch in batches for text in batch[column].tolist() for pair in fn(text))
        while part := list(islice(pairs, PAIRS_PER_BATCH)):
            keys, values = zip(*part)
            yield pd.DataFrame({"key": pd.Series(keys, dtype=object),
                                "value": pd.Series(values, dtype=object)})

    return df.select(column).mapInPandas(run, schema)


def reduce_groups(df: DataFrame, key: str, value: str, fn: GroupFunction, schema: str,
                  combine: bool = False, arrow: bool = False,
                  order_by: Sequence[str] = ()) -> DataFrame:
    """Call ``fn(key, batches)`` once per distinct ``key`` and return its rows.

    ``batches`` is an iterator of pandas frames that together hold every
    value of the group, in no set order, with the value in column ``value``.
    ``fn`` yields tuples matching ``schema``.  NULL keys form one group.
    With ``arrow=True`` the batches are ``pyarrow.RecordBatch`` slices
    instead: zero-copy, so the cost per group is a few microseconds rather
    than the tens to hundreds a pandas frame takes, which matters when
    there are many small groups.

    The plan is a reduce-side merge: rows are hash-partitioned by key and
    sorted within each partition, then one Python pass per partition walks
    the sorted rows and hands each run of equal keys to ``fn`` as it streams
    by.  A large group arrives in several batches, so ``fn`` can stream
    through it instead of holding it whole, and a group never waits for the
    rest of the partition.

    With ``combine=True`` equal values are first counted per key, before the
    shuffle, and each batch carries ``value`` and ``count`` columns instead:
    the function still sees every value (with its multiplicity) while the
    shuffle and the Python side grow with the distinct values of a key, not
    with its rows.  This is the combiner of a map-reduce job, and it keeps
    one very frequent key from flooding one task.

    With ``order_by`` the values of a group come in ascending order of these
    columns, NULLs first: a secondary sort, done by the same sort that brings the
    keys together.  ``value`` may be a struct to hand over several columns.
    """
    if combine and order_by:
        raise ValueError("combined values have no order of their own")
    places = [f"_order{i}" for i in range(len(order_by))]
    if combine:
        source = (df.groupBy(key, value).agg(F.count(F.lit(1)).alias("count"))
                  .select(F.col(key).alias("_key"), F.col(value).alias("value"), "count"))
    else:
        source = df.select(F.col(key).alias("_key"), F.col(value).alias("value"),
                           *[F.col(c).alias(place) for c, place in zip(order_by, places)])
    # A fixed partition count, sized to the input, keeps adaptive execution
    # from merging the Python pass, the costly step, into a few tasks.
    parts = partitions_for(df)
    ordered = (source.repartition(parts, "_key")
               .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in ("_key", *places)])
               .drop(*places))
    out_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if arrow:
            runs_of_keys = _arrow_key_runs(batches)
        else:
            runs_of_keys = _key_runs(batch.to_pandas(types_mapper=_exact_dtype)
                                     for batch in batches)
        rows: list = []
        for group_key, runs in itertools.groupby(runs_of_keys, key=_first):
            rows.extend(fn(group_key, (part for _, part in runs)))
            if len(rows) >= _OUTPUT_BATCH:
                yield _record_batch(rows, out_schema)
                rows = []
        if rows:
            yield _record_batch(rows, out_schema)

    return ordered.mapInArrow(run, schema)


_OUTPUT_BATCH = 10_000


# Integers become nullable pandas integers, so a NULL never turns a 64-bit
# column into floats that round values above 2^53.
_NULLABLE_INTS = {
    pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype(),
}


def _exact_dtype(arrow_type: pa.DataType):
    return _NULLABLE_INTS.get(arrow_type)


def _record_batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(col, type=field.type) for col, field in zip(columns, schema)], schema=schema)


def _first(pair: Tuple[Any, Any]) -> Any:
    return pair[0]


def _key_runs(batches: Iterator[pd.DataFrame]) -> Iterator[Tuple[Any, pd.DataFrame]]:
    """Cut key-sorted batches into (key, rows) runs of equal keys, in order.

    A run that continues into the next batch comes out as two runs with the
    same key, which ``itertools.groupby`` then joins into one group.
    """
    for batch in batches:
        if batch.empty:
            continue
        codes, _ = pd.factorize(batch["_key"], use_na_sentinel=False)
        starts = np.flatnonzero(np.diff(codes)) + 1
        bounds = np.concatenate(([0], starts, [len(batch)]))
        values = batch.drop(columns="_key")
        keys = batch["_key"]
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            k = keys.iat[lo]
            yield (None if pd.isna(k) else k), values.iloc[lo:hi]


def _arrow_key_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Tuple[Any, pa.RecordBatch]]:
    """Like :func:`_key_runs`, over Arrow batches, yielding zero-copy slices."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column("_key")
        codes = pc.dictionary_encode(keys).indices.fill_null(-1).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(codes)) + 1
        bounds = np.concatenate(([0], starts, [batch.num_rows]))
        values = batch.drop_columns(["_key"])
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield keys[lo].as_py(), values.slice(lo, hi - lo)


def token_lengths(text: str | None) -> Iterator[Tuple[str, int]]:
    """Pairs (token, its UTF-8 length) for each token of ``text``, in order.

    Tokens are maximal runs of characters other than space, tab, LF, CR and
    form feed, the same rule as :data:`linetally.functions.tokens.TOKEN_PATTERN`.
    """
    if text is None:
        return
    for token in _TOKEN.findall(text):
        yield token, len(token.encode("utf-8", "surrogatepass"))


_INT64_MAX = 2 ** 63 - 1


def _weighted_sum(values: np.ndarray, counts: np.ndarray | None = None) -> int:
    """Exact sum of ``values`` (times ``counts``) as a Python integer.

    numpy adds int64 with wrap-around, so the fast path is taken only when a
    bound shows no overflow is possible; otherwise Python integers add up.
    """
    if len(values) == 0:
        return 0
    magnitude = max(abs(float(values.max())), abs(float(values.min())))
    weight = float(len(values) if counts is None else counts.sum(dtype=np.float64))
    if magnitude * weight < _INT64_MAX:
        return int(values.sum() if counts is None else (values * counts).sum())
    if counts is None:
        return sum(int(v) for v in values)
    return sum(int(v) * int(c) for v, c in zip(values, counts))


def _checked(total: int) -> int:
    if not -_INT64_MAX - 1 <= total <= _INT64_MAX:
        raise OverflowError(f"sum {total} does not fit in 64 bits")
    return total


def token_ones(text: str | None) -> Iterator[Tuple[str, int]]:
    """A word-count mapper: the pair (token, 1) for each token of ``text``."""
    if text is None:
        return
    for token in _TOKEN.findall(text):
        yield token, 1


def sum_values(key: Any, batches: Iterator[pd.DataFrame]) -> Iterator[Tuple[Any, Any]]:
    """A summing reducer: ``(key, total)`` of the group's non-NULL values.

    Works on raw values or on ``value``/``count`` batches from
    ``reduce_groups(..., combine=True)``; a group with no value gives NULL,
    and a total beyond 64 bits raises ``OverflowError``.
    """
    total, seen = 0, False
    for batch in batches:
        column = batch["value"].array
        present = ~column.isna()
        values = column.to_numpy(dtype=np.int64, na_value=0)[present]
        counts = (batch["count"].array.to_numpy(dtype=np.int64, na_value=0)[present]
                  if "count" in batch.columns else None)
        total += _weighted_sum(values, counts)
        seen = seen or bool(present.any())
    yield key, (_checked(total) if seen else None)


def lower_median(key: Any, batches: Iterator[pd.DataFrame]) -> Iterator[Tuple[Any, Any]]:
    """Yield ``(key, m)`` where m is the lower median of the group's non-NULL values.

    The lower median is the value at 1-based position ceil(n/2) of the sorted
    values; with no values it is NULL.  Works on raw values or on
    ``value``/``count`` batches from ``reduce_groups(..., combine=True)``; in
    the second form memory grows with the distinct values only.
    """
    values_parts, count_parts = [], []
    for batch in batches:
        column = batch["value"].array
        present = ~column.isna()
        values_parts.append(column.to_numpy(dtype=np.int64, na_value=0)[present])
        if "count" in batch.columns:
            counts = batch["count"].array.to_numpy(dtype=np.int64, na_value=0)
            count_parts.append(counts[present])
        else:
            count_parts.append(np.ones(int(present.sum()), dtype=np.int64))
    values = np.concatenate(values_parts) if values_parts else np.empty(0, np.int64)
    counts = np.concatenate(count_parts) if count_parts else np.empty(0, np.int64)
    total = int(counts.sum())
    if total == 0:
        yield key, None
        return
    order = np.argsort(values, kind="stable")
    position = int(np.searchsorted(np.cumsum(counts[order]), (total + 1) // 2))
    yield key, int(values[order][position])


def longest_run(key: Any, batches: Iterator[pa.RecordBatch]) -> Iterator[Tuple[Any, ...]]:
    """``(key, name, length, *place)`` of the longest run of equal names among ordered values.

    A value is a struct of a name and the columns that tell its place.  A NULL
    name ends a run and starts none; of equally long runs the first counts.
    """
    best, name, length, place = (0,), None, 0, ()
    for batch in batches:
        names, *places = (batch.column("value").field(i) for i in range(batch.column("value").type.num_fields))
        row = 0
        for found, run in itertools.groupby(names.to_pylist()):
            if row or found != name:
                name, length, place = found, 0, tuple(p[row].as_py() for p in places)
            size = sum(1 for _ in run)
            length, row = length + size, row + size
            if name is not None and length > best[0]:
                best = (length, name, place)
    if best[0]:
        yield key, best[1], best[0], *best[2]


def sum_values_arrow(key: Any, batches: Iterator[pa.RecordBatch]) -> Iterator[Tuple[Any, Any]]:
    """:func:`sum_values` over Arrow batches (``reduce_groups(..., arrow=True)``)."""
    total, seen = 0, False
    for batch in batches:
        values = batch.column("value")
        if values.null_count == len(values):
            continue
        seen = True
        counts = batch.column("count") if "count" in batch.schema.names else None
        if values.null_count:
            present = pc.is_valid(values)
            values = pc.filter(values, present)
            counts = None if counts is None else pc.filter(counts, present)
        total += _weighted_sum(values.to_numpy(), None if counts is None else counts.to_numpy())
    yield key, (_checked(total) if seen else None)


def lower_median_arrow(key: Any, batches: Iterator[pa.RecordBatch]) -> Iterator[Tuple[Any, Any]]:
    """:func:`lower_median` over Arrow batches (``reduce_groups(..., arrow=True)``)."""
    values_parts, count_parts = [], []
    for batch in batches:
        present = pc.is_valid(batch.column("value"))
        values_parts.append(pc.filter(batch.column("value"), present)
                            .to_numpy(zero_copy_only=False).astype(np.int64))
        if "count" in batch.schema.names:
            count_parts.append(pc.filter(batch.column("count"), present)
                               .to_numpy(zero_copy_only=False).astype(np.int64))
        else:
            count_parts.append(np.ones(len(values_parts[-1]), dtype=np.int64))
    values = np.concatenate(values_parts) if values_parts else np.empty(0, np.int64)
    counts = np.concatenate(count_parts) if count_parts else np.empty(0, np.int64)
    total = int(counts.sum())
    if total == 0:
        yield key, None
        return
    order = np.argsort(values, kind="stable")
    position = int(np.searchsorted(np.cumsum(counts[order]), (total + 1) // 2))
    yield key, int(values[order][position])
