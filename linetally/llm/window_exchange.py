"""Finding equal windows of text across documents without moving the text for each window.

Documents are hashed into blocks of a few megabytes.  A block sends 64-bit
hashes, packed by hash range, to the task that owns the range; that task sees
equal hashes from all blocks and answers each block.  A hash leaves a block at
most twice, so a passage that every document holds costs a few bytes per block.

To keep the number of hashes small, windows are first judged by an anchor: the
piece inside the window with the smallest hash.  Equal windows have equal
anchors, and neighbouring windows mostly share theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.flat_text import sliding_minimum
from linetally.llm.tables import partitions_by_bytes

BLOCK_BYTES = 1 << 20
_POSITION_BITS = np.uint64(28)
_POSITIONS = np.uint64((1 << 28) - 1)

PACKED = pa.schema([("range", pa.int32()), ("block", pa.int32()), ("kind", pa.int32()), ("hashes", pa.binary()), ("more", pa.binary())])
PACKED_DDL = "range int, block int, kind int, hashes binary, more binary"


def in_blocks(documents: DataFrame, bytes_each: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and the ``block`` of each document, and the number of hash ranges to use."""
    blocks = partitions_by_bytes(documents, bytes_each)
    rows = documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
    return rows, max(16, blocks // 4)


def sorted_documents(table: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Ids and texts of a block in order of id; null ids come first, as the smallest."""
    ids = table["doc_id"].combine_chunks().cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], table["text"].combine_chunks().take(pa.array(order))


def window_anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` pieces, the position of the one with the smallest hash, the first if equal."""
    if len(grams) < width:
        return np.zeros(0, np.int64)
    places = np.arange(len(grams), dtype=np.uint64)
    keys = (grams >> _POSITION_BITS << _POSITION_BITS) | places
    return (sliding_minimum(keys, width) & _POSITIONS).astype(np.int64)


def pack(block: int, ranges: int, kind: int, hashes: np.ndarray, more: np.ndarray | None = None) -> Iterable[dict]:
    """Rows for the owners of the hash ranges; ``hashes`` must be sorted, ``more`` has one value each."""
    edges = np.searchsorted(hashes, (np.arange(ranges, dtype=object) * (1 << 64) // ranges).astype(np.uint64))
    edges = [*edges.tolist(), len(hashes)]
    for number in range(ranges):
        part = slice(edges[number], edges[number + 1])
        if part.start < part.stop:
            yield {"range": number, "block": block, "kind": kind, "hashes": hashes[part].tobytes(),
                   "more": b"" if more is None else more[part].tobytes()}


def unpack(table: pa.Table, more_type: type | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All hashes of packed rows, the row of each, and the values that came with them."""
    packed = table["hashes"].to_pylist()
    hashes = np.frombuffer(b"".join(packed), np.uint64)
    rows = np.repeat(np.arange(len(packed)), np.fromiter((len(p) // 8 for p in packed), np.int64, len(packed)))
    more = np.frombuffer(b"".join(table["more"].to_pylist()), more_type) if more_type else np.zeros(0)
    return hashes, rows, more


def as_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=PACKED)


def answers(table: pa.Table, rows: np.ndarray, kind: int, hashes: np.ndarray, more: np.ndarray | None = None) -> Iterable[dict]:
    """Rows that bring ``hashes`` (and ``more``) back to the blocks they came from; ``rows`` is sorted."""
    blocks = table["block"].to_pylist()
    found, first = np.unique(rows, return_index=True)
    for row, start, stop in zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(rows)]):
        yield {"range": -1, "block": blocks[row], "kind": kind, "hashes": hashes[start:stop].tobytes(),
               "more": b"" if more is None else more[start:stop].tobytes()}


def at_most_twice(hashes: np.ndarray) -> np.ndarray:
    """The sorted hashes, each at most two times."""
    hashes = np.sort(hashes)
    keep = np.ones(len(hashes), bool)
    keep[2:] = hashes[2:] != hashes[:-2]
    return hashes[keep]


def member(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def send(blocks: DataFrame, make: Callable[[pa.Table], Iterable[dict]]) -> DataFrame:
    """Apply ``make`` to each block of documents; it returns packed rows."""
    return blocks.groupBy("block").applyInArrow(lambda table: as_table(make(table)), PACKED_DDL)


def settle(packed: DataFrame, decide: Callable[[pa.Table], Iterable[dict]]) -> DataFrame:
    """Apply ``decide`` to all packed rows of each hash range; it returns answers to the blocks."""
    return packed.groupBy("range").applyInArrow(lambda table: as_table(decide(table)), PACKED_DDL)


def repeated(table: pa.Table) -> Iterable[dict]:
    """Answer each block with those of its hashes that were sent at least twice in all."""
    hashes, rows, _ = unpack(table)
    order = np.sort(hashes)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    keep = member(hashes, twice)
    return answers(table, rows[keep], 0, hashes[keep])
