"""Removing word passages that an earlier document already holds.

Runs of ``window`` consecutive words are the edges of a de Bruijn graph over the
corpus.  Edges that only one document has cannot repeat; they are recognised by
anchors, shorter runs of words inside them, and never leave their block.  The
others are exchanged by hash with the smallest ``doc_id`` that holds each.  In
every document, consecutive edges that an earlier document holds join into one
path, and the words the path covers are removed.

Windows are judged on the input: a passage stays in the document with the
smallest id, also where that document loses other words.  A null text has no
words.  Words are runs of characters other than space, tab, line feed, vertical
tab, form feed and return.  Rows with equal ``doc_id`` do not count as earlier
than each other.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.flat_text import byte_codes, gather, prefix_sums, rolling_hashes, slices, span_hashes, word_spans
from linetally.llm.window_exchange import (answers, at_most_twice, in_blocks, member, pack, repeated, send, settle,
                                           sorted_documents, unpack, window_anchors, as_table, PACKED_DDL)

WINDOW = 13


def _windows(texts: pa.Array, window: int) -> Iterator[tuple]:
    """By slice: first row, bytes, word spans, words before each text, and for every window its document, hash and anchor."""
    gram = window // 2 + 1
    for first, data, offsets in slices(texts):
        starts, ends, before = word_spans(data, offsets)
        words = span_hashes(prefix_sums(byte_codes(data)), starts, ends)
        sums = prefix_sums(words)
        hashes = rolling_hashes(sums, window)
        document = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
        inside = document[:len(hashes)] == document[window - 1:] if len(hashes) else np.zeros(0, bool)
        grams = rolling_hashes(sums, gram)
        anchors = grams[window_anchors(grams, window - gram + 1)]
        yield first, data, starts, ends, before, np.flatnonzero(inside), document, hashes, anchors


def repeated_words(documents: DataFrame, window: int = WINDOW, keep_layout: bool = False) -> DataFrame:
    """Remove repeated passages; returns ``doc_id``, ``n_words``, ``n_removed`` and the kept ``text``.

    The kept text is the words that stay, joined by single spaces.  With
    ``keep_layout``, a text that loses nothing is returned as it was.
    """
    blocks, ranges = in_blocks(documents)

    def send_anchors(table: pa.Table) -> Iterable[dict]:
        _, texts = sorted_documents(table)
        found = [np.zeros(0, np.uint64)]
        for *_, inside, document, _, anchors in _windows(texts, window):
            values = anchors[inside]
            new = np.ones(len(values), bool)
            new[1:] = (values[1:] != values[:-1]) | (document[inside[1:]] != document[inside[:-1]])
            found.append(values[new])
        return pack(table["block"][0].as_py(), ranges, 0, at_most_twice(np.concatenate(found)))

    def send_windows(table: pa.Table, known: pa.Table) -> pa.Table:
        if not table.num_rows:
            return as_table([])
        ids, texts = sorted_documents(table)
        shared = np.unique(unpack(known)[0])
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, *_, inside, document, windows, anchors in _windows(texts, window):
            inside = inside[member(anchors[inside], shared)]
            hashes.append(windows[inside])
            owners.append(ids[first + document[inside]])
        # Documents are in order of id, so the first place of a hash has its smallest id.
        unique, place = np.unique(np.concatenate(hashes), return_index=True)
        return as_table(pack(table["block"][0].as_py(), ranges, 0, unique, np.concatenate(owners)[place]))

    def earlier(table: pa.Table) -> Iterable[dict]:
        hashes, rows, owners = unpack(table, np.int64)
        unique, group = np.unique(hashes, return_inverse=True)
        smallest = np.full(len(unique), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, owners)
        keep = smallest[group] < owners
        return answers(table, rows[keep], 0, hashes[keep])

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        ids, texts = sorted_documents(table) if table.num_rows else (np.zeros(0, np.int64), pa.array([], pa.string()))
        elsewhere = np.sort(unpack(known)[0])
        parts = list(_windows(texts, window))
        flat = np.concatenate([np.zeros(0, np.uint64), *(p[7][p[5]] for p in parts)])
        owner = np.concatenate([np.zeros(0, np.int64), *(ids[p[0] + p[6][p[5]]] for p in parts)])
        unique, place, group = np.unique(flat, return_index=True, return_inverse=True)
        repeats = member(unique, elsewhere)[group] | (owner[place][group] < owner)
        counts, removed, kept, done = [], [], [], 0
        for first, data, starts, ends, before, inside, _, _, _ in parts:
            flagged = inside[repeats[done:done + len(inside)]]
            done += len(inside)
            cover = np.zeros(len(starts) + 1, np.int64)
            np.add.at(cover, flagged, 1)
            np.add.at(cover, flagged + window, -1)
            gone = np.cumsum(cover)[:-1] > 0
            lost = np.concatenate([[0], np.cumsum(gone)])[before]
            counts.append(np.diff(before))
            removed.append(np.diff(lost))
            # Each kept word is copied with the byte after it, which becomes its space.
            padded = np.append(data, np.uint8(32))
            for row in range(len(before) - 1):
                words = slice(before[row], before[row + 1])
                stay = ~gone[words]
                begin, length = starts[words][stay], (ends - starts)[words][stay] + 1
                text = gather(padded, begin, length)
                text[np.cumsum(length) - 1] = 32
                kept.append(text[:-1].tobytes().decode())
        if keep_layout:
            kept = [text if lost else before.as_py() for text, before, lost in zip(kept, texts, np.concatenate([[], *removed]).tolist())]
        number = np.iinfo(np.int64).min
        return pa.table({"doc_id": pa.array(ids, mask=ids == number), "n_words": np.concatenate([np.zeros(0, np.int64), *counts]),
                         "n_removed": np.concatenate([np.zeros(0, np.int64), *removed]),
                         "text": pa.array(kept, pa.string())})

    shared = settle(send(blocks, send_anchors), repeated)
    windows = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send_windows, PACKED_DDL)
    return blocks.groupBy("block").cogroup(settle(windows, earlier).groupBy("block")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")


def document_word_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the 13-word passages of earlier documents."""
    kept = repeated_words(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
