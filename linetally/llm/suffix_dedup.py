"""Removing byte passages that occur more than once anywhere in the corpus.

The suffixes of all texts are sorted by radix, most significant digit first,
and only as deep as the threshold.  Suffixes that are alone in their group
after a digit drop out; groups that stay equal down to the threshold are the
repeated passages.  Digits are wide and compared by hash:

1. The first digit is a piece of half the threshold.  Not every suffix takes
   part, but the one with the smallest piece hash of each passage (its anchor),
   so equal passages are always represented by suffixes that sort together.
2. Anchors that share it are compared with all the text a passage through them
   can reach.  Where that is equal too, every such passage is repeated.
3. For the rest, near the ends of repeated stretches, the suffixes themselves
   are compared down to the full threshold.

Texts are bytes in UTF-8, passages never cross documents, and all occurrences
count, in the same document too.  A null text is empty.  Repeated rows repeat
each other, so long enough ones vanish entirely.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.flat_text import byte_codes, mix, prefix_sums, rolling_hashes, slices, span_hashes
from linetally.llm.window_exchange import (PACKED_DDL, answers, as_table, at_most_twice, in_blocks, member, pack, send, settle,
                                           sorted_documents, unpack, window_anchors)

THRESHOLD = 400

# What the second digit says about an anchor: all passages through it are repeated; the
# same, and this block speaks for it in the last step; still open.
_REPEATED, _SPEAKS, _OPEN = 1, 2, 3
# Kinds of packed rows in the last exchange.
_HASHES, _PASSAGES = 0, 1


def _anchors(texts: pa.Array, threshold: int) -> Iterator[tuple]:
    """By slice: first row, bytes, offsets, prefix sums, starts of all passages, their anchors, and the anchors' two digits."""
    piece = threshold // 2 + 1
    for first, data, offsets in slices(texts):
        sums = prefix_sums(byte_codes(data))
        grams = rolling_hashes(sums, piece)
        document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        count = max(len(data) - threshold + 1, 0)
        starts = np.flatnonzero(document[:count] == document[threshold - 1:]) if count else np.zeros(0, np.int64)
        anchor = window_anchors(grams, threshold - piece + 1)[starts]
        places, which = np.unique(anchor, return_inverse=True)
        left = np.maximum(places - (threshold - piece), offsets[document[places]])
        right = np.minimum(places + threshold, offsets[document[places] + 1])
        reach = mix(span_hashes(sums, left, right) ^ mix((places - left).astype(np.uint64) * np.uint64(1 << 20) + (right - places).astype(np.uint64)))
        yield first, data, offsets, sums, starts, which, grams[places], reach


def repeated_bytes(documents: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Remove repeated passages; returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes."""
    blocks, ranges = in_blocks(documents)

    def send_anchors(table: pa.Table) -> Iterable[dict]:
        _, texts = sorted_documents(table)
        parts = list(_anchors(texts, threshold))
        digit = np.concatenate([np.zeros(0, np.uint64), *(p[6] for p in parts)])
        reach = np.concatenate([np.zeros(0, np.uint64), *(p[7] for p in parts)])
        order = np.lexsort([reach, digit])
        digit, reach = digit[order], reach[order]
        keep = np.ones(len(digit), bool)
        keep[2:] = (digit[2:] != digit[:-2]) | (reach[2:] != reach[:-2])
        return pack(table["block"][0].as_py(), ranges, 0, digit[keep], reach[keep])

    def compare_reach(table: pa.Table) -> Iterable[dict]:
        digit, rows, reach = unpack(table, np.uint64)
        order = np.lexsort([rows, reach, digit])
        digit, rows, reach = digit[order], rows[order], reach[order]
        new_digit = np.append(True, digit[1:] != digit[:-1])[:len(digit)]
        new_reach = new_digit | np.append(True, reach[1:] != reach[:-1])[:len(digit)]
        group, kind = np.cumsum(new_digit) - 1, np.cumsum(new_reach) - 1
        members, kinds, copies = np.bincount(group), np.bincount(group[new_reach]), np.bincount(kind)
        state = np.where(copies[kind] > 1, np.where(new_reach & (kinds[group] > 1), _SPEAKS, _REPEATED), _OPEN)
        keep = np.flatnonzero(members[group] > 1)
        keep = keep[np.argsort(rows[keep], kind="stable")]
        return answers(table, rows[keep], 0, reach[keep], state[keep].astype(np.int64))

    def send_suffixes(table: pa.Table, known: pa.Table) -> pa.Table:
        if not table.num_rows:
            return as_table([])
        _, texts = sorted_documents(table)
        reach, _, states = unpack(known, np.int64)
        # A block that speaks for an anchor it holds twice is told both; speaking goes first.
        order = np.lexsort([-(states == _SPEAKS).astype(np.int64), reach])
        reach, states = reach[order], states[order]
        new = np.append(True, reach[1:] != reach[:-1])[:len(reach)]
        reach, states = reach[new], states[new]
        block, spoken = table["block"][0].as_py(), np.zeros(0, np.uint64)
        hashes, passages, base = [np.zeros(0, np.uint64)], [], 0
        for first, data, offsets, sums, starts, which, _, own in _anchors(texts, threshold):
            at = np.minimum(np.searchsorted(reach, own), max(len(reach) - 1, 0))
            state = np.where(member(own, reach), states[at], 0) if len(reach) else np.zeros(len(own), np.int64)
            # One anchor of each kind speaks.
            _, earliest = np.unique(own, return_index=True)
            speaks = np.zeros(len(own), bool)
            speaks[earliest] = True
            speaks &= (state == _SPEAKS) & ~member(own, spoken)
            spoken = np.sort(np.concatenate([spoken, own[speaks]]))
            state = state[which]
            windows = span_hashes(sums, starts, starts + threshold)
            opened, told = state == _OPEN, speaks[which]
            # What an anchor speaks for is repeated already, so it counts twice.
            hashes += [windows[opened], windows[told], windows[told]]
            sure = starts[(state == _REPEATED) | (state == _SPEAKS)] + base
            edges = np.flatnonzero(np.diff(sure) != 1)
            if len(sure):
                passages.append(np.column_stack([sure[np.append(0, edges + 1)], sure[np.append(edges, len(sure) - 1)]]))
            base += len(data)
        rows = list(pack(block, ranges, _HASHES, at_most_twice(np.concatenate(hashes))))
        if passages:
            rows.append({"range": block % ranges, "block": block, "kind": _PASSAGES, "hashes": b"",
                         "more": np.concatenate(passages).astype(np.int64).tobytes()})
        return as_table(rows)

    def compare_suffixes(table: pa.Table) -> Iterable[dict]:
        kinds = np.asarray(table["kind"].to_pylist())
        passed = table.filter(pa.array(kinds == _PASSAGES))
        yield from passed.to_pylist()
        table = table.filter(pa.array(kinds == _HASHES))
        hashes, rows, _ = unpack(table)
        order = np.sort(hashes)
        keep = member(hashes, np.unique(order[1:][order[1:] == order[:-1]]))
        yield from answers(table, rows[keep], _HASHES, hashes[keep])

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        ids, texts = sorted_documents(table) if table.num_rows else (np.zeros(0, np.int64), pa.array([], pa.string()))
        kinds = np.asarray(known["kind"].to_pylist(), np.int64)
        found = np.unique(unpack(known.filter(pa.array(kinds == _HASHES)))[0])
        passages = np.frombuffer(b"".join(known.filter(pa.array(kinds == _PASSAGES))["more"].to_pylist()), np.int64).reshape(-1, 2)
        sizes, removed, spans, kept, base = [], [], [], [], 0
        for first, data, offsets in slices(texts):
            cover = np.zeros(len(data) + 1, np.int64)
            own = passages[(passages[:, 0] >= base) & (passages[:, 0] < base + len(data))] - base
            np.add.at(cover, own[:, 0], 1)
            np.add.at(cover, own[:, 1] + threshold, -1)
            if len(found) and len(data) >= threshold:
                document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                windows = rolling_hashes(prefix_sums(byte_codes(data)), threshold)
                inside = document[:len(windows)] == document[threshold - 1:]
                starts = np.flatnonzero(inside)[member(windows[inside], found)]
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + threshold, -1)
            gone = np.cumsum(cover)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = offsets[:-1][np.diff(offsets) > 0]
            begins[edges] = gone[edges]
            for mask, out in ((gone, removed), (begins, spans)):
                out.append(np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets]))
            sizes.append(np.diff(offsets))
            stay = ~gone
            kept += [data[a:b][stay[a:b]].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            base += len(data)
        number = np.iinfo(np.int64).min
        columns = {name: np.concatenate([np.zeros(0, np.int64), *values]) for name, values in
                   (("n_bytes", sizes), ("n_removed", removed), ("n_spans", spans))}
        return pa.table({"doc_id": pa.array(ids, mask=ids == number), **columns, "kept": pa.array(kept, pa.binary())})

    reached = settle(send(blocks, send_anchors), compare_reach)
    suffixes = blocks.groupBy("block").cogroup(reached.groupBy("block")).applyInArrow(send_suffixes, PACKED_DDL)
    return blocks.groupBy("block").cogroup(settle(suffixes, compare_suffixes).groupBy("block")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_byte_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without passages of 400 bytes that occur more than once."""
    kept = repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
