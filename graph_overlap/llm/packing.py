"""Token sequences packed into fixed-length training rows.

Every document becomes token ids plus an end token. Documents longer than a
row are cut into whole rows and a rest, without losing a token. Rests and short
documents are packed best-fit-decreasing: the longest first, each into the row
with the least room that still takes it, found in a segment tree over the room
of all open rows. Groups of documents are packed by themselves, in parallel.

Defined results for odd input: a null or empty text is just the end token; rows
repeated under one ``doc_id`` are packed separately; an empty table gives no
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graph_overlap.llm.bpe import tokenizer

#: Tokens that one group of documents holds before it is packed.
GROUP_TOKENS = 2_000_000


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Items by bin; no bin holds more than ``capacity``, and none of ``sizes`` is larger.

    The tree's leaves are amounts of room: a leaf is set while some bin has
    exactly that room, so the tightest bin is the first set leaf at or after
    an item's size.
    """
    width = 1 << capacity.bit_length()
    held = [0] * (2 * width)
    by_room: list[list[int]] = [[] for _ in range(width)]

    def change(room: int, by: int) -> None:
        node = room + width
        while node:
            held[node] += by
            node >>= 1

    def tightest(size: int) -> int:
        node = size + width
        if held[node]:
            return size
        while node > 1:
            if node % 2 == 0 and held[node + 1]:
                node += 1
                while node < width:
                    node = 2 * node if held[2 * node] else 2 * node + 1
                return node - width
            node >>= 1
        return -1

    bins: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        room = tightest(size)
        if room < 0:
            room, place = capacity, len(bins)
            bins.append([])
        else:
            place = by_room[room].pop()
            change(room, -1)
        bins[place].append(item)
        if room > size:
            by_room[room - size].append(place)
            change(room - size, 1)
    return bins


def _pack(ids: list, tokens: list[np.ndarray], capacity: int, pad: int) -> pa.RecordBatch:
    """One group's rows: ids padded to ``capacity``, ends of segments, positions, and whose each segment is."""
    parts = [(i, a) for i, t in enumerate(tokens) for a in range(0, len(t), capacity)]
    sizes = np.array([min(capacity, len(tokens[i]) - a) for i, a in parts], np.int64)
    bins = best_fit_decreasing(sizes, capacity)
    matrix = np.full((len(bins), capacity), pad, np.int32)
    positions = np.zeros((len(bins), capacity), np.int32)
    ends, owners, offsets = [], [], []
    for row, items in enumerate(bins):
        at = 0
        row_ends = [0]
        for item in items:
            doc, begin = parts[item]
            size = int(sizes[item])
            matrix[row, at : at + size] = tokens[doc][begin : begin + size]
            positions[row, at : at + size] = np.arange(size)
            at += size
            row_ends.append(at)
        ends.append(row_ends)
        owners.append([ids[parts[item][0]] for item in items])
        offsets.append([parts[item][1] for item in items])
    fixed = pa.array(np.arange(len(bins) + 1, dtype=np.int32) * capacity)
    columns = [
        pa.ListArray.from_arrays(fixed, pa.array(matrix.ravel())),
        pa.ListArray.from_arrays(fixed, pa.array(positions.ravel())),
        pa.array(ends, pa.list_(pa.int32())),
        pa.array(owners, pa.list_(pa.int64())),
        pa.array(offsets, pa.list_(pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["input_ids", "position_ids", "segment_ends", "doc_ids", "doc_offsets"])


def pack_documents(docs: DataFrame, path: str, capacity: int = 2048, end_token: int = 50256) -> DataFrame:
    """Packed rows of ``docs(doc_id, text)``, encoded by the ranks in the file ``path``.

    ``input_ids`` has ``capacity`` tokens, padded with ``end_token``;
    ``position_ids`` starts again at 0 with each segment; ``segment_ends`` are
    the cumulative lengths from 0; ``doc_ids`` and ``doc_offsets`` tell which
    document each segment is from and at which of its tokens it begins. Other
    columns of ``docs`` are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(path)
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id.as_py())
                tokens.append(np.append(own.encode(text.as_py() or ""), np.int32(end_token)))
                held += len(tokens[-1])
                if held >= GROUP_TOKENS:
                    yield _pack(ids, tokens, capacity, end_token)
                    ids, tokens, held = [], [], 0
        if ids:
            yield _pack(ids, tokens, capacity, end_token)
        own.forget()

    schema = "input_ids array<int>, position_ids array<int>, segment_ends array<int>, doc_ids array<long>, doc_offsets array<long>"
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(pack, schema)
