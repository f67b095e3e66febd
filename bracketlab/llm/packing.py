"""Packing of token sequences into training windows by multiway differencing.

Documents are cut into whole windows; the rests, cut once more into smaller pieces, are
packed group by group. Karmarkar-Karp differencing starts with every piece as a partial
partition of its own and merges the two least even ones again and again, laying the
fullest windows of one upon the emptiest of the other. Windows come out nearly equal; if
one exceeds the capacity, the group is packed again with one more window.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bracketlab.llm import words
from bracketlab.llm.encoding import gather, shared_encoder

CAPACITY = 1024
PIECE_TOKENS = 256
GROUP_WINDOWS = 48


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Split the indices of ``sizes`` into ``windows`` lists with nearly equal sums."""
    # A partial partition: (unevenness, tie-breaker, sums in falling order, indices in each window).
    heap = [(-size, i, [size], [[i]]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    turn = len(heap)
    while len(heap) > 1:
        _, _, sums_a, parts_a = heapq.heappop(heap)
        _, _, sums_b, parts_b = heapq.heappop(heap)
        # Only filled windows are listed; the last of a's windows meet the first of b's.
        alone = windows - len(sums_b)
        sums, parts = sums_a[:alone], parts_a[:alone]
        for k in range(alone, len(sums_a)):
            other = windows - 1 - k
            sums.append(sums_a[k] + sums_b[other])
            parts.append(parts_a[k] + parts_b[other])
        left = windows - max(alone, len(sums_a))
        sums += sums_b[:left]
        parts += parts_b[:left]
        order = sorted(range(len(sums)), key=sums.__getitem__, reverse=True)
        sums, parts = [sums[k] for k in order], [parts[k] for k in order]
        turn += 1
        heapq.heappush(heap, ((sums[-1] if len(sums) == windows else 0) - sums[0], turn, sums, parts))
    return heap[0][3] if heap else []


def pack(sizes: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Windows of at most ``capacity`` for pieces that each fit in one."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        parts = differencing(sizes, windows)
        if all(sum(sizes[i] for i in part) <= capacity for part in parts):
            return parts
        windows += 1


def _packer(definition: str, end_id: int, capacity: int):
    piece = max(1, capacity * PIECE_TOKENS // CAPACITY)

    def pack_batches(batches):
        encode, window = shared_encoder(definition), TaskContext.get().partitionId() << 36
        for batch in batches:
            for at, data, offsets in words.blocks(batch.column(1), 8 * words.BLOCK_BYTES):
                ids, bounds = encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                totals = np.diff(bounds)
                # Whole windows first, then the pieces of each rest.
                whole, rest = totals // capacity, totals % capacity
                small = -(-rest // piece)
                doc = np.repeat(np.arange(len(totals)), whole + small)
                turn = gather(np.zeros(len(totals), np.int64), whole + small)
                begin = np.where(turn < whole[doc], turn * capacity,
                                 whole[doc] * capacity + (turn - whole[doc]) * piece)
                length = np.minimum(np.where(turn < whole[doc], capacity, piece), totals[doc] - begin)
                sequence, place = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
                full = np.flatnonzero(length == capacity)
                sequence[full] = window + np.arange(len(full))
                window += len(full)
                loose = np.flatnonzero(length < capacity)
                groups = np.cumsum(length[loose]) // (capacity * GROUP_WINDOWS)
                for group in np.split(loose, np.flatnonzero(np.diff(groups)) + 1):
                    for part in pack(length[group].tolist(), capacity):
                        members = group[sorted(part)]
                        sequence[members] = window
                        place[members] = np.cumsum(length[members]) - length[members]
                        window += 1
                order = np.lexsort((place, sequence))
                starts, lengths = (bounds[doc] + begin)[order], length[order]
                own = ids[gather(starts, lengths)].astype("<u4")
                ends = np.concatenate([[0], np.cumsum(lengths)]) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at + doc[order])), pa.array(begin[order]), pa.array(lengths),
                     pa.Array.from_buffers(pa.binary(), len(order),
                                           [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(own)]),
                     pa.array(totals[doc][order]), pa.array(sequence[order]), pa.array(place[order])],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        encode.forget()
    return pack_batches


def pack_documents(docs: DataFrame, definition: str, end_id: int, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and pack all ids into windows of ``capacity``.

    One row per piece of a document: ``doc_id``, ``start`` and ``length`` within its
    document, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, and its
    ``sequence_id`` and ``offset`` there. Each task packs what it reads, so no text is
    shuffled; window ids are unique over all tasks. A null or empty text is the end id
    alone, repeated rows are packed each, a null id is carried along, other columns are
    ignored, and no rows give no windows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        _packer(definition, end_id, capacity),
        f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint").withColumnRenamed("doc_id", id_col)
