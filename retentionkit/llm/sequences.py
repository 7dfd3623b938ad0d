"""Training sequences as packed matrices of token ids.

Documents are encoded, cut without loss where they exceed a sequence, and
packed best-fit-decreasing: the longest piece first, each into the sequence
with the least room that still takes it.  A segment tree over the free room
finds that sequence.  Each task packs its documents in windows of bounded size,
so nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from retentionkit.llm.columns import bounded_slices
from retentionkit.llm.encoding import shared_encoder


class RoomTree:
    """Bins by their free room, with a search for the least room that is enough."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._counts[node] += change
            node >>= 1

    def put(self, bin_: int, room: int) -> None:
        self._bins[room].append(bin_)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (bin, room) with the least room of at least `size`."""
        node = size + self._leaves
        if not self._counts[node]:
            while node > 1 and (node & 1 or not self._counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._counts[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return self._bins[room].pop(), room


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """The indexes of `sizes` in each bin."""
    rooms, bins = RoomTree(capacity), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = rooms.take(sizes[i])
        if found is None:
            found = len(bins), capacity
            bins.append([])
        bins[found[0]].append(i)
        if found[1] > sizes[i]:
            rooms.put(found[0], found[1] - sizes[i])
    return bins


def packed_sequences(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, window: int = 4_000_000
) -> DataFrame:
    """All documents as rows of a matrix of token ids, `capacity` wide.

    A document is its ids followed by `end_id`; longer ones are cut into pieces
    that continue each other.  Every row has

    * `sequence_id`: unique, from the task and its running number,
    * `input_ids`, `position_ids`: `capacity` little-endian 32-bit integers;
      positions start again at 0 with each piece, and the unused end of a row
      is filled with `end_id` at position 0,
    * `cu_seqlens`: the cumulative lengths of the row's pieces, from 0,
    * `doc_ids`, `starts`: whose piece each is and where in the document's ids
      it begins.

    A task packs about `window` tokens at a time.  NULL and empty texts are the
    single id `end_id`; repeated and NULL ids are packed like others.  The
    tokenizer must be a byte-level one that attaches spaces to the next word.
    """
    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = pa.string() if doc_kind == "string" else pa.int64()
    names = ["sequence_id", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "starts"]
    end = np.array([end_id], dtype="<u4").tobytes()
    padding = end * capacity
    steps = np.arange(capacity, dtype="<i4").tobytes()

    def matrix(pieces: list[tuple[object, int, bytes]], first_id: int) -> Iterator[pa.RecordBatch]:
        bins = best_fit_decreasing([len(ids) // 4 for _, _, ids in pieces], capacity)
        for at in range(0, len(bins), 1024):
            rows = [[pieces[i] for i in own] for own in bins[at : at + 1024]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(first_id + at, first_id + at + len(rows)), pa.int64()),
                    pa.array([b"".join([*(ids for _, _, ids in row), padding[sum(len(ids) for _, _, ids in row) :]]) for row in rows]),
                    pa.array([b"".join(steps[: len(ids)] for _, _, ids in row).ljust(4 * capacity, b"\0") for row in rows]),
                    pa.array([np.cumsum([0, *(len(ids) // 4 for _, _, ids in row)]).tolist() for row in rows], pa.list_(pa.int32())),
                    pa.array([[doc_id for doc_id, _, _ in row] for row in rows], pa.list_(id_type)),
                    pa.array([[start for _, start, _ in row] for row in rows], pa.list_(pa.int64())),
                ],
                names,
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file, keeps_space=True)
        next_id = TaskContext.get().partitionId() << 33
        pieces, held = [], 0
        for batch in bounded_slices(batches, "text", 4_000_000):
            encoded = encoder.encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    pieces.append((doc_id, at // 4, ids[at : at + 4 * capacity]))
                held += len(ids) // 4
            if held >= window:
                for rows in matrix(pieces, next_id):
                    yield rows
                next_id = rows.column("sequence_id")[-1].as_py() + 1
                pieces, held = [], 0
        yield from matrix(pieces, next_id)

    return docs.select("doc_id", "text").mapInArrow(
        pack,
        "sequence_id long, input_ids binary, position_ids binary, cu_seqlens array<int>,"
        f" doc_ids array<{doc_kind}>, starts array<long>",
    )


def write_matrices(sequences: DataFrame, folder: str) -> None:
    """Write packed sequences as Parquet files; `folder` must be new."""
    sequences.write.parquet(folder)


def as_matrix(rows: pa.Array) -> np.ndarray:
    """A column of packed ids or positions as a matrix with a row for each sequence."""
    return np.stack([np.frombuffer(row, dtype="<i4") for row in rows.to_pylist()])
