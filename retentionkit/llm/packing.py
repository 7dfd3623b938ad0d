"""Packing whole documents into as few fixed-length token sequences as possible.

Only lengths matter for a packing, and there are at most `capacity` of them.
So the packing is worked out on a histogram of lengths, whose size does not
grow with the documents: groups of equal bins are filled at once, and the plan
says which ranks of each length go to which bins.  The pieces then look up
their place with joins.

The plan matches large items first.  An item above a third of the capacity
shares its bin with at most one other such item: from the longest on, each is
greedily matched with the longest that still fits beside it.  The smaller items
then fill the remaining gaps, longest first, each in the tightest gap that
takes it; new bins are opened when no gap does.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.llm.columns import bounded_slices, written
from retentionkit.llm.encoding import shared_encoder

SALTS = 64


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Bins for `counts` items of each length, as runs of equal places.

    A run (length, first rank, bins, first bin, offset) puts the items of that
    length with ranks first rank, first rank + 1, ... into consecutive bins, at
    the same offset in each.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    left = {length: n for length, n in counts.items() if n}
    ranks: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room -> groups of bins: (first, how many)
    rooms: list[int] = []  # the keys of gaps, sorted
    bins = 0

    def place(length: int, n: int, first_bin: int, offset: int) -> None:
        runs.append((length, ranks[length], n, first_bin, offset))
        ranks[length] += n
        left[length] -= n

    def add_gap(room: int, first_bin: int, n: int) -> None:
        if room and n:
            if room not in gaps:
                gaps[room] = []
                bisect.insort(rooms, room)
            gaps[room].append((first_bin, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        single = left[length] == 1
        fits = bisect.bisect_right(large, capacity - length)
        if single and fits == len(large):
            fits -= 1  # it cannot be its own mate
        mate = large[fits - 1] if fits else 0
        n = left[length] // 2 if mate == length else min(left[length], left[mate]) if mate else left[length]
        place(length, n, bins, 0)
        if mate:
            place(mate, n, bins, length)
        add_gap(capacity - length - mate, bins, n)
        bins += n
        large = [x for x in large if left[x]]

    for length in sorted((x for x, n in left.items() if n), reverse=True):
        while left[length]:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left[length] // (capacity // length))
                add_gap(capacity, bins, n)
                bins += n
                continue
            room = rooms[at]
            first_bin, n = gaps[room].pop()
            if not gaps[room]:
                del gaps[room], rooms[at]
            each = room // length
            filled = min(n, left[length] // each)
            if not filled:  # the last bin of this length is not filled up
                filled, each = 1, left[length]
            for k in range(each):
                place(length, filled, first_bin, capacity - room + k * length)
            add_gap(room - each * length, first_bin, filled)
            add_gap(room, first_bin + filled, n - filled)
    return runs


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece: `doc_id`, `piece`, `start`, `length`, `ids_crc32`.

    A document is its ids followed by `end_id`; those longer than `capacity`
    are cut into pieces of that length, and the last piece may be shorter.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file, keeps_space=False)
        end = np.array([end_id], dtype="<u4").tobytes()
        step = 4 * capacity
        for batch in bounded_slices(batches, "text", 4_000_000):
            row, piece, length, crc = [], [], [], []
            for i, ids in enumerate(encoder.encode(batch.column("text"))):
                ids += end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    row.append(i)
                    piece.append(k)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            piece = np.array(piece, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row, pa.int64())),
                    pa.array(piece),
                    pa.array(piece.astype(np.int64) * capacity),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_lengths(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` of 1 to `capacity`.

    `pieces` is read twice and must give the same rows each time, so pass a
    written table.  A rank within a length is counted in two steps, by a salt
    and within it, so that one very common length is spread over many tasks.
    """
    spark = pieces.sparkSession
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALTS)))
    # at most capacity x SALTS rows, however many pieces there are
    sizes = {(r.length, r.salt): r.n for r in salted.groupBy("length", "salt").agg(F.count("*").alias("n")).collect()}
    counts: dict[int, int] = defaultdict(int)
    before = []
    for (length, salt), n in sorted(sizes.items()):
        before.append((length, salt, counts[length]))
        counts[length] += n
    runs: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    for length, first_rank, n, first_bin, offset in plan_bins(counts, capacity):
        runs[length].append((first_rank, n, first_bin, offset))

    # a salt's ranks meet the runs that overlap them: equal keys, then a range within
    spans = []
    for length, salt, low in before:
        high = low + sizes[length, salt]
        firsts = [r[0] for r in runs[length]]
        for first, n, first_bin, offset in runs[length][bisect.bisect_right(firsts, low) - 1 :]:
            if first >= high:
                break
            a, b = max(first, low), min(first + n, high)
            spans.append((length, salt, a - low, b - low, first_bin + a - first, offset))
    names = ["length", "salt", "low", "high", "first_bin", "offset"]
    places = spark.createDataFrame(
        pd.DataFrame(spans, columns=names, dtype="int64"), "length long, salt long, low long, high long, first_bin long, offset long"
    )
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = salted.withColumn("rank", F.row_number().over(within) - F.lit(1))
    found = ranked.join(places, ["length", "salt"]).where("rank >= low AND rank < high")
    return found.select(
        *[pieces[c] for c in pieces.columns], (F.col("first_bin") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`
    and `offset`.  A NULL or empty text is the single id `end_id`.  Repeated
    and NULL ids are packed like any others; no documents give no sequences.
    `tokenizer_file` must be readable on the executors, and the tokenizer must
    drop white space.
    """
    pieces = written(token_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    return pack_lengths(pieces, capacity)
