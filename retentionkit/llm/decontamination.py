"""Finding short test items inside long documents.

Test items are partitioned by size.  For each size class every document is cut
into half-overlapping blocks about twice as long as the items, so an item that
hides anywhere in a long document fills a good part of one block.  MinHashes of
blocks and items then meet with high probability, and every meeting is checked:
the item counts as leaked if the whole document holds enough of its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from retentionkit.llm.columns import bounded_slices
from retentionkit.llm.shingles import shingle_hashes

#: With this many hashes, an item that is a fifth of its block is missed once in a million times.
HASHES = 64
_MULTIPLIERS = np.random.default_rng(7).integers(1 << 31, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)


def _blocks(ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of up to `length` entries: whose each is, where it starts, and where each text's blocks end."""
    cuts = -(-np.diff(ends) // length)
    upto = np.append(0, np.cumsum(cuts))
    text = np.repeat(np.arange(len(cuts)), cuts)
    return text, np.repeat(ends[:-1] - upto[:-1] * length, cuts) + np.arange(len(text)) * length, upto


@dataclass(frozen=True)
class SizeClass:
    """Items of up to `length` shingles: their MinHashes, sorted for each hash, and whose they are."""

    length: int
    minima: np.ndarray
    items: np.ndarray
    #: For each hash, which low bits occur in its minima.
    low_bits: np.ndarray

    @classmethod
    def build(cls, length: int, own: np.ndarray, sets: list[np.ndarray]) -> SizeClass:
        least = np.array([[(sets[i].astype(np.uint32) * m).min() for i in own.tolist()] for m in _MULTIPLIERS])
        order = np.argsort(least, axis=1, kind="stable")
        low_bits = np.zeros((HASHES, 1 << (4 * len(own)).bit_length()), dtype=bool)
        np.put_along_axis(low_bits, (least & np.uint32(low_bits.shape[1] - 1)).astype(np.int64), True, 1)
        return cls(length, np.take_along_axis(least, order, 1), own[order], low_bits)

    def meetings(self, k: int, least: np.ndarray) -> Iterator[tuple[int, int]]:
        """(place in `least`, item) wherever an item has the same MinHash."""
        likely = np.flatnonzero(self.low_bits[k][least & np.uint32(self.low_bits.shape[1] - 1)])
        low, high = (np.searchsorted(self.minima[k], least[likely], side) for side in ("left", "right"))
        met = np.flatnonzero(low < high)
        for at, a, b in zip(likely[met].tolist(), low[met].tolist(), high[met].tolist(), strict=True):
            for item in self.items[k, a:b].tolist():
                yield at, item


@dataclass(frozen=True)
class ItemBlock:
    """A bounded part of the test items, ready to be searched for."""

    ids: list
    sets: list[np.ndarray]
    classes: list[SizeClass]
    keys: np.ndarray
    owners: np.ndarray
    words: int
    percent: int

    @classmethod
    def build(cls, ids: list, texts: list[str], words: int, percent: int) -> ItemBlock:
        shingles, ends = shingle_hashes(pa.array(texts, pa.string()), words)
        lengths = np.diff(ends)
        classes = []
        sets = [np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        different = np.array([len(s) for s in sets])
        # few of a repetitive item's shingles differ, so they are a small part of a block of its size
        repetitive = 4 * different < 3 * lengths
        for power in sorted({int(n - 1).bit_length() for n in lengths[~repetitive].tolist() if n}):
            own = np.flatnonzero(~repetitive & (lengths > (1 << power) >> 1) & (lengths <= 1 << power))
            classes.append(SizeClass.build(1 << power, own, sets))
        # a text that holds enough of an item holds one of any shingles that outnumber those it may lack
        needed = [(i, sets[i][: (100 - percent) * len(sets[i]) // 100 + 1]) for i in np.flatnonzero(repetitive).tolist()]
        keys = np.concatenate([np.zeros(0, np.uint64), *(own for _, own in needed)])
        owners = np.repeat([i for i, _ in needed], [len(own) for _, own in needed]).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        return cls(ids, sets, classes, keys[order], owners[order], words, percent)

    def repetitive_candidates(self, shingles: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (text, item) with one of the shingles by which a repetitive item is looked up."""
        if not len(self.keys) or not len(shingles):
            return set()
        at = np.searchsorted(self.keys, shingles)
        met = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == shingles)
        text = np.searchsorted(ends, met, side="right") - 1
        pairs = np.unique(np.stack([text, at[met], np.searchsorted(self.keys, shingles[met], side="right")]), axis=1)
        return {(text, item) for text, low, high in pairs.T.tolist() for item in self.owners[low:high].tolist()}

    def candidates(self, shingles: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (text, item) with a common MinHash in two neighbouring blocks of the text."""
        levels, length = [], 1
        for c in self.classes:  # the blocks of each class are made up of those of the class before
            text, first, ends = _blocks(ends, c.length // length)
            levels.append((c, text, first, text[1:] == text[:-1]))
            length = c.length
        found: set[tuple[int, int]] = set()
        if not len(shingles):
            return found
        shingles = shingles.astype(np.uint32)
        for k, multiplier in enumerate(_MULTIPLIERS):
            least = shingles * multiplier
            for c, text, first, joined in levels:
                least = np.minimum.reduceat(least, first)
                pairs = least.copy()
                np.minimum(pairs[:-1], least[1:], out=pairs[:-1], where=joined)
                found.update((int(text[at]), item) for at, item in c.meetings(k, pairs))
        return found

    def search(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """(text, item, share of the item's shingles in the text) for each leaked item."""
        shingles, ends = shingle_hashes(pc.fill_null(texts, ""), self.words)
        leaks = []
        for text, item in sorted(self.candidates(shingles, ends) | self.repetitive_candidates(shingles, ends)):
            held = np.isin(self.sets[item], shingles[ends[text] : ends[text + 1]]).sum()
            if 100 * held >= self.percent * len(self.sets[item]):
                leaks.append((text, item, held / len(self.sets[item])))
        return leaks


def item_blocks(items: DataFrame, words: int, percent: int, block_bytes: int = 16_000_000) -> Iterator[ItemBlock]:
    """The distinct items with a text, in blocks of about `block_bytes` of text."""
    ids, texts, held = [], [], 0
    for item_id, text in items.select("item_id", "text").where("text IS NOT NULL").distinct().toLocalIterator():
        if texts and held + len(text) > block_bytes:
            yield ItemBlock.build(ids, texts, words, percent)
            ids, texts, held = [], [], 0
        ids.append(item_id)
        texts.append(text)
        held += len(text)
    if texts:
        yield ItemBlock.build(ids, texts, words, percent)


def find_leaks(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents that hold test items: `doc_id`, `item_id` and `containment`.

    An item has leaked into a document if the whole document holds at least
    `percent` of the item's distinct shingles of `words` words; `containment`
    is that share.  Items are searched for in blocks of bounded size, each in
    one pass over the documents.  NULL and empty texts hold and are nothing; an
    item of fewer than `words` words is only found as a whole document.
    Repeated documents have a row each, repeated items one.
    """
    spark = docs.sparkSession
    kinds = docs.schema["doc_id"].dataType, items.schema["item_id"].dataType
    schema = f"doc_id {kinds[0].simpleString()}, item_id {kinds[1].simpleString()}, containment double"

    def search(block) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bounded_slices(batches, "text"):
                leaks = shared.value.search(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([text for text, _, _ in leaks], pa.int64())),
                        pa.array([shared.value.ids[item] for _, item, _ in leaks], id_type),
                        pa.array([share for _, _, share in leaks], pa.float64()),
                    ],
                    ["doc_id", "item_id", "containment"],
                )

        return docs.select("doc_id", "text").mapInArrow(found, schema)

    id_type = pa.string() if kinds[1].simpleString() == "string" else pa.int64()
    parts = [search(block) for block in item_blocks(items, words, percent)]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def without_leaks(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` into which no test item has leaked, all columns as they are."""
    spark = docs.sparkSession

    def clean(docs: DataFrame, block: ItemBlock) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bounded_slices(batches, "text"):
                keep = np.ones(len(batch), dtype=bool)
                keep[[text for text, _, _ in shared.value.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        return docs.mapInArrow(kept, docs.schema)

    return reduce(clean, item_blocks(items, words, percent), docs)
