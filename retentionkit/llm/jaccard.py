"""Exact Jaccard self-join of documents on word shingles, with sizes treated apart.

Two sets that link share a large subset.  For small sets all subsets of the
sizes in question are few, so they are enumerated: sets that link have one in
common.  For large sets they are too many.  Those are cut by hash into more
parts than linked sets can differ in, and an inverted list per part and content
brings together sets that agree in it.  The size where the join changes over is
the one up to which enumerating costs less than the lists.

Lists are scanned from the shortest: a set only looks at as many of its lists as
it takes to meet every partner at least once, and a set with too few shared
lists has no partner.  What meets forms candidate groups, in which every pair is
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentionkit.llm.columns import bounded_slices, matching, written
from retentionkit.llm.components import components
from retentionkit.llm.shingles import mixed, shingle_sets

#: An inverted list with the false meetings it brings, measured in enumerated subsets.
LIST_COST = 8
#: A comparison task holds about so many shingles and sets of a candidate group.
BLOCK_SHINGLES, BLOCK_SETS = 2_000_000, 1_000


@dataclass(frozen=True)
class SizePlan:
    """Which signatures a set of a given size has, for links of at least `percent` Jaccard similarity."""

    percent: int

    def dropped(self, size: int) -> int:
        """Elements of a set of `size` that a linked set may lack."""
        return size - -(-self.percent * size // 100)

    def differing(self, size: int) -> int:
        """Elements in only one of two linked sets, the smaller of at most `size`."""
        return size * (100 - self.percent) // self.percent

    @cached_property
    def small(self) -> int:
        """The largest size whose subsets cost less than its inverted lists."""
        size = 1
        while self._subsets(size + 1) <= LIST_COST * (self.differing(size + 1) + 1):
            size += 1
        return size

    def _subsets(self, size: int) -> int:
        return sum(comb(size, r) for r in range(self.dropped(size) + 1))

    @cached_property
    def limits(self) -> list[int]:
        """Upper sizes of the classes of large sets; partners are in the same class or the next."""
        limits = [-(-self.percent * (self.small + 1) // 100) - 1]
        while limits[-1] < 1 << 40:
            limits.append(max(limits[-1] + 1, -(-limits[-1] * 100 * 100 // self.percent**2)))
        return limits

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Groups of signatures, each with the number that a linked set shares at least."""
        size = len(shingles)
        spread = mixed(shingles, 1)
        if 0 < size <= self.small:
            total = spread.sum()
            keys = [
                (int(total) - sum(map(int, left_out)) + size - r) % (1 << 64)
                for r in range(self.dropped(size) + 1)
                for left_out in combinations(spread, r)
            ]
            yield 1, np.unique(mixed(np.array(keys, dtype=np.uint64), 2))
        at = int(np.searchsorted(self.limits, size))
        if at:
            yield self._parts(spread, at)
        if at > 1 and self.percent * size <= 100 * self.limits[at - 1]:
            yield self._parts(spread, at - 1)

    def _parts(self, spread: np.ndarray, at: int) -> tuple[int, np.ndarray]:
        differing = self.differing(self.limits[at])
        shared = max(1, -(-differing // 4))
        n = differing + shared
        part = (spread >> np.uint64(20)).astype(np.int64) % n
        # sums of 64-bit values, exact in two halves
        low = np.bincount(part, (spread & np.uint64(0xFFFFFFFF)).astype(np.float64), n).astype(np.uint64)
        high = np.bincount(part, (spread >> np.uint64(32)).astype(np.float64), n).astype(np.uint64)
        content = mixed(low + (high << np.uint64(32)), 3) + np.arange(n, dtype=np.uint64)
        filled = np.bincount(part, minlength=n) > 0
        empty = n - int(filled.sum())
        if empty >= shared:  # linked sets might agree in nothing but empty parts
            return 1, mixed(content, 100 + at)
        return shared - empty, mixed(content[filled], 100 + at)


def set_id(shingles: np.ndarray) -> int | None:
    """A number for a set of shingles, or None for the empty set."""
    return int(mixed(mixed(shingles, 4).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else None


def _sketches(docs: DataFrame, words: int, plan: SizePlan) -> DataFrame:
    """`doc_id`, `n_shingles`, `set_id` (NULL without shingles) and the signatures of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            sets = shingle_sets(pc.fill_null(batch.column("text"), ""), words)
            groups = [list(plan.signatures(s)) for s in sets]
            known = batch.column("doc_id").is_valid().to_pylist()
            ids = [set_id(s) if ok else None for ok, s in zip(known, sets, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.array([[n for n, _ in own] for own in groups], pa.list_(pa.int32())),
                    pa.array([[keys.view(np.int64) for _, keys in own] for own in groups], pa.list_(pa.list_(pa.int64()))),
                ],
                ["doc_id", "n_shingles", "set_id", "shared", "signatures"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {kind}, n_shingles long, set_id long, shared array<int>, signatures array<array<long>>"
    )


def _candidates(sets: DataFrame) -> DataFrame:
    """Edges between sets that may link, as few as connect them."""
    groups = sets.select("set_id", F.posexplode(F.arrays_zip("shared", "signatures")).alias("part", "own"))
    entries = groups.select("set_id", "part", "own.shared", F.explode("own.signatures").alias("signature"))
    lists = Window.partitionBy("signature")
    met = entries.select(
        "*", F.count("*").over(lists).alias("n"), F.min("set_id").over(lists).alias("first")
    ).where("n > 1")
    # at most as many entries per group as a set has parts
    own = met.groupBy("set_id", "part").agg(
        F.first("shared").alias("shared"), F.sort_array(F.collect_list(F.struct("n", "signature", "first"))).alias("lists")
    )
    scanned = own.where(F.size("lists") >= F.col("shared")).select(
        "set_id", F.explode(F.slice("lists", F.lit(1), F.size("lists") - F.col("shared") + 1)).alias("list")
    )
    return scanned.select(F.col("set_id").alias("a"), F.col("list.first").alias("b"))


def links_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets link, as a symmetric matrix with a false diagonal."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    new = np.append(True, elements[1:] != elements[:-1])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    column, owner = column[common], owner[common]
    column = np.cumsum(np.append(True, column[1:] != column[:-1])) - 1 if len(column) else column
    shared = np.zeros((n, n), dtype=np.float64)
    width = max(1, 8_000_000 // n)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((n, min(width, int(column[-1]) + 1 - low)), dtype=np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        shared += held @ held.T
    links = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(links, False)
    return links


def _roots(links: np.ndarray) -> np.ndarray:
    """The first row that each row is connected with."""
    roots = np.arange(len(links))
    while True:
        near = np.minimum(np.where(links, roots[None, :], len(links)).min(axis=1, initial=len(links)), roots)
        near = near[near]
        if (near == roots).all():
            return roots
        roots = near


def _compare(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare all sets of each unit of work exactly.

    A unit is a pair of blocks (`low`, `high`) of the group `root`; its rows
    lie together, with `set_id`, `block`, `copies` and a `text`.  Returns `a`,
    `b` (a set it is connected with) and `n_links`, the linked documents found
    for `a`.  Different blocks are counted here, a block within itself only
    where it is paired with itself.
    """

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        sets = shingle_sets(pa.array([row[6] for row in rows], pa.large_string()), words)
        # ids that several texts share bring rows of other sets along
        own = {row[3]: (row, s) for row, s in zip(rows, sets, strict=True) if set_id(s) == row[3]}
        rows, sets = [row for row, _ in own.values()], [s for _, s in own.values()]
        links = links_within(sets, percent)
        block = np.array([row[4] for row in rows])
        counted = links if rows[0][1] == rows[0][2] else links & (block[:, None] != block[None, :])
        ids = np.array([row[3] for row in rows])
        n_links = counted @ np.array([row[5] for row in rows], dtype=np.int64)
        linked = links.any(axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(ids[_roots(links)][linked]), pa.array(n_links[linked])], ["a", "b", "n_links"]
        )

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and held[0][:3] != row[:3]:
                    yield compare(held)
                    held = []
                held.append(row)
        if held:
            yield compare(held)

    return members.select("root", "low", "high", "set_id", "block", "copies", "text").mapInArrow(
        units, "a long, b long, n_links long"
    )


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents with their group of linked documents.

    Two documents link if their sets of distinct shingles of `words` words have
    a Jaccard similarity of at least `percent` hundredths; a document with
    fewer words has its whole sequence as one shingle.  Returns `doc_id`,
    `n_shingles`, `component_id` (the smallest `doc_id` reachable by links) and
    `n_links` (documents linked with this one directly, copies included).

    NULL and empty texts, and those of white space, have no shingles and link
    with nothing; neither do rows without an id, whose component is NULL.  Rows
    that repeat an id count as documents of their own.  Equal sets are joined
    once, however many documents have them.
    """
    sketches = written(_sketches(docs, words, SizePlan(percent)), "sketches")
    numbered = sketches.where("set_id IS NOT NULL").groupBy("set_id")
    groups = components(_candidates(numbered.agg(F.first("shared").alias("shared"), F.first("signatures").alias("signatures"))))
    sets = written(
        numbered.agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size")), "sets"
    )

    members = written(sets.join(groups.withColumnRenamed("node", "set_id"), "set_id"), "members")
    weight = F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)
    blocks = members.groupBy("root").agg(F.ceil(weight).cast("int").alias("blocks"))
    # a group of several blocks becomes a unit for each pair of them
    units = (
        members.join(blocks, "root")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    texts = matching(docs.select(F.col("doc_id").alias("least_id"), "text"), members, "least_id")
    unit = ["root", "low", "high"]
    placed = units.join(texts, "least_id").repartition(*unit).sortWithinPartitions(*unit)
    linked = written(_compare(placed, words, percent), "links")

    roots = components(linked).withColumnRenamed("node", "set_id")
    least = roots.join(sets, "set_id").groupBy("root").agg(F.min("least_id").alias("component_id"))
    n_links = linked.groupBy(F.col("a").alias("set_id")).agg(F.sum("n_links").alias("others"))
    joined = roots.join(least, "root").join(n_links, "set_id").drop("root")
    found = sets.join(joined, "set_id", "left").select(
        "set_id",
        F.coalesce("component_id", "least_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
    )
    return sketches.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` without near copies: of each group, one row with the smallest id.

    Rows without shingles or without an id stay.  Rows that repeat an id count
    as documents of their own.
    """
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return _without_copies(docs, docs, words, percent)
    # a number behind the id tells such rows apart; written, as it changes when computed again
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.monotonically_increasing_id().alias("at")))
    rows = written(docs.select(key.alias("doc_id"), F.struct("*").alias("row")), "rows")
    return _without_copies(rows, rows.select("doc_id", "row.text"), words, percent).select("row.*")


def _without_copies(rows: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    found = jaccard_components(texts, words, percent)
    return rows.join(found.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")
