"""Near copies from similarity sketches with a value in every place.

A sketch has a fixed number of bins.  In each round, every shingle of a set is
hashed to a bin and a value, and a bin keeps the least value of the first round
that reaches it.  Rounds go on until no bin is empty; the last ones send every
shingle to one given bin each, so that even a single shingle fills them all.  A
large set is done after a round or two, and two sets agree in a bin with the
probability of their Jaccard similarity, in all bins nearly as if these were
independent.

Sketches are cut into bands.  Sets that agree in a whole band are candidates,
and candidates are confirmed on their full sets.  Two sets of exactly the wanted
similarity of four fifths have no band in common once in three million times;
the more alike they are, the more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentionkit.llm.columns import bounded_slices, matching, written
from retentionkit.llm.components import components
from retentionkit.llm.jaccard import BLOCK_SETS, BLOCK_SHINGLES, links_within, set_id
from retentionkit.llm.shingles import mixed, shingle_sets

BANDS, ROWS = 64, 7
#: A large group's sets are first compared with about so many of its sets.
HUBS = 20
_VALUE = np.uint64((1 << 48) - 1)


def sketches(sets: list[np.ndarray], bins: int = BANDS * ROWS) -> np.ndarray:
    """One row per set of 64-bit hashes, none of them empty: the value of each bin."""
    held = np.full((len(sets), bins), np.iinfo(np.uint64).max)
    flat = held.reshape(-1)
    elements = np.concatenate([np.zeros(0, np.uint64), *sets])
    first_bin = np.repeat(np.arange(len(sets)) * bins, [len(s) for s in sets])
    for i in range(2 * bins):
        hashes = mixed(elements, 11 + i)
        own = (hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if i < bins else np.full(len(elements), i - bins)
        # values grow from round to round, so the least one is of the first round that reached the bin
        np.minimum.at(flat, first_bin + own.astype(np.int64), np.uint64(i << 48) + (mixed(hashes) & _VALUE))
        unfilled = (held == np.iinfo(np.uint64).max).any(axis=1)[first_bin // bins]
        elements, first_bin = elements[unfilled], first_bin[unfilled]
        if not len(elements):
            break
    return held


def band_keys(held: np.ndarray) -> np.ndarray:
    """A hash of each band of each sketch."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(held), 1))
    for row in range(ROWS):
        keys = mixed(keys + held[:, row::ROWS])
    return keys.view(np.int64)


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """`doc_id`, `n_shingles`, `set_id` (NULL without shingles or id) and the band keys of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            sets = shingle_sets(pc.fill_null(batch.column("text"), ""), words)
            known = batch.column("doc_id").is_valid().to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_id(s) if ok else None for ok, s in zip(known, sets, strict=True)], pa.int64()),
                    pa.array(list(band_keys(sketches(sets))), pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n_shingles long, set_id long, bands array<long>")


def shared_keys(ids: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys, each with the id of a set that has it, that connect sets as their bands do.

    Of the sets that have a band in common, only the first keeps it.  The others
    share a key of their own with that set, once for all such bands.
    """
    ids, at = np.unique(ids, return_index=True)
    keys, first, entry = np.unique(bands[at], return_index=True, return_inverse=True)
    leader = first // BANDS
    pairs = np.unique(leader[entry.reshape(-1)] * len(ids) + np.repeat(np.arange(len(ids)), BANDS))
    led_by, member = pairs // len(ids), pairs % len(ids)
    followed = np.unique(led_by[led_by != member])
    led_by, member = np.append(led_by[led_by != member], followed), np.append(member[led_by != member], followed)
    # other batches have other keys for the same set, so that none of them becomes very frequent
    own_keys = mixed(ids.view(np.uint64) + mixed(ids.view(np.uint64).sum(keepdims=True))).view(np.int64)
    return np.append(keys, own_keys[led_by]), np.append(ids[leader], ids[member])


def _candidates(sketched: DataFrame) -> DataFrame:
    """Edges that connect all sets with a band in common."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids, bands = batch.column("set_id").to_numpy(), batch.column("bands").flatten().to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in shared_keys(ids, bands.reshape(-1, BANDS))], ["key", "a"])

    entries = sketched.where("set_id IS NOT NULL").select("set_id", "bands").mapInArrow(reduce, "key long, a long")
    return entries.select("a", F.min("a").over(Window.partitionBy("key")).alias("b")).where("a != b")


def connected(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    firsts = np.arange(len(links))
    for start in range(len(links)):
        if firsts[start] < start:
            continue
        reached = links[start].copy()
        while True:
            further = reached | links[reached].any(axis=0)
            if (further == reached).all():
                break
            reached = further
        firsts[reached] = np.minimum(firsts[reached], start)
    return firsts


def _confirmed(units: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (`a`, `b`) that connect the linked sets of every unit (`root`, `part`, `block`).

    All sets of a unit are compared exactly.  `units` has a `set_id` and the
    `least_id` of a document with that set.
    """
    key = ["root", "part", "block"]
    units = written(units.select(*key, "set_id", "least_id"), "units")
    texts = matching(texts, units, "least_id")
    placed = units.join(texts, "least_id").repartition(*key).sortWithinPartitions(*key).select(*key, "set_id", "text")

    def compare(rows: dict[int, str]) -> pa.RecordBatch:
        sets = shingle_sets(pa.array(rows.values(), pa.large_string()), words)
        links = links_within(sets, percent)
        ids, linked = np.array(list(rows)), links.any(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[connected(links)][linked])], ["a", "b"])

    def unit_by_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, rows = None, {}
        for batch in batches:
            for *this, own, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if this != unit:
                    if len(rows) > 1:
                        yield compare(rows)
                    unit, rows = this, {}
                # ids that several texts share bring texts of other sets along
                if own not in rows and set_id(shingle_sets(pa.array([text]), words)[0]) == own:
                    rows[own] = text
        if len(rows) > 1:
            yield compare(rows)

    return placed.mapInArrow(unit_by_unit, "a long, b long")


def _links(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges that connect all linked sets of each candidate group (`root`).

    A group that fits in a block is compared at once.  A larger one is cut into
    blocks, each compared within itself and with a few hubs of the group, which
    connects nearly all sets that belong together.  Only those left outside the
    group's largest part are then compared with every block.
    """
    weight = F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)
    groups = members.groupBy("root").agg(F.ceil(weight).cast("int").alias("blocks"), F.count("*").alias("n"))
    spread = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = written(members.join(groups, "root").withColumn("own_block", spread), "groups")
    is_hub = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("n")) < HUBS)
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = placed.withColumns({"part": F.lit(-1), "block": F.explode(F.when(is_hub, all_blocks).otherwise(F.array("own_block")))})
    linked = written(_confirmed(first, texts, words, percent), "links")

    large = placed.where("blocks > 1")
    if large.isEmpty():
        return linked
    labels = components(linked).withColumnsRenamed({"node": "set_id", "root": "label"})
    labelled = large.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    parts = labelled.groupBy("root", "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    largest = parts.groupBy("root").agg(
        F.max_by("label", "n").alias("main"),
        (F.sum("n") - F.max("n")).alias("n_left"),
        (F.sum("size") - F.max_by("size", "n")).alias("size_left"),
    )
    n_parts = F.ceil(F.greatest(F.col("n_left") / BLOCK_SETS, F.col("size_left") / BLOCK_SHINGLES)).cast("int")
    open_groups = largest.where("n_left > 0").select("root", "main", n_parts.alias("parts"))
    left = labelled.join(open_groups, "root").withColumn("own_part", F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("parts")).cast("int"))
    columns = ["root", "part", "block", "set_id", "least_id"]
    rest = left.where("label != main").withColumns({"part": F.col("own_part"), "block": F.explode(all_blocks)})
    others = left.withColumns({"part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "block": F.col("own_block")})
    return linked.unionAll(written(_confirmed(rest.select(*columns).unionAll(others.select(*columns)), texts, words, percent), "links"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents with their group of near copies, and whether each is the one to keep.

    Two documents link if their sets of distinct shingles of `words` words have
    a Jaccard similarity of at least `percent` hundredths; a document with fewer
    words has its whole sequence as one shingle.  Returns `doc_id`, `n_shingles`,
    `component_id` (the smallest `doc_id` reachable by links) and `kept` (that is
    its own).

    NULL and empty texts, and those of white space, have no shingles, link with
    nothing and are kept; so are rows without an id, whose component is NULL.
    Rows that repeat an id count as documents of their own.  Equal sets are
    compared once, however many documents have them.
    """
    sketched = written(_sketched(docs, words), "sketches")
    groups = components(_candidates(sketched)).withColumnRenamed("node", "set_id")
    sets = sketched.where("set_id IS NOT NULL").groupBy("set_id")
    sizes = written(sets.agg(F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("size")), "sets")
    texts = docs.select(F.col("doc_id").alias("least_id"), "text")
    links = _links(sizes.join(groups, "set_id"), texts, words, percent)

    roots = components(links).withColumnRenamed("node", "set_id")
    least = roots.join(sizes, "set_id").groupBy("root").agg(F.min("least_id").alias("group_id"))
    grouped = sizes.join(roots.join(least, "root"), "set_id", "left").select("set_id", F.coalesce("group_id", "least_id").alias("component_id"))
    found = sketched.select("doc_id", "n_shingles", "set_id").join(grouped, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
