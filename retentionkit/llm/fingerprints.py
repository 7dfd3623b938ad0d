"""Document fingerprints from content-defined chunks.

A rolling gear hash over the UTF-8 bytes decides where chunks end, so an
insertion only changes the chunks around it.  The cut condition is strict
before the normal chunk size and loose after it, which keeps sizes close
together.  A fingerprint is the set of chunk digests with their lengths; the
length-weighted share of a text's chunks that another text holds measures how
much of it the other contains.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.columns import bounded_slices

LEAST, NORMAL, MOST = 16, 48, 255
_STRICT, _LOOSE = np.uint16(0xFE00), np.uint16(0xF000)
_GEAR = np.random.default_rng(20).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of `data` end."""
    gear = _GEAR[np.frombuffer(data, dtype=np.uint8)]
    for step in (1, 2, 4, 8):  # afterwards each value holds the last 16 bytes, the newest unshifted
        gear[step:] += gear[:-step] << np.uint16(step)
    strict = np.flatnonzero((gear & _STRICT) == 0).tolist()
    loose = np.flatnonzero((gear & _LOOSE) == 0).tolist()
    ends, start, size = [], 0, len(data)
    at_strict = at_loose = 0
    while size - start > LEAST:
        end = min(size, start + MOST)
        at_strict = bisect_left(strict, start + LEAST - 1, at_strict)
        if at_strict < len(strict) and strict[at_strict] < start + NORMAL:
            end = strict[at_strict] + 1
        else:
            at_loose = bisect_left(loose, start + NORMAL - 1, at_loose)
            if at_loose < len(loose) and loose[at_loose] < end:
                end = loose[at_loose] + 1
        ends.append(end)
        start = end
    if start < size:
        ends.append(size)
    return ends


def chunk_set(text: str) -> np.ndarray:
    """The distinct chunks of a text, sorted: a 40-bit digest above the length in 8 bits."""
    data = text.encode("utf-8", "surrogatepass")
    start, chunks = 0, set()
    digest = xxhash.xxh3_64_intdigest
    for end in chunk_ends(data):
        chunks.add(digest(data[start:end]) >> 24 << 8 | end - start)
        start = end
    return np.array(sorted(chunks), dtype=np.uint64)


def as_string(chunks: np.ndarray) -> str:
    """A chunk set as text, eight characters a chunk."""
    return base64.b64encode(chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_string(fingerprint: str) -> np.ndarray:
    """The chunk set that `as_string` wrote."""
    six = np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint8).reshape(-1, 6)
    return np.pad(six, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def containment(chunks: np.ndarray, other: np.ndarray) -> float:
    """The share of `chunks`, weighted by length, that `other` holds; 1 for two empty sets."""
    if not len(chunks):
        return float(not len(other))
    lengths = chunks & np.uint64(255)
    at = np.minimum(np.searchsorted(other, chunks), max(0, len(other) - 1))
    held = other[at] == chunks if len(other) else np.zeros(len(chunks), bool)
    return float(lengths[held].sum() / lengths.sum())


def _in_ranges(docs: DataFrame) -> DataFrame:
    """Documents in ranges of ids, each followed by the first document of the next range.

    Ids descend and wrap around from the lowest to the highest.  Adds `range`
    and `lead` (true for the row that only serves as the last one's successor).
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key"))
    keyed = keyed.withColumn("place", F.col("key").cast("double"))
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(keyed.approxQuantile("place", [i / n for i in range(1, n)], 0.2 / n))) or [0.0]
    splits = [-float("inf"), *cuts, float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(keyed)
    # one row per range
    heads = sorted((r.range, r.head) for r in ranged.groupBy("range").agg(F.max("key").alias("head")).collect())
    before = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    leads = F.broadcast(spark.createDataFrame(before, "key long, leads double"))
    own = F.struct("range", F.lit(False).alias("lead"))
    extra = F.struct(F.col("leads").alias("range"), F.lit(True).alias("lead"))
    copies = F.when(F.col("leads").isNull(), F.array(own)).otherwise(F.array(own, extra))
    rows = ranged.join(leads, "key", "left").select("doc_id", "text", "key", F.explode(copies).alias("at"))
    return rows.select("doc_id", "text", "key", "at.*")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it.

    The edited text ends in the beginning of the next document instead of its
    own last half: the last floor(n_chars / 2) characters give way to the first
    as many, or all, of the next document in descending order of `doc_id`; the
    first document follows the last.  Returns `doc_id`, `n_chars`,
    `edited_sha256`, `fingerprint`, `edited_fingerprint`, and how much of the
    document the edited text (`near_edited`) and the next document
    (`near_next`) contain.

    NULL texts are empty ones, and an empty text has an empty fingerprint.  A
    NULL id comes after all others; rows with one id follow each other in order
    of a hash of their texts.  A single document is its own successor.  Ids
    must be integers.
    """
    order = ["range", "lead", F.desc("key"), F.xxhash64("text")]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row that waits for its successor
        for batch in bounded_slices(batches, "text"):
            out = []
            for doc_id, text, at, lead in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                text = text or ""
                if last and last[0] == at and not last[1]:
                    chunks = chunk_set(text)
                    out.append(compare(*last[2:], text, chunks))
                elif not last or last[0] != at:
                    chunks = chunk_set(text)
                last = (at, lead, doc_id, text, chunks)
            yield pa.RecordBatch.from_pylist(out, schema=result)

    def compare(doc_id: int, text: str, chunks: np.ndarray, following: str, following_chunks: np.ndarray) -> dict:
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        edited_chunks = chunk_set(edited)
        return {
            "doc_id": doc_id,
            "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": as_string(chunks),
            "edited_fingerprint": as_string(edited_chunks),
            "near_edited": containment(chunks, edited_chunks),
            "near_next": containment(chunks, following_chunks),
        }

    result = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string())]
        + [("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    rows = _in_ranges(docs).repartition("range").sortWithinPartitions(*order).select("doc_id", "text", "range", "lead")
    return rows.select(F.col("doc_id").cast("long"), "text", "range", "lead").mapInArrow(
        walk,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )
