"""Shared pieces of the operators: batches of bounded size and scratch tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.sources.workspace import fresh_path

#: Bits that `matching` marks ids in: 8 MB.
MARKS = 1 << 26


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    The table replaces the lineage: a lost executor costs a reread, not a
    recomputation, and several readers share one computation.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def matching(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows of `rows` whose `column` occurs in `ids`, and few others.

    Put before a join with `ids`, it saves wide rows that match nothing from being
    shuffled.  Ids are marked by hash in a bitmap of fixed size, which every task
    gets; the more ids there are, the more other rows pass.
    """
    mark = F.pmod(F.xxhash64(column), F.lit(MARKS))
    bucket, position = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    marks = ids.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.substring("_bits", (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), bucket == F.col("_bucket")).where(marked).drop("_bucket", "_bits")


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that `column` holds about `limit` bytes at most, or one row."""
    for batch in batches:
        texts = batch.column(column)
        average = texts.nbytes / max(1, len(texts))
        if texts.nbytes <= limit:
            if len(texts):
                yield batch
            continue
        sizes = pc.binary_length(texts).fill_null(0).to_pylist() if average else []
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        yield batch.slice(start)


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without NULLs cut at every space: the distinct words, the number of each word in
    order, and where each text's words begin (and the last's end)."""
    cut = pc.split_pattern(texts, " ")
    words = cut.flatten().dictionary_encode()
    ends = np.append(0, np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False))).astype(np.int64)
    return words.dictionary, words.indices.to_numpy(zero_copy_only=False), ends


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Like :func:`cut_words`, with the distinct words as a list."""
    words, at, ends = cut_words(texts)
    return words.to_pylist(), at, ends
