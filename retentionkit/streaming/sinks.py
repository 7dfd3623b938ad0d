"""Idempotent micro-batch sinks.

A micro-batch may be replayed after a failure, so every sink here writes in
a way that a replay simply repeats: a small complete result becomes the newest
version of its folder.  (The mart job merges into its store, which is idempotent
in itself.)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retentionkit.sources.workspace import remove_own_folder, versions, write_version

#: Results of earlier micro-batches that are kept for those still reading them.
KEPT = 5


def replace_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function making the batch the newest version in ``folder`` (complete-mode results).

    Readers see the previous result until the new one is complete.  Of the
    versions that this function wrote, the last few stay.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        written.append(write_version(batch, folder))
        while len(written) > KEPT:
            remove_own_folder(batch.sparkSession, written.pop(0))

    return write


def latest_result(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """What the last complete micro-batch wrote to ``folder``; no rows before the first."""
    found = versions(spark, folder)
    return spark.read.schema(schema).parquet(found[-1]) if found else spark.createDataFrame([], schema)
