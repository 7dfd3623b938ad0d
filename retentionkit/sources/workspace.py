"""Where jobs keep the files they publish or use to cut lineage.

Jobs write only below the shared folder that the cluster names in
``spark.checkpoint.dir``: on a cluster that is durable storage every executor
can reach, so a written table or a checkpoint survives the loss of any
executor.  The library never invents a machine-local folder; when the setting
is missing it raises and the caller must configure it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_WHOLE = "-whole"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs that publish"
        )
    # Make sure RDD checkpoints land in the same place.
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``shared_path(spark, "warehouse", "dim_customer")``."""
    return "/".join([shared_root(spark), "retentionkit", *[p.strip("/") for p in parts]])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared folder (one per call)."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run.

    Only for scratch folders obtained from :func:`fresh_path`; never call it on
    a path that came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def location_key(tables_dir: str) -> str:
    """A folder name that identifies an input folder, for per-input published outputs.

    Its readable end is followed by a digest of the whole path, so two folders
    never share a name.
    """
    path = tables_dir.rstrip("/")
    readable = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in path[-40:].strip("/"))
    return f"{readable or 'tables'}-{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def _version_folders(spark: SparkSession, location: str, marker: str = "") -> list[str]:
    """The folders of versions below ``location`` that hold ``marker``, in the order of their numbers."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(location)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, f"v[0-9]*{marker}")) or []
    paths = [status.getPath().getParent() if marker else status.getPath() for status in found]
    return sorted(path.toString() for path in paths)


def next_version(spark: SparkSession, location: str) -> int:
    """A number above that of every version below ``location``, unfinished ones included."""
    folders = _version_folders(spark, location)
    return int(folders[-1].rsplit("/", 1)[1][1:].split("-")[0]) + 1 if folders else 1


@contextmanager
def _open_folders(spark: SparkSession, number: int) -> Iterator[None]:
    """Let a task keep the files of several partition folders open, instead of sorting (and spilling) all rows by folder first."""
    before = spark.conf.get(_OPEN_FILES, None)
    spark.conf.set(_OPEN_FILES, str(number))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES)
        else:
            spark.conf.set(_OPEN_FILES, before)


def write_version(df: DataFrame, location: str, whole: bool = False, partition_by: Sequence[str] = (), open_folders: int = 32) -> str:
    """Write ``df`` as the newest version below ``location`` and return its folder.

    ``whole`` marks a version that replaces the earlier ones of a log.  A task writes
    to up to ``open_folders`` partition folders at once, and sorts its rows if there are more.

    A version counts once its success marker exists, which Spark creates last,
    so readers see the old version or the new one and never a part.  Earlier
    versions stay, and so do results that still read them.  Versions are numbered
    from the highest one there, so their order doesn't depend on any clock.
    """
    number = next_version(df.sparkSession, location)
    folder = f"{location.rstrip('/')}/v{number:020d}-{uuid.uuid4().hex[:8]}{_WHOLE if whole else ''}"
    with _open_folders(df.sparkSession, open_folders):
        df.write.partitionBy(*partition_by).parquet(folder)
    return folder


def versions(spark: SparkSession, location: str) -> list[str]:
    """The complete versions below ``location``, oldest first, from the last whole one on."""
    folders = _version_folders(spark, location, "/_SUCCESS")
    last_whole = max((i for i, folder in enumerate(folders) if folder.endswith(_WHOLE)), default=0)
    return folders[last_whole:]
