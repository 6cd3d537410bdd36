"""Session helpers: where jobs keep their checkpoints, state and outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own; a
    cluster must name a shared folder, because executors cannot see a
    machine-local one.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="tallyflow-")
    sc.setCheckpointDir(path)
    return path


# Folders handed out by ``fresh_path`` outside any scope, so they can be removed later.
_CREATED: list[str] = []
# Where ``fresh_path`` notes its folders: the innermost ``work_scope`` of this thread, or the list above.
_SCOPE: ContextVar[list[str]] = ContextVar("work_scope", default=_CREATED)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of one job."""
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _SCOPE.get().append(path)
    return path


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders made inside the block when it ends, and no others.

    For work whose results are written before the block ends, such as one
    micro-batch of a stream. Folders of other jobs in the process stay.
    """
    own: list[str] = []
    token = _SCOPE.set(own)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        _remove(spark, own)


def remove_work_folders(spark: SparkSession) -> int:
    """Delete the folders this process created with ``fresh_path`` outside any scope.

    Call it once no DataFrame reading them is needed any more. Returns how many
    were removed.
    """
    return _remove(spark, _CREATED)


def _remove(spark: SparkSession, paths: list[str]) -> int:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while paths:
        hpath = jvm.org.apache.hadoop.fs.Path(paths.pop())
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath) and fs.delete(hpath, True):
            removed += 1
    return removed


def default_blocks(spark: SparkSession) -> int:
    """Number of ordered blocks for two-level prefix computations."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any store works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through Hadoop's file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


__all__ = ["default_blocks", "fresh_path", "is_folder",
           "path_exists", "remove_work_folders", "work_dir", "work_scope"]
