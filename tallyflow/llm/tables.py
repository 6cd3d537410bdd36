"""Helpers the corpus operators share: stored intermediates, shared files, batches of text."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: a lost executor re-reads the files instead of repeating
    the work that made them.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't use yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def share_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Give every executor a local copy of a small file; returns its name for ``SparkFiles``."""
    unique = f"{name}-{uuid.uuid4().hex[:12]}"
    path = posixpath.join(fresh_path(spark, name), unique)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return unique


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from training: a third of them, by id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as bytes; null counts as empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def slices(texts: list, size: int) -> Iterator[slice]:
    """Ranges of ``texts`` of about ``size`` characters each, at least one text."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def ranges(lengths: np.ndarray) -> np.ndarray:
    """``0..n-1`` for each n of ``lengths``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
