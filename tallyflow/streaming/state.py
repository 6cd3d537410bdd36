"""Per-batch tables for ``foreachBatch`` jobs.

A job that keeps its own state writes, for micro-batch ``k``, one folder per
table: ``<root>/<table>/batch=<k>``. Batch ``k`` reads the newest complete
folder with a lower id, so re-running a batch after a failure rewrites the
same folder with the same content: replays change nothing. Spark's own
checkpoint keeps the read positions; these folders keep what the job adds.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FINAL = 2 ** 62  # batch id used for what is written once the input has ended


class BatchTables:
    """Tables versioned by micro-batch id under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[tuple[str, int]] = set()

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id}"

    def _complete_ids(self, table: str, newest_first: bool = False) -> Iterator[int]:
        """Ids of the complete versions of ``table``; each is looked at only when it is asked for."""
        hpath, fs = self._fs_path(f"{self.root}/{table}")
        if not fs.exists(hpath):
            return
        names = [status.getPath().getName() for status in fs.listStatus(hpath)]
        for i in sorted((int(name[len("batch="):]) for name in names if name.startswith("batch=")), reverse=newest_first):
            if fs.exists(self._fs_path(f"{self.path(table, i)}/_SUCCESS")[0]):
                yield i

    def batch_ids(self, table: str) -> list[int]:
        """Ids of the complete versions of ``table``, oldest first."""
        return list(self._complete_ids(table))

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(table, batch_id))
        self._written.add((table, batch_id))

    def read(self, table: str, batch_id: int, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table, batch_id))

    def drop_until(self, table: str, batch_id: int) -> None:
        """Remove the versions up to ``batch_id`` that this object wrote; those of earlier runs stay."""
        for name, i in sorted(self._written):
            if name == table and i <= batch_id:
                hpath, fs = self._fs_path(self.path(name, i))
                fs.delete(hpath, True)
                self._written.discard((name, i))

    def latest_before(self, table: str, batch_id: int, schema: StructType) -> DataFrame | None:
        """The newest version written by an earlier batch, or None."""
        newest = next((i for i in self._complete_ids(table, newest_first=True) if i < batch_id), None)
        return None if newest is None else self.read(table, newest, schema)

    def latest(self, table: str, schema: StructType) -> DataFrame | None:
        return self.latest_before(table, FINAL + 1, schema)

    def all_versions(self, table: str, schema: StructType) -> DataFrame:
        """Every complete version, with its batch id in column ``batch``."""
        return self.versions(table, self.batch_ids(table), schema)

    def versions(self, table: str, ids: list[int], schema: StructType) -> DataFrame:
        """The given versions, with their batch id in column ``batch``."""
        if not ids:
            return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("bigint"))
        paths = [self.path(table, i) for i in ids]
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch=(\d+)", 1).cast("bigint")
        return self.spark.read.schema(schema).parquet(*paths).withColumn("batch", batch)


def latest_rows(changelog: DataFrame, keys: list[str], batch: str = "batch") -> DataFrame:
    """Per key (null-safe), the row written by the newest batch."""
    values = [c for c in changelog.columns if c not in keys and c != batch]
    latest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(batch)).alias("_v"))
    return latest.select(*keys, *[F.col("_v." + v).alias(v) for v in values])


class KeyedLog:
    """A keyed table that each micro-batch changes a little.

    A batch writes only the rows it changed, whole, so what it writes depends on
    its changes and not on the table. Readers take the newest row of each key.
    Every ``merge_every`` batches the whole table is written once and reading starts
    there; versions no batch can need any more, also when it runs again, are removed.
    """

    def __init__(self, tables: BatchTables, name: str, schema: StructType, keys: list[str],
                 initial: DataFrame | None = None, merge_every: int = 20):
        self.tables, self.name, self.whole = tables, name, f"{name}-whole"
        self.schema, self.keys, self.merge_every = schema, keys, merge_every
        self.initial = tables.spark.createDataFrame([], schema) if initial is None else initial

    def _parts(self, batch_id: int) -> tuple[int | None, list[int]]:
        """What makes up the table before a batch: a whole version, if any, and later changes."""
        start = max((i for i in self.tables.batch_ids(self.whole) if i < batch_id), default=None)
        return start, [i for i in self.tables.batch_ids(self.name) if i < batch_id and (start is None or i > start)]

    def before(self, batch_id: int) -> DataFrame:
        """The table as all earlier batches left it."""
        start, ids = self._parts(batch_id)
        table = self.initial if start is None else self.tables.read(self.whole, start, self.schema)
        if not ids:
            return table
        changes = latest_rows(self.tables.versions(self.name, ids, self.schema), self.keys)
        old, new = table.alias("old"), changes.select(*self.keys).alias("new")
        same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
        return old.join(new, same, "left_anti").unionByName(changes)

    def now(self) -> DataFrame:
        return self.before(FINAL + 1)

    def write(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Note the rows a batch changed; returns them as written."""
        self.tables.write(changes.select(*self.schema.fieldNames()), self.name, batch_id)
        start, ids = self._parts(batch_id + 1)
        if len(ids) >= self.merge_every:
            self.tables.write(self.before(batch_id + 1), self.whole, batch_id)
            if start is not None:
                # This batch may run again and then starts from the version before this one.
                self.tables.drop_until(self.whole, start - 1)
                self.tables.drop_until(self.name, start)
        return self.tables.read(self.name, batch_id, self.schema)
