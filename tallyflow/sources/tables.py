"""Reading a named table from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.session import is_folder, path_exists
from tallyflow.sources.events import check_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, under a declared schema when given."""
    path = table_path(folder, name)
    if schema is None:
        return spark.read.parquet(path)
    check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's files as a stream.

    The table is the file ``<name>.parquet`` in ``folder``, or a folder of files
    named ``<name>.parquet`` or ``<name>``. A missing table is an error. All files
    present are one micro-batch unless ``max_files_per_trigger`` is given; give it
    only where files follow each other in arrival order.
    """
    path = table_path(folder, name)
    whole = next((p for p in (path, f"{folder.rstrip('/')}/{name}") if is_folder(spark, p)), None)
    if whole is None and not path_exists(spark, path):
        raise FileNotFoundError(f"no table {name} in {folder}")
    check_schema(spark, whole or path, schema)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if whole:
        return reader.parquet(whole)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
