"""File sinks: CSV that round-trips exactly, text reports, and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Quoted empty text is read back as this marker and turned into "" again, so
# that an empty string and a null (an empty unquoted field) stay distinct.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

# Shared options: RFC 4180 quoting, no trimming, microsecond UTC timestamps.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    # Text may hold line ends, so one task reads a file whole; large tables make more files, not larger ones.
    "maxRecordsPerFile": "1000000",
}


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df`` as CSV files into ``path``.

    A null is written as an empty field and empty text as ``""``.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back under ``schema``, exactly."""
    df = (spark.read.schema(schema).options(**CSV_OPTIONS)
          .option("multiLine", "true").option("nullValue", "")
          .option("emptyValue", _EMPTY_MARK).csv(path))
    return df.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])


def write_report(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write the column ``text`` of ``lines`` as plain text files, one report line each."""
    lines.select("text").write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table (a keyed result, a store version)."""
    df.write.mode(mode).parquet(path)
