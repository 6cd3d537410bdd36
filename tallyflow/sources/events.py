"""Production events: the one record every totals and window job consumes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.schemas import EVENTS


class SchemaMismatch(ValueError):
    """The stored data does not fit the declared schema."""


def _compatible(found, wanted) -> bool:
    if isinstance(wanted, StructType):
        return isinstance(found, StructType) and all(
            f.name in found.fieldNames() and _compatible(found[f.name].dataType, f.dataType)
            for f in wanted.fields)
    if wanted.typeName() == "timestamp":
        return found.typeName() in ("timestamp", "timestamp_ntz")
    return found == wanted


def check_schema(spark: SparkSession, path: str, schema: StructType,
                 fmt: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Compare a file's own schema (read from its footer, no rows) with ``schema``.

    Raises ``SchemaMismatch`` naming every declared column that is missing or
    has another type, before any row is read.
    """
    found = spark.read.format(fmt).options(**dict(options or {})).load(path).schema
    bad = []
    for field in schema.fields:
        if field.name not in found.fieldNames():
            bad.append(f"{field.name}: missing")
        elif not _compatible(found[field.name].dataType, field.dataType):
            bad.append(f"{field.name}: {found[field.name].dataType.simpleString()}"
                       f" is not {field.dataType.simpleString()}")
    if bad:
        raise SchemaMismatch(f"{path} does not fit the declared schema: " + "; ".join(bad))


def map_events(df: DataFrame, mapping: Mapping[str, Column | str] | None = None) -> DataFrame:
    """Project any table onto the event record.

    ``mapping`` gives, per event column, the source column or expression; by
    default the columns are taken by name. Values are cast to the declared
    types, so the result always has exactly the event schema.
    """
    mapping = dict(mapping or {})
    cols = []
    for field in EVENTS.fields:
        src = mapping.get(field.name, field.name)
        col = F.col(src) if isinstance(src, str) else src
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_events(spark: SparkSession, path: str, *, stream: bool = False,
                fmt: str = "parquet", options: Mapping[str, str] | None = None,
                mapping: Mapping[str, Column | str] | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read production events from a table or as a stream of its files.

    The declared schema (seq, ts, arrival_ts, product_id, line_id, qty) is
    checked against the stored schema first; nothing is inferred and every
    row is returned unchanged, replays and nulls included.
    """
    options = dict(options or {})
    if mapping is None:
        check_schema(spark, path, EVENTS, fmt, options)
        reader = spark.readStream if stream else spark.read
        reader = reader.format(fmt).schema(EVENTS).options(**options)
        if stream and max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return reader.load(path)
    reader = spark.readStream if stream else spark.read
    df = reader.format(fmt).options(**options).load(path)
    return map_events(df, mapping)
