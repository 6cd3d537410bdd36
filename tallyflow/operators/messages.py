"""Output messages: tolerant parsing, rejects, feed health and product totals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyflow.functions.messages import message_fields, parse_message


def parse_messages(records: DataFrame) -> DataFrame:
    """Every record, dirty ones included: partition, offset, productId, count, is_valid."""
    fields = message_fields(F.col("value").cast("string"))
    return records.select("partition", "offset",
                          fields["productId"].alias("productId"),
                          fields["count"].alias("count"),
                          fields["is_valid"].alias("is_valid"))


def classify(records: DataFrame) -> DataFrame:
    """Records with their raw text and parsed fields side by side."""
    raw = F.col("value").cast("string")
    fields = message_fields(raw)
    return records.select("*", raw.alias("raw_value"),
                          fields["productId"].alias("productId"),
                          fields["count"].alias("count"),
                          fields["is_valid"].alias("is_valid"))


def counted(classified: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The same rows; counts of valid and dirty ones are taken as they pass.

    A filter on the parse's result placed above the counts stays there. Spark would
    otherwise push it below the parse and parse every value several times.
    """
    valid = F.col("is_valid")
    return classified.observe(observation or f"messages-{uuid.uuid4().hex}", F.count(F.when(valid, 1)).alias("valid"),
                              F.count(F.when(~valid, 1)).alias("dirty"))


def valid_messages(classified: DataFrame) -> DataFrame:
    """The clean rows passed on: partition, offset, productId, count."""
    return counted(classified).where(F.col("is_valid")).select("partition", "offset", "productId", "count")


def rejected_messages(classified: DataFrame) -> DataFrame:
    """The dirty rows set aside, keeping the raw text as sent."""
    return counted(classified).where(~F.col("is_valid")).select("partition", "offset", "raw_value")


def split_messages(classified: DataFrame, path: str) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Write clean and dirty rows apart under ``path``, reading and parsing each record once.

    Returns the clean rows, the dirty rows with their raw text, and how many there
    are of each (``valid``, ``dirty``).
    """
    spark, observation = classified.sparkSession, Observation()
    raw = F.when(~F.col("is_valid"), F.col("raw_value")).alias("raw_value")
    rows = counted(classified, observation).select("partition", "offset", "productId", "count", raw, "is_valid")
    rows.write.partitionBy("is_valid").parquet(path)
    # Each reader below lists one of the two folders only.
    written = spark.read.schema(rows.schema).parquet(path)
    return (written.where("is_valid").select("partition", "offset", "productId", "count"),
            written.where("NOT is_valid").select("partition", "offset", "raw_value"), observation.get)


def feed_health(classified: DataFrame) -> DataFrame:
    """Per partition: records, dirty records and the offset range read."""
    return (classified.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(~F.col("is_valid"), 1)).alias("dirty"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def valid_totals(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Per key (null is a key): number of valid messages and their 64-bit count total.

    Dirty records are counted out inside the aggregate rather than filtered
    first: a filter on the parse result would be pushed under the parse and
    make Spark parse every value several times.
    """
    valid = F.col("is_valid")
    return (classified.groupBy(*keys)
            .agg(F.count(F.when(valid, F.lit(1))).alias("messages"),
                 F.sum(F.when(valid, F.col("count").cast("bigint"))).alias("total"))
            .where(F.col("messages") > 0))


def product_totals(classified: DataFrame) -> DataFrame:
    """Per productId among valid messages: message count and 64-bit count total."""
    return valid_totals(classified, ["productId"])


def envelope(records: DataFrame) -> DataFrame:
    """The parsed value (null when dirty) beside the record's offset, topic and partition."""
    return records.select(
        parse_message(F.col("value").cast("string")).alias("value"),
        F.struct("offset", "topic", "partition").alias("metadata"))
