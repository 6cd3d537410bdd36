"""Publishing to a topic.

With ``brokers`` rows go to Kafka through Spark's ``kafka`` sink. Without,
the topic is a folder of Parquet files holding Kafka's record columns, which
``sources.topics.read_topic`` reads back; tests and offline runs use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def publish(df: DataFrame, topic: str, *, value: Column | str = "value",
            key: Column | str | None = None, timestamp: Column | str | None = None,
            brokers: str | None = None, path: str | None = None, mode: str = "append",
            first_offset: int = 0) -> None:
    """Publish each row once as a record of ``topic``.

    ``value`` (text or bytes) is the record value and ``key`` its key (none:
    unkeyed). ``timestamp`` is the record time. Kafka's Spark sink sets the
    record time itself, so there the time also travels as a ``time`` header
    in epoch milliseconds; the folder topic stores it as the record
    timestamp. ``mode`` and ``first_offset`` (the first offset of every partition)
    are for folder topics.
    """
    val = F.col(value) if isinstance(value, str) else value
    k = F.lit(None).cast("binary") if key is None else (F.col(key) if isinstance(key, str) else key)
    ts = F.current_timestamp() if timestamp is None else (
        F.col(timestamp) if isinstance(timestamp, str) else timestamp)
    if brokers:
        header = F.struct(F.lit("time").alias("key"),
                          F.unix_millis(ts).cast("string").cast("binary").alias("value"))
        (df.select(k.cast("binary").alias("key"), val.cast("binary").alias("value"),
                   F.array(header).alias("headers"))
           .write.format("kafka")
           .option("kafka.bootstrap.servers", brokers)
           .option("topic", topic)
           .option("includeHeaders", "true")
           .save())
        return
    if path is None:
        raise ValueError("either brokers or path is needed to publish")
    part = F.spark_partition_id()
    records = df.select(
        k.cast("binary").alias("key"),
        val.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        (F.monotonically_increasing_id() - (part.cast("bigint") * F.lit(1 << 33)) + F.lit(first_offset)).alias("offset"),
        ts.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"))
    records.write.mode(mode).parquet(path)


def message_json(productId: Column | str = "productId", count: Column | str = "count") -> Column:
    """A parsed message as JSON text with exactly productId and count (nulls kept)."""
    p = F.col(productId) if isinstance(productId, str) else productId
    c = F.col(count) if isinstance(count, str) else count
    return F.to_json(F.struct(p.alias("productId"), c.alias("count")),
                     {"ignoreNullFields": "false"})
