"""Message topics.

A topic is read with Spark's ``kafka`` source when one is configured, or from
any table holding the same record columns (key, value, topic, partition,
offset, timestamp, timestampType), such as a captured copy of the topic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.schemas import TOPIC_RECORD
from tallyflow.sources.events import check_schema


def read_topic(spark: SparkSession, topic: str, *, path: str | None = None,
               stream: bool = False, group_id: str | None = None,
               brokers: str | None = None, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read every record of ``topic`` from the earliest offset.

    With ``brokers`` the records come from Kafka, subscribed from the earliest
    offsets inside consumer group ``group_id``. Otherwise ``path`` names a
    table of captured records in format ``fmt``; only records of ``topic`` are
    kept. Either way the result has the record columns of a Kafka read.
    """
    options = dict(options or {})
    if brokers:
        reader = spark.readStream if stream else spark.read
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", brokers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        if not stream:
            reader = reader.option("endingOffsets", "latest")
        if group_id:
            reader = reader.option("kafka.group.id", group_id)
        df = reader.options(**options).load()
    else:
        if path is None:
            raise ValueError("either brokers or path is needed to read a topic")
        check_schema(spark, path, TOPIC_RECORD, fmt, options)
        reader = spark.readStream if stream else spark.read
        df = reader.format(fmt).schema(TOPIC_RECORD).options(**options).load(path)
    return df.where(F.col("topic") == F.lit(topic)).select(*TOPIC_RECORD.fieldNames())


def topic_values(records: DataFrame) -> DataFrame:
    """partition, offset and the value decoded from UTF-8, exactly as sent."""
    return records.select("partition", "offset", F.col("value").cast("string").alias("value"))
