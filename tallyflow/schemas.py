"""Declared record schemas. Nothing is inferred from data."""

from pyspark.sql import types as T

# A production report: what a line made, when, and when the report arrived.
EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("line_id", T.StringType()),
    T.StructField("qty", T.IntegerType()),
])

# A message-topic record as a consumer reads it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One record of the keyed statistics store.
STORE = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("line_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("total", T.LongType()),
])

# Absolute totals to write into the store; higher change_seq is newer.
STORE_CHANGES = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("line_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("changed_ts", T.TimestampType()),
])

# Lookups and deletions against the store.
STORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("requested_ts", T.TimestampType()),
])

# The parsed output message: product and count.
MESSAGE = T.StructType([
    T.StructField("productId", T.StringType()),
    T.StructField("count", T.IntegerType()),
])

# The typed catalog table declared over the catalog topic.
CATALOG = T.StructType([
    T.StructField("productId", T.LongType()),
    T.StructField("productName", T.StringType()),
    T.StructField("count", T.IntegerType()),
])

CATALOG_DDL = "productId BIGINT, productName STRING, count INT"
