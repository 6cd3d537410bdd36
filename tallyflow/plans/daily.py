"""The daily production table, built from the raw event log and safe to build again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.totals import first_copies
from tallyflow.plans.events import events
from tallyflow.session import fresh_path
from tallyflow.sinks.files import write_table

DAILY_DDL = "line_id STRING, product_id STRING, events BIGINT, total BIGINT, day DATE"


def write_daily_output(log: DataFrame, table: str, undated: str) -> None:
    """Write output per day, line and product to ``table``, one folder a day, and events without a time to ``undated``.

    A replayed event counts once, and a late one in its own UTC day. Building the
    table again replaces the days it holds.
    """
    unique = first_copies(log)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int"))
    daily = (unique.where(F.col("ts").isNotNull()).groupBy(day.alias("day"), "line_id", "product_id")
             .agg(F.count("*").alias("events"), F.sum(F.col("qty").cast("bigint")).alias("total")))
    (daily.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))
    write_table(unique.where(F.col("ts").isNull()), undated)


DAILY_OUTPUT_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, line_id, product_id,
       count(*) AS events, CAST(sum(qty) AS BIGINT) AS total
FROM (SELECT DISTINCT ON (seq) * FROM production_events ORDER BY seq, arrival_ts) WHERE ts IS NOT NULL
GROUP BY ALL
"""


def daily_output_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table of all production events, written and read back."""
    out = fresh_path(spark, "daily-output")
    write_daily_output(events(spark, folder), f"{out}/daily", f"{out}/undated")
    return (spark.read.schema(DAILY_DDL).parquet(f"{out}/daily")
            .select("day", "line_id", "product_id", "events", "total"))
