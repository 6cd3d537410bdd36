"""Checks on the production log: stopped lines, odd quantities, ids spelled in several ways, and the cost of waiting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.blocks import prefix_sums, previous_row
from tallyflow.operators.totals import first_copies
from tallyflow.operators.windows import mark_late, with_event_ms
from tallyflow.session import default_blocks, fresh_path
from tallyflow.sinks.files import write_table

# Events whose copies one task sorts out: about 400 MB of working memory.
EVENTS_PER_TASK = 1_000_000
# A product's events are judged in so many shares, since one product may have a third of them.
SHARES = 32
EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def line_stoppages(log: DataFrame, minutes: int = 10) -> DataFrame:
    """When each line stopped producing for more than ``minutes``, and when it went on (null: it still stands).

    A line produces at the time of each event with a quantity above 0. The log's
    latest arrival tells how long a line has been silent at the end.
    """
    longest = F.lit(minutes * 60_000_000)
    made = log.where((F.col("qty") > 0) & F.col("ts").isNotNull() & F.col("line_id").isNotNull()).select("line_id", "ts")
    pairs = previous_row(made, ["line_id", "ts"], ["line_id", "ts"], "before")
    ended = (pairs.where((F.col("before.line_id") == F.col("line_id"))
                         & (F.unix_micros("ts") - F.unix_micros("before.ts") > longest))
             .select("line_id", F.col("before.ts").alias("stopped_at"), F.col("ts").alias("resumed_at")))
    now = log.select(F.max(F.unix_micros("arrival_ts"))).scalar()
    standing = (made.groupBy("line_id").agg(F.max("ts").alias("stopped_at"))
                .where(now - F.unix_micros("stopped_at") > longest)
                .withColumn("resumed_at", F.lit(None).cast("timestamp")))
    return ended.unionByName(standing)


def usual_quantities(unique: DataFrame, spreads: int = 3) -> DataFrame:
    """Per product, the ``lowest`` and ``highest`` quantity that is still usual.

    That is ``spreads`` times the distance between the quartiles below and above them. The
    quartiles are exact: quantities are counted first, and the counts summed up in order.
    """
    counts = _written(unique.where(F.col("qty").isNotNull()).groupBy("product_id", "qty").agg(F.count("*").alias("n")),
                      "quantity-counts")
    events = counts.groupBy(F.col("product_id").alias("_product")).agg(F.sum("n").alias("events"))
    ranked = prefix_sums(counts, {"so_far": ["product_id"]}, "n", ["qty"])
    qty = F.col("qty").cast("bigint")
    quartiles = (ranked.join(events, F.col("product_id").eqNullSafe(F.col("_product"))).groupBy("product_id")
                 .agg(F.min(F.when(F.col("so_far") * 4 >= F.col("events"), qty)).alias("lower"),
                      F.min(F.when(F.col("so_far") * 4 >= F.col("events") * 3, qty)).alias("upper")))
    margin = (F.col("upper") - F.col("lower")) * spreads
    return quartiles.select("product_id", (F.col("lower") - margin).alias("lowest"), (F.col("upper") + margin).alias("highest"))


def quarantine_quantities(log: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Split the log's events into plausible ones and those whose quantity is unusual for their product.

    Both are written in one pass, as partitions of the table ``path``, each event once.
    Returns the clean and the quarantined events with the bounds they were judged by.
    The events are dealt to as many tasks as they need, so that a longer log doesn't make larger ones.
    """
    tasks = max(default_blocks(log.sparkSession), -(-log.count() // EVENTS_PER_TASK))
    unique = first_copies(log.repartition(tasks, "seq"))
    bounds = (usual_quantities(unique).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
              .select(F.struct("product_id", "share").alias("_key"), "lowest", "highest"))
    odd = F.coalesce(~F.col("qty").between(F.col("lowest"), F.col("highest")), F.lit(False))
    share = F.pmod(F.hash("seq"), F.lit(SHARES)).alias("share")
    # Both sides are dealt by one struct, in which a null product equals another.
    judged = (unique.withColumn("_key", F.struct("product_id", share)).repartition(tasks, "_key")
              .join(bounds.repartition(tasks, "_key"), "_key", "left").drop("_key"))
    judged = judged.withColumn("implausible", odd)
    judged.write.partitionBy("implausible").parquet(path)
    table = log.sparkSession.read.schema(judged.schema).parquet(path)
    return table.where(~F.col("implausible")).drop("implausible"), table.where("implausible").drop("implausible")


def id_spellings(log: DataFrame) -> DataFrame:
    """Each line and product id as written, with the main spelling of the same id.

    Ids are the same if only case or white space at their ends differs; the spelling with most events is the main one.
    """
    ids = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")) for kind in ("line", "product")])
    written = (first_copies(log).select("qty", F.inline(ids)).where(F.col("id").isNotNull())
               .groupBy("kind", "id").agg(F.count("*").alias("events"), F.sum(F.col("qty").cast("bigint")).alias("total"))
               .withColumn("same", F.lower(F.regexp_replace("id", EDGE_SPACE, ""))))
    main = written.groupBy("kind", "same").agg(F.min_by("id", F.struct(-F.col("events"), "id")).alias("main_id"))
    return written.join(main, ["kind", "same"]).select("kind", "id", "main_id", "events", "total")


def watermark_delays(log: DataFrame, size_ms: int, keep_permille: Sequence[int] = (900, 990, 999, 1000)) -> DataFrame:
    """How long the window job must wait so that a share of its events isn't late, and what stays late then.

    Every event needs a certain delay to be counted; the events are counted by that delay and summed up in its order.
    """
    needed = F.greatest(F.coalesce(F.col("watermark") - F.col("window_end") + 2, F.lit(0)), F.lit(0))
    rows = mark_late(with_event_ms(log), size_ms).where(F.col("event_ms").isNotNull())
    counts = _written(rows.groupBy(needed.alias("delay")).agg(
        F.count("*").alias("n"), F.sum(F.col("qty").cast("bigint")).alias("qty")), "needed-delays")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    summed = prefix_sums(counts, {"so_far": []}, "n", ["delay"])
    delays = summed.agg(*[F.min(F.when(F.col("so_far") * 1000 >= total * p, F.col("delay"))) for p in keep_permille]).first()
    late = [(p, delay or 0, F.col("delay") > (delay or 0)) for p, delay in zip(keep_permille, delays)]
    return counts.agg(F.array(*[
        F.struct(F.lit(p).alias("keep_permille"), F.lit(delay).cast("bigint").alias("delay_ms"),
                 F.coalesce(F.sum(F.when(is_late, F.col("n"))), F.lit(0)).alias("late_rows"),
                 F.sum(F.when(is_late, F.col("qty"))).alias("late_qty"))
        for p, delay, is_late in late]).alias("rows")).select(F.inline("rows"))
