"""Bounded, reproducible samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.tables import held_out


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``text`` and ``y`` (0 or 1) of at most ``size`` labelled documents that are not held out.

    The documents are drawn by a hash of their id, half of them for each
    label where there are enough. The drawn labels are bounded by ``size`` and
    sent to every task, so the documents are only scanned. A document labelled
    twice counts by its larger label; null ids and labels are ignored.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(label).cast("int").alias("y")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = known.where("y = 0").orderBy(*order).limit(size // 2).unionByName(
        known.where("y = 1").orderBy(*order).limit(size // 2))
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .join(F.broadcast(drawn), "doc_id").select("text", "y"))
