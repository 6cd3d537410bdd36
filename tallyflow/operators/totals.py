"""Current totals: the cube of product and line, and per-key sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("arrival_ts", "seq")


def totals_cube(events: DataFrame, keys: Sequence[str] = ("product_id", "line_id"),
                value: str = "qty", out: str = "total") -> DataFrame:
    """Totals for every subset of ``keys`` from one read, with ``grouping_id``.

    ``grouping_id`` has one bit per key, set when that key is summed away
    (last key = lowest bit), so a subtotal is told apart from a null key
    value. Sums are 64-bit; a group with no non-null value has a null total.
    Spark expands each row once per grouping set and aggregates partially
    before the single exchange, so hot keys are pre-summed map-side.
    """
    return (events.cube(*keys)
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.sum(F.col(value).cast("bigint")).alias(out))
            .select(*keys, "grouping_id", out))


def totals_by(events: DataFrame, keys: Sequence[str], value: str = "qty",
              out: str = "total") -> DataFrame:
    """64-bit sum of ``value`` per key (null is a key value; all-null sums to null)."""
    return events.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def first_in_order(col: str, order: Sequence[str]) -> Column:
    """The value of ``col`` on the earliest row in ``order`` (an aggregate)."""
    return F.min_by(F.col(col), F.struct(*[F.col(c) for c in order]))


def totals_carry_first(events: DataFrame, key: str = "line_id", carried: str = "product_id",
                       value: str = "qty", order: Sequence[str] = ARRIVAL_ORDER,
                       out: str = "total") -> DataFrame:
    """Per-key totals that also keep ``carried`` from the key's first row.

    A tuple sum keeps the fields that are neither key nor summed from the
    first row it saw. ``min_by`` over the arrival order is an ordinary
    aggregate, so it is computed partially like the sum.
    """
    return (events.groupBy(key)
            .agg(first_in_order(carried, order).alias(f"first_{carried}"),
                 F.sum(F.col(value).cast("bigint")).alias(out)))


def concatenation_collisions(events: DataFrame, value: str = "qty") -> DataFrame:
    """Pairs whose product and line, written one after the other, read the same
    as another pair's: a key made by plain concatenation would merge them.

    One row per colliding pair: the shared text, the pair and its total.
    Both steps are aggregations, so hot keys are pre-summed in every task.
    """
    pairs = totals_by(events, ["product_id", "line_id"], value)
    joined = pairs.withColumn("joined_key", F.concat("product_id", "line_id"))
    shared = (joined.groupBy("joined_key").agg(F.count(F.lit(1)).alias("_pairs"))
              .where(F.col("_pairs") > 1).select("joined_key"))
    return (joined.join(shared, "joined_key", "left_semi")
            .select("joined_key", "product_id", "line_id", "total"))


def first_copies(events: DataFrame) -> DataFrame:
    """Each event once: of rows sharing a ``seq``, the one that arrived first."""
    whole = F.min_by(F.struct(*events.columns), F.col("arrival_ts"))
    return events.groupBy("seq").agg(whole.alias("_e")).select("_e.*")
