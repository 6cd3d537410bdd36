"""Ordered blocks: exact prefix computations that no key can overload.

A running total "over all earlier rows in arrival order" is naturally a window
ordered over the whole input, and Spark runs an un-partitioned (or one-key)
window in a single task. Here the order is cut instead into contiguous blocks
of about equal size, and each prefix is computed in two levels:

1. inside a block, with an ordinary window partitioned by (block, key);
2. across blocks, from one partial result per (block, key), whose prefix over
   earlier blocks is added back.

The across-block offsets are merged in as *marker rows* sorted before the
block's own rows (a union, not a join), because the number of (block, key)
offsets grows with the data and cannot be broadcast safely. Both sides of the
union are hash-partitioned on the block id, so the union keeps that
partitioning and the final windows run without another exchange.

The blocks' bounds are quantiles of the order columns, estimated once from a
sample of bounded size (so a hot key or a hot instant is split like any other
range) and then written into the plan as constants. A row's block is therefore
a function of the row alone: every branch, retry and recomputation finds the
same one, and nothing has to be stored to keep them in step. How well the
bounds divide the rows affects only the balance of the tasks, never a result.

Cost: a count and a sampled read of the order columns, one hash exchange of the
input, and small exchanges of per-block partials. Each branch reads the input
again, with its own columns only, so callers whose input is costly to compute
write it to a table first. No task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tallyflow.session import default_blocks

BLOCK = "_block"
ROW_KIND = "_row_kind"  # 0 = marker carrying earlier blocks' result, 1 = data row
TIE = "_tie"
# Below this many rows a block isn't worth a task of its own.
ROWS_PER_BLOCK = 50_000
# Sampled rows per block: enough to keep most blocks within a fifth of the mean size.
SAMPLED_PER_BLOCK = 100


def blocks_for(spark: SparkSession, rows: int) -> int:
    """Small input makes few blocks and large input as many as there are shuffle partitions."""
    return max(1, min(default_blocks(spark), -(-rows // ROWS_PER_BLOCK)))


def ordered_blocks(df: DataFrame, order: Sequence[str], blocks: int | None = None, rows: int | None = None) -> DataFrame:
    """Cut ``df`` into contiguous ranges of ``order``; adds the block id.

    Rows equal in every order column always share a block, and block ids
    increase with the order (ascending, nulls first). ``rows`` is the number of
    rows if the caller knows it; without ``blocks`` it decides how many there are.
    """
    rows = df.count() if rows is None else rows
    n = blocks or blocks_for(df.sparkSession, rows)
    if n <= 1 or not rows:
        return df.withColumn(BLOCK, F.lit(0))
    # Times as whole microseconds, so that the bounds stay exact as text.
    place = F.struct(*[
        (F.unix_micros(c) if isinstance(df.schema[c].dataType, TimestampType) else F.col(c)).alias(f"c{i}")
        for i, c in enumerate(order)])
    bounds = _quantiles(df.select(place.alias("place")), n, SAMPLED_PER_BLOCK * n / rows)
    return with_bounds_passed(df, place, bounds, n, BLOCK)


def with_bounds_passed(df: DataFrame, place: Column, bounds: Column, n: int, out: str) -> DataFrame:
    """Add ``out``: how many of at most ``n`` sorted ``bounds`` lie at or below ``place``.

    A binary search in halving steps. Each step is a column of its own, because Spark
    compiles those, while it interprets a function over an array row by row.
    """
    df = df.withColumns({"_place": place, out: F.lit(0)})
    for step in (2 ** i for i in reversed(range(n.bit_length()))):
        passed = F.get(bounds, F.col(out) + (step - 1)) <= F.col("_place")
        df = df.withColumn(out, F.col(out) + F.when(passed, step).otherwise(0))
    return df.drop("_place")


def _quantiles(places: DataFrame, n: int, share: float) -> Column:
    """The ``n - 1`` values that cut ``places`` into ``n`` about equal parts, as a constant array.

    A random ``share`` of the rows is sorted in one task; the caller bounds its size.
    """
    sample = places.where(F.rand() < share).agg(F.sort_array(F.collect_list("place")).alias("sample"))
    cuts = sample.select(F.array_compact(F.transform(
        F.sequence(F.lit(1), F.lit(n - 1)),
        lambda i: F.get("sample", F.floor(i * F.size("sample") / n).cast("int")))).alias("cuts"))
    text = cuts.select(F.to_json("cuts")).first()[0]
    # Sorted again once read back: whatever the text may have changed, a row gets one block in order.
    return F.sort_array(F.from_json(F.lit(text), cuts.schema["cuts"].dataType))


def colocate(df: DataFrame, blocks: int | None = None) -> DataFrame:
    """Put each block in one partition, so windows by (block, ...) need no exchange."""
    n = blocks or default_blocks(df.sparkSession)
    return df.repartition(n, BLOCK)


def _null_of(df: DataFrame, name: str) -> Column:
    return F.lit(None).cast(df.schema[name].dataType).alias(name)


_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


def prefix_sums(df: DataFrame, keyings: Mapping[str, Sequence[str]], value: str,
                order: Sequence[str], blocks: int | None = None,
                initial: Mapping[str, DataFrame] | None = None, how: str = "sum") -> DataFrame:
    """Running sums of ``value`` in ``order``, one output column per keying.

    ``how`` may also be ``min`` or ``max`` for a running minimum or maximum.

    ``keyings`` maps an output column name to the key columns it groups by
    (an empty list is the grand total). Keys compare null-safely: null is a
    key value. Each row's result is the 64-bit sum of non-null ``value`` over
    the rows of its group up to and including itself, null while none is
    non-null. All keyings share one read and one pair of exchanges.

    ``initial`` optionally gives, per keying, totals carried in from earlier
    input (key columns plus ``total``), as for a stream's next micro-batch;
    they count as rows before the first block.
    """
    n = blocks or default_blocks(df.sparkSession)
    cols = df.columns
    names = list(keyings)
    out_type = "bigint" if how == "sum" else df.schema[value].dataType
    # Rows equal in ``order`` are taken in one fixed order by every keying, so
    # each copy of a row gets all its results from the same position.
    # With one keying the blocks are cut along (key, order): a key's rows are
    # then contiguous, and only keys crossing a block edge need an offset, so
    # there are at most as many offsets as blocks.
    split_on = list(order)
    if len(names) == 1:
        split_on = list(keyings[names[0]]) + split_on
    blocked = ordered_blocks(df.withColumn(TIE, F.monotonically_increasing_id()), split_on, blocks)

    current = colocate(blocked.select(BLOCK, *cols, TIE, F.lit(1).alias(ROW_KIND)), n)
    done: list[str] = []
    agg = _AGGREGATES[how]
    for name in names:
        keys = list(keyings[name])
        per_block = blocked.groupBy(BLOCK, *keys).agg(agg(value).alias("_part"))
        if initial and name in initial:
            carried = initial[name].select(F.lit(-1).alias(BLOCK), *keys,
                                           F.col("total").cast(out_type).alias("_part"))
            per_block = per_block.unionByName(carried)
        earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        off = (per_block.select(BLOCK, *keys, agg("_part").over(earlier).alias("_off"))
               .where(F.col("_off").isNotNull()))
        # Markers of this keying only: each window sorts its own markers, not all of them.
        marker = off.select(
            BLOCK,
            *[F.col(c) if c in keys else _null_of(df, c) for c in cols],
            F.lit(None).cast("bigint").alias(TIE),
            F.lit(0).alias(ROW_KIND),
            *[F.lit(None).cast(out_type).alias(d) for d in done],
            F.col("_off").cast(out_type).alias("_off"))
        merged = current.withColumn("_off", F.lit(None).cast(out_type)).unionByName(colocate(marker, n))
        w = (Window.partitionBy(BLOCK, *keys).orderBy(ROW_KIND, *order, TIE)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        is_row = F.col(ROW_KIND) == 1
        contribution = F.when(is_row, F.col(value).cast(out_type)).otherwise(F.col("_off"))
        current = (merged.withColumn(name, agg(contribution).over(w))
                   .where(is_row).drop("_off"))
        done.append(name)
    return current.select(*cols, *names)


def prefix_max_before(df: DataFrame, value: str, order: Sequence[str], out: str,
                      blocks: int | None = None, rows: int | None = None) -> DataFrame:
    """Largest ``value`` among rows strictly earlier in ``order`` (null if none).

    Rows equal in every order column are peers, never earlier than each other.
    The across-block part is one value per block, so it is broadcast: its size
    is the number of blocks, fixed by the caller. ``rows`` is the number of rows, if known.
    """
    cols = df.columns
    rows = df.count() if rows is None else rows
    blocked = ordered_blocks(df, order, blocks, rows)
    block_max = blocked.groupBy(BLOCK).agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(BLOCK, F.max("_bmax").over(earlier).alias("_carry"))

    # Among peers the first one has seen earlier rows only; both windows use the same sorted rows.
    in_order = Window.partitionBy(BLOCK).orderBy(*order)
    seen = blocked.withColumn("_seen", F.max(value).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    inner = seen.withColumn("_inner", F.first("_seen").over(in_order.rangeBetween(Window.currentRow, Window.currentRow)))
    if (blocks or blocks_for(df.sparkSession, rows)) == 1:
        return inner.select(*cols, F.col("_inner").alias(out))
    joined = inner.join(F.broadcast(carried), BLOCK, "left")
    return joined.select(*cols, F.greatest("_carry", "_inner").alias(out))


def gap_sessions(df: DataFrame, key: str, time: str, gap: int, out: str,
                 blocks: int | None = None) -> DataFrame:
    """Session start per row: per ``key``, rows sorted by ``time`` (a long)
    form one session while each is at most ``gap`` after the previous one.

    ``out`` is the time of the session's first row. Rows must have non-null
    ``time``. A hot key is split across blocks; the previous row of a block's
    first row, and the session open at a block's start, come from earlier
    blocks as marker rows.
    """
    n = blocks or default_blocks(df.sparkSession)
    cols = df.columns
    blocked = ordered_blocks(df, [key, time], blocks)
    w_key = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    in_block = Window.partitionBy(BLOCK, key).orderBy(ROW_KIND, time)

    # Pass 1: each row's previous time, across blocks, gives its start flag.
    last = blocked.groupBy(BLOCK, key).agg(F.max(time).alias("_last"))
    prev_last = (last.select(BLOCK, key, F.max("_last").over(w_key).alias(time))
                 .where(F.col(time).isNotNull()))
    markers = prev_last.select(
        BLOCK, *[F.col(c) if c in (key, time) else _null_of(df, c) for c in cols],
        F.lit(0).alias(ROW_KIND))
    data = colocate(blocked.select(BLOCK, *cols, F.lit(1).alias(ROW_KIND)), n)
    merged = data.unionByName(colocate(markers, n))
    prev = F.lag(time).over(in_block)
    flagged = merged.withColumn(
        "_start", F.when(prev.isNull() | (F.col(time) - prev > F.lit(gap)), F.col(time)))
    rows = flagged.where(F.col(ROW_KIND) == 1)

    # Pass 2: the session start is the latest flagged time so far, across blocks.
    starts = rows.groupBy(BLOCK, key).agg(F.max("_start").alias("_fm"))
    carry = (starts.select(BLOCK, key, F.max("_fm").over(w_key).alias("_start"))
             .where(F.col("_start").isNotNull()))
    markers2 = carry.select(
        BLOCK, *[F.col(c) if c == key else _null_of(df, c) for c in cols],
        F.lit(0).alias(ROW_KIND), "_start")
    merged2 = rows.unionByName(colocate(markers2, n))
    # Rows of equal time share a frame: any one of them may carry the start.
    running = in_block.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    result = merged2.withColumn(out, F.max("_start").over(running))
    return result.where(F.col(ROW_KIND) == 1).select(*cols, out)


def sequential_ids(df: DataFrame, order: Sequence[str], out: str, start: Column | int = 0,
                   blocks: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a one-task sort.

    Per-block row counts (one row per block, so broadcast by a known bound)
    give each block its first number. Rows equal in ``order`` get distinct,
    consecutive numbers in no particular order among themselves.
    """
    n = blocks or default_blocks(df.sparkSession)
    cols = df.columns
    blocked = ordered_blocks(df, order, blocks)
    counts = blocked.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(BLOCK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy(BLOCK).orderBy(*order)) - 1
    numbered = blocked.withColumn("_within", within).join(F.broadcast(firsts), BLOCK, "left")
    base = start if isinstance(start, Column) else F.lit(start)
    return numbered.select(*cols, (base + F.col("_first") + F.col("_within")).cast("bigint").alias(out))


def previous_row(df: DataFrame, order: Sequence[str], values: Sequence[str], out: str,
                 blocks: int | None = None) -> DataFrame:
    """Add ``out``: a struct of ``values`` of the row just before in ``order`` (null for the first row).

    With a key leading ``order``, a key's rows are neighbours and a hot key is
    split over blocks. A block's first row takes the last row of the block
    before it: one row per block, so broadcast by a known bound.
    """
    cols = df.columns
    blocked = ordered_blocks(df, order, blocks)
    row = F.struct(*values)
    last = blocked.groupBy(BLOCK).agg(F.max_by(row, F.struct(*order)).alias("_last"))
    carried = last.select(BLOCK, F.lag("_last").over(Window.orderBy(BLOCK)).alias("_carried"))
    inner = F.lag(row).over(Window.partitionBy(BLOCK).orderBy(*order))
    return (blocked.withColumn("_inner", inner).join(F.broadcast(carried), BLOCK, "left")
            .select(*cols, F.coalesce("_inner", "_carried").alias(out)))
