"""Ordered scans per key (gaps, episodes, running totals, smoothing) split by time.

A window over a whole key sends all of that key's rows to one task, and one
sensor or category can hold a large share of a feed.  These operators cut
each key into time buckets and run the window per (key, bucket).  Buckets
come from range partitioning by key and time, so they hold about equally many
rows however those are spread: a key with a third of all rows gets a third of
the buckets, a burst gets many short ones, and a far-off time none of its own.

What crosses a bucket boundary -- the previous row's time, a running total,
the start of an open episode, a smoothing state -- is carried by a second
window over one summary row per (key, bucket).  Those windows grow with the
number of buckets, not with the number of rows, and use frames that Spark
evaluates incrementally.

The bucketed rows feed both the windows and the summaries, so they are written
once to the shared checkpoint folder: the source is parsed and de-duplicated
once, bucket borders stay as they are, and a lost executor recomputes from the
checkpoint.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import materialize


def with_buckets(df: DataFrame, key: str, time_col: str, width: int | None = None, target_rows: int | None = None) -> DataFrame:
    """Add ``_bucket``, a number that never decreases along a key's ``time_col``, nulls first, and store the rows.

    Buckets hold about equally many rows: ``target_rows`` each, which takes a count
    first, or by default as many as a shuffle partition.  Rows with equal times share
    a bucket.  With ``width`` the buckets are fixed intervals of the time column instead.
    """
    if width is not None:
        before_all = F.lit(-(2**63))
        return materialize(df.withColumn("_bucket", F.coalesce(F.floor(F.col(time_col) / F.lit(width)).cast("bigint"), before_all)))
    parts = [] if target_rows is None else [1 + df.count() // target_rows]
    return materialize(df.repartitionByRange(*parts, key, time_col).withColumn("_bucket", F.spark_partition_id().cast("bigint")))


def with_previous(df: DataFrame, key: str, order_ms: str, width: int | None = None,
                  target_rows: int | None = None) -> DataFrame:
    """Add ``_bucket`` and ``previous``: the key's preceding ``order_ms`` value in order, across buckets."""
    rows = with_buckets(df, key, order_ms, width, target_rows)
    inside = Window.partitionBy(key, "_bucket").orderBy(order_ms)
    rows = rows.withColumn("_prev_inside", F.lag(order_ms).over(inside))
    summary = rows.groupBy(key, "_bucket").agg(F.max(order_ms).alias("_bucket_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    carry = summary.withColumn("_prev_bucket_last", F.lag("_bucket_last").over(across)).drop("_bucket_last")
    return (
        rows.join(carry, [key, "_bucket"], "left")
        .withColumn("previous", F.coalesce(F.col("_prev_inside"), F.col("_prev_bucket_last")))
        .drop("_prev_inside", "_prev_bucket_last")
    )


def gaps(times: DataFrame, key: str, order_ms: str, min_gap_ms: int, width: int | None = None,
                  target_rows: int | None = None) -> DataFrame:
    """Consecutive distinct times of a key further apart than ``min_gap_ms``.

    Takes one row per (key, time); returns key, gap_start, gap_end.
    """
    linked = with_previous(times, key, order_ms, width, target_rows)
    return linked.where(F.col(order_ms) - F.col("previous") > min_gap_ms).select(
        key, F.col("previous").alias("gap_start"), F.col(order_ms).alias("gap_end")
    )


def episodes(events: DataFrame, key: str, order_ms: str, max_gap_ms: int, width: int | None = None,
                  target_rows: int | None = None) -> DataFrame:
    """Label each event with ``episode_start``: events of a key closer than ``max_gap_ms`` share an episode.

    A new episode starts at an event whose distance to the key's previous
    event exceeds ``max_gap_ms``.  The latest start at or before each event is
    found inside its bucket, or carried from the latest start of the key's
    earlier buckets.
    """
    linked = with_previous(events, key, order_ms, width, target_rows)
    started = linked.withColumn(
        "_start", F.when(F.col("previous").isNull() | (F.col(order_ms) - F.col("previous") > max_gap_ms), F.col(order_ms))
    )
    inside = Window.partitionBy(key, "_bucket").orderBy(order_ms).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = started.withColumn("_start_inside", F.max("_start").over(inside))
    summary = started.groupBy(key, "_bucket").agg(F.max("_start").alias("_bucket_start"))
    across = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.withColumn("_carried_start", F.max("_bucket_start").over(across)).drop("_bucket_start")
    return (
        started.join(carry, [key, "_bucket"], "left")
        .withColumn("episode_start", F.coalesce(F.col("_start_inside"), F.col("_carried_start")))
        .drop("_start", "_start_inside", "_carried_start", "_bucket", "previous")
    )


def running_sum(df: DataFrame, key: str, amount: str, order: list[Column], time_col: str,
                name: str = "running_total", width: int | None = None, target_rows: int | None = None) -> DataFrame:
    """Running sum of ``amount`` per key in ``order``: per (key, bucket), plus the totals of the earlier buckets.

    ``order`` must start with ``time_col`` (a number, such as epoch
    microseconds), so buckets follow the order.  A null amount adds nothing.
    """
    rows = with_buckets(df, key, time_col, width, target_rows)
    rows = rows.withColumn("_amount", F.coalesce(F.col(amount), F.lit(0)))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = rows.groupBy(key, "_bucket").agg(F.sum("_amount").alias("_bucket_total"))
    rows = rows.withColumn("_inside", F.sum("_amount").over(inside))
    across = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(across), F.lit(0))).drop("_bucket_total")
    return (
        rows.join(offsets, [key, "_bucket"], "left")
        .withColumn(name, F.col("_inside") + F.col("_offset"))
        .drop("_bucket", "_amount", "_inside", "_offset")
    )


# Exponential smoothing inside a bucket works on chunks of consecutive rows: within a chunk the state
# is a running sum scaled by powers of 1 - alpha.  A chunk is as long as these powers stay above
# 1e-100, so they fit doubles for any alpha, and what lies CARRY_CHUNKS chunks back no longer counts.
# Likewise the state carried into a bucket folds only as many earlier buckets, of at least one
# reading each, as can still weigh more than 1e-31.
CARRY_CHUNKS = 2


def _chunk_rows(beta: float) -> int:
    return 1 + int(math.log(1e-100) / math.log(beta))


def _carry_buckets(beta: float) -> int:
    return 1 + int(math.log(1e-31) / math.log(beta))


def _state_in_bucket(rows: DataFrame, key: str, value: str, alpha: float) -> DataFrame:
    """Add ``_local``: the smoothing state at each row, started from zero at the bucket's first row.

    Needs ``_pos``, the row's position in its (key, bucket).  Every window
    here is a running frame over one (key, bucket) or one chunk, so the work
    per row is constant.
    """
    beta = 1.0 - alpha
    chunk_rows = _chunk_rows(beta)
    pos_in_chunk = F.col("_pos") % chunk_rows
    rows = rows.withColumn("_chunk", F.floor(F.col("_pos") / chunk_rows)).withColumn("_p", pos_in_chunk)
    running = Window.unboundedPreceding, Window.currentRow
    in_chunk = Window.partitionBy(key, "_bucket", "_chunk").orderBy("_pos").rowsBetween(*running)
    scaled = F.col(value).cast("double") * F.lit(alpha) * F.pow(F.lit(beta), -F.col("_p"))
    rows = rows.withColumn("_in_chunk", F.pow(F.lit(beta), F.col("_p")) * F.sum(scaled).over(in_chunk))
    # The end state of each earlier chunk (all of which are full), nearest first.
    before = Window.partitionBy(key, "_bucket").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    chunk_end = F.col("_p") == chunk_rows - 1
    ends = ["_in_chunk"] + [f"_end{i}" for i in range(1, CARRY_CHUNKS + 1)]
    for i in range(1, CARRY_CHUNKS + 1):
        rows = rows.withColumn(ends[i], F.last(F.when(chunk_end, F.col(ends[i - 1])), ignorenulls=True).over(before))
    carried = F.lit(0.0)
    for i in range(CARRY_CHUNKS, 0, -1):
        carried = carried * F.lit(beta ** chunk_rows) + F.coalesce(F.col(ends[i]), F.lit(0.0))
    local = F.col("_in_chunk") + F.pow(F.lit(beta), F.col("_p") + 1) * carried
    return rows.withColumn("_local", local).drop("_chunk", "_p", "_in_chunk", *ends[1:])


def _bucket_summary(rows: DataFrame, key: str, value: str, alpha: float) -> DataFrame:
    """One row per (key, bucket): ``_end``, the state at its last row started from zero; ``_n``; ``_first``.

    Needs only ``_pos``, not the per-row states: each chunk's end state is
    its scaled sum brought to its last row, and the chunks are folded in
    order.  A bucket holds a bounded number of chunks.
    """
    beta = 1.0 - alpha
    chunk_rows = _chunk_rows(beta)
    x = F.col(value).cast("double")
    chunks = rows.groupBy(key, "_bucket", F.floor(F.col("_pos") / chunk_rows).alias("_chunk")).agg(
        F.sum(x * F.lit(alpha) * F.pow(F.lit(beta), -(F.col("_pos") % chunk_rows))).alias("_scaled"),
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(F.col("_pos"), x.alias("v"))).alias("_first"),
    )
    chunks = chunks.withColumn("_end", F.col("_scaled") * F.pow(F.lit(beta), F.col("_n") - 1))
    per_bucket = chunks.groupBy(key, "_bucket").agg(
        F.array_sort(F.collect_list(F.struct("_chunk", "_end", "_n"))).alias("_chunks"),
        F.min("_first").alias("_first"),
        F.sum("_n").alias("_n"),
    )
    fold = F.aggregate("_chunks", F.lit(0.0), lambda acc, c: acc * F.pow(F.lit(beta), c["_n"]) + c["_end"])
    return per_bucket.select(key, "_bucket", fold.alias("_end"), "_first", "_n")


def exponential_smoothing(
    df: DataFrame, key: str, value: str, order: list[str], time_ms: str, alpha: float = 0.3,
    width: int | None = None, target_rows: int | None = None,
) -> DataFrame:
    """``smoothed`` = alpha x value + (1 - alpha) x previous smoothed, per key in ``order``; the first is the value.

    Inside a (key, bucket) the local state (started from zero) comes from
    running sums over chunks of the bucket.  Each bucket's end state and length are
    folded over the key's earlier buckets to give the state carried into
    it; a key's first bucket starts from its first value.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    beta = 1.0 - alpha
    carry_buckets = _carry_buckets(beta)
    rows = with_buckets(df, key, time_ms, width, target_rows)
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    positioned = rows.withColumn("_pos", F.row_number().over(w_in) - 1)
    rows = _state_in_bucket(positioned, key, value, alpha)
    summary = _bucket_summary(positioned, key, value, alpha)
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = (
        summary.withColumn("_idx", F.row_number().over(across))
        .withColumn("_seed", F.first(F.col("_first.v")).over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_prior", F.collect_list(F.struct(F.col("_end").alias("end"), F.col("_n").alias("n")))
                    .over(across.rowsBetween(-carry_buckets, -1)))
    )
    # The fold starts from the key's first value when the frame reaches back to its first bucket.
    start = F.when(F.col("_idx") <= carry_buckets + 1, F.col("_seed")).otherwise(F.lit(0.0))
    carry = summary.select(
        key,
        "_bucket",
        F.aggregate("_prior", start, lambda acc, b: acc * F.pow(F.lit(beta), b["n"]) + b["end"]).alias("_carry_in"),
        (F.col("_idx") == 1).alias("_first_bucket"),
    )
    smoothed = F.col("_local") + F.pow(F.lit(beta), F.col("_pos") + 1) * F.col("_carry_in")
    is_first = F.col("_first_bucket") & (F.col("_pos") == 0)
    return (
        rows.join(carry, [key, "_bucket"], "left")
        .withColumn("smoothed", F.when(is_first, F.col(value).cast("double")).otherwise(smoothed))
        .drop("_bucket", "_pos", "_local", "_carry_in", "_first_bucket")
    )
