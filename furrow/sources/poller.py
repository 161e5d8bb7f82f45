"""Incremental polling of a relational table by an insert-time column.

Each poll reads the rows with ``lo <= ts < hi``: the bound is pushed into the
scan (Parquet row-group statistics, or the WHERE clause of a JDBC query).
``hi`` trails the clock by a configurable lag, because rows stamped with a
second can commit after that second was polled.  ``hi`` is stored only after
the slice has been written, so a failed write is polled again.

A poller that has fallen behind by many slices catches up with
``catch_up_at_once``: the due rows are read in one pass, each row is tagged
with the poll it belongs to, and every slice is written by one job.  Polling
slice after slice would read a table that is not clustered by insert time
once per slice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _utc(moment: dt.datetime | None) -> dt.datetime | None:
    """Aware UTC datetime; a naive value (as Spark returns them) is read as the process's local time."""
    if moment is None:
        return None
    aware = moment if moment.tzinfo is not None else moment.astimezone()
    return aware.astimezone(dt.timezone.utc)


def _micros(moment: dt.datetime) -> int:
    """Exact epoch microseconds of an aware datetime: a poll's number."""
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


class TimestampPoller:
    def __init__(self, state_path: str, column: str = "timestamp", lag: dt.timedelta = dt.timedelta(0)):
        self.state_path = state_path
        self.column = column
        self.lag = lag

    def stored_bound(self, spark: SparkSession):
        """The upper bound of the last successful poll, or None before the first."""
        try:
            row = spark.read.parquet(self.state_path).agg(F.max("hi").alias("hi")).first()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        return _utc(row["hi"]) if row else None

    def poll(self, spark: SparkSession, table: DataFrame, clock: dt.datetime,
             write: Callable[[DataFrame, int], None], start: dt.datetime | None = None,
             max_span: dt.timedelta | None = None, known_bound: dt.datetime | None = None):
        """Write the next slice with ``write(rows, poll_id)`` and store its bound; None when nothing is due."""
        lo = _utc(known_bound or self.stored_bound(spark) or start)
        hi = _utc(clock) - self.lag
        if lo is None or hi <= lo:
            return None
        if max_span is not None:
            hi = min(hi, lo + max_span)
        rows = table.where((F.col(self.column) >= F.lit(lo)) & (F.col(self.column) < F.lit(hi)))
        poll_id = _micros(hi)
        write(rows, poll_id)
        spark.createDataFrame([(poll_id, lo, hi)], "poll_id long, lo timestamp, hi timestamp") \
            .write.mode("append").parquet(self.state_path)
        return lo, hi

    def catch_up(self, spark: SparkSession, table: DataFrame, clock: dt.datetime,
                 write: Callable[[DataFrame, int], None], start: dt.datetime, span: dt.timedelta) -> int:
        """Poll slice after slice of at most ``span`` until the bound reaches the clock minus the lag."""
        polls = 0
        bound = self.stored_bound(spark)
        while True:
            done = self.poll(spark, table, clock, write, start, span, known_bound=bound)
            if done is None:
                return polls
            bound = done[1]
            polls += 1

    def due_slices(self, spark: SparkSession, clock: dt.datetime, start: dt.datetime,
                   span: dt.timedelta) -> list[tuple[dt.datetime, dt.datetime]]:
        """The (lo, hi) bounds of every slice of at most ``span`` still due, from the stored bound to the clock."""
        lo = _utc(self.stored_bound(spark) or start)
        end = _utc(clock) - self.lag
        slices = []
        while lo is not None and lo < end:
            hi = min(end, lo + span)
            slices.append((lo, hi))
            lo = hi
        return slices

    def catch_up_at_once(self, spark: SparkSession, table: DataFrame, clock: dt.datetime,
                         write_tagged: Callable[[DataFrame], None], start: dt.datetime, span: dt.timedelta) -> int:
        """Write every due slice in one job; returns the number of slices.

        ``write_tagged(rows)`` gets the due rows with a ``poll_id`` column (the
        slice's upper bound in epoch microseconds, as ``poll`` numbers it) and
        must write them in one job.  The bounds are stored after that job, so
        a failed write leaves every slice due.
        """
        slices = self.due_slices(spark, clock, start, span)
        if not slices:
            return 0
        first, last = slices[0][0], slices[-1][1]
        t = F.col(self.column)
        rows = table.where((t >= F.lit(first)) & (t < F.lit(last)))
        # Offset from the first bound, rounded down to a whole span: the start of the row's slice.
        offset = F.unix_micros(t) - F.lit(_micros(first))
        width = F.lit(_micros(first + span) - _micros(first))
        slice_hi = F.least(F.lit(_micros(first)) + offset - F.pmod(offset, width) + width, F.lit(_micros(last)))
        write_tagged(rows.withColumn("poll_id", slice_hi))
        bounds = [(_micros(hi), lo, hi) for lo, hi in slices]
        spark.createDataFrame(bounds, "poll_id long, lo timestamp, hi timestamp").coalesce(1) \
            .write.mode("append").parquet(self.state_path)
        return len(slices)
