"""Alert episodes as a stream with session state per sensor and day.

State is keyed by sensor and a slice of reading time (a day by default).
Each state holds the episode fragments of that slice (start, end, readings,
hottest temperature, lowest humidity).  A micro-batch's alert readings are
merged into them: readings and fragments closer than the gap join, and a
late reading can extend a fragment or bridge two.  A batch therefore reads
and rewrites only the slices its readings fall in, however long a sensor's
history is.  Fragments of a slice lie more than the gap apart, so one state
holds at most slice / gap + 1 of them (145 for a day and ten minutes),
however many readings the sensor sends.

The job emits every fragment that changed and a removal for every fragment
absorbed into an earlier one, so the output is a changelog of a table keyed
by (sensor_id, episode_start).  Changes are numbered in the state, so a
micro-batch that runs again gives the same changes the same numbers.  ``join_fragments`` turns that table into
episodes: an episode that runs across a slice boundary is cut there, and
the cut pieces are joined again when they lie within the gap.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pyspark import cloudpickle

from furrow.functions import sensors as S

# Ship this module's functions to Python workers by value, so executors need
# only pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPISODE_GAP_MS = 600_000

# Width of the reading-time slices that key the episode state: one day.
SLICE_MS = 86_400_000

STATE_SCHEMA = ("changes bigint, starts array<bigint>, ends array<bigint>, readings array<bigint>, "
                "max_temperature array<float>, min_humidity array<float>")
OUTPUT_SCHEMA = ("sensor_id string, episode_start bigint, episode_end bigint, readings bigint, "
                 "max_temperature float, min_humidity float, removed boolean, change bigint")


FIELDS = ("start", "end", "readings", "max_temperature", "min_humidity")


def merge_episodes(ep: dict[str, np.ndarray], gap_ms: int) -> dict[str, np.ndarray]:
    """Merge intervals (arrays keyed by ``FIELDS``) closer than ``gap_ms``.

    Sorted by start, an interval opens a new episode when its start lies more
    than ``gap_ms`` after the furthest end seen so far.  Missing extremes are
    NaN and are skipped unless a whole episode has none.
    """
    order = np.lexsort((ep["end"], ep["start"]))
    start, end = ep["start"][order], ep["end"][order]
    reach = np.maximum.accumulate(end)
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = start[1:] - reach[:-1] > gap_ms
    firsts = np.flatnonzero(opens)
    return {
        "start": start[firsts],
        "end": np.maximum.reduceat(end, firsts),
        "readings": np.add.reduceat(ep["readings"][order], firsts),
        "max_temperature": np.fmax.reduceat(ep["max_temperature"][order], firsts),
        "min_humidity": np.fmin.reduceat(ep["min_humidity"][order], firsts),
    }


def _from_state(state: GroupState) -> tuple[int, dict[str, np.ndarray]]:
    changes, starts, ends, counts, temps, hums = state.get if state.exists else (0, [], [], [], [], [])
    return changes, {
        "start": np.asarray(starts, dtype="int64"), "end": np.asarray(ends, dtype="int64"),
        "readings": np.asarray(counts, dtype="int64"),
        "max_temperature": np.asarray([np.nan if v is None else v for v in temps], dtype="float32"),
        "min_humidity": np.asarray([np.nan if v is None else v for v in hums], dtype="float32"),
    }


def _nullable(values: np.ndarray) -> list:
    return [None if v != v else float(v) for v in values.tolist()]


def _update(gap_ms: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        changes, old = _from_state(state)
        merged = old
        for new in batches:  # one Arrow batch at a time: a busy day never stands in memory as a whole
            times = new["timestamp"].to_numpy("int64")
            fresh = {
                "start": times, "end": times, "readings": np.ones(len(times), dtype="int64"),
                "max_temperature": new["temperature"].to_numpy("float32", na_value=np.nan),
                "min_humidity": new["humidity"].to_numpy("float32", na_value=np.nan),
            }
            merged = merge_episodes({f: np.concatenate([merged[f], fresh[f]]) for f in FIELDS}, gap_ms)
        # An episode is unchanged when the old state holds one with the same start, end and readings.
        # Stored starts are sorted, since the state is always saved from a merge.
        if len(old["start"]):
            at = np.minimum(np.searchsorted(old["start"], merged["start"]), len(old["start"]) - 1)
            same = ((old["start"][at] == merged["start"]) & (old["end"][at] == merged["end"])
                    & (old["readings"][at] == merged["readings"]))
        else:
            same = np.zeros(len(merged["start"]), dtype=bool)
        changed = {f: v[~same] for f, v in merged.items()}
        removed = np.setdiff1d(old["start"], merged["start"])
        state.update((
            changes + len(changed["start"]) + len(removed), merged["start"].tolist(), merged["end"].tolist(), merged["readings"].tolist(),
            _nullable(merged["max_temperature"]), _nullable(merged["min_humidity"]),
        ))
        yield _changes(key[0], changed, removed, changes)

    return update


def _changes(sensor: str, changed: dict[str, np.ndarray], removed: np.ndarray, earlier: int) -> pd.DataFrame:
    """Changed episodes followed by removals, whose end, readings and extremes are null; numbered after ``earlier`` changes."""
    n_changed, n_removed = len(changed["start"]), len(removed)
    is_removal = np.concatenate([np.zeros(n_changed, dtype=bool), np.ones(n_removed, dtype=bool)])

    def nullable_int(col: str) -> pd.arrays.IntegerArray:
        values = np.concatenate([changed[col].astype("int64"), np.zeros(n_removed, dtype="int64")])
        return pd.arrays.IntegerArray(values, is_removal.copy())

    def nan_padded(col: str) -> np.ndarray:
        return np.concatenate([changed[col].astype("float32"), np.full(n_removed, np.nan, dtype="float32")])

    return pd.DataFrame({
        "sensor_id": [sensor] * (n_changed + n_removed),
        "episode_start": np.concatenate([changed["start"].astype("int64"), removed.astype("int64")]),
        "episode_end": nullable_int("end"),
        "readings": nullable_int("readings"),
        "max_temperature": nan_padded("max_temperature"),
        "min_humidity": nan_padded("min_humidity"),
        "removed": is_removal,
        "change": earlier + 1 + np.arange(n_changed + n_removed),
    })


def is_alert_reading() -> Column:
    """Whether a record of the sensor topic is an alert with a sensor and a time."""
    return F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull() & S.is_alert(F.col("temperature"), F.col("humidity"))


def with_extremes(alerts: DataFrame) -> DataFrame:
    """Alert readings whose null and NaN values do not count toward the extremes."""
    usable = [F.when(S.is_usable(F.col(c)), F.col(c)).alias(c) for c in ("temperature", "humidity")]
    return alerts.select("sensor_id", "timestamp", *usable)


def reading_slice(ms: Column, slice_ms: int = SLICE_MS) -> Column:
    """Number of the ``slice_ms``-wide slice of epoch milliseconds that ``ms`` falls in."""
    return F.floor(ms / F.lit(slice_ms)).cast("bigint")


def episode_changes(alerts: DataFrame, gap_ms: int = EPISODE_GAP_MS, slice_ms: int = SLICE_MS) -> DataFrame:
    """Stateful merge of alert readings into fragments per sensor and slice; emits changed and removed fragments."""
    sliced = alerts.withColumn("slice", reading_slice(F.col("timestamp"), slice_ms))
    return sliced.groupBy("sensor_id", "slice").applyInPandasWithState(
        _update(gap_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def join_fragments(fragments: DataFrame, gap_ms: int = EPISODE_GAP_MS, slice_ms: int = SLICE_MS) -> DataFrame:
    """Episodes from fragments (sensor_id, episode_start, episode_end, readings, max_temperature, min_humidity).

    Inside a slice, fragments are already more than ``gap_ms`` apart, so only
    a slice's first fragment can continue an episode: the one holding the
    previous slice's last fragment, when it ends within the gap.  An episode
    can run through many slices, so the start each slice hands on is
    resolved over one summary row per (sensor, slice); rows and episodes stay
    spread over all tasks.
    """
    pieces = fragments.withColumn("_slice", reading_slice(F.col("episode_start"), slice_ms))
    per_slice = pieces.groupBy("sensor_id", "_slice").agg(
        F.min("episode_start").alias("_first_start"),
        F.max("episode_start").alias("_last_start"),
        F.max("episode_end").alias("_last_end"),
        F.count(F.lit(1)).alias("_fragments"),
    )
    order = Window.partitionBy("sensor_id").orderBy("_slice")
    links_back = F.coalesce(F.col("_first_start").cast("decimal(20,0)") - F.lag("_last_end").over(order) <= gap_ms, F.lit(False))
    per_slice = per_slice.withColumn("_links_back", links_back)
    # The start of the episode the slice's last fragment belongs to, where the slice alone decides it.
    decided = F.when((F.col("_fragments") > 1) | ~F.col("_links_back"), F.col("_last_start"))
    carried = F.max(decided).over(order.rowsBetween(Window.unboundedPreceding, -1))
    continuing = per_slice.withColumn("_carried", carried).where(F.col("_links_back")).select(
        "sensor_id", "_slice", F.col("_first_start").alias("episode_start"), "_carried"
    )
    keyed = pieces.join(continuing, ["sensor_id", "_slice", "episode_start"], "left").withColumn(
        "_episode", F.coalesce(F.col("_carried"), F.col("episode_start"))
    )
    return keyed.groupBy("sensor_id", F.col("_episode").alias("episode_start")).agg(
        F.max("episode_end").alias("episode_end"),
        F.sum("readings").alias("readings"),
        F.max("max_temperature").alias("max_temperature"),
        F.min("min_humidity").alias("min_humidity"),
    )
