"""First reads of a log: every record passes once, however often and however late it is read.

State is kept per partition and block of offsets, as the ranges of offsets already
seen.  A block without gaps is one range, so state grows with the gaps in what was
read and not with the records; a partition may lag behind the others for any time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Executors then need only pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Offsets that share a state row.  A busy partition is spread over as many tasks as it has blocks in a batch.
BLOCK = 65_536

STATE = "firsts array<bigint>, ends array<bigint>"


def add_offsets(firsts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges [first, end) after ``offsets`` came in, and the places of those that are new, one for each."""
    if len(firsts):
        at = np.searchsorted(firsts, offsets, side="right") - 1
        unseen = np.flatnonzero((at < 0) | (offsets >= ends[at]))
    else:
        unseen = np.arange(len(offsets))
    new, place = np.unique(offsets[unseen], return_index=True)
    starts, stops = np.sort(np.concatenate([firsts, new])), np.sort(np.concatenate([ends, new + 1]))
    if len(starts):
        apart = starts[1:] != stops[:-1]
        starts, stops = starts[np.r_[True, apart]], stops[np.r_[apart, True]]
    return starts, stops, np.sort(unseen[place])


def _pass_new(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    firsts, ends = (np.asarray(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for frame in frames:
        firsts, ends, new = add_offsets(firsts, ends, frame["log_offset"].to_numpy(np.int64))
        if len(new):
            yield frame.iloc[new]
    state.update((firsts.tolist(), ends.tolist()))


def _to_text(name: str, kind: T.DataType) -> Column:
    """A value as text that ``_from_text`` turns back exactly; pandas would change nulls, NaN and large numbers."""
    return F.unix_micros(name).cast("string") if isinstance(kind, T.TimestampType) else F.col(name).cast("string")


def _from_text(name: str, kind: T.DataType) -> Column:
    return F.timestamp_micros(F.col(name).cast("bigint")) if isinstance(kind, T.TimestampType) else F.col(name).cast(kind)


def first_reads(stream: DataFrame) -> DataFrame:
    """The records of ``stream`` without those whose (log_partition, log_offset) was read before.

    All other columns must be atomic; they pass unchanged.  Select the few that are
    needed before, as each goes through a Python worker.  Copies are taken to be
    identical.  The result may be aggregated in update mode.
    """
    values = [f for f in stream.schema.fields if f.name not in ("log_partition", "log_offset")]
    block = F.floor(F.col("log_offset") / BLOCK).cast("bigint").alias("offset_block")
    texts = stream.select("log_partition", block, "log_offset", *[_to_text(f.name, f.dataType).alias(f.name) for f in values])
    new = texts.groupBy("log_partition", "offset_block").applyInPandasWithState(
        _pass_new, texts.schema, STATE, "append", GroupStateTimeout.NoTimeout)
    types = {f.name: f.dataType for f in values}
    return new.select(*[_from_text(c, types[c]).alias(c) if c in types else F.col(c) for c in stream.columns])
