"""First reads of a log: exact for any order of reading, with state that grows with gaps only."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from furrow.streaming import once, runner

LOG = "log_partition int, log_offset bigint, at timestamp, number bigint, value float, text string, money decimal(21,2)"


def test_ranges_match_a_set():
    rng = random.Random(3)
    firsts, ends, seen = np.empty(0, np.int64), np.empty(0, np.int64), set()
    for _ in range(300):
        start = rng.randint(0, 400)
        offsets = np.array([start + rng.randint(0, 30) for _ in range(rng.randint(0, 25))], np.int64)
        firsts, ends, new = once.add_offsets(firsts, ends, offsets)
        assert sorted(offsets[new].tolist()) == sorted(set(offsets.tolist()) - seen)
        seen |= set(offsets.tolist())
        assert [o for a, b in zip(firsts, ends, strict=True) for o in range(a, b)] == sorted(seen)
        assert (firsts[1:] > ends[:-1]).all()


def test_state_grows_with_gaps_and_values_stay(spark, scratch, monkeypatch):
    monkeypatch.setattr(once, "BLOCK", 1000)
    when = dt.datetime(2026, 3, 2, 1, 2, 3, 456789)
    # records made up for the test: nulls, NaN, and numbers that a double cannot hold
    row = lambda p, i: (p, i, when if i % 2 else None, (1 << 62) + i if i % 3 else None, float("nan") if i % 5 == 0 else None if i % 5 == 1 else i / 7, f"é{i}" if i % 4 else None, None)
    topic, out, state = (f"{scratch}/{name}" for name in ("topic", "out", "state"))
    reads = [[(0, i) for i in range(3000)], [(0, i) for i in range(2500, 4000)], [(1, i) for i in range(0, 1000)] + [(0, i) for i in range(4100, 5000)], [(1, i) for i in range(500, 2000)] * 2]
    for read in reads:
        spark.createDataFrame([row(*r) for r in read], LOG).coalesce(1).write.mode("append").parquet(topic)
        stream = once.first_reads(spark.readStream.schema(LOG).parquet(topic))
        runner.await_all(runner.start(stream.writeStream.format("parquet").option("path", out), state))
    got = spark.read.parquet(out)
    want = spark.createDataFrame([row(*r) for r in sorted({r for read in reads for r in read})], LOG)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    kept = spark.read.format("statestore").load(state)
    ranges = kept.select(F.size("value.groupState.firsts").alias("n")).collect()
    assert [r.n for r in ranges] == [1] * 7  # 6900 records in seven blocks, none of which has a gap inside
