"""Time-bucketed ordered scans against plain sequential versions, on small made-up inputs.

A tiny bucket width puts almost every row in its own bucket, so the values
carried across buckets decide the result.
"""

import collections

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.operators import sequences

KEYS = ["a", "b", "c"]

events = st.lists(
    st.tuples(st.sampled_from(KEYS), st.integers(min_value=-50, max_value=400), st.integers(min_value=-5, max_value=9)),
    min_size=1, max_size=60,
)


def _frame(spark, rows):
    data = [(k, t, v, i) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, t long, v long, i long")


@settings(max_examples=12, deadline=None)
@given(events, st.sampled_from([1, 7, 50, 1000]))
def test_gaps(spark, rows, width):
    times = _frame(spark, rows).select("k", "t").distinct()
    got = sorted(map(tuple, sequences.gaps(times, "k", "t", 20, width).collect()))
    expected = []
    for k in KEYS:
        ts = sorted({t for kk, t, _ in rows if kk == k})
        expected += [(k, a, b) for a, b in zip(ts, ts[1:]) if b - a > 20]
    assert got == sorted(expected)


@settings(max_examples=12, deadline=None)
@given(events, st.sampled_from([1, 7, 50, 1000]))
def test_episodes(spark, rows, width):
    got = sequences.episodes(_frame(spark, rows), "k", "t", 10, width).select("k", "i", "episode_start").collect()
    got = {(r.k, r.i): r.episode_start for r in got}
    expected = {}
    for k in KEYS:
        mine = sorted((t, i) for i, (kk, t, _) in enumerate(rows) if kk == k)
        start, prev = None, None
        for t, i in mine:
            if prev is None or t - prev > 10:
                start = t
            expected[(k, i)] = start
            prev = t
    assert got == expected


@settings(max_examples=12, deadline=None)
@given(events, st.sampled_from([1, 7, 50, 1000]))
def test_running_sum(spark, rows, width):
    df = _frame(spark, rows)
    out = sequences.running_sum(df, "k", "v", [F.col("t"), F.col("i")], "t", "total", width)
    got = {r.i: r.total for r in out.collect()}
    expected, totals = {}, collections.Counter()
    for t, i, k, v in sorted((t, i, k, v) for i, (k, t, v) in enumerate(rows)):
        totals[k] += v
        expected[i] = totals[k]
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(events, st.sampled_from([1, 7, 50, 1000]))
def test_exponential_smoothing(spark, rows, width):
    df = _frame(spark, rows).withColumn("x", F.col("v").cast("double"))
    out = sequences.exponential_smoothing(df, "k", "x", ["t", "i"], "t", 0.3, width)
    got = {r.i: r.smoothed for r in out.collect()}
    expected, state = {}, {}
    for t, i, k, v in sorted((t, i, k, v) for i, (k, t, v) in enumerate(rows)):
        state[k] = float(v) if k not in state else 0.3 * v + 0.7 * state[k]
        expected[i] = state[k]
    assert got.keys() == expected.keys()
    for i, v in expected.items():
        assert got[i] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_smoothing_long_run_in_one_bucket(spark):
    # 3,000 readings of one sensor in one bucket: many chunks, more than the carried chunk states.
    rows = [("a", n, (n * 37) % 11 - 5, n) for n in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, v long, i long").withColumn("x", F.col("v").cast("double"))
    got = {r.i: r.smoothed for r in sequences.exponential_smoothing(df, "k", "x", ["t", "i"], "t", 0.3, 10**9).collect()}
    state = None
    for _, t, v, i in rows:
        state = float(v) if state is None else 0.3 * v + 0.7 * state
        assert got[i] == pytest.approx(state, rel=1e-12, abs=1e-12)


def test_null_times_sort_first(spark):
    rows = [("a", None, 4, 0), ("a", 5, 8, 1), ("a", None, 6, 2)]
    df = spark.createDataFrame(rows, "k string, t long, v long, i long").withColumn("x", F.col("v").cast("double"))
    got = {r.i: r.smoothed for r in sequences.exponential_smoothing(df, "k", "x", ["t", "i"], "t").collect()}
    assert got[0] == 4.0
    assert got[2] == pytest.approx(0.3 * 6 + 0.7 * 4)
    assert got[1] == pytest.approx(0.3 * 8 + 0.7 * got[2])


@settings(max_examples=8, deadline=None)
@given(events)
def test_adaptive_buckets(spark, rows):
    # A target of three rows per bucket gives a busy key many buckets.
    df = _frame(spark, rows)
    times = df.select("k", "t").distinct()
    got = sorted(map(tuple, sequences.gaps(times, "k", "t", 20, target_rows=3).collect()))
    expected = []
    for k in KEYS:
        ts = sorted({t for kk, t, _ in rows if kk == k})
        expected += [(k, a, b) for a, b in zip(ts, ts[1:]) if b - a > 20]
    assert got == sorted(expected)
    out = sequences.running_sum(df, "k", "v", [F.col("t"), F.col("i")], "t", "total", target_rows=3)
    totals, want = collections.Counter(), {}
    for t, i, k, v in sorted((t, i, k, v) for i, (k, t, v) in enumerate(rows)):
        totals[k] += v
        want[i] = totals[k]
    assert {r.i: r.total for r in out.collect()} == want
    smoothed = sequences.exponential_smoothing(df.withColumn("x", F.col("v").cast("double")), "k", "x", ["t", "i"], "t",
                                               target_rows=3)
    state, want = {}, {}
    for t, i, k, v in sorted((t, i, k, v) for i, (k, t, v) in enumerate(rows)):
        state[k] = float(v) if k not in state else 0.3 * v + 0.7 * state[k]
        want[i] = state[k]
    got = {r.i: r.smoothed for r in smoothed.collect()}
    assert all(got[i] == pytest.approx(v, rel=1e-12, abs=1e-12) for i, v in want.items())


def test_bucket_numbers_follow_time_for_extreme_times(spark):
    rows = [("a", -(2**63) + 1), ("a", 0), ("a", 2**63 - 1), ("a", None), ("b", 5)]
    df = spark.createDataFrame(rows, "k string, t long")
    out = sorted((r.k, r.t if r.t is not None else -(2**64), r._bucket) for r in sequences.with_buckets(df, "k", "t", target_rows=1).collect())
    buckets = [b for k, t, b in out if k == "a"]
    assert buckets == sorted(buckets) and len(set(buckets)) == 4


def test_buckets_hold_equally_many_rows(spark):
    # readings made up for the test: a steady sensor, one that sends all at once, and one far-off time
    rows = [("steady", i * 1000) for i in range(20_000)] + [("burst", 5_000_000 + i) for i in range(20_000)] + [("steady", 253402300799999)]
    df = spark.createDataFrame(rows, "k string, t long")
    sizes = sequences.with_buckets(df, "k", "t", target_rows=1000).groupBy("k", "_bucket").count().collect()
    assert max(r["count"] for r in sizes) < 2000 and len(sizes) > 30
