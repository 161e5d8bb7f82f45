"""Sensor jobs checked against reference SQL (with a tolerance for double averages) and plain-Python statements."""

import collections
import math
import os

import duckdb
import pytest

from compare import compare, duck
from furrow.plans import sensors as plans
from furrow.plans import streams

TOLERANT = {
    "sensor_minute_stats": (plans.sensor_minute_stats, plans.SENSOR_MINUTE_STATS_SQL),
    "sensor_daily_profile": (plans.sensor_daily_profile, plans.SENSOR_DAILY_PROFILE_SQL),
    "sensor_drift_detection": (plans.sensor_drift_detection, plans.SENSOR_DRIFT_DETECTION_SQL),
    "sensor_sliding_temperature": (plans.sensor_sliding_temperature, plans.SENSOR_SLIDING_TEMPERATURE_SQL),
    "duplicate_key_conflicts": (plans.duplicate_key_conflicts, plans.DUPLICATE_KEY_CONFLICTS_SQL),
    "sensor_latest_state": (plans.sensor_latest_state, plans.SENSOR_LATEST_STATE_SQL),
    "sensor_latest_state_stream": (streams.sensor_latest_state_stream, plans.SENSOR_LATEST_STATE_SQL),
    "alert_episodes_stream": (streams.alert_episodes_stream, plans.ALERT_EPISODES_SQL),
    "valid_telemetry": (plans.valid_telemetry, plans.VALID_TELEMETRY_SQL),
}


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(TOLERANT))
def test_matches_reference_sql(spark, data_dir, name):
    job, sql = TOLERANT[name]
    ok, message = compare(job(spark, data_dir), sql, data_dir)
    assert ok, message


def _telemetry(data_dir, distinct=True):
    q = f"SELECT {'DISTINCT' if distinct else ''} * FROM read_parquet('{os.path.join(data_dir, 'sensor_telemetry.parquet')}')"
    return duckdb.connect().execute(q).fetchall()


def _alert(t, h):
    import numpy as np

    high = t is not None and not math.isnan(t) and np.float32(t) > np.float32(35)
    low = h is not None and not math.isnan(h) and np.float32(h) < np.float32(20)
    return high, low


def test_smoothed_temperature_sequential(spark, data_dir):
    import re

    rows = [r for r in _telemetry(data_dir) if r[4] and re.fullmatch(r"sensor_[1-9]{3}", r[4]) and r[5] is not None and not math.isnan(r[5])]
    # Readings without a time sort first, as ascending order puts nulls first.
    rows.sort(key=lambda r: (r[4], r[8] is not None, r[8] if r[8] is not None else 0, r[0], r[1]))
    expected, state = {}, {}
    for r in rows:
        s = r[5] if r[4] not in state else 0.3 * r[5] + 0.7 * state[r[4]]
        state[r[4]] = s
        expected[(r[0], r[1])] = s
    got = {(r.log_partition, r.log_offset): r.smoothed for r in plans.sensor_smoothed_temperature(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_temperature_quantiles_rank_error(spark, data_dir):
    import re

    values = collections.defaultdict(list)
    for r in _telemetry(data_dir):
        if r[4] and re.fullmatch(r"sensor_[1-9]{3}", r[4]) and r[5] is not None and not math.isnan(r[5]):
            values[r[4]].append(r[5])
    got = {r.sensor_id: r for r in plans.sensor_temperature_quantiles(spark, data_dir).collect()}
    assert got.keys() == values.keys()
    for sensor, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[sensor].readings == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = getattr(got[sensor], col)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1, (sensor, col)


def test_approx_distinct_sensors_within_five_percent(spark, data_dir):
    exact = duck(data_dir).execute(
        "SELECT date_trunc('hour', log_time) AS h, count(DISTINCT sensor_id), count(*) FROM sensor_telemetry "
        "GROUP BY 1 HAVING count(sensor_id) > 0").fetchall()
    expected = {h.replace(tzinfo=None): (d, n) for h, d, n in exact}
    got = {r.hour: (r.sensors, r.records) for r in plans.approx_distinct_sensors_per_hour(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for h, (d, n) in expected.items():
        assert got[h][1] == n
        assert abs(got[h][0] - d) <= 0.05 * d


def test_alert_job_matches_rule(spark, data_dir):
    expected = []
    for r in _telemetry(data_dir, distinct=False):
        if all(v is None for v in r[4:9]):
            continue
        high, low = _alert(r[5], r[6])
        if high or low:
            expected.append((r[0], r[1], high, low))
    got = [(r.log_partition, r.log_offset, r.high_temperature, r.low_humidity) for r in streams.sensor_alert_job(spark, data_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_tap_counts(spark, data_dir):
    rows = _telemetry(data_dir, distinct=False)
    expected = (
        len(rows),
        sum(all(v is None for v in r[4:9]) for r in rows),
        sum(r[5] is not None and math.isnan(r[5]) for r in rows),
        sum(any(_alert(r[5], r[6])) for r in rows),
    )
    got = streams.stream_tap_counts(spark, data_dir).first()
    assert (got.records, got.null_values, got.nan_temperature, got.alerts) == expected


def test_alert_counts_per_minute(spark, data_dir):
    per_minute = collections.defaultdict(lambda: [0, set()])
    for r in _telemetry(data_dir):
        ts = r[8]
        if ts is None or not (0 <= ts <= 253402300799999) or not any(_alert(r[5], r[6])):
            continue
        m = per_minute[ts // 60000]
        m[0] += 1
        m[1].add(r[4])
    expected = {k: (v[0], len({s for s in v[1] if s is not None})) for k, v in per_minute.items()}
    got = {int(r.minute.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()) // 60: (r.alerts, r.sensors)
           for r in streams.alert_counts_per_minute_stream(spark, data_dir).collect()}
    assert got == expected


def test_status_classifier_beats_majority(spark, sf001):
    out = plans.sensor_status_classifier(spark, sf001).collect()
    counts = collections.Counter(r.status for r in out)
    majority = max(counts.values()) / len(out)
    accuracy = sum(r.status == r.predicted for r in out) / len(out)
    assert accuracy >= majority + 0.05


def test_clusters_and_scores_cover_valid_sensors(spark, sf001):
    clusters = plans.sensor_profile_clusters(spark, sf001).collect()
    assert len(clusters) == 729 and {r.cluster for r in clusters} <= set(range(4))
    scores = plans.sensor_anomaly_scores(spark, sf001)
    assert scores.where("score is not null").count() > 0


def test_cleanup_switches_readers_to_the_new_version(spark, tmp_path):
    columns = "sensor_id string, temperature float, humidity int, status string, timestamp bigint"
    table = str(tmp_path / "table")
    for version, good in enumerate((1, 2)):
        data_dir = str(tmp_path / f"data{version}")
        rows = [("sensor_123", 20.0, 50, "OK", n) for n in range(good)] + [("junk", 20.0, 50, "OK", 9)]
        spark.createDataFrame(rows, columns).write.parquet(f"{data_dir}/sensor_readings.parquet")
        if version:
            assert plans.current_readings(spark, table).count() == 1
        plans.sensor_readings_cleanup(spark, data_dir, table)
        assert plans.current_readings(spark, table).count() == good
