"""Hourly levels, alert limits and offset runs on small made-up rows."""

import datetime as dt

from furrow.operators import delivery, levels

HOUR = levels.HOUR_MS
T0 = dt.datetime(2026, 3, 2)
READINGS = ("log_partition int, log_offset long, log_time timestamp, sensor_id string, temperature float, humidity float, "
            "status string, timestamp long")


def test_levels_weigh_readings_by_the_time_they_hold(spark):
    def read(offset, sensor, temperature, at):
        return 0, offset, T0 + dt.timedelta(seconds=offset), sensor, temperature, 50.0, "OK", at

    rows = [
        read(1, "sensor_111", 10.0, HOUR - 600_000), read(1, "sensor_111", 10.0, HOUR - 600_000),
        read(2, "sensor_111", 20.0, HOUR + 300_000),
        read(3, "sensor_111", 99.0, 5 * HOUR), read(4, "sensor_111", 30.0, 5 * HOUR),  # the later append counts
        read(5, "sensor_111", float("nan"), HOUR), read(6, "other", 1.0, HOUR), read(7, "sensor_111", 1.0, None),
        read(8, "sensor_222", 5.0, 253402300799999),
    ]
    out = levels.hourly_levels(spark.createDataFrame(rows, READINGS)).selectExpr(
        "sensor_id", "unix_millis(hour) div 3600000 as hour", "temperature", "covered_ms")
    got = {(r.sensor_id, r.hour): (round(r.temperature, 9), r.covered_ms) for r in out.collect()}
    assert got == {
        ("sensor_111", 0): (10.0, 600_000),
        ("sensor_111", 1): (round((10 * 300_000 + 20 * 1_800_000) / 2_100_000, 9), 2_100_000),
        ("sensor_111", 5): (30.0, 1_800_000),
        ("sensor_222", 253402300799999 // HOUR): (5.0, 1),
    }


def test_limits_of_an_empty_table_raise_no_alert(spark):
    out = levels.alert_limits(spark.createDataFrame([], READINGS))
    assert out.count() == 61 * 81 and out.where("alerts + confirmed + missed > 0").isEmpty()


def test_runs_go_on_across_blocks(spark):
    size = 1 << delivery.BLOCK_BITS
    offsets = [*range(size - 2, size + 3), size + 1, 5, 7, *range(3 * size - 1, 3 * size + 1), 4 * size - 1, 2 * size]
    rows = [("a", 0, o, T0 + dt.timedelta(seconds=o)) for o in offsets] + [("b", 0, size + 3, T0)]
    out = delivery.offset_runs(spark.createDataFrame(rows, "topic string, log_partition int, log_offset long, log_time timestamp"))
    got = {(r.topic, r.first_offset, r.last_offset, r.records, r.repeated) for r in out.collect()}
    assert got == {
        ("a", 5, 5, 1, 0), ("a", 7, 7, 1, 0), ("a", size - 2, size + 2, 6, 1), ("a", 2 * size, 2 * size, 1, 0),
        ("a", 3 * size - 1, 3 * size, 2, 0), ("a", 4 * size - 1, 4 * size - 1, 1, 0), ("b", size + 3, size + 3, 1, 0)}
