"""Stream jobs: several micro-batches equal one batch, a restart resumes without loss or double counting,
and a retried micro-batch adds nothing."""

import os

import pytest
from pyspark.sql import functions as F

from compare import compare
from furrow import schemas
from furrow.operators import messages as msg_ops
from furrow.plans import streams as plans
from furrow.sources.topics import read_topic
from furrow.streaming import jobs


def split_topic(spark, data_dir, table, out, parts=3):
    """Write the topic as ``parts`` files in append-time order, one write per file."""
    df = read_topic(spark, os.path.join(data_dir, f"{table}.parquet")).withColumn("_t", F.unix_micros("log_time"))
    bounds = df.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_t") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_t") <= edges[i + 1])
        path = f"{out}/part{i}"
        df.where(cond).drop("_t").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(spark, paths, topic_dir):
    """Move parts into the watched folder one at a time, as new files arriving on the topic."""
    for i, p in enumerate(paths):
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(topic_dir)


def test_summary_stream_in_batches_equals_batch(spark, sf001, scratch):
    parts = split_topic(spark, sf001, "sales_json_messages", f"{scratch}/parts")
    topic = f"{scratch}/topic"
    stage(spark, parts, topic)
    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/ck")
    jobs.sales_summary(spark, topic, paths, max_files_per_trigger=1)
    got = jobs.summary_totals(spark, paths)
    expected = msg_ops.category_totals(msg_ops.exact_lines(read_topic(spark, os.path.join(sf001, "sales_json_messages.parquet"))))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    batches = spark.read.parquet(paths.sink("summary")).select("batch_id").distinct().count()
    assert batches >= 3


def test_summary_resumes_after_stop(spark, sf001, scratch):
    parts = split_topic(spark, sf001, "sales_json_messages", f"{scratch}/parts")
    topic = f"{scratch}/topic"
    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/ck")
    stage(spark, parts[:2], topic)
    jobs.sales_summary(spark, topic, paths)
    stage(spark, parts[2:], topic)
    jobs.sales_summary(spark, topic, paths)
    got = jobs.summary_totals(spark, paths)
    expected = msg_ops.category_totals(msg_ops.exact_lines(read_topic(spark, os.path.join(sf001, "sales_json_messages.parquet"))))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    rejects = spark.read.parquet(paths.sink("rejects"))
    assert rejects.count() == read_topic(spark, os.path.join(sf001, "sales_json_messages.parquet")).transform(
        msg_ops.parse).where(F.col("status").isin("null_value", "invalid_json")).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sensor_table_load_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ok, message = compare(plans.sensor_table_load(spark, data_dir), plans.SENSOR_TABLE_LOAD_SQL, data_dir)
    assert ok, message


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_table_load_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ok, message = compare(plans.sales_table_load(spark, data_dir), plans.SALES_TABLE_LOAD_SQL, data_dir)
    assert ok, message


def test_sensor_load_retry_adds_nothing(spark, sf001, scratch):
    tele = read_topic(spark, os.path.join(sf001, "sensor_telemetry.parquet"), schemas.SENSOR_TOPIC)
    sink = jobs.SensorTableSink(os.path.join(sf001, "sensor_readings.parquet"), f"{scratch}/inserted", f"{scratch}/rejects")
    first, second = tele.where("log_offset % 2 = 0"), tele.where("log_offset % 2 = 1")
    inserted = jobs.inserted_readings(f"{scratch}/inserted")
    assert inserted.read(spark).isEmpty()
    sink(first, 0)
    once = inserted.read(spark).count()
    sink(first, 0)  # the same micro-batch run again after a failure
    assert inserted.read(spark).count() == once > 0
    sink(second, 1)
    sink(second, 1)
    total = inserted.read(spark)
    assert total.count() == total.select("sensor_id", "timestamp").distinct().count()
    sink(first, 2)  # records already loaded by an earlier batch are not inserted again
    assert inserted.read(spark, batch_id=2).isEmpty()
    days = [r.day for r in total.select(inserted.day.alias("day")).distinct().collect()]
    assert -1 in days and all(-1 <= d <= jobs.LAST_DAY for d in days)
    one_day = inserted.read(spark, days=[max(days)])
    assert one_day.count() == total.where(inserted.day == max(days)).count()
    assert all(f"/day={max(days)}/" in f for f in one_day.inputFiles())


def test_sensor_load_refuses_mismatched_target(spark, sf001, scratch):
    bad = f"{scratch}/bad_target"
    spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet")).withColumn("humidity", F.col("humidity").cast("double")) \
        .write.parquet(bad)
    sink = jobs.SensorTableSink(bad, f"{scratch}/inserted", f"{scratch}/rejects")
    tele = read_topic(spark, os.path.join(sf001, "sensor_telemetry.parquet"), schemas.SENSOR_TOPIC)
    with pytest.raises(ValueError):
        sink(tele, 0)


def test_topic_scan_copies_records(spark, sf001):
    got = plans.topic_scan(spark, sf001)
    src = read_topic(spark, os.path.join(sf001, "sales_json_messages.parquet"), schemas.SALES_JSON_TOPIC)
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_avro_round_trip_keeps_values(spark, odd):
    back = plans.sensor_avro_ingest(spark, odd)
    src = read_topic(spark, os.path.join(odd, "sensor_telemetry.parquet"), schemas.SENSOR_TOPIC)
    src = src.where(~(F.col("sensor_id").isNull() & F.col("temperature").isNull() & F.col("humidity").isNull()
                      & F.col("status").isNull() & F.col("timestamp").isNull()))
    cols = ["log_partition", "log_offset", *schemas.SENSOR_VALUE_FIELDS]
    assert back.select(cols).exceptAll(src.select(cols)).count() == 0
    assert src.select(cols).exceptAll(back.select(cols)).count() == 0
    streamed = plans.sensor_avro_ingest(spark, odd, stream=True)
    assert streamed.select(cols).exceptAll(src.select(cols)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_summary_equals_table_revenue(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ok, message = compare(plans.published_sales_summary(spark, data_dir), plans.PUBLISHED_SALES_SUMMARY_SQL, data_dir)
    assert ok, message


def test_publish_json_decodes_back(spark, sf001):
    import base64
    import decimal
    import json

    from furrow.plans import publish

    rows = publish.sales_table_publish_json(spark, sf001).collect()
    table = {(r.transaction_id, r.timestamp): r for r in spark.read.parquet(os.path.join(sf001, "sales_transactions.parquet")).collect()}
    assert len(rows) == len(table)
    for r in rows[:2000]:
        msg = json.loads(r.value)
        src = table[(r.transaction_id, r.timestamp)]
        assert set(msg) == {"transaction_id", "product_id", "category", "quantity", "price", "timestamp"}
        cents = int.from_bytes(base64.b64decode(msg["price"]), "big", signed=True)
        assert decimal.Decimal(cents) / 100 == src.price and msg["quantity"] == src.quantity
        assert r.topic == "sales-json-sales_transactions"


def test_poller_resumes_from_stored_bound(spark, sf001, scratch):
    import datetime as dt

    from furrow.sources.poller import TimestampPoller

    table = spark.read.parquet(os.path.join(sf001, "sales_transactions.parquet"))
    out = f"{scratch}/slices"
    poller = TimestampPoller(f"{scratch}/state", lag=dt.timedelta(minutes=5))

    def write(rows, poll_id):
        rows.write.parquet(f"{out}/poll_id={poll_id}")

    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    poller.catch_up(spark, table, dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc), write, start, dt.timedelta(hours=12))
    assert poller.stored_bound(spark).replace(tzinfo=dt.timezone.utc) == dt.datetime(2026, 3, 4, 23, 55, tzinfo=dt.timezone.utc)
    # A failed write stores no bound, so the same slice is polled again.
    def failing(rows, poll_id):
        raise IOError("sink unavailable")

    with pytest.raises(IOError):
        poller.poll(spark, table, dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc), failing, start)
    poller.catch_up(spark, table, dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc), write, start, dt.timedelta(hours=12))
    got = spark.read.parquet(out).drop("poll_id")
    assert got.count() == table.count()
    assert got.exceptAll(table).count() == 0


def test_catch_up_at_once_matches_slice_by_slice(spark, sf001, scratch):
    import datetime as dt

    from furrow.sources.poller import TimestampPoller

    table = spark.read.parquet(os.path.join(sf001, "sales_transactions.parquet"))
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    clock = dt.datetime(2026, 3, 10, 7, 30, tzinfo=dt.timezone.utc)
    span = dt.timedelta(hours=12)
    one = TimestampPoller(f"{scratch}/one", lag=dt.timedelta(minutes=5))

    def write(rows, poll_id):
        rows.withColumn("poll_id", F.lit(poll_id)).write.mode("append").parquet(f"{scratch}/slices")

    polls = one.catch_up(spark, table, clock, write, start, span)
    at_once = TimestampPoller(f"{scratch}/all", lag=dt.timedelta(minutes=5))
    written = at_once.catch_up_at_once(spark, table, clock, lambda rows: rows.write.parquet(f"{scratch}/tagged"), start, span)
    assert written == polls
    assert at_once.stored_bound(spark) == one.stored_bound(spark)
    sliced, tagged = spark.read.parquet(f"{scratch}/slices"), spark.read.parquet(f"{scratch}/tagged")
    assert sliced.count() == tagged.count() == table.where(F.col("timestamp") < F.lit(clock - dt.timedelta(minutes=5))).count()
    assert sliced.exceptAll(tagged.select(*sliced.columns)).count() == 0
    assert at_once.catch_up_at_once(spark, table, clock, lambda rows: None, start, span) == 0


def test_alert_episodes_stream_in_batches_and_after_restart(spark, sf001, scratch):
    from furrow.plans import sensors

    parts = split_topic(spark, sf001, "sensor_telemetry", f"{scratch}/parts")
    topic = f"{scratch}/topic"
    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/ck")
    stage(spark, parts[:2], topic)
    jobs.alert_episodes(spark, topic, paths, max_files_per_trigger=1)
    stage(spark, parts[2:], topic)
    jobs.alert_episodes(spark, topic, paths, max_files_per_trigger=1)
    ok, message = compare(jobs.current_episodes(spark, paths), sensors.ALERT_EPISODES_SQL, sf001)
    assert ok, message


def test_late_reading_bridges_episodes(spark, scratch):
    # Made-up alert readings of one sensor: two episodes 15 minutes apart, then a late reading between them.
    rows = [
        (0, 1, "2026-03-02 00:00:00", "sensor_111", 36.0, 50.0, "OK", 0),
        (0, 2, "2026-03-02 00:00:01", "sensor_111", 37.0, 50.0, "OK", 300_000),
        (0, 3, "2026-03-02 00:00:02", "sensor_111", 38.0, 15.0, "OK", 1_200_000),
        (1, 1, "2026-03-02 00:10:00", "sensor_111", float("nan"), 12.0, "OK", 800_000),
    ]
    schema = "log_partition int, log_offset long, log_time string, sensor_id string, temperature float, humidity float, status string, timestamp long"
    df = spark.createDataFrame(rows, schema).withColumn("log_time", F.to_timestamp("log_time")).withColumn("record_key", F.col("sensor_id"))
    df = df.select(*[f.name for f in schemas.SENSOR_TOPIC.fields])
    topic = f"{scratch}/topic"
    df.where("log_partition = 0").coalesce(1).write.parquet(topic)
    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/ck")
    jobs.alert_episodes(spark, topic, paths)
    first = sorted(map(tuple, jobs.current_episodes(spark, paths).collect()))
    assert [(r[1], r[2], r[3]) for r in first] == [(0, 300_000, 2), (1_200_000, 1_200_000, 1)]
    df.where("log_partition = 1").coalesce(1).write.mode("append").parquet(topic)
    jobs.alert_episodes(spark, topic, paths)
    after = [tuple(r) for r in jobs.current_episodes(spark, paths).collect()]
    assert after == [("sensor_111", 0, 1_200_000, 4, 38.0, 12.0)]


def _brute_episodes(readings, gap_ms):
    """Episodes by sorting each sensor's alert times and splitting where the gap exceeds ``gap_ms``."""
    out = []
    for sensor in sorted({s for s, _ in readings}):
        times = sorted(t for s, t in readings if s == sensor)
        start = prev = times[0]
        count = 1
        for t in times[1:]:
            if t - prev > gap_ms:
                out.append((sensor, start, prev, count))
                start, count = t, 0
            prev = t
            count += 1
        out.append((sensor, start, prev, count))
    return out


def test_episodes_join_across_state_slices(spark, scratch):
    # Made-up alert readings (minutes) with one-hour state slices: an episode that runs through three
    # slices, a break, a pair across a boundary, and a late reading that bridges two slices afterwards.
    minute = 60_000
    first = {"sensor_111": [50, 58, 65, 70, 80, 90, 100, 110, 119, 125, 140, 179, 181, 300],
             "sensor_222": [55, 420]}
    late = {"sensor_222": [59, 61, 64, 69]}
    schema = "log_partition int, log_offset long, log_time string, sensor_id string, temperature float, humidity float, status string, timestamp long"

    def frame(batch, partition):
        rows = [(partition, i, "2026-03-02 00:00:00", s, 40.0, 50.0, "OK", m * minute)
                for i, (s, m) in enumerate((s, m) for s, ms in batch.items() for m in ms)]
        df = spark.createDataFrame(rows, schema).withColumn("log_time", F.to_timestamp("log_time"))
        return df.withColumn("record_key", F.col("sensor_id")).select(*[f.name for f in schemas.SENSOR_TOPIC.fields])

    topic = f"{scratch}/topic"
    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/ck")
    frame(first, 0).coalesce(1).write.parquet(topic)
    jobs.alert_episodes(spark, topic, paths, slice_ms=60 * minute)
    frame(late, 1).coalesce(1).write.mode("append").parquet(topic)
    jobs.alert_episodes(spark, topic, paths, slice_ms=60 * minute)
    got = sorted((r[0], r[1], r[2], r[3]) for r in jobs.current_episodes(spark, paths, slice_ms=60 * minute).collect())
    readings = [(s, m * minute) for batch in (first, late) for s, ms in batch.items() for m in ms]
    assert got == _brute_episodes(readings, 10 * minute)


def test_saved_classifier_scores_the_stream(spark, sf001, scratch):
    from furrow.plans import sensors

    batch = sensors.sensor_status_classifier(spark, sf001, model_path=f"{scratch}/model")
    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/ck")
    jobs.score_status_stream(spark, f"{scratch}/model", os.path.join(sf001, "sensor_telemetry.parquet"), paths)
    streamed = spark.read.parquet(paths.sink("predictions"))
    joined = batch.join(streamed.dropDuplicates(["log_partition", "log_offset"]), ["log_partition", "log_offset"])
    assert joined.count() == batch.count()
    assert joined.where(batch["predicted"] != streamed["predicted"]).count() == 0


def test_summary_rebuild_starts_from_first_record(spark, sf001, scratch):
    topic = os.path.join(sf001, "sales_json_messages.parquet")
    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/ck")
    jobs.sales_summary(spark, topic, paths)
    jobs.sales_summary(spark, topic, paths)  # resumed: nothing new, nothing counted twice
    first = sorted(map(tuple, jobs.summary_totals(spark, paths).collect()))
    jobs.sales_summary(spark, topic, paths, rebuild="g2")
    rebuilt = sorted(map(tuple, jobs.summary_totals(spark, paths.rebuilt("g2")).collect()))
    assert first == rebuilt


def test_latest_state_compaction_keeps_the_table(spark, sf001, scratch):
    parts = split_topic(spark, sf001, "sensor_telemetry", f"{scratch}/parts")
    topic = f"{scratch}/topic"
    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/ck")
    stage(spark, parts[:2], topic)
    jobs.sensor_latest_state(spark, topic, paths, max_files_per_trigger=1)
    from compare import rows_match

    before = [tuple(r) for r in jobs.current_state(spark, paths).collect()]
    jobs.compact_state(spark, paths)
    ok, message = rows_match([tuple(r) for r in jobs.current_state(spark, paths).collect()], before)
    assert ok, message
    stage(spark, parts[2:], topic)
    jobs.sensor_latest_state(spark, topic, paths, max_files_per_trigger=1)
    from furrow.plans import sensors

    ok, message = compare(jobs.current_state(spark, paths), sensors.SENSOR_LATEST_STATE_SQL, sf001)
    assert ok, message


def test_windowed_streams_in_batches_equal_one_batch(spark, sf001, scratch):
    from compare import rows_match

    sales_parts = split_topic(spark, sf001, "sales_json_messages", f"{scratch}/sales_parts")
    sensor_parts = split_topic(spark, sf001, "sensor_telemetry", f"{scratch}/sensor_parts")
    stage(spark, sales_parts, f"{scratch}/sales_topic")
    stage(spark, sensor_parts, f"{scratch}/sensor_topic")
    many = jobs.JobPaths(f"{scratch}/many", f"{scratch}/many_ck")
    jobs.sales_minute_summary(spark, f"{scratch}/sales_topic", many, max_files_per_trigger=1)
    jobs.alert_counts_per_minute(spark, f"{scratch}/sensor_topic", many, max_files_per_trigger=1)
    one = jobs.JobPaths(f"{scratch}/one", f"{scratch}/one_ck")
    jobs.sales_minute_summary(spark, os.path.join(sf001, "sales_json_messages.parquet"), one)
    jobs.alert_counts_per_minute(spark, os.path.join(sf001, "sensor_telemetry.parquet"), one)
    for read in (jobs.minute_totals, jobs.alert_minute_totals):
        ok, message = rows_match([tuple(r) for r in read(spark, many).collect()], [tuple(r) for r in read(spark, one).collect()])
        assert ok, message


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_stream_equals_batch_rebuild(spark, data_root, folder):
    from furrow.plans import messages

    data_dir = os.path.join(data_root, folder)
    streamed = sorted(map(tuple, plans.sales_summary_job(spark, data_dir).collect()))
    rebuilt = messages.topic_replay_rebuild(spark, data_dir).select("category", "total_revenue")
    assert streamed == sorted(map(tuple, rebuilt.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_avro_export_round_trips_every_row(spark, data_root, folder):
    from furrow.plans import publish

    data_dir = os.path.join(data_root, folder)
    table = spark.read.parquet(os.path.join(data_dir, "sales_transactions.parquet"))
    exported = publish.sales_table_publish_avro(spark, data_dir)
    assert [r[0] for r in exported.select("topic").distinct().collect()] == ["sales-transactionssales_transactions"]
    back = exported.drop("topic").select(*table.columns)
    assert back.count() == table.count()
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_tap_counts_every_batch(spark, sf001, scratch):
    parts = split_topic(spark, sf001, "sensor_telemetry", f"{scratch}/parts", parts=4)
    topic = f"{scratch}/topic"
    stage(spark, parts, topic)
    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/ck")
    jobs.stream_tap(spark, topic, paths, max_files_per_trigger=1)
    batches = spark.read.parquet(paths.sink("metrics")).select("batch_id").distinct().count()
    assert batches >= 4
    got = jobs.tap_totals(spark, paths.sink("metrics")).first()
    whole = plans.stream_tap_counts(spark, sf001).first()
    assert tuple(got) == tuple(whole)
    passed = spark.read.parquet(paths.sink("passthrough")).drop("batch_id", "attempt")
    assert passed.count() == got.records
    assert passed.exceptAll(read_topic(spark, topic)).count() == 0


def test_reading_slices_follow_time_for_extreme_times(spark):
    from furrow.streaming.episodes import reading_slice

    # Junk readings carry times anywhere in the 64-bit range; slice numbers must never go backwards.
    times = [-(2**63), -(2**62) - 1, -86_400_001, -1, 0, 1, 86_399_999, 86_400_000, 2**62 + 1, 2**63 - 1]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    got = [r.s for r in df.select(reading_slice(F.col("t")).alias("s")).collect()]
    assert got == sorted(got)
    assert got[3] == -1 and got[4] == got[5] == got[6] == 0 and got[7] == 1
