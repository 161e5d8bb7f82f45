"""Stream jobs run to completion over a topic folder: each drains what is available and returns the final result.

Every call uses a fresh run folder under the shared checkpoint folder, so it
starts from the first record; the jobs themselves in ``furrow.streaming.jobs``
resume from a kept checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import schemas
from furrow.session import new_run_dir, use_utc
from furrow.sources import avro, table_stream, tables
from furrow.sources.topics import read_topic
from furrow.streaming import jobs, runner


def _paths(spark: SparkSession, job: str) -> jobs.JobPaths:
    use_utc(spark)
    run = new_run_dir(spark, job)
    return jobs.JobPaths(out=f"{run}/out", checkpoint=f"{run}/checkpoint")


def sales_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue per category from the sales JSON topic, published as a changelog to the summary topic."""
    paths = _paths(spark, "sales_summary_job")
    jobs.sales_summary(spark, tables.table_path(data_dir, "sales_json_messages"), paths)
    return jobs.summary_totals(spark, paths)


def sales_summary_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category counting each log record once despite re-reads."""
    paths = _paths(spark, "sales_summary_exactly_once")
    jobs.sales_summary_exactly_once(spark, tables.table_path(data_dir, "sales_json_messages"), paths)
    from furrow.streaming.sinks import latest

    return latest(spark, paths.sink("summary"), ["category"], ["records", "total_revenue"])


def sales_minute_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category per one-minute window of message time, from the sales JSON topic."""
    paths = _paths(spark, "sales_minute_summary_job")
    jobs.sales_minute_summary(spark, tables.table_path(data_dir, "sales_json_messages"), paths)
    return jobs.minute_totals(spark, paths)


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales JSON topic read continuously as text keys and values with their log position."""
    paths = _paths(spark, "topic_scan")
    jobs.topic_scan(spark, tables.table_path(data_dir, "sales_json_messages"), paths)
    return spark.read.parquet(paths.sink("records")).select(*[f.name for f in schemas.SALES_JSON_TOPIC.fields])


def sensor_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor records above 35 degrees or below 20% humidity, as published to the alert topic."""
    paths = _paths(spark, "sensor_alert_job")
    jobs.sensor_alerts(spark, tables.table_path(data_dir, "sensor_telemetry"), paths)
    return spark.read.parquet(paths.sink("alerts")).select(
        "log_partition", "log_offset", "record_key", "sensor_id", "temperature", "humidity", "status", "timestamp",
        "high_temperature", "low_humidity",
    )


def stream_tap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals the tap observed on the sensor stream: records, tombstones, NaN temperatures and alerts."""
    paths = _paths(spark, "stream_tap_counts")
    jobs.stream_tap(spark, tables.table_path(data_dir, "sensor_telemetry"), paths)
    return jobs.tap_totals(spark, paths.sink("metrics"))


def alert_counts_per_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per minute of reading time and the sensors that sent them, from the sensor stream."""
    paths = _paths(spark, "alert_counts_per_minute_stream")
    jobs.alert_counts_per_minute(spark, tables.table_path(data_dir, "sensor_telemetry"), paths)
    return jobs.alert_minute_totals(spark, paths)


def sensor_latest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed current-state table after streaming the whole sensor topic."""
    paths = _paths(spark, "sensor_latest_state")
    jobs.sensor_latest_state(spark, tables.table_path(data_dir, "sensor_telemetry"), paths)
    return jobs.current_state(spark, paths)


def sales_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales generator records loaded into the relational sales table; the loaded rows."""
    paths = _paths(spark, "sales_table_load")
    jobs.sales_table_load(spark, tables.table_path(data_dir, "sales_records"), paths)
    return jobs.sales_table(paths.sink("sales_transactions")).read(spark).drop("batch_id")


def sensor_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry inserted into the stored readings table under its key; the newly inserted rows."""
    paths = _paths(spark, "sensor_table_load")
    jobs.sensor_table_load(spark, tables.table_path(data_dir, "sensor_telemetry"), tables.table_path(data_dir, "sensor_readings"), paths)
    return jobs.inserted_readings(paths.sink("inserted")).read(spark).drop("batch_id")


def sensor_avro_ingest(spark: SparkSession, data_dir: str, stream: bool = False) -> DataFrame:
    """Sensor records written as Avro with the telemetry schema and loaded back into typed rows."""
    paths = _paths(spark, "sensor_avro_ingest")
    tele = read_topic(spark, tables.table_path(data_dir, "sensor_telemetry"), schemas.SENSOR_TOPIC)
    values = tele.where(~(F.col("sensor_id").isNull() & F.col("temperature").isNull() & F.col("humidity").isNull()
                          & F.col("status").isNull() & F.col("timestamp").isNull()))
    path = paths.sink("avro")
    avro.write_avro(values.select("log_partition", "log_offset", *schemas.SENSOR_VALUE_FIELDS), path, SENSOR_ENVELOPE_AVRO)
    if stream:
        spark_schema = "log_partition int, log_offset long, sensor_id string, temperature float, humidity float, status string, timestamp long"
        s = avro.stream_avro(spark, path, SENSOR_ENVELOPE_AVRO, spark_schema)
        q = runner.start(s.writeStream.format("parquet").option("path", paths.sink("typed")), paths.state("typed"))
        runner.await_all(q)
        return spark.read.parquet(paths.sink("typed"))
    return avro.read_avro(spark, path, SENSOR_ENVELOPE_AVRO)


# The telemetry record with its log position; value fields may be null in partial records.
SENSOR_ENVELOPE_AVRO = """{
  "type": "record", "name": "SensorTelemetryRead", "namespace": "farm.sensors",
  "fields": [
    {"name": "log_partition", "type": "int"},
    {"name": "log_offset", "type": "long"},
    {"name": "sensor_id", "type": ["string", "null"]},
    {"name": "temperature", "type": ["float", "null"]},
    {"name": "humidity", "type": ["float", "null"]},
    {"name": "status", "type": ["string", "null"]},
    {"name": "timestamp", "type": ["long", "null"]}
  ]
}"""


SENSOR_TABLE_LOAD_SQL = """
WITH ok AS (
  SELECT * FROM sensor_telemetry
  WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND status IS NOT NULL
    AND "timestamp" IS NOT NULL AND length(sensor_id) <= 50 AND length(status) <= 20
    AND NOT isnan(temperature) AND NOT isnan(humidity)
    AND round(humidity::DOUBLE) BETWEEN -2147483648 AND 2147483647),
first AS (
  SELECT sensor_id, "timestamp",
         arg_min({'t': temperature, 'h': round(humidity::DOUBLE)::INTEGER, 's': status}, (log_time, log_partition, log_offset)) AS r
  FROM ok GROUP BY sensor_id, "timestamp")
SELECT f.sensor_id, f.r.t AS temperature, f.r.h AS humidity, f.r.s AS status, f."timestamp"
FROM first f ANTI JOIN sensor_readings s ON s.sensor_id = f.sensor_id AND s."timestamp" = f."timestamp"
"""

SALES_TABLE_LOAD_SQL = """
WITH ok AS (
  SELECT *, date_trunc('second', log_time) AS ts FROM sales_records
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL
    AND price IS NOT NULL AND length(transaction_id) <= 50 AND length(product_id) <= 50 AND length(category) <= 100
    AND NOT isnan(price) AND NOT isinf(price) AND abs(round(price::DOUBLE, 2)) <= 99999999.99)
SELECT transaction_id, r.p AS product_id, r.c AS category, r.q AS quantity, r.price AS price, ts AS "timestamp"
FROM (SELECT transaction_id, ts,
             arg_min({'p': product_id, 'c': category, 'q': quantity, 'price': price::DOUBLE::DECIMAL(10,2)},
                     (log_time, log_partition, log_offset)) AS r
      FROM ok GROUP BY transaction_id, ts)
"""


def published_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales flow end to end: poll the table, publish JSON messages, stream them into category totals.

    Publishing carries each price as base64 decimal bytes, and the summary
    decodes it back, so the totals equal the table's exact revenue per
    category.
    """
    from furrow.plans import publish

    published = publish.sales_table_publish_json(spark, data_dir)
    paths = _paths(spark, "published_sales_summary")
    topic_dir = paths.sink("sales_json_topic")
    # Each task appends its messages to its own partition of the topic, with increasing offsets.
    published.select(
        F.spark_partition_id().alias("log_partition"), F.monotonically_increasing_id().alias("log_offset"),
        F.col("timestamp").alias("log_time"), F.lit(None).cast("string").alias("record_key"), "value",
    ).write.parquet(topic_dir)
    jobs.sales_summary(spark, topic_dir, paths)
    return jobs.summary_totals(spark, paths)


PUBLISHED_SALES_SUMMARY_SQL = """
SELECT category, sum(price * quantity)::DECIMAL(38,2) AS total_revenue FROM sales_transactions GROUP BY category
"""


def alert_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert episodes per sensor from the sensor stream, kept as session state across micro-batches."""
    paths = _paths(spark, "alert_episodes")
    jobs.alert_episodes(spark, tables.table_path(data_dir, "sensor_telemetry"), paths)
    return jobs.current_episodes(spark, paths)


def alert_episode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change to the sensors' alert pieces, as published while the stream runs.

    A piece is an unbroken run of a sensor's alerts within one UTC day.  Its row with
    the largest ``change`` is its present state; ``removed`` withdraws it.
    """
    paths = _paths(spark, "alert_episode_changes")
    jobs.alert_episodes(spark, tables.table_path(data_dir, "sensor_telemetry"), paths)
    return jobs.episode_changes(spark, paths).select(
        "sensor_id", F.col("episode_start").alias("piece_start"), "change", "removed", F.col("episode_end").alias("piece_end"),
        "readings", "max_temperature", "min_humidity")


#: The pieces that remain when every change has been applied.
ALERT_PIECES_SQL = """
WITH alerts AS (
  SELECT DISTINCT log_partition, log_offset, sensor_id, "timestamp" AS t, floor("timestamp" / 86400000.0)::BIGINT AS day,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature, CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity
  FROM sensor_telemetry
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND ((temperature > 35 AND NOT isnan(temperature)) OR (humidity < 20 AND NOT isnan(humidity)))),
opened AS (
  SELECT *, coalesce(t::HUGEINT - lag(t) OVER w > 600000, true) AS opens FROM alerts WINDOW w AS (PARTITION BY sensor_id, day ORDER BY t)),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY sensor_id, day ORDER BY t) AS piece FROM opened)
SELECT sensor_id, min(t) AS piece_start, max(t) AS piece_end, count(*) AS readings, max(temperature) AS max_temperature, min(humidity) AS min_humidity
FROM numbered GROUP BY sensor_id, day, piece
"""


def sensor_status_stream_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The device status predicted for every streamed record with a temperature and a humidity.

    Scores with the classifier saved at ``model_path``; without one, the classifier is
    trained and saved first.
    """
    from furrow.plans import sensors

    paths = _paths(spark, "sensor_status_stream_scoring")
    if model_path is None:
        model_path = f"{paths.out}/model"
        sensors.sensor_status_classifier(spark, data_dir, model_path)
    jobs.score_status_stream(spark, model_path, tables.table_path(data_dir, "sensor_telemetry"), paths)
    return spark.read.parquet(paths.sink("predictions"))


def output_topics_publish(spark: SparkSession, data_dir: str, servers: str | None = None) -> DataFrame:
    """What the two output topics hold once both feeds are read: each category's last total, and every alert."""
    paths = _paths(spark, "output_topics_publish")
    jobs.output_topics(spark, tables.table_path(data_dir, "sales_json_messages"), tables.table_path(data_dir, "sensor_telemetry"), paths, servers=servers)
    totals = jobs.output_records(spark, paths.sink("sales-summary"), newest_only=True)
    return totals.unionByName(jobs.output_records(spark, paths.sink("sensor-alerts")))


def sales_table_stream(spark: SparkSession, data_dir: str, lag_seconds: int = 60) -> DataFrame:
    """The sales table followed as a stream: every row once, as it settles."""
    paths = _paths(spark, "sales_table_stream")
    rows = table_stream.stream_table(spark, tables.table_path(data_dir, "sales_transactions"), schemas.SALES_TABLE, lag_seconds=lag_seconds)
    runner.await_all(runner.start(rows.writeStream.format("parquet").option("path", paths.sink("rows")), paths.state("rows")))
    return spark.read.schema(rows.schema).parquet(paths.sink("rows"))
