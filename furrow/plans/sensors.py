"""Jobs over the sensor topic (``sensor_telemetry``) and the stored readings table (``sensor_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import schemas
from furrow.functions import sensors as S
from furrow.operators import levels, models
from furrow.operators import sensors as ops
from furrow.operators import sequences
from furrow.session import materialize, new_run_dir, use_utc
from furrow.sources import tables
from furrow.sources.topics import distinct_records, read_topic


def _telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, tables.table_path(data_dir, "sensor_telemetry"), schemas.SENSOR_TOPIC)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.sensor_readings(spark, data_dir)


# Distinct telemetry records (re-read copies removed), shared by the reference SQL below.
_DISTINCT_TELEMETRY = "(SELECT DISTINCT * FROM sensor_telemetry)"
_ALERT_SQL = ("((NOT isnan(temperature) AND temperature > 35::FLOAT) IS TRUE "
              "OR (NOT isnan(humidity) AND humidity < 20::FLOAT) IS TRUE)")
_TIMED_SQL = "sensor_id IS NOT NULL AND \"timestamp\" BETWEEN 0 AND 253402300799999"


def telemetry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor topic with re-read copies removed: one row per (log_partition, log_offset)."""
    return distinct_records(_telemetry(spark, data_dir))


TELEMETRY_DEDUP_SQL = f"SELECT * FROM {_DISTINCT_TELEMETRY}"


def key_from_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message key taken from sensor_id, and whether it differs from the key the record had."""
    return ops.key_from_field(_telemetry(spark, data_dir))


KEY_FROM_FIELD_SQL = f"""
SELECT log_partition, log_offset, record_key, sensor_id AS new_key, record_key IS DISTINCT FROM sensor_id AS key_changed
FROM {_DISTINCT_TELEMETRY}
"""


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored epoch-millisecond reading times as timestamps and dates, null outside the timestamp range."""
    return ops.epoch_to_timestamp(_readings(spark, data_dir))


EPOCH_TO_TIMESTAMP_SQL = """
SELECT sensor_id, "timestamp",
       CASE WHEN "timestamp" BETWEEN 0 AND 253402300799999 THEN make_timestamp("timestamp" * 1000) END AS reading_time,
       CASE WHEN "timestamp" BETWEEN 0 AND 253402300799999 THEN CAST(make_timestamp("timestamp" * 1000) AS DATE) END AS reading_date
FROM sensor_readings
"""


def stored_reading_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rule applied to the stored readings table in batch, one flag per rule."""
    return ops.stored_alerts(_readings(spark, data_dir))


STORED_READING_ALERTS_SQL = """
SELECT sensor_id, temperature, humidity, status, "timestamp",
       (NOT isnan(temperature) AND temperature > 35::FLOAT) AS high_temperature, humidity < 20 AS low_humidity
FROM sensor_readings
WHERE (NOT isnan(temperature) AND temperature > 35::FLOAT) OR humidity < 20
"""


def sensor_readings_cleanup(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Junk rows removed from the stored readings table; the removed rows are kept in a side table.

    The cleaned table is written as a new version folder next to the removed
    rows. Its path is then added to the list of versions, of which readers take
    the newest (``current_readings``), so they never see a half-written table.
    """
    import time
    import uuid

    readings = _readings(spark, data_dir)
    keep = ops.clean_readings_rule(readings)
    base = table_path or new_run_dir(spark, "sensor_readings_cleanup")
    version = f"{base}/version={uuid.uuid4().hex}"
    readings.where(~keep).write.parquet(f"{version}/removed")
    kept_path = f"{version}/sensor_readings"
    readings.where(keep).write.parquet(kept_path)
    version_row = spark.range(1).select(F.lit(kept_path).alias("path"), F.lit(time.time_ns()).alias("published"))
    version_row.write.mode("append").parquet(f"{base}/versions")
    return current_readings(spark, base)


def current_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest cleaned version of the stored readings table below ``table_path``."""
    newest = spark.read.parquet(f"{table_path}/versions").agg(F.max_by("path", "published").alias("path")).first()
    return spark.read.parquet(newest.path)


SENSOR_READINGS_CLEANUP_SQL = """
SELECT * FROM sensor_readings
WHERE regexp_full_match(sensor_id, 'sensor_[1-9]{3}') AND status IN ('OK', 'WARNING', 'CRITICAL')
  AND "timestamp" BETWEEN 0 AND 253402300799999 AND NOT isnan(temperature)
  AND temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
"""


def validate_telemetry(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Split the sensor topic by the telemetry rules in one pass: (records that pass, unchanged, and the quarantine).

    One write puts both below ``path``, as ``passed=true`` and ``passed=false``.
    """
    recs = distinct_records(_telemetry(spark, data_dir))
    checked = recs.withColumn("reason", ops.validation_reason(recs))
    checked.withColumn("passed", F.col("reason").isNull()).write.partitionBy("passed").parquet(path)
    both = spark.read.schema(checked.schema.add("passed", "boolean")).parquet(path)
    quarantine = both.where("not passed").select("log_partition", "log_offset", "sensor_id", "timestamp", "reason")
    return both.where("passed").drop("passed", "reason"), quarantine


def telemetry_validation(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Records that break the telemetry schema's rules, with the first failed rule; the others are passed on beside them."""
    return validate_telemetry(spark, data_dir, path or f"{new_run_dir(spark, 'telemetry_validation')}/checked")[1]


def valid_telemetry(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Records that pass every telemetry rule, unchanged; the others are kept in the quarantine beside them."""
    return validate_telemetry(spark, data_dir, path or f"{new_run_dir(spark, 'valid_telemetry')}/checked")[0]


# The first telemetry rule a record breaks, or NULL when it passes every rule.
_VALIDATION_REASON_SQL = """
  CASE WHEN sensor_id IS NULL AND temperature IS NULL AND humidity IS NULL AND status IS NULL AND "timestamp" IS NULL THEN 'null_value'
       WHEN sensor_id IS NULL OR temperature IS NULL OR humidity IS NULL OR status IS NULL OR "timestamp" IS NULL THEN 'null_field'
       WHEN NOT regexp_full_match(sensor_id, 'sensor_[1-9]{3}') THEN 'bad_sensor_id'
       WHEN status NOT IN ('OK', 'WARNING', 'CRITICAL') THEN 'bad_status'
       WHEN isnan(temperature) OR isnan(humidity) THEN 'nan_value'
       WHEN NOT ("timestamp" BETWEEN 0 AND 253402300799999) THEN 'bad_time'
       WHEN NOT (temperature BETWEEN -10 AND 50) OR NOT (humidity BETWEEN 10 AND 90) THEN 'out_of_range'
  END
"""

TELEMETRY_VALIDATION_SQL = f"""
SELECT * FROM (
SELECT log_partition, log_offset, sensor_id, "timestamp", {_VALIDATION_REASON_SQL} AS reason
FROM {_DISTINCT_TELEMETRY}) WHERE reason IS NOT NULL
"""

VALID_TELEMETRY_SQL = f"""
SELECT * EXCLUDE (reason) FROM (SELECT *, {_VALIDATION_REASON_SQL} AS reason FROM {_DISTINCT_TELEMETRY})
WHERE reason IS NULL
"""


def sensor_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and minute of reading time: count, temperature range and means."""
    return ops.minute_stats(ops.timed_readings(_telemetry(spark, data_dir)))


def sensor_hourly_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and alerts per hour of reading time, by rule."""
    return ops.hourly_alert_counts(ops.timed_readings(_telemetry(spark, data_dir)))


SENSOR_HOURLY_ALERT_COUNTS_SQL = f"""
SELECT date_trunc('hour', make_timestamp("timestamp" * 1000)) AS hour, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE {_ALERT_SQL})::BIGINT AS alerts,
       count(*) FILTER (WHERE (NOT isnan(temperature) AND temperature > 35::FLOAT) IS TRUE)::BIGINT AS high_temperature,
       count(*) FILTER (WHERE (NOT isnan(humidity) AND humidity < 20::FLOAT) IS TRUE)::BIGINT AS low_humidity
FROM {_DISTINCT_TELEMETRY} WHERE {_TIMED_SQL} GROUP BY 1
"""


def sensor_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, temperature range and means, and alert count."""
    return ops.daily_profile(ops.timed_readings(_telemetry(spark, data_dir), valid_id_only=True))


def sensor_drift_detection(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Sensors whose daily mean temperature moved more than five degrees from their previous day with readings."""
    return ops.drift(sensor_daily_profile(spark, data_dir), threshold)


def sensor_sliding_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor over ten-minute windows sliding every five minutes."""
    return ops.sliding_temperature(ops.timed_readings(_telemetry(spark, data_dir)))


def sensor_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late sensor records arrive behind their reading time, in buckets."""
    return ops.lateness_profile(ops.sensor_lateness(_telemetry(spark, data_dir)))


SENSOR_LATENESS_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT log_partition, log_offset, log_time, "timestamp" FROM sensor_telemetry),
l AS (SELECT CASE WHEN "timestamp" BETWEEN 0 AND 253402300799999 THEN epoch_us(log_time) // 1000 - "timestamp" END AS ms FROM r)
SELECT CASE WHEN ms IS NULL THEN 'unknown' WHEN ms < 0 THEN 'negative' WHEN ms < 1000 THEN 'under_1s'
            WHEN ms < 60000 THEN 'under_1m' WHEN ms < 3600000 THEN 'under_1h' WHEN ms < 86400000 THEN 'under_1d'
            ELSE 'over_1d' END AS bucket,
       count(*)::BIGINT AS records, max(ms)::BIGINT AS max_lateness_ms
FROM l GROUP BY 1
"""


def status_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings whose device status disagrees with the threshold rule."""
    return ops.status_rule_disagreement(_telemetry(spark, data_dir))


STATUS_RULE_DISAGREEMENT_SQL = f"""
SELECT sensor_id, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE status = 'OK' AND {_ALERT_SQL})::BIGINT AS ok_but_alert,
       count(*) FILTER (WHERE status <> 'OK' AND NOT {_ALERT_SQL})::BIGINT AS flagged_without_alert
FROM {_DISTINCT_TELEMETRY} WHERE status IN ('OK', 'WARNING', 'CRITICAL') AND sensor_id IS NOT NULL
GROUP BY sensor_id
"""


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary keys (sensor_id, timestamp) carried by more than one distinct record."""
    return ops.duplicate_key_conflicts(_telemetry(spark, data_dir))


def top_alerting_sensors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k sensors with the most alert readings."""
    return ops.top_alerting(_telemetry(spark, data_dir), k)


TOP_ALERTING_SENSORS_SQL = f"""
SELECT rank::INTEGER AS rank, sensor_id, alerts, readings, alerts / readings AS alert_share FROM (
  SELECT sensor_id, count(*) FILTER (WHERE {_ALERT_SQL})::BIGINT AS alerts, count(*)::BIGINT AS readings,
         row_number() OVER (ORDER BY count(*) FILTER (WHERE {_ALERT_SQL}) DESC, sensor_id) AS rank
  FROM {_DISTINCT_TELEMETRY} WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
WHERE rank <= 10
"""


def approx_distinct_sensors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting sensors and exact record counts per hour of arrival."""
    return ops.approx_distinct_per_hour(_telemetry(spark, data_dir))


def sensor_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile temperature per sensor from a quantile sketch."""
    return ops.temperature_quantiles(_telemetry(spark, data_dir))


def sensor_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per sensor: its newest reading and how many records updated it."""
    return ops.latest_state(_telemetry(spark, data_dir))


def silent_sensors(spark: SparkSession, data_dir: str, min_gap_ms: int = 1_800_000) -> DataFrame:
    """Stretches longer than thirty minutes in which a sensor sent no reading."""
    readings = ops.timed_readings(_telemetry(spark, data_dir), valid_id_only=True)
    times = readings.select("sensor_id", "timestamp").distinct()
    # Sensor ids follow a fixed pattern, so the per-sensor bucket table is small enough to broadcast.
    out = sequences.gaps(times, "sensor_id", "timestamp", min_gap_ms)
    return out.withColumn("gap_minutes", (F.col("gap_end") - F.col("gap_start")) / 60000.0)


SILENT_SENSORS_SQL = f"""
SELECT sensor_id, prev AS gap_start, "timestamp" AS gap_end, ("timestamp" - prev) / 60000.0 AS gap_minutes FROM (
  SELECT sensor_id, "timestamp", lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS prev
  FROM (SELECT DISTINCT sensor_id, "timestamp" FROM sensor_telemetry
        WHERE regexp_full_match(sensor_id, 'sensor_[1-9]{{3}}') AND "timestamp" BETWEEN 0 AND 253402300799999))
WHERE "timestamp" - prev > 1800000
"""


def alert_episodes(spark: SparkSession, data_dir: str, max_gap_ms: int = 600_000) -> DataFrame:
    """Each sensor's alert readings grouped into episodes split by more than ten minutes without an alert."""
    tele = _telemetry(spark, data_dir)
    alerts = distinct_records(
        tele.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull() & S.is_alert(F.col("temperature"), F.col("humidity")))
    )
    labelled = sequences.episodes(alerts, "sensor_id", "timestamp", max_gap_ms)
    return labelled.groupBy("sensor_id", "episode_start").agg(
        F.max("timestamp").alias("episode_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max(ops.usable("temperature")).alias("max_temperature"),
        F.min(ops.usable("humidity")).alias("min_humidity"),
    )


ALERT_EPISODES_SQL = f"""
WITH a AS (SELECT * FROM {_DISTINCT_TELEMETRY} WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND {_ALERT_SQL}),
g AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w > 600000 THEN 1 ELSE 0 END AS s
      FROM a WINDOW w AS (PARTITION BY sensor_id ORDER BY "timestamp")),
e AS (SELECT *, sum(s) OVER (PARTITION BY sensor_id ORDER BY "timestamp", s DESC ROWS UNBOUNDED PRECEDING) AS ep FROM g)
SELECT sensor_id, min("timestamp") AS episode_start, max("timestamp") AS episode_end, count(*)::BIGINT AS readings,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature,
       min(humidity) FILTER (WHERE NOT isnan(humidity)) AS min_humidity
FROM e GROUP BY sensor_id, ep
"""


def sensor_smoothed_temperature(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed temperature per sensor in reading-time order."""
    tele = _telemetry(spark, data_dir)
    recs = distinct_records(tele.where(S.is_sensor_id(F.col("sensor_id")) & S.is_usable(F.col("temperature"))))
    recs = recs.select("sensor_id", "log_partition", "log_offset", "timestamp", "temperature")
    out = sequences.exponential_smoothing(
        recs, "sensor_id", "temperature", ["timestamp", "log_partition", "log_offset"], "timestamp", alpha
    )
    return out.select("sensor_id", "log_partition", "log_offset", "timestamp", "temperature", "smoothed")


def sensor_status_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Device status learned from temperature and humidity; the saved model scores every valid reading."""
    tele = _telemetry(spark, data_dir)
    valid = distinct_records(
        tele.where(S.is_status(F.col("status")) & S.is_usable(F.col("temperature")) & S.is_usable(F.col("humidity")))
    ).select("log_partition", "log_offset", "temperature", "humidity", "status")
    # Tree training passes over the data once per level: read and de-duplicate the source once.
    valid = materialize(valid)
    model = models.train_status_classifier(valid)
    path = model_path or f"{new_run_dir(spark, 'sensor_status_classifier')}/model"
    model.write().save(path)
    from pyspark.ml import PipelineModel

    scored = models.score_status(PipelineModel.load(path), valid)
    return scored.select("log_partition", "log_offset", "status", "predicted")


def sensor_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Sensors grouped into k clusters by mean temperature and humidity."""
    tele = _telemetry(spark, data_dir)
    recs = distinct_records(tele.where(S.is_sensor_id(F.col("sensor_id"))))
    profiles = models.sensor_profiles(recs)
    return models.cluster_profiles(profiles, k).select("sensor_id", "readings", "mean_temperature", "mean_humidity", "cluster")


def sensor_anomaly_scores(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Each valid reading scored by how far it lies from its own sensor's usual temperature and humidity."""
    tele = _telemetry(spark, data_dir)
    recs = distinct_records(
        tele.where(S.is_sensor_id(F.col("sensor_id")) & S.valid_epoch_ms(F.col("timestamp")))
    ).select("log_partition", "log_offset", "sensor_id", "timestamp", "temperature", "humidity")
    return models.anomaly_scores(recs, threshold)


def sensor_alert_early_warning(spark: SparkSession, data_dir: str, cut: str = "2026-03-07 00:00:00") -> DataFrame:
    """How likely each sensor was to raise an alert in the hours from ``cut`` (UTC) on, judged by the readings before it."""
    readings = ops.with_alert_flags(ops.timed_readings(_telemetry(spark, data_dir), valid_id_only=True))
    alerted = F.bool_or(F.col("high_temperature") | F.col("low_humidity")).alias("alerted")
    hours = readings.groupBy("sensor_id", F.date_trunc("hour", "reading_time").alias("hour")).agg(alerted)
    return models.alert_chances(hours, cut)


# Reference SQL for jobs whose averages are doubles.  Readings are quarter degrees and whole
# percents, so the sums are exact in any order; the tests still allow for a last-bit difference.
SENSOR_MINUTE_STATS_SQL = f"""
SELECT sensor_id, date_trunc('minute', make_timestamp("timestamp" * 1000)) AS minute, count(*)::BIGINT AS readings,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temperature,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature,
       avg(temperature::DOUBLE) FILTER (WHERE NOT isnan(temperature)) AS avg_temperature,
       avg(humidity::DOUBLE) FILTER (WHERE NOT isnan(humidity)) AS avg_humidity
FROM {_DISTINCT_TELEMETRY} WHERE {_TIMED_SQL} GROUP BY 1, 2
"""

SENSOR_DAILY_PROFILE_SQL = f"""
SELECT sensor_id, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, count(*)::BIGINT AS readings,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temperature,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature,
       avg(temperature::DOUBLE) FILTER (WHERE NOT isnan(temperature)) AS avg_temperature,
       avg(humidity::DOUBLE) FILTER (WHERE NOT isnan(humidity)) AS avg_humidity,
       count(*) FILTER (WHERE {_ALERT_SQL})::BIGINT AS alerts
FROM {_DISTINCT_TELEMETRY}
WHERE regexp_full_match(sensor_id, 'sensor_[1-9]{{3}}') AND "timestamp" BETWEEN 0 AND 253402300799999 GROUP BY 1, 2
"""

SENSOR_DRIFT_DETECTION_SQL = f"""
WITH d AS (SELECT sensor_id, day, avg_temperature AS mean FROM ({SENSOR_DAILY_PROFILE_SQL}) WHERE avg_temperature IS NOT NULL),
l AS (SELECT *, lag(day) OVER w AS previous_day, lag(mean) OVER w AS previous_mean FROM d
      WINDOW w AS (PARTITION BY sensor_id ORDER BY day))
SELECT sensor_id, day, previous_day, mean, previous_mean, mean - previous_mean AS change
FROM l WHERE abs(mean - previous_mean) > 5.0
"""

SENSOR_SLIDING_TEMPERATURE_SQL = f"""
WITH r AS (SELECT sensor_id, "timestamp", temperature FROM {_DISTINCT_TELEMETRY}
           WHERE {_TIMED_SQL} AND NOT isnan(temperature)),
w AS (SELECT sensor_id, temperature, ("timestamp" // 300000) * 300000 - k * 300000 AS start_ms
      FROM r, (VALUES (0), (1)) AS t(k))
SELECT sensor_id, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 600000) * 1000) AS window_end,
       count(*)::BIGINT AS readings, avg(temperature::DOUBLE) AS avg_temperature
FROM w GROUP BY sensor_id, start_ms
"""

DUPLICATE_KEY_CONFLICTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_telemetry WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT sensor_id, "timestamp", count(*)::BIGINT AS records,
       count(DISTINCT {'t': temperature, 'h': humidity, 's': status})::BIGINT AS variants,
       arg_min(log_partition, (log_time, log_partition, log_offset)) AS first_partition,
       arg_min(log_offset, (log_time, log_partition, log_offset)) AS first_offset
FROM r GROUP BY sensor_id, "timestamp" HAVING count(*) >= 2
"""

SENSOR_LATEST_STATE_SQL = """
WITH r AS (SELECT * FROM sensor_telemetry WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT sensor_id,
             arg_max({'t': temperature, 'h': humidity, 's': status, 'ts': "timestamp", 'lt': log_time},
                     ("timestamp", log_time, log_partition, log_offset)) AS r,
             count(DISTINCT (log_partition, log_offset))::BIGINT AS updates
      FROM r GROUP BY sensor_id)
SELECT sensor_id, r.t AS temperature, r.h AS humidity, r.s AS status, r.ts AS "timestamp", r.lt AS log_time, updates FROM s
"""


def sensor_hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """An even hourly temperature series per sensor, each reading weighted by how long it held."""
    return levels.hourly_levels(_telemetry(spark, data_dir))


SENSOR_HOURLY_LEVELS_SQL = """
WITH last_read AS (
  SELECT sensor_id, "timestamp" AS t, arg_max(temperature::DOUBLE, (log_time, log_partition, log_offset)) AS temperature
  FROM sensor_telemetry
  WHERE regexp_full_match(sensor_id, 'sensor_[1-9]{3}') AND "timestamp" BETWEEN 0 AND 253402300799999 AND isfinite(temperature)
  GROUP BY sensor_id, "timestamp"),
spans AS (
  SELECT *, t // 3600000 AS hour,
         least(lead(t) OVER (PARTITION BY sensor_id ORDER BY t), t + 1800000, 253402300800000) AS until FROM last_read),
parts AS (
  SELECT sensor_id, hour, temperature, least(until, (hour + 1) * 3600000) - t AS held FROM spans
  UNION ALL
  SELECT sensor_id, hour + 1, temperature, until - (hour + 1) * 3600000 FROM spans WHERE until > (hour + 1) * 3600000)
SELECT sensor_id, make_timestamp(hour * 3600000000) AS hour, sum(temperature * held) / sum(held) AS temperature, sum(held)::BIGINT AS covered_ms
FROM parts GROUP BY sensor_id, hour
"""


def alert_limit_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many alerts each pair of temperature and humidity limits raises, and how well they match the devices' status."""
    told = _telemetry(spark, data_dir).where(S.is_status(F.col("status")) & F.col("sensor_id").isNotNull())
    return levels.alert_limits(distinct_records(told.select("log_partition", "log_offset", "temperature", "humidity", "status")))


ALERT_LIMIT_TUNING_SQL = f"""
WITH told AS (
  SELECT status <> 'OK' AS flagged, CASE WHEN NOT isnan(temperature) THEN temperature END AS t, CASE WHEN NOT isnan(humidity) THEN humidity END AS h
  FROM {_DISTINCT_TELEMETRY} WHERE status IN ('OK', 'WARNING', 'CRITICAL') AND sensor_id IS NOT NULL),
judged AS (
  SELECT temperature_limit, humidity_limit, flagged,
         coalesce(t > temperature_limit::FLOAT, false) OR coalesce(h < humidity_limit::FLOAT, false) AS alert
  FROM range(-10, 51) a(temperature_limit), range(10, 91) b(humidity_limit), told)
SELECT temperature_limit::INTEGER AS temperature_limit, humidity_limit::INTEGER AS humidity_limit, count(*) FILTER (WHERE alert) AS alerts,
       count(*) FILTER (WHERE alert AND flagged) AS confirmed, count(*) FILTER (WHERE flagged AND NOT alert) AS missed
FROM judged GROUP BY ALL
"""
