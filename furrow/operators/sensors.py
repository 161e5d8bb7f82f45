"""Sensor telemetry: de-duplication, validation, alerts and per-sensor statistics.

Readings of one sensor can be a large share of the feed, so per-sensor
results are aggregations (with map-side partial aggregates) rather than
windows over a whole sensor.  Ordered, per-sensor scans live in
``furrow.operators.sequences`` and split each sensor by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow import schemas
from furrow.functions import sensors as S
from furrow.sources.topics import distinct_records

def value_cols() -> list[Column]:
    return [F.col(c) for c in schemas.SENSOR_VALUE_FIELDS]


def usable(col: str) -> Column:
    """The column where it is a number, null where it is null or NaN (so aggregates skip it)."""
    return F.when(S.is_usable(F.col(col)), F.col(col))


def with_alert_flags(df: DataFrame) -> DataFrame:
    return df.withColumn("high_temperature", S.high_temperature(F.col("temperature"))).withColumn(
        "low_humidity", S.low_humidity(F.col("humidity"))
    )


def timed_readings(df: DataFrame, valid_id_only: bool = False) -> DataFrame:
    """Distinct records with a sensor id and a reading time inside the timestamp range."""
    cond = F.col("sensor_id").isNotNull() & S.valid_epoch_ms(F.col("timestamp"))
    if valid_id_only:
        cond = cond & S.is_sensor_id(F.col("sensor_id"))
    return distinct_records(df.where(cond)).withColumn("reading_time", F.timestamp_millis("timestamp"))


def key_from_field(df: DataFrame, field: str = "sensor_id") -> DataFrame:
    new_key = F.col(field).cast("string")
    return distinct_records(df).select(
        "log_partition", "log_offset", "record_key", new_key.alias("new_key"),
        (~F.col("record_key").eqNullSafe(new_key)).alias("key_changed"),
    )


def epoch_to_timestamp(df: DataFrame) -> DataFrame:
    t = S.reading_time(F.col("timestamp"))
    return df.select("sensor_id", "timestamp", t.alias("reading_time"), F.to_date(t).alias("reading_date"))


def stored_alerts(df: DataFrame) -> DataFrame:
    return with_alert_flags(df).where(F.col("high_temperature") | F.col("low_humidity"))


def clean_readings_rule(df: DataFrame) -> Column:
    lo_t, hi_t = schemas.TEMPERATURE_RANGE
    lo_h, hi_h = schemas.HUMIDITY_RANGE
    return (
        S.is_sensor_id(F.col("sensor_id"))
        & S.is_status(F.col("status"))
        & S.valid_epoch_ms(F.col("timestamp"))
        & F.coalesce(S.is_usable(F.col("temperature")) & F.col("temperature").between(lo_t, hi_t), F.lit(False))
        & F.coalesce(F.col("humidity").between(lo_h, hi_h), F.lit(False))
    )


def validation_reason(df: DataFrame) -> Column:
    """First telemetry-schema rule a record breaks, or null when it passes."""
    lo_t, hi_t = schemas.TEMPERATURE_RANGE
    lo_h, hi_h = schemas.HUMIDITY_RANGE
    any_null = F.lit(False)
    for c in value_cols():
        any_null = any_null | c.isNull()
    t, h = F.col("temperature"), F.col("humidity")
    return (
        F.when(S.is_tombstone(*value_cols()), F.lit("null_value"))
        .when(any_null, F.lit("null_field"))
        .when(~S.is_sensor_id(F.col("sensor_id")), F.lit("bad_sensor_id"))
        .when(~S.is_status(F.col("status")), F.lit("bad_status"))
        .when(F.isnan(t) | F.isnan(h), F.lit("nan_value"))
        .when(~S.valid_epoch_ms(F.col("timestamp")), F.lit("bad_time"))
        .when(~t.between(lo_t, hi_t) | ~h.between(lo_h, hi_h), F.lit("out_of_range"))
    )


def minute_stats(readings: DataFrame) -> DataFrame:
    return readings.groupBy("sensor_id", F.date_trunc("minute", "reading_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(usable("temperature")).alias("min_temperature"),
        F.max(usable("temperature")).alias("max_temperature"),
        F.avg(usable("temperature").cast("double")).alias("avg_temperature"),
        F.avg(usable("humidity").cast("double")).alias("avg_humidity"),
    )


def hourly_alert_counts(readings: DataFrame) -> DataFrame:
    flagged = with_alert_flags(readings)
    return flagged.groupBy(F.date_trunc("hour", "reading_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("high_temperature") | F.col("low_humidity")).alias("alerts"),
        F.count_if(F.col("high_temperature")).alias("high_temperature"),
        F.count_if(F.col("low_humidity")).alias("low_humidity"),
    )


def daily_profile(readings: DataFrame) -> DataFrame:
    flagged = with_alert_flags(readings)
    return flagged.groupBy("sensor_id", F.to_date("reading_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(usable("temperature")).alias("min_temperature"),
        F.max(usable("temperature")).alias("max_temperature"),
        F.avg(usable("temperature").cast("double")).alias("avg_temperature"),
        F.avg(usable("humidity").cast("double")).alias("avg_humidity"),
        F.count_if(F.col("high_temperature") | F.col("low_humidity")).alias("alerts"),
    )


def drift(profile: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Days whose mean temperature moved more than ``threshold`` from the sensor's previous day with a mean.

    The window runs over the daily profile, one row per sensor and day, so
    its partitions are bounded by the number of days, not by the readings.
    """
    days = profile.where(F.col("avg_temperature").isNotNull()).select("sensor_id", "day", F.col("avg_temperature").alias("mean"))
    w = Window.partitionBy("sensor_id").orderBy("day")
    return (
        days.withColumn("previous_day", F.lag("day").over(w))
        .withColumn("previous_mean", F.lag("mean").over(w))
        .withColumn("change", F.col("mean") - F.col("previous_mean"))
        .where(F.abs(F.col("change")) > threshold)
        .select("sensor_id", "day", "previous_day", "mean", "previous_mean", "change")
    )


def sliding_temperature(readings: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    temps = readings.where(S.is_usable(F.col("temperature")))
    return (
        temps.groupBy("sensor_id", F.window("reading_time", size, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg(F.col("temperature").cast("double")).alias("avg_temperature"))
        .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "avg_temperature")
    )


def lateness_buckets(lateness_ms: Column) -> Column:
    return (
        F.when(lateness_ms.isNull(), F.lit("unknown"))
        .when(lateness_ms < 0, F.lit("negative"))
        .when(lateness_ms < 1000, F.lit("under_1s"))
        .when(lateness_ms < 60000, F.lit("under_1m"))
        .when(lateness_ms < 3600000, F.lit("under_1h"))
        .when(lateness_ms < 86400000, F.lit("under_1d"))
        .otherwise(F.lit("over_1d"))
    )


def lateness_profile(lateness: DataFrame) -> DataFrame:
    """Records and the largest lateness per bucket, from a frame with ``lateness_ms``."""
    return lateness.groupBy(lateness_buckets(F.col("lateness_ms")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"), F.max("lateness_ms").alias("max_lateness_ms")
    )


def sensor_lateness(df: DataFrame) -> DataFrame:
    recs = distinct_records(df.select("log_partition", "log_offset", "log_time", "timestamp"))
    ms = F.when(S.valid_epoch_ms(F.col("timestamp")), F.col("timestamp"))
    return recs.select(F.try_subtract(F.unix_millis("log_time"), ms).alias("lateness_ms"))


def status_rule_disagreement(df: DataFrame) -> DataFrame:
    recs = distinct_records(df.where(S.is_status(F.col("status")) & F.col("sensor_id").isNotNull()))
    alert = S.is_alert(F.col("temperature"), F.col("humidity"))
    return recs.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if((F.col("status") == "OK") & alert).alias("ok_but_alert"),
        F.count_if((F.col("status") != "OK") & ~alert).alias("flagged_without_alert"),
    )


def duplicate_key_conflicts(df: DataFrame) -> DataFrame:
    recs = distinct_records(df.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()))
    first = F.min(F.struct("log_time", "log_partition", "log_offset"))
    return (
        recs.groupBy("sensor_id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.struct("temperature", "humidity", "status")).alias("variants"),
            first.alias("first"),
        )
        .where(F.col("records") >= 2)
        .select("sensor_id", "timestamp", "records", "variants",
                F.col("first.log_partition").alias("first_partition"), F.col("first.log_offset").alias("first_offset"))
    )


def top_alerting(df: DataFrame, k: int = 10) -> DataFrame:
    """Sensors ranked by alert readings; the top k come from a per-task top-k merge, not a global sort."""
    recs = distinct_records(df.where(F.col("sensor_id").isNotNull()))
    counts = recs.groupBy("sensor_id").agg(
        F.count_if(S.is_alert(F.col("temperature"), F.col("humidity"))).alias("alerts"),
        F.count(F.lit(1)).alias("readings"),
    )
    top = counts.orderBy(F.col("alerts").desc(), F.col("sensor_id").asc()).limit(k)
    w = Window.orderBy(F.col("alerts").desc(), F.col("sensor_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "sensor_id", "alerts", "readings",
        (F.col("alerts") / F.col("readings")).alias("alert_share"),
    )


def approx_distinct_per_hour(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour of arrival: HyperLogLog++ estimate of reporting sensors and the exact record count."""
    return (
        df.groupBy(F.date_trunc("hour", "log_time").alias("hour"))
        .agg(F.approx_count_distinct("sensor_id", rsd).alias("sensors"), F.count(F.lit(1)).alias("records"),
             F.count("sensor_id").alias("_with_id"))
        .where(F.col("_with_id") > 0)
        .drop("_with_id")
    )


def temperature_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    recs = distinct_records(df.where(S.is_sensor_id(F.col("sensor_id")) & S.is_usable(F.col("temperature"))))
    q = F.percentile_approx("temperature", [0.5, 0.95, 0.99], accuracy)
    return recs.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "sensor_id", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def latest_state(df: DataFrame) -> DataFrame:
    """One row per sensor with its newest reading; a late reading never replaces a newer one.

    ``max`` over a struct ordered (timestamp, log_time, log_partition,
    log_offset) picks the newest reading with a partial aggregate per task,
    so a sensor with many readings costs one row per task in the shuffle.
    """
    recs = df.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    newest = F.max(F.struct("timestamp", "log_time", "log_partition", "log_offset", "temperature", "humidity", "status"))
    return recs.groupBy("sensor_id").agg(newest.alias("r"), F.count_distinct("log_partition", "log_offset").alias("updates")).select(
        "sensor_id", "r.temperature", "r.humidity", "r.status", "r.timestamp", "r.log_time", "updates"
    )


def alert_counts_per_minute(readings: DataFrame) -> DataFrame:
    alerts = readings.where(S.is_alert(F.col("temperature"), F.col("humidity")))
    return alerts.groupBy(F.date_trunc("minute", "reading_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("sensor_id").alias("sensors")
    )


def tap_metrics() -> list[Column]:
    """Named counts a tap publishes for the records passing through it."""
    alert = S.is_alert(F.col("temperature"), F.col("humidity"))
    return [
        F.count(F.lit(1)).alias("records"),
        F.count_if(S.is_tombstone(*value_cols())).alias("null_values"),
        F.count_if(F.coalesce(F.isnan("temperature"), F.lit(False))).alias("nan_temperature"),
        F.count_if(alert).alias("alerts"),
    ]
