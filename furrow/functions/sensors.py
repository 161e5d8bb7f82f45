"""Sensor reading rules: alert thresholds, id and status checks, epoch guards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow import schemas


def high_temperature(temperature: Column, threshold: float = schemas.HIGH_TEMPERATURE) -> Column:
    """Strictly above the threshold as a 32-bit float; null and NaN are never high."""
    t = temperature.cast("float")
    return F.coalesce(~F.isnan(t) & (t > F.lit(threshold).cast("float")), F.lit(False))


def low_humidity(humidity: Column, threshold: float = schemas.LOW_HUMIDITY) -> Column:
    """Strictly below the threshold as a 32-bit float; null and NaN are never low."""
    h = humidity.cast("float")
    return F.coalesce(~F.isnan(h) & (h < F.lit(threshold).cast("float")), F.lit(False))


def is_alert(temperature: Column, humidity: Column) -> Column:
    return high_temperature(temperature) | low_humidity(humidity)


def valid_epoch_ms(ms: Column) -> Column:
    """True for epoch milliseconds that are a timestamp up to 9999-12-31 23:59:59.999."""
    return F.coalesce(ms.between(0, schemas.MAX_EPOCH_MS), F.lit(False))


def reading_time(ms: Column) -> Column:
    """UTC timestamp of epoch milliseconds, null outside the representable range."""
    return F.when(valid_epoch_ms(ms), F.timestamp_millis(ms))


def event_time(ms: Column) -> Column:
    """UTC timestamp of epoch milliseconds between the years 1 and 9999, null outside them."""
    return F.when(ms.between(schemas.MIN_EPOCH_MS, schemas.MAX_EPOCH_MS), F.timestamp_millis(ms))


def is_sensor_id(sensor_id: Column) -> Column:
    return F.coalesce(sensor_id.rlike(schemas.SENSOR_ID_PATTERN), F.lit(False))


def is_status(status: Column) -> Column:
    return F.coalesce(status.isin(*schemas.STATUSES), F.lit(False))


def is_usable(value: Column) -> Column:
    """Not null and not NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_tombstone(*value_fields: Column) -> Column:
    """All value fields null: a deleted record."""
    cond = F.lit(True)
    for c in value_fields:
        cond = cond & c.isNull()
    return cond
