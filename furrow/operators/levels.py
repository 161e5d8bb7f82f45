"""Even series and limits taken from irregular sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow import schemas
from furrow.functions import sensors as S

HOUR_MS = 3_600_000
#: A temperature holds until the next reading, but no longer than this.
HOLD_MS = 1_800_000


def hourly_levels(readings: DataFrame, hold_ms: int = HOLD_MS) -> DataFrame:
    """Each sensor's mean temperature per hour, every reading weighted by how long it held.

    Of readings with one timestamp the last appended counts.  A reading also closes
    the span of the one before it, which may lie in the hour before; it is sent there
    too, so no task needs more than one hour of one sensor.  ``hold_ms`` is at most an hour.
    """
    finite = S.is_usable(F.col("temperature")) & (F.abs("temperature") < float("inf"))
    usable = readings.where(S.is_sensor_id(F.col("sensor_id")) & S.valid_epoch_ms(F.col("timestamp")) & finite)
    last = F.max(F.struct("log_time", "log_partition", "log_offset", F.col("temperature").cast("double").alias("temperature")))
    at = F.col("timestamp")
    hour = F.expr(f"timestamp div {HOUR_MS}")
    levels = usable.groupBy("sensor_id", "timestamp").agg(last["temperature"].alias("temperature")).withColumn("own_hour", hour)
    closes_earlier = at % HOUR_MS < hold_ms
    sent = levels.withColumn("hour", F.explode(F.when(closes_earlier, F.array("own_hour", F.col("own_hour") - 1)).otherwise(F.array("own_hour"))))
    following = F.lead("timestamp").over(Window.partitionBy("sensor_id", "hour").orderBy("timestamp"))
    until = F.least(following, at + hold_ms, F.lit(schemas.MAX_EPOCH_MS + 1))
    spans = sent.withColumn("until", until).where("hour = own_hour")
    border = (F.col("hour") + 1) * HOUR_MS
    parts = F.array(
        F.struct(F.col("hour").alias("hour"), (F.least("until", border) - at).alias("held")),
        F.struct((F.col("hour") + 1).alias("hour"), (F.col("until") - border).alias("held")))
    held = spans.select("sensor_id", "temperature", F.explode(parts).alias("part")).select("sensor_id", "temperature", "part.*").where("held > 0")
    return held.groupBy("sensor_id", "hour").agg(
        (F.sum(F.col("temperature") * F.col("held")) / F.sum("held")).alias("temperature"), F.sum("held").alias("covered_ms"),
    ).select("sensor_id", F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour"), "temperature", "covered_ms")


def alert_limits(readings: DataFrame, temperatures: tuple[int, int] = (-10, 50), humidities: tuple[int, int] = (10, 90)) -> DataFrame:
    """For each pair of whole limits, the alerts they raise and how these match the devices' status.

    Readings are counted once, by the lowest temperature limit and the highest humidity
    limit at which they stay quiet; running sums over that small grid give every pair.
    """
    (coldest, hottest), (driest, dampest) = temperatures, humidities
    temperature, humidity = F.col("temperature"), F.col("humidity")

    def within(value, low: int, high: int):
        return F.least(F.greatest(value.cast("double"), F.lit(float(low))), F.lit(float(high)))

    quiet_from = F.when(S.is_usable(temperature), F.ceil(within(temperature, coldest, hottest + 1))).otherwise(coldest)
    quiet_to = F.when(S.is_usable(humidity), F.floor(within(humidity, driest - 1, dampest))).otherwise(dampest)
    limits = [quiet_from.cast("int").alias("temperature_limit"), quiet_to.cast("int").alias("humidity_limit")]
    counted = readings.groupBy(*limits).agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("status") != "OK").alias("flagged"))

    degrees = readings.sparkSession.range(coldest, hottest + 2).select(F.col("id").cast("int").alias("temperature_limit"))
    grid = degrees.withColumn("humidity_limit", F.explode(F.sequence(F.lit(driest - 1), F.lit(dampest))))
    cells = grid.join(counted, ["temperature_limit", "humidity_limit"], "left").fillna(0, ["readings", "flagged"])
    colder = Window.partitionBy("humidity_limit").orderBy("temperature_limit")
    damper = Window.partitionBy("temperature_limit").orderBy(F.desc("humidity_limit"))
    everything = Window.partitionBy(F.lit(0))
    for running in (colder, damper):
        cells = cells.withColumns({c: F.sum(c).over(running) for c in ("readings", "flagged")})
    quiet, missed = F.col("readings"), F.col("flagged")
    return cells.select(
        "temperature_limit", "humidity_limit", (F.max(quiet).over(everything) - quiet).alias("alerts"),
        (F.max(missed).over(everything) - missed).alias("confirmed"), missed.alias("missed"),
    ).where((F.col("temperature_limit") <= hottest) & (F.col("humidity_limit") >= driest))
