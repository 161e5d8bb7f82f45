"""Predictions from the sensor topic: they learn only from what they may, and beat the plain share."""

import os

from pyspark.sql import functions as F

from furrow import schemas
from furrow.plans import sensors, streams

CUT_MS = 1_772_841_600_000  # 2026-03-07 00:00 UTC


def test_early_warning_learns_only_from_the_past(spark, sf001, scratch):
    first = sensors.sensor_alert_early_warning(spark, sf001).persist()
    assert first.where("probability is null or probability not between 0 and 1").count() == 0
    telemetry = spark.read.parquet(os.path.join(sf001, "sensor_telemetry.parquet"))
    changed = telemetry.withColumn("temperature", F.when(F.col("timestamp") >= CUT_MS, F.lit(99.0)).otherwise(F.col("temperature")).cast("float"))
    changed.write.parquet(f"{scratch}/sensor_telemetry.parquet")
    second = sensors.sensor_alert_early_warning(spark, scratch).persist()
    assert second.where("not alerted").count() == 0
    assert first.drop("alerted").exceptAll(second.drop("alerted")).count() == 0 and first.count() == second.count()
    readings = telemetry.where(f"sensor_id rlike '^sensor_[1-9]{{3}}$' and timestamp >= 0 and timestamp < {CUT_MS}")
    alert = "(temperature > 35 and not isnan(temperature)) or (humidity < 20 and not isnan(humidity))"
    share = readings.groupBy("sensor_id", F.floor(F.col("timestamp") / 3_600_000)).agg(F.expr(f"max(coalesce({alert}, false))").alias("a")).agg(F.avg(F.col("a").cast("int"))).first()[0]
    loss = first.select(F.avg((F.col("probability") - F.col("alerted").cast("int")) ** 2), F.avg((F.lit(share) - F.col("alerted").cast("int")) ** 2)).first()
    assert loss[0] < 0.9 * loss[1]


def test_stream_scoring_agrees_with_the_classifier(spark, sf001, scratch):
    model = f"{scratch}/model"
    batch = sensors.sensor_status_classifier(spark, sf001, model)
    scored = streams.sensor_status_stream_scoring(spark, sf001, model).persist()
    telemetry = spark.read.parquet(os.path.join(sf001, "sensor_telemetry.parquet"))
    usable = telemetry.where("temperature is not null and humidity is not null and not isnan(temperature) and not isnan(humidity)")
    columns = ["log_partition", "log_offset", "sensor_id", "timestamp", "status"]
    assert scored.count() == usable.count() and scored.select(columns).exceptAll(usable.select(columns)).count() == 0
    assert scored.where(~F.col("predicted").isin(*schemas.STATUSES)).count() == 0
    both = scored.dropDuplicates(columns[:2]).join(batch.withColumnRenamed("predicted", "other").drop("status"), columns[:2])
    assert both.count() == batch.count() and both.where("predicted <> other").count() == 0
    known = scored.dropDuplicates(columns[:2]).where(F.col("status").isin(*schemas.STATUSES))
    shares = known.groupBy("status").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert known.agg(F.avg((F.col("predicted") == F.col("status")).cast("int"))).first()[0] > shares + 0.05
