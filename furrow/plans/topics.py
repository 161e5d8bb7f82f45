"""Checks over all topics at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.delivery import offset_runs
from furrow.session import use_utc
from furrow.sources import tables
from furrow.sources.topics import read_topic

TOPICS = ("sensor_telemetry", "sales_records", "sales_json_messages")


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost and repeated records of every topic: one row for each unbroken run of offsets that was read."""
    use_utc(spark)
    reads = [
        read_topic(spark, tables.table_path(data_dir, topic)).select(F.lit(topic).alias("topic"), "log_partition", "log_offset", "log_time")
        for topic in TOPICS]
    return offset_runs(reduce(DataFrame.unionByName, reads))


TOPIC_DELIVERY_AUDIT_SQL = f"""
WITH reads AS ({" UNION ALL ".join(f"SELECT '{t}' AS topic, log_partition, log_offset, log_time FROM {t}" for t in TOPICS)}),
offsets AS (
  SELECT topic, log_partition, log_offset, count(*) AS reads, min(log_time) AS first_time, max(log_time) AS last_time
  FROM reads GROUP BY ALL),
numbered AS (
  SELECT *, log_offset - row_number() OVER (PARTITION BY topic, log_partition ORDER BY log_offset) AS run FROM offsets)
SELECT topic, log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset, sum(reads)::BIGINT AS records,
       count(*) FILTER (WHERE reads > 1) AS repeated, min(first_time) AS first_time, max(last_time) AS last_time
FROM numbered GROUP BY topic, log_partition, run
"""
