"""Reports that set two or three feeds side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import schemas
from furrow.operators import reconciliation as ops
from furrow.plans.streams import SALES_TABLE_LOAD_SQL
from furrow.session import materialize, new_run_dir, use_utc
from furrow.sources import tables
from furrow.sources.topics import read_topic


def sales_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per category as generated, as stored and as published."""
    use_utc(spark)
    return ops.compare_sales(
        read_topic(spark, tables.table_path(data_dir, "sales_records"), schemas.SALES_RECORDS_TOPIC),
        tables.sales_transactions(spark, data_dir),
        read_topic(spark, tables.table_path(data_dir, "sales_json_messages"), schemas.SALES_JSON_TOPIC))


#: The generated and stored sides; published messages need a JSON reader.
SALES_TABLES_BY_DAY_SQL = f"""
SELECT day, category, count(*) FILTER (WHERE g) AS generated, coalesce(sum(revenue) FILTER (WHERE g), 0)::DECIMAL(38,2) AS generated_revenue,
       count(*) FILTER (WHERE NOT g) AS stored, coalesce(sum(revenue) FILTER (WHERE NOT g), 0)::DECIMAL(38,2) AS stored_revenue
FROM (SELECT "timestamp"::DATE AS day, category, price * quantity AS revenue, true AS g FROM ({SALES_TABLE_LOAD_SQL})
      UNION ALL SELECT "timestamp"::DATE, category, price * quantity, false FROM sales_transactions)
GROUP BY ALL
"""


def sensor_store_reconciliation(spark: SparkSession, data_dir: str, differences_path: str | None = None) -> DataFrame:
    """Per sensor, whether the stored readings table holds what the topic delivered.

    Keys that differ or are on one side only go to a side table with both sides'
    values and the outcome.
    """
    use_utc(spark)
    telemetry = read_topic(spark, tables.table_path(data_dir, "sensor_telemetry"), schemas.SENSOR_TOPIC)
    delivered = materialize(ops.loadable_readings(telemetry))
    equal, matched = ops.compare_readings(delivered, tables.sensor_readings(spark, data_dir))
    path = differences_path or f"{new_run_dir(spark, 'sensor_store_reconciliation')}/differences"
    matched.write.partitionBy("outcome").parquet(path)
    schema = "sensor_id string, timestamp bigint, outcome string"
    return ops.reading_outcomes(equal, spark.read.schema(schema).parquet(path))


SENSOR_STORE_RECONCILIATION_SQL = """
WITH ok AS (
  SELECT * FROM sensor_telemetry
  WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND status IS NOT NULL
    AND "timestamp" IS NOT NULL AND length(sensor_id) <= 50 AND length(status) <= 20
    AND NOT isnan(temperature) AND NOT isnan(humidity) AND round(humidity::DOUBLE) BETWEEN -2147483648 AND 2147483647),
d AS (
  SELECT sensor_id, "timestamp",
         arg_min({'t': temperature, 'h': round(humidity::DOUBLE)::INTEGER, 's': status}, (log_time, log_partition, log_offset)) AS r
  FROM ok GROUP BY sensor_id, "timestamp"),
s AS (SELECT sensor_id, "timestamp", {'t': temperature, 'h': humidity, 's': status} AS r FROM sensor_readings)
SELECT coalesce(d.sensor_id, s.sensor_id) AS sensor_id, count(*) FILTER (WHERE d.r = s.r) AS same, count(*) FILTER (WHERE d.r <> s.r) AS different,
       count(*) FILTER (WHERE s.r IS NULL) AS not_stored, count(*) FILTER (WHERE d.r IS NULL) AS not_delivered
FROM d FULL JOIN s ON d.sensor_id = s.sensor_id AND d."timestamp" = s."timestamp" GROUP BY 1
"""
