"""Avro files with an explicit writer schema, batch or stream.

Spark's Avro data source is addressed by its class name, which works where
the short name ``avro`` is not registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, schema_json: str, mode: str = "errorifexists") -> None:
    df.write.format(AVRO_FORMAT).option("avroSchema", schema_json).mode(mode).save(path)


def read_avro(spark: SparkSession, path: str | list[str], schema_json: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema_json).load(path)


def stream_avro(spark: SparkSession, path: str, schema_json: str, spark_schema) -> DataFrame:
    return spark.readStream.format(AVRO_FORMAT).schema(spark_schema).option("avroSchema", schema_json).load(path)
