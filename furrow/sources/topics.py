"""Topic logs: one row per record read, with partition, offset and append time.

A topic is stored as Parquet files of topic frames (``log_partition``,
``log_offset``, ``log_time``, ``record_key`` and the value fields).  A record
read twice appears twice with the same partition and offset; those copies
are identical.  The same layout comes from Spark's Kafka source after
casting ``key``/``value`` and renaming ``partition``/``offset``/``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.sources.tables import stream_glob

RECORD_ID = ("log_partition", "log_offset")


def read_topic(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of every record from the first offset (no stored progress)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stream_topic(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic with an explicit record layout."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def stream_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as a stream of topic frames with text key and value.

    Needs Spark's Kafka connector on the classpath.  ``earliest`` with a new
    checkpoint replays the topic from its first record.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return from_kafka_frame(reader.load())


def from_kafka_frame(df: DataFrame) -> DataFrame:
    """Kafka source columns to the topic-frame layout with text key and value."""
    return df.select(
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (log_partition, log_offset): drops re-read copies.

    Copies are identical, so filters and projections applied before this
    step give the same result as after; callers filter first to shrink the
    shuffle.
    """
    return df.dropDuplicates(list(RECORD_ID))


def log_order() -> list[Column]:
    """The order records were appended: append time, then partition and offset."""
    return [F.col("log_time"), F.col("log_partition"), F.col("log_offset")]
