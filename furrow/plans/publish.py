"""Publishing the relational sales table to topics, slice by slice of insert time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import schemas
from furrow.functions import prices as P
from furrow.functions import wire
from furrow.session import new_run_dir, use_utc
from furrow.sources import avro, tables
from furrow.sources.poller import TimestampPoller
from furrow.streaming.sinks import newest_attempts, new_attempt, read_committed

DEFAULT_SPAN = dt.timedelta(days=1)


def topic_name(prefix: str, table: str) -> str:
    """Topics are named by the prefix followed by the table name."""
    return f"{prefix}{table}"


def json_records(rows: DataFrame, topic: str, keep: tuple = ()) -> DataFrame:
    """Schemaless JSON: strings as strings, quantity as an integer, price as base64 decimal bytes, time as epoch ms.

    ``keep`` names further columns to carry along, such as the poll number.
    """
    value = F.to_json(F.struct(
        "transaction_id", "product_id", "category", "quantity",
        P.decimal_to_base64(F.col("price")).alias("price"),
        F.unix_millis("timestamp").alias("timestamp"),
    ))
    return rows.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), value.alias("value"),
                       "transaction_id", "timestamp", *keep)


def _table_span(table: DataFrame, since: dt.datetime | None = None):
    """First and last insert time at or after ``since``: one aggregate row, to seed the poll and set the clock.

    A poller that has a stored bound passes it, so the bound is pushed into
    the scan and a routine run does not read the whole table's times.
    """
    if since is not None:
        table = table.where(F.col("timestamp") >= F.lit(since))
    row = table.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    return row["lo"], row["hi"]


def publish_table(spark: SparkSession, table: DataFrame, out_dir: str, state_path: str, write_tagged,
                  lag: dt.timedelta = dt.timedelta(0), clock: dt.datetime | None = None, span: dt.timedelta = DEFAULT_SPAN) -> int:
    """Poll the table from its stored bound up to the clock (minus the lag) and publish every due slice.

    The due slices are read in one pass and written by one job, each under
    its own poll number (``write_tagged`` gets the rows with ``poll_id``).
    """
    poller = TimestampPoller(state_path, lag=lag)
    lo, hi = _table_span(table, poller.stored_bound(spark))
    if lo is None:
        return 0
    now = clock or (hi + dt.timedelta(seconds=1) + lag)
    return poller.catch_up_at_once(spark, table, now, write_tagged, lo, span)


def write_polls(rows: DataFrame, out: str, fmt: str = "parquet", **options) -> None:
    """Write rows tagged with ``poll_id`` as one new attempt of each poll (``poll_id=N/attempt=T`` folders).

    Rows are rebalanced by poll first, so each poll gets files of the
    advisory partition size.  Without it, a table not clustered by insert
    time would give every task a file for every poll it holds.
    """
    tagged = rows.withColumn("attempt", F.lit(new_attempt())).hint("rebalance", "poll_id")
    tagged.write.mode("append").partitionBy("poll_id", "attempt").format(fmt).options(**options).save(out)


def sales_table_publish_json(spark: SparkSession, data_dir: str, prefix: str = "sales-json-",
                             allowed: tuple = ("sales_transactions",)) -> DataFrame:
    """Every sales row published as a schemaless JSON message on the topic named by prefix and table."""
    use_utc(spark)
    run = new_run_dir(spark, "sales_table_publish_json")
    outputs = []
    for name in allowed:
        table = tables.read_table(spark, data_dir, name)
        topic = topic_name(prefix, name)
        out = f"{run}/topics/{topic}"

        def write(rows: DataFrame, out=out, topic=topic) -> None:
            write_polls(json_records(rows, topic, keep=("poll_id",)), out)

        if publish_table(spark, table, out, f"{run}/state/{name}", write):
            outputs.append(read_committed(spark, out, "poll_id").select("topic", "transaction_id", "timestamp", "value"))
        else:
            outputs.append(json_records(table.limit(0), topic).select("topic", "transaction_id", "timestamp", "value"))
    result = outputs[0]
    for more in outputs[1:]:
        result = result.unionByName(more)
    return result


def sales_table_publish_avro(spark: SparkSession, data_dir: str, prefix: str = "sales-transactions",
                             allowed: tuple = ("sales_transactions",)) -> DataFrame:
    """Every sales row exported as an Avro record with a fixed schema under the topic named by prefix and table."""
    use_utc(spark)
    run = new_run_dir(spark, "sales_table_publish_avro")
    outputs = []
    for name in allowed:
        table = tables.read_table(spark, data_dir, name).select(*[f.name for f in schemas.SALES_TABLE.fields])
        topic = topic_name(prefix, name)
        out = f"{run}/topics/{topic}"

        def write(rows: DataFrame, out=out) -> None:
            write_polls(rows, out, avro.AVRO_FORMAT, avroSchema=schemas.SALES_AVRO_SCHEMA)

        if publish_table(spark, table, out, f"{run}/state/{name}", write):
            back = read_committed_avro(spark, out)
            outputs.append(back.select(F.lit(topic).alias("topic"), *[f.name for f in schemas.SALES_TABLE.fields]))
        else:
            outputs.append(table.limit(0).select(F.lit(topic).alias("topic"), "*"))
    result = outputs[0]
    for more in outputs[1:]:
        result = result.unionByName(more)
    return result


def read_committed_avro(spark: SparkSession, path: str) -> DataFrame:
    """The Avro records of each poll's latest attempt."""
    folders = newest_attempts(avro.read_avro(spark, path, schemas.SALES_AVRO_SCHEMA), "poll_id")
    return avro.read_avro(spark, folders, schemas.SALES_AVRO_SCHEMA).select(*[f.name for f in schemas.SALES_TABLE.fields])


def allowed_tables_publish(spark: SparkSession, data_dir: str, prefix: str = "sales-json-",
                           allowed: tuple = ("sales_transactions", "sensor_readings")) -> DataFrame:
    """Every row of every allowed table as a schemaless JSON message on the table's own topic.

    Columns and types come from the tables.  Returns the messages of all topics.
    """
    use_utc(spark)
    out = f"{new_run_dir(spark, 'allowed_tables_publish')}/topics"
    published = spark.createDataFrame([], "topic string, value string")
    for name in allowed:
        table, topic = tables.read_table(spark, data_dir, name), topic_name(prefix, name)
        table.select(F.lit(topic).alias("topic"), wire.row_to_json(table.schema).alias("value")).write.parquet(f"{out}/{topic}")
        published = published.unionByName(spark.read.schema(published.schema).parquet(f"{out}/{topic}"))
    return published
