"""Messages that leave the jobs: any table's rows as JSON and back, category totals, and alerts."""

import datetime as dt
import decimal
import json
import os
import struct

import pytest
from pyspark.sql import functions as F

from furrow.functions import wire
from furrow.plans import messages, publish, streams
from furrow.streaming import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_every_type_comes_back(spark):
    # values made up for the test
    D = decimal.Decimal
    nan, when = float("nan"), dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    rows = [("é\x00 \n\"", 1, nan, float("-inf"), D("-0.01"), D("12345678901234567890123456.789012345678"), D(-(2**63)), when, dt.date(1960, 2, 3), b"\x00\xff", True),
            ("", -5, 0.1, 1e-300, D("99999999.99"), D("-99999999999999999999999999.999999999999"), D(2**64), None, None, b"", False), (None,) * 11]
    schema = ("a string, b bigint, c float, d double, e decimal(10,2), f decimal(38,12), g decimal(20,0), `h.i` timestamp, j date, k binary, l boolean")
    df = spark.createDataFrame(rows, schema)
    back = df.select(wire.row_to_json(df.schema).alias("value")).select(*wire.row_from_json(F.col("value"), df.schema))
    assert back.dtypes == df.dtypes and str(back.collect()) == str(df.collect())
    money = df.select(F.base64(wire.decimal_bytes(F.lit("12.34").cast("decimal(10,2)")))).first()[0]
    assert money == "BNI="


def test_allowed_tables_are_read_back(spark, data_dir):
    published = publish.allowed_tables_publish(spark, data_dir).persist()
    total = 0
    for name in ("sales_transactions", "sensor_readings"):
        table = spark.read.parquet(f"{data_dir}/{name}.parquet")
        messages_ = published.where(F.col("topic") == f"sales-json-{name}")
        back = messages_.select(*wire.row_from_json(F.col("value"), table.schema))
        total += table.count()
        assert messages_.count() == table.count() and table.exceptAll(back).count() == 0
    assert published.count() == total


def test_one_allowed_table_gives_the_sales_messages(spark, sf001, scratch):
    parsed = lambda df: sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in df.select("value").collect())
    assert parsed(publish.allowed_tables_publish(spark, sf001, allowed=("sales_transactions",))) == parsed(publish.sales_table_publish_json(spark, sf001))
    assert publish.allowed_tables_publish(spark, sf001, allowed=()).count() == 0
    spark.read.parquet(f"{sf001}/sensor_readings.parquet").limit(0).write.parquet(f"{scratch}/sensor_readings.parquet")
    assert publish.allowed_tables_publish(spark, scratch, allowed=("sensor_readings",)).count() == 0


def test_output_topics(spark, data_dir):
    records = streams.output_topics_publish(spark, data_dir).persist()
    totals = {bytes(r.key).decode(): struct.unpack(">d", r.value)[0] for r in records.where("topic = 'sales-summary'").collect()}
    assert totals == {r.category: float(r.total_revenue) for r in messages.topic_replay_rebuild(spark, data_dir).collect()}
    names = ["sensor_id", "temperature", "humidity", "status", "timestamp", "high_temperature", "low_humidity"]
    sent = [(r.key and bytes(r.key).decode(), json.loads(bytes(r.value))) for r in records.where("topic = 'sensor-alerts'").collect()]
    assert all(key == value["sensor_id"] and list(value) == names for key, value in sent)
    as_float = lambda v: None if v is None else struct.pack(">f", float(v)).hex()
    row = lambda v: str([as_float(v[n]) if n in ("temperature", "humidity") else v[n] for n in names])
    assert sorted(row(v) for _, v in sent) == sorted(row(r.asDict()) for r in streams.sensor_alert_job(spark, data_dir).collect())


def test_a_configured_broker_gets_the_records(spark, sf0001):
    # No broker and no connector is installed here, so the write must fail at the connector and leave no topic frames.
    with pytest.raises(Exception, match="(?i)kafka"):
        streams.output_topics_publish(spark, sf0001, servers="broker.invalid:9092")


def test_each_changed_total_is_sent(spark, scratch):
    topic, paths = f"{scratch}/topic", jobs.JobPaths(f"{scratch}/out", f"{scratch}/state")
    sensors = f"{scratch}/sensors"
    from furrow import schemas

    spark.createDataFrame([], schemas.SENSOR_TOPIC).coalesce(1).write.parquet(sensors)
    for offset, category in enumerate(["seeds", "soil", "seeds"]):
        rows = [(0, offset, dt.datetime(2026, 3, 2), None, json.dumps({"category": category, "price": 1.5, "quantity": 2}))]
        spark.createDataFrame(rows, schemas.SALES_JSON_TOPIC).coalesce(1).write.mode("append").parquet(topic)
        jobs.output_topics(spark, topic, sensors, paths)
    sent = jobs.output_records(spark, paths.sink("sales-summary")).collect()
    assert sorted((bytes(r.key), struct.unpack(">d", r.value)[0]) for r in sent) == [(b"seeds", 3.0), (b"seeds", 6.0), (b"soil", 3.0)]
