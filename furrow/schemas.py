"""Record layouts, vocabularies and the thresholds the jobs share.

Values that define the business rules are stated once here, as the feeds
and the relational tables declare them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six product categories of the sales generator, in declared order.
CATEGORIES = ("fertilizers", "seeds", "pesticides", "equipment", "supplies", "soil")

# Device status values of the telemetry schema.
STATUSES = ("OK", "WARNING", "CRITICAL")

# Id patterns of the generators.
SENSOR_ID_PATTERN = r"^sensor_[1-9]{3}\z"
PRODUCT_ID_PATTERN = r"^prod_[1-9]{3}\z"

# Sensor alert rule: temperature strictly above 35, humidity strictly below 20.
HIGH_TEMPERATURE = 35.0
LOW_HUMIDITY = 20.0

# Declared value ranges of the telemetry schema.
TEMPERATURE_RANGE = (-10.0, 50.0)
HUMIDITY_RANGE = (10.0, 90.0)

# Declared ranges of the sales generator (inclusive).
QUANTITY_RANGE = (1, 10)
PRICE_RANGE = ("10.00", "200.00")

# Largest epoch millisecond that is still a valid timestamp: 9999-12-31 23:59:59.999 UTC.
MAX_EPOCH_MS = 253402300799999
MIN_EPOCH_MS = -62_135_596_800_000  # 0001-01-01

# Column limits of the relational tables (VARCHAR lengths, DECIMAL(10,2)).
SALES_ID_MAX_LEN = 50
SALES_CATEGORY_MAX_LEN = 100
SENSOR_ID_MAX_LEN = 50
SENSOR_STATUS_MAX_LEN = 20
MONEY_PRECISION, MONEY_SCALE = 10, 2
MONEY = T.DecimalType(MONEY_PRECISION, MONEY_SCALE)
MONEY_MAX = "99999999.99"

# A topic read: one row per record, with its log position and append time.
TOPIC_FRAME = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
])

SALES_JSON_TOPIC = T.StructType(TOPIC_FRAME.fields + [T.StructField("value", T.StringType())])

SENSOR_VALUE_FIELDS = ("sensor_id", "temperature", "humidity", "status", "timestamp")
SENSOR_VALUE = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("temperature", T.FloatType()),
    T.StructField("humidity", T.FloatType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])
SENSOR_TOPIC = T.StructType(TOPIC_FRAME.fields + SENSOR_VALUE.fields)

SALES_VALUE_FIELDS = ("transaction_id", "product_id", "category", "quantity", "price")
SALES_RECORD_VALUE = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.FloatType()),
])
SALES_RECORDS_TOPIC = T.StructType(TOPIC_FRAME.fields + SALES_RECORD_VALUE.fields)

# Relational sales table, primary key (transaction_id, timestamp).
SALES_TABLE = T.StructType([
    T.StructField("transaction_id", T.StringType(), False),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("quantity", T.IntegerType(), False),
    T.StructField("price", MONEY, False),
    T.StructField("timestamp", T.TimestampType(), False),
])
SALES_KEY = ("transaction_id", "timestamp")

# Stored readings table, primary key (sensor_id, timestamp).
SENSOR_TABLE = T.StructType([
    T.StructField("sensor_id", T.StringType(), False),
    T.StructField("temperature", T.FloatType(), False),
    T.StructField("humidity", T.IntegerType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("timestamp", T.LongType(), False),
])
SENSOR_KEY = ("sensor_id", "timestamp")

# Avro schema used to export the relational sales table.
SALES_AVRO_SCHEMA = """{
  "type": "record",
  "name": "SalesTransaction",
  "namespace": "farm.sales",
  "fields": [
    {"name": "transaction_id", "type": "string"},
    {"name": "product_id", "type": "string"},
    {"name": "category", "type": "string"},
    {"name": "quantity", "type": "int"},
    {"name": "price", "type": {"type": "bytes", "logicalType": "decimal", "precision": 10, "scale": 2}},
    {"name": "timestamp", "type": {"type": "long", "logicalType": "timestamp-micros"}}
  ]
}"""
