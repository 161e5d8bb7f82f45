"""Jobs over the sales JSON topic (``sales_json_messages``), read in batch from the first offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import schemas
from furrow.functions import binary
from furrow.operators import messages as ops
from furrow.operators import sensors as sensor_ops
from furrow.operators import sequences
from furrow.session import new_run_dir, use_utc
from furrow.sources import tables
from furrow.sources.topics import log_order, read_topic


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, tables.table_path(data_dir, "sales_json_messages"), schemas.SALES_JSON_TOPIC)


def json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, quantity and raw price text of every JSON-object message, with the tree-reader defaults."""
    return ops.json_extract(_topic(spark, data_dir))


def malformed_bucket(spark: SparkSession, data_dir: str, reject_path: str | None = None) -> DataFrame:
    """Messages that are not JSON objects, written to their own reject table with a reason."""
    rejects = ops.malformed(_topic(spark, data_dir))
    path = reject_path or f"{new_run_dir(spark, 'malformed_bucket')}/rejects"
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and exact line revenue of each readable message."""
    return ops.line_revenue(_topic(spark, data_dir))


def csv_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue from comma-separated lines by field position, 0.0 on any error."""
    return ops.csv_revenue(_topic(spark, data_dir))


CSV_REVENUE_SQL = """
WITH r AS (SELECT DISTINCT log_partition, log_offset, value FROM sales_json_messages WHERE value IS NOT NULL),
f AS (SELECT log_partition, log_offset, string_split(value, ',') AS parts FROM r)
SELECT log_partition, log_offset,
       CASE WHEN len(parts) >= 3 THEN parts[3] END AS category,
       coalesce(CASE WHEN len(parts) >= 5
                      AND regexp_full_match(parts[4], '[+-]?[0-9]+')
                      AND regexp_full_match(parts[5], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                 THEN TRY_CAST(parts[5] AS DOUBLE) * TRY_CAST(parts[4] AS INTEGER) END, 0.0)::DOUBLE AS revenue
FROM f
"""


def price_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices that are JSON numbers or numeric text, as doubles with no range check."""
    return ops.price_from_text(_topic(spark, data_dir))


def price_from_decimal_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices decoded from base64 of a big-endian two's-complement count of cents."""
    return ops.price_from_decimal_bytes(_topic(spark, data_dir))


def price_from_ieee_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices read as big-endian float or double bytes, kept inside (0, 1000)."""
    return ops.price_from_ieee_bytes(_topic(spark, data_dir))


def price_from_cents_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices read as integer cents from the bytes (little-endian, or big-endian for four bytes)."""
    return ops.price_from_cents_bytes(_topic(spark, data_dir))


def price_token_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed prices for known raw price tokens."""
    return ops.price_token_override(_topic(spark, data_dir))


def price_category_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact prices with a per-category default where the price could not be read."""
    return ops.price_category_default(_topic(spark, data_dir))


def price_constant_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric prices, 50.0 for anything else."""
    return ops.price_constant_default(_topic(spark, data_dir))


def price_repair_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-mode price of every readable message and the rule that produced it."""
    return ops.price_repair_exact(_topic(spark, data_dir))


def price_repair_heuristic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices under the nine ordered byte-guessing rules, with the rule used and the line revenue."""
    return ops.price_repair_heuristic(_topic(spark, data_dir))


def price_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw price text with its count, bytes and every decoding."""
    return ops.price_decode_audit(_topic(spark, data_dir))


def sales_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late messages reach the topic behind their own timestamp, in buckets."""
    return sensor_ops.lateness_profile(ops.message_lateness(_topic(spark, data_dir)))


def topic_replay_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category totals rebuilt from the first record with fresh state (a batch read of the whole topic)."""
    return ops.category_totals(ops.exact_lines(_topic(spark, data_dir)))


def summary_record_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category totals as summary-topic records: UTF-8 key bytes and an 8-byte big-endian double, in hex."""
    totals = topic_replay_rebuild(spark, data_dir)
    return totals.select(
        "category",
        F.hex(F.encode("category", "UTF-8")).alias("key_hex"),
        binary.double_bits_hex(F.col("total_revenue")).alias("value_hex"),
    )


def revenue_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's new all-time total after every message, in log order.

    Running sums are computed per (category, span of append time) and offset
    by the totals of the category's earlier spans; a busy category gets more,
    shorter spans, so it is spread over many tasks.
    """
    lines = ops.exact_lines(_topic(spark, data_dir)).select(
        "log_partition", "log_offset", "log_time", F.unix_micros("log_time").alias("_t"), "category", "revenue"
    )
    out = sequences.running_sum(lines, "category", "revenue", [F.col("_t")] + log_order(), "_t")
    return out.select("log_partition", "log_offset", "category", F.col("running_total").cast("decimal(38,2)").alias("running_total"))


def heuristic_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category totals as the older consumer computed them: heuristic prices and double revenue.

    Every record counts, copies included, as in the exact summary.  Set
    beside ``topic_replay_rebuild`` it shows how far the byte-guessing
    rules move each total.  Double sums depend on the order of addition, so
    totals may differ in the last digits between runs.
    """
    lines = ops.heuristic_lines(_topic(spark, data_dir))
    return lines.groupBy("category").agg(F.count(F.lit(1)).alias("records"), F.sum("revenue").alias("total_revenue"))
