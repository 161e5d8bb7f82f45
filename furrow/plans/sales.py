"""Jobs over the relational sales table (``sales_transactions``) and the generator feed (``sales_records``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import schemas
from furrow.functions import prices as P
from furrow.operators import sales as ops
from furrow.session import use_utc
from furrow.sources import tables
from furrow.sources.topics import distinct_records, read_topic


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.sales_transactions(spark, data_dir)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per exact category string: rows, units and the exact sum of price x quantity."""
    return ops.revenue_by_category(_sales(spark, data_dir))


REVENUE_BY_CATEGORY_SQL = """
SELECT category, count(*)::BIGINT AS sales, sum(quantity)::BIGINT AS units,
       sum(price * quantity)::DECIMAL(38,2) AS total_revenue
FROM sales_transactions GROUP BY category
"""


def revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category in one-minute tumbling windows of insert time."""
    return ops.revenue_per_minute(_sales(spark, data_dir))


REVENUE_PER_MINUTE_SQL = """
SELECT date_trunc('minute', "timestamp") AS window_start,
       date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS window_end,
       category, count(*)::BIGINT AS sales, sum(price * quantity)::DECIMAL(38,2) AS total_revenue
FROM sales_transactions GROUP BY 1, 2, 3
"""


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue grouped by a key derived from each row (the product), summed without an initial value."""
    df = _sales(spark, data_dir)
    return ops.revenue_by_key(df, F.col("product_id"), "product_id")


REVENUE_BY_PRODUCT_SQL = """
SELECT product_id, count(*)::BIGINT AS sales, sum(quantity)::BIGINT AS units,
       sum(price * quantity)::DECIMAL(38,2) AS total_revenue, count(DISTINCT category)::BIGINT AS categories
FROM sales_transactions GROUP BY product_id
"""


def table_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n rows of the sales table in primary-key order."""
    return ops.table_preview(_sales(spark, data_dir), n)


TABLE_PREVIEW_SQL = """
SELECT transaction_id, product_id, category, quantity, price, "timestamp"
FROM sales_transactions ORDER BY transaction_id, "timestamp" LIMIT 10
"""


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k products with the highest revenue in each category."""
    return ops.top_products_by_revenue(_sales(spark, data_dir), k)


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT category, rank::INTEGER AS rank, product_id, revenue FROM (
  SELECT category, product_id, revenue,
         row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rank
  FROM (SELECT category, product_id, sum(price * quantity)::DECIMAL(38,2) AS revenue
        FROM sales_transactions GROUP BY 1, 2))
WHERE rank <= 5
"""


def category_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and hour, per category, and in total, as three levels of one result."""
    return ops.category_hourly_rollup(_sales(spark, data_dir))


CATEGORY_HOURLY_ROLLUP_SQL = """
SELECT (2 - grouping(category) - grouping(date_trunc('hour', "timestamp")))::INTEGER AS level,
       category, date_trunc('hour', "timestamp") AS hour, count(*)::BIGINT AS sales,
       sum(price * quantity)::DECIMAL(38,2) AS total_revenue
FROM sales_transactions GROUP BY ROLLUP (category, date_trunc('hour', "timestamp"))
"""


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold under more than one category string, with each pairing's share."""
    return ops.product_category_conflicts(_sales(spark, data_dir))


PRODUCT_CATEGORY_CONFLICTS_SQL = """
WITH pairs AS (SELECT product_id, category, count(*) AS sales FROM sales_transactions GROUP BY 1, 2),
     p AS (SELECT product_id, count(*) AS kinds, sum(sales) AS total FROM pairs GROUP BY 1)
SELECT pairs.product_id, category, sales::BIGINT AS sales, (sales / total)::DOUBLE AS share
FROM pairs JOIN p USING (product_id) WHERE kinds >= 2
"""


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids that occur at more than one time."""
    return ops.repeated_transaction_ids(_sales(spark, data_dir))


REPEATED_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(*)::BIGINT AS occurrences, min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(DISTINCT product_id)::BIGINT AS products, sum(price * quantity)::DECIMAL(38,2) AS total_revenue
FROM sales_transactions GROUP BY transaction_id HAVING count(*) >= 2
"""


def daily_category_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per category and its running total through the week."""
    return ops.daily_category_running_revenue(_sales(spark, data_dir))


DAILY_CATEGORY_RUNNING_REVENUE_SQL = """
SELECT category, day, day_revenue,
       sum(day_revenue) OVER (PARTITION BY category ORDER BY day ROWS UNBOUNDED PRECEDING)::DECIMAL(38,2) AS running_revenue
FROM (SELECT category, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
             sum(price * quantity)::DECIMAL(38,2) AS day_revenue
      FROM sales_transactions GROUP BY 1, 2)
"""


def sales_range_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales whose quantity or price lies outside the generator's declared ranges."""
    return ops.range_outliers(_sales(spark, data_dir))


SALES_RANGE_OUTLIERS_SQL = """
SELECT transaction_id, "timestamp", product_id, category, quantity, price,
       NOT (quantity BETWEEN 1 AND 10) AS bad_quantity, NOT (price BETWEEN 10.00 AND 200.00) AS bad_price
FROM sales_transactions WHERE NOT (quantity BETWEEN 1 AND 10) OR NOT (price BETWEEN 10.00 AND 200.00)
"""


def category_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category spelling in the sales table and the generator feed, with counts and whether it is known."""
    use_utc(spark)
    table = (
        tables.sales_transactions(spark, data_dir)
        .groupBy("category").agg(F.count(F.lit(1)).alias("records"))
        .withColumn("source", F.lit("sales_transactions"))
    )
    feed = read_topic(spark, tables.table_path(data_dir, "sales_records"))
    feed_counts = (
        distinct_records(feed.where(F.col("category").isNotNull()).select("log_partition", "log_offset", "category"))
        .groupBy("category").agg(F.count(F.lit(1)).alias("records"))
        .withColumn("source", F.lit("sales_records"))
    )
    both = table.unionByName(feed_counts)
    return ops.category_spelling(both).select("source", "category", "records", "known")


CATEGORY_SPELLING_REPORT_SQL = """
SELECT source, category, records::BIGINT AS records,
       category IN ('fertilizers', 'seeds', 'pesticides', 'equipment', 'supplies', 'soil') AS known
FROM (
  SELECT 'sales_transactions' AS source, category, count(*) AS records FROM sales_transactions GROUP BY category
  UNION ALL
  SELECT 'sales_records' AS source, category, count(*) AS records
  FROM (SELECT DISTINCT log_partition, log_offset, category FROM sales_records WHERE category IS NOT NULL)
  GROUP BY category)
"""


def approx_distinct_transactions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct transaction ids per category (HyperLogLog++, about 1% error) with exact row counts."""
    return ops.approx_distinct_transactions(_sales(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile line revenue per category from a quantile sketch."""
    return ops.approx_revenue_quantiles(_sales(spark, data_dir))


def sales_incremental_poll(
    spark: SparkSession,
    data_dir: str,
    lo: dt.datetime = dt.datetime(2026, 3, 5, 0, 0, tzinfo=dt.timezone.utc),
    hi: dt.datetime = dt.datetime(2026, 3, 5, 6, 0, tzinfo=dt.timezone.utc),
    lag: dt.timedelta = dt.timedelta(0),
    state_path: str | None = None,
) -> DataFrame:
    """The sales rows inserted in one polling interval [lo, hi - lag).

    The poller pushes the time bound into the scan, writes the slice, and
    only then stores its upper bound; the next poll starts from that bound,
    so adjacent polls share no row and together cover the table once.
    """
    from furrow.session import new_run_dir
    from furrow.sources.poller import TimestampPoller
    from furrow.streaming.sinks import batch_folder, read_committed

    table = _sales(spark, data_dir).select(*[f.name for f in schemas.SALES_TABLE.fields])
    run = new_run_dir(spark, "sales_incremental_poll")
    out = f"{run}/slices"

    def write(rows: DataFrame, poll_id: int) -> None:
        rows.write.parquet(batch_folder(out, poll_id, "poll_id"))

    poller = TimestampPoller(state_path or f"{run}/state", lag=lag)
    if poller.poll(spark, table, hi, write, start=lo) is None:
        return spark.createDataFrame([], schemas.SALES_TABLE)
    return read_committed(spark, out, "poll_id").drop("poll_id")


SALES_INCREMENTAL_POLL_SQL = """
SELECT transaction_id, product_id, category, quantity, price, "timestamp" FROM sales_transactions
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-05 06:00:00+00'
"""


def json_price_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored price published as base64 decimal bytes and decoded back; ``matches`` must hold for all rows."""
    df = _sales(spark, data_dir).select("transaction_id", "timestamp", "price")
    text = P.decimal_to_base64(F.col("price"))
    return (
        df.withColumn("price_text", text)
        .withColumn("decoded", P.price_from_decimal_bytes(F.col("price_text")))
        .withColumn("matches", F.coalesce(F.col("decoded") == F.col("price"), F.lit(False)))
    )


def sales_records_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generator records the relational table would reject, counted by the first failing rule."""
    from furrow.operators import quality

    use_utc(spark)
    feed = distinct_records(read_topic(spark, tables.table_path(data_dir, "sales_records")))
    reasons = feed.withColumn("reason", quality.sales_reject_reason())
    return (
        reasons.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("transaction_id").alias("distinct_transactions"))
    )


def revenue_forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour revenue per category from a least-squares trend over its hourly revenue."""
    from furrow.operators import models

    return models.forecast_next_hour(_sales(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products that make up at least one percent of the generated sales records."""
    use_utc(spark)
    feed = read_topic(spark, tables.table_path(data_dir, "sales_records"))
    recs = distinct_records(feed.where(F.col("product_id").isNotNull()).select("log_partition", "log_offset", "product_id"))
    return ops.heavy_hitters(recs, "product_id", min_share)


HEAVY_HITTER_PRODUCTS_SQL = """
WITH r AS (SELECT DISTINCT log_partition, log_offset, product_id FROM sales_records WHERE product_id IS NOT NULL),
c AS (SELECT product_id, count(*) AS records FROM r GROUP BY product_id)
SELECT product_id, records::BIGINT AS records, records / (SELECT count(*) FROM r) AS share
FROM c WHERE records >= 0.01 * (SELECT count(*) FROM r)
"""


SALES_RECORDS_REJECT_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM sales_records),
c AS (SELECT transaction_id,
  CASE WHEN transaction_id IS NULL AND product_id IS NULL AND category IS NULL AND quantity IS NULL AND price IS NULL THEN 'null_value'
       WHEN transaction_id IS NULL OR product_id IS NULL OR category IS NULL OR quantity IS NULL OR price IS NULL THEN 'null_field'
       WHEN length(transaction_id) > 50 OR length(product_id) > 50 OR length(category) > 100 THEN 'too_long'
       WHEN isnan(price) OR isinf(price) OR abs(round(price::DOUBLE, 2)) > 99999999.99 THEN 'bad_price'
  END AS reason FROM r)
SELECT reason, count(*)::BIGINT AS records, count(DISTINCT transaction_id)::BIGINT AS distinct_transactions
FROM c WHERE reason IS NOT NULL GROUP BY reason
"""
