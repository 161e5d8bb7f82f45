"""Setting feeds side by side: what one holds, another lacks or carries with other values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow import schemas
from furrow.functions import sensors as S
from furrow.operators import messages, quality
from furrow.sources.topics import distinct_records

DAY_MS = 86_400_000


def loadable_sales(records: DataFrame) -> DataFrame:
    """The table rows that generator records make: insert time to the second, the earliest append of every key."""
    stamped = records.withColumn("timestamp", F.date_trunc("second", "log_time")).where(quality.sales_reject_reason().isNull())
    first = F.min(F.struct("log_time", "log_partition", "log_offset", "product_id", "category", "quantity", "price"))
    rows = stamped.withColumn("price", quality.rounded_money(F.col("price"))).groupBy("transaction_id", "timestamp").agg(first.alias("r"))
    return rows.select("transaction_id", "r.product_id", "r.category", "r.quantity", "r.price", "timestamp")


def loadable_readings(telemetry: DataFrame) -> DataFrame:
    """The table rows that telemetry makes: whole humidity, the earliest append of every (sensor_id, timestamp)."""
    fits = telemetry.where(quality.sensor_reject_reason().isNull()).withColumn("humidity", quality.rounded_humidity(F.col("humidity")))
    first = F.min(F.struct("log_time", "log_partition", "log_offset", "temperature", "humidity", "status"))
    rows = fits.groupBy("sensor_id", "timestamp").agg(first.alias("r"))
    return rows.select("sensor_id", "r.temperature", "r.humidity", "r.status", "timestamp")


SALES_STAGES = ("generated", "stored", "published")


def compare_sales(records: DataFrame, table: DataFrame, topic: DataFrame) -> DataFrame:
    """Sales per day and category at each stage: rows and exact revenue, 0 where a stage has none.

    The stages are tagged and summed together, so one shuffle of partial sums
    aligns them.  A published message is dated by its own time; without a usable
    one, its day is null.
    """
    revenue = (F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("revenue")
    event_ms = F.when(S.valid_epoch_ms(F.col("event_ms")), F.col("event_ms"))
    sides = {
        "generated": loadable_sales(records).select(F.to_date("timestamp").alias("day"), "category", revenue),
        "stored": table.select(F.to_date("timestamp").alias("day"), "category", revenue),
        "published": messages.exact_lines(distinct_records(topic), event_time=True).select(
            F.to_date(F.timestamp_millis(event_ms)).alias("day"), "category", F.col("revenue").cast("decimal(38,2)").alias("revenue")),
    }
    tagged = None
    for stage, rows in sides.items():
        rows = rows.withColumn("stage", F.lit(stage))
        tagged = rows if tagged is None else tagged.unionByName(rows)
    totals = []
    for stage in SALES_STAGES:
        here = F.col("stage") == stage
        totals += [F.count_if(here).alias(stage), F.coalesce(F.sum(F.when(here, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)").alias(f"{stage}_revenue")]
    return tagged.groupBy("day", "category").agg(*totals)


def _block() -> Column:
    return F.floor(F.col("timestamp") / DAY_MS).cast("bigint").alias("block")


def _digests(rows: DataFrame, side: str) -> DataFrame:
    """Rows and two independent hash sums of every sensor's day; no row order and no full shuffle needed."""
    hashes = [F.sum(F.xxhash64(F.lit(seed), *[f.name for f in schemas.SENSOR_TABLE.fields]).cast("decimal(38,0)")) for seed in (1, 2)]
    return rows.groupBy("sensor_id", _block()).agg(F.struct(F.count("*").alias("rows"), *[h.alias(f"h{i}") for i, h in enumerate(hashes)]).alias(side))


def compare_readings(delivered: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delivered against stored readings: (equal rows per sensor and day, every other key with both sides' values).

    A sensor's day whose digests agree is equal as a whole, and its rows are not looked
    at again.  Only the rows of other days are matched by key.  ``delivered`` is read
    twice, so pass a stored frame.  Values compare null-safe.
    """
    values = ("temperature", "humidity", "status")
    days = _digests(delivered, "delivered").join(_digests(stored, "stored"), ["sensor_id", "block"], "full_outer")
    agree = F.col("delivered").eqNullSafe(F.col("stored"))
    equal = days.where(agree).select("sensor_id", F.col("delivered.rows").alias("same"))
    differing = days.where(~agree).select("sensor_id", "block")

    def of_differing_days(rows: DataFrame, side: str) -> DataFrame:
        rows = rows.withColumn("block", _block()).join(differing, ["sensor_id", "block"], "left_semi")
        return rows.select("sensor_id", "timestamp", F.struct(*values).alias(side))

    matched = of_differing_days(delivered, "delivered").join(of_differing_days(stored, "stored"), ["sensor_id", "timestamp"], "full_outer")
    outcome = (
        F.when(F.col("stored").isNull(), "not_stored").when(F.col("delivered").isNull(), "not_delivered")
        .when(F.col("delivered").eqNullSafe(F.col("stored")), "same").otherwise("different")
    )
    return equal, matched.withColumn("outcome", outcome)


def reading_outcomes(equal: DataFrame, matched: DataFrame) -> DataFrame:
    """Per sensor: how many keys are the same, differ, or are on one side only."""
    counted = matched.groupBy("sensor_id").agg(*[
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in ("same", "different", "not_stored", "not_delivered")])
    whole_days = equal.select("sensor_id", "same", *[F.lit(0).cast("bigint").alias(c) for c in counted.columns[2:]])
    return counted.unionByName(whole_days).groupBy("sensor_id").agg(*[F.sum(c).alias(c) for c in counted.columns[1:]])
