"""Feeds set side by side: against SQL, and the laws that tie the counts to other results."""

import os

import pytest
from pyspark.sql import functions as F

from compare import compare
from furrow import schemas
from furrow.operators import reconciliation as ops
from furrow.plans import reconciliation as plans
from furrow.plans import streams


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_stored_readings(spark, data_dir, scratch):
    got = plans.sensor_store_reconciliation(spark, data_dir, f"{scratch}/differences")
    ok, message = compare(got, plans.SENSOR_STORE_RECONCILIATION_SQL, data_dir)
    assert ok, message
    totals = got.agg(*[F.sum(c) for c in got.columns[1:]]).first()
    stored = spark.read.parquet(f"{data_dir}/sensor_readings.parquet")
    assert totals[0] + totals[1] + totals[3] == stored.count()
    assert totals[2] == streams.sensor_table_load(spark, data_dir).count()
    differing = spark.read.parquet(f"{scratch}/differences").where("outcome = 'different'")
    assert differing.count() == totals[1] and differing.where("delivered <=> stored").count() == 0


def test_equal_days_are_not_matched_row_by_row(spark):
    # readings made up for the test: sensor a is equal on both sides, b differs on its second day
    day = ops.DAY_MS
    rows = [("a", 1.5, 20, "OK", t * day // 3) for t in range(6)] + [("b", 2.5, 30, "OK", t * day // 3) for t in range(6)]
    other = [*rows[:10], ("b", 2.5, 31, "OK", 4 * day // 3), ("b", 2.5, 30, "OK", 2 * day - 1)]
    delivered, stored = (spark.createDataFrame(r, schemas.SENSOR_TABLE) for r in (rows, other))
    equal, matched = ops.compare_readings(delivered, stored)
    assert {r.sensor_id for r in matched.collect()} == {"b"} and matched.agg(F.min("timestamp")).first()[0] == day
    assert sorted(map(tuple, ops.reading_outcomes(equal, matched).collect())) == [("a", 6, 0, 0, 0), ("b", 4, 1, 1, 1)]


def test_sales_feeds(spark, data_dir):
    got = plans.sales_feed_reconciliation(spark, data_dir).persist()
    tables = got.where("generated > 0 or stored > 0").select("day", "category", "generated", "generated_revenue", "stored", "stored_revenue")
    ok, message = compare(tables, plans.SALES_TABLES_BY_DAY_SQL, data_dir)
    assert ok, message
    published = got.where("published > 0").groupBy("category").agg(F.sum("published").alias("n"), F.sum("published_revenue").alias("revenue"))
    once = streams.sales_summary_exactly_once(spark, data_dir)
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, once.select("category", "records", "total_revenue").collect()))
    assert got.groupBy("day", "category").count().where("count > 1").count() == 0
