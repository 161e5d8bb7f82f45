"""Physical-plan properties: shuffles, pruned scans, pushed filters and no Python evaluation."""

import datetime as dt
import os

import pytest
from furrow.plans import messages, sales, sensors

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_totals_shuffle_once_and_prune(spark, sf001):
    plan = executed(sales.revenue_by_category(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<category:string,quantity:int,price:decimal(10,2)>" in plan


def test_topic_totals_shuffle_once(spark, sf001):
    plan = executed(messages.topic_replay_rebuild(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize("job", [
    messages.line_revenue, messages.price_repair_heuristic, messages.price_decode_audit, messages.revenue_changelog,
    sales.category_hourly_rollup, sales.top_products_by_revenue, sensors.sensor_daily_profile, sensors.silent_sensors,
    sensors.sensor_smoothed_temperature, sensors.duplicate_key_conflicts, sensors.sensor_anomaly_scores,
])
def test_batch_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_message_parse_stays_in_generated_code(spark, sf001):
    df = messages.price_repair_heuristic(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_forecast_matches_least_squares_fit(spark, sf001):
    import numpy as np
    import pandas as pd

    got = {r.category: r for r in sales.revenue_forecast_next_hour(spark, sf001).collect()}
    rows = spark.read.parquet(os.path.join(sf001, "sales_transactions.parquet")).select(
        "category", "timestamp", "price", "quantity").toPandas()
    rows["hour"] = rows["timestamp"].dt.floor("h")
    rows["revenue"] = [float(p) * q for p, q in zip(rows["price"], rows["quantity"])]
    assert set(got) == set(rows["category"])
    for category, part in rows.groupby("category"):
        hourly = part.groupby("hour")["revenue"].sum()
        hours = pd.date_range(hourly.index.min(), hourly.index.max(), freq="h")
        y = hourly.reindex(hours, fill_value=0.0).to_numpy()
        x = np.arange(len(y), dtype=float)
        slope, intercept = np.polyfit(x, y, 1) if len(y) > 1 else (0.0, y[0])
        r = got[category]
        assert r.hours == len(y)
        assert r.trend_per_hour == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert r.forecast_revenue == pytest.approx(max(intercept + slope * len(y), 0.0), rel=1e-6, abs=1e-6)
