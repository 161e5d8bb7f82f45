"""Records that come late, in several batches, or with text that only nearly fits its format."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from furrow import schemas
from furrow.functions import messages as M
from furrow.functions import sensors as S
from furrow.operators import messages, sequences
from furrow.streaming import jobs

START = dt.datetime(2026, 3, 2)
SALES = "log_partition int, log_offset bigint, log_time timestamp, record_key string, transaction_id string, product_id string, category string, quantity int, price float"


def test_a_lagging_partition_still_counts(spark, scratch):
    # messages made up for the test; partition 1 is read five hours after partition 0
    topic, paths = f"{scratch}/topic", jobs.JobPaths(f"{scratch}/out", f"{scratch}/state")
    value = json.dumps({"transaction_id": "t", "category": "seeds", "quantity": 2, "price": 1.5, "timestamp": -60_000})
    for partition, hours in ((0, 5), (1, 0), (0, 5)):
        rows = [(partition, i, START + dt.timedelta(hours=hours, minutes=i), None, value) for i in range(3)]
        spark.createDataFrame(rows, schemas.SALES_JSON_TOPIC).coalesce(1).write.mode("append").parquet(topic)
        jobs.sales_summary_exactly_once(spark, topic, paths)
    totals = jobs.latest(spark, paths.sink("summary"), ["category"], ["records", "total_revenue"]).collect()
    assert [(r.category, r.records, float(r.total_revenue)) for r in totals] == [("seeds", 6, 18.0)]
    jobs.sales_minute_summary(spark, topic, minutes := jobs.JobPaths(f"{scratch}/minutes", f"{scratch}/minute-state"))
    assert [float(r.total_revenue) for r in jobs.minute_totals(spark, minutes).collect()] == [27.0]


def test_sales_table_load_resumes_over_batches(spark, scratch):
    # sales made up for the test; the last batch repeats keys of the first
    topic, paths = f"{scratch}/topic", jobs.JobPaths(f"{scratch}/out", f"{scratch}/state")
    every = []
    for batch in ([1, 2, 3], [4, 5], [1, 2, 6]):
        rows = [(0, 10 * len(every) + i, START + dt.timedelta(seconds=i), None, f"tx{i}", "prod_111", "seeds", i, 2.5) for i in batch]
        every.append(batch)
        spark.createDataFrame(rows, SALES).coalesce(1).write.mode("append").parquet(topic)
        jobs.sales_table_load(spark, topic, paths)
    loaded = jobs.sales_table(paths.sink("sales_transactions")).read(spark)
    assert sorted(r.transaction_id for r in loaded.collect()) == [f"tx{i}" for i in range(1, 7)]


def test_strict_formats(spark):
    texts = ['{"price": 200.0}', '{"price": 1}] junk', '{"price": 1}, 2', '{"price": 1},"#"', "[1]", '{"price": 1}\n']
    df = spark.createDataFrame([(0, i, START, None, t) for i, t in enumerate(texts)], schemas.SALES_JSON_TOPIC)
    good = df.select("log_offset", M.strict_json(F.col("value")).isNotNull().alias("good")).collect()
    assert [r.good for r in sorted(good)] == [True, False, False, False, True, True]
    assert {r.log_offset: r.price_text for r in messages.json_extract(df).collect() if r.log_offset in (0, 5)} == {0: "200.0", 5: "1"}
    ids = spark.createDataFrame([("sensor_123", "1.5"), ("sensor_123\n", "1.5\n")], "id string, n string")
    assert [tuple(r) for r in ids.select(S.is_sensor_id(F.col("id")), F.col("n").rlike(M.NUMERIC_TEXT)).collect()] == [(True, True), (False, False)]


@pytest.mark.parametrize("alpha", [0.001, 0.3, 0.95, 0.9999])
def test_smoothing_for_every_alpha(spark, alpha):
    values = [float((i * 37) % 101) for i in range(3000)]
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)], "k string, t bigint, v double")
    got = {r.t: r.smoothed for r in sequences.exponential_smoothing(df, "k", "v", ["t"], "t", alpha=alpha, target_rows=700).collect()}
    state = values[0]
    for i, v in enumerate(values):
        state = alpha * v + (1 - alpha) * state if i else v
        assert got[i] == pytest.approx(state, rel=1e-9, abs=1e-9)
