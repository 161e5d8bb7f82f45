"""A growing table as a stream: every row once, over stops, late commits and shared seconds."""

import datetime as dt
import decimal
import os
import time

import pytest

from furrow import schemas
from furrow.plans import streams
from furrow.sources.table_stream import stream_table
from furrow.streaming import runner


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_row_comes_once(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    table, got = spark.read.parquet(f"{data_dir}/sales_transactions.parquet"), streams.sales_table_stream(spark, data_dir).persist()
    assert got.dtypes == table.dtypes and got.count() == table.count() and table.exceptAll(got).count() == 0


def test_follows_a_growing_table(spark, scratch):
    # sales made up for the test, dated around the present second
    now = int(time.time())
    table, out, state = (f"{scratch}/{name}" for name in ("table", "out", "state"))

    def commit(*ages):
        rows = [(f"tx{age}-{i}", "prod_111", "seeds", 1, decimal.Decimal("2.50"), dt.datetime.fromtimestamp(now - age, dt.timezone.utc)) for i, age in enumerate(ages)]
        spark.createDataFrame(rows, schemas.SALES_TABLE).coalesce(1).write.mode("append").parquet(table)

    def poll(settled):
        """Deliver what is at least so many seconds old; returns all that has come so far."""
        rows = stream_table(spark, table, schemas.SALES_TABLE, lag_seconds=settled)
        runner.await_all(runner.start(rows.writeStream.format("parquet").option("path", out), state))
        return sorted(r.transaction_id.split("-")[0] for r in spark.read.schema(rows.schema).parquet(out).collect())

    commit()
    assert poll(6000) == []
    commit(5000, 2000, 2000, 100)
    assert poll(600) == ["tx2000", "tx2000", "tx5000"]
    commit(300, 50)  # the first is committed after a later row
    assert poll(600) == ["tx2000", "tx2000", "tx5000"]
    assert poll(0) == poll(0) == ["tx100", "tx2000", "tx2000", "tx300", "tx50", "tx5000"]
