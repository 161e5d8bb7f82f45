"""Top inner products against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.llm import nearest


@pytest.mark.parametrize(("shard", "block"), [(100_000, 4096), (300, 20)])
def test_matches_all_pairs(spark, monkeypatch, shard, block):
    monkeypatch.setattr(nearest, "SHARD", shard)
    monkeypatch.setattr(nearest, "QUERIES", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8)) * 30
    x = (centres[rng.integers(0, 6, 900)] + rng.normal(size=(900, 8)) * 5).astype(int)
    x[100:110] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, [1, 2]), (2010, [3, 4]), (2011, None), (None, [0] * 8), (2020, [])]
    got = nearest.top_inner_products(spark.createDataFrame(rows, "vec_id bigint, v array<bigint>"), F.col("vec_id") % 10 == 0, 5).collect()
    want = []
    for q in range(0, 900, 10):
        order = sorted((-int(x[q] @ x[j]), j) for j in range(900) if j != q)[:5]
        want += [(q, r, j, -s) for r, (s, j) in enumerate(order, 1)]
    want += [(2000, 1, 2010, 11), (2010, 1, 2000, 11)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_empty_table(spark):
    assert nearest.top_inner_products(spark.createDataFrame([], "vec_id bigint, v array<bigint>"), F.col("vec_id") % 10 == 0, 5).collect() == []
