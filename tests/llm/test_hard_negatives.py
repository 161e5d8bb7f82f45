"""Mined negatives against a search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.llm import hard_negatives

VECTORS = "vec_id bigint, label int, v array<bigint>, score string"


def all_pairs(rows, step, positives=5, negatives=5):
    mined = []
    for a, label, v in rows:
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, other, w in rows if b != a and len(w) == len(v))
        for score, p, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score]
            mined += [(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(inside[:negatives], 1)]
    return sorted(mined)


@pytest.mark.parametrize(("shard", "block"), [(100_000, 4096), (100, 7)])
def test_matches_all_pairs(spark, monkeypatch, shard, block):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(6, 4))[rng.integers(0, 6, 700)] * 9 + rng.normal(size=(700, 4)) * 2).astype(int)
    x[100:130] = x[0]  # ties
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, 1, [1, 2]), (2001, 1, [5, 5]), (2002, 2, [5, 4]), (2010, 2, [-1, -1])]  # another length, and scores below zero
    odd = [(None, 1, x[0].tolist()), (3000, None, x[0].tolist()), (3010, 1, None), (3020, 1, []), (3030, 1, [1, None, 2, 3]), rows[0], rows[101], (101, 9, x[3].tolist())]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], VECTORS)
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    want = all_pairs(rows, 10)
    assert len(want) > 500 and sorted(tuple(r) for r in got) == want


def test_scores_count_steps_and_unusable_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.0], 1), (2, [0.999, 0.0], 2), (3, [nan, 1.0], 2), (4, [inf, 1.0], 2), (5, None, 1), (6, [1.0, None], 2), (7, [0.9, 0.0], None)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    assert [tuple(r) for r in hard_negatives.hard_negatives_of(frame).collect()] == [(0, 1, 1, 2, 65536, 65280)]


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).collect() == []
