"""Near-copy classes against all pairs of shingle multisets, and the signatures against the exact similarity."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from furrow.llm import near_copies as module
from furrow.llm.near_copies import REGISTERS, near_copies, shingles, signatures, similarity


def weights(text):
    w = (text or "").split()
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def direct(x, y):
    keys = x.keys() | y.keys()
    return sum(1 / sum(max(x[e] / x[d], y[e] / y[d]) for e in keys) for d in x.keys() & y.keys())


def sample(seed):
    # texts invented for the test
    rng = random.Random(seed)
    base = [[f"v{rng.randint(0, 900)}" for _ in range(rng.randint(20, 200))] for _ in range(8)]
    texts = []
    for _ in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            words[rng.randrange(len(words))] = f"edit{rng.randint(0, 99)}"
        texts.append(" ".join(words * rng.choice([1, 1, 1, 2])))
    return texts


def test_similarity_and_signatures():
    texts = sample(1)
    row, value, weight = shingles(pa.array(texts))
    lines = signatures(len(texts), row, value, weight)
    errors = []
    for i in range(0, 60, 2):
        pick = lambda k: (value[row == k], weight[row == k])
        exact = direct(weights(texts[i]), weights(texts[i + 1]))
        assert abs(similarity(pick(i), pick(i + 1)) - exact) < 1e-9
        errors.append((lines[i] == lines[i + 1]).mean() - exact)
    assert np.sqrt(np.mean(np.square(errors))) < 1.5 * 0.5 / np.sqrt(REGISTERS)


@pytest.mark.parametrize("block", [4, 512])
def test_classes_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    texts = sample(2) + ["two words", "two words", "two other", "", None, "  ", None]
    rows = [(100 - i, t, i) for i, t in enumerate(texts)] + [(100, texts[0], 1), (None, texts[0], 1), (100, "another text under an id that repeats", 1)]
    w = [weights(t) for _, t, _ in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if rows[i][1] == rows[j][1] or direct(w[i], w[j]) >= 0.8:
                parent[root(i)] = root(j)
    groups = {}
    for i, (d, _, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(d)
    want = sorted((str(d), min(x for x in g if x is not None)) for g in groups.values() for d in g)
    got = near_copies(spark.createDataFrame(rows, "doc_id bigint, text string, band int")).collect()
    assert sorted((str(r.doc_id), r.class_id) for r in got) == want


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
