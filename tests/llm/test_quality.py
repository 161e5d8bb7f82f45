"""Quality scores: the field's marginals against a sum over all labellings, learning, and odd tables."""

import itertools
import random

import numpy as np

from furrow.llm.quality import LineField, learn_quality, score_quality


def test_marginals_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    for sizes in ([1], [2, 5, 1], [7, 3]):
        first = np.r_[0, np.cumsum(sizes)]
        evidence = rng.normal(size=(first[-1], 4))
        field = LineField(np.zeros(1), np.ones(1), rng.normal(size=4), rng.normal(size=(2, 2)))
        good, steps = np.zeros(first[-1]), np.zeros((2, 2))
        for begin, end in zip(first[:-1], first[1:], strict=True):
            weights = {}
            for labels in itertools.product((0, 1), repeat=end - begin):
                score = sum(field.emit @ evidence[begin + i] for i, y in enumerate(labels) if y) + sum(field.move[a, b] for a, b in zip(labels, labels[1:]))
                weights[labels] = np.exp(score)
            total = sum(weights.values())
            for labels, weight in weights.items():
                good[begin:end] += np.array(labels) * weight / total
                for a, b in zip(labels, labels[1:]):
                    steps[a, b] += weight / total
        got = field.marginals(evidence, first)
        assert np.allclose(got[0], good) and np.allclose(got[1], steps)


def test_learns_from_labels_and_takes_odd_rows(spark):
    # good and bad texts are invented for the test
    rng = random.Random(5)
    words = "the soil was wet and seeds grew well in spring while farmers waited for rain".split()
    clean = lambda: "\n".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(6))
    junk = lambda: "\n".join("".join(rng.choices("#$%&*|=<>0123456789 ", k=40)) for _ in range(6))
    texts = [(i, clean() if i % 2 else junk()) for i in range(200)]
    docs = spark.createDataFrame([*texts, (500, None), (501, ""), (None, "The rain came.")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    found = {r.doc_id: r.score for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert len(found) == 203 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= 0.5) == i % 2 for i in range(100, 200)]) > 0.95
    unlearned = learn_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, unlearned).collect()} == {0.5} and score_quality(docs.limit(0), unlearned).collect() == []
