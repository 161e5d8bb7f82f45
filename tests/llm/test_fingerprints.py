"""Fingerprints under reordering and updates, and likeness against the multisets of parts."""

import random
import re
from collections import Counter

from furrow.llm.fingerprints import add_fingerprints, combine, likeness


def parts(text):
    return Counter(re.findall(r"(?s).*?(?:\n|[.!?](?= )|$)", text)[:-1])


def test_order_updates_and_likeness(spark):
    # texts invented for the test
    rng = random.Random(8)
    lines = [" ".join(f"w{rng.randint(0, 99)}" for _ in range(6)) + rng.choice([". ", ".", "!", ""]) + "\n" for _ in range(80)]
    texts = ["".join(rng.sample(lines, 40)) for _ in range(40)]
    texts += ["".join(lines), "".join(reversed(lines)), "".join(lines[:60]), "".join(lines[60:]), "", None, "one line", "É. é"]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, fingerprint int")
    found = add_fingerprints(df, {"text": "fingerprint"})
    f = {r.doc_id: r.fingerprint for r in found.collect()}
    assert f[40] == f[41] == combine(f[42], added=f[43]) and combine(f[40], removed=f[43]) == f[42]
    assert f[44] == f[45] and len({*f.values()}) == len(texts) - 2
    pairs = found.alias("x").join(found.alias("y")).select("x.doc_id", "y.doc_id", likeness("x.fingerprint", "y.fingerprint")).collect()
    for i, j, score in pairs:
        a, b = parts(texts[i] or ""), parts(texts[j] or "")
        exact = a == b or 2 * sum(a[k] * b[k] for k in a) / max(1, sum(n * n for n in [*a.values(), *b.values()]))
        assert abs(score - exact) < 0.35 and (i != j or score == 1)


def test_likeness_of_texts_that_repeat_one_line_very_often(spark):
    df = spark.createDataFrame([("line\n" * 40_000, "line\n" * 20_000)], "text string, half string")
    found = add_fingerprints(df, {"text": "a", "half": "b"}).select(likeness("a", "b")).first()[0]
    assert abs(found - 0.8) < 1e-9


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert add_fingerprints(empty, {"text": "fingerprint"}).collect() == []
