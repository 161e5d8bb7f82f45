"""Base formats against plain patterns, the estimates against planted truth, and spans in invented texts."""

import random
import re

import numpy as np

from furrow.llm.personal_data import BASE, KINDS, LABELERS, base_spans, estimate, keep_personal, label_spans, learn_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def by_hand(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = "".join(str(int(d) * (1 + i % 2)) if i % 2 == 0 or d < "5" else str(2 * int(d) - 9) for i, d in enumerate(digits[::-1]))
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                    "card": 14 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, m.end()))
    return sorted(found)


def test_base_formats_match_plain_patterns():
    rng = random.Random(4)
    # fragments of addresses and numbers are made up for the test
    parts = ["a", "b.c", "@", "@", ".", "x_", "1", "12", "255", "256", "007", "+", "+1", " ", "-", "(", ")", "é🙂", "4111111111111111", "\n", "%", "9" * 13, "5500-0000 0000-0004", ".1.2.3", "@d.e"]
    some = [0] * len(BASE)
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = by_hand(text)
        assert sorted(base_spans(text)) == want, text
        for _, rank, _ in want:
            some[rank] += 1
    assert min(some) > 100


def test_long_runs_take_linear_time():
    for text in ("a" * 3_000_000, "1" * 3_000_000, "1." * 1_000_000, "@a.b" * 300_000, "+1 " * 500_000, "1 " * 1_000_000):
        base_spans(text)


def test_estimates_find_reliable_labelers():
    rng = np.random.default_rng(6)
    truth = rng.random(40_000) < 0.3
    right = np.array([0.95, 0.8, 0.65])[: len(LABELERS)]
    votes = np.where(rng.random((40_000, 3)) < 0.3, 1, np.where((rng.random((40_000, 3)) < right) == truth[:, None], 2, 0))
    patterns, place, count = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance, reliability = estimate(np.full(len(count), 4), patterns, count)
    assert np.abs(reliability - right).max() < 0.05
    assert np.abs(chance[place.ravel()].mean() - 0.3) < 0.03
    true = np.bincount(place.ravel(), truth)  # no rule over the votes can do better than each pattern's majority
    assert ((chance[place.ravel()] > 0.5) == truth).sum() >= np.maximum(true, count - true).sum() - 0.005 * len(truth)


def test_numbers_and_names_follow_the_votes(spark):
    # people and numbers are made up for the test
    rng = random.Random(8)
    given, family = ["Anna", "Peter", "Laura", "Hans"], ["Zimmer", "Okafor", "Lindqvist", "Moreau"]
    texts = []
    for _ in range(300):
        name, number = f"{rng.choice(given)} {rng.choice(family)}", f"{rng.randint(200, 999)}-{rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
        texts.append(rng.choice([f"please call {number} and ask for Mrs {name}", f"signed: {name}, phone {number}", f"then {name} left", f"on 2021-03-{rng.randint(10, 28)} order 22 33 44 55 left New Haven"]))
    odd = [None, "", "write to anna@example.com", "é🙂 Anna Okafor", "the river was calm"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts + odd)] + [(None, texts[0], "kept")], "doc_id bigint, text string, labelled string")
    labelled = label_spans(docs)
    found = keep_personal(labelled, learn_spans(labelled)).collect()
    for r in found:
        kinds = [KINDS[s.rank] for s in r.personal]
        if r.text in texts:
            assert kinds == ([] if "order" in r.text else ["name", "number"] if "signed" in r.text else ["name"] if "then" in r.text else ["number", "name"]), r.text
    last = {r.doc_id: r.personal for r in found}
    assert [last[300 + i] for i in (0, 1, 4)] == [[]] * 3 and last[302][0][:] == (9, 0, 25) and last[303][0][:] == (3, 5, 14)
    none = label_spans(docs.limit(0))
    assert keep_personal(none, learn_spans(none)).collect() == []
