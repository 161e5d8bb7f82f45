"""Periodic runs against a search over all periods, and suffix trees against sorted suffixes."""

import random

import numpy as np

from furrow.llm.periodic_runs import find_runs, periodic_runs, run_report
from furrow.llm.suffix_tree import SuffixTree


def by_hand(words):
    found, n = set(), len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end - i + q >= max(24, 3 * q) and not any((i, end + q) == (s, s + length) for s, length, _ in found):
                found.add((i, end - i + q, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(7)
    for _ in range(300):
        words = []
        while len(words) < rng.randint(1, 150):
            part = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 12))]
            words += (part * rng.randint(1, 12))[: rng.randint(1, 80)]
        yield words


def test_trees_match_sorted_suffixes():
    rng = np.random.default_rng(1)
    for n in range(1, 60):
        text = np.tile(rng.integers(1, 4, 1 + n // 3), 4)[:n]
        tree, listed = SuffixTree(text), [*text.tolist(), 0]
        assert np.argsort(tree.rank).tolist() == sorted(range(n + 1), key=lambda i: listed[i:])
        a, b = (x.ravel() for x in np.meshgrid(np.arange(n + 1), np.arange(n + 1)))
        a, b = a[a != b], b[a != b]
        shared = [next(k for k in range(n + 1) if listed[i + k] != listed[j + k]) for i, j in zip(a.tolist(), b.tolist(), strict=True)]
        assert tree.common(a, b).tolist() == shared


def test_runs_match_a_search_over_all_periods():
    some = 0
    for words in texts():
        want = by_hand(words)
        some += len(want)
        assert [tuple(r) for r in periodic_runs([w.encode() for w in words]).tolist()] == want, words
    assert some > 300


def test_reports_and_odd_texts(spark):
    chosen = [" ".join(w) for w in texts()][:40]
    odd = [None, "", " \n\t ", "é " * 30, "a\x0bb\x0cc d " * 9, "x " * 50_000, "x " * 23]
    rows = [(i, t, "kept", "old") for i, t in enumerate(chosen + odd)] + [(None, "a b " * 12, "kept", "old")] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, other string, runs string")
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    assert found[0].other == "kept" and find_runs(docs).count() == len(rows)
    for i, text in enumerate(chosen + odd):
        words = [w.decode() for w in (text or "").encode().split()]
        want = by_hand(words) if len(words) < 1000 else [(0, 50_000, 1)]
        assert [tuple(r) for r in found[i].runs] == want and found[i].collapsed == collapsed(words, want)
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert report[None][1:6] == (1, 0, 24, 2, 12_000) and report[40][1:6] == (0, None, None, None, None)
    for i in range(len(chosen)):
        best = max(found[i].runs, key=lambda r: (r.length / r.period, -r.start, -r.period), default=(None,) * 3)
        assert report[i][2:5] == tuple(best)
    assert run_report(docs.limit(0)).collect() == []
