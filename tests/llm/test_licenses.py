"""Licence scans on planted and altered notices, and the alignment against its definition."""

import random

from furrow.llm.license_texts import NOTICES, TEXTS
from furrow.llm.licenses import align, find_licenses


def test_alignment_is_ordered_and_finds_single_edits():
    rng = random.Random(1)
    for _ in range(200):
        template = [rng.randint(0, 30) for _ in range(rng.randint(1, 40))]
        text = [w for w in template if rng.random() > 0.1]
        pairs = align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert align([1, 2, 9, 3, 4], [1, 2, 3, 4]) == [(0, 0), (1, 1), (3, 2), (4, 3)]
    assert align([], [1]) == align([1], []) == []


def test_planted_notices(spark):
    # texts around the notices are invented for the test
    rng = random.Random(2)
    words = "the of and license is under reserved version all rights work public general é file".split()
    filler = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows, want = [], set()
    for i, (name, notice) in enumerate((NOTICES | TEXTS).items()):
        notice = notice.upper() if i % 2 else notice.replace(" ", "\n  ")
        rows.append((i, f"x🙂 {filler(30)} | {notice} y {filler(3000)}"))
        want.add((i, name, len(f"x🙂 {rows[-1][1].split(' | ')[0][3:]} | ")))
    long = TEXTS["MIT-text"].split()
    rows.append((100, " ".join(w for k, w in enumerate(long) if k % 9 != 4)))
    rows.append((101, "Released under the MIT License. " * 50))
    rows += [(102, None), (103, ""), (104, "All"), (105, filler(500)), (106, "all rights"), (106, "reserved.")]
    got = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), NOTICES | TEXTS).collect()
    # a word of the filler right before a notice can belong to it as well
    assert all(any((r.doc_id, r.license) == (i, name) and start - 60 <= r.start <= start for r in got) for i, name, start in want)
    assert [r.coverage > 0.85 for r in got if (r.doc_id, r.license) == (100, "MIT-text")] == [True]
    assert [(r.start, r.end) for r in got if r.doc_id == 101] == [(32 * i, 32 * i + 30) for i in range(50)]
    assert not [r for r in got if r.doc_id in (102, 103, 104, 106)]
    assert find_licenses(spark.createDataFrame([], "doc_id bigint, text string"), NOTICES).collect() == []


def test_notices_with_inserted_words(spark):
    # texts around and inside the notices are invented for the test
    other = lambda n: " ".join(f"w{k}" for k in range(n))
    terms = "This work is licensed under the terms of the GNU General Public License, version 3."
    long = TEXTS["MIT-text"].split()
    clause = " ".join([*long[:50], other(60), *long[50:]])
    spaced = " so ".join(NOTICES["CC-BY-4.0"].split()[:6]) + " " + " ".join(NOTICES["CC-BY-4.0"].split()[6:])
    rows = [(0, f"{other(40)} {terms} {other(40)}"), (1, f"{other(9)} {clause} {other(9)}"), (2, spaced), (3, f"{terms} " * 3)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), NOTICES | TEXTS).collect()
    found = lambda i, name: sorted((r.start, r.end, r.coverage) for r in got if (r.doc_id, r.license) == (i, name))
    start = len(other(40)) + 1
    assert found(0, "GPL-3.0") == [(start, start + len(terms) - 1, 1.0)]
    assert found(1, "MIT-text") == [(len(other(9)) + 1, len(other(9)) + len(clause), 1.0)]
    assert found(2, "CC-BY-4.0") == [(0, len(spaced) - 1, 1.0)]
    assert found(3, "GPL-3.0") == [(k * (len(terms) + 1), k * (len(terms) + 1) + len(terms) - 1, 1.0) for k in range(3)]


def test_each_notice_yields_only_its_own_licence(spark):
    # the last four texts are invented: they share most words with a notice, but not the licence's name
    rows = list(enumerate(NOTICES.values())) + [(20, "Released under the BSD License."), (21, "All her rights are reserved"), (22, "Licensed under CC BY-ND 4.0."),
                                                (23, "This work is licensed under the GNU General Public License, version 1.")]
    got = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), NOTICES).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(NOTICES))
