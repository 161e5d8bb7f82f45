"""Removal of repeated word sequences, against a direct search over all windows."""

import random
import re

from furrow.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_windows(rows):
    """(doc_id, words, removed, kept words) of each row, from a dictionary of all 50-word windows."""
    words = [(d, WORD.findall(t or "")) for d, t in rows]
    first = {}
    for d, w in words:
        for i in range(len(w) - 49):
            k = tuple(w[i:i + 50])
            if d is not None:
                first[k] = min(first.get(k, d), d)
    out = []
    for d, w in words:
        gone = set()
        for i in range(len(w) - 49):
            if d is not None and first[tuple(w[i:i + 50])] < d:
                gone.update(range(i, i + 50))
        out.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


def check(spark, rows):
    df = spark.createDataFrame([(d, t, "extra", 7) for d, t in rows], "doc_id bigint, text string, ranges string, n_words int")
    got = [(r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in remove_repeats(df).collect()]
    assert sorted(got, key=str) == by_windows(rows)
    return got


def test_shared_passages_copies_and_odd_rows(spark):
    # texts invented for the test
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(300)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, short, whole = text(80), text(49), text(400)
    edited = list(whole)
    edited[130] = "changed"
    rows = [(i, " ".join(text(rng.randint(0, 200)) + passage[rng.randint(0, 20):] + text(60))) for i in range(10, 30)]
    rows += [(3, " ".join(text(5) + short)), (4, "\n".join(short + text(9))), (5, " ".join(whole)), (6, "\t".join(edited)), (7, " ".join(whole)), (7, " ".join(whole)),
             (8, "same " * 300), (2, "same " * 120), (9, None), (1, ""), (None, " ".join(whole)), (40, "  \n "), (7, " ".join(passage)), (41, " ".join(passage[:50]))]
    got = check(spark, rows)
    assert sum(r[2] for r in got) > 1500


def test_empty_table_and_kept_white_space(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeats(empty).collect() == []
    words = [f"x{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, "first line\n\n" + " ".join(words) + "\nlast  line ")]
    kept = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert kept == {1: " ".join(words), 2: "first line\n\nlast  line "}
