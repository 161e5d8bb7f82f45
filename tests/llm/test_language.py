"""Languages with few texts, and more languages than one word of a slot holds."""

import random

import corpus_pipeline as pipeline
from furrow.llm.language import identify_languages, learn_languages


def invented(rng, n_words=80, size=300):
    """A function that writes texts in a language of its own, made up for the test."""
    letters = rng.sample("abcdefghijklmnopqrstuvwxyz", 12)
    words = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(size)]
    return lambda: " ".join(rng.choices(words, k=n_words))


def test_documents_of_rare_languages_stay(spark):
    rng = random.Random(1)
    rows = []
    for lang, n in (("aa", 150), ("bb", 1), ("cc", 3)):
        write = invented(rng, size=3000)
        rows += [(len(rows) + i, write(), lang) for i in range(n)]
    kept = pipeline.language_id(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(i, lang) for i, _, lang in rows]


def test_more_than_64_languages(spark):
    rng = random.Random(2)
    writers = {f"l{i:03}": invented(rng) for i in range(130)}
    rows = [(10 * i + k, write(), lang) for i, (lang, write) in enumerate(writers.items()) for k in range(3)]
    known = learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    new = spark.createDataFrame([(i, write()) for i, write in enumerate(writers.values())], "doc_id bigint, text string")
    assert [r.lang_pred for r in identify_languages(new, known).orderBy("doc_id").collect()] == list(writers)
