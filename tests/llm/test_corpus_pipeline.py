"""The pipeline's decisions on a small corpus with odd rows."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from furrow.llm.packing import VOCABULARY


@pytest.fixture(scope="module")
def corpus():
    # texts and credentials invented for the test
    rng = random.Random(6)
    languages = {"en": ["the", "of", "and", "thing", "other", "water"], "es": ["que", "del", "los", "ción", "agua", "niño"]}
    word = lambda lang: "".join(rng.choices(languages[lang], k=2))
    text = lambda lang, n: " ".join(word(lang) for _ in range(n))
    rows = [(i, text("en" if i % 3 else "es", 120), "en" if i % 3 else "es", "src", 0) for i in range(40)]
    passage = text("en", 70)
    rows[5] = (5, text("en", 90) + " " + passage, "en", "src", 0)
    rows[8] = (8, text("en", 90) + " " + passage + " token = abcdef0123456789", None, "src", 0)
    rows += [(50, rows[3][1], "en", "src", 0), (51, rows[4][1] + " more", "en", "src", 0), (52, None, "en", "src", 0), (53, "12345 ...", "en", None, None), (54, "", None, "src", 0)]
    return rows


def test_stages(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    stage = dict(pipeline.STAGES)
    kept = stage["language identification"](spark, docs, "").checkpoint()
    assert {r.doc_id for r in kept.collect()} == {*range(40), 50, 51} and kept.columns == docs.columns
    single = stage["near-copies"](spark, kept, "").checkpoint()
    assert {r.doc_id for r in single.collect()} == set(range(40)) and single.columns == docs.columns
    cut = stage["repeated passages"](spark, single, "").checkpoint()
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert len(texts[8].split()) == 93 and texts[5] == corpus[5][1] and cut.columns == docs.columns
    masked = stage["secrets"](spark, cut, "").checkpoint()
    assert {r.doc_id: r.text for r in masked.collect()}[8].endswith("[secret]") and masked.columns == docs.columns
    packed = stage["packing"](spark, masked, "").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    assert {r.doc_id: r.ids for r in packed} == {r.doc_id: [*tokenizer.encode(r.text, add_special_tokens=False).ids, 1] for r in masked.collect()}
    assert len(packed) == 40


def test_different_texts_stay_without_own_ids(spark):
    # texts invented for the test
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randint(0, 999)}" for _ in range(60)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2] + " more"), (0, texts[3]), (0, texts[4]), (0, texts[4]), (1, texts[4]), (1, texts[5])]
    kept = dict(pipeline.STAGES)["near-copies"](spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    got = sorted((str(r.doc_id), texts.index(r.text.removesuffix(" more"))) for r in kept.collect())
    assert got == [("0", 3), ("0", 4), ("1", 5), ("None", 0), ("None", 1), ("None", 2)]


def test_empty_table(spark, corpus):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, "").collect() == []
