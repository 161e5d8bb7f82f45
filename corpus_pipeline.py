"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all that its predecessor kept and
returns a DataFrame: all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.language import UNKNOWN, identify_languages, learn_languages
from furrow.llm.near_copies import near_copies
from furrow.llm.packing import VOCABULARY, pack, token_pieces
from furrow.llm.repeats import remove_repeats
from furrow.llm.secret_scan import labelled_samples, learn_ratios, mask_secrets
from furrow.llm.storage import documents, stored, unused

#: A text whose best language explains less than this share of its n-grams is in none that the corpus knows.
LEAST_SHARE = 0.4


def _matching(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that (doc_id, text_key) of ``decisions`` names, each once for every row there."""
    id_, key = unused(docs, "decided_id"), unused(docs, "decided_key")
    decisions = decisions.select(F.col("doc_id").alias(id_), F.col("text_key").alias(key))
    return docs.join(decisions, docs["doc_id"].eqNullSafe(decisions[id_]) & (F.xxhash64(docs["text"]) == decisions[key]), "left_semi")


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language of the corpus; their ``lang`` becomes the identified one."""
    found = identify_languages(docs, learn_languages(docs)).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    id_, key, lang = (unused(docs, name) for name in ("decided_id", "decided_key", "decided_lang"))
    found = found.select(F.col("doc_id").alias(id_), F.col("text_key").alias(key), F.col("lang_pred").alias(lang)).dropDuplicates([id_, key])
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found[id_]) & (F.xxhash64(docs["text"]) == found[key]))
    return joined.withColumn("lang", F.col(lang)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-copies: the one with the smallest doc_id.

    Different texts stay, also where they share a doc_id or have none.
    """
    kept, key = _matching(docs, near_copies(docs).where("is_first")), unused(docs, "kept_key")
    return kept.withColumn(key, F.xxhash64("text")).dropDuplicates(["doc_id", key]).drop(key)


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds; drop documents left without a word."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def secret_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mask in the place of passwords, keys and other random strings."""
    masked = mask_secrets(docs, learn_ratios(labelled_samples(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every document and place its pieces, with their ids, in as few sequences of 4096 tokens as possible."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), keep_ids=True))


STAGES = [
    ("language identification", language_id),
    ("near-copies", near_dedup),
    ("repeated passages", substring_dedup),
    ("secrets", secret_masking),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the stored result of the one before."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
