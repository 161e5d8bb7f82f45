"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every slot of the filter is a bitmask with one bit for each language, in as many words as that takes.  An n-gram sets
its languages' bits in two slots, and the AND of both slots gives all languages
that know the n-gram in one lookup.  A text's count for a language is how many of
its n-grams carry the language's bit, corrected for the lookups that the filter
answers wrongly; the language with the highest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.samples import bounded_sample
from furrow.llm.storage import documents
from furrow.llm.wordhash import run_hashes, slices, text_bytes

GRAM = 5  # bytes, a word's borders included
#: Texts learned from per language; their n-grams bound the size of the filter.
SAMPLE = 900
#: An n-gram belongs to a language when so many of its sampled texts hold it.
TEXTS_WITH_GRAM = 2
#: Languages with fewer texts keep all their n-grams, as few of them can be expected to occur twice.
ENOUGH_TEXTS = 100
UNKNOWN = "und"

LETTER = np.zeros(256, bool)
LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class LanguageFilter:
    languages: list[str]
    slots: np.ndarray  # uint64 bitmasks, a column for every 64 languages; a power of two of rows
    wrong: np.ndarray  # per language: the share of unknown n-grams that seem known

    def masks(self, grams: np.ndarray) -> np.ndarray:
        last = np.uint64(len(self.slots) - 1)
        return self.slots[grams & last] & self.slots[(grams >> np.uint64(32)) & last]


def _padded(text: str):
    """Lower case, with a border before the first and behind the last word."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")).alias("text")


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams within words and their borders, and each text's first one.

    Every word has at least one n-gram, be it shorter than GRAM.
    """
    data, offsets = text_bytes(column)
    letter = LETTER[data]
    change = np.flatnonzero(np.diff(letter)) + 1  # texts start and end with a space
    begin, end = change[::2] - 1, change[1::2] + 1
    count = np.maximum(1, end - begin - GRAM + 1)
    at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
    value = run_hashes(np.where(letter, data, np.uint8(0x20)), at, np.minimum(at + GRAM, np.repeat(end, count)))
    return value, np.r_[0, np.cumsum(count)][np.searchsorted(begin, offsets)]


def _known_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        value, first = _grams(batch.column("text"))
        found = [np.unique(value[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        row = np.repeat(np.arange(len(found)), [len(x) for x in found])
        yield pa.record_batch([batch.column("lang").take(pa.array(row)), pa.array(np.concatenate(found).view(np.int64))], names=["lang", "gram"])


def learn_languages(labelled: DataFrame) -> LanguageFilter:
    """A filter from (doc_id, text, lang) rows; rows without a language are left out.

    Learns from SAMPLE texts of each language.
    """
    labelled = labelled.where("lang is not null")
    chosen = bounded_sample(labelled.select("doc_id", "lang"), "lang", SAMPLE).select("doc_id", "lang").distinct()
    sample = labelled.select("doc_id", "lang", _padded("text")).join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
    grams = sample.mapInArrow(_known_grams, "lang string, gram bigint").groupBy("lang", "gram").agg(F.count("*").alias("texts"))
    # the more common language comes first and wins where scores are equal
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    rare = ~F.col("lang").isin([x for x in languages if sizes[x] >= ENOUGH_TEXTS])
    known = grams.where(rare | (F.col("texts") >= TEXTS_WITH_GRAM)).select("lang", "gram").toArrow()
    place = {x: i for i, x in enumerate(languages)}
    slots = np.zeros((1 << max(10, int(8 * known.num_rows).bit_length()), max(1, -(-len(languages) // 64))), np.uint64)
    value = known.column("gram").to_numpy().view(np.uint64)
    word, bit = np.divmod(np.array([place[x] for x in known.column("lang").to_pylist()], np.int64), 64)
    for part in (value, value >> np.uint64(32)):
        np.bitwise_or.at(slots, ((part & np.uint64(len(slots) - 1)).astype(np.int64), word), np.uint64(1) << bit.astype(np.uint64))
    filled = [((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))]
    return LanguageFilter(languages, slots, np.square(filled))


def _identifier(known: LanguageFilter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            value, first = _grams(batch.column("text"))
            masks = known.masks(value)
            total = np.maximum(np.diff(first), 1)
            share = np.zeros((batch.num_rows, max(1, len(known.languages))))
            for i, wrong in enumerate(known.wrong):
                hits = np.r_[0, np.cumsum((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)]
                share[:, i] = (np.diff(hits[first]) / total - wrong) / (1 - wrong)
            best = share.argmax(axis=1)
            names = np.array(known.languages or [UNKNOWN], object)
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), batch.column("letters"), pa.array(names[best], pa.string()), pa.array(np.clip(share.max(axis=1), 0, 1))],
                                  names=["doc_id", "text_key", "letters", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """(doc_id, text_key, lang_pred, score): the likeliest language of each text and the share of n-grams it explains.

    Null texts and texts without any letter are ``und`` with score 0.  text_key
    is a hash of the text, for tables that repeat a doc_id.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), letters, _padded("text"))
    found = texts.mapInArrow(_identifier(known), "doc_id bigint, text_key bigint, letters boolean, lang_pred string, score double")
    return found.select("doc_id", "text_key", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of them; held_out marks the others."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = learn_languages(docs.where(~held_out))
    return identify_languages(docs, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
