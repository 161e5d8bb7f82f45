"""Secrets in texts, by known formats and by character statistics.

Three fixed formats find assigned passwords and keys, access keys and long hex
strings.  Any other long token is weighed by two first-order Markov models, one of
random strings and one of ordinary words: the sum of log-likelihood ratios over
its pairs of characters says which of the two it resembles.

Everything runs as column expressions inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.samples import bounded_sample
from furrow.llm.storage import documents, unused

#: Kinds in the order in which equal starts are listed.  Failing assignments still
#: use up their text, so their value's length is checked after matching.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}", "random": "[A-Za-z0-9+/_=-]{16,}"}
BASE = list(FORMATS)[:3]
VALUE_LENGTH = 6

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: A token counts as random when its log-likelihood ratio reaches this, so that it outweighs how rare secrets are.
LEAST_RATIO = 12.0
#: Pairs' worth of weight that a character's overall frequency has beside the pairs seen.
BACK_OFF = 10
#: Documents whose words stand for ordinary identifiers.
SAMPLE = 100


def _pairs(token: Column) -> Column:
    """Index of each pair of neighbouring characters in a table over the alphabet; takes linear time."""
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = F.length(token) - 1
    return F.zip_with(F.slice(codes, F.lit(1), pairs), F.slice(codes, F.lit(2), pairs), lambda a, b: a * len(ALPHABET) + b)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """(token, random): ordinary words of SAMPLE documents, and digests of the same words in three notations."""
    chosen = bounded_sample(docs.select("doc_id", F.lit(0).alias("all")).where("doc_id is not null"), "all", SAMPLE).select("doc_id").distinct()
    words = docs.join(F.broadcast(chosen), "doc_id").select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_-]{4,}"), F.lit(0))).alias("token")).distinct()
    digest = F.sha2("token", 256)
    digests = words.select(F.explode(F.array(F.base64(F.unhex(digest)), digest, F.upper(digest))).alias("token"))
    return words.withColumn("random", F.lit(False)).unionByName(digests.withColumn("random", F.lit(True)))


def learn_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every pair of characters.

    ``samples`` has (token, random); tokens are made of the alphabet's characters.
    """
    size = len(ALPHABET)
    pairs = samples.where(F.length("token") > 1).select("random", F.explode(_pairs(F.col("token"))).alias("pair"))
    counts = {(r.random, r.pair): r.n for r in pairs.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}  # at most two tables
    single = {kind: [0.5 + sum(counts.get((kind, a * size + b), 0) for a in range(size)) for b in range(size)] for kind in (True, False)}
    follow = {kind: [sum(counts.get((kind, a * size + b), 0) for b in range(size)) for a in range(size)] for kind in (True, False)}

    def chance(kind: bool, pair: int) -> float:
        """How likely the second character follows the first; after rare ones, how likely it is at all."""
        a, b = divmod(pair, size)
        return (counts.get((kind, pair), 0) + BACK_OFF * single[kind][b] / sum(single[kind])) / (follow[kind][a] + BACK_OFF)

    return [math.log(chance(True, p) / chance(False, p)) for p in range(size * size)]


def _ratio(token: Column, ratios: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def _is_secret(kind: str, match: Column, ratios: list[float]) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(match, ASSIGN, 2)) >= VALUE_LENGTH
    return _ratio(match, ratios) >= LEAST_RATIO if kind == "random" else F.lit(True)


def _parts(text: Column, kind: str) -> Column:
    """The matches of a kind, each with the text before it."""
    pattern = F.lit(FORMATS[kind])
    return F.arrays_zip(F.split(text, FORMATS[kind], -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))


def _spans(text: Column, kind: str, ratios: list[float]) -> Column:
    """(start, rank, end) of the secrets of one kind, in code points."""
    rank = list(FORMATS).index(kind)
    none = F.array().cast("array<struct<start: int, rank: int, end: int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        secret = part["match"].isNotNull() & _is_secret(kind, part["match"], ratios)
        return F.struct(end.alias("at"), F.when(secret, F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    found = F.aggregate(_parts(text, kind), F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(text.rlike(FORMATS[kind]), found).otherwise(none)


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, rank, end), sorted.

    rank is the kind's place in FORMATS; offsets count code points, ends are
    exclusive.  Null and empty texts have none.  Kinds are searched one by one, so
    spans of different kinds may overlap.  A column named secrets is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("secrets", F.array_sort(F.concat(*[_spans(text, kind, ratios) for kind in FORMATS])))


def mask_secrets(docs: DataFrame, ratios: list[float], mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; other texts and nulls stay as they are."""
    def shown(kind: str):
        secret = lambda part: _is_secret(kind, part["match"], ratios)
        return lambda part: F.concat(part["before"], F.when(part["match"].isNull(), "").when(secret(part), mask).otherwise(part["match"]))

    name = unused(docs, "masked")
    docs = docs.withColumn(name, F.col("text"))
    for kind in FORMATS:
        text = F.col(name)
        docs = docs.withColumn(name, F.when(text.rlike(FORMATS[kind]), F.array_join(F.transform(_parts(text, kind), shown(kind)), "")).otherwise(text))
    return docs.withColumn("text", F.col(name)).drop(name)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets of each fixed format, a digest of their places, and the places of all secrets."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = find_secrets(docs, learn_ratios(labelled_samples(docs)))
    kinds = F.array(*map(F.lit, FORMATS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("bigint")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE)],
        F.sha2(listed(F.filter("secrets", lambda s: s["rank"] < len(BASE))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
