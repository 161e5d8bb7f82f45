"""Periodic runs of words: passages that repeat the same few words over and over.

A run is a stretch of words with a smallest period q (words q apart are identical)
that no neighbouring word extends, at least LEAST_PERIODS periods and LEAST_WORDS
words long.  Every run contains a Lyndon word of its period's length, which is the
longest Lyndon word at its place under one of the two orders of the words.  So there
are at most two candidates for each place.  Suffix trees of the passage and of its
reversal say in constant time how far a candidate's period goes on to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.suffix_tree import SuffixTree
from furrow.llm.wordhash import BASE, mix, slices

LEAST_WORDS, LEAST_PERIODS = 24, 3
#: In a run of LEAST_WORDS words and LEAST_PERIODS periods, every so many words in a row occur twice.
GRAM = 8

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _next_below(values: list[int], none: int) -> np.ndarray:
    """For each place, the next one with a smaller value, or ``none``."""
    found, open_ = [none] * len(values), []
    for place, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = place
        open_.append(place)
    return np.array(found)


def _runs(words: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period) of all runs in an array of numbers from 1 on."""
    n = len(words)
    ahead, back = SuffixTree(words), SuffixTree(words[::-1])
    order = ahead.rank
    # The end of the text sorts first, so it ends every Lyndon word of the one order and none of the other.
    ends = np.concatenate([_next_below(order.tolist(), n)[:n], _next_below((-order[:n]).tolist(), 4 * n)])
    start = np.tile(np.arange(n), 2)
    period = ends - start
    fits = LEAST_PERIODS * period <= n
    start, period = start[fits], period[fits]
    after = ahead.common(start, start + period)
    before = back.common(n - start, n - start - period)
    start, length = start - before, before + period + after
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.unique(np.stack([start, length, period], axis=1)[long], axis=0)


def _repetitive(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """The stretches in which all GRAM words in a row occur twice in the text; every run lies within one."""
    if len(words) < LEAST_WORDS:
        return
    gram, width = mix(words.astype(np.uint64)), 1
    while width < GRAM:
        gram = mix(gram[:-width] * np.uint64(BASE) + gram[width:])
        width *= 2
    order = np.argsort(gram)
    same = np.diff(gram[order]) == 0
    twice = np.zeros(len(gram) + 2, np.int8)
    twice[1:-1][order] = np.r_[same, False] | np.r_[False, same]
    turns = np.diff(twice)
    for begin, end in zip(np.flatnonzero(turns == 1).tolist(), np.flatnonzero(turns == -1).tolist(), strict=True):
        if end + GRAM - 1 - begin >= LEAST_WORDS:
            yield begin, end + GRAM - 1


def periodic_runs(words: list[bytes]) -> np.ndarray:
    """(start, length, period) of every run of a text's words, by start and then period."""
    number = {word: i for i, word in enumerate(dict.fromkeys(words), 1)}
    numbers = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    found = [np.empty((0, 3), np.int64)]
    for begin, end in _repetitive(numbers):
        part = numbers[begin:end]
        found.append(_runs(np.searchsorted(np.unique(part), part) + 1) + [begin, 0, 0])
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _kept(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside of runs and those of each run's first period, joined by spaces."""
    if not len(runs):
        return b" ".join(words)
    start, length, period = runs.T
    depth = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    return b" ".join(compress(words, (np.cumsum(depth)[:-1] <= 0).tolist()))


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, an array of (start, length, period) in words, and the ``collapsed`` text.

    Words are whatever stands between ASCII white space, numbered from 0.  Runs may
    overlap, and are sorted by start, then period.  The collapsed text has the words
    joined by one space, without those that any run covers after its first period.
    Null and empty texts have no runs and an empty collapsed text.  Columns named runs
    and collapsed are replaced; all other columns and repeated rows stay.

    Texts are taken whole, one at a time.  A repetitive stretch needs about 500 bytes
    of memory for each of its words, other text about 100.
    """
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, collapsed = [], []
            for text in pc.fill_null(batch.column("text"), "").cast(pa.large_binary()):
                words = text.as_py().split()
                found.append(periodic_runs(words))
                collapsed.append(_kept(words, found[-1]))
            start, length, period = (pa.array(c, pa.int64()) for c in np.concatenate([np.empty((0, 3), np.int64), *found]).T)
            each = pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"])
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(offsets, each), pa.array(collapsed, pa.binary()).cast(pa.string())], names=schema.names)

    return docs.mapInArrow(run, schema)


def _greatest(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first by start, then period."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, 0), lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with the most periods, and digests of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text")).withColumn("best", _greatest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
