"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad.  A line's evidence is its mix of characters,
its repetitions and the same of its neighbours, and the chain learns how often good and bad lines follow
each other.  Only whole documents carry training labels, so the lines of bad
documents are relabelled between rounds of training: those that look good become good.
A document's score is the mean of its lines' forward-backward marginals, weighted
by length and calibrated on the training documents.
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
from furrow.llm.wordhash import run_hashes, slices, text_bytes, words_of

#: Training documents of each label; a text counts with all its lines.
SAMPLE = 900
ROUNDS, STEPS, RATE, SHRINK = 3, 100, 0.05, 1e-3
#: Longer texts train as several chains of so many lines.
CHAIN = 32

#: Classes of bytes: lower case, upper case, digits, white space, non-ASCII, control characters, and each mark by itself.
KIND = np.full(256, 5, np.int64)
KIND[list(range(0x61, 0x7B))], KIND[list(range(0x41, 0x5B))], KIND[list(range(0x30, 0x3A))] = 0, 1, 2
KIND[[0x20, *range(0x09, 0x0E)]], KIND[0x80:] = 3, 4
MARKS = [b for b in range(0x21, 0x7F) if KIND[b] == 5]
KIND[MARKS] = np.arange(6, 6 + len(MARKS))
KINDS = 6 + len(MARKS)
FEATURES = KINDS + 2


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of each line, its length, each text's first line); an empty text is one empty line."""
    data, offsets = text_bytes(column)
    starts = np.sort(np.r_[offsets[:-1], np.flatnonzero(data == 0x0A) + 1], kind="stable")
    breaks = np.searchsorted(np.flatnonzero(data == 0x0A), offsets)
    first = breaks + np.arange(len(offsets))
    ends = np.r_[starts[1:], len(data)]
    size = ends - starts
    line = np.repeat(np.arange(len(starts)), size)
    counts = np.bincount(line * KINDS + KIND[data], minlength=len(starts) * KINDS).reshape(-1, KINDS)
    share = counts / np.maximum(size, 1)[:, None]
    # repetition: lines that their text had before, and words that follow themselves
    value = run_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    order = np.lexsort((value, text))
    again = np.zeros(len(starts))
    again[order[1:]] = (value[order[1:]] == value[order[:-1]]) & (text[order[1:]] == text[order[:-1]]) & (size[order[1:]] > 1)
    words = words_of(column)
    twice = np.zeros(len(starts))
    home = np.searchsorted(starts, words.starts, "right") - 1
    echo = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (home[1:] == home[:-1])) + 1
    np.add.at(twice, home[echo], 1)
    twice /= np.maximum(np.bincount(home, minlength=len(starts)), 1)
    return np.column_stack([np.sqrt(share), again, np.sqrt(twice)]).astype(np.float32), size + 1, first


@dataclass
class LineField:
    """A trained field.  ``emit`` scores good against bad; ``move[a, b]`` scores a line of label b behind one of label a."""

    centre: np.ndarray
    scale: np.ndarray
    emit: np.ndarray
    move: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each line's features beside those of the lines before and behind it, and a constant."""
        x = (features - self.centre) / self.scale
        before, behind = np.zeros_like(x), np.zeros_like(x)
        before[1:], behind[:-1] = x[:-1], x[1:]
        before[first[:-1]] = 0
        behind[first[1:] - 1] = 0
        return np.hstack([x, before, behind, np.ones((len(x), 1), x.dtype)])

    def marginals(self, evidence: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of "good" for every line, and the expected number of each step from label to label."""
        score = np.zeros((len(evidence), 2))
        score[:, 1] = evidence @ self.emit
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        begin, size = first[:-1][order], size[order]
        alive = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")  # texts with more than t lines
        forward, backward = score.copy(), np.zeros_like(score)
        for t, n in enumerate(alive[1:], 1):
            at = begin[:n] + t
            forward[at] += np.logaddexp(forward[at - 1, 0, None] + self.move[0], forward[at - 1, 1, None] + self.move[1])
        for t in range(len(alive) - 1, 0, -1):
            at = begin[: alive[t]] + t
            onward = score[at] + backward[at]
            backward[at - 1] = np.logaddexp(self.move[:, 0] + onward[:, :1], self.move[:, 1] + onward[:, 1:])
        both = forward + backward
        total = np.logaddexp(both[:, 0], both[:, 1])
        inner = np.ones(len(evidence), bool)
        inner[first[:-1]] = False
        at = np.flatnonzero(inner)
        steps = forward[at - 1, :, None] + self.move + (score[at] + backward[at])[:, None, :] - total[at, None, None]
        return np.exp(both[:, 1] - total), np.exp(steps).sum(axis=0)

    def mean_good(self, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        good, _ = self.marginals(self.evidence(features, first), first)
        return np.add.reduceat(good * length, first[:-1]) / np.add.reduceat(length, first[:-1])

    def scores(self, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * self.mean_good(features, length, first) - self.offset))


def fit_field(features: np.ndarray, length: np.ndarray, first: np.ndarray, good: np.ndarray) -> LineField:
    """Train on texts labelled good (1) or bad (0) as a whole."""
    width = 3 * features.shape[1] + 1
    field = LineField(features.mean(axis=0), features.std(axis=0) + 0.05, np.zeros(width), np.zeros((2, 2)))
    x = field.evidence(features, first).astype(np.float64)
    text = np.repeat(np.arange(len(good)), np.diff(first))
    label = good[text].astype(float)
    heads = (np.arange(len(text)) - first[text]) % CHAIN == 0
    inner = np.flatnonzero(~heads)
    chains = np.r_[np.flatnonzero(heads), len(text)]
    for _ in range(ROUNDS):
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[inner - 1].astype(int), label[inner].astype(int)), 1)
        moments = np.zeros((2, width + 4))
        for step in range(1, STEPS + 1):  # gradient ascent on the likelihood, with adaptive steps
            chance, expected = field.marginals(x, chains)
            slope = np.r_[(label - chance) @ x, (seen - expected).ravel()] / len(x) - SHRINK * np.r_[field.emit, field.move.ravel()]
            moments = np.array([[0.9], [0.99]]) * moments + np.array([[0.1], [0.01]]) * np.array([slope, slope**2])
            change = RATE * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
            field.emit, field.move = field.emit + change[:width], field.move + change[width:].reshape(2, 2)
        chance, _ = field.marginals(x, chains)
        worst = np.minimum.reduceat(chance, first[:-1])[text]  # a bad text keeps its worst line
        label = np.where(good[text] == 1, 1.0, (chance > 0.5) & (chance > worst))
    mean = field.mean_good(features, length, first)
    weights = np.where(good == 1, 0.5 / max(1, (good == 1).sum()), 0.5 / max(1, (good == 0).sum()))
    line = np.column_stack([mean, np.ones_like(mean)])
    fit = np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic regression on the mean alone
        chance = 1 / (1 + np.exp(-line @ fit))
        curve = (line * (weights * chance * (1 - chance))[:, None]).T @ line + 1e-4 * np.eye(2)
        fit = fit + np.linalg.solve(curve, line.T @ (weights * (good - chance)) - 1e-4 * fit)
    field.slope, field.offset = fit
    return field


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        features, length, first = line_features(batch.column("text"))
        lists = [pa.ListArray.from_arrays(pa.array((first * k).astype(np.int32)), pa.array(x.ravel())) for x, k in ((features, FEATURES), (length, 1))]
        yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), *lists], names=["doc_id", "quality", "features", "length"])


def learn_quality(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field on documents labelled in ``labels`` (doc_id, quality 0 or 1).

    Learns from up to SAMPLE documents of each label.  Without any, every text scores 0.5.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    chosen = F.broadcast(bounded_sample(labels, "quality", SAMPLE))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", "text")
    rows = sample.mapInArrow(_features, "doc_id bigint, quality int, features array<float>, length array<bigint>").toArrow().sort_by("doc_id").combine_chunks()
    if not rows.num_rows:
        return LineField(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), slope=0.0)
    parts = [rows.column(c).combine_chunks() for c in ("features", "length")]
    first = np.r_[0, np.cumsum(parts[1].value_lengths().to_numpy())]
    return fit_field(parts[0].flatten().to_numpy().reshape(-1, FEATURES), parts[1].flatten().to_numpy(), first, rows.column("quality").to_numpy())


def _scorer(field: LineField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(field.scores(*line_features(batch.column("text"))))], names=["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) of every text: near 1 for good ones, near 0 for bad ones.  Null counts as empty."""
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_scorer(field), "doc_id bigint, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labels; held_out marks the others."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    field = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = score_quality(docs, field)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
