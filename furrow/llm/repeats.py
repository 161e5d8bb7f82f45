"""Removal of long word sequences that an earlier document already holds.

The corpus is read as a de Bruijn graph.  An edge is a window of 50 consecutive
words, and neighbouring edges of a document overlap in 49 words.  Storing every
edge would multiply the corpus, so edges are compacted into paths first:

1. Every window has an anchor, its smallest hash over runs of 18 words.  Consecutive
   windows with one anchor form one path, about 17 edges long.  Equal windows
   have equal anchors, so only paths with a common anchor can share an edge.
2. Joins on the anchor keep those that occur in several documents.  Where all
   paths of an anchor are equal, the path does not branch: it stays compact, and
   every occurrence but that in the smallest doc_id is a repeat.
3. Where paths differ, the graph branches.  One occurrence of each distinct path
   is opened into edges again, by its source coordinates, and these are compared
   one by one.
4. The coordinates of repeated paths and edges are cut from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.storage import documents, stored, unused
from furrow.llm.wordhash import Words, mix, run_hashes, slices, words_of

WINDOW = 50
ANCHOR = 18

PATHS = "doc_id bigint, text_key bigint, start int, edges int, anchor bigint, path bigint"
EDGES = "doc_id bigint, text_key bigint, start int, edge bigint, tag int"


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of each ``span`` consecutive values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (span - width)], values[span - width:]) if width < span else values


def _source(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    rows = pa.array(rows)
    return [batch.column("doc_id").take(rows), batch.column("text_key").take(rows)]


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = words_of(batch.column("text"))
        n = len(words.hashes)
        doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        starts = np.flatnonzero(np.arange(n) + WINDOW <= words.first[doc + 1])
        if not len(starts):
            continue
        at = np.arange(n - ANCHOR + 1)
        anchor = _smallest(run_hashes(words.hashes, at, at + ANCHOR), WINDOW - ANCHOR + 1)[starts]
        new = np.flatnonzero(np.r_[True, (np.diff(starts) != 1) | (anchor[1:] != anchor[:-1])])
        edges = np.diff(np.r_[new, len(starts)])
        begin = starts[new]
        path = run_hashes(words.hashes, begin, begin + edges + WINDOW - 1)
        yield pa.record_batch(
            [*_source(batch, doc[begin]), (begin - words.first[doc[begin]]).astype(np.int32), edges.astype(np.int32),
             anchor[new].view(np.int64), path.view(np.int64)],
            names=["doc_id", "text_key", "start", "edges", "anchor", "path"])


def _ranges(column: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, first words and ends of a column of (start, end) lists, counted within the slice."""
    flat = column.flatten()
    row = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    base = words.first[row]
    return row, base + flat.field("start").to_numpy(), base + flat.field("end").to_numpy()


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = words_of(batch.column("text"))
        row, begin, end = _ranges(batch.column("ranges"), words)
        count = end - begin - WINDOW + 1
        row, skipped = np.repeat(row, count), np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(begin, count) + np.arange(count.sum()) - skipped
        edge = run_hashes(words.hashes, at, at + WINDOW)
        tag = run_hashes(mix(words.hashes), at, at + WINDOW) >> np.uint64(33)
        yield pa.record_batch(
            [*_source(batch, row), (at - words.first[row]).astype(np.int32), edge.view(np.int64), tag.astype(np.int32)],
            names=["doc_id", "text_key", "start", "edge", "tag"])


def _marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for each position that any [start, end) covers."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth)[:size] > 0


def _cutter(ranges: str, names: list[str]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            n = len(words.hashes)
            _, begin, end = _ranges(batch.column(ranges), words)
            gone = _marked(n, begin, end)
            # a removed word goes with the white space behind it, up to the next word of its text
            behind = np.minimum(np.r_[words.starts[1:], len(words.data)], words.offsets[1:][np.searchsorted(words.offsets[1:], words.starts, "right")]) if n else words.starts
            keep = ~_marked(len(words.data), words.starts[gone], behind[gone])
            sizes = np.r_[0, np.cumsum(keep)][words.offsets]
            text = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(words.data[keep])).cast(pa.string())
            text = pa.compute.if_else(batch.column("text").is_valid(), text, None)
            removed = np.r_[0, np.cumsum(gone)][words.first]
            new = {"text": text, "n_words": pa.array(np.diff(words.first), pa.int64()), "n_removed": pa.array(np.diff(removed), pa.int64())}
            yield pa.record_batch([new[c] if c in new else batch.column(c) for c in names], names=names)

    return cut


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Per document, the word ranges [start, end) covered by windows that a smaller doc_id also holds.

    Columns: doc_id, text_key (a hash of the text, for tables that repeat a doc_id) and
    ranges.  Documents without such ranges have no row; neither have those without a doc_id.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text").where("doc_id is not null")
    paths = stored(texts.mapInArrow(_paths, PATHS), "paths")
    anchors = stored(
        paths.groupBy("anchor")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("path") != F.max("path")).alias("branches"))
        .where("first < last").select("anchor", "branches"), "anchors")
    shared = stored(paths.join(anchors, "anchor"), "shared-paths")
    firsts = stored(shared.groupBy("anchor", "path").agg(F.min("doc_id").alias("first")), "first-paths")
    placed = shared.join(firsts, ["anchor", "path"])
    span = F.struct("start", (F.col("start") + F.col("edges") + WINDOW - 1).alias("end")).alias("range")
    placed = stored(placed.where("doc_id > first or branches").select("doc_id", "text_key", (F.col("doc_id") > F.col("first")).alias("repeat"), span), "placed-paths")

    source = ["doc_id", "text_key"]
    opened = placed.where("not repeat").groupBy(source).agg(F.collect_list("range").alias("ranges"))
    edges = stored(texts.join(opened, source).select(*source, "text", "ranges").mapInArrow(_edges, EDGES), "edges")
    known = stored(
        edges.groupBy("edge", "tag").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last").drop("last"), "first-edges")
    repeats = edges.join(known, ["edge", "tag"]).where("doc_id > first")
    repeats = repeats.select(*source, F.struct("start", (F.col("start") + WINDOW).alias("end")).alias("range"))
    return placed.where("repeat").select(*source, "range").unionByName(repeats).groupBy(source).agg(F.collect_list("range").alias("ranges"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every word that lies in a 50-word window which also starts in a smaller doc_id.

    Words are runs of anything but ASCII white space.  Windows are judged on the
    texts as given, not on what other cuts leave.  Returns the columns of ``docs``
    with the remaining text, white space between kept words as it was, plus n_words
    (before) and n_removed; columns of those names in ``docs`` are replaced.

    A null text stays null and counts no words.  Rows without a doc_id, texts under
    50 words and rows that repeat a doc_id with the same text are left whole.
    """
    docs = docs.drop("n_words", "n_removed")
    ranges, key, id_ = unused(docs, "ranges"), unused(docs, "text_key"), unused(docs, "source_id")
    found = repeated_ranges(docs).select(F.col("doc_id").alias(id_), F.col("text_key").alias(key), F.col("ranges").alias(ranges))
    joined = docs.join(found, (docs["doc_id"] == found[id_]) & (F.xxhash64(docs["text"]) == found[key]), "left").drop(id_, key)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(_cutter(ranges, schema.names), schema)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats, and a SHA-256 of the kept words joined by one space."""
    cut = remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
