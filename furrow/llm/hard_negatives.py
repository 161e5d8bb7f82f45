"""Hard negatives for contrastive training: other-label vectors that score almost as high as a positive.

Scores are computed block against block: shards of the table meet blocks of anchors,
and a shard answers with no more rows than it could add to the result.  A first
pass settles every anchor's positives; a second finds, for each positive, the
shard's best rows at or below its score.  All scored pairs then go through one
secondary sort, by (anchor, falling score, id), and a streaming pass over the sorted
rows opens a window at each positive and gives it the negatives that follow.  Only
the open windows of one anchor are held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.storage import stored

#: Vectors of a shard, and anchors of a block, that meet in one task.
SHARD = 16_384
ANCHORS = 4_096
#: A negative scores at least this many hundredths of its positive.
LEAST_PERCENT = 80

PAIRS = "anchor_id bigint, score bigint, negative boolean, vec_id bigint"
MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def first_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, best first, equal ones in the order they stand."""
    places = np.arange(len(scores))
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    return places[np.lexsort((places, -scores[places]))]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().astype(float).reshape(len(flat), -1)


def _scored(pick: Callable[[np.ndarray, dict], np.ndarray], negative: bool):
    """A cogroup function: the rows of a shard that ``pick`` chooses for each anchor."""

    def run(shard: pa.Table, anchors: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(3)]
        if shard.num_rows and anchors.num_rows:
            shard = shard.sort_by("vec_id")
            ids, labels, rows = shard["vec_id"].to_numpy(), shard["label"].to_numpy(), _matrix(shard["v"])
            asked, given = _matrix(anchors["v"]), anchors.drop_columns(["v"]).to_pylist()
            for lo in range(0, len(asked), 256):
                for anchor, scores in zip(given[lo: lo + 256], asked[lo: lo + 256] @ rows.T, strict=True):
                    candidates = np.flatnonzero((labels != anchor["label"]) if negative else (labels == anchor["label"]) & (ids != anchor["vec_id"]))
                    found = candidates[pick(scores[candidates], anchor)]
                    for column, values in zip(columns, (np.full(len(found), anchor["vec_id"]), scores[found].astype(np.int64), ids[found]), strict=True):
                        column.append(values)
        anchor_ids, scores, vec_ids = map(np.concatenate, columns)
        return pa.table({"anchor_id": anchor_ids, "score": scores, "negative": np.full(len(scores), negative), "vec_id": vec_ids})

    return run


def _below(k: int, least_percent: int):
    """The first k scores at or below each of the anchor's positives that still lie in its window."""

    def pick(scores: np.ndarray, anchor: dict) -> np.ndarray:
        found = [np.empty(0, np.int64)]
        for bar in anchor["bars"]:
            reach = np.flatnonzero(scores <= bar)
            best = reach[first_places(scores[reach], k)]
            found.append(best[100 * scores[best] >= least_percent * bar])
        return np.unique(np.concatenate(found))

    return pick


def _windows(k: int, least_percent: int):
    """Streams over pairs sorted by anchor and falling score; positives come before equal negatives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_ = None, []  # open windows: positive's id, its score, negatives given so far
        for batch in batches:
            mined = []
            for anchor, score, negative, vec in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
                if anchor != current:
                    current, open_ = anchor, []
                if not negative:
                    open_.append([vec, score, 0])
                    continue
                open_ = [w for w in open_ if w[2] < k and 100 * score >= least_percent * w[1]]
                for window in open_:
                    window[2] += 1
                    mined.append((anchor, window[0], window[2], vec, window[1], score))
            names = [field.split()[0] for field in MINED.split(", ")]
            types = [pa.int32() if name == "rank" else pa.int64() for name in names]
            columns = zip(*mined, strict=True) if mined else [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return run


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels in the positive's window.

    ``vectors`` has vec_id, label and v, an array of whole numbers; other columns are
    ignored.  Anchors are the rows for which ``is_anchor`` (over vec_id) holds.  An
    anchor's positives are its first ``positives`` other rows of the same label, by
    inner product, equal scores by smaller id.  A positive's window holds the rows of
    other labels that score no more than it does, and at least ``least_percent`` of
    its score; the first ``negatives`` are returned with their rank from 1.

    Rows with a null anywhere or an empty vector take no part.  Rows that share a
    vec_id count once, as the one with the smallest label and vector.  Vectors are
    only compared with others of their length.  Positives below zero have an empty
    window.  Exact while scores stay below 2**53.
    """
    usable = vectors.where("vec_id is not null and label is not null and size(v) > 0").where(~F.exists("v", lambda x: x.isNull()))
    one = usable.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct("label", "v")).alias("row"))
    rows = stored(one.select("vec_id", "row.label", "row.v", F.size("row.v").alias("width")), "labelled-vectors")
    anchors = stored(rows.where(is_anchor), "anchors")
    shards, blocks = 1 + rows.count() // SHARD, 1 + anchors.count() // ANCHORS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    asked = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    key = ["width", "shard", "block"]

    def meet(asked: DataFrame, pick: Callable, negative: bool) -> DataFrame:
        return dealt.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(_scored(pick, negative), PAIRS)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = meet(asked, lambda scores, anchor: first_places(scores, positives), False)
    near = stored(near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).drop("rank"), "positives")
    bars = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("bars"))  # at most one for each positive
    pairs = near.unionByName(meet(asked.join(bars, "vec_id"), _below(negatives, least_percent), True))
    in_order = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    return in_order.mapInArrow(_windows(negatives, least_percent), MINED)


def hard_negatives_of(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth row of (vec_id, embedding, label), scored in steps of 1/256.

    Rows with a null label or vector, or a component that is null or not finite, take no part.
    """
    x = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("embedding").isNotNull() & finite)
    return mine_hard_negatives(usable.select("vec_id", "label", F.transform(x, lambda x: F.floor(256 * x)).alias("v")), F.col("vec_id") % 100 == 0)
