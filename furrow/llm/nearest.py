"""Exact search for the largest inner products, with a KD-tree for each shard.

Vectors are dealt to shards of bounded size.  A shard's tree splits at medians and
keeps a tight bounding box for every node; no vector in a box can score more than
its best corner.  A query visits the most promising node first and ends when no
box can beat its k-th best score.  The k-th score from a first shard is passed on to
all others, so most of their boxes are never opened.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.storage import stored

SHARD = 16_384
QUERIES = 4_096
LEAF = 64
FOUND = "query_id bigint, vec_id bigint, score bigint"


class Tree:
    """A KD-tree over the rows of ``vectors``; leaves are ranges of ``order``."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.children: list[tuple[int, int] | None] = []
        self.ranges: list[tuple[int, int]] = []
        low, high = [], []
        waiting = [(0, len(vectors), -1, 0)]
        while waiting:
            begin, end, parent, side = waiting.pop()
            node = len(self.ranges)
            if parent >= 0:
                self.children[parent] = (node, self.children[parent][1]) if side else (self.children[parent][0], node)
            rows = vectors[self.order[begin:end]]
            low.append(rows.min(axis=0))
            high.append(rows.max(axis=0))
            self.ranges.append((begin, end))
            self.children.append(None)
            if end - begin > LEAF:
                widest = int((high[-1] - low[-1]).argmax())
                middle = (end - begin) // 2
                self.order[begin:end] = self.order[begin:end][np.argpartition(rows[:, widest], middle)]
                self.children[node] = (-1, -1)
                waiting += [(begin, begin + middle, node, 1), (begin + middle, end, node, 0)]
        self.low, self.high = np.array(low), np.array(high)
        self.sorted = vectors[self.order]

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the inner product with the best corner of the node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search(tree: Tree, ids: np.ndarray, query: np.ndarray, own: int, reach: np.ndarray, k: int, floor: float) -> list[tuple[float, int]]:
    """The k best (score, -id) of the tree that score at least ``floor``, best-first over boxes."""
    best: list[tuple[float, int]] = []
    nodes = [(-reach[0], 0)]
    while nodes and -nodes[0][0] >= floor:
        _, node = heapq.heappop(nodes)
        if tree.children[node]:
            for child in tree.children[node]:
                if reach[child] >= floor:
                    heapq.heappush(nodes, (-reach[child], child))
            continue
        begin, end = tree.ranges[node]
        scores = tree.sorted[begin:end] @ query
        for at in np.flatnonzero(scores >= floor):
            vec = int(ids[tree.order[begin + at]])
            if vec != own:
                (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (float(scores[at]), -vec))
        if len(best) == k:
            floor = max(floor, best[0][0])
    return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().astype(float).reshape(len(flat), -1)


def _searcher(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if vectors.num_rows and queries.num_rows:
            tree, ids, asked = Tree(_matrix(vectors["v"])), vectors["vec_id"].to_numpy(), _matrix(queries["v"])
            floors = queries["floor"].fill_null(-np.inf).to_numpy()
            for lo in range(0, len(asked), 512):
                reach = tree.best_scores(asked[lo: lo + 512])
                for i, own in enumerate(queries["vec_id"].to_pylist()[lo: lo + 512]):
                    found += [(own, -vec, int(score)) for score, vec in search(tree, ids, asked[lo + i], own, reach[i], k, floors[lo + i])]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products over all other vectors.

    ``vectors`` has vec_id and v, an array of whole numbers; rows for which
    ``is_query`` holds are the queries.  All rows but those of the query's own id are
    candidates, equal scores go to the smaller id, and repeated rows count once each.
    Vectors are only compared with others of their length.  Exact while scores stay
    below 2**53.
    """
    vectors = stored(vectors.where("vec_id is not null and size(v) > 0").select(F.col("vec_id").cast("bigint"), "v", F.size("v").alias("width")), "vectors")
    shards = 1 + vectors.count() // SHARD
    queries = stored(vectors.where(is_query).dropDuplicates(["vec_id", "v"]), "queries")
    blocks = 1 + queries.count() // QUERIES
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("block", F.expr(f"explode(sequence(0L, {blocks - 1}L))"))
    key = ["width", "shard", "block"]

    def meet(shard: DataFrame, asked: DataFrame) -> DataFrame:
        return shard.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(_searcher(k), FOUND)

    first = F.pmod("block", F.lit(shards))
    found = stored(meet(dealt.where(F.col("shard") == first), queries.withColumn("shard", first).withColumn("floor", F.lit(None).cast("double"))), "found")
    if shards > 1:
        reached = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
        asked = queries.join(reached, queries["vec_id"] == reached["query_id"], "left").drop("query_id")
        asked = asked.withColumn("shard", F.expr(f"explode(sequence(0L, {shards - 1}L))")).where(F.col("shard") != first)
        found = found.unionByName(meet(dealt.where(F.col("shard") != first), asked))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector, by inner product in steps of 1/256."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    x = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(F.col("embedding").isNotNull() & usable).select("vec_id", F.transform(x, lambda x: F.floor(256 * x)).alias("v"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)
