"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from furrow.llm.storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def nearby_lowest(edges: DataFrame) -> DataFrame:
    """(node, component) with the smallest node within two links of each: a first guess at its component.

    Right for stars, and never joins what is apart.
    """
    both = _both_ways(edges)
    lowest = stored(both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low")), "lowest")
    return both.join(lowest.withColumnRenamed("a", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("low").alias("component"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until the edge set no longer changes: each node's larger
    neighbours, then its smaller ones, are hung on the smallest node next to it.
    Every component becomes a star within a logarithmic number of rounds, and no
    round gathers a node's neighbours in one place: minima are pre-aggregated,
    and the joins read plain tables, so that Spark can split a hot node.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = None
    while True:
        lowest = stored(_both_ways(edges).groupBy("a").agg(F.min(F.least("a", "b")).alias("low")), "lowest")
        large = _both_ways(edges).where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        large = stored(large, "links")
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(lowest, "a")
        seen = Observation()
        small = small.select("b", "low").unionByName(small.select(F.col("a").alias("b"), "low")).where("b != low").distinct().toDF("a", "b")
        edges = stored(small.observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")), "links")
        before, state = state, seen.get
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
