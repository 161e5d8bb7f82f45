"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, label: str, limit: int, key: str = "doc_id") -> DataFrame:
    """Up to ``limit`` rows (below 1000) of each ``label``, those whose keys have the smallest hashes.

    The same rows come out of the same table every time, whatever its partitions.
    Spark cuts each task's rows to the limit before the shuffle.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    return rows.withColumn("rank_in_label", F.row_number().over(order)).where(F.col("rank_in_label") <= limit).drop("rank_in_label")
