"""Delivery checks over topic logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets are compared within blocks of 2**BLOCK_BITS, so that one busy log partition is spread over many tasks.
BLOCK_BITS = 16


def offset_runs(records: DataFrame) -> DataFrame:
    """The unbroken runs of offsets that were read, per topic and log partition.

    ``records`` has topic, log_partition, log_offset and log_time.  Offsets between two
    runs of a partition were never read.  Only runs that touch the border of a block
    can go on in the next one; these few are joined in a second step.
    """
    log = ["topic", "log_partition"]
    block = F.shiftright("log_offset", BLOCK_BITS)
    offsets = records.groupBy(*log, "log_offset").agg(
        F.count(F.lit(1)).alias("reads"), F.min("log_time").alias("first_time"), F.max("log_time").alias("last_time"))
    totals = [F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("records").alias("records"),
              F.sum("repeated").alias("repeated"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")]

    in_block = Window.partitionBy(*log, "block").orderBy("log_offset")
    numbered = offsets.withColumn("block", block).withColumn("run", F.col("log_offset") - F.row_number().over(in_block))
    numbered = numbered.withColumns({
        "first_offset": F.col("log_offset"), "last_offset": F.col("log_offset"),
        "records": F.col("reads"), "repeated": (F.col("reads") > 1).cast("bigint")})
    pieces = numbered.groupBy(*log, "block", "run").agg(*totals)

    at_border = (F.shiftright(F.col("first_offset") - 1, BLOCK_BITS) != F.col("block")) | (
        F.shiftright(F.col("last_offset") + 1, BLOCK_BITS) != F.col("block"))
    in_log = Window.partitionBy(*log, "inner_block").orderBy("first_offset")
    opens = F.coalesce(F.lag("last_offset").over(in_log) + 1 != F.col("first_offset"), F.lit(True))
    joined = pieces.withColumn("inner_block", F.when(~at_border, F.col("block"))).withColumn("opens", opens.cast("int"))
    joined = joined.withColumn("run", F.sum("opens").over(in_log))
    return joined.groupBy(*log, "inner_block", "run").agg(*totals).drop("inner_block", "run")
