"""Relational tables stored as Parquet (or reached over JDBC).

Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sales_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_transactions")


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def stream_glob(path: str) -> str:
    """A glob that names exactly one file, so a file stream can watch it.

    File streams need a directory or a glob; a plain file path is refused.
    """
    if os.path.isdir(path) or any(ch in path for ch in "*?[{"):
        return path
    head, tail = os.path.split(path.rstrip("/"))
    return f"{head}/{{{tail}}}"


def check_columns(df: DataFrame, target: StructType) -> None:
    """Refuse to write when the frame's columns or types differ from the target table's."""
    have = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in target.fields]
    if have != want:
        raise ValueError(f"columns {have} do not match the table's {want}")


def jdbc_reader(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """A relational table over JDBC; filters on its columns are pushed into the SQL."""
    return spark.read.jdbc(url, table, properties=properties or {})
