"""A growing table as a stream: a data source that polls it for the rows of the next stretch of time.

A row counts as settled once its time lies ``lag`` back, as it may be committed that
much later than its own time says.  Each micro-batch takes the settled rows from the
last position up to a whole second, so rows that share a second stay together, every
row comes exactly once, and a batch that runs again finds the same rows.  The
position is kept in the query's checkpoint.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Executors then need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Stretch(InputPartition):
    """The rows of one row group of a file whose time lies in [start, end), in seconds since 1970; no start is the beginning."""

    file: str
    row_group: int
    start: int | None
    end: int


class TableStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema: StructType):
        self.path, self.time_column, self.lag = options["path"], options["timecolumn"], int(options["lagseconds"])
        self.layout = to_arrow_schema(schema)

    def _files(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path) if "://" in self.path else (fs.LocalFileSystem(), self.path.removeprefix("file:"))

    def _between(self, table: ds.Dataset, start: int | None, end: int) -> ds.Expression:
        kind, time_ = table.schema.field(self.time_column).type, ds.field(self.time_column)
        bound = lambda second: pa.scalar(second, pa.int64()).cast(pa.timestamp("s", kind.tz)).cast(kind)
        return time_ < bound(end) if start is None else (time_ >= bound(start)) & (time_ < bound(end))

    def initialOffset(self) -> dict:
        return {"second": None}

    def latestOffset(self) -> dict:
        return {"second": int(time.time()) - self.lag}

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        """Row groups that can hold rows of the stretch, by the statistics in the files' footers."""
        files, path = self._files()
        table = ds.dataset(path, filesystem=files, format="parquet")
        wanted = self._between(table, start["second"], end["second"])
        parts = [part for fragment in table.get_fragments(wanted) for part in fragment.split_by_row_group(wanted)]
        return [Stretch(part.path, group.id, start["second"], end["second"]) for part in parts for group in part.row_groups]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        files, _ = self._files()
        table = ds.dataset(partition.file, filesystem=files, format="parquet")
        group = next(iter(table.get_fragments())).subset(row_group_ids=[partition.row_group])
        for batch in group.to_batches(columns=self.layout.names, filter=self._between(table, partition.start, partition.end), schema=table.schema):
            yield batch.cast(self.layout)


class TableStream(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing-table"

    def streamReader(self, schema: StructType) -> TableStreamReader:
        return TableStreamReader(self.options, schema)


def stream_table(spark: SparkSession, path: str, schema: StructType, time_column: str = "timestamp", lag_seconds: int = 60) -> DataFrame:
    """A Parquet table that others append to, as a stream of its rows with all columns unchanged.

    The table must lie where pyarrow reads it: a shared folder, or a store it has a file system for.
    """
    spark.dataSource.register(TableStream)
    reader = spark.readStream.format("growing-table").schema(schema).option("path", path)
    return reader.option("timeColumn", time_column).option("lagSeconds", str(lag_seconds)).load()
