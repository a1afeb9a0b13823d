"""A keyed table fed batch by batch: one row per key, whatever the batches.

Each batch is reduced to one row per key and written to a folder of its own;
reading picks one row per key over all of them.  So a key that moves between
batches, states or files still has one row, and merging a batch again changes
nothing.  Now and then a merge also writes the whole reduced table, and
readers start from there.  Older folders are then no longer read and may be
removed by whoever owns the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.operators.relational import first_per_key, latest_per_key
from emberline.session import folders_at_once

BATCH, WHOLE = "batch", "whole"


class LatestTable:
    """The row with the greatest (``keep="earliest"``: smallest) value of ``order`` for each key.

    One writer at a time.  ``whole_every`` is the number of batches after
    which the whole table is written anew.  Folders are split by the columns
    in ``partition_by``, so that a filter on them reads only its part.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], order: str,
                 keep: str = "latest", whole_every: int = 16, partition_by: Sequence[str] = ()):
        if keep not in ("latest", "earliest"):
            raise ValueError("keep must be 'latest' or 'earliest'")
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.order, self.keep, self.whole_every = list(keys), order, keep, whole_every
        self.partition_by = list(partition_by)

    def _folders(self) -> list[tuple[int, str, bool]]:
        """Number, kind and completeness of each folder; Spark marks a folder complete once its job has succeeded."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path(self.path)):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path(self.path))]
        return sorted((int(n.split("-")[0]), n.split("-")[1], fs.exists(path(f"{self.path}/{n}/_SUCCESS"))) for n in names)

    def _current(self) -> list[tuple[int, str]]:
        """The newest complete whole table and the complete batches after it."""
        done = [(number, kind) for number, kind, complete in self._folders() if complete]
        start = max((number for number, kind in done if kind == WHOLE), default=0)
        return [(number, kind) for number, kind in done if number >= start]

    def _write(self, df: DataFrame, kind: str) -> None:
        number = max((n for n, _, _ in self._folders()), default=0) + 1
        with folders_at_once(self.spark):
            df.write.mode("errorifexists").partitionBy(*self.partition_by).parquet(f"{self.path}/{number:09d}-{kind}")

    def _reduce(self, df: DataFrame) -> DataFrame:
        return (latest_per_key if self.keep == "latest" else first_per_key)(df, self.keys, F.col(self.order))

    def exists(self) -> bool:
        """Whether any batch has been merged."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """One row per key; no rows before the first batch."""
        paths = [f"{self.path}/{number:09d}-{kind}" for number, kind in self._current()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        # Folders that are split themselves can't be read as one table; there are at most whole_every + 1.
        tables = [reader.parquet(path) for path in paths] if self.partition_by else [reader.parquet(*paths)]
        rows = reduce(DataFrame.unionByName, tables).select(*self.schema.fieldNames())
        # Each folder has one row per key already.
        return rows if len(paths) == 1 else self._reduce(rows)

    def merge(self, batch: DataFrame) -> None:
        self._write(self._reduce(batch.select(*self.schema.fieldNames())), BATCH)
        if sum(kind == BATCH for _, kind in self._current()) >= self.whole_every:
            self._write(self.read(), WHOLE)
