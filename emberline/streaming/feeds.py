"""Structured Streaming jobs over the request feed and the export loads.

Every job reads its source with ``readStream`` and handles each micro-batch
in ``foreachBatch``, merging it into keyed tables on shared storage.  The
stream's checkpoint lies beside its tables and records which input has been
consumed, so a restarted job goes on from there; a replayed batch changes
nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.functions.text import parse_mdy
from emberline.session import state_dir
from emberline.sources.merge import LatestTable

REQUEST_KEY = ["request_id"]
LINE_KEY = ["source_file", "line_no"]


def read_feed(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A parquet folder, file or file pattern read as a stream of new files.

    The path is handed to the file source as a pattern relative to its
    parent folder, so a single table file streams as well as a landing
    folder that keeps receiving files.
    """
    path = path.rstrip("/")
    if not any(ch in path for ch in "*?[{"):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("basePath", os.path.dirname(path))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_location: str,
               available_now: bool = True):
    """Consume everything available through ``handle`` and stop.

    With ``available_now`` the query processes all input present at start
    (in as many micro-batches as the source's limits give) and ends; it is
    the batch-scheduled form of a continuous stream and resumes from the
    same checkpoint.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


class RequestState:
    """Current state of each burn request: the greatest revision wins."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.table = LatestTable(spark, os.path.join(path, "current"), schema, REQUEST_KEY, "revision")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch)

    def current(self) -> DataFrame:
        return self.table.read()

    def daily(self) -> DataFrame:
        """Daily burned acres of the current rows, so a later revision replaces the acres of an earlier one."""
        return daily_post_burn_acres(self.current())


def daily_post_burn_acres(current: DataFrame) -> DataFrame:
    """Requests and burned acres per state and post-burn day from current request rows."""
    day = parse_mdy("post_burn_date")
    rows = current.filter(F.col("post_burn_area").isNotNull()).withColumn("burn_day", day).filter(
        F.col("burn_day").isNotNull())
    return rows.groupBy("state", "burn_day").agg(F.count(F.lit(1)).alias("requests"),
                                                 F.sum("post_burn_area").alias("acres"))


def stream_request_revisions(spark: SparkSession, feed: DataFrame, path: str | None = None) -> RequestState:
    """Consume the request feed into the table of current requests."""
    path = path or state_dir(spark, "request_state")
    state = RequestState(spark, path, feed.schema)
    run_to_end(feed, state.merge, os.path.join(path, "_stream"))
    return state


class LoadCounter:
    """Export lines per layout and load day, split into new lines and re-deliveries.

    A batch adds its row counts in a folder named for it, which a replay
    overwrites with the same values, and its lines to ``seen``, which keeps
    each line's first delivery.  New lines are counted there on reading, so a
    first delivery that arrives late still counts on its own day.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        fields = T.StructType([schema[c] for c in (*LINE_KEY, "loaded_at", "layout")])
        self.seen = LatestTable(spark, os.path.join(path, "seen"), fields, LINE_KEY, "loaded_at", keep="earliest")
        self.counts_path = os.path.join(path, "counts")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.seen.merge(batch)
        _per_load_day(batch, "rows").write.mode("overwrite").parquet(os.path.join(self.counts_path, f"batch={batch_id}"))

    def counts(self) -> DataFrame:
        new = _per_load_day(self.seen.read(), "new_lines")
        if not self.seen.exists():
            return new.select("layout", "load_day", F.col("new_lines").alias("rows"), "new_lines", F.lit(0).cast("long").alias("reloads"))
        rows = self.spark.read.parquet(self.counts_path).groupBy("layout", "load_day").agg(F.sum("rows").alias("rows"))
        both = rows.withColumn("new_lines", F.lit(0).cast("long")).unionByName(new.withColumn("rows", F.lit(0).cast("long")))
        out = both.groupBy("layout", "load_day").agg(F.sum("rows").alias("rows"), F.sum("new_lines").alias("new_lines"))
        return out.withColumn("reloads", F.col("rows") - F.col("new_lines"))


def _per_load_day(lines: DataFrame, name: str) -> DataFrame:
    return lines.groupBy("layout", F.to_date("loaded_at").alias("load_day")).agg(F.count(F.lit(1)).alias(name))


def stream_report_load_counts(spark: SparkSession, feed: DataFrame, path: str | None = None) -> LoadCounter:
    path = path or state_dir(spark, "load_counts")
    counter = LoadCounter(spark, path, feed.schema)
    run_to_end(feed, counter.merge, os.path.join(path, "_stream"))
    return counter


def load_report_deliveries(spark: SparkSession, feed: DataFrame, path: str | None = None) -> LatestTable:
    """Merge export loads into the current table: one row per source file line, latest load wins."""
    path = path or state_dir(spark, "report_deliveries")
    table = LatestTable(spark, os.path.join(path, "current"), feed.schema, LINE_KEY, "loaded_at", partition_by=["state"])
    run_to_end(feed, lambda batch, batch_id: table.merge(batch), os.path.join(path, "_stream"))
    return table
