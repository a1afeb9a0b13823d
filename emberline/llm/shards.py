"""Shards that each hold the same mixture of sources, by proportional interleaving.

Rows are shuffled by a seeded draw and ranked within their source.  A row's
rank as a fraction of its source's size is its place in the whole order, so
any stretch of that order has the sources in their overall proportions.  The
order is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.windows import assign_ids, number_within
from emberline.session import kept


def interleave(rows: DataFrame, shards: int, seed: int, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the place within the shard from 0 without gaps, to each row.

    The draw depends on the seed, the key and the row's other values, not on
    how the input is partitioned; rows that agree in everything take their
    places in the input's order.  A null source is a source of its own.  With
    fewer rows than shards, some shards stay empty.  Columns of these two names
    are replaced, all others stay as they are.  Pass narrow rows and join wide
    columns on afterwards: every row is moved twice.
    """
    rows = rows.drop("shard", "slot")
    rows = kept(rows.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.col(key).alias("key"),
                            F.xxhash64(F.lit(seed), *rows.columns).alias("draw"),
                            F.monotonically_increasing_id().alias("line")), "shard-rows")
    sizes = rows.groupBy(F.col("source").alias("of")).agg(F.count(F.lit(1)).alias("size"))
    ranked = number_within(rows, ["source"], ["draw", "key", "line"], "rank")
    placed = ranked.join(sizes, F.col("source").eqNullSafe(F.col("of"))).withColumn("place", (F.col("rank") - 0.5) / F.col("size"))
    total = rows.count()
    ordered = assign_ids(placed, ["place", "draw", "key", "line"], "at")
    shard = F.expr(f"(at - 1) * {shards} div {max(total, 1)}")
    first = F.expr(f"((at - 1) * {shards} div {max(total, 1)} * {total} + {shards - 1}) div {shards}")
    return ordered.select("row.*", shard.cast("int").alias("shard"), (F.col("at") - 1 - first).cast("long").alias("slot"))
