"""Row numbering, group totals and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.session import checkpoint


def _sort_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_ids(df: DataFrame, order: Sequence[str | Column], id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` (NULLs first) without a single-task sort.

    Rows are range-partitioned and sorted within partitions; the result is
    checkpointed because range bounds are sampled and must not change between
    the counting pass and the numbering pass.  Each partition's offset comes
    from a per-partition count (one row per partition), so numbers are dense
    and do not depend on how the input was partitioned.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _sort_cols(order)
    laid = (df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mono", F.monotonically_increasing_id()))
    laid = checkpoint(laid)
    counts = laid.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"),
                                       F.min("__mono").alias("__first"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    out = laid.join(F.broadcast(offsets.select("__pid", "__offset", "__first")), "__pid")
    out = out.withColumn(id_col, (F.col("__offset") + F.col("__mono") - F.col("__first") + 1).cast("long"))
    return out.drop("__pid", "__mono", "__offset", "__first")


def with_group_totals(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Add group aggregates to every row.

    Computed as an aggregation joined back on the keys (partial aggregation,
    no whole-group buffering), rather than a window over the raw rows.
    """
    totals = df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    keyed = df.join(totals, [df[k].eqNullSafe(totals[k]) for k in keys], "left")
    return keyed.select(df["*"], *[totals[n] for n in aggs])


def share_of_total(df: DataFrame, measure: str, within: Sequence[str] = (), out: str = "share") -> DataFrame:
    """Each row's share of its group's total (use on aggregated rows)."""
    w = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    return df.withColumn(out, F.try_divide(F.col(measure), F.sum(measure).over(w)))


def order_categories(df: DataFrame, col: str, levels: Sequence[str], rank: str = "rank") -> DataFrame:
    """Add a rank column from a declared category order (unknown last)."""
    arr = F.array(*[F.lit(v) for v in levels])
    pos = F.array_position(arr, F.col(col))
    return df.withColumn(rank, F.when(pos > 0, pos).otherwise(F.lit(len(levels) + 1)))


def _laid_out(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], partitions: int | None):
    """Range-partition on (group, order), sort within partitions and checkpoint.

    A large group spans several range partitions (its order values differ),
    so no task holds a whole group.  The checkpoint pins the sampled range
    bounds for the passes that follow.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _sort_cols([*group, *order])
    laid = (df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mono", F.monotonically_increasing_id()))
    return checkpoint(laid)


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], out: str = "seq",
                  partitions: int | None = None) -> DataFrame:
    """Row number 1..n of each row within its group, in ``order`` (NULLs first).

    Equivalent to ``row_number()`` over ``Window.partitionBy(group).orderBy(order)``
    but distributed: rows are range-partitioned on (group, order); each
    partition numbers its slice of a group by position, and the slice's
    offset is the count of the group's rows in earlier partitions (a small
    prefix sum over at most one row per partition and group).
    """
    group = list(group)
    laid = _laid_out(df, group, order, partitions)
    slices = laid.groupBy("__pid", *group).agg(F.count(F.lit(1)).alias("__n"), F.min("__mono").alias("__first"))
    w = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    keys = ["__pid", *group]
    sl = slices.select(*[F.col(k).alias(f"__s_{k}") for k in keys], "__offset", "__first")
    joined = laid.join(sl, [laid[k].eqNullSafe(sl[f"__s_{k}"]) for k in keys])
    num = (F.col("__offset") + F.col("__mono") - F.col("__first") + 1)
    return joined.withColumn(out, num).drop("__pid", "__mono", "__offset", "__first", *[f"__s_{k}" for k in keys])


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], amount: str | Column, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Sum of a whole number over the group's rows up to and including each row, in ``order``.

    The distributed form of a running sum over ``Window.partitionBy(group)
    .orderBy(order)``: range partitions on (group, order), a running sum
    inside each partition's slice of a group, plus the sum of the group's
    rows in earlier partitions.  NULL counts as 0.
    """
    group = list(group)
    amount = F.col(amount) if isinstance(amount, str) else amount
    laid = _laid_out(df.withColumn("__amount", F.coalesce(amount.cast("long"), F.lit(0))), group, order, partitions)
    slices = laid.groupBy("__pid", *group).agg(F.sum("__amount").alias("__n"))
    w = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    keys = ["__pid", *group]
    sl = slices.select(*[F.col(k).alias(f"__s_{k}") for k in keys], "__offset")
    local = Window.partitionBy("__pid", *group).orderBy("__mono").rowsBetween(Window.unboundedPreceding, 0)
    laid = laid.withColumn("__run", F.sum("__amount").over(local))
    joined = laid.join(sl, [laid[k].eqNullSafe(sl[f"__s_{k}"]) for k in keys])
    return joined.withColumn(out, F.col("__offset") + F.col("__run")).drop(
        "__pid", "__mono", "__offset", "__run", "__amount", *[f"__s_{k}" for k in keys])


def running_count(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], flag: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Number of rows with ``flag`` true in the group up to and including each row, in ``order``."""
    return running_total(df, group, order, flag, out, partitions)
