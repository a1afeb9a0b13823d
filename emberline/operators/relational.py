"""Joins, filters and de-duplication over whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup table is shipped to every task.
LOOKUP_BROADCAST_ROWS = 200_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``lookup`` only when its row count is proven small.

    The count reads at most ``max_rows + 1`` rows.  A larger table is joined
    with a normal shuffle join, which AQE may still turn into a broadcast.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def null_safe_condition(left: DataFrame, right: DataFrame, on: Sequence[str],
                        right_on: Sequence[str] | None = None) -> Column:
    """Equi-join condition in which NULL keys match each other."""
    right_on = right_on or on
    cond = None
    for a, b in zip(on, right_on):
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    return cond


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where all listed columns are present."""
    return df.dropna(subset=list(cols))


def filter_period(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep rows whose value lies in ``[lo, hi]``; NULL goes."""
    return df.filter(F.col(col).between(lo, hi))


def filter_values(df: DataFrame, col: str, values: Iterable, exclude: bool = False,
                  keep_null: bool | None = None) -> DataFrame:
    """Include or exclude listed values.

    ``keep_null`` decides rows whose value is NULL; by default an include
    drops them and an exclude keeps them (a negated membership test).
    """
    hit = F.col(col).isin(list(values))
    if keep_null is None:
        keep_null = exclude
    pred = ~hit if exclude else hit
    return df.filter(F.coalesce(pred, F.lit(keep_null)))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact duplicates removed.

    For tables with few copies: rows are dealt out by their values first, as a
    task that reads would otherwise hold nearly all of its rows in memory.
    """
    rows = df.select(*cols) if cols else df
    return rows.repartition(*rows.columns).distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """The row with the smallest ``order`` value for each key (any one on ties)."""
    return _one_per_key(df, keys, order, F.min_by)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """The row with the greatest ``order`` value for each key (any one on ties)."""
    return _one_per_key(df, keys, order, F.max_by)


def _one_per_key(df: DataFrame, keys: Sequence[str], order: str | Column,
                 choose: Callable[[Column, Column], Column]) -> DataFrame:
    """The row that ``choose`` picks by ``order`` for each key.

    Whole rows can only be reduced in key order, so they are dealt out by key
    first: a task that reads would otherwise sort all of its rows in memory,
    though few of them share a key.  Of a key with many rows only one is held.
    """
    others = [c for c in df.columns if c not in keys]
    order = F.col(order) if isinstance(order, str) else order
    row = F.struct(*[F.col(c) for c in others])
    return (df.repartition(*keys).groupBy(*keys).agg(choose(row, order).alias("__row"))
              .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others])
              .select(*df.columns))


def reconcile_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full join labelling each row ``left_only``, ``right_only`` or ``both`` in ``side``.

    NULL keys match each other.  Columns other than the keys must differ in name.
    """
    l = left.withColumn("__in_left", F.lit(True))
    r = right.withColumnsRenamed({k: f"__r_{k}" for k in on}).withColumn("__in_right", F.lit(True))
    side = (F.when(F.col("__in_left") & F.col("__in_right"), "both")
             .when(F.col("__in_left"), "left_only").otherwise("right_only"))
    others = [c for df in (left, right) for c in df.columns if c not in on]
    return l.join(r, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in on], "full").select(
        *[F.when(F.col("__in_left"), F.col(k)).otherwise(F.col(f"__r_{k}")).alias(k) for k in on], *others, side.alias("side"))


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: dict[str, str],
                     name: str = "status", value: str = "acres") -> DataFrame:
    """Measure columns to (name, value) rows; ``measures`` maps column to label."""
    renamed = df.select(*ids, *[F.col(c).alias(lbl) for c, lbl in measures.items()])
    return renamed.unpivot(list(ids), list(measures.values()), name, value)


def filter_located(df: DataFrame, lat: str = "lat_permit", lon: str = "lon_permit") -> DataFrame:
    """Rows with both coordinates present and neither zero."""
    return df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull() & (F.col(lat) != 0) & (F.col(lon) != 0))


def align_summaries(frames: Sequence[DataFrame], on: Sequence[str], how: str = "full") -> DataFrame:
    """Per-group summaries side by side, joined on their group columns (NULL keys match)."""
    on = list(on)
    out = frames[0]
    for nxt in frames[1:]:
        right = nxt.select(*[F.col(k).alias(f"__r_{k}") for k in on], *[c for c in nxt.columns if c not in on])
        joined = out.join(right, [out[k].eqNullSafe(right[f"__r_{k}"]) for k in on], how)
        out = joined.select(*[F.coalesce(out[k], right[f"__r_{k}"]).alias(k) for k in on],
                            *[c for c in out.columns if c not in on],
                            *[c for c in nxt.columns if c not in on])
    return out


def attach_attributes(df: DataFrame, layers: Sequence[DataFrame], id_col: str = "id") -> DataFrame:
    """Add per-row results computed elsewhere, matched on ``id_col`` (not on row position)."""
    out = df
    for layer in layers:
        out = out.join(layer, id_col, "left")
    return out
