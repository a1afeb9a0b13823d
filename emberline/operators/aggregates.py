"""Aggregations: frequencies, totals with a region row, distribution statistics.

Exact quantiles come from counted values: rows are first counted per value,
the counts are summed up across tasks, and the values at the wanted ranks are
picked by an aggregation.  So no task ever holds the values of a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.windows import running_total
from emberline.session import checkpoint

REGION = "Region"


def frequency_table(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per value or combination (NULL is its own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact number of distinct key combinations; NULL counts as a value."""
    return df.select(*cols).distinct().agg(F.count(F.lit(1)).alias("keys"))


def totals_with_region(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column],
                       region_col: str = "state", region: str = REGION) -> DataFrame:
    """Per-group totals plus region rows that drop ``region_col`` from the key.

    One grouping-sets aggregation: both levels come from the same partial
    aggregates, so the data is scanned and shuffled once.
    """
    others = [k for k in keys if k != region_col]
    named = [c.alias(n) for n, c in aggs.items()]
    g = df.groupingSets([list(keys), others], *keys).agg(*named, F.grouping(region_col).alias("__g"))
    label = F.when(F.col("__g") == 1, F.lit(region)).otherwise(F.col(region_col))
    return g.withColumn(region_col, label).drop("__g").select(*keys, *aggs.keys())


def counted_values(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """The distinct values of each group (``v``; NULL is left out), how often each occurs (``n``), and how many rows go up to it (``upto``).

    Written to the shared folder, as statistics read it several times.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(*by, F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return checkpoint(running_total(checkpoint(counts), by, ["v"], "n", "upto"))


def with_group_columns(df: DataFrame, groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds the columns of a table with one row per group (NULL is a group)."""
    named = groups.withColumnsRenamed({k: f"__g_{k}" for k in by})
    return df.join(named, [F.col(k).eqNullSafe(F.col(f"__g_{k}")) for k in by]).drop(*[f"__g_{k}" for k in by])


def quantiles(values: DataFrame, by: Sequence[str], wanted: dict[str, float]) -> DataFrame:
    """Exact quantiles of counted values per group, with ``rows``, their number.

    ``values`` comes from :func:`counted_values`; ``wanted`` names a column for
    each share from 0 to 1.  Between two ranks the quantile is interpolated.
    """
    totals = values.groupBy(*by).agg(F.max("upto").alias("rows"))
    ranked = with_group_columns(values, totals, by)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") - F.col("n") <= rank) & (rank < F.col("upto")), F.col("v")))

    places = {name: (F.col("rows") - 1) * share for name, share in wanted.items()}
    picked = ranked.groupBy(*by).agg(
        F.max("rows").alias("rows"), *[at(F.floor(p)).alias(f"__low_{name}") for name, p in places.items()],
        *[at(F.ceil(p)).alias(f"__high_{name}") for name, p in places.items()])

    def between(name: str) -> Column:
        low, high, place = F.col(f"__low_{name}"), F.col(f"__high_{name}"), places[name]
        return F.when(F.floor(place) == F.ceil(place), low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return picked.select(*by, "rows", *[between(name).alias(name) for name in wanted])


def summary_stats(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Count, median, mean, least and greatest value per group; NULL values are left out."""
    values = counted_values(df, col, by)
    ends = values.groupBy(*by).agg((F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"), F.min("v").alias("min"), F.max("v").alias("max"))
    return with_group_columns(quantiles(values, by, {"median": 0.5}), ends, by).select(
        *by, F.col("rows").alias("n"), "median", "mean", "min", "max")


def box_stats(df: DataFrame, col: str, by: Sequence[str], limits: tuple[float, float] | None = None) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier count per group.

    ``limits`` removes values outside the range before any statistic, as an
    axis limit does.  Whiskers are the most extreme values inside the fences.
    """
    rows = df if limits is None else df.filter(F.col(col).between(*limits))
    values = counted_values(rows, col, by)
    quartiles = quantiles(values, by, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    v, reach = F.col("v"), 1.5 * (F.col("q3") - F.col("q1"))
    fenced = with_group_columns(values, quartiles, by)
    inside = (v >= F.col("q1") - reach, v <= F.col("q3") + reach)
    # A value is outside the whiskers just when it is outside the fences.
    found = fenced.groupBy(*by).agg(
        F.min(F.when(inside[0], v)).alias("lower"), F.max(F.when(inside[1], v)).alias("upper"),
        F.sum(F.when(~inside[0] | ~inside[1], F.col("n")).otherwise(0)).alias("outliers"))
    return with_group_columns(quartiles, found, by).select(
        *by, F.col("rows").alias("n"), "q1", "median", "q3", "lower", "upper", "outliers")


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts with bins centred on multiples of the width.

    width = (max - min) / (bins - 1); bin k covers ((k - 0.5) w, (k + 0.5) w],
    right-closed.  Empty bins between the first and last are kept with 0.
    The range is one small aggregate read back as two scalars; the binning
    and counting stay distributed.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        return spark.createDataFrame([], "bin_center double, bin_low double, bin_high double, count bigint")
    w = (hi - lo) / (bins - 1)
    if w > 0:
        # bins are closed on the right; a minimum on an edge belongs to the bin above it
        k_lo, k_hi = math.floor(lo / w - 0.5) + 1, math.ceil(hi / w - 0.5)
        k = F.greatest(F.ceil(F.col("v") / F.lit(w) - 0.5).cast("long"), F.lit(k_lo))
    else:
        k, k_lo, k_hi = F.lit(0).cast("long"), 0, 0
    counts = vals.groupBy(k.alias("k")).agg(F.count(F.lit(1)).alias("count"))
    frame = spark.range(k_lo, k_hi + 1).withColumnRenamed("id", "k")
    out = frame.join(counts, "k", "left")
    centre = F.col("k") * F.lit(w) if w > 0 else F.lit(float(lo))
    return out.select(
        centre.alias("bin_center"), (centre - w / 2).alias("bin_low"), (centre + w / 2).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def kernel_density(df: DataFrame, col: str, by: str, limits: tuple[float, float] | None = None,
                   n_grid: int = 512, n_bins: int = 1 << 15) -> DataFrame:
    """Gaussian kernel density per group on an ``n_grid`` point grid.

    Bandwidth is 0.9 x min(sd, IQR / 1.34) x n^(-1/5) (falling back to sd,
    then |value|, then 1).  Values are linearly binned onto ``n_bins`` points
    per group by a Spark aggregation, so the per-group work after the shuffle
    is bounded by the bin count, not by the number of values; the
    convolution of those bins with the kernel runs vectorised per group.
    """
    vals = df.select(F.col(by).alias("g"), F.col(col).alias("v"))
    if limits is not None:
        vals = vals.filter(F.col("v").between(*limits))
    values = counted_values(vals, "v", ["g"])
    v, n = F.col("v"), F.col("n")
    mean = values.groupBy("g").agg((F.sum(v * n) / F.sum(n)).alias("mean"))
    spread = with_group_columns(values, mean, ["g"]).groupBy("g").agg(
        F.sqrt(F.sum(n * (v - F.col("mean")) ** 2) / (F.sum(n) - 1)).alias("sd"), F.min(v).alias("lo"), F.max(v).alias("hi"),
        F.sum(n).alias("n")).filter("n >= 2")
    stats = checkpoint(with_group_columns(quantiles(values, ["g"], {"q1": 0.25, "q3": 0.75}), spread, ["g"]).drop("rows"))
    step = (F.col("hi") - F.col("lo")) / (n_bins - 1)
    pos = F.when(step > 0, (v - F.col("lo")) / step).otherwise(F.lit(0.0))
    located = with_group_columns(values, stats.select("g", "lo", "hi"), ["g"]).withColumns({
        "__j": F.floor(pos).cast("long"), "__t": pos - F.floor(pos)})
    lower = located.select("g", F.col("__j").alias("j"), (n * (1 - F.col("__t"))).alias("wt"))
    upper = located.filter(F.col("__t") > 0).select("g", (F.col("__j") + 1).alias("j"), (n * F.col("__t")).alias("wt"))
    weights = lower.unionByName(upper).groupBy("g", "j").agg(F.sum("wt").alias("wt"))
    per_group = with_group_columns(weights, stats, ["g"])

    def convolve(pdf: pd.DataFrame) -> pd.DataFrame:
        n, sd, q1, q3 = (float(pdf[k].iloc[0]) for k in ("n", "sd", "q1", "q3"))
        lo, hi = float(pdf["lo"].iloc[0]), float(pdf["hi"].iloc[0])
        low = min(sd, (q3 - q1) / 1.34)
        if not low > 0:
            low = sd if sd > 0 else (abs(lo) if lo != 0 else 1.0)
        h = 0.9 * low * n ** (-0.2)
        stepv = (hi - lo) / (n_bins - 1)
        centres = lo + pdf["j"].to_numpy(dtype=float) * stepv
        wts = pdf["wt"].to_numpy(dtype=float)
        grid = np.linspace(lo, hi, n_grid)
        z = (grid[:, None] - centres[None, :]) / h
        dens = (np.exp(-0.5 * z * z) @ wts) / (n * h * math.sqrt(2 * math.pi))
        return pd.DataFrame({"g": pdf["g"].iloc[0], "grid_index": np.arange(1, n_grid + 1, dtype=np.int32),
                             "x": grid, "density": dens})

    schema = f"g {dict(vals.dtypes)['g']}, grid_index int, x double, density double"
    out = per_group.groupBy("g").applyInPandas(convolve, schema)
    return out.withColumnRenamed("g", by)


def majority_value(df: DataFrame, keys: Sequence[str], col: str, value_out: str | None = None) -> DataFrame:
    """Most frequent value per key; NULL is a class of its own.

    Ties go to the smallest value and NULL loses ties.  Counting is a
    partial aggregation, so a hot key never buffers its rows.
    """
    value_out = value_out or col
    counts = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("__n"))
    rank = F.struct(F.col("__n"), F.col(col).isNotNull(), -F.col(col))
    return counts.groupBy(*keys).agg(
        F.max_by(F.col(col), rank).alias(value_out),
        F.sum("__n").alias("n_cells"), F.max("__n").alias("n_code"))
