"""Data-quality audits over harmonised records and export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.text import clean_text
from emberline.operators.relational import filter_values
from emberline.plans.classify import RESIDENTIAL_TYPES, classify_burn_type

DUPLICATE_KEY = ["state", "source_id", "burn_date", "burn_name", "lat_permit", "lon_permit"]


def duplicate_audit(records: DataFrame, key: list[str] | None = None, by: str = "state") -> DataFrame:
    """Per group: records, distinct keys, keys held more than once and their records.

    Two aggregations: records per key (NULL keys group together), then per
    group; neither holds a whole group in memory.
    """
    key = key or DUPLICATE_KEY
    per_key = records.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    out = per_key.groupBy(by).agg(
        F.sum("__n").alias("records"), F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("__n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).alias("repeated_records"))
    return out.select(by, F.col("records").cast("long"), "keys", "repeated_keys",
                      F.col("repeated_records").cast("long"),
                      (F.col("keys") / F.col("records")).alias("unique_share"))


def burn_type_frequency(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    classified = classify_burn_type(records, crosswalk)
    return classified.groupBy("state", "burntype_reported", "burntype_classified").agg(
        F.count(F.lit(1)).alias("records"))


def id_residential_exclusion(permits: DataFrame) -> DataFrame:
    """Idaho permit records minus residential burning; records without a type stay."""
    return filter_values(permits, "burntype_reported", RESIDENTIAL_TYPES, exclude=True)


def approx_burn_size_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate completed-acre percentiles per state and layout, exact counts.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1 / accuracy), merged map-side, so a group of any size costs the
    same memory.
    """
    v = typed.filter(F.col("acres_burned") > 0)
    q = F.percentile_approx("acres_burned", [0.1, 0.5, 0.9, 0.99], accuracy)
    out = v.groupBy("state", "layout").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select("state", "layout", "n", *[F.col("__q")[i].alias(n)
                                                 for i, n in enumerate(["p10", "p50", "p90", "p99"])])


def approx_distinct_burn_names(lines: DataFrame) -> DataFrame:
    """Distinct burn names and agencies per state and year.

    ``lines`` has ``state``, ``burn_date`` (typed), ``burn_name`` and
    ``agency`` (raw text).  Values are made distinct first and then counted,
    so a large group is spread over tasks and small counts are exact.
    """
    values = F.explode(F.array(F.struct(F.lit("name").alias("kind"), F.lower(clean_text("burn_name")).alias("value")),
                               F.struct(F.lit("agency").alias("kind"), clean_text("agency").alias("value"))))
    rows = lines.filter(F.col("burn_date").isNotNull()).select("state", F.year("burn_date").alias("year"), values.alias("v"))
    found = rows.select("state", "year", "v.kind", "v.value").distinct()
    return found.groupBy("state", "year").agg(
        F.count(F.when(F.col("kind") == "name", F.col("value"))).alias("names"),
        F.count(F.when(F.col("kind") == "agency", F.col("value"))).alias("agencies"))
