"""Corrections of burn locations, kept as tables.

A correction is a row: when it holds and what it makes of both coordinates.
One that is ``listed`` holds only for the records that a second table names,
such as burns whose coordinates were typed in the wrong order.  New errors
need new rows, not new code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.plans.lines import differs

RULES = "position int, correction string, listed boolean, condition string, new_lat string, new_lon string"
# Known errors of Wyoming's exports, in the order in which they are mended.
WYOMING = [
    (1, "swap", True, "true", "lon", "lat"),
    (2, "equal", False, "lat = lon", "null", "null"),
    (3, "placeholder", False, "lat in (1, 2)", "null", "lon"),
    (4, "zero", False, "lat = 0 or lon = 0", "nullif(lat, 0)", "nullif(lon, 0)"),
    (5, "sign", False, "lon > 0", "lat", "-lon"),
]
CHANGE = "array<struct<correction: string, old_lat: double, old_lon: double, new_lat: double, new_lon: double>>"


def wyoming_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(WYOMING, RULES)


def correct_coordinates(lines: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """Lines with ``lat`` and ``lon`` corrected, and every value that changed in ``changes``.

    Rules are applied by ``position``, each to the result of those before it.
    Their conditions and new values are SQL over ``lat`` and ``lon``; a
    condition that is null doesn't hold.  ``listed`` has ``record_id`` and
    ``correction``.
    """
    named = listed.groupBy("record_id").agg(F.collect_set("correction").alias("__named"))
    out = lines.join(named, "record_id", "left").withColumn("changes", F.array().cast(CHANGE))
    for rule in rules.orderBy("position").collect():
        holds = F.coalesce(F.expr(rule.condition), F.lit(False))
        if rule.listed:
            holds &= F.coalesce(F.array_contains("__named", rule.correction), F.lit(False))
        new = {c: F.when(holds, F.expr(sql).cast("double")).otherwise(F.col(c)) for c, sql in (("lat", rule.new_lat), ("lon", rule.new_lon))}
        out = out.withColumns({"__lat": new["lat"], "__lon": new["lon"]})
        change = F.array(F.struct(F.lit(rule.correction).alias("correction"), F.col("lat").alias("old_lat"), F.col("lon").alias("old_lon"),
                                  F.col("__lat").alias("new_lat"), F.col("__lon").alias("new_lon")))
        changed = differs(F.col("lat"), F.col("__lat")) | differs(F.col("lon"), F.col("__lon"))
        out = out.withColumns({"changes": F.when(changed, F.concat("changes", change)).otherwise(F.col("changes")),
                               "lat": F.col("__lat"), "lon": F.col("__lon")})
    return out.select(*lines.columns, "changes")


def coordinate_changes(corrected: DataFrame) -> DataFrame:
    """One row for each change of a line, numbered from 1, with the coordinates before and after it."""
    steps = corrected.select("source_file", "line_no", F.posexplode("changes").alias("at", "change"))
    return steps.select("source_file", "line_no", (F.col("at") + 1).cast("int").alias("step"), "change.*")
