"""The burn database: scoped permit records collapsed into unique burns.

``scope_records`` cleans and classifies harmonised permit records and keeps
the 2017-2022 scope; ``rollup_burns`` collapses them into one row per burn
with a single aggregation (partial aggregation map-side, one shuffle on the
burn key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.relational import reconcile_join
from emberline.plans.classify import AGRICULTURAL_TYPES, classify_burn_type

BURN_KEY = ["state", "year", "source_id", "burn_name", "burntype_classified", "lat_permit", "lon_permit"]
MEASURES = ["acres_permitted", "acres_requested", "acres_completed", "pile_volume"]
FLAGS = {"acres_permitted": "has_permit", "acres_requested": "has_request",
         "acres_completed": "has_complete", "pile_volume": "has_volume"}
FIRST_YEAR, LAST_YEAR = 2017, 2022

SCOPED_COLUMNS = ["state", "year", "source_id", "burn_date", "burn_name", "burntype_reported",
                  "burntype_classified", "acres_permitted", "acres_requested", "acres_completed",
                  "pile_volume", "entity_requesting", "burn_status", "lat_permit", "lon_permit",
                  "has_permit", "has_request", "has_complete", "has_volume"]
BURN_COLUMNS = BURN_KEY + ["sum_permit", "sum_request", "max_request", "sum_complete", "entity", "acre_planned"]


def fixed_lat(lat: Column) -> Column:
    """Latitude made positive (|lat|); zero and NULL unchanged."""
    return F.when(lat < 0, -lat).otherwise(lat)


def fixed_lon(lon: Column) -> Column:
    """Longitude made west-negative (-|lon|); zero and NULL unchanged."""
    return F.when(lon > 0, -lon).otherwise(lon)


def sign_edited(lat: Column, lon: Column) -> Column:
    """Whether the sign repair changes either coordinate."""
    return F.coalesce(lat < 0, F.lit(False)) | F.coalesce(lon > 0, F.lit(False))


def zeroed(c: Column) -> Column:
    """NULL and negative measures become 0."""
    return F.when(c.isNull() | (c < 0), F.lit(0.0)).otherwise(c)


def repair_and_classify(permits: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Year, sign repair, burn class, presence flags and zeroed measures."""
    df = permits.withColumns({
        "year": F.year("burn_date"),
        "lat_permit": fixed_lat(F.col("lat_permit")),
        "lon_permit": fixed_lon(F.col("lon_permit"))})
    df = classify_burn_type(df, crosswalk)
    df = df.withColumns({flag: F.col(m).isNotNull() for m, flag in FLAGS.items()})
    return df.withColumns({m: zeroed(F.col(m)) for m in MEASURES})


def in_scope(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Column:
    """2017-2022, no agricultural reported type (NULL kept), no yard waste."""
    ag = F.coalesce(F.col("burntype_reported").isin(*AGRICULTURAL_TYPES), F.lit(False))
    return (F.col("year").between(first_year, last_year) & ~ag
            & F.coalesce(F.col("burntype_classified") != "Yard waste", F.lit(True)))


def scope_records(permits: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Cleaned, classified permit records of the database scope (repeats kept)."""
    return repair_and_classify(permits, crosswalk).filter(in_scope()).select(*SCOPED_COLUMNS)


def rollup_burns(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Unique burns: sums, largest request, entity and planned acres.

    ``entity`` is the greatest entity in binary order, NULL when any record
    of the burn has none.  ``acre_planned`` is the first of permitted sum and
    largest request that is above 0, else the completed sum.
    """
    keys = keys or BURN_KEY
    ent = F.col("entity_requesting")
    agg = records.groupBy(*keys).agg(
        F.sum("acres_permitted").alias("sum_permit"), F.sum("acres_requested").alias("sum_request"),
        F.max("acres_requested").alias("max_request"), F.sum("acres_completed").alias("sum_complete"),
        F.when(F.count(ent) == F.count(F.lit(1)), F.max(ent)).alias("entity"))
    planned = (F.when(F.col("sum_permit") > 0, F.col("sum_permit"))
                .when(F.col("max_request") > 0, F.col("max_request")).otherwise(F.col("sum_complete")))
    return agg.withColumn("acre_planned", planned).select(*keys, *BURN_COLUMNS[len(BURN_KEY):])


def build_burns(permits: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Harmonised permits to the unique-burn table of 2017-2022."""
    return rollup_burns(scope_records(permits, crosswalk))


def burn_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Burns that were added, removed or changed between two releases of the burn table.

    Amounts within one billionth of each other count as equal.
    """
    def side(burns: DataFrame, name: str) -> DataFrame:
        return burns.select(*BURN_KEY, *[F.col(c).alias(f"{name}_{c}") for c in BURN_COLUMNS[len(BURN_KEY):]])

    same = F.col("old_entity").eqNullSafe(F.col("new_entity"))
    for c in ("sum_permit", "sum_request", "max_request", "sum_complete", "acre_planned"):
        a, b = F.col(f"old_{c}"), F.col(f"new_{c}")
        same &= a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    change = F.when(F.col("side") == "left_only", "removed").when(F.col("side") == "right_only", "added").when(~same, "changed")
    return reconcile_join(side(old, "old"), side(new, "new"), BURN_KEY).withColumn("change", change).filter("change is not null").select(
        *BURN_KEY, "change", F.col("old_acre_planned").alias("old_planned"), F.col("new_acre_planned").alias("new_planned"),
        F.col("old_sum_complete").alias("old_completed"), F.col("new_sum_complete").alias("new_completed"))


def count_sign_repairs(permits: DataFrame) -> DataFrame:
    """Rows whose coordinate signs the database build changes."""
    return permits.agg(F.count_if(sign_edited(F.col("lat_permit"), F.col("lon_permit"))).alias("sign_repaired"))


def sign_repairs_by_state(permits: DataFrame) -> DataFrame:
    """Per state: harmonised rows, rows with coordinates, rows whose signs the build repairs."""
    lat, lon = F.col("lat_permit"), F.col("lon_permit")
    return permits.groupBy("state").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(lat.isNotNull() & lon.isNotNull()).alias("located"),
        F.count_if(sign_edited(lat, lon)).alias("sign_repaired"))
