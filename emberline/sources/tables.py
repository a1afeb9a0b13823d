"""Declared schemas of the input tables and a reader that applies them.

Agency exports are landed as text: every field is read as a string and cast
by the jobs, so a bad value becomes NULL instead of failing a scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLSS = _struct(("twn", S), ("twnd", S), ("rng", S), ("rngd", S), ("section_no", S))

AGENCY_REPORT_TEXT_COLUMNS = [
    "record_id", "burn_date", "burn_name", "agency", "agency_id", "unit", "owner",
    "owner_code", "burn_type", "status", "fire_use", "acres_requested",
    "acres_permitted", "acres_burned", "acres_black", "quantity", "quantity_unit",
    "pile_count", "pile_unit_volume", "pct_consumed", "pile_volume",
    "volume_permitted", "burn_days", "tons", "tons_per_acre", "latitude",
    "longitude", "location", "legal_location",
]

SCHEMAS: dict[str, T.StructType] = {
    "agency_reports": _struct(
        ("state", S), ("layout", S), ("source_file", S), ("line_no", L),
        ("loaded_at", TS), ("report_year", I),
        *[(c, S) for c in AGENCY_REPORT_TEXT_COLUMNS], ("plss", PLSS)),
    "burn_permits": _struct(
        ("permit_number", S), ("list_name", S), ("expiration_date", S),
        ("harvest_acres", S), ("unit_name", S), ("burn_types", S), ("agency", S),
        ("lat_long", S), ("legal_description", S), ("est_tonnage", S)),
    "burn_requests": _struct(
        ("request_id", L), ("revision", I), ("updated_at", TS), ("state", S),
        ("permit_number", S), ("burn_name", S), ("planned_ignition_date", S),
        ("post_burn_date", S), ("proposed_burn_area", D), ("burn_acres", D),
        ("post_burn_area", D), ("burn_type", S), ("agency", S), ("latitude", D),
        ("longitude", D), ("total_proposed_quantity", D)),
    "trust_burns": _struct(
        ("state_name", S), ("start_date", S), ("type_of_burn", S), ("total_acres", S),
        ("trust_acres_burned", D), ("burn_unit_name", S), ("managed_area_name", S),
        ("other_landowner", S), ("burn_lead", S), ("latitude", D), ("longitude", D)),
    "legal_descriptions": _struct(
        ("agency_group", S), ("short_permit_num", S), ("twn", S), ("twnd", S),
        ("rng", S), ("rngd", S), ("section_no", S), ("line_no", L)),
    "agency_groups": _struct(("agency_id", S), ("agency_group", S)),
    "burntype_crosswalk": _struct(("burntype_reported", S), ("burntype_classified", S)),
    "land_polygons": _struct(
        ("polygon_id", L), ("layer", S), ("code", S), ("name", S), ("manager_type", S),
        ("rings", T.ArrayType(T.ArrayType(_struct(("x", D), ("y", D)))))),
    "raster_grids": _struct(
        ("layer", S), ("crs", S), ("x_origin", D), ("y_origin", D), ("cell_size", D),
        ("n_cols", I), ("n_rows", I)),
    "cover_cells": _struct(("layer", S), ("ix", I), ("iy", I), ("code", I)),
    "cover_legend": _struct(("layer", S), ("code", I), ("label", S)),
    "lineitem": _struct(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
        ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
        ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Tables read by a single branch whose per-row work is heavy enough to spread when stored as
# one unsplittable file.  The export table is read by one branch per layout; spreading it
# would add a shuffle to every branch, so it relies on its own file splits.
FACT_TABLES = ("lineitem",)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that lands in fewer tasks than the cluster has cores.

    A table stored as one large unsplittable file would otherwise run its
    whole per-row parsing in one task; a round-robin repartition costs one
    narrow shuffle.  A scan that already fills the cluster is left alone, so
    at scale this adds nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(folder, name))
    return spread(df) if name in FACT_TABLES else df
