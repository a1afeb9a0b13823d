"""Spatial jobs: region clipping, land-manager overlay, footprints, zonal majorities,
enrichment of unique burns, proximity comparison and co-location groups.

Points are tested against polygons in the polygons' own longitude/latitude
frame, where edges are straight; distances, discs and raster cells use
Albers equal-area metres.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.geo import ACRE_M2, capped, project_columns, radius_from_acres
from emberline.operators.aggregates import majority_value
from emberline.operators.graph import connected_components
from emberline.operators.relational import bounded_broadcast, null_safe_condition
from emberline.operators.spatial import (
    disc_cells, grid_layers, grid_pairs, points_in_polygons)
from emberline.operators.windows import assign_ids
from emberline.plans.classify import agricultural_expr, manager_columns
from emberline.plans.database import BURN_KEY
from emberline.session import checkpoint, kept

# Largest footprint, in acres, that a reported area is taken for.
FOOTPRINT_CAP_ACRES = 1000.0
# Footprint area, in acres, of a burn that reports none, by class.
DEFAULT_FOOTPRINT_ACRES = {"Broadcast": 10.0, "Pile": 0.5, "Unknown": 0.5}
# Raster layers and the columns their labels fill.
RASTER_COLUMNS = {"lifeform": "lifeform", "manager_name": "manager_raw", "manager_code": "manager_code"}


def state_polygons(polygons: DataFrame) -> DataFrame:
    return polygons.filter(F.col("layer") == "state")


def manager_polygons(polygons: DataFrame) -> DataFrame:
    return polygons.filter(F.col("layer") == "manager")


def prepare_state_polygons(polygons: DataFrame) -> DataFrame:
    """State outlines with every vertex projected to Albers metres."""
    def proj(v: Column) -> Column:
        x, y = project_columns(v["x"], v["y"])
        return F.struct(x.alias("x"), y.alias("y"))

    return state_polygons(polygons).select(
        "polygon_id", "code", "name",
        F.transform("rings", lambda ring: F.transform(ring, proj)).alias("rings"))


def _located(df: DataFrame, lat: str = "lat_permit", lon: str = "lon_permit") -> DataFrame:
    return df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())


def clip_to_region(burns: DataFrame, polygons: DataFrame) -> DataFrame:
    """Burns whose point lies inside any state outline, numbered in burn-key order.

    Keeps every burn column and adds ``id``.  A burn inside two
    overlapping outlines is kept once (semi-join).  Only its place tells
    whether it is inside, so places are tested without the burns' names.
    """
    located, place = _located(burns), ["lat_permit", "lon_permit"]
    inside = points_in_polygons(located, state_polygons(polygons), place, "lon_permit", "lat_permit").select(*place).distinct()
    return assign_ids(located.join(inside, place, "left_semi").select(*burns.columns), BURN_KEY)


def clip_burns_to_region(burns: DataFrame, polygons: DataFrame) -> DataFrame:
    return clip_to_region(burns, polygons).select(
        "id", *BURN_KEY[:5], "lat_permit", "lon_permit", "sum_complete", "acre_planned")


def overlay_manager_polygons(clipped: DataFrame, polygons: DataFrame) -> DataFrame:
    """Each clipped burn with every land-manager parcel holding its point.

    A burn in no parcel keeps one row with NULL parcel columns.
    """
    parcels = manager_polygons(polygons)
    pairs = points_in_polygons(clipped, parcels, ["id"], "lon_permit", "lat_permit")
    attrs = bounded_broadcast(parcels.select(
        "polygon_id", F.col("name").alias("manager_name"), F.col("code").alias("manager_code"),
        "manager_type"))
    labelled = pairs.join(attrs, "polygon_id")
    return clipped.select("id").join(labelled, "id", "left").select(
        "id", "polygon_id", "manager_name", "manager_code", "manager_type")


def _state_hits(points: DataFrame, key: list[str], polygons: DataFrame, x: str, y: str) -> DataFrame:
    """Per point key: inside its own state's outline, and the smallest other state holding it."""
    states = state_polygons(polygons)
    pairs = points_in_polygons(points, states, key, x, y)
    codes = bounded_broadcast(states.select("polygon_id", F.col("code").alias("__code")))
    own = F.upper(F.col("__code")) == F.upper(F.col("state"))
    return pairs.join(codes, "polygon_id").groupBy(*key).agg(
        F.max(own).alias("__own"), F.min(F.when(~own, F.col("__code"))).alias("in_other_state"))


def points_outside_state(records: DataFrame, polygons: DataFrame) -> DataFrame:
    """Records whose point is not inside the outline of the state that reported them."""
    key = ["state", "source_id", "burn_name", "lat_permit", "lon_permit"]
    pts = _located(records.select(*key)).distinct()
    hits = _state_hits(pts, key, polygons, "lon_permit", "lat_permit")
    hits = hits.select(*[F.col(k).alias(f"__h_{k}") for k in key], "__own", "in_other_state")
    out = pts.join(hits, null_safe_condition(pts, hits, key, [f"__h_{k}" for k in key]), "left")
    return out.filter(~F.coalesce(F.col("__own"), F.lit(False))).select(*key, "in_other_state")


def coordinate_audit(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Points outside their own state, their sign repair, and a retest of the repair.

    ``points`` has ``state``, ``record_id``, ``lat``, ``lon``.  Both the
    original and the repaired point of every record go through one polygon
    join, tagged by version.
    """
    key = ["state", "record_id", "lat", "lon"]
    pts = points.select(*key).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    ).distinct()
    pts = pts.withColumns({"fixed_lat": F.abs("lat"), "fixed_lon": -F.abs("lon")})
    versions = (pts.select(*key, F.lit(0).alias("version"), F.col("lon").alias("__x"), F.col("lat").alias("__y"))
                .unionByName(pts.select(*key, F.lit(1).alias("version"), F.col("fixed_lon").alias("__x"),
                                        F.col("fixed_lat").alias("__y"))))
    hits = _state_hits(versions, key + ["version"], polygons, "__x", "__y")
    flags = hits.groupBy(*key).agg(
        F.max(F.when(F.col("version") == 0, F.col("__own"))).alias("__own_before"),
        F.max(F.when(F.col("version") == 1, F.col("__own"))).alias("__own_after"))
    flags = flags.select(*[F.col(k).alias(f"__h_{k}") for k in key], "__own_before", "__own_after")
    out = pts.join(flags, null_safe_condition(pts, flags, key, [f"__h_{k}" for k in key]), "left")
    edits = ((F.col("fixed_lat") != F.col("lat")).cast("int") + (F.col("fixed_lon") != F.col("lon")).cast("int"))
    return out.filter(~F.coalesce(F.col("__own_before"), F.lit(False))).select(
        *key, edits.alias("edits"), "fixed_lat", "fixed_lon",
        (~F.coalesce(F.col("__own_after"), F.lit(False))).alias("outside_after"))


def footprint_acres(completed: Column, *fallbacks: Column, burn_class: Column,
                    defaults: dict[str, float] | None = None, cap: float = FOOTPRINT_CAP_ACRES) -> Column:
    """First measure above 0, else the class default, capped; NULL stays NULL."""
    defaults = DEFAULT_FOOTPRINT_ACRES if defaults is None else defaults
    expr = F.when(completed > 0, completed)
    for f in fallbacks:
        expr = expr.when(f > 0, f)
    for cls, acres in defaults.items():
        expr = expr.when(burn_class == cls, F.lit(float(acres)))
    return capped(expr, cap)


def trust_footprints(trust: DataFrame) -> DataFrame:
    """Footprint discs of located land-trust burns, numbered in record order."""
    located = _located(trust)
    order = ["state", "burn_date", "burn_name", "lat_permit", "lon_permit", "acres_completed",
             "burntype_reported", "entity_requesting", "burn_status"]
    numbered = assign_ids(located, order, id_col="trust_id")
    area = footprint_acres(F.col("acres_completed"), burn_class=F.col("burntype_reported"),
                           defaults={"Broadcast": 10.0, "Pile": 0.5})
    x, y = project_columns("lon_permit", "lat_permit")
    return numbered.select("trust_id", "state", "burntype_reported", area.alias("area_acres"),
                           radius_from_acres(area).alias("radius_m"), x.alias("x"), y.alias("y"))


def current_cells(cells: DataFrame) -> DataFrame:
    """One row per raster cell (copies of a cell are equal)."""
    return cells.dropDuplicates(["layer", "ix", "iy"])


def cells_under_discs(discs: DataFrame, id_col: str, grids: DataFrame, cells: DataFrame) -> DataFrame:
    """Raster cells under each disc with their codes (NULL when absent or no data)."""
    under = disc_cells(discs.filter(F.col("radius_m").isNotNull()).select(id_col, "x", "y", "radius_m"),
                       grid_layers(grids))
    return under.join(current_cells(cells), ["layer", "ix", "iy"], "left").select(id_col, "layer", "ix", "iy", "code")


def zonal_majority(cells_under: DataFrame, id_col: str, legend: DataFrame) -> DataFrame:
    """Most common code under each disc and layer, with its label."""
    maj = majority_value(cells_under, [id_col, "layer"], "code")
    labels = bounded_broadcast(legend.dropDuplicates(["layer", "code"]).select("layer", "code", "label"))
    return maj.join(labels, ["layer", "code"], "left").select(id_col, "layer", "code", "label", "n_cells", "n_code")


def _labels_wide(majority: DataFrame, id_col: str) -> DataFrame:
    return majority.groupBy(id_col).agg(*[
        F.max(F.when(F.col("layer") == layer, F.col("label"))).alias(out) for layer, out in RASTER_COLUMNS.items()])


def classify_land(df: DataFrame, id_col: str, majority: DataFrame) -> DataFrame:
    """Land cover, manager, manager type, federal agency and agricultural flag per disc."""
    wide = _labels_wide(majority, id_col)
    joined = df.join(wide, id_col, "left")
    mgr = manager_columns(F.col("manager_raw"), F.col("manager_code"))
    return joined.withColumns(mgr).withColumn(
        "agricultural", agricultural_expr(F.col("state"), F.col("lifeform"), F.col("manager_name")))


def classify_trust_land(footprints: DataFrame, majority: DataFrame) -> DataFrame:
    out = classify_land(footprints.select("trust_id", "state"), "trust_id", majority)
    return out.select("trust_id", "state", "lifeform", "manager_name", "manager_type", "manager_fed", "agricultural")


def enrich_burns(burns: DataFrame, polygons: DataFrame, grids: DataFrame, cells: DataFrame,
                 legend: DataFrame) -> DataFrame:
    """Unique burns inside the region with land cover and land manager.

    Clip and number, turn each burn's area into a capped disc, take the
    majority class of each raster under the disc, derive manager type and
    federal agency, and drop agricultural burns on private land in ID and WA.
    """
    return enrich_clipped(clip_to_region(burns, polygons), grids, cells, legend)


def enrich_clipped(clipped: DataFrame, grids: DataFrame, cells: DataFrame, legend: DataFrame) -> DataFrame:
    """Numbered burns inside the region with land cover and land manager (see :func:`enrich_burns`)."""
    area = footprint_acres(F.col("sum_complete"), F.col("sum_permit"), F.col("max_request"),
                           burn_class=F.col("burntype_classified"))
    x, y = project_columns("lon_permit", "lat_permit")
    discs = clipped.select("id", radius_from_acres(area).alias("radius_m"), x.alias("x"), y.alias("y"))
    majority = zonal_majority(cells_under_discs(discs, "id", grids, cells), "id", legend)
    land = classify_land(clipped, "id", majority)
    return land.filter(~F.col("agricultural")).select(
        "id", *BURN_KEY, "sum_permit", "sum_request", "max_request", "sum_complete", "entity", "acre_planned",
        "lifeform", "manager_name", "manager_type", "manager_fed")


def parcel_burn_history(burns: DataFrame, polygons: DataFrame) -> DataFrame:
    """How often, how much and when last each land-manager parcel was broadcast burned.

    A burn counts in full for every parcel that holds its point.  Parcels
    without burns stay, with no last year.
    """
    parcels = manager_polygons(polygons)
    done = checkpoint(burns.filter((F.col("burntype_classified") == "Broadcast") & (F.col("sum_complete") > 0)).select(
        "id", "year", "sum_complete", "lon_permit", "lat_permit"))
    found = (points_in_polygons(done, parcels, ["id"], "lon_permit", "lat_permit").join(done, "id").groupBy("polygon_id").agg(
        F.count(F.lit(1)).alias("burns"), F.count_distinct("year").alias("years_burned"), F.sum("sum_complete").alias("completed"),
        F.max("year").alias("last_year")))
    named = parcels.select("polygon_id", F.col("code").alias("manager_code"), F.col("name").alias("manager_name"))
    return named.join(found, "polygon_id", "left").fillna(0, ["burns", "years_burned", "completed"])


def same_day_smoke(records: DataFrame, polygons: DataFrame, metres: float = 50_000.0) -> DataFrame:
    """Tons burned at each site and day, and within ``metres`` of it on the same day.

    A site is a place inside the region where something burned that day;
    records of one site are added up first, so that only sites are compared.
    """
    place = ["burn_date", "lat", "lon"]
    burned = _located(records).filter("burn_date is not null and acres_completed > 0 and tons > 0").select(
        "burn_date", F.abs("lat_permit").alias("lat"), (-F.abs("lon_permit")).alias("lon"), "tons")
    sites = checkpoint(burned.groupBy(*place).agg(F.sum("tons").alias("tons")))
    inside = points_in_polygons(sites.select("lat", "lon"), state_polygons(polygons), ["lat", "lon"], "lon", "lat").select("lat", "lon").distinct()
    x, y = project_columns("lon", "lat")
    sites = checkpoint(sites.join(inside, ["lat", "lon"], "left_semi").withColumns({"x": x, "y": y}))
    others = sites.select("burn_date", *[F.col(c).alias(f"other_{c}") for c in ("lat", "lon", "tons", "x", "y")])
    near = grid_pairs(sites, others, metres, "x", "y", "other_x", "other_y", ["burn_date"]).filter("lat != other_lat or lon != other_lon")
    sums = near.groupBy(*place).agg(F.count(F.lit(1)).alias("nearby_sites"), F.sum("other_tons").alias("nearby_tons"))
    return sites.select(*place, "tons").join(sums, place, "left").fillna(0, ["nearby_sites", "nearby_tons"])


def reburn_intervals(burns: DataFrame) -> DataFrame:
    """How long each completed broadcast burn came after the last earlier one on overlapping ground.

    Footprints are the discs that enrichment uses.  Burns of one place, size
    and year are counted before places are compared.
    """
    x, y = project_columns("lon_permit", "lat_permit")
    area = footprint_acres(F.col("sum_complete"), burn_class=F.col("burntype_classified"))
    done = checkpoint(burns.filter((F.col("burntype_classified") == "Broadcast") & (F.col("sum_complete") > 0)).select(
        "id", "state", "year", x.alias("x"), y.alias("y"), radius_from_acres(area).alias("radius")))
    place = ["year", "x", "y", "radius"]
    discs = done.groupBy(*place).agg(F.count(F.lit(1)).alias("burns"))
    earlier = discs.select(*[F.col(c).alias(f"earlier_{c}") for c in discs.columns])
    reach = 2 * math.sqrt(FOOTPRINT_CAP_ACRES * ACRE_M2 / math.pi)
    found = grid_pairs(discs, earlier, reach, "x", "y", "earlier_x", "earlier_y").filter(
        (F.col("earlier_year") < F.col("year")) & (F.col("distance_m") < F.col("radius") + F.col("earlier_radius"))).groupBy(
        *place).agg(F.sum("earlier_burns").alias("earlier_burns"), F.max("earlier_year").alias("last_year"))
    return done.join(found, place, "left").select(
        "id", "state", "year", F.coalesce("earlier_burns", F.lit(0)).cast("long").alias("earlier_burns"), "last_year",
        (F.col("year") - F.col("last_year")).alias("years_since"))


def compare_trust_burns(trust: DataFrame, records: DataFrame, metres: float = 1000.0) -> DataFrame:
    """Each land-trust burn paired with every agency record within ``metres``.

    Rows of the trust are burns of their own, also where they look alike.
    """
    left = _located(trust).select(
        F.col("state").alias("trust_state"), F.col("burn_date").alias("trust_date"),
        F.col("burn_name").alias("trust_name"), F.col("lat_permit").alias("trust_lat"),
        F.col("lon_permit").alias("trust_lon"))
    lx, ly = project_columns("trust_lon", "trust_lat")
    left = left.withColumns({"__lx": lx, "__ly": ly})
    right = _located(records).select("state", "source_id", "burn_name", "burn_date", "lat_permit",
                                     "lon_permit").distinct()
    right = kept(right, "agency-burns")
    rx, ry = project_columns("lon_permit", "lat_permit")
    right = right.withColumns({"__rx": rx, "__ry": ry})
    pairs = grid_pairs(left, right, metres, "__lx", "__ly", "__rx", "__ry")
    return pairs.select("trust_state", "trust_date", "trust_name", "trust_lat", "trust_lon", "state",
                        "source_id", "burn_name", "burn_date", "lat_permit", "lon_permit", "distance_m")


def colocated_burn_groups(burns: DataFrame, metres: float = 100.0) -> DataFrame:
    """Burns of one state and year chained together within ``metres``.

    Links are found without comparing every pair in a dense place: burns at
    an identical point join a star around the smallest id; the remaining
    distinct points are keyed to cells of side metres / sqrt(2), inside
    which every pair is within range, so each cell is another star.  Nearby
    cells are first compared by their bounding boxes (always in range: one
    link; never in range: none); only the undecided cell pairs compare
    their points.  Components come from :func:`connected_components`.
    """
    numbered = assign_ids(_located(burns).select(*BURN_KEY), BURN_KEY)
    x, y = project_columns("lon_permit", "lat_permit")
    pts = kept(numbered.select("id", "state", "year", x.alias("x"), y.alias("y")), "burn-points")
    place = ["state", "year", "x", "y"]
    reps = kept(pts.groupBy(*place).agg(F.min("id").alias("rep")), "burn-places")
    with_rep = pts.join(reps, [pts[c].eqNullSafe(reps[c]) for c in place]).select(pts["id"], "rep")
    dup_links = with_rep.filter(F.col("id") != F.col("rep")).select(F.col("id").alias("src"),
                                                                    F.col("rep").alias("dst"))
    side = metres / math.sqrt(2.0)
    reach = int(math.ceil(metres / side))
    distinct_pts = reps.select(F.col("rep").alias("id"), "state", "year", "x", "y").withColumns({
        "cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)})
    cell_key = ["state", "year", "cx", "cy"]
    cell_rep = distinct_pts.groupBy(*cell_key).agg(F.min("id").alias("crep"))
    cell_links = (distinct_pts.join(cell_rep, [distinct_pts[c].eqNullSafe(cell_rep[c]) for c in cell_key])
                  .filter(F.col("id") != F.col("crep")).select(F.col("id").alias("src"), F.col("crep").alias("dst")))
    # Cell pairs within reach, decided from each cell's bounding box where
    # possible: boxes whose farthest corners are in range link their cells
    # outright, boxes out of range never link; only the remaining pairs
    # compare their points.
    boxes = distinct_pts.groupBy(*cell_key).agg(
        F.min("id").alias("crep"), F.min("x").alias("x0"), F.max("x").alias("x1"),
        F.min("y").alias("y0"), F.max("y").alias("y1"))
    offsets = F.sequence(F.lit(-reach), F.lit(reach))
    probe = (boxes.select("*", F.explode(offsets).alias("dx")).select("*", F.explode(offsets).alias("dy"))
             .filter((F.col("dx") > 0) | ((F.col("dx") == 0) & (F.col("dy") > 0)))
             .select("state", "year", F.col("cx").alias("acx"), F.col("cy").alias("acy"),
                     (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"),
                     F.col("crep").alias("arep"), F.col("x0").alias("ax0"), F.col("x1").alias("ax1"),
                     F.col("y0").alias("ay0"), F.col("y1").alias("ay1")))
    target = boxes.select(F.col("state").alias("tstate"), F.col("year").alias("tyear"), F.col("cx").alias("bcx"),
                          F.col("cy").alias("bcy"), F.col("crep").alias("brep"), F.col("x0").alias("bx0"),
                          F.col("x1").alias("bx1"), F.col("y0").alias("by0"), F.col("y1").alias("by1"))
    pairs = probe.join(target, probe["state"].eqNullSafe(target["tstate"]) & probe["year"].eqNullSafe(target["tyear"])
                       & (probe["cx"] == target["bcx"]) & (probe["cy"] == target["bcy"])).select(
        "state", "year", "acx", "acy", "bcx", "bcy", "arep", "ax0", "ax1", "ay0", "ay1",
        "brep", "bx0", "bx1", "by0", "by1")
    far_x = F.greatest(F.abs(F.col("ax1") - F.col("bx0")), F.abs(F.col("bx1") - F.col("ax0")))
    far_y = F.greatest(F.abs(F.col("ay1") - F.col("by0")), F.abs(F.col("by1") - F.col("ay0")))
    gap_x = F.greatest(F.lit(0.0), F.col("bx0") - F.col("ax1"), F.col("ax0") - F.col("bx1"))
    gap_y = F.greatest(F.lit(0.0), F.col("by0") - F.col("ay1"), F.col("ay0") - F.col("by1"))
    d2 = metres * metres
    pairs = pairs.withColumns({"__sure": far_x * far_x + far_y * far_y <= d2,
                               "__never": gap_x * gap_x + gap_y * gap_y > d2})
    box_links = pairs.filter(F.col("__sure")).select(F.col("arep").alias("src"), F.col("brep").alias("dst"))
    unsure = pairs.filter(~F.col("__sure") & ~F.col("__never")).select("state", "year", "acx", "acy", "bcx", "bcy")
    a_pts = distinct_pts.select(F.col("id").alias("a"), "state", "year", F.col("x").alias("ax"),
                                F.col("y").alias("ay"), F.col("cx").alias("acx"), F.col("cy").alias("acy"))
    b_pts = distinct_pts.select(F.col("id").alias("b"), F.col("state").alias("bstate"), F.col("year").alias("byear"),
                                F.col("x").alias("bx"), F.col("y").alias("by"), F.col("cx").alias("bcx"),
                                F.col("cy").alias("bcy"))
    with_a = unsure.join(a_pts, ["state", "year", "acx", "acy"])
    near = with_a.join(b_pts, (with_a["state"] == b_pts["bstate"]) & (with_a["year"] == b_pts["byear"])
                       & (with_a["bcx"] == b_pts["bcx"]) & (with_a["bcy"] == b_pts["bcy"])).filter(
        ((F.col("ax") - F.col("bx")) ** 2 + (F.col("ay") - F.col("by")) ** 2) <= d2)
    near_links = near.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(box_links)
    links = dup_links.unionByName(cell_links).unionByName(near_links)
    comp = connected_components(pts.select("id"), links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (pts.select("id", "state", "year").join(comp, "id").join(sizes, "component")
            .select("id", "state", "year", F.col("component").alias("group_id"), "group_size"))
