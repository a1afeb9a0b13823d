"""Spatial joins against brute force: every point against every edge, every cell, every pair."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from emberline import jobs
from emberline.operators.graph import connected_components
from emberline.operators import spatial
from emberline.operators.spatial import disc_cells, grid_pairs, points_in_polygons, polygon_cells
from emberline.plans.enrich import colocated_burn_groups


def _inside(px, py, rings):
    inside = False
    for ring in rings:
        pts = list(ring)
        if pts[0] != pts[-1]:
            pts.append(pts[0])
        for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return True
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return inside


def test_points_in_polygons_equals_brute_force(spark, small):
    polygons = spark.read.parquet(f"{small}/land_polygons.parquet")
    polys = [(r.polygon_id, [[(v.x, v.y) for v in ring] for ring in r.rings]) for r in polygons.collect()]
    rnd = random.Random(7)
    pts = [(rnd.uniform(-125, -102), rnd.uniform(31, 49)) for _ in range(1500)]
    # Odd points: vertices and edge midpoints lie on a boundary and count as inside.
    for _, rings in polys[:40]:
        (x1, y1), (x2, y2) = rings[0][0], rings[0][1]
        pts += [(x1, y1), ((x1 + x2) / 2, (y1 + y2) / 2)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "pid long, x double, y double")
    got = {(r.pid, r.polygon_id) for r in points_in_polygons(df, polygons, ["pid"], "x", "y").collect()}
    want = {(i, pid) for i, (x, y) in enumerate(pts) for pid, rings in polys if _inside(x, y, rings)}
    assert got == want


def test_cells_split_where_edges_are_dense(spark, monkeypatch):
    monkeypatch.setattr(spatial, "MOST_SPLITS", 4)
    # Made-up polygons: a coast with thousands of points, a star whose edges meet in one place, and a ring with a hole.
    turn = [2 * math.pi * i / 4000 for i in range(4000)]
    coast = [(5 + (2 + 0.3 * math.sin(40 * t)) * math.cos(t), 5 + (2 + 0.3 * math.sin(40 * t)) * math.sin(t)) for t in turn]
    star = [p for i in range(100) for p in ((3.0, 3.0), (3 + math.cos(i / 16), 3 + math.sin(i / 16)))]
    square = [(0.0, 0.0), (8.0, 0.0), (8.0, 8.0), (0.0, 8.0)]
    hole = [(1.0, 1.0), (1.0, 7.0), (7.0, 7.0), (7.0, 1.0)]
    polys = [(1, [coast]), (2, [star]), (3, [square, hole]), (4, [square])]
    polygons = spark.createDataFrame(polys, "polygon_id long, rings array<array<struct<x double, y double>>>")
    cells = polygon_cells(polygons)
    assert len(cells) == 5
    assert all(c.filter(F.size("edges") > spatial.MOST_EDGES).isEmpty() for _, c in cells[:-1])
    inner = cells[0][1].filter("polygon_id = 4 and size(edges) = 0")
    assert inner.count() >= 36 and inner.filter("crossed % 2 = 0").isEmpty()
    rnd = random.Random(9)
    pts = [(rnd.uniform(-1, 9), rnd.uniform(-1, 9)) for _ in range(700)] + coast[::50] + star[:40] + [*square, *hole, (4.0, 8.0), (8.0, 4.0), (4.0, 0.0)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "pid long, x double, y double")
    got = sorted((r.pid, r.polygon_id) for r in points_in_polygons(df, polygons, ["pid"], "x", "y").collect())
    assert got == sorted((i, pid) for i, (x, y) in enumerate(pts) for pid, rings in polys if _inside(x, y, rings))


def test_a_dense_place_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spatial, "DENSE_CELL_ROWS", 50)
    rnd = random.Random(6)
    right = [(j, rnd.uniform(0, 90), rnd.uniform(0, 90)) for j in range(1000)] + [(2000, 950.0, 20.0)]
    left = [(0, 50.0, 50.0), (1, 120.0, 20.0), (2, 900.0, 20.0)]
    ldf = spark.createDataFrame(left, "i long, lx double, ly double")
    rdf = spark.createDataFrame(right, "j long, rx double, ry double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put so few rows together
    try:
        found = grid_pairs(ldf, rdf, 100.0, "lx", "ly", "rx", "ry").select("i", "j").rdd.glom().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    want = sorted((i, j) for i, lx, ly in left for j, rx, ry in right if math.hypot(lx - rx, ly - ry) <= 100.0)
    assert sorted(tuple(r) for part in found for r in part) == want
    assert sum(len(part) > 50 for part in found) >= 4 and max(map(len, found)) < 0.6 * len(want)


def test_disc_cells_equal_brute_force(spark):
    grid = {"layer": "g", "x_origin": -1000.0, "y_origin": 1000.0, "cell_size": 100.0}
    rnd = random.Random(3)
    discs = [(i, rnd.uniform(-900, 900), rnd.uniform(-900, 900), r)
             for i, r in enumerate([0.0, 10.0, 49.9, 70.0, 120.0, 333.0] * 10)]
    df = spark.createDataFrame(discs, "id long, x double, y double, radius_m double")
    got = {(r.id, r.ix, r.iy) for r in disc_cells(df, [grid]).collect()}
    want = set()
    for i, x, y, rad in discs:
        cells = {(ix, iy) for ix in range(-5, 25) for iy in range(-5, 25)
                 if (grid["x_origin"] + (ix + 0.5) * 100 - x) ** 2 + (grid["y_origin"] - (iy + 0.5) * 100 - y) ** 2
                 <= rad * rad}
        if not cells:
            cells = {(math.floor((x + 1000) / 100), math.floor((1000 - y) / 100))}
        want |= {(i, ix, iy) for ix, iy in cells}
    assert got == want


def test_grid_pairs_equal_brute_force(spark):
    rnd = random.Random(5)
    left = [(i, rnd.uniform(0, 5000), rnd.uniform(0, 5000)) for i in range(150)]
    right = [(j, rnd.uniform(0, 5000), rnd.uniform(0, 5000)) for j in range(300)] + [(900, 10.0, 10.0)] * 3
    ldf = spark.createDataFrame(left, "i long, lx double, ly double")
    rdf = spark.createDataFrame(right, "j long, rx double, ry double")
    got = sorted((r.i, r.j) for r in grid_pairs(ldf, rdf, 400.0, "lx", "ly", "rx", "ry").collect())
    want = sorted((i, j) for i, lx, ly in left for j, rx, ry in right if math.hypot(lx - rx, ly - ry) <= 400.0)
    assert got == want


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(11)
    n = 300
    links = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(200)] + [(i, i + 1) for i in range(100, 160)]
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {i: min(j for j in range(n) if find(j) == find(i)) for i in range(n)}
    nodes = spark.range(n).withColumnRenamed("id", "id")
    ldf = spark.createDataFrame(links, "src long, dst long")
    got = {r.id: r.component for r in connected_components(nodes, ldf).collect()}
    assert got == want


def test_colocated_groups_chain_and_repeats(spark):
    # Made-up burns: a chain 80 m apart, three burns at one point, and a loner.
    base_lat, base_lon = 44.0, -116.0
    dlat = 80.0 / 111_000.0
    rows = [("ID", 2018, str(i), "chain", "Pile", base_lat + i * dlat, base_lon) for i in range(5)]
    rows += [("ID", 2018, f"s{i}", "same", "Pile", 45.0, -115.0) for i in range(3)]
    rows += [("ID", 2018, "far", "far", "Pile", 46.0, -114.0), ("ID", 2019, "0", "chain", "Pile", base_lat, base_lon)]
    schema = ("state string, year int, source_id string, burn_name string, burntype_classified string, "
              "lat_permit double, lon_permit double")
    res = colocated_burn_groups(spark.createDataFrame(rows, schema)).collect()
    sizes = sorted(r.group_size for r in res)
    assert sizes == [1, 1, 3, 3, 3, 5, 5, 5, 5, 5]
    assert all(r.group_id <= r.id for r in res)


def test_clip_keeps_only_points_in_state_outlines(spark, small):
    clipped = jobs.clip_burns_to_region(spark, small)
    ids = [r.id for r in clipped.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    burns = jobs.burn_database(spark, small).filter(F.col("lat_permit").isNotNull() & F.col("lon_permit").isNotNull())
    polys = [[[(v.x, v.y) for v in ring] for ring in r.rings] for r in
             spark.read.parquet(f"{small}/land_polygons.parquet").filter("layer = 'state'").collect()]
    want = sum(1 for r in burns.collect() if any(_inside(r.lon_permit, r.lat_permit, p) for p in polys))
    assert len(ids) == want


def test_points_outside_state_equals_brute_force(spark, small):
    states = {r.code: (r.code, [[(v.x, v.y) for v in ring] for ring in r.rings]) for r in
              spark.read.parquet(f"{small}/land_polygons.parquet").filter("layer = 'state'").collect()}
    recs = jobs.harmonized(spark, small).filter(F.col("lat_permit").isNotNull() & F.col("lon_permit").isNotNull()) \
        .select("state", "source_id", "burn_name", "lat_permit", "lon_permit").distinct().collect()
    want = set()
    for r in recs:
        own = [rings for code, rings in states.values() if code.upper() == r.state.upper()]
        if not any(_inside(r.lon_permit, r.lat_permit, rings) for rings in own):
            others = sorted(code for code, rings in states.values()
                            if code.upper() != r.state.upper() and _inside(r.lon_permit, r.lat_permit, rings))
            want.add((r.state, r.source_id, r.burn_name, r.lat_permit, r.lon_permit, others[0] if others else None))
    got = {tuple(r) for r in jobs.points_outside_state(spark, small).collect()}
    assert got == want


def test_overlay_equals_brute_force(spark, small):
    parcels = [(r.polygon_id, [[(v.x, v.y) for v in ring] for ring in r.rings]) for r in
               spark.read.parquet(f"{small}/land_polygons.parquet").filter("layer = 'manager'").collect()]
    clipped = jobs.clip_burns_to_region(spark, small).collect()
    got = {(r.id, r.polygon_id) for r in jobs.overlay_manager_polygons(spark, small).collect()}
    want = set()
    for b in clipped:
        hits = [pid for pid, rings in parcels if _inside(b.lon_permit, b.lat_permit, rings)]
        want |= {(b.id, pid) for pid in hits} if hits else {(b.id, None)}
    assert got == want


def test_coordinate_audit_equals_brute_force(spark, small):
    from emberline.plans.lines import current_lines
    states = [(r.code, [[(v.x, v.y) for v in ring] for ring in r.rings]) for r in
              spark.read.parquet(f"{small}/land_polygons.parquet").filter("layer = 'state'").collect()]
    cur = current_lines(spark.read.parquet(f"{small}/agency_reports.parquet")).select(
        "source_file", "line_no", "record_id")
    pts = {(r.state, r.record_id, r.lat, r.lon) for r in
           jobs.type_report_lines(spark, small).join(cur, ["source_file", "line_no"]).collect()
           if r.lat is not None and r.lon is not None and r.lat != 0 and r.lon != 0}

    def inside_own(state, lat, lon):
        return any(_inside(lon, lat, rings) for code, rings in states if code.upper() == state.upper())

    want = set()
    for state, rid, lat, lon in pts:
        if not inside_own(state, lat, lon):
            flat, flon = abs(lat), -abs(lon)
            edits = int(flat != lat) + int(flon != lon)
            want.add((state, rid, lat, lon, edits, flat, flon, not inside_own(state, flat, flon)))
    got = {tuple(r) for r in jobs.coordinate_audit(spark, small).collect()}
    assert got == want
