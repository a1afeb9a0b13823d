"""Spatial joins as equi-joins on grid keys.

No geometry library is involved: polygons are tables of edges, discs are a
centre and a radius, and every spatial predicate is column arithmetic.  Each
join first pairs rows on a grid key, so no point is ever tested against a
whole boundary and no pair of rows is compared unless they share a cell.

Point in polygon (even-odd rule, holes excluded, boundary inside):
a ray from the point towards +x crosses the polygon's boundary an odd number
of times when the point is inside.  Most edges are crossed by the rays of all
points of a cell or of none.  So a cell holds how many edges all its rays
cross, and a list of those that depend on the point.  A point in an inner cell
meets no edge at all, and cells with many edges are split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.session import checkpoint

# Size of the largest polygon cells, in the units of the coordinates.  Halving it stays exact.
LARGEST_CELL = 1.0
# Edges above which a cell is split, and how often at most.
MOST_EDGES, MOST_SPLITS = 32, 10
# Rows of one cell that a task of the distance join compares with.
DENSE_CELL_ROWS = 2000


def polygon_edges(polygons: DataFrame, id_col: str = "polygon_id", rings: str = "rings") -> DataFrame:
    """One row per polygon edge: ``id_col``, ``x1``, ``y1``, ``x2``, ``y2``, and ``west``, the polygon's least x.

    Rings are closed (first vertex repeated last); an unclosed ring is
    closed here.  Edges of zero length are dropped.
    """
    west = F.array_min(F.transform(F.flatten(rings), lambda v: v["x"]))
    ring_rows = polygons.select(id_col, west.alias("west"), F.explode(rings).alias("ring")).withColumn(
        "ring", F.when(F.element_at("ring", 1) != F.element_at("ring", -1),
                       F.concat(F.col("ring"), F.array(F.element_at("ring", 1)))).otherwise(F.col("ring")))
    pairs = ring_rows.select(id_col, "west", F.explode(F.arrays_zip(
        F.slice("ring", 1, F.size("ring") - 1), F.slice("ring", 2, F.size("ring") - 1))).alias("e"))
    return pairs.select(
        id_col, "west", F.col("e")["0"]["x"].alias("x1"), F.col("e")["0"]["y"].alias("y1"),
        F.col("e")["1"]["x"].alias("x2"), F.col("e")["1"]["y"].alias("y2")).filter("x1 != x2 or y1 != y2")


def _edge_in_cell(edge: Column, size: float) -> tuple[Column, Column]:
    """Whether the rays of all points of the cell (gx, gy) cross the edge, and whether it depends on the point."""
    left, low = F.col("gx") * size, F.col("gy") * size
    x0, x1 = F.least(edge["x1"], edge["x2"]), F.greatest(edge["x1"], edge["x2"])
    y0, y1 = F.least(edge["y1"], edge["y2"]), F.greatest(edge["y1"], edge["y2"])
    beyond, flat = x0 >= left + size, y0 == y1
    every = beyond & ~flat & (y0 <= low) & (y1 >= low + size)
    some = (x1 >= left) & (y1 >= low) & (y0 < low + size) & ~every & ~(beyond & flat)
    return every, some


def polygon_cells(polygons: DataFrame, id_col: str = "polygon_id", rings: str = "rings") -> list[tuple[float, DataFrame]]:
    """The cells of each polygon by size: ``id_col``, ``gx``, ``gy``, ``crossed`` and ``edges``.

    ``crossed`` counts the edges that every point's ray crosses, ``edges``
    holds those to be tested.  A cell with more than MOST_EDGES of these is
    split in four.  Cells outside the polygon are left out.
    """
    edges, size = polygon_edges(polygons, id_col, rings), LARGEST_CELL

    def at(value: Column) -> Column:
        return F.floor(value / size).cast("long")

    keyed = edges.select(
        id_col, F.struct("x1", "y1", "x2", "y2").alias("edge"), F.explode(F.sequence(at(F.col("west")), at(F.greatest("x1", "x2")))).alias("gx"),
        at(F.least("y1", "y2")).alias("low"), at(F.greatest("y1", "y2")).alias("high")).select(
        id_col, "edge", "gx", F.explode(F.sequence("low", "high")).alias("gy"))
    every, some = _edge_in_cell(F.col("edge"), size)
    cells = keyed.groupBy(id_col, "gx", "gy").agg(
        F.count_if(every).alias("crossed"), F.collect_list(F.when(some, F.col("edge"))).alias("edges"))
    found = []
    for splits in range(MOST_SPLITS + 1):
        cells = checkpoint(cells)
        crowded = F.lit(splits < MOST_SPLITS) & (F.size("edges") > MOST_EDGES)
        found.append((size, cells.filter(~crowded & ((F.size("edges") > 0) | (F.col("crossed") % 2 == 1)))))
        full = cells.filter(crowded)
        if full.isEmpty():
            break
        size /= 2
        quarters = F.array(*[F.struct((2 * F.col("gx") + x).alias("gx"), (2 * F.col("gy") + y).alias("gy")) for x in (0, 1) for y in (0, 1)])
        quarter = full.select(id_col, "crossed", "edges", F.explode(quarters).alias("q")).select(id_col, "crossed", "edges", "q.*")
        cells = quarter.select(
            id_col, "gx", "gy", (F.col("crossed") + F.size(F.filter("edges", lambda e: _edge_in_cell(e, size)[0]))).alias("crossed"),
            F.filter("edges", lambda e: _edge_in_cell(e, size)[1]).alias("edges"))
    return found


def _crossing(px: Column, py: Column, e: Column) -> Column:
    """Whether the +x ray from (px, py) crosses the edge (half-open in y)."""
    x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
    return ((e["y1"] > py) != (e["y2"] > py)) & (px < x_at)


def _on_edge(px: Column, py: Column, e: Column) -> Column:
    """Whether (px, py) lies on the edge segment (exact arithmetic)."""
    cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return ((cross == 0) & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
            & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))


def points_in_polygons(points: DataFrame, polygons: DataFrame, key: Sequence[str], x: str, y: str,
                       id_col: str = "polygon_id", rings: str = "rings") -> DataFrame:
    """Pairs (point key, polygon id) for every polygon containing the point.

    Points are de-duplicated on ``key`` + coordinates first, so repeated
    records of one place are tested once.  Each point then meets one cell of
    each polygon around it (:func:`polygon_cells`), which decides by itself.
    """
    cells = polygon_cells(polygons, id_col, rings)
    sizes = F.array(*[F.lit(size) for size, _ in cells])
    stored = reduce(DataFrame.unionByName, [c.withColumn("size", F.lit(size)) for size, c in cells])
    px, py = F.col("__px"), F.col("__py")
    pts = (points.select(*key, F.col(x).alias("__px"), F.col(y).alias("__py")).filter(px.isNotNull() & py.isNotNull()).distinct()
           .withColumn("size", F.explode(sizes))
           .withColumns({"gx": F.floor(px / F.col("size")).cast("long"), "gy": F.floor(py / F.col("size")).cast("long")}))
    odd = (F.col("crossed") + F.size(F.filter("edges", lambda e: _crossing(px, py, e)))) % 2 == 1
    return pts.join(stored, ["size", "gx", "gy"]).filter(odd | F.exists("edges", lambda e: _on_edge(px, py, e))).select(*key, id_col)


def grid_layers(grids: DataFrame) -> list[dict]:
    """Raster grid definitions as plain values: one small row per layer."""
    rows = grids.select("layer", "x_origin", "y_origin", "cell_size").collect()
    return [r.asDict() for r in rows]


def disc_cells(discs: DataFrame, layers: list[dict], x: str = "x", y: str = "y",
               radius: str = "radius_m") -> DataFrame:
    """Raster cells under each disc, for every raster layer.

    A cell belongs to a disc when its centre lies within the radius.  The
    centre nearest to a point is that of the cell holding it, so a disc
    covers some centre exactly when it covers its own cell's centre; a disc
    that covers none takes that one cell.  ``layers`` is the small list of
    grid definitions (:func:`grid_layers`).  Cells are generated per disc
    from its bounding box, so the work grows with disc area, which the
    footprint cap bounds.  Output: disc columns plus ``layer``, ``ix``, ``iy``.
    """
    layer_arr = F.array(*[F.struct(F.lit(g["layer"]).alias("layer"),
                                   F.lit(float(g["x_origin"])).alias("x_origin"),
                                   F.lit(float(g["y_origin"])).alias("y_origin"),
                                   F.lit(float(g["cell_size"])).alias("cell_size")) for g in layers])
    d = discs.select("*", F.explode(layer_arr).alias("__g"))
    s = F.col("__g.cell_size")
    x0, y0 = F.col("__g.x_origin"), F.col("__g.y_origin")
    fx = (F.col(x) - x0) / s
    fy = (y0 - F.col(y)) / s
    r = F.col(radius) / s
    cix, ciy = F.floor(fx), F.floor(fy)
    rad = F.col(radius)

    def within(ix: Column, iy: Column) -> Column:
        cx = x0 + (ix + 0.5) * s
        cy = y0 - (iy + 0.5) * s
        return (cx - F.col(x)) ** 2 + (cy - F.col(y)) ** 2 <= rad * rad

    own = within(cix, ciy)
    d = d.withColumns({
        "__own": F.coalesce(own, F.lit(False)),
        "__cix": cix.cast("int"), "__ciy": ciy.cast("int"),
        "__ix0": F.ceil(fx - r - 0.5).cast("int"), "__ix1": F.floor(fx + r - 0.5).cast("int"),
        "__iy0": F.ceil(fy - r - 0.5).cast("int"), "__iy1": F.floor(fy + r - 0.5).cast("int")})
    xs = F.when(F.col("__own"), F.sequence("__ix0", "__ix1")).otherwise(F.array("__cix"))
    ys = F.when(F.col("__own"), F.sequence("__iy0", "__iy1")).otherwise(F.array("__ciy"))
    cells = d.withColumn("ix", F.explode(xs)).withColumn("iy", F.explode(ys))
    keep = ~F.col("__own") | within(F.col("ix"), F.col("iy"))
    return cells.filter(keep).select(*discs.columns, F.col("__g.layer").alias("layer"), "ix", "iy")


def grid_pairs(left: DataFrame, right: DataFrame, distance: float, lx: str, ly: str, rx: str, ry: str,
               extra_keys: Sequence[str] = ()) -> DataFrame:
    """Pairs of rows within ``distance`` of each other (planar metres).

    Right rows are keyed by their grid cell of side ``distance``; left rows
    are exploded to the 3 x 3 cells around theirs, so every pair within the
    distance meets in exactly one cell.  The right rows of a dense cell are
    dealt into parts, each of which meets the cell's left rows in a task of
    its own.  ``extra_keys`` (same names on both sides) must also be equal.
    Adds ``distance_m``.
    """
    c = F.lit(float(distance))
    keys = ["__gx", "__gy", *extra_keys]
    lk = left.withColumns({
        "__gx": F.explode(F.sequence(F.floor(F.col(lx) / c) - 1, F.floor(F.col(lx) / c) + 1)),
    }).withColumn("__gy", F.explode(F.sequence(F.floor(F.col(ly) / c) - 1, F.floor(F.col(ly) / c) + 1)))
    rk = right.withColumns({"__gx": F.floor(F.col(rx) / c), "__gy": F.floor(F.col(ry) / c)})
    dense = checkpoint(rk.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / DENSE_CELL_ROWS).cast("int").alias("__parts")).filter("__parts > 1"))
    if not dense.isEmpty():
        parts = F.coalesce("__parts", F.lit(1))
        lk = lk.join(dense, keys, "left").withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("__parts")
        rk = rk.join(dense, keys, "left").withColumn("__part", F.pmod(F.xxhash64(*right.columns), parts).cast("int")).drop("__parts")
        keys.append("__part")
    joined = lk.join(rk, keys)
    dist = F.sqrt((F.col(lx) - F.col(rx)) ** 2 + (F.col(ly) - F.col(ry)) ** 2)
    return joined.withColumn("distance_m", dist).filter(F.col("distance_m") <= float(distance)).drop("__gx", "__gy", "__part")
