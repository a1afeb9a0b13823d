"""Jobs without reference SQL, checked against brute-force Python over the same small tables."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from emberline import jobs
from emberline.functions.geo import ALBERS_CONUS


def _albers(lon, lat):
    p = ALBERS_CONUS
    e, e2 = p.e, p.e2
    s = math.sin(math.radians(lat))
    q = (1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))
    rho = p.a * math.sqrt(p.c - p.n * q) / p.n
    theta = p.n * math.radians(lon - p.lon0)
    return rho * math.sin(theta), p.rho0 - rho * math.cos(theta)


def test_approx_quantiles_within_rank_error(spark, small):
    typed = jobs.type_report_lines(spark, small).filter(F.col("acres_burned") > 0).toPandas()
    out = jobs.approx_burn_size_quantiles(spark, small).toPandas()
    for r in out.itertuples():
        vals = sorted(typed[(typed.state == r.state) & (typed.layout == r.layout)].acres_burned)
        assert r.n == len(vals)
        for p, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want_rank = math.ceil(p * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            tol = max(1, 0.01 * len(vals))
            assert ranks and min(abs(k - want_rank) for k in ranks) <= tol


def test_approx_distinct_exact_for_small_groups(spark, small):
    lines = jobs.type_report_lines(spark, small).select("source_file", "line_no", "burn_date")
    raw = spark.read.parquet(f"{small}/agency_reports.parquet")
    cur = raw.groupBy("source_file", "line_no").agg(F.max_by(F.struct("state", "burn_name", "agency"),
                                                             "loaded_at").alias("r"))
    rows = cur.join(lines, ["source_file", "line_no"]).filter(F.col("burn_date").isNotNull()).select(
        "r.state", F.year("burn_date").alias("year"),
        F.lower(F.nullif(F.trim("r.burn_name"), F.lit(""))).alias("name"),
        F.nullif(F.trim("r.agency"), F.lit("")).alias("agency")).toPandas()
    want = rows.groupby(["state", "year"]).agg(names=("name", "nunique"), agencies=("agency", "nunique"))
    got = jobs.approx_distinct_burn_names(spark, small).toPandas().set_index(["state", "year"])
    assert len(got) == len(want)
    for key, w in want.iterrows():
        g = got.loc[key]
        for col in ("names", "agencies"):
            if w[col] < 100:
                assert g[col] == w[col]
            else:
                assert abs(g[col] - w[col]) <= 0.05 * w[col]


def test_histogram_equals_brute_force(spark, small):
    from emberline.operators.aggregates import histogram
    vals = [3.0, 3.0, 4.5, 10.0, 17.25, 50.0, 51.0, 99.0, 120.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [(r["bin_center"], r["count"]) for r in histogram(df, "v", 10).orderBy("bin_center").collect()]
    w = (max(vals) - min(vals)) / 9
    ks = [math.ceil(v / w - 0.5) for v in vals]
    want = [(k * w, Counter(ks).get(k, 0)) for k in range(min(ks), max(ks) + 1)]
    assert [round(c, 9) for c, _ in got] == [round(c, 9) for c, _ in want]
    assert [n for _, n in got] == [n for _, n in want]


def test_residential_exclusion_equals_brute_force(spark, small):
    permits = jobs.adapt_id_permits(spark, small).toPandas()
    residential = {"Yard Waste", "Burn Barrel", "Burn Barrel (residential solid waste disposal)",
                   "Residential yard waste/Orchard Clippings",
                   "Residential Yard Waste/Small Slash Piles (Max size 5 feet high 5 feet wide)"}
    keys = ["burn_date", "acres_permitted", "burntype_reported", "lat_permit", "lon_permit"]

    def key(r):
        return tuple(None if pd.isna(r[k]) else r[k] for k in keys)

    bad = {key(r) for _, r in permits.iterrows() if r["burntype_reported"] in residential}
    want = sum(1 for _, r in permits.iterrows() if key(r) not in bad)
    assert jobs.id_residential_exclusion(spark, small).count() == want


def test_trust_comparison_equals_brute_force(spark, small):
    trust = jobs.adapt_land_trust(spark, small).filter(
        F.col("lat_permit").isNotNull() & F.col("lon_permit").isNotNull()).select(
        "state", "burn_date", "burn_name", "lat_permit", "lon_permit").distinct().collect()
    recs = jobs.harmonized(spark, small).filter(
        F.col("lat_permit").isNotNull() & F.col("lon_permit").isNotNull()).select(
        "state", "source_id", "burn_name", "burn_date", "lat_permit", "lon_permit").distinct().collect()
    rp = [(_albers(r.lon_permit, r.lat_permit), r) for r in recs]
    want = 0
    for t in trust:
        tx, ty = _albers(t.lon_permit, t.lat_permit)
        want += sum(1 for (x, y), _ in rp if math.hypot(tx - x, ty - y) <= 1000.0)
    assert jobs.compare_trust_burns(spark, small).count() == want


def test_zonal_majority_equals_brute_force(spark, small):
    cells = jobs.footprint_cells(spark, small).toPandas()
    out = {(r.trust_id, r.layer): (r.code, r.n_cells, r.n_code)
           for r in jobs.zonal_cover_majority(spark, small).collect()}
    for (tid, layer), grp in cells.groupby(["trust_id", "layer"]):
        codes = [None if pd.isna(c) else int(c) for c in grp.code]
        counts = Counter(codes)
        best = max(counts.values())
        tied = [c for c, n in counts.items() if n == best]
        winner = min(c for c in tied if c is not None) if any(c is not None for c in tied) else None
        assert out[(tid, layer)] == (winner, len(codes), best)


def test_profile_of_columns_equals_pandas(spark, small):
    raw = pd.read_parquet(f"{small}/agency_reports.parquet")
    prof = {(r.layout, r.column_name): (r.rows, r.filled) for r in jobs.layout_column_profile(spark, small).collect()}
    for (layout, col), (rows, filled) in list(prof.items())[:200]:
        sub = raw[raw.layout == layout][col]
        if sub.dtype == object and col != "plss":
            want = int(sub.map(lambda v: v is not None and str(v).strip() != "").sum())
        else:
            want = int(sub.notna().sum())
        assert rows == len(sub) and filled == want


def test_colocated_groups_equal_union_find(spark, small):
    from emberline.operators.windows import assign_ids
    from emberline.plans.database import BURN_KEY
    burns = jobs.burn_database(spark, small).filter(F.col("lat_permit").isNotNull() & F.col("lon_permit").isNotNull())
    ids = {tuple(r[1:]): r[0] for r in assign_ids(burns, BURN_KEY).select("id", *BURN_KEY).collect()}
    pts = {i: (k[0], k[1], _albers(k[6], k[5])) for k, i in ids.items()}
    parent = {i: i for i in pts}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    items = sorted(pts.items())
    for n, (i, (s1, y1, p1)) in enumerate(items):
        for j, (s2, y2, p2) in items[n + 1:]:
            if s1 == s2 and y1 == y2 and math.hypot(p1[0] - p2[0], p1[1] - p2[1]) <= 100.0:
                ra, rb = find(i), find(j)
                parent[max(ra, rb)] = min(ra, rb)
    comp = {i: find(i) for i in pts}
    sizes = Counter(comp.values())
    got = {r.id: (r.group_id, r.group_size) for r in jobs.colocated_burn_groups(spark, small).collect()}
    assert got == {i: (min(j for j in pts if comp[j] == comp[i]), sizes[comp[i]]) for i in pts}
