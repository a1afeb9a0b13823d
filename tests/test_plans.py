"""Plan checks: no row-at-a-time Python, no cartesian products, pushed filters and pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from emberline import jobs
from emberline.plans import enrich
from emberline.plans.adapters import KNOWN_LAYOUTS, harmonize_reports
from emberline.plans.harmonize import store_by_layout
from emberline.plans.requests import wa_joined
from emberline.session import work_dir
from emberline.sources.tables import SCHEMAS

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

JOBS = ["adapt_az", "adapt_co", "harmonize_agency_reports", "build_burn_database", "type_report_lines",
        "merge_wa_permits_requests", "points_outside_state", "clip_burns_to_region", "overlay_manager_polygons",
        "footprint_cells", "zonal_cover_majority", "compare_trust_burns", "colocated_burn_groups",
        "sequence_requests", "or_total_check", "approx_distinct_burn_names", "enrich_burns"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cartesian_or_python_rows(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad}"


def test_adapter_scan_is_pruned_and_filtered(spark, small):
    df = jobs.adapt_az(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(layout), EqualTo(layout,AZ)" in text or "EqualTo(layout,AZ)" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan parquet" in line]
    assert scan and all("pile_count" not in line and "plss" not in line for line in scan)


def test_adapters_together_read_each_row_once(spark, small):
    stored = store_by_layout(spark.read.parquet(f"{small}/agency_reports.parquet"), work_dir(spark, "stored"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its scans
    try:
        run = harmonize_reports(stored)._jdf.queryExecution()
        run.toRdd().count()
        scans = run.executedPlan().collectLeaves()
        read = [scans.apply(i).metrics().apply("numOutputRows").value() for i in range(scans.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(read) == stored.filter("layout != 'ID_PERMIT'").count()


def test_rows_are_stored_by_layout_without_a_sort(spark, small, monkeypatch):
    name, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(spark.conf.get(name)), write(self, path)))
    store_by_layout(spark.read.parquet(f"{small}/agency_reports.parquet"), work_dir(spark, "stored"))
    assert [int(n) >= len(KNOWN_LAYOUTS) for n in seen] == [True] and spark.conf.get(name) == before


def test_report_rows_are_dealt_out_before_they_are_counted(spark, small):
    reading = _plan(jobs.distinct_report_rows(spark, small)).partition("Exchange hashpartitioning")[2]
    assert reading and "Aggregate" not in reading


def test_requests_and_permits_are_dealt_out_before_they_are_reduced(spark, small):
    permits, requests = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("burn_permits", "burn_requests")]
    above = []  # what a task does with the rows it reads, up to the next shuffle
    for line in _plan(wa_joined(permits, requests)).splitlines():
        if "FileScan" in line:
            assert not any("Aggregate" in step for step in above), above
        above = [] if "Exchange" in line or "FileScan" in line else [*above, line]


def test_places_are_tested_without_the_burns_there(spark, monkeypatch):
    test, keys = enrich.points_in_polygons, []
    monkeypatch.setattr(enrich, "points_in_polygons", lambda points, polygons, key, *rest: (keys.append(key), test(points, polygons, key, *rest))[1])
    names = ["a", "b", None]
    burns = spark.createDataFrame([("UT", 2020, n, n, "Pile", lat, -111.5) for n in names for lat in (39.5, 0.0, None)],
                                  "state string, year int, source_id string, burn_name string, burntype_classified string, lat_permit double, lon_permit double")
    square = [(-114.0, 37.0), (-109.0, 37.0), (-109.0, 42.0), (-114.0, 42.0), (-114.0, 37.0)]
    states = spark.createDataFrame([(i, "state", "UT", "Utah", None, [square]) for i in (1, 2)], SCHEMAS["land_polygons"])
    found = enrich.clip_to_region(burns, states).collect()
    assert sorted((r.id, r.burn_name, r.lat_permit) for r in found) == [(1, None, 39.5), (2, "a", 39.5), (3, "b", 39.5)]
    assert keys == [["lat_permit", "lon_permit"]]
