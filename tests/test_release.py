"""Releases, corrections and reports about places, on small rows made up here and on the small tables."""

from __future__ import annotations

import datetime
import math
import os
import random
from emberline.functions.geo import project_columns
from emberline.plans import enrich
from emberline.plans.corrections import coordinate_changes, correct_coordinates, wyoming_rules
from emberline.plans.lines import wy_coordinate_repair
from emberline.plans.reports import state_reporting_overview

SQUARE = "polygon_id long, layer string, code string, name string, rings array<array<struct<x double, y double>>>"


def square(number, layer, west, south, size=2.0):
    west, south = float(west), float(south)
    ring = [(west, south), (west + size, south), (west + size, south + size), (west, south + size)]
    return (number, layer, f"C{number}", f"Parcel {number}", [ring])


def test_corrections_end_where_the_repair_does(spark):
    # Made-up typing errors: exchanged, equal, placeholder, zero and positive coordinates.
    places = [(44.0, -108.0), (44.0, 44.0), (1.0, -108.0), (0.0, 0.0), (0.0, 108.0), (44.0, 108.0), (None, 108.0), (2.0, 2.0), (None, None)]
    typed = spark.createDataFrame([("f", i, "WY_2022", *p) for i, p in enumerate(places)],
                                  "source_file string, line_no long, layout string, lat double, lon double")
    want = {r.line_no: (r.lat_repaired, r.lon_repaired) for r in wy_coordinate_repair(typed).collect()}
    turned = [("f", i, str(i), *(p if i % 2 else p[::-1])) for i, p in enumerate(places)] + [("f", 99, None, 44.0, 108.0)]
    lines = spark.createDataFrame(turned, "source_file string, line_no long, record_id string, lat double, lon double")
    listed = spark.createDataFrame([(str(i), "swap") for i in range(0, 20, 2)] * 2, "record_id string, correction string")
    found = correct_coordinates(lines, wyoming_rules(spark), listed)
    assert {r.line_no: (r.lat, r.lon) for r in found.collect()} == want | {99: (44.0, -108.0)}
    log = {(r.line_no, r.step): tuple(r[3:]) for r in coordinate_changes(found).collect()}
    assert log[(0, 1)] == ("swap", -108.0, 44.0, 44.0, -108.0) and (0, 2) not in log
    assert [log[(4, i)][0] for i in (1, 2, 3)] == ["swap", "zero", "sign"] and log[(4, 3)][1:] == (None, 108.0, None, -108.0)
    assert log[(3, 1)] == ("equal", 0.0, 0.0, None, None) and log[(6, 1)][0] == "swap" and not any(line == 8 for line, _ in log)


def test_parcels_count_their_burns(spark):
    polygons = spark.createDataFrame([square(1, "manager", -110, 40), square(2, "manager", -109, 41), square(3, "manager", 0, 0),
                                      square(4, "state", -110, 40, 5.0)], SQUARE)
    burns = [(1, "Broadcast", 2018, 5.0, -109.5, 40.5), (2, "Broadcast", 2018, 7.0, -108.5, 41.5), (3, "Broadcast", 2020, 1.0, -108.0, 41.0),
             (4, "Pile", 2021, 9.0, -109.5, 40.5), (5, "Broadcast", 2021, 0.0, -109.5, 40.5)]
    df = spark.createDataFrame(burns, "id long, burntype_classified string, year int, sum_complete double, lon_permit double, lat_permit double")
    assert {tuple(r) for r in enrich.parcel_burn_history(df, polygons).collect()} == {
        (1, "C1", "Parcel 1", 3, 2, 13.0, 2020), (2, "C2", "Parcel 2", 2, 2, 8.0, 2020), (3, "C3", "Parcel 3", 0, 0, 0.0, None)}


def test_smoke_of_one_day_adds_up(spark):
    rng = random.Random(4)
    days = [datetime.date(2020, 5, d) for d in (1, 2)]
    rows = [(rng.choice(days), rng.choice([-1, 1]) * (41 + round(rng.random() * 3, 1)), -108 - round(rng.random() * 3, 1), 1.0, float(rng.randint(1, 9)))
            for _ in range(150)]
    rows += [(None, 42.0, -109.0, 1.0, 5.0), (days[0], 42.0, -109.0, 0.0, 5.0), (days[0], 42.0, -109.0, 1.0, None), (days[0], 60.0, -109.0, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "burn_date date, lat_permit double, lon_permit double, acres_completed double, tons double")
    got = {tuple(r[:3]): tuple(r[3:]) for r in
           enrich.same_day_smoke(df, spark.createDataFrame([square(1, "state", -112, 40, 5.0)], SQUARE)).collect()}
    sites: dict = {}
    for day, lat, lon, acres, tons in rows:
        if day and acres and tons and abs(lat) < 50:
            sites[day, abs(lat), lon] = sites.get((day, abs(lat), lon), 0) + tons
    x, y = project_columns("lon", "lat")
    at = {(r.lat, r.lon): (r.x, r.y) for r in spark.createDataFrame([k[1:] for k in sites], "lat double, lon double").select(
        "lat", "lon", x.alias("x"), y.alias("y")).collect()}
    want = {}
    for a, tons in sites.items():
        near = [t for b, t in sites.items() if b != a and b[0] == a[0] and math.dist(at[a[1:]], at[b[1:]]) <= 50_000]
        want[a] = (tons, len(near), sum(near))
    assert got == want


def test_overview_keeps_both_sides_apart(spark):
    permits = spark.createDataFrame([("UT", 5.0, None, 1.0, 0.0), ("UT", 0.0, 2.0, None, 3.0), ("ID", None, None, None, None)],
                                    "state string, acres_permitted double, acres_requested double, acres_completed double, pile_volume double")
    burns = spark.createDataFrame([("UT", "Broadcast", 0.0, 4.0, 1.0), ("UT", "Broadcast", 6.0, 9.0, 4.0), ("UT", "Pile", 6.0, 9.0, 4.0),
                                   ("WY", "Broadcast", 0.0, 0.0, 4.0)],
                                  "state string, burntype_classified string, sum_permit double, max_request double, sum_complete double")
    found = {r.state: tuple(r[1:]) for r in state_reporting_overview(permits, burns).collect()}
    assert len(found) == 11
    assert found["UT"] == (2, 1, 1, 1, 1, 2, 10.0, 5.0, True, 50.0)
    assert found["ID"] == (1, 0, 0, 0, 0, 0, 0.0, 0.0, False, None) and found["WY"] == (0, 0, 0, 0, 0, 1, 0.0, 4.0, False, None)
