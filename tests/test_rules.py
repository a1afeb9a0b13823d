"""Hand-built rows for each rule branch, including NULLs and repeats."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from emberline.functions.geo import project_columns, radius_from_acres
from emberline.functions.text import parse_dmy_then_mdy, parse_number
from emberline.operators.aggregates import majority_value
from emberline.operators.windows import assign_ids
from emberline.plans.classify import classify_burn_type
from emberline.plans.database import BURN_KEY, rollup_burns, scope_records
from emberline.plans.enrich import footprint_acres
from emberline.plans.reports import reporting_completeness
from emberline.plans.requests import backdate

XWALK = [("Broadcast", "Broadcast"), ("Range", "Broadcast"), ("Hand Pile", "Pile"), ("Yard Waste", "Yard waste")]


def test_classification_rules(spark):
    rows = [("Range", "North Piles"), (None, "pile and broadcast"), (None, None), (None, "Stockpile Rd"),
            (None, "Big RX Burn"), ("Hand Pile", "underburn"), ("Unlisted", "handpiles"), ("range", "piles")]
    df = spark.createDataFrame(rows, "burntype_reported string, burn_name string")
    cw = spark.createDataFrame(XWALK, "burntype_reported string, burntype_classified string")
    got = {(r[0], r[1]): r[2] for r in classify_burn_type(df, cw).collect()}
    assert got[("Range", "North Piles")] == "Pile"
    assert got[(None, "pile and broadcast")] == "Unknown"
    assert got[(None, None)] == "Unknown"
    assert got[(None, "Stockpile Rd")] == "Pile"
    assert got[(None, "Big RX Burn")] == "Broadcast"
    assert got[("Hand Pile", "underburn")] == "Pile"
    assert got[("Unlisted", "handpiles")] == "Pile"
    assert got[("range", "piles")] == "Pile"  # unmatched case gives Unknown, then the pile keyword


def test_rollup_example(spark):
    schema = ("state string, year int, source_id string, burn_name string, burntype_classified string, "
              "lat_permit double, lon_permit double, acres_permitted double, acres_requested double, "
              "acres_completed double, entity_requesting string")
    rows = [("WA", 2018, None, "A", "Pile", 47.0, -120.0, 0.0, 40.0, 10.0, "A"),
            ("WA", 2018, None, "A", "Pile", 47.0, -120.0, 0.0, 60.0, 0.0, None),
            ("WA", 2018, "1", None, "Pile", None, None, 5.0, 0.0, 0.0, "B"),
            ("WA", 2018, "1", None, "Pile", None, None, 5.0, 0.0, 0.0, "C")]
    out = {r["source_id"]: r for r in rollup_burns(spark.createDataFrame(rows, schema)).collect()}
    a = out[None]
    assert (a.sum_permit, a.sum_request, a.max_request, a.sum_complete, a.entity, a.acre_planned) == \
        (0.0, 100.0, 60.0, 10.0, None, 60.0)
    b = out["1"]
    assert (b.sum_permit, b.entity, b.acre_planned) == (10.0, "C", 10.0)


def test_scope_keeps_null_type_and_drops_yard_waste(spark):
    schema = ("state string, source_id string, burn_date date, acres_requested double, acres_permitted double, "
              "acres_completed double, pile_volume double, burn_name string, burntype_reported string, "
              "entity_requesting string, lat_permit double, lon_permit double, burn_status string")
    d = dt.date(2018, 5, 1)
    rows = [("UT", None, d, None, None, -3.0, None, "x", None, "E", -40.0, 111.0, "Complete"),
            ("ID", None, d, None, None, 1.0, None, "x", "Yard Waste", "E", 44.0, -116.0, "Complete"),
            ("ID", None, d, None, None, 1.0, None, "x", "Field Burn", "E", 44.0, -116.0, "Complete"),
            ("ID", None, dt.date(2016, 1, 1), None, None, 1.0, None, "x", None, "E", 44.0, -116.0, "Complete"),
            ("ID", None, None, None, None, 1.0, None, "x", None, "E", 44.0, -116.0, "Complete")]
    cw = spark.createDataFrame(XWALK, "burntype_reported string, burntype_classified string")
    out = scope_records(spark.createDataFrame(rows, schema), cw).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.state, r.year, r.lat_permit, r.lon_permit, r.acres_completed, r.has_complete, r.has_permit) == \
        ("UT", 2018, 40.0, -111.0, 0.0, True, False)


def test_number_parsing_and_dates(spark):
    df = spark.createDataFrame([(" 27,562.50 ",), ("UNK",), ("N/A",), ("-4",), (".5",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [27562.5, None, None, -4.0, 0.5, None, None]
    dates = spark.createDataFrame([("05/06/2019",), ("5/13/2019",), ("13/05/2019",), ("2/30/2020",)], "t string")
    got = [r[0] for r in dates.select(parse_dmy_then_mdy("t")).collect()]
    assert got == [dt.date(2019, 6, 5), dt.date(2019, 5, 13), dt.date(2019, 5, 13), None]


def test_backdate_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29),), (dt.date(2021, 3, 1),)], "d date")
    assert [r[0] for r in df.select(backdate(F.col("d"))).collect()] == [dt.date(2019, 2, 28), dt.date(2020, 3, 1)]


def test_footprint_radius_checks(spark):
    rows = [("Pile", None, None, None), ("Broadcast", 0.0, 0.0, 0.0), ("Unknown", 5000.0, None, None),
            ("Yard waste", None, None, None), ("Pile", -2.0, 3.0, None)]
    df = spark.createDataFrame(rows, "c string, done double, permit double, req double")
    area = footprint_acres(F.col("done"), F.col("permit"), F.col("req"), burn_class=F.col("c"))
    got = [(r[0], r[1]) for r in df.select(area.alias("a"), radius_from_acres(area)).collect()]
    assert got[0][0] == 0.5 and round(got[0][1], 3) == 25.379
    assert got[1][0] == 10.0 and round(got[1][1], 3) == 113.497
    assert got[2][0] == 1000.0 and round(got[2][1], 3) == 1134.969
    assert got[3] == (None, None)
    assert got[4][0] == 3.0


def test_projection_checks(spark):
    df = spark.createDataFrame([(-96.0, 23.0), (-123.1226, 43.0391)], "lon double, lat double")
    x, y = project_columns("lon", "lat")
    got = df.select(x, y).collect()
    assert abs(got[0][0]) < 1e-6 and abs(got[0][1]) < 1e-6
    assert round(got[1][0], 2) == -2168403.25 and round(got[1][1], 2) == 2538620.35


def test_majority_value_ties_and_nulls(spark):
    rows = [(1, 2), (1, 2), (1, 5), (1, 5), (2, None), (2, None), (2, 5), (3, None), (3, 7)]
    out = {r[0]: r[1] for r in majority_value(spark.createDataFrame(rows, "k int, code int"), ["k"], "code").collect()}
    assert out == {1: 2, 2: None, 3: 7}


def test_reporting_completeness_nulls_zero_counts(spark):
    rows = [("ID", "Pile", 0.0, 0.0, 5.0, 0.0)] * 1330 + [("ID", "Pile", 0.0, 0.0, 0.0, 0.0)] * 337
    schema = ("state string, burntype_classified string, acres_permitted double, acres_requested double, "
              "acres_completed double, pile_volume double")
    r = reporting_completeness(spark.createDataFrame(rows, schema)).collect()[0]
    assert r.count_piles == 1667 and r.count_permits is None and r.per_permit is None
    assert math.isclose(r.per_complete, 100.0 * 1330 / 1667)


def test_assign_ids_dense_and_independent_of_partitioning(spark):
    rows = [(s, y, None if i % 3 == 0 else str(i), None, "Pile", None, float(i)) for i, (s, y) in
            enumerate([("WA", 2018), ("AZ", 2017), ("WA", 2017), ("AZ", 2017)] * 25)]
    schema = "state string, year int, source_id string, burn_name string, burntype_classified string, " \
             "lat_permit double, lon_permit double"
    df = spark.createDataFrame(rows, schema)
    a = {tuple(r[1:]): r[0] for r in assign_ids(df.repartition(7), BURN_KEY).select("id", *BURN_KEY).collect()}
    b = {tuple(r[1:]): r[0] for r in assign_ids(df.coalesce(1), BURN_KEY).select("id", *BURN_KEY).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(rows) + 1))
    first = min(a, key=a.get)
    assert first[0] == "AZ" and first[2] is None


def test_unknown_layout_fails_the_job(spark, small):
    import pytest
    from emberline.plans.adapters import harmonize_reports
    from emberline.sources.tables import read_table
    reports = read_table(spark, small, "agency_reports")
    odd = reports.limit(3).withColumn("layout", F.lit("XX_NEW"))
    with pytest.raises(Exception, match="no adapter for export layout: XX_NEW"):
        harmonize_reports(reports.unionByName(odd)).collect()


def test_kernel_density_matches_direct_sum(spark):
    import numpy as np
    from emberline.operators.aggregates import kernel_density
    rnd = np.random.default_rng(1)
    vals = [("A", float(v)) for v in rnd.gamma(2.0, 60.0, 400)] + [("B", 5.0), ("B", 5.0), ("B", 9.0)]
    df = spark.createDataFrame(vals, "s string, v double")
    out = {(r.s, r.grid_index): (r.x, r.density) for r in kernel_density(df, "v", "s", n_grid=64).collect()}
    for s in ("A", "B"):
        x = np.array([v for g, v in vals if g == s])
        q1, q3 = np.quantile(x, [0.25, 0.75])
        lo = min(x.std(ddof=1), (q3 - q1) / 1.34)
        h = 0.9 * (lo if lo > 0 else x.std(ddof=1)) * len(x) ** -0.2
        for i in (1, 20, 64):
            gx, d = out[(s, i)]
            want = np.exp(-0.5 * ((gx - x) / h) ** 2).sum() / (len(x) * h * np.sqrt(2 * np.pi))
            assert abs(d - want) <= max(1e-6, 0.01 * want)


def test_unprojection_round_trip(spark):
    from emberline.functions.geo import unproject_points
    pts = [(lon / 4.0, lat / 4.0) for lon in range(-125 * 4, -101 * 4, 7) for lat in range(30 * 4, 50 * 4, 5)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = project_columns("lon", "lat")
    back = unproject_points(df.select("lon", "lat", x.alias("x"), y.alias("y")))
    worst = back.select(F.max(F.greatest(F.abs(F.col("lon_back") - F.col("lon")),
                                         F.abs(F.col("lat_back") - F.col("lat"))))).first()[0]
    assert worst < 1e-9
