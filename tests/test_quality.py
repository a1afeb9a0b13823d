"""Unreadable export values and reburn intervals, on small rows made up here."""

from __future__ import annotations

import datetime

from emberline.plans.enrich import reburn_intervals
from emberline.plans.quarantine import rejected_report_values
from emberline.sources.tables import SCHEMAS


def test_values_that_no_rule_reads(spark):
    names = SCHEMAS["agency_reports"].fieldNames()

    def line(no, layout, **values):
        row = {"state": "XX", "layout": layout, "source_file": "f", "line_no": no, "loaded_at": datetime.datetime(2020, 1, no), **values}
        return tuple(row.get(c) for c in names)

    rows = [line(1, "CA", burn_date="13/45/2020", acres_burned=" 1,200 ", tons="None", latitude=" 40N", longitude="-120"),
            line(2, "AZ", burn_date="1/2/2020", location="(33;x)", latitude="junk", acres_requested="UNK"),
            line(3, "CO_PLSS", burn_date="whenever", report_year=2019, pile_volume="lots "),
            line(4, "OR_SHEET", burn_date="NA", acres_burned="Acres", location="T1 R2 / 44.1 -120.5"),
            line(5, "WY_2022", burn_date="", acres_permitted="-3", latitude="N/A")]
    found = rejected_report_values(spark.createDataFrame(rows, SCHEMAS["agency_reports"])).collect()
    assert sorted((r.line_no, r.field, r.value) for r in found) == [
        (1, "burn_date", "13/45/2020"), (1, "latitude", " 40N"), (2, "location", "(33;x)"), (3, "pile_volume", "lots "), (4, "acres_burned", "Acres")]


def test_years_between_overlapping_burns(spark):
    rows = [(1, "UT", 2017, 40.0, 100.0), (2, "ID", 2019, 40.0, 100.0), (3, "UT", 2019, 40.001, 100.0), (4, "UT", 2022, 40.02, 5000.0),
            (5, "UT", 2022, 41.0, 5.0), (6, "UT", 2022, 40.0, 0.0)]
    burns = spark.createDataFrame([(i, s, y, "Broadcast", lat, -112.0, done) for i, s, y, lat, done in rows],
                                  "id long, state string, year int, burntype_classified string, lat_permit double, lon_permit double, sum_complete double")
    # the fourth lies 2.2 km north: its radius is 1,135 m and those of the others 359 m
    assert {r.id: tuple(r)[3:] for r in reburn_intervals(burns).collect()} == {
        1: (0, None, None), 2: (1, 2017, 2), 3: (1, 2017, 2), 4: (0, None, None), 5: (0, None, None)}
