"""Comparisons between sources, on small rows made up here."""

from __future__ import annotations

import os

from emberline.plans.enrich import compare_trust_burns
from emberline.plans.requests import coordinate_agreement
from emberline.session import work_dir
from emberline.sources.merge import LatestTable
from emberline.sources.tables import SCHEMAS


def test_latitudes_agree_only_if_equal(spark):
    permits = spark.createDataFrame([(n, *[None] * 6, place, None, None) for n, place in (
        ("1", "47.12341, -120.5"), ("2", "47.12341, -120.5"), ("3", "47, -120"), ("4", None))], SCHEMAS["burn_permits"])
    requests = spark.createDataFrame([(i, 0, None, "WA", n, *[None] * 8, lat, None, None) for i, (n, lat) in enumerate((
        ("1", 47.12341), ("2", 47.12342), ("3", None), ("4", 47.0)))], SCHEMAS["burn_requests"])
    assert {tuple(r) for r in coordinate_agreement(permits, requests).collect()} == {("equal", 1), ("different", 1), ("unknown", 2)}


def test_trust_burns_that_look_alike_are_kept(spark):
    place = "state string, burn_date date, burn_name string, lat_permit double, lon_permit double"
    trust = spark.createDataFrame([("UT", None, "North", 40.0, -111.0, acres) for acres in (1.0, 2.0)], f"{place}, acres_completed double")
    records = spark.createDataFrame([("UT", None, "Ridge", 40.005, -111.0, "7")] * 2, f"{place}, source_id string")
    found = compare_trust_burns(trust, records).collect()
    assert [r.source_id for r in found] == ["7", "7"] and 500 < found[0].distance_m < 600


def test_keyed_table_is_split_by_state(spark):
    schema = "id long, state string, at int"
    table = LatestTable(spark, work_dir(spark, "split"), spark.createDataFrame([], schema).schema, ["id"], "at", partition_by=["state"])
    table.merge(spark.createDataFrame([(1, "UT", 1), (2, "ID", 1)], schema))
    table.merge(spark.createDataFrame([(1, "WY", 2)], schema))
    assert {tuple(r) for r in table.read().collect()} == {(1, "WY", 2), (2, "ID", 1)}
    assert {f for f in os.listdir(f"{table.path}/000000001-batch") if "=" in f} == {"state=UT", "state=ID"}
