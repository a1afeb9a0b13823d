"""Connected components of long chains, and requests and lines whose latest row moves elsewhere."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from emberline.operators.aggregates import histogram
from emberline.operators.graph import connected_components
from emberline.plans import requests as R
from emberline.sources.tables import SCHEMAS


@pytest.mark.parametrize("order", ["falling", "random"])
def test_a_chain_of_a_thousand_is_one_component(spark, order):
    ids = list(range(1000, 0, -1))
    if order == "random":
        random.Random(5).shuffle(ids)
    nodes = spark.createDataFrame([(i,) for i in [*ids, 2000]], "id long")
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    rows = connected_components(nodes, links).groupBy("component").count().collect()
    assert {(r[0], r[1]) for r in rows} == {(1, 1000), (2000, 1)}


def test_a_request_that_moves_counts_only_where_it_is_now(spark):
    schema = SCHEMAS["burn_requests"]
    base = dict.fromkeys(schema.names) | {"request_id": 1, "permit_number": "P1", "planned_ignition_date": "2020-05-01"}
    rows = [base | {"revision": n, "state": s, "updated_at": datetime.datetime(2020, 5, 1 + n)} for n, s in ((0, "WA"), (1, "UT"))]
    requests = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)
    assert R.sequence_requests(requests).count() == 0
    assert R.current_requests(requests).filter(F.col("state") == "UT").count() == 1


def test_the_lowest_value_opens_the_lowest_bin(spark):
    rows = histogram(spark.createDataFrame([(float(v),) for v in range(1, 20)], "v double"), "v", bins=10).collect()
    assert sum(r["count"] for r in rows) == 19
    assert min(r.bin_low for r in rows) == 1.0
