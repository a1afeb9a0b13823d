"""Exact quantiles and box-plot figures against numpy, on small rows made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from emberline.operators.aggregates import box_stats, counted_values, quantiles, summary_stats


@pytest.fixture(scope="module")
def values():
    rng = random.Random(2)
    groups = {"one": [3.5], "two": [1.0, 2.0], "same": [7.0] * 50, None: [rng.random() for _ in range(301)],
              "ties": [float(rng.randint(0, 9)) for _ in range(2000)], "far": [*map(float, range(20)), 900.0, -900.0]}
    return groups


@pytest.fixture(scope="module")
def table(spark, values):
    rows = [(g, v) for g, vs in values.items() for v in [*vs, None]] + [("empty", None)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "g string, size double")


def test_quantiles_equal_numpy(table, values):
    shares = {"a": 0.0, "b": 0.1, "c": 0.25, "d": 0.5, "e": 0.9, "f": 1.0}
    found = {r.g: r for r in quantiles(counted_values(table, "size", ["g"]), ["g"], shares).collect()}
    assert set(found) == set(values)
    for g, vs in values.items():
        assert found[g].rows == len(vs)
        assert [found[g][c] for c in shares] == pytest.approx(np.quantile(vs, list(shares.values())))


def test_no_task_counts_a_whole_group(spark, table):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put so few rows together
    try:
        laid = counted_values(table.filter("g is null"), "size", ["g"])
        assert max(len(p) for p in laid.rdd.glom().collect()) < 0.5 * 301
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_summary_and_box_figures(table, values):
    stats = {r.g: r for r in summary_stats(table, "size", ["g"]).collect()}
    box = {r.g: r for r in box_stats(table, "size", ["g"], (-900.0, 899.0)).collect()}
    for g, vs in values.items():
        assert (stats[g].n, stats[g].min, stats[g].max) == (len(vs), min(vs), max(vs))
        assert (stats[g].median, stats[g].mean) == pytest.approx((np.median(vs), np.mean(vs)))
        vs = [v for v in vs if v < 899]
        q1, q2, q3 = np.quantile(vs, [0.25, 0.5, 0.75])
        inside = [v for v in vs if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
        assert (box[g].n, box[g].lower, box[g].upper, box[g].outliers) == (len(vs), min(inside), max(inside), len(vs) - len(inside))
        assert (box[g].q1, box[g].median, box[g].q3) == pytest.approx((q1, q2, q3))
