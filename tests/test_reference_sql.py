"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from emberline import jobs
from emberline.plans.reference_sql import REFERENCE_SQL
from helpers import assert_same_rows, duck

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small, name):
    want = duck(small).execute(REFERENCE_SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, small).collect()]
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", ["adapt_az", "adapt_co", "adapt_or", "adapt_wy", "type_report_lines",
                                  "load_report_deliveries", "classify_burn_type", "upsert_request_revisions"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    want = duck(odd).execute(REFERENCE_SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, odd).collect()]
    assert_same_rows(got, want)
