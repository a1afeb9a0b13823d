"""Reports over enriched burns, releases compared, and planned against completed burns, on small rows made up here."""

from __future__ import annotations

from emberline.plans.database import BURN_COLUMNS, burn_changes
from emberline.plans.reports import manager_breakdown, published_burn_sizes, published_burn_totals
from emberline.plans.requests import reconcile_ut_burns

BURN = ("state string, year int, source_id string, burn_name string, burntype_classified string, lat_permit double, "
        "lon_permit double, sum_permit double, sum_request double, max_request double, sum_complete double, "
        "entity string, acre_planned double")


def burn(state, year, name, kind="Broadcast", permit=0.0, complete=0.0, entity=None):
    return (state, year, None, name, kind, 40.0, None, permit, 0.0, 0.0, complete, entity, permit)


def test_totals_over_years_and_states(spark):
    rows = [burn("UT", 2019, "a", permit=5.0), burn("UT", 2020, "b", complete=3.0), burn("ID", 2020, "c", permit=1.0, complete=2.0),
            burn("ID", 2020, "d", kind=None, permit=9.0)]
    found = {(r.state, r.year, r.burntype_classified): (r.burns, r.permitted, r.completed)
             for r in published_burn_totals(spark.createDataFrame(rows, BURN)).collect()}
    assert found[("Region", None, "Broadcast")] == (3, 6.0, 5.0)
    assert found[("Region", 2020, "Broadcast")] == (2, 1.0, 5.0)
    assert found[("UT", None, "Broadcast")] == (2, 5.0, 3.0)
    assert found[("ID", 2020, None)] == found[("Region", None, None)] == (1, 9.0, 0.0)
    assert len(found) == 3 + 2 + 2 + 1 + 4


def test_sizes_leave_out_burns_beyond_the_chart(spark):
    rows = [burn("UT", 2020, str(k), complete=float(v)) for k, v in enumerate([1, 2, 3, 4, 100, 5000])] + [burn("ID", 2020, "x", complete=2000.0)]
    found = {(r.state, r.measure): r for r in published_burn_sizes(spark.createDataFrame(rows, BURN)).collect()}
    ut = found[("UT", "completed")]
    assert (ut.burns, ut.median, ut.n, ut.q1, ut.q2, ut.q3, ut.lower, ut.upper, ut.outliers) == (6, 3.5, 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)
    far = found[("ID", "completed")]
    assert (far.burns, far.n, far.q1, far.outliers) == (1, 0, None, 0)
    assert found[("Region", "completed")].burns == 7 and len(found) == 3


def test_burns_that_differ_between_releases(spark):
    old = [burn("UT", 2020, None, permit=5.0), burn("UT", 2020, "gone"), burn("UT", 2020, "more", permit=1.0), burn("UT", 2020, "who", entity="x")]
    new = [burn("UT", 2020, None, permit=5.0 + 1e-12), burn("UT", 2020, "came"), burn("UT", 2020, "more", permit=2.0), burn("UT", 2020, "who")]
    found = burn_changes(spark.createDataFrame(old, BURN), spark.createDataFrame(new, BURN).select(*BURN_COLUMNS)).collect()
    assert {(r.burn_name, r.change, r.old_planned, r.new_planned) for r in found} == {
        ("gone", "removed", 0.0, None), ("came", "added", None, 0.0), ("more", "changed", 1.0, 2.0), ("who", "changed", 0.0, 0.0)}


def test_planned_against_completed_burns(spark):
    requests = spark.createDataFrame(
        [(1, 0, "UT", " North ", "2020-05-01", 4.0, 40.0, None), (2, 0, "UT", "North", "2020-06-01", 6.0, 40.0, None),
         (3, 0, "UT", "", "2020-06-01", None, 41.0, -111.0), (4, 0, "UT", "Moved", "2020-06-01", 1.0, 41.0, -111.0),
         (4, 1, "WA", "Moved", "2020-06-01", 1.0, 41.0, -111.0), (5, 0, "UT", "No date", "soon", 1.0, 41.0, -111.0)],
        "request_id long, revision int, state string, burn_name string, planned_ignition_date string, proposed_burn_area double, "
        "latitude double, longitude double")
    done = spark.sql("""select 'North' burn_name, date'2020-07-01' burn_date, 3D acres_completed, 40D lat_permit, cast(null as double) lon_permit
                        union all select 'North', date'2021-07-01', 2D, 40D, null""")
    found = {(r.burn_name, r.year): (r.match, r.requests, r.reports, r.planned_acres, r.completed_acres)
             for r in reconcile_ut_burns(done, requests).collect()}
    assert found == {("North", 2020): ("matched", 2, 1, 10.0, 3.0), (None, 2020): ("planned only", 1, 0, None, None),
                     ("North", 2021): ("completed only", 0, 1, None, 2.0)}


def test_managers_are_kept_apart_by_state(spark):
    rows = [(s, "Broadcast", 1.0, 2.0, "Federal", "Forest", "Forest") for s in ("UT", "ID", "ID")]
    df = spark.createDataFrame(rows, "state string, burntype_classified string, sum_complete double, acre_planned double, "
                                     "manager_type string, manager_name string, manager_fed string")
    found = {(r.state, r.level): r.burns for r in manager_breakdown(df).collect()}
    assert found[("ID", "manager_type")] == 2 and found[("UT", "manager_fed")] == 1
