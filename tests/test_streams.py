"""Streams give the batch answer for any split of the feed, across restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline import jobs
from emberline.plans.reference_sql import CURRENT_REQUESTS
from emberline.session import work_dir
from emberline.sources.merge import LatestTable
from emberline.sources.tables import SCHEMAS, read_table
from emberline.streaming import feeds
from helpers import assert_same_rows, duck


def _land(spark, df, order: str, parts: int, folder: str) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order``, one folder per part, and return the folders."""
    ranked = df.withColumn("__part", F.ntile(parts).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order)))
    out = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _feed_from(spark, staged: list[str], landing: str, schema):
    for p in staged:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))
    return feeds.read_feed(spark, landing, schema, files_per_batch=1)


def test_request_stream_survives_restart_and_replay(spark, small):
    requests = read_table(spark, small, "burn_requests")
    work = tempfile.mkdtemp(prefix="feed-")
    staged = _land(spark, requests, "updated_at", 5, os.path.join(work, "staged"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    target = os.path.join(work, "state")
    schema = SCHEMAS["burn_requests"]
    feeds.stream_request_revisions(spark, _feed_from(spark, staged[:2], landing, schema), target)
    state = feeds.stream_request_revisions(spark, _feed_from(spark, staged[2:], landing, schema), target)
    # Replaying a merged batch changes nothing.
    state.merge(spark.read.parquet(staged[0]), 0)
    want = duck(small).execute(CURRENT_REQUESTS).fetchall()
    got = [tuple(r) for r in state.current().select(*schema.fieldNames()).collect()]
    assert_same_rows(got, want)
    daily = duck(small).execute(f"""
        SELECT state, CAST(try_strptime(TRIM(post_burn_date), '%m/%d/%Y') AS DATE) AS burn_day, count(*),
               sum(post_burn_area)
        FROM ({CURRENT_REQUESTS}) WHERE post_burn_area IS NOT NULL
          AND regexp_full_match(TRIM(post_burn_date), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
          AND try_strptime(TRIM(post_burn_date), '%m/%d/%Y') IS NOT NULL
        GROUP BY ALL""").fetchall()
    assert_same_rows([tuple(r) for r in state.daily().collect()], daily)


def test_load_counts_stream_matches_batch_definition(spark, small):
    reports = read_table(spark, small, "agency_reports")
    work = tempfile.mkdtemp(prefix="loads-")
    staged = _land(spark, reports, "loaded_at", 4, os.path.join(work, "staged"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    counter = feeds.stream_report_load_counts(spark, _feed_from(spark, staged, landing, SCHEMAS["agency_reports"]),
                                              os.path.join(work, "counts"))
    want = duck(small).execute("""
        WITH r AS (SELECT layout, source_file, line_no, loaded_at,
                          row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at) AS k
                   FROM agency_reports)
        SELECT layout, CAST(loaded_at AS DATE) AS load_day, count(*) AS rows,
               count(*) FILTER (WHERE k = 1) AS new_lines, count(*) FILTER (WHERE k > 1) AS reloads
        FROM r GROUP BY ALL""").fetchall()
    assert_same_rows([tuple(r) for r in counter.counts().collect()], want)


def test_deliveries_stream_keeps_latest_line(spark, small):
    reports = read_table(spark, small, "agency_reports")
    work = tempfile.mkdtemp(prefix="deliv-")
    staged = _land(spark, reports, "loaded_at", 3, os.path.join(work, "staged"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table = feeds.load_report_deliveries(spark, _feed_from(spark, staged, landing, SCHEMAS["agency_reports"]),
                                         os.path.join(work, "lines"))
    got = table.read()
    assert got.count() == reports.select("source_file", "line_no").distinct().count()
    latest = reports.groupBy("source_file", "line_no").agg(F.max("loaded_at").alias("m"))
    bad = got.join(latest, ["source_file", "line_no"]).filter(F.col("loaded_at") != F.col("m")).count()
    assert bad == 0


REQUEST = "request_id long, revision int, state string, post_burn_date string, post_burn_area double"


def test_a_request_has_one_row_when_its_state_changes(spark):
    state = feeds.RequestState(spark, os.path.join(tempfile.mkdtemp(prefix="moved-"), "requests"), StructType.fromDDL(REQUEST))
    assert state.current().count() == 0 and state.daily().count() == 0
    state.merge(spark.createDataFrame([(1, 0, "UT", "1/2/2020", 10.0), (2, 0, "UT", None, None)], REQUEST), 0)
    assert [(r.state, r.acres) for r in state.daily().collect()] == [("UT", 10.0)]
    # A later revision moves the request and clears its acres; the batch has the number of an earlier one.
    state.merge(spark.createDataFrame([(1, 1, "WA", None, None)], REQUEST), 0)
    assert {(r.request_id, r.state) for r in state.current().collect()} == {(1, "WA"), (2, "UT")}
    assert state.daily().count() == 0


def test_table_is_written_whole_now_and_then_and_skips_unfinished_folders(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="whole-"), "t")
    table = LatestTable(spark, path, StructType.fromDDL("k long, v long"), ["k"], "v", whole_every=3)
    for n in range(7):
        table.merge(spark.createDataFrame([(n % 2, n), (9, -n)], "k long, v long"))
    os.makedirs(os.path.join(path, "000000099-batch"))
    assert {tuple(r) for r in table.read().collect()} == {(0, 6), (1, 5), (9, 0)}
    assert sum(name.endswith("-whole") for name in os.listdir(path)) == 2
    table.merge(spark.createDataFrame([(1, 8)], "k long, v long"))
    assert {tuple(r) for r in table.read().collect()} == {(0, 6), (1, 8), (9, 0)}


def test_registered_stream_job_resumes_in_a_lasting_folder(spark, small):
    work = tempfile.mkdtemp(prefix="lasting-")
    rows = read_table(spark, small, "burn_requests")
    landing = os.path.join(work, "burn_requests.parquet")
    spark.conf.set("emberline.state.dir", os.path.join(work, "state"))
    try:
        rows.filter("request_id % 2 = 0").write.parquet(landing)
        first = jobs.stream_request_revisions(spark, work).count()
        rows.filter("request_id % 2 = 1").write.mode("append").parquet(landing)
        second = jobs.stream_request_revisions(spark, work).count()
    finally:
        spark.conf.unset("emberline.state.dir")
    assert first == rows.filter("request_id % 2 = 0").select("request_id").distinct().count()
    assert second == rows.select("request_id").distinct().count()


def test_a_table_of_one_batch_is_read_as_it_is(spark):
    table = LatestTable(spark, work_dir(spark, "one-batch"), StructType.fromDDL("k long, v long, part string"), ["k"], "v", partition_by=["part"])
    table.merge(spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "a")], "k long, v long, part string"))
    assert "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in table.read().collect()} == {(1, 2, "b"), (2, 1, "a")}
    table.merge(spark.createDataFrame([(2, 3, "b")], "k long, v long, part string"))
    assert {tuple(r) for r in table.read().collect()} == {(1, 2, "b"), (2, 3, "b")}
