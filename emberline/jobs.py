"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs with their declared schemas and returns the
result as a DataFrame; jobs that maintain tables write them under the
session's shared folder (``spark.checkpoint.dir``) first.  The functions
here only wire tables to the library; the work is in ``plans``,
``operators`` and ``streaming``.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.plans import adapters, audits, corrections, enrich, lines, quarantine, release, reports, requests
from emberline.plans.database import build_burns, burn_changes, count_sign_repairs, repair_and_classify
from emberline.plans.harmonize import harmonize_agency_reports as _harmonize
from emberline.plans.harmonize import store_by_layout, write_by_state
from emberline.plans.lines import current_lines
from emberline.plans.predict import predict_unknown_burn_type as _predict
from emberline.session import checkpoint, kept, state_dir, work_dir
from emberline.sources.merge import LatestTable
from emberline.sources.tables import SCHEMAS, read_table, table_path
from emberline.streaming import feeds

log = logging.getLogger(__name__)

DELIVERY_COLUMNS = lines.DELIVERY_COLUMNS
REQUEST_STREAM_COLUMNS = ["request_id", "revision", "updated_at", "state", "permit_number", "post_burn_date",
                          "post_burn_area", "proposed_burn_area"]


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---- source adapters ----------------------------------------------------------------

def _adapter(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spec = adapters.adapter_specs()[name]
    rows = adapters.adapter_rows(_t(spark, folder, "agency_reports"), spec, _t(spark, folder, "legal_descriptions"),
                                 _t(spark, folder, "agency_groups"))
    return adapters.adapt(rows, spec)


def adapt_az(spark: SparkSession, folder: str) -> DataFrame:
    return _adapter(spark, folder, "adapt_az")


def adapt_ca(spark: SparkSession, folder: str) -> DataFrame:
    return _adapter(spark, folder, "adapt_ca")


def adapt_co(spark: SparkSession, folder: str) -> DataFrame:
    return _adapter(spark, folder, "adapt_co")


def adapt_id_permits(spark: SparkSession, folder: str) -> DataFrame:
    return _adapter(spark, folder, "adapt_id_permits")


def adapt_id_airshed(spark: SparkSession, folder: str) -> DataFrame:
    return _adapter(spark, folder, "adapt_id_airshed")


def adapt_mt(spark: SparkSession, folder: str) -> DataFrame:
    return _adapter(spark, folder, "adapt_mt")


def adapt_nm(spark: SparkSession, folder: str) -> DataFrame:
    return _adapter(spark, folder, "adapt_nm")


def adapt_nv(spark: SparkSession, folder: str) -> DataFrame:
    return _adapter(spark, folder, "adapt_nv")


def adapt_or(spark: SparkSession, folder: str) -> DataFrame:
    return _adapter(spark, folder, "adapt_or")


def adapt_ut(spark: SparkSession, folder: str) -> DataFrame:
    return _adapter(spark, folder, "adapt_ut")


def adapt_wy(spark: SparkSession, folder: str) -> DataFrame:
    return _adapter(spark, folder, "adapt_wy")


def adapt_land_trust(spark: SparkSession, folder: str) -> DataFrame:
    return adapters.adapt_land_trust(_t(spark, folder, "trust_burns"))


# ---- harmonised permits and the burn database --------------------------------------

def _exports(spark: SparkSession, folder: str) -> DataFrame:
    """The export table stored by layout, for jobs that run all adapters."""
    return store_by_layout(_t(spark, folder, "agency_reports"), work_dir(spark, "exports-by-layout"))


def harmonized_plan(spark: SparkSession, folder: str, exports: DataFrame | None = None) -> DataFrame:
    """The harmonised permit table as a lazy plan, from the whole export table or some rows of it."""
    return _harmonize(_exports(spark, folder) if exports is None else exports, _t(spark, folder, "legal_descriptions"),
                      _t(spark, folder, "agency_groups"), _t(spark, folder, "burn_permits"),
                      _t(spark, folder, "burn_requests"))


def harmonized(spark: SparkSession, folder: str) -> DataFrame:
    """The harmonised permit table, materialised in the shared folder.

    Jobs read it more than once (points and the join back, both sides of
    an audit), so it is computed once per job rather than once per use.
    """
    return kept(harmonized_plan(spark, folder), "harmonized")


def harmonize_agency_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the harmonised permit table, write it partitioned by state, return it."""
    return write_by_state(harmonized_plan(spark, folder), work_dir(spark, "permits"))


def burn_database(spark: SparkSession, folder: str) -> DataFrame:
    """The unique-burn table, materialised once for the job that uses it."""
    return kept(build_burns(harmonized_plan(spark, folder), _t(spark, folder, "burntype_crosswalk")), "burn-database")


def build_burn_database(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the burn table; record how many rows had a coordinate sign repaired."""
    out = work_dir(spark, "burns")
    permits = write_by_state(harmonized_plan(spark, folder), os.path.join(out, "permits"))
    burns = build_burns(permits, _t(spark, folder, "burntype_crosswalk"))
    burns.write.mode("overwrite").parquet(os.path.join(out, "burns"))
    repaired = count_sign_repairs(permits).first()[0]
    log.info("burn database: %d permit rows had a coordinate sign repaired", repaired)
    spark.createDataFrame([(int(repaired),)], "sign_repaired long").coalesce(1).write.mode("overwrite").json(
        os.path.join(out, "metrics"))
    return spark.read.parquet(os.path.join(out, "burns"))


def burn_database_changes(spark: SparkSession, folder: str, released: str = "2023-01-01") -> DataFrame:
    """Burns added, removed or changed by the exports loaded since the release of a given date."""
    crosswalk, exports = _t(spark, folder, "burntype_crosswalk"), _exports(spark, folder)
    known = exports.filter(F.col("loaded_at") < F.lit(released).cast("timestamp_ntz"))
    return burn_changes(build_burns(harmonized_plan(spark, folder, known), crosswalk),
                        build_burns(harmonized_plan(spark, folder, exports), crosswalk))


def coordinate_sign_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, harmonised rows whose coordinate signs the burn database repairs."""
    from emberline.plans.database import sign_repairs_by_state
    return sign_repairs_by_state(harmonized_plan(spark, folder))


def burn_type_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return audits.burn_type_frequency(harmonized_plan(spark, folder), _t(spark, folder, "burntype_crosswalk"))


def report_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_audit(harmonized_plan(spark, folder))


def id_residential_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    return audits.id_residential_exclusion(adapt_id_permits(spark, folder))


def broadcast_acres_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.planned_vs_completed(burn_database(spark, folder))


# ---- Washington permits and requests -------------------------------------------------

def upsert_request_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the request table into a current-state table keyed by request id."""
    table = LatestTable(spark, state_dir(spark, "requests"), SCHEMAS["burn_requests"], ["request_id"], "revision")
    table.merge(_t(spark, folder, "burn_requests"))
    return table.read()


def merge_wa_permits_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Washington permit records, written as a table and returned."""
    df = requests.merge_wa_permits_requests(_t(spark, folder, "burn_permits"), _t(spark, folder, "burn_requests"))
    path = work_dir(spark, "wa_permits")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def permit_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return requests.permit_key_coverage(_t(spark, folder, "burn_permits"), _t(spark, folder, "burn_requests"))


def permit_balance(spark: SparkSession, folder: str) -> DataFrame:
    return requests.permit_balance(_t(spark, folder, "burn_permits"), _t(spark, folder, "burn_requests"))


def coordinate_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return requests.coordinate_agreement(_t(spark, folder, "burn_permits"), _t(spark, folder, "burn_requests"))


def sequence_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.sequence_requests(_t(spark, folder, "burn_requests"))


def backdate_permit_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return requests.backdate_permit_expiry(_t(spark, folder, "burn_permits"))


def match_ut_reports_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.match_ut_reports_requests(_t(spark, folder, "agency_reports"), _t(spark, folder, "burn_requests"))


def reconcile_ut_burns(spark: SparkSession, folder: str) -> DataFrame:
    return requests.reconcile_ut_burns(adapt_ut(spark, folder), _t(spark, folder, "burn_requests"))


# ---- export lines --------------------------------------------------------------------

def load_report_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the export loads into the current-lines table (restartable) and return it."""
    feed = feeds.read_feed(spark, table_path(folder, "agency_reports"), SCHEMAS["agency_reports"])
    table = feeds.load_report_deliveries(spark, feed)
    return table.read().select(*DELIVERY_COLUMNS)


def type_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.type_report_lines(_t(spark, folder, "agency_reports"))


def rejected_report_values(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export values that can't be read to a quarantine table and return it."""
    path = work_dir(spark, "rejected_values")
    quarantine.rejected_report_values(_t(spark, folder, "agency_reports")).write.parquet(path)
    return spark.read.parquet(path)


def repair_coordinate_signs(spark: SparkSession, folder: str) -> DataFrame:
    return lines.repair_coordinate_signs(type_report_lines(spark, folder))


def corrected_coordinates(lines_: DataFrame, listed: DataFrame) -> DataFrame:
    """Write Wyoming lines with their locations corrected and return every change."""
    path = work_dir(lines_.sparkSession, "corrected_lines")
    corrections.correct_coordinates(lines_, corrections.wyoming_rules(lines_.sparkSession), listed).write.parquet(path)
    return corrections.coordinate_changes(lines_.sparkSession.read.parquet(path))


def wy_coordinate_repair(spark: SparkSession, folder: str) -> DataFrame:
    return lines.wy_coordinate_repair(type_report_lines(spark, folder))


def project_report_points(spark: SparkSession, folder: str) -> DataFrame:
    return lines.project_report_points(repair_coordinate_signs(spark, folder))


def unproject_points(spark: SparkSession, folder: str) -> DataFrame:
    return lines.unproject_report_points(project_report_points(spark, folder))


def or_detail_rows(spark: SparkSession, folder: str) -> DataFrame:
    return lines.or_detail_rows(_t(spark, folder, "agency_reports"))


def or_total_check(spark: SparkSession, folder: str) -> DataFrame:
    return lines.or_total_check(_t(spark, folder, "agency_reports"))


def classify_burn_type(spark: SparkSession, folder: str) -> DataFrame:
    return lines.classify_report_lines(_t(spark, folder, "agency_reports"), _t(spark, folder, "burntype_crosswalk"))


def burn_name_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return lines.burn_name_keywords(_t(spark, folder, "agency_reports"))


def first_legal_description(spark: SparkSession, folder: str) -> DataFrame:
    from emberline.operators.relational import first_per_key
    legal = _t(spark, folder, "legal_descriptions")
    return first_per_key(legal, ["agency_group", "short_permit_num"], "line_no")


def empty_columns_by_layout(spark: SparkSession, folder: str) -> DataFrame:
    return lines.empty_columns_by_layout(_t(spark, folder, "agency_reports"))


def layout_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return lines.layout_column_profile(_t(spark, folder, "agency_reports"))


def distinct_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return lines.distinct_report_rows(_t(spark, folder, "agency_reports"))


def approx_burn_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_burn_size_quantiles(type_report_lines(spark, folder))


def approx_distinct_burn_names(spark: SparkSession, folder: str) -> DataFrame:
    cur = current_lines(_t(spark, folder, "agency_reports"), "state", "layout", "burn_date", "report_year", "burn_name", "agency")
    return audits.approx_distinct_burn_names(cur.select("state", lines.line_date().alias("burn_date"), "burn_name", "agency"))


# ---- spatial -------------------------------------------------------------------------

def prepare_state_polygons(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.prepare_state_polygons(_t(spark, folder, "land_polygons"))


def clip_burns_to_region(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.clip_burns_to_region(burn_database(spark, folder), _t(spark, folder, "land_polygons"))


def overlay_manager_polygons(spark: SparkSession, folder: str) -> DataFrame:
    polygons = _t(spark, folder, "land_polygons")
    clipped = enrich.clip_burns_to_region(burn_database(spark, folder), polygons)
    return enrich.overlay_manager_polygons(clipped, polygons)


def points_outside_state(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.points_outside_state(harmonized(spark, folder), _t(spark, folder, "land_polygons"))


def coordinate_audit(spark: SparkSession, folder: str) -> DataFrame:
    lat, lon = lines.line_coordinates()
    pts = current_lines(_t(spark, folder, "agency_reports"), "state", "layout", "record_id", "latitude", "longitude", "location").select(
        "source_file", "line_no", "state", "record_id", lat.alias("lat"), lon.alias("lon"))
    return enrich.coordinate_audit(pts, _t(spark, folder, "land_polygons"))


def trust_footprints(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.trust_footprints(adapt_land_trust(spark, folder))


def footprint_cells(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.cells_under_discs(trust_footprints(spark, folder), "trust_id", _t(spark, folder, "raster_grids"),
                                    _t(spark, folder, "cover_cells"))


def zonal_cover_majority(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.zonal_majority(footprint_cells(spark, folder), "trust_id", _t(spark, folder, "cover_legend"))


def classify_trust_land(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.classify_trust_land(trust_footprints(spark, folder), zonal_cover_majority(spark, folder))


def enriched_burns(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_burns(burn_database(spark, folder), _t(spark, folder, "land_polygons"),
                               _t(spark, folder, "raster_grids"), _t(spark, folder, "cover_cells"),
                               _t(spark, folder, "cover_legend"))


def enrich_burns(spark: SparkSession, folder: str) -> DataFrame:
    """Build the enriched burn table, write it, return it."""
    path = work_dir(spark, "enriched_burns")
    enriched_burns(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def enriched_broadcast_acres(spark: SparkSession, folder: str) -> DataFrame:
    """Planned and completed broadcast acres per state over enriched burns (inside the region,
    agricultural burns removed), with region shares, as the published chart shows them."""
    return reports.planned_vs_completed(enriched_burns(spark, folder))


def published_burn_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.published_burn_totals(enriched_burns(spark, folder))


def published_burn_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.published_burn_sizes(checkpoint(enriched_burns(spark, folder)))


def reburn_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.reburn_intervals(enriched_burns(spark, folder))


def parcel_burn_history(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.parcel_burn_history(enriched_burns(spark, folder), _t(spark, folder, "land_polygons"))


def same_day_smoke(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.same_day_smoke(harmonized_plan(spark, folder), _t(spark, folder, "land_polygons"))


def state_reporting_overview(spark: SparkSession, folder: str) -> DataFrame:
    permits = harmonized(spark, folder)
    burns = build_burns(permits, _t(spark, folder, "burntype_crosswalk"))
    return reports.state_reporting_overview(permits, enrich.enrich_burns(
        burns, *[_t(spark, folder, t) for t in ("land_polygons", "raster_grids", "cover_cells", "cover_legend")]))


def publish_burn_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish permits, unique burns and located burns together; return what each state keeps from stage to stage."""
    tables = [_t(spark, folder, t) for t in ("burntype_crosswalk", "land_polygons", "raster_grids", "cover_cells", "cover_legend")]
    return release.publish(harmonized_plan(spark, folder), *tables, state_dir(spark, "releases"))


def ownership_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ownership_share(enriched_burns(spark, folder))


def manager_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.manager_breakdown(enriched_burns(spark, folder))


def map_features(spark: SparkSession, folder: str) -> DataFrame:
    return reports.map_features(enriched_burns(spark, folder))


def compare_trust_burns(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.compare_trust_burns(adapt_land_trust(spark, folder), harmonized(spark, folder))


def colocated_burn_groups(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.colocated_burn_groups(burn_database(spark, folder))


def predict_unknown_burn_type(spark: SparkSession, folder: str) -> DataFrame:
    records = repair_and_classify(harmonized(spark, folder), _t(spark, folder, "burntype_crosswalk"))
    return _predict(records)


# ---- streams -------------------------------------------------------------------------

def stream_request_revisions(spark: SparkSession, folder: str) -> DataFrame:
    feed = feeds.read_feed(spark, table_path(folder, "burn_requests"), SCHEMAS["burn_requests"])
    return feeds.stream_request_revisions(spark, feed).current().select(*REQUEST_STREAM_COLUMNS)


def stream_daily_post_burn_acres(spark: SparkSession, folder: str) -> DataFrame:
    feed = feeds.read_feed(spark, table_path(folder, "burn_requests"), SCHEMAS["burn_requests"])
    return feeds.stream_request_revisions(spark, feed).daily()


def stream_report_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    feed = feeds.read_feed(spark, table_path(folder, "agency_reports"), SCHEMAS["agency_reports"])
    return feeds.stream_report_load_counts(spark, feed).counts()
