"""Burn permits and requests: current request state, the Washington merge and its audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.text import (
    leading_number, parse_dmy, parse_timestamp_date, parse_ymd, split_pair_lenient)
from emberline.operators.relational import distinct_rows, latest_per_key, reconcile_join
from emberline.operators.windows import number_within
from emberline.plans.adapters import PERMIT_NAMES, PERMIT_TYPES

REQUEST_KEY = "request_id"
# Request columns that a permit record is made from.
PERMIT_FROM = ("state", "permit_number", "planned_ignition_date", "proposed_burn_area", "post_burn_area", "burn_type",
               "agency", "latitude", "longitude", "total_proposed_quantity")


def current_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per request: the greatest revision wins, whatever its arrival time.

    The result is the same for any split of the feed into batches.  With
    ``columns`` only those, the request's key and its revision are carried
    through the shuffle.
    """
    rows = requests.select(REQUEST_KEY, "revision", *columns) if columns else requests
    return latest_per_key(rows, [REQUEST_KEY], "revision")


def backdate(date: Column, years: int = 1) -> Column:
    """Same day and month ``years`` earlier; 29 February becomes 28 February."""
    return F.add_months(date, -12 * years)


def backdate_permit_expiry(permits: DataFrame) -> DataFrame:
    """Each permit's estimated issue date: expiry minus one year."""
    rows = permits.select("permit_number", "expiration_date").distinct()
    expiry = parse_dmy("expiration_date")
    return rows.select("permit_number", "expiration_date", expiry.alias("expiry"),
                       backdate(expiry).alias("issue_estimate"))


def _permit_side(permits: DataFrame) -> DataFrame:
    cols = [c for c in permits.columns if c != "list_name"]
    return distinct_rows(permits, cols).select(*[F.col(c).alias(f"p_{c}") for c in cols])


def _request_side(requests: DataFrame, state: str) -> DataFrame:
    cur = current_requests(requests, *PERMIT_FROM).filter(F.col("state") == state)
    return cur.select(*[F.col(c).alias(f"r_{c}") for c in cur.columns])


def wa_joined(permits: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct permits full-joined to current Washington requests on permit number."""
    p = _permit_side(permits)
    r = _request_side(requests, "WA")
    return p.join(r, p["p_permit_number"] == r["r_permit_number"], "full")


def wa_branch_rows(joined: DataFrame) -> DataFrame:
    """Permit-schema rows from the joined table, choosing fields by branch."""
    has_req = F.col("r_request_id").isNotNull()
    p_lat, p_lon = split_pair_lenient(F.trim(F.col("p_lat_long")), r"\s*,\s*")
    p_tons = leading_number("p_est_tonnage")
    completed = F.col("r_post_burn_area")

    def pick(with_req: Column | None, without: Column | None) -> Column:
        a = F.lit(None) if with_req is None else with_req
        b = F.lit(None) if without is None else without
        return F.when(has_req, a).otherwise(b)

    cols = {
        "source_id": F.coalesce(F.col("p_permit_number"), F.col("r_permit_number")),
        "burn_date": pick(parse_timestamp_date("r_planned_ignition_date"),
                          F.add_months(parse_dmy("p_expiration_date"), -12)),
        "acres_requested": pick(F.col("r_proposed_burn_area"), None),
        "acres_permitted": leading_number("p_harvest_acres"),
        "acres_completed": pick(completed, None),
        "burn_name": F.col("p_unit_name"),
        "burntype_reported": pick(F.col("r_burn_type"), F.col("p_burn_types")),
        "entity_requesting": pick(F.col("r_agency"), F.col("p_agency")),
        "lat_permit": pick(F.col("r_latitude"), p_lat),
        "lon_permit": pick(F.col("r_longitude"), p_lon),
        "legal_descrip": F.col("p_legal_description"),
        "tons": pick(F.col("r_total_proposed_quantity"), p_tons),
        "burn_status": pick(
            F.when(completed.isNull(), F.lit("Unknown")).when(completed == 0, F.lit("Incomplete"))
             .when(completed > 0, F.lit("Complete")),
            F.when(p_tons >= 100, F.lit("Incomplete")).otherwise(F.lit("Unknown"))),
    }
    wa_columns = [c for c in PERMIT_NAMES if c in cols]
    return joined.select(*[cols[c].cast(PERMIT_TYPES[c]).alias(c) for c in wa_columns])


def repair_wa_coordinates(df: DataFrame) -> DataFrame:
    """West-negative longitude, the 36-degree latitude typo, zeros to NULL."""
    lon = F.when(F.col("lon_permit") > 0, -F.col("lon_permit")).otherwise(F.col("lon_permit"))
    lat = F.when(F.col("lat_permit") > 60, F.col("lat_permit") - 36).otherwise(F.col("lat_permit"))
    return df.withColumns({"lat_permit": F.when(lat != 0, lat), "lon_permit": F.when(lon != 0, lon)})


def merge_wa_permits_requests(permits: DataFrame, requests: DataFrame) -> DataFrame:
    """Washington permit records: stacked permits joined with their current requests."""
    rows = wa_branch_rows(wa_joined(permits, requests)).distinct()
    return repair_wa_coordinates(rows)


def permit_key_coverage(permits: DataFrame, requests: DataFrame) -> DataFrame:
    """Permit numbers on each side of the permit-request join and after it.

    One full join of the two distinct key sets, then one aggregation of
    side flags; a NULL request permit number is an orphan.
    """
    p = permits.select(F.col("permit_number").alias("k")).distinct().withColumn("in_p", F.lit(True))
    r = (requests.filter(F.col("state") == "WA").select(F.col("permit_number").alias("k")).distinct()
         .withColumn("in_r", F.lit(True)))
    both = p.join(r, p["k"] == r["k"], "full").select(
        F.coalesce(F.col("in_p"), F.lit(False)).alias("in_p"),
        F.coalesce(F.col("in_r"), F.lit(False)).alias("in_r"))
    return both.agg(
        F.count_if(F.col("in_p")).alias("permits"), F.count_if(F.col("in_r")).alias("request_permits"),
        F.count(F.lit(1)).alias("joined"), F.count_if(F.col("in_p") & F.col("in_r")).alias("both"),
        F.count_if(F.col("in_r") & ~F.col("in_p")).alias("orphan_requests"),
        F.count_if(F.col("in_p") & ~F.col("in_r")).alias("permits_without_requests"))


def permit_balance(permits: DataFrame, requests: DataFrame) -> DataFrame:
    """Permitted acres against acres burned under each permit's requests."""
    rows = wa_branch_rows(wa_joined(permits, requests).filter(F.col("r_request_id").isNotNull()))
    c = F.col("acres_completed")
    agg = rows.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("requests"), F.max("acres_permitted").alias("permitted"),
        F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).alias("burned"))
    return agg.withColumn("balance", F.col("permitted") - F.col("burned"))


def coordinate_agreement(permits: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests whose latitude equals, differs from or cannot be compared with the permit's."""
    p = permits.distinct()
    p = p.select("permit_number",
                 split_pair_lenient(F.trim(F.col("lat_long")), r"\s*,\s*")[0].alias("p_lat"))
    r = current_requests(requests).filter(F.col("state") == "WA").select("permit_number", "latitude")
    pairs = r.join(p, "permit_number")
    a, b = F.col("p_lat"), F.col("latitude")
    label = (F.when(a.isNull() | b.isNull(), F.lit("unknown")).when(a == b, F.lit("equal"))
              .otherwise(F.lit("different")))
    return pairs.groupBy(label.alias("agreement")).agg(F.count(F.lit(1)).alias("pairs"))


def sequence_requests(requests: DataFrame) -> DataFrame:
    """Each Washington permit's requests in planned-date order with permit totals.

    Numbering is distributed (:func:`number_within`), so a permit with a
    very large number of requests is spread over several tasks; the permit
    totals are a plain aggregation joined back on the permit number.
    """
    cur = current_requests(requests).filter(F.col("state") == "WA").filter(F.col("permit_number").isNotNull())
    rows = cur.select("permit_number", "request_id",
                      parse_timestamp_date("planned_ignition_date").alias("planned"), "proposed_burn_area")
    numbered = number_within(rows, ["permit_number"], [F.col("planned").asc_nulls_last(), F.col("request_id").asc()])
    totals = rows.groupBy("permit_number").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("proposed_burn_area").alias("total_proposed"),
        F.min("planned").alias("__first"))
    out = numbered.join(totals, "permit_number")
    return out.select("permit_number", "request_id", "planned", F.col("seq").cast("int").alias("seq"),
                      "n_requests", "total_proposed",
                      F.datediff(F.col("planned"), F.col("__first")).cast("int").alias("day_span"))


def match_ut_reports_requests(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Utah emission reports left-joined to requests on name, place and year."""
    from emberline.functions.text import parse_number
    rep = reports.filter(F.col("layout") == "UT").withColumn("__d", parse_ymd("burn_date")).filter(
        F.col("__d").isNotNull())
    rep = rep.select(F.col("burn_name").alias("name"), F.col("__d").alias("burn_date"), "agency", "unit",
                     "acres_burned", parse_number("latitude").alias("lat"),
                     parse_number("longitude").alias("lng"), F.year("__d").alias("__year"))
    req = current_requests(requests).filter(F.col("state") == "UT")
    start = parse_timestamp_date("planned_ignition_date")
    start = F.coalesce(start, parse_ymd("planned_ignition_date"))
    req = req.select(F.col("burn_name").alias("__r_name"), F.col("latitude").alias("__r_lat"),
                     F.col("longitude").alias("__r_lng"), "request_id", start.alias("start_date"),
                     F.col("proposed_burn_area").alias("request_acres"), F.col("burn_type").alias("request_type"))
    req = req.withColumn("__r_year", F.year("start_date"))
    cond = (rep["name"].eqNullSafe(req["__r_name"]) & rep["lat"].eqNullSafe(req["__r_lat"])
            & rep["lng"].eqNullSafe(req["__r_lng"]) & rep["__year"].eqNullSafe(req["__r_year"]))
    out = rep.join(req, cond, "left").select(
        "name", "burn_date", "agency", "unit", "acres_burned", "lat", "lng", "request_id", "start_date",
        "request_acres", "request_type")
    return out.distinct()


def reconcile_ut_burns(completed: DataFrame, requests: DataFrame) -> DataFrame:
    """Utah's burns by name, place and year: only planned, only completed, or matched.

    ``completed`` has permit-schema rows.  Each side is summed per burn before
    they meet, so several requests and reports of one burn don't multiply.
    """
    def burns(rows: DataFrame, lat: str, lon: str, date: Column, acres: str, count: str, total: str) -> DataFrame:
        name = F.trim("burn_name")
        return rows.select(F.when(name != "", name).alias("burn_name"), F.col(lat).alias("lat"), F.col(lon).alias("lon"),
                           F.year(date).alias("year"), F.col(acres).alias("acres")).filter("year is not null").groupBy(
            "burn_name", "lat", "lon", "year").agg(F.count(F.lit(1)).alias(count), F.sum("acres").alias(total))

    planned = burns(current_requests(requests).filter(F.col("state") == "UT"), "latitude", "longitude",
                    parse_ymd("planned_ignition_date"), "proposed_burn_area", "requests", "planned_acres")
    done = burns(completed, "lat_permit", "lon_permit", F.col("burn_date"), "acres_completed", "reports", "completed_acres")
    match = F.when(F.col("side") == "both", "matched").when(F.col("side") == "left_only", "planned only").otherwise("completed only")
    return reconcile_join(planned, done, ["burn_name", "lat", "lon", "year"]).select(
        "burn_name", "lat", "lon", "year", match.alias("match"), F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("reports", F.lit(0)).alias("reports"), "planned_acres", "completed_acres")
