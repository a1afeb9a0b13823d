"""Jobs over export lines: current deliveries, typing, coordinate repair, sheet checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.geo import project_columns, unproject_points
from emberline.functions.text import (
    clean_text, first_of_year, pair_after_slash, parenthesised_pair, parse_mdy, parse_number,
    parse_timestamp_date, parse_ymd)
from emberline.operators.relational import latest_per_key
from emberline.operators.windows import running_count
from emberline.plans.adapters import CO_LAYOUTS, NV_LAYOUTS, WY_LAYOUTS, or_clean_id, or_is_detail, wy_date
from emberline.plans.classify import classify_expr, keyword_columns
from emberline.plans.database import fixed_lat, fixed_lon, sign_edited

LINE_KEY = ["source_file", "line_no"]
COPY_KEY = ["source_file", "line_no", "loaded_at"]
DELIVERY_COLUMNS = ["state", "layout", "source_file", "line_no", "loaded_at", "record_id", "burn_date",
                    "burn_name", "agency", "burn_type", "acres_requested", "acres_permitted", "acres_burned",
                    "latitude", "longitude"]
# Columns that the typed values are read from.
TYPED_FROM = ("state", "layout", "report_year", "burn_date", "acres_requested", "acres_permitted", "acres_burned",
              "pile_volume", "tons", "latitude", "longitude", "location")
MDY_LAYOUTS = ("AZ", "CA", "ID_AIRSHED", "MT", *NV_LAYOUTS, "OR_SHEET", "CO_ISSUE", "WY_2022")


def current_lines(reports: DataFrame, *columns: str) -> DataFrame:
    """One row per source file line: the latest delivery of it.

    With ``columns`` only those, the line's key and its load time are carried
    through the shuffle.
    """
    rows = reports.select(*LINE_KEY, "loaded_at", *columns) if columns else reports
    return latest_per_key(rows, LINE_KEY, "loaded_at")


def distinct_copies(reports: DataFrame) -> DataFrame:
    """One row per (file, line, load time); rows equal on those are copies."""
    return reports.dropDuplicates(COPY_KEY)


def line_date(layout: Column | None = None) -> Column:
    """Each layout's date text format."""
    layout = F.col("layout") if layout is None else layout
    return (F.when(layout.isin(*MDY_LAYOUTS) & (layout != "WY_2022"), parse_mdy("burn_date"))
             .when(layout.isin("NM", "UT"), parse_ymd("burn_date"))
             .when(layout == "ID_PERMIT", parse_timestamp_date("burn_date"))
             .when(layout.isin(*WY_LAYOUTS), wy_date())
             .when(layout.isin(*CO_LAYOUTS), first_of_year("report_year")))


def line_coordinates(layout: Column | None = None) -> tuple[Column, Column]:
    """Latitude and longitude from the coordinate columns or the location text."""
    layout = F.col("layout") if layout is None else layout
    az_lat, az_lon = parenthesised_pair("location")
    or_lat, or_lon = pair_after_slash("location")
    lat = (F.when(layout == "AZ", az_lat).when(layout == "OR_SHEET", or_lat)
            .otherwise(parse_number("latitude")))
    lon = (F.when(layout == "AZ", az_lon).when(layout == "OR_SHEET", or_lon)
            .otherwise(parse_number("longitude")))
    return lat, lon


def type_lines(lines: DataFrame) -> DataFrame:
    """Typed dates, acres, volumes and coordinates for export lines (no sign repair)."""
    def n(c: str) -> Column:
        return parse_number(c, none_as_zero=True)

    lat, lon = line_coordinates()
    return lines.select(
        "source_file", "line_no", "state", "layout", line_date().alias("burn_date"),
        n("acres_requested").alias("acres_requested"), n("acres_permitted").alias("acres_permitted"),
        n("acres_burned").alias("acres_burned"), n("pile_volume").alias("pile_volume"),
        n("tons").alias("tons"), lat.alias("lat"), lon.alias("lon"))


def type_report_lines(reports: DataFrame) -> DataFrame:
    return type_lines(current_lines(reports, *TYPED_FROM))


def repair_coordinate_signs(typed: DataFrame) -> DataFrame:
    """West-negative longitude and positive latitude, flagging changed lines."""
    lat, lon = F.col("lat"), F.col("lon")
    return typed.select("source_file", "line_no", "lat", "lon", fixed_lat(lat).alias("lat_fixed"),
                        fixed_lon(lon).alias("lon_fixed"), sign_edited(lat, lon).alias("edited"))


def differs(a: Column, b: Column) -> Column:
    """NULL-aware inequality: NULL versus a number is a difference."""
    return ~a.eqNullSafe(b)


def wy_coordinate_repair(typed: DataFrame) -> DataFrame:
    """Wyoming's known coordinate errors cleared, rules applied in order."""
    lat0, lon0 = F.col("lat"), F.col("lon")
    same = F.coalesce(lat0 == lon0, F.lit(False))
    lat1 = F.when(same, F.lit(None)).otherwise(lat0)
    lon1 = F.when(same, F.lit(None)).otherwise(lon0)
    lat2 = F.when(lat1.isin(1.0, 2.0), F.lit(None)).otherwise(lat1)
    lat3 = F.when(lat2 == 0, F.lit(None)).otherwise(lat2).cast("double")
    lon3 = F.when(lon1 == 0, F.lit(None)).otherwise(lon1).cast("double")
    lon4 = F.when(lon3 > 0, -lon3).otherwise(lon3)
    out = typed.filter(F.col("layout").isin(*WY_LAYOUTS)).select(
        "source_file", "line_no", "lat", "lon", lat3.alias("lat_repaired"), lon4.alias("lon_repaired"))
    return out.withColumn("changed", differs(F.col("lat"), F.col("lat_repaired"))
                          | differs(F.col("lon"), F.col("lon_repaired")))


def project_report_points(repaired: DataFrame) -> DataFrame:
    """Located lines projected to Albers equal-area metres."""
    lat, lon = F.col("lat_fixed"), F.col("lon_fixed")
    located = repaired.filter(lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0))
    x, y = project_columns(lon, lat)
    return located.select("source_file", "line_no", lat.alias("lat"), lon.alias("lon"),
                          x.alias("x"), y.alias("y"))


def unproject_report_points(projected: DataFrame) -> DataFrame:
    return unproject_points(projected.select("source_file", "line_no", "x", "y"))


def or_detail_rows(reports: DataFrame) -> DataFrame:
    """Oregon sheet detail rows with cleaned registration numbers (repeats kept)."""
    rows = reports.filter(F.col("layout") == "OR_SHEET").filter(or_is_detail())
    return rows.select("source_file", "line_no", "loaded_at", "record_id", or_clean_id().alias("clean_id"))


def or_total_check(reports: DataFrame) -> DataFrame:
    """Each Oregon sheet page's detail sums against its printed district total.

    A page starts after a heading row and ends at the first total row that
    follows it.  Page numbers are running counts of heading rows in file
    order, computed without holding a whole file in one task
    (:func:`running_count`); the sums are plain aggregations per page.
    """
    lines = current_lines(reports, "layout", "record_id", "burn_name", "acres_burned", "tons").filter(
        F.col("layout") == "OR_SHEET")
    is_head = F.coalesce(F.trim(F.col("record_id")) == "Registration #", F.lit(False))
    is_total = F.coalesce(F.trim(F.col("burn_name")).endswith("Total"), F.lit(False))
    marked = lines.select(
        "source_file", "line_no", is_head.alias("head"), is_total.alias("total"),
        or_is_detail().alias("detail"), parse_number("acres_burned").alias("acres"),
        parse_number("tons").alias("tons"))
    marked = running_count(marked, ["source_file"], ["line_no"], "head", "page")
    firsts = marked.groupBy("source_file", "page").agg(
        F.min(F.when(F.col("total"), F.col("line_no"))).alias("total_line"))
    rows = marked.join(firsts, ["source_file", "page"]).filter(
        (F.col("page") > 0) & F.col("total_line").isNotNull() & (F.col("line_no") <= F.col("total_line")))
    agg = rows.groupBy("source_file", "total_line").agg(
        F.sum(F.when(F.col("detail"), F.col("acres"))).alias("detail_acres"),
        F.sum(F.when(F.col("detail"), F.col("tons"))).alias("detail_tons"),
        F.max(F.when(F.col("line_no") == F.col("total_line"), F.col("acres"))).alias("printed_acres"),
        F.max(F.when(F.col("line_no") == F.col("total_line"), F.col("tons"))).alias("printed_tons"))
    agg = agg.withColumns({"detail_acres": F.coalesce("detail_acres", F.lit(0.0)),
                           "detail_tons": F.coalesce("detail_tons", F.lit(0.0))})
    ok = (F.coalesce(F.abs(F.col("detail_acres") - F.col("printed_acres")) < 1e-6, F.lit(False))
          & F.coalesce(F.abs(F.col("detail_tons") - F.col("printed_tons")) < 1e-6, F.lit(False)))
    return agg.withColumn("ok", ok)


def burn_name_keywords(reports: DataFrame) -> DataFrame:
    """Pile and broadcast keyword flags of each export line's burn name."""
    kw = keyword_columns("burn_name")
    return distinct_copies(reports).select(*COPY_KEY, kw["name_lower"].alias("name_lower"),
                                           kw["has_pile"].alias("has_pile"),
                                           kw["has_broadcast"].alias("has_broadcast"))


def classify_report_lines(reports: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Burn class of each export line from its reported type and burn name."""
    from emberline.operators.relational import bounded_broadcast
    rows = distinct_copies(reports).select(*COPY_KEY, clean_text("burn_type").alias("burntype_reported"),
                                           "burn_name")
    cw = bounded_broadcast(crosswalk.select(F.col("burntype_reported").alias("__r"),
                                            F.col("burntype_classified").alias("__c")))
    joined = rows.join(cw, rows["burntype_reported"] == cw["__r"], "left")
    return joined.select(*COPY_KEY, "burntype_reported",
                         classify_expr(F.col("burntype_reported"), F.col("__c"), F.col("burn_name"))
                         .alias("burntype_classified"))


AUDITED_EXCLUDE = ("source_file", "line_no", "loaded_at")


def distinct_report_rows(reports: DataFrame) -> DataFrame:
    """Exact duplicate records ignoring file position and load time, with copy counts.

    Few rows are copies, so they are dealt out before they are counted: a task
    that reads would otherwise hold nearly all of its rows in memory.
    """
    cols = [c for c in reports.columns if c not in AUDITED_EXCLUDE]
    agg = reports.select(*cols).repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return agg.select("state", "layout", "record_id", "burn_date", "burn_name", "agency", "burn_type",
                      "acres_burned", "latitude", "longitude", "copies")


def _profile_long(reports: DataFrame, columns: list[str]) -> DataFrame:
    """Per layout and column: rows, filled and numeric counts, via one aggregation."""
    dtypes = dict(reports.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        v = F.col(c)
        if dtypes[c] == "string":
            filled = F.count_if(F.trim(v) != "")
            numeric = F.count_if(F.regexp_replace(F.trim(v), ",", "").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"))
        else:
            filled = F.count(v)
            numeric = F.lit(None).cast("long")
        aggs += [filled.alias(f"f__{c}"), numeric.alias(f"n__{c}")]
    wide = reports.groupBy("layout").agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"f__{c}").alias("filled"),
                                         F.col(f"n__{c}").cast("long").alias("numeric")) for c in columns]))
    return wide.select("layout", F.col("__rows").alias("rows"), stack.alias("s")).select(
        "layout", "s.column_name", "rows", "s.filled", "s.numeric")


def layout_column_profile(reports: DataFrame) -> DataFrame:
    """Schema-drift matrix: per layout and column, how many rows carry a value."""
    return _profile_long(reports, list(reports.columns))


def empty_columns_by_layout(reports: DataFrame) -> DataFrame:
    """Per layout, the columns that are NULL or blank in every row."""
    skip = {"state", "layout", "source_file", "line_no", "loaded_at"}
    cols = [c for c in reports.columns if c not in skip]
    prof = _profile_long(reports, cols)
    return prof.filter(F.col("filled") == 0).select("layout", "column_name")
