"""Source adapters: each agency export layout mapped to the common permit schema.

An adapter is a declarative spec: the layouts it reads, a row filter and one
column expression per permit column.  A single adapter compiles to
``filter -> select -> distinct``; the harmonised table stacks all of them over
an export table stored by layout, of which each reads its own part, followed
by a single distinct.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.text import (
    clean_text as t, concat_fields, decode_values, first_of_year, legal_description,
    pair_after_slash, parenthesised_pair, parse_dmy_then_mdy, parse_mdy, parse_number as num,
    parse_timestamp_date, parse_ymd, strip_characters)
from emberline.operators.relational import bounded_broadcast, first_per_key

# Columns of the common permit schema, in order.
PERMIT_COLUMNS = [
    ("source_id", "string"), ("burn_date", "date"), ("acres_requested", "double"),
    ("acres_permitted", "double"), ("acres_completed", "double"), ("pile_volume", "double"),
    ("burn_name", "string"), ("burntype_reported", "string"), ("entity_requesting", "string"),
    ("lat_permit", "double"), ("lon_permit", "double"), ("legal_descrip", "string"),
    ("tons", "double"), ("burn_status", "string")]
PERMIT_NAMES = [n for n, _ in PERMIT_COLUMNS]
PERMIT_TYPES = dict(PERMIT_COLUMNS)
HARMONIZED_COLUMNS = ["state"] + PERMIT_NAMES

# Oregon burn-type codes.
OR_BURN_TYPES = {"B": "Broadcast Activity", "F": "Broadcast Natural", "G": "Grapple Pile",
                 "H": "Handpile", "L": "Landing Only", "N": "Underburn Natural",
                 "R": "Right of Way only", "S": "Rangeland", "T": "Tractor Pile",
                 "U": "Underburn Activity"}
# Oregon owner-type codes.
OR_OWNER_TYPES = {"S": "State", "P": "Private", "F": "Federal"}
# Colorado one-letter burn-type codes.
CO_BURN_TYPES = {"b": "Broadcast", "p": "Pile"}

CO_LAYOUTS = ("CO_PLSS", "CO_LOOKUP", "CO_DERIVED", "CO_NOGROUP", "CO_GROUPED", "CO_ISSUE")
NV_LAYOUTS = ("NV_2020", "NV_PRE2020")
WY_LAYOUTS = ("WY_SMP1", "WY_SMP2", "WY_2022")



@dataclass(frozen=True)
class AdapterSpec:
    """How one agency's export layouts become permit rows."""

    name: str
    state: str
    layouts: tuple[str, ...]
    columns: dict[str, Column]
    keep: Column | None = None
    in_union: bool = True
    notes: str = field(default="", compare=False)

    def row_filter(self) -> Column:
        cond = F.col("layout").isin(*self.layouts)
        return cond & F.coalesce(self.keep, F.lit(False)) if self.keep is not None else cond


def _status_by_completed(completed: Column, zero: str, positive: str, other: str | None) -> Column:
    expr = F.when(completed == 0, F.lit(zero)).when(completed > 0, F.lit(positive))
    return expr.otherwise(F.lit(other)) if other is not None else expr


def _coords(lat: str = "latitude", lon: str = "longitude") -> dict[str, Column]:
    return {"lat_permit": num(lat), "lon_permit": num(lon)}


def _az() -> AdapterSpec:
    lat, lon = parenthesised_pair("location")
    rid = t("record_id")
    completed = num("acres_burned")
    return AdapterSpec("adapt_az", "AZ", ("AZ",), {
        "source_id": rid, "burn_date": parse_mdy("burn_date"),
        "acres_requested": num("acres_requested"), "acres_completed": completed,
        "burn_name": t("burn_name"),
        "burntype_reported": F.when(rid.endswith("B"), F.lit("Broadcast")).when(rid.endswith("P"), F.lit("Pile")),
        "entity_requesting": concat_fields([t("agency"), t("unit")]),
        "lat_permit": lat, "lon_permit": lon,
        "burn_status": _status_by_completed(completed, "Incomplete", "Complete", "Unknown")})


def _ca() -> AdapterSpec:
    present = None
    for c in ("burn_date", "acres_requested", "acres_burned", "latitude", "longitude"):
        p = t(c).isNotNull()
        present = p if present is None else present & p
    completed = num("acres_burned")
    tons = num("tons")
    return AdapterSpec("adapt_ca", "CA", ("CA",), {
        "burn_date": parse_mdy("burn_date"), "acres_requested": num("acres_requested"),
        "acres_completed": completed, **_coords(), "burn_name": t("burn_name"),
        "burntype_reported": t("burn_type"), "entity_requesting": t("agency"),
        "legal_descrip": t("legal_location"), "tons": F.when(tons >= 0, tons),
        "burn_status": _status_by_completed(completed, "Incomplete", "Complete", "Unknown")},
        keep=present)


def _co() -> AdapterSpec:
    group = F.when(F.col("layout") == "CO_NOGROUP", F.col("__agency_group")).otherwise(t("agency"))
    raw_type = t("burn_type")
    btype = decode_values(raw_type, CO_BURN_TYPES, default=raw_type)
    completed = num("acres_burned")
    completed = F.when(completed.isNull() & (btype == "Broadcast"), F.lit(0.0)).otherwise(completed)
    derived = num("pile_count") * num("pile_unit_volume") * num("pct_consumed") * 0.01
    volume = F.when(F.col("layout") == "CO_DERIVED", derived).otherwise(num("pile_volume"))
    volume = F.when(volume.isNull() & (btype == "Pile"), F.lit(0.0)).otherwise(volume)
    plss = legal_description(F.col("plss.twn"), F.col("plss.twnd"), F.col("plss.rng"),
                             F.col("plss.rngd"), F.col("plss.section_no"))
    looked_up = legal_description(F.col("__legal_twn"), F.col("__legal_twnd"), F.col("__legal_rng"),
                                  F.col("__legal_rngd"), F.col("__legal_section_no"))
    return AdapterSpec("adapt_co", "CO", CO_LAYOUTS, {
        "source_id": t("record_id"),
        "burn_date": F.when(F.col("layout") == "CO_ISSUE", parse_mdy("burn_date")).otherwise(first_of_year("report_year")),
        "acres_permitted": num("acres_permitted"), "acres_completed": completed, "pile_volume": volume,
        "burn_name": t("burn_name"), "burntype_reported": btype,
        "entity_requesting": concat_fields([group, t("unit")]), **_coords(),
        "legal_descrip": F.when(F.col("layout") == "CO_PLSS", plss).when(F.col("layout") == "CO_LOOKUP", looked_up),
        "burn_status": F.when(F.coalesce((completed > 0) | (volume > 0), F.lit(False)), F.lit("Complete"))
                        .otherwise(F.lit("Incomplete"))})


def _id_permits() -> AdapterSpec:
    return AdapterSpec("adapt_id_permits", "ID", ("ID_PERMIT",), {
        "burn_date": parse_timestamp_date("burn_date"), "acres_permitted": num("acres_permitted"),
        "burntype_reported": t("burn_type"), **_coords(), "entity_requesting": t("agency"),
        "burn_status": F.lit("Unknown")}, in_union=False)


def _airshed_columns() -> tuple[dict[str, Column], Column]:
    burned = num("acres_burned", none_as_zero=True)
    completed = F.when(burned < 0, F.lit(0.0)).otherwise(burned)
    return {
        "source_id": t("record_id"), "burn_date": parse_mdy("burn_date"),
        "acres_requested": num("acres_requested"), "acres_completed": completed,
        "burn_name": t("burn_name"), "burntype_reported": t("burn_type"),
        "entity_requesting": t("agency"), **_coords(),
        "tons": num("tons_per_acre") * completed}, completed


def _id_airshed() -> AdapterSpec:
    cols, completed = _airshed_columns()
    status = t("status")
    cols["burn_status"] = F.when(completed > 0, F.lit("Complete")).otherwise(F.lit("Incomplete"))
    return AdapterSpec("adapt_id_airshed", "ID", ("ID_AIRSHED",), cols,
                       keep=status.isNotNull() & (status != "Draft"))


def _mt() -> AdapterSpec:
    cols, completed = _airshed_columns()
    cols["burn_status"] = (F.when((t("status") == "Completed") & (completed == 0), F.lit("Unknown"))
                            .when(completed > 0, F.lit("Complete")).otherwise(F.lit("Incomplete")))
    return AdapterSpec("adapt_mt", "MT", ("MT",), cols)


def _nm() -> AdapterSpec:
    r_area, r_vol = num("acres_permitted"), num("volume_permitted")
    t_area, t_vol, days = num("acres_burned"), num("pile_volume"), num("burn_days")

    def ok(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    status = (F.when(ok(days == 0), F.lit("Incomplete"))
               .when(ok((days > 0) & (t_area != 0)) | ok(t_vol > 0), F.lit("Complete"))
               .otherwise(F.lit("Unknown")))
    btype = (F.when(ok((r_area > 0) & (r_vol <= 0)) | r_vol.isNull(), F.lit("Broadcast"))
              .when(ok((r_vol > 0) & (r_area <= 0)) | r_area.isNull(), F.lit("Pile"))
              .when(ok((t_area > 0) & (t_vol <= 0)), F.lit("Broadcast"))
              .when(ok((t_vol > 0) & (t_area <= 0)), F.lit("Pile")))
    reg = t("status")
    return AdapterSpec("adapt_nm", "NM", ("NM",), {
        "source_id": t("record_id"), "burn_date": parse_ymd("burn_date"),
        "acres_permitted": r_area, "acres_completed": t_area, "pile_volume": t_vol,
        "burn_name": t("burn_name"), "burntype_reported": btype,
        "entity_requesting": F.coalesce(t("agency"), t("owner")), **_coords(),
        "burn_status": status},
        keep=reg.isNotNull() & (reg != "Wildfire") & (t("fire_use") == "No"))


def _nv() -> AdapterSpec:
    unit = t("quantity_unit")
    q = num("quantity")
    pre = (F.when(unit == "acres", F.lit("Broadcast Burn")).when(unit.isNotNull(), F.lit("Pile Burn")))
    return AdapterSpec("adapt_nv", "NV", NV_LAYOUTS, {
        "source_id": t("record_id"), "burn_date": parse_mdy("burn_date"),
        "acres_requested": F.when(unit.isin("acres", "acres of piles"), q),
        "pile_volume": F.when(unit == "cubic feet", q).when(unit == "cubic yards", q * 27),
        "burn_name": t("burn_name"),
        "burntype_reported": F.when(F.col("layout") == "NV_PRE2020", pre).otherwise(t("burn_type")),
        "entity_requesting": t("agency"), **_coords(), "burn_status": F.lit("Unknown")})


def or_clean_id(record_id: str | Column = "record_id") -> Column:
    """Registration number with amendment marks removed (``xx``, ``XX``, ``x``)."""
    rid = F.trim(F.col(record_id) if isinstance(record_id, str) else record_id)
    return F.replace(F.replace(F.replace(rid, F.lit("xx"), F.lit("")), F.lit("XX"), F.lit("")),
                     F.lit("x"), F.lit(""))


def or_is_detail(record_id: str | Column = "record_id") -> Column:
    """A sheet detail row: its cleaned id is one or more ASCII digits."""
    return F.coalesce(or_clean_id(record_id).rlike("^[0-9]+$"), F.lit(False))


def _or() -> AdapterSpec:
    lat, lon = pair_after_slash("location")
    completed = num("acres_burned")
    return AdapterSpec("adapt_or", "OR", ("OR_SHEET",), {
        "source_id": or_clean_id(), "burn_date": parse_mdy("burn_date"),
        "acres_completed": completed, "tons": num("tons"), "burn_name": t("burn_name"),
        "burntype_reported": decode_values(t("burn_type"), OR_BURN_TYPES),
        "entity_requesting": F.coalesce(t("owner"), decode_values(t("owner_code"), OR_OWNER_TYPES)),
        "lat_permit": lat, "lon_permit": lon,
        "burn_status": F.when(completed > 0, F.lit("Complete")).otherwise(F.lit("Unknown"))},
        keep=or_is_detail())


def _ut() -> AdapterSpec:
    burned, black = num("acres_burned"), num("acres_black")
    completed = F.when((burned == 0) & (black > 0), black).otherwise(burned)
    return AdapterSpec("adapt_ut", "UT", ("UT",), {
        "burn_date": parse_ymd("burn_date"), "burn_name": t("burn_name"),
        "entity_requesting": concat_fields([t("agency"), t("unit")]), **_coords(),
        "acres_completed": completed,
        "burn_status": F.when(completed <= 0, F.lit("Unknown")).when(completed > 0, F.lit("Complete"))},
        keep=t("status").isin("FALSE", "0"))


def wy_date() -> Column:
    """Wyoming dates: day-first or month-first; the 2022 table fills a missing date."""
    return (F.when(F.col("layout") == "WY_2022",
                   F.when(t("burn_date").isNull(), F.make_date(F.lit(2022), F.lit(1), F.lit(1)))
                    .otherwise(parse_mdy("burn_date")))
             .otherwise(parse_dmy_then_mdy("burn_date")))


def _wy() -> AdapterSpec:
    status = t("status")
    permitted = num("acres_permitted")
    return AdapterSpec("adapt_wy", "WY", WY_LAYOUTS, {
        "source_id": t("record_id"), "burn_date": wy_date(), "acres_permitted": permitted,
        "acres_completed": F.when(status == "Burned", permitted), "pile_volume": num("pile_volume"),
        "burn_name": t("burn_name"), "entity_requesting": t("agency"), **_coords(),
        "burn_status": F.when(status.isNull(), F.lit("Incomplete")).when(status == "Burned", F.lit("Complete"))})


_SPEC_CACHE: dict[int, dict[str, AdapterSpec]] = {}


def adapter_specs() -> dict[str, AdapterSpec]:
    """Every agency adapter by name.

    Specs hold expressions bound to the running Spark context; they are
    built once per context, since building them is many driver calls.
    """
    from pyspark import SparkContext
    key = id(SparkContext._active_spark_context)
    if key not in _SPEC_CACHE:
        _SPEC_CACHE.clear()
        _SPEC_CACHE[key] = {s.name: s for s in (
            _az(), _ca(), _co(), _id_permits(), _id_airshed(), _mt(), _nm(), _nv(), _or(), _ut(), _wy())}
    return _SPEC_CACHE[key]

# Output columns of each single adapter, in order.
ADAPTER_COLUMNS = {
    "adapt_az": ["source_id", "burn_date", "acres_requested", "acres_completed", "burn_name",
                 "burntype_reported", "entity_requesting", "lat_permit", "lon_permit", "burn_status"],
    "adapt_ca": ["burn_date", "acres_requested", "acres_completed", "lat_permit", "lon_permit", "burn_name",
                 "burntype_reported", "entity_requesting", "legal_descrip", "tons", "burn_status"],
    "adapt_co": ["source_id", "burn_date", "acres_permitted", "acres_completed", "pile_volume", "burn_name",
                 "burntype_reported", "entity_requesting", "lat_permit", "lon_permit", "legal_descrip",
                 "burn_status"],
    "adapt_id_permits": ["burn_date", "acres_permitted", "burntype_reported", "entity_requesting",
                         "lat_permit", "lon_permit", "burn_status"],
    "adapt_id_airshed": ["source_id", "burn_date", "acres_requested", "acres_completed", "burn_name",
                         "burntype_reported", "entity_requesting", "lat_permit", "lon_permit", "tons",
                         "burn_status"],
    "adapt_nm": ["source_id", "burn_date", "acres_permitted", "acres_completed", "pile_volume", "burn_name",
                 "burntype_reported", "entity_requesting", "lat_permit", "lon_permit", "burn_status"],
    "adapt_nv": ["source_id", "burn_date", "acres_requested", "pile_volume", "burn_name", "burntype_reported",
                 "entity_requesting", "lat_permit", "lon_permit", "burn_status"],
    "adapt_or": ["source_id", "burn_date", "acres_completed", "tons", "burn_name", "burntype_reported",
                 "entity_requesting", "lat_permit", "lon_permit", "burn_status"],
    "adapt_ut": ["burn_date", "acres_completed", "burn_name", "entity_requesting", "lat_permit",
                 "lon_permit", "burn_status"],
    "adapt_wy": ["source_id", "burn_date", "acres_permitted", "acres_completed", "pile_volume", "burn_name",
                 "entity_requesting", "lat_permit", "lon_permit", "burn_status"],
}
ADAPTER_COLUMNS["adapt_mt"] = ADAPTER_COLUMNS["adapt_id_airshed"]

# Every export layout with an adapter.
KNOWN_LAYOUTS = ("AZ", "CA", *CO_LAYOUTS, "ID_AIRSHED", "ID_PERMIT", "MT", "NM", *NV_LAYOUTS, "OR_SHEET", "UT",
                 *WY_LAYOUTS)

LEGAL_FIELDS = ("twn", "twnd", "rng", "rngd", "section_no")


def prepare_reports(reports: DataFrame, legal: DataFrame | None = None,
                    groups: DataFrame | None = None) -> DataFrame:
    """Attach Colorado lookups to the export rows that need them.

    Only ``CO_LOOKUP`` rows join the first legal description of their permit
    and only ``CO_NOGROUP`` rows join the agency-group table; the other rows
    pass through untouched.  Splitting first keeps the many rows without a
    lookup key out of the joins (their NULL keys would all hash to one task).
    """
    lk_cols = [F.lit(None).cast("string").alias(f"__legal_{c}") for c in LEGAL_FIELDS]
    grp_col = F.lit(None).cast("string").alias("__agency_group")
    base = reports.filter(~F.col("layout").isin("CO_LOOKUP", "CO_NOGROUP")).select("*", *lk_cols, grp_col)
    parts = [base]
    if legal is not None:
        first = first_per_key(legal, ["agency_group", "short_permit_num"], "line_no").select(
            F.col("agency_group").alias("__lk_group"), F.col("short_permit_num").alias("__lk_permit"),
            *[F.col(c).alias(f"__legal_{c}") for c in LEGAL_FIELDS])
        rows = reports.filter(F.col("layout") == "CO_LOOKUP")
        joined = rows.join(first, (t(rows["agency"]) == first["__lk_group"])
                           & (t(rows["record_id"]) == first["__lk_permit"]), "left")
        parts.append(joined.select(*reports.columns, *[f"__legal_{c}" for c in LEGAL_FIELDS], grp_col))
    else:
        parts.append(reports.filter(F.col("layout") == "CO_LOOKUP").select("*", *lk_cols, grp_col))
    if groups is not None:
        g = bounded_broadcast(groups.select(F.col("agency_id").alias("__g_id"),
                                            F.col("agency_group").alias("__agency_group")))
        rows = reports.filter(F.col("layout") == "CO_NOGROUP")
        joined = rows.join(g, t(rows["agency_id"]) == g["__g_id"], "left")
        parts.append(joined.select(*reports.columns, *lk_cols, "__agency_group"))
    else:
        parts.append(reports.filter(F.col("layout") == "CO_NOGROUP").select("*", *lk_cols, grp_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _typed(name: str, expr: Column | None) -> Column:
    expr = F.lit(None) if expr is None else expr
    return expr.cast(PERMIT_TYPES[name]).alias(name)


def adapt(prepared: DataFrame, spec: AdapterSpec, columns: list[str] | None = None) -> DataFrame:
    """Run one adapter: filter its layouts, project, de-duplicate."""
    cols = columns or ADAPTER_COLUMNS.get(spec.name, PERMIT_NAMES)
    return (prepared.filter(spec.row_filter())
                    .select(*[_typed(c, spec.columns.get(c)) for c in cols])
                    .distinct())


def check_layouts(known: tuple[str, ...] = KNOWN_LAYOUTS) -> Column:
    """True for a known layout; raises inside the task for any other."""
    return F.when(F.col("layout").isin(*known), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("no adapter for export layout: "), F.coalesce(F.col("layout"), F.lit("NULL")))))


def adapter_rows(reports: DataFrame, spec: AdapterSpec, legal: DataFrame | None = None,
                 groups: DataFrame | None = None) -> DataFrame:
    """The export rows of one adapter's layouts, with the Colorado lookups attached."""
    rows = reports.filter(F.col("layout").isin(*spec.layouts))
    if spec.state == "CO":
        return prepare_reports(rows, legal, groups)
    return rows


def harmonize_reports(reports: DataFrame, legal: DataFrame | None = None, groups: DataFrame | None = None,
                      specs: list[AdapterSpec] | None = None) -> DataFrame:
    """All union adapters stacked, then one distinct.

    Each adapter is its own branch: a layout filter (pushed to the scan, and
    a partition prune when the landing table is partitioned by layout) and
    one small projection, so each branch compiles to compact generated code.
    The union is de-duplicated once; rows of different adapters never merge
    because each carries its adapter's state.  A row of an unknown layout
    fails the job rather than vanishing: a last branch reads only the layout
    column and raises on any such row.
    """
    specs = specs or [s for s in adapter_specs().values() if s.in_union]
    out = None
    for spec in specs:
        branch = adapter_rows(reports, spec, legal, groups).filter(spec.row_filter())
        branch = branch.select(F.lit(spec.state).alias("state"),
                               *[_typed(c, spec.columns.get(c)) for c in PERMIT_NAMES])
        out = branch if out is None else out.unionByName(branch)
    unknown = reports.filter(~F.coalesce(F.col("layout").isin(*KNOWN_LAYOUTS), F.lit(False))).select(
        F.raise_error(F.concat(F.lit("no adapter for export layout: "), F.coalesce(F.col("layout"), F.lit("NULL"))))
        .cast("string").alias("state"), *[_typed(c, None) for c in PERMIT_NAMES])
    return out.unionByName(unknown).distinct()


def adapt_land_trust(trust: DataFrame) -> DataFrame:
    """The land trust's own burn log in the permit schema, for comparison.

    Keeps regional states, takes distinct rows, drops 2023-2024 and zeroes
    NULL or negative completed acres.
    """
    codes = decode_values(F.col("state_name"), STATE_CODES)
    kind = F.col("type_of_burn")
    rows = trust.select(
        codes.alias("state"), parse_mdy("start_date").alias("burn_date"),
        num(strip_characters("total_acres", "[]\"'()")).alias("acres_completed"),
        F.col("burn_unit_name").alias("burn_name"), F.lit(LAND_TRUST_ENTITY).alias("entity_requesting"),
        F.lit("Complete").alias("burn_status"),
        F.when(kind == "Non-broadcast", F.lit("Pile")).when(kind.isNotNull(), F.lit("Broadcast"))
         .alias("burntype_reported"),
        F.col("latitude").alias("lat_permit"), F.col("longitude").alias("lon_permit"))
    rows = rows.filter(F.col("state").isNotNull()).distinct()
    rows = rows.filter(~F.coalesce(F.year("burn_date").isin(2023, 2024), F.lit(False)))
    ac = F.col("acres_completed")
    return rows.withColumn("acres_completed", F.when(ac.isNull() | (ac < 0), F.lit(0.0)).otherwise(ac))


# Requesting entity recorded for every land-trust burn.
LAND_TRUST_ENTITY = "TNC"

# Full names of the region's states and their two-letter codes.
STATE_CODES = {"Arizona": "AZ", "California": "CA", "Colorado": "CO", "Idaho": "ID", "Montana": "MT",
               "New Mexico": "NM", "Nevada": "NV", "Oregon": "OR", "Utah": "UT", "Washington": "WA",
               "Wyoming": "WY"}
