"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated in SQL.

Each constant computes one job's result from the input tables, registered
as views under their table names.  The tests run both engines on the same
tables and compare the results; the SQL is written independently of the
Spark plans, from the rules the jobs document.
"""

from __future__ import annotations


def _t(c: str) -> str:
    """Trimmed text, empty as NULL."""
    return f"NULLIF(TRIM({c}), '')"


def _num(c: str) -> str:
    """Text to double: grouping commas removed, then a plain decimal or NULL."""
    d = f"REPLACE(TRIM({c}), ',', '')"
    return f"(CASE WHEN regexp_full_match({d}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({d} AS DOUBLE) END)"


def _num0(c: str) -> str:
    """As _num, with the text None read as 0."""
    return f"(CASE WHEN TRIM({c}) = 'None' THEN 0.0 ELSE {_num(c)} END)"


def _mdy(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(TRIM({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime(TRIM({c}), '%m/%d/%Y') AS DATE) END)")


def _dmy(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(TRIM({c}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime(TRIM({c}), '%d/%m/%Y') AS DATE) END)")


def _ymd(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(TRIM({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(TRIM({c}), '%Y-%m-%d') AS DATE) END)")


def _ts_date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(TRIM({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN CAST(try_strptime(TRIM({c}), '%Y-%m-%d %H:%M:%S') AS DATE) END)")


def _na(c: str) -> str:
    return f"COALESCE({c}, 'NA')"


# ---- single-state adapters -------------------------------------------------------------

ARIZONA_PERMITS = f"""
WITH r AS (
  SELECT {_t('record_id')} AS rid, burn_date, acres_requested, acres_burned, burn_name, agency, unit,
         regexp_extract(TRIM(location), '^\\((.*)\\)$', 1) AS inner_loc,
         regexp_full_match(TRIM(location), '\\(.*\\)') AS has_paren
  FROM agency_reports WHERE layout = 'AZ'),
p AS (
  SELECT *, string_split(inner_loc, ';') AS parts FROM r),
q AS (
  SELECT *, {_num('parts[1]')} AS a, {_num('parts[2]')} AS b,
         (has_paren AND len(parts) = 2) AS two FROM p)
SELECT DISTINCT
  rid AS source_id, {_mdy('burn_date')} AS burn_date, {_num('acres_requested')} AS acres_requested,
  {_num('acres_burned')} AS acres_completed, {_t('burn_name')} AS burn_name,
  CASE WHEN rid LIKE '%B' THEN 'Broadcast' WHEN rid LIKE '%P' THEN 'Pile' END AS burntype_reported,
  {_na(_t('agency'))} || ', ' || {_na(_t('unit'))} AS entity_requesting,
  CASE WHEN two AND a IS NOT NULL AND b IS NOT NULL THEN a END AS lat_permit,
  CASE WHEN two AND a IS NOT NULL AND b IS NOT NULL THEN b END AS lon_permit,
  CASE WHEN {_num('acres_burned')} = 0 THEN 'Incomplete' WHEN {_num('acres_burned')} > 0 THEN 'Complete'
       ELSE 'Unknown' END AS burn_status
FROM q
"""

CALIFORNIA_PERMITS = f"""
SELECT DISTINCT
  {_mdy('burn_date')} AS burn_date, {_num('acres_requested')} AS acres_requested,
  {_num('acres_burned')} AS acres_completed, {_num('latitude')} AS lat_permit, {_num('longitude')} AS lon_permit,
  {_t('burn_name')} AS burn_name, {_t('burn_type')} AS burntype_reported, {_t('agency')} AS entity_requesting,
  {_t('legal_location')} AS legal_descrip,
  CASE WHEN {_num('tons')} >= 0 THEN {_num('tons')} END AS tons,
  CASE WHEN {_num('acres_burned')} = 0 THEN 'Incomplete' WHEN {_num('acres_burned')} > 0 THEN 'Complete'
       ELSE 'Unknown' END AS burn_status
FROM agency_reports
WHERE layout = 'CA' AND {_t('burn_date')} IS NOT NULL AND {_t('acres_requested')} IS NOT NULL
  AND {_t('acres_burned')} IS NOT NULL AND {_t('latitude')} IS NOT NULL AND {_t('longitude')} IS NOT NULL
"""

_LEGAL = ("CASE WHEN {tw} IS NOT NULL AND {rg} IS NOT NULL THEN "
          "concat_ws(' ', {tw} || COALESCE({twd}, ''), {rg} || COALESCE({rgd}, ''), {sec}) END")


def _legal(prefix: str) -> str:
    return _LEGAL.format(tw=_t(f"{prefix}twn"), twd=_t(f"{prefix}twnd"), rg=_t(f"{prefix}rng"),
                         rgd=_t(f"{prefix}rngd"), sec=_t(f"{prefix}section_no"))


COLORADO_PERMITS = f"""
WITH first_legal AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY agency_group, short_permit_num ORDER BY line_no) AS rn
    FROM legal_descriptions) WHERE rn = 1),
r AS (
  SELECT a.*,
    CASE WHEN a.layout = 'CO_NOGROUP' THEN g.agency_group ELSE {_t('a.agency')} END AS grp,
    COALESCE(CASE WHEN {_t('a.burn_type')} = 'b' THEN 'Broadcast' WHEN {_t('a.burn_type')} = 'p' THEN 'Pile' END,
             {_t('a.burn_type')}) AS btype,
    CASE WHEN a.layout = 'CO_DERIVED'
         THEN {_num('a.pile_count')} * {_num('a.pile_unit_volume')} * {_num('a.pct_consumed')} * 0.01
         ELSE {_num('a.pile_volume')} END AS vol0
  FROM agency_reports a
  LEFT JOIN agency_groups g ON a.layout = 'CO_NOGROUP' AND {_t('a.agency_id')} = g.agency_id
  WHERE a.layout IN ('CO_PLSS', 'CO_LOOKUP', 'CO_DERIVED', 'CO_NOGROUP', 'CO_GROUPED', 'CO_ISSUE')),
s AS (
  SELECT r.*,
    CASE WHEN {_num('r.acres_burned')} IS NULL AND btype = 'Broadcast' THEN 0.0
         ELSE {_num('r.acres_burned')} END AS completed,
    CASE WHEN vol0 IS NULL AND btype = 'Pile' THEN 0.0 ELSE vol0 END AS vol,
    CASE WHEN r.layout = 'CO_PLSS' THEN {_LEGAL.format(tw=_t('r.plss.twn'), twd=_t('r.plss.twnd'),
                                                       rg=_t('r.plss.rng'), rgd=_t('r.plss.rngd'),
                                                       sec=_t('r.plss.section_no'))}
         WHEN r.layout = 'CO_LOOKUP' THEN {_legal('l.')} END AS legal
  FROM r LEFT JOIN first_legal l
    ON r.layout = 'CO_LOOKUP' AND l.agency_group = r.grp AND l.short_permit_num = {_t('r.record_id')})
SELECT DISTINCT
  {_t('record_id')} AS source_id,
  CASE WHEN layout = 'CO_ISSUE' THEN {_mdy('burn_date')} ELSE make_date(report_year, 1, 1) END AS burn_date,
  {_num('acres_permitted')} AS acres_permitted, completed AS acres_completed, vol AS pile_volume,
  {_t('burn_name')} AS burn_name, btype AS burntype_reported,
  {_na('grp')} || ', ' || {_na(_t('unit'))} AS entity_requesting,
  {_num('latitude')} AS lat_permit, {_num('longitude')} AS lon_permit, legal AS legal_descrip,
  CASE WHEN COALESCE(completed > 0 OR vol > 0, FALSE) THEN 'Complete' ELSE 'Incomplete' END AS burn_status
FROM s
"""

IDAHO_PERMIT_SYSTEM = f"""
SELECT DISTINCT
  {_ts_date('burn_date')} AS burn_date, {_num('acres_permitted')} AS acres_permitted,
  {_t('burn_type')} AS burntype_reported, {_t('agency')} AS entity_requesting,
  {_num('latitude')} AS lat_permit, {_num('longitude')} AS lon_permit, 'Unknown' AS burn_status
FROM agency_reports WHERE layout = 'ID_PERMIT'
"""


def _airshed(layout: str, status: str, where: str) -> str:
    burned = _num0("acres_burned")
    completed = f"(CASE WHEN {burned} < 0 THEN 0.0 ELSE {burned} END)"
    return f"""
WITH r AS (SELECT *, {completed} AS completed FROM agency_reports WHERE layout = '{layout}' {where})
SELECT DISTINCT
  {_t('record_id')} AS source_id, {_mdy('burn_date')} AS burn_date, {_num('acres_requested')} AS acres_requested,
  completed AS acres_completed, {_t('burn_name')} AS burn_name, {_t('burn_type')} AS burntype_reported,
  {_t('agency')} AS entity_requesting, {_num('latitude')} AS lat_permit, {_num('longitude')} AS lon_permit,
  {_num('tons_per_acre')} * completed AS tons, {status} AS burn_status
FROM r
"""


IDAHO_AIRSHED_PERMITS = _airshed(
    "ID_AIRSHED", "CASE WHEN completed > 0 THEN 'Complete' ELSE 'Incomplete' END",
    f"AND {_t('status')} IS NOT NULL AND {_t('status')} <> 'Draft'")

MONTANA_PERMITS = _airshed(
    "MT", f"CASE WHEN {_t('status')} = 'Completed' AND completed = 0 THEN 'Unknown' "
          "WHEN completed > 0 THEN 'Complete' ELSE 'Incomplete' END", "")

NEW_MEXICO_PERMITS = f"""
WITH r AS (
  SELECT *, {_num('acres_permitted')} AS r_area, {_num('volume_permitted')} AS r_vol,
         {_num('acres_burned')} AS t_area, {_num('pile_volume')} AS t_vol, {_num('burn_days')} AS days
  FROM agency_reports
  WHERE layout = 'NM' AND {_t('status')} IS NOT NULL AND {_t('status')} <> 'Wildfire' AND {_t('fire_use')} = 'No')
SELECT DISTINCT
  {_t('record_id')} AS source_id, {_ymd('burn_date')} AS burn_date, r_area AS acres_permitted,
  t_area AS acres_completed, t_vol AS pile_volume, {_t('burn_name')} AS burn_name,
  CASE WHEN COALESCE(r_area > 0 AND r_vol <= 0, FALSE) OR r_vol IS NULL THEN 'Broadcast'
       WHEN COALESCE(r_vol > 0 AND r_area <= 0, FALSE) OR r_area IS NULL THEN 'Pile'
       WHEN COALESCE(t_area > 0 AND t_vol <= 0, FALSE) THEN 'Broadcast'
       WHEN COALESCE(t_vol > 0 AND t_area <= 0, FALSE) THEN 'Pile' END AS burntype_reported,
  COALESCE({_t('agency')}, {_t('owner')}) AS entity_requesting,
  {_num('latitude')} AS lat_permit, {_num('longitude')} AS lon_permit,
  CASE WHEN COALESCE(days = 0, FALSE) THEN 'Incomplete'
       WHEN COALESCE(days > 0 AND t_area <> 0, FALSE) OR COALESCE(t_vol > 0, FALSE) THEN 'Complete'
       ELSE 'Unknown' END AS burn_status
FROM r
"""

NEVADA_PERMITS = f"""
WITH r AS (SELECT *, {_t('quantity_unit')} AS unit_t, {_num('quantity')} AS q FROM agency_reports
           WHERE layout IN ('NV_2020', 'NV_PRE2020'))
SELECT DISTINCT
  {_t('record_id')} AS source_id, {_mdy('burn_date')} AS burn_date,
  CASE WHEN unit_t IN ('acres', 'acres of piles') THEN q END AS acres_requested,
  CASE WHEN unit_t = 'cubic feet' THEN q WHEN unit_t = 'cubic yards' THEN q * 27 END AS pile_volume,
  {_t('burn_name')} AS burn_name,
  CASE WHEN layout = 'NV_PRE2020' THEN
         (CASE WHEN unit_t = 'acres' THEN 'Broadcast Burn' WHEN unit_t IS NOT NULL THEN 'Pile Burn' END)
       ELSE {_t('burn_type')} END AS burntype_reported,
  {_t('agency')} AS entity_requesting, {_num('latitude')} AS lat_permit, {_num('longitude')} AS lon_permit,
  'Unknown' AS burn_status
FROM r
"""

_OR_CLEAN = "replace(replace(replace(TRIM(record_id), 'xx', ''), 'XX', ''), 'x', '')"

OREGON_DETAIL_ROWS = f"""
SELECT source_file, line_no, loaded_at, record_id, {_OR_CLEAN} AS clean_id
FROM agency_reports
WHERE layout = 'OR_SHEET' AND COALESCE(regexp_full_match({_OR_CLEAN}, '[0-9]+'), FALSE)
"""

OREGON_PERMITS = f"""
WITH r AS (
  SELECT *, {_OR_CLEAN} AS clean_id,
         string_split(TRIM(regexp_extract(TRIM(location), ' / (.*)$', 1)), ' ') AS parts0
  FROM agency_reports
  WHERE layout = 'OR_SHEET' AND COALESCE(regexp_full_match({_OR_CLEAN}, '[0-9]+'), FALSE)),
p AS (SELECT *, list_filter(parts0, lambda x: x <> '') AS parts, len(list_filter(parts0, lambda x: x <> '')) AS n FROM r),
q AS (SELECT *, {_num('parts[1]')} AS a, {_num('parts[2]')} AS b FROM p)
SELECT DISTINCT
  clean_id AS source_id, {_mdy('burn_date')} AS burn_date, {_num('acres_burned')} AS acres_completed,
  {_num('tons')} AS tons, {_t('burn_name')} AS burn_name,
  CASE {_t('burn_type')} WHEN 'B' THEN 'Broadcast Activity' WHEN 'F' THEN 'Broadcast Natural'
    WHEN 'G' THEN 'Grapple Pile' WHEN 'H' THEN 'Handpile' WHEN 'L' THEN 'Landing Only'
    WHEN 'N' THEN 'Underburn Natural' WHEN 'R' THEN 'Right of Way only' WHEN 'S' THEN 'Rangeland'
    WHEN 'T' THEN 'Tractor Pile' WHEN 'U' THEN 'Underburn Activity' END AS burntype_reported,
  COALESCE({_t('owner')}, CASE {_t('owner_code')} WHEN 'S' THEN 'State' WHEN 'P' THEN 'Private'
                                                  WHEN 'F' THEN 'Federal' END) AS entity_requesting,
  CASE WHEN n = 2 AND a IS NOT NULL AND b IS NOT NULL THEN a END AS lat_permit,
  CASE WHEN n = 2 AND a IS NOT NULL AND b IS NOT NULL THEN b END AS lon_permit,
  CASE WHEN {_num('acres_burned')} > 0 THEN 'Complete' ELSE 'Unknown' END AS burn_status
FROM q
"""

UTAH_PERMITS = f"""
WITH r AS (
  SELECT *, CASE WHEN {_num('acres_burned')} = 0 AND {_num('acres_black')} > 0 THEN {_num('acres_black')}
                 ELSE {_num('acres_burned')} END AS completed
  FROM agency_reports WHERE layout = 'UT' AND {_t('status')} IN ('FALSE', '0'))
SELECT DISTINCT
  {_ymd('burn_date')} AS burn_date, completed AS acres_completed, {_t('burn_name')} AS burn_name,
  {_na(_t('agency'))} || ', ' || {_na(_t('unit'))} AS entity_requesting,
  {_num('latitude')} AS lat_permit, {_num('longitude')} AS lon_permit,
  CASE WHEN completed <= 0 THEN 'Unknown' WHEN completed > 0 THEN 'Complete' END AS burn_status
FROM r
"""

_WY_DATE = (f"(CASE WHEN layout = 'WY_2022' THEN (CASE WHEN {_t('burn_date')} IS NULL THEN DATE '2022-01-01' "
            f"ELSE {_mdy('burn_date')} END) ELSE COALESCE({_dmy('burn_date')}, {_mdy('burn_date')}) END)")

WYOMING_PERMITS = f"""
SELECT DISTINCT
  {_t('record_id')} AS source_id, {_WY_DATE} AS burn_date, {_num('acres_permitted')} AS acres_permitted,
  CASE WHEN {_t('status')} = 'Burned' THEN {_num('acres_permitted')} END AS acres_completed,
  {_num('pile_volume')} AS pile_volume, {_t('burn_name')} AS burn_name, {_t('agency')} AS entity_requesting,
  {_num('latitude')} AS lat_permit, {_num('longitude')} AS lon_permit,
  CASE WHEN {_t('status')} IS NULL THEN 'Incomplete' WHEN {_t('status')} = 'Burned' THEN 'Complete' END AS burn_status
FROM agency_reports WHERE layout IN ('WY_SMP1', 'WY_SMP2', 'WY_2022')
"""

LAND_TRUST_PERMITS = f"""
WITH r AS (
  SELECT DISTINCT
    CASE state_name WHEN 'Arizona' THEN 'AZ' WHEN 'California' THEN 'CA' WHEN 'Colorado' THEN 'CO'
      WHEN 'Idaho' THEN 'ID' WHEN 'Montana' THEN 'MT' WHEN 'New Mexico' THEN 'NM' WHEN 'Nevada' THEN 'NV'
      WHEN 'Oregon' THEN 'OR' WHEN 'Utah' THEN 'UT' WHEN 'Washington' THEN 'WA' WHEN 'Wyoming' THEN 'WY'
    END AS state,
    {_mdy('start_date')} AS burn_date,
    {_num("translate(total_acres, '[]\"''()', '')")} AS acres_completed,
    burn_unit_name AS burn_name, 'TNC' AS entity_requesting, 'Complete' AS burn_status,
    CASE WHEN type_of_burn = 'Non-broadcast' THEN 'Pile' WHEN type_of_burn IS NOT NULL THEN 'Broadcast' END
      AS burntype_reported,
    latitude AS lat_permit, longitude AS lon_permit
  FROM trust_burns)
SELECT state, burn_date,
  CASE WHEN acres_completed IS NULL OR acres_completed < 0 THEN 0.0 ELSE acres_completed END AS acres_completed,
  burn_name, entity_requesting, burn_status, burntype_reported, lat_permit, lon_permit
FROM r
WHERE state IS NOT NULL AND NOT COALESCE(year(burn_date) IN (2023, 2024), FALSE)
"""

FIRST_LEGAL_DESCRIPTION = """
SELECT agency_group, short_permit_num, twn, twnd, rng, rngd, section_no, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY agency_group, short_permit_num ORDER BY line_no) AS rn
  FROM legal_descriptions) WHERE rn = 1
"""

BACKDATED_PERMIT_EXPIRY = f"""
SELECT permit_number, expiration_date, {_dmy('expiration_date')} AS expiry,
       CAST({_dmy('expiration_date')} - INTERVAL 1 YEAR AS DATE) AS issue_estimate
FROM (SELECT DISTINCT permit_number, expiration_date FROM burn_permits)
"""

CURRENT_REQUESTS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY revision DESC) AS rn FROM burn_requests)
WHERE rn = 1
"""

PERMIT_KEY_COVERAGE = """
WITH p AS (SELECT DISTINCT permit_number AS k FROM burn_permits),
r AS (SELECT DISTINCT permit_number AS k FROM burn_requests WHERE state = 'WA')
SELECT (SELECT count(*) FROM p) AS permits, (SELECT count(*) FROM r) AS request_permits,
  (SELECT count(*) FROM (SELECT k FROM p UNION SELECT k FROM r)) AS joined,
  (SELECT count(*) FROM p WHERE k IN (SELECT k FROM r WHERE k IS NOT NULL)) AS both,
  (SELECT count(*) FROM r WHERE k IS NULL OR k NOT IN (SELECT k FROM p)) AS orphan_requests,
  (SELECT count(*) FROM p WHERE k NOT IN (SELECT k FROM r WHERE k IS NOT NULL)) AS permits_without_requests
"""

DISTINCT_REPORT_ROWS = """
SELECT state, layout, record_id, burn_date, burn_name, agency, burn_type, acres_burned, latitude, longitude,
       count(*) AS copies
FROM agency_reports
GROUP BY ALL_COLUMNS_BUT_POSITION
"""

# Grouping key of the distinct-row audit: every column but file position and load time.
_REPORT_VALUE_COLUMNS = ("state, layout, report_year, record_id, burn_date, burn_name, agency, agency_id, unit, owner, "
                         "owner_code, burn_type, status, fire_use, acres_requested, acres_permitted, acres_burned, "
                         "acres_black, quantity, quantity_unit, pile_count, pile_unit_volume, pct_consumed, "
                         "pile_volume, volume_permitted, burn_days, tons, tons_per_acre, latitude, longitude, "
                         "location, legal_location, plss")
DISTINCT_REPORT_ROWS = DISTINCT_REPORT_ROWS.replace("ALL_COLUMNS_BUT_POSITION", _REPORT_VALUE_COLUMNS)

BURN_NAME_KEYWORDS = """
SELECT DISTINCT source_file, line_no, loaded_at, lower(burn_name) AS name_lower,
  contains(lower(burn_name), 'pile') AS has_pile,
  (contains(lower(burn_name), 'broadcast') OR contains(lower(burn_name), 'natural fuel')
   OR contains(lower(burn_name), 'underburn') OR contains(lower(burn_name), 'understory')
   OR contains(lower(burn_name), 'prescribed burn') OR contains(lower(burn_name), 'rx burn')) AS has_broadcast
FROM agency_reports
"""

# Name keyword rules shared by every classification query, on a column `nm` and a base class `cls`.
_CLASSIFY = """
CASE WHEN COALESCE(rep IN ('Range', 'Wildlife Habitat'), FALSE) AND COALESCE(contains(lower(nm), 'pile'), FALSE)
       THEN 'Pile'
     WHEN cls = 'Unknown' AND COALESCE(contains(lower(nm), 'pile'), FALSE) AND NOT COALESCE(bc, FALSE) THEN 'Pile'
     WHEN cls = 'Unknown' AND COALESCE(bc, FALSE) AND NOT COALESCE(contains(lower(nm), 'pile'), FALSE)
       THEN 'Broadcast'
     ELSE cls END
"""
_BROADCAST_WORDS = ("(contains(lower(nm), 'broadcast') OR contains(lower(nm), 'natural fuel') "
                    "OR contains(lower(nm), 'underburn') OR contains(lower(nm), 'understory') "
                    "OR contains(lower(nm), 'prescribed burn') OR contains(lower(nm), 'rx burn'))")

CLASSIFIED_REPORT_LINES = f"""
WITH r AS (
  SELECT DISTINCT source_file, line_no, loaded_at, {_t('burn_type')} AS rep, burn_name AS nm FROM agency_reports),
c AS (
  SELECT r.*, COALESCE(x.burntype_classified, 'Unknown') AS cls, {_BROADCAST_WORDS} AS bc
  FROM r LEFT JOIN burntype_crosswalk x ON x.burntype_reported = r.rep)
SELECT source_file, line_no, loaded_at, rep AS burntype_reported, {_CLASSIFY} AS burntype_classified FROM c
"""

CURRENT_LINES = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC) AS rn
  FROM agency_reports) WHERE rn = 1
"""

REPORT_DELIVERIES = f"""
SELECT state, layout, source_file, line_no, loaded_at, record_id, burn_date, burn_name, agency, burn_type,
       acres_requested, acres_permitted, acres_burned, latitude, longitude
FROM ({CURRENT_LINES})
"""

_MDY_LAYOUTS = "('AZ', 'CA', 'ID_AIRSHED', 'MT', 'NV_2020', 'NV_PRE2020', 'OR_SHEET', 'CO_ISSUE')"


TYPED_REPORT_LINES = f"""
WITH c AS ({CURRENT_LINES}),
p AS (
  SELECT c.*,
    string_split(regexp_extract(TRIM(location), '^\\((.*)\\)$', 1), ';') AS az_parts,
    regexp_full_match(TRIM(location), '\\(.*\\)') AS az_ok,
    list_filter(string_split(TRIM(regexp_extract(TRIM(location), ' / (.*)$', 1)), ' '), lambda x: x <> '') AS or_parts
  FROM c),
q AS (
  SELECT p.*,
    CASE WHEN layout = 'AZ' THEN (CASE WHEN az_ok AND len(az_parts) = 2 AND {_num('az_parts[1]')} IS NOT NULL
                                         AND {_num('az_parts[2]')} IS NOT NULL THEN {_num('az_parts[1]')} END)
         WHEN layout = 'OR_SHEET' THEN (CASE WHEN len(or_parts) = 2 AND {_num('or_parts[1]')} IS NOT NULL
                                         AND {_num('or_parts[2]')} IS NOT NULL THEN {_num('or_parts[1]')} END)
         ELSE {_num('latitude')} END AS lat,
    CASE WHEN layout = 'AZ' THEN (CASE WHEN az_ok AND len(az_parts) = 2 AND {_num('az_parts[1]')} IS NOT NULL
                                         AND {_num('az_parts[2]')} IS NOT NULL THEN {_num('az_parts[2]')} END)
         WHEN layout = 'OR_SHEET' THEN (CASE WHEN len(or_parts) = 2 AND {_num('or_parts[1]')} IS NOT NULL
                                         AND {_num('or_parts[2]')} IS NOT NULL THEN {_num('or_parts[2]')} END)
         ELSE {_num('longitude')} END AS lon
  FROM p)
SELECT source_file, line_no, state, layout,
  CASE WHEN layout IN {_MDY_LAYOUTS} THEN {_mdy('burn_date')}
       WHEN layout IN ('NM', 'UT') THEN {_ymd('burn_date')}
       WHEN layout = 'ID_PERMIT' THEN {_ts_date('burn_date')}
       WHEN layout IN ('WY_SMP1', 'WY_SMP2', 'WY_2022') THEN {_WY_DATE}
       WHEN layout LIKE 'CO_%' THEN make_date(report_year, 1, 1) END AS burn_date,
  {_num0('acres_requested')} AS acres_requested, {_num0('acres_permitted')} AS acres_permitted,
  {_num0('acres_burned')} AS acres_burned, {_num0('pile_volume')} AS pile_volume, {_num0('tons')} AS tons,
  lat, lon
FROM q
"""

REPAIRED_COORDINATE_SIGNS = f"""
SELECT source_file, line_no, lat, lon, abs(lat) AS lat_fixed, -abs(lon) AS lon_fixed,
  (COALESCE(lat < 0, FALSE) OR COALESCE(lon > 0, FALSE)) AS edited
FROM ({TYPED_REPORT_LINES})
"""

WYOMING_COORDINATE_REPAIR = f"""
WITH t AS (SELECT * FROM ({TYPED_REPORT_LINES}) WHERE layout IN ('WY_SMP1', 'WY_SMP2', 'WY_2022')),
a AS (SELECT *, CASE WHEN COALESCE(lat = lon, FALSE) THEN NULL ELSE lat END AS lat1,
                CASE WHEN COALESCE(lat = lon, FALSE) THEN NULL ELSE lon END AS lon1 FROM t),
b AS (SELECT *, CASE WHEN lat1 IN (1.0, 2.0) OR lat1 = 0 THEN NULL ELSE lat1 END AS lat3,
                CASE WHEN lon1 = 0 THEN NULL ELSE lon1 END AS lon3 FROM a)
SELECT source_file, line_no, lat, lon, lat3 AS lat_repaired,
  CASE WHEN lon3 > 0 THEN -lon3 ELSE lon3 END AS lon_repaired,
  (lat IS DISTINCT FROM lat3 OR lon IS DISTINCT FROM (CASE WHEN lon3 > 0 THEN -lon3 ELSE lon3 END)) AS changed
FROM b
"""

SEQUENCED_REQUESTS = f"""
WITH c AS (SELECT * FROM ({CURRENT_REQUESTS}) WHERE state = 'WA' AND permit_number IS NOT NULL),
r AS (SELECT permit_number, request_id, {_ts_date('planned_ignition_date')} AS planned, proposed_burn_area FROM c)
SELECT permit_number, request_id, planned,
  CAST(row_number() OVER (PARTITION BY permit_number ORDER BY planned NULLS LAST, request_id) AS INTEGER) AS seq,
  count(*) OVER (PARTITION BY permit_number) AS n_requests,
  sum(proposed_burn_area) OVER (PARTITION BY permit_number) AS total_proposed,
  CAST(planned - min(planned) OVER (PARTITION BY permit_number) AS INTEGER) AS day_span
FROM r
"""

# Every query above, by the name the jobs register it under.
REFERENCE_SQL = {
    "adapt_az": ARIZONA_PERMITS,
    "adapt_ca": CALIFORNIA_PERMITS,
    "adapt_co": COLORADO_PERMITS,
    "adapt_id_permits": IDAHO_PERMIT_SYSTEM,
    "adapt_id_airshed": IDAHO_AIRSHED_PERMITS,
    "adapt_mt": MONTANA_PERMITS,
    "adapt_nm": NEW_MEXICO_PERMITS,
    "adapt_nv": NEVADA_PERMITS,
    "adapt_or": OREGON_PERMITS,
    "adapt_ut": UTAH_PERMITS,
    "adapt_wy": WYOMING_PERMITS,
    "adapt_land_trust": LAND_TRUST_PERMITS,
    "first_legal_description": FIRST_LEGAL_DESCRIPTION,
    "backdate_permit_expiry": BACKDATED_PERMIT_EXPIRY,
    "upsert_request_revisions": CURRENT_REQUESTS,
    "permit_key_coverage": PERMIT_KEY_COVERAGE,
    "distinct_report_rows": DISTINCT_REPORT_ROWS,
    "burn_name_keywords": BURN_NAME_KEYWORDS,
    "classify_burn_type": CLASSIFIED_REPORT_LINES,
    "or_detail_rows": OREGON_DETAIL_ROWS,
    "load_report_deliveries": REPORT_DELIVERIES,
    "type_report_lines": TYPED_REPORT_LINES,
    "repair_coordinate_signs": REPAIRED_COORDINATE_SIGNS,
    "wy_coordinate_repair": WYOMING_COORDINATE_REPAIR,
    "sequence_requests": SEQUENCED_REQUESTS,
}


def _leading(c: str) -> str:
    """The number at the start of text such as '12 acres'."""
    head = f"regexp_extract(TRIM({c}), '^([+-]?[0-9][0-9,]*(\\.[0-9]*)?|[+-]?\\.[0-9]+)', 1)"
    return _num(head)


WA_JOINED = f"""
WITH p AS (SELECT DISTINCT permit_number, expiration_date, harvest_acres, unit_name, burn_types, agency, lat_long,
                           legal_description, est_tonnage FROM burn_permits),
r AS (SELECT * FROM ({CURRENT_REQUESTS}) WHERE state = 'WA'),
j AS (
  SELECT p.*, r.request_id AS rid, r.permit_number AS rpn, r.planned_ignition_date, r.proposed_burn_area,
         r.post_burn_area, r.total_proposed_quantity, r.burn_type AS rtype, r.agency AS ragency,
         r.latitude AS rlat, r.longitude AS rlon,
         regexp_split_to_array(TRIM(p.lat_long), '\\s*,\\s*') AS ll
  FROM p FULL JOIN r ON p.permit_number = r.permit_number),
b AS (
  SELECT rid IS NOT NULL AS has_req, *,
    CASE WHEN len(ll) = 2 THEN {_num('ll[1]')} END AS plat, CASE WHEN len(ll) = 2 THEN {_num('ll[2]')} END AS plon,
    {_leading('est_tonnage')} AS ptons
  FROM j)
"""

WA_BRANCH_ROWS = WA_JOINED + f"""
SELECT rid,
  COALESCE(permit_number, rpn) AS source_id,
  CASE WHEN has_req THEN {_ts_date('planned_ignition_date')}
       ELSE CAST({_dmy('expiration_date')} - INTERVAL 1 YEAR AS DATE) END AS burn_date,
  CASE WHEN has_req THEN proposed_burn_area END AS acres_requested,
  {_leading('harvest_acres')} AS acres_permitted,
  CASE WHEN has_req THEN post_burn_area END AS acres_completed,
  unit_name AS burn_name,
  CASE WHEN has_req THEN rtype ELSE burn_types END AS burntype_reported,
  CASE WHEN has_req THEN ragency ELSE agency END AS entity_requesting,
  CASE WHEN has_req THEN rlat ELSE plat END AS lat_permit,
  CASE WHEN has_req THEN rlon ELSE plon END AS lon_permit,
  legal_description AS legal_descrip,
  CASE WHEN has_req THEN total_proposed_quantity ELSE ptons END AS tons,
  CASE WHEN has_req THEN (CASE WHEN post_burn_area IS NULL THEN 'Unknown' WHEN post_burn_area = 0 THEN 'Incomplete'
                               WHEN post_burn_area > 0 THEN 'Complete' END)
       ELSE (CASE WHEN ptons >= 100 THEN 'Incomplete' ELSE 'Unknown' END) END AS burn_status
FROM b
"""

WASHINGTON_PERMITS = f"""
WITH d AS (SELECT DISTINCT * EXCLUDE (rid) FROM ({WA_BRANCH_ROWS})),
f AS (SELECT * REPLACE (CASE WHEN lon_permit > 0 THEN -lon_permit ELSE lon_permit END AS lon_permit,
                        CASE WHEN lat_permit > 60 THEN lat_permit - 36 ELSE lat_permit END AS lat_permit) FROM d)
SELECT source_id, burn_date, acres_requested, acres_permitted, acres_completed, burn_name, burntype_reported,
  entity_requesting, CASE WHEN lat_permit <> 0 THEN lat_permit END AS lat_permit,
  CASE WHEN lon_permit <> 0 THEN lon_permit END AS lon_permit, legal_descrip, tons, burn_status
FROM f
"""

PERMIT_BALANCE = f"""
SELECT source_id, count(*) AS requests, max(acres_permitted) AS permitted,
  CASE WHEN count(acres_completed) = count(*) THEN sum(acres_completed) END AS burned,
  max(acres_permitted) - (CASE WHEN count(acres_completed) = count(*) THEN sum(acres_completed) END) AS balance
FROM ({WA_BRANCH_ROWS}) WHERE rid IS NOT NULL
GROUP BY source_id
"""

COORDINATE_AGREEMENT = f"""
WITH p AS (SELECT DISTINCT * FROM burn_permits),
r AS (SELECT * FROM ({CURRENT_REQUESTS}) WHERE state = 'WA'),
j AS (SELECT regexp_split_to_array(TRIM(p.lat_long), '\\s*,\\s*') AS ll, r.latitude FROM r JOIN p USING (permit_number)),
k AS (SELECT CASE WHEN len(ll) = 2 THEN {_num('ll[1]')} END AS a, latitude AS b FROM j)
SELECT CASE WHEN a IS NULL OR b IS NULL THEN 'unknown' WHEN a = b THEN 'equal' ELSE 'different' END AS agreement,
       count(*) AS pairs
FROM k GROUP BY 1
"""

UTAH_REPORT_REQUEST_MATCHES = f"""
WITH rep AS (
  SELECT burn_name AS name, {_ymd('burn_date')} AS burn_date, agency, unit, acres_burned,
         {_num('latitude')} AS lat, {_num('longitude')} AS lng
  FROM agency_reports WHERE layout = 'UT' AND {_ymd('burn_date')} IS NOT NULL),
req AS (
  SELECT burn_name AS rname, latitude AS rlat, longitude AS rlng, request_id,
         COALESCE({_ts_date('planned_ignition_date')}, {_ymd('planned_ignition_date')}) AS start_date,
         proposed_burn_area AS request_acres, burn_type AS request_type
  FROM ({CURRENT_REQUESTS}) WHERE state = 'UT')
SELECT DISTINCT name, burn_date, agency, unit, acres_burned, lat, lng, request_id, start_date, request_acres,
       request_type
FROM rep LEFT JOIN req
  ON rep.name IS NOT DISTINCT FROM req.rname AND rep.lat IS NOT DISTINCT FROM req.rlat
 AND rep.lng IS NOT DISTINCT FROM req.rlng AND year(rep.burn_date) IS NOT DISTINCT FROM year(req.start_date)
"""

REFERENCE_SQL.update({
    "merge_wa_permits_requests": WASHINGTON_PERMITS,
    "permit_balance": PERMIT_BALANCE,
    "coordinate_agreement": COORDINATE_AGREEMENT,
    "match_ut_reports_requests": UTAH_REPORT_REQUEST_MATCHES,
})


_PERMIT_COLUMNS = ["source_id", "burn_date", "acres_requested", "acres_permitted", "acres_completed", "pile_volume",
                   "burn_name", "burntype_reported", "entity_requesting", "lat_permit", "lon_permit", "legal_descrip",
                   "tons", "burn_status"]
_PERMIT_TYPES = {"burn_date": "DATE", "source_id": "VARCHAR", "burn_name": "VARCHAR", "burntype_reported": "VARCHAR",
                 "entity_requesting": "VARCHAR", "legal_descrip": "VARCHAR", "burn_status": "VARCHAR"}


def _as_permits(state: str, sql: str, present: list[str]) -> str:
    cols = [c if c in present else f"CAST(NULL AS {_PERMIT_TYPES.get(c, 'DOUBLE')}) AS {c}" for c in _PERMIT_COLUMNS]
    return f"SELECT '{state}' AS state, {', '.join(cols)} FROM ({sql})"


_HARMONIZED_PARTS = [
    ("AZ", ARIZONA_PERMITS, ["source_id", "burn_date", "acres_requested", "acres_completed", "burn_name",
                             "burntype_reported", "entity_requesting", "lat_permit", "lon_permit", "burn_status"]),
    ("CA", CALIFORNIA_PERMITS, ["burn_date", "acres_requested", "acres_completed", "lat_permit", "lon_permit",
                                "burn_name", "burntype_reported", "entity_requesting", "legal_descrip", "tons",
                                "burn_status"]),
    ("CO", COLORADO_PERMITS, ["source_id", "burn_date", "acres_permitted", "acres_completed", "pile_volume",
                              "burn_name", "burntype_reported", "entity_requesting", "lat_permit", "lon_permit",
                              "legal_descrip", "burn_status"]),
    ("ID", IDAHO_AIRSHED_PERMITS, ["source_id", "burn_date", "acres_requested", "acres_completed", "burn_name",
                                   "burntype_reported", "entity_requesting", "lat_permit", "lon_permit", "tons",
                                   "burn_status"]),
    ("MT", MONTANA_PERMITS, ["source_id", "burn_date", "acres_requested", "acres_completed", "burn_name",
                             "burntype_reported", "entity_requesting", "lat_permit", "lon_permit", "tons",
                             "burn_status"]),
    ("NM", NEW_MEXICO_PERMITS, ["source_id", "burn_date", "acres_permitted", "acres_completed", "pile_volume",
                                "burn_name", "burntype_reported", "entity_requesting", "lat_permit", "lon_permit",
                                "burn_status"]),
    ("NV", NEVADA_PERMITS, ["source_id", "burn_date", "acres_requested", "pile_volume", "burn_name",
                            "burntype_reported", "entity_requesting", "lat_permit", "lon_permit", "burn_status"]),
    ("OR", OREGON_PERMITS, ["source_id", "burn_date", "acres_completed", "tons", "burn_name", "burntype_reported",
                            "entity_requesting", "lat_permit", "lon_permit", "burn_status"]),
    ("UT", UTAH_PERMITS, ["burn_date", "acres_completed", "burn_name", "entity_requesting", "lat_permit",
                          "lon_permit", "burn_status"]),
    ("WY", WYOMING_PERMITS, ["source_id", "burn_date", "acres_permitted", "acres_completed", "pile_volume",
                             "burn_name", "entity_requesting", "lat_permit", "lon_permit", "burn_status"]),
    ("WA", WASHINGTON_PERMITS, ["source_id", "burn_date", "acres_requested", "acres_permitted", "acres_completed",
                                "burn_name", "burntype_reported", "entity_requesting", "lat_permit", "lon_permit",
                                "legal_descrip", "tons", "burn_status"]),
]

HARMONIZED_PERMITS = "\nUNION ALL\n".join(_as_permits(s, q, cols) for s, q, cols in _HARMONIZED_PARTS)

BURN_DATABASE = f"""
WITH h AS ({HARMONIZED_PERMITS}),
c AS (
  SELECT h.*, CAST(year(burn_date) AS INTEGER) AS year, abs(lat_permit) AS lat, -abs(lon_permit) AS lon,
    COALESCE(x.burntype_classified, 'Unknown') AS cls,
    COALESCE(contains(lower(burn_name), 'pile'), FALSE) AS kp,
    COALESCE(contains(lower(burn_name), 'broadcast') OR contains(lower(burn_name), 'natural fuel')
             OR contains(lower(burn_name), 'underburn') OR contains(lower(burn_name), 'understory')
             OR contains(lower(burn_name), 'prescribed burn') OR contains(lower(burn_name), 'rx burn'), FALSE) AS kb
  FROM h LEFT JOIN burntype_crosswalk x ON x.burntype_reported = h.burntype_reported),
r AS (
  SELECT state, year, source_id, burn_name, lat AS lat_permit, lon AS lon_permit, burntype_reported,
    CASE WHEN COALESCE(burntype_reported IN ('Range', 'Wildlife Habitat'), FALSE) AND kp THEN 'Pile'
         WHEN cls = 'Unknown' AND kp AND NOT kb THEN 'Pile'
         WHEN cls = 'Unknown' AND kb AND NOT kp THEN 'Broadcast' ELSE cls END AS burntype_classified,
    greatest(COALESCE(acres_permitted, 0.0), 0.0) AS ap, greatest(COALESCE(acres_requested, 0.0), 0.0) AS ar,
    greatest(COALESCE(acres_completed, 0.0), 0.0) AS ac, entity_requesting
  FROM c),
s AS (
  SELECT * FROM r WHERE year BETWEEN 2017 AND 2022
    AND NOT COALESCE(burntype_reported IN ('Field Burn', 'Crop Residue Disposal and CRP on Reservations',
                                           'Crop Residue, Pasture, and CRP burning'), FALSE)
    AND COALESCE(burntype_classified <> 'Yard waste', TRUE)),
b AS (
  SELECT state, year, source_id, burn_name, burntype_classified, lat_permit, lon_permit,
    sum(ap) AS sum_permit, sum(ar) AS sum_request, max(ar) AS max_request, sum(ac) AS sum_complete,
    CASE WHEN count(entity_requesting) = count(*) THEN max(entity_requesting) END AS entity
  FROM s GROUP BY state, year, source_id, burn_name, burntype_classified, lat_permit, lon_permit)
SELECT *, CASE WHEN sum_permit > 0 THEN sum_permit WHEN max_request > 0 THEN max_request ELSE sum_complete END
            AS acre_planned
FROM b
"""

BROADCAST_ACRES_BY_STATE = f"""
WITH per AS (
  SELECT state, sum(CASE WHEN sum_permit > 0 THEN sum_permit WHEN max_request > 0 THEN max_request ELSE 0 END)
           AS planned, sum(sum_complete) AS completed
  FROM ({BURN_DATABASE}) WHERE burntype_classified = 'Broadcast' GROUP BY state),
kept AS (SELECT * FROM per WHERE planned > 0 AND completed > 0),
reg AS (SELECT sum(planned) AS planned, sum(completed) AS completed FROM kept)
SELECT state, 'Planned' AS status, planned AS acres, CAST(NULL AS DOUBLE) AS share FROM kept
UNION ALL SELECT state, 'Completed', completed, NULL FROM kept
UNION ALL SELECT 'Region', 'Planned', planned, planned / (planned + completed) FROM reg
UNION ALL SELECT 'Region', 'Completed', completed, completed / (planned + completed) FROM reg
"""

REPORT_DUPLICATE_AUDIT = f"""
WITH k AS (SELECT state, source_id, burn_date, burn_name, lat_permit, lon_permit, count(*) AS n
           FROM ({HARMONIZED_PERMITS}) GROUP BY ALL)
SELECT state, CAST(sum(n) AS BIGINT) AS records, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS repeated_keys,
  CAST(COALESCE(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS repeated_records, count(*) / sum(n) AS unique_share
FROM k GROUP BY state
"""

BURN_TYPE_FREQUENCY = f"""
WITH h AS ({HARMONIZED_PERMITS}),
c AS (SELECT h.state, h.burntype_reported AS rep, h.burn_name AS nm, COALESCE(x.burntype_classified, 'Unknown') AS cls,
             {_BROADCAST_WORDS} AS bc
      FROM h LEFT JOIN burntype_crosswalk x ON x.burntype_reported = h.burntype_reported)
SELECT state, rep AS burntype_reported, {_CLASSIFY} AS burntype_classified, count(*) AS records
FROM c GROUP BY ALL
"""

REFERENCE_SQL.update({
    "harmonize_agency_reports": HARMONIZED_PERMITS,
    "build_burn_database": BURN_DATABASE,
    "broadcast_acres_by_state": BROADCAST_ACRES_BY_STATE,
    "report_duplicate_audit": REPORT_DUPLICATE_AUDIT,
    "burn_type_frequency": BURN_TYPE_FREQUENCY,
})

OREGON_PAGE_TOTALS = f"""
WITH c AS (SELECT * FROM ({CURRENT_LINES}) WHERE layout = 'OR_SHEET'),
m AS (
  SELECT source_file, line_no, COALESCE(TRIM(record_id) = 'Registration #', FALSE) AS head,
    COALESCE(suffix(TRIM(burn_name), 'Total'), FALSE) AS total,
    COALESCE(regexp_full_match({_OR_CLEAN}, '[0-9]+'), FALSE) AS detail,
    {_num('acres_burned')} AS acres, {_num('tons')} AS tons
  FROM c),
p AS (SELECT *, sum(CAST(head AS INTEGER)) OVER (PARTITION BY source_file ORDER BY line_no
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS page FROM m),
f AS (SELECT source_file, page, min(line_no) FILTER (WHERE total) AS total_line FROM p GROUP BY ALL),
r AS (SELECT p.*, f.total_line FROM p JOIN f USING (source_file, page)
      WHERE page > 0 AND total_line IS NOT NULL AND line_no <= total_line),
g AS (
  SELECT source_file, total_line,
    COALESCE(sum(acres) FILTER (WHERE detail), 0.0) AS detail_acres,
    COALESCE(sum(tons) FILTER (WHERE detail), 0.0) AS detail_tons,
    max(acres) FILTER (WHERE line_no = total_line) AS printed_acres,
    max(tons) FILTER (WHERE line_no = total_line) AS printed_tons
  FROM r GROUP BY source_file, total_line)
SELECT *, COALESCE(abs(detail_acres - printed_acres) < 1e-6, FALSE)
          AND COALESCE(abs(detail_tons - printed_tons) < 1e-6, FALSE) AS ok
FROM g
"""

REFERENCE_SQL["or_total_check"] = OREGON_PAGE_TOTALS
