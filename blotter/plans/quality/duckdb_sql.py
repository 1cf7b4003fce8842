"""DuckDB SQL equivalents of the data quality jobs."""

from pyspark.sql.types import StringType, StructField

from blotter.plans import sql_parts as sql
from blotter.sources import schemas
from blotter.sources.data_folder import CRIME_TABLES


def _column_profile_sql(table: str, field: StructField) -> str:
    name = field.name
    is_string = isinstance(field.dataType, StringType)
    n_blank = f"count(*) FILTER (trim({name}, ' ') = '')" if is_string else "NULL"
    max_length = f"max(length({name}))" if is_string else "NULL"
    return f"""
SELECT '{table}' AS source, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
       count(DISTINCT {name}) AS n_distinct, {n_blank} AS n_blank, {max_length} AS max_length FROM {table}
"""


COLUMN_PROFILE = "UNION ALL".join(
    _column_profile_sql(table, field)
    for table in CRIME_TABLES
    for field in schemas.CRIMES
)

NULL_ISLAND_AUDIT = f"""
WITH {sql.CRIMES}, states AS (
    SELECT source,
           CASE WHEN lat IS NULL THEN 'null' WHEN lat = 0 THEN 'zero'
                WHEN abs(lat) <= 90 THEN 'valid' ELSE 'out_of_range' END AS lat_state,
           CASE WHEN lon IS NULL THEN 'null' WHEN lon = 0 THEN 'zero'
                WHEN abs(lon) <= 180 THEN 'valid' ELSE 'out_of_range' END AS lon_state,
           count(*) AS n_rows
    FROM crimes GROUP BY ALL
)
SELECT *, lat_state NOT IN ('null', 'zero') OR lon_state NOT IN ('null', 'zero') AS kept_by_both_rule,
          lat_state NOT IN ('null', 'zero') AND lon_state NOT IN ('null', 'zero') AS kept_by_either_rule
FROM states
"""

STATION_KEY_AUDIT = f"""
WITH {sql.CRIMES}, {sql.STATIONS}, counts AS (
    SELECT area_key,
           (SELECT count(*) FROM crimes c WHERE c.area_key IS NOT DISTINCT FROM k.area_key) AS n_incidents,
           (SELECT count(*) FROM stations s WHERE s.area_key IS NOT DISTINCT FROM k.area_key) AS n_stations,
           (SELECT count(*) FROM crimes c WHERE c.area_key IS NOT DISTINCT FROM k.area_key
            AND c.area IN (SELECT prec FROM stations)) AS n_text_matches
    FROM (SELECT area_key FROM crimes UNION SELECT area_key FROM stations) k
)
SELECT *, CASE WHEN area_key IS NULL THEN 'unreadable' WHEN n_stations = 0 THEN 'no_station'
               WHEN n_stations > 1 THEN 'several_stations' WHEN n_incidents = 0 THEN 'no_incidents'
               ELSE 'ok' END AS finding
FROM counts
"""

REPEATED_REPORT_NUMBERS = f"""
WITH {sql.CRIMES}
SELECT dr_no, count(*) FILTER (source = 'crimes_past') AS rows_past,
       count(*) FILTER (source = 'crimes_recent') AS rows_recent,
       count(DISTINCT ({", ".join(schemas.CRIMES.names)})) AS n_versions,
       count(DISTINCT status_cd) > 1 AS status_conflict
FROM crimes GROUP BY dr_no HAVING count(*) > 1
"""

REFILED_INCIDENTS = f"""
WITH {sql.CRIMES}
SELECT DISTINCT dr_no,
       min(dr_no) OVER (PARTITION BY day, clock, lat, lon, crm_cd, vict_age, vict_sex) AS original_dr_no
FROM crimes WHERE is_located AND day IS NOT NULL AND clock IS NOT NULL
QUALIFY dr_no > original_dr_no
"""

CLEAN_CRIMES = f"""
WITH {sql.CRIMES}
SELECT dr_no, day + make_time(clock // 100, clock % 100, 0) AS occurred_at, year, area_key AS area,
       nullif(upper(trim(premis_desc, ' ')), '') AS premise, is_firearm,
       if(is_located, lat, NULL) AS lat, if(is_located, lon, NULL) AS lon
FROM (SELECT DISTINCT * EXCLUDE (source) FROM crimes)
WHERE day IS NOT NULL AND clock IS NOT NULL AND area_key IS NOT NULL
"""

REPAIRED_COORDINATES = rf"""
WITH {sql.CRIMES}, addressed AS (
    SELECT *, nullif(trim(regexp_replace(upper(address), '\s+', ' ', 'g'), ' '), '') AS tidy FROM crimes
), usual AS (
    SELECT tidy, lat, lon, count(*) AS support FROM addressed WHERE is_located GROUP BY tidy, lat, lon
    QUALIFY row_number() OVER (PARTITION BY tidy ORDER BY count(*) DESC, lat, lon) = 1
)
SELECT dr_no, usual.lat, usual.lon, coalesce(support, 0) AS support
FROM addressed LEFT JOIN usual USING (tidy) WHERE NOT is_located
"""

REPORT_NUMBERS_PER_AREA = f"""
WITH {sql.CRIMES}
SELECT area_key AS area, list(DISTINCT dr_no) AS numbers FROM crimes GROUP BY ALL
"""

CODE_TABLE_ENTRIES = f"""
WITH {sql.CRIMES}, pairs AS (
    SELECT 'area' AS code_table, area_key::varchar AS code, area_name AS written FROM crimes
    UNION ALL SELECT 'crime_type', crm_cd, crm_cd_desc FROM crimes
    UNION ALL SELECT 'premises', premis_cd, premis_desc FROM crimes
    UNION ALL SELECT 'weapon', weapon_used_cd, weapon_desc FROM crimes
    UNION ALL SELECT 'status', status_cd, status_desc FROM crimes
), counted AS (
    SELECT *, count(written) OVER (PARTITION BY code_table, code, written) AS uses FROM pairs
), chosen AS (
    SELECT *, first_value(written) OVER (PARTITION BY code_table, code ORDER BY uses DESC, written) AS description
    FROM counted
)
SELECT code_table, code, description, count(*) AS crime_total, count(*) FILTER (written != description) AS n_conflicting
FROM chosen GROUP BY ALL
"""
