"""DuckDB reference queries for each streaming job's output after all input has been processed."""

from blotter.plans import sql_parts as sql

_FEED_CTE = "feed AS (SELECT DISTINCT * FROM crime_updates)"

STORED_LINES = f"""
SELECT line_id, file_name, fields[1] AS dr_no, fields[3] AS date_occ, fields[4] AS time_occ, fields[5] AS area,
       fields[16] AS premis_desc, fields[17] AS weapon_used_cd
FROM (SELECT *, {sql.csv_fields("line_text")} AS fields FROM crime_lines)
WHERE trim(line_text, ' ') != '' AND NOT starts_with(line_text, 'DR_NO,')
"""

TOP_MONTHS = f"WITH {sql.CRIMES} {sql.top_three_months('crimes WHERE day IS NOT NULL')}"

STREET_COUNTS = f"""
WITH {sql.CRIMES}
SELECT area_key AS area, part_of_day, count(*) AS crime_total FROM crimes WHERE premis_desc = 'STREET' GROUP BY ALL
"""

DIVISION_DISTANCES = f"""
WITH {sql.CRIMES}, {sql.STATIONS}, pairs AS (
    SELECT division, lat, lon, y, x FROM crimes JOIN stations USING (area_key)
    WHERE is_firearm AND is_located AND division IS NOT NULL
), {sql.geodesics_cte("pairs")}
SELECT division, avg(km) AS average_distance, count(*) AS incidents_total
FROM pairs JOIN geodesics USING (lat, lon, y, x) GROUP BY ALL
"""

DISTINCT_CHANGES = f"""
WITH {_FEED_CTE}
SELECT update_id, dr_no, change_type, changed_at, received_at > changed_at + INTERVAL 1 HOUR AS is_late FROM feed
"""

CURRENT_REPORTS = f"""
WITH {sql.LATEST_CHANGES}
SELECT dr_no, update_id, changed_at, date_occ, area, status_cd, lat, lon FROM latest WHERE change_type != 'WITHDRAW'
"""

SLIDING_AREA_COUNTS = f"""
WITH {_FEED_CTE}
SELECT time_bucket(INTERVAL 6 HOURS, changed_at) - to_hours(back) AS window_start, {sql.parse_numeric_code("area")} AS area,
       count(*) AS new_reports, count(*) FILTER ({sql.IS_FIREARM}) AS firearm_reports
FROM feed, unnest([0, 6, 12, 18]) offsets(back) WHERE change_type = 'NEW' GROUP BY 1, 2
"""

FIREARM_BURSTS = f"""
WITH {_FEED_CTE}, marked AS (
    SELECT lat, lon, changed_at,
           changed_at > lag(changed_at) OVER (PARTITION BY lat, lon ORDER BY changed_at) + INTERVAL 72 HOURS AS starts
    FROM feed WHERE change_type = 'NEW' AND {sql.IS_FIREARM} AND {sql.IS_LOCATED}
)
SELECT lat, lon, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS n_reports
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY lat, lon ORDER BY changed_at) AS burst FROM marked)
GROUP BY lat, lon, burst
"""

TIME_TO_CLEARANCE = f"""
WITH {_FEED_CTE}
SELECT o.update_id AS opening_id, c.update_id AS clearing_id, dr_no,
       (epoch_us(c.changed_at) - epoch_us(o.changed_at)) // 1000000 AS seconds_between
FROM (FROM feed WHERE change_type = 'NEW') o
JOIN (FROM feed WHERE change_type = 'AMEND' AND {sql.IS_CLEARED}) c USING (dr_no)
WHERE c.changed_at BETWEEN o.changed_at AND o.changed_at + INTERVAL 168 HOURS
"""
