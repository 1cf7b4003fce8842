"""DuckDB SQL equivalents of the standard reports."""

from blotter.plans import sql_parts as sql

TOP_MONTHS_PER_YEAR = f"""
WITH {sql.CRIMES}
{sql.top_three_months(f"(SELECT {sql.extract_year_month('date_occ')} FROM crimes)")}
"""

_TOP_MONTHS_WITH_TIES_SQL = """months AS (
    SELECT date_occ[7:10] AS year, date_occ[1:2] AS month, count(*) AS crime_total FROM crimes GROUP BY 1, 2
)
SELECT * FROM (
    SELECT *, 1 + (SELECT count(*) FROM months o
                   WHERE o.year IS NOT DISTINCT FROM m.year AND o.crime_total > m.crime_total) AS ranking
    FROM months m)
WHERE ranking <= 3
"""

TOP_MONTHS_PER_YEAR_WITH_TIES = f"WITH {sql.CRIMES}, {_TOP_MONTHS_WITH_TIES_SQL}"

TOP_MONTHS_WITH_TIES_FROM_CSV = f"""
WITH {sql.csv_records_cte("crime_lines")}, crimes AS (SELECT fields[3] AS date_occ FROM records), {_TOP_MONTHS_WITH_TIES_SQL}
"""

TOP_MONTHS_FROM_CSV = f"""
WITH {sql.csv_records_cte("crime_lines")}
{sql.top_three_months(f"(SELECT {sql.extract_year_month('fields[3]')} FROM records)")}
"""

STREET_CRIMES_BY_DAY_PART = f"""
WITH {sql.CRIMES}
SELECT part_of_day, count(*) AS crime_total FROM crimes WHERE premis_desc = 'STREET' GROUP BY ALL
"""

_TIME_AS_MINUTES_CTE = f"""{sql.CRIMES}, street AS (
    SELECT part_of_day AS clock_part, {sql.parse_signed_integer("time_occ")} AS number,
           CASE WHEN number BETWEEN 300 AND 719 THEN 'Morning' WHEN number BETWEEN 720 AND 1019 THEN 'Afternoon'
                WHEN number BETWEEN 1020 AND 1259 THEN 'Evening' ELSE 'Night' END AS literal_part
    FROM crimes WHERE premis_desc = 'STREET'
)"""

STREET_CRIMES_BY_DAY_PART_LITERAL = f"""
WITH {_TIME_AS_MINUTES_CTE}
SELECT literal_part AS part_of_day, count(*) AS crime_total FROM street GROUP BY ALL
"""

STREET_DAY_PART_SHIFTS = f"""
WITH {_TIME_AS_MINUTES_CTE}
SELECT clock_part, literal_part, count(*) AS crime_total, clock_part IS NOT DISTINCT FROM literal_part AS agree
FROM street GROUP BY ALL
"""

STREET_CRIMES_FROM_LINES = f"""
WITH {sql.csv_records_cte("crime_lines")}
SELECT {sql.day_part("clock")} AS part_of_day, count(*) AS crime_total
FROM (SELECT {sql.parse_hhmm("fields[4]")} AS clock FROM records WHERE fields[16] = 'STREET')
GROUP BY ALL
"""

_FIREARM_PAIRS_CTE = f"""{sql.CRIMES}, {sql.STATIONS}, pairs AS (
    SELECT division, lat, lon, y, x FROM crimes JOIN stations USING (area_key)
    WHERE is_firearm AND (lat != 0 OR lon != 0) AND division IS NOT NULL
), {sql.geodesics_cte("pairs")}"""

DIVISION_FIREARM_DISTANCE = f"""
WITH {_FIREARM_PAIRS_CTE}
SELECT division, avg(km) AS average_distance, count(*) AS incidents_total
FROM pairs LEFT JOIN geodesics USING (lat, lon, y, x) GROUP BY ALL
"""

DIVISION_DISTANCE_BY_FILTER = f"""
WITH {_FIREARM_PAIRS_CTE}
SELECT division, count(*) AS both_rule_total, avg(km) AS both_rule_km,
       count(*) FILTER (lat != 0 AND lon != 0) AS either_rule_total,
       avg(km) FILTER (lat != 0 AND lon != 0) AS either_rule_km,
       count(*) FILTER ({sql.IN_CITY}) AS in_city_total, avg(km) FILTER ({sql.IN_CITY}) AS in_city_km
FROM pairs LEFT JOIN geodesics USING (lat, lon, y, x) GROUP BY ALL
"""

DIVISION_FIREARM_DISTANCE_FROM_LINES = f"""
WITH {sql.csv_records_cte("crime_lines")}, {sql.csv_records_cte("lookup_lines", "lookups")}, stations AS (
    SELECT area_key, division, lat AS y, lon AS x
    FROM (SELECT line_id, {sql.parse_numeric_code("fields[6]")} AS area_key, fields[4] AS division,
                 try_cast(fields[2] AS double) AS lat, try_cast(fields[1] AS double) AS lon
          FROM lookups WHERE file_name = 'police_stations.v2.csv')
    WHERE {sql.IS_LOCATED} QUALIFY line_id = max(line_id) OVER (PARTITION BY area_key)
), pairs AS (
    SELECT division, lat, lon, y, x
    FROM (SELECT {sql.parse_numeric_code("fields[5]")} AS area_key, fields[17] AS weapon_used_cd,
                 try_cast(fields[27] AS double) AS lat, try_cast(fields[28] AS double) AS lon FROM records)
    LEFT JOIN stations USING (area_key)
    WHERE {sql.IS_FIREARM} AND {sql.IS_LOCATED}
), {sql.geodesics_cte("pairs")}
SELECT division, if(count(km) < count(*), 'inf'::double, avg(km) / 1.609344) AS mean_distance,
       count(*) AS total_incidents
FROM pairs LEFT JOIN geodesics USING (lat, lon, y, x) GROUP BY division
"""

DATASET_SHAPE_REPORT = f"""
WITH {sql.CRIMES}
SELECT 'crimes_past' AS dataset, count(*) AS n_rows, 28 AS n_cols FROM crimes_past
UNION ALL SELECT 'crimes_recent', count(*), 28 FROM crimes_recent
UNION ALL SELECT 'filtered', count(*), 28 FROM crimes WHERE lat != 0 OR lon != 0
"""

ALL_REPORTS = f"""
WITH {sql.CRIMES}, {sql.STATIONS}
SELECT 'top_months' AS report, printf('%04d-%02d', year, month) AS label, crime_total AS total
FROM ({sql.top_three_months("crimes WHERE day IS NOT NULL")})
UNION ALL
SELECT 'street_day_parts', part_of_day, count(*) FROM crimes
WHERE premis_desc = 'STREET' AND clock IS NOT NULL GROUP BY part_of_day
UNION ALL
SELECT 'division_firearms', division, count(*) FROM crimes JOIN stations USING (area_key)
WHERE is_firearm AND (lat != 0 OR lon != 0) AND division IS NOT NULL GROUP BY division
"""
