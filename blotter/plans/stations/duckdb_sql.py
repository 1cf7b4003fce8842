"""DuckDB reference queries for the station jobs, using brute-force distances for all location-station pairs."""

from blotter.plans import sql_parts as sql

_RANKED_STATIONS_CTE = f"""{sql.DISTANCES}, located AS (FROM crimes WHERE is_located), ranked AS (
    SELECT lat, lon, fid, division, km, row_number() OVER (PARTITION BY lat, lon ORDER BY km, fid) AS place
    FROM geodesics JOIN stations USING (y, x)
), own AS (
    SELECT located.*, fid AS own_fid, km AS own_km
    FROM located JOIN own_stations USING (area_key) JOIN geodesics USING (lat, lon, y, x)
)"""

FIREARM_INCIDENT_EXTRACT = f"""
WITH {sql.CRIMES}
SELECT source, dr_no, date_occ, area, weapon_used_cd, lat, lon FROM crimes WHERE is_firearm AND lat != 0 AND lon != 0
"""

INCIDENT_STATION_DISTANCES = f"""
WITH {sql.DISTANCES}
SELECT dr_no, lat, lon, fid, division, if(is_located, km, NULL) AS distance_km, distance_km / 1.609344 AS distance_miles
FROM crimes LEFT JOIN stations USING (area_key) LEFT JOIN geodesics USING (lat, lon, y, x)
"""

FARTHEST_FIREARM_INCIDENTS = f"""
WITH {_RANKED_STATIONS_CTE}
SELECT DISTINCT dr_no, lat, lon, own_fid AS fid, own_km AS distance_km FROM own WHERE is_firearm
ORDER BY distance_km DESC, dr_no, lat, lon, fid LIMIT 100
"""

SORTED_DISTANCES_PER_STATION = f"""
WITH {_RANKED_STATIONS_CTE}
SELECT own_fid AS fid, list(own_km ORDER BY own_km) AS distances FROM own GROUP BY ALL
"""

NEAREST_STATION_PER_LOCATION = f"""
WITH {_RANKED_STATIONS_CTE}
SELECT lat, lon, count(*) AS n_incidents, fid, division, km AS distance_km
FROM located JOIN ranked USING (lat, lon) WHERE place = 1 GROUP BY ALL
"""

NEAREST_STATION_REPORT = f"""
WITH {_RANKED_STATIONS_CTE}
SELECT division, avg(km) AS average_distance, count(*) AS incidents_total
FROM located JOIN ranked USING (lat, lon) WHERE place = 1 AND is_firearm GROUP BY ALL
"""

FIREARM_DISTANCE_BY_YEAR = f"""
WITH {_RANKED_STATIONS_CTE}
SELECT year, count(*) AS incidents_total, avg(own_km) AS average_own_km, avg(km) AS average_nearest_km
FROM own JOIN ranked USING (lat, lon) WHERE place = 1 AND is_firearm AND day IS NOT NULL GROUP BY ALL
"""

ASSIGNED_VS_NEAREST_STATION = f"""
WITH {_RANKED_STATIONS_CTE}
SELECT own_fid, fid AS nearest_fid, count(*) AS incidents_total,
       avg(own_km) AS average_own_km, avg(km) AS average_nearest_km
FROM own JOIN ranked USING (lat, lon) WHERE place = 1 GROUP BY ALL
"""

STATION_CLOSURE_IMPACT = f"""
WITH {_RANKED_STATIONS_CTE}, choices AS (
    SELECT best.fid, best.km, next.fid AS next_fid, next.km AS next_km
    FROM located JOIN (FROM ranked WHERE place = 1) best USING (lat, lon)
    LEFT JOIN (FROM ranked WHERE place = 2) next USING (lat, lon)
)
SELECT s.fid, count(km) AS incidents_total, avg(km) AS average_km, avg(next_km) AS average_fallback_km,
       (SELECT next_fid FROM choices c WHERE c.fid = s.fid
        GROUP BY next_fid ORDER BY count(*) DESC, next_fid LIMIT 1) AS main_fallback_fid
FROM stations s LEFT JOIN choices USING (fid) GROUP BY s.fid
"""

STATION_RADIUS_COVERAGE = f"""
WITH {sql.CRIMES}, places AS MATERIALIZED (
    SELECT lat, lon, count(*) AS n, count(*) FILTER (is_firearm) AS firearms FROM crimes WHERE is_located GROUP BY ALL
), circles AS (FROM police_stations, unnest([1, 2, 5]) radii(radius_km)), covered AS (
    SELECT fid, radius_km, n, firearms, count(*) OVER (PARTITION BY lat, lon, radius_km) AS coverers
    FROM places JOIN circles ON {sql.great_circle("lat", "lon", "y", "x")} <= radius_km
)
SELECT fid, radius_km, coalesce(sum(n), 0)::bigint AS n_covered, coalesce(sum(firearms), 0)::bigint AS n_firearm,
       coalesce(sum(n) FILTER (coverers = 1), 0)::bigint AS n_sole
FROM circles LEFT JOIN covered USING (fid, radius_km) GROUP BY ALL
"""


def _site_selection_cte(pick: int) -> str:
    return f"""pick_{pick} AS (
    SELECT {pick} AS pick, site_y, site_x, sum(n)::bigint AS newly_covered,
           ((SELECT sum(n) FROM left_{pick - 1}) - sum(n))::bigint AS still_uncovered
    FROM left_{pick - 1} JOIN reach USING (lat, lon) GROUP BY site_y, site_x ORDER BY 4 DESC, 2, 3 LIMIT 1
), left_{pick} AS MATERIALIZED (
    FROM left_{pick - 1} ANTI JOIN (FROM reach JOIN pick_{pick} USING (site_y, site_x)) USING (lat, lon)
)"""


NEW_STATION_SITES = f"""
WITH {sql.CRIMES}, places AS MATERIALIZED (
    SELECT lat, lon, count(*) AS n FROM crimes WHERE is_firearm AND {sql.IN_CITY} GROUP BY ALL
), left_0 AS MATERIALIZED (
    FROM places WHERE NOT EXISTS (FROM police_stations WHERE {sql.great_circle("lat", "lon", "y", "x")} <= 2)
), reach AS MATERIALIZED (
    SELECT lat, lon, site_y, site_x FROM left_0, range(3365, 3446) ys(site_y), range(-11875, -11804) xs(site_x)
    WHERE {sql.great_circle("lat", "lon", "site_y / 100", "site_x / 100")} <= 2
), {", ".join(map(_site_selection_cte, range(1, 6)))}
{" UNION ALL ".join(f"FROM pick_{pick}" for pick in range(1, 6))}
"""


def _centroid_update_cte(step: int) -> str:
    return f"""centres_{step} AS MATERIALIZED (
    SELECT fid, coalesce(sum(n * p.lat) / sum(n), c.lat) AS lat, coalesce(sum(n * p.lon) / sum(n), c.lon) AS lon,
           coalesce(sum(n), 0)::bigint AS incidents_total
    FROM centres_{step - 1} c LEFT JOIN (
        SELECT p.*, fid FROM places p, centres_{step - 1} c
        QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon
            ORDER BY pow((p.lat - c.lat) * 110.9, 2) + pow((p.lon - c.lon) * 92.3, 2), fid) = 1) p USING (fid)
    GROUP BY fid, c.lat, c.lon
)"""


RELOCATED_STATIONS = f"""
WITH {sql.CRIMES}, places AS MATERIALIZED (SELECT lat, lon, count(*) AS n FROM crimes WHERE {sql.IN_CITY} GROUP BY ALL),
centres_0 AS (SELECT fid, y AS lat, x AS lon FROM police_stations), {", ".join(map(_centroid_update_cte, range(1, 11)))}
SELECT * FROM centres_10
"""

NEAREST_OWN_STATION_REPORT = f"""
WITH {sql.CRIMES}, {sql.STATIONS}, pairs AS MATERIALIZED (
    SELECT number, fid, division, lat, lon, y, x
    FROM (SELECT *, row_number() OVER () AS number FROM crimes WHERE is_firearm AND is_located)
    JOIN stations USING (area_key)
), {sql.geodesics_cte("pairs")}
SELECT division, avg(km) AS average_distance, count(*) AS incidents_total
FROM (FROM pairs JOIN geodesics USING (lat, lon, y, x)
      QUALIFY row_number() OVER (PARTITION BY number ORDER BY km, fid) = 1)
GROUP BY ALL
"""

FIREARM_POINTS_PER_AREA = f"""
WITH {sql.CRIMES}
SELECT area_key AS area, list([lat, lon]) AS points FROM crimes
WHERE is_firearm AND {sql.IN_CITY} AND area_key IS NOT NULL GROUP BY ALL
"""

DISTRICT_WORKLOADS = f"""
WITH {sql.CRIMES}
SELECT rpt_dist_no, count(*) AS workload FROM crimes WHERE {sql.IN_CITY} AND rpt_dist_no IS NOT NULL GROUP BY ALL
"""
