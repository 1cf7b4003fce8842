"""DuckDB SQL reference implementations of the spatial jobs, using brute-force pairwise location comparisons."""

from blotter.plans import sql_parts as sql

_DISTANCE_KM = sql.great_circle("a.lat", "a.lon", "b.lat", "b.lon")

_EVENTS_CTE = f"""{sql.CRIMES}, events AS MATERIALIZED (
    SELECT lat, lon, day, count(*) AS n, row_number() OVER (ORDER BY day, lat, lon) AS id
    FROM crimes WHERE is_firearm AND is_located AND day IS NOT NULL GROUP BY lat, lon, day
)"""

# Label each node in `links` with the lowest id in its connected component.
_CONNECTED_COMPONENTS_CTE = """reached AS (
    SELECT DISTINCT one AS id, one AS start FROM links
    UNION SELECT other, start FROM reached JOIN links ON one = id WHERE other > start
), roots AS (SELECT id, min(start) AS root FROM reached GROUP BY id)"""

_ZIPS_CTE = f"""{sql.CRIMES}, zips AS (
    SELECT lat, lon, min(left(zip_code, 5)) AS zip_code FROM geocodes
    WHERE lat != 0 AND lon != 0 AND regexp_matches(zip_code, '^[0-9]{{5}}') GROUP BY ALL
)"""

_INCOMES_CTE = f"""{_ZIPS_CTE}, incomes AS (
    SELECT zip_code, max(try_cast(dollars AS int)) AS median_income
    FROM (SELECT zip_code, regexp_replace(median_income, '[$,]', '', 'g') AS dollars FROM zip_income)
    WHERE regexp_full_match(dollars, '[0-9]{{1,9}}') GROUP BY ALL
), enriched AS (FROM crimes LEFT JOIN zips USING (lat, lon) LEFT JOIN incomes USING (zip_code))"""

GRID_HOTSPOTS_PER_YEAR = f"""
WITH {sql.CRIMES}, cells AS (
    SELECT year, floor(lat * 200)::int AS cell_y, floor(lon * 200)::int AS cell_x, count(*) AS crime_total
    FROM crimes WHERE is_located AND day IS NOT NULL GROUP BY ALL
), leaders AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY crime_total DESC, cell_y, cell_x) AS ranking
    FROM cells QUALIFY ranking <= 10
), counted AS (SELECT *, row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY year) AS times FROM leaders)
SELECT year, ranking, cell_y, cell_x, crime_total,
       (SELECT sum(o.crime_total) FROM cells o WHERE o.year = c.year
        AND abs(o.cell_y - c.cell_y) <= 1 AND abs(o.cell_x - c.cell_x) <= 1)::bigint - crime_total AS around_total,
       (SELECT count(*) FROM counted o WHERE o.cell_y = c.cell_y AND o.cell_x = c.cell_x
        AND o.year <= c.year AND c.year - o.year = c.times - o.times) AS streak
FROM counted c
"""

EMERGING_HOTSPOTS = f"""
WITH {sql.CRIMES}, kept AS (FROM crimes WHERE is_located AND day IS NOT NULL), cells AS (
    SELECT floor(lat * 200)::int AS cell_y, floor(lon * 200)::int AS cell_x,
           count(*) FILTER (year < 2020) AS earlier_total, count(*) FILTER (year >= 2020) AS recent_total
    FROM kept GROUP BY ALL
), tested AS (
    SELECT cell_y, cell_x, earlier_total, recent_total, n * share AS expected_total,
           list_sum([exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(share) + (n - k) * ln(1 - share))
                     FOR k IN range(recent_total, n + 1)]) AS p_value
    FROM (SELECT *, earlier_total + recent_total AS n FROM cells),
         (SELECT avg((year >= 2020)::int) AS share FROM kept HAVING share > 0 AND share < 1)
)
FROM tested WHERE p_value <= (
    SELECT max(p_value)
    FROM (FROM tested QUALIFY p_value <= 0.05 * count(*) OVER (ORDER BY p_value) / count(*) OVER ()))
"""

CRIME_DENSITY_SURFACE = f"""
WITH {sql.CRIMES}, places AS MATERIALIZED (
    SELECT lat, lon, count(*) AS n, least(36000, 3 / cos(radians(least(abs(lat) + 0.02, 90))))::int AS width
    FROM crimes WHERE is_located GROUP BY lat, lon
), nodes AS (
    SELECT DISTINCT lat, lon, n, (lat * 200)::int + north AS node_y, (lon * 200)::int + east + turn AS node_x
    FROM places, range(-3, 4) a(north), unnest(range(-width, width + 1)) b(east), unnest([-72000, 0, 72000]) c(turn)
    WHERE abs(node_y) <= 18000 AND abs(node_x) <= 36000
)
SELECT node_y, node_x, sum(n * pow(1 - km * km, 2)) AS density
FROM (SELECT *, {sql.great_circle("lat", "lon", "node_y / 200", "node_x / 200")} AS km FROM nodes)
WHERE km < 1 GROUP BY ALL HAVING density >= 0.5
"""

EXACT_DISTINCT_LOCATIONS = f"""
WITH {sql.CRIMES}
SELECT area_key AS area, year, count(*) AS crime_total, count(DISTINCT (lat, lon)) AS locations
FROM crimes WHERE is_located AND day IS NOT NULL AND area_key IS NOT NULL
GROUP BY GROUPING SETS ((area_key, year), (area_key))
"""

FREQUENT_ADDRESSES = rf"""
WITH {sql.CRIMES}
SELECT tidy AS address, count(*) AS approx_total
FROM (SELECT trim(regexp_replace(upper(address), '\s+', ' ', 'g'), ' ') AS tidy FROM crimes)
WHERE tidy != '' GROUP BY tidy QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
"""

REPEAT_LOCATION_SERIES = f"""
WITH {sql.CRIMES}, pauses AS (
    SELECT lat, lon, day, dr_no, day - lag(day) OVER (PARTITION BY lat, lon ORDER BY day) AS pause
    FROM crimes WHERE is_located AND day IS NOT NULL
)
SELECT lat, lon, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS n_days, count(DISTINCT dr_no) AS n_reports
FROM (SELECT *, count(*) FILTER (pause > 14) OVER (PARTITION BY lat, lon ORDER BY day) AS series FROM pauses)
GROUP BY lat, lon, series HAVING n_reports >= 3
"""

NEAR_REPEAT_FIREARM_COUNTS = f"""
WITH {_EVENTS_CTE}
SELECT a.lat, a.lon, a.day, a.n AS n_incidents, coalesce(sum(b.n), 0)::bigint AS n_followers,
       coalesce(sum(b.n) FILTER (a.lat = b.lat AND a.lon = b.lon), 0)::bigint AS n_same_place,
       min(b.day - a.day) AS days_to_first
FROM (SELECT *, unnest(range(1, 15))::int AS wait FROM events) a
LEFT JOIN events b ON b.day = a.day + wait AND {_DISTANCE_KM} <= 0.4
GROUP BY a.lat, a.lon, a.day, a.n
"""

NEAR_REPEAT_CHAINS = f"""
WITH RECURSIVE {_EVENTS_CTE}, links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM (SELECT *, unnest(range(-7, 8))::int AS wait FROM events) a
    JOIN events b ON b.day = a.day + wait AND {_DISTANCE_KM} <= 0.4
), {_CONNECTED_COMPONENTS_CTE}
SELECT arg_min(day, id) AS first_day, arg_min(lat, id) AS first_lat, arg_min(lon, id) AS first_lon,
       max(day) AS last_day, count(*) AS n_events, sum(n)::bigint AS n_incidents
FROM events JOIN roots USING (id) GROUP BY root
"""

FIREARM_DENSITY_CLUSTERS = f"""
WITH RECURSIVE {sql.CRIMES}, places AS MATERIALIZED (
    SELECT lat, lon, count(*) AS n, row_number() OVER (ORDER BY lat, lon) AS id
    FROM crimes WHERE is_firearm AND is_located GROUP BY lat, lon
), neighbours AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other, b.n FROM places a
    JOIN places b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002 AND {_DISTANCE_KM} <= 0.15
), cores AS (SELECT one FROM neighbours GROUP BY one HAVING sum(n) >= 5),
links AS MATERIALIZED (FROM neighbours WHERE one IN (FROM cores) AND other IN (FROM cores)), {_CONNECTED_COMPONENTS_CTE},
named AS (SELECT one AS id, min(root) AS root FROM neighbours JOIN roots ON id = other GROUP BY one)
SELECT p.lat, p.lon, p.n AS n_incidents,
       CASE WHEN p.id IN (FROM cores) THEN 'core' WHEN root IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
       c.lat AS cluster_lat, c.lon AS cluster_lon
FROM places p LEFT JOIN named USING (id) LEFT JOIN places c ON c.id = root
"""

INCIDENT_ZIP_INCOME = (
    f"WITH {_INCOMES_CTE} SELECT dr_no, lat, lon, zip_code, median_income FROM enriched"
)

NEAREST_GEOCODE_ZIP = f"""
WITH {_ZIPS_CTE}, known AS MATERIALIZED (FROM zips WHERE {sql.IS_LOCATED}), missed AS MATERIALIZED (
    SELECT lat, lon, count(*) AS n_incidents FROM crimes ANTI JOIN zips USING (lat, lon) WHERE is_located GROUP BY ALL
), tied AS (
    SELECT a.lat, a.lon, zip_code, {_DISTANCE_KM} AS km FROM missed a, known b WHERE abs(a.lat - b.lat) < 0.01
    QUALIFY km <= min(km) OVER (PARTITION BY a.lat, a.lon) + 1e-6
), nearest AS (
    SELECT lat, lon, min(zip_code) AS zip_code, min(km) AS distance_km FROM tied GROUP BY ALL HAVING distance_km <= 1
)
SELECT * FROM missed LEFT JOIN nearest USING (lat, lon)
"""

VICTIM_DESCENT_BY_INCOME_EXTREMES = f"""
WITH {_INCOMES_CTE}, kept AS (
    FROM enriched WHERE year = 2015 AND regexp_full_match(vict_descent, '[A-Za-z]') AND median_income IS NOT NULL
), seen AS (SELECT DISTINCT zip_code, median_income FROM kept), extremes AS (
    (SELECT 'highest' AS income_group, zip_code FROM seen ORDER BY median_income DESC, zip_code LIMIT 3)
    UNION ALL (SELECT 'lowest', zip_code FROM seen ORDER BY median_income, zip_code LIMIT 3)
)
SELECT income_group, upper(vict_descent) AS vict_descent, count(*) AS victim_total
FROM kept JOIN extremes USING (zip_code) GROUP BY 1, 2
"""

CRIMES_BY_INCOME_BAND = f"""
WITH {_INCOMES_CTE}
SELECT median_income // 20000 * 20000 AS band_start, count(DISTINCT zip_code) AS n_zips, count(*) AS crime_total,
       count(*) FILTER (premis_desc = 'STREET') AS street_total, count(*) FILTER (is_firearm) AS firearm_total
FROM enriched GROUP BY ALL
"""
