"""Pieces shared by the `duckdb_sql` modules, which restate the jobs as plain DuckDB SQL.

Those statements are slow and obvious on purpose. They say exactly what a job returns, and the tests
compare the two. No job runs them.
"""

IS_FIREARM = "coalesce(starts_with(weapon_used_cd, '1'), false)"
IS_LOCATED = (
    "coalesce(lat != 0 AND lon != 0 AND abs(lat) <= 90 AND abs(lon) <= 180, false)"
)
IN_CITY = "lat BETWEEN 33.7 AND 34.4 AND lon BETWEEN -118.7 AND -118.1"
IS_CLEARED = "coalesce(upper(trim(status_cd, ' ')) IN ('AR', 'CO'), false)"
PLAIN_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def parse_numeric_code(text: str) -> str:
    return f"if(regexp_full_match({text}, ' *[0-9]{{1,9}} *'), try_cast({text} AS int), NULL)"


def parse_signed_integer(text: str) -> str:
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), try_cast({text} AS int), NULL)"


def parse_date(text: str) -> str:
    well_formed = f"regexp_matches({text}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND substr({text}, 7, 4) != '0000'"
    return f"if({well_formed}, try_strptime(left({text}, 10), '%m/%d/%Y')::date, NULL)"


def parse_hhmm(text: str) -> str:
    number = f"try_cast({text} AS int)"
    well_formed = f"regexp_full_match({text}, ' *[0-9]{{1,4}} *')"
    return (
        f"if({well_formed} AND {number} < 2400 AND {number} % 100 < 60, {number}, NULL)"
    )


def day_part(clock: str) -> str:
    return f"""CASE WHEN {clock} BETWEEN 500 AND 1159 THEN 'Morning' WHEN {clock} BETWEEN 1200 AND 1659 THEN 'Afternoon'
        WHEN {clock} BETWEEN 1700 AND 2059 THEN 'Evening' WHEN {clock} IS NOT NULL THEN 'Night' END"""


def great_circle(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"""


def geodesics_cte(pairs: str) -> str:
    """The table `geodesics` (lat, lon, y, x, km) by Vincenty's iteration, for points that are not opposite."""
    return f"""geodesics AS (
    WITH RECURSIVE ends AS (
        SELECT DISTINCT lat, lon, y, x, 1 / 298.257223563::double AS f, radians(x - lon) AS east,
               atan((1 - f) * tan(radians(lat))) AS u, atan((1 - f) * tan(radians(y))) AS v
        FROM {pairs} WHERE abs(lat) <= 90 AND abs(lon) <= 180
    ), steps AS (
        SELECT *, 0 AS step, east AS angle, 0::double AS km FROM ends
        UNION ALL
        SELECT lat, lon, y, x, f, east, u, v, step + 1,
               east + (1 - c) * f * heading * (arc + c * sin(arc) * (mid + c * cos(arc) * (2 * mid * mid - 1))),
               6378.137 * (1 - f) * a * (arc - b * sin(arc) * (mid + b / 4 * (cos(arc) * (2 * mid * mid - 1)
                   - b / 6 * mid * (4 * pow(sin(arc), 2) - 3) * (4 * mid * mid - 3))))
        FROM (
            SELECT *, 1 - heading * heading AS rest, if(rest < 1e-14, 0, cos(arc) - 2 * sin(u) * sin(v) / rest) AS mid,
                   f / 16 * rest * (4 + f * (4 - 3 * rest)) AS c, rest * (1 / pow(1 - f, 2) - 1) AS w,
                   1 + w / 16384 * (4096 + w * (w * (320 - 175 * w) - 768)) AS a,
                   w / 1024 * (256 + w * (w * (74 - 47 * w) - 128)) AS b
            FROM (
                SELECT *, atan2(sqrt(pow(cos(v) * sin(angle), 2)
                                     + pow(cos(u) * sin(v) - sin(u) * cos(v) * cos(angle), 2)),
                                sin(u) * sin(v) + cos(u) * cos(v) * cos(angle)) AS arc,
                       if(arc = 0, 0, cos(u) * cos(v) * sin(angle) / sin(arc)) AS heading
                FROM steps WHERE step < 10))
    )
    SELECT lat, lon, y, x, km FROM steps WHERE step = 10
)"""


def csv_fields(text: str) -> str:
    """A list of a record's fields, counted from 1, with null for empty ones."""
    quoted = """'(?s)^"((?:[^"]|"")*)"?(.*)'"""
    return f"""list_transform(
        regexp_extract_all(',' || {text}, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda field: nullif(if(starts_with(field, '"'),
            replace(regexp_extract(field, {quoted}, 1), '""', '"')
                || regexp_extract(field, {quoted}, 2), field), ''))"""


def csv_records_cte(lines: str, name: str = "records") -> str:
    """The tables `<name>_headers` and `<name>`, whose list `fields` counts from 1."""
    return f"""{name}_headers AS (
    SELECT file_name, arg_min(line_text, line_id) AS header FROM {lines} GROUP BY ALL
), {name} AS (
    SELECT file_name, line_id, {csv_fields("line_text")} AS fields
    FROM {lines} JOIN {name}_headers USING (file_name)
    WHERE line_text != header AND trim(line_text, ' ') != ''
)"""


CRIMES = f"""crimes AS (
    SELECT *, {parse_date("date_occ")} AS day, year(day) AS year, month(day) AS month,
           {parse_hhmm("time_occ")} AS clock, {day_part("clock")} AS part_of_day,
           {parse_numeric_code("area")} AS area_key, {IS_FIREARM} AS is_firearm, {IS_LOCATED} AS is_located
    FROM (SELECT 'crimes_past' AS source, * FROM crimes_past UNION ALL SELECT 'crimes_recent', * FROM crimes_recent)
)"""

STATIONS = f"""stations AS (
    SELECT fid, division, prec, x, y, {parse_numeric_code("prec")} AS area_key FROM police_stations
), own_stations AS (
    SELECT * FROM stations QUALIFY fid = min(fid) OVER (PARTITION BY area_key)
)"""

# The geodesic from every crime location to every station.
DISTANCES = f"""{CRIMES}, {STATIONS}, {geodesics_cte("(SELECT DISTINCT lat, lon FROM crimes), stations")}"""

LATEST_CHANGES = """latest AS (
    SELECT * FROM crime_updates
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC, update_id DESC) = 1
)"""


def top_three_months(dated: str) -> str:
    return f"""SELECT year, month, count(*) AS crime_total,
       row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, month NULLS LAST) AS ranking
FROM {dated} GROUP BY year, month QUALIFY ranking <= 3"""


def extract_year_month(date: str) -> str:
    return f"{parse_signed_integer(f'substr({date}, 7, 4)')} AS year, {parse_signed_integer(f'substr({date}, 1, 2)')} AS month"
