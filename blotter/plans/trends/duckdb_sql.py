"""The trend jobs restated in DuckDB SQL."""

from blotter.plans import sql_parts as sql

_VALID_CRIMES_CTE = f"{sql.CRIMES}, kept AS (FROM crimes WHERE day IS NOT NULL AND area_key IS NOT NULL)"

_METHOD_CODES_CTE = f"""{sql.CRIMES}, codes AS (
    SELECT DISTINCT * FROM (
        SELECT number, dr_no, unnest(string_split(mocodes, ' ')) AS code
        FROM (SELECT row_number() OVER (ORDER BY dr_no, mocodes) AS number, dr_no, mocodes FROM crimes))
    WHERE code != ''
)"""

MONTHLY_TREND_BY_AREA = f"""
WITH {_VALID_CRIMES_CTE}, months AS (SELECT area_key AS area, year, month, count(*) AS crime_total FROM kept GROUP BY ALL)
SELECT m.*, sum(o.crime_total) FILTER (o.year = m.year AND o.month <= m.month)::bigint AS year_to_date,
       coalesce(max(o.crime_total) FILTER (o.year = m.year - 1 AND o.month = m.month), 0) AS prior_year_total,
       m.crime_total / nullif(prior_year_total, 0) AS year_ratio
FROM months m JOIN months o USING (area) GROUP BY m.area, m.year, m.month, m.crime_total
"""

DAILY_AREA_SPIKES = f"""
WITH {_VALID_CRIMES_CTE}, days AS (SELECT area_key AS area, day, count(*) AS crime_total FROM kept GROUP BY ALL)
SELECT area, day, crime_total, before / 28 AS baseline, crime_total >= 5 AND crime_total * 28 > 3 * before AS is_spike
FROM (SELECT *, coalesce(sum(crime_total) OVER (
          PARTITION BY area ORDER BY day
          RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS before
      FROM days)
"""

STREET_WEEKDAY_HOUR_PROFILE = f"""
WITH {sql.CRIMES}, grid AS (
    SELECT weekday, hour, (SELECT count(*) FROM crimes
                           WHERE premis_desc = 'STREET' AND isodow(day) = weekday
                           AND clock // 100 = hour) AS crime_total
    FROM range(1, 8) weekdays(weekday), range(24) hours(hour)
)
SELECT *, crime_total / nullif(sum(crime_total) OVER (), 0) AS share FROM grid
"""

REPORT_DELAY_PERCENTILES = f"""
WITH {sql.CRIMES}, delays AS (
    SELECT crm_cd, count(*) AS n_reports, avg(delay) AS mean_days, list(delay ORDER BY delay) AS sorted
    FROM (SELECT crm_cd, {sql.parse_date("date_rptd")} - day AS delay FROM crimes) WHERE delay >= 0 GROUP BY ALL
)
SELECT crm_cd, n_reports, mean_days, sorted[(n_reports * 50 + 99) // 100] AS p50_days,
       sorted[(n_reports * 90 + 99) // 100] AS p90_days, sorted[(n_reports * 99 + 99) // 100] AS p99_days
FROM delays
"""

PREMISE_DAY_PART_PIVOT = f"""
WITH {sql.CRIMES}
SELECT nullif(upper(trim(premis_desc, ' ')), '') AS premise,
       count(*) FILTER (part_of_day = 'Morning') AS morning, count(*) FILTER (part_of_day = 'Afternoon') AS afternoon,
       count(*) FILTER (part_of_day = 'Evening') AS evening, count(*) FILTER (part_of_day = 'Night') AS night,
       count(*) FILTER (part_of_day IS NULL) AS unknown_time, count(*) AS crime_total
FROM crimes GROUP BY ALL
"""

TOP_CRIME_TYPES_PER_AREA_YEAR = f"""
WITH {_VALID_CRIMES_CTE}
SELECT area_key AS area, year, crm_cd, count(*) AS crime_total,
       rank() OVER (PARTITION BY area_key, year ORDER BY count(*) DESC) AS ranking,
       count(*) / sum(count(*)) OVER (PARTITION BY area_key, year) AS share
FROM kept WHERE crm_cd IS NOT NULL GROUP BY area_key, year, crm_cd QUALIFY ranking <= 3
"""

FIREARM_SHARE_ROLLUP = f"""
WITH {sql.CRIMES}
SELECT level, if(level LIKE 'year%', year, NULL) AS year, if(level LIKE '%area', area_key, NULL) AS area,
       count(*) AS crime_total, count(*) FILTER (is_firearm) AS firearm_total, avg(is_firearm::int) AS firearm_share
FROM crimes, unnest(['year_area', 'year', 'area', 'all']) levels(level) WHERE day IS NOT NULL GROUP BY 1, 2, 3
"""

CLEARANCE_RANKING_BY_YEAR = f"""
WITH {_VALID_CRIMES_CTE}, areas AS (
    SELECT year, area_key AS area, count(DISTINCT dr_no) AS n_reports,
           count(DISTINCT dr_no) FILTER ({sql.IS_CLEARED}) AS n_cleared
    FROM kept GROUP BY ALL
)
SELECT *, n_cleared / n_reports AS clearance_rate,
       1 + (SELECT count(*) FROM areas o
            WHERE o.year = a.year AND o.n_cleared * a.n_reports > a.n_cleared * o.n_reports) AS ranking
FROM areas a
"""

FREQUENT_METHOD_SETS = f"""
WITH RECURSIVE {_METHOD_CODES_CTE}, subsets AS (
    SELECT number, code AS written, code AS last_code, 1 AS set_size FROM codes
    UNION ALL
    SELECT number, written || ' ' || code, code, set_size + 1 FROM subsets JOIN codes USING (number)
    WHERE code > last_code AND set_size < 4
), coded AS (SELECT count(DISTINCT number) AS n FROM codes)
SELECT written AS codes, set_size, count(*) AS n_rows, count(*) / n AS support
FROM subsets, coded GROUP BY written, set_size, n HAVING count(*) >= 5 AND count(*) * 500 >= n
"""

# Every qualifying pair; the job may miss one in a thousand of those with very long code lists.
SIMILAR_METHOD_SETS = f"""
WITH {_METHOD_CODES_CTE}, sets AS (
    SELECT written, count(DISTINCT dr_no) AS reports, len(string_split(written, ' ')) AS size
    FROM (SELECT dr_no, string_agg(code, ' ' ORDER BY code) AS written FROM codes GROUP BY number, dr_no)
    GROUP BY written
), members AS (SELECT *, unnest(string_split(written, ' ')) AS code FROM sets)
SELECT a.written AS codes_a, b.written AS codes_b, count(*) / (a.size + b.size - count(*)) AS similarity,
       a.reports AS reports_a, b.reports AS reports_b
FROM members a JOIN members b USING (code) WHERE a.written < b.written
GROUP BY a.written, b.written, a.size, b.size, a.reports, b.reports HAVING similarity >= 0.75
"""

EXPECTED_MONTHLY_TOTALS = f"""
WITH {sql.CRIMES}, filed AS (
    SELECT crm_cd, day, date_trunc('month', reported) AS filed
    FROM (SELECT *, {sql.parse_date("date_rptd")} AS reported FROM crimes) WHERE reported >= day
), last AS (
    SELECT max(filed) AS as_of
    FROM (SELECT filed FROM filed GROUP BY filed QUALIFY count(*) >= avg(count(*)) OVER () / 4)
), known AS MATERIALIZED (
    SELECT crm_cd, date_diff('month', day, as_of) AS age, date_diff('month', day, filed) AS wait
    FROM filed, last WHERE filed <= as_of
), weighted AS (
    SELECT age, coalesce((SELECT count(*) / nullif(count(*) FILTER (o.wait <= k.age), 0) FROM known o
                          WHERE o.crm_cd IS NOT DISTINCT FROM k.crm_cd AND o.age >= 24), 1) AS growth
    FROM known k WHERE age < 24
), months AS (
    SELECT age, as_of - to_months(age::int) AS period FROM last, range(24) ages(age) WHERE as_of IS NOT NULL
)
SELECT year(period) AS year, month(period) AS month, count(growth) AS reported_total,
       coalesce(sum(growth), 0) AS expected_total, reported_total / nullif(expected_total, 0) AS completeness
FROM months LEFT JOIN weighted USING (age) GROUP BY period
"""
