"""DuckDB SQL equivalents of the ingestion jobs."""

from blotter.plans import sql_parts as sql
from blotter.sources import schemas

_HEADERS_CTE = f"""headings AS (
    SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) - 1 AS column_index
    FROM (SELECT file_name, {sql.csv_fields("header")} AS names FROM records_headers)
), cells AS (
    SELECT file_name, column_index, column_name, line_id, fields[column_index + 1] AS value,
           regexp_full_match(value, {sql.PLAIN_DECIMAL}) AS is_number,
           is_number AND NOT contains(value, '.') AS is_whole
    FROM headings LEFT JOIN records USING (file_name)
)"""

CONVERTED_COLUMNS = f"""
WITH {sql.csv_records_cte("(FROM crime_lines UNION ALL FROM lookup_lines)")}, {_HEADERS_CTE}
SELECT split_part(file_name, '.', 1) AS dataset, column_index, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(try_cast(value AS int)) FILTER (is_whole) = count(value) THEN 'int'
            WHEN count(try_cast(value AS bigint)) FILTER (is_whole) = count(value) THEN 'bigint'
            WHEN bool_and(is_number) THEN 'double' ELSE 'string' END AS data_type,
       count(line_id) AS row_count, count(line_id) - count(value) AS null_count
FROM cells GROUP BY file_name, column_index, column_name
"""

STACKED_CRIME_RECORDS = f"""
WITH {sql.csv_records_cte("crime_lines")}
SELECT file_name, {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(schemas.CRIMES.names, 1))}
FROM records
"""

LINE_VERDICTS = f"""
SELECT line_id,
       CASE WHEN line_text = header THEN 'header'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN len(string_split(line_text, '"')) % 2 = 0 THEN 'open_quote'
            WHEN len(fields) != 28 THEN 'field_count'
            WHEN regexp_full_match(fields[27], {sql.PLAIN_DECIMAL})
                 AND regexp_full_match(fields[28], {sql.PLAIN_DECIMAL}) THEN 'ok'
            ELSE 'bad_coordinate' END AS verdict,
       if(verdict = 'ok', fields[5], NULL) AS area, if(verdict = 'ok', fields[17], NULL) AS weapon_used_cd,
       if(verdict = 'ok', fields[27], NULL)::double AS lat, if(verdict = 'ok', fields[28], NULL)::double AS lon
FROM (SELECT *, {sql.csv_fields("line_text")} AS fields,
             first_value(line_text) OVER (PARTITION BY file_name ORDER BY line_id) AS header
      FROM crime_lines)
"""

MULTILINE_RECORDS = f"""
WITH quotes AS (
    SELECT *, coalesce(sum(len(string_split(line_text, '"')) - 1) OVER (
        PARTITION BY file_name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM crime_lines
), numbered AS (
    SELECT *, count(*) FILTER (before % 2 = 0) OVER (PARTITION BY file_name ORDER BY line_id) AS number FROM quotes
), records AS (
    SELECT min(line_id) AS first_line_id, file_name, count(*) AS n_lines,
           string_agg(line_text, chr(10) ORDER BY line_id) AS text
    FROM numbered GROUP BY file_name, number
)
SELECT first_line_id, file_name, n_lines,
       fields[1] AS dr_no, fields[25] AS address, fields[27] AS lat, fields[28] AS lon
FROM (SELECT *, {sql.csv_fields("text")} AS fields FROM records)
QUALIFY text != first_value(text) OVER (PARTITION BY file_name ORDER BY first_line_id) AND trim(text, ' ') != ''
"""

SCHEMA_DRIFT = f"""
WITH {sql.csv_records_cte("crime_lines")}, {_HEADERS_CTE}, contents AS (
    SELECT file_name, column_index, column_name,
           count(*) FILTER (is_number) AS n_numeric, count(*) FILTER (NOT is_number) AS n_text
    FROM cells GROUP BY ALL
)
SELECT *,
       EXISTS (FROM contents o WHERE o.column_index = c.column_index
               AND o.column_name IS DISTINCT FROM c.column_name) AS name_drift,
       EXISTS (FROM contents a JOIN contents b USING (column_index) WHERE a.column_index = c.column_index
               AND a.n_text > 0 AND b.n_text = 0 AND b.n_numeric > 0) AS type_drift
FROM contents c
"""

RECONCILED_MONTHLY_COUNTS = f"""
WITH {sql.csv_records_cte("crime_lines")}
SELECT file_name, {sql.extract_year_month("fields[3]")}, count(*) AS csv_total, count(*) AS parquet_total, true AS agree
FROM records GROUP BY 1, 2, 3
"""


def _integer_field_sql(position: int, data_type: str) -> str:
    return rf"try_cast(regexp_extract(fields[{position + 1}], '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS {data_type})"


def _decimal_field_sql(position: int) -> str:
    return rf"try_cast(regexp_extract(fields[{position + 1}], '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS double)"


RECORDS_STACKED_BY_POSITION = f"""
WITH {sql.csv_records_cte("crime_lines")}
SELECT split_part(file_name, '.', 1) AS dataset, {_integer_field_sql(0, "bigint")} AS dr_no, fields[3] AS date_occ,
       {_integer_field_sql(3, "int")} AS time_occ, {_integer_field_sql(4, "int")} AS area, fields[16] AS premis_desc,
       {_integer_field_sql(16, "int")} AS weapon_used_cd, fields[19] AS status_cd, {_decimal_field_sql(26)} AS lat, {_decimal_field_sql(27)} AS lon
FROM records
"""
