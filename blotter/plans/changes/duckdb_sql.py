"""DuckDB SQL equivalents of the change feed jobs."""

from pyspark.sql.types import StringType, StructField

from blotter.plans import sql_parts as sql
from blotter.sources import schemas

MERGED_CRIMES = f"""
WITH {sql.LATEST_CHANGES}
SELECT * FROM crimes_recent WHERE dr_no NOT IN (SELECT dr_no FROM latest)
UNION ALL
SELECT * EXCLUDE (update_id, change_type, changed_at, received_at) FROM latest WHERE change_type != 'WITHDRAW'
"""

RECOUNTED_MONTHS = f"""
WITH days AS (
    SELECT {sql.parse_date("date_occ")} AS day, true AS is_before FROM crimes_recent
    UNION ALL SELECT {sql.parse_date("date_occ")}, false FROM ({MERGED_CRIMES})
), months AS (
    SELECT year(day) AS year, month(day) AS month,
           count(*) FILTER (is_before) AS total_before, count(*) FILTER (NOT is_before) AS total_after
    FROM days WHERE day IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_after DESC, month) AS ranking FROM months
"""

STATUS_HISTORY = """
WITH changes AS (
    SELECT DISTINCT dr_no, update_id, changed_at, if(change_type = 'WITHDRAW', 'WITHDRAWN', status_cd) AS state
    FROM crime_updates
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY changed_at, update_id) AS number,
              row_number() OVER (PARTITION BY dr_no, state ORDER BY changed_at, update_id) AS number_in_state
    FROM changes
)
SELECT dr_no, row_number() OVER in_order AS version, state, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER in_order AS valid_to, count(*) AS n_updates
FROM numbered GROUP BY dr_no, state, number - number_in_state
WINDOW in_order AS (PARTITION BY dr_no ORDER BY min(number))
"""


def _field_corrections_sql(field: StructField) -> str:
    values = f"old.{field.name}, new.{field.name}"
    columns = (
        f"{values}, NULL, NULL"
        if isinstance(field.dataType, StringType)
        else f"NULL, NULL, {values}"
    )
    return f"""SELECT new.update_id, new.dr_no, new.changed_at, '{field.name}', {columns}
    FROM changes new JOIN states old ON old.dr_no = new.dr_no AND old.number = new.number - 1
    WHERE old.{field.name} IS DISTINCT FROM new.{field.name}"""


FIELD_CORRECTIONS = f"""
WITH changes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY changed_at, update_id) AS number
    FROM (SELECT DISTINCT * FROM crime_updates WHERE change_type != 'WITHDRAW')
), states AS MATERIALIZED (
    FROM changes UNION ALL BY NAME SELECT *, 0 AS number FROM crimes_recent
)
SELECT DISTINCT * FROM ({" UNION ALL ".join(map(_field_corrections_sql, schemas.CRIMES[1:]))})
    AS corrections(update_id, dr_no, changed_at, column_name, old_text, new_text, old_number, new_number)
"""
