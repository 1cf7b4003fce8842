"""DuckDB SQL for the model baselines and the ground truth used in evaluation."""

from blotter.plans import sql_parts as sql


def _crime_type_baseline_sql(label: str) -> str:
    return f"""
WITH past AS (SELECT crm_cd, {label}::int AS hit FROM crimes_past ANTI JOIN crimes_recent USING (dr_no))
SELECT dr_no, {label} AS label,
       coalesce((SELECT avg(hit) FROM past WHERE crm_cd = r.crm_cd), (SELECT avg(hit) FROM past)) AS probability
FROM crimes_recent r
"""


FIREARM_USE_BY_CRIME_TYPE = _crime_type_baseline_sql(sql.IS_FIREARM)

CLEARANCE_BY_CRIME_TYPE = _crime_type_baseline_sql(sql.IS_CLEARED)

FILED_AREAS = f"WITH {sql.CRIMES} SELECT source, lat, lon, area_key AS area FROM crimes WHERE {sql.IN_CITY}"

MONTHLY_AREA_COUNTS = f"""
WITH {sql.CRIMES}
SELECT area_key AS area, year, month, count(*) AS crime_total FROM crimes
WHERE day IS NOT NULL AND area_key IS NOT NULL GROUP BY ALL
"""

DISTRICTS_AND_CRIME_TYPES = f"WITH {sql.CRIMES} SELECT rpt_dist_no, crm_cd FROM crimes"
