"""Source schemas. Codes are kept as strings because their exact formatting is significant."""

import re

from pyspark.sql.types import StructType

CRIMES = (
    StructType()
    .add("dr_no", "long")
    .add("date_rptd", "string")
    .add("date_occ", "string")
    .add("time_occ", "string")
    .add("area", "string")
    .add("area_name", "string")
    .add("rpt_dist_no", "string")
    .add("crime_class", "integer")
    .add("crm_cd", "string")
    .add("crm_cd_desc", "string")
    .add("mocodes", "string")
    .add("vict_age", "integer")
    .add("vict_sex", "string")
    .add("vict_descent", "string")
    .add("premis_cd", "string")
    .add("premis_desc", "string")
    .add("weapon_used_cd", "string")
    .add("weapon_desc", "string")
    .add("status_cd", "string")
    .add("status_desc", "string")
    .add("crm_cd_1", "string")
    .add("crm_cd_2", "string")
    .add("crm_cd_3", "string")
    .add("crm_cd_4", "string")
    .add("address", "string")
    .add("cross_street", "string")
    .add("lat", "double")
    .add("lon", "double")
)

_CHANGE_METADATA = (
    StructType()
    .add("update_id", "long")
    .add("change_type", "string")
    .add("changed_at", "timestamp_ntz")
    .add("received_at", "timestamp_ntz")
)
UPDATES = StructType([*_CHANGE_METADATA, *CRIMES])

STATIONS = (
    StructType()
    .add("x", "double")
    .add("y", "double")
    .add("fid", "long")
    .add("division", "string")
    .add("address", "string")
    .add("prec", "string")
)

GEOCODES = (
    StructType().add("lat", "double").add("lon", "double").add("zip_code", "string")
)

INCOMES = (
    StructType()
    .add("zip_code", "string")
    .add("community", "string")
    .add("median_income", "string")
)

BORDERS = StructType().add("district_a", "string").add("district_b", "string")

LINES = (
    StructType()
    .add("line_id", "long")
    .add("file_name", "string")
    .add("line_text", "string")
)


def normalize_column_name(raw_name: str) -> str:
    """Trim and lowercase a column name and replace whitespace with underscores: 'DATE OCC ' becomes 'date_occ'."""
    return re.sub(r"\s+", "_", raw_name.strip().lower())
