"""Derived columns and predicates for crime reports, shared by all jobs."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, trim, upper

from blotter.functions.temporal import calendar_day
from blotter.functions.text import code_number

ZeroRule = Literal["both", "either"]

FIREARM_PREFIX = "1"
STREET = "STREET"
CLEARED_STATUSES = ("AR", "CO")

# The city's bounding box in degrees (inclusive).
CITY_LAT = (33.7, 34.4)
CITY_LON = (-118.7, -118.1)


def occurrence_date() -> Column:
    """Parse the date the crime occurred, aliased as `day`."""
    return calendar_day("date_occ").alias("day")


def area_number() -> Column:
    """Parse `area` as an integer, the join key to a station's precinct."""
    return code_number("area").alias("area")


def is_firearm() -> Column:
    """Check whether the raw weapon code starts with the firearm prefix. Never null."""
    weapon_code = col("weapon_used_cd")
    return weapon_code.isNotNull() & weapon_code.startswith(FIREARM_PREFIX)


def is_street() -> Column:
    """Check whether the premises description is exactly 'STREET'; 'street' and 'SIDE STREET' do not match."""
    return col("premis_desc") == STREET


def is_cleared() -> Column:
    """Check whether the case was cleared by arrest or by other means. Never null."""
    return coalesce(upper(trim("status_cd")).isin(*CLEARED_STATUSES), lit(False))


def is_withdrawal() -> Column:
    """Check whether a change feed record withdraws its report."""
    return col("change_type") == "WITHDRAW"


def is_new_report() -> Column:
    """Check whether a change feed record creates a new report."""
    return col("change_type") == "NEW"


def off_null_island(rule: ZeroRule = "both") -> Column:
    """Build a filter that excludes unknown locations, where 'both' coordinates (or 'either') are zero or null."""
    has_lat = col("lat") != 0
    has_lon = col("lon") != 0
    return {"both": has_lat | has_lon, "either": has_lat & has_lon}[rule]


def is_located() -> Column:
    """Check whether latitude and longitude are both non-zero and within their valid ranges. Never null."""
    return expr(
        "lat IS NOT NULL AND lat != 0 AND lat >= -90 AND lat <= 90"
        " AND lon IS NOT NULL AND lon != 0 AND lon >= -180 AND lon <= 180"
    )


def in_city() -> Column:
    """Check whether the point lies in the city's bounding box."""
    return col("lat").between(*CITY_LAT) & col("lon").between(*CITY_LON)
