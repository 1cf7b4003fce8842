"""Crime report filters and aggregations shared by several jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from blotter.functions.crime_fields import area_number, is_located, occurrence_date
from blotter.operators.columns import with_columns_once


def filter_valid_dates(crimes: DataFrame, **required_cols: Column) -> DataFrame:
    """Keep reports with a valid occurrence date and add `day`, `year` and `month` columns.

    Any `required_cols` are also added, and rows with a null in any of them are dropped.
    """
    parsed_cols = {"day": occurrence_date(), **required_cols}
    valid_crimes = with_columns_once(crimes, parsed_cols).dropna(
        subset=list(parsed_cols)
    )
    return valid_crimes.selectExpr("*", "year(day) AS year", "month(day) AS month")


def filter_valid_dates_and_areas(crimes: DataFrame) -> DataFrame:
    """Apply `filter_valid_dates`, also parsing `area` as a number and dropping rows where it is invalid."""
    return filter_valid_dates(crimes, area=area_number())


def count_incidents_by_location(
    crimes: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Count geolocated reports per coordinate pair and `group_cols` as `n_incidents`.

    Spatial jobs pre-aggregate here to avoid skew from locations with many incidents.
    """
    return (
        crimes.filter(is_located())
        .groupBy("lat", "lon", *group_cols)
        .agg(count("*").alias("n_incidents"))
    )


def incident_weighted_mean(value: str) -> Column:
    """Return the mean of `value` weighted by `n_incidents`, ignoring nulls."""
    return expr(
        f"sum(n_incidents * {value}) / sum(if({value} IS NULL, NULL, n_incidents))"
    )


def crime_total() -> Column:
    """Count a group's reports, including duplicates, as `crime_total`."""
    return count("*").alias("crime_total")
